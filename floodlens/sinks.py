"""Table sinks: write a result and hand back a DataFrame over what was written.

Reading the written table back cuts the lineage, so callers never recompute the
plan that produced it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet, replacing earlier output, and read it back.

    Folders of a partitioned table are named after copies of its columns (``by_<column>``), since
    folder names can't tell a blank from a null; the columns themselves stay in the files.
    """
    writer = df.withColumns({f"by_{name}": F.col(name) for name in partition_by}) if partition_by else df
    writer = writer.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*(f"by_{name}" for name in partition_by))
    writer.parquet(path)
    # The declared schema keeps the column order.
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
