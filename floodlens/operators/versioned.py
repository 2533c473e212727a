"""Tables that are kept current by appending.

An update never rewrites stored files: it appends the new rows of the keys it
changed, and readers take each key's row with the highest ``version``. A stop
at any point loses nothing, and writing the same update again changes nothing.
The appended files can be folded together at any time with ``compact_rows``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION_COL = "version"
REMOVED_COL = "removed"


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` has finished (Spark adds ``_SUCCESS`` last)."""
    try:
        spark.read.text(f"{path}/_SUCCESS")
    except AnalysisException:
        return False
    return True


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """The Parquet table at ``path``, or no rows when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], schema)


def _stored_schema(schema: T.StructType) -> T.StructType:
    extra = [T.StructField(VERSION_COL, T.LongType()), T.StructField(REMOVED_COL, T.BooleanType())]
    return T.StructType([*schema.fields, *extra])


def append_rows(rows: DataFrame, path: str, version: int) -> None:
    """Make ``rows`` the current ones of their keys; a row whose ``removed`` is true withdraws its key."""
    removed = F.col(REMOVED_COL) if REMOVED_COL in rows.columns else F.lit(False)
    rows.withColumns({VERSION_COL: F.lit(version).cast("long"), REMOVED_COL: removed}).write.mode("append").parquet(path)


def _latest(stored: DataFrame, keys: Sequence[str]) -> DataFrame:
    return stored.groupBy(*keys).agg(F.max_by(F.struct("*"), VERSION_COL).alias("latest")).select("latest.*")


def current_rows(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """The current row of every key, in the columns of ``schema``."""
    latest = _latest(read_or_empty(spark, path, _stored_schema(schema)), keys)
    return latest.where(~F.col(REMOVED_COL)).select(*schema.fieldNames())


def next_version(spark: SparkSession, path: str) -> int:
    """A version above all stored ones."""
    versions = read_or_empty(spark, path, T.StructType([T.StructField(VERSION_COL, T.LongType())]))
    highest = versions.agg(F.max(VERSION_COL)).first()[0]
    return 0 if highest is None else highest + 1


def compact_rows(spark: SparkSession, path: str, new_path: str, schema: T.StructType, keys: Sequence[str]) -> None:
    """Write the table to ``new_path`` with one row a key; the old table stays as it is."""
    _latest(read_or_empty(spark, path, _stored_schema(schema)), keys).write.parquet(new_path)
