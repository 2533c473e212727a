"""Intermediate tables of multi-step jobs, kept where every executor can read them."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from floodlens.config import checkpoint_dir

FILES_PER_CORE = 4


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new folder for this run under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def store(df: DataFrame, name: str, compact: bool = False) -> DataFrame:
    """Write ``df`` once and read it back, so later steps neither recompute it nor lose it with an executor.

    With ``compact``, partitions are written together, at most ``FILES_PER_CORE`` files for each core.
    It suits short rows whose partitions are alike; creating a file then costs more than filling it.
    """
    path = scratch_path(df.sparkSession, name)
    if compact:
        df = df.coalesce(FILES_PER_CORE * df.sparkSession.sparkContext.defaultParallelism)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
