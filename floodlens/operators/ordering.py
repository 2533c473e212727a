"""Numbering rows in a global order without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from floodlens.config import cut_lineage

# Spark's row numbers hold the partition above these bits and the row's place in it below.
_ROW_BITS = 33


def numbered(rows: DataFrame, *keys: str, name: str = "position") -> DataFrame:
    """``rows`` with their place (from 1, without gaps) in ascending order of ``keys``.

    Rows are sorted by ranges, one range a partition. Each is then moved on by the number of
    rows in the partitions before, of which there is one count each. Texts compare by code point.
    """
    ordered = cut_lineage(rows.orderBy(*keys).withColumn("_row", F.monotonically_increasing_id()))
    placed = ordered.withColumn("_part", F.shiftright("_row", _ROW_BITS))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("_part").agg(F.count("*").alias("n")).select("_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    place = F.col("_before") + F.col("_row").bitwiseAND((1 << _ROW_BITS) - 1) + 1
    return placed.join(F.broadcast(before), "_part").select(place.alias(name), *rows.columns)
