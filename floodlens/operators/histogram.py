"""Equal-width histograms per group, with NumPy's bin rule, as a Spark aggregation.

Each group's range is its own min and max; bins are half-open except the last,
which also holds the maximum; a constant group widens by 0.5 each way and a group
without values uses [0, 1]. Values are placed by the same arithmetic NumPy uses
(index from the scaled offset, then corrected against the exact edges), so
values on an edge land where NumPy puts them.

Only per-group ranges (one row per group) and bin counts (``bins`` rows per
group) are ever small tables; the values themselves stay distributed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floodlens.functions.policy import is_finite


def _edge(i: Column, lo: Column, hi: Column, bins: int) -> Column:
    """NumPy's linspace edge: i * step + lo, with the last edge exactly hi."""
    step = (hi - lo) / F.lit(float(bins))
    return F.when(i == bins, hi).otherwise(i.cast("double") * step + lo)


def group_ranges(values: DataFrame, groups: Sequence[str], value_col: str, domain: DataFrame | None = None) -> DataFrame:
    """(groups..., lo, hi) from the finite values; groups of ``domain`` without values get [0, 1]."""
    finite = values.where(is_finite(F.col(value_col)))
    ranges = finite.groupBy(*groups).agg(F.min(value_col).alias("lo"), F.max(value_col).alias("hi"))
    if domain is not None:
        ranges = domain.join(ranges, list(groups), "left")
    lo = F.coalesce(F.col("lo"), F.lit(0.0))
    hi = F.coalesce(F.col("hi"), F.lit(1.0))
    same = lo == hi
    return ranges.select(
        *groups,
        F.when(same, lo - 0.5).otherwise(lo).alias("lo"),
        F.when(same, hi + 0.5).otherwise(hi).alias("hi"),
    )


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of ``x`` in [lo, hi] split into ``bins`` equal bins, as NumPy assigns it."""
    norm = F.lit(float(bins)) / (hi - lo)
    raw = F.floor((x - lo) * norm).cast("int")
    i = F.when(raw >= bins, F.lit(bins - 1)).otherwise(raw)
    down = x < _edge(i, lo, hi, bins)
    up = (i < bins - 1) & (x >= _edge(i + 1, lo, hi, bins))
    return F.when(down, i - 1).when(up, i + 1).otherwise(i)


def equal_width_histogram(
    values: DataFrame,
    groups: Sequence[str],
    value_col: str,
    bins: int = 100,
    weight_col: str | None = None,
    domain: DataFrame | None = None,
) -> DataFrame:
    """One row per (groups..., bin) with ``bin_lo``, ``bin_hi`` and ``count``; empty bins kept.

    ``weight_col`` counts a row that many times; ``domain`` lists groups that must
    appear even without values. Null and infinite values are left out.
    """
    groups = list(groups)
    ranges = group_ranges(values, groups, value_col, domain)
    weight = F.col(weight_col) if weight_col else F.lit(1)
    finite = values.where(is_finite(F.col(value_col))).select(*groups, F.col(value_col).alias("_x"), weight.alias("_w"))
    # Ranges hold one row per group; adaptive execution broadcasts them once their
    # measured size is under the broadcast threshold and shuffles otherwise.
    placed = finite.join(ranges, groups, "inner").select(
        *groups, bin_index(F.col("_x"), F.col("lo"), F.col("hi"), bins).alias("bin"), "_w"
    )
    counts = placed.groupBy(*groups, "bin").agg(F.sum("_w").cast("long").alias("count"))
    skeleton = ranges.select(*groups, "lo", "hi", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    skeleton = skeleton.select(
        *groups,
        "bin",
        _edge(F.col("bin"), F.col("lo"), F.col("hi"), bins).alias("bin_lo"),
        _edge(F.col("bin") + 1, F.col("lo"), F.col("hi"), bins).alias("bin_hi"),
    )
    return skeleton.join(counts, [*groups, "bin"], "left").select(
        *groups, F.col("bin").cast("int").alias("bin"), "bin_lo", "bin_hi", F.coalesce("count", F.lit(0)).cast("long").alias("count")
    )
