"""The cost-change study: how a property's premium moved from its policy-year-0
term to later 365-day policy years.

Policies pair on (propertyState, censusTract, originalNBDate), which stands in
for a property. The pair tables themselves are the m-times-n join per key.
Summaries never expand repeated costs into pairs: each side is first reduced to
(key, year, cost) with a row count, the reduced sides are joined, and each joined
row carries weight ``m * n``. Where costs repeat, the join is far smaller than
the pair count, and adaptive execution splits any hot key across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlens.config import cut_lineage, output_path, table
from floodlens.functions.policy import capped_change_ratio, flood_zone_type, is_finite
from floodlens.operators.histogram import equal_width_histogram
from floodlens.plans.cohorts import renewal_cohort
from floodlens.sinks import write_parquet
from floodlens.sources import read_policies

PAIR_KEYS = ("propertyState", "censusTract", "originalNBDate")
LATER_YEARS = (1, 2, 3, 4)
CAP = 2.0


def _years(policies: DataFrame, states: Sequence[str] | None, years: Sequence[int]) -> DataFrame:
    cohort = renewal_cohort(policies, states)
    return cohort.where(F.col("YearsSinceMarch2021").isin(0, *years)).select(
        *PAIR_KEYS, F.col("YearsSinceMarch2021").alias("yr"), "policyCost", "ratedFloodZone", "occupancyType"
    )


def cost_change_pairs(policies: DataFrame, states: Sequence[str] | None = None, years: Sequence[int] = LATER_YEARS) -> DataFrame:
    """Every year-0 row paired with every year-k row of its key, k in ``years``.

    Columns: keys, policy_year, cost_base, cost_later, cost_change, change_ratio.
    """
    rows = _years(policies, states, years)
    base = rows.where(F.col("yr") == 0).select(*PAIR_KEYS, F.col("policyCost").alias("cost_base"))
    later = rows.where(F.col("yr") != 0).select(*PAIR_KEYS, F.col("yr").alias("policy_year"), F.col("policyCost").alias("cost_later"))
    pairs = base.join(later, list(PAIR_KEYS), "inner")
    return pairs.select(
        *PAIR_KEYS,
        "policy_year",
        "cost_base",
        "cost_later",
        (F.col("cost_later") - F.col("cost_base")).alias("cost_change"),
        capped_change_ratio(F.col("cost_base"), F.col("cost_later"), CAP).alias("change_ratio"),
    )


def weighted_pairs(
    policies: DataFrame,
    states: Sequence[str] | None = None,
    years: Sequence[int] = LATER_YEARS,
    base_extra: Sequence[str] = (),
) -> DataFrame:
    """Pairs of distinct (key, year, cost) rows, each with ``weight`` = m * n.

    ``base_extra`` names columns of the year-0 row to keep: FloodZoneType, occupancyType.
    """
    rows = _years(policies, states, years)
    if "FloodZoneType" in base_extra:
        rows = rows.withColumn("FloodZoneType", flood_zone_type("ratedFloodZone"))
    base = (
        rows.where(F.col("yr") == 0)
        .groupBy(*PAIR_KEYS, *base_extra, F.col("policyCost").alias("cost_base"))
        .agg(F.count(F.lit(1)).alias("w_base"))
    )
    later = (
        rows.where(F.col("yr") != 0)
        .groupBy(*PAIR_KEYS, F.col("yr").alias("policy_year"), F.col("policyCost").alias("cost_later"))
        .agg(F.count(F.lit(1)).alias("w_later"))
    )
    return _joined_costs(base, later, [*base_extra, "policy_year"])


def _joined_costs(base: DataFrame, later: DataFrame, kept: Sequence[str] = ()) -> DataFrame:
    """Earlier and later costs of each key, weighted by how many pairs of rows have them."""
    pairs = base.join(later, list(PAIR_KEYS), "inner")
    return pairs.select(
        *PAIR_KEYS,
        *kept,
        "cost_base",
        "cost_later",
        (F.col("w_base") * F.col("w_later")).alias("weight"),
        (F.col("cost_later") - F.col("cost_base")).alias("cost_change"),
        capped_change_ratio(F.col("cost_base"), F.col("cost_later"), CAP).alias("change_ratio"),
    )


def _wsum(cond, value=None):
    v = F.col("weight") if value is None else F.col("weight") * value
    return F.sum(F.when(cond, v))


def _weighted_stats() -> dict:
    r = F.col("change_ratio")
    finite = is_finite(r)
    return {
        "pairs": F.sum("weight").cast("long"),
        "ratios": F.coalesce(_wsum(r.isNotNull()), F.lit(0)).cast("long"),
        "finite": _wsum(finite),
        "finite_sum": _wsum(finite, r),
        "capped": F.coalesce(_wsum(r == CAP), F.lit(0)),
        "decrease": F.coalesce(_wsum(r < 0), F.lit(0)),
        "change_n": _wsum(F.col("cost_change").isNotNull()),
        "change_sum": _wsum(F.col("cost_change").isNotNull(), F.col("cost_change").cast("double")),
    }


def _agg(df: DataFrame, keys: Sequence[str], stats: Sequence[str]) -> DataFrame:
    all_stats = _weighted_stats()
    return df.groupBy(*keys).agg(*[all_stats[s].alias(s) for s in stats])


def _ratio(num: str, den: str) -> F.Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den))


def cost_change_year_1(policies: DataFrame, state: str = "FL") -> DataFrame:
    pairs = cost_change_pairs(policies, [state], (1,))
    return pairs.select(
        "censusTract",
        "originalNBDate",
        F.col("cost_base").alias("policyCost"),
        F.col("cost_later").alias("policyCost_year_1"),
        F.col("cost_change").alias("PolicyCostChange_year_1"),
        F.col("change_ratio").alias("PolicyCostChangePercent_year_1"),
    )


def cost_change_all_years(policies: DataFrame) -> DataFrame:
    return cost_change_pairs(policies, None, LATER_YEARS).select(
        "propertyState", "policy_year", "censusTract", "originalNBDate", "cost_base", "cost_later", "cost_change", "change_ratio"
    )


def _with_years(df: DataFrame, years: Sequence[int]) -> DataFrame:
    """Each row once per policy year in ``years``."""
    return df.withColumn("policy_year", F.explode(F.array(*[F.lit(int(y)) for y in years])))


def _ratio_weights(pairs: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Distinct ratios of each group with their number of pairs, stored so that the pairs are joined once."""
    return cut_lineage(pairs.groupBy(*groups, "change_ratio").agg(F.sum("weight").alias("weight")))


def cost_change_histogram(policies: DataFrame, state: str = "FL", years: Sequence[int] = LATER_YEARS, bins: int = 100) -> DataFrame:
    ratios = _ratio_weights(weighted_pairs(policies, [state], years), ["policy_year"])
    domain = policies.sparkSession.range(1).select(F.explode(F.array(*[F.lit(int(y)) for y in years])).alias("policy_year"))
    return equal_width_histogram(ratios, ["policy_year"], "change_ratio", bins, weight_col="weight", domain=domain)


def cost_change_histogram_all_states(policies: DataFrame, years: Sequence[int] = LATER_YEARS, bins: int = 100) -> DataFrame:
    states = renewal_cohort(policies, None).select("propertyState").distinct()
    domain = _with_years(states, years)
    ratios = _ratio_weights(weighted_pairs(policies, None, years), ["propertyState", "policy_year"])
    return equal_width_histogram(ratios, ["propertyState", "policy_year"], "change_ratio", bins, weight_col="weight", domain=domain)


def renewal_match_rates(policies: DataFrame, years: Sequence[int] = LATER_YEARS) -> DataFrame:
    """Per state and year: year-0 rows, those with a year-k partner, and the pair count."""
    counts = _years(policies, None, years).groupBy(*PAIR_KEYS, "yr").agg(F.count(F.lit(1)).alias("n"))
    base = counts.where(F.col("yr") == 0).select(*PAIR_KEYS, F.col("n").alias("m"))
    later = counts.where(F.col("yr") != 0).select(*PAIR_KEYS, F.col("yr").alias("policy_year"), "n")
    matched = (
        base.join(later, list(PAIR_KEYS), "inner")
        .groupBy("propertyState", "policy_year")
        .agg(F.sum("m").alias("matched_rows"), F.sum(F.col("m") * F.col("n")).alias("pairs"))
    )
    base_rows = counts.groupBy("propertyState").agg(F.sum(F.when(F.col("yr") == 0, F.col("n"))).alias("base_rows"))
    # States whose policies all lie outside the study's years count too.
    states = renewal_cohort(policies, None).where("propertyState is not null").select("propertyState").distinct()
    domain = _with_years(states.join(base_rows, "propertyState", "left"), years)
    return domain.join(matched, ["propertyState", "policy_year"], "left").select(
        "propertyState",
        "policy_year",
        F.coalesce("base_rows", F.lit(0)).cast("long").alias("base_rows"),
        F.coalesce("matched_rows", F.lit(0)).cast("long").alias("matched_rows"),
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
    )


def _cost_change_report(pairs: DataFrame, keys: Sequence[str]) -> DataFrame:
    return _agg(pairs, keys, ["pairs", "ratios", "finite", "finite_sum", "capped", "decrease"]).select(
        *keys,
        "pairs",
        "ratios",
        _ratio("finite_sum", "finite").alias("mean_ratio"),
        _ratio("capped", "ratios").alias("share_capped"),
        _ratio("decrease", "ratios").alias("share_decrease"),
    )


def cost_change_state_report(policies: DataFrame, years: Sequence[int] = LATER_YEARS) -> DataFrame:
    return _cost_change_report(weighted_pairs(policies, None, years), ["propertyState", "policy_year"])


def cost_change_by_occupancy(policies: DataFrame, years: Sequence[int] = LATER_YEARS) -> DataFrame:
    """The state report split by the occupancy type of the year-0 policy."""
    pairs = weighted_pairs(policies, None, years, base_extra=("occupancyType",))
    return _cost_change_report(pairs, ["propertyState", "occupancyType", "policy_year"])


def cost_change_baseline(policies: DataFrame) -> DataFrame:
    """Year 0 paired with itself: the change that comes only from properties sharing a pairing key."""
    costs = _years(policies, None, ()).groupBy(*PAIR_KEYS, "policyCost").agg(F.count(F.lit(1)).alias("n"))
    base = costs.select(*PAIR_KEYS, F.col("policyCost").alias("cost_base"), F.col("n").alias("w_base"))
    later = costs.select(*PAIR_KEYS, F.col("policyCost").alias("cost_later"), F.col("n").alias("w_later"))
    pairs = _joined_costs(base, later)
    stats = _weighted_stats()
    changed = F.coalesce(_wsum(F.col("change_ratio") != 0), F.lit(0)).cast("long")
    agg = pairs.groupBy("propertyState").agg(
        *[stats[s].alias(s) for s in ("pairs", "ratios", "finite", "finite_sum", "capped")], changed.alias("changed")
    )
    rows = costs.groupBy("propertyState").agg(F.sum("n").alias("base_rows"))
    return rows.join(agg, "propertyState").select(
        "propertyState",
        "base_rows",
        "pairs",
        "ratios",
        "changed",
        _ratio("finite_sum", "finite").alias("mean_ratio"),
        _ratio("capped", "ratios").alias("share_capped"),
    )


def tract_cost_change_summary(policies: DataFrame, years: Sequence[int] = LATER_YEARS) -> DataFrame:
    agg = _agg(
        weighted_pairs(policies, None, years),
        ["propertyState", "censusTract", "policy_year"],
        ["pairs", "finite", "finite_sum", "change_n", "change_sum"],
    )
    return agg.select(
        "propertyState",
        "censusTract",
        "policy_year",
        "pairs",
        _ratio("finite_sum", "finite").alias("mean_ratio"),
        _ratio("change_sum", "change_n").alias("mean_change"),
    )


def cost_change_by_zone(policies: DataFrame, years: Sequence[int] = LATER_YEARS) -> DataFrame:
    pairs = weighted_pairs(policies, None, years, base_extra=("FloodZoneType",))
    agg = _agg(pairs, ["FloodZoneType", "policy_year"], ["pairs", "ratios", "finite", "finite_sum", "capped"])
    return agg.select(
        "FloodZoneType",
        "policy_year",
        "pairs",
        _ratio("finite_sum", "finite").alias("mean_ratio"),
        _ratio("capped", "ratios").alias("share_capped"),
    )


def cost_change_quantiles_approx(policies: DataFrame, years: Sequence[int] = LATER_YEARS, accuracy: int = 10000) -> DataFrame:
    """10th, 50th and 90th percentiles of finite ratios per state and year.

    Quantile sketches merge across tasks, so a hot state never sits in one task;
    the sketch reads the pair stream as the join produces it.
    """
    pairs = cost_change_pairs(policies, None, years).where(is_finite(F.col("change_ratio")))
    agg = pairs.groupBy("propertyState", "policy_year").agg(
        F.count(F.lit(1)).alias("ratios"), F.percentile_approx("change_ratio", [0.1, 0.5, 0.9], accuracy).alias("q")
    )
    return agg.select(
        "propertyState", "policy_year", "ratios", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90")
    )


def top_tracts_by_cost_increase(policies: DataFrame, year: int = 1, k: int = 20, min_ratios: int = 30) -> DataFrame:
    agg = _agg(weighted_pairs(policies, None, (year,)), ["propertyState", "censusTract"], ["pairs", "finite", "finite_sum"])
    scored = agg.where(F.col("finite") >= min_ratios).select(
        "propertyState", "censusTract", "pairs", (F.col("finite_sum") / F.col("finite")).alias("mean_ratio")
    )
    order = [F.desc("mean_ratio"), F.asc("propertyState"), F.asc("censusTract")]
    # A global top-k: each task keeps its best k before one small merge.
    top = scored.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "propertyState", "censusTract", "pairs", "mean_ratio")


# Jobs over a folder of tables ------------------------------------------------


def _policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_policies(spark, table(data_dir, "policies"))


def run_renewal_cohort(spark, data_dir, state: str = "FL"):
    return renewal_cohort(_policies(spark, data_dir), [state])


def run_renewal_cohort_strict(spark, data_dir, state: str = "FL"):
    return renewal_cohort(_policies(spark, data_dir), [state], strict=True)


def run_cost_change_year_1(spark, data_dir, state: str = "FL"):
    return cost_change_year_1(_policies(spark, data_dir), state)


def run_cost_change_all_years(spark, data_dir):
    return cost_change_all_years(_policies(spark, data_dir))


def run_cost_change_histogram(spark: SparkSession, data_dir: str, state: str = "FL") -> DataFrame:
    result = cost_change_histogram(_policies(spark, data_dir), state)
    return write_parquet(result, output_path(spark, "cost_change_histogram", data_dir, state))


def run_cost_change_histogram_all_states(spark: SparkSession, data_dir: str) -> DataFrame:
    result = cost_change_histogram_all_states(_policies(spark, data_dir))
    return write_parquet(result, output_path(spark, "cost_change_histogram_all_states", data_dir), partition_by=("propertyState",))


def run_renewal_match_rates(spark, data_dir):
    return renewal_match_rates(_policies(spark, data_dir))


def run_cost_change_state_report(spark, data_dir):
    return cost_change_state_report(_policies(spark, data_dir))


def run_cost_change_by_occupancy(spark, data_dir):
    return cost_change_by_occupancy(_policies(spark, data_dir))


def run_cost_change_baseline(spark, data_dir):
    return cost_change_baseline(_policies(spark, data_dir))


def run_tract_cost_change_summary(spark, data_dir):
    return tract_cost_change_summary(_policies(spark, data_dir))


def run_cost_change_by_zone(spark, data_dir):
    return cost_change_by_zone(_policies(spark, data_dir))


def run_cost_change_quantiles_approx(spark, data_dir):
    return cost_change_quantiles_approx(_policies(spark, data_dir))


def run_top_tracts_by_cost_increase(spark, data_dir):
    return top_tracts_by_cost_increase(_policies(spark, data_dir))


# DuckDB SQL for the same results, one join per policy year as the original
# study runs it, used by the tests.


def _cohort_sql(state_filter: str, strict: bool = False) -> str:
    nb = "originalNBDate < DATE '2021-04-01'" if strict else "(year(originalNBDate) < 2021 OR month(originalNBDate) < 4)"
    return f"""
SELECT *, CAST(year(policyEffectiveDate) AS INTEGER) AS Year, CAST(month(policyEffectiveDate) AS INTEGER) AS Month,
  CAST(policyEffectiveDate - DATE '2021-03-01' AS BIGINT) AS DaysSinceMarch2021,
  CAST(floor((policyEffectiveDate - DATE '2021-03-01') / 365) AS INTEGER) AS YearsSinceMarch2021
FROM policies
WHERE year(policyEffectiveDate) >= 2021 AND (month(policyEffectiveDate) > 3 OR year(policyEffectiveDate) > 2021)
  AND {state_filter} AND occupancyType IN (1, 11) AND censusTract <> '' AND ratedFloodZone <> '' AND {nb}
"""


RENEWAL_COHORT_SQL = _cohort_sql("propertyState IN ('FL')")
RENEWAL_COHORT_STRICT_SQL = _cohort_sql("propertyState IN ('FL')", strict=True)

_RATIO_SQL = """CASE WHEN o IS NULL OR n IS NULL THEN NULL
    WHEN o = 0 THEN CASE WHEN n >= 0 THEN 2.0 ELSE '-inf'::DOUBLE END
    WHEN (n - o)::DOUBLE / o > 2 THEN 2.0 ELSE (n - o)::DOUBLE / o END"""


def _pairs_sql(state_filter: str, years: Sequence[int]) -> str:
    parts = []
    for k in years:
        parts.append(
            f"""SELECT a.propertyState, {k} AS policy_year, a.censusTract, a.originalNBDate,
  a.policyCost AS o, b.policyCost AS n, a.FloodZoneType AS FloodZoneType, a.occupancyType AS occupancyType
FROM (SELECT *, {_ZONE_SQL} AS FloodZoneType FROM c WHERE YearsSinceMarch2021 = 0) a
JOIN (SELECT * FROM c WHERE YearsSinceMarch2021 = {k}) b
  ON a.propertyState = b.propertyState AND a.censusTract = b.censusTract AND a.originalNBDate = b.originalNBDate"""
        )
    union = "\nUNION ALL\n".join(parts)
    return f"""WITH c AS ({_cohort_sql(state_filter)}),
p0 AS ({union}),
p AS (SELECT * REPLACE (CAST(policy_year AS INTEGER) AS policy_year), n - o AS d, {_RATIO_SQL} AS r FROM p0)"""


_ZONE_SQL = """CASE
    WHEN regexp_full_match(ratedFloodZone, 'A(0[1-9]|[12][0-9]|30)') THEN 'A'
    WHEN regexp_full_match(ratedFloodZone, 'V(0[1-9]|[12][0-9]|30)') THEN 'V'
    WHEN ratedFloodZone = 'AHB' THEN 'AH'
    WHEN ratedFloodZone = 'AOB' THEN 'AO'
    ELSE ratedFloodZone END"""

_ALL = "propertyState IS NOT NULL"
_FINITE = "r IS NOT NULL AND isfinite(r)"

COST_CHANGE_YEAR_1_SQL = (
    _pairs_sql("propertyState IN ('FL')", (1,))
    + """
SELECT censusTract, originalNBDate, o AS policyCost, n AS policyCost_year_1, d AS PolicyCostChange_year_1,
  r AS PolicyCostChangePercent_year_1 FROM p"""
)

COST_CHANGE_ALL_YEARS_SQL = (
    _pairs_sql(_ALL, LATER_YEARS)
    + """
SELECT propertyState, policy_year, censusTract, originalNBDate, o AS cost_base, n AS cost_later,
  d AS cost_change, r AS change_ratio FROM p"""
)


def _histogram_sql(state_filter: str, groups: str, domain: str) -> str:
    return (
        _pairs_sql(state_filter, LATER_YEARS)
        + f""",
dom AS ({domain}),
rng0 AS (SELECT {groups}, min(r) AS lo, max(r) AS hi FROM p WHERE {_FINITE} GROUP BY {groups}),
rng1 AS (SELECT dom.*, coalesce(lo, 0.0) AS lo, coalesce(hi, 1.0) AS hi FROM dom LEFT JOIN rng0 USING ({groups})),
rng AS (SELECT {groups}, CASE WHEN lo = hi THEN lo - 0.5 ELSE lo END AS lo,
               CASE WHEN lo = hi THEN hi + 0.5 ELSE hi END AS hi FROM rng1),
edges AS (SELECT {groups}, lo, hi, CAST(i AS INTEGER) AS bin,
    CASE WHEN i = 100 THEN hi ELSE i * ((hi - lo) / 100.0) + lo END AS e0,
    CASE WHEN i + 1 = 100 THEN hi ELSE (i + 1) * ((hi - lo) / 100.0) + lo END AS e1
  FROM rng, range(0, 100) t(i)),
v AS (SELECT p.*, rng.lo, rng.hi,
    least(CAST(floor((r - rng.lo) * (100.0 / (rng.hi - rng.lo))) AS INTEGER), 99) AS i0
  FROM p JOIN rng USING ({groups}) WHERE {_FINITE}),
placed AS (SELECT v.*, CASE WHEN r < e.e0 THEN i0 - 1 WHEN i0 < 99 AND r >= e.e1 THEN i0 + 1 ELSE i0 END AS bin
  FROM v JOIN edges e ON e.bin = v.i0 AND {" AND ".join(f"e.{g} = v.{g}" for g in groups.split(", "))}),
counts AS (SELECT {groups}, bin, count(*) AS count FROM placed GROUP BY ALL)
SELECT {groups}, bin, e0 AS bin_lo, e1 AS bin_hi, coalesce(count, 0) AS count
FROM edges LEFT JOIN counts USING ({groups}, bin)"""
    )


COST_CHANGE_HISTOGRAM_SQL = _histogram_sql(
    "propertyState IN ('FL')", "policy_year", "SELECT CAST(range AS INTEGER) AS policy_year FROM range(1, 5)"
)

COST_CHANGE_HISTOGRAM_ALL_STATES_SQL = _histogram_sql(
    _ALL,
    "propertyState, policy_year",
    "SELECT DISTINCT propertyState, CAST(y.range AS INTEGER) AS policy_year FROM c, range(1, 5) y",
)

RENEWAL_MATCH_RATES_SQL = f"""
WITH c AS ({_cohort_sql(_ALL)}),
b AS (SELECT * FROM c WHERE YearsSinceMarch2021 = 0),
ks AS (SELECT CAST(range AS INTEGER) AS policy_year FROM range(1, 5)),
dom AS (SELECT DISTINCT propertyState, policy_year FROM c, ks)
SELECT dom.propertyState, dom.policy_year,
  (SELECT count(*) FROM b WHERE b.propertyState = dom.propertyState) AS base_rows,
  (SELECT count(*) FROM b WHERE b.propertyState = dom.propertyState AND EXISTS (
     SELECT 1 FROM c WHERE c.YearsSinceMarch2021 = dom.policy_year AND c.propertyState = b.propertyState
       AND c.censusTract = b.censusTract AND c.originalNBDate = b.originalNBDate)) AS matched_rows,
  (SELECT count(*) FROM b JOIN c ON c.YearsSinceMarch2021 = dom.policy_year AND c.propertyState = b.propertyState
       AND c.censusTract = b.censusTract AND c.originalNBDate = b.originalNBDate
     WHERE b.propertyState = dom.propertyState) AS pairs
FROM dom
"""



def _report_sql(keys: str) -> str:
    return (
        _pairs_sql(_ALL, LATER_YEARS)
        + f"""
SELECT {keys}, count(*) AS pairs, count(r) AS ratios,
  avg(r) FILTER (WHERE {_FINITE}) AS mean_ratio,
  CASE WHEN count(r) > 0 THEN (count(*) FILTER (WHERE r = 2.0))::DOUBLE / count(r) END AS share_capped,
  CASE WHEN count(r) > 0 THEN (count(*) FILTER (WHERE r < 0))::DOUBLE / count(r) END AS share_decrease
FROM p GROUP BY {keys}"""
    )


COST_CHANGE_STATE_REPORT_SQL = _report_sql("propertyState, policy_year")
COST_CHANGE_BY_OCCUPANCY_SQL = _report_sql("propertyState, occupancyType, policy_year")

COST_CHANGE_BASELINE_SQL = (
    _pairs_sql(_ALL, (0,))
    + f"""
SELECT propertyState, (SELECT count(*) FROM c WHERE YearsSinceMarch2021 = 0 AND c.propertyState = p.propertyState) AS base_rows,
  count(*) AS pairs, count(r) AS ratios, count(*) FILTER (WHERE r <> 0) AS changed,
  avg(r) FILTER (WHERE {_FINITE}) AS mean_ratio,
  CASE WHEN count(r) > 0 THEN (count(*) FILTER (WHERE r = 2.0))::DOUBLE / count(r) END AS share_capped
FROM p GROUP BY propertyState"""
)

TRACT_COST_CHANGE_SUMMARY_SQL = (
    _pairs_sql(_ALL, LATER_YEARS)
    + f"""
SELECT propertyState, censusTract, policy_year, count(*) AS pairs,
  avg(r) FILTER (WHERE {_FINITE}) AS mean_ratio, avg(d::DOUBLE) AS mean_change
FROM p GROUP BY propertyState, censusTract, policy_year"""
)

COST_CHANGE_BY_ZONE_SQL = (
    _pairs_sql(_ALL, LATER_YEARS)
    + f"""
SELECT FloodZoneType, policy_year, count(*) AS pairs,
  avg(r) FILTER (WHERE {_FINITE}) AS mean_ratio,
  CASE WHEN count(r) > 0 THEN (count(*) FILTER (WHERE r = 2.0))::DOUBLE / count(r) END AS share_capped
FROM p GROUP BY FloodZoneType, policy_year"""
)

TOP_TRACTS_BY_COST_INCREASE_SQL = (
    _pairs_sql(_ALL, (1,))
    + f""",
t AS (SELECT propertyState, censusTract, count(*) AS pairs, avg(r) FILTER (WHERE {_FINITE}) AS mean_ratio,
        count(*) FILTER (WHERE {_FINITE}) AS finite
      FROM p GROUP BY propertyState, censusTract)
SELECT CAST(row_number() OVER (ORDER BY mean_ratio DESC, propertyState, censusTract) AS INTEGER) AS rank,
  propertyState, censusTract, pairs, mean_ratio
FROM t WHERE finite >= 30 ORDER BY rank LIMIT 20"""
)
