"""Premium reports over the whole country: totals at every level, each property's
premium through the policy years, and what the newer rating method changed.

A property is a (propertyState, censusTract, originalNBDate) key, as in the cost study.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from floodlens.config import output_path, table
from floodlens.functions.policy import NEWER_RATE_METHOD, RESIDENTIAL_OCCUPANCY, april_year, capped_change_ratio
from floodlens.plans.cohorts import renewal_cohort
from floodlens.plans.cost_study import _ALL, PAIR_KEYS, _cohort_sql
from floodlens.sinks import write_parquet
from floodlens.sources import read_policies

PLACES = ("propertyState", "countyCode", "censusTract")
PANEL_YEARS = (0, 1, 2, 3, 4)


def national_premium_report(policies: DataFrame) -> DataFrame:
    """Records, premium and coverage per April-to-March year for the nation, states, counties and tracts.

    Policies are first reduced to one row per tract, year and cost, so the four levels
    and their exact medians are computed from far fewer rows.
    """
    records = policies.where("policyEffectiveDate IS NOT NULL").dropDuplicates(["id"])
    costs = records.groupBy(april_year().alias("startYear"), *PLACES, "policyCost").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("policyCount").alias("policies"),
        F.sum("totalBuildingInsuranceCoverage").alias("building_coverage"),
        F.sum("totalContentsInsuranceCoverage").alias("contents_coverage"),
    )
    premium = F.sum(F.col("policyCost") * F.col("n"))
    levels = costs.rollup("startYear", *PLACES).agg(
        F.grouping_id().alias("rolled"),
        F.sum("n").alias("records"),
        F.sum("policies").alias("policies"),
        premium.alias("premium"),
        F.sum("building_coverage").alias("building_coverage"),
        F.sum("contents_coverage").alias("contents_coverage"),
        (premium / F.sum(F.when(F.col("policyCost").isNotNull(), F.col("n")))).alias("mean_cost"),
        F.percentile("policyCost", 0.5, F.col("n")).alias("median_cost"),
    )
    # One bit per rolled-up column, the finest lowest; 15 is the total over all years.
    level = (
        F.when(F.col("rolled") == 7, "nation").when(F.col("rolled") == 3, "state").when(F.col("rolled") == 1, "county")
        .otherwise("tract")
    )
    return levels.where("rolled < 15").select(
        level.alias("level"), "startYear", *PLACES, "records", "policies", "premium", "building_coverage",
        "contents_coverage", "mean_cost", "median_cost",
    )


def renewal_panel(policies: DataFrame) -> DataFrame:
    """One row per property with its policies and mean premium in each policy year."""
    year = F.col("YearsSinceMarch2021")
    rows = renewal_cohort(policies, None).where(year.isin(*PANEL_YEARS))
    return rows.groupBy(*PAIR_KEYS).agg(
        *[F.count(F.when(year == k, 1)).alias(f"rows_{k}") for k in PANEL_YEARS],
        *[F.avg(F.when(year == k, F.col("policyCost"))).alias(f"mean_cost_{k}") for k in PANEL_YEARS],
    )


def rating_method_switch(policies: DataFrame) -> DataFrame:
    """Each property's premium on its last date before the newer rating method and on its first date with it."""
    newer = F.col("rateMethod") == NEWER_RATE_METHOD
    rows = policies.where(F.col("occupancyType").isin(*RESIDENTIAL_OCCUPANCY)).where(
        "censusTract <> '' AND ratedFloodZone <> '' AND policyEffectiveDate IS NOT NULL AND propertyState IS NOT NULL"
        " AND originalNBDate IS NOT NULL AND rateMethod IS NOT NULL"
    )
    days = rows.groupBy(*PAIR_KEYS, F.col("policyEffectiveDate").alias("day")).agg(
        F.avg("policyCost").alias("cost"),
        F.avg(F.when(newer, F.col("policyCost"))).alias("newer_cost"),
        F.bool_or(newer).alias("is_newer"),
    )
    # A property has at most one row a day here, however many policies share its key.
    first_newer = F.min(F.when(F.col("is_newer"), F.col("day"))).over(Window.partitionBy(*PAIR_KEYS))
    days = days.withColumn("switch_date", first_newer)
    before = F.when(F.col("day") < F.col("switch_date"), F.col("day"))
    found = days.groupBy(*PAIR_KEYS, "switch_date").agg(
        F.max(before).alias("before_date"),
        F.max_by("cost", before).alias("cost_before"),
        F.max(F.when(F.col("day") == F.col("switch_date"), F.col("newer_cost"))).alias("cost_after"),
    )
    return found.where("before_date IS NOT NULL").select(
        *PAIR_KEYS, "before_date", "switch_date", "cost_before", "cost_after",
        capped_change_ratio(F.col("cost_before"), F.col("cost_after")).alias("change_ratio"),
    )


# Jobs over a folder of tables ------------------------------------------------


def run_national_premium_report(spark: SparkSession, data_dir: str) -> DataFrame:
    report = national_premium_report(read_policies(spark, table(data_dir, "policies")))
    return write_parquet(report, output_path(spark, "national_premium_report", data_dir))


def run_renewal_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return renewal_panel(read_policies(spark, table(data_dir, "policies")))


def run_rating_method_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    return rating_method_switch(read_policies(spark, table(data_dir, "policies")))


# DuckDB SQL for the same results, used by the tests.


def _level_sql(level: str, depth: int) -> str:
    places = [p if i < depth else f"CAST(NULL AS VARCHAR) AS {p}" for i, p in enumerate(PLACES)]
    return f"""SELECT '{level}' AS level, startYear, {", ".join(places)}, count(*) AS records,
  CAST(sum(policyCount) AS BIGINT) AS policies, CAST(sum(policyCost) AS BIGINT) AS premium,
  CAST(sum(totalBuildingInsuranceCoverage) AS BIGINT) AS building_coverage,
  CAST(sum(totalContentsInsuranceCoverage) AS BIGINT) AS contents_coverage,
  avg(policyCost) AS mean_cost, median(policyCost) AS median_cost
FROM r GROUP BY {", ".join(["startYear", *PLACES[:depth]])}"""


NATIONAL_PREMIUM_REPORT_SQL = """WITH r AS (
  SELECT *, CAST(year(policyEffectiveDate - INTERVAL 3 MONTH) AS INTEGER) AS startYear FROM policies
  WHERE policyEffectiveDate IS NOT NULL QUALIFY row_number() OVER (PARTITION BY id) = 1)
""" + " UNION ALL ".join(_level_sql(level, depth) for depth, level in enumerate(("nation", "state", "county", "tract")))

RENEWAL_PANEL_SQL = f"""
SELECT propertyState, censusTract, originalNBDate,
  {", ".join(f"count(*) FILTER (WHERE YearsSinceMarch2021 = {k}) AS rows_{k}" for k in PANEL_YEARS)},
  {", ".join(f"avg(policyCost) FILTER (WHERE YearsSinceMarch2021 = {k}) AS mean_cost_{k}" for k in PANEL_YEARS)}
FROM ({_cohort_sql(_ALL)}) WHERE YearsSinceMarch2021 BETWEEN 0 AND 4 GROUP BY ALL
"""

RATING_METHOD_SWITCH_SQL = """
WITH r AS (SELECT propertyState, censusTract, originalNBDate, policyEffectiveDate AS d, rateMethod AS m, policyCost AS cost
  FROM policies WHERE occupancyType IN (1, 11) AND censusTract <> '' AND ratedFloodZone <> '' AND policyEffectiveDate IS NOT NULL
    AND propertyState IS NOT NULL AND originalNBDate IS NOT NULL AND rateMethod IS NOT NULL),
s AS (SELECT propertyState, censusTract, originalNBDate, min(d) AS switch_date FROM r WHERE m = 'RatingEngine' GROUP BY ALL),
b AS (SELECT propertyState, censusTract, originalNBDate, switch_date, max(d) AS before_date
  FROM r JOIN s USING (propertyState, censusTract, originalNBDate) WHERE d < switch_date GROUP BY ALL),
c AS (SELECT propertyState, censusTract, originalNBDate, before_date, switch_date,
    avg(cost) FILTER (WHERE d = before_date) AS o,
    avg(cost) FILTER (WHERE d = switch_date AND m = 'RatingEngine') AS n
  FROM r JOIN b USING (propertyState, censusTract, originalNBDate) GROUP BY ALL)
SELECT propertyState, censusTract, originalNBDate, before_date, switch_date, o AS cost_before, n AS cost_after,
  CASE WHEN o IS NULL OR n IS NULL THEN NULL WHEN o = 0 THEN CASE WHEN n >= 0 THEN 2.0 ELSE '-inf'::DOUBLE END
    ELSE least((n - o) / o, 2.0) END AS change_ratio
FROM c
"""
