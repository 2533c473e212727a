"""The tract rate study: one April-to-March year of eligible policies, placeholder
zero rates removed, summarised per census tract and simplified flood zone.

Every summary is a ``groupBy`` with partial aggregation before the shuffle, so a
tract holding a large share of the rows costs one partial row per task, not a
hot task. Row-level group means (``tract_rate_window``) join the aggregate back
instead of using a window, which would sort every row of a hot tract in one
task; adaptive execution broadcasts the aggregate at run time when it is small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlens.config import output_path, table
from floodlens.functions.policy import AVERAGE_COLUMNS, RATE_COLUMNS, all_zero_rates, april_year, blanked_rates
from floodlens.plans.cohorts import (
    _and,
    clean_rates,
    cleaned_rate_cohort,
    rate_cohort,
    rate_filters,
    with_flood_zone_type,
)
from floodlens.sinks import write_parquet
from floodlens.sources import read_policies

GROUP_KEYS = ("censusTract", "FloodZoneType")
SUMMARY_SCHEMA = T.StructType(
    [T.StructField(k, T.StringType()) for k in GROUP_KEYS] + [T.StructField(a, T.DoubleType()) for a in AVERAGE_COLUMNS]
)


def _rate_means() -> list:
    return [F.avg(F.col(c).cast("double")).alias(a) for c, a in zip(RATE_COLUMNS, AVERAGE_COLUMNS)]


def tract_rate_summary(policies: DataFrame) -> DataFrame:
    """Mean of each cleaned rate per (censusTract, FloodZoneType)."""
    return cleaned_rate_cohort(policies).groupBy(*GROUP_KEYS).agg(*_rate_means())


def tract_rate_window(policies: DataFrame) -> DataFrame:
    """Every cleaned cohort row with its group's four mean rates."""
    rows = cleaned_rate_cohort(policies).select("id", *GROUP_KEYS, *RATE_COLUMNS)
    means = rows.groupBy(*GROUP_KEYS).agg(*_rate_means())
    return rows.join(means, list(GROUP_KEYS), "inner").select(
        "id", *GROUP_KEYS, *RATE_COLUMNS, *AVERAGE_COLUMNS
    )


def monthly_counts(policies: DataFrame) -> DataFrame:
    return rate_cohort(policies).groupBy("Year", "Month").count().orderBy("Year", "Month")


def subsidy_counts(policies: DataFrame) -> DataFrame:
    return rate_cohort(policies).groupBy("subsidizedRateType").count().orderBy("subsidizedRateType")


def _coverage() -> list:
    return [
        F.count(F.lit(1)).alias("policy_rows"),
        F.sum("policyCount").cast("long").alias("policies"),
        F.sum("totalBuildingInsuranceCoverage").cast("long").alias("building_coverage"),
        F.sum("totalContentsInsuranceCoverage").cast("long").alias("contents_coverage"),
        F.count(F.when(F.col("totalContentsInsuranceCoverage") > 0, 1)).alias("contents_rows"),
    ]


def tract_coverage_counts(policies: DataFrame) -> DataFrame:
    return with_flood_zone_type(rate_cohort(policies)).groupBy(*GROUP_KEYS).agg(*_coverage())


def tract_coverage_by_year(policies: DataFrame) -> DataFrame:
    """The coverage counts of every April-to-March year."""
    rows = policies.where(_and([F.col("policyEffectiveDate").isNotNull(), *rate_filters(None)]))
    return with_flood_zone_type(rows).groupBy(april_year().alias("startYear"), *GROUP_KEYS).agg(*_coverage())


# Rates set to null on all-zero rows, by the name of the choice.
BLANKING_CHOICES = {"none": (), "building": RATE_COLUMNS[:2], "contents": RATE_COLUMNS[2:], "all": RATE_COLUMNS}


def tract_rate_blanking_choices(policies: DataFrame) -> DataFrame:
    """The tract rate summary under each choice of rates to blank, from one aggregation of both kinds of mean."""
    rows = with_flood_zone_type(rate_cohort(policies))
    blanked = blanked_rates()
    means = rows.groupBy(*GROUP_KEYS).agg(
        *[F.avg(F.col(c).cast("double")).alias(f"raw_{c}") for c in RATE_COLUMNS],
        *[F.avg(blanked[c].cast("double")).alias(f"blanked_{c}") for c in RATE_COLUMNS],
    )
    choices = [
        F.struct(
            F.lit(name).alias("blanked"),
            *[F.col(f"{'blanked' if c in chosen else 'raw'}_{c}").alias(a) for c, a in zip(RATE_COLUMNS, AVERAGE_COLUMNS)],
        )
        for name, chosen in BLANKING_CHOICES.items()
    ]
    exploded = means.select(*GROUP_KEYS, F.explode(F.array(*choices)).alias("choice"))
    return exploded.select("choice.blanked", *GROUP_KEYS, *[f"choice.{a}" for a in AVERAGE_COLUMNS])


def tract_rate_medians(policies: DataFrame) -> DataFrame:
    """Exact medians; ``median`` keeps a value-count map per group and merges partials."""
    names = [a.replace("Average", "Median") for a in AVERAGE_COLUMNS]
    return cleaned_rate_cohort(policies).groupBy(*GROUP_KEYS).agg(
        *[F.median(F.col(c).cast("double")).cast("double").alias(n) for c, n in zip(RATE_COLUMNS, names)]
    )


def tract_rate_quantiles_approx(policies: DataFrame, accuracy: int = 10000) -> DataFrame:
    """50th and 90th percentiles of the base rates from mergeable quantile sketches."""
    rows = cleaned_rate_cohort(policies)

    def q(col: str):
        return F.percentile_approx(F.col(col).cast("double"), [0.5, 0.9], accuracy)

    agg = rows.groupBy(*GROUP_KEYS).agg(q("basicBuildingRate").alias("bb"), q("basicContentsRate").alias("bc"))
    return agg.select(
        *GROUP_KEYS,
        F.col("bb")[0].alias("bb_p50"),
        F.col("bb")[1].alias("bb_p90"),
        F.col("bc")[0].alias("bc_p50"),
        F.col("bc")[1].alias("bc_p90"),
    )


def zero_rate_share_by_tract(policies: DataFrame) -> DataFrame:
    rows = rate_cohort(policies).withColumn("zero", all_zero_rates())
    agg = rows.groupBy("censusTract").agg(
        F.count(F.lit(1)).alias("rows"), F.count(F.when(F.col("zero"), 1)).alias("zero_rows")
    )
    return agg.withColumn("share", F.col("zero_rows") / F.col("rows"))


def state_rate_report(policies: DataFrame) -> DataFrame:
    rows = clean_rates(rate_cohort(policies))
    return rows.groupBy("propertyState").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("i_AllZeroRates") == 1, 1)).alias("zero_rows"),
        F.countDistinct("censusTract").alias("tracts"),
        *_rate_means(),
    )


def tract_rate_summary_by_year(policies: DataFrame) -> DataFrame:
    """The tract summary for every April-to-March year and state."""
    rows = policies.where(_and([F.col("policyEffectiveDate").isNotNull(), *rate_filters(None)]))
    rows = with_flood_zone_type(clean_rates(rows)).withColumn("startYear", april_year())
    return rows.groupBy("propertyState", "startYear", *GROUP_KEYS).agg(*_rate_means())


# Jobs over a folder of tables ------------------------------------------------


def run_rate_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    return rate_cohort(read_policies(spark, table(data_dir, "policies")))


def run_cleaned_rate_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    result = cleaned_rate_cohort(read_policies(spark, table(data_dir, "policies")))
    return write_parquet(result, output_path(spark, "cleaned_rate_cohort", data_dir))


def run_tract_rate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Policies to the tract summary table, replacing any earlier output."""
    result = tract_rate_summary(read_policies(spark, table(data_dir, "policies")))
    return write_parquet(result, output_path(spark, "tract_rate_summary", data_dir))


def run_tract_rate_window(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract_rate_window(read_policies(spark, table(data_dir, "policies")))


def run_monthly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_counts(read_policies(spark, table(data_dir, "policies")))


def run_subsidy_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return subsidy_counts(read_policies(spark, table(data_dir, "policies")))


def run_tract_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract_coverage_counts(read_policies(spark, table(data_dir, "policies")))


def run_tract_coverage_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract_coverage_by_year(read_policies(spark, table(data_dir, "policies")))


def run_tract_rate_blanking_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract_rate_blanking_choices(read_policies(spark, table(data_dir, "policies")))


def run_tract_rate_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract_rate_medians(read_policies(spark, table(data_dir, "policies")))


def run_tract_rate_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return tract_rate_quantiles_approx(read_policies(spark, table(data_dir, "policies")))


def run_zero_rate_share_by_tract(spark: SparkSession, data_dir: str) -> DataFrame:
    return zero_rate_share_by_tract(read_policies(spark, table(data_dir, "policies")))


def run_state_rate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    result = state_rate_report(read_policies(spark, table(data_dir, "policies")))
    return write_parquet(result, output_path(spark, "state_rate_report", data_dir))


def run_tract_rate_summary_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    result = tract_rate_summary_by_year(read_policies(spark, table(data_dir, "policies")))
    return write_parquet(
        result, output_path(spark, "tract_rate_summary_by_year", data_dir), partition_by=("propertyState", "startYear")
    )


# DuckDB SQL for the same results, written the way the original study states
# them (year/month predicates, window then distinct), used by the tests.

RATE_COHORT_SQL = """
SELECT *, CAST(year(policyEffectiveDate) AS INTEGER) AS Year, CAST(month(policyEffectiveDate) AS INTEGER) AS Month
FROM policies
WHERE year(policyEffectiveDate) >= 2021 AND year(policyEffectiveDate) <= 2022
  AND (month(policyEffectiveDate) > 3 OR year(policyEffectiveDate) > 2021)
  AND (month(policyEffectiveDate) < 4 OR year(policyEffectiveDate) < 2022)
  AND occupancyType IN (1, 11)
  AND rateMethod <> 'RatingEngine'
  AND censusTract <> ''
  AND ratedFloodZone <> ''
  AND subsidizedRateType IN ('N', 'P')
"""

_ZONE_SQL = """CASE
    WHEN regexp_full_match(ratedFloodZone, 'A(0[1-9]|[12][0-9]|30)') THEN 'A'
    WHEN regexp_full_match(ratedFloodZone, 'V(0[1-9]|[12][0-9]|30)') THEN 'V'
    WHEN ratedFloodZone = 'AHB' THEN 'AH'
    WHEN ratedFloodZone = 'AOB' THEN 'AO'
    ELSE ratedFloodZone END"""

_ZERO_SQL = """(basicBuildingRate = 0 AND additionalBuildingRate = 0
    AND basicContentsRate = 0 AND AdditionalContentsRate = 0)"""

CLEANED_RATE_COHORT_SQL = f"""
WITH c AS ({RATE_COHORT_SQL}),
f AS (SELECT *, CASE WHEN {_ZERO_SQL} THEN 1 ELSE 0 END AS i_AllZeroRates FROM c)
SELECT * REPLACE (
    CASE WHEN i_AllZeroRates = 1 THEN NULL ELSE basicBuildingRate END AS basicBuildingRate,
    CASE WHEN i_AllZeroRates = 1 THEN NULL ELSE additionalBuildingRate END AS additionalBuildingRate,
    CASE WHEN i_AllZeroRates = 1 THEN NULL ELSE basicContentsRate END AS basicContentsRate,
    CASE WHEN i_AllZeroRates = 1 THEN NULL ELSE AdditionalContentsRate END AS AdditionalContentsRate),
  {_ZONE_SQL} AS FloodZoneType
FROM f
"""

TRACT_RATE_WINDOW_SQL = f"""
SELECT id, censusTract, FloodZoneType,
  basicBuildingRate, additionalBuildingRate, basicContentsRate, AdditionalContentsRate,
  avg(CAST(basicBuildingRate AS DOUBLE)) OVER w AS AverageBasicBuildingRate,
  avg(CAST(additionalBuildingRate AS DOUBLE)) OVER w AS AverageAdditionalBuildingRate,
  avg(CAST(basicContentsRate AS DOUBLE)) OVER w AS AverageBasicContentsRate,
  avg(CAST(AdditionalContentsRate AS DOUBLE)) OVER w AS AverageAdditionalContentsRate
FROM ({CLEANED_RATE_COHORT_SQL})
WINDOW w AS (PARTITION BY censusTract, FloodZoneType)
"""

TRACT_RATE_SUMMARY_SQL = f"""
SELECT DISTINCT censusTract, FloodZoneType, AverageBasicBuildingRate, AverageAdditionalBuildingRate,
  AverageBasicContentsRate, AverageAdditionalContentsRate
FROM ({TRACT_RATE_WINDOW_SQL})
"""

MONTHLY_COUNTS_SQL = f"""
SELECT Year, Month, count(*) AS count FROM ({RATE_COHORT_SQL}) GROUP BY Year, Month ORDER BY Year, Month
"""

SUBSIDY_COUNTS_SQL = f"""
SELECT subsidizedRateType, count(*) AS count FROM ({RATE_COHORT_SQL})
GROUP BY subsidizedRateType ORDER BY subsidizedRateType
"""

TRACT_COVERAGE_COUNTS_SQL = f"""
SELECT censusTract, {_ZONE_SQL} AS FloodZoneType,
  count(*) AS policy_rows,
  CAST(sum(policyCount) AS BIGINT) AS policies,
  CAST(sum(totalBuildingInsuranceCoverage) AS BIGINT) AS building_coverage,
  CAST(sum(totalContentsInsuranceCoverage) AS BIGINT) AS contents_coverage,
  count(*) FILTER (WHERE totalContentsInsuranceCoverage > 0) AS contents_rows
FROM ({RATE_COHORT_SQL}) GROUP BY ALL
"""

TRACT_COVERAGE_BY_YEAR_SQL = f"""
SELECT CAST(year(policyEffectiveDate - INTERVAL 3 MONTH) AS INTEGER) AS startYear, censusTract, {_ZONE_SQL} AS FloodZoneType,
  count(*) AS policy_rows,
  CAST(sum(policyCount) AS BIGINT) AS policies,
  CAST(sum(totalBuildingInsuranceCoverage) AS BIGINT) AS building_coverage,
  CAST(sum(totalContentsInsuranceCoverage) AS BIGINT) AS contents_coverage,
  count(*) FILTER (WHERE totalContentsInsuranceCoverage > 0) AS contents_rows
FROM policies WHERE policyEffectiveDate IS NOT NULL AND occupancyType IN (1, 11) AND rateMethod <> 'RatingEngine'
  AND censusTract <> '' AND ratedFloodZone <> '' AND subsidizedRateType IN ('N', 'P') GROUP BY ALL
"""


def _blanking_sql(name: str, chosen: Sequence[str]) -> str:
    means = [
        f"avg(CASE WHEN {str(c in chosen).upper()} AND {_ZERO_SQL} THEN NULL ELSE CAST({c} AS DOUBLE) END) AS {a}"
        for c, a in zip(RATE_COLUMNS, AVERAGE_COLUMNS)
    ]
    return f"""SELECT '{name}' AS blanked, censusTract, {_ZONE_SQL} AS FloodZoneType, {", ".join(means)}
FROM ({RATE_COHORT_SQL}) GROUP BY ALL"""


TRACT_RATE_BLANKING_CHOICES_SQL = " UNION ALL ".join(_blanking_sql(*choice) for choice in BLANKING_CHOICES.items())

TRACT_RATE_MEDIANS_SQL = f"""
SELECT censusTract, FloodZoneType,
  median(CAST(basicBuildingRate AS DOUBLE)) AS MedianBasicBuildingRate,
  median(CAST(additionalBuildingRate AS DOUBLE)) AS MedianAdditionalBuildingRate,
  median(CAST(basicContentsRate AS DOUBLE)) AS MedianBasicContentsRate,
  median(CAST(AdditionalContentsRate AS DOUBLE)) AS MedianAdditionalContentsRate
FROM ({CLEANED_RATE_COHORT_SQL}) GROUP BY censusTract, FloodZoneType
"""

ZERO_RATE_SHARE_BY_TRACT_SQL = f"""
SELECT censusTract, count(*) AS rows, count(*) FILTER (WHERE {_ZERO_SQL}) AS zero_rows,
  (count(*) FILTER (WHERE {_ZERO_SQL}))::DOUBLE / count(*) AS share
FROM ({RATE_COHORT_SQL}) GROUP BY censusTract
"""

STATE_RATE_REPORT_SQL = f"""
SELECT propertyState, count(*) AS rows, count(*) FILTER (WHERE i_AllZeroRates = 1) AS zero_rows,
  count(DISTINCT censusTract) AS tracts,
  avg(CAST(basicBuildingRate AS DOUBLE)) AS AverageBasicBuildingRate,
  avg(CAST(additionalBuildingRate AS DOUBLE)) AS AverageAdditionalBuildingRate,
  avg(CAST(basicContentsRate AS DOUBLE)) AS AverageBasicContentsRate,
  avg(CAST(AdditionalContentsRate AS DOUBLE)) AS AverageAdditionalContentsRate
FROM ({CLEANED_RATE_COHORT_SQL}) GROUP BY propertyState
"""

TRACT_RATE_SUMMARY_BY_YEAR_SQL = f"""
WITH c AS (
  SELECT *, CAST(year(policyEffectiveDate) - CASE WHEN month(policyEffectiveDate) < 4 THEN 1 ELSE 0 END AS INTEGER)
      AS startYear,
    {_ZONE_SQL} AS FloodZoneType,
    CASE WHEN {_ZERO_SQL} THEN 1 ELSE 0 END AS z
  FROM policies
  WHERE policyEffectiveDate IS NOT NULL AND occupancyType IN (1, 11) AND rateMethod <> 'RatingEngine'
    AND censusTract <> '' AND ratedFloodZone <> '' AND subsidizedRateType IN ('N', 'P'))
SELECT propertyState, startYear, censusTract, FloodZoneType,
  avg(CASE WHEN z = 0 THEN CAST(basicBuildingRate AS DOUBLE) END) AS AverageBasicBuildingRate,
  avg(CASE WHEN z = 0 THEN CAST(additionalBuildingRate AS DOUBLE) END) AS AverageAdditionalBuildingRate,
  avg(CASE WHEN z = 0 THEN CAST(basicContentsRate AS DOUBLE) END) AS AverageBasicContentsRate,
  avg(CASE WHEN z = 0 THEN CAST(AdditionalContentsRate AS DOUBLE) END) AS AverageAdditionalContentsRate
FROM c GROUP BY ALL
"""
