"""Whole-table views of the policy records: recodes, counts, mixes, profiles,
validation, de-duplication and sampling, checked before each national run.

All counts aggregate partially before their one shuffle. Shares divide by a
per-state total computed over the already aggregated rows, which are few.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlens.config import output_path, table
from floodlens.functions.policy import (
    POLICY_YEAR_ANCHOR,
    all_zero_flag,
    blanked_rates,
    days_since_anchor,
    flood_zone_type,
    policy_year,
)
from floodlens.sinks import write_parquet
from floodlens.sources import POLICY_SCHEMA, read_policies

# A value made only of Unicode white space (as Python's str.isspace() sees it),
# as a Java regex.
BLANK_PATTERN = r"(?U)^[\s\x1c-\x1f]*$"

# Names of the ingest checks, in report order.
INGEST_CHECKS = ("missing_effective_date", "bad_tract", "missing_zone", "missing_state")


def flood_zone_types(policies: DataFrame) -> DataFrame:
    return policies.select("id", "ratedFloodZone", flood_zone_type().alias("FloodZoneType"))


def zero_rate_cleanup(policies: DataFrame) -> DataFrame:
    flagged = policies.withColumn("i_AllZeroRates", all_zero_flag())
    return flagged.withColumns(blanked_rates(F.col("i_AllZeroRates")))


def policy_year_assignment(policies: DataFrame) -> DataFrame:
    return policies.select(
        "id", "policyEffectiveDate", days_since_anchor().alias("DaysSinceMarch2021"), policy_year().alias("YearsSinceMarch2021")
    )


def state_monthly_counts(policies: DataFrame) -> DataFrame:
    return policies.groupBy(
        "propertyState",
        F.year("policyEffectiveDate").cast("int").alias("Year"),
        F.month("policyEffectiveDate").cast("int").alias("Month"),
    ).count()


def _share_within(df: DataFrame, by: str, count_col: str = "rows") -> DataFrame:
    # The window runs over aggregated rows (one per group), never raw policies.
    total = F.sum(count_col).over(Window.partitionBy(by))
    return df.withColumn("share", F.col(count_col) / total)


def zone_mix_by_state(policies: DataFrame) -> DataFrame:
    counts = policies.groupBy("propertyState", flood_zone_type().alias("FloodZoneType")).agg(F.count(F.lit(1)).alias("rows"))
    return _share_within(counts, "propertyState")


def rate_method_mix(policies: DataFrame) -> DataFrame:
    counts = policies.groupBy(F.year("policyEffectiveDate").cast("int").alias("Year"), "rateMethod").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return _share_within(counts, "Year")


def zone_code_inventory(policies: DataFrame) -> DataFrame:
    counts = policies.groupBy("ratedFloodZone").agg(F.count(F.lit(1)).alias("rows"))
    zone = flood_zone_type("ratedFloodZone")
    return counts.select(
        "ratedFloodZone", "rows", zone.alias("FloodZoneType"), F.coalesce(zone != F.col("ratedFloodZone"), F.lit(False)).alias("recoded")
    )


def _valid_tract() -> F.Column:
    return F.when(F.col("censusTract") != "", F.col("censusTract"))


def distinct_tracts_per_state(policies: DataFrame) -> DataFrame:
    return (
        policies.where(F.col("propertyState").isNotNull())
        .groupBy("propertyState")
        .agg(F.countDistinct(_valid_tract()).alias("tracts"), F.count(F.lit(1)).alias("policy_rows"))
    )


def distinct_tracts_per_state_approx(policies: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ sketches merged across tasks; 1% relative standard deviation."""
    return (
        policies.where(F.col("propertyState").isNotNull())
        .groupBy("propertyState")
        .agg(F.approx_count_distinct(_valid_tract(), rsd).alias("tracts_approx"))
    )


def top_tracts_by_policies(policies: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tracts per state; Spark limits each window group before its shuffle."""
    counts = (
        policies.where(F.col("propertyState").isNotNull() & (F.col("censusTract") != ""))
        .groupBy("propertyState", "censusTract")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    order = Window.partitionBy("propertyState").orderBy(F.desc("rows"), F.asc("censusTract"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("propertyState", "rank", "censusTract", "rows")


def stratified_policy_sample(policies: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample, the same ``fraction`` in every state.

    The keep decision hashes the row's file and its place there with the seed, so it
    does not depend on how files are split into tasks, and equal rows are kept
    independently. ``policies`` must come from files.
    """
    bits = 1 << 53
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("_metadata.file_path"), F.col("_metadata.row_index")), F.lit(bits)) / F.lit(float(bits))
    return policies.where(u < fraction)


def _as_profile_value(field: T.StructField) -> F.Column:
    c = F.col(field.name)
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = F.when(c == 0, F.lit(0.0)).otherwise(c)  # -0.0 and 0.0 are one value
    return c.cast("string")


def policy_column_profile(policies: DataFrame) -> DataFrame:
    """Nulls, blanks and exact distinct values of every column in one pass.

    Columns are unpivoted to (column_name, value) so one aggregation profiles all
    of them; the distinct count aggregates (column, value) pairs map-side first.
    """
    fields = policies.schema.fields
    string_cols = {f.name for f in fields if isinstance(f.dataType, T.StringType)}
    stacked = policies.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        _as_profile_value(f).alias("value"),
                        F.lit(f.name in string_cols).alias("is_string"),
                    )
                    for f in fields
                ]
            )
        ).alias("c")
    ).select("c.*")
    blank = F.col("value").rlike(BLANK_PATTERN)
    agg = stacked.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.when(F.first("is_string"), F.count(F.when(blank, 1))).cast("long").alias("blanks"),
        F.countDistinct("value").alias("distinct_values"),
    )
    return agg


def ingest_checks(policies: DataFrame) -> DataFrame:
    """Each row with ``valid`` and the names of the checks it fails, in order."""
    failed = {
        "missing_effective_date": F.col("policyEffectiveDate").isNull(),
        "bad_tract": F.col("censusTract").isNull() | ~F.col("censusTract").rlike(r"^[0-9]{11}\z"),
        "missing_zone": F.col("ratedFloodZone").isNull() | (F.col("ratedFloodZone") == ""),
        "missing_state": F.col("propertyState").isNull(),
    }
    reasons = F.filter(F.array(*[F.when(failed[n], F.lit(n)) for n in INGEST_CHECKS]), lambda x: x.isNotNull())
    return policies.withColumn("reasons", reasons).withColumn("valid", F.size("reasons") == 0)


def policy_ingest_validation(policies: DataFrame) -> DataFrame:
    return ingest_checks(policies).select("id", "valid", "reasons")


def policy_distinct_rows(policies: DataFrame) -> DataFrame:
    return policies.distinct()


def state_cost_trend(policies: DataFrame, anchor: dt.date = POLICY_YEAR_ANCHOR) -> DataFrame:
    rows = policies.where((F.col("policyEffectiveDate") >= F.lit(anchor)) & F.col("propertyState").isNotNull())
    agg = rows.groupBy("propertyState", policy_year().alias("policy_year")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("policyCost").alias("cost_rows"),
        F.sum("policyCost").cast("long").alias("total_cost"),
    )
    return agg.withColumn("mean_cost", (F.col("total_cost") / F.col("cost_rows")).cast("double"))


# Jobs over a folder of tables ------------------------------------------------


def _policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_policies(spark, table(data_dir, "policies"))


def run_flood_zone_types(spark, data_dir):
    return flood_zone_types(_policies(spark, data_dir))


def run_zero_rate_cleanup(spark, data_dir):
    return zero_rate_cleanup(_policies(spark, data_dir))


def run_policy_year_assignment(spark, data_dir):
    return policy_year_assignment(_policies(spark, data_dir))


def run_state_monthly_counts(spark, data_dir):
    return state_monthly_counts(_policies(spark, data_dir))


def run_zone_mix_by_state(spark, data_dir):
    return zone_mix_by_state(_policies(spark, data_dir))


def run_rate_method_mix(spark, data_dir):
    return rate_method_mix(_policies(spark, data_dir))


def run_zone_code_inventory(spark, data_dir):
    return zone_code_inventory(_policies(spark, data_dir))


def run_distinct_tracts_per_state(spark, data_dir):
    return distinct_tracts_per_state(_policies(spark, data_dir))


def run_distinct_tracts_per_state_approx(spark, data_dir):
    return distinct_tracts_per_state_approx(_policies(spark, data_dir))


def run_top_tracts_by_policies(spark, data_dir):
    return top_tracts_by_policies(_policies(spark, data_dir))


def run_stratified_policy_sample(spark, data_dir, fraction: float = 0.01, seed: int = 42):
    return stratified_policy_sample(_policies(spark, data_dir), fraction, seed)


def run_policy_column_profile(spark, data_dir):
    return policy_column_profile(_policies(spark, data_dir))


def run_policy_ingest_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate with the declared schema; one write yields both tables.

    The output is partitioned by ``valid``: ``valid=true`` is the clean table and
    ``valid=false`` the quarantine, each row with its failing checks.
    """
    checked = ingest_checks(read_policies(spark, table(data_dir, "policies"), schema=POLICY_SCHEMA))
    written = write_parquet(checked, output_path(spark, "policy_ingest_validation", data_dir), partition_by=("valid",))
    return written.select("id", "valid", "reasons")


def run_policy_distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    result = policy_distinct_rows(_policies(spark, data_dir))
    return write_parquet(result, output_path(spark, "policy_distinct_rows", data_dir))


def run_state_cost_trend(spark, data_dir):
    return state_cost_trend(_policies(spark, data_dir))


# DuckDB SQL for the same results, used by the tests.

_ZONE_SQL = """CASE
    WHEN regexp_full_match(ratedFloodZone, 'A(0[1-9]|[12][0-9]|30)') THEN 'A'
    WHEN regexp_full_match(ratedFloodZone, 'V(0[1-9]|[12][0-9]|30)') THEN 'V'
    WHEN ratedFloodZone = 'AHB' THEN 'AH'
    WHEN ratedFloodZone = 'AOB' THEN 'AO'
    ELSE ratedFloodZone END"""

FLOOD_ZONE_TYPES_SQL = f"SELECT id, ratedFloodZone, {_ZONE_SQL} AS FloodZoneType FROM policies"

ZERO_RATE_CLEANUP_SQL = """
WITH f AS (SELECT *, CASE WHEN basicBuildingRate = 0 AND additionalBuildingRate = 0 AND basicContentsRate = 0
    AND AdditionalContentsRate = 0 THEN 1 ELSE 0 END AS i_AllZeroRates FROM policies)
SELECT * REPLACE (
    CASE WHEN i_AllZeroRates = 1 THEN NULL ELSE basicBuildingRate END AS basicBuildingRate,
    CASE WHEN i_AllZeroRates = 1 THEN NULL ELSE additionalBuildingRate END AS additionalBuildingRate,
    CASE WHEN i_AllZeroRates = 1 THEN NULL ELSE basicContentsRate END AS basicContentsRate,
    CASE WHEN i_AllZeroRates = 1 THEN NULL ELSE AdditionalContentsRate END AS AdditionalContentsRate)
FROM f
"""

POLICY_YEAR_ASSIGNMENT_SQL = """
SELECT id, policyEffectiveDate,
  CAST(policyEffectiveDate - DATE '2021-03-01' AS BIGINT) AS DaysSinceMarch2021,
  CAST(floor((policyEffectiveDate - DATE '2021-03-01') / 365) AS INTEGER) AS YearsSinceMarch2021
FROM policies
"""

STATE_MONTHLY_COUNTS_SQL = """
SELECT propertyState, CAST(year(policyEffectiveDate) AS INTEGER) AS Year,
  CAST(month(policyEffectiveDate) AS INTEGER) AS Month, count(*) AS count
FROM policies GROUP BY ALL
"""

ZONE_MIX_BY_STATE_SQL = f"""
SELECT propertyState, FloodZoneType, rows, rows / sum(rows) OVER (PARTITION BY propertyState) AS share
FROM (SELECT propertyState, {_ZONE_SQL} AS FloodZoneType, count(*) AS rows FROM policies GROUP BY ALL)
"""

RATE_METHOD_MIX_SQL = """
SELECT Year, rateMethod, rows, rows / sum(rows) OVER (PARTITION BY Year) AS share
FROM (SELECT CAST(year(policyEffectiveDate) AS INTEGER) AS Year, rateMethod, count(*) AS rows FROM policies GROUP BY ALL)
"""

ZONE_CODE_INVENTORY_SQL = f"""
SELECT ratedFloodZone, count(*) AS rows, {_ZONE_SQL} AS FloodZoneType,
  coalesce({_ZONE_SQL} <> ratedFloodZone, false) AS recoded
FROM policies GROUP BY ratedFloodZone
"""

DISTINCT_TRACTS_PER_STATE_SQL = """
SELECT propertyState, count(DISTINCT CASE WHEN censusTract <> '' THEN censusTract END) AS tracts,
  count(*) AS policy_rows
FROM policies WHERE propertyState IS NOT NULL GROUP BY propertyState
"""

TOP_TRACTS_BY_POLICIES_SQL = """
SELECT propertyState, CAST(rank AS INTEGER) AS rank, censusTract, rows FROM (
  SELECT propertyState, censusTract, rows,
    row_number() OVER (PARTITION BY propertyState ORDER BY rows DESC, censusTract ASC) AS rank
  FROM (SELECT propertyState, censusTract, count(*) AS rows FROM policies
        WHERE propertyState IS NOT NULL AND censusTract <> '' GROUP BY ALL))
WHERE rank <= 10
"""

POLICY_INGEST_VALIDATION_SQL = """
SELECT id, len(r) = 0 AS valid, r AS reasons FROM (
  SELECT id, list_filter([
      CASE WHEN policyEffectiveDate IS NULL THEN 'missing_effective_date' END,
      CASE WHEN censusTract IS NULL OR NOT regexp_full_match(censusTract, '[0-9]{11}') THEN 'bad_tract' END,
      CASE WHEN ratedFloodZone IS NULL OR ratedFloodZone = '' THEN 'missing_zone' END,
      CASE WHEN propertyState IS NULL THEN 'missing_state' END], lambda x: x IS NOT NULL) AS r
  FROM policies)
"""

POLICY_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM policies"

STATE_COST_TREND_SQL = """
SELECT propertyState, CAST(floor((policyEffectiveDate - DATE '2021-03-01') / 365) AS INTEGER) AS policy_year,
  count(*) AS rows, count(policyCost) AS cost_rows, CAST(sum(policyCost) AS BIGINT) AS total_cost,
  CAST(sum(policyCost) AS DOUBLE) / count(policyCost) AS mean_cost
FROM policies
WHERE policyEffectiveDate >= DATE '2021-03-01' AND propertyState IS NOT NULL
GROUP BY ALL
"""

# DuckDB's RE2 \s is ASCII only, so the Unicode white space is spelled out.
_BLANK_RE = "[\\s\\x0b\\x1c-\\x1f\\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]*"


def _profile_sql(field: T.StructField) -> str:
    name = field.name
    if isinstance(field.dataType, T.StringType):
        blanks = f"count(*) FILTER (WHERE regexp_full_match(\"{name}\", '{_BLANK_RE}'))"
    else:
        blanks = "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{name}' AS column_name, count(*) AS rows, count(*) - count(\"{name}\") AS nulls, "
        f"{blanks} AS blanks, count(DISTINCT \"{name}\") AS distinct_values FROM policies"
    )


POLICY_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(f) for f in POLICY_SCHEMA.fields)
