import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from floodlens.plans import policy_profiles as pp
from floodlens.sources import POLICY_SCHEMA, read_policies
from tests.compare import assert_same, duck

CASES = [
    ("flood_zone_types", pp.flood_zone_types, pp.FLOOD_ZONE_TYPES_SQL),
    ("zero_rate_cleanup", pp.zero_rate_cleanup, pp.ZERO_RATE_CLEANUP_SQL),
    ("policy_year_assignment", pp.policy_year_assignment, pp.POLICY_YEAR_ASSIGNMENT_SQL),
    ("state_monthly_counts", pp.state_monthly_counts, pp.STATE_MONTHLY_COUNTS_SQL),
    ("zone_mix_by_state", pp.zone_mix_by_state, pp.ZONE_MIX_BY_STATE_SQL),
    ("rate_method_mix", pp.rate_method_mix, pp.RATE_METHOD_MIX_SQL),
    ("zone_code_inventory", pp.zone_code_inventory, pp.ZONE_CODE_INVENTORY_SQL),
    ("distinct_tracts_per_state", pp.distinct_tracts_per_state, pp.DISTINCT_TRACTS_PER_STATE_SQL),
    ("top_tracts_by_policies", pp.top_tracts_by_policies, pp.TOP_TRACTS_BY_POLICIES_SQL),
    ("policy_ingest_validation", pp.policy_ingest_validation, pp.POLICY_INGEST_VALIDATION_SQL),
    ("policy_distinct_rows", pp.policy_distinct_rows, pp.POLICY_DISTINCT_ROWS_SQL),
    ("state_cost_trend", pp.state_cost_trend, pp.STATE_COST_TREND_SQL),
    ("policy_column_profile", pp.policy_column_profile, pp.POLICY_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, fn, sql, which):
    data_dir = f"{data_root}/{which}"
    df = fn(read_policies(spark, f"{data_dir}/policies.parquet"))
    assert_same(df, duck(data_dir), sql)


def test_policy_years_are_fixed_blocks(spark):
    dates = {
        dt.date(2021, 2, 28): -1,
        dt.date(2021, 3, 1): 0,
        dt.date(2022, 2, 28): 0,
        dt.date(2022, 3, 1): 1,
        dt.date(2024, 2, 28): 2,
        dt.date(2024, 2, 29): 3,
        dt.date(2025, 2, 28): 4,
    }
    df = spark.createDataFrame([(str(i), d) for i, d in enumerate(dates)], "id string, policyEffectiveDate date")
    got = {r.policyEffectiveDate: r.YearsSinceMarch2021 for r in pp.policy_year_assignment(df).collect()}
    assert got == dates


def test_distinct_tracts_approx_within_bound(spark, odd_dir):
    policies = read_policies(spark, f"{odd_dir}/policies.parquet")
    exact = {r[0]: r[1] for r in pp.distinct_tracts_per_state(policies).collect()}
    approx = {r[0]: r[1] for r in pp.distinct_tracts_per_state_approx(policies).collect()}
    assert set(exact) == set(approx)
    for state, n in exact.items():
        assert abs(approx[state] - n) <= max(0.05 * n, 1 if n < 20 else 0)


def test_sample_is_stable_and_near_fraction(spark, sf001):
    policies = read_policies(spark, f"{sf001}/policies.parquet")
    a = pp.stratified_policy_sample(policies, 0.01, seed=7)
    b = pp.stratified_policy_sample(policies.repartition(5), 0.01, seed=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    kept = {r[0]: r[1] for r in a.groupBy("propertyState").count().collect()}
    for r in policies.groupBy("propertyState").count().collect():
        n = r["count"]
        assert abs(kept.get(r.propertyState, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_sample_keeps_equal_rows_independently(spark, scratch_dir):
    spark.range(20000).select(F.lit("TX").alias("propertyState")).write.parquet(f"{scratch_dir}/copies")
    kept = pp.stratified_policy_sample(spark.read.parquet(f"{scratch_dir}/copies"), 0.01).count()
    assert abs(kept - 200) <= 4 * math.sqrt(200) + 2


def test_profile_blanks_count_unicode_space(spark):
    # Made-up values: a tab, a no-break space, an empty string and a real code.
    names = POLICY_SCHEMA.fieldNames()
    vals = ["\t", " ", "", "12086000100", None]
    rows = [tuple(v if n == "censusTract" else (str(i) if n == "id" else None) for n in names) for i, v in enumerate(vals)]
    df = spark.createDataFrame(rows, POLICY_SCHEMA)
    prof = {r.column_name: r for r in pp.policy_column_profile(df).collect()}
    assert prof["censusTract"].blanks == 3 and prof["censusTract"].nulls == 1
    assert prof["censusTract"].distinct_values == 4
    assert prof["latitude"].blanks is None and prof["latitude"].nulls == 5


def test_ingest_job_splits_clean_and_quarantine(spark, sf0001):
    out = pp.run_policy_ingest_validation(spark, sf0001)
    total = read_policies(spark, f"{sf0001}/policies.parquet").count()
    assert out.count() == total
    bad = out.where(~F.col("valid"))
    assert bad.where(F.size("reasons") == 0).count() == 0
