import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from floodlens.functions.policy import flood_zone_type
from floodlens.plans import rate_study as rs
from floodlens.sources import POLICY_SCHEMA, read_policies
from tests.compare import assert_same, duck, plan_text

CASES = [
    ("tract_rate_summary", rs.tract_rate_summary, rs.TRACT_RATE_SUMMARY_SQL),
    ("rate_cohort", rs.rate_cohort, rs.RATE_COHORT_SQL),
    ("tract_rate_window", rs.tract_rate_window, rs.TRACT_RATE_WINDOW_SQL),
    ("monthly_counts", rs.monthly_counts, rs.MONTHLY_COUNTS_SQL),
    ("subsidy_counts", rs.subsidy_counts, rs.SUBSIDY_COUNTS_SQL),
    ("tract_coverage_counts", rs.tract_coverage_counts, rs.TRACT_COVERAGE_COUNTS_SQL),
    ("tract_rate_medians", rs.tract_rate_medians, rs.TRACT_RATE_MEDIANS_SQL),
    ("zero_rate_share_by_tract", rs.zero_rate_share_by_tract, rs.ZERO_RATE_SHARE_BY_TRACT_SQL),
    ("state_rate_report", rs.state_rate_report, rs.STATE_RATE_REPORT_SQL),
    ("tract_rate_summary_by_year", rs.tract_rate_summary_by_year, rs.TRACT_RATE_SUMMARY_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, fn, sql, which):
    data_dir = f"{data_root}/{which}"
    df = fn(read_policies(spark, f"{data_dir}/policies.parquet"))
    assert_same(df, duck(data_dir), sql)


def test_cleaned_cohort_matches_sql(spark, odd_dir):
    df = rs.cleaned_rate_cohort(read_policies(spark, f"{odd_dir}/policies.parquet"))
    assert_same(df, duck(odd_dir), rs.CLEANED_RATE_COHORT_SQL)


def _policy_rows(spark, rows):
    """Build policy rows from a few named values; the rest stay null."""
    names = POLICY_SCHEMA.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, POLICY_SCHEMA)


def test_zone_recode_is_exact(spark):
    codes = ["A01", "A30", "V01", "V30", "AHB", "AOB", "A00", "A1", "A31", "A99", "AE", "VE", "X", "a01", "AE ", "A", "", None]
    df = spark.createDataFrame([(c,) for c in codes], "ratedFloodZone string")
    got = dict(df.select("ratedFloodZone", flood_zone_type().alias("t")).collect())
    assert got["A01"] == "A" and got["A30"] == "A" and got["V01"] == "V" and got["V30"] == "V"
    assert got["AHB"] == "AH" and got["AOB"] == "AO"
    for same in ["A00", "A1", "A31", "A99", "AE", "VE", "X", "a01", "AE ", "A", ""]:
        assert got[same] == same
    assert got[None] is None


def test_window_edges_and_zero_flags(spark):
    base = dict(occupancyType=1, rateMethod="1", censusTract="12086000100", ratedFloodZone="AE", subsidizedRateType="N")
    z = Decimal("0.000")
    rows = [
        dict(base, id="before", policyEffectiveDate=dt.date(2021, 3, 31)),
        dict(base, id="first", policyEffectiveDate=dt.date(2021, 4, 1), basicBuildingRate=z, additionalBuildingRate=z,
             basicContentsRate=z, AdditionalContentsRate=z),
        dict(base, id="last", policyEffectiveDate=dt.date(2022, 3, 31), basicBuildingRate=z, additionalBuildingRate=z,
             basicContentsRate=z, AdditionalContentsRate=None),
        dict(base, id="after", policyEffectiveDate=dt.date(2022, 4, 1)),
        dict(base, id="nullmethod", policyEffectiveDate=dt.date(2021, 5, 1), rateMethod=None),
        dict(base, id="blanktract", policyEffectiveDate=dt.date(2021, 5, 1), censusTract=" "),
    ]
    out = {r["id"]: r for r in rs.cleaned_rate_cohort(_policy_rows(spark, rows)).collect()}
    assert set(out) == {"first", "last", "blanktract"}
    assert out["first"]["i_AllZeroRates"] == 1 and out["first"]["basicBuildingRate"] is None
    assert out["last"]["i_AllZeroRates"] == 0 and out["last"]["basicBuildingRate"] == z


def test_summary_plan_has_one_shuffle_and_pushed_dates(spark, sf001):
    df = rs.tract_rate_summary(read_policies(spark, f"{sf001}/policies.parquet"))
    plan = plan_text(df)
    assert plan.count("Exchange (") == 1
    assert "PushedFilters" in plan and "GreaterThanOrEqual(policyEffectiveDate" in plan
    assert "Python" not in plan


def test_summary_job_writes_table(spark, sf0001):
    first = rs.run_tract_rate_summary(spark, sf0001).count()
    again = rs.run_tract_rate_summary(spark, sf0001).count()
    assert first == again > 0


def test_quantiles_within_rank_error(spark, sf001):
    df = rs.tract_rate_quantiles_approx(read_policies(spark, f"{sf001}/policies.parquet"))
    got = {(r[0], r[1]): r for r in df.collect()}
    rows = rs.cleaned_rate_cohort(read_policies(spark, f"{sf001}/policies.parquet")).select(
        "censusTract", "FloodZoneType", F.col("basicBuildingRate").cast("double").alias("v")
    )
    groups: dict = {}
    for r in rows.collect():
        if r.v is not None:
            groups.setdefault((r.censusTract, r.FloodZoneType), []).append(r.v)
    assert set(groups) <= set(got)
    import math

    for key, values in groups.items():
        values.sort()
        n = len(values)
        for q, idx in ((0.5, 2), (0.9, 3)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][idx]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
