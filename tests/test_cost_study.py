import datetime as dt
import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from floodlens.functions.policy import capped_change_ratio
from floodlens.operators.histogram import equal_width_histogram
from floodlens.plans import cost_study as cs
from floodlens.sources import POLICY_SCHEMA, read_policies
from tests.compare import assert_same, duck

CASES = [
    ("renewal_cohort", lambda p: cs.renewal_cohort(p, ["FL"]), cs.RENEWAL_COHORT_SQL),
    ("renewal_cohort_strict", lambda p: cs.renewal_cohort(p, ["FL"], strict=True), cs.RENEWAL_COHORT_STRICT_SQL),
    ("cost_change_year_1", cs.cost_change_year_1, cs.COST_CHANGE_YEAR_1_SQL),
    ("cost_change_all_years", cs.cost_change_all_years, cs.COST_CHANGE_ALL_YEARS_SQL),
    ("cost_change_histogram", cs.cost_change_histogram, cs.COST_CHANGE_HISTOGRAM_SQL),
    ("cost_change_histogram_all_states", cs.cost_change_histogram_all_states, cs.COST_CHANGE_HISTOGRAM_ALL_STATES_SQL),
    ("renewal_match_rates", cs.renewal_match_rates, cs.RENEWAL_MATCH_RATES_SQL),
    ("cost_change_state_report", cs.cost_change_state_report, cs.COST_CHANGE_STATE_REPORT_SQL),
    ("cost_change_by_occupancy", cs.cost_change_by_occupancy, cs.COST_CHANGE_BY_OCCUPANCY_SQL),
    ("cost_change_baseline", cs.cost_change_baseline, cs.COST_CHANGE_BASELINE_SQL),
    ("tract_cost_change_summary", cs.tract_cost_change_summary, cs.TRACT_COST_CHANGE_SUMMARY_SQL),
    ("cost_change_by_zone", cs.cost_change_by_zone, cs.COST_CHANGE_BY_ZONE_SQL),
    ("top_tracts_by_cost_increase", cs.top_tracts_by_cost_increase, cs.TOP_TRACTS_BY_COST_INCREASE_SQL),
]


@pytest.mark.parametrize("name,fn,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, fn, sql, which):
    data_dir = f"{data_root}/{which}"
    df = fn(read_policies(spark, f"{data_dir}/policies.parquet"))
    assert_same(df, duck(data_dir), sql)


def test_capped_ratio_cases(spark):
    cases = [
        (1000, 1100, 0.1),
        (1000, 900, -0.1),
        (100, 300, 2.0),
        (100, 301, 2.0),
        (-100, 50, -1.5),
        (0, 50, 2.0),
        (0, 0, 2.0),
        (0, -5, float("-inf")),
        (None, 10, None),
        (0, None, None),
    ]
    df = spark.createDataFrame([(o, n) for o, n, _ in cases], "o bigint, n bigint")
    got = [r[0] for r in df.select(capped_change_ratio(F.col("o"), F.col("n"))).collect()]
    for (_, _, want), g in zip(cases, got):
        assert (g is None and want is None) or math.isclose(g, want) or g == want


def _policy(id_, state, tract, nb, eff, cost):
    row = {n: None for n in POLICY_SCHEMA.fieldNames()}
    row.update(id=id_, propertyState=state, censusTract=tract, originalNBDate=nb, policyEffectiveDate=eff,
               policyCost=cost, occupancyType=1, ratedFloodZone="AE")
    return tuple(row[n] for n in POLICY_SCHEMA.fieldNames())


def test_join_fans_out_and_nulls_do_not_match(spark):
    nb = dt.date(2019, 6, 1)
    y0, y1 = dt.date(2021, 6, 1), dt.date(2022, 6, 1)
    rows = [
        _policy("a", "FL", "12000000001", nb, y0, 100),
        _policy("b", "FL", "12000000001", nb, y0, 200),
        _policy("c", "FL", "12000000001", nb, y1, 110),
        _policy("d", "FL", "12000000001", nb, y1, 120),
        _policy("e", "FL", "12000000001", nb, y1, 130),
        _policy("f", "FL", "12000000002", nb, y1, 130),
        _policy("g", "FL", "12000000003", None, y0, 130),
        _policy("h", "FL", "12000000003", None, y1, 130),
    ]
    df = spark.createDataFrame(rows, POLICY_SCHEMA)
    assert cs.cost_change_year_1(df).count() == 6
    report = cs.cost_change_state_report(df).where("policy_year = 1").collect()[0]
    assert report.pairs == 6 and report.ratios == 6


def _numpy_counts(values, bins):
    return np.histogram(np.asarray(values, dtype=float), bins=bins)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.floats(min_value=-5, max_value=5, allow_nan=False), min_size=0, max_size=60), st.integers(1, 12))
def test_histogram_matches_numpy(spark, values, bins):
    df = spark.createDataFrame([(1, v) for v in values] or [(2, 0.0)], "g int, x double")
    if not values:
        df = df.where("g = 1")
    domain = spark.createDataFrame([(1,)], "g int")
    out = equal_width_histogram(df, ["g"], "x", bins, domain=domain).orderBy("bin").collect()
    counts, edges = _numpy_counts(values, bins) if values else (np.zeros(bins), np.linspace(0, 1, bins + 1))
    assert [r["count"] for r in out] == [int(c) for c in counts]
    assert np.allclose([r.bin_lo for r in out], edges[:-1]) and np.allclose([r.bin_hi for r in out], edges[1:])


def test_histogram_grid_edges(spark):
    values = [round(-1 + i / 100, 2) for i in range(301)]
    df = spark.createDataFrame([(1, v) for v in values], "g int, x double")
    out = equal_width_histogram(df, ["g"], "x", 100).orderBy("bin").collect()
    counts, _ = _numpy_counts(values, 100)
    assert [r["count"] for r in out] == [int(c) for c in counts]


def test_quantiles_within_rank_error(spark, sf001):
    policies = read_policies(spark, f"{sf001}/policies.parquet")
    got = {(r.propertyState, r.policy_year): r for r in cs.cost_change_quantiles_approx(policies).collect()}
    pairs = cs.cost_change_all_years(policies).where("change_ratio IS NOT NULL AND abs(change_ratio) != double('inf')")
    groups: dict = {}
    for r in pairs.select("propertyState", "policy_year", "change_ratio").collect():
        groups.setdefault((r[0], r[1]), []).append(r[2])
    assert set(groups) == set(got)
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].ratios == n
        for q, name in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(values) if v == got[key][name]]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= 0.01 * n + 1
