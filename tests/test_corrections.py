import datetime as dt
import pathlib

import pytest

from floodlens.operators.versioned import compact_rows
from floodlens.plans import corrections as cr
from floodlens.plans import rate_study as rs
from floodlens.sources import UPDATE_SCHEMA, read_policies, read_policy_updates
from tests.compare import assert_same, duck


def _inputs(spark, data_dir):
    return read_policies(spark, f"{data_dir}/policies.parquet"), read_policy_updates(spark, f"{data_dir}/policy_updates.parquet")


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_latest_merge_and_log_match_sql(spark, data_root, which):
    d = f"{data_root}/{which}"
    policies, updates = _inputs(spark, d)
    con = duck(d)
    assert_same(cr.policy_update_latest(updates), con, cr.POLICY_UPDATE_LATEST_SQL)
    assert_same(cr.policy_update_merge(policies, updates), con, cr.POLICY_UPDATE_MERGE_SQL)
    assert_same(cr.merge_change_log(policies, updates), con, cr.MERGE_CHANGE_LOG_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_merge_into_stored_table_is_idempotent(spark, data_root, which, scratch_dir):
    d = f"{data_root}/{which}"
    policies, updates = _inputs(spark, d)
    path = f"{scratch_dir}/policies"
    cr.seed_policy_table(policies, path)
    cr.merge_into_table(path, updates)
    con = duck(d)
    assert_same(cr.read_policy_table(spark, path), con, cr.POLICY_UPDATE_MERGE_SQL)
    cr.merge_into_table(path, updates)
    assert_same(cr.read_policy_table(spark, path), con, cr.POLICY_UPDATE_MERGE_SQL)


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_summary_refresh_equals_recompute(spark, data_root, which):
    d = f"{data_root}/{which}"
    df = cr.run_tract_summary_after_updates(spark, d)
    assert_same(df, duck(d), cr.TRACT_SUMMARY_AFTER_UPDATES_SQL)


def test_late_older_change_loses(spark, scratch_dir):
    # Made-up feed: one policy, deleted by a later change and re-added by an older, late one.
    policies = spark.createDataFrame([("p1",)], "id string")
    from floodlens.sources import POLICY_SCHEMA

    full = policies.selectExpr(*[f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" if f.name != "id" else "id" for f in POLICY_SCHEMA.fields])
    path = f"{scratch_dir}/t"
    cr.seed_policy_table(full, path)
    t = dt.datetime(2024, 5, 1, 12)
    names = UPDATE_SCHEMA.fieldNames()

    def change(seq, when, kind):
        row = {n: None for n in names}
        row.update(updateSeq=seq, recordedAt=when, changeType=kind, id="p1")
        return tuple(row[n] for n in names)

    for late_or_not in (change(2, t, "DELETE"), change(1, t - dt.timedelta(days=3), "upsert")):
        cr.merge_into_table(path, spark.createDataFrame([late_or_not], UPDATE_SCHEMA))
    assert cr.read_policy_table(spark, path).count() == 0
    cr.compact_policy_table(spark, path, f"{path}-compact")
    cr.merge_into_table(f"{path}-compact", spark.createDataFrame([change(1, t - dt.timedelta(days=3), "upsert")], UPDATE_SCHEMA))
    assert cr.read_policy_table(spark, f"{path}-compact").count() == 0


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in pathlib.Path(folder).rglob("*.parquet")}


def test_merges_and_stops_leave_stored_files_alone(spark, odd_dir, scratch_dir):
    policies, updates = _inputs(spark, odd_dir)
    table, summary = f"{scratch_dir}/policies", f"{scratch_dir}/summary"
    cr.seed_policy_table(policies, table)
    cr.seed_summary(spark, table, summary)
    before = _files(scratch_dir)
    # As after a stop between the merge and the summary's refresh.
    cr.merge_into_table(table, updates)
    cr.seed_policy_table(policies.limit(0), table)
    cr.refresh_summary(spark, table, summary, updates)
    assert before.items() <= _files(scratch_dir).items()
    assert_same(cr.read_policy_table(spark, table), duck(odd_dir), cr.POLICY_UPDATE_MERGE_SQL)
    assert_same(cr.read_summary(spark, summary), duck(odd_dir), cr.TRACT_SUMMARY_AFTER_UPDATES_SQL)
    compact_rows(spark, summary, f"{summary}-compact", rs.SUMMARY_SCHEMA, rs.GROUP_KEYS)
    assert_same(cr.read_summary(spark, f"{summary}-compact"), duck(odd_dir), cr.TRACT_SUMMARY_AFTER_UPDATES_SQL)
