"""Applying the correction feed to the policy table.

The change that counts for an id is the one with the latest ``recordedAt``,
ties broken by the larger ``updateSeq``; repeated deliveries are identical rows,
so they cannot change the winner and need no separate de-duplication pass. The
winner is a ``max_by`` aggregate, merged partially before its shuffle.

The stored policy table is a folder with two parts: ``base``, the policies as
published, and ``changes``, the winning changes of every feed merged so far.
Merging appends to ``changes`` alone, so a small feed costs a small write and a
stop in between loses no policy. Reading joins the base with the winners among
the stored changes; adaptive execution broadcasts them when their measured size
allows. Late or repeated changes need no care: they win or lose by the same rule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from floodlens.config import output_path, table
from floodlens.operators.versioned import append_rows, current_rows, is_written, next_version, read_or_empty
from floodlens.plans.cohorts import cleaned_rate_cohort
from floodlens.plans.rate_study import GROUP_KEYS, SUMMARY_SCHEMA, TRACT_RATE_SUMMARY_SQL, tract_rate_summary
from floodlens.sources import POLICY_COLUMNS, POLICY_SCHEMA, UPDATE_SCHEMA, read_policies, read_policy_updates

CHANGE_KEYS = ("id", "recordedAt", "updateSeq")


def latest_changes(updates: DataFrame) -> DataFrame:
    """One row per id: the winning change, ``changeType`` lower-cased."""
    cols = ["updateSeq", "recordedAt", "changeType", *POLICY_COLUMNS]
    winner = F.max_by(F.struct(*cols), F.struct("recordedAt", "updateSeq")).alias("w")
    latest = updates.groupBy("id").agg(winner).select("w.*")
    return latest.withColumn("changeType", F.lower("changeType"))


def policy_update_latest(updates: DataFrame) -> DataFrame:
    return latest_changes(updates).select("id", "updateSeq", "recordedAt", "changeType")


def apply_changes(policies: DataFrame, changes: DataFrame) -> DataFrame:
    """Policies with the winning ``changes`` applied (upserts replace or add, deletes remove)."""
    kept = policies.select(*POLICY_COLUMNS).join(changes.select("id"), "id", "left_anti")
    upserts = changes.where(F.col("changeType") == "upsert").select(*POLICY_COLUMNS)
    return kept.unionByName(upserts)


def policy_update_merge(policies: DataFrame, updates: DataFrame) -> DataFrame:
    return apply_changes(policies, latest_changes(updates))


def merge_change_log(policies: DataFrame, updates: DataFrame) -> DataFrame:
    changes = latest_changes(updates)
    old = (
        policies.join(changes.select("id"), "id", "left_semi")
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("old_rows"), F.max("policyCost").alias("old_cost"))
    )
    joined = changes.join(old, "id", "left")
    upsert = F.col("changeType") == "upsert"
    had = F.col("old_rows").isNotNull()
    action = (
        F.when(upsert & had, "update").when(upsert, "insert").when(had, "delete").otherwise("noop_delete")
    )
    return joined.select(
        "id",
        action.alias("action"),
        F.coalesce("old_rows", F.lit(0)).cast("long").alias("old_rows"),
        "old_cost",
        F.when(upsert, F.col("policyCost")).alias("new_cost"),
    )


def seed_policy_table(policies: DataFrame, table_path: str) -> None:
    """Store ``policies`` as the base of the table, unless an earlier run has done so."""
    base = f"{table_path}/base"
    if not is_written(policies.sparkSession, base):
        policies.select(*POLICY_COLUMNS).write.mode("overwrite").parquet(base)


def stored_changes(spark: SparkSession, table_path: str) -> DataFrame:
    """Winning changes of all merged feeds; an id may have one from each."""
    return read_or_empty(spark, f"{table_path}/changes", UPDATE_SCHEMA)


def append_changes(changes: DataFrame, table_path: str) -> None:
    changes.select(*UPDATE_SCHEMA.fieldNames()).write.mode("append").parquet(f"{table_path}/changes")


def merge_into_table(table_path: str, updates: DataFrame) -> None:
    """Merge ``updates`` into the stored policy table; changes it already holds are not stored again."""
    known = stored_changes(updates.sparkSession, table_path).select(*CHANGE_KEYS)
    append_changes(latest_changes(updates).join(known, list(CHANGE_KEYS), "left_anti"), table_path)


def read_policy_table(spark: SparkSession, table_path: str) -> DataFrame:
    base = spark.read.schema(POLICY_SCHEMA).parquet(f"{table_path}/base")
    return policy_update_merge(base, stored_changes(spark, table_path))


def state_totals(policies: DataFrame) -> DataFrame:
    """Policy rows and premium per state; blank and missing states are groups of their own."""
    return policies.groupBy("propertyState").agg(F.count(F.lit(1)).alias("rows"), F.sum("policyCost").alias("premium"))


def compact_policy_table(spark: SparkSession, table_path: str, new_path: str) -> None:
    """Write the table to ``new_path`` without replaced policies and beaten changes.

    Each id's winning change stays, so that an older one arriving later still loses.
    The old table is left as it is; switch readers and merges to the new path.
    """
    changes = latest_changes(stored_changes(spark, table_path))
    base = spark.read.schema(POLICY_SCHEMA).parquet(f"{table_path}/base")
    base.join(changes.select("id"), "id", "left_anti").select(*POLICY_COLUMNS).write.parquet(f"{new_path}/base")
    append_changes(changes, new_path)


def seed_summary(spark: SparkSession, table_path: str, summary_path: str) -> None:
    """Store the tract summary of the policy table, unless an earlier run has done so."""
    if not is_written(spark, summary_path):
        append_rows(tract_rate_summary(read_policy_table(spark, table_path)), summary_path, version=0)


def read_summary(spark: SparkSession, summary_path: str) -> DataFrame:
    return current_rows(spark, summary_path, SUMMARY_SCHEMA, GROUP_KEYS)


def refresh_summary(spark: SparkSession, table_path: str, summary_path: str, updates: DataFrame) -> None:
    """Merge ``updates`` into the policy table and write only the summary groups it touched.

    Touched groups are those of every version of a changed policy: as published and
    as changed by any feed. They can still be found after the merge, so the refresh
    may be run again from the start after a stop.
    """
    merge_into_table(table_path, updates)
    published = spark.read.schema(POLICY_SCHEMA).parquet(f"{table_path}/base").select(*POLICY_COLUMNS)
    changed = stored_changes(spark, table_path).select(*POLICY_COLUMNS)
    versions = published.unionByName(changed).join(updates.select("id").distinct(), "id", "left_semi")
    groups = cleaned_rate_cohort(versions).select(*GROUP_KEYS).distinct()
    policies = read_policy_table(spark, table_path).join(groups.select("censusTract").distinct(), "censusTract", "left_semi")
    summary = tract_rate_summary(policies).withColumn("found", F.lit(True))
    refreshed = groups.join(summary, list(GROUP_KEYS), "left").withColumn("removed", F.col("found").isNull()).drop("found")
    append_rows(refreshed, summary_path, next_version(spark, summary_path))


# Jobs over a folder of tables ------------------------------------------------


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_policies(spark, table(data_dir, "policies")), read_policy_updates(spark, table(data_dir, "policy_updates"))


def run_policy_update_latest(spark, data_dir):
    return policy_update_latest(_inputs(spark, data_dir)[1])


def run_merge_change_log(spark, data_dir):
    return merge_change_log(*_inputs(spark, data_dir))


def run_policy_update_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored policy table, which the first run makes from ``policies``."""
    policies, updates = _inputs(spark, data_dir)
    path = output_path(spark, "policy_update_merge", data_dir)
    seed_policy_table(policies, path)
    merge_into_table(path, updates)
    return read_policy_table(spark, path)


def run_tract_summary_after_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored policy table and refresh the stored summary's touched groups."""
    policies, updates = _inputs(spark, data_dir)
    root = output_path(spark, "tract_summary_after_updates", data_dir)
    table_path, summary_path = f"{root}/policies", f"{root}/summary"
    seed_policy_table(policies, table_path)
    seed_summary(spark, table_path, summary_path)
    refresh_summary(spark, table_path, summary_path, updates)
    return read_summary(spark, summary_path)


# DuckDB SQL for the same results, used by the tests.

_WINNERS_SQL = """
SELECT * REPLACE (lower(changeType) AS changeType) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY recordedAt DESC, updateSeq DESC) AS rn
  FROM (SELECT DISTINCT * FROM policy_updates)) WHERE rn = 1
"""

POLICY_UPDATE_LATEST_SQL = f"SELECT id, updateSeq, recordedAt, changeType FROM ({_WINNERS_SQL})"

_POLICY_COLS_SQL = ", ".join(POLICY_COLUMNS)

POLICY_UPDATE_MERGE_SQL = f"""
WITH w AS ({_WINNERS_SQL})
SELECT {_POLICY_COLS_SQL} FROM policies WHERE id NOT IN (SELECT id FROM w)
UNION ALL
SELECT {_POLICY_COLS_SQL} FROM w WHERE changeType = 'upsert'
"""

MERGE_CHANGE_LOG_SQL = f"""
WITH w AS ({_WINNERS_SQL}),
o AS (SELECT id, count(*) AS old_rows, max(policyCost) AS old_cost FROM policies GROUP BY id)
SELECT w.id,
  CASE WHEN w.changeType = 'upsert' AND o.id IS NOT NULL THEN 'update'
       WHEN w.changeType = 'upsert' THEN 'insert'
       WHEN o.id IS NOT NULL THEN 'delete' ELSE 'noop_delete' END AS action,
  coalesce(o.old_rows, 0) AS old_rows, o.old_cost,
  CASE WHEN w.changeType = 'upsert' THEN w.policyCost END AS new_cost
FROM w LEFT JOIN o ON o.id = w.id
"""

TRACT_SUMMARY_AFTER_UPDATES_SQL = f"""
WITH merged AS ({POLICY_UPDATE_MERGE_SQL})
SELECT * FROM ({TRACT_RATE_SUMMARY_SQL.replace("FROM policies", "FROM merged")})
"""
