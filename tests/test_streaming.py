import os

import pytest

from floodlens.plans import corrections as cr
from floodlens.plans import rate_study as rs
from floodlens.sources import POLICY_SCHEMA, UPDATE_SCHEMA, read_policies, read_policy_updates
from floodlens.streaming import jobs
from tests.compare import assert_same, duck, rows_of_spark


def _split(df, folder, parts, seed=3):
    """Write ``df`` as ``parts`` files in a random order and split."""
    pieces = df.randomSplit([1.0] * parts, seed=seed)
    paths = []
    for i, piece in enumerate(pieces):
        path = os.path.join(folder, f"part{i}")
        piece.coalesce(1).write.mode("overwrite").parquet(path)
        paths.append(path)
    return paths


def _land(paths, landing, upto):
    """Move finished files into the landing folder, as an uploader would."""
    for p in paths[:upto]:
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                target = os.path.join(landing, os.path.basename(p) + "-" + name)
                if not os.path.exists(target):
                    os.link(os.path.join(p, name), target)


@pytest.fixture()
def folders(tmp_path):
    staged, landing = tmp_path / "staged", tmp_path / "landing"
    staged.mkdir()
    landing.mkdir()
    return str(staged), str(landing), str(tmp_path)


def test_stream_summary_survives_restart(spark, odd_dir, folders):
    staged, landing, root = folders
    policies = read_policies(spark, f"{odd_dir}/policies.parquet")
    paths = _split(policies, staged, 4)
    summary, checkpoint = f"{root}/summary", f"{root}/cp"
    _land(paths, landing, 2)
    jobs.stream_tract_summary(jobs.stream_files(spark, landing, POLICY_SCHEMA, max_files=1), summary, checkpoint)
    _land(paths, landing, 4)
    jobs.stream_tract_summary(jobs.stream_files(spark, landing, POLICY_SCHEMA, max_files=1), summary, checkpoint)
    got = cr.read_summary(spark, summary)
    assert_same(got, duck(odd_dir), rs.TRACT_RATE_SUMMARY_SQL)


def test_stream_dedup_emits_each_id_once(spark, odd_dir, folders):
    staged, landing, root = folders
    policies = read_policies(spark, f"{odd_dir}/policies.parquet")
    paths = _split(policies, staged, 3)
    _land(paths, landing, 1)
    jobs.stream_policy_dedup(jobs.stream_files(spark, landing, POLICY_SCHEMA), f"{root}/t", f"{root}/cp")
    _land(paths, landing, 3)
    jobs.stream_policy_dedup(jobs.stream_files(spark, landing, POLICY_SCHEMA), f"{root}/t", f"{root}/cp")
    got = spark.read.schema(POLICY_SCHEMA).parquet(f"{root}/t")
    assert got.count() == got.select("id").distinct().count() == policies.select("id").distinct().count()
    assert rows_of_spark(got) == rows_of_spark(policies.dropDuplicates(["id"]))


def test_stream_merge_equals_batch_merge(spark, odd_dir, folders):
    staged, landing, root = folders
    policies = read_policies(spark, f"{odd_dir}/policies.parquet")
    updates = read_policy_updates(spark, f"{odd_dir}/policy_updates.parquet")
    paths = _split(updates, staged, 4, seed=11)
    table = f"{root}/table"
    cr.seed_policy_table(policies, table)
    _land(paths, landing, 2)
    jobs.stream_update_merge(jobs.stream_files(spark, landing, UPDATE_SCHEMA, max_files=1), table, f"{root}/cp")
    _land(paths, landing, 4)
    jobs.stream_update_merge(jobs.stream_files(spark, landing, UPDATE_SCHEMA, max_files=1), table, f"{root}/cp")
    assert_same(cr.read_policy_table(spark, table), duck(odd_dir), cr.POLICY_UPDATE_MERGE_SQL)


ARRIVAL_SQL = jobs.UPDATE_ARRIVAL_COUNTS_SQL


def test_arrival_counts_match_batch(spark, odd_dir, folders):
    staged, landing, root = folders
    updates = read_policy_updates(spark, f"{odd_dir}/policy_updates.parquet")
    paths = _split(updates, staged, 3, seed=5)
    for upto in (1, 3):
        _land(paths, landing, upto)
        jobs.stream_arrival_counts(jobs.stream_files(spark, landing, UPDATE_SCHEMA), f"{root}/t", f"{root}/cp")
    got = jobs.read_arrival_counts(spark, f"{root}/t")
    assert_same(got, duck(odd_dir), ARRIVAL_SQL)


def test_streams_read_tables_stored_as_folders(spark, odd_dir, tmp_path):
    for name, read in (("policies", read_policies), ("policy_updates", read_policy_updates)):
        read(spark, f"{odd_dir}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same(jobs.run_stream_tract_summary(spark, str(tmp_path)), duck(odd_dir), rs.TRACT_RATE_SUMMARY_SQL)
    assert_same(jobs.run_update_arrival_counts(spark, str(tmp_path)), duck(odd_dir), ARRIVAL_SQL)


def test_streams_read_tables_stored_as_files(spark, odd_dir):
    assert_same(jobs.run_policy_update_stream_merge(spark, odd_dir), duck(odd_dir), cr.POLICY_UPDATE_MERGE_SQL)
    assert_same(jobs.run_update_arrival_counts(spark, odd_dir), duck(odd_dir), ARRIVAL_SQL)
