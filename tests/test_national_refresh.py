import os

from pyspark.sql import functions as F

from floodlens.config import table
from floodlens.plans import corrections as cr
from floodlens.plans import rate_study as rs
from floodlens.plans.national_refresh import national_refresh
from floodlens.sources import read_manifests, read_policies, read_policy_updates, read_stored_files
from tests.compare import rows_of_spark


def test_refresh_takes_in_files_published_between_runs(spark, odd_dir, tmp_path):
    policies = read_policies(spark, table(odd_dir, "policies"))
    updates = read_policy_updates(spark, table(odd_dir, "policy_updates"))
    checks = read_manifests(spark, table(odd_dir, "manifests")), read_stored_files(spark, table(odd_dir, "stored_files"))
    published, feed, out = (str(tmp_path / name) for name in ("policies", "updates", "out"))
    late = F.coalesce(F.col("policyEffectiveDate") >= "2021-09-01", F.lit(True))
    # The first delivery already corrects policies of the second.
    policies.where(~late).write.parquet(published)
    updates.where("updateSeq % 2 = 0").write.parquet(feed)
    first = {row.step: row.rows for row in national_refresh(spark, *checks, published, feed, out).collect()}
    assert first["policies"] == cr.policy_update_merge(policies.where(~late), updates.where("updateSeq % 2 = 0")).count()

    policies.where(late).write.mode("append").parquet(published)
    updates.where("updateSeq % 2 <> 0").write.mode("append").parquet(feed)
    # A file may be older than those taken in before.
    for name in os.listdir(published):
        if name.startswith("part-"):
            os.utime(os.path.join(published, name), (1e9, 1e9))
    merged = cr.policy_update_merge(policies, updates)
    for _ in range(2):
        report = {row.step: row for row in national_refresh(spark, *checks, published, feed, out).collect()}
        assert report["policies"].rows == merged.count()
        assert rows_of_spark(spark.read.parquet(report["policies"].path)) == rows_of_spark(merged)
        assert rows_of_spark(spark.read.parquet(report["tract_rate_summary"].path)) == rows_of_spark(rs.tract_rate_summary(merged))
        assert report["download_audit"].needs_attention > 0
