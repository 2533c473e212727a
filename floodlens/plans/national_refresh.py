"""The scheduled national refresh: audit downloads, take in new policies and corrections,
then rebuild the tract summaries and the all-state cost-change histograms.

Each step writes its table before the next reads it, so a step that fails can
be re-run on its own and every later step starts from stored data rather than a
long lineage. Each published file is taken in once, so re-running the whole job
after a stop gives the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from floodlens.config import output_path, table
from floodlens.plans.corrections import read_policy_table
from floodlens.plans.cost_study import cost_change_histogram_all_states
from floodlens.plans.integrity import manifest_integrity_audit
from floodlens.plans.rate_study import tract_rate_summary
from floodlens.sinks import write_parquet
from floodlens.sources import read_manifests, read_stored_files
from floodlens.streaming.jobs import take_in_new_files


def national_refresh(
    spark: SparkSession,
    manifests: DataFrame,
    files: DataFrame,
    policies_path: str,
    updates_path: str,
    out_dir: str,
) -> DataFrame:
    """Run the refresh with all files published so far at the two paths; returns one row per output table.

    ``out_dir`` also keeps the stored policy table and the record of files taken in.
    """
    audit = write_parquet(manifest_integrity_audit(manifests, files), f"{out_dir}/download_audit")
    take_in_new_files(spark, policies_path, updates_path, f"{out_dir}/stored", f"{out_dir}/_taken")
    policies = write_parquet(read_policy_table(spark, f"{out_dir}/stored"), f"{out_dir}/policies")
    summary = write_parquet(tract_rate_summary(policies), f"{out_dir}/tract_rate_summary")
    histograms = write_parquet(
        cost_change_histogram_all_states(policies), f"{out_dir}/cost_change_histograms", partition_by=("propertyState",)
    )
    report = [
        ("download_audit", f"{out_dir}/download_audit", audit.count(), audit.where("needs_download").count()),
        ("policies", f"{out_dir}/policies", policies.count(), None),
        ("tract_rate_summary", f"{out_dir}/tract_rate_summary", summary.count(), None),
        ("cost_change_histograms", f"{out_dir}/cost_change_histograms", histograms.count(), None),
    ]
    return spark.createDataFrame(report, "step string, path string, rows bigint, needs_attention bigint")


def run_national_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh over a folder of tables."""
    return national_refresh(
        spark,
        read_manifests(spark, table(data_dir, "manifests")),
        read_stored_files(spark, table(data_dir, "stored_files")),
        table(data_dir, "policies"),
        table(data_dir, "policy_updates"),
        output_path(spark, "national_refresh", data_dir),
    )
