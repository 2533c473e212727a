"""Structured Streaming jobs over policy files and the correction feed.

Each job reads Parquet files as they land in a folder, keeps its state and
progress in a checkpoint folder, and updates a stored table per micro-batch, so
a restart resumes where the last committed batch ended without reading a file
twice. A batch appends the rows it changed and readers take the latest of each
key, so replaying a batch after a failure changes nothing.

No job uses a watermark: the feed's late rows must all count, so state is kept
for every key seen, in small rows of one key each. Merging the feed needs no
state at all: its stored changes decide who wins when the table is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from floodlens.config import output_path, table
from floodlens.operators.versioned import append_rows, current_rows
from floodlens.plans.cohorts import cleaned_rate_cohort
from floodlens.plans.corrections import (
    append_changes,
    latest_changes,
    read_policy_table,
    read_summary,
    seed_policy_table,
)
from floodlens.plans.rate_study import GROUP_KEYS, _rate_means
from floodlens.sources import POLICY_SCHEMA, UPDATE_SCHEMA, read_policies

ARRIVAL_KEYS = ("window_start", "changeType", "id")
ARRIVAL_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("changeType", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("updates", T.LongType()),
    ]
)


def stream_files(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    """A stream of the Parquet files of a table: a folder where files land, or a single file."""
    # By default, a file over a week older than the newest one would be passed over.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # File streams take a plain path for a folder; a pattern (here one that matches this path alone) may be a file too.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(query_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is in ``checkpoint``."""
    query = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def stream_tract_summary(stream: DataFrame, summary_path: str, checkpoint: str) -> None:
    """Keep the tract rate summary current: each batch stores the groups it changed."""
    sums = cleaned_rate_cohort(stream).groupBy(*GROUP_KEYS).agg(*_rate_means())

    def update(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, summary_path, batch_id)

    _run(sums.writeStream.outputMode("update").foreachBatch(update), checkpoint)


def stream_policy_dedup(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Append each policy record the first time its id is seen; the file sink commits exactly once."""
    _run(stream.dropDuplicates(["id"]).writeStream.format("parquet").option("path", table_path).outputMode("append"), checkpoint)


def stream_update_merge(updates: DataFrame, table_path: str, checkpoint: str) -> None:
    """Merge the feed into the stored policy table as it arrives, in any order and split."""

    def update(batch: DataFrame, _batch_id: int) -> None:
        append_changes(latest_changes(batch), table_path)

    _run(updates.writeStream.foreachBatch(update), checkpoint)


def take_in_new_files(spark: SparkSession, policies: str, updates: str, table_path: str, checkpoint: str) -> None:
    """One scheduled run: bring policy and correction files published since the last run into the stored table.

    ``checkpoint`` records the files taken in, so each counts once and a run without new files changes
    nothing. Corrections are kept with the table and decide when it is read, so they may arrive
    before the policy they concern, or after newer ones. Read the table with ``read_policy_table``.
    """
    published = stream_files(spark, policies, POLICY_SCHEMA)
    _run(published.writeStream.format("parquet").option("path", f"{table_path}/base"), f"{checkpoint}/policies")
    stream_update_merge(stream_files(spark, updates, UPDATE_SCHEMA), table_path, f"{checkpoint}/updates")


def _hour(recorded: Column) -> Column:
    """The hour a zoneless timestamp lies in; ``date_trunc`` would pass it through the session's time zone."""
    return recorded - F.make_dt_interval(F.lit(0), F.lit(0), F.minute(recorded), F.extract(F.lit("SECOND"), recorded))


def stream_arrival_counts(updates: DataFrame, table_path: str, checkpoint: str) -> None:
    """Count the updates of each id per hour and change type, late rows included; redeliveries count once."""
    keyed = updates.dropDuplicates(["updateSeq"]).select(
        _hour(F.col("recordedAt")).alias("window_start"), F.lower("changeType").alias("changeType"), "id"
    )
    counts = keyed.groupBy(*ARRIVAL_KEYS).agg(F.count(F.lit(1)).alias("updates"))

    def update(batch: DataFrame, batch_id: int) -> None:
        append_rows(batch, table_path, batch_id)

    _run(counts.writeStream.outputMode("update").foreachBatch(update), checkpoint)


def read_arrival_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Updates and distinct ids per hour and change type."""
    per_id = current_rows(spark, table_path, ARRIVAL_SCHEMA, ARRIVAL_KEYS)
    return per_id.groupBy("window_start", "changeType").agg(
        F.sum("updates").alias("updates"), F.count(F.lit(1)).alias("ids")
    )


# Jobs over a folder of tables ------------------------------------------------


def run_stream_tract_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_path(spark, "stream_tract_summary", data_dir)
    stream_tract_summary(stream_files(spark, table(data_dir, "policies"), POLICY_SCHEMA), f"{root}/summary", f"{root}/_checkpoint")
    return read_summary(spark, f"{root}/summary")


def run_stream_policy_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_path(spark, "stream_policy_dedup", data_dir)
    stream_policy_dedup(stream_files(spark, table(data_dir, "policies"), POLICY_SCHEMA), f"{root}/table", f"{root}/_checkpoint")
    return spark.read.schema(POLICY_SCHEMA).parquet(f"{root}/table")


def run_policy_update_stream_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the stored table from policies once, then stream the feed into it."""
    root = output_path(spark, "policy_update_stream_merge", data_dir)
    table_path = f"{root}/table"
    seed_policy_table(read_policies(spark, table(data_dir, "policies")), table_path)
    stream_update_merge(stream_files(spark, table(data_dir, "policy_updates"), UPDATE_SCHEMA), table_path, f"{root}/_checkpoint")
    return read_policy_table(spark, table_path)


def run_update_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = output_path(spark, "update_arrival_counts", data_dir)
    stream_arrival_counts(stream_files(spark, table(data_dir, "policy_updates"), UPDATE_SCHEMA), f"{root}/table", f"{root}/_checkpoint")
    return read_arrival_counts(spark, f"{root}/table")


# DuckDB SQL for the final state of each stream, used by the tests.

STREAM_POLICY_DEDUP_SQL = "SELECT * FROM policies QUALIFY row_number() OVER (PARTITION BY id) = 1"

UPDATE_ARRIVAL_COUNTS_SQL = """
SELECT date_trunc('hour', recordedAt) AS window_start, lower(changeType) AS changeType,
  count(DISTINCT updateSeq) AS updates, count(DISTINCT id) AS ids
FROM policy_updates GROUP BY ALL
"""
