"""Where jobs keep their outputs and intermediate tables.

Jobs that write tables, checkpoint lineage or run streams need a folder that
every executor can reach. The cluster names it in ``spark.checkpoint.dir``;
``floodlens.output.dir`` may point outputs elsewhere. Only a local master may
fall back to a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_CONF = "floodlens.output.dir"
CHECKPOINT_CONF = "spark.checkpoint.dir"


def _conf(spark: SparkSession, key: str) -> str | None:
    value = spark.conf.get(key, None)
    if value:
        return value
    return spark.sparkContext.getConf().get(key, None)


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder, set up on the SparkContext as well."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.removeprefix("file:")
    configured = _conf(spark, CHECKPOINT_CONF)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; point it at storage all executors share"
            )
        configured = tempfile.mkdtemp(prefix="floodlens-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().removeprefix("file:")


def output_root(spark: SparkSession) -> str:
    """Root folder for the tables jobs write."""
    configured = _conf(spark, OUTPUT_DIR_CONF)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/floodlens-output"


def output_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable output folder for ``job``, distinct per input location."""
    if not inputs:
        return f"{output_root(spark)}/{job}"
    digest = hashlib.sha1("\x00".join(inputs).encode()).hexdigest()[:12]
    return f"{output_root(spark)}/{job}/{digest}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used before a job overwrites a table it also reads from; the reliable
    checkpoint survives lost executors, unlike a local one.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table(data_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"
