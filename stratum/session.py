"""Session construction and reliable checkpointing."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "stratum",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time, and its skew-join handling splits hot keys (one product holds a
    large share of all sales lines).  Shuffle partitions aim at about 128 MB
    each and file splits at 128 MB, so a task's input fits comfortably in
    executor memory at any table size; a partition five times the median and
    over 256 MB counts as skewed and is split.  The UI is off: jobs are batch
    runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "5")
        .config("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "256m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the context if needed.

    The cluster names a shared folder in ``spark.checkpoint.dir``; that setting
    wins.  Only a local-mode session without the setting gets a private folder,
    because a machine-local folder is useless to executors on other hosts.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="stratum-checkpoint-")
        spark.conf.set(CHECKPOINT_CONF, configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    Used where a result is read twice (for example row counts and rows) or where
    an iterative job would otherwise grow an unbounded plan.  A lost executor
    does not lose the data, unlike a local checkpoint.
    """
    checkpoint_dir(df.sparkSession)
    # Persisting first lets the checkpoint write reuse the computed partitions
    # instead of computing the plan a second time.
    df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for intermediate tables of a job."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{os.urandom(6).hex()}"
