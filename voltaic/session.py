"""Session settings and shared work folders.

Jobs compute calendar dates and hours in UTC, so every job switches the
session time zone to UTC before it builds a plan.  Streaming checkpoints,
sinks and materialised tables go below the cluster's shared checkpoint folder
(``spark.checkpoint.dir``); the library never falls back to a machine-local
temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

WORK_SUBDIR = "voltaic"

# Settings for large clusters and inputs in the tens of terabytes.
LARGE_SCALE_SETTINGS = {
    # Start shuffles wide and let adaptive execution merge small partitions
    # up to ~256 MB, so one setting serves both small and huge stages.
    # A streaming query fixes its state partitions to this count when it
    # first starts (one state store each), so sessions that run streams
    # should pass ``shuffle_partitions`` sized to their cores instead.
    "spark.sql.shuffle.partitions": "4000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    # Split a join partition that is 5x the median and over 512 MB.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    # Runtime broadcast only for sides measured under 64 MB after a shuffle.
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    # Larger file splits: fewer, fuller scan tasks over big Parquet files.
    "spark.sql.files.maxPartitionBytes": "256m",
    # Streaming state in RocksDB on local disk, checkpointed incrementally,
    # so large keyed state does not live on the executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "voltaic",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None,
                  large_scale: bool = False) -> SparkSession:
    """Create or reuse a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and partition counts at run time and
    splits skewed join partitions; the UI stays off for batch runs.  With
    ``large_scale`` the ``LARGE_SCALE_SETTINGS`` apply as well.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
    }
    if large_scale:
        conf.update(LARGE_SCALE_SETTINGS)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Render and extract dates and hours in UTC, as every job specifies."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write tables")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, e.g. ``work_path(spark, "gold")``."""
    return "/".join([shared_root(spark), WORK_SUBDIR, *parts])


def new_run_path(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; runs never share state."""
    return work_path(spark, job, uuid.uuid4().hex)
