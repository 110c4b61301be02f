"""Spark session defaults and the shared work folder for written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, ANSI arithmetic so decimal overflow is an
# error instead of a wrapped or null value, and adaptive execution with skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Remove checkpoint files once nothing references them (takes effect at context start).
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Compressed bytes of a shuffle that one task reads, and rows of one partition before small ones
# are merged.
TASK_BYTES = "4m"
PARTITION_ROWS = 1 << 18


def build_session(master: str | None = None, app_name: str = "kassabok", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the ledger defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)


def bound_tasks(spark: SparkSession, rows: int) -> None:
    """Keep the tasks of shuffles over so many rows small, however large the tables are.

    By default Spark merges partitions until each core has one, or 64 MB compressed. Ids and
    amounts take up to 60 times that room when they are sorted or grouped. The session keeps
    these settings, and its number of partitions never falls, for later steps share its plans."""
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    add_partitions(spark, rows)


def add_partitions(spark: SparkSession, rows: int) -> None:
    """Give shuffles over so many rows enough partitions, whatever size tasks are merged to."""
    name = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    before = int(spark.conf.get(name, None) or spark.conf.get("spark.sql.shuffle.partitions"))
    if -(-rows // PARTITION_ROWS) > before:
        spark.conf.set(name, -(-rows // PARTITION_ROWS))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir (or the context's checkpoint dir)."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
        )
    return root.rstrip("/")


def work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/kassabok/{job}-{uuid.uuid4().hex[:12]}"
