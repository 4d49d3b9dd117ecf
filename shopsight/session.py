"""Spark session helpers: a session with sane defaults and the shared work folder."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "shopsight", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  rocksdb_state: bool = True) -> SparkSession:
    """Create or reuse a session configured for these jobs.

    Adaptive execution re-plans joins, splits skewed join partitions and coalesces small
    shuffle partitions at run time, and the session clock is UTC so that days and hours of
    epoch times are the same on every machine. ``shuffle_partitions`` is the upper bound
    adaptive execution coalesces from; size it to the largest shuffle (about 128 MB per
    partition). Streaming state goes to RocksDB, which keeps large, never-expiring running
    totals off the JVM heap; the provider of a query is fixed when it first starts.
    """
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false"))
    if rocksdb_state:
        builder = builder.config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and written tables.

    It is the cluster's ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only a local-mode session without one gets a fresh temporary folder; on a cluster a
    machine-local folder would not be shared, so a missing setting is an error there.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder on shared storage")
        root = tempfile.mkdtemp(prefix="shopsight-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the work root for one run of one job."""
    import uuid

    return f"{work_root(spark)}/{purpose}/{uuid.uuid4().hex}"
