"""Spark session helpers shared by jobs, tests and the command line."""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, AQE with skew-join splitting,
# and Arrow for the few pandas-backed steps (forest training and scoring).
# Constraint propagation is off: the event-contract projection has hundreds of
# derived columns, and inferring constraints over them dominates planning
# (minutes per query) while adding nothing the explicit filters lack.
# Shuffled partitions are joined up to 8 MB only: a task that sorts wide payment
# rows for a few joins needs many times that in memory.
# Large partitions of a join are split from 32 MB on: one device or customer can
# make a tenth of all payments. Scans are cut at 16 MB, as stored payments take
# many times that in the maps and buffers of a task.
# Batches handed to Python are bounded in bytes, as rows can hold long texts.
# Streams keep their state in RocksDB and store its changes only, so that a
# batch costs the same however many keys were seen before.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8388608",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "riskloom", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume to an existing session."""
    for key, value in DEFAULT_CONF.items():
        if key.startswith("spark.ui"):
            continue
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    The cluster names it in ``spark.checkpoint.dir``. A local session that has
    not set it gets a private folder; on a cluster that would be a folder no
    executor can see, so there it is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.split("[")[0] == "local":
            raise ValueError("spark.checkpoint.dir must name a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="riskloom-checkpoint-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the checkpoint root for one job's table."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex}")


def results_path(spark: SparkSession, root: str, name: str) -> str:
    """Where a query that isn't given a folder keeps its results for the tables in ``root``, from run to run."""
    return os.path.join(checkpoint_root(spark), "results", hashlib.sha256(root.encode()).hexdigest()[:16], name)


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a frame reading it back.

    Used where one costly intermediate (features, vectors, accepted events) feeds
    several later steps: it is computed once, and a lost executor re-reads the
    stored result instead of re-running the whole lineage.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
