"""Session helpers: where jobs keep their tables, and tuning defaults."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark import StorageLevel
from pyspark.sql import SparkSession

# Streaming state (the de-duplication of every stored edge, running counts) is
# kept in RocksDB on local disk rather than on the JVM heap, so it can grow with
# the graph.  A batch saves what it changed, not the whole state, and all stores
# of an executor share one bounded part of its memory.
STREAM_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Counting the keys would look up each one again when it is written.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# Settings worth having for graph jobs: adaptive execution re-plans joins at
# run time, splits skewed partitions (the hub gene) and coalesces small ones.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Takes effect for streams started after it is set; a stream keeps the store
    # it was first started with.
    **STREAM_STATE_CONF,
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime SQL settings above on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Stored tables and lineage cuts live under it, so that every executor and
    every later job sees them.  A local-mode session that names none gets a
    scratch folder of its own; any other session without one raises.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session: all its tasks share this machine's disk,
        # so a scratch folder of its own is a shared folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="biograph-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root.rstrip("/")


def store_for(spark: SparkSession, input_dir: str, name: str) -> str:
    """A stable store folder for one input folder, under the checkpoint root."""
    digest = hashlib.sha1(input_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/biograph-store/{digest}/{name}"


def cut_lineage(df):
    """Materialise ``df`` into the shared checkpoint folder and return a
    DataFrame reading it, so iterative jobs keep short plans and survive the
    loss of executors (the data is on shared storage, not on executors).

    The rows are cached while the checkpoint is written, so they are computed
    once rather than once for the count and again for the write; the result
    keeps ``df``'s partitioning, so a later join on the same key need not
    shuffle it again."""
    spark = df.sparkSession
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{checkpoint_root(spark)}/lineage")
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
