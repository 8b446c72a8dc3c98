"""Shared pieces of the streaming jobs: file-source readers, triggers and the
"latest update per key" view of an update log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biograph.session import STREAM_STATE_CONF

PROVIDER = "spark.sql.streaming.stateStore.providerClass"


def read_landing(spark: SparkSession, landing_dir: str, schema: T.StructType,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """A stream over the Parquet files that land in ``landing_dir``; each
    micro-batch takes at most ``max_files_per_trigger`` new files."""
    return (spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))


def run(spark: SparkSession, writer, available_now: bool = True):
    """Start a stream writer.  With ``available_now`` it processes everything
    that has landed, in as many micro-batches as the source limits ask for,
    and stops; otherwise it keeps running and the handle is returned.  A new
    stream keeps its state on local disk unless the session names a store."""
    # A stream copies the session's settings when it starts.
    own_store = spark.conf.get(PROVIDER, None) is not None
    added = {} if own_store else {k: v for k, v in STREAM_STATE_CONF.items() if spark.conf.get(k, None) is None}
    for key, value in added.items():
        spark.conf.set(key, value)
    try:
        query = (writer.trigger(availableNow=True) if available_now else writer).start()
    finally:
        for key in added:
            spark.conf.unset(key)
    if available_now:
        query.awaitTermination()
    return query


def append_updates(path: str):
    """A foreachBatch function that appends each micro-batch's updated rows,
    tagged with the batch id, to the table at ``path``.  A replayed batch
    appends the same rows again, which readers of the log collapse."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.mode("append").parquet(path)
    return write


def latest_per_key(updates: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Current value of every key in an update log: its row of the highest
    batch id.  Rows of one batch id are identical replays."""
    last = updates.groupBy(*keys).agg(
        F.max(F.struct("batch_id", *values)).alias("_last"))
    return last.select(*keys, *[F.col(f"_last.{v}").alias(v) for v in values])


__all__ = ["append_updates", "latest_per_key", "read_landing", "run"]
