"""Running counts over a stream of edge rows.

Both jobs de-duplicate in the stream first (lines by (file_id, line_no), or
compound-target pairs), then keep a streaming aggregate whose state is in the
checkpoint.  Every micro-batch appends the keys it changed to an update log
(``foreachBatch``), tagged with the batch id; the current counts are the
latest update per key.  A restart resumes from the checkpoint and replays at
most the unfinished batch, whose rows are identical, so nothing is counted
twice.  A late row is counted in its own release or compound whenever it
arrives; no watermark drops it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from biograph.functions import edge_tag
from biograph.schema import COMPOUND_PREFIX
from biograph.streaming.common import append_updates, latest_per_key, run


def stream_metaedge_counts(spark: SparkSession, edge_stream: DataFrame, log_dir: str,
                           checkpoint_dir: str, available_now: bool = True):
    """Distinct delivered lines per (release, metaedge), updated as rows arrive."""
    lines = edge_stream.where(F.col("metaedge").isNotNull()) \
        .select("file_id", "line_no", "release", "metaedge") \
        .dropDuplicates(["file_id", "line_no"])
    counts = lines.groupBy("release", "metaedge").agg(F.count(F.lit(1)).alias("lines"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(append_updates(log_dir)))
    return run(spark, writer, available_now)


def metaedge_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Current (release, metaedge, lines)."""
    return latest_per_key(spark.read.parquet(log_dir), ["release", "metaedge"], ["lines"])


def stream_compound_degrees(spark: SparkSession, edge_stream: DataFrame, log_dir: str,
                            checkpoint_dir: str, prefix: str = COMPOUND_PREFIX,
                            available_now: bool = True):
    """Distinct gene and disease targets per compound, updated as rows arrive."""
    tagged = edge_stream.where(F.col("source").startswith(prefix) & F.col("target").isNotNull()) \
        .select("source", edge_tag(F.col("metaedge")).alias("tag"), "target") \
        .where(F.col("tag").isNotNull()).dropDuplicates(["source", "tag", "target"])
    counts = tagged.groupBy(F.col("source").alias("compound_id")).agg(
        F.count_if(F.col("tag") == "G").alias("gene_count"),
        F.count_if(F.col("tag") == "D").alias("disease_count"))
    writer = (counts.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(append_updates(log_dir)))
    return run(spark, writer, available_now)


def compound_degree_counts(spark: SparkSession, log_dir: str) -> DataFrame:
    """Current (compound_id, gene_count, disease_count)."""
    return latest_per_key(spark.read.parquet(log_dir), ["compound_id"],
                          ["gene_count", "disease_count"])
