"""Profile lookups answered as requests arrive.

Requests stream in; each 'profile' request is joined to the static disease
summaries (a stream-static inner join, no state) and written through the
Parquet file sink, whose commit log answers every request exactly once
across restarts.  Late requests are answered like any other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from biograph.operators.profiles import answer_profile_requests
from biograph.session import cut_lineage
from biograph.streaming.common import run

ANSWER_COLUMNS = ["request_id", "disease_id", "name", "drugs", "genes", "anatomies"]


def stream_profile_requests(spark: SparkSession, request_stream: DataFrame,
                            summaries: DataFrame, answers_dir: str, checkpoint_dir: str,
                            available_now: bool = True):
    """Write an answer row for every profile request of a known disease."""
    # one row per disease, materialised once rather than recomputed per batch
    answers = answer_profile_requests(request_stream, cut_lineage(summaries))
    writer = (answers.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint_dir).option("path", answers_dir))
    return run(spark, writer, available_now)


def answered_requests(spark: SparkSession, answers_dir: str) -> DataFrame:
    return spark.read.parquet(answers_dir).select(*ANSWER_COLUMNS)
