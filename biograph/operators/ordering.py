"""Numbering rows within a key without giving any task a whole key.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sorts each key's rows in
one task, so a key holding a large share of the rows stalls the job.  Here
the rows are range-partitioned by (key, order...) instead: a large key is
split over several partitions, each partition numbers its own rows, and only
a partition's first key can continue from earlier partitions.  The count of
that key's rows before each partition comes from a table of at most two rows
per partition, which is broadcast.  The partitioned rows are written to the
checkpoint folder so that every branch of the plan sees the same partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from biograph.session import cut_lineage


def row_number_within(df: DataFrame, key: str, order: list[str], name: str = "rank",
                      partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... per ``key`` in ``order`` (ascending,
    nulls first).  ``order`` must make rows of a key distinct."""
    cols = [key, *order]
    ranged = df.repartitionByRange(partitions, *cols) if partitions \
        else df.repartitionByRange(*cols)
    ranged = cut_lineage(ranged.withColumn("_part", F.spark_partition_id()))

    local = ranged.withColumn(
        "_n", F.row_number().over(Window.partitionBy("_part", key).orderBy(*order)))

    ends = ranged.groupBy("_part").agg(F.min(F.struct(*cols)).alias("_first"),
                                       F.max(F.struct(*cols)).alias("_last"))
    edge_keys = ends.select("_part", F.col(f"_first.{key}").alias(key)).unionByName(
        ends.select("_part", F.col(f"_last.{key}").alias(key))).distinct()
    counts = ranged.join(F.broadcast(edge_keys), ["_part", key], "left_semi") \
        .groupBy("_part", key).agg(F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", key,
                            F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))

    out = local.join(F.broadcast(offsets), ["_part", key], "left")
    return out.withColumn(name, (F.coalesce(F.col("_offset"), F.lit(0)) + F.col("_n"))
                          .cast("bigint")).drop("_part", "_n", "_offset")
