"""Joins with tables that hold one row per key, such as node ids or counts, and
with tables of exceptions, which are mostly small."""

from __future__ import annotations

import math
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.session import cut_lineage

# Bytes that a table of exceptions may take on every machine.
SMALL = 64 << 20
# Rows of a large table that one task compares, on average.
ROWS_PER_TASK = 1_000_000


def join_unique(rows: DataFrame, lookup: DataFrame, on: str | list[str], how: str = "inner") -> DataFrame:
    """``rows`` joined with ``lookup``, which has at most one row per key.

    Such a table mostly comes from a distinct or a grouping by that key and is
    partitioned by it already.  Spark would join it as it lies, and then can't
    split a value that a large share of ``rows`` hold, such as a hub gene.  This
    join uses another expression than the grouping, so both sides are shuffled
    for it and adaptive execution splits such a value over many tasks."""
    columns = [on] if isinstance(on, str) else on
    key = F.when(reduce(and_, [F.col(c).isNotNull() for c in columns]), F.struct(*columns))
    others = [c for c in lookup.columns if c not in columns]
    return rows.withColumn("_key", key).join(lookup.select(key.alias("_key"), *others), "_key", how).drop("_key")


def distinct_rows(rows: DataFrame, most: int | None = None) -> DataFrame:
    """Distinct rows of a large table in which few repeat.

    They are dealt out first and compared then.  The tasks that read the table thus
    don't remember the rows that they have seen, which takes many times the memory
    that the files take on disk and saves little where few rows repeat.  Large
    tables are dealt over more tasks than the session's usual number, so that no
    task's share grows with the table.  ``most`` is a number of rows that there
    are at most, if known; else they are counted."""
    parts = math.ceil((rows.count() if most is None else most) / ROWS_PER_TASK)
    usual = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.repartition(parts, *rows.columns) if parts > usual else rows.repartition(*rows.columns)
    return dealt.distinct()


def if_small(exceptions: DataFrame, id_column: str = "id") -> DataFrame | None:
    """``exceptions``, computed once and marked for a broadcast, so that the rows
    that they are looked up for need not be shuffled.  None if they take more than
    ``SMALL`` bytes, or if the session never broadcasts."""
    spark = exceptions.sparkSession
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return None
    found = cut_lineage(exceptions)
    # Besides the id a row takes some 60 bytes in the table that tasks look it up in.
    size = found.agg(F.sum(F.octet_length(id_column) + 60)).first()[0] or 0
    return F.broadcast(found) if size <= SMALL else None
