"""What exact and approximate vector search share: which rows take part, and
searching an index in chunks for queries in blocks.

Each task gets one chunk of the index and one block of queries, both of bounded
size, and gives the best rows of that chunk for each query; the best over all
chunks are picked afterwards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

QUERIES_PER_BLOCK = 4096

# (queries, chunk of the index) -> (query id, row ids, scores)
Search = Callable[[pa.Table, pa.Table], Iterator[tuple[int, np.ndarray, np.ndarray]]]


def finite_vectors(rows: DataFrame, row_id: str, vector: str) -> DataFrame:
    """(id, vector): the rows whose vector holds finite numbers only, as
    doubles.  Null and empty vectors and null ids take no part."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return rows.where(F.col(row_id).isNotNull() & (F.size(vector) > 0) & finite).select(
        F.col(row_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))


def without_surplus_copies(vectors: DataFrame, k: int) -> DataFrame:
    """The k + 1 smallest ids of each vector, with at most k rows of each: with
    ties going to smaller ids, no search for k rows of other ids can return more."""
    same_id = Window.partitionBy("vector", "id").orderBy("id")
    order = Window.partitionBy("vector").orderBy("id")
    return vectors.withColumn("copy", F.row_number().over(same_id)).where(F.col("copy") <= k) \
        .withColumn("copy", F.dense_rank().over(order)).where(F.col("copy") <= k + 1).drop("copy")


def in_chunks(vectors: DataFrame, rows_per_chunk: int) -> DataFrame:
    """``vectors`` with the number of the chunk that a row's id puts it in."""
    chunks = max(1, math.ceil(vectors.count() / rows_per_chunk))
    return vectors.withColumn("chunk", F.pmod(F.xxhash64("id"), F.lit(chunks)).cast("int"))


def matrix(column: pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    values = column.combine_chunks()
    return values.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(values), -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores in order, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        near = np.flatnonzero(scores >= least)
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))


def for_every_chunk(queries: DataFrame, index: DataFrame) -> DataFrame:
    """``queries`` once for each chunk of the index."""
    chunks = index.select("chunk").distinct().agg(F.collect_list("chunk").alias("chunks"))
    return queries.join(F.broadcast(chunks)).withColumn("chunk", F.explode("chunks")).drop("chunks")


def best_rows(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k highest scores, ties to
    smaller ids."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", "vec_id", "score")


def search_in_blocks(index: DataFrame, asked: DataFrame, k: int, search: Search,
                     score_type: str) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best rows for each query, by
    ``search`` over the chunks that it is sent to.  ``index`` has a column
    ``chunk``; ``asked`` are (id, vector, chunk) and what else the search reads,
    one row for each chunk to search."""
    blocks = max(1, math.ceil(asked.select("id").distinct().count() / QUERIES_PER_BLOCK))
    index = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def found(queries: pa.Table, chunk: pa.Table) -> pa.Table:
        out = list(search(queries, chunk)) if queries.num_rows and chunk.num_rows else []
        return pa.table({
            "query_id": np.repeat(np.array([q for q, _, _ in out], np.int64),
                                  np.array([len(ids) for _, ids, _ in out], np.int64)),
            "vec_id": np.concatenate([np.zeros(0, np.int64), *(ids for _, ids, _ in out)]),
            "score": np.concatenate([np.zeros(0, kind), *(s for _, _, s in out)]).astype(kind)})

    kind = {"long": np.int64, "double": np.float64}[score_type]
    near = asked.groupBy("chunk", "block").cogroup(index.groupBy("chunk", "block")) \
        .applyInArrow(found, f"query_id long, vec_id long, score {score_type}")
    return best_rows(near, k)
