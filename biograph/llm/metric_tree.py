"""Exact search for the largest inner products with M-trees.

An M-tree (Ciaccia, Patella and Zezula, VLDB 1997) keeps the rows in pages.
Each entry of an inner page is one of the rows, with the page below it, a
radius that covers everything there, and its distance to the entry above.  The
search takes pages by the least distance that they can hold, and stops when
that is more than the k-th best found.  The stored distances and the triangle
inequality rule out most entries of a page before any distance is computed.

Distances order rows like inner products once each vector gets one coordinate
more that makes all equally long; a query gets 0 there.

The index is one such tree whose top page, a bounded number of pivots, is known
to every task.  Each row lies below its nearest pivot.  A query first searches
below its own nearest pivot, and then only below those whose radius lets them
hold a row as good as the k-th best found there.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biograph.llm.vector_search import (best, best_rows, finite_vectors, matrix, search_in_blocks,
                                        without_surplus_copies)
from biograph.session import cut_lineage

PAGE_ENTRIES = 128
ROWS_PER_TREE = 8192
MOST_PIVOTS = 1024
# Distances are rounded; a bound within this share of another counts as equal.
SLACK = 1e-9

_PAGES = ("chunk long, page int, leaf boolean, ids array<long>, vectors array<double>, "
          "radii array<double>, to_parent array<double>")


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a - b) ** 2).sum(axis=-1))


def build_pages(ids: np.ndarray, vectors: np.ndarray) -> list[dict]:
    """The pages of one tree, page 0 being the root.  The vectors' last
    coordinate is the added one."""
    pages: list[dict] = []

    def build(rows: np.ndarray, centre: np.ndarray) -> int:
        number = len(pages)
        pages.append({})
        leaf = len(rows) <= PAGE_ENTRIES
        if leaf:
            entries, below, radii = rows, ids[rows], np.zeros(len(rows))
        else:
            fan_out = min(PAGE_ENTRIES, -(-2 * len(rows) // PAGE_ENTRIES))
            chosen = rows[np.linspace(0, len(rows) - 1, fan_out).astype(int)]
            nearest = np.argmin(np.stack([_distances(vectors[rows], vectors[c]) for c in chosen]), 0)
            groups = [rows[nearest == i] for i in range(fan_out)]
            if max(map(len, groups)) == len(rows):  # all alike: any split will do
                groups = np.array_split(rows, fan_out)
            kept = [(c, g) for c, g in zip(chosen, groups) if len(g)]
            entries = np.array([c for c, _ in kept])
            below = np.array([build(g, vectors[c]) for c, g in kept])
            radii = np.array([_distances(vectors[g], vectors[c]).max() for c, g in kept])
        pages[number] = {"page": number, "leaf": leaf, "ids": below, "vectors": vectors[entries].ravel(),
                         "radii": radii, "to_parent": _distances(vectors[entries], centre)}
        return number

    build(np.arange(len(ids)), vectors[0])
    return pages


def _tree_pages(rows: pa.Table) -> pa.Table:
    vectors = matrix(rows["vector"])
    lengths = (vectors ** 2).sum(axis=1)
    vectors = np.column_stack([vectors, np.sqrt(lengths.max() - lengths)])
    pages = build_pages(rows["id"].to_numpy(), vectors)
    columns = {"chunk": [rows["chunk"][0].as_py()] * len(pages)}
    columns |= {name: [p[name] for p in pages] for name in pages[0]}
    return pa.table(columns, pa.schema([
        ("chunk", pa.int64()), ("page", pa.int32()), ("leaf", pa.bool_()),
        ("ids", pa.list_(pa.int64())), *[(n, pa.list_(pa.float64()))
                                         for n in ("vectors", "radii", "to_parent")]]))


def best_first(query: np.ndarray, query_id: int, pages: list[tuple], k: int,
               least: float = -np.inf) -> tuple[np.ndarray, np.ndarray]:
    """Ids and inner products of the k best rows of one tree for a query, without
    those whose product is below ``least``."""
    ids, scores = np.zeros(0, np.int64), np.zeros(0)
    length = query @ query
    whole = pages[0][2][0] @ pages[0][2][0]  # the squared length that all rows have
    asked = np.append(query, 0.0)

    def distance_of(product: float) -> float:
        return np.sqrt(max(0.0, length + whole - 2 * product)) + SLACK * (1 + np.sqrt(length + whole))

    furthest, worst = distance_of(least), least - 0.5  # ties may have smaller ids
    waiting: list[tuple[float, int, float]] = [(0.0, 0, np.nan)]
    while waiting:
        nearest, page, to_centre = heapq.heappop(waiting)
        if nearest > furthest:
            break
        leaf, below, vectors, radii, to_parent = pages[page]
        if to_centre == to_centre and furthest < np.inf:
            near = np.flatnonzero(np.abs(to_centre - to_parent) - radii <= furthest)
            if 2 * len(near) < len(below):  # else copying them costs more than it saves
                below, vectors, radii = below[near], vectors[near], radii[near]
        products = vectors @ asked
        if leaf:
            good = np.flatnonzero((products > worst) & (below != query_id))
            if not len(good):
                continue
            ids = np.concatenate([ids, below[good]])
            scores = np.concatenate([scores, products[good]])
            top = best(scores, ids, k)
            ids, scores = ids[top], scores[top]
            if len(ids) == k:
                furthest, worst = distance_of(scores[-1]), scores[-1] - 0.5
        else:
            distances = np.sqrt(np.maximum(0.0, length + whole - 2 * products))
            bounds = np.maximum(0.0, distances - radii)
            for at in np.flatnonzero(bounds <= furthest).tolist():
                heapq.heappush(waiting, (bounds[at], int(below[at]), distances[at]))
    return ids, scores


def _search(k: int):
    def search(queries: pa.Table, chunk: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        vectors = matrix(queries["vector"])
        width = vectors.shape[1] + 1
        pages = [(r["leaf"], np.array(r["ids"]), np.array(r["vectors"]).reshape(-1, width),
                  np.array(r["radii"]), np.array(r["to_parent"]))
                 for r in chunk.sort_by("page").to_pylist()]
        for query_id, query, least in zip(queries["id"].to_pylist(), vectors, queries["least"].to_pylist()):
            ids, scores = best_first(query, query_id, pages, k, least)
            yield query_id, ids, np.rint(scores).astype(np.int64)
    return search


def _nearest(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ pivots.T - (pivots ** 2).sum(axis=1) / 2, axis=1)


def _below_pivots(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """``vectors`` with the number of their nearest pivot and the distance to it."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([batch])
            at = matrix(rows["vector"])
            pivot = _nearest(at, pivots)
            rows = rows.append_column("pivot", pa.array(pivot, pa.int32())) \
                .append_column("to_pivot", pa.array(_distances(at, pivots[pivot])))
            yield from rows.to_batches()

    return vectors.mapInArrow(place, "id long, vector array<double>, pivot int, to_pivot double")


def _sent(queries: DataFrame, pivots: np.ndarray, radii: np.ndarray, home: bool) -> DataFrame:
    """(id, vector, least, pivot): ``queries`` with their nearest pivot, or with
    all others below which a product of ``least`` or more is possible."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = pa.Table.from_batches([batch])
            asked = matrix(rows["vector"])
            own = _nearest(asked, pivots)[:, None] == np.arange(len(pivots))
            if home:
                chosen = own
            else:
                # For a row x below pivot p: q.x = q.p + q.(x - p) <= q.p + |q| radius
                reach = np.linalg.norm(asked, axis=1)[:, None] * radii
                products = asked @ pivots.T
                possible = products + reach + SLACK * (1 + np.abs(products) + reach)
                chosen = (possible >= rows["least"].to_numpy()[:, None]) & ~own
            query, pivot = np.nonzero(chosen)
            yield from rows.take(pa.array(query)).append_column("pivot", pa.array(pivot, pa.int32())).to_batches()

    return queries.mapInArrow(send, "id long, vector array<double>, least double, pivot int")


def top_inner_products(rows: DataFrame, queries: DataFrame, k: int = 20, row_id: str = "vec_id",
                       vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k rows with the
    largest inner product, ties to smaller ids; all rows, if there are fewer.

    The vectors hold whole numbers, small enough that inner products stay
    below 2^53, and are equally long.  A query's own row, found by its id, is no
    candidate.  Rows and queries whose vector is null, empty or holds a null or
    non-finite number take no part, nor do rows without an id.  Rows that
    repeat an id count as often as they occur; a query that repeats is answered
    once over.  Other columns are left behind."""
    vectors = cut_lineage(without_surplus_copies(finite_vectors(rows, row_id, vector), k))
    wanted = min(MOST_PIVOTS, max(1, math.ceil(2 * vectors.count() / ROWS_PER_TREE)))
    pivots = np.array([r.vector for r in vectors.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()])
    if not len(pivots):
        return rows.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    placed = cut_lineage(_below_pivots(vectors, pivots))
    # Many rows below one pivot make several trees.
    trees = cut_lineage(placed.groupBy("pivot").agg(
        F.max("to_pivot").alias("radius"), F.ceil(F.count("*") / ROWS_PER_TREE).alias("trees")))
    radii = np.full(len(pivots), -np.inf)
    for r in trees.collect():
        radii[r.pivot] = r.radius
    trees = F.broadcast(trees.select("pivot", "trees"))  # at most one row a pivot

    def chunk(tree: Column) -> Column:
        return (F.col("pivot") + MOST_PIVOTS * tree).cast("long")

    pages = cut_lineage(
        placed.join(trees, "pivot").select("id", "vector", chunk(F.pmod(F.xxhash64("id"), "trees")).alias("chunk"))
        .groupBy("chunk").applyInArrow(_tree_pages, _PAGES))

    def search(queries: DataFrame, home: bool) -> DataFrame:
        sent = _sent(queries.select("id", "vector", "least"), pivots, radii, home).join(trees, "pivot") \
            .withColumn("tree", F.explode(F.sequence(F.lit(0).cast("long"), F.col("trees") - 1)))
        return search_in_blocks(pages, sent.select("id", "vector", "least", chunk(F.col("tree")).alias("chunk")),
                                k, _search(k), "long")

    asked = finite_vectors(queries, row_id, vector).dropDuplicates(["id"])
    near = cut_lineage(search(asked.withColumn("least", F.lit(-float("inf"))), home=True))
    kth = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("least"))
    asked = asked.join(kth, "id", "left").fillna(-float("inf"), ["least"])
    return best_rows(near.drop("rank").unionByName(search(asked, home=False).drop("rank")), k)
