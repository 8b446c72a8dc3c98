"""Approximate nearest neighbours by cross-polytope hashing.

A vector is turned by a fast pseudo-rotation (three rounds of random signs and
a Hadamard transform) and hashed to the signed axis nearest to it (Andoni et
al., "Practical and Optimal LSH for Angular Distance", NeurIPS 2015).  Each of
several tables has a rotation of its own.  A query looks into the buckets of
its nearest axes in every table, and all rows found there are ranked by their
exact inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.vector_search import (best, finite_vectors, for_every_chunk, in_chunks, matrix,
                                        search_in_blocks, without_surplus_copies)
from biograph.session import cut_lineage

ROWS_PER_CHUNK = 8192
QUERIES_AT_ONCE = 256
ROTATIONS = 3


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Each row times the Hadamard matrix, scaled to keep lengths."""
    n, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(n, width // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(n, width) / np.sqrt(width)


def rotate(rows: np.ndarray, table: int) -> np.ndarray:
    """The rows, padded to a power of two, under a table's pseudo-rotation."""
    width = 1 << max(0, rows.shape[1] - 1).bit_length()
    rows = np.pad(rows, ((0, 0), (0, width - rows.shape[1])))
    signs = np.random.default_rng(table).choice([-1.0, 1.0], (ROTATIONS, width))
    for flip in signs:
        rows = hadamard(rows * flip)
    return rows


def nearest_axes(rotated: np.ndarray, n: int) -> np.ndarray:
    """The n nearest signed axes of each row; axis i is i, its opposite i + width."""
    both = np.concatenate([rotated, -rotated], axis=1)
    n = min(n, both.shape[1])
    return np.argpartition(-both, n - 1, axis=1)[:, :n]


def _ranked(query: np.ndarray, query_id: int, near: np.ndarray, ids: np.ndarray,
            vectors: np.ndarray, k: int) -> tuple[int, np.ndarray, np.ndarray]:
    scores = np.einsum("ij,j->i", vectors[near], query)
    top = best(scores, ids[near], k)
    return int(query_id), ids[near[top]], scores[top]


def _probe(k: int, tables: int, probes: int, longest: float | None):
    """Search the buckets of each query's nearest axes.  ``longest`` is the
    largest squared length of any row, or None if all are about equally long."""
    def search(queries: pa.Table, chunk: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ids, vectors = chunk["id"].to_numpy(), matrix(chunk["vector"])
        query_ids, asked = queries["id"].to_numpy(), matrix(queries["vector"])
        level, turned = vectors, asked
        if longest is not None:
            # One coordinate more makes all rows equally long, so that angles to
            # a query order them like inner products.
            rest = np.maximum(0.0, longest - (vectors ** 2).sum(axis=1))
            level, turned = np.column_stack([vectors, np.sqrt(rest)]), np.pad(asked, ((0, 0), (0, 1)))
        buckets = [nearest_axes(rotate(level, t), 1)[:, 0] for t in range(tables)]
        for start in range(0, len(asked), QUERIES_AT_ONCE):
            some = turned[start:start + QUERIES_AT_ONCE]
            met = np.zeros((len(some), len(ids)), bool)
            for t, bucket in enumerate(buckets):
                rotated = rotate(some, t)
                probed = np.zeros((len(some), 2 * rotated.shape[1]), bool)
                np.put_along_axis(probed, nearest_axes(rotated, probes), True, axis=1)
                met |= probed[:, bucket]
            for i, candidates in enumerate(met, start):
                near = np.flatnonzero(candidates & (ids != query_ids[i]))
                yield _ranked(asked[i], query_ids[i], near, ids, vectors, k)
    return search


def _compare_all(k: int):
    def search(queries: pa.Table, chunk: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        ids, vectors = chunk["id"].to_numpy(), matrix(chunk["vector"])
        for query_id, query in zip(queries["id"].to_numpy(), matrix(queries["vector"])):
            yield _ranked(query, query_id, np.flatnonzero(ids != query_id), ids, vectors, k)
    return search


def near_vectors(rows: DataFrame, queries: DataFrame, k: int = 20, tables: int = 12,
                 probes: int = 12, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the k rows found with the
    largest inner product, in double precision, ties to smaller ids; all rows, if
    there are fewer.

    More ``tables`` and ``probes`` find more of the true neighbours and take
    longer.  Queries whose buckets hold fewer than k rows in the whole table are
    compared with every row.  Vectors are equally long.  A query's own row, found by its id, is
    no candidate.  Rows and queries whose vector is null, empty, zero or holds
    a null or non-finite number take no part, nor do rows without an id.  Rows
    that repeat an id count as often as they occur; a query that repeats is
    answered once over.  Other columns are left behind."""
    def usable(some: DataFrame) -> DataFrame:
        return finite_vectors(some, row_id, vector).where(F.exists("vector", lambda x: x != 0))

    index = in_chunks(cut_lineage(without_surplus_copies(usable(rows), k)), ROWS_PER_CHUNK)
    squared = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    longest, shortest = index.agg(F.max(squared), F.min(squared)).first()
    if longest is not None and longest - shortest <= 1e-3 * longest:
        longest = None
    asked = usable(queries).dropDuplicates(["id"])
    found = cut_lineage(search_in_blocks(index, for_every_chunk(asked, index), k,
                                         _probe(k, tables, probes, longest), "double"))
    full = found.where(F.col("rank") == k).select("query_id")
    few = asked.join(full, asked["id"] == full["query_id"], "left_anti")
    compared = search_in_blocks(index, for_every_chunk(few, index), k, _compare_all(k), "double")
    return found.join(full, "query_id", "left_semi").select(*compared.columns).unionByName(compared)
