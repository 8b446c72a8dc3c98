"""Exact and approximate vector search against all inner products."""

import numpy as np
import pytest

from biograph.llm import cross_polytope, metric_tree

ODD = [(9001, None), (9002, []), (9003, [1.0] * 15 + [None]), (9004, [float("nan")] * 16),
       (9005, [float("inf")] * 16), (None, [1.0] * 16)]


def table(spark, ids, vectors):
    rows = [(int(i), [float(x) for x in v]) for i, v in zip(ids, vectors)]
    return spark.createDataFrame(rows + ODD, "vec_id long, embedding array<double>")


def plain(ids, vectors, step, k):
    out = {}
    for i, v in zip(ids, vectors):
        if i % step == 0:
            scores = vectors @ v
            order = [j for j in np.lexsort((ids, -scores)) if ids[j] != i][:k]
            out[int(i)] = [(int(ids[j]), float(scores[j])) for j in order]
    return out


def found(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, float(r.score)))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("page, tree", [(8, 100), (128, 8192)])
def test_trees_find_the_exact_best_with_ties(spark, monkeypatch, page, tree):
    monkeypatch.setattr(metric_tree, "PAGE_ENTRIES", page)
    monkeypatch.setattr(metric_tree, "ROWS_PER_TREE", tree)
    rng = np.random.default_rng(0)
    vectors = rng.integers(-3, 4, (600, 16)).astype(float)
    vectors[200:300] = vectors[0]  # a crowd of copies
    vectors[300] = 0
    ids = rng.permutation(600)
    df = table(spark, ids, vectors)
    got = found(metric_tree.top_inner_products(df, df.where("vec_id % 7 = 0"), k=5))
    expected = plain(ids, vectors, 7, 5)
    assert got == expected


def test_trees_built_in_pages_rule_nothing_out_wrongly():
    rng = np.random.default_rng(4)
    vectors = rng.integers(-20, 21, (3000, 8)).astype(float)
    squared = (vectors ** 2).sum(1)
    level = np.column_stack([vectors, np.sqrt(squared.max() - squared)])
    ids = np.arange(3000)
    old, metric_tree.PAGE_ENTRIES = metric_tree.PAGE_ENTRIES, 16
    try:
        pages = [(p["leaf"], p["ids"], p["vectors"].reshape(-1, 9), p["radii"], p["to_parent"])
                 for p in metric_tree.build_pages(ids, level)]
    finally:
        metric_tree.PAGE_ENTRIES = old
    for q in range(0, 3000, 50):
        found_ids, _ = metric_tree.best_first(vectors[q], q, pages, 10)
        scores = vectors @ vectors[q]
        order = [j for j in np.lexsort((ids, -scores)) if j != q][:10]
        assert found_ids.tolist() == order


def test_trees_rule_out_most_rows_of_other_clusters():
    rng = np.random.default_rng(6)
    centres = rng.integers(-60, 61, (50, 16))
    vectors = (centres[rng.integers(0, 50, 6000)] + rng.integers(-3, 4, (6000, 16))).astype(float)
    squared = (vectors ** 2).sum(1)
    level = np.column_stack([vectors, np.sqrt(squared.max() - squared)])

    class Counted(list):
        products = 0

        def __getitem__(self, page):
            self.products += len(super().__getitem__(page)[1])
            return super().__getitem__(page)

    pages = Counted((p["leaf"], p["ids"], p["vectors"].reshape(-1, 17), p["radii"], p["to_parent"])
                    for p in metric_tree.build_pages(np.arange(6000), level))
    for q in range(0, 6000, 60):
        found_ids, scores = metric_tree.best_first(vectors[q], q, pages, 20)
        expected = np.delete(vectors @ vectors[q], q)
        assert scores.tolist() == np.sort(expected)[:-21:-1].tolist()
    assert pages.products < 0.3 * 100 * 6000


def test_queries_whose_buckets_hold_too_few_rows_meet_all(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(300, 16))
    df = table(spark, np.arange(300), vectors)
    got = found(cross_polytope.near_vectors(df, df.where("vec_id % 50 = 0"), k=20, tables=1, probes=1))
    expected = plain(np.arange(300), vectors, 50, 20)
    exact = [q for q in got if [i for i, _ in got[q]] == [i for i, _ in expected[q]]]
    assert all(len(rows) == 20 for rows in got.values()) and exact


def test_hashing_finds_nine_of_ten_neighbours(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(40, 16))
    vectors = centres[rng.integers(0, 40, 2000)] + 0.4 * rng.normal(size=(2000, 16))
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(2000)
    df = table(spark, ids, vectors)
    got = found(cross_polytope.near_vectors(df, df.where("vec_id % 20 = 0"), k=20))
    expected = plain(ids, vectors, 20, 20)
    assert got.keys() == expected.keys()
    hits = sum(len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert hits >= 0.9 * 20 * len(expected)
    for q, rows in got.items():
        assert all(abs(score - vectors[i] @ vectors[q]) < 1e-12 for i, score in rows)


@pytest.mark.parametrize("search", [metric_tree.top_inner_products, cross_polytope.near_vectors])
def test_few_and_no_rows(spark, search):
    df = table(spark, [0, 1, 2], np.eye(3, 16))
    got = found(search(df, df.where("vec_id = 0"), k=20))
    assert got == {0: [(1, 0.0), (2, 0.0)]}
    assert search(df.limit(0), df.limit(0)).count() == 0


@pytest.mark.parametrize("search", [metric_tree.top_inner_products, cross_polytope.near_vectors])
def test_repeated_rows_of_a_query_take_no_places(spark, search):
    df = table(spark, [0] * 6 + [1, 2, 3, 4, 4, 5], [np.eye(16)[0]] * 12)
    got = found(search(df, df.where("vec_id = 0").limit(1), k=5))
    assert got == {0: [(1, 1.0), (2, 1.0), (3, 1.0), (4, 1.0), (4, 1.0)]}
