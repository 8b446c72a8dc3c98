"""Similarity joins and approximate counts on made-up sets, against brute force."""

import random

import pytest

from biograph.operators.degrees import approx_compound_degrees
from biograph.operators.similarity import jaccard_pairs, minhash_pairs


@pytest.fixture(scope="module")
def sets():
    """Sets in families that share most tokens, one token that nearly all hold,
    and twenty equal sets."""
    rng = random.Random(8)
    out = {}
    for family in range(40):
        base = rng.sample(range(3000), rng.randrange(4, 30))
        for member in range(5):
            kept = {t for t in base if rng.random() < 0.85}
            out[f"{family:02}-{member}"] = kept | {-1} | set(rng.sample(range(3000), 2))
    return out | {f"same-{i:02}": {-1, 1, 2} for i in range(20)}


def plain_pairs(sets, least):
    keys = sorted(sets)
    pairs = {(a, b): (len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
             for i, a in enumerate(keys) for b in keys[i + 1:]}
    return {k: v for k, v in pairs.items() if v[0] and v[1] >= least}


def rows(spark, sets):
    return spark.createDataFrame([(k, t) for k, s in sets.items() for t in s for _ in range(1 + t % 2)],
                                 "k string, t int")


@pytest.mark.parametrize("least", [0.3, 0.5, 0.8])
def test_exact_join_matches_brute_force(spark, sets, least):
    expected = plain_pairs(sets, least)
    assert len(expected) >= 190
    got = {(r.key_a, r.key_b): (r.shared, r.jaccard)
           for r in jaccard_pairs(rows(spark, sets), "k", "t", least).collect()}
    assert got.keys() == expected.keys()
    assert all(got[p][0] == n and abs(got[p][1] - j) < 1e-9 for p, (n, j) in expected.items())


def test_hashed_join_finds_close_pairs_and_scores_them_right(spark, sets):
    every = plain_pairs(sets, 0.0)
    got = {(r.key_a, r.key_b): r[2]
           for r in minhash_pairs(rows(spark, sets), "k", "t", 0.5).collect()}
    assert all(abs(j - every[p][1]) < 1e-9 for p, j in got.items())
    assert {p for p, (_, j) in every.items() if j >= 0.7} <= got.keys()


def test_small_gene_sets_are_counted_within_five_percent(spark):
    sizes = {f"Compound::{i}": 1 + i % 60 for i in range(4000)}
    edges = spark.createDataFrame([(c, "CuG", f"Gene::{c}-{i}") for c, n in sizes.items() for i in range(n)],
                                  "source string, metaedge string, target string")
    got = {r[0]: r[1] for r in approx_compound_degrees(edges).collect()}
    assert all(abs(got[c] - n) <= 0.05 * n for c, n in sizes.items())
