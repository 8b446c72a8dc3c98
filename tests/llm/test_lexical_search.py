"""Ranked search against scoring every document directly."""

import math
import random
import re
from collections import Counter

import pytest

from biograph.llm import lexical_search
from biograph.llm.lexical_search import rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def words(text):
    return Counter(WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def expected(documents, items, k):
    docs = [(i, words(t)) for i, t in documents if words(t)]
    n, total = len(docs), sum(w.total() for _, w in docs)
    held = Counter(w for _, d in docs for w in d)
    out = []
    for item in {i for i, _ in items}:
        asked = {w for i, t in items if i == item for w in words(t) if w in held}
        scores = []
        for doc, d in docs:
            m = 100 - 50 + 50 * d.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1)))
                        * (10**9 * d[w] // (1000 * d[w] + 20 * m)) for w in asked)
            if score > 0 and doc is not None:
                scores.append((-score, doc))
        out += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out, key=repr)


@pytest.mark.parametrize("segment, block", [(2_000_000, 200_000), (500, 20)])
def test_ranks_equal_direct_scoring(spark, monkeypatch, segment, block):
    monkeypatch.setattr(lexical_search, "SEGMENT_POSTINGS", segment)
    monkeypatch.setattr(lexical_search, "BLOCK_WORDS", block)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    monkeypatch.setattr(lexical_search, "SLICE", 1000)
    rng = random.Random(4)
    vocabulary = ["The", "the", "of", "Ärzte", "ärzte", "x1", "I", "ſ", "𝒳", "K"] + [f"w{i}" for i in range(60)]

    def text(n):
        return "".join(rng.choices(vocabulary, [1 / (i + 1) for i in range(70)])[0]
                       + rng.choice([" ", ", ", "\n", "_", "\x00", "-"]) for _ in range(n))

    documents = [(i, text(rng.randrange(60))) for i in range(300)]
    documents += [(1000 + i, "the same words w1 w2") for i in range(80)] \
        + [(5, "w3 w3 again"), (5, "w3 w3 again"), (None, "w1 w4"), (6, None), (7, ""), (8, "--"),
           (9, text(20_000))]
    items = [(i, text(12)) for i in range(12)] + [(20, "w1 w2"), (20, "w1 w3"), (21, None), (22, "unknown"),
                                                 (None, "w4 w5"), (23, text(3000))]
    docs = spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int")
    asked = spark.createDataFrame([(*i, "x") for i in items], "item_id long, text string, word string")
    got = sorted(map(tuple, rank_documents(docs.repartition(3), asked, k=15).collect()), key=repr)
    assert got == expected(documents, items, 15)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("a", "a b")], "item_id string, text string")
    assert rank_documents(docs.limit(0), items).count() == 0
    assert rank_documents(docs, items.limit(0)).count() == 0
    assert rank_documents(docs, items).columns == ["item_id", "rank", "doc_id", "score"]
