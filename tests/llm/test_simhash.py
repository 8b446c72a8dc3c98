"""SimHash near-duplicates against a brute-force version."""

import numpy as np
import pytest
import xxhash

from biograph.llm import simhash as sh


def plain_fingerprint(text, width):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    words = [w for w in lowered.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + width]) for i in range(max(1, len(words) - width + 1))]
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64)
               if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))


def plain_groups(prints, max_bits):
    group = {p: p for p in prints}

    def find(p):
        while group[p] != p:
            p = group[p]
        return p

    values = sorted(group)
    for i, a in enumerate(values):
        for b in values[:i]:
            if ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits:
                group[find(a)] = find(b)
    return {p: find(p) for p in prints}


@pytest.mark.parametrize("text", [None, "", " \n\t", "One", "a b c d e f", "É x Y z k l m",
                                  "word " * 3000, "A\x0bB\x0cc D  e\r\nf g"])
def test_fingerprint_matches_definition(text):
    assert sh.simhash(text, 4) % 2**64 == plain_fingerprint(text, 4)


@pytest.mark.parametrize("max_bits,most_values", [(2, 10**8), (4, 10**8), (4, 20_000)])
def test_links_connect_the_same_fingerprints_as_all_pairs(spark, monkeypatch, max_bits, most_values):
    monkeypatch.setattr(sh, "FINGERPRINTS_PER_KEY", 20)
    rng = np.random.default_rng(3)
    prints = set()
    for _ in range(40):  # chains and crowds around random centres
        p = int(rng.integers(-2**63, 2**63)) % 2**64
        for _ in range(int(rng.integers(1, 12))):
            prints.add(p - 2**64 if p >= 2**63 else p)
            for b in rng.integers(0, 64, int(rng.integers(1, 7))):
                p ^= 1 << int(b)
    expected = plain_groups(prints, max_bits)
    df = spark.createDataFrame([(p,) for p in prints], "fingerprint long")
    links = [(r.u, r.v) for r in sh.near_links(df, max_bits, most_values).collect()]
    group = {p: p for p in prints}
    for u, v in links * 40:
        group[u] = group[v] = min(group[u], group[v])
    sizes = {}
    for p in prints:
        sizes.setdefault(expected[p], set()).add(group[p])
    assert all(len(s) == 1 for s in sizes.values())
    assert len({expected[p] for p in prints}) == len(set(group.values()))


def test_crowded_keys_are_split(spark):
    rng = np.random.default_rng(5)
    flips = rng.integers(0, 64, (3000, 6))  # a crowd within six bits of one value
    prints = {sum(1 << int(b) for b in set(row)) for row in flips}
    df = spark.createDataFrame([(p - 2**64 if p >= 2**63 else p,) for p in prints], "fingerprint long")
    routed = sh._route(df, 2, 3, 10**6)
    central = routed.where("left = 2").groupBy("taken", "key").count()
    assert central.agg({"count": "max"}).first()[0] * 1000 <= 10**6
    assert routed.select("taken").distinct().count() > 1


def test_crowded_key_is_worked_on_in_blocks(monkeypatch):
    monkeypatch.setattr(sh, "VALUE_BLOCK", 500)
    base = np.array([5, 5 ^ 1 << 40, 1 << 63], np.uint64)
    found = [pair for value, row in sh._emitted(base, np.arange(3), np.array([2, 2, 1]),
                                                list(range(50)))
             for pair in zip(value.tolist(), row.tolist())]
    assert len(found) == len(set(found)) == 2 * (1 + 50 + 1225) + 51


def test_groups_with_odd_rows(spark):
    # Texts made up for the test.
    long = " ".join(f"w{i}" for i in range(400))
    rows = [(5, long, "x"), (3, long + " tail", "x"), (9, "unlike " * 3 + "anything else here", "x"),
            (7, None, None), (8, "", "y"), (5, long, "x"), (None, long, "z")]
    df = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r.doc_id or 0, r.component_id) for r in
                 sh.near_duplicate_groups(df, shingle_words=4).collect())
    assert got == [(0, 3), (3, 3), (5, 3), (5, 3), (7, 7), (8, 7), (9, 9)]
    assert sh.near_duplicate_groups(df.limit(0)).count() == 0


def test_odd_distance_is_refused(spark):
    with pytest.raises(ValueError):
        sh.near_links(spark.createDataFrame([(1,)], "fingerprint long"), 3)
