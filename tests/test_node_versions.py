"""Node version history when one id holds most rows and its history is split
over many partitions: the result equals a sequential scan per id."""

import datetime as dt
import random

import pytest

from biograph.operators.nodes import node_versions

SCHEMA = ("id string, name string, kind string, release int, file_id bigint, "
          "line_no bigint, loaded_at timestamp_ntz")


def made_up_rows(seed=11):
    """Node lines invented for the test: one hot id with a long history of
    renames (including null names and repeats), a few small ids, exact copies."""
    rng = random.Random(seed)
    base = dt.datetime(2025, 1, 1)
    rows = []
    line = 2
    for f in range(1, 6):
        for _ in range(120):
            ident = "Gene::HOT" if rng.random() < 0.8 else f"Gene::G{rng.randrange(6)}"
            name = rng.choice(["a", "a", "b", None, "c"])
            kind = rng.choice(["Gene", "Gene", None])
            rows.append((ident, name, kind, 1, f * 1_000_000 + 1, line,
                         base + dt.timedelta(seconds=rng.randrange(10**6))))
            line += 1
    rows += rows[::37]            # exact copies of some lines
    rng.shuffle(rows)
    return rows


def sequential_versions(rows):
    lines = {(r[4], r[5]): r for r in rows}
    out = []
    by_id = {}
    for r in sorted(lines.values(), key=lambda r: (r[0], r[4], r[5])):
        by_id.setdefault(r[0], []).append(r)
    for ident, rs in by_id.items():
        starts = [r for i, r in enumerate(rs)
                  if i == 0 or (rs[i - 1][1], rs[i - 1][2]) != (r[1], r[2])]
        for v, r in enumerate(starts):
            nxt = starts[v + 1][6] if v + 1 < len(starts) else None
            out.append((ident, v + 1, r[1], r[2], r[6], nxt))
    return sorted(out, key=repr)


@pytest.mark.parametrize("partitions", [1, 5, 16, 64])
def test_split_history_matches_sequential_scan(spark, partitions):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted((tuple(r) for r in node_versions(df, partitions).collect()), key=repr)
    assert got == sequential_versions(rows)


@pytest.mark.parametrize("partitions", [1, 7, 32])
def test_row_numbers_of_a_split_key(spark, partitions):
    from biograph.operators.ordering import row_number_within
    rng = random.Random(5)
    rows = [("hot" if rng.random() < 0.7 else f"k{rng.randrange(5)}", rng.choice(["x", "y", None]), i)
            for i in range(700)]
    df = spark.createDataFrame(rows, "key string, label string, i int")
    got = sorted((tuple(r) for r in row_number_within(df, "key", ["label", "i"], "n",
                                                      partitions).collect()), key=repr)
    want = []
    for key in {r[0] for r in rows}:
        mine = sorted((r for r in rows if r[0] == key),
                      key=lambda r: (r[1] is not None, r[1] or "", r[2]))
        want += [(k, label, i, n + 1) for n, (k, label, i) in enumerate(mine)]
    assert got == sorted(want, key=repr)
