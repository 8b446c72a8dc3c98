"""Near-duplicate texts by SimHash fingerprints, found by meeting in the middle.

Two fingerprints that differ in at most 2r bits have a value between them that
differs from each in at most r bits.  So every distinct fingerprint emits all
values within r bits of it, and fingerprints that meet in a value are linked.
No pair is missed, and no pairs are built from a group that meets in one value:
all of it lies within 2r bits, so links to its smallest member connect it.

The values are not shuffled one by one.  A fingerprint goes once to each key,
its leading bits with up to r of them flipped, and the task that holds a key
emits there the values that start with it.  Copies of a text share a
fingerprint and count once.  A key that a crowd of similar fingerprints comes
to is split by further bits until no key emits more than a bounded number of values.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.operators.algorithms import component_labels
from biograph.session import cut_lineage

BITS = 64
SEED = 42
# Shingles hashed at a time, values emitted at a time, fingerprints that a key
# holds on average before its neighbours are counted in, and values that a key
# may emit before it is split; on average it emits some 1.5 million.
HASH_BLOCK = 1 << 17
VALUE_BLOCK = 1 << 22
FINGERPRINTS_PER_KEY = 500
MOST_VALUES = 1 << 24
# Bits by which a split key grows.  The last bit is never part of a key.
KEY_STEP = 8
LONGEST_KEY = BITS - 1


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number.

    A-Z are lower-cased and the text is split at ASCII white space; each run of
    ``shingle_words`` words, joined by spaces, is hashed with XXH64.  A bit is 1
    if it is set in more than half of the hashes.  A shorter text counts as one
    shingle; one without words has the fingerprint 0."""
    words = (text or "").encode("utf-8").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    firsts, lasts = starts[:len(words) - width + 1], ends[width - 1:]
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for at in range(0, len(firsts), HASH_BLOCK):
        spans = zip(firsts[at:at + HASH_BLOCK].tolist(), lasts[at:at + HASH_BLOCK].tolist())
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, BITS)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(firsts), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, text: str = "text", into: str = "fingerprint",
                 shingle_words: int = 5) -> DataFrame:
    """``documents`` with their texts' fingerprints in the long column ``into``."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle_words) for t in texts], pa.int64())

    return documents.withColumn(into, of(text))


def _emitted(base: np.ndarray, row: np.ndarray, left: np.ndarray,
             free: list[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(value, row) for every value that ``base`` gives by flipping up to
    ``left`` of the ``free`` bits, in blocks that hold all rows of a value."""
    sizes = [sum(math.comb(len(free), k) for k in range(n + 1)) for n in range(left.max() + 1)]
    if np.array(sizes)[left].sum() <= VALUE_BLOCK or not free:
        values, rows = [], []
        for flips in range(left.max() + 1):
            near = left >= flips
            masks = np.array([sum(1 << b for b in c) for c in combinations(free, flips)], np.uint64)
            values.append((base[near][:, None] ^ masks).ravel())
            rows.append(np.repeat(row[near], len(masks)))
        yield np.concatenate(values), np.concatenate(rows)
        return
    bit, rest = np.uint64(1 << free[0]), free[1:]
    for side in (np.uint64(0), bit):
        spent = left - ((base & bit) != side)
        near = spent >= 0
        if near.any():
            yield from _emitted(base[near] & ~bit | side, row[near], spent[near], rest)


def _connected(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the smallest row that the links a-b connect it to."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            return label


def _links_of_key(prints: np.ndarray, left: np.ndarray, key_bits: int, keyed: np.ndarray,
                  max_bits: int) -> np.ndarray:
    """For fingerprints (sorted) that came to one key, the smallest fingerprint
    that the key's values connect each to.  ``keyed`` are the fingerprints with
    the key's own leading bits."""
    n, links = len(prints), [np.zeros(0, np.int64)]
    for value, row in _emitted(keyed, np.arange(n), left, list(range(BITS - key_bits))):
        ordered = np.sort(value)
        shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        if not len(shared):
            continue
        at = np.searchsorted(shared, value)
        at[at == len(shared)] = 0
        met = shared[at] == value
        at, row = at[met], row[met]
        least = np.full(len(shared), n)
        np.minimum.at(least, at, row)
        links.append(np.unique(least[at] * n + row))
    a, b = np.divmod(np.unique(np.concatenate(links)), n)
    near = np.bitwise_count(prints[a] ^ prints[b]) <= max_bits
    return prints[_connected(a[near], b[near], n)]


def _extend_keys(routed: DataFrame, taken: int, bits: int, radius: int) -> DataFrame:
    """``routed`` rows (fingerprint, key, left and others) with keys of ``taken``
    bits, sent on to all keys with ``bits`` more that flipping up to ``left`` of
    these bits leads to."""
    flips = [(sum(1 << b for b in c), n) for n in range(min(radius, bits) + 1)
             for c in combinations(range(bits), n)]
    own = F.shiftrightunsigned("fingerprint", BITS - taken - bits).bitwiseAND(F.lit((1 << bits) - 1))
    return routed.withColumn("flip", F.explode(F.array(*[
        F.struct(F.lit(mask).cast("long").alias("mask"), F.lit(n).alias("n")) for mask, n in flips]))) \
        .where(F.col("flip.n") <= F.col("left")).withColumns({
            "key": F.shiftleft("key", bits).bitwiseOR(own.bitwiseXOR(F.col("flip.mask"))),
            "left": F.col("left") - F.col("flip.n")}).drop("flip")


def _route(prints: DataFrame, radius: int, key_bits: int, most_values: int) -> DataFrame:
    """(fingerprint, key, left, taken): every fingerprint at each key, of
    ``taken`` leading bits, that up to ``radius`` flips lead to; ``left`` are
    the flips that remain for the other bits."""
    def first_keys(rows: DataFrame) -> DataFrame:
        start = {"key": F.lit(0).cast("long"), "left": F.lit(radius)}
        return _extend_keys(rows.withColumns(start), 0, key_bits, radius)

    def crowded_keys(rows: DataFrame, taken: int) -> DataFrame:
        emitted = F.array(*[F.lit(sum(math.comb(BITS - taken, k) for k in range(left + 1))).cast("long")
                            for left in range(radius + 1)])
        values = rows.groupBy("key").agg(F.sum(F.col("n") * emitted[F.col("left")]).alias("values"))
        # Dealt out anew, so that joins with them shuffle both sides and can
        # split a crowded key's rows.
        return cut_lineage(values.where(F.col("values") > most_values).select("key").repartition(8))

    # What comes to the first keys follows from how many fingerprints start alike.
    head = F.col("fingerprint").bitwiseAND(F.lit(-1 << BITS - key_bits))
    heads = prints.groupBy(head.alias("fingerprint")).agg(F.count(F.lit(1)).alias("n"))
    crowded = crowded_keys(first_keys(heads), key_bits)
    routed, placed, taken = first_keys(prints), [], key_bits
    while taken < LONGEST_KEY and not crowded.isEmpty():
        placed.append(routed.join(crowded, "key", "left_anti").withColumn("taken", F.lit(taken)))
        more = min(KEY_STEP, LONGEST_KEY - taken)
        routed = cut_lineage(_extend_keys(routed.join(crowded, "key", "left_semi"), taken, more, radius))
        taken += more
        crowded = crowded_keys(routed.withColumn("n", F.lit(1)), taken)
    return reduce(DataFrame.unionByName, placed, routed.withColumn("taken", F.lit(taken)))


def near_links(prints: DataFrame, max_bits: int = 4, most_values: int = MOST_VALUES) -> DataFrame:
    """Links (u, v) between distinct fingerprints, given in the long column
    ``fingerprint``, such that two fingerprints are connected by links exactly
    if steps of at most ``max_bits`` differing bits connect them."""
    if max_bits % 2 or not 0 < max_bits < 16:
        raise ValueError("max_bits must be an even number from 2 to 14")
    key_bits = min(30, max(1, round(math.log2(max(1, prints.count()) / FINGERPRINTS_PER_KEY + 1))))

    def links(group: pa.Table) -> pa.Table:
        prints = group["fingerprint"].to_numpy().view(np.uint64)
        order = np.argsort(prints)
        prints, left = prints[order], group["left"].to_numpy()[order].astype(np.int64)
        taken = group["taken"][0].as_py()
        low = np.uint64((1 << BITS - taken) - 1)
        keyed = prints & low | np.uint64(group["key"][0].as_py() << BITS - taken)
        first = _links_of_key(prints, left, taken, keyed, max_bits)
        moved = first != prints
        return pa.table({"u": prints[moved].view(np.int64), "v": first[moved].view(np.int64)})

    return _route(prints, max_bits // 2, key_bits, most_values) \
        .groupBy("taken", "key").applyInArrow(links, "u long, v long")


def near_duplicate_groups(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                          shingle_words: int = 5, max_bits: int = 4) -> DataFrame:
    """One row per document: its id under the given name, ``fingerprint``
    (long) and ``component_id``, the smallest document id that links between
    fingerprints of at most ``max_bits`` differing bits lead to.

    Null, empty and blank texts have the fingerprint 0 and are linked like any
    others.  Repeated rows stay, each with the same result.  A null id gets its
    group's smallest id, null if the group has no other.  No rows give no rows;
    other columns are left behind."""
    marked = cut_lineage(fingerprints(documents.select(F.col(doc_id), F.col(text)), text,
                                      "fingerprint", shingle_words).drop(text))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min(doc_id).alias("first")))
    labels = component_labels(near_links(distinct, max_bits))
    grouped = distinct.join(labels.withColumnRenamed("id", "fingerprint"), "fingerprint", "left") \
        .withColumn("component", F.coalesce("component", "fingerprint"))
    # Joined by another expression than they are grouped by, both sides get
    # shuffled, and adaptive execution can split a very large component.
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id")) \
        .select(F.struct("component").alias("group"), "component_id")
    members = grouped.withColumn("group", F.struct("component")).join(smallest, "group") \
        .select("fingerprint", "component_id")
    return marked.join(members, "fingerprint").select(doc_id, "fingerprint", "component_id")
