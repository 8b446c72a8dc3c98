"""Set-similarity joins: pairs of keys whose token sets overlap strongly.

Exact join (``jaccard_pairs``) uses prefix filtering with positions
(Vernica, Carey and Li, "Efficient parallel set-similarity joins using
MapReduce", SIGMOD 2010).  Tokens are ordered rarest first; a pair with
Jaccard >= t must share a token within both sets' prefixes of length
|A| - ceil(t|A|) + 1, so only prefix tokens generate candidates.  Frequent
tokens such as the hub gene sort last and almost never sit in a prefix.
A pair meeting at a token that is the last of both sets overlaps in that
token alone, which reaches t only for sets with |A| + |B| <= 1 + 1/t; such
"last-token" rows are therefore only joined with each other when the sets
are that small, so the hub's group never yields all of its pairs.  Every
candidate is then verified by counting its shared tokens exactly.

Approximate join (``minhash_pairs``) finds candidate pairs by MinHash
signatures (per key and hash function the minimum hash over its tokens) cut
into bands, and scores them exactly; it may miss pairs near the threshold.
"""

from __future__ import annotations

import math
import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.operators.ordering import row_number_within
from biograph.session import cut_lineage

_EPS = 1e-9


def _required(t: float, size):
    """ceil(t * size), robust to floating error."""
    return F.ceil(F.lit(t) * size - F.lit(_EPS))


def jaccard_pairs(sets: DataFrame, key: str, token: str, min_jaccard: float,
                  left: str = "key_a", right: str = "key_b") -> DataFrame:
    """All pairs (left < right) with Jaccard of their distinct token sets at
    least ``min_jaccard`` and at least one shared token: (left, right,
    shared, jaccard)."""
    t = float(min_jaccard)
    entries = sets.select(F.col(key).alias("k"), F.col(token).alias("tok")) \
        .where(F.col("k").isNotNull() & F.col("tok").isNotNull()).distinct()
    freq = entries.groupBy("tok").agg(F.count(F.lit(1)).alias("_df"))
    ranked = entries.join(freq, "tok")
    sizes = entries.groupBy("k").agg(F.count(F.lit(1)).alias("size"))
    pos = row_number_within(ranked, "k", ["_df", "tok"], "pos").join(sizes, "k") \
        .select("k", "tok", "pos", "size")
    prefix = pos.where(F.col("pos") <= F.col("size") - _required(t, F.col("size")) + 1)
    prefix = prefix.withColumn("rem", F.col("size") - F.col("pos"))

    a = prefix.select(F.col("k").alias("ka"), "tok", F.col("size").alias("sa"),
                      F.col("rem").alias("ra"))
    b = prefix.select(F.col("k").alias("kb"), "tok", F.col("size").alias("sb"),
                      F.col("rem").alias("rb"))
    length_ok = (F.col("sb") >= F.lit(t) * F.col("sa") - F.lit(_EPS)) & \
                (F.col("sa") >= F.lit(t) * F.col("sb") - F.lit(_EPS))
    overlap_needed = F.ceil(F.lit(t / (1.0 + t)) * (F.col("sa") + F.col("sb")) - F.lit(_EPS))
    # Candidates meeting at a token that is not the last of set a.
    inner = a.where(F.col("ra") > 0).join(b, "tok").where(
        (F.col("ka") != F.col("kb")) & length_ok
        & (F.lit(1) + F.least(F.col("ra"), F.col("rb")) >= overlap_needed))
    # Candidates meeting at the last token of both sets: tiny sets only.
    max_pair = math.floor(1.0 + 1.0 / t + _EPS)
    tails_a = a.where((F.col("ra") == 0) & (F.col("sa") < max_pair))
    tails_b = b.where((F.col("rb") == 0) & (F.col("sb") < max_pair))
    tail = tails_a.join(tails_b, "tok").where(
        (F.col("ka") < F.col("kb")) & (F.col("sa") + F.col("sb") <= max_pair) & length_ok)
    cands = inner.select("ka", "kb", "sa", "sb").unionByName(tail.select("ka", "kb", "sa", "sb"))
    pairs = cands.select(
        F.least("ka", "kb").alias("lo"), F.greatest("ka", "kb").alias("hi"),
        F.when(F.col("ka") < F.col("kb"), F.col("sa")).otherwise(F.col("sb")).alias("s_lo"),
        F.when(F.col("ka") < F.col("kb"), F.col("sb")).otherwise(F.col("sa")).alias("s_hi"),
    ).distinct()

    # Verify: expand each pair by the tokens of its smaller set and probe the other.
    small_is_lo = F.col("s_lo") <= F.col("s_hi")
    probe = pairs.select("lo", "hi", "s_lo", "s_hi",
                         F.when(small_is_lo, F.col("lo")).otherwise(F.col("hi")).alias("k"),
                         F.when(small_is_lo, F.col("hi")).otherwise(F.col("lo")).alias("other"))
    expanded = probe.join(entries, "k")
    hits = expanded.join(entries.select(F.col("k").alias("other"), "tok"), ["other", "tok"],
                         "left_semi")
    shared = hits.groupBy("lo", "hi", "s_lo", "s_hi").agg(F.count(F.lit(1)).alias("shared"))
    scored = shared.select(
        F.col("lo").alias(left), F.col("hi").alias(right), "shared",
        (F.col("shared") / (F.col("s_lo") + F.col("s_hi") - F.col("shared"))).alias("jaccard"))
    return scored.where((F.col("shared") >= 1) & (F.col("jaccard") >= F.lit(t) - F.lit(_EPS)))


_MERSENNE = (1 << 31) - 1


def minhash_signatures(sets: DataFrame, key: str, token: str, num_hashes: int = 120,
                       seed: int = 7) -> DataFrame:
    """(k, sig) with sig[i] = min over the key's tokens of h_i(token), where
    h_i(x) = (a_i * x + b_i) mod (2^31 - 1) over a 31-bit hash of the token.
    All minima are taken in one grouped aggregate, partly before its shuffle.
    A fixed seed gives the same signatures on every run."""
    rng = random.Random(seed)
    coeffs = [(rng.randrange(1, _MERSENNE), rng.randrange(0, _MERSENNE))
              for _ in range(num_hashes)]
    x = F.xxhash64(F.col(token)).bitwiseAND(F.lit(_MERSENNE).cast("bigint"))
    entries = sets.where(F.col(key).isNotNull()).select(F.col(key).alias("k"), x.alias("_x"))
    return entries.groupBy("k").agg(F.array(*[
        F.min((F.lit(a).cast("bigint") * F.col("_x") + F.lit(b)) % F.lit(_MERSENNE))
        for a, b in coeffs]).alias("sig"))


def minhash_pairs(sets: DataFrame, key: str, token: str, min_jaccard: float = 0.5,
                  num_hashes: int = 120, band_rows: int = 3, seed: int = 7,
                  left: str = "key_a", right: str = "key_b") -> DataFrame:
    """Pairs found by hashing whose Jaccard is at least ``min_jaccard``.

    Signatures are cut into bands of ``band_rows`` values; keys agreeing on a
    whole band share a bucket and become candidates.  With 120 hashes in 40
    bands of 3, a pair at Jaccard 0.7 is a candidate with probability above
    1 - 1e-7.  Keys with equal signatures share one bucket instead of one per
    band.  Candidates are then scored exactly by the tokens they share."""
    entries = sets.select(F.col(key).alias("k"), F.col(token).alias("tok")) \
        .where(F.col("k").isNotNull() & F.col("tok").isNotNull()).distinct()
    sigs = cut_lineage(minhash_signatures(entries, "k", "tok", num_hashes, seed)
                       .select("k", F.xxhash64("sig").alias("whole"), F.array(*[
                           F.xxhash64(F.lit(j), *[F.col("sig")[j * band_rows + i]
                                                  for i in range(band_rows)])
                           for j in range(num_hashes // band_rows)]).alias("bands")))
    alike = sigs.groupBy("whole").agg(F.first("bands").alias("bands"))
    banded = alike.select("whole", F.posexplode("bands").alias("band", "bucket"))
    near = banded.alias("a").join(banded.alias("b"), ["band", "bucket"]) \
        .where(F.col("a.whole") < F.col("b.whole")) \
        .select(F.col("a.whole").alias("wa"), F.col("b.whole").alias("wb")).distinct() \
        .unionByName(alike.select(F.col("whole").alias("wa"), F.col("whole").alias("wb")))
    ka = sigs.select(F.col("whole").alias("wa"), F.col("k").alias("ka"))
    kb = sigs.select(F.col("whole").alias("wb"), F.col("k").alias("kb"))
    pairs = near.join(ka, "wa").join(kb, "wb") \
        .where((F.col("wa") != F.col("wb")) | (F.col("ka") < F.col("kb"))) \
        .select(F.least("ka", "kb").alias("lo"), F.greatest("ka", "kb").alias("hi"))
    sizes = entries.groupBy("k").agg(F.count(F.lit(1)).alias("size"))
    shared = pairs.join(entries.withColumnRenamed("k", "lo"), "lo") \
        .join(entries.withColumnRenamed("k", "hi"), ["hi", "tok"], "left_semi") \
        .groupBy("lo", "hi").agg(F.count(F.lit(1)).alias("shared"))
    scored = shared.join(sizes.select(F.col("k").alias("lo"), F.col("size").alias("sa")), "lo") \
        .join(sizes.select(F.col("k").alias("hi"), F.col("size").alias("sb")), "hi")
    return scored.select(
        F.col("lo").alias(left), F.col("hi").alias(right),
        (F.col("shared") / (F.col("sa") + F.col("sb") - F.col("shared"))).alias("jaccard")) \
        .where(F.col("jaccard") >= F.lit(min_jaccard) - F.lit(_EPS))
