"""Finding licence texts and notices inside documents.

Text is normalised to lower-case words.  A stretch of a document matches a
licence template if the Dice coefficient of their word bigrams, repeats
included, reaches a threshold.  Stretches are as long as the template, and
start at any bigram that the two share; past the end of the document nothing
matches, so a notice is judged alike wherever it stands.  A template that names
a version only matches where that version is named.  Templates of which too few
bigrams occur in the document at all are passed over."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache
from itertools import chain
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.license_texts import LICENSE_TEXTS

WORD = re.compile(r"[^\W_]+")
# "v2", "v. 2" and "version 2" are the same, in words that are a line each.
VERSION = re.compile(r"\nv(?:ersion)?\n?(?=[0-9])")

Bigram = tuple[str, str]


def bigrams(text: str) -> list[Bigram]:
    """The pairs of neighbouring words, in lower case; "v2" counts as two."""
    words = VERSION.sub("\nversion\n", "\n".join(WORD.findall(text)).lower()).split("\n")
    return list(zip(words, words[1:]))


def _order(match: tuple[float, int, int, int]) -> tuple:
    """Sorts the best matches first."""
    return -match[0], match[1] - match[2], match[1:]


class LicenseMatcher:
    """The templates, with an index from bigrams to the templates they're in."""

    def __init__(self, texts: Mapping[str, tuple[str, ...]], threshold: float):
        self.threshold = threshold
        self.templates = [(name, bigrams(t)) for name, some in texts.items() for t in some]
        self.counts = [Counter(pairs) for _, pairs in self.templates]
        self.versions = [[pair for pair in counts if pair[0] == "version"] for counts in self.counts]
        self.index: dict[Bigram, list[int]] = defaultdict(list)
        for number, counts in enumerate(self.counts):
            for pair in counts:
                self.index[pair].append(number)
        self.index = dict(self.index)
        # Other licences' templates that hold all of a template.
        self.wider = [[n for n, (other, _) in enumerate(self.templates)
                       if other != name and self.counts[number] <= self.counts[n]]
                      for number, (name, _) in enumerate(self.templates)]

    def _best_stretches(self, number: int, hits: list[tuple[int, Bigram]],
                        total: int) -> Iterator[tuple[float, int, int, int]]:
        """(dice, first, last, template) for each start whose stretch matches;
        one pass over the hits with a moving count of the overlap."""
        need, size = self.counts[number], len(self.templates[number][1])
        inside: Counter = Counter()
        overlap = end = 0
        for start, pair in hits:
            while end < len(hits) and hits[end][0] < start + size:
                new = hits[end][1]
                overlap += inside[new] < need[new]
                inside[new] += 1
                end += 1
            dice = overlap / size  # both have this many bigrams
            if dice >= self.threshold and all(inside[pair] for pair in self.versions[number]):
                yield dice, start, min(start + size, total), number
            inside[pair] -= 1
            overlap -= inside[pair] < need[pair]

    def _around(self, match: tuple[float, int, int, int], found: Mapping[int, list],
                taken: bytearray) -> Iterator[tuple[float, int, int, int]]:
        """The free matches of wider templates that a match lies in."""
        _, first, last, number = match
        for wider in self.wider[number]:
            some = found.get(wider, [])
            low = bisect_left(some, last - len(self.templates[wider][1]), key=itemgetter(1))
            for other in some[low:bisect_right(some, first, key=itemgetter(1))]:
                if other[2] >= last and not any(taken[other[1]:other[2]]):
                    yield other

    def find(self, text: str | None) -> list[tuple[str, float, int, int]]:
        """(licence, dice, first word, last word) for each match, in order; of
        matches that overlap, the one with the highest coefficient, then the
        longest stays.  But a licence whose whole text is part of another's
        gives way where the other matches around it."""
        pairs = bigrams(text or "")
        shared = list(map(self.index.get, pairs))
        if not any(shared):
            return []
        hits: dict[int, list[tuple[int, Bigram]]] = defaultdict(list)
        for at, numbers in enumerate(shared):
            for number in numbers or ():
                hits[number].append((at, pairs[at]))
        found: dict[int, list[tuple[float, int, int, int]]] = {}
        for number, some in hits.items():
            size = len(self.templates[number][1])
            if len(some) >= self.threshold * size:
                found[number] = list(self._best_stretches(number, some, len(pairs)))
        taken = bytearray(len(pairs) + 1)
        kept = []
        for match in sorted(chain.from_iterable(found.values()), key=_order):
            if not any(taken[match[1]:match[2]]):
                dice, first, last, number = min(self._around(match, found, taken), key=_order,
                                                default=match)
                taken[first:last] = b"\1" * (last - first)
                kept.append((self.templates[number][0], dice, first, last))
        return sorted(kept, key=lambda m: m[2])


@lru_cache(maxsize=4)
def _matcher(texts: tuple, threshold: float) -> LicenseMatcher:
    return LicenseMatcher(dict(texts), threshold)


def find_licenses(documents: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id",
                  text: str = "text",
                  texts: Mapping[str, tuple[str, ...]] = LICENSE_TEXTS) -> DataFrame:
    """One row per licence text or notice found: the document's id under the
    given name, ``license``, ``dice``, and ``first_word`` and ``last_word`` of
    the stretch (from 0).

    Whole texts are searched.  Null, empty and one-word texts have no bigrams
    and give no rows; repeated rows give theirs each.  Other columns are left
    behind."""
    templates = tuple(texts.items())

    @F.arrow_udf("array<struct<license:string,dice:double,first_word:int,last_word:int>>")
    def found(column: pa.Array) -> pa.Array:
        matcher = _matcher(templates, threshold)
        return pa.array([[dict(zip(names, m)) for m in matcher.find(t.as_py())] for t in column], kind)

    names = ("license", "dice", "first_word", "last_word")
    kind = pa.list_(pa.struct([("license", pa.string()), ("dice", pa.float64()),
                               ("first_word", pa.int32()), ("last_word", pa.int32())]))
    matches = documents.select(F.col(doc_id), found(text).alias("found"))
    return matches.select(doc_id, F.explode("found").alias("match")) \
        .select(doc_id, *[f"match.{n}" for n in names])
