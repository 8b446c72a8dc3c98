"""Ranked search for texts by their words, with the NRA algorithm (Fagin, Lotem
and Naor, "Optimal Aggregation Algorithms for Middleware", PODS 2001).

The documents are cut into segments of bounded size.  Each has one list of
documents per word, which a search reads from the highest impact down, never by
document.  What has been read of the lists bounds every document's score from
below; the next unread impacts bound it from above.  Reading goes on until no
document outside the best k can still come in and all scores near them are
known exactly.  The best of all segments together are the result.

A word's lists are spread over all segments, so that frequent words need no
task of their own."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from biograph.llm.stored import stored

# Words are runs of ASCII letters, digits and all characters beyond ASCII; only
# A to Z are lower-cased.
_WORD_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

# A segment is closed once it holds so many (document, word) pairs.
SEGMENT_POSTINGS = 2_000_000
# Items are searched for in blocks of about so many words.
BLOCK_WORDS = 200_000
# Entries that the first reading takes from each list; later ones take more.
FIRST_READ, READ_GROWTH = 128, 4
# Bytes of a text that are split into words at a time.
SLICE = 1 << 20


def count_words(text: bytes) -> Counter:
    """The words of a UTF-8 text with their numbers of occurrences."""
    data, words, at = text.translate(_WORD_BYTES), Counter(), 0
    while at < len(data):
        end = data.find(b" ", at + SLICE)
        end = end if end >= 0 else len(data)
        words.update(data[at:end].split())
        at = end
    return words


class Segment:
    """Documents and their words, gathered until they fill a segment."""

    def __init__(self):
        self.ids: list[int | None] = []
        self.lengths: list[int] = []
        self.sizes: list[int] = []
        self.numbers: defaultdict[bytes, int] = defaultdict()
        self.numbers.default_factory = self.numbers.__len__
        self.words: list[np.ndarray] = []
        self.counts: list[np.ndarray] = []
        self.postings = 0

    def add(self, doc: int | None, words: Counter) -> None:
        self.ids.append(doc)
        self.lengths.append(words.total())
        self.sizes.append(len(words))
        self.words.append(np.fromiter(map(self.numbers.__getitem__, words), np.int32, len(words)))
        self.counts.append(np.fromiter(words.values(), np.int64, len(words)))
        self.postings += len(words)

    def lists(self) -> tuple[pa.Array, pa.Array, pa.Array]:
        """Words, and for each the positions of its documents and its counts."""
        words = np.concatenate(self.words)
        order = np.argsort(words, kind="stable")
        ends = np.cumsum(np.bincount(words, minlength=len(self.numbers)))
        offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
        rows = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)[order]
        return (pa.array(list(self.numbers), pa.binary()), pa.ListArray.from_arrays(offsets, pa.array(rows)),
                pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(self.counts)[order])))


def word_lists(documents: DataFrame, doc_id: str, text: str) -> DataFrame:
    """(segment, word, rows, counts, ids): for each segment and word the rows of
    the segment that hold it, and how often.  The row without a word has the
    rows' ids and their lengths in words.  Texts without words are left out."""
    names = ["segment", "word", "rows", "counts", "ids"]

    def lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 33

        def rows(segment: Segment) -> Iterator[pa.RecordBatch]:
            def batch(words: pa.Array, rows: pa.Array, counts: pa.Array, ids: pa.Array) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(words), number)), words, rows, counts, ids], names)

            longs = pa.list_(pa.int64())
            yield batch(pa.nulls(1, pa.binary()), pa.nulls(1, pa.list_(pa.int32())),
                        pa.array([segment.lengths], longs), pa.array([segment.ids], longs))
            words, where, counts = segment.lists()
            for at in range(0, len(words), 10_000):
                part = words[at:at + 10_000]
                yield batch(part, where[at:at + 10_000], counts[at:at + 10_000], pa.nulls(len(part), longs))

        segment = Segment()
        for docs in batches:
            for doc, value in zip(docs.column(0).to_pylist(), docs.column(1)):
                words = count_words(value.as_py() or b"")
                if words:
                    segment.add(doc, words)
                if segment.postings >= SEGMENT_POSTINGS:
                    yield from rows(segment)
                    segment, number = Segment(), number + 1
        if segment.ids:
            yield from rows(segment)

    return documents.select(F.col(doc_id).cast("long"), F.col(text).cast("binary")).mapInArrow(
        lists, "segment long, word binary, rows array<int>, counts array<long>, ids array<long>")


def item_words(items: DataFrame, item_id: str, text: str) -> DataFrame:
    """(item, word): each item's different words."""
    @F.arrow_udf("array<binary>")
    def words(texts: pa.Array) -> pa.Array:
        return pa.array([list(count_words(t.as_py() or b"")) for t in texts], pa.list_(pa.binary()))

    return items.select(F.col(item_id).alias("item"),
                        F.explode(words(F.col(text).cast("binary"))).alias("word")).distinct()


def best_rows(lists: list[tuple[np.ndarray, np.ndarray]], n_rows: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows that can be among the k with the highest sums, ties included, and
    their sums.  ``lists`` are rows and what each adds, highest first."""
    known = np.zeros(n_rows, np.int64)
    start, size = 0, FIRST_READ
    while True:
        for rows, gains in lists:
            known[rows[start:start + size]] += gains[start:start + size]
        start, size = start + size, size * READ_GROWTH
        # Where a row hasn't turned up yet, the next unread entry is the most it can add.
        unread = [(rows[:start], gains[start]) for rows, gains in lists if len(rows) > start]
        most = known + sum(gain for _, gain in unread)
        for rows, gain in unread:
            most[rows] -= gain
        least = np.partition(known, n_rows - k)[n_rows - k] if n_rows > k else 0
        near = np.flatnonzero(most >= max(least, 1))
        if np.array_equal(most[near], known[near]):
            return near, known[near]


def rank_documents(documents: DataFrame, items: DataFrame, k: int = 50, doc_id: str = "doc_id",
                   text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """(item_id, rank, doc_id, score): for each item the k documents with the
    highest scores above 0, equal scores by id.  ``doc_id`` must hold integers.

    A word weighs 1000 ln((2N + 2) / (2d + 1)), rounded down, with N documents
    of which d hold it.  A document that holds it t times gets that weight
    times 10^9 t / (1000 t + 20 m), rounded down, where m is 50 plus 50 times
    the document's length in words over the average one.

    Null and empty texts have no words and find nothing.  Each row is a document
    of its own, even if it repeats another; rows without an id count in N but
    are not returned.  Items that share an id are one item with the words of
    all; other columns are left behind."""
    id_type = items.schema[item_id].dataType
    lists = stored(word_lists(documents, doc_id, text), "word-lists")
    of_words = lists.where(F.col("word").isNotNull()).select("segment", "word", "rows", "counts")
    of_segments = lists.where(F.col("word").isNull()).select("segment", "word", "rows", "counts", "ids")
    total = of_segments.agg(F.sum(F.size("ids")).alias("n"), F.sum(
        F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)).alias("words")).first()
    n_documents, n_words = total["n"] or 0, total["words"] or 0

    asked = item_words(items, item_id, item_text)
    held = of_words.join(asked.select("word").distinct(), "word") \
        .groupBy("word").agg(F.sum(F.size("rows")).alias("held"))
    weight = F.floor(1000 * F.log(F.lit(2.0 * n_documents + 2) / (2 * F.col("held") + 1)))
    weighted = stored(asked.join(held.select("word", weight.alias("weight")), "word"), "item-words") \
        .where(F.col("weight") > 0)
    blocks = max(1, math.ceil(weighted.count() / BLOCK_WORDS))
    schema = f"`{item_id}` {id_type.simpleString()}, `{doc_id}` long, score long"
    found = None
    for number in range(blocks):
        block = weighted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == number)
        near = of_words.join(block.select("word").distinct(), "word", "left_semi") \
            .withColumn("ids", F.lit(None).cast("array<long>")).unionByName(of_segments) \
            .groupBy("segment").applyInArrow(
                _search(block.toArrow(), k, n_documents, n_words, to_arrow_type(id_type),
                        [item_id, doc_id, "score"]), schema)
        found = near if found is None else found.unionByName(near)
    order = Window.partitionBy(item_id).orderBy(F.desc("score"), doc_id)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select(item_id, "rank", doc_id, "score")


def _search(asked: pa.Table, k: int, n_documents: int, n_words: int, id_kind: pa.DataType, names: list[str]):
    """A function that finds the best k rows of one segment for each item."""
    wanted = defaultdict(list)
    for item, word, weight in zip(*(asked[c].to_pylist() for c in ("item", "word", "weight"))):
        wanted[item].append((word, weight))

    def search(lists: pa.Table) -> pa.Table:
        words = lists["word"].to_pylist()
        about = lists.slice(words.index(None), 1)
        ids = about["ids"].combine_chunks().flatten()
        lengths = about["counts"].combine_chunks().flatten().to_numpy()
        size_part = 20 * (50 + 50 * lengths * n_documents // n_words)
        by_word = {}
        for word, rows, counts in zip(words, lists["rows"], lists["counts"]):
            if word is not None:
                rows, counts = rows.values.to_numpy(), counts.values.to_numpy()
                impacts = 10**9 * counts // (1000 * counts + size_part[rows])
                order = np.argsort(-impacts, kind="stable")
                by_word[word] = rows[order], impacts[order]
        has_id = ids.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(0).to_numpy()
        items, docs, scores = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for item, weights in wanted.items():
            read = [(by_word[w][0], by_word[w][1] * weight) for w, weight in weights if w in by_word]
            if not has_id.all():  # rows without an id can't take up places
                read = [(rows[has_id[rows]], gains[has_id[rows]]) for rows, gains in read]
            if read:
                near, score = best_rows(read, len(ids), k)
                best = np.lexsort((ids[near], -score))[:k]
                items += [item] * len(best)
                docs.append(ids[near[best]])
                scores.append(score[best])
        return pa.table([pa.array(items, id_kind), np.concatenate(docs), np.concatenate(scores)], names)

    return search
