"""Alignment of two tokenizers' tokens over the same texts.

Both tokenizations cover the same bytes.  Each token's start is matched with the
other side's token that covers it, in both directions; together these matches
are all pairs of overlapping tokens.  Where two overlapping tokens end at the
same byte both sides have a cut, and these cuts divide a text into the smallest
groups of tokens that stand for the same bytes.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from biograph.llm.vocabulary import default_file, read_tokenizer, token_ids

# Texts are aligned together until they have so many characters.
CHARACTERS_AT_ONCE = 1 << 19
# Rows whose pairs are looked up together.
ROWS_AT_ONCE = 256
# Stretches of text whose tokens a worker remembers before it starts afresh;
# longer ones than this many characters are not kept.
REMEMBERED, LONGEST_REMEMBERED = 200_000, 40
# Neither side has a token across a single space before other text than white
# space, nor does such a token depend on what comes before: these stretches can
# be encoded apart.
STRETCH = re.compile(r" [^ ]*(?: (?!\S)[^ ]*|(?<= ) [^ ]*)*")

SPACE = "\u2581"  # stands for a space in pieces
ALIGNMENT = ("struct<n_a: bigint, n_b: bigint, groups: string, end_a: array<int>, end_b: array<int>, "
             "overlap_a: array<int>, overlap_b: array<int>>")


class TokenPairs:
    """Encodes texts on both sides.  ``known`` maps short stretches that it has
    met to their ids, packed as 32-bit numbers, or to None if they don't give
    the stretch back byte by byte."""

    def __init__(self, byte_file: str, piece_file: str):
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.byte_file = byte_file
        tokenizer = read_tokenizer(byte_file)
        self.model = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = [self.model.IdToPiece(i) for i in range(self.model.GetPieceSize())]
        # With spaces inside pieces, stretches can't be encoded apart.
        self.apart = not any(SPACE in piece.lstrip(SPACE) for piece in pieces)
        self.a_bytes = [b""] * tokenizer.n_vocab
        for token in tokenizer.token_byte_values():
            self.a_bytes[tokenizer.encode_single_token(token)] = token
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.model.IsByte(i)
                        else piece.replace(SPACE, " ").encode() for i, piece in enumerate(pieces)]
        self.a_sizes, self.b_sizes = (np.array([len(t) for t in side]) for side in (self.a_bytes, self.b_bytes))

    def learn(self, stretches: list[str]) -> None:
        for stretch, b in zip(stretches, self.model.encode([s[1:] for s in stretches], num_threads=1)):
            a = token_ids(stretch, self.byte_file, special=False)
            covered = {b"".join(map(self.a_bytes.__getitem__, a)), b"".join(map(self.b_bytes.__getitem__, b))}
            self.known[stretch] = (array("i", a).tobytes(), array("i", b).tobytes()) \
                if covered == {stretch.encode()} else None

    def encode(self, texts: list[str | None]) -> list[tuple[bytes, bytes]]:
        """Each text's ids on both sides, after a space; none if they don't give
        it back."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        parts = [(STRETCH.findall(" " + t) if self.apart else [" " + t]) if t else [] for t in texts]
        new = list(set().union(*parts).difference(self.known))
        self.learn(new)
        pairs = [list(map(self.known.__getitem__, p)) for p in parts]
        for stretch in new:
            if len(stretch) > LONGEST_REMEMBERED:
                del self.known[stretch]
        return [(b"", b"") if None in p or not p else tuple(map(b"".join, zip(*p))) for p in pairs]


@lru_cache(maxsize=2)
def _tokenizers(byte_file: str, piece_file: str) -> TokenPairs:
    return TokenPairs(byte_file, piece_file)


def _spans(ids: list[bytes], sizes: np.ndarray) -> pd.DataFrame:
    """(id, doc, start, end) of the tokens of several texts.  Positions are bytes
    and go on from text to text."""
    joined = np.frombuffer(b"".join(ids), np.int32)
    ends = np.cumsum(sizes[joined])
    return pd.DataFrame({"id": joined, "doc": np.repeat(np.arange(len(ids)), [len(i) // 4 for i in ids]),
                         "start": ends - sizes[joined], "end": ends})


def _covering(tokens: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """For each token the number, start and end of the other side's token that
    its first byte lies in."""
    places = others[["doc", "start"]].assign(number=np.arange(len(others)))
    number = pd.merge_asof(tokens[["doc", "start"]], places, on="start", by="doc")["number"].to_numpy()
    return pd.DataFrame({"number": number, "start": others["start"].to_numpy()[number],
                         "end": others["end"].to_numpy()[number]})


def overlapping(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """(doc, a, b, together) for all pairs of overlapping tokens, in order: their
    row numbers, and whether both end at the same byte."""
    from_a, from_b = _covering(a, b), _covering(b, a)
    # Tokens that start together are found from both sides.
    later = np.flatnonzero(b["start"].to_numpy() != from_b["start"].to_numpy())
    from_b = from_b.iloc[later]
    order = np.argsort(np.concatenate([a["start"], b["start"].to_numpy()[later]]), kind="stable")
    return pd.DataFrame({
        "doc": np.concatenate([a["doc"], b["doc"].to_numpy()[later]]),
        "a": np.concatenate([np.arange(len(a)), from_b["number"]]),
        "b": np.concatenate([from_a["number"], later]),
        "together": np.concatenate([a["end"].to_numpy() == from_a["end"].to_numpy(),
                                    b["end"].to_numpy()[later] == from_b["end"].to_numpy()]),
    }).iloc[order]


def _lists(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]), pa.int32()), values)


def _joined(ids: np.ndarray, ends: np.ndarray, separator: str) -> pa.Array:
    return pc.binary_join(_lists(pa.array(ids).cast(pa.string()), ends), separator)


def align(texts: list[str | None], tokenizers: TokenPairs, with_overlaps: bool = True) -> pa.StructArray:
    """One alignment for each text."""
    ids_a, ids_b = zip(*tokenizers.encode(texts))
    a, b = _spans(ids_a, tokenizers.a_sizes), _spans(ids_b, tokenizers.b_sizes)
    pairs = overlapping(a, b)
    cuts = pairs[pairs["together"].to_numpy()]

    def per_text(docs: pd.Series) -> np.ndarray:
        return np.bincount(docs, minlength=len(texts))

    n_a, n_b = per_text(a["doc"]), per_text(b["doc"])
    cut_a, cut_b, ends = cuts["a"].to_numpy(), cuts["b"].to_numpy(), np.cumsum(per_text(cuts["doc"]))
    groups = pc.binary_join_element_wise(_joined(a["id"].to_numpy(), cut_a + 1, ","),
                                         _joined(b["id"].to_numpy(), cut_b + 1, ","), "|")
    if with_overlaps:
        doc, to = pairs["doc"].to_numpy(), np.cumsum(per_text(pairs["doc"]))
        overlaps = [_lists(pa.array(pairs[side].to_numpy() - (np.cumsum(n) - n)[doc], pa.int32()), to)
                    for side, n in (("a", n_a), ("b", n_b))]
    else:
        overlaps = [pa.nulls(len(texts), pa.list_(pa.int32()))] * 2
    return pa.StructArray.from_arrays(
        [pa.array(n_a), pa.array(n_b), pc.binary_join(_lists(groups, ends), ";"),
         _lists(pa.array(a["id"].to_numpy()[cut_a]), ends), _lists(pa.array(b["id"].to_numpy()[cut_b]), ends),
         *overlaps], ["n_a", "n_b", "groups", "end_a", "end_b", "overlap_a", "overlap_b"])


def align_tokens(documents: DataFrame, text: str = "text", into: str = "alignment", with_overlaps: bool = True,
                 byte_file: str | None = None, piece_file: str | None = None) -> DataFrame:
    """``documents`` with the column ``into`` in place of the text: how the tokens
    of a byte-level BPE (a) and those of a sentencepiece model (b) cover the text
    after a space.

    ``n_a`` and ``n_b`` count the tokens.  ``groups`` are the shortest runs of
    tokens on both sides for the same bytes, as ids: ``a1,a2|b1;a3|b2,b3``.
    ``end_a`` and ``end_b`` are the ids of the pairs of tokens that end at the
    same byte, one for each group.  ``overlap_a`` and ``overlap_b`` are the pairs
    of all overlapping tokens by their positions, from 0; null if not asked for.

    Null and empty texts, and texts that either side's tokens don't give back
    byte by byte, have no tokens; repeated rows are aligned each on their own; a
    column named ``into`` is replaced."""
    byte_file = byte_file or default_file("byte_bpe_50k.json")
    piece_file = piece_file or default_file("piece_bpe_32k.model")
    others = [c for c in documents.columns if c not in (text, into)]
    rows = documents.select(text, *others)
    schema = T.StructType([*rows.schema.fields[1:], T.StructField(into, T.DataType.fromDDL(ALIGNMENT))])

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = _tokenizers(byte_file, piece_file)
        for batch in batches:
            texts, start, size = [], 0, 0
            for value in batch.column(0):
                texts.append(value.as_py())
                size += len(texts[-1] or "")
                if size >= CHARACTERS_AT_ONCE or start + len(texts) == batch.num_rows:
                    kept = batch.slice(start, len(texts)).columns[1:]
                    yield pa.RecordBatch.from_arrays([*kept, align(texts, tokenizers, with_overlaps)],
                                                     schema.names)
                    texts, start, size = [], start + len(texts), 0

    return rows.mapInArrow(aligned, schema)


def weigh_pairs(documents: DataFrame, a: str = "end_a", b: str = "end_b", into: str = "weight") -> DataFrame:
    """``documents`` with the column ``into``: (n_best, count_sum) of the pairs of
    ids that the arrays ``a`` and ``b`` hold, position by position.

    A pair counts as often as it stands in all rows.  ``count_sum`` adds up the
    counts of a row's pairs; ``n_best`` is the number of those whose count no
    other pair with the same id in ``b`` exceeds.  Rows without pairs have zeros.

    All workers get the counts of all pairs.  Of two tokens that end at the same
    byte one ends with the other, so the two vocabularies fix how many such pairs
    there can be: some hundred thousand, however many documents there are."""
    table = documents.select(F.explode(F.arrays_zip(F.col(a).alias("a"), F.col(b).alias("b"))).alias("p")) \
        .groupBy("p.a", "p.b").count().toArrow().to_pandas().sort_values(["a", "b"])
    keys = _pair_keys(table["a"].to_numpy(), table["b"].to_numpy())
    counts = table["count"].to_numpy()
    best = (table["count"] == table.groupby("b")["count"].transform("max")).to_numpy()
    kind = pa.struct([("n_best", pa.int64()), ("count_sum", pa.int64())])

    def sums(a: pa.Array, b: pa.Array) -> pa.Array:
        at = np.searchsorted(keys, _pair_keys(a.flatten().to_numpy(), b.flatten().to_numpy()))
        ends = np.concatenate([[0], np.cumsum(a.value_lengths().fill_null(0).to_numpy())])
        return pa.StructArray.from_arrays(
            [np.diff(np.concatenate([[0], np.cumsum(values[at], dtype=np.int64)])[ends]) for values in (best, counts)],
            fields=list(kind))

    @F.arrow_udf("struct<n_best: bigint, count_sum: bigint>")
    def weights(a: pa.Array, b: pa.Array) -> pa.Array:
        parts = [sums(a.slice(at, ROWS_AT_ONCE), b.slice(at, ROWS_AT_ONCE)) for at in range(0, len(a), ROWS_AT_ONCE)]
        return pa.chunked_array(parts, kind).combine_chunks()

    return documents.withColumn(into, weights(a, b))


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return a.astype(np.int64) << 32 | b
