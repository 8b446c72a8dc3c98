"""Byte-level BPE encoding in linear time, and decoding.

A token sequence is the BPE encoding of a text exactly if each two neighbours
would come out unchanged when only their own bytes are encoded.  The encoder
uses this: from the left it takes the longest token that the text continues
with, checks it against its left neighbour, and turns to shorter tokens or
steps back when they don't fit.  A position from which no token leads on is
never entered again, so the time is linear in the length of the piece, however
long it is.  Matches come from one Aho-Corasick automaton over the vocabulary,
which sees each byte as the Latin-1 character of the same number.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.remembered import Remembered
from biograph.llm.vocabulary import SPLIT_PATTERN, default_file, read_ranks

# What a worker remembers before it starts afresh: the ids of pieces up to a
# length in letters, and which tokens may follow each other.
REMEMBERED_PIECES = 600_000
REMEMBERED_LETTERS = 64
REMEMBERED_PAIRS = 1_000_000


class PieceEncoder(Remembered):
    """Maps a piece of text to its token ids, packed as unsigned 32-bit
    little-endian numbers; remembers short pieces."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__(self._packed, REMEMBERED_PIECES)
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        self.matcher = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.tokens[rank] = token
            self.matcher.add_word(token.decode("latin-1"), rank)
        self.matcher.make_automaton()
        self.sizes = list(map(len, self.tokens))
        self.fits = Remembered(self._may_follow, REMEMBERED_PAIRS)
        self.shorter = Remembered(self._next_shorter)
        self.halves = Remembered(self._split)

    def __missing__(self, piece: str) -> bytes:
        return super().__missing__(piece) if len(piece) <= REMEMBERED_LETTERS else self._packed(piece)

    def _packed(self, piece: str) -> bytes:
        return np.array(self.encode(piece.encode("utf-8")), dtype="<u4").tobytes()

    def _split(self, token: int) -> tuple[int, int]:
        """The two tokens whose merge, the last in the token's own encoding,
        gives ``token``."""
        data = self.tokens[token]
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 2:
            ranks = [self.ranks.get(a + b, token) for a, b in zip(parts, parts[1:])]
            at = ranks.index(min(ranks))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return self.ranks[parts[0]], self.ranks[parts[1]]

    def _may_follow(self, pair: tuple[int, int]) -> bool:
        """Whether the second token may follow the first in an encoding: at no
        time while the two were built did the parts that met between them form
        a token of lower rank than the next merge.  Undoes merges from the last
        on."""
        (a, b), tokens, sizes, below = pair, self.tokens, self.sizes, len(self.tokens)
        while self.ranks.get(tokens[a] + tokens[b], below) >= below:
            if sizes[a] == sizes[b] == 1:
                return True
            if sizes[b] == 1 or sizes[a] > 1 and a > b:
                below, a = a, self.halves[a][1]
            else:  # of equal merges the left one comes first
                below, b = b + 1, self.halves[b][0]
        return False

    def _next_shorter(self, token: int) -> int:
        """The longest token that is a proper prefix of ``token``, or -1."""
        data = self.tokens[token]
        prefixes = (self.ranks.get(data[:n]) for n in range(len(data) - 1, 0, -1))
        return next((p for p in prefixes if p is not None), -1)

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        sizes, longest = self.sizes, [-1] * len(piece)
        for end, token in self.matcher.iter(piece.decode("latin-1")):
            longest[end + 1 - sizes[token]] = token  # later ends are longer
        longest.append(-1)
        path: list[int] = []
        closed = bytearray(len(piece) + 1)
        at, last, token = 0, -1, longest[0]
        while at < len(piece):
            while token >= 0 and (closed[at + sizes[token]]
                                  or last >= 0 and not self.fits[last, token]):
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                at += sizes[token]
                last, token = token, longest[at]
            else:
                closed[at] = 1
                at -= sizes[path[-1]]
                token = self.shorter[path.pop()]
                last = path[-1] if path else -1
        return path


@lru_cache(maxsize=2)
def _encoder(path: str) -> tuple[PieceEncoder, regex.Pattern]:
    return PieceEncoder(read_ranks(path)), regex.compile(SPLIT_PATTERN)


def encode_text(text: str | None, vocabulary_file: str) -> bytes:
    """Token ids of one text as packed unsigned 32-bit little-endian numbers."""
    pieces, split = _encoder(vocabulary_file)
    return b"".join(map(pieces.__getitem__, split.findall(text or "")))


def decode_ids(ids: bytes | None, vocabulary_file: str) -> bytes:
    """The bytes that packed token ids stand for."""
    tokens = _encoder(vocabulary_file)[0].tokens
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist()))


def encode(documents: DataFrame, text: str = "text", into: str = "token_ids",
           vocabulary_file: str | None = None) -> DataFrame:
    """``documents`` with the binary column ``into``: the token ids of ``text``
    as packed unsigned 32-bit little-endian numbers.  A null text counts as
    empty and gives no ids; a column named ``into`` is replaced."""
    path = vocabulary_file or default_file("byte_bpe_50k.tiktoken")

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        return pa.array([encode_text(t.as_py(), path) for t in texts], pa.binary())

    return documents.withColumn(into, ids(text))


def decode(encoded: DataFrame, ids: str = "token_ids", into: str = "decoded",
           vocabulary_file: str | None = None) -> DataFrame:
    """``encoded`` with the binary column ``into``: the text bytes that the
    packed token ids stand for.  Null ids give no bytes."""
    path = vocabulary_file or default_file("byte_bpe_50k.tiktoken")

    @F.arrow_udf("binary")
    def data(packed: pa.Array) -> pa.Array:
        return pa.array([decode_ids(p.as_py(), path) for p in packed], pa.binary())

    return encoded.withColumn(into, data(ids))
