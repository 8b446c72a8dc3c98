"""Packing token sequences of documents into windows of one size.

Documents fill whole windows first; what remains of each is shorter than a
window and is placed by the sum-of-squares rule for online bin packing (Csirik
et al., "On the Sum-of-Squares Algorithm for Bin Packing", JACM 2006): of all
fill levels with a partly filled window, an empty one included, take the one
after which the squared counts of windows per level add up to the least.  That
keeps windows of every level at hand, so that most get filled exactly.

Each partition packs its own documents, without a shuffle.  At its end it cuts
the pieces of its emptiest windows to fill the gaps of its fullest ones, which
leaves at most one window that needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from biograph.llm.vocabulary import default_file, token_ids

END_OF_DOCUMENT = 0


@dataclass
class Piece:
    """A stretch of a document's ids, from ``start`` on."""

    doc: object
    start: int
    ids: np.ndarray
    doc_tokens: int


@dataclass
class Window:
    pieces: list[Piece] = field(default_factory=list)
    filled: int = 0

    def add(self, piece: Piece) -> None:
        self.pieces.append(piece)
        self.filled += len(piece.ids)


class LevelPacker:
    """Partly filled windows by fill level, with the level array of counts."""

    def __init__(self, size: int):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.windows: list[list[Window]] = [[] for _ in range(size + 1)]

    def level_for(self, length: int) -> int:
        """The fill level whose use adds least to the sum of squared counts."""
        before = self.counts[:self.size - length + 1]
        change = 2 * self.counts[length:] + 1  # one window more at the new level
        change[-1] = 0  # full windows don't count
        change = np.where(before > 0, change - 2 * before + 1, np.iinfo(np.int64).max)
        change[0] = 2 * self.counts[length] + 1 if length < self.size else 0
        return int(np.argmin(change))

    def place(self, piece: Piece) -> Window | None:
        """Put a piece into a window; gives the window back once it is full."""
        level = self.level_for(len(piece.ids))
        window = Window()
        if level:
            window = self.windows[level].pop()
            self.counts[level] -= 1
        window.add(piece)
        if window.filled == self.size:
            return window
        self.windows[window.filled].append(window)
        self.counts[window.filled] += 1
        return None

    def finish(self) -> Iterator[Window]:
        """The remaining windows, all but the last filled up with pieces cut
        from the emptiest."""
        left = [w for level in self.windows for w in level]  # emptiest first
        low = 0
        while left and low < len(left):
            window = left.pop()
            while window.filled < self.size and low < len(left):
                donor = left[low]
                piece = donor.pieces.pop()
                cut = max(0, len(piece.ids) - (self.size - window.filled))
                if cut:
                    donor.pieces.append(Piece(piece.doc, piece.start, piece.ids[:cut],
                                              piece.doc_tokens))
                moved = Piece(piece.doc, piece.start + cut, piece.ids[cut:], piece.doc_tokens)
                donor.filled -= len(moved.ids)
                window.add(moved)
                low += not donor.filled
            yield window


def pack_ids(documents: Iterator[tuple[object, np.ndarray]], size: int) -> Iterator[Window]:
    """Windows of at most ``size`` ids that hold every id of the documents."""
    packer = LevelPacker(size)
    for doc, ids in documents:
        whole = len(ids) - len(ids) % size
        for start in range(0, whole, size):
            window = Window()
            window.add(Piece(doc, start, ids[start:start + size], len(ids)))
            yield window
        if whole < len(ids):
            full = packer.place(Piece(doc, whole, ids[whole:].copy(), len(ids)))
            if full:
                yield full
    yield from packer.finish()


def pack_documents(documents: DataFrame, size: int = 1024, doc_id: str = "doc_id",
                   text: str = "text", tokenizer_file: str | None = None) -> DataFrame:
    """Pack the texts into sequences of at most ``size`` token ids.

    Each document is its text's ids followed by id 0.  One row per piece of a
    document: its id under the given name, ``start`` (ids of the document
    before it), ``length``, ``token_ids`` (packed unsigned 32-bit little-endian
    numbers), ``doc_tokens``, ``sequence_id`` and ``offset`` in the sequence.

    A null or empty text is packed as the closing id alone; rows that repeat
    are packed each on their own; no rows give no rows.  Other columns are left
    behind."""
    path = tokenizer_file or default_file("byte_bpe_50k.json")
    id_type = documents.schema[doc_id].dataType
    schema = (f"`{doc_id}` {id_type.simpleString()}, start long, length long, token_ids binary, "
              "doc_tokens long, sequence_id long, offset long")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, np.ndarray]]:
        for batch in batches:
            for doc, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = token_ids(value.as_py() or "", path, special=True)
                yield doc, np.array([*ids, END_OF_DOCUMENT], "<u4")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)], names)

        kinds = [id_kind, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
        names = [doc_id, "start", "length", "token_ids", "doc_tokens", "sequence_id", "offset"]
        for number, window in enumerate(pack_ids(encoded(batches), size)):
            offset = 0
            for p in window.pieces:
                rows.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.doc_tokens,
                             first_id + number, offset))
                offset += len(p.ids)
            if len(rows) >= 4096:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    from pyspark.sql.pandas.types import to_arrow_type

    id_kind = to_arrow_type(id_type)
    return documents.select(F.col(doc_id), F.col(text)).mapInArrow(pack, schema)
