"""Online packing of documents into training windows by sums of squares.

Documents are placed one by one, whole, as they come. A level array counts the
partly filled windows at every fill level; each document goes to the level, or
to a fresh window, that leaves the sum of the squared counts smallest. That
spreads the open windows over many levels, so later documents find gaps of
their own size and windows close exactly full. The windows left open, at the
end or when too many are, fill each other up, and only then are documents cut.
Every task packs its own documents, so nothing is shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from dailyvitals.llm.vocabulary import encode_text, small_batches, vocabulary_path

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
SPECIALS = (("<|endoftext|>", 50256),)
# Partly filled windows that a task keeps; their tokens stay in its memory.
OPEN_WINDOWS = 1024

PLACED = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
    "sequence_id long, offset long"
)


class Piece(NamedTuple):
    """Tokens `ids` of a document, from its token `start` on."""

    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class WindowPacker:
    """Packs documents into windows of `capacity` tokens. Closed windows
    gather in `closed`, each a list of pieces in order."""

    def __init__(self, capacity: int = WINDOW_TOKENS, open_windows: int = OPEN_WINDOWS):
        self.capacity = capacity
        self.open_windows = open_windows
        # Windows at each fill level. Fresh and full ones never count.
        self.levels = np.zeros(capacity + 1, np.int64)
        self.windows: dict[int, list[list[Piece]]] = {}
        self.n_open = 0
        self.closed: list[list[Piece]] = []

    def add(self, piece: Piece) -> None:
        """Place a document; one longer than a window fills windows of its own
        first."""
        if len(piece.ids) > self.capacity:
            while len(piece.ids) > self.capacity:
                full, piece = piece.split(self.capacity)
                self.closed.append([full])
            # A copy, so that the rest doesn't hold on to the whole document.
            piece = piece._replace(ids=piece.ids.copy())
        level = self._best_level(len(piece.ids))
        window = self._take(level) if level else []
        window.append(piece)
        self._put(level + len(piece.ids), window)
        if self.n_open > self.open_windows:
            self._fill_up(self.open_windows // 2)

    def finish(self) -> None:
        """Close all windows. What does not fill one is cut into windows whose
        lengths are powers of two."""
        self._fill_up(1)
        for level in [*self.windows]:
            rest = self._take(level)
            while level:
                size = 1 << (level.bit_length() - 1)
                head, rest = _cut(rest, size)
                self.closed.append(head)
                level -= size

    def _best_level(self, length: int) -> int:
        """The level, 0 for a fresh window, at which one more document of
        `length` adds least to the sum of squares; the fullest among equals."""
        before = self.levels[: self.capacity - length + 1]
        # One window less at its old level and one more at the new; a fresh
        # window has no old level, a full one no new.
        growth = (2 * self.levels[length:] + 1) - (2 * before - 1)
        growth[-1] = 1 - 2 * before[-1]
        growth[before == 0] = np.iinfo(np.int64).max
        growth[0] = 2 * self.levels[length] + 1 if length < self.capacity else 0
        return len(growth) - 1 - int(growth[::-1].argmin())

    def _take(self, level: int) -> list[Piece]:
        self.levels[level] -= 1
        self.n_open -= 1
        windows = self.windows[level]
        window = windows.pop()
        if not windows:
            del self.windows[level]
        return window

    def _put(self, level: int, window: list[Piece]) -> None:
        if level == self.capacity:
            self.closed.append(window)
        elif level:
            self.levels[level] += 1
            self.n_open += 1
            self.windows.setdefault(level, []).append(window)

    def _fill_up(self, keep: int) -> None:
        """Fill the fullest windows with tokens of the emptiest until at most
        `keep` are open."""
        while self.n_open > keep:
            gap_level, spare_level = max(self.windows), min(self.windows)
            window, spare = self._take(gap_level), self._take(spare_level)
            moved = min(self.capacity - gap_level, spare_level)
            head, rest = _cut(spare, moved)
            self._put(gap_level + moved, window + head)
            self._put(spare_level - moved, rest)


def _cut(window: list[Piece], size: int) -> tuple[list[Piece], list[Piece]]:
    """The first `size` tokens of a window and the rest."""
    head: list[Piece] = []
    for at, piece in enumerate(window):
        if size < len(piece.ids):
            if not size:
                return head, window[at:]
            first, second = piece.split(size)
            return [*head, first], [second, *window[at + 1 :]]
        head.append(piece)
        size -= len(piece.ids)
    return head, []


def pack_windows(
    documents: DataFrame,
    ranks_path: str,
    capacity: int = WINDOW_TOKENS,
    separator: int = END_OF_DOCUMENT,
    open_windows: int = OPEN_WINDOWS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Every document's tokens, followed by `separator`, in windows of at most
    `capacity` tokens.

    Returns one row per piece: `doc_id`, `start` (tokens of its document
    before it), `length`, `ids_crc32`, `doc_tokens`, `sequence_id` and
    `offset`. All windows are full, but for at most a handful per task whose
    lengths are powers of two. Documents are cut if they are longer than a
    window or if they fill up the last open ones. A null or empty text is a
    single separator. Repeated rows and null ids are packed like any other;
    other columns are ignored. No documents, no rows.
    """
    texts = documents.select(
        F.col(id_column).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.spark_partition_id().alias("task"),
    )
    return texts.mapInArrow(
        lambda batches: _packed_rows(batches, ranks_path, capacity, separator, open_windows), PLACED
    )


def _packed_rows(
    batches: Iterator[pa.RecordBatch], ranks_path: str, capacity: int, separator: int, open_windows: int
) -> Iterator[pa.RecordBatch]:
    packer = WindowPacker(capacity, open_windows)
    first_id = 0
    for batch in small_batches(batches):
        first_id = first_id or batch.column("task")[0].as_py() << 40
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            ids = np.array([*encode_text(text, ranks_path, SPECIALS), separator], "<u4")
            packer.add(Piece(doc_id, 0, ids, len(ids)))
        yield _closed_rows(packer, first_id)
        first_id += len(packer.closed)
        packer.closed = []
    packer.finish()
    yield _closed_rows(packer, first_id)


def _closed_rows(packer: WindowPacker, first_id: int) -> pa.RecordBatch:
    rows = []
    for sequence_id, window in enumerate(packer.closed, first_id):
        offset = 0
        for piece in window:
            length = len(piece.ids)
            crc = zlib.crc32(piece.ids.tobytes())
            rows.append((piece.doc_id, piece.start, length, crc, piece.doc_tokens, sequence_id, offset))
            offset += length
    names = [column.split()[0] for column in PLACED.split(", ")]
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(values, pa.int64()) for values in columns], names)


def documents_in_windows(spark, root: str) -> DataFrame:
    """All documents packed into training windows as they come."""
    documents = spark.read.parquet(f"{root}/documents.parquet")
    return pack_windows(documents, vocabulary_path("byte_bpe_50k.tiktoken"))
