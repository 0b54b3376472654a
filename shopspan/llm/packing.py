"""Pack tokenized documents into training sequences using sum-of-squares bin packing.

Based on Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006). The algorithm is
online, so each task tokenizes and packs its documents in a single pass, without a shuffle.
"""

from collections import deque
from collections.abc import Iterable, Iterator
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.llm.batches import iter_chunks
from shopspan.llm.tables import select_id_and_text, limit_arrow_batch_size
from shopspan.llm.tokens import Encoder, TokenizerFile, default_tokenizer_path

SEQUENCE_TOKENS = 2048
END_ID = 1
MIN_CUT_TOKENS = 16
MAX_OPEN_WINDOWS = 4096

_PIECES_PER_BATCH = 1024
_PIECE_NUMERIC_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "window", "offset")
_PIECE_SCHEMA = ", ".join(
    [*(f"{name} long" for name in _PIECE_NUMERIC_COLUMNS), "ids binary"]
)


class Piece(NamedTuple):
    """A contiguous span of token ids from one document."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, index: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + index, ids=self.ids[index:])
        return self._replace(ids=self.ids[:index]), remainder


Window = list[Piece]


class SumOfSquaresPacker:
    """Tracks partially filled windows. ``counts`` holds the number of windows per fill level."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._windows_at: dict[int, list[Window]] = {}

    def best_level(self, size: int) -> int:
        """Return the fill level to add to (0 for a new window) that minimizes the sum of squared
        counts. Empty and full windows are not counted, and ties go to the fuller window.
        """
        source_counts = self.counts[: self.capacity - size + 1]
        cost_delta = 2 * (self.counts[size:] - source_counts) + 2
        cost_delta[0] -= 1
        cost_delta[-1] -= 1
        cost_delta[1:][source_counts[1:] == 0] = np.iinfo(np.int64).max
        return len(cost_delta) - 1 - int(cost_delta[::-1].argmin())

    def add(self, piece: Piece) -> Window | None:
        """Add a piece that fits in one window. Return the window if it is now full, else None."""
        level = self.best_level(len(piece.ids))
        window = [piece]
        if level:
            self.counts[level] -= 1
            window = self._windows_at[level].pop()
            window.append(piece)
        level += len(piece.ids)
        if level == self.capacity:
            return window
        self.counts[level] += 1
        self._windows_at.setdefault(level, []).append(window)
        return None

    def close_fullest(self, piece: Piece, min_cut: int) -> tuple[Window, Piece]:
        """Close the fullest window and return it with the remainder of ``piece``.

        A gap of at least ``min_cut`` is first filled with as much of ``piece`` as fits.
        """
        level = int(np.flatnonzero(self.counts)[-1])
        self.counts[level] -= 1
        window = self._windows_at[level].pop()
        if self.capacity - level < min_cut:
            return window, piece
        head, remainder = piece.cut(self.capacity - level)
        return [*window, head], remainder

    def close(self, min_cut: int) -> Iterator[Window]:
        """Flush all open windows, filling gaps of at least ``min_cut`` from the emptiest ones."""
        by_level = sorted(self._windows_at.items(), reverse=True)
        pending = deque(
            (self.capacity - level, w) for level, windows in by_level for w in windows
        )
        self.counts[:], self._windows_at = 0, {}
        unplaced: Window = []
        while pending or unplaced:
            gap, window = pending.popleft() if pending else (self.capacity, [])
            while (gap >= min_cut or not window) and (unplaced or pending):
                unplaced = unplaced or pending.pop()[1]
                piece = unplaced.pop()
                if len(piece.ids) > gap:
                    piece, remainder = piece.cut(gap)
                    unplaced.append(remainder)
                window.append(piece)
                gap -= len(piece.ids)
            yield window


def pack(documents: Iterable[Piece], capacity: int, min_cut: int) -> Iterator[Window]:
    """Split long documents into full windows, and bin-pack the remainders and short documents."""
    packer = SumOfSquaresPacker(capacity)
    for piece in documents:
        while len(piece.ids) > capacity:
            head, piece = piece.cut(capacity)
            yield [head]
        if packer.counts.sum() >= MAX_OPEN_WINDOWS and not packer.best_level(
            len(piece.ids)
        ):
            fullest, piece = packer.close_fullest(piece, min_cut)
            yield fullest
        if len(piece.ids) and (
            full_window := packer.add(piece._replace(ids=piece.ids.copy()))
        ):
            yield full_window
    yield from packer.close(min_cut)


def _piece_batches(windows: Iterable[Window]) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for window_id, window in enumerate(windows):
            offset = 0
            for doc_id, doc_tokens, start, ids in window:
                id_bytes = ids.astype("<u4", copy=False).tobytes()
                yield doc_id, start, len(ids), doc_tokens, window_id, offset, id_bytes
                offset += len(ids)

    rows = iter_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        *numeric_columns, ids = zip(*batch)
        columns = [pa.array(values, pa.int64()) for values in numeric_columns]
        yield pa.record_batch(
            [*columns, pa.array(ids, pa.binary())], [*_PIECE_NUMERIC_COLUMNS, "ids"]
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    sequence_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_ID,
    min_cut_tokens: int = MIN_CUT_TOKENS,
) -> DataFrame:
    """Tokenize ``docs`` and pack them into sequences, returning one row per piece.

    The columns are doc_id, start, length, doc_tokens, sequence_id, offset and ``ids``. Each
    document is encoded as its token ids followed by ``end_id``. Every token belongs to exactly one
    piece, which begins at ``start`` in its document and at ``offset`` in its sequence. ``ids``
    holds the piece as little-endian unsigned 32-bit integers. The tokenizer file is read where the
    job is submitted.

    A document is split only if it is longer than a sequence, or to fill a gap of at least
    ``min_cut_tokens`` in a window that must be closed. Set that above ``sequence_tokens`` to pad
    instead. Each task flushes its open windows when it finishes, and bounds memory by closing the
    fullest one whenever it would otherwise exceed ``MAX_OPEN_WINDOWS``.

    Null or empty text is encoded as just ``end_id``, and text is never truncated. Every row is
    packed as a separate document, including duplicates and rows with a null or non-unique id. Empty
    input returns no rows. Other columns are ignored. Sequences follow the partitioning of ``docs``
    and are deterministic across task retries.
    """
    if min(sequence_tokens, min_cut_tokens) < 1:
        raise ValueError("sequence_tokens and min_cut_tokens must be positive")
    tokenizer = TokenizerFile.read(tokenizer_path or default_tokenizer_path())

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = None
        for chunk in iter_chunks(batches):
            encoder = encoder or Encoder(tokenizer)
            for doc_id, ids in zip(
                chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
            ):
                yield Piece(doc_id, len(ids) + 1, 0, np.append(ids, np.uint32(end_id)))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _piece_batches(pack(tokenize(batches), sequence_tokens, min_cut_tokens))

    docs = select_id_and_text(docs).withColumn("text", F.make_valid_utf8("text"))
    sorted_docs = limit_arrow_batch_size(docs).sortWithinPartitions("doc_id", "text")
    sequence_id = F.shiftleft(F.spark_partition_id().cast("long"), 32) + F.col("window")
    return sorted_docs.mapInArrow(pack_partition, _PIECE_SCHEMA).select(
        "doc_id",
        "start",
        "length",
        "doc_tokens",
        sequence_id.alias("sequence_id"),
        "offset",
        "ids",
    )
