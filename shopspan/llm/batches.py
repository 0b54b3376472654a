"""Helpers for processing a task's Arrow batches in bounded-size chunks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 4 << 20
CHUNK_ROWS = 8192


def iter_text_slices(
    texts: pa.Array, max_bytes: int = CHUNK_BYTES, max_rows: int = CHUNK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices, each ending with the text that reaches the byte or row limit."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        limit = max_bytes + (end_offsets[start - 1] if start else 0)
        stop = min(int(np.searchsorted(end_offsets, limit)) + 1, start + max_rows)
        yield slice(start, stop)
        start = stop


def iter_chunks(
    batches: Iterable[pa.RecordBatch],
    max_bytes: int = CHUNK_BYTES,
    max_rows: int = CHUNK_ROWS,
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks by the size of their ``text`` column, which must have no nulls."""
    for batch in batches:
        for row_slice in iter_text_slices(batch["text"], max_bytes, max_rows):
            yield batch[row_slice]
    # The Python worker is reused across tasks and would otherwise retain this memory.
    pa.default_memory_pool().release_unused()


def get_text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    positions = np.repeat(starts - offsets[:-1], sizes)
    positions += np.arange(offsets[-1])
    return positions


def list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes).astype(np.int32), values)


def binary_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each consecutive group of numbers as raw bytes, which Spark moves without decoding."""
    offsets = pa.py_buffer((sizes_to_offsets(sizes) * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(), len(sizes), [None, offsets, pa.py_buffer(values)]
    )


def count_active_per_step(lengths: np.ndarray) -> np.ndarray:
    """Count the sequences that still have an element at each time step."""
    return len(lengths) - np.cumsum(np.bincount(lengths))[:-1]


def time_major_order(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute the time-major ordering of concatenated sequences.

    Returns the element indices grouped by time step and the number of active sequences per step.
    Sequences are sorted by descending length, so the active ones always form a prefix.
    """
    starts = sizes_to_offsets(lengths)[np.argsort(-lengths, kind="stable")]
    counts = count_active_per_step(lengths)
    return (
        starts[concat_ranges(np.zeros_like(counts), counts)]
        + sizes_to_group_ids(counts),
        counts,
    )
