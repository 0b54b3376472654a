"""Vectorized 64-bit word hashing that avoids creating a Python object per word."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from shopspan.llm.batches import get_text_buffers

# The shifts and multipliers of the SplitMix64 finalizer.
_MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
_FINAL_SHIFT = 31

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(9)], np.uint64
).view(np.int64)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in _MIXING_STEPS:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(_FINAL_SHIFT)
    return mixed.view(np.int64)


class HashedWords(NamedTuple):
    """Each word's hash, size, first eight bytes and last byte, flattened across all texts."""

    hashes: np.ndarray
    sizes: np.ndarray
    first_bytes: np.ndarray
    last_byte: np.ndarray
    per_text: np.ndarray


def hash_words(texts: pa.Array) -> HashedWords:
    """Lowercase ASCII letters, split on ASCII whitespace and hash each word."""
    data, offsets = get_text_buffers(pc.ascii_lower(texts))
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:])
    sizes = ends - starts + 1

    int64_windows = np.ndarray(len(data), "<i8", np.pad(data, (0, 8)), strides=(1,))
    first_bytes = int64_windows[starts] & _LOW_BYTE_MASKS.take(sizes, mode="clip")
    hashes = mix64(mix64(first_bytes) + sizes)
    pending = np.flatnonzero(sizes > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = sizes[pending] - offset
        block = int64_windows[starts[pending] + offset] & _LOW_BYTE_MASKS.take(
            remaining, mode="clip"
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for idx in pending:
        hashes.view(np.uint64)[idx] = xxh3_64_intdigest(
            data[starts[idx] : ends[idx] + 1]
        )
    return HashedWords(
        hashes,
        sizes,
        first_bytes,
        data[ends],
        np.diff(np.searchsorted(starts, offsets)),
    )
