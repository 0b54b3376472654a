"""Extract language-independent numeric features for each line of a text.

Bytes and words are counted in chunks, so memory use for a very large text or line stays within a
few times its size. Words are compared by 64-bit hashes.
"""

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopspan.llm.batches import sizes_to_group_ids, get_text_buffers
from shopspan.llm.word_hashes import HashedWords, hash_words, mix64

FEATURE_COUNT = 18

_PIECE_BYTES = 1 << 21
_WHITESPACE_PATTERN = re.compile(rb"[ \t-\r]")
_BYTE_GROUPS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    ".,",
)
_LOWER = 0
_UPPER = 1
_SYMBOL = len(_BYTE_GROUPS)
_GROUPS = len(_BYTE_GROUPS) + 1
# Non-ASCII bytes mostly encode letters, so treat them as lowercase.
_BYTE_TO_GROUP = np.array(
    [
        next((i for i, group in enumerate(_BYTE_GROUPS) if chr(byte) in group), _SYMBOL)
        for byte in range(128)
    ]
    + [_LOWER] * 128
)
_NUM_WORD_KINDS = 7


class _SeenKeys:
    """Tracks the distinct keys seen so far in a few sorted runs of decreasing size."""

    def __init__(self):
        self._runs: list[np.ndarray] = []

    def repeats(self, keys: np.ndarray) -> np.ndarray:
        """Record ``keys`` and return a mask of those already seen in this or an earlier call."""
        new_keys, first_indices = np.unique(keys, return_index=True)
        for run in self._runs:
            is_new = run.take(np.searchsorted(run, new_keys), mode="clip") != new_keys
            new_keys = new_keys[is_new]
            first_indices = first_indices[is_new]
        while self._runs and len(self._runs[-1]) <= 2 * len(new_keys):
            new_keys = np.concatenate([self._runs.pop(), new_keys])
            new_keys.sort()
        if len(new_keys):
            self._runs.append(new_keys)
        is_duplicate = np.ones(len(keys), bool)
        is_duplicate[first_indices] = False
        return is_duplicate


def _non_blank_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of trimmed, non-blank lines and the index of each line's source text."""
    lines = pc.split_pattern(texts, "\n")
    text_ids = pc.list_parent_indices(lines).to_numpy()
    lines = pc.ascii_trim_whitespace(lines.flatten())
    is_non_blank = pc.binary_length(lines).to_numpy() > 0
    return lines.filter(is_non_blank), text_ids[is_non_blank]


def _lines_in_byte_range(
    offsets: np.ndarray, start: int, stop: int
) -> tuple[slice, np.ndarray]:
    """Return the slice of lines overlapping a byte range, and their offsets clipped to it."""
    first, end = np.searchsorted(offsets, [start + 1, stop]) - [1, 0]
    return slice(first, end), offsets[first : end + 1].clip(start, stop)


def _byte_group_fractions(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each line's bytes in each byte group."""
    counts = np.zeros((len(offsets) - 1, _GROUPS), np.int32)
    for start in range(0, len(data), _PIECE_BYTES):
        chunk = data[start : start + _PIECE_BYTES]
        lines, chunk_offsets = _lines_in_byte_range(offsets, start, start + len(chunk))
        bin_ids = (
            sizes_to_group_ids(np.diff(chunk_offsets)) * _GROUPS + _BYTE_TO_GROUP[chunk]
        )
        counts[lines] += np.bincount(bin_ids, minlength=counts[lines].size).reshape(
            -1, _GROUPS
        )
    return counts / np.diff(offsets)[:, None]


def _iter_word_chunks(
    data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[slice, HashedWords]]:
    """Yield (line slice, hashed words) per chunk, splitting long lines at whitespace."""
    start = 0
    while start < len(data):
        stop = min(start + _PIECE_BYTES, len(data))
        line_end = offsets[np.searchsorted(offsets, stop)]
        whitespace = _WHITESPACE_PATTERN.search(data, stop, line_end - _PIECE_BYTES)
        lines, chunk_offsets = _lines_in_byte_range(
            offsets, start, whitespace.start() if whitespace else line_end
        )
        buffers = pa.py_buffer(chunk_offsets - start), pa.py_buffer(
            data[start : chunk_offsets[-1]]
        )
        yield lines, hash_words(
            pa.LargeStringArray.from_buffers(len(chunk_offsets) - 1, *buffers)
        )
        start = chunk_offsets[-1]


def _count_words_by_kind(
    data: np.ndarray, offsets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each line's total word count, followed by its count for each word kind."""
    word_counts = np.zeros((len(text_ids), 1 + _NUM_WORD_KINDS), np.int32)
    seen_in_text = _SeenKeys()
    seen_bigrams = _SeenKeys()
    line_ids, keys = np.array([-1]), np.array([0])
    for lines, words in _iter_word_chunks(data, offsets):
        if lines.start > line_ids[-1]:
            seen_in_line = _SeenKeys()
        local_line_ids = sizes_to_group_ids(words.per_text)
        # Carry over the previous chunk's last word as the first element of both arrays.
        line_ids = np.append(line_ids[-1], local_line_ids + lines.start)
        keys = np.append(keys[-1], words.hashes + text_ids[line_ids[1:]])
        prev_keys = np.where(np.diff(line_ids) == 0, keys[:-1], 0)
        kind_masks = [
            words.sizes == 1,
            words.sizes <= 3,
            words.sizes > 20,
            keys[1:] == prev_keys,
            seen_in_text.repeats(keys[1:]),
            seen_bigrams.repeats(keys[1:] + mix64(prev_keys)),
            seen_in_line.repeats(words.hashes + line_ids[1:]),
        ]
        kind_counts = (
            np.bincount(local_line_ids[mask], minlength=len(words.per_text))
            for mask in kind_masks
        )
        word_counts[lines] += np.column_stack([words.per_text, *kind_counts])
    return word_counts


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features and byte lengths of all non-blank lines, and the line count per text."""
    lines, text_ids = _non_blank_lines(texts)
    line_codes = lines.dictionary_encode().indices.to_numpy()
    data, offsets = get_text_buffers(lines)
    byte_lengths = np.diff(offsets)
    word_counts = _count_words_by_kind(data, offsets, text_ids)
    features = np.empty((len(lines), FEATURE_COUNT), np.float32)
    byte_features, structure_features, word_features = np.split(
        features, [_GROUPS, -_NUM_WORD_KINDS], axis=1
    )
    np.sqrt(_byte_group_fractions(data, offsets), out=byte_features)
    np.divide(word_counts[:, 1:], word_counts[:, :1], out=word_features)
    structure_columns = [
        np.log(byte_lengths),
        np.log(word_counts[:, 0]),
        _BYTE_TO_GROUP[data[offsets[:-1]]] == _UPPER,
        np.isin(data[offsets[1:] - 1], list(b'.!?"')),
        _SeenKeys().repeats(text_ids * len(lines) + line_codes),
    ]
    np.stack(structure_columns, axis=1, out=structure_features)
    return features, byte_lengths, np.bincount(text_ids, minlength=len(texts))
