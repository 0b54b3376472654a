"""Convert texts to sets of hashed word shingles."""

import numpy as np
import pyarrow as pa

from shopspan.llm.batches import sizes_to_offsets, sizes_to_group_ids
from shopspan.llm.word_hashes import hash_words, mix64


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text.

    A shingle is ``shingle_size`` consecutive lowercased words. A shorter text has a single shingle
    containing all its words, and a text without words has none.
    """
    words = hash_words(texts)
    word_counts = words.per_text
    # Zero-pad after each text so that short texts still fill one shingle.
    padded = np.zeros(len(words.hashes) + (len(texts) + 1) * shingle_size, np.int64)
    padded[
        np.arange(len(words.hashes)) + sizes_to_group_ids(word_counts) * shingle_size
    ] = words.hashes
    shingles = np.zeros(len(padded) - shingle_size, np.int64)
    for shift in range(shingle_size):
        shingles = mix64(shingles + padded[shift : shift - shingle_size])

    starts = sizes_to_offsets(word_counts + shingle_size)[:-1]
    stops = starts + np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    sorted_shingles = (
        np.sort(shingles[start:stop]) for start, stop in zip(starts, stops)
    )
    return [values[is_run_start(values)] for values in sorted_shingles]
