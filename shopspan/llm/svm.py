"""Linear support vector machines on hashed byte n-grams, with one-vs-one voting."""

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopspan.llm.batches import sizes_to_group_ids, get_text_buffers

_FEATURE_BITS = 13
NUM_FEATURES = 1 << _FEATURE_BITS

_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_OR_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)],
    np.uint8,
)
_PIECE_BYTES = 1 << 21
_COST = 1.0
_MAX_EPOCHS = 20
_TOLERANCE = 0.05


def _iter_trigrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (row indices, trigrams) in blocks of bounded size, regardless of text length."""
    space = pa.scalar(" ", texts.type)
    separator = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, separator)
    data, offsets = get_text_buffers(padded)
    letters = np.zeros(2, np.uint32)
    rows = np.array([-2, -1])
    for start in range(0, len(data), _PIECE_BYTES):
        block = _LETTER_OR_SPACE[data[start : start + _PIECE_BYTES]]
        block_rows = sizes_to_group_ids(
            np.diff(offsets.clip(start, start + len(block)))
        )
        keep_mask = (block != ord(" ")) | (
            np.append(letters[-1], block[:-1]) != ord(" ")
        )
        keep_mask |= block_rows != np.append(rows[-1], block_rows[:-1])
        letters = np.append(letters[-2:], block[keep_mask])
        rows = np.append(rows[-2:], block_rows[keep_mask])
        is_same_text = rows[:-2] == rows[2:]
        trigrams = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        yield rows[2:][is_same_text], trigrams[is_same_text]


def build_ngram_vectors(texts: pa.Array) -> np.ndarray:
    """Return the L2-normalized square roots of each text's hashed byte bigram and trigram counts.

    Texts are lowercased, and each run of non-letter ASCII characters is collapsed to one space.
    """
    counts = np.zeros(len(texts) * NUM_FEATURES, np.int64)
    for rows, trigrams in _iter_trigrams(texts):
        for ngrams in (trigrams, trigrams >> 8):
            flat_indices = rows * NUM_FEATURES + (
                ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
            )
            counts += np.bincount(flat_indices, minlength=len(counts))
    counts = counts.reshape(len(texts), NUM_FEATURES).astype(np.float32)
    return np.sqrt(counts / counts.sum(axis=1, keepdims=True).clip(min=1))


def fit_svm(
    columns: list[np.ndarray], values: list[np.ndarray], labels: np.ndarray
) -> np.ndarray:
    """Fit a linear SVM to sparse vectors labelled 1 or -1 and return its weights.

    Uses dual coordinate descent for the hinge loss (Hsieh et al., 2008). All samples have equal
    weight, so a few mislabelled ones cannot cause part of a large class to be misclassified.
    """
    weights = np.zeros(NUM_FEATURES)
    alphas = np.zeros(len(labels))
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_delta = 0.0
        for i in rng.permutation(len(labels)):
            neg_gradient = 1 - labels[i] * (weights[columns[i]] @ values[i])
            delta = min(max(neg_gradient, -alphas[i]), _COST - alphas[i])
            if delta:
                alphas[i] += delta
                weights[columns[i]] += delta * labels[i] * values[i]
                max_delta = max(max_delta, abs(delta))
        if max_delta < _TOLERANCE:
            break
    return weights.astype(np.float32)


def predict_one_vs_one(
    vectors: np.ndarray, weights: np.ndarray, classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the class with the most votes for each vector, and its minimum pairwise margin.

    ``weights`` has one row per pair of classes, in lexicographic order. Ties are broken by the
    larger minimum margin, then by the lower class index.
    """
    votes = np.zeros((classes, len(vectors)))
    min_margins = np.full((classes, len(vectors)), np.inf)
    for pair, margins in zip(
        combinations(range(classes), 2), weights @ vectors.T, strict=True
    ):
        for class_index, margin in zip(pair, (margins, -margins)):
            votes[class_index] += margin > 0
            min_margins[class_index] = np.minimum(min_margins[class_index], margin)
    predictions = np.where(votes == votes.max(axis=0), min_margins, -np.inf).argmax(
        axis=0
    )
    return predictions, min_margins[predictions, np.arange(len(vectors))]
