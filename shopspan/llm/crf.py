"""A linear-chain conditional random field (CRF) that labels lines as good or bad.

A label sequence scores ``weights`` · inputs for each good line, plus ``coupling`` for each pair of
adjacent lines with the same label. A line's inputs are its own features and those of both its
neighbours. With two labels, each forward or backward message is a scalar: the log-odds of good.
Functions take the concatenated lines of all documents, with per-document counts in ``lengths``.
"""

from dataclasses import dataclass

import numpy as np

from shopspan.llm.adam import Adam
from shopspan.llm.batches import time_major_order, sizes_to_offsets, sizes_to_group_ids

_CLAMP_LOG_ODDS = 1e4
_LINES_AT_ONCE = 1 << 16
_BATCH_DOCUMENTS = 500
_NUM_UPDATES = 300
_LEARNING_RATE = 0.05
_WEIGHT_DECAY = 0.002


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _forward(scores: np.ndarray, lengths: np.ndarray, coupling: float) -> np.ndarray:
    """Run the forward pass, returning each line's log-odds given it and the preceding lines."""
    order, active_counts = time_major_order(lengths)
    log_odds = scores[order]
    starts = sizes_to_offsets(active_counts).tolist()
    for prev_start, start, count in zip(starts, starts[1:], active_counts[1:].tolist()):
        previous = log_odds[prev_start : prev_start + count]
        message = np.logaddexp(0, previous + coupling) - np.logaddexp(
            coupling, previous
        )
        log_odds[start : start + count] += message
    result = np.empty_like(log_odds)
    result[order] = log_odds
    return result


def marginals(
    scores: np.ndarray, lengths: np.ndarray, coupling: float
) -> tuple[np.ndarray, float]:
    """Compute per-line P(good) and the expected adjacent label matches by forward-backward."""
    forward = _forward(scores, lengths, coupling)
    backward = _forward(scores[::-1], lengths[::-1], coupling)[::-1]
    is_same_doc = np.diff(sizes_to_group_ids(lengths)) == 0
    left = forward[:-1][is_same_doc]
    right = backward[1:][is_same_doc]
    match_probs = sigmoid(
        coupling + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    )
    return sigmoid(forward + backward - scores), match_probs.sum()


@dataclass
class LineCRF:
    center: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    coupling: np.ndarray

    def inputs(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        current = np.column_stack(
            [(features - self.center) / self.scale, np.ones(len(features))]
        )
        has_previous = (np.diff(sizes_to_group_ids(lengths), prepend=-1) == 0)[:, None]
        previous = np.roll(current, 1, axis=0) * has_previous
        return np.hstack(
            [current, previous, np.roll(current * has_previous, -1, axis=0)]
        )

    def scores(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute ``inputs @ weights`` without materializing the full input matrix."""
        weights = self.weights.reshape(3, -1)
        blocks = np.array_split(features, len(features) // _LINES_AT_ONCE + 1)
        block_scores = [
            weights[:, :-1] @ ((block - self.center) / self.scale).T for block in blocks
        ]
        current, for_next, for_previous = np.hstack(block_scores) + weights[:, -1:]
        has_previous = np.diff(sizes_to_group_ids(lengths), prepend=-1) == 0
        return (
            current
            + np.roll(for_next, 1) * has_previous
            + np.roll(for_previous * has_previous, -1)
        )

    def good_chances(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return marginals(self.scores(features, lengths), lengths, float(self.coupling))[
            0
        ]

    def gradients(
        self, features: np.ndarray, lengths: np.ndarray, labels: np.ndarray
    ) -> dict:
        """Compute negative log-likelihood gradients for ``labels`` (1 good, -1 bad, 0 unknown)."""
        inputs = self.inputs(features, lengths)
        scores = inputs @ self.weights
        coupling = float(self.coupling)
        probs, matches = marginals(scores, lengths, coupling)
        clamped_probs, clamped_matches = marginals(
            scores + _CLAMP_LOG_ODDS * labels, lengths, coupling
        )
        return {
            "weights": (probs - clamped_probs) @ inputs,
            "coupling": matches - clamped_matches,
        }


def fit_crf(features: np.ndarray, lengths: np.ndarray, labels: np.ndarray) -> LineCRF:
    """Maximize the L2-regularized likelihood of partial labels. With no lines, P(good) is 0.5."""
    dim = features.shape[1]
    model = LineCRF(np.zeros(dim), np.ones(dim), np.zeros(3 * (dim + 1)), np.zeros(()))
    if not len(features):
        return model
    model.center, model.scale = features.mean(axis=0), features.std(axis=0) + 0.05
    parameters = {"weights": model.weights, "coupling": model.coupling}
    optimizer = Adam(parameters)
    offsets = sizes_to_offsets(lengths)
    batch_starts = np.resize(np.arange(0, len(lengths), _BATCH_DOCUMENTS), _NUM_UPDATES)
    for start, learning_rate in zip(
        batch_starts, np.linspace(_LEARNING_RATE, 0, _NUM_UPDATES)
    ):
        batch = lengths[start : start + _BATCH_DOCUMENTS]
        line_slice = slice(offsets[start], offsets[start + len(batch)])
        grads = model.gradients(features[line_slice], batch, labels[line_slice])
        optimizer.descend(
            {
                k: grads[k] / len(batch) + _WEIGHT_DECAY * v
                for k, v in parameters.items()
            },
            learning_rate,
        )
    return model
