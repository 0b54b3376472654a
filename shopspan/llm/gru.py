"""A gated recurrent unit (Cho et al., 2014) that predicts the next symbol of a document.

The output is a hierarchical softmax: it predicts the symbol's class, then the member of that class.
Symbol 0 ends a document and resets the hidden state to zero.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from shopspan.llm.adam import Adam, Weights
from shopspan.llm.batches import (
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
    count_active_per_step,
)

END_SYMBOL = 0
WINDOW_STEPS = 16

_MAX_LANES = 384
_MIN_UPDATES = 96
_SCORING_LANES = 1024
_SCORING_BATCH_SIZE = 32_768
_ROWS_PER_SOFTMAX = 2048
_MAX_LOGIT = 40.0


class Classes(NamedTuple):
    """The frequency rank of each symbol, and the class boundaries as ranks."""

    ranks: np.ndarray
    bounds: np.ndarray

    @classmethod
    def by_frequency(cls, frequencies: np.ndarray, num_classes: int) -> "Classes":
        """Bin symbols into classes of equal total square-root frequency.

        Frequent symbols get small classes, which minimizes the softmax cost.
        """
        order = np.argsort(-frequencies, kind="stable")
        sqrt_cumsum = np.sqrt(frequencies[order]).cumsum()
        ends = (
            np.searchsorted(
                sqrt_cumsum, np.arange(1, num_classes) / num_classes * sqrt_cumsum[-1]
            )
            + 1
        )
        return cls(
            np.argsort(order).astype(np.uint16), np.unique([0, *ends, len(frequencies)])
        )


def init_weights(
    frequencies: np.ndarray, classes: Classes, hidden_size: int, seed: int
) -> Weights:
    """Initialize the weights to predict each symbol in proportion to its frequency.

    The output layers have one row per class and per rank, with the bias in the last column.
    """
    rng = np.random.default_rng(seed)
    rank_freqs = frequencies[np.argsort(classes.ranks)]
    class_freqs = np.add.reduceat(rank_freqs, classes.bounds[:-1])
    member_probs = rank_freqs / np.repeat(class_freqs, np.diff(classes.bounds))
    weights = {
        "input": rng.normal(0, 0.1, (3, len(frequencies), hidden_size)),
        "recurrent": rng.normal(0, 0.1, (3, hidden_size, hidden_size)),
        "class": np.pad(
            np.log(class_freqs / class_freqs.sum())[:, None], [(0, 0), (hidden_size, 0)]
        ),
        "member": np.pad(np.log(member_probs)[:, None], [(0, 0), (hidden_size, 0)]),
    }
    # Bias the update gate towards zero so the hidden state is retained early in training.
    weights["input"][0] -= 1.5
    return {name: values.astype(np.float32) for name, values in weights.items()}


class _Step(NamedTuple):
    before: np.ndarray
    update: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposed: np.ndarray
    after: np.ndarray


def _step(recurrent: np.ndarray, state: np.ndarray, inputs: np.ndarray) -> _Step:
    hidden_proj = state @ recurrent
    # Compute the sigmoid in place via tanh: this is the innermost loop of training and scoring.
    gates = hidden_proj[:2]
    gates += inputs[:2]
    gates *= 0.5
    np.tanh(gates, out=gates)
    gates *= 0.5
    gates += 0.5
    candidate = gates[1] * hidden_proj[2]
    candidate += inputs[2]
    next_state = np.tanh(candidate, out=candidate) - state
    next_state *= gates[0]
    next_state += state
    return _Step(state, gates[0], gates[1], hidden_proj[2], candidate, next_state)


def _softmax(logits: np.ndarray) -> np.ndarray:
    """Apply softmax to each column in place."""
    if logits.max() > _MAX_LOGIT:
        logits -= logits.max(axis=0)
    np.exp(logits, out=logits)
    logits *= np.reciprocal(np.add.reduce(logits))
    return logits


class _HierarchicalSoftmax:
    """Two-level softmax over a batch of states, sorted by target so each class is contiguous."""

    def __init__(
        self,
        weights: Weights,
        classes: Classes,
        states: np.ndarray,
        targets: np.ndarray,
    ):
        ranks = classes.ranks.take(targets)
        order = np.argsort(ranks, kind="stable")
        self._weights = weights
        self._bounds = classes.bounds
        self._ranks = ranks.take(order)
        self._places = np.empty_like(order)
        self._places[order] = np.arange(len(order))
        self._states = np.ones((len(states), states.shape[1] + 1), states.dtype)
        self._states[:, :-1] = states.take(order, axis=0)

    def _softmaxes(self) -> Iterator[tuple[str, slice, slice, np.ndarray, np.ndarray]]:
        """Yield cache-sized chunks of (layer name, output slice, state slice, output probabilities
        per state, flat indices of the targets in those probabilities)."""
        bounds = self._bounds.tolist()
        starts = np.searchsorted(self._ranks, self._bounds)
        row_ids = np.arange(len(self._ranks))
        sizes = np.diff(starts)
        class_ids = sizes_to_group_ids(sizes)
        member_indices = (self._ranks - self._bounds.take(class_ids)) * sizes.take(
            class_ids
        )
        member_indices += row_ids - starts.take(class_ids)
        for row in range(0, len(row_ids), _ROWS_PER_SOFTMAX):
            rows = slice(row, row + _ROWS_PER_SOFTMAX)
            probs = _softmax(self._weights["class"] @ self._states[rows].T)
            count = probs.shape[1]
            yield "class", slice(None), rows, probs, class_ids[rows] * count + row_ids[
                :count
            ]
        offsets = starts.tolist()
        for outputs, rows in zip(
            map(slice, bounds, bounds[1:]), map(slice, offsets, offsets[1:])
        ):
            if rows.stop > rows.start and outputs.stop > outputs.start + 1:
                probs = _softmax(
                    self._weights["member"][outputs] @ self._states[rows].T
                )
                yield "member", outputs, rows, probs, member_indices[rows]

    def log10_chances(self) -> np.ndarray:
        """Return the log10 probability of each target, in input order."""
        joint_probs = np.ones(len(self._states))
        for _, _, rows, probs, targets in self._softmaxes():
            joint_probs[rows] *= probs.take(targets)
        return np.log10(joint_probs.take(self._places))

    def gradients(self) -> tuple[Weights, np.ndarray]:
        """Return the gradients of the summed cross-entropy for the output layers and the states."""
        grad_weights = {
            name: np.zeros_like(self._weights[name]) for name in ("class", "member")
        }
        grad_states = np.zeros_like(self._states[:, :-1])
        for name, outputs, rows, grad_logits, targets in self._softmaxes():
            grad_logits.ravel()[targets] -= 1
            grad_weights[name][outputs] += grad_logits @ self._states[rows]
            grad_states[rows] += grad_logits.T @ self._weights[name][outputs, :-1]
        return grad_weights, grad_states.take(self._places, axis=0)


def window_gradients(
    weights: Weights,
    classes: Classes,
    state: np.ndarray,
    input_ids: np.ndarray,
    targets: np.ndarray,
) -> tuple[Weights, np.ndarray]:
    """Backpropagate through one (steps, lanes) window and return the gradients and final state."""
    hidden_size = state.shape[1]
    state_masks = (
        (input_ids != END_SYMBOL)
        .astype(state.dtype)
        .repeat(hidden_size)
        .reshape(*input_ids.shape, hidden_size)
    )
    steps = []
    for symbols, mask in zip(input_ids, state_masks):
        steps.append(
            _step(weights["recurrent"], state * mask, weights["input"].take(symbols, 1))
        )
        state = steps[-1].after
    states = np.concatenate([step.after for step in steps])
    gradients, grad_states = _HierarchicalSoftmax(
        weights, classes, states, targets.ravel()
    ).gradients()

    grad_states = grad_states.reshape(state_masks.shape)
    recurrent_transposed = weights["recurrent"].transpose(0, 2, 1).copy()
    gradients |= {name: np.zeros_like(weights[name]) for name in ("input", "recurrent")}
    flat_indices = np.arange(weights["input"][0].size).reshape(-1, hidden_size)
    grad_gates = np.empty((3, *state.shape), state.dtype)
    grad_next = 0
    for t, step in reversed(list(enumerate(steps))):
        grad_total = grad_states[t] + grad_next
        grad_candidate = grad_total * step.update
        grad_pre_tanh = grad_candidate * (1 - step.proposed * step.proposed)
        np.multiply(grad_candidate, step.proposed - step.after, out=grad_gates[0])
        np.multiply(grad_pre_tanh, step.reset, out=grad_gates[2])
        np.multiply(grad_gates[2], step.recalled * (1 - step.reset), out=grad_gates[1])
        indices = flat_indices.take(input_ids[t], axis=0).ravel()
        for grad_input, values in zip(
            gradients["input"], (grad_gates[0], grad_gates[1], grad_pre_tanh)
        ):
            np.add.at(grad_input.ravel(), indices, values.ravel())
        gradients["recurrent"] += step.before.T @ grad_gates
        grad_next = (
            sum(grad_gates @ recurrent_transposed, start=grad_total - grad_candidate)
            * state_masks[t]
        )
    return gradients, state


def train(
    weights: Weights,
    classes: Classes,
    symbols: np.ndarray,
    learning_rates: tuple[float, float],
) -> Weights:
    """Return new weights after one epoch of truncated backpropagation over concatenated documents.

    The symbols are split into parallel lanes. Each lane's hidden state carries over between
    windows, but gradients do not. The learning rate decays linearly between ``learning_rates``.
    """
    # Use astype, not copy: the dtype of an unpickled array sends np.add.at down its slow path.
    weights = {name: values.astype(np.float32) for name, values in weights.items()}
    num_lanes = int(
        np.clip(len(symbols) // (WINDOW_STEPS * _MIN_UPDATES), 1, _MAX_LANES)
    )
    shape = num_lanes, -(-len(symbols) // num_lanes)
    input_ids, targets = (
        np.resize(s, shape).T.copy() for s in (np.roll(symbols, 1), symbols)
    )
    optimizer = Adam(weights)
    state = np.zeros((num_lanes, weights["recurrent"].shape[1]), np.float32)
    starts = range(0, len(targets), WINDOW_STEPS)
    for start, learning_rate in zip(
        starts, np.linspace(*learning_rates, len(starts)).tolist()
    ):
        window = (rows[start : start + WINDOW_STEPS] for rows in (input_ids, targets))
        gradients, state = window_gradients(weights, classes, state, *window)
        optimizer.descend(gradients, learning_rate)
    return weights


def _score_batch(
    weights: Weights,
    classes: Classes,
    symbols: np.ndarray,
    starts: np.ndarray,
    active_counts: np.ndarray,
) -> np.ndarray:
    state = np.zeros(
        (len(starts), weights["recurrent"].shape[1]), weights["recurrent"].dtype
    )
    totals = np.zeros(len(starts))
    step_offsets = sizes_to_offsets(active_counts)
    first_step = 0
    while first_step < len(active_counts):
        counts = active_counts[
            first_step : np.searchsorted(
                step_offsets, step_offsets[first_step] + _SCORING_BATCH_SIZE
            )
        ]
        lanes = concat_ranges(np.zeros_like(counts), counts)
        positions = starts.take(lanes) + first_step + sizes_to_group_ids(counts)
        input_ids = symbols.take(positions - 1)
        states = []
        for offset, count in zip(sizes_to_offsets(counts).tolist(), counts.tolist()):
            inputs = weights["input"].take(input_ids[offset : offset + count], axis=1)
            state = _step(weights["recurrent"], state[:count], inputs).after
            states.append(state)
        prediction = _HierarchicalSoftmax(
            weights, classes, np.concatenate(states), symbols.take(positions)
        )
        totals[: counts[0]] += np.bincount(lanes, prediction.log10_chances())
        first_step += len(counts)
    return totals


def log10_likelihoods(
    weights: Weights, classes: Classes, symbols: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each of the concatenated documents.

    Documents of similar length are batched together, and their states carry over between windows.
    """
    totals = np.empty(len(lengths))
    starts = sizes_to_offsets(lengths)
    longest_first = np.argsort(-lengths, kind="stable")
    for batch_start in range(0, len(lengths), _SCORING_LANES):
        batch = longest_first[batch_start : batch_start + _SCORING_LANES]
        active_counts = count_active_per_step(lengths[batch])
        totals[batch] = _score_batch(
            weights, classes, symbols, starts[batch], active_counts
        )
    return totals
