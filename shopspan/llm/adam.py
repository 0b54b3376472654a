"""The Adam optimizer (Kingma and Ba, 2015) for named numpy arrays."""

import numpy as np

Weights = dict[str, np.ndarray]

_MEAN_DECAY = 0.9
_SQUARE_DECAY = 0.99
_EPSILON = 1e-7


class Adam:
    """Adam optimizer that updates ``weights`` in place."""

    def __init__(self, weights: Weights):
        self._weights = weights
        self._means = {name: np.zeros_like(values) for name, values in weights.items()}
        self._squares = {
            name: np.zeros_like(values) for name, values in weights.items()
        }
        self._steps = 0

    def descend(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        # Moments are stored as decayed sums; the learning rate absorbs scaling and bias correction.
        learning_rate *= (1 - _MEAN_DECAY) / (1 - _MEAN_DECAY**self._steps)
        learning_rate *= ((1 - _SQUARE_DECAY**self._steps) / (1 - _SQUARE_DECAY)) ** 0.5
        for name, gradient in gradients.items():
            moment1 = self._means[name]
            moment2 = self._squares[name]
            moment1 *= _MEAN_DECAY
            moment1 += gradient
            moment2 *= _SQUARE_DECAY
            moment2 += gradient * gradient
            self._weights[name] -= moment1 * (
                learning_rate / (np.sqrt(moment2) + _EPSILON)
            )
