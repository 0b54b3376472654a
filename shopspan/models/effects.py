"""Linear and spline effects of a count or distance feature on lifetime.

Both operate on ln(1 + value). An effect defines its terms as SQL expressions, so training and
prediction share one definition, and provides its coefficient penalties as precision matrices.
"""

from dataclasses import dataclass

import numpy as np

_NUM_SEGMENTS = 8
# The shared curve is penalized for curvature rather than slope; per-type curves for any deviation.
_SHARED_BENDING, _SHARED_SIZE = 20.0, 0.05
_OWN_SLOPING, _OWN_SIZE = 30.0, 10.0


@dataclass(frozen=True)
class Line:
    """A linear effect with one unpenalized slope for all business types. Nulls are treated as 0.

    ``low``, ``typical`` and ``high`` are the minimum, mean and maximum of the log-transformed
    feature in the training data.
    """

    feature: str
    low: float
    typical: float
    high: float

    def terms(self) -> list[str]:
        return [f"log1p(coalesce(`{self.feature}`, 0)) - ({self.typical!r}D)"]

    def shared_penalty(self) -> np.ndarray:
        return np.zeros((1, 1))

    def own_penalty(self) -> np.ndarray:
        return np.zeros((0, 0))


@dataclass(frozen=True)
class Curve(Line):
    """A shared penalized cubic B-spline (Eilers and Marx, 1996), plus one per business type.

    The curve is constant outside the training range. Nulls get a separate indicator term.
    """

    def terms(self) -> list[str]:
        imputed = f"coalesce(log1p(`{self.feature}`), {self.typical!r}D)"
        scale = _NUM_SEGMENTS / max(self.high - self.low, 1e-9)
        position = f"(least(greatest({imputed}, {self.low!r}D), {self.high!r}D) - {self.low!r}D)"
        distances = (
            f"abs({position} * {scale!r}D - ({knot}))"
            for knot in range(-1, _NUM_SEGMENTS + 2)
        )
        spline = "(pow(greatest(2 - {0}, 0), 3) - 4 * pow(greatest(1 - {0}, 0), 3)) / 6"
        return [*map(spline.format, distances), f"double(`{self.feature}` IS NULL)"]

    def _penalty(
        self, order: int, difference_weight: float, ridge_weight: float
    ) -> np.ndarray:
        identity = np.eye(len(self.terms()))
        differences = np.diff(identity[:-1], order, axis=0)
        return difference_weight * differences.T @ differences + ridge_weight * identity

    def shared_penalty(self) -> np.ndarray:
        return self._penalty(2, _SHARED_BENDING, _SHARED_SIZE)

    def own_penalty(self) -> np.ndarray:
        return self._penalty(1, _OWN_SLOPING, _OWN_SIZE)


def block_diagonal(*blocks: np.ndarray) -> np.ndarray:
    matrix = np.zeros((sum(map(len, blocks)),) * 2)
    start = 0
    for block in blocks:
        matrix[start : start + len(block), start : start + len(block)] = block
        start += len(block)
    return matrix
