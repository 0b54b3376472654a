"""Log survival function of the standard normal distribution, which NumPy and Spark SQL both lack.

For z >= 0 it equals ``ln t - z^2 / 2`` plus a smooth correction term in t = 3 / (3 + z), which a
single polynomial approximates to about 13 digits. The result stays accurate even where the tail
probability itself would underflow a double.
"""

import math
from functools import reduce

import numpy as np
from numpy.polynomial import chebyshev
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopspan.execution import register_pickle_by_value

register_pickle_by_value(__name__)

_CHEBYSHEV_DEGREE = 24


def _log_tail_correction(place: float) -> float:
    """Evaluate the correction term to interpolate, at t = (``place`` + 1) / 2."""
    t = (place + 1) / 2
    z = 3 / t - 3
    if z < 5:
        return math.log(math.erfc(z / math.sqrt(2)) / (2 * t)) + z * z / 2
    hazard = reduce(lambda acc, k: z + k / acc, range(60, 0, -1), z)
    return -math.log(hazard * t * math.sqrt(math.tau))


_POLY_COEFFICIENTS = chebyshev.cheb2poly(
    chebyshev.chebinterpolate(np.vectorize(_log_tail_correction), _CHEBYSHEV_DEGREE)
)


def _log_sf_nonnegative(z, log1p):
    """Compute ln P(Z > z) for a non-negative array or column, using the matching ``log1p``."""
    x = 6 / (3 + z) - 1
    correction = reduce(
        lambda acc, coefficient: acc * x + coefficient,
        _POLY_COEFFICIENTS[::-1].tolist(),
    )
    return correction - log1p(z / 3) - z * z / 2


def log_sf_array(z: np.ndarray) -> np.ndarray:
    """Compute ln P(Z > z) for a NumPy array."""
    log_tail = _log_sf_nonnegative(np.abs(z), np.log1p)
    return np.where(z >= 0, log_tail, np.log1p(-np.exp(log_tail)))


def log_sf(z: Column) -> Column:
    """Compute ln P(Z > z) for a Spark column."""
    log_tail = _log_sf_nonnegative(F.abs(z), F.log1p)
    return F.when(z >= 0, log_tail).otherwise(F.log1p(-F.exp(log_tail)))


def two_sided_p_value(z: Column) -> Column:
    """Compute the two-sided p-value P(|Z| > |z|) for a column of test statistics."""
    p_value = 2 * F.exp(_log_sf_nonnegative(F.abs(z), F.log1p))
    return F.when(z.isNotNull(), F.least(p_value, F.lit(1.0)))
