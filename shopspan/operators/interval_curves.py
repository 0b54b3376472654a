"""Nonparametric survival curves for interval-censored lifetimes.

Implements the Turnbull (1976) maximum-likelihood estimator on a grid of ages. Spark counts each
group's observations by their first and last possible closure step, reducing a group of any size to
at most one row per pair of steps. Only those counts are sent to the task that fits the curve.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.execution import register_pickle_by_value

register_pickle_by_value(__name__)

STEP_MONTHS = 0.25

# Stop once the log-likelihood per observation is provably within this tolerance of its maximum.
_TOLERANCE = 1e-8
_MAX_ITERATIONS = 50_000


def _innermost_interval_ends(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Return the right endpoints of the innermost intervals. Only these get probability mass."""
    ends = np.unique(last)
    return ends[
        np.diff(np.searchsorted(np.unique(first), ends, "right"), prepend=0) > 0
    ]


def fit_turnbull_curve(
    first: np.ndarray, last: np.ndarray, counts: np.ndarray, steps: int
) -> np.ndarray:
    """Estimate survival after 0 to ``steps`` steps from ``counts`` per interval ``[first, last]``.

    Steps are zero-indexed, and index ``steps`` represents all later times. Each EM iteration
    distributes closures over their intervals according to the current curve, then refits a
    Kaplan-Meier curve to them. Right-censored observations are not distributed, so one iteration
    is enough when there is no interval censoring.
    """

    def sum_per_step(weights: np.ndarray) -> np.ndarray:
        deltas = np.bincount(first, weights, steps + 2) - np.bincount(
            last + 1, weights, steps + 2
        )
        return deltas.cumsum()[:-1].clip(min=0)

    is_right_censored = last == steps
    ends = _innermost_interval_ends(first, last)
    censored_counts = np.bincount(first, counts * is_right_censored, steps + 1)[1:]
    pmf = np.bincount(ends, minlength=steps + 1) / len(ends)
    for _ in range(_MAX_ITERATIONS):
        survival = np.append(pmf[::-1].cumsum()[::-1], 0)
        interval_weights = counts / (survival[first] - survival[last + 1])
        if sum_per_step(interval_weights).max() < (1 + _TOLERANCE) * counts.sum():
            break
        closures = (pmf * sum_per_step(interval_weights * ~is_right_censored))[:-1]
        at_risk = (closures + censored_counts)[::-1].cumsum()[::-1]
        hazards = np.append(closures / np.where(at_risk > 0, at_risk, 1), 1)
        pmf = hazards * np.append(1, np.cumprod(1 - hazards[:-1]))
    return survival[:-1] / survival[0]


def _age_to_steps(age_col: str, step: float, uniform_steps: int) -> Column:
    """Map an age onto a grid of uniform steps followed by as many widening steps up to infinity.

    Truncating the grid instead would treat closures near its end as right-censored.
    """
    position = F.col(age_col) / step
    return F.when(position <= uniform_steps, position).otherwise(
        uniform_steps * (2 - uniform_steps / position)
    )


def fit_interval_censored_curves(
    df: DataFrame, by: Sequence[str], months: Sequence[int], step: float = STEP_MONTHS
) -> DataFrame:
    """Return ``shop_count`` and the estimated ``survival`` per group at each age in ``months``.

    Each lifetime lies in ``(y_lower, y_upper]`` months. The upper bound may be infinite, and equal
    bounds denote an exact lifetime. Bounds are rounded outward to whole steps. Where closure times
    within an interval are not identifiable, the probability mass is assigned to its right endpoint,
    so the curve stays flat after the last closure.
    """
    months = sorted(set(months))
    steps = max(math.ceil(months[-1] / step), 1)
    horizon_idx = np.floor(np.divide(months, step)).astype(int)

    def fit_group(intervals: pa.Table) -> pa.Table:
        intervals = intervals.sort_by([("first", "ascending"), ("last", "ascending")])
        first, last, counts = (
            intervals[name].to_numpy() for name in ("first", "last", "count")
        )
        columns = {
            "months": pa.array(months, pa.int32()),
            "shop_count": np.full(len(months), counts.sum()),
            "survival": fit_turnbull_curve(first, last, counts, 2 * steps)[horizon_idx],
        }
        return pa.table(
            {name: intervals[name].take([0] * len(months)) for name in by} | columns
        )

    lower, upper = (
        _age_to_steps(bound, step, steps) for bound in ("y_lower", "y_upper")
    )
    last = F.when(F.col("y_upper") < math.inf, F.ceil(upper) - 1).otherwise(2 * steps)
    intervals = df.groupBy(
        *by, F.least(F.floor(lower), last).alias("first"), last.alias("last")
    )
    schema = f"{df.select(*by).schema.toDDL()}, months int, shop_count bigint, survival double"
    return intervals.count().groupBy(*by).applyInArrow(fit_group, schema)
