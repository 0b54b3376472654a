"""Probability calibration diagnostics: reliability curves fitted by isotonic regression.

The curve is the increasing step function from predicted to observed probabilities that minimises
squared error, so its steps are determined by the data. It decomposes the Brier score into
*miscalibration* (the error that recalibrating with the curve would remove), minus *discrimination*
(the curve's improvement over a constant baseline), plus *uncertainty* (the baseline's error). See
Dimitriadis, Gneiting and Jordan (2021).

A single aggregation produces a few sums per horizon, fold and probability bin of width 0.001.
Everything else, including cross-validation, is computed from those sums, whatever the input size.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import register_pickle_by_value
from shopspan.settings import SEED

register_pickle_by_value(__name__)

NUM_BINS = 1_000
NUM_FOLDS = 5

_SUM_EXPRS = {
    "rows": "1D",
    "weight": "weight",
    "survivors": "weight * survived",
    "chances": "weight * probability",
    "errors": "weight * pow(survived - probability, 2)",
}
_CURVE_SCHEMA = """
    months int, step int, chance_from double, chance_to double, store_count long, predicted double,
    observed double, brier_score double, miscalibration double, discrimination double,
    uncertainty double, recalibrated_score double"""


def isotonic_steps(totals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the start index of each step in the isotonic fit to ``totals / weights``.

    Uses the pool adjacent violators algorithm. Ties are pooled, so the steps strictly increase.
    """
    steps = []
    for start, (total, weight) in enumerate(zip(totals, weights)):
        while steps and steps[-1][1] / steps[-1][2] >= total / weight - 1e-12:
            start, pooled_total, pooled_weight = steps.pop()
            total = total + pooled_total
            weight = weight + pooled_weight
        steps.append((start, total, weight))
    return np.array([start for start, _, _ in steps])


def _fitted_probabilities(survivors: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return each bin's fitted probability. Empty bins use the previous step, or else the first."""
    nonempty_bins = np.flatnonzero(weights)
    starts = nonempty_bins[
        isotonic_steps(survivors[nonempty_bins], weights[nonempty_bins])
    ]
    levels = np.add.reduceat(survivors, starts) / np.add.reduceat(weights, starts)
    return levels[
        (np.searchsorted(starts, np.arange(NUM_BINS), "right") - 1).clip(min=0)
    ]


def _sum_squared_errors(
    probabilities: np.ndarray | float, survivors: np.ndarray, weights: np.ndarray
) -> float:
    return float(
        (
            survivors * (1 - probabilities) ** 2
            + (weights - survivors) * probabilities**2
        ).sum()
    )


def _cross_validated_error(survivors: np.ndarray, weights: np.ndarray) -> float:
    """Return the total out-of-fold squared error, or NaN if fewer than two folds have weight."""
    if np.count_nonzero(weights.sum(axis=1)) < 2:
        return np.nan
    total_error = 0.0
    for fold in range(NUM_FOLDS):
        train_sums = (
            np.delete(sums, fold, axis=0).sum(axis=0) for sums in (survivors, weights)
        )
        total_error += _sum_squared_errors(
            _fitted_probabilities(*train_sums), survivors[fold], weights[fold]
        )
    return total_error


def _fit_reliability_curve(binned: pa.Table) -> pa.Table:
    fold_sums = np.zeros((len(_SUM_EXPRS), NUM_FOLDS, NUM_BINS))
    indices = binned["fold"].to_numpy(), binned["bin"].to_numpy()
    fold_sums[:, *indices] = [binned[name].to_numpy() for name in _SUM_EXPRS]
    row_counts, weights, survivors, _, errors = sums = fold_sums.sum(axis=1)
    nonempty_bins = np.flatnonzero(weights)
    if not len(nonempty_bins):
        return pa.table({})
    starts = np.append(
        0,
        nonempty_bins[isotonic_steps(survivors[nonempty_bins], weights[nonempty_bins])][
            1:
        ],
    )
    step_sums = dict(zip(_SUM_EXPRS, np.add.reduceat(sums, starts, axis=1)))
    isotonic_error = _sum_squared_errors(
        _fitted_probabilities(survivors, weights), survivors, weights
    )
    baseline_error = _sum_squared_errors(
        survivors.sum() / weights.sum(), survivors, weights
    )
    scores = {
        "brier_score": errors.sum(),
        "miscalibration": errors.sum() - isotonic_error,
        "discrimination": baseline_error - isotonic_error,
        "uncertainty": baseline_error,
        "recalibrated_score": _cross_validated_error(fold_sums[2], fold_sums[1]),
    }
    steps = {
        "months": pa.repeat(binned["months"][0], len(starts)),
        "step": np.arange(1, len(starts) + 1, dtype=np.int32),
        "chance_from": starts / NUM_BINS,
        "chance_to": np.append(starts[1:], NUM_BINS) / NUM_BINS,
        "store_count": step_sums["rows"].astype(np.int64),
        "predicted": step_sums["chances"] / step_sums["weight"],
        "observed": step_sums["survivors"] / step_sums["weight"],
    }
    for name, total in scores.items():
        steps[name] = pa.array(
            np.full(len(starts), total / row_counts.sum()), from_pandas=True
        )
    return pa.table(steps)


def reliability_curves(predictions: DataFrame) -> DataFrame:
    """Return one row per horizon and curve step, with the horizon's Brier score decomposition.

    ``predictions`` is the output of ``with_censoring_weights``, with ``id`` and ``probability``
    columns. Each step spans the probabilities from ``chance_from`` up to ``chance_to``, and
    together the steps cover 0 to 1. ``miscalibration`` is measured in-sample, so it overstates the
    benefit of the curve. ``recalibrated_score`` avoids this with five-fold cross-validation by id.
    Horizons with no known outcomes produce no rows.
    """
    fold = F.pmod(F.xxhash64(F.lit(SEED), "id"), F.lit(NUM_FOLDS)).alias("fold")
    probability_bin = F.expr(
        f"least(floor(probability * {NUM_BINS}), {NUM_BINS - 1}) AS bin"
    )
    return (
        predictions.groupBy(
            F.col("months").cast("int").alias("months"), fold, probability_bin
        )
        .agg(*(F.expr(f"sum({expr})").alias(name) for name, expr in _SUM_EXPRS.items()))
        .groupBy("months")
        .applyInArrow(_fit_reliability_curve, _CURVE_SCHEMA)
    )
