"""Cox proportional hazards model, stratified by business type.

It makes no assumption about the baseline hazard, so it shows which effects in the other models come
from their choice of distribution. Shops are aggregated by type and duration in days before any
sorting, and the risk set totals are cumulative sums over those few rows. Tied closures share a
risk set (Breslow's method).
"""

import math
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics
from shopspan.operators.lookup import Lookup

_RISK_SET_KEYS = ["business_type", "duration_days"]
# This weak prior only keeps a coefficient finite when a feature perfectly ranks all closures.
_PRIOR_PRECISION = 1e-4
# Convergence is quadratic: after a step this small, the error is about its square.
_STEP_TOLERANCE = 1e-4
_MAX_ITERATIONS = 100
# A quantity with less information than this per closure is treated as unidentifiable.
_FLATNESS_TOLERANCE = 1e-9


class Effect(NamedTuple):
    """A feature's effect: the log hazard rises by ``slope`` per unit of ln(1 + value).

    ``robust_error`` is the cluster-robust standard error (Lin and Wei, 1989). ``drift`` is the
    approximate change in slope per unit of ln(age), and ``drift_p_value`` comes from the score test
    for zero drift (Grambsch and Therneau, 1994). Values that cannot be estimated are ``None``.
    """

    feature: str
    closures: int
    slope: float | None = None
    std_error: float | None = None
    robust_error: float | None = None
    drift: float | None = None
    drift_p_value: float | None = None


def _sum_terms(terms: Sequence[str]) -> Column:
    return F.expr(f"array({', '.join(f'sum({term})' for term in terms)})")


def _cumulative_sum(expr: str, order: Column) -> Column:
    window = Window.partitionBy("business_type").orderBy(order)
    return F.sum(F.expr(expr)).over(window.rowsBetween(Window.unboundedPreceding, 0))


class _PartialLikelihood:
    """Cox partial likelihood, from risk set sums of the centered covariates ``v0``, ``v1``, etc."""

    def __init__(self, shops: DataFrame, features: Sequence[str], clusters: Sequence[str]):
        self._each = range(len(features))
        self._pairs = list(product(self._each, self._each))
        log_cols = {f"v{i}": F.log1p(name) for i, name in enumerate(features)}
        cluster = F.struct(*clusters).alias("cluster")
        log_df, metrics = materialize_with_metrics(
            shops.select(*_RISK_SET_KEYS, "event", cluster, *(expr.alias(c) for c, expr in log_cols.items())),
            closures=F.coalesce(F.sum("event"), F.lit(0)),
            **{c: F.coalesce(F.avg(c), F.lit(0.0)) for c in log_cols},
        )
        self.closures: int = metrics["closures"]
        centered_cols = {c: F.coalesce(F.col(c) - metrics[c], F.lit(0.0)) for c in log_cols}
        self._shops = log_df.withColumns(centered_cols)

    def _with_risk(self, coefs: np.ndarray) -> DataFrame:
        log_risk = " + ".join(f"({coef!r}D) * v{i}" for i, coef in enumerate(coefs.tolist()))
        return self._shops.selectExpr("*", f"{log_risk} AS level", f"exp({log_risk}) AS risk")

    def _per_day(self, coefs: np.ndarray) -> DataFrame:
        """Compute sums over closures and risk set covariate moments for each type and day."""
        event_terms = {"closures": "event", "levels": "event * level"}
        event_terms |= {f"closed{i}": f"event * v{i}" for i in self._each}
        moments = {f"mean{i}": f"risk * v{i}" for i in self._each}
        moments |= {f"mean{i}_{j}": f"risk * v{i} * v{j}" for i, j in self._pairs}
        agg_terms = event_terms | moments | {"risks": "risk"}
        oldest_first = F.desc("duration_days")
        return (
            self._with_risk(coefs)
            .groupBy(_RISK_SET_KEYS)
            .agg(*(F.expr(f"sum({term}) AS {name}") for name, term in agg_terms.items()))
            .withColumns({name: _cumulative_sum(name, oldest_first) for name in ("risks", *moments)})
            .withColumns({name: F.try_divide(name, "risks") for name in moments})
        )

    def _derivatives(self, weight: str) -> Column:
        """Build an aggregate over ``_per_day``: the gradient, then the negative Hessian's rows."""
        scores = [f"closed{i} - closures * mean{i}" for i in self._each]
        information = [f"closures * (mean{i}_{j} - mean{i} * mean{j})" for i, j in self._pairs]
        return _sum_terms([f"{weight} * ({term})" for term in scores + information])

    def _unpacked(self, derivatives: list[float]) -> tuple[np.ndarray, np.ndarray]:
        rows = np.array(derivatives, float).reshape(-1, len(self._each))
        return rows[0], rows[1:]

    def maximum(self) -> np.ndarray:
        """Find the optimal coefficients using Newton's method with step halving."""
        best, coefs, step = -math.inf, *np.zeros((2, len(self._each)))
        log_likelihood = F.expr("coalesce(sum(levels - closures * ln(risks)), double('nan'))")
        for _ in range(_MAX_ITERATIONS):
            candidate = coefs + step
            objective, sums = self._per_day(candidate).select(log_likelihood, self._derivatives("1")).first()
            objective -= _PRIOR_PRECISION * candidate @ candidate / 2
            gradient, information = self._unpacked(sums)
            if objective >= best - 1e-12 * abs(best) and np.isfinite(information).all():
                best, coefs = objective, candidate
                curvature = information + _PRIOR_PRECISION * np.eye(len(coefs))
                step = np.linalg.solve(curvature, gradient - _PRIOR_PRECISION * coefs)
            else:
                step = step / 2
            if np.abs(step).max() < _STEP_TOLERANCE:
                return coefs + step
        raise ArithmeticError(f"the hazard ratios did not converge in {_MAX_ITERATIONS} passes")

    def diagnostics(self, coefs: np.ndarray) -> tuple[list[tuple], np.ndarray]:
        """Return the weighted derivatives and the summed outer products of the cluster scores.

        The weights are 1, ln(age) and ln(age) squared. A shop's score residual is its deviation
        from the risk set mean at its own closure, minus its hazard-weighted deviation on each day
        it was at risk.
        """
        hazard = "try_divide(closures, risks)"
        cum_terms = {"hazard": hazard} | {f"pulled{i}": f"{hazard} * mean{i}" for i in self._each}
        daily_df, metrics = materialize_with_metrics(
            self._per_day(coefs).withColumns(
                {name: _cumulative_sum(term, F.asc("duration_days")) for name, term in cum_terms.items()}
            ),
            **{f"power{n}": self._derivatives(f"pow(ln(duration_days), {n})") for n in range(3)},
        )
        baseline = Lookup(daily_df.select(*_RISK_SET_KEYS, *cum_terms, *(f"mean{i}" for i in self._each)))
        scores = [
            f"event * (v{i} - mean{i}) - risk * (v{i} * hazard - pulled{i})" for i in self._each
        ]
        (score_products,) = (
            baseline.join(self._with_risk(coefs), _RISK_SET_KEYS, "inner", null_safe=True)
            .groupBy("cluster")
            .agg(_sum_terms(scores).alias("score"))
            .select(_sum_terms([f"score[{i}] * score[{j}]" for i, j in self._pairs]))
            .first()
        )
        derivatives = [self._unpacked(metrics[f"power{n}"]) for n in range(3)]
        return derivatives, np.reshape(score_products, (len(coefs), -1))


def fit_cox(shops: DataFrame, features: Sequence[str], clusters: Sequence[str]) -> list[Effect]:
    """Fit a stratified Cox model and return an ``Effect`` for each feature.

    ``shops`` needs a positive ``duration_days`` and an ``event`` flag (0 means censored). Features
    must be non-negative, and nulls are imputed with the mean. A null ``business_type`` is its own
    stratum. The ``clusters`` columns group shops for the robust standard errors.
    """
    likelihood = _PartialLikelihood(shops, features, clusters)
    closures = likelihood.closures
    if not closures:
        return [Effect(feature, 0) for feature in features]
    coefs = likelihood.maximum()
    derivatives, score_products = likelihood.diagnostics(coefs)
    (score, information), (age_score, cross_info), (_, age_info) = derivatives
    covariance = np.linalg.inv(information + _PRIOR_PRECISION * np.eye(len(coefs)))
    std_errors = np.sqrt(np.abs([np.diag(covariance), np.diag(covariance @ score_products @ covariance)]))
    # Test each drift using its score and information after adjusting for the fitted coefficients.
    projection = cross_info @ np.linalg.pinv(information, _FLATNESS_TOLERANCE, hermitian=True)
    drift_score, drift_info = age_score - projection @ score, np.diag(age_info - projection @ cross_info)

    def build_effect(i: int, feature: str) -> Effect:
        stats = []
        if information[i, i] > _FLATNESS_TOLERANCE * closures:
            stats += coefs[i], *std_errors[:, i]
            if drift_info[i] > _FLATNESS_TOLERANCE * closures:
                p_value = math.erfc(abs(drift_score[i]) / math.sqrt(2 * drift_info[i]))
                stats += drift_score[i] / drift_info[i], p_value
        return Effect(feature, closures, *map(float, stats))

    return [build_effect(i, feature) for i, feature in enumerate(features)]
