"""Log-likelihood of interval-censored lifetimes and its derivatives.

A lifetime of t months has the standardized log-time, or *pace*,
``z = shape * ln t + coefficients . terms``, which follows a fixed distribution. The log-likelihood
is jointly concave in the shape and the coefficients.
"""

import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from shopspan.execution import register_pickle_by_value
from shopspan.functions.normal import log_sf, log_sf_array

register_pickle_by_value(__name__)

# Below this relative width, an interval's probability is approximated as width times density.
_MIN_INTERVAL_WIDTH = 1e-7


class Weibull:
    """Lifetime distribution whose hazard rises or falls monotonically with age."""

    median_pace = math.log(math.log(2))

    @staticmethod
    def hazard_until(z: Column) -> Column:
        return F.exp(z)

    @staticmethod
    def curves(z: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the log-survival, the log-density and the log-density's first two derivatives."""
        cum_hazard = np.exp(z)
        return -cum_hazard, z - cum_hazard, 1 - cum_hazard, -cum_hazard


class LogLogistic:
    """Lifetime distribution whose hazard may first rise with age and then fall."""

    median_pace = 0.0

    @staticmethod
    def hazard_until(z: Column) -> Column:
        return F.log1p(F.exp(z))

    @staticmethod
    def curves(z: np.ndarray) -> tuple[np.ndarray, ...]:
        log_survival = -np.logaddexp(0, z)
        log_density = z + 2 * log_survival
        return (
            log_survival,
            log_density,
            2 * np.exp(log_survival) - 1,
            -2 * np.exp(log_density),
        )


class LogNormal:
    """Like ``LogLogistic``, but with lighter tails."""

    median_pace = 0.0

    @staticmethod
    def hazard_until(z: Column) -> Column:
        return -log_sf(z)

    @staticmethod
    def curves(z: np.ndarray) -> tuple[np.ndarray, ...]:
        return log_sf_array(z), -(z**2 + math.log(math.tau)) / 2, -z, -np.ones_like(z)


DISTRIBUTIONS = {"weibull": Weibull, "loglogistic": LogLogistic, "lognormal": LogNormal}


def log_likelihood_derivatives(
    distribution: str, parameters: np.ndarray, lifetimes: np.ndarray
) -> np.ndarray:
    """Return the log-likelihood, gradient and negative Hessian as ``[[value, g], [g, H]]``.

    ``parameters`` is the shape followed by the coefficients. Each row of ``lifetimes`` holds a
    lower bound (possibly 0), an upper bound (possibly infinite) and the terms. Equal bounds
    contribute a density in months. Infeasible parameters give a non-finite value.
    """
    with np.errstate(all="ignore"):
        return _compute_derivatives(
            DISTRIBUTIONS[distribution].curves, parameters, lifetimes
        )


def truncated_log_likelihood_derivatives(
    distribution: str, parameters: np.ndarray, lifetimes: np.ndarray
) -> np.ndarray:
    """Compute ``log_likelihood_derivatives`` for left-truncated lifetimes.

    Each row has an extra leading value: the age at entry. A lifetime is observed only if it reaches
    that age, so its likelihood is divided by the probability of surviving until entry.
    """
    delayed = lifetimes[lifetimes[:, 0] > 0]
    censored_at_entry = np.column_stack(
        [delayed[:, 0], np.full(len(delayed), np.inf), delayed[:, 3:]]
    )
    untruncated = log_likelihood_derivatives(distribution, parameters, lifetimes[:, 1:])
    if not len(delayed) or not np.isfinite(untruncated).all():
        return untruncated
    return untruncated - log_likelihood_derivatives(
        distribution, parameters, censored_at_entry
    )


def _compute_derivatives(
    curves: Callable, parameters: np.ndarray, lifetimes: np.ndarray
) -> np.ndarray:
    shape = parameters[0]
    lower = lifetimes[:, 0]
    upper = lifetimes[:, 1]
    terms = lifetimes[:, 2:]
    is_exact = upper <= lower * (1 + _MIN_INTERVAL_WIDTH)
    has_lower = lower > 0
    has_upper = np.isfinite(upper) & ~is_exact
    x_lower = np.column_stack([np.log(np.where(has_lower, lower, 1)), terms])
    x_upper = np.column_stack([np.log(np.where(has_upper, upper, 1)), terms])
    lower_log_sf, lower_log_pdf, lower_d1, lower_d2 = curves(x_lower @ parameters)
    upper_log_sf, upper_log_pdf, upper_d1, _ = curves(x_upper @ parameters)

    log_prob = np.where(has_lower, lower_log_sf, 0)
    log_prob += np.where(has_upper, np.log(-np.expm1(upper_log_sf - log_prob)), 0)
    lower_grad = np.where(has_lower, -np.exp(lower_log_pdf - log_prob), 0)
    upper_grad = np.where(has_upper, np.exp(upper_log_pdf - log_prob), 0)
    lower_weight = np.where(is_exact, -lower_d2, lower_grad * (lower_grad - lower_d1))
    upper_weight = np.where(upper_grad > 0, upper_grad * (upper_grad - upper_d1), 0)
    lower_grad = np.where(is_exact, lower_d1, lower_grad)

    width = np.where(upper > lower, upper - lower, 1)
    value = np.where(
        is_exact, lower_log_pdf + np.log(shape / lower * width), log_prob
    ).sum()
    gradient = lower_grad @ x_lower + upper_grad @ x_upper
    cross_term = (x_lower.T * (lower_grad * upper_grad)) @ x_upper
    curvature = (x_lower.T * lower_weight) @ x_lower + (
        x_upper.T * upper_weight
    ) @ x_upper
    gradient[0] += is_exact.sum() / shape
    curvature[0, 0] += is_exact.sum() / shape**2
    value = value if shape > 0 else -np.inf
    return np.block(
        [[value, gradient], [gradient[:, None], curvature + cross_term + cross_term.T]]
    )
