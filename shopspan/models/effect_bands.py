"""Credible bands for a spline model's per-type effects, and selection of the pooling strength.

The penalties are treated as Gaussian priors, and the posterior is approximated as Gaussian around
its mode (Wood, 2011). Both results reuse the per-type blocks already solved during fitting, so
neither rescans the shops nor collects the types to the driver.
"""

from collections.abc import Sequence
from functools import partial
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import run_concurrently
from shopspan.models.grouped_newton import TYPE_COLUMN, sql_array, sql_dot
from shopspan.models.lifetime import LifetimeFit, fit_lifetimes

POOLING_STRENGTHS = (0.01, 0.1, 1.0, 10.0, 100.0)


def fit_pooling_grid(
    shops: DataFrame, distribution: str, strengths: Sequence[float] = POOLING_STRENGTHS
) -> dict[float, LifetimeFit]:
    """Fit a spline model per pooling strength, ordered by descending marginal likelihood.

    The marginal likelihood penalizes unnecessary model complexity, so no holdout set is needed.
    Ties are broken in favor of stronger pooling.
    """
    fit = partial(fit_lifetimes, shops, distribution=distribution, curved=True)
    fits = run_concurrently(
        shops.sparkSession, *(partial(fit, pooling=s) for s in strengths)
    )
    return dict(
        sorted(zip(strengths, fits), key=lambda pair: (-pair[1].log_evidence, -pair[0]))
    )


def _sql_quadratic_form(matrix: str, vector: str) -> str:
    return sql_dot(f"transform({matrix}, row -> {sql_dot('row', vector)})", vector)


def compute_effect_bands(fit: LifetimeFit, level: float = 0.95) -> DataFrame:
    """Return the ``effect_curves`` with pointwise bounds ``low_months`` and ``high_months``.

    The variance of a log lifetime has two components: that of the shared parameters, net of the
    offsetting response of the per-type parameters, and that of the per-type parameters conditional
    on the shared ones.
    """
    if not 0 < level < 1:
        raise ValueError("the level must lie between 0 and 1")
    model, optimum = fit
    if optimum is None:
        null_col = F.lit(None).cast("double")
        return model.effect_curves().withColumns(
            {"low_months": null_col, "high_months": null_col}
        )
    adjustment = sql_dot("transform(response, row -> row[j + 1])", "terms")
    net_gradient = f"transform(concat(array(ln(survival_months)), terms), (slope, j) -> slope - {adjustment})"
    covariance = np.linalg.pinv(optimum.curvature, hermitian=True)
    shared_var = _sql_quadratic_form(
        f"array({', '.join(map(sql_array, covariance))})", "net"
    )
    std_error = (
        F.expr(
            f"sqrt(greatest({shared_var} + {_sql_quadratic_form('spread', 'terms')}, 0))"
        )
        / model.shape
    )
    band_factor = F.col("reach")
    months = F.col("survival_months")
    return (
        model.along_effects(optimum.types.select(TYPE_COLUMN, "response", "spread"))
        .withColumn("terms", model.terms())
        .withColumn("net", F.expr(net_gradient))
        .withColumn("reach", F.exp(NormalDist().inv_cdf((1 + level) / 2) * std_error))
        .withColumns(
            {"low_months": months / band_factor, "high_months": months * band_factor}
        )
        .select(
            TYPE_COLUMN,
            "feature",
            "value",
            "survival_months",
            "low_months",
            "high_months",
        )
    )
