"""A Weibull accelerated failure time model of shop lifetime by business type and location.

A shop's cumulative hazard after t months is ``frailty(type) * exp(theta . v)``, where v holds 1,
log t and the log-transformed location features. Frailties have a gamma prior with mean 1, so rare
types shrink toward the mean, types without closures still get a finite lifetime, and unseen types
default to the mean. Spark ML's AFT regression supports none of this.

The frailties integrate out in closed form, leaving a concave likelihood in a few parameters.
Newton's method maximises it in a few aggregations over the shops, regardless of the number of
types. Per-type effects stay in a DataFrame throughout.
"""

import json
import math
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics
from shopspan.operators.lookup import Lookup
from shopspan.sources import files
from shopspan.sources.publishing import current, publish
from shopspan.sources.tables import create_empty_df

LOCATION_FEATURES = ("cnt_competitor_500m", "dist_nearest_subway")
FEATURES = ("business_type", *LOCATION_FEATURES)

# Korean labels for high, medium and low risk, and their median lifetime thresholds in months.
HIGH_RISK = "상"
MEDIUM_RISK = "중"
LOW_RISK = "하"
HIGH_RISK_BELOW, LOW_RISK_FROM = 36.0, 72.0

# Strength of the prior on a type's frailty, as a pseudo-count of closures.
_PRIOR_CLOSURES = 2.0
# Convergence is quadratic: after a step this small, the error is about its square.
_STEP_TOLERANCE = 1e-4
_MAX_ITERATIONS = 200

_TYPE_SCHEMA = "business_type string, factor_business_type double"


def factor(feature: str) -> Column:
    """Return a feature's median lifetime multiplier from the output of ``with_factors``."""
    return F.col(f"factor_{feature}")


class MedianLifetimeModel(ABC):
    """A model whose median lifetime is ``base_months`` times one factor for each of ``features``.

    The first feature is the business type, and ``types`` holds the fitted per-type parameters. A
    model trained without closures has no ``shape`` or ``base_months`` and predicts null.
    """

    effects_differ_by_type = False

    @property
    def is_fitted(self) -> bool:
        return self.shape is not None

    @abstractmethod
    def with_factors(self, df: DataFrame) -> DataFrame:
        """Add each feature's ``factor`` and the median ``survival_months``."""

    @abstractmethod
    def hazard_until(self, months: Column | float) -> Column:
        """Return the cumulative hazard at age ``months``. Requires the ``with_factors`` columns."""

    def chance_of_outlasting(self, months: Column | float) -> Column:
        """Return the survival probability at ``months``. Requires the ``with_factors`` columns."""
        return F.exp(-self.hazard_until(months))

    def chance_of_closing(self, age: Column, months: float) -> Column:
        """Return the probability of closing in the next ``months``, given survival to ``age`` months.

        Uses a difference of cumulative hazards, as the survival ratio becomes 0 / 0 at large ages.
        """
        return -F.expm1(self.hazard_until(age) - self.hazard_until(age + months))

    def answer(self) -> list[Column]:
        """Return the columns that ``predict`` adds. Requires the ``with_factors`` columns."""
        median = F.col("survival_months")
        risk_level = (
            F.when(median < HIGH_RISK_BELOW, HIGH_RISK)
            .when(median < LOW_RISK_FROM, MEDIUM_RISK)
            .when(median.isNotNull(), LOW_RISK)
        )
        return [
            median,
            self.chance_of_outlasting(12).alias("survival_probability_1y"),
            self.chance_of_outlasting(36).alias("survival_probability_3y"),
            risk_level.alias("risk_level"),
        ]

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the median lifetime, one- and three-year survival probabilities, and risk level."""
        return self.with_factors(df).select(*df.columns, *self.answer())


@dataclass(frozen=True)
class SurvivalModel(MedianLifetimeModel):
    """A Weibull lifetime model with a power-law factor for each location feature."""

    shape: float | None
    base_months: float | None
    centres: dict[str, float]
    elasticities: dict[str, float]
    type_factors: Lookup

    @property
    def features(self) -> tuple[str, ...]:
        """The business type and the location features that the model was fitted on."""
        return ("business_type", *self.centres)

    @property
    def types(self) -> Lookup:
        return self.type_factors

    def with_factors(self, df: DataFrame) -> DataFrame:
        factors = {"factor_business_type": factor("business_type")} | {
            f"factor_{name}": F.exp(
                self.elasticities[name] * (F.log1p(name) - self.centres[name])
            )
            for name in self.centres
        }
        median = math.prod(
            map(factor, self.features), start=F.lit(self.base_months).cast("double")
        )
        return (
            self.type_factors.join(df, ["business_type"], null_safe=True)
            .withColumns(
                {name: F.coalesce(value, F.lit(1.0)) for name, value in factors.items()}
            )
            .withColumn("survival_months", median)
        )

    def hazard_until(self, months: Column | float) -> Column:
        return math.log(2) * F.pow(months / F.col("survival_months"), F.lit(self.shape))

    def save(self, path: str) -> None:
        """Publish the model parameters and the business type table to ``path``."""
        spark = self.type_factors.table.sparkSession
        parameters = {
            name: value for name, value in vars(self).items() if name != "type_factors"
        }

        def write(folder: str) -> None:
            self.type_factors.table.write.parquet(f"{folder}/business_types")
            files.write_text(
                spark, f"{folder}/parameters.json", json.dumps(parameters, indent=2)
            )

        publish(spark, path, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SurvivalModel":
        folder = current(spark, path)
        parameters = json.loads(files.read_text(spark, f"{folder}/parameters.json"))
        types_df = spark.read.schema(_TYPE_SCHEMA).parquet(f"{folder}/business_types")
        return cls(**parameters, type_factors=Lookup(types_df))


class _LogPosterior:
    """The log-posterior of ``theta``, evaluated by aggregating over a DataFrame of shops."""

    def __init__(self, shops: DataFrame, location_features: Sequence[str]):
        # A standard normal prior around a constant hazard keeps the fit finite on degenerate data.
        self.prior_centre = np.array([0.0, 1.0, *(0.0 for _ in location_features)])
        self._precision = np.array([0.0, 1.0, *(1.0 for _ in location_features)])
        self._numbers = range(len(self.prior_centre))
        self._pairs = list(combinations_with_replacement(self._numbers, 2))
        log_terms = {"v1": F.log("duration")}
        log_terms |= {
            f"v{i}": F.log1p(name) for i, name in enumerate(location_features, 2)
        }
        # Centre each term on its mean over closures so that it drops out of the sum over events.
        centres = {
            v: F.expr(f"coalesce(avg(if(event = 1, {v}, NULL)), 0)") for v in log_terms
        }
        log_terms_df, metrics = materialize_with_metrics(
            shops.withColumns(log_terms).select("business_type", "event", *log_terms),
            events=F.coalesce(F.sum("event"), F.lit(0)),
            months=F.sum(F.exp("v1")),
            **centres,
        )
        self.events = metrics["events"]
        self.months = metrics["months"]
        self.centres = [metrics[v] for v in log_terms]
        centred_terms = {
            v: F.coalesce(F.col(v) - metrics[v], F.lit(0.0)) for v in log_terms
        }
        self._terms = log_terms_df.withColumns({"v0": F.lit(1.0), **centred_terms})

    def per_type(self, theta: np.ndarray) -> DataFrame:
        """Aggregate observed and expected closures (prior included) and term moments by type."""
        hazard = f"exp({' + '.join(f'({t!r}D) * v{i}' for i, t in enumerate(theta.tolist()))})"
        return (
            self._terms.selectExpr("*", f"{hazard} AS hazard")
            .groupBy("business_type")
            .agg(
                F.expr(f"sum(event) + {_PRIOR_CLOSURES}D AS observed"),
                F.expr(f"sum(hazard) + {_PRIOR_CLOSURES}D AS expected"),
                *(
                    F.expr(f"sum(hazard * v{i} * v{j}) AS m{i}{j}")
                    for i, j in self._pairs
                ),
            )
        )

    def __call__(self, theta: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """Return the log-posterior, its gradient and its negated Hessian at ``theta``."""
        sums = (
            self.per_type(theta)
            .selectExpr(
                "sum(observed * ln(expected)) AS value",
                *(f"sum(observed / expected * m0{i}) AS g{i}" for i in self._numbers),
                *(
                    f"sum(observed / expected * (m{i}{j} - m0{i} * m0{j} / expected)) AS h{i}{j}"
                    for i, j in self._pairs
                ),
            )
            .collect()[0]
        )
        shape = theta[1]
        offset = theta - self.prior_centre
        value = self.events * (math.log(shape) + theta[0]) - sums["value"]
        gradient = -np.array([sums[f"g{i}"] for i in self._numbers])
        gradient[:2] += self.events, self.events / shape
        curvature = np.empty((len(theta), len(theta)))
        for i, j in self._pairs:
            curvature[i, j] = curvature[j, i] = sums[f"h{i}{j}"]
        curvature[1, 1] += self.events / shape**2
        return (
            value - self._precision @ offset**2 / 2,
            gradient - self._precision * offset,
            curvature + np.diag(self._precision),
        )


def _maximise(objective: Callable, theta: np.ndarray) -> np.ndarray:
    """Run Newton's method, halving steps that worsen the objective or give a non-positive shape."""
    best_value, step = -math.inf, np.zeros_like(theta)
    for _ in range(_MAX_ITERATIONS):
        while theta[1] + step[1] <= 0:
            step /= 2
        value, gradient, curvature = objective(theta + step)
        if value >= best_value - 1e-12 * abs(best_value):
            theta = theta + step
            best_value = value
            step = np.linalg.solve(curvature, gradient)
        else:
            step /= 2
        if np.abs(step).max() < _STEP_TOLERANCE:
            return theta + step
    raise ArithmeticError(
        f"the survival model did not converge in {_MAX_ITERATIONS} passes"
    )


def fit_survival_model(
    shops: DataFrame, location_features: Sequence[str] = LOCATION_FEATURES
) -> SurvivalModel:
    """Fit the model to a positive ``duration`` in months and an ``event`` flag (0 = censored).

    The predictors are ``business_type`` and ``location_features``, which must be non-negative.
    """
    log_posterior = _LogPosterior(shops, location_features)
    mean_log_months, *centres = log_posterior.centres
    centres = dict(zip(location_features, centres))
    if log_posterior.events == 0:
        empty_lookup = Lookup(create_empty_df(shops.sparkSession, _TYPE_SCHEMA))
        return SurvivalModel(
            None, None, centres, dict.fromkeys(centres, 0.0), empty_lookup
        )

    constant_hazard = log_posterior.prior_centre.copy()
    constant_hazard[0] = (
        math.log(log_posterior.events / log_posterior.months) + mean_log_months
    )
    theta = _maximise(log_posterior, constant_hazard)
    intercept, shape, *slopes = theta.tolist()
    type_factor = F.pow(F.col("expected") / F.col("observed"), 1 / shape).alias(
        "factor_business_type"
    )
    return SurvivalModel(
        shape=shape,
        base_months=math.exp(
            mean_log_months + (math.log(math.log(2)) - intercept) / shape
        ),
        centres=centres,
        elasticities={
            name: -slope / shape for name, slope in zip(location_features, slopes)
        },
        type_factors=Lookup(
            log_posterior.per_type(theta).select("business_type", type_factor)
        ),
    )
