"""Accelerated failure time models fitted to lower and upper bounds on each lifetime.

Equal bounds give an exact lifetime. An infinite upper bound is right-censored (the shop is still
open), a lower bound of 0 is left-censored (it closed on an unknown date), and any other pair is
interval-censored (it closed between two observations). A record may also be left-truncated
(delayed entry), or be one episode of a longer lifetime with time-varying features.
"""

import json
import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, field
from itertools import accumulate
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics
from shopspan.models.bounded_likelihood import DISTRIBUTIONS
from shopspan.models.effects import Curve, Line, block_diagonal
from shopspan.models.grouped_newton import (
    TYPE_COLUMN,
    OptimisationResult,
    PenalisedLikelihood,
    maximise,
    sql_array,
    sql_dot,
)
from shopspan.models.survival import (
    LOCATION_FEATURES,
    MedianLifetimeModel,
    SurvivalModel,
)
from shopspan.operators.lookup import Lookup
from shopspan.sources import files
from shopspan.sources.publishing import current, publish
from shopspan.sources.tables import create_empty_df

_TYPE_SCHEMA = f"{TYPE_COLUMN} string, own array<double>"
# In curved fits, these prior precisions shrink rare types toward the mean and the shape toward 1.
_TYPE_PRECISION, _SHAPE_PRECISION = 2.0, 1.0
_CURVE_POINTS = 17

_IS_VALID = """0 <= y_entry AND y_entry <= y_lower AND y_lower <= y_upper
    AND y_lower < double('inf') AND y_entry < y_upper"""
_HAS_CLOSED = "y_upper < double('inf')"


def _terms(effects: Sequence[Line]) -> list[str]:
    return ["1D", *(term for effect in effects for term in effect.terms())]


@dataclass(frozen=True)
class LifetimeModel(MedianLifetimeModel):
    """A model of log lifetime as an intercept plus one effect per feature.

    ``types`` holds each business type's offsets to the leading ``coefficients``; unseen types have
    no offset. ``log_likelihood`` is the training log-likelihood minus any penalty. ``estimates``
    holds the estimate and standard error of the shape and of each linear effect's elasticity.
    """

    distribution: str
    effects: Sequence[Line]
    shape: float | None
    coefficients: list[float]
    log_likelihood: float | None
    types: Lookup
    estimates: dict[str, dict[str, float | None]] = field(default_factory=dict)

    @property
    def features(self) -> tuple[str, ...]:
        return (TYPE_COLUMN, *(effect.feature for effect in self.effects))

    @property
    def effects_differ_by_type(self) -> bool:
        return any(isinstance(effect, Curve) for effect in self.effects)

    @property
    def base_months(self) -> float | None:
        standard_median = DISTRIBUTIONS[self.distribution].median_pace
        return (
            math.exp((standard_median - self.coefficients[0]) / self.shape)
            if self.is_fitted
            else None
        )

    def terms(self) -> Column:
        """Return an array column of model terms, one per coefficient."""
        return F.expr(f"array({', '.join(_terms(self.effects))})")

    def with_factors(self, df: DataFrame) -> DataFrame:
        def compute_factor(start: int, size: int, offset: float) -> Column:
            arrays = ("_terms", sql_array(self.coefficients), "own")
            terms, *weight_arrays = (
                f"slice({array}, {start}, {size})" for array in arrays
            )
            linear_predictor = F.expr(
                " + ".join(sql_dot(terms, weights) for weights in weight_arrays)
            )
            return F.exp((offset - linear_predictor) / F.lit(self.shape))

        sizes = [1, *(len(effect.terms()) for effect in self.effects)]
        # The shared intercept is already in base_months, so exclude it from the type's factor.
        offsets = [self.coefficients[0], *(0.0 for _ in self.effects)]
        named_factors = zip(
            self.features,
            map(compute_factor, accumulate(sizes, initial=1), sizes, offsets),
        )
        factors = (column.alias(f"factor_{name}") for name, column in named_factors)
        median = compute_factor(
            1, sum(sizes), DISTRIBUTIONS[self.distribution].median_pace
        )
        return (
            self.types.join(df, [TYPE_COLUMN], null_safe=True)
            .withColumn("_terms", self.terms())
            .select(*df.columns, *factors, median.alias("survival_months"))
        )

    def hazard_until(self, months: Column | float) -> Column:
        distribution = DISTRIBUTIONS[self.distribution]
        offset_from_median = F.lit(self.shape) * F.log(
            months / F.col("survival_months")
        )
        hazard = distribution.hazard_until(
            distribution.median_pace + offset_from_median
        )
        return F.when(F.lit(months) <= 0, 0.0).otherwise(hazard)

    def effect_curves(self) -> DataFrame:
        """Predict the lifetime per business type over each ``feature``'s training range.

        The other features are held at their typical value.
        """
        predictions_df = self.along_effects(self.types.table.select(TYPE_COLUMN))
        return predictions_df.select(TYPE_COLUMN, "feature", "value", "survival_months")

    def along_effects(self, types_df: DataFrame) -> DataFrame:
        """Expand each row of ``types_df`` over the ``effect_curves`` grid and add its factors."""
        points = []
        for varied_effect in self.effects:
            for grid_value in np.unique(
                np.linspace(varied_effect.low, varied_effect.high, _CURVE_POINTS)
            ):
                log_values = (
                    grid_value if effect is varied_effect else effect.typical
                    for effect in self.effects
                )
                values = ", ".join(
                    f"{math.expm1(value)!r}D" for value in (grid_value, *log_values)
                )
                points.append(f"'{varied_effect.feature}', {values}")
        feature_columns = ", ".join(f"`{effect.feature}`" for effect in self.effects)
        grid = f"stack({len(points)}, {', '.join(points)}) AS (feature, value, {feature_columns})"
        return self.with_factors(types_df.selectExpr("*", grid))

    def save(self, path: str) -> None:
        """Publish the model parameters and the business type table to ``path``."""
        spark = self.types.table.sparkSession
        parameters = {
            name: value for name, value in vars(self).items() if name != "types"
        }
        parameters["effects"] = [
            (type(effect).__name__, *astuple(effect)) for effect in self.effects
        ]

        def write(folder: str) -> None:
            self.types.table.write.parquet(f"{folder}/business_types")
            files.write_text(
                spark, f"{folder}/parameters.json", json.dumps(parameters, indent=2)
            )

        publish(spark, path, write)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LifetimeModel":
        folder = current(spark, path)
        effect_classes = {"Line": Line, "Curve": Curve}
        parameters = json.loads(files.read_text(spark, f"{folder}/parameters.json"))
        parameters["effects"] = [
            effect_classes[name](*fields) for name, *fields in parameters["effects"]
        ]
        types_df = spark.read.schema(_TYPE_SCHEMA).parquet(f"{folder}/business_types")
        return cls(**parameters, types=Lookup(types_df))


class LifetimeFit(NamedTuple):
    """A model and its optimisation result ``maximum``, which is None if there were no closures."""

    model: LifetimeModel
    maximum: OptimisationResult | None

    @property
    def log_evidence(self) -> float:
        """The Laplace log marginal likelihood of a curved fit, up to a pooling-independent term."""
        if (optimum := self.maximum) is None:
            return 0.0
        return float(
            optimum.value + optimum.volume - np.linalg.slogdet(optimum.curvature)[1] / 2
        )


def load_model(spark: SparkSession, path: str) -> MedianLifetimeModel:
    """Load the survival model at ``path``, inferring its class from the saved parameters."""
    parameters = json.loads(
        files.read_text(spark, f"{current(spark, path)}/parameters.json")
    )
    return (LifetimeModel if "distribution" in parameters else SurvivalModel).load(
        spark, path
    )


def _summarise_estimates(
    optimum: OptimisationResult, effects: Sequence[Line]
) -> dict[str, dict[str, float | None]]:
    """Return the shape and elasticities (``-slope / shape``) with delta-method standard errors."""
    (shape, _, *slopes), (shape_grad, _, *slope_grads) = (
        optimum.shared.tolist(),
        np.eye(len(optimum.shared)),
    )
    estimates = {"shape": (shape, shape_grad)} | {
        effect.feature: (
            -slope / shape,
            (slope / shape * shape_grad - slope_grad) / shape,
        )
        for effect, slope, slope_grad in zip(effects, slopes, slope_grads)
    }
    return {
        name: {"estimate": value, "std_error": optimum.standard_error(gradient)}
        for name, (value, gradient) in estimates.items()
    }


def fit_lifetimes(
    shops: DataFrame,
    features: Sequence[str] = LOCATION_FEATURES,
    distribution: str = "weibull",
    curved: bool = False,
    pooling: float = 1.0,
    entry: str | None = None,
) -> LifetimeFit:
    """Fit a model to the lifetime bounds ``y_lower`` and ``y_upper``, in months.

    The predictors are ``business_type`` and ``features``, which must be non-negative. The default
    is unpenalised maximum likelihood with an intercept per type and a ``Line`` per feature, which
    requires closures in every type. With ``curved``, each feature gets a ``Curve`` that may differ
    by type, and penalties shrink rare types toward the mean; ``pooling`` scales the penalties on
    the per-type curves. Missing, negative or out-of-order bounds raise ``ValueError``.

    ``entry`` names a column with the age at which each row came under observation. It requires the
    Weibull distribution, the only supported one with proportional hazards.
    """
    if distribution not in DISTRIBUTIONS:
        raise ValueError(f"the distribution must be one of {', '.join(DISTRIBUTIONS)}")
    if entry and distribution != "weibull":
        raise ValueError("ages of entry need the Weibull distribution")
    if not pooling > 0:
        raise ValueError("pooling must be positive")
    ages = {"y_entry": F.col(entry) if entry else F.lit(0)}
    ages |= {name: F.col(name) for name in ("y_lower", "y_upper")}
    stats_template = "array(min({0}), avg({0}), max({0}))"
    shops, metrics = materialize_with_metrics(
        shops.select(
            TYPE_COLUMN,
            *(age.cast("double").alias(name) for name, age in ages.items()),
            *features,
        ),
        _lives=F.count("*"),
        _valid=F.expr(f"count_if({_IS_VALID} AND NOT isnan(y_upper))"),
        _closures=F.expr(f"count_if({_HAS_CLOSED})"),
        _months=F.expr(
            f"sum(if({_HAS_CLOSED}, (y_lower + y_upper) / 2, y_lower) - y_entry)"
        ),
        **{
            name: F.expr(stats_template.format(f"log1p(`{name}`)")) for name in features
        },
    )
    if metrics["_valid"] < metrics["_lives"]:
        raise ValueError(
            f"{metrics['_lives'] - metrics['_valid']} shops have impossible bounds"
        )
    effect_class = Curve if curved else Line
    effects = [
        effect_class(name, *(value or 0.0 for value in metrics[name]))
        for name in features
    ]
    if not metrics["_closures"]:
        empty_lookup = Lookup(create_empty_df(shops.sparkSession, _TYPE_SCHEMA))
        return LifetimeFit(
            LifetimeModel(distribution, effects, None, [0.0], None, empty_lookup), None
        )

    shared_penalties = [
        np.diag([curved * _SHAPE_PRECISION, 0]),
        *(effect.shared_penalty() for effect in effects),
    ]
    type_penalties = [
        np.diag([curved * _TYPE_PRECISION]),
        *(pooling * effect.own_penalty() for effect in effects),
    ]
    likelihood = PenalisedLikelihood(
        distribution, block_diagonal(*shared_penalties), block_diagonal(*type_penalties)
    )
    constant_hazard = np.zeros(len(likelihood.shared_penalty))
    constant_hazard[:2] = 1, math.log(metrics["_closures"] / metrics["_months"])
    lifetimes_df = shops.selectExpr(
        TYPE_COLUMN, f"array({', '.join([*ages, *_terms(effects)])}) AS life"
    )
    optimum = maximise(likelihood, lifetimes_df, constant_hazard, metrics["_lives"])
    shape, *coefficients = optimum.shared.tolist()
    types = Lookup(optimum.types.select(TYPE_COLUMN, "own"))
    linear_effects = [] if curved else effects
    fitted_fields = (
        shape,
        coefficients,
        float(optimum.value),
        types,
        _summarise_estimates(optimum, linear_effects),
    )
    return LifetimeFit(LifetimeModel(distribution, effects, *fitted_fields), optimum)


def fit_lifetime_model(shops: DataFrame, *options, **named_options) -> LifetimeModel:
    """Call ``fit_lifetimes`` and return only the model."""
    return fit_lifetimes(shops, *options, **named_options).model
