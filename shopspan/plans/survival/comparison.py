"""Survival model evaluation: paired comparisons against simpler models, and calibration."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.jobs import job
from shopspan.models.survival import MedianLifetimeModel, fit_survival_model
from shopspan.operators.calibration import reliability_curves
from shopspan.operators.censoring import fit_censoring_weights
from shopspan.operators.jackknife import (
    concordance_shifts,
    mean_shifts,
    paired_differences,
)
from shopspan.plans.survival.bounded_fits import CANDIDATE_MODELS, BRIER_HORIZONS
from shopspan.plans.survival.labels import survival_bound_columns, is_opened_since
from shopspan.plans.survival.training import City
from shopspan.settings import AS_OF, CUTOFF_YEAR

# Ordered from simplest to most flexible. The first model uses no location features.
MODELS = {
    "type_only": partial(fit_survival_model, location_features=()),
    **CANDIDATE_MODELS,
}

ModelFitters = Mapping[str, Callable[[DataFrame], MedianLifetimeModel]]


def _select_fitters(models: Sequence[str]) -> ModelFitters:
    if unknown := set(models) - MODELS.keys():
        raise ValueError(
            f"no such model: {', '.join(sorted(unknown))}; try {', '.join(MODELS)}"
        )
    return {name: MODELS[name] for name in models}


def _backtest_models(
    shops: DataFrame, fitters: ModelFitters, cutoff_year: int, horizons: Sequence[int]
) -> DataFrame:
    """Return predictions and censoring weights per test shop, ``model`` and horizon.

    The result is empty if the training set has no closures.
    """
    train_shops = shops.filter(~is_opened_since(cutoff_year)).withColumns(
        survival_bound_columns()
    )
    test_shops = shops.filter(is_opened_since(cutoff_year))
    with_weights, *fitted_models = run_concurrently(
        shops.sparkSession,
        lambda: fit_censoring_weights(test_shops, horizons),
        *(partial(fitter, train_shops) for fitter in fitters.values()),
    )

    def predict(name: str, model: MedianLifetimeModel) -> DataFrame:
        # Predicting the median is expensive, so do it before expanding to one row per horizon.
        return with_weights(
            model.with_factors(test_shops if model.is_fitted else test_shops.limit(0))
        ).select(
            F.lit(name).alias("model"),
            *(
                "id",
                "duration_days",
                "event",
                "months",
                "survived",
                "weight",
                "survival_months",
            ),
            model.chance_of_outlasting(F.col("months")).alias("probability"),
        )

    return reduce(DataFrame.union, map(predict, fitters, fitted_models))


def compute_paired_gains(
    shops: DataFrame, fitters: ModelFitters, cutoff_year: int, confidence: float
) -> DataFrame:
    """Backtest each model in ``fitters`` and compare it with every model listed before it."""
    predictions = _backtest_models(
        shops, fitters, cutoff_year, list(BRIER_HORIZONS.values())
    )
    error = F.expr("weight * pow(survived - probability, 2)")
    scored = materialize(
        predictions.withColumn("error", error).drop("weight", "probability")
    )
    scored_by_metric = {
        metric: scored.filter(F.col("months") == months)
        for metric, months in BRIER_HORIZONS.items()
    }
    tasks = {
        metric: partial(mean_shifts, df, "error")
        for metric, df in scored_by_metric.items()
    }
    tasks["c_index"] = partial(
        concordance_shifts, scored_by_metric["brier_1y"], "survival_months"
    )
    shifts = (
        df.withColumn("metric", F.lit(metric))
        for metric, df in zip(
            tasks, run_concurrently(shops.sparkSession, *tasks.values())
        )
    )
    return paired_differences(
        reduce(DataFrame.union, shifts), list(fitters), confidence
    )


@job
def survival_model_gains(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = tuple(MODELS),
    cutoff_year: int = CUTOFF_YEAR,
    confidence: float = 0.95,
    as_of: date = AS_OF,
) -> DataFrame:
    """Test whether each survival model significantly outperforms each simpler one in the backtest.

    Returns one row per pair of ``models`` and metric. An improvement is a positive ``difference``
    for the C-index and a negative one for Brier scores. Standard errors reflect test set sampling
    only; the fitted models and censoring weights are treated as fixed.
    """
    fitters = _select_fitters(models)
    shops = City.read(spark, data_dir).training_shops(as_of)
    return compute_paired_gains(shops, fitters, cutoff_year, confidence)


@job
def backtest_reliability(
    spark: SparkSession,
    data_dir: str,
    model: str = "straight_weibull",
    cutoff_year: int = CUTOFF_YEAR,
    horizons: Sequence[int] = (12, 36, 60),
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute reliability curves of observed versus predicted survival on the test set.

    Returns one row per horizon (in months) and curve step. Recalibrating each probability to its
    step's ``observed`` rate helps where ``recalibrated_score`` is below ``brier_score``.
    """
    fitters = _select_fitters([model])
    shops = City.read(spark, data_dir).training_shops(as_of)
    return reliability_curves(
        _backtest_models(shops, fitters, cutoff_year, sorted(set(horizons)))
    )
