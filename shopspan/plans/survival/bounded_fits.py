"""Survival models fitted on lifetime bounds, for interval censoring and nonlinear effects."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics, run_concurrently
from shopspan.jobs import Output, job
from shopspan.models.effect_bands import compute_effect_bands, fit_pooling_grid
from shopspan.models.lifetime import LifetimeModel, fit_lifetime_model
from shopspan.models.shapley import explain
from shopspan.models.survival import FEATURES, MedianLifetimeModel, fit_survival_model
from shopspan.operators.censoring import with_censoring_weights
from shopspan.operators.concordance import concordance
from shopspan.operators.lookup import Lookup
from shopspan.plans.survival.labels import survival_bound_columns, is_opened_since
from shopspan.plans.survival.requests import get_valid_sites
from shopspan.plans.survival.training import City
from shopspan.settings import AS_OF, CUTOFF_YEAR
from shopspan.sources.exports import export_csv
from shopspan.sources.tables import read_repartitioned, create_small_df

CANDIDATE_MODELS = {
    "straight_weibull": fit_survival_model,
    "curved_weibull": partial(fit_lifetime_model, distribution="weibull", curved=True),
    "curved_loglogistic": partial(
        fit_lifetime_model, distribution="loglogistic", curved=True
    ),
}
BRIER_HORIZONS = {"brier_1y": 12, "brier_3y": 36}
_COMPARISON_SCHEMA = (
    "model string, c_index double, brier_1y double, brier_3y double, is_best boolean"
)


def with_censoring_bounds(shops: DataFrame) -> DataFrame:
    """Add ``survival_bound_columns``, treating closures with no ``close_date`` as left-censored."""
    lower_bound = F.expr("if(event = 1 AND close_date IS NULL, 0D, duration)")
    return shops.withColumns(survival_bound_columns() | {"y_lower": lower_bound})


def filter_estimable_types(shops: DataFrame) -> DataFrame:
    """Keep types with at least two distinct uncensored lifetimes, as unpenalized fits require."""
    estimable_types = (
        shops.filter("y_lower = y_upper")
        .groupBy("business_type")
        .agg(F.expr("min(y_lower) < max(y_lower) AS varies"))
        .filter("varies")
    )
    return Lookup(estimable_types).join(
        shops, ["business_type"], "semi", null_safe=True
    )


def _save_and_reload(model: LifetimeModel, output: Output) -> LifetimeModel:
    """Save the model to ``model`` and reload it, so it matches what downstream jobs will load."""
    model.save(output.path("model"))
    return LifetimeModel.load(model.types.table.sparkSession, output.path("model"))


@job
def interval_survival_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Fit and save a Weibull ``model`` that treats undated closures as left-censored.

    Returns each training shop's bounds and median lifetime, with the shape and log-likelihood.
    Business types with fewer than two distinct uncensored lifetimes are excluded. The ``estimates``
    report contains the shape and each feature's elasticity with their standard errors.
    """
    output = Output(spark, "interval_survival_fit", out_dir)
    shops = City.read(spark, data_dir).training_shops(as_of, more=["close_date"])
    shops = filter_estimable_types(with_censoring_bounds(shops))
    model = _save_and_reload(fit_lifetime_model(shops), output)
    output.report("estimates", model.estimates)
    return model.predict(shops).select(
        "id",
        "business_type",
        "y_lower",
        "y_upper",
        "survival_months",
        F.lit(model.shape).cast("double").alias("shape"),
        F.lit(model.log_likelihood).cast("double").alias("log_likelihood"),
    )


@job
def nonlinear_survival_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    distribution: str = "loglogistic",
    as_of: date = AS_OF,
) -> DataFrame:
    """Train, backtest and save a ``model`` with nonlinear effects that vary by business type.

    Trains on shops opened before the cutoff year and evaluates concordance on the rest. The CSV
    export ``effects`` contains each feature's effect curve per type. Returns a prediction for
    every shop, or no rows if the training set has no closures.
    """
    output = Output(spark, "nonlinear_survival_run", out_dir)
    shops = City.read(spark, data_dir).training_shops(as_of)
    shops = shops.withColumn("is_test", is_opened_since(cutoff_year))
    train = shops.filter("NOT is_test").withColumns(survival_bound_columns())
    model = _save_and_reload(
        fit_lifetime_model(train, distribution=distribution, curved=True), output
    )
    predictions = materialize(
        model.predict(shops if model.is_fitted else shops.limit(0))
    )
    metrics, _ = run_concurrently(
        spark,
        lambda: concordance(predictions.filter("is_test"), "survival_months").first(),
        lambda: export_csv(model.effect_curves(), output.path("effects")),
    )
    output.report("backtest", {"cutoff_year": cutoff_year, **metrics.asDict()})
    return predictions.select(
        "id",
        *FEATURES,
        "duration",
        "event",
        "is_test",
        "survival_months",
        "survival_probability_3y",
        F.lit(metrics.c_index).cast("double").alias("c_index"),
    )


@job
def nonlinear_request_explanations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    distribution: str = "loglogistic",
    as_of: date = AS_OF,
) -> DataFrame:
    """Train and save a nonlinear ``model`` on all shops, then explain each request's prediction.

    The business type's contribution is the difference in months between its shops and all shops.
    The remainder is attributed to the location features by Shapley values, using shops of that
    type as the background data.
    """
    output = Output(spark, "nonlinear_request_explanations", out_dir)
    city = City.read(spark, data_dir)
    shops, sites = run_concurrently(
        spark,
        lambda: with_censoring_bounds(city.training_shops(as_of, more=["close_date"])),
        lambda: city.describe(
            get_valid_sites(read_repartitioned(spark, data_dir, "predict_requests"))
        ),
    )
    model = _save_and_reload(
        fit_lifetime_model(shops, distribution=distribution, curved=True), output
    )
    value_columns = ("feature_value", "contribution", "base_months", "survival_months")
    return explain(model, sites, shops).select(
        "request_id", "feature", "business_type", *value_columns
    )


@job
def survival_effect_bands(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    distribution: str = "loglogistic",
    level: float = 0.95,
    as_of: date = AS_OF,
) -> DataFrame:
    """Tune pooling, save the best ``model`` and return its effect curves with uncertainty bands.

    The pooling strength controls how far each type's curves may deviate from the shared ones. The
    ``pooling`` report lists the log evidence for each strength, the selected one first. Curvature
    may be noise if a straight line fits within the band. Returns no rows if there are no closures.
    """
    output = Output(spark, "survival_effect_bands", out_dir)
    shops = City.read(spark, data_dir).training_shops(as_of, more=["close_date"])
    fits = fit_pooling_grid(with_censoring_bounds(shops), distribution)
    output.report(
        "pooling", {pooling: fit.log_evidence for pooling, fit in fits.items()}
    )
    best_fit = next(iter(fits.values()))
    best_fit.model.save(output.path("model"))
    return compute_effect_bands(best_fit, level)


def _compute_backtest_scores(
    model: MedianLifetimeModel, weighted_test: DataFrame
) -> tuple[float | None, ...]:
    """Compute the concordance and Brier scores on a test set from ``with_censoring_weights``."""
    months = F.col("months")
    error = (
        F.col("weight") * (F.col("survived") - model.chance_of_outlasting(months)) ** 2
    )
    columns = (
        "months",
        "duration_days",
        "event",
        "survival_months",
        error.alias("error"),
    )
    predictions, brier_scores = materialize_with_metrics(
        model.with_factors(weighted_test).select(*columns),
        **{
            name: F.avg(F.when(months == horizon, F.col("error")))
            for name, horizon in BRIER_HORIZONS.items()
        },
    )
    single_horizon = predictions.filter(months == min(BRIER_HORIZONS.values()))
    c_index = (
        concordance(single_horizon, "survival_months").first().c_index
        if model.is_fitted
        else None
    )
    return c_index, *(brier_scores[name] for name in BRIER_HORIZONS)


@job
def survival_model_selection(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff_year: int = CUTOFF_YEAR,
    as_of: date = AS_OF,
) -> DataFrame:
    """Backtest linear and nonlinear models, refit the best on all shops and save it as ``model``.

    The best model has the lowest sum of one-year and three-year Brier scores on shops opened in or
    after the cutoff year. The simpler model is selected on a tie or if no scores are available.
    """
    shops = (
        City.read(spark, data_dir)
        .training_shops(as_of)
        .withColumns(survival_bound_columns())
    )
    train, test = (
        shops.filter(is_opened_since(cutoff_year) == is_test)
        for is_test in (False, True)
    )
    weighted_test = with_censoring_weights(test, list(BRIER_HORIZONS.values()))

    def evaluate_candidate(name: str) -> tuple[float | None, ...]:
        return _compute_backtest_scores(CANDIDATE_MODELS[name](train), weighted_test)

    tasks = (partial(evaluate_candidate, name) for name in CANDIDATE_MODELS)
    scores = dict(zip(CANDIDATE_MODELS, run_concurrently(spark, *tasks)))
    best_name = min(scores, key=lambda name: sum(filter(None, scores[name][1:])))
    CANDIDATE_MODELS[best_name](shops).save(
        Output(spark, "survival_model_selection", out_dir).path("model")
    )
    rows = [(name, *metrics, name == best_name) for name, metrics in scores.items()]
    return create_small_df(spark, rows, _COMPARISON_SCHEMA)
