"""Out-of-time backtests of the survival model: train on earlier shops, evaluate on later ones."""

from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.functions.durations import days_to_months
from shopspan.jobs import job
from shopspan.models.survival import SurvivalModel, fit_survival_model
from shopspan.operators.concordance import concordance
from shopspan.operators.life_table import (
    count_at_risk,
    life_table,
    median_lifetime,
    survival_at,
)
from shopspan.plans.places.surroundings import (
    read_projected_poi,
    read_poi_periods,
    with_competitors_at_opening,
    with_subway_distance_as_of,
    with_subway_distance,
)
from shopspan.plans.survival.labels import is_opened_since, with_labels
from shopspan.plans.survival.training import City, read_shops_with_dates
from shopspan.settings import AS_OF, CUTOFF_YEAR
from shopspan.sources.tables import create_small_df

_CUTOFF_YEARS = (2015, 2018, 2021)
_CURVE_MONTHS = range(0, 121, 12)


def fit_and_predict(
    shops: DataFrame, cutoff_year: int
) -> tuple[SurvivalModel, DataFrame]:
    """Fit on shops opened before ``cutoff_year``; return the model and predictions for the rest."""
    is_test = is_opened_since(cutoff_year)
    model = fit_survival_model(shops.filter(~is_test))
    return model, model.predict(shops.filter(is_test))


def run_backtest(shops: DataFrame, cutoff_year: int) -> DataFrame:
    """Split, train, predict and score for one cutoff year; ``shops`` is ``City.training_shops``."""
    model, predictions = fit_and_predict(shops, cutoff_year)
    train = shops.filter(~is_opened_since(cutoff_year))
    train_rows, train_events = train.selectExpr(
        "count(*)", "count_if(event = 1)"
    ).first()
    return concordance(predictions, "survival_months").select(
        F.lit(cutoff_year).alias("cutoff_year"),
        F.lit(train_rows).cast("bigint").alias("train_rows"),
        F.lit(train_events).cast("bigint").alias("train_events"),
        F.col("row_count").alias("test_rows"),
        F.col("event_count").alias("test_events"),
        "usable_pairs",
        F.when(F.lit(model.is_fitted), F.col("c_index")).alias("c_index"),
    )


def censor_at_cutoff(shops: DataFrame, cutoff_year: int) -> DataFrame:
    """Right-censor training shops at the start of ``cutoff_year`` to exclude later outcomes."""
    days_to_cutoff = F.datediff(F.lit(date(cutoff_year, 1, 1)), "open_date")
    days = F.least(
        "duration_days", F.when(~is_opened_since(cutoff_year), days_to_cutoff)
    )
    event = F.when(days < F.col("duration_days"), 0).otherwise(F.col("event"))
    labels = {"duration_days": days, "duration": days_to_months(days), "event": event}
    return shops.withColumns(labels)


@job
def survival_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff_years: Sequence[int] = _CUTOFF_YEARS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute the survival model's out-of-time concordance index for each cutoff year."""
    shops = City.read(spark, data_dir).training_shops(as_of)
    results = run_concurrently(
        spark, *(partial(run_backtest, shops, year) for year in cutoff_years)
    )
    return reduce(DataFrame.union, results)


@job
def backtest_curves(
    spark: SparkSession,
    data_dir: str,
    cutoff_year: int = CUTOFF_YEAR,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare the predicted and observed survival curves on the test set."""
    model, predictions = fit_and_predict(
        City.read(spark, data_dir).training_shops(as_of), cutoff_year
    )
    observed = life_table(predictions).agg(
        *(
            F.struct(count_at_risk(months), survival_at(months))
            for months in _CURVE_MONTHS
        )
    )
    expected = predictions.agg(
        *(F.avg(model.chance_of_outlasting(m)) for m in _CURVE_MONTHS)
    )
    points = zip(
        _CURVE_MONTHS, *run_concurrently(spark, observed.first, expected.first)
    )
    curve = [(months, *observed_stats, prob) for months, observed_stats, prob in points]
    schema = "months int, at_risk bigint, observed double, predicted double"
    return create_small_df(spark, curve, schema).withColumn(
        "gap", F.expr("predicted - observed")
    )


@job
def point_in_time_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoff_years: Sequence[int] = _CUTOFF_YEARS,
    dated_stations: bool = True,
) -> DataFrame:
    """Run the backtest with point-in-time labels and features to avoid look-ahead bias.

    ``survival_backtest`` trains on closures after the cutoff and counts competitors that had not
    yet opened. Here training durations are censored at the cutoff, and competitor and station
    features are computed as of each shop's opening date. With ``dated_stations=False``, current
    stations are used, which leaks future station locations and inflates the model's score.
    """
    shops = with_competitors_at_opening(read_shops_with_dates(spark, data_dir))
    if dated_stations:
        shops = with_subway_distance_as_of(shops, read_poi_periods(spark, data_dir))
    else:
        shops = with_subway_distance(shops, read_projected_poi(spark, data_dir))
    shops = materialize(
        with_labels(shops.withColumnRenamed("trading", "cnt_competitor_500m"))
    )
    tasks = (
        partial(run_backtest, censor_at_cutoff(shops, year), year)
        for year in cutoff_years
    )
    return reduce(DataFrame.union, run_concurrently(spark, *tasks))


@job
def risk_level_calibration(
    spark: SparkSession,
    data_dir: str,
    cutoff_year: int = CUTOFF_YEAR,
    as_of: date = AS_OF,
) -> DataFrame:
    """Compare predicted and observed survival per risk level on the test set."""
    _, predictions = fit_and_predict(
        City.read(spark, data_dir).training_shops(as_of), cutoff_year
    )
    expected = predictions.groupBy("risk_level").agg(
        F.count("*").alias("test_rows"),
        F.sum("event").alias("test_events"),
        F.avg("survival_probability_1y").alias("predicted_1y"),
        F.avg("survival_probability_3y").alias("predicted_3y"),
    )
    observed = (
        life_table(predictions, ["risk_level"])
        .groupBy("risk_level")
        .agg(
            survival_at(12).alias("observed_1y"),
            survival_at(36).alias("observed_3y"),
            median_lifetime().alias("observed_median_months"),
        )
    )
    return expected.join(observed, "risk_level")
