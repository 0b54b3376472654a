"""Closure forecasts for active shops, conditional on their current age."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import run_concurrently
from shopspan.jobs import Output, job
from shopspan.models.lifetime import load_model
from shopspan.models.survival import MedianLifetimeModel
from shopspan.operators.lookup import Lookup
from shopspan.plans.geography.districts import read_districts
from shopspan.plans.survival.training import City, train_and_save
from shopspan.settings import AS_OF
from shopspan.sources.exports import export_parquet

_HORIZONS = {"1y": 12, "3y": 36}


def predict_closure_probabilities(
    shops: DataFrame, model: MedianLifetimeModel
) -> DataFrame:
    """Return active shops with their ``age_months`` and closure probability for each horizon."""
    age = F.col("duration")
    probabilities = (
        model.chance_of_closing(age, months).alias(f"closure_probability_{name}")
        for name, months in _HORIZONS.items()
    )
    active_shops = model.with_factors(shops.filter("event = 0 AND close_date IS NULL"))
    return active_shops.select("id", "x", "y", age.alias("age_months"), *probabilities)


def aggregate_expected_closures(forecast: DataFrame) -> DataFrame:
    """Count active shops and sum expected closures per ``bas_id``, including the null group."""
    return forecast.groupBy("bas_id").agg(
        F.count("*").alias("district_stores"),
        *(
            F.sum(f"closure_probability_{name}").alias(f"expected_closures_{name}")
            for name in _HORIZONS
        ),
    )


@job
def trading_store_forecast(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    as_of: date = AS_OF,
) -> DataFrame:
    """Write 1- and 3-year closure forecasts to ``store_forecast`` and ``district_forecast``.

    A shop is counted in every district that contains it. Loads the model from ``model_dir``, or
    trains one and saves it as ``model``. The output is empty if the training data had no closures.
    """
    output = Output(spark, "trading_store_forecast", out_dir)
    shops, districts = run_concurrently(
        spark,
        lambda: City.read(spark, data_dir).training_shops(
            as_of, more=["close_date", "x", "y"]
        ),
        lambda: read_districts(spark, data_dir),
    )
    if model_dir:
        model = load_model(spark, model_dir)
    else:
        model = train_and_save(shops, output.path("model"))
    forecast = districts.assign(
        predict_closure_probabilities(
            shops if model.is_fitted else shops.limit(0), model
        )
    )
    forecast = forecast.selectExpr("id", "bas_id", "* EXCEPT (id, bas_id, x, y)")
    store_forecast = export_parquet(forecast, output.path("store_forecast"))
    district_forecast = export_parquet(
        aggregate_expected_closures(store_forecast), output.path("district_forecast")
    )
    return Lookup(district_forecast).join(
        store_forecast, ["bas_id"], "inner", null_safe=True
    )
