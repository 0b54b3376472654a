"""Survival model training and feature attribution for a city's shops."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.jobs import Output, job
from shopspan.models.lifetime import load_model
from shopspan.models.shapley import explain
from shopspan.models.survival import (
    FEATURES,
    LOCATION_FEATURES,
    SurvivalModel,
    fit_survival_model,
)
from shopspan.operators.radius import RadiusCounter
from shopspan.plans.places.stations import SUBWAY
from shopspan.plans.places.surroundings import (
    build_competitor_counter,
    read_projected_poi,
    read_projected_stores,
    with_competitor_counts,
    with_subway_distance,
)
from shopspan.plans.survival.labels import with_labels
from shopspan.settings import AS_OF


def read_shops_with_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_projected_stores(
        spark, data_dir, "business_type", "open_date", "close_date", "is_closed"
    )


@dataclass(frozen=True)
class City:
    """A snapshot of shops and stations with projected coordinates, for training and serving.

    Later changes to the source tables do not affect it, so streaming predictions stay consistent.
    """

    shops: DataFrame
    competitors: RadiusCounter
    stations: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "City":
        shops, stations = run_concurrently(
            spark,
            lambda: materialize(read_shops_with_dates(spark, data_dir)),
            lambda: materialize(read_projected_poi(spark, data_dir, SUBWAY)),
        )
        return cls(
            shops, build_competitor_counter(shops, cnt_competitor_500m=500), stations
        )

    def describe(self, sites: DataFrame) -> DataFrame:
        """Add the model's location features for a new shop of ``business_type`` at ``x``, ``y``."""
        return self.competitors.count(with_subway_distance(sites, self.stations))

    def describe_every_type(self, points: DataFrame) -> DataFrame:
        """Add location features for a new shop of each business type in the city at each point."""
        return self.competitors.count_per_kind(
            with_subway_distance(points, self.stations)
        )

    def training_shops(
        self, as_of: date = AS_OF, more: Sequence[str] = ()
    ) -> DataFrame:
        """Materialize existing shops with labels, features and the extra columns in ``more``."""
        base_columns = ("id", "open_date", "duration_days", "duration", "event", *more)
        required_columns = dict.fromkeys([*base_columns, "business_type", "x", "y"])
        shops = with_labels(self.shops, as_of).select(*required_columns)
        shops = with_competitor_counts(
            with_subway_distance(shops, self.stations), self.competitors
        )
        return materialize(shops.select(*base_columns, *FEATURES))


def train_and_save(
    shops: DataFrame, path: str, location_features: Sequence[str] = LOCATION_FEATURES
) -> SurvivalModel:
    """Fit and save the model, then reload it from ``path`` as a downstream job would."""
    fit_survival_model(shops, location_features).save(path)
    return SurvivalModel.load(shops.sparkSession, path)


@job
def survival_model_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Train and save ``model``, which predicts how long a business type survives at a location.

    Open shops are right-censored at ``as_of``, the snapshot date. Returns the saved model's
    predictions for the training shops, or no rows if none of them has closed.
    """
    shops = City.read(spark, data_dir).training_shops(as_of)
    model = train_and_save(
        shops, Output(spark, "survival_model_training", out_dir).path("model")
    )
    predictions = model.predict(shops if model.is_fitted else shops.limit(0))
    return predictions.drop("open_date", "duration_days", "business_type", "risk_level")


@job
def store_explanations(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute each feature's contribution, in months, to each existing shop's predicted lifetime.

    Contributions are Shapley values with all of these shops as the background dataset. Uses the
    model in ``model_dir``, or first trains one and saves it as ``model``. Returns no rows if the
    model's training data contained no closures.
    """
    shops = City.read(spark, data_dir).training_shops()
    if model_dir:
        model = load_model(spark, model_dir)
    else:
        model = train_and_save(
            shops, Output(spark, "store_explanations", out_dir).path("model")
        )
    explanations = explain(
        model, shops if model.is_fitted else shops.limit(0), background=shops
    )
    value_columns = ("feature_value", "contribution", "base_months", "survival_months")
    return explanations.select("id", "feature", "business_type", *value_columns)


@job
def survival_attribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize feature importance and direction of effect on lifetime for each business type."""
    shops = City.read(spark, data_dir).training_shops()
    importance_window = Window.partitionBy("business_type").orderBy(
        F.desc("mean_abs_contribution"), "feature"
    )
    return (
        explain(fit_survival_model(shops), shops, background=shops)
        .groupBy("business_type", "feature")
        .agg(
            F.count("*").alias("store_count"),
            F.avg("contribution").alias("mean_contribution"),
            F.avg(F.abs("contribution")).alias("mean_abs_contribution"),
            F.max("base_months").alias("base_months"),
            F.avg("survival_months").alias("mean_months"),
        )
        .withColumn("feature_rank", F.row_number().over(importance_window))
        .selectExpr("* EXCEPT (base_months, mean_months)", "base_months", "mean_months")
    )
