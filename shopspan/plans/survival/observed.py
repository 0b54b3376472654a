"""Observed shop survival by business type, opening year and location."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.functions.grid import CELL_COLUMNS, point_to_cell
from shopspan.jobs import job
from shopspan.models.weibull import fit_weibull
from shopspan.operators.life_table import life_table, median_lifetime, survival_at
from shopspan.operators.projection import project_valid_points
from shopspan.operators.radius import RadiusCounter, RadiusCountSpec
from shopspan.plans.places.surroundings import read_projected_poi, read_projected_stores
from shopspan.plans.survival.labels import read_labelled, with_labels
from shopspan.settings import AS_OF

_PERCENTILES = [10, 25, 50, 75, 90]
# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def _group_size_aggregates() -> list[Column]:
    return [F.sum("exits").alias("store_count"), F.sum("closures").alias("closures")]


def _survival_at_horizon(months: float) -> Column:
    """Return survival at ``months``, or null if follow-up ends earlier with survival above zero."""
    survival = survival_at(months)
    return F.when((survival == 0) | (F.max("duration") >= months), survival)


@job
def kaplan_meier(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Compute the Kaplan-Meier curve per business type, treating open shops as right-censored."""
    return life_table(
        read_labelled(spark, data_dir, as_of), ["business_type"]
    ).selectExpr(
        "business_type",
        "duration_days",
        "at_risk",
        "closures",
        "exits - closures AS censored",
        "survival",
    )


@job
def cohort_survival(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute 1- and 3-year survival and median lifetime per opening year and business type."""
    cohort_keys = ["open_year", "business_type"]
    shops = read_labelled(spark, data_dir, as_of).withColumn(
        "open_year", F.year("open_date")
    )
    return (
        life_table(shops, cohort_keys)
        .groupBy(*cohort_keys)
        .agg(
            *_group_size_aggregates(),
            _survival_at_horizon(12).alias("survival_1y"),
            _survival_at_horizon(36).alias("survival_3y"),
            median_lifetime().alias("median_months"),
        )
    )


@job
def business_compare(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare observed survival across business types within each 250 m cell."""
    group_keys = [*CELL_COLUMNS, "business_type"]
    shops = project_valid_points(
        read_labelled(spark, data_dir, as_of).filter("business_type IS NOT NULL")
    )
    return (
        life_table(shops.withColumns(point_to_cell()), group_keys)
        .groupBy(*group_keys)
        .agg(
            *_group_size_aggregates(),
            F.expr("sum(duration * exits) / sum(exits) AS mean_months"),
            survival_at(36).alias("survival_3y"),
        )
    )


@job
def poi_closure_rates(
    spark: SparkSession, data_dir: str, metres: float = 250.0
) -> DataFrame:
    """Compare closure rates of shops with and without a nearby point of interest, per POI type.

    Rates are closures per shop-year, so open shops contribute their observed time as exposure.
    A ``rate_ratio`` far from 1 marks a POI type as a candidate feature for the survival model.
    """
    shops = with_labels(
        read_projected_stores(spark, data_dir, "open_date", "close_date", "is_closed")
    )
    exposures = shops.selectExpr("id", "x", "y", "event", "duration / 12 AS years")
    counter = RadiusCounter(
        read_projected_poi(spark, data_dir),
        {"poi": RadiusCountSpec(metres)},
        kind="poi_type",
    )
    poi_counts = counter.count_per_kind(exposures)

    def closure_rate(condition: str) -> Column:
        return F.expr(
            f"sum(event) FILTER (WHERE {condition}) / sum(years) FILTER (WHERE {condition})"
        )

    rates = poi_counts.groupBy("poi_type").agg(
        F.expr("count_if(poi > 0) AS near_stores"),
        F.expr("count_if(poi = 0) AS other_stores"),
        closure_rate("poi > 0").alias("near_rate"),
        closure_rate("poi = 0").alias("other_rate"),
    )
    return rates.withColumn("rate_ratio", F.try_divide("near_rate", "other_rate"))


@job
def weibull_baseline(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Fit a Weibull distribution per business type as a baseline for the survival model."""
    return fit_weibull(read_labelled(spark, data_dir, as_of), ["business_type"])


@job
def approx_duration_quantiles(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate lifetime quantiles of closed shops per business type, using mergeable sketches."""
    probabilities = [pct / 100 for pct in _PERCENTILES]
    return (
        read_labelled(spark, data_dir, as_of)
        .filter("is_closed")
        .groupBy("business_type")
        .agg(
            F.count("*").alias("closures"),
            F.percentile_approx("duration", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .select("*", F.explode(F.map_from_arrays(F.lit(_PERCENTILES), "quantiles")))
        .selectExpr("business_type", "key AS pct", "closures", "value AS months")
    )
