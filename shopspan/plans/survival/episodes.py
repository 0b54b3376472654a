"""Time-varying location covariates and their effect on a shop's closure hazard.

Each lifetime is split into one *episode* per calendar year. An episode uses the competitor count
and subway distance as of its first day, and is left-truncated at the shop's age on entry. A new
competitor therefore affects only later episodes, never earlier ones.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.functions.durations import days_to_months
from shopspan.jobs import Output, job
from shopspan.models.lifetime import LifetimeModel, fit_lifetime_model
from shopspan.plans.places.surroundings import (
    read_poi_periods,
    with_subway_distance_as_of,
    with_active_competitors,
)
from shopspan.plans.survival.bounded_fits import filter_estimable_types
from shopspan.plans.survival.labels import survival_bound_columns
from shopspan.plans.survival.training import read_shops_with_dates
from shopspan.settings import AS_OF

_FEATURES = ("trading_500m", "dist_nearest_subway")


def build_yearly_episodes(
    shops: DataFrame, as_of: date = AS_OF, from_year: int = 1
) -> DataFrame:
    """Return one row per shop and ``year`` in which it was active, from ``from_year`` to ``as_of``.

    Each episode has a ``first_day``, start and end ages in months (``entry`` and ``duration``), and
    ``event`` = 1 if it ends in a closure. Closures after ``as_of`` are right-censored. Closed shops
    with no close date are excluded because their final year is unknown.
    """
    last_day = F.least("close_date", F.lit(as_of))
    first_year = F.greatest(F.year("open_date"), F.lit(from_year))
    last_year = F.year(last_day - 1)
    start = F.greatest("open_date", F.expr("make_date(year, 1, 1)"))
    end = F.least(last_day, F.expr("make_date(year + 1, 1, 1)"))
    ends_in_closure = (F.col("is_closed") & (F.col("close_date") == end)).eqNullSafe(
        True
    )
    return (
        shops.filter("close_date IS NOT NULL OR is_closed IS NOT TRUE")
        .filter((F.col("open_date") < last_day) & (first_year <= last_year))
        .withColumn("year", F.explode(F.sequence(first_year, last_year)))
        .withColumns(
            {
                "first_day": start,
                "entry": days_to_months(F.datediff(start, "open_date")),
                "duration": days_to_months(F.datediff(end, "open_date")),
                "event": ends_in_closure.cast("int"),
            }
        )
        .drop("open_date", "close_date", "is_closed")
    )


@job
def store_year_episodes(
    spark: SparkSession, data_dir: str, from_year: int = 1, as_of: date = AS_OF
) -> DataFrame:
    """Build geolocated shops' yearly episodes with point-in-time competitor and subway features."""
    shops = materialize(read_shops_with_dates(spark, data_dir))
    episodes = with_active_competitors(
        build_yearly_episodes(shops, as_of, from_year), shops, "first_day"
    )
    return with_subway_distance_as_of(
        materialize(episodes), read_poi_periods(spark, data_dir), "first_day"
    ).select("id", "year", "business_type", "entry", "duration", "event", *_FEATURES)


def _fit(episodes: DataFrame) -> LifetimeModel:
    return fit_lifetime_model(
        episodes.withColumns(survival_bound_columns()), _FEATURES, entry="entry"
    )


def _collapse_episodes(episodes: DataFrame) -> DataFrame:
    """Collapse each shop's episodes into one row, keeping the features of the first episode."""
    return episodes.groupBy("id", "business_type").agg(
        F.min("entry").alias("entry"),
        *(F.max(name).alias(name) for name in ("duration", "event")),
        *(F.min_by(name, "year").alias(name) for name in _FEATURES),
    )


@job
def time_varying_survival_fit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    from_year: int = 1,
    as_of: date = AS_OF,
) -> DataFrame:
    """Fit and save a Weibull ``model`` with time-varying covariates, and score each episode.

    ``from_year`` limits training to episodes from that year on, but keeps shops of all ages.
    Returns the episodes of business types with at least two distinct ages at closure, each with its
    cumulative ``hazard`` and the probability of closing within a year of its first day. The
    ``estimates`` report compares the model with one that fixes covariates at each shop's first
    episode. Both use the same closures, so the higher log-likelihood indicates the better fit.
    """
    output = Output(spark, "time_varying_survival_fit", out_dir)
    episodes = materialize(store_year_episodes(spark, data_dir, from_year, as_of))
    episodes = filter_estimable_types(
        episodes.withColumns(survival_bound_columns())
    ).select(episodes.columns)
    model, static_model = run_concurrently(
        spark, lambda: _fit(episodes), lambda: _fit(_collapse_episodes(episodes))
    )
    model.save(output.path("model"))
    estimates = {
        name: fitted_model.estimates | {"log_likelihood": fitted_model.log_likelihood}
        for name, fitted_model in (("each_year", model), ("first_year", static_model))
    }
    output.report("estimates", estimates)
    entry = F.col("entry")
    return model.with_factors(episodes).select(
        *episodes.columns,
        (model.hazard_until(F.col("duration")) - model.hazard_until(entry)).alias(
            "hazard"
        ),
        model.chance_of_closing(entry, 12).alias("closure_probability_1y"),
    )
