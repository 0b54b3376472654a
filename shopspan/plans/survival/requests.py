"""Batch survival predictions by business type and location, for logged requests and the map."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently, spread
from shopspan.functions.grid import CELL_COLUMNS, point_to_cell, cell_to_centre
from shopspan.jobs import Output, job
from shopspan.models.lifetime import load_model
from shopspan.models.shapley import Attribution, explain
from shopspan.models.survival import FEATURES, MedianLifetimeModel, fit_survival_model
from shopspan.operators.lookup import Lookup
from shopspan.operators.numbering import with_rank_within_partition, with_row_number
from shopspan.operators.projection import is_in_bounds, project_valid_points
from shopspan.operators.radius import RadiusCounter, RadiusCountSpec
from shopspan.plans.places.stations import SUBWAY
from shopspan.plans.places.surroundings import (
    build_competitor_counter,
    read_projected_poi,
    read_projected_stores,
    with_subway_distance,
)
from shopspan.plans.survival.training import City, train_and_save
from shopspan.sources.exports import export_json, export_parquet
from shopspan.sources.tables import read_repartitioned, read_table

_CURVE_MONTHS = list(range(0, 61, 6))


def rejection_reason() -> Column:
    """Return the reason a request fails validation, or null if it is valid."""
    return (
        F.when(F.col("lat").isNull() | F.col("lng").isNull(), "point missing")
        .when(~is_in_bounds("lng", "lat"), "point outside the served area")
        .when(F.col("business_type").isNull(), "business type missing")
    )


def get_valid_sites(requests: DataFrame) -> DataFrame:
    """Return ``request_id``, ``business_type``, ``x`` and ``y`` for deduplicated valid requests."""
    typed_requests = requests.filter("business_type IS NOT NULL")
    deduplicated = typed_requests.select(
        "request_id", "business_type", "lng", "lat"
    ).distinct()
    return project_valid_points(deduplicated, lon="lng")


def _read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_sites(read_repartitioned(spark, data_dir, "predict_requests"))


def _model(
    city: City, model_dir: str | None, save_to: str | None = None
) -> MedianLifetimeModel:
    """Load the model from ``model_dir``, or train one and optionally save it to ``save_to``."""
    if model_dir:
        return load_model(city.shops.sparkSession, model_dir)
    shops = city.training_shops()
    return train_and_save(shops, save_to) if save_to else fit_survival_model(shops)


def _load_explanation_inputs(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> tuple[MedianLifetimeModel, DataFrame, DataFrame]:
    """Return the model, the requested sites with features, and the background dataset of shops."""
    city = City.read(spark, data_dir)
    shops, sites = run_concurrently(
        spark, city.training_shops, lambda: city.describe(_read_sites(spark, data_dir))
    )
    model = load_model(spark, model_dir) if model_dir else fit_survival_model(shops)
    return model, sites, shops


@job
def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute competitor and subway features for each valid request's location."""
    shops = read_projected_stores(spark, data_dir, "business_type")
    stations = read_projected_poi(spark, data_dir, SUBWAY)
    competitor_counter, subway_counter, sites = run_concurrently(
        spark,
        lambda: build_competitor_counter(
            shops, cnt_competitor_100m=100, cnt_competitor_500m=500
        ),
        lambda: RadiusCounter(stations, {"cnt_subway_500m": RadiusCountSpec(500)}),
        lambda: with_subway_distance(_read_sites(spark, data_dir), stations),
    )
    return competitor_counter.count(subway_counter.count(sites)).select(
        "request_id",
        "business_type",
        *competitor_counter.columns,
        *subway_counter.columns,
        "dist_nearest_subway",
    )


@job
def business_type_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request's business type as an index and a one-hot vector over known shop types.

    The last index is reserved for null and unseen types.
    """
    business_types = (
        read_table(spark, data_dir, "stores")
        .select("business_type")
        .dropna()
        .distinct()
    )
    type_lookup = Lookup(with_row_number(business_types, "position", ["business_type"]))
    type_count = type_lookup.row_count
    requests = read_table(spark, data_dir, "predict_requests").select(
        "request_id", "business_type"
    )
    return type_lookup.join(requests.distinct(), ["business_type"]).selectExpr(
        "request_id",
        "business_type",
        "position IS NOT NULL AS is_known",
        f"{type_count + 1} AS width",
        f"int(coalesce(position, {type_count})) AS type_index",
        f"concat(array_repeat(0, type_index), array(1), array_repeat(0, {type_count} - type_index))"
        " AS one_hot",
    )


@job
def request_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Batch-score requests with a median lifetime, survival probabilities and a risk level.

    Loads the model from ``model_dir``, or trains one and saves it as ``model``. Writes predictions
    to ``answers`` as JSON Lines, and rejected requests with their reason to ``invalid_requests``.
    """
    output = Output(spark, "request_scoring", out_dir)
    requests = read_table(spark, data_dir, "predict_requests")
    invalid_requests = requests.withColumn("reason", rejection_reason()).filter(
        "reason IS NOT NULL"
    )
    city = City.read(spark, data_dir)
    model, sites, _ = run_concurrently(
        spark,
        lambda: _model(city, model_dir, save_to=output.path("model")),
        lambda: city.describe(_read_sites(spark, data_dir)),
        lambda: export_parquet(
            invalid_requests.distinct(), output.path("invalid_requests")
        ),
    )
    return export_json(
        model.predict(sites.select("request_id", *FEATURES)), output.path("answers")
    )


@job
def request_survival_curves(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict a five-year survival curve for each valid request, at six-month intervals."""
    city = City.read(spark, data_dir)
    model, sites = run_concurrently(
        spark,
        lambda: _model(city, model_dir),
        lambda: city.describe(_read_sites(spark, data_dir)),
    )
    survival_probability = model.chance_of_outlasting(F.col("months")).alias(
        "survival_probability"
    )
    return (
        model.with_factors(sites)
        .withColumn("months", F.explode(F.lit(_CURVE_MONTHS)))
        .select("request_id", "months", "business_type", survival_probability)
    )


@job
def request_explanations(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute each feature's contribution, in months, to each valid request's predicted lifetime.

    Contributions are Shapley values, with all training shops as the background dataset.
    """
    return explain(*_load_explanation_inputs(spark, data_dir, model_dir)).select(
        "request_id",
        "feature",
        "feature_value",
        "contribution",
        "base_months",
        "survival_months",
    )


@job
def request_responses(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the full result page payload to ``responses``, one JSON document per valid request.

    Each document holds the ``request_scoring`` prediction, the five-year survival ``curve`` at
    six-month intervals, and each feature's contribution in months relative to ``base_months``.
    """
    model, sites, shops = _load_explanation_inputs(spark, data_dir, model_dir)
    attribution = Attribution.against(shops, model)
    responses = attribution.with_factors(sites).select(
        "request_id",
        *FEATURES,
        *model.answer(),
        F.array(*map(model.chance_of_outlasting, _CURVE_MONTHS)).alias("curve"),
        attribution.base_months.alias("base_months"),
        *(
            contribution.alias(f"months_from_{name}")
            for name, contribution in attribution.contributions.items()
        ),
    )
    return export_json(
        responses, Output(spark, "request_responses", out_dir).path("responses")
    )


@job
def business_type_ranking(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank all business types by predicted lifetime at each valid request's location."""
    city = City.read(spark, data_dir)
    sites = _read_sites(spark, data_dir).withColumnRenamed(
        "business_type", "requested_type"
    )
    model, candidates, type_count = run_concurrently(
        spark,
        lambda: _model(city, model_dir),
        lambda: city.describe_every_type(sites),
        city.competitors.kind_count,
    )
    scored = model.with_factors(candidates).select(
        "request_id",
        F.col("business_type").alias("candidate_type"),
        (F.col("business_type") == F.col("requested_type")).alias("is_requested"),
        "cnt_competitor_500m",
        "survival_months",
    )
    # A request's candidates already share a partition unless the types were too large to broadcast.
    partitioned = scored if model.types.is_small else scored.repartition("request_id")
    sort_order = [F.desc("survival_months"), "candidate_type"]
    return with_rank_within_partition(
        partitioned, "type_rank", "request_id", sort_order, type_count
    )


@job
def risk_heatmap(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``risk_layer``: predicted survival of a new shop of each type in each occupied cell."""
    city = City.read(spark, data_dir)
    cells = materialize(
        city.shops.withColumns(point_to_cell()).select(*CELL_COLUMNS).distinct()
    )
    centres = spread(cells, *CELL_COLUMNS).withColumns(cell_to_centre())
    model, candidates = run_concurrently(
        spark,
        lambda: _model(city, model_dir),
        lambda: city.describe_every_type(centres),
    )
    layer = model.predict(candidates.select(*CELL_COLUMNS, *FEATURES))
    return export_parquet(
        layer, Output(spark, "risk_heatmap", out_dir).path("risk_layer")
    )
