"""Store proximity features: nearest-POI distances and radius counts of POIs and competitors."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import run_concurrently
from shopspan.jobs import Output, job
from shopspan.operators.lookup import join_lookup
from shopspan.operators.nearest import (
    nearest_per_kind,
    with_nearest_active_distance,
    with_nearest_distances,
)
from shopspan.operators.projection import is_in_bounds, project_valid_points
from shopspan.operators.radius import RadiusCounter, RadiusCountSpec
from shopspan.plans.places.stations import SUBWAY
from shopspan.sources.exports import export_parquet
from shopspan.sources.tables import read_optional, read_repartitioned, read_table

PROXIMITY_FEATURES = (
    "dist_nearest_subway",
    "cnt_subway_500m",
    "dist_nearest_kindergarten",
    "cnt_competitor_100m",
    "cnt_supermarket_1km",
)

# Snapping a competitor to the centre of a grid cell of this size moves it by less than 100 m.
_DENSITY_CELL_SIZE_M = 140.0


def read_projected_stores(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``id``, ``columns`` and projected ``x`` and ``y`` for stores with valid coordinates."""
    stores = read_repartitioned(spark, data_dir, "stores")
    return project_valid_points(stores.select("id", *columns, "lon", "lat"))


def read_projected_poi(
    spark: SparkSession, data_dir: str, *poi_types: str
) -> DataFrame:
    """Read ``id``, ``poi_type``, ``x`` and ``y`` of in-bounds POIs, optionally filtered by type."""
    poi = read_table(spark, data_dir, "poi").select("id", "poi_type", "lon", "lat")
    return project_valid_points(
        poi.filter(F.col("poi_type").isin(*poi_types)) if poi_types else poi
    )


def read_poi_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one row per projected POI and service period. Undated POIs get one unbounded period."""
    dates = read_optional(spark, data_dir, "poi_dates").withColumnRenamed(
        "poi_id", "id"
    )
    return join_lookup(read_projected_poi(spark, data_dir), dates.distinct(), ["id"])


def _exclude_self_from_count(count_column: str) -> Column:
    """Subtract the store from its own count, which includes it only if it has a business type."""
    return F.col(count_column) - F.col("business_type").isNotNull().cast("int")


def build_competitor_counter(stores: DataFrame, **radii: float) -> RadiusCounter:
    """Build a counter of stores by business type, with one output column per named radius."""
    specs = {name: RadiusCountSpec(radius_m) for name, radius_m in radii.items()}
    return RadiusCounter(stores, specs, kind="business_type")


def with_competitor_counts(stores: DataFrame, counter: RadiusCounter) -> DataFrame:
    """Add counts of other stores of the same type. ``stores`` must be included in ``counter``."""
    competitor_columns = {
        name: _exclude_self_from_count(name) for name in counter.columns
    }
    return counter.count(stores).withColumns(competitor_columns)


def with_subway_distance(points: DataFrame, poi: DataFrame) -> DataFrame:
    """Add ``dist_nearest_subway``, which is null if there are no stations."""
    return with_nearest_distances(
        points, poi, "poi_type", {"dist_nearest_subway": SUBWAY}
    )


def with_subway_distance_as_of(
    stores: DataFrame, periods: DataFrame, date_column: str = "open_date"
) -> DataFrame:
    """Add ``dist_nearest_subway`` as of ``date_column``, using ``read_poi_periods`` output."""
    stations = periods.filter(F.col("poi_type") == SUBWAY)
    return with_nearest_active_distance(
        stores, stations, date_column, "dist_nearest_subway"
    )


def _with_day_numbers(stores: DataFrame) -> DataFrame:
    """Drop undated stores and add the open (``day``) and close (``gone``) dates as epoch days."""
    return stores.filter("open_date IS NOT NULL").withColumns(
        {
            "day": F.unix_date("open_date"),
            "gone": F.expr(
                "unix_date(if(close_date < open_date, open_date, close_date))"
            ),
        }
    )


def _build_history_counter(
    stores: DataFrame, specs: dict[str, RadiusCountSpec]
) -> RadiusCounter:
    """Build a point-in-time counter of ``trading`` and ``closed_before`` stores by business type.

    Each store emits two dated events: an opening and a transition from trading to closed. The
    cumulative sum up to ``day`` gives the state on that day, with no leakage from later events.
    """
    stack_expr = "stack(2, day, 1, 0, gone, -1, 1) AS (day, trading, closed_before)"
    events = _with_day_numbers(stores).selectExpr("business_type", "x", "y", stack_expr)
    return RadiusCounter(events, specs, kind="business_type", day="day")


def with_competitors_at_opening(stores: DataFrame, radius_m: float = 500) -> DataFrame:
    """Add ``trading`` and ``closed_before`` counts of nearby competitors as of the opening date."""
    never_traded = F.col("gone").eqNullSafe(F.col("day"))
    self_flags = {"trading": ~never_traded, "closed_before": never_traded}
    counter = _build_history_counter(
        stores, {state: RadiusCountSpec(radius_m, state) for state in self_flags}
    )
    competitor_columns = {
        state: F.when(includes_self, _exclude_self_from_count(state)).otherwise(
            F.col(state)
        )
        for state, includes_self in self_flags.items()
    }
    return (
        counter.count(_with_day_numbers(stores))
        .withColumns(competitor_columns)
        .drop("day", "gone")
    )


def with_active_competitors(
    snapshots: DataFrame, stores: DataFrame, date_column: str
) -> DataFrame:
    """Add ``trading_500m`` to snapshots of ``stores``; each must be active on ``date_column``."""
    counter = _build_history_counter(
        stores, {"trading_500m": RadiusCountSpec(500, "trading")}
    )
    return with_competitor_counts(
        snapshots.withColumn("day", F.unix_date(date_column)), counter
    ).drop("day")


def with_proximity_features(stores: DataFrame, poi: DataFrame) -> DataFrame:
    """Add the ``PROXIMITY_FEATURES`` columns. Both inputs must have projected coordinates."""
    distance_specs = {
        "dist_nearest_subway": SUBWAY,
        "dist_nearest_kindergarten": "kindergarten",
    }
    count_specs = {
        "cnt_subway_500m": RadiusCountSpec(500, SUBWAY),
        "cnt_supermarket_1km": RadiusCountSpec(1000, "mart"),
    }
    type_flags = {
        name: (F.col("poi_type") == name).cast("int") for name in (SUBWAY, "mart")
    }
    amenities = poi.filter(F.col("poi_type").isin(*type_flags)).withColumns(type_flags)
    competitor_counter, amenity_counter = run_concurrently(
        stores.sparkSession,
        lambda: build_competitor_counter(stores, cnt_competitor_100m=100),
        lambda: RadiusCounter(amenities, count_specs),
    )
    stores_with_counts = amenity_counter.count(
        with_competitor_counts(stores, competitor_counter)
    )
    return with_nearest_distances(stores_with_counts, poi, "poi_type", distance_specs)


@job
def nearest_poi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest POI of each type and its distance for each store with valid coordinates."""
    stores = read_projected_stores(spark, data_dir)
    poi = read_projected_poi(spark, data_dir)
    nearest = nearest_per_kind(stores, poi, "poi_type")
    return nearest.selectExpr("id", "poi_type", "target_id AS poi_id", "distance_m")


@job
def poi_radius_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count POIs by type within 100 m, 500 m and 1 km of each store with valid coordinates."""
    stores = read_projected_stores(spark, data_dir)
    poi = read_projected_poi(spark, data_dir)
    specs = {
        "cnt_100m": RadiusCountSpec(100),
        "cnt_500m": RadiusCountSpec(500),
        "cnt_1km": RadiusCountSpec(1000),
    }
    return (
        RadiusCounter(poi, specs, kind="poi_type").count_per_kind(stores).drop("x", "y")
    )


@job
def competitor_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count same-type stores, open or closed, within 100 m and 500 m of each in-bounds store."""
    stores = read_projected_stores(spark, data_dir, "business_type")
    counter = build_competitor_counter(
        stores, cnt_competitor_100m=100, cnt_competitor_500m=500
    )
    return with_competitor_counts(stores, counter).drop("x", "y")


@job
def competitors_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count competitors within 500 m as of each store's opening date, avoiding data leakage."""
    stores = read_projected_stores(
        spark, data_dir, "business_type", "open_date", "close_date"
    )
    return with_competitors_at_opening(stores).selectExpr(
        "id",
        "open_date",
        "trading AS trading_500m",
        "closed_before AS closed_before_500m",
    )


@job
def subway_at_opening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each store's distance to the nearest station in service on its opening date.

    Returns one row per store with valid coordinates and an opening date. The distance is null if
    no station was in service.
    """
    stores = read_projected_stores(spark, data_dir, "open_date").filter(
        "open_date IS NOT NULL"
    )
    return with_subway_distance_as_of(stores, read_poi_periods(spark, data_dir)).drop(
        "x", "y"
    )


@job
def approx_competitor_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the competitor count within 1 km of each store with valid coordinates.

    Competitors are snapped to grid cell centres and counted per cell. Each store sums a bounded
    number of cells, so the cost is independent of density. The result lies between the exact
    counts for 900 and 1,100 m.
    """
    stores = read_projected_stores(spark, data_dir, "business_type")
    snapped = stores.withColumns(
        {
            axis: (F.floor(F.col(axis) / _DENSITY_CELL_SIZE_M) + 0.5)
            * _DENSITY_CELL_SIZE_M
            for axis in "xy"
        }
    )
    counter = build_competitor_counter(snapped, approx_competitors_1km=1000)
    return with_competitor_counts(stores, counter).drop("x", "y")


@job
def poi_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each store's station, kindergarten, mart and competitor features to ``poi_features``.

    Stores without valid coordinates are retained with null features.
    """
    stores = read_projected_stores(spark, data_dir, "business_type")
    features = with_proximity_features(
        stores, read_projected_poi(spark, data_dir)
    ).select("id", *PROXIMITY_FEATURES)
    invalid_coord_stores = read_table(spark, data_dir, "stores").filter(
        ~is_in_bounds("lon", "lat").eqNullSafe(True)
    )
    table = features.unionByName(
        invalid_coord_stores.select("id"), allowMissingColumns=True
    )
    return export_parquet(
        table, Output(spark, "poi_feature_table", out_dir).path("poi_features")
    )
