"""Reproject store coordinates to a common CRS and diagnose invalid or out-of-bounds points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.functions.text import parse_number
from shopspan.jobs import job
from shopspan.operators import crs
from shopspan.operators.polygons import project_shapes
from shopspan.operators.projection import (
    infer_epsg,
    reproject_to_wgs84,
    with_lon_lat,
    with_xy,
)
from shopspan.plans.collection.stores import read_stores
from shopspan.sources.tables import read_repartitioned

HAS_COORDINATES = "lon IS NOT NULL AND lat IS NOT NULL"

# Bounding box of the capital region, in degrees.
_IN_EXPECTED_REGION = "lon > 126 AND lon < 128 AND lat > 36 AND lat < 38"
_AXIS_ORDERS = ("xy", "yx")


def project_stores(stores: DataFrame) -> DataFrame:
    """Replace ``lon``, ``lat`` with ``source_epsg`` and EPSG:5179 ``x``, ``y``, null if invalid."""
    with_epsg = stores.withColumn("source_epsg", infer_epsg("lat"))
    return with_xy(reproject_to_wgs84(with_epsg, F.col("source_epsg"))).drop(
        "lon", "lat"
    )


def project_stores_with_coordinates(stores: DataFrame) -> DataFrame:
    """Apply ``project_stores`` to the stores with non-null coordinates."""
    return project_stores(stores.filter(HAS_COORDINATES))


def score_crs_candidates(points: DataFrame) -> DataFrame:
    """Count the ``x``, ``y`` points in the expected region per candidate CRS and axis order."""
    candidates = points.selectExpr(
        "stack(2, 'xy', x, y, 'yx', y, x) AS (axis_order, east, north)"
    )
    for epsg in crs.GRIDS:
        reprojected = with_lon_lat(candidates, "east", "north", epsg)
        candidates = reprojected.withColumn(f"hit_{epsg}", F.expr(_IN_EXPECTED_REGION))
    counts_sql = ", ".join(
        f"({epsg}, '{order}', count_if(axis_order = '{order}'),"
        f" count_if(axis_order = '{order}' AND hit_{epsg}))"
        for epsg in crs.GRIDS
        for order in _AXIS_ORDERS
    )
    return (
        candidates.selectExpr(f"array({counts_sql}) AS tallies")
        .selectExpr("inline(tallies) AS (epsg, axis_order, points, hits)")
        .withColumn("hit_share", F.try_divide("hits", "points"))
    )


@job
def projected_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred source CRS and EPSG:5179 point for each store with coordinates."""
    stores = project_stores_with_coordinates(read_stores(spark, data_dir))
    return stores.select("origin", "row_no", "source_epsg", "x", "y")


@job
def crs_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each CRS and axis order by the projected ledger points in the expected region."""
    permits = read_repartitioned(spark, data_dir, "permits")
    points = permits.select(parse_number("x").alias("x"), parse_number("y").alias("y"))
    return score_crs_candidates(points.dropna().filter(infer_epsg("y") != crs.DEGREES))


@job
def layer_bounds_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stores inside and outside the district layer's bounding box, per source and CRS."""
    bound_exprs = [
        f"{agg}({agg}_{axis}) AS {agg}_{axis}"
        for agg in ("min", "max")
        for axis in "xy"
    ]
    bbox = (
        project_shapes(read_repartitioned(spark, data_dir, "districts"))
        .selectExpr(*bound_exprs)
        .first()
    )
    bounds = {
        name: F.lit(value).cast("double") for name, value in bbox.asDict().items()
    }
    in_x, in_y = (
        F.col(a).between(bounds[f"min_{a}"], bounds[f"max_{a}"]) for a in "xy"
    )
    inside_count = F.count_if(in_x & in_y)
    return (
        projected_stores(spark, data_dir)
        .groupBy("origin", "source_epsg")
        .agg(
            F.count("*").alias("points"),
            inside_count.alias("inside_bounds"),
            (F.count("x") - inside_count).alias("outside_bounds"),
            F.count_if(F.col("x").isNull()).alias("unplaced"),
        )
        .withColumns(bounds)
    )
