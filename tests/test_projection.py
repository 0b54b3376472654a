"""Check coordinate conversion against control points and an independent numerical method."""

import cmath
import math

import pytest
from pyspark.sql import functions as F

from shopspan.operators import crs
from shopspan.operators.projection import with_lon_lat, with_xy
from shopspan.plans.geography.coordinates import project_stores
from shopspan.sources.tables import create_small_df
from tests.support import physical_plan

SUPPORTED_POINTS = [
    (lon, lat) for lon in (122.0, 126.9, 127.5, 135.0) for lat in (28.0, 37.5, 41.0)
]


def _project_by_integration(lon: float, lat: float) -> tuple[float, float]:
    """Compute Transverse Mercator coordinates by integrating the meridian arc to a complex latitude."""
    e = crs.GRS80.eccentricity
    a = crs.GRS80.semi_major
    num_steps = 400

    def isometric_latitude(degrees: float) -> float:
        sine = math.sin(math.radians(degrees))
        return math.atanh(sine) - e * math.atanh(e * sine)

    def parallel_radius(psi: complex) -> complex:
        sine = cmath.tanh(psi)
        for _ in range(12):
            sine = cmath.tanh(psi + e * cmath.atanh(e * sine))
        return a * cmath.sqrt((1 - sine**2) / (1 - (e * sine) ** 2))

    start = isometric_latitude(38)
    step = (
        complex(isometric_latitude(lat), math.radians(lon - 127.5)) - start
    ) / num_steps
    weights = [1, *[4, 2] * (num_steps // 2 - 1), 4, 1]
    arc = (
        sum(w * parallel_radius(start + i * step) for i, w in enumerate(weights))
        * step
        / 3
    )
    return 1e6 + 0.9996 * arc.imag, 2e6 + 0.9996 * arc.real


def test_projection_matches_numerical_integration_across_supported_area(spark):
    for row in with_xy(
        create_small_df(spark, SUPPORTED_POINTS, "lon double, lat double")
    ).collect():
        assert (row.x, row.y) == pytest.approx(
            _project_by_integration(row.lon, row.lat), abs=1e-5
        )


def test_projection_round_trip(spark):
    projected_df = with_xy(
        create_small_df(spark, SUPPORTED_POINTS, "lon double, lat double")
    )
    for row in with_lon_lat(
        projected_df, "x", "y", crs.UNIFIED, ("east", "north")
    ).collect():
        assert (row.east, row.north) == pytest.approx((row.lon, row.lat), abs=1e-10)


def test_same_location_in_either_crs_projects_within_one_metre(spark):
    stores_df = create_small_df(
        spark, [(126.98004, 37.56049), (198422.31, 450912.34)], "lon double, lat double"
    )
    from_degrees, from_metres = project_stores(stores_df).collect()
    assert tuple(from_degrees) == pytest.approx(
        (4326, 954077.634, 1951364.303), abs=0.002
    )
    assert tuple(from_metres) == pytest.approx(
        (2097, 954077.794, 1951363.884), abs=0.002
    )


def test_invalid_points_are_kept_with_null_coordinates(spark):
    wrapped_northing = 450_912.34 + 40_003_423
    points = [
        (0.0, 0.0),
        (37.5, 127.0),
        (135.001, 37.0),
        (954077.0, 1951364.0),
        (1e300, 1e300),
    ]
    points += [
        (198422.31, wrapped_northing),
        (math.nan, 37.0),
        (127.0, None),
        (198422.0, 37.5),
    ]
    projected_df = project_stores(
        create_small_df(spark, points, "lon double, lat double")
    )
    assert [(row.x, row.y) for row in projected_df.collect()] == [(None, None)] * len(
        points
    )


def test_filter_on_projected_columns_keeps_plan_size_bounded(spark):
    points_df = spark.range(10).selectExpr("198000D + id AS lon", "450000D AS lat")
    filtered_df = project_stores(points_df).filter(F.col("x") + F.col("y") > 0)
    assert len(physical_plan(filtered_df)) < 20_000
    assert filtered_df.count() == 10
