"""Tests for circle-cell intersection areas and population allocation among competitors."""

import math

import numpy as np
import pytest

from shopspan.operators.catchments import intersect_circles_with_cells, with_catchments
from shopspan.sources.tables import create_small_df
from tests.support import physical_plan

SHOPS_SCHEMA = "id long, kind string, x double, y double"
CELLS_SCHEMA = "cell_x int, cell_y int, mean_pop double"


def _integrate_overlap_area(x, y, radius_m, cell_x, cell_y, num_strips=20_000):
    west = max(250 * cell_x, x - radius_m)
    east = min(250 * cell_x + 250, x + radius_m)
    midpoints = west + (np.arange(num_strips) + 0.5) * (east - west) / num_strips
    half_chords = np.sqrt(radius_m**2 - (midpoints - x) ** 2)
    heights = np.minimum(y + half_chords, 250 * cell_y + 250) - np.maximum(
        y - half_chords, 250 * cell_y
    )
    return heights.clip(min=0).mean() * (east - west)


@pytest.mark.parametrize("metres", [40.0, 500.0, 777.0])
def test_intersections_match_numerical_integration_and_sum_to_circle_area(
    spark, metres
):
    centres = [
        (0.0, 0.0),
        (125.0, 125.0),
        (250.0, 17.5),
        (-313.7, 249.999),
        (954_077.6, 1_951e3),
    ]
    points_df = create_small_df(spark, centres, "x double, y double")
    intersections = (
        intersect_circles_with_cells(points_df, metres).toArrow().to_pandas()
    )
    for x, y, *cell, area in intersections.itertuples(index=False):
        assert area == pytest.approx(
            _integrate_overlap_area(x, y, metres, *cell), abs=0.05
        )
    totals = intersections.groupby(["x", "y"])["part_m2"].sum()
    assert totals.tolist() == pytest.approx(
        [math.pi * metres**2] * len(centres), rel=1e-12
    )


def test_colocated_shops_split_population_only_within_their_type(spark, no_broadcast):
    grid = [(x, y, 100.0) for x in range(-4, 4) for y in range(-4, 4)]
    cells_df = create_small_df(
        spark, [*grid, (40, 0, None), (39, 0, 625.0)], CELLS_SCHEMA
    )
    colocated_cafes = [(shop_id, "cafe", 0.0, 0.0) for shop_id in range(3, 1_003)]
    other_shops = [
        (0, "bar", 0.0, 0.0),
        (1, "cafe", 10_000.0, 125.0),
        (2, "cafe", 50_000.0, 0.0),
    ]
    result_df = with_catchments(
        create_small_df(spark, other_shops + colocated_cafes, SHOPS_SCHEMA),
        cells_df,
        "kind",
        100.0,
    )
    assert "Python" not in physical_plan(result_df)
    bar, half_covered, uncovered, *cafes = (
        row[4:] for row in sorted(result_df.collect())
    )
    catchment_population = 100 * math.pi * 100**2 / 250**2
    assert bar == pytest.approx((1, catchment_population, catchment_population))
    assert half_covered == pytest.approx((0.5, 50 * math.pi, 50 * math.pi))
    assert uncovered == (0, 0, 0)
    assert len(cafes) == 1_000 and len(set(cafes)) == 1
    assert cafes[0] == pytest.approx((1, catchment_population, 4 * 100 / 1_000))


def test_allocated_population_per_type_does_not_exceed_city_total(result):
    shops = result("store_catchments")
    daily_population = result("living_pop_daily")
    city_total = daily_population.loc[
        daily_population["pop_date"].astype(str) == "2024-01-01", "mean_pop"
    ].sum()
    assert (shops["own_population"] <= shops["population"] + 1e-6).all()
    totals_by_type = shops.groupby("business_type")["own_population"].sum()
    assert city_total / 2 < totals_by_type.max() <= city_total + 1e-6


def test_rejects_zero_radius(spark):
    with pytest.raises(ValueError):
        intersect_circles_with_cells(create_small_df(spark, [], SHOPS_SCHEMA), 0)
