"""Tests for polygon-cell intersection areas, checked by clipping each ring to each cell."""

from collections import Counter
from datetime import date
from itertools import product

import numpy as np
import pytest

from shopspan.operators import clipping
from shopspan.operators.clipping import band_areas, clip_districts_to_cells
from shopspan.plans.economy.population import district_living_pop
from shopspan.sources.tables import SCHEMAS, create_small_df
from tests.support import assert_same_rows, append_rows, run_sql

# A grid cell in the supported area. Test polygons use its south-west corner as their origin.
COLUMN, ROW = 3_800, 7_800


def _offset_rings(*rings):
    return [
        [{"x": x + 250.0 * COLUMN, "y": y + 250.0 * ROW} for x, y in ring]
        for ring in rings
    ]


def _square(west, south, size):
    return [
        (west, south),
        (west + size, south),
        (west + size, south + size),
        (west, south + size),
    ]


def _clipped_area(ring, cell_x, cell_y):
    """Return the area of a simple ring within a cell, using Sutherland-Hodgman clipping."""
    points = list(np.array(ring) - (250 * cell_x, 250 * cell_y))
    for axis, sign, boundary in ((0, 1, 0), (0, -1, 250), (1, 1, 0), (1, -1, 250)):
        clipped = []
        for start, end in zip(points, points[1:] + points[:1]):
            a, b = sign * (start[axis] - boundary), sign * (end[axis] - boundary)
            clipped += [start] if a >= 0 else []
            clipped += [start + (end - start) * a / (a - b)] if a * b < 0 else []
        points = clipped
    return (
        abs(
            sum(
                a[0] * b[1] - a[1] * b[0]
                for a, b in zip(points, points[1:] + points[:1])
            )
        )
        / 2
    )


def _make_star_polygon(rng, centre, radii, num_vertices):
    angles = np.linspace(0, 2 * np.pi, num_vertices, endpoint=False)[
        :: rng.choice([1, -1])
    ]
    offsets = rng.uniform(*radii, num_vertices) * [np.cos(angles), np.sin(angles)]
    return (centre + offsets.T).tolist()


def test_clips_polygons_with_holes_and_islands_in_any_winding_order(spark):
    rng, districts, expected = np.random.default_rng(0), [], Counter()
    for district_id, num_vertices in enumerate([8, 9, 30, 30, 400]):
        centre = rng.uniform(0, 250, 2)
        rings = [
            _make_star_polygon(rng, centre, radii, num_vertices)
            for radii in ((300, 700), (90, 200), (9, 60))
        ]
        rings.append(_make_star_polygon(rng, centre + 900, (20, 200), num_vertices))
        districts.append(
            (
                str(district_id),
                None,
                _offset_rings(*(rings[i] for i in rng.permutation(4))),
            )
        )
        for (ring, sign), x, y in product(
            zip(rings, (1, -1, 1, 1)), range(-3, 6), range(-3, 6)
        ):
            expected[str(district_id), COLUMN + x, ROW + y] += sign * _clipped_area(
                ring, x, y
            )
    intersections = clip_districts_to_cells(
        create_small_df(spark, districts, SCHEMAS["districts"])
    ).collect()
    expected = {cell: area for cell, area in expected.items() if area > 1e-8}
    assert {row[:3]: row.part_m2 for row in intersections} == pytest.approx(
        expected, abs=1e-5
    )


@pytest.mark.parametrize("sides_at_once", [10, 10**6])
def test_self_intersecting_rings_follow_even_odd_rule(monkeypatch, sides_at_once):
    monkeypatch.setattr(clipping, "_SIDES_AT_ONCE", sides_at_once)
    rng = np.random.default_rng(0)
    scanlines = np.arange(0.0025, 250, 0.005)[:, None]
    for _ in range(10):
        points = rng.uniform([0, -100], [750, 350], (12, 2))
        edges = [
            sorted(edge, key=lambda p: p[1])
            for edge in zip(points, np.roll(points, 1, 0))
        ]
        x1, y1, x2, y2 = edges = np.reshape(edges, (-1, 4)).T
        crossings = x1 + (scanlines - y1) / (y2 - y1) * (x2 - x1)
        crossings = np.sort(np.where((y1 < scanlines) & (scanlines < y2), crossings, 0))
        interior_lengths = [
            np.diff(crossings.clip(west, west + 250))[:, ::2].sum()
            for west in (0, 250, 500)
        ]
        assert band_areas(edges) == pytest.approx(
            np.multiply(interior_lengths, 0.005), abs=0.05
        )


def test_district_population_matches_hand_computed_values(
    spark, tmp_path, no_broadcast
):
    two_cell_ring = [(0, 0), (500, 0), (500, 250), (0, 250), (0, 0)]
    shapes = {
        "two cells, with a hole": _offset_rings(two_cell_ring, _square(0, 0, 125)),
        "overlapping bow tie": _offset_rings([(0, 0), (250, 250), (250, 0), (0, 250)]),
        "the same ring twice": _offset_rings(_square(10, 10, 99), _square(10, 10, 99)),
        "a point": _offset_rings([(5, 5)]),
        "no shape": [[]],
    }
    append_rows(
        tmp_path,
        "districts",
        [{"bas_id": key, "rings": rings} for key, rings in shapes.items()],
    )
    readings = [("20240101", 0, "70"), ("2024-01-01", 0, "90"), ("20240101", 1, "*")]
    readings = [
        {"ymd": day, "cell_x": COLUMN + x_offset, "cell_y": ROW, "spop": population}
        for day, x_offset, population in [*readings, ("20240102", 9, "*")]
    ]
    expected = []
    for name, area, covered_area in zip(
        shapes, (109_375, 31_250, 0, 0), (46_875, 31_250, 0, 0)
    ):
        expected += [
            (
                name,
                date(2024, 1, 1),
                float(area),
                float(covered_area),
                80 * covered_area / 62_500,
            )
        ]
        expected += [(name, date(2024, 1, 2), float(area), 0.0, 0.0)]
    assert_same_rows(
        district_living_pop(spark, append_rows(tmp_path, "living_pop", readings)),
        expected,
    )


def test_clipped_areas_sum_to_sample_district_areas(result, data_dir):
    rings = """
        SELECT bas_id, abs(sum((x1 + x2 - 1.9e6) * (y2 - y1))) / 2 AS area
        FROM @district_edges GROUP BY bas_id, ring_no"""
    rings = run_sql(data_dir, rings).to_pandas().groupby("bas_id")["area"]
    district_pop = result("district_living_pop")
    assert (
        len(district_pop)
        == rings.ngroups * result("living_pop_daily")["pop_date"].nunique()
    )
    assert (
        district_pop["covered_m2"] <= district_pop["area_m2"] + 1e-6
    ).all() and district_pop["population"].sum() > 0
    actual = district_pop.groupby("bas_id")["area_m2"].first()
    for bas_id, areas in rings:
        signed_sums = np.array(list(product((1, -1), repeat=len(areas)))) @ areas
        assert np.abs(signed_sums - actual[bas_id]).min() < 0.01


def test_district_population_matches_reference_sql(result, data_dir):
    """The reference SQL uses its own projection formulas, which shift vertices by under 1 micrometre."""
    metric_cols = ["area_m2", "covered_m2", "population"]
    sql = "FROM @area_weighted_population JOIN (SELECT bas_id, epsg FROM districts) USING (bas_id)"
    actual, expected = (
        df.set_index(["bas_id", "pop_date"]).sort_index()
        for df in (result("district_living_pop"), run_sql(data_dir, sql).to_pandas())
    )
    assert actual.index.equals(expected.index)
    abs_errors = (actual[metric_cols] - expected[metric_cols]).abs().to_numpy()
    assert (
        abs_errors.max() < 1e-3
        and abs_errors[expected["epsg"].fillna(5179) == 5179].max() < 1e-6
    )
