"""Compare point-in-polygon results with brute force, on a lattice with many points exactly on boundaries."""

import math

import pytest

from shopspan.operators.polygons import (
    DISTRICT_GRIDS_KEY,
    DistrictIndex,
    perimeter,
    project_shapes,
)
from shopspan.operators.projection import with_lon_lat, with_xy
from shopspan.sources.tables import SCHEMAS, create_small_df
from tests.brute_force import is_inside
from tests.support import assert_same_rows

WEST, SOUTH = 950_000, 1_950_000


def _make_box(x1, y1, x2, y2):
    return [(x1, y1), (x2, y1), (x2, y2), (x1, y2)]


def _make_star_polygon(num_spikes):
    angles = [math.pi * i / num_spikes for i in range(2 * num_spikes)]
    return [
        (
            int(300 + (120, 290)[i % 2] * math.cos(a)),
            int(300 + (120, 290)[i % 2] * math.sin(a)),
        )
        for i, a in enumerate(angles)
    ]


SHAPES = {
    "closed square": [_make_box(0, 0, 200, 200) + [(0, 0)]],
    "neighbour, clockwise": [_make_box(200, 0, 400, 200)[::-1]],
    "hole and islands": [
        _make_box(60, 360, 240, 540),
        _make_box(0, 300, 300, 600),
        _make_box(100, 400, 160, 460),
        _make_box(500, 500, 560, 600),
    ],
    "diamond": [[(500, 0), (600, 100), (500, 200), (400, 100)]],
    "notched": [[(300, 200), (600, 200), (600, 400), (460, 300), (300, 400)]],
    "star over the others": [_make_star_polygon(150)],
    "province": [_make_box(-200_000, -300_000, 100, 100_000)],
    "line": [[(0, 0), (600, 600)]],
}


def _districts(spark, shapes, epsg=None):
    rows = [
        (
            name,
            epsg,
            [[{"x": WEST + x, "y": SOUTH + y} for x, y in ring] for ring in rings],
        )
        for name, rings in shapes.items()
    ]
    return create_small_df(spark, rows, SCHEMAS["districts"])


def _assert_matches_brute_force(spark):
    lattice = [(x, y) for x in range(-20, 640, 20) for y in range(-20, 640, 20)]
    lattice += [(150, 150)] * 600
    points = [(float(WEST + x), float(SOUTH + y)) for x, y in lattice] + [(None, None)]
    expected = [(None, None, None)]
    for (x, y), point in zip(lattice, points):
        names = [name for name, rings in SHAPES.items() if is_inside(x, y, rings)]
        expected += [(*point, name) for name in names or [None]]
    index = DistrictIndex(_districts(spark, SHAPES))
    assert_same_rows(
        index.assign(create_small_df(spark, points, "x double, y double")), expected
    )


def test_assign_handles_holes_islands_overlaps_and_boundaries(spark):
    _assert_matches_brute_force(spark)


def test_assign_matches_brute_force_without_broadcast(spark, no_broadcast):
    _assert_matches_brute_force(spark)


def test_drops_districts_with_invalid_geometry(spark):
    ring = [{"x": WEST + x, "y": SOUTH + y} for x, y in _make_box(0, 0, 10, 10)]
    rows = [
        ("fine", 5179, [ring]),
        ("null rings", 5179, None),
        ("no rings", 5179, []),
        ("null ring", 5179, [ring, None]),
        ("empty ring", 5179, [ring, []]),
        ("null vertex", 5179, [[*ring, None]]),
        ("half a vertex", 5179, [[*ring, {"x": WEST, "y": None}]]),
        ("unplaced vertex", 5179, [[*ring, {"x": 0, "y": 0}]]),
        ("unknown system", 3857, [ring]),
        ("metres as degrees", 4326, [ring]),
    ]
    shapes_df = project_shapes(create_small_df(spark, rows, SCHEMAS["districts"]))
    assert shapes_df.select("bas_id", perimeter()).collect() == [
        ("fine", pytest.approx(40))
    ]


def test_empty_index_assigns_null_district(spark):
    point_df = create_small_df(spark, [(950_000.0, 1_950_000.0)], "x double, y double")
    assigned_df = DistrictIndex(_districts(spark, {})).assign(point_df)
    assert [row.bas_id for row in assigned_df.collect()] == [None]


@pytest.mark.parametrize("epsg", [5174, 5181])
def test_additional_crs_is_projected_only_when_enabled_in_session_config(spark, epsg):
    session = spark.newSession()
    vertex = {"x": 198_000.0, "y": 451_000.0}
    districts_df = create_small_df(
        session, [("01", epsg, [[vertex]])], SCHEMAS["districts"]
    )
    assert project_shapes(districts_df).isEmpty()
    session.conf.set(DISTRICT_GRIDS_KEY, "5174, 5181")
    vertex_df = create_small_df(
        session, [tuple(vertex.values())], "east double, north double"
    )
    expected_df = with_xy(with_lon_lat(vertex_df, "east", "north", epsg)).select(
        "x", "y"
    )
    assert_same_rows(project_shapes(districts_df).select("min_x", "min_y"), expected_df)
    session.conf.set(DISTRICT_GRIDS_KEY, "3857")
    with pytest.raises(ValueError, match="may list"):
        project_shapes(districts_df)
