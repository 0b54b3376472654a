"""Tests that block sizes stay bounded under skew and that block searches match brute force."""

import numpy as np
import pytest

from shopspan.operators import block_search
from shopspan.operators.blocks import TILE_COLUMN, SearchSpec, search_tiles


def test_block_sizes_are_bounded_under_skew(spark, no_broadcast):
    def get_block_sizes(probes, targets):
        sizes = {"probes": len(probes), "targets": len(targets)}
        yield {name: np.full(len(probes), size) for name, size in sizes.items()}

    def filter_to_bounding_box(candidates_df):
        return candidates_df.where(
            "x BETWEEN _min_x AND _max_x AND y BETWEEN _min_y AND _max_y"
        )

    # A regular grid, skewed by moving a third of the points to the origin.
    points_df = spark.range(3000).selectExpr(
        "id",
        "double(if(id % 3 = 0, 0, id % 50)) AS x",
        "double(if(id % 3 = 0, 0, id div 50)) AS y",
        f"'' AS {TILE_COLUMN}",
    )
    spec = SearchSpec(get_block_sizes, "probes bigint, targets bigint")
    targets_df = points_df.drop("id").distinct()
    sizes = search_tiles(
        points_df, targets_df, spec, filter_to_bounding_box, most_targets=60
    ).toPandas()
    assert sorted(sizes["id"]) == list(range(3000))
    assert sizes["targets"].between(1, 60).all()
    # Probes are assigned by hash, so block sizes vary around the requested 20 rows.
    assert sizes["probes"].max() <= 40


@pytest.fixture(params=range(3))
def random(request, monkeypatch):
    """Return a seeded RNG and lower the brute-force threshold to force deep bisection."""
    monkeypatch.setattr(block_search, "_DIRECT_PAIRS", 4)
    return np.random.default_rng(request.param)


def _random_positions(rng, count):
    """Generate whole-metre coordinates with many ties, some perturbed by one ULP."""
    coords = 1e6 + rng.integers(0, 25, (2, count))
    return np.where(rng.random((2, count)) < 0.3, np.nextafter(coords, np.inf), coords)


def _squared_distances(probes, targets):
    return ((probes[:2, :, None] - targets[:2, None, :]) ** 2).sum(axis=0)


def test_nearest_neighbour_search_breaks_ties_by_lowest_index(random):
    probes = np.unique(_random_positions(random, 500), axis=1)
    targets = _random_positions(random, 80)
    expected = _squared_distances(probes, targets).argmin(axis=1)
    assert (block_search.find_nearest_indices(probes, targets) == expected).all()


def test_sum_within_radius_filters_by_distance_category_and_day(random):
    def make_points(count):
        categories = random.integers(0, 3, count)
        days = np.sort(random.integers(0, 9, count))
        return np.vstack([_random_positions(random, count), categories, days])

    probes = make_points(400)
    targets = make_points(600)
    weights = random.integers(-2, 5, (2, 600))
    is_match = _squared_distances(probes, targets) <= 5**2
    is_match &= (probes[2, :, None] == targets[2]) & (probes[3, :, None] >= targets[3])
    sums = block_search.sum_within_radius(probes, np.vstack([targets, weights]), 5)
    assert (sums == weights @ is_match.T).all()


def test_spatiotemporal_bisection_finds_nearest_active_target():
    rng = np.random.default_rng(0)
    probes = np.unique(rng.integers(0, [[60], [60], [400]], (3, 3000)), axis=1).astype(
        float
    )
    for durations in ([1, 30], [1, 30, 300, np.inf]):
        x, y, start_day = rng.integers(
            [[0], [0], [-100]], [[200], [200], [300]], (3, 2000)
        )
        end_day = start_day + rng.choice(durations, 2000)
        probe_days = probes[2, :, None]
        distances = np.hypot(probes[0, :, None] - x, probes[1, :, None] - y)
        expected = np.where(
            (start_day <= probe_days) & (probe_days < end_day), distances, np.inf
        ).min(axis=1)
        actual = block_search.nearest_active_distances(
            probes, np.array([x, y, start_day, end_day], float)
        )
        np.testing.assert_allclose(actual, expected)
