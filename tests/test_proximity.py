"""Compare radius counts and nearest neighbours with brute force on skewed point data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from shopspan.operators.nearest import (
    nearest_per_kind,
    with_nearest_active_distance,
    with_nearest_distances,
)
from shopspan.operators.radius import RadiusCounter, RadiusCountSpec
from shopspan.plans.places.surroundings import (
    read_poi_periods,
    with_competitors_at_opening,
)
from shopspan.sources.tables import create_small_df
from tests.brute_force import distances
from tests.support import assert_same_rows, append_rows, run_sql, collect_stage_metrics


def _make_skewed_points(size: int, seed: int) -> pd.DataFrame:
    """Generate whole-metre points with many ties: a third clustered, many coincident, a few outliers."""
    rng = np.random.default_rng(seed)
    spans = rng.choice([60, 1, 150, 9_000], size, p=[0.35, 0.15, 0.47, 0.03])[:, None]
    offsets = rng.integers(0, spans, (size, 2)) * np.where(spans > 60, 20, 2)
    return pd.DataFrame(
        {
            "id": rng.permutation(size),
            "kind": rng.choice(["a", "b", "", None], size, p=[0.7, 0.2, 0.05, 0.05]),
            "x": 949_950.0 + offsets[:, 0],
            "y": 1_949_950.0 + offsets[:, 1],
        }
    )


def _to_spark_df(spark, points: pd.DataFrame):
    return spark.createDataFrame(pa.Table.from_pandas(points))


def _same_kind_mask(probes: pd.DataFrame, targets: pd.DataFrame) -> np.ndarray:
    is_same_kind = probes["kind"].to_numpy()[:, None] == targets["kind"].to_numpy()
    return is_same_kind & targets["kind"].notna().to_numpy()


def _make_radius_counter(spark, targets, spots_per_block):
    specs = {"near": RadiusCountSpec(100), "far": RadiusCountSpec(500)}
    return RadiusCounter(
        _to_spark_df(spark, targets), specs, "kind", spots_per_block=spots_per_block
    )


def _assert_counts(spark, spots_per_block):
    probes = _make_skewed_points(400, seed=1)
    targets = _make_skewed_points(1500, seed=2)
    counts_df = _make_radius_counter(spark, targets, spots_per_block).count(
        _to_spark_df(spark, probes)
    )
    radius_masks = (
        (distances(probes, targets) <= r) & _same_kind_mask(probes, targets)
        for r in (100, 500)
    )
    expected = zip(
        probes["id"].tolist(), *(mask.sum(axis=1).tolist() for mask in radius_masks)
    )
    assert_same_rows(counts_df.select("id", "near", "far"), expected)


@pytest.mark.parametrize("spots_per_block", [8, 512, 5000])
def test_radius_counts(spark, spots_per_block):
    _assert_counts(spark, spots_per_block)


def test_radius_counts_without_broadcast(spark, no_broadcast):
    _assert_counts(spark, spots_per_block=60)


@pytest.mark.parametrize("spots_per_block", [60, 5000])
def test_count_per_kind_includes_zero_counts(spark, spots_per_block):
    probes = _make_skewed_points(400, seed=3).drop(columns="kind")
    targets = _make_skewed_points(1500, seed=2)
    expected = []
    for kind, group in targets.groupby("kind"):
        counts = (
            (distances(probes, group) <= r).sum(axis=1).tolist() for r in (100, 500)
        )
        expected += zip(probes["id"].tolist(), [kind] * len(probes), *counts)
    counts_df = _make_radius_counter(spark, targets, spots_per_block).count_per_kind(
        _to_spark_df(spark, probes)
    )
    assert_same_rows(counts_df.select("id", "kind", "near", "far"), expected)


def test_counts_zero_and_large_radii_without_kind_column(spark):
    points = _make_skewed_points(600, seed=3)
    radii = {"here": 0, "region": 30_000}
    specs = {name: RadiusCountSpec(radius_m) for name, radius_m in radii.items()}
    counts_df = RadiusCounter(_to_spark_df(spark, points), specs).count(
        _to_spark_df(spark, points)
    )
    expected = (
        (distances(points, points) <= r).sum(axis=1).tolist() for r in radii.values()
    )
    assert_same_rows(
        counts_df.select("id", *radii), zip(points["id"].tolist(), *expected)
    )


def test_counts_competitors_at_opening_in_dense_area(spark):
    stores = _make_skewed_points(2500, seed=4)
    rng = np.random.default_rng(4)
    open_days = rng.integers(0, 900, len(stores))
    close_days = np.where(
        rng.random(len(stores)) < 0.3,
        np.inf,
        open_days + rng.integers(-3, 40, len(stores)),
    )

    def to_dates(days):
        return [
            date(2020, 1, 1) + timedelta(int(d)) if np.isfinite(d) else None
            for d in days
        ]

    dated_stores = stores.assign(
        business_type=stores["kind"],
        open_date=to_dates(open_days),
        close_date=to_dates(close_days),
    )
    is_competitor = _same_kind_mask(stores, stores) & (distances(stores, stores) <= 500)
    is_prior_competitor = is_competitor & (open_days <= open_days[:, None])
    np.fill_diagonal(is_prior_competitor, False)
    num_active = (is_prior_competitor & (close_days > open_days[:, None])).sum(axis=1)
    expected = zip(
        stores["id"].tolist(),
        num_active.tolist(),
        (is_prior_competitor.sum(axis=1) - num_active).tolist(),
    )
    counts_df = with_competitors_at_opening(_to_spark_df(spark, dated_stores))
    assert_same_rows(counts_df.select("id", "trading", "closed_before"), expected)


def _assert_nearest(spark, probes, targets, targets_per_block):
    expected = []
    for kind, group in targets.sort_values("id").groupby("kind"):
        distances_m = distances(probes, group)
        nearest_ids = group["id"].to_numpy()[distances_m.argmin(axis=1)]
        expected += zip(
            probes["id"].tolist(),
            [kind] * len(probes),
            nearest_ids.tolist(),
            distances_m.min(axis=1).tolist(),
        )
    input_dfs = _to_spark_df(spark, probes), _to_spark_df(spark, targets)
    nearest_df = nearest_per_kind(*input_dfs, "kind", targets_per_block)
    assert_same_rows(
        nearest_df.select("id", "kind", "target_id", "distance_m"), expected
    )


@pytest.mark.parametrize("targets_per_block", [24, 5000])
def test_nearest_with_ties_and_outliers(spark, targets_per_block):
    _assert_nearest(
        spark,
        _make_skewed_points(400, seed=5).drop(columns="kind"),
        _make_skewed_points(1500, seed=6),
        targets_per_block,
    )


def test_nearest_without_broadcast(spark, no_broadcast):
    _assert_nearest(
        spark,
        _make_skewed_points(200, seed=7).drop(columns="kind"),
        _make_skewed_points(300, seed=8),
        128,
    )


def test_tiling_replicates_only_targets_near_boundaries(spark):
    def make_uniform_points(size):
        x, y = np.random.default_rng(size).uniform(1e6, 1.02e6, (2, size))
        return pd.DataFrame({"id": range(size), "x": x, "y": y})

    probes = make_uniform_points(1000)
    targets = make_uniform_points(20_000).assign(kind="a")
    stages = collect_stage_metrics(
        spark, lambda: _assert_nearest(spark, probes, targets, 10_000)
    )
    assert max(stage.shuffleWriteRecords() for stage in stages) < 2 * len(targets)


def test_tiled_nearest_handles_duplicates_null_kinds_and_null_coordinates(spark):
    probes = [(1, 0.0, 0.0), (1, 0.0, 0.0), (None, 900.0, 400.0), (2, None, None)]
    targets = [
        (7, "a", 3.0, 4.0),
        (7, "a", 900.0, 410.0),
        (8, "a", 4.0, 3.0),
        (9, "", 0.0, 400.0),
    ]
    targets += [(5, None, 0.0, 0.0), (6, "a", None, None), (4, "b", None, None)]
    probes = create_small_df(spark, probes, "id bigint, x double, y double")
    targets = create_small_df(
        spark, targets, "id bigint, kind string, x double, y double"
    )
    assert_same_rows(
        nearest_per_kind(probes, targets, "kind", 3).drop("x", "y"),
        [(1, "a", 7, 5.0), (1, "", 9, 400.0)] * 2
        + [(None, "a", 7, 10.0), (None, "", 9, 900.0)],
    )
    assert nearest_per_kind(probes.where("x IS NULL"), targets, "kind", 3).count() == 0


def test_nearest_when_equidistant_targets_exceed_block_size(spark):
    circle_points = [
        (x, y)
        for x in range(-65, 66)
        for y in range(-65, 66)
        if x * x + y * y == 65 * 65
    ]
    targets = (pd.DataFrame(circle_points, columns=["x", "y"]) + 1e6).assign(
        kind="a", id=range(len(circle_points))
    )
    _assert_nearest(
        spark, pd.DataFrame({"id": [1], "x": [1e6], "y": [1e6]}), targets, 4
    )


def test_nearest_without_probes_or_targets(spark):
    points_df = _to_spark_df(spark, _make_skewed_points(300, seed=9))
    probes_df = points_df.drop("kind")
    assert nearest_per_kind(probes_df.limit(0), points_df, "kind").isEmpty()
    assert nearest_per_kind(probes_df, points_df.limit(0), "kind").isEmpty()


def test_distance_is_null_for_kind_without_targets(spark):
    probes = _make_skewed_points(100, seed=10).drop(columns="kind")
    targets = _make_skewed_points(300, seed=11)
    input_dfs = _to_spark_df(spark, probes), _to_spark_df(spark, targets)
    nearest_df = with_nearest_distances(*input_dfs, "kind", {"to_b": "b", "to_c": "c"})
    distances_to_b = distances(probes, targets[targets["kind"] == "b"]).min(axis=1)
    expected = zip(probes["id"].tolist(), distances_to_b.tolist(), [None] * len(probes))
    assert_same_rows(nearest_df.select("id", "to_b", "to_c"), expected)


def test_density_estimate_is_bounded_by_exact_counts(result, data_dir):
    stores = run_sql(
        data_dir, "SELECT id, business_type AS kind, x, y FROM @placed(stores)"
    ).to_pandas()
    estimates = result("approx_competitor_density").set_index("id")[
        "approx_competitors_1km"
    ]
    is_competitor = _same_kind_mask(stores, stores) & ~np.eye(len(stores), dtype=bool)
    lower, upper = (
        (is_competitor & (distances(stores, stores) <= r)).sum(axis=1)
        for r in (900, 1100)
    )
    assert len(estimates) == len(stores)
    assert estimates[stores["id"]].between(lower, upper).all()


def _offsets_to_dates(days: np.ndarray) -> list[date | None]:
    start = date(2018, 1, 1)
    return [
        start + timedelta(day) if np.isfinite(day) else None for day in days.tolist()
    ]


@pytest.mark.parametrize("targets_per_block", [300, 5000])
def test_nearest_active_distance_matches_brute_force(spark, targets_per_block):
    probes = _make_skewed_points(600, seed=1)
    targets = _make_skewed_points(1500, seed=2)
    rng = np.random.default_rng(0)
    probe_days = rng.integers(-200, 1500, (600, 1))
    open_days = rng.integers(0, 1400, 1500)
    close_days = open_days + rng.choice([-5, 0, 1, 200, 900, np.inf], 1500)
    probes["day"] = _offsets_to_dates(probe_days.ravel())
    targets["open_date"], targets["close_date"] = _offsets_to_dates(
        open_days
    ), _offsets_to_dates(close_days)
    nearest_df = with_nearest_active_distance(
        _to_spark_df(spark, probes),
        _to_spark_df(spark, targets),
        "day",
        "metres",
        targets_per_block,
    )
    distances_m = np.where(
        (open_days <= probe_days) & (probe_days < close_days),
        distances(probes, targets),
        np.inf,
    )
    expected = [
        value if np.isfinite(value) else None
        for value in distances_m.min(axis=1).tolist()
    ]
    assert_same_rows(
        nearest_df.select("id", "metres"), zip(probes["id"].tolist(), expected)
    )


@pytest.mark.parametrize("targets_per_block", [1, 5000])
def test_active_period_includes_open_date_and_excludes_close_date(
    spark, targets_per_block
):
    periods = [
        (3.0, 4.0, date(2019, 12, 31), date(2021, 1, 1)),
        (30.0, 40.0, None, date(2022, 1, 1)),
    ]
    expected = [
        (date(2019, 12, 30), 50.0),
        (date(2019, 12, 31), 5.0),
        (date(2020, 12, 31), 5.0),
        (date(2021, 1, 1), 50.0),
        (date(2022, 1, 1), None),
        (None, None),
    ]
    probes_df = create_small_df(spark, [(day,) for day, _ in expected], "day date")
    periods = create_small_df(
        spark, periods, "x double, y double, open_date date, close_date date"
    )
    nearest_df = with_nearest_active_distance(
        probes_df.selectExpr("day", "0D AS x", "0D AS y"),
        periods,
        "day",
        "metres",
        targets_per_block,
    )
    assert_same_rows(nearest_df.select("day", "metres"), expected)


def test_poi_without_dates_is_always_active(spark, tmp_path):
    def read_periods():
        return read_poi_periods(spark, str(tmp_path)).select(
            "id", "open_date", "close_date"
        )

    append_rows(
        tmp_path,
        "poi",
        [{"id": poi_id, "lon": 127.0, "lat": 37.5} for poi_id in (1, 2)],
    )
    assert_same_rows(read_periods(), [(1, None, None), (2, None, None)])
    open_date = date(2020, 5, 1)
    append_rows(
        tmp_path,
        "poi_dates",
        [{"poi_id": poi_id, "open_date": open_date} for poi_id in (2, 2, 3)],
    )
    assert_same_rows(read_periods(), [(1, None, None), (2, open_date, None)])
