"""Test bounding-box reads and aggregations against naive filters and joins."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopspan.functions.zorder import BoundingBox, key_ranges, with_zorder_key
from shopspan.operators import box_summaries
from shopspan.operators.box_summaries import summarise_boxes
from shopspan.operators.projection import is_in_bounds
from shopspan.plans.geography.markers import map_markers, read_markers
from shopspan.sources.area_tables import read_bounding_box, write_by_area
from shopspan.sources.tables import create_small_df
from tests.support import assert_same_rows, collect_stage_metrics

IN_VIEWPORT_CONDITION = "lon BETWEEN west AND east AND lat BETWEEN south AND north"


def _make_skewed_points(spark, count, cluster_spread_degrees=0.002):
    """Generate points split equally between one location, a cluster around it, and a whole city."""
    spread_expr = (
        f"element_at(array(0D, {cluster_spread_degrees}D, 0.2D), int(id % 3) + 1)"
    )
    return spark.range(count).selectExpr(
        "id",
        "if(id % 5 = 0, 'poi', 'stores') AS layer",
        "nullif(string(id % 4), '0') AS kind",
        f"127 + {spread_expr} * hash(id) / 2147483648 AS lon",
        f"37.5 + {spread_expr} * hash(-id, 1) / 2147483648 AS lat",
    )


def _boxes(spark, boxes):
    return create_small_df(
        spark, boxes, ", ".join(f"{side} double" for side in BoundingBox._fields)
    )


def test_key_ranges_cover_box_with_few_false_positives(spark):
    points_df = with_zorder_key(
        _make_skewed_points(spark, 60_000, 0.1), "key", F.expr("id % 3 > 0")
    )
    points_df, rng = points_df.dropna(subset="key").toPandas(), np.random.default_rng(0)
    for corner in rng.uniform([126.9, 37.4], [127, 37.5], (30, 2)):
        box = BoundingBox(*corner, *corner + rng.uniform(0.03, 0.1, 2))
        in_box = points_df["lon"].between(*box[::2]) & points_df["lat"].between(
            *box[1::2]
        )
        range_matches = sum(
            points_df["key"].between(*key_range) for key_range in key_ranges(box)
        )
        assert (
            (range_matches >= in_box).all()
            and range_matches.max() == 1
            and range_matches.sum() < 2.5 * in_box.sum()
        )


def test_bounding_box_read_matches_naive_filter_and_scans_few_rows(spark, tmp_path):
    edge_cases = [
        (122, 28),
        (135, 41),
        (135.1, 41),
        (None, 37.5),
        (math.nan, 0),
        (37.5, 127),
    ]
    edge_cases = [(-i, *point) for i, point in enumerate(edge_cases, 1)]
    edge_cases = create_small_df(spark, edge_cases, "id long, lon double, lat double")
    points_df = _make_skewed_points(spark, 300_000).unionByName(
        edge_cases, allowMissingColumns=True
    )
    assert write_by_area(points_df, str(tmp_path)).count() == points_df.count()

    small_box = BoundingBox(127.1, 37.4, 127.11, 37.41)
    corner_boxes = BoundingBox(-math.inf, 0, 122, 28), BoundingBox(
        135, 41, 1e9, math.inf
    )
    for box in (
        *corner_boxes,
        BoundingBox(128, 38, 127, 37),
        BoundingBox(0, 0, 100, 130),
        small_box,
    ):
        expected_df = points_df.withColumns(
            {side: F.lit(v) for side, v in box._asdict().items()}
        )
        expected_df = expected_df.where(IN_VIEWPORT_CONDITION).where(
            is_in_bounds("lon", "lat")
        )
        result_df = read_bounding_box(spark, str(tmp_path), box)
        rows = result_df.collect()
        assert_same_rows(rows, expected_df.select(points_df.columns))
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < len(rows) <= scan.metrics().apply("numOutputRows").value() <= 4_000


@pytest.mark.parametrize("crowd_spots", [1, 40])
def test_summaries_match_naive_join(spark, crowd_spots):
    corners = np.random.default_rng(0).normal([127, 37.5], 0.003, (150, 2)).tolist()
    boxes = [BoundingBox(lon, lat, lon + 0.004, lat + 0.004) for lon, lat in corners]
    boxes += [
        BoundingBox(127, 37.5, 127, 37.5),
        BoundingBox(126.99, 37.49, 127, 37.5),
        BoundingBox(1, 1, 0, 0),
    ]
    boxes = _boxes(spark, boxes * 2)
    points_df = _make_skewed_points(spark, 6_000 if crowd_spots > 1 else 300)
    agg_exprs = (
        "count(*)",
        "count(DISTINCT kind)",
        "min(id)",
        "max(id)",
        "avg(lon)",
        "avg(lat)",
    )
    joined_df = boxes.distinct().join(points_df, F.expr(IN_VIEWPORT_CONDITION))
    expected_df = joined_df.groupBy(*BoundingBox._fields, "layer").agg(
        *map(F.expr, agg_exprs)
    )
    assert_same_rows(summarise_boxes(boxes, points_df, crowd_spots), expected_df)


def test_box_over_dense_cluster_produces_few_intermediate_rows(spark, monkeypatch):
    def record_parts(*args):
        partial_dfs.extend(original_parts(*args))
        return partial_dfs

    partial_dfs = []
    original_parts = box_summaries._parts
    monkeypatch.setattr(box_summaries, "_parts", record_parts)
    points_df = _make_skewed_points(spark, 300_000).withColumns(
        {"layer": F.lit("stores"), "kind": F.lit("stall")}
    )
    boxes_df = _boxes(spark, [BoundingBox(126.999, 37.499, 127.007, 37.507)])
    (summary,) = summarise_boxes(boxes_df, points_df).collect()
    assert summary.row_count > 150_000 and sum(df.count() for df in partial_dfs) < 5_000


def _make_overlapping_boxes(spark, count):
    corners = (
        np.random.default_rng(1)
        .normal([127, 37.5], 0.002, (count, 2))
        .round(5)
        .tolist()
    )
    return _boxes(
        spark, [BoundingBox(lon - 0.004, lat - 0.004, lon, lat) for lon, lat in corners]
    )


def test_high_cardinality_summaries_match_naive_join_including_boundary_points(spark):
    rounded_coords = {axis: F.round(axis, 5) for axis in ("lon", "lat")}
    kind = F.expr("if(id % 7 = 0, NULL, string(id % 500))")
    large_or_null_id = F.expr("if(id % 3 = 0, NULL, id + shiftleft(1L, 60))")
    points_df = _make_skewed_points(spark, 6_000).withColumns(
        {**rounded_coords, "kind": kind, "id": large_or_null_id}
    )
    boxes_df = _make_overlapping_boxes(spark, 800)
    agg_exprs = (
        "count(*)",
        "count(DISTINCT kind)",
        "min(id)",
        "max(id)",
        "avg(lon)",
        "avg(lat)",
    )
    joined_df = boxes_df.distinct().join(points_df, F.expr(IN_VIEWPORT_CONDITION))
    expected_df = joined_df.groupBy(*BoundingBox._fields, "layer").agg(
        *map(F.expr, agg_exprs)
    )
    # Compare bounds as strings so rows align even when boxes differ only in their last digits.
    string_bounds = {side: F.col(side).cast("string") for side in BoundingBox._fields}
    assert_same_rows(
        summarise_boxes(boxes_df, points_df).withColumns(string_bounds),
        expected_df.withColumns(string_bounds),
    )


def test_shuffle_records_scale_with_input_size_not_kind_cardinality(spark):
    points_df = _make_skewed_points(spark, 6_000).withColumn(
        "kind", F.expr("string(id % 500)")
    )
    boxes_df = _make_overlapping_boxes(spark, 1_000)
    stages = collect_stage_metrics(
        spark, lambda: summarise_boxes(boxes_df, points_df).collect()
    )
    assert (
        0 < sum(stage.shuffleWriteRecords() for stage in stages) < 4 * (6_000 + 1_000)
    )


def test_marker_count_is_bounded_and_wide_viewports_count_all_shops(spark, tmp_path):
    _make_skewed_points(spark, 90_000).write.parquet(f"{tmp_path}/stores.parquet")
    map_markers(spark, str(tmp_path), str(tmp_path))
    for half_width, level in [(0.01, 14), (0.05, 12), (0.24, 10), (math.inf, 4)]:
        viewport = BoundingBox(
            127 - half_width, 37.5 - half_width, 127 + half_width, 37.5 + half_width
        )
        markers_pdf = read_markers(spark, f"{tmp_path}/markers", viewport).toPandas()
        assert set(markers_pdf["level"]) == {level} and len(markers_pdf) <= 33 * 33
        assert (markers_pdf["store_count"].sum() == 90_000) == (half_width > 0.2)
