"""Tests for the generic operators: skewed joins, numbering, zones, imputation and deduplication."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopspan.operators.fill import fill_with_means
from shopspan.operators.lookup import Lookup, cross_join_distinct_values
from shopspan.operators.numbering import with_row_number, with_sorted_rank
from shopspan.operators.versions import latest_per_key
from shopspan.operators.zones import with_zones
from shopspan.sources.tables import create_small_df
from tests import brute_force
from tests.support import assert_same_rows, physical_plan


def _make_skewed_df(spark):
    """Build a DataFrame where a third of the rows are identical and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 6 != 1 THEN int(id % 40) END AS key"
    )
    return spark.range(0, 3000, numPartitions=16).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS payload"
    )


def _table(spark):
    rows = [(7, "x"), (7, "y"), (8, "z"), (None, "unknown"), (99, "unused")]
    return create_small_df(spark, rows, "key bigint, value string")


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    df = _make_skewed_df(spark)
    lookup_df = _table(spark)
    assert_same_rows(
        Lookup(lookup_df).join(df, ["key"], how), df.join(lookup_df, "key", how)
    )


def test_null_safe_join_matches_null_keys(spark, no_broadcast):
    joined_df = Lookup(_table(spark)).join(
        _make_skewed_df(spark), ["key"], "inner", null_safe=True
    )
    assert joined_df.where("value = 'unknown'").count() == 500


def test_salting_spreads_duplicate_rows_across_partitions(spark, no_broadcast):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        joined_df = Lookup(_table(spark)).join(
            _make_skewed_df(spark).where("payload = 0"), ["key"]
        )
        partition_sizes = Counter(
            row[0] for row in joined_df.select(F.spark_partition_id()).collect()
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(partition_sizes.values()) <= 0.6 * partition_sizes.total()


def test_broadcast_depends_on_byte_size_not_row_count(spark):
    def get_join_plan(text_length):
        lookup_df = spark.range(8).selectExpr(
            "id AS key", f"array(repeat('x', {text_length})) AS texts"
        )
        return physical_plan(Lookup(lookup_df).join(_make_skewed_df(spark), ["key"]))

    assert "SortMergeJoin" not in get_join_plan(10)
    assert "SortMergeJoin" in get_join_plan(9_000_000)


@pytest.mark.parametrize("value_count", [0, 3, 2500])
def test_cross_join_repeats_rows_per_distinct_non_null_value(spark, value_count):
    values = [(f"v{i}",) for i in range(value_count)]
    joined_df = cross_join_distinct_values(
        spark.range(3), create_small_df(spark, values * 2 + [(None,)], "value string")
    )
    assert_same_rows(
        joined_df, [(row_id, value) for row_id in range(3) for (value,) in values]
    )


def test_row_numbers_are_contiguous_and_independent_of_partitioning(spark):
    df = spark.range(3000).selectExpr("id", "if(id % 10 = 0, NULL, id % 2) AS side")
    numbered_df = with_row_number(df, "number", ["id"], within=["side"])
    for _, group in numbered_df.toPandas().groupby("side", dropna=False):
        assert sorted(group["number"]) == list(range(len(group)))
    assert_same_rows(
        with_row_number(df.repartition(5), "number", ["id"], ["side"]), numbered_df
    )


def test_zones_connect_across_tiles_but_not_diagonally(spark):
    rng = np.random.default_rng(0)
    random_cells = {
        (4066 + x, 8162 + y)
        for x, y in np.argwhere(rng.random((60, 60)) < 0.58).tolist()
    }
    u_shape_cells = {(x, y) for x in range(1900, 4200) for y in (7000, 7002)} | {
        (4199, 7001)
    }
    cells = random_cells | u_shape_cells | {(3000, 5000), (3001, 5001)}
    zones_df = with_zones(create_small_df(spark, list(cells), "cell_x int, cell_y int"))
    assert_same_rows(
        zones_df,
        [(*cell, *zone) for cell, zone in brute_force.flood_fill_zones(cells).items()],
    )


def test_overall_mean_is_computed_after_group_imputation(spark):
    rows = [
        ("a", 1.0),
        ("a", 3.0),
        ("a", None),
        ("b", None),
        (None, 10.0),
        (None, None),
    ]
    imputed_df = fill_with_means(
        create_small_df(spark, rows, "area string, amount double"), "amount", ["area"]
    )
    observed_rows = [("a", 1.0, "own"), ("a", 3.0, "own"), (None, 10.0, "own")]
    assert_same_rows(
        imputed_df,
        [
            *observed_rows,
            ("a", 2.0, "group"),
            ("b", 4.0, "overall"),
            (None, 4.0, "overall"),
        ],
    )


def test_all_null_column_stays_null_after_imputation(spark):
    df = create_small_df(spark, [("a", None)], "area string, amount double")
    assert_same_rows(fill_with_means(df, "amount", ["area"]), [("a", None, "overall")])


def test_latest_per_key_treats_null_version_as_oldest(spark):
    rows = [("a", None, 9), ("a", 1, 1), ("a", 1, 2), ("b", None, 1), ("b", None, 2)]
    versions_df = create_small_df(spark, rows, "key string, changed int, position int")
    assert_same_rows(
        latest_per_key(versions_df, ["key"], ["changed", "position"]),
        [rows[2], rows[4]],
    )


def test_sorted_ranks_are_contiguous_across_range_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        ranked_df = with_sorted_rank(
            _make_skewed_df(spark), "rank", "key", F.desc("payload")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sorted_rows = _make_skewed_df(spark).orderBy("key", F.desc("payload")).collect()
    assert ranked_df.rdd.getNumPartitions() > 1
    assert_same_rows(ranked_df, [(*row, rank) for rank, row in enumerate(sorted_rows)])
