"""Test hard-negative mining and its R-tree against brute-force references."""

import math
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopspan.llm.hard_negatives import mine_hard_negatives
from shopspan.llm.queries import hard_negatives
from shopspan.llm.rtree import HIGHEST, LOWEST, QueryBatch, RTree, search_trees
from shopspan.sources.tables import create_small_df
from tests.llm.support import read_sample_column, with_conflicting_columns
from tests.support import assert_same_rows


def _make_embeddings_df(spark, rows):
    df = create_small_df(spark, rows, "vec_id long, label int, embedding array<double>")
    return with_conflicting_columns(df).withColumns(
        {"vector": F.lit(1), "tile": F.lit(2)}
    )


def _brute_force(rows, anchor_step):
    rows = [
        (i, label, [math.floor(256 * x) for x in vector]) for i, label, vector in rows
    ]
    triplets = []
    for anchor_id, anchor_label, query in (
        row for row in rows if row[0] % anchor_step == 0
    ):
        candidates = (
            row for row in rows if row[0] != anchor_id and len(row[2]) == len(query)
        )
        ranked = sorted(
            (-math.sumprod(query, vector), i, label) for i, label, vector in candidates
        )
        for positive_score, positive_id in [
            (-s, i) for s, i, label in ranked if label == anchor_label
        ][:5]:
            negatives = [
                (i, positive_score, -s)
                for s, i, label in ranked
                if label != anchor_label
                and 50 * positive_score <= -100 * s <= 95 * positive_score
            ]
            triplets += [
                (anchor_id, positive_id, rank, *negative)
                for rank, negative in enumerate(negatives[:3], 1)
            ]
    return triplets


def _make_tree_and_queries(num_rows, dimensions, extent):
    rng = np.random.default_rng(0)
    ids = rng.permutation(num_rows)
    labels = rng.integers(3, size=num_rows)
    vectors = rng.integers(-extent, extent + 1, (num_rows, dimensions))
    score_bounds = np.sort(vectors[:40] @ vectors[-2:].T, axis=1)
    score_bounds[::4] = LOWEST, HIGHEST
    tree = RTree.from_bytes(RTree.pack(ids, labels, vectors, leaf_rows=16).to_bytes())
    return tree, QueryBatch(ids[:40], labels[:40], vectors[:40], *score_bounds.T)


@pytest.mark.parametrize("same_label", [True, False])
@pytest.mark.parametrize(
    ("dimensions", "extent"), [(2, 2), (3, 128), (40, 90), (2, 10**9), (0, 1)]
)
def test_rtree_search_matches_full_scan(dimensions, extent, same_label):
    tree, queries = _make_tree_and_queries(1_500, dimensions, extent)
    expected = []
    for query_index, (query_id, query_label, vector, low, high) in enumerate(
        zip(*queries)
    ):
        scores = tree.vectors.astype(np.int64) @ vector
        mask = (tree.ids != query_id) & ((tree.labels == query_label) == same_label)
        mask &= (scores >= low) & (scores <= high)
        expected += [
            (query_index, i, -s)
            for s, i in sorted(zip(-scores[mask], tree.ids[mask]))[:4]
        ]
    assert list(zip(*tree.search(queries, 4, same_label)[:3])) == expected


def test_bounding_boxes_prune_most_rows_in_low_dimensions():
    tree, queries = _make_tree_and_queries(30_000, 2, 1_000)
    assert tree.search(queries, 3, same_label=False).scored < 0.1 * 40 * 30_000
    single_query = QueryBatch(*(values[:1] for values in queries))
    assert tree.search(single_query, 3, same_label=True).scored <= 4 * 16
    out_of_range_queries = queries._replace(
        lows=np.full(40, 10**7), highs=np.full(40, HIGHEST)
    )
    assert tree.search(out_of_range_queries, 3, same_label=False).scored == 0


@pytest.mark.parametrize("extent", [2, 1_000])
def test_multi_tree_search_matches_single_tree_and_prunes_across_trees(extent):
    full_tree, queries = _make_tree_and_queries(6_000, 2, extent)
    partitions = [
        (full_tree.ids[n::4], full_tree.labels[n::4], full_tree.vectors[n::4])
        for n in range(4)
    ]
    trees = [RTree.pack(*partition, leaf_rows=16) for partition in partitions]
    actual = search_trees(trees, queries, 3, same_label=False)
    assert np.array_equal(
        actual[:3], full_tree.search(queries, 3, same_label=False)[:3]
    )
    assert actual.scored <= sum(tree.search(queries, 3, False).scored for tree in trees)


@pytest.mark.parametrize(("tile_numbers", "block"), [(350, 25), (70, 6)])
def test_handles_many_duplicate_vectors_across_tiles_and_blocks(
    spark, no_broadcast, tile_numbers, block
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(0, 0.2, (600, 5))
    labels = rng.choice([0, 0, 0, 1, 2, -3], 600)
    vectors[::3] = vectors[0]
    rows = list(zip(range(-100, 500), labels.tolist(), vectors.tolist()))
    size_options = {"tile_numbers": tile_numbers, "block_anchors": block}
    actual = mine_hard_negatives(
        _make_embeddings_df(spark, rows), F.col("vec_id") % 10 == 0, **size_options
    )
    assert_same_rows(actual, _brute_force(rows, 10))


def test_handles_edge_case_rows_and_score_window_boundaries(spark):
    scores = [100, 96, 95, 50, 49]
    valid_rows = [
        (0, 0, [1 / 256]),
        *((n, min(n - 1, 1), [s / 256]) for n, s in enumerate(scores, 1)),
    ]
    valid_rows += [
        (6, 0, [-0.5]),
        (7, 1, [-0.3]),
        (10, 5, [0.0, 0.0]),
        (11, 5, [1.0, 1.0]),
    ]
    valid_rows += [
        (12, 6, [-8e6, 1e6]),
        (20, 0, []),
        (21, 0, []),
        (22, 1, []),
        (30, 9, [1.0] * 3),
    ]
    invalid_vectors = [None, [None], [math.nan], [math.inf], [1e300]]
    null_or_conflicting_rows = [(None, 1, [0.3]), (8, None, [0.3]), (4, 2, [0.3])]
    rows = [
        *valid_rows * 2,
        *null_or_conflicting_rows,
        *((n, 1, vector) for n, vector in enumerate(invalid_vectors, 40)),
    ]
    actual = mine_hard_negatives(
        _make_embeddings_df(spark, rows), F.col("vec_id") % 10 == 0
    )
    expected = [(0, 1, 1, 3, 100, 95), (0, 1, 2, 4, 100, 50)]
    expected += [(10, 11, 1, 12, 0, 0), (20, 21, 1, 22, 0, 0)]
    assert _brute_force(valid_rows, 10) == expected
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("rows", [[], [(1, 0, [1.0]), (2, 0, [1.0])]])
def test_returns_empty_result_without_rows_or_anchors(spark, rows):
    assert mine_hard_negatives(
        _make_embeddings_df(spark, rows), F.col("vec_id") == 0
    ).isEmpty()


def test_rejects_reversed_window_bounds(spark):
    with pytest.raises(ValueError):
        mine_hard_negatives(
            _make_embeddings_df(spark, []),
            F.lit(True),
            window=(Fraction(1), Fraction(0)),
        )


def test_query_matches_brute_force_on_sample_embeddings(spark, data_dir):
    columns = (
        read_sample_column(data_dir, "embeddings", c)
        for c in ("vec_id", "label", "embedding")
    )
    expected = _brute_force(list(zip(*columns)), 50)
    assert len(expected) > 100
    assert_same_rows(hard_negatives(spark, data_dir), expected)
