"""Hard negatives for contrastive training: rows of another label that score just below a positive.

The search is exact. Spark does the first two steps of Sort-Tile-Recursive packing, by label and by
the first coordinate, which partitions the rows into equal-sized tiles regardless of skew. Each tile
is packed into an R-tree once, then queried by blocks of anchors: first tiles with the anchor's
label for positives, then tiles with other labels for negatives. Once there is enough work for every
core, adjacent tiles are grouped into shards (the ``shelf`` column), so that an anchor is shuffled
only once per shard.
"""

import math
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics, compute_task_count
from shopspan.llm.rtree import HIGHEST, LOWEST, QueryBatch, RTree, search_trees
from shopspan.llm.tables import build_lookup
from shopspan.operators.numbering import with_sorted_rank

QUANTIZATION_SCALE = 256
NUM_POSITIVES = 5
NUM_NEGATIVES = 3
SCORE_WINDOW = (Fraction(50, 100), Fraction(95, 100))
COORDINATES_PER_TILE = 1 << 20
ANCHORS_PER_BLOCK = 16_384

# No inner product of two vectors within this squared length overflows a long.
_MAX_SQUARED_LENGTH = float(2**62)
_TILES_PER_SHARD = 16
_SEARCH_GROUPS_PER_TASK = 4
# Number of anchors a task searches at once, which keeps each leaf's score matrix small.
_ANCHOR_BATCH_SIZE = 512
_TILE_KEYS = ("length", "tile")
_SEARCH_GROUP_KEYS = ("length", "shelf", "block")
_MATCH_COLUMNS = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def quantize_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int = QUANTIZATION_SCALE
) -> DataFrame:
    """Return vec_id, label, quantized vector, is_anchor and length for valid rows, one per id."""
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("label").cast("long").alias("label"),
        scaled.alias("vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # The sum is null or NaN if any term is, and Spark orders NaN above all numbers.
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x * x)
    return (
        rows.dropna()
        .filter(squared_norm <= _MAX_SQUARED_LENGTH)
        .withColumn("vector", F.transform("vector", lambda x: F.floor(x)))
        .groupBy("vec_id")
        .agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*", F.size("row.vector").alias("length"))
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), len(vectors[0]))


def _pack_tile(rows: pa.Table) -> pa.Table:
    labels = rows["label"].to_numpy()
    tree = RTree.pack(rows["vec_id"].to_numpy(), labels, _to_matrix(rows["vector"]))
    packed = {
        "first": [labels.min()],
        "last": [labels.max()],
        "tree": [tree.to_bytes()],
    }
    return pa.table({name: rows[name][:1] for name in _TILE_KEYS} | packed)


def _search_shard(
    anchors: pa.Table, tiles: pa.Table, k: int, same_label: bool
) -> pa.Table:
    trees = [RTree.from_bytes(serialized.as_py()) for serialized in tiles["tree"]]
    matches = (
        _find_matches(anchors.slice(start, _ANCHOR_BATCH_SIZE), trees, k, same_label)
        for start in range(0, len(anchors), _ANCHOR_BATCH_SIZE)
    )
    return pa.concat_tables(
        [
            pa.table([pa.array([], pa.int64())] * len(_MATCH_COLUMNS), _MATCH_COLUMNS),
            *matches,
        ]
    )


def _find_matches(
    anchors: pa.Table, trees: list[RTree], k: int, same_label: bool
) -> pa.Table:
    windows = anchors["windows"].combine_chunks()
    anchor_indices, windows = (
        pc.list_parent_indices(windows).to_numpy(),
        windows.flatten(),
    )
    queries = QueryBatch(
        anchors["anchor_id"].to_numpy()[anchor_indices],
        anchors["label"].to_numpy()[anchor_indices],
        _to_matrix(anchors["vector"])[anchor_indices],
        windows.field("low").to_numpy(),
        windows.field("high").to_numpy(),
    )
    matches = search_trees(trees, queries, k, same_label)
    positives = (
        windows.field(name).take(matches.queries) for name in _MATCH_COLUMNS[1:3]
    )
    return pa.table(
        [queries.ids[matches.queries], *positives, matches.ids, matches.scores],
        _MATCH_COLUMNS,
    )


class TiledIndex:
    """Indexes ``quantize_embeddings`` rows, one R-tree per roughly ``tile_numbers`` coordinates."""

    def __init__(self, rows: DataFrame, tile_numbers: int = COORDINATES_PER_TILE):
        rows = rows.withColumn("first_axis", F.get("vector", 0))
        self.rows = with_sorted_rank(
            rows, "rank", "length", "label", "first_axis", "vec_id"
        )
        tile = F.expr(f"rank div greatest({tile_numbers} div (length + 2), 1)")
        self.tiles = materialize(
            self.rows.select("length", tile.alias("tile"), "vec_id", "label", "vector")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(
                _pack_tile, "length int, tile long, first long, last long, tree binary"
            )
        )
        self._directory = build_lookup(self.tiles.drop("tree"))

    def search(
        self, anchors: DataFrame, k: int, same_label: bool, block: int
    ) -> DataFrame:
        """Return the top ``k`` rows and their ``rank`` for each of an anchor's ``windows``."""
        anchors, metrics = materialize_with_metrics(anchors, count=F.count("*"))
        num_blocks = max(math.ceil(metrics["count"] / block), 1)
        spark = anchors.sparkSession
        target_groups = _SEARCH_GROUPS_PER_TASK * spark.sparkContext.defaultParallelism
        tiles_per_shard = min(
            max(num_blocks * self._directory.row_count // target_groups, 1),
            _TILES_PER_SHARD,
        )
        shard = F.expr(f"tile div {tiles_per_shard} AS shelf")
        shards = build_lookup(
            self._directory.table.groupBy("length", shard).agg(
                F.min("first").alias("first"), F.max("last").alias("last")
            )
        )
        label_filter = (
            "label BETWEEN first AND last"
            if same_label
            else "label != first OR label != last"
        )
        routed = shards.join(anchors, ["length"], "inner", where=F.expr(label_filter))
        anchor_block = F.pmod(F.hash("anchor_id"), F.lit(num_blocks)).alias("block")
        all_blocks = F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))).alias(
            "block"
        )
        sides = (
            routed.select(*anchors.columns, "shelf", anchor_block),
            self.tiles.select("length", "tree", shard, all_blocks),
        )
        # This stage is compute-bound, so size tasks by (shard, block) pairs rather than by bytes.
        num_tasks = compute_task_count(
            spark, num_blocks * shards.row_count, 1, _SEARCH_GROUPS_PER_TASK
        )
        anchor_groups, tile_groups = (
            df.repartition(num_tasks, *_SEARCH_GROUP_KEYS).groupBy(*_SEARCH_GROUP_KEYS)
            for df in sides
        )
        matches = anchor_groups.cogroup(tile_groups).applyInArrow(
            lambda block_anchors, tiles: _search_shard(
                block_anchors, tiles, k, same_label
            ),
            ", ".join(f"{name} long" for name in _MATCH_COLUMNS),
        )
        rank_window = Window.partitionBy("anchor_id", "positive_id").orderBy(
            -matches.score, "vec_id"
        )
        return matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )


def _score_window(
    positive_id: Column, positive_score: Column, low: Column, high: Column
) -> Column:
    fields = dict(
        positive_id=positive_id, positive_score=positive_score, low=low, high=high
    )
    return F.struct(*(value.cast("long").alias(name) for name, value in fields.items()))


def _floor_fraction(score: Column, fraction: Fraction) -> Column:
    """Compute ``floor(score * fraction)`` without rounding error or overflow."""
    scaled = score.cast("decimal(19, 0)") * fraction.numerator
    denominator = F.lit(fraction.denominator)
    return F.call_function("div", scaled - F.pmod(scaled, denominator), denominator)


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    num_positives: int = NUM_POSITIVES,
    num_negatives: int = NUM_NEGATIVES,
    window: tuple[Fraction, Fraction] = SCORE_WINDOW,
    scale: int = QUANTIZATION_SCALE,
    tile_numbers: int = COORDINATES_PER_TILE,
    block_anchors: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """Return anchor_id, positive_id, 1-based rank, negative_id, positive_score and negative_score.

    ``embeddings`` has a vec_id, an integer label and an embedding, whose components x are quantized
    to ``floor(scale * x)``. A row's score is its inner product with the anchor. Rows are ranked by
    descending score, then ascending vec_id. An anchor's positives are the top ``num_positives``
    other rows with its label. For each positive, the result holds the top ``num_negatives`` rows
    with other labels that score within ``window``, given as fractions of the positive's score. A
    positive that scores below zero has no negatives.

    Rows are dropped if the id, label or vector is null, if a component is null or not finite, or if
    scores could overflow (a scaled norm above 2 ** 31). Zero and empty vectors are kept. Only
    vectors of the same dimension are compared. Rows are deduplicated by id, keeping the smallest
    label and vector. The result is empty if there are no rows or no anchors. Other columns are
    ignored.
    """
    if min(num_positives, num_negatives) < 1 or not 0 <= window[0] <= window[1] <= 1:
        raise ValueError(
            "counts must be positive, and the window must ascend within 0 to 1"
        )
    index = TiledIndex(quantize_embeddings(embeddings, is_anchor, scale), tile_numbers)
    anchors = index.rows.filter("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "length", "vector"
    )
    unbounded = F.array(_score_window(*map(F.lit, (None, None, LOWEST, HIGHEST))))
    search = partial(index.search, block=block_anchors)
    positives = search(
        anchors.withColumn("windows", unbounded), num_positives, same_label=True
    )

    score = F.col("score")
    bounds = -_floor_fraction(-score, window[0]), _floor_fraction(score, window[1])
    windows = F.collect_list(_score_window(F.col("vec_id"), score, *bounds)).alias(
        "windows"
    )
    anchors = anchors.join(
        positives.groupBy("anchor_id").agg(windows).hint("merge"), "anchor_id"
    )
    return search(anchors, num_negatives, same_label=False).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
