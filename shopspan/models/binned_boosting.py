"""Histogram-based gradient boosting over cells: groups of rows with identical feature bins.

No split can separate the rows of a cell, so their aggregated weights and labels give the same trees
as the original rows, and the bins bound the number of cells. Spark aggregates the cells and caches
them in blocks of arrays. For each tree level it sums one small histogram per block.
"""

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame

from shopspan.execution import materialize, register_pickle_by_value

register_pickle_by_value(__name__)

# Each tree's cached blocks derive from the previous tree's. Periodic rebuilds keep lineage short.
_TREES_PER_CHAIN = 20
_HISTOGRAMS_PER_TASK = 64
_EPSILON = np.finfo(float).eps

# Compact tree sent to tasks: each internal node's feature and last left bin, and each node's value.
Rule = tuple[dict[int, tuple[int, int]], np.ndarray]


@dataclass
class Tree:
    """A regression tree with nodes numbered from 1; the children of node n are 2n and 2n + 1.

    ``sums`` holds a node's weight and its weighted sums of residuals and squared residuals.
    ``splits`` holds an internal node's feature and the last bin that goes left.
    """

    weight: float
    sums: dict[int, np.ndarray] = field(default_factory=dict)
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def rule(self) -> Rule:
        values = np.zeros(max(self.sums) + 1)
        for node, (weight, total, _) in self.sums.items():
            values[node] = total / weight * self.weight
        return self.splits, values


def variance(sums: np.ndarray) -> np.ndarray:
    weight, total, sum_squares = sums
    return (sum_squares - total * total / weight) / weight


def _batch_to_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.stack([column.to_numpy(zero_copy_only=False) for column in batch.columns])


def _bin_rows(
    thresholds: Sequence[np.ndarray], logistic: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _batch_to_matrix(batch)
        *features, label, weight = values
        if np.isnan(values).any():
            raise ValueError("features and labels must not be null or NaN")
        if logistic and not np.isin(label, (0, 1)).all():
            raise ValueError("labels must be 0 or 1")
        bins = [
            np.searchsorted(*pair).astype(np.int8) for pair in zip(thresholds, features)
        ]
        names = [*(f"bin_{index}" for index in range(len(bins))), "label", "weight"]
        yield pa.record_batch(
            [*bins, 2 * label - 1 if logistic else label, weight], names=names
        )


def _merge_cells(
    logistic: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate rows sorted by their bins into one block of per-cell bins and label sums."""
    if not (batches := list(batches)):
        return
    rows = pa.Table.from_batches(batches)
    bins = _batch_to_matrix(rows.drop_columns(["label", "weight"])).view(np.uint8)
    label, weight = _batch_to_matrix(rows.select(["label", "weight"]))
    starts = np.flatnonzero(np.r_[True, (bins[:, 1:] != bins[:, :-1]).any(axis=0)])
    terms = (
        (label > 0, label < 0)
        if logistic
        else (np.ones_like(label), label, label * label)
    )
    label_sums = np.add.reduceat(weight * np.stack(terms), starts, axis=1)
    block = pickle.dumps((np.ascontiguousarray(bins[:, starts]), label_sums))
    yield pa.record_batch([pa.array([block])], names=["block"])


def _build_cell_blocks(
    df: DataFrame, row_count: int, thresholds: Sequence[np.ndarray], logistic: bool
) -> RDD:
    """Build blocks partitioned and sorted by value, so their sums are the same on any cluster."""
    bin_cols = [f"bin_{index}" for index in range(len(thresholds))]
    schema = ", ".join(
        [*(f"{name} tinyint" for name in bin_cols), "label double", "weight double"]
    )
    binned_df = df.mapInArrow(partial(_bin_rows, thresholds, logistic), schema)
    block_count = math.ceil(max(math.sqrt(row_count / 100_000), row_count / 1_000_000))
    partitioned_df = binned_df.repartition(block_count, *bin_cols).sortWithinPartitions(
        *binned_df.columns
    )
    blocks_df = materialize(
        partitioned_df.mapInArrow(partial(_merge_cells, logistic), "block binary")
    )
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def _assign_leaf_nodes(
    bins: np.ndarray, splits: dict[int, tuple[int, int]]
) -> np.ndarray:
    """Return the leaf node ID for each cell."""
    nodes = np.ones(bins.shape[1], np.min_scalar_type(2 * max(splits, default=0) + 1))
    for node, (feature, split_bin) in sorted(splits.items()):
        nodes += (nodes == node) * (nodes + (bins[feature] > split_bin))
    return nodes


def _update_margins(rules: Sequence[Rule], block: tuple) -> tuple:
    """Add the trees' predictions to each cell's margin."""
    bins, label_sums, *margin = block
    margin = margin[0] if margin else np.zeros(bins.shape[1])
    for splits, values in rules:
        margin = margin + values.take(_assign_leaf_nodes(bins, splits))
    return bins, label_sums, margin


def _residual_sums(
    label_sums: np.ndarray, margin: np.ndarray | None, logistic: bool
) -> tuple:
    """Return per-cell sums of the negative loss gradient, or of the labels for the first tree."""
    if logistic:
        pos_weight, neg_weight = label_sums
        pos_grad = neg_grad = 1.0
        if margin is not None:
            odds = np.exp(np.clip(2 * margin, -700, 700))
            pos_grad = 4 / (1 + odds)
            neg_grad = pos_grad * odds
        pos_sum = pos_weight * pos_grad
        neg_sum = neg_weight * neg_grad
        return (
            pos_weight + neg_weight,
            pos_sum - neg_sum,
            pos_sum * pos_grad + neg_sum * neg_grad,
        )
    weight, total, sum_squares = label_sums
    if margin is None:
        return weight, total, sum_squares
    errors = total - weight * margin
    return weight, 2 * errors, 4 * (sum_squares - margin * (total + errors))


def _build_histogram(
    splits: dict, level: int, width: int, logistic: bool, is_first: bool, block: tuple
) -> np.ndarray:
    """Sum weights, residuals and squared residuals by feature, node at ``level`` and bin."""
    bins, label_sums, margin = block
    sums = _residual_sums(label_sums, None if is_first else margin, logistic)
    node_offsets = _assign_leaf_nodes(bins, splits).astype(np.intp) * width
    histogram = np.empty((3, len(bins), 2 << level, width))
    for feature, column in enumerate(bins):
        flat_idx = node_offsets + column
        for out, values in zip(histogram[:, feature], sums):
            out.flat = np.bincount(flat_idx, values, out.size)
    return histogram[:, :, 1 << level :]


def _split_node(tree: Tree, node: int, histogram: np.ndarray) -> list[int]:
    """Split ``node`` to maximize variance reduction and return the children to split next."""
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    parent = tree.sums.setdefault(node, left[:, 0, -1].copy())
    with np.errstate(divide="ignore", invalid="ignore"):
        child_var = (left[0] * variance(left) + right[0] * variance(right)) / (
            left[0] + right[0]
        )
    gains = np.where((left[0] > 0) & (right[0] > 0), variance(parent) - child_var, 0)
    feature, split_bin = divmod(int(gains.argmax()), gains.shape[1])
    if gains[feature, split_bin] <= 0:
        return []
    tree.splits[node], tree.gains[node] = (feature, split_bin), gains[
        feature, split_bin
    ]
    children = [2 * node, 2 * node + 1]
    for child, side in zip(children, (left, right)):
        tree.sums[child] = side[:, feature, split_bin].copy()
    return [child for child in children if abs(variance(tree.sums[child])) >= _EPSILON]


def grow_trees(
    df: DataFrame,
    row_count: int,
    thresholds: Sequence[np.ndarray],
    logistic: bool,
    tree_weights: Sequence[float],
    max_depth: int,
) -> list[Tree]:
    """Train one tree per entry in ``tree_weights``, using logistic loss or squared error.

    ``df`` has double columns: the features, a label and a positive weight. Each feature has up to
    127 ascending ``thresholds``, and a value equal to a threshold goes left.
    """
    cells = _build_cell_blocks(df, row_count, thresholds, logistic)
    width = max(map(len, thresholds)) + 1
    reduce_depth = max(
        math.ceil(math.log(cells.getNumPartitions(), _HISTOGRAMS_PER_TASK)), 1
    )
    trees, blocks = [], cells
    for weight in tree_weights:
        prev_blocks = blocks
        source, pending_trees = (
            (prev_blocks, trees[-1:])
            if len(trees) % _TREES_PER_CHAIN
            else (cells, trees)
        )
        blocks = source.map(
            partial(_update_margins, [tree.rule() for tree in pending_trees])
        )
        blocks.persist(StorageLevel.MEMORY_AND_DISK)
        tree, nodes = Tree(weight), [1]
        for level in range(max_depth):
            histogram_fn = partial(
                _build_histogram, dict(tree.splits), level, width, logistic, not trees
            )
            histogram = blocks.map(histogram_fn).treeReduce(add, reduce_depth)
            nodes = [
                child
                for node in nodes
                for child in _split_node(
                    tree, node, histogram[:, :, node - (1 << level)]
                )
            ]
            if not nodes:
                break
        trees.append(tree)
        prev_blocks.unpersist()
    blocks.unpersist()
    return trees
