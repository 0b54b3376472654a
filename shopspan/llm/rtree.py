"""An R-tree over labelled integer vectors, for top-k inner product search within a score range.

The tree is bulk-loaded with Sort-Tile-Recursive (Leutenegger et al., 1997), using the label as the
first axis. Each coordinate of a bounding box bounds one term of an inner product, so summing them
gives lower and upper bounds on the score of every vector in the box.
"""

import heapq
import io
import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

LEAF_ROWS = 256
FANOUT = 8

LOWEST, HIGHEST = -(2**63), 2**63 - 1
_MAX_EXACT_DOUBLE_INT = 2**53


class QueryBatch(NamedTuple):
    """Queries matching rows with a different id and a score in [``lows``, ``highs``], inclusive."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


class Matches(NamedTuple):
    """The query index, row id and score of each match, plus the number of rows scored."""

    queries: np.ndarray
    ids: np.ndarray
    scores: np.ndarray
    scored: int


def _tiled(
    vectors: np.ndarray, rows: np.ndarray, axes: list[int], leaf_rows: int
) -> np.ndarray:
    """Sort ``rows`` on the first axis, split into slabs, and tile each on the remaining axes."""
    leaf_count = math.ceil(len(rows) / leaf_rows)
    if leaf_count <= 1 or not axes:
        return rows
    rows = rows[np.argsort(vectors[rows, axes[0]], kind="stable")]
    slab_size = leaf_rows * math.ceil(
        leaf_count / math.ceil(leaf_count ** (1 / len(axes)))
    )
    slabs = np.split(rows, range(slab_size, len(rows), slab_size))
    return np.concatenate(
        [_tiled(vectors, slab, axes[1:], leaf_rows) for slab in slabs]
    )


def _max_abs(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


class _TopK:
    """The running top ``k`` rows per query, ordered by descending score, then ascending id."""

    def __init__(self, query_count: int, k: int):
        self.scores = np.full((query_count, k), LOWEST)
        self.ids = np.full((query_count, k), HIGHEST)

    def offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = np.unique(query_indices)
        k = self.ids.shape[1]
        query_indices = np.concatenate([query_indices, np.repeat(unique_queries, k)])
        ids = np.concatenate([ids, self.ids[unique_queries].ravel()])
        scores = np.concatenate([scores, self.scores[unique_queries].ravel()])
        order = np.lexsort((ids, ~scores, query_indices))
        top_indices = order[
            np.searchsorted(query_indices[order], unique_queries)[:, None]
            + np.arange(k)
        ]
        self.ids[unique_queries], self.scores[unique_queries] = (
            ids[top_indices],
            scores[top_indices],
        )


def _runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return run start offsets and each item's run index, given where consecutive items differ."""
    return np.flatnonzero(np.append(True, is_run_start)), np.append(
        0, np.cumsum(is_run_start)
    )


@dataclass(frozen=True)
class RTree:
    """A packed R-tree with ``leaf_rows`` rows per leaf and ``FANOUT`` children per parent."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    leaf_rows: int

    @classmethod
    def pack(
        cls,
        ids: np.ndarray,
        labels: np.ndarray,
        vectors: np.ndarray,
        leaf_rows: int = LEAF_ROWS,
    ) -> "RTree":
        """Bulk-load one or more rows, tiling by label and then by axes of decreasing variance."""
        axes = np.argsort(-vectors.std(axis=0), kind="stable").tolist()
        label_order = np.lexsort((ids, labels))
        slabs = np.split(
            label_order, np.unique(labels[label_order], return_index=True)[1][1:]
        )
        order = np.concatenate(
            [_tiled(vectors, slab, axes, leaf_rows) for slab in slabs]
        )
        downcast_vectors = vectors[order].astype(
            np.min_scalar_type(-_max_abs(vectors) - 1)
        )
        return cls(ids[order], labels[order], downcast_vectors, leaf_rows)

    def to_bytes(self) -> bytes:
        buffer = io.BytesIO()
        np.savez(buffer, self.ids, self.labels, self.vectors, self.leaf_rows)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "RTree":
        *arrays, leaf_rows = np.load(io.BytesIO(data)).values()
        return cls(*arrays, int(leaf_rows))

    def _boxes(self, values: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the per-node min and max of ``values`` at each level, from leaves to root."""
        levels = []
        low = values
        high = values
        step = self.leaf_rows
        while not levels or len(low) > 1:
            starts = np.arange(0, len(low), step)
            low = np.minimum.reduceat(low, starts)
            high = np.maximum.reduceat(high, starts)
            levels.append((low, high))
            step = FANOUT
        return levels

    def search(self, queries: QueryBatch, k: int, same_label: bool) -> Matches:
        """Return each query's top ``k`` rows with its label if ``same_label``, else any other."""
        return search_trees([self], queries, k, same_label)

    def improve(self, top_k: _TopK, queries: QueryBatch, same_label: bool) -> int:
        """Update ``top_k`` with candidates from this tree and return the number of rows scored.

        The queries share one priority queue, so a single matrix product scores a leaf for all of
        them. The box with the highest upper bound is visited first. A box is pruned for a query if
        it lies outside the query's score range or strictly below its kth score; a tied box may
        still contain a smaller id.
        """
        max_abs_score = (
            _max_abs(queries.vectors) * _max_abs(self.vectors) * self.vectors.shape[1]
        )
        # Use doubles for speed while they are exact; otherwise fall back to Python integers.
        dtype = np.float64 if max_abs_score < _MAX_EXACT_DOUBLE_INT else object
        query_vectors = queries.vectors.astype(dtype)
        vectors = self.vectors.astype(dtype)
        lows = queries.lows.astype(dtype)
        highs = queries.highs.astype(dtype)
        boxes = self._boxes(vectors)
        label_ranges = self._boxes(self.labels)
        # Consecutive queries with the same vector (e.g. an anchor's score ranges) share products.
        _, vector_ids = _runs((query_vectors[1:] != query_vectors[:-1]).any(axis=1))
        queue, scored_count = [], 0

        def enqueue(level: int, nodes: slice, active: np.ndarray) -> None:
            low, high = (corner[nodes] for corner in boxes[level])
            min_label, max_label = (bound[nodes, None] for bound in label_ranges[level])
            positive = np.maximum(query_vectors[active], 0).T
            negative = np.minimum(query_vectors[active], 0).T
            lower_bounds = low @ positive + high @ negative
            upper_bounds = high @ positive + low @ negative
            upper_bounds = np.minimum(upper_bounds, highs[active])
            query_labels = queries.labels[active]
            can_match = (
                (min_label <= query_labels) & (query_labels <= max_label)
                if same_label
                else (min_label != query_labels) | (max_label != query_labels)
            )
            can_match &= np.maximum(lower_bounds, lows[active]) <= upper_bounds
            for node, (query_mask, bounds) in enumerate(
                zip(can_match, upper_bounds), nodes.start
            ):
                if query_mask.any():
                    bounds = bounds[query_mask]
                    heapq.heappush(
                        queue, (-bounds.max(), level, node, active[query_mask], bounds)
                    )

        def score_leaf(rows: slice, active: np.ndarray) -> None:
            run_starts, run_ids = _runs(np.diff(vector_ids[active]) > 0)
            scores = (query_vectors[active[run_starts]] @ vectors[rows].T)[run_ids]
            ids = self.ids[rows]
            can_win_ties = ids.min() < top_k.ids[active, -1]
            min_scores = np.maximum(
                top_k.scores[active, -1] + ~can_win_ties, queries.lows[active]
            )
            in_range = (scores >= min_scores.astype(dtype)[:, None]) & (
                scores <= highs[active, None]
            )
            query_offsets, row_offsets = np.divmod(np.flatnonzero(in_range), len(ids))
            candidates = (
                active[query_offsets],
                ids[row_offsets],
                scores[query_offsets, row_offsets].astype(np.int64),
            )
            is_valid = (
                self.labels[rows][row_offsets] == queries.labels[candidates[0]]
            ) == same_label
            is_valid &= candidates[1] != queries.ids[candidates[0]]
            top_k.offer(*(values[is_valid] for values in candidates))

        enqueue(len(boxes) - 1, slice(0, 1), np.arange(len(query_vectors)))
        while queue:
            _, level, node, active, bounds = heapq.heappop(queue)
            active = active[bounds >= top_k.scores[active, -1].astype(dtype)]
            if len(active) and level:
                enqueue(level - 1, slice(node * FANOUT, (node + 1) * FANOUT), active)
            elif len(active):
                rows = slice(node * self.leaf_rows, (node + 1) * self.leaf_rows)
                score_leaf(rows, active)
                scored_count += len(active) * len(self.ids[rows])
        return scored_count


def search_trees(
    trees: Sequence[RTree], queries: QueryBatch, k: int, same_label: bool
) -> Matches:
    """Search all trees as in ``RTree.search``, using earlier results to prune later trees."""
    top_k = _TopK(len(queries.ids), k)
    scored_count = sum(tree.improve(top_k, queries, same_label) for tree in trees)
    match_indices = np.nonzero(top_k.scores > LOWEST)
    return Matches(
        match_indices[0],
        top_k.ids[match_indices],
        top_k.scores[match_indices],
        scored_count,
    )
