"""The in-memory part of the vector index: balanced centroids and a graph for searching them."""

import numpy as np

_BISECTION_STEPS = 6
_REFINEMENTS = 4
_GRAPH_DEGREE = 16
_BEAM_WIDTH = 32
_BATCH_ROWS = 1024


def squared_distances(vectors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, up to rounding error."""
    squared_norm_sums = (vectors**2).sum(axis=1)[:, None] + (candidates**2).sum(axis=1)
    return np.maximum(squared_norm_sums - 2 * vectors @ candidates.T, 0)


def _nearest_indices(vectors: np.ndarray, candidates: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of each vector's ``k`` nearest candidates, nearest first."""
    k, batch_results = min(k, len(candidates)), []
    for start in range(0, len(vectors), _BATCH_ROWS):
        distances = squared_distances(vectors[start : start + _BATCH_ROWS], candidates)
        top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
        order = np.argsort(np.take_along_axis(distances, top_k, 1), axis=1)
        batch_results.append(np.take_along_axis(top_k, order, 1))
    return np.concatenate(batch_results)


def _bisecting_kmeans(points: np.ndarray, k: int) -> list[np.ndarray]:
    """Return the centroids of ``k`` equal-sized clusters, using size-constrained 2-means splits."""
    if k == 1:
        return [points.mean(axis=0)]
    split_index = len(points) * (k // 2) // k
    direction = points[0] - points.mean(axis=0)
    for _ in range(_BISECTION_STEPS):
        left, right = np.split(
            points[np.argsort(points @ direction, kind="stable")], [split_index]
        )
        direction = right.mean(axis=0) - left.mean(axis=0)
    return _bisecting_kmeans(left, k // 2) + _bisecting_kmeans(right, k - k // 2)


def fit_balanced_centroids(sample: np.ndarray, k: int) -> np.ndarray:
    """Fit up to ``k`` centroids that split the sample into non-empty clusters of similar size."""
    centroids = np.array(_bisecting_kmeans(sample, min(k, len(sample))))
    for _ in range(_REFINEMENTS):
        labels = _nearest_indices(sample, centroids, 1)[:, 0]
        sizes = np.bincount(labels)
        sums = np.column_stack([np.bincount(labels, column) for column in sample.T])
        centroids = sums[sizes > 0] / sizes[sizes > 0, None]
    return centroids[np.unique(_nearest_indices(sample, centroids, 1))]


def assign_inverted_lists(
    vectors: np.ndarray, centroids: np.ndarray, max_replicas: int, ratio: float
) -> np.ndarray:
    """Assign each vector to its nearest centroid and to others at most ``ratio`` times as far.

    Each output row holds up to ``max_replicas`` centroid indices, with -1 in unused positions.

    A candidate is pruned if its distance to an already selected centroid is less than half its
    distance to the vector, since queries that probe one list will also probe the other. This
    spreads replicas in different directions.
    """
    candidate_ids = _nearest_indices(vectors, centroids, 2 * max_replicas)
    candidates = centroids[candidate_ids]
    distances = np.linalg.norm(candidates - vectors[:, None], axis=2)
    is_within_ratio = distances <= ratio * distances[:, :1]
    is_pruned = np.zeros_like(is_within_ratio)
    for i in range(1, candidate_ids.shape[1]):
        centroid_distances = np.linalg.norm(
            candidates[:, :i] - candidates[:, i : i + 1], axis=2
        )
        is_too_close = 2 * centroid_distances < distances[:, i : i + 1]
        is_pruned[:, i] = (is_too_close & ~is_pruned[:, :i]).any(axis=1)
    is_selected = is_within_ratio & ~is_pruned
    is_selected[:, 0] = True
    return np.where(
        is_selected & (is_selected.cumsum(axis=1) <= max_replicas), candidate_ids, -1
    )


class CentroidGraph:
    """Symmetric k-nearest-neighbor graph of centroids, plus an edge from each to the next by index."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        adjacency = [{(node + 1) % len(centroids)} for node in range(len(centroids))]
        for node, nearest in enumerate(
            _nearest_indices(centroids, centroids, _GRAPH_DEGREE + 1).tolist()
        ):
            for neighbor in nearest:
                adjacency[node].add(neighbor)
                adjacency[neighbor].add(node)
        self._links = [np.array(sorted(neighbors)) for neighbors in adjacency]
        self._entries = np.arange(0, len(centroids), max(int(len(centroids) ** 0.5), 1))

    def lists_for(self, query: np.ndarray, ratio: float, min_probes: int) -> np.ndarray:
        """Return the indices of the inverted lists to probe for ``query``.

        Selects the ``min_probes`` nearest centroids, plus any at most ``ratio`` times as far as the
        farthest of those. The beam search expands every visited centroid that is within the beam or
        the distance ratio, until none is left to expand.
        """
        distances = np.full(len(self.centroids), np.inf)
        is_visited, is_expanded = np.zeros((2, len(self.centroids)), bool)
        new_nodes = self._entries
        while True:
            distances[new_nodes] = np.linalg.norm(
                self.centroids[new_nodes] - query, axis=1
            )
            is_visited[new_nodes] = True
            visited = np.flatnonzero(is_visited)
            ranked = visited[np.argsort(distances[visited], kind="stable")]
            num_probes = int(
                (distances[ranked] / ratio <= distances[ranked[:min_probes][-1]]).sum()
            )
            frontier = ranked[: num_probes + _BEAM_WIDTH]
            frontier = frontier[~is_expanded[frontier]]
            if not len(frontier):
                return ranked[:num_probes]
            is_expanded[frontier] = True
            neighbors = np.unique(
                np.concatenate([self._links[node] for node in frontier])
            )
            new_nodes = neighbors[~is_visited[neighbors]]
