"""In-memory spatial searches that run within a single block (see ``blocks``).

Each search continues the partitioning done in Spark: it recursively bisects the probes and prunes
the targets for each half, until a brute-force comparison is cheap enough. Points are arrays with
one row per coordinate.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopspan.execution import register_pickle_by_value

register_pickle_by_value(__name__)

# Comparing this many pairs by brute force takes about as long as bisecting the probes again.
_DIRECT_PAIRS = 50_000
_X = 0
_Y = 1
_KIND = 2
_DAY = 3
_WEIGHTS = slice(4, None)
_PLACE, _WHEN, _UNTIL = slice(2), 2, 3
_FAR_CORNER = slice(2, 4)
_AMOUNTS = slice(3, None)

# Sentinel (min, max) for an empty set of ids.
EMPTY_ID_RANGE = (2**63 - 1, -(2**63))


def coordinates(points: pa.Table, *columns: str | np.ndarray | None) -> np.ndarray:
    """Stack ``x``, ``y`` and extra columns, each given as a name, an array, or None for zeros."""
    coords = np.zeros((2 + len(columns), len(points)))
    for row, column in zip(coords, ("x", "y", *columns)):
        if column is not None:
            row[:] = points[column].to_numpy() if isinstance(column, str) else column
    return coords


def distinct_positions(points: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return the distinct (``x``, ``y``) pairs and each point's index into them."""
    x, y = coordinates(points)
    positions, inverse = np.unique(x + 1j * y, return_inverse=True)
    return pa.table({"x": positions.real, "y": positions.imag}), inverse


def group_by_kind(targets: pa.Table, kind: str) -> Iterator[tuple[pa.Scalar, pa.Table]]:
    for key in targets[kind].unique():
        yield key, targets.filter(pc.equal(targets[kind], key))


def _squared_distances(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    return (probes[_X, :, None] - targets[_X]) ** 2 + (
        probes[_Y, :, None] - targets[_Y]
    ) ** 2


def _bisect_masks(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low, high = values.min(), values.max()
    lower_mask = (values < (low + high) / 2) | (values == low)
    return lower_mask, ~lower_mask


def _nearest_candidate_mask(
    targets: np.ndarray, rivals: np.ndarray, probes: np.ndarray
) -> np.ndarray:
    """Return a mask of the targets that could be a probe's nearest neighbour.

    The reference is the point in ``rivals`` nearest the centre of the probes' bounding box. A
    target is a candidate if it is at least as close as the reference to some point in the box.
    """
    low = probes.min(axis=1, keepdims=True)
    high = probes.max(axis=1, keepdims=True)
    reference = rivals[:, _squared_distances((low + high) / 2, rivals).argmin(axis=1)]
    corners = np.where(targets > reference, high, low)
    return ((targets - corners) ** 2).sum(axis=0) <= ((reference - corners) ** 2).sum(
        axis=0
    )


def find_nearest_indices(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the index of each distinct probe's nearest target, breaking ties by lowest index."""
    if probes.shape[1] == 1 or probes.shape[1] * targets.shape[1] <= _DIRECT_PAIRS:
        return _squared_distances(probes, targets).argmin(axis=1)
    is_candidate = _nearest_candidate_mask(targets, targets, probes)
    candidate_indices = np.flatnonzero(is_candidate)
    candidates = targets.compress(is_candidate, axis=1)

    nearest = np.empty(probes.shape[1], dtype=np.int64)
    for mask in _bisect_masks(probes[np.ptp(probes, axis=1).argmax()]):
        nearest[mask] = candidate_indices[
            find_nearest_indices(probes.compress(mask, axis=1), candidates)
        ]
    return nearest


def nearest_active_distances(probes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return each distinct probe's distance to the nearest target active on the probe's day.

    Probes are (x, y, day). Targets are (x, y, start day, exclusive end day). The distance is
    infinite if no target is active.
    """
    first_day = probes[_WHEN].min()
    last_day = probes[_WHEN].max()
    targets = targets.compress(
        (targets[_WHEN] <= last_day) & (targets[_UNTIL] > first_day), axis=1
    )
    if probes.shape[1] == 1 or probes.shape[1] * targets.shape[1] <= _DIRECT_PAIRS:
        days = probes[_WHEN, :, None]
        is_active = (targets[_WHEN] <= days) & (targets[_UNTIL] > days)
        sq_distances = _squared_distances(probes, targets)
        return np.sqrt(sq_distances.min(axis=1, where=is_active, initial=np.inf))
    always_active = targets[_PLACE].compress(
        (targets[_WHEN] <= first_day) & (targets[_UNTIL] > last_day), axis=1
    )
    if always_active.size:
        targets = targets.compress(
            _nearest_candidate_mask(targets[_PLACE], always_active, probes[_PLACE]),
            axis=1,
        )
    extent = np.ptp(probes[_PLACE], axis=1)
    distances = np.empty(probes.shape[1])
    for mask in _bisect_masks(
        probes[extent.argmax() if always_active.size and extent.any() else _WHEN]
    ):
        distances[mask] = nearest_active_distances(
            probes.compress(mask, axis=1), targets
        )
    return distances


def sum_within_radius(
    probes: np.ndarray, targets: np.ndarray, radius_m: float
) -> np.ndarray:
    """Sum each weight per probe over same-kind targets within the radius, on or before its day.

    The coordinates are (x, y, kind, day). Targets also have weights and must be sorted by day.
    """
    low = probes.min(axis=1, keepdims=True)
    high = probes.max(axis=1, keepdims=True)
    below = low[:_DAY] - targets[:_DAY]
    above = targets[:_DAY] - high[:_DAY]
    near_offsets = np.maximum(np.maximum(below, above), 0)
    far_offsets = np.minimum(below, above)
    is_single_kind = low[_KIND, 0] == high[_KIND, 0]
    near_any = (near_offsets[_X] ** 2 + near_offsets[_Y] ** 2 <= radius_m**2) & (
        near_offsets[_KIND] == 0
    )
    near_all = (
        (far_offsets[_X] ** 2 + far_offsets[_Y] ** 2 <= radius_m**2)
        & near_any
        & is_single_kind
    )

    common_targets = targets.compress(near_all, axis=1)
    prefix_sums = np.zeros((len(targets[_WEIGHTS]), common_targets.shape[1] + 1))
    np.cumsum(common_targets[_WEIGHTS], axis=1, out=prefix_sums[:, 1:])
    sums = prefix_sums.take(
        np.searchsorted(common_targets[_DAY], probes[_DAY], side="right"), axis=1
    )

    candidates = targets.compress(near_any & ~near_all, axis=1)
    if probes.shape[1] * candidates.shape[1] <= _DIRECT_PAIRS:
        is_match = _squared_distances(probes, candidates) <= radius_m**2
        is_match &= probes[_KIND, :, None] == candidates[_KIND]
        is_match &= probes[_DAY, :, None] >= candidates[_DAY]
        return sums + candidates[_WEIGHTS] @ is_match.astype(float).T
    for mask in _bisect_masks(
        probes[(high - low)[:_KIND].argmax() if is_single_kind else _KIND]
    ):
        sums[:, mask] += sum_within_radius(
            probes.compress(mask, axis=1), candidates, radius_m
        )
    return sums


def _containment_mask(boxes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    (west, south, east, north), (x, y) = boxes[..., None], targets[_PLACE]
    return (west <= x) & (x <= east) & (south <= y) & (y <= north)


def _aggregate_contained_targets(
    is_contained: np.ndarray, targets: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    kind_starts = np.flatnonzero(
        np.diff(np.maximum.accumulate(targets[_KIND]), prepend=-1)
    )
    kind_counts = np.logical_or.reduceat(
        is_contained & (targets[_KIND] >= 0), kind_starts, axis=1
    ).sum(axis=1)
    id_ranges = [
        ufunc.reduce(
            np.where(is_contained, target_ids, sentinel), axis=1, initial=sentinel
        )
        for ufunc, target_ids, sentinel in zip(
            (np.minimum, np.maximum), ids, EMPTY_ID_RANGE
        )
    ]
    return np.vstack(
        [kind_counts, targets[_AMOUNTS] @ is_contained.astype(float).T]
    ), np.array(id_ranges)


def aggregate_targets_in_boxes(
    boxes: np.ndarray, targets: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of kinds, the sum of each amount, and the min and max id per distinct box.

    Boxes are (west, south, east, north). Targets are (x, y, kind, *amounts), sorted by kind except
    for -1 (null), which may appear anywhere. ``ids`` holds each target's min and max id.
    """
    low, high = boxes.min(axis=1), boxes.max(axis=1)
    in_any = _containment_mask(np.append(low[_PLACE], high[_FAR_CORNER]), targets)
    targets = targets.compress(in_any, axis=1)
    ids = ids.compress(in_any, axis=1)
    if boxes.shape[1] == 1 or boxes.shape[1] * targets.shape[1] <= _DIRECT_PAIRS:
        return _aggregate_contained_targets(
            _containment_mask(boxes, targets), targets, ids
        )

    in_all = _containment_mask(np.append(high[_PLACE], low[_FAR_CORNER]), targets)
    common_stats = _aggregate_contained_targets(in_all[None], targets, ids)
    sums, id_ranges = (stats.repeat(boxes.shape[1], axis=1) for stats in common_stats)
    candidates = targets.compress(~in_all, axis=1)
    ids = ids.compress(~in_all, axis=1)
    # Null out kinds already counted for every box, to avoid double counting.
    candidates[_KIND, np.isin(candidates[_KIND], targets[_KIND, in_all])] = -1
    for mask in _bisect_masks(boxes[(high - low).argmax()]):
        partial_sums, (min_ids, max_ids) = aggregate_targets_in_boxes(
            boxes.compress(mask, axis=1), candidates, ids
        )
        sums[:, mask] += partial_sums
        id_ranges[0, mask] = np.minimum(id_ranges[0, mask], min_ids)
        id_ranges[1, mask] = np.maximum(id_ranges[1, mask], max_ids)
    return sums, id_ranges
