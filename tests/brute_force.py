"""Brute-force reference implementations for verifying the operators."""

import numpy as np
import pandas as pd


def distances(probes: pd.DataFrame, targets: pd.DataFrame) -> np.ndarray:
    """Return the Euclidean distance matrix, with a row per probe and a column per target."""
    dx, dy = (
        probes[axis].to_numpy()[:, None] - targets[axis].to_numpy() for axis in "xy"
    )
    return np.sqrt(dx * dx + dy * dy)


def count_concordance_pairs(days, event, score) -> tuple[int, int, int]:
    """Count the comparable, concordant and tied pairs."""
    days, event, score = (
        np.asarray(values)[:, None] for values in (days, event, score)
    )
    comparable = (event == 1) & ((days < days.T) | ((days == days.T) & (event.T == 0)))
    return tuple(
        int(np.sum(comparable & mask))
        for mask in (True, score < score.T, score == score.T)
    )


def c_index(days, event, score) -> float | None:
    comparable, concordant, tied = count_concordance_pairs(days, event, score)
    return (concordant + tied / 2) / comparable if comparable else None


def auc(label, score) -> float:
    label = np.asarray(label)
    score = np.asarray(score)
    positive = score[label == 1][:, None]
    negative = score[label == 0]
    return float(np.mean(positive > negative) + np.mean(positive == negative) / 2)


def kaplan_meier(duration, event, horizon: float) -> float:
    duration, event = np.asarray(duration), np.asarray(event)
    times = np.unique(duration[duration <= horizon])
    return float(
        np.prod([1 - event[duration == t].sum() / (duration >= t).sum() for t in times])
    )


def is_inside(x: int, y: int, rings: list[list[tuple[int, int]]]) -> bool:
    """Run a point-in-polygon test using each ring's winding angle. Assumes integer coordinates."""
    enclosing_count = 0
    for ring in rings:
        starts = np.array(ring) - (x, y)
        ends = np.roll(starts, -1, axis=0)
        cross = starts[:, 0] * ends[:, 1] - starts[:, 1] * ends[:, 0]
        dot = (starts * ends).sum(axis=1)
        if np.any((cross == 0) & (dot <= 0)):
            return False
        enclosing_count += abs(np.arctan2(cross, dot).sum()) > np.pi
    return enclosing_count % 2 == 1


def flood_fill_zones(
    cells: set[tuple[int, int]],
) -> dict[tuple[int, int], tuple[int, int]]:
    """Map each cell to the smallest cell in its connected component, using flood fill."""
    components = {}
    for start in sorted(cells):
        stack = [start]
        while stack:
            x, y = stack.pop()
            if (x, y) in cells and (x, y) not in components:
                components[x, y] = start
                stack += [(x + 1, y), (x - 1, y), (x, y + 1), (x, y - 1)]
    return components
