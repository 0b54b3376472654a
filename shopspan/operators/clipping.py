"""Exact intersection areas between polygons and grid cells.

Spark splits each polygon into bands, one per grid row, to distribute large polygons across tasks.
Within a band, scanlines through all vertices and edge intersections form slabs in which the edge
order is constant and every second gap between edges is interior. This even-odd rule handles holes,
islands, ring orientation and intersecting rings without special cases.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import register_pickle_by_value
from shopspan.functions.grid import CELL_SIZE_M
from shopspan.operators.polygons import extract_edges, project_vertices

register_pickle_by_value(__name__)

_SIDES_AT_ONCE = 1 << 20
# Areas below this threshold, in square metres, are treated as rounding error.
_MIN_AREA_M2 = 1e-8
_PARTS_TYPE = pa.list_(pa.struct({"cell_x": pa.int32(), "part_m2": pa.float64()}))


def _each(first: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand integer ranges into parallel arrays of range indices and values."""
    range_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        range_idx,
        np.arange(len(range_idx)) + (first - np.cumsum(counts) + counts)[range_idx],
    )


def _trapezoid_sides(
    edges: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of the slanted trapezoid sides in a band from y = 0 to ``CELL_SIZE_M``.

    Each batch holds arrays of bottom x, top x and signed height (negative for a western side).
    """
    x1, y1, x2, y2 = edges
    stack = [np.unique(np.clip([y1, y2], 0, CELL_SIZE_M))]
    while stack:
        lines = stack.pop()
        first, stop = np.searchsorted(lines, np.clip([y1, y2], lines[0], lines[-1]))
        if (stop - first).sum() > _SIDES_AT_ONCE and len(lines) > 2:
            stack += [lines[: len(lines) // 2 + 1], lines[len(lines) // 2 :]]
            continue
        edge, slab = _each(first, stop - first)
        edge_fraction = (lines[[slab, slab + 1]] - y1[edge]) / (y2 - y1)[edge]
        x_coords = x1[edge] + edge_fraction * (x2 - x1)[edge]
        order = np.lexsort((x_coords.sum(axis=0), slab))
        x_coords, slab = x_coords[:, order], slab[order]
        heights, (dx_bottom, dx_top) = np.diff(lines)[slab], np.diff(x_coords)

        idx = np.flatnonzero((np.diff(slab) == 0) & (dx_bottom * dx_top < 0))
        idx = idx[
            np.minimum(abs(dx_bottom[idx]), abs(dx_top[idx])) * heights[idx]
            > _MIN_AREA_M2
        ]
        crossings = lines[slab[idx]] + heights[idx] * dx_bottom[idx] / (
            dx_bottom[idx] - dx_top[idx]
        )
        if len(idx) and not np.isin(crossings, lines).all():
            stack.append(np.union1d(lines, crossings))
        else:
            heights[::2] *= -1
            yield *x_coords, heights


def band_areas(edges: np.ndarray) -> np.ndarray:
    """Return the polygon area per cell, given edges (x1, y1, x2, y2) relative to the first cell."""
    size = CELL_SIZE_M
    areas = np.zeros(int(edges[::2].max() // size) + 1)
    for x_bottom, x_top, heights in _trapezoid_sides(edges):
        x_min = np.minimum(x_bottom, x_top)
        x_max = np.maximum(x_bottom, x_top)
        first, last = (
            (np.array([x_min, x_max]) // size).astype(int).clip(0, len(areas) - 1)
        )
        # Each side adds the signed area to its west: whole cells, plus part of those it crosses.
        areas[:-1] += (
            size * np.bincount(first, heights, len(areas))[:0:-1].cumsum()[::-1]
        )
        side, cell = _each(first, last - first + 1)
        start = x_min[side] - cell * size
        end = x_max[side] - cell * size
        x_entry = start.clip(0, size)
        x_exit = end.clip(0, size)
        integral = (x_exit - x_entry) * (x_exit + x_entry) / 2 + size * (
            end - size
        ).clip(min=0)
        mean_width = np.divide(integral, end - start, out=x_entry, where=end > start)
        areas += np.bincount(cell, heights[side] * mean_width, len(areas))
    return areas


def _clip_bands_to_cells(bands: pa.Array, rows: pa.Array) -> pa.Array:
    all_edges = np.array([coord.to_numpy() for coord in bands.flatten().flatten()])
    offsets = np.cumsum(bands.value_lengths().to_numpy())
    parts = []
    for edges, row in zip(np.split(all_edges, offsets[:-1], axis=1), rows.to_pylist()):
        column = int(edges[::2].min() // CELL_SIZE_M)
        areas = band_areas(edges - CELL_SIZE_M * np.array([[column], [row]] * 2))
        parts.append(
            [part for part in enumerate(areas, column) if part[1] > _MIN_AREA_M2]
        )
    return pa.array(parts, _PARTS_TYPE)


def clip_districts_to_cells(districts: DataFrame) -> DataFrame:
    """Return bas_id, cell_x, cell_y and the intersection area ``part_m2`` per district and cell.

    A district's parts sum to its area. Districts with zero-area geometry keep rows with a null part.
    """
    rows_expr = f"sequence(int(floor(e.y1 / {CELL_SIZE_M}D)), int(floor(e.y2 / {CELL_SIZE_M}D)))"
    clip_udf = F.arrow_udf(
        _clip_bands_to_cells, "array<struct<cell_x: int, part_m2: double>>"
    )
    return (
        extract_edges(project_vertices(districts))
        .selectExpr("bas_id", "e", f"explode({rows_expr}) AS cell_y")
        .repartition("bas_id", "cell_y")
        .groupBy("bas_id", "cell_y")
        .agg(F.collect_list("e").alias("edges"))
        .select("bas_id", "cell_y", F.inline_outer(clip_udf("edges", "cell_y")))
        .select("bas_id", "cell_x", "cell_y", "part_m2")
    )
