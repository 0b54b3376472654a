"""Z-order (Morton) keys for the supported area. Nearby points usually have nearby keys.

The area fits in a 16-degree square, and each *level* halves the cell size along both axes. A
point's key interleaves the bits of its column and row index at the finest level, so every cell at
every level maps to one contiguous key range.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.operators import crs

LEVELS = 30
SPAN_DEGREES = 16.0

_ORIGIN = {"lon": crs.SUPPORTED_LON_RANGE[0], "lat": crs.SUPPORTED_LAT_RANGE[0]}
# The shifts and masks that move bit i of a number to bit 2i.
_BIT_SPREAD_MASKS = [
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
]


class BoundingBox(NamedTuple):
    """A map viewport in WGS84 degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float


def cell_index_at_level(degrees: Column, axis: str, level: int) -> Column:
    """Return a coordinate's cell column (axis 'lon') or row (axis 'lat') at the given level."""
    return F.floor((degrees - _ORIGIN[axis]) * (2**level / SPAN_DEGREES))


def with_zorder_key(df: DataFrame, key_col: str, in_area: Column) -> DataFrame:
    """Add the Z-order key of ``lon`` and ``lat`` where ``in_area`` is true, and null elsewhere."""
    bits = {
        f"_{axis}": F.when(in_area, cell_index_at_level(F.col(axis), axis, LEVELS))
        for axis in _ORIGIN
    }
    df = df.withColumns(bits)
    for shift, mask in _BIT_SPREAD_MASKS:
        spread = {
            axis: F.expr(f"({axis} | shiftleft({axis}, {shift})) & {mask}")
            for axis in bits
        }
        df = df.withColumns(spread)
    return df.withColumn(key_col, F.expr("_lon | shiftleft(_lat, 1)")).drop(*bits)


def _finest_cell_index(degrees: float, axis: str) -> int:
    fraction = min(max((degrees - _ORIGIN[axis]) / SPAN_DEGREES, -1.0), 1.0)
    return math.floor(fraction * 2**LEVELS)


def key_ranges(bbox: BoundingBox, max_cells: int = 64) -> list[tuple[int, int]]:
    """Return sorted, inclusive key ranges that cover a bounding box.

    Uses the finest level at which the box intersects at most ``max_cells`` cells.
    """
    west = _finest_cell_index(bbox.west, "lon")
    east = _finest_cell_index(bbox.east, "lon")
    south = _finest_cell_index(bbox.south, "lat")
    north = _finest_cell_index(bbox.north, "lat")
    cells, shift = [(0, 0, 0)], LEVELS
    while shift and cells:
        child_shift = shift - 1
        children = [
            (4 * key + 2 * dy + dx, 2 * column + dx, 2 * row + dy)
            for key, column, row in cells
            for dy in (0, 1)
            for dx in (0, 1)
            if west >> child_shift <= 2 * column + dx <= east >> child_shift
            and south >> child_shift <= 2 * row + dy <= north >> child_shift
        ]
        if len(children) > max_cells:
            break
        cells, shift = children, child_shift
    ranges: list[tuple[int, int]] = []
    for key, _, _ in cells:
        first = key << 2 * shift
        last = (key + 1 << 2 * shift) - 1
        if ranges and ranges[-1][1] + 1 == first:
            first = ranges.pop()[0]
        ranges.append((first, last))
    return ranges
