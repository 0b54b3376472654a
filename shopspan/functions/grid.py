"""The 250 m EPSG:5179 grid used for published population data and for maps."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CELL_SIZE_M = 250.0
CELL_COLUMNS = ["cell_x", "cell_y"]


def point_to_cell() -> dict[str, Column]:
    """Compute the grid indices ``cell_x`` and ``cell_y`` from the columns ``x`` and ``y``."""
    return {
        f"cell_{axis}": F.floor(F.col(axis) / CELL_SIZE_M).cast("int") for axis in "xy"
    }


def cell_to_centre() -> dict[str, Column]:
    """Compute the cell centre ``x`` and ``y`` from the columns ``cell_x`` and ``cell_y``."""
    return {axis: (F.col(f"cell_{axis}") + 0.5) * CELL_SIZE_M for axis in "xy"}
