"""Connected components (zones) of grid cells.

Components are merged within small tiles first, then across tile boundaries using progressively
larger tiles. Each task processes only one tile's unresolved edges, so its load is bounded by the
tile's geometry, and the number of iterations does not depend on a component's graph diameter.
"""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.execution import (
    materialize,
    materialize_with_metrics,
    register_pickle_by_value,
)
from shopspan.operators.lookup import Lookup

register_pickle_by_value(__name__)

_INITIAL_TILE_CELLS = 128
_TILE_GROWTH_FACTOR = 16


def _label(cell_x: Column, cell_y: Column) -> Column:
    """Pack cell coordinates into a bigint that preserves (cell_x, cell_y) sort order."""
    return F.shiftleft(cell_x.cast("bigint"), 32) + cell_y


def _merge_labels(links: pd.DataFrame) -> pd.DataFrame:
    """Run union-find on one tile's edges, mapping each label to the smallest in its component."""
    parent: dict[int, int] = {}

    def find_root(label: int) -> int:
        while parent.setdefault(label, label) != label:
            parent[label] = parent[parent[label]]
            label = parent[label]
        return label

    for src, dst in zip(links["one"].tolist(), links["other"].tolist()):
        low, high = sorted((find_root(src), find_root(dst)))
        parent[high] = low
    return pd.DataFrame(
        {"label": list(parent), "merged": [find_root(label) for label in parent]}
    )


def _relabel(df: DataFrame, column: str, label_mapping: Lookup) -> DataFrame:
    joined = label_mapping.join(df.withColumn("label", F.col(column)), ["label"])
    return joined.withColumn(column, F.coalesce("merged", column)).drop(
        "label", "merged"
    )


def with_zones(cells: DataFrame) -> DataFrame:
    """Add ``zone_x`` and ``zone_y``: the smallest cell in each 4-connected component.

    ``cells`` must hold the distinct cells of points with valid coordinates, whose ``cell_x`` and
    ``cell_y`` are positive.
    """
    x, y = F.col("cell_x"), F.col("cell_y")
    cells = materialize(cells.withColumn("zone", _label(x, y)))
    neighbours_sql = "inline(array((cell_x + 1, cell_y + 0), (cell_x + 0, cell_y + 1)))"
    edges = (
        cells.selectExpr(
            "cell_x", "cell_y", "zone AS one", f"{neighbours_sql} AS (to_x, to_y)"
        )
        .withColumn("other", _label(F.col("to_x"), F.col("to_y")))
        .join(cells.select(F.col("zone").alias("other")), "other", "semi")
    )
    tile_width = _INITIAL_TILE_CELLS
    while True:
        edges, metrics = materialize_with_metrics(
            edges.where("one != other"), count=F.count("*")
        )
        if metrics["count"] == 0:
            break
        tile_cols = {
            "tile_x": F.floor(x / tile_width),
            "tile_y": F.floor(y / tile_width),
        }
        intra_tile_edges = edges.withColumns(tile_cols).where(
            f"floor(to_x / {tile_width}) = tile_x AND floor(to_y / {tile_width}) = tile_y"
        )
        label_mapping = Lookup(
            intra_tile_edges.groupBy(*tile_cols).applyInPandas(
                _merge_labels, "label bigint, merged bigint"
            )
        )
        cells = _relabel(cells, "zone", label_mapping)
        edges = _relabel(_relabel(edges, "one", label_mapping), "other", label_mapping)
        tile_width *= _TILE_GROWTH_FACTOR
    return cells.selectExpr(
        "* EXCEPT (zone)",
        "int(shiftright(zone, 32)) AS zone_x",
        "int(zone & 4294967295) AS zone_y",
    )
