"""Aggregate points by bounding box without materializing box-point pairs.

Each box is a probe (see ``blocks``) located at its south-west corner, so it is processed entirely
in one block. Points are pre-aggregated into *spots*, which are replicated to the tiles whose boxes
could contain them. Points inside every box of a tile collapse to one spot per layer and kind. A
tile that still has too many spots is split, so only spots near box boundaries are kept separate.
"""

from collections.abc import Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import (
    materialize,
    materialize_with_metrics,
    register_pickle_by_value,
)
from shopspan.functions.zorder import BoundingBox
from shopspan.operators.block_search import (
    EMPTY_ID_RANGE,
    aggregate_targets_in_boxes,
    coordinates,
)
from shopspan.operators.blocks import (
    TILE_COLUMN,
    SearchResult,
    SearchSpec,
    search_tiles,
)
from shopspan.operators.lookup import join_lookup

register_pickle_by_value(__name__)

MAX_POINTS_PER_TILE = 500_000

# With this many boxes along a tile's side, a point is replicated to 1.3 tiles on average.
_BOXES_PER_TILE = 8
_MIN_TILE_DEGREES = 1 / 32
# Tolerance in degrees; larger than any floating-point error in a box's size.
_EPSILON = 1e-9

_GROUP_KEYS = ["layer", "kind"]
_BOX_SIZE_EXPRS = {"x": "east - west", "y": "north - south"}
_SUMMARY_SCHEMA = """layer string, row_count bigint, type_count bigint, min_id bigint, max_id bigint,
    mean_lon double, mean_lat double"""

# Column name -> (expression for a single point, function that merges partial aggregates).
_AGGREGATIONS = {
    "row_count": ("1L", "sum"),
    "min_id": ("bigint(id)", "min"),
    "max_id": ("bigint(id)", "max"),
    "_lon_sum": ("lon", "sum"),
    "_lat_sum": ("lat", "sum"),
}


def _parts(offered: DataFrame, sizes: Mapping[str, float]) -> Iterator[DataFrame]:
    """Yield partial aggregates of each tile's candidate points.

    Points inside every box are grouped by layer and kind. Points that may be inside only some
    boxes are also grouped by position.
    """
    in_all = in_any = F.lit(True)
    for axis in _BOX_SIZE_EXPRS:
        coord = F.col(axis)
        min_corner = F.col(f"_min_{axis}")
        max_corner = F.col(f"_max_{axis}")
        in_all &= coord.between(max_corner, min_corner + sizes[f"least_{axis}"])
        in_any &= coord.between(min_corner, max_corner + sizes[f"most_{axis}"])
    agg_exprs = [
        F.expr(f"{agg}({name}) AS {name}") for name, (_, agg) in _AGGREGATIONS.items()
    ]
    representative_coords = (F.min(axis).alias(axis) for axis in _BOX_SIZE_EXPRS)
    yield offered.filter(in_all).groupBy(TILE_COLUMN, *_GROUP_KEYS).agg(
        *representative_coords, *agg_exprs
    )
    yield offered.filter(in_any & ~in_all).groupBy(
        TILE_COLUMN, *_GROUP_KEYS, *_BOX_SIZE_EXPRS
    ).agg(*agg_exprs)


def _summarise_per_layer(boxes: pa.Table, spots: pa.Table) -> Iterator[SearchResult]:
    bounds = coordinates(boxes, "east", "north")
    layers = spots["layer"].unique()
    layer_indices = pc.index_in(spots["layer"], layers).to_numpy()
    for index, layer in enumerate(layers):
        group = spots.filter(layer_indices == index)
        kind_codes = pc.index_in(
            group["kind"], group["kind"].unique(), skip_nulls=True
        ).fill_null(-1)
        group = group.append_column("_kind", kind_codes).sort_by("_kind")
        ids = (
            group[name].fill_null(sentinel)
            for name, sentinel in zip(("min_id", "max_id"), EMPTY_ID_RANGE)
        )
        (kind_count, row_count, lon_sum, lat_sum), (min_ids, max_ids) = (
            aggregate_targets_in_boxes(
                bounds,
                coordinates(group, "_kind", "row_count", "_lon_sum", "_lat_sum"),
                np.array([column.to_numpy() for column in ids]),
            )
        )
        yield {
            "layer": pa.repeat(layer, len(boxes)),
            "row_count": row_count.astype(np.int64),
            "type_count": kind_count.astype(np.int64),
            "min_id": pa.array(min_ids, mask=min_ids > max_ids),
            "max_id": pa.array(max_ids, mask=min_ids > max_ids),
            "mean_lon": lon_sum / np.maximum(row_count, 1),
            "mean_lat": lat_sum / np.maximum(row_count, 1),
        }


def summarise_boxes(
    boxes: DataFrame, points: DataFrame, max_points_per_tile: int = MAX_POINTS_PER_TILE
) -> DataFrame:
    """Return counts, min and max ids and the mean position per distinct box and non-empty layer.

    ``boxes`` has the fields of ``BoundingBox``. ``points`` has ``layer``, ``id``, ``kind`` and a
    valid ``lon`` and ``lat``. ``type_count`` is the number of distinct non-null kinds. The tile
    size is derived from the largest box dimension.
    """
    size_bounds = {"least": ("min", -_EPSILON), "most": ("max", _EPSILON)}
    boxes, sizes = materialize_with_metrics(
        boxes.select(*BoundingBox._fields)
        .filter("west <= east AND south <= north")
        .distinct(),
        **{
            f"{name}_{axis}": F.expr(f"coalesce({agg}({size_expr}), 0)") + tolerance
            for name, (agg, tolerance) in size_bounds.items()
            for axis, size_expr in _BOX_SIZE_EXPRS.items()
        },
    )
    tile_size = max(_BOXES_PER_TILE * max(sizes.values()), _MIN_TILE_DEGREES)
    boxes = boxes.withColumns({"x": F.col("west"), "y": F.col("south")})
    boxes = boxes.withColumn(
        TILE_COLUMN,
        F.concat_ws(
            "/", *(F.floor(F.col(axis) / tile_size) for axis in _BOX_SIZE_EXPRS)
        ),
    )
    corner_bounds = boxes.groupBy(TILE_COLUMN).agg(
        *(
            F.expr(f"{agg}({axis}) AS _{agg}_{axis}")
            for axis in _BOX_SIZE_EXPRS
            for agg in ("min", "max")
        )
    )

    initial_exprs = (f"{expr} AS {name}" for name, (expr, _) in _AGGREGATIONS.items())
    spots = points.selectExpr(*_GROUP_KEYS, "lon AS x", "lat AS y", *initial_exprs)
    for axis in _BOX_SIZE_EXPRS:
        tile_range = (
            F.floor((F.col(axis) - offset) / tile_size)
            for offset in (sizes[f"most_{axis}"], 0)
        )
        spots = spots.withColumn(f"_line_{axis}", F.explode(F.sequence(*tile_range)))
    spots = spots.withColumn(TILE_COLUMN, F.concat_ws("/", "_line_x", "_line_y"))

    def filter_candidates(offered: DataFrame) -> DataFrame:
        return reduce(DataFrame.unionByName, _parts(offered, sizes))

    spots = materialize(
        filter_candidates(join_lookup(spots, corner_bounds, [TILE_COLUMN], "inner"))
    )
    summaries = search_tiles(
        boxes,
        spots,
        SearchSpec(_summarise_per_layer, _SUMMARY_SCHEMA),
        filter_candidates,
        max_points_per_tile,
    )
    return summaries.filter("row_count > 0").drop(*_BOX_SIZE_EXPRS)
