"""Exact nearest-neighbour search for each kind of target, with no maximum distance.

Any target may be the nearest, so all targets and probes start in one tile. When a tile is split,
each subtile's candidates are the targets within a per-side *search radius* of its bounding box. A
probe's nearest target cannot lie farther beyond a side than the largest nearest-target distance
along that side. The subtile then selects a *pivot* per kind: the candidate closest to the centre of
its box. Any other candidate is pruned if it is farther than the pivot from the box corner in its
direction (the filtering rule of Kanungo et al. 2002). The search radius is small where targets are
dense, and the pivot prunes most candidates where they are far away.

For targets with active date ranges, the initial tiles are calendar years, and only a target that is
active all year can be a pivot.
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics, register_pickle_by_value
from shopspan.operators import blocks
from shopspan.operators.block_search import (
    group_by_kind,
    coordinates,
    distinct_positions,
    nearest_active_distances,
    find_nearest_indices,
)
from shopspan.operators.blocks import TILE_COLUMN, SearchResult, SearchSpec
from shopspan.operators.lookup import Lookup, join_lookup

register_pickle_by_value(__name__)

_TARGETS_PER_BLOCK = 100_000
# Resolution of the search radius estimate. Lower values widen the radius but never change results.
_SQUARES_PER_AXIS = 256
_POINTS_PER_SIDE = 32

_SEARCH_RADIUS_COLUMNS = ("_south", "_east", "_north", "_west")
_WITHIN_SEARCH_BOUNDS = """
    x BETWEEN _min_x - _west AND _max_x + _east AND y BETWEEN _min_y - _south AND _max_y + _north"""

_SQ_DIST_TO_CENTRE = " + ".join(
    f"pow({a} - (_min_{a} + _max_{a}) / 2, 2)" for a in "xy"
)
_PIVOT_EXPRS = [f"min_by({a}, {_SQ_DIST_TO_CENTRE}) AS _favourite_{a}" for a in "xy"]
_CORNER_EXPRS = {a: f"if({a} > _favourite_{a}, _max_{a}, _min_{a})" for a in "xy"}
_SQ_DIST_TO_CORNER = " + ".join(f"pow({a} - {_CORNER_EXPRS[a]}, 2)" for a in "xy")
_PIVOT_SQ_DIST_TO_CORNER = " + ".join(
    f"pow(_favourite_{a} - {_CORNER_EXPRS[a]}, 2)" for a in "xy"
)


def _with_search_radii(parts: pa.Table, squares: pa.Table) -> pa.Table:
    """Add an upper bound on the nearest-target distance along each side of a subtile's box."""
    west, east, south, north = (
        parts[f"_{bound}_{a}"] for a in "xy" for bound in ("min", "max")
    )
    corners = np.array([[west, east, east, west], [south, south, north, north]])
    next_corners = np.roll(corners, -1, axis=1)
    (x, y), steps = np.linspace(
        corners, next_corners, _POINTS_PER_SIDE, retstep=True, axis=-1
    )
    positions, inverse_indices = distinct_positions(
        pa.table({"x": x.ravel(), "y": y.ravel()})
    )
    samples = coordinates(positions)
    centres = coordinates(squares)
    distances = np.hypot(
        *(samples - centres[:, find_nearest_indices(samples, centres)])
    )
    # A point may be half a step from the nearest sample, and a target at the corner of its square.
    margin = np.hypot(*steps) / 2 + 0.75 * parts["_square_m"].to_numpy()
    radii = distances[inverse_indices].reshape(x.shape).max(axis=-1) + margin
    return pa.table(
        [*parts.columns, *radii], [*parts.column_names, *_SEARCH_RADIUS_COLUMNS]
    )


def _join_candidate_targets(targets: DataFrame, boxes: Lookup, kind: str) -> DataFrame:
    """Join each target to the boxes whose search bounds contain it.

    Search radii are measured to occupied grid squares, which are few however dense the tile is.
    """
    keys = [TILE_COLUMN, kind]
    targets = targets.dropna(subset=["x", "y"])
    width = F.expr("greatest(max(x) - min(x), max(y) - min(y), 1D)")
    grids = Lookup(
        targets.groupBy(keys).agg((width / _SQUARES_PER_AXIS).alias("_square_m"))
    )
    centre_exprs = (f"(floor({a} / _square_m) + 0.5D) * _square_m AS {a}" for a in "xy")
    squares = (
        grids.join(targets, keys, "inner")
        .selectExpr(
            f"{TILE_COLUMN} AS _in_tile", f"`{kind}` AS _of_kind", *centre_exprs
        )
        .distinct()
        .groupBy("_in_tile", "_of_kind")
    )
    subtiles = boxes.join(grids.table, [TILE_COLUMN], "inner").dropna()
    schema = ", ".join(
        [
            subtiles.schema.toDDL(),
            *(f"{name} double" for name in _SEARCH_RADIUS_COLUMNS),
        ]
    )
    search_bounds = (
        subtiles.groupBy(keys).cogroup(squares).applyInArrow(_with_search_radii, schema)
    )
    return Lookup(search_bounds).join(
        targets, keys, "inner", F.expr(_WITHIN_SEARCH_BOUNDS)
    )


def _prune_candidates(offered: DataFrame, kind: str) -> DataFrame:
    pivots = offered.groupBy(TILE_COLUMN, kind).agg(*map(F.expr, _PIVOT_EXPRS))
    joined = join_lookup(offered, pivots, [TILE_COLUMN, kind], "inner")
    return joined.filter(f"{_SQ_DIST_TO_CORNER} <= {_PIVOT_SQ_DIST_TO_CORNER}")


def _run_search(
    search: SearchSpec,
    probes: DataFrame,
    targets: DataFrame,
    kind: str,
    targets_per_block: int,
) -> DataFrame:
    target_lookup = Lookup(
        targets.dropna(subset=kind).groupBy(kind, "x", "y").agg(F.expr("min(id) _id"))
    )
    if blocks.can_broadcast(target_lookup, targets_per_block):
        return blocks.search_broadcast(probes, target_lookup, search)
    tiled_inputs = (
        points.withColumn(TILE_COLUMN, F.lit(""))
        for points in (probes, target_lookup.table)
    )
    join_candidates = partial(_join_candidate_targets, kind=kind)
    prune = partial(_prune_candidates, kind=kind)
    return blocks.search_tiles(
        *tiled_inputs, search, prune, targets_per_block, offer=join_candidates
    )


def _search_per_kind(
    probes: pa.Table, targets: pa.Table, kind: str
) -> Iterator[SearchResult]:
    positions, inverse_indices = distinct_positions(probes)
    probe_coords = coordinates(positions)
    for kind_value, kind_targets in group_by_kind(targets.sort_by("_id"), kind):
        target_coords = coordinates(kind_targets)
        nearest_indices = find_nearest_indices(probe_coords, target_coords)
        distances = np.sqrt(
            ((probe_coords - target_coords[:, nearest_indices]) ** 2).sum(axis=0)
        )
        yield {
            kind: pa.repeat(kind_value, len(probes)),
            "target_id": kind_targets["_id"].take(nearest_indices[inverse_indices]),
            "distance_m": distances[inverse_indices],
        }


def nearest_per_kind(
    probes: DataFrame,
    targets: DataFrame,
    kind: str,
    targets_per_block: int = _TARGETS_PER_BLOCK,
) -> DataFrame:
    """Return the nearest ``target_id`` and its ``distance_m`` per probe and non-null ``kind``.

    Both inputs must contain distinct rows with valid ``x`` and ``y`` coordinates. Ties are broken
    by the smallest target ``id``.
    """
    fields = (
        f"{targets.select(kind).schema.toDDL()}, target_id bigint, distance_m double"
    )
    search = SearchSpec(partial(_search_per_kind, kind=kind), fields)
    return _run_search(search, probes, targets, kind, targets_per_block)


def with_nearest_distances(
    probes: DataFrame, targets: DataFrame, kind: str, kind_by_column: Mapping[str, str]
) -> DataFrame:
    """Add the distance in metres to the nearest target of each kind in ``kind_by_column``.

    The keys name the output columns. A column is null if there is no target of its kind.
    """

    def search_block(
        block_probes: pa.Table, block_targets: pa.Table
    ) -> Iterator[SearchResult]:
        results = _search_per_kind(block_probes, block_targets, kind)
        distances = {
            result[kind][0].as_py(): result["distance_m"] for result in results
        }
        nulls = pa.nulls(len(block_probes), pa.float64())
        yield {
            column: distances.get(kind_value, nulls)
            for column, kind_value in kind_by_column.items()
        }

    search = SearchSpec(
        search_block, ", ".join(f"`{column}` double" for column in kind_by_column)
    )
    filtered_targets = targets.filter(F.col(kind).isin(*kind_by_column.values()))
    return _run_search(search, probes, filtered_targets, kind, _TARGETS_PER_BLOCK)


def _prune_yearly_candidates(offered: DataFrame) -> DataFrame:
    pivots = (
        offered.filter("_all_year").groupBy(TILE_COLUMN).agg(*map(F.expr, _PIVOT_EXPRS))
    )
    joined = join_lookup(offered, pivots, [TILE_COLUMN])
    return joined.filter(
        f"_favourite_x IS NULL OR {_SQ_DIST_TO_CORNER} <= {_PIVOT_SQ_DIST_TO_CORNER}"
    )


def _explode_by_year(periods: DataFrame, years: Sequence[int]) -> DataFrame:
    """Return one row per period and overlapping year in ``years``, with the year as its tile."""
    year_start, year_end = (
        f"unix_date(make_date(_year, {day}))" for day in ("1, 1", "12, 31")
    )
    covers_year = f"_from <= {year_start} AND _until > {year_end} AS _all_year"
    return (
        periods.withColumn("_year", F.explode(F.lit(list(years)).cast("array<int>")))
        .filter(f"_from <= {year_end} AND _until > {year_start}")
        .selectExpr(*periods.columns, covers_year, f"string(_year) AS {TILE_COLUMN}")
    )


def with_nearest_active_distance(
    probes: DataFrame,
    periods: DataFrame,
    date_col: str,
    output_col: str,
    targets_per_block: int = _TARGETS_PER_BLOCK,
) -> DataFrame:
    """Add ``output_col``, the distance in metres to the nearest target active on ``date_col``.

    ``periods`` has ``x``, ``y``, ``open_date`` (inclusive) and ``close_date`` (exclusive), where
    null means unbounded. The distance is null if no target is active or the probe's date is null.
    """

    def search_block(
        block_probes: pa.Table, block_targets: pa.Table
    ) -> Iterator[SearchResult]:
        days = block_probes[date_col].cast(pa.int32()).cast(pa.float64())
        probe_coords = coordinates(block_probes, days.fill_null(0).to_numpy())
        probe_coords, inverse_indices = np.unique(
            probe_coords, axis=1, return_inverse=True
        )
        distances = nearest_active_distances(
            probe_coords, coordinates(block_targets, "_from", "_until")
        )[inverse_indices]
        yield {
            output_col: pa.array(
                distances, mask=np.isinf(distances) | days.is_null().to_numpy()
            )
        }

    search = SearchSpec(search_block, f"`{output_col}` double")
    date_bounds = (
        "coalesce(unix_date(open_date), double('-inf')) AS _from",
        "coalesce(unix_date(close_date), double('inf')) AS _until",
    )
    target_lookup = Lookup(
        periods.selectExpr("x", "y", *date_bounds).filter("_from < _until").distinct()
    )
    if blocks.can_broadcast(target_lookup, targets_per_block):
        return blocks.search_broadcast(probes, target_lookup, search)
    probes, metrics = materialize_with_metrics(
        probes, years=F.to_json(F.collect_set(F.year(date_col)))
    )
    tiled_probes = probes.withColumn(
        TILE_COLUMN, F.coalesce(F.year(date_col).cast("string"), F.lit(""))
    )
    targets = _explode_by_year(target_lookup.table, json.loads(metrics["years"]))
    return blocks.search_tiles(
        tiled_probes, targets, search, _prune_yearly_candidates, targets_per_block
    )
