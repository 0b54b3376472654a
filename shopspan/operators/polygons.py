"""Projection of district polygons to metres, and point-in-polygon joins against them."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics
from shopspan.operators import crs
from shopspan.operators.lookup import Lookup
from shopspan.operators.projection import reproject_to_wgs84, with_xy

DISTRICT_GRIDS_KEY = "spark.shopspan.districtGrids"

_EDGES_PER_SLAB = 10
# Allow even a small layer to cover this many grid squares, so that one huge polygon can't coarsen
# the grid for all the others.
_EXTRA_SQUARE_BUDGET = 250_000

_PERIMETER_EXPR = """
    aggregate(
        flatten(transform(rings, ring -> zip_with(
            ring, concat(slice(ring, 2, size(ring)), slice(ring, 1, 1)),
            (a, b) -> hypot(b.x - a.x, b.y - a.y)))),
        0D, (total, metres) -> total + metres)"""

# Eastward ray casting with the even-odd rule. A point on an edge yields null, which propagates
# through the remaining edges.
_IS_INSIDE_EXPR = """
    aggregate(_edges, false, (inside, e) -> CASE
        WHEN y < e.y1 OR y > e.y2 OR x > greatest(e.x1, e.x2) THEN inside
        WHEN x < least(e.x1, e.x2) OR (e.x2 - e.x1) * (y - e.y1) > (e.y2 - e.y1) * (x - e.x1)
            THEN inside != (y < e.y2)
        WHEN (e.x2 - e.x1) * (y - e.y1) < (e.y2 - e.y1) * (x - e.x1) THEN inside
        END)"""


def _collect_ordered(order_col: str, value: Column) -> Column:
    return F.sort_array(F.collect_list(F.struct(order_col, value.alias("value"))))[
        "value"
    ]


def get_district_grids(spark: SparkSession) -> tuple[int, ...]:
    """Return the projected EPSG codes accepted for vertices: 5179 and any set in the session."""
    configured_codes = (
        spark.conf.get(DISTRICT_GRIDS_KEY, str(crs.CENTRAL_BELT))
        .replace(",", " ")
        .split()
    )
    epsg_codes = {crs.UNIFIED, *map(int, configured_codes)}
    if not epsg_codes <= crs.GRIDS.keys():
        raise ValueError(
            f"{DISTRICT_GRIDS_KEY} may list {', '.join(map(str, crs.GRIDS))}"
        )
    return tuple(sorted(epsg_codes))


def project_vertices(districts: DataFrame) -> DataFrame:
    """Return ``x`` and ``y`` in EPSG:5179 for each ``bas_id``, ``ring_no`` and ``vertex_no``.

    A null ``x`` marks an invalid geometry: a ring is null or empty, a vertex is null or out of
    bounds, or the CRS is neither WGS84 nor in ``get_district_grids``. A district's vertices all
    come from one input row, so collecting them back into one row is always safe.
    """
    vertex_keys = ["bas_id", "ring_no", "vertex_no"]
    source_vertices = (
        districts.withColumn("epsg", F.expr(f"coalesce(epsg, {crs.UNIFIED})"))
        .selectExpr("bas_id", "epsg", "posexplode(rings) AS (ring_no, ring)")
        .selectExpr(
            "bas_id", "epsg", "ring_no", "posexplode_outer(ring) AS (vertex_no, given)"
        )
        .selectExpr("*", "given.x AS lon", "given.y AS lat")
    )
    projected = with_xy(
        reproject_to_wgs84(
            source_vertices,
            F.col("epsg"),
            get_district_grids(source_vertices.sparkSession),
        )
    )
    # For vertices already in EPSG:5179, the WGS84 round trip only validates; it must not move them.
    keep_original = f"epsg = {crs.UNIFIED} AND x IS NOT NULL"
    return projected.selectExpr(
        *vertex_keys, *(f"if({keep_original}, given.{a}, {a}) AS {a}" for a in "xy")
    )


def project_shapes(districts: DataFrame) -> DataFrame:
    """Return the districts that have a valid geometry, with ``rings`` and bounds in EPSG:5179."""
    bounds = [(bound, axis) for bound in ("min", "max") for axis in "xy"]
    return (
        project_vertices(districts)
        .groupBy("bas_id", "ring_no")
        .agg(
            _collect_ordered("vertex_no", F.struct("x", "y")).alias("ring"),
            F.expr("every(x IS NOT NULL) AS whole"),
            *(F.expr(f"{bound}({axis}) AS {bound}_{axis}") for bound, axis in bounds),
        )
        .groupBy("bas_id")
        .agg(
            _collect_ordered("ring_no", F.col("ring")).alias("rings"),
            F.expr("every(whole) AS whole"),
            *(
                F.expr(f"{bound}({bound}_{axis}) AS {bound}_{axis}")
                for bound, axis in bounds
            ),
        )
        .filter("whole")
        .drop("whole")
    )


def perimeter() -> Column:
    """Return the total length of all rings in the ``rings`` column."""
    return F.expr(_PERIMETER_EXPR)


def _slab_index_expr(y: str) -> str:
    return f"floor(({y} - _base) / _height)"


def extract_edges(vertices: DataFrame) -> DataFrame:
    """Return one row per edge ``e``, lower endpoint first, with its polygon's dimensions."""
    ring_window = "(PARTITION BY bas_id, ring_no ORDER BY vertex_no)"
    district_window = "(PARTITION BY bas_id)"
    vertex_pairs = vertices.selectExpr(
        "*",
        *(
            f"coalesce(lead({a}) OVER {ring_window}, first({a}) OVER {ring_window}) AS next_{a}"
            for a in "xy"
        ),
        *(
            f"{bound}({a}) OVER {district_window} AS {bound}_{a}"
            for bound in ("min", "max")
            for a in "xy"
        ),
        f"count(*) OVER {district_window} AS vertices",
        f"count(x) OVER {district_window} AS placed",
    )
    return vertex_pairs.filter("placed = vertices").selectExpr(
        "bas_id",
        "greatest(max_x - min_x, max_y - min_y, 1D) AS _extent",
        "min_y AS _base",
        f"(max_y - min_y) / ceil(vertices / {_EDGES_PER_SLAB}) + 0.001D AS _height",
        "if(y <= next_y, struct(x AS x1, y AS y1, next_x AS x2, next_y AS y2),"
        " struct(next_x AS x1, next_y AS y1, x AS x2, y AS y2)) AS e",
    )


def _split_into_slabs(edges: DataFrame) -> DataFrame:
    """Split each polygon into equal-height horizontal slabs, each with the edges that overlap it.

    Slab boundaries are padded by a millimetre to absorb floating-point error.
    """
    slab_indices = f"sequence({_slab_index_expr('e.y1')}, {_slab_index_expr('e.y2')})"
    return (
        edges.selectExpr("*", f"explode_outer({slab_indices}) AS _slab")
        .groupBy("bas_id", "_extent", "_base", "_height", "_slab")
        .agg(
            F.collect_list("e").alias("_edges"),
            F.expr("min(least(e.x1, e.x2)) AS _west"),
            F.expr("max(greatest(e.x1, e.x2)) AS _east"),
            F.expr("_base + _slab * _height - 0.001D AS _south"),
            F.expr("_base + (_slab + 1) * _height + 0.001D AS _north"),
        )
    )


class DistrictIndex:
    """A spatial index that runs point-in-polygon queries as an equi-join on grid squares.

    Each polygon is split into horizontal slabs of about ten edges, and each slab is indexed by the
    squares it overlaps. A point is joined to the slabs in its square and tested only against the
    edges of those that contain it, so a polygon with thousands of vertices costs no more than a
    simple one. The squares are twice as wide as a typical polygon in the layer.
    """

    def __init__(self, districts: DataFrame):
        extent = "if(_slab = 0, _extent, NULL)"
        slabs, metrics = materialize_with_metrics(
            _split_into_slabs(extract_edges(project_vertices(districts))),
            count=F.expr(f"count({extent})"),
            typical=F.expr(f"coalesce(exp(avg(ln({extent}))), 1D)"),
            area=F.expr(f"coalesce(sum(pow({extent}, 2)), 0D)"),
        )
        min_square_m = math.sqrt(
            metrics["area"] / (metrics["count"] + _EXTRA_SQUARE_BUDGET)
        )
        self._square_m = float(math.ceil(max(2 * metrics["typical"], min_square_m)))
        self._slabs = Lookup(
            slabs.withColumn("_row", self._squares_between("_south", "_north"))
            .withColumn("_column", self._squares_between("_west", "_east"))
            .drop("_south", "_north", "_extent")
        )

    def _square(self, coord_col: str) -> Column:
        return F.expr(f"int(floor({coord_col} / {self._square_m}D))")

    def _squares_between(self, min_col: str, max_col: str) -> Column:
        return F.explode_outer(F.sequence(self._square(min_col), self._square(max_col)))

    def assign(self, points: DataFrame, how: str = "left") -> DataFrame:
        """Return one row per point (``x``, ``y``) and ``bas_id`` that strictly contains it.

        With ``how='left'``, an unmatched point is kept as one row with a null ``bas_id``.
        """
        if not self._slabs.is_small:
            # The join makes an extra pass to find hot keys; avoid repeating the costly projection.
            points = materialize(points)
        grid_keys = {"_row": self._square("y"), "_column": self._square("x")}
        in_slab = f"x > _west AND x < _east AND {_slab_index_expr('y')} = _slab"
        is_inside = F.expr(f"{in_slab} AND {_IS_INSIDE_EXPR}")
        joined = self._slabs.join(
            points.withColumns(grid_keys), list(grid_keys), how, where=is_inside
        )
        return joined.select(*points.columns, "bas_id")
