"""Estimate the population within a radius of each shop and apportion it among competitors.

The intersection area of a circle and a grid cell has a closed form, so everything runs in Spark
SQL. No self-join of competitors is needed: each shop's coverage of a cell is summed per cell and
kind (``claim``), and each shop is then allocated its share. Shops with the same kind and location
are computed only once.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.execution import materialize, spread
from shopspan.functions.grid import CELL_COLUMNS, CELL_SIZE_M
from shopspan.operators.lookup import join_lookup


def _corner_area(x: Column, y: Column) -> Column:
    """Return the signed area of the unit circle inside the rectangle from its centre to (x, y).

    ``x`` and ``y`` must be in [-1, 1].
    """
    width, height = F.abs(x), F.abs(y)
    strip_areas = [
        side * F.sqrt((1 - side) * (1 + side)) + F.asin(side)
        for side in (width, height)
    ]
    clipped_area = (strip_areas[0] + strip_areas[1] - math.pi / 2) / 2
    return F.when(x * x + y * y <= 1, x * y).otherwise(F.signum(x * y) * clipped_area)


def intersect_circles_with_cells(points: DataFrame, radius_m: float) -> DataFrame:
    """Explode each point into one row per grid cell that its circle intersects.

    The circle is centred on ``x``, ``y``. Its intersection areas (``part_m2``) sum to its area.
    """
    if not 0 < radius_m < math.inf:
        raise ValueError("the radius must be positive and finite")
    cells, axis_distances = points, []
    for axis in "xy":
        centre, edge_offset = F.col(axis), F.col(f"cell_{axis}") * CELL_SIZE_M - F.col(
            axis
        )
        cell_range = (
            F.floor((centre + offset) / CELL_SIZE_M).cast("int")
            for offset in (-radius_m, radius_m)
        )
        edges = {
            f"_{axis}0": F.greatest(edge_offset / radius_m, F.lit(-1.0)),
            f"_{axis}1": F.least((edge_offset + CELL_SIZE_M) / radius_m, F.lit(1.0)),
        }
        cells = cells.withColumn(
            f"cell_{axis}", F.explode(F.sequence(*cell_range))
        ).withColumns(edges)
        axis_distances.append(F.expr(f"greatest(_{axis}0, -_{axis}1, 0D)"))
    x0, x1, y0, y1 = map(F.col, ("_x0", "_x1", "_y0", "_y1"))
    area = (
        _corner_area(x1, y1)
        - _corner_area(x0, y1)
        - _corner_area(x1, y0)
        + _corner_area(x0, y0)
    )
    area_m2 = (F.greatest(area, F.lit(0.0)) * radius_m**2).alias("part_m2")
    return cells.filter(sum(dist * dist for dist in axis_distances) < 1).select(
        *points.columns, *CELL_COLUMNS, area_m2
    )


def with_catchments(
    shops: DataFrame, cells: DataFrame, kind: str, radius_m: float
) -> DataFrame:
    """Add ``covered_share``, ``population`` and ``own_population`` to shops that have a ``kind``.

    ``cells`` provides each cell's ``mean_pop``, assumed to be uniformly distributed within it.
    ``covered_share`` is the fraction of the circle in cells with population data; the rest is not
    imputed. Where the combined coverage of same-kind circles exceeds a cell's area, its population
    is split proportionally, making ``own_population`` less than ``population``. The total allocated
    to a kind therefore never exceeds the actual population.
    """
    location_keys = [kind, "x", "y"]
    locations = spread(
        materialize(shops.groupBy(*location_keys).count()), *location_keys
    )
    intersections = intersect_circles_with_cells(locations, radius_m).withColumn(
        "share", F.col("part_m2") / CELL_SIZE_M**2
    )
    coverage = intersections.groupBy(kind, *CELL_COLUMNS).agg(
        F.expr("sum(count * share) AS claim")
    )
    cell_stats = join_lookup(
        coverage, cells.filter("mean_pop IS NOT NULL"), CELL_COLUMNS, "inner"
    )
    agg_exprs = {
        "covered_share": F.least(
            F.sum("part_m2") / (math.pi * radius_m**2), F.lit(1.0)
        ),
        "population": F.expr("sum(mean_pop * share)"),
        "own_population": F.expr("sum(mean_pop * share / greatest(claim, 1D))"),
    }
    catchments = (
        join_lookup(intersections, cell_stats, [kind, *CELL_COLUMNS], "inner")
        .groupBy(*location_keys)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    )
    return join_lookup(shops, catchments, location_keys).fillna(0.0, list(agg_exprs))
