"""Cluster stores into markers per zoom level, so that even wide viewports read few rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.functions.zorder import SPAN_DEGREES, BoundingBox, cell_index_at_level
from shopspan.jobs import Output, job
from shopspan.operators.projection import is_in_bounds
from shopspan.sources.area_tables import read_bounding_box, write_by_area
from shopspan.sources.tables import read_table

# Z-order curve levels, finest first. Cell heights range from about 100 m to 100 km.
ZOOM_LEVELS = (14, 12, 10, 8, 6, 4)
MAX_MARKERS_ACROSS = 32

_AXES = ("lon", "lat")


def build_store_markers(stores: DataFrame) -> DataFrame:
    """Build one marker at the finest zoom level for each store with valid coordinates."""
    return stores.filter(is_in_bounds(*_AXES)).select(
        F.lit(ZOOM_LEVELS[0]).alias("level"),
        *(
            cell_index_at_level(F.col(axis), axis, ZOOM_LEVELS[0]).alias(
                f"{axis}_square"
            )
            for axis in _AXES
        ),
        "id",
        F.lit(1).alias("store_count"),
        F.col("is_closed").eqNullSafe(True).cast("int").alias("closed_count"),
        *_AXES,
    )


def cluster_markers(markers: DataFrame, level: int) -> DataFrame:
    """Aggregate markers per cell at ``level``: minimum ``id``, counts and mean store position."""
    cell_exprs = (
        f"shiftright({axis}_square, level - {level}) AS {axis}_square" for axis in _AXES
    )
    # Clamp the mean to the input range so rounding errors cannot push it out of the service area.
    mean_template = "least(greatest(sum({0} * store_count) / sum(store_count), min({0})), max({0})) AS {0}"
    clusters = markers.groupBy(*map(F.expr, cell_exprs)).agg(
        F.min("id").alias("id"),
        *(F.sum(name).alias(name) for name in ("store_count", "closed_count")),
        *(F.expr(mean_template.format(axis)) for axis in _AXES),
    )
    return clusters.select(F.lit(level).alias("level"), "*")


def read_markers(
    spark: SparkSession,
    path: str,
    viewport: BoundingBox,
    max_cells_across: int = MAX_MARKERS_ACROSS,
) -> DataFrame:
    """Read a viewport's markers at the finest level where it fits within ``max_cells_across``."""
    extent_degrees = max(viewport.east - viewport.west, viewport.north - viewport.south)
    eligible_levels = (
        level
        for level in ZOOM_LEVELS
        if extent_degrees <= max_cells_across * SPAN_DEGREES / 2**level
    )
    return read_bounding_box(
        spark, f"{path}/level_{next(eligible_levels, ZOOM_LEVELS[-1])}", viewport
    )


@job
def map_markers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``markers``: stores clustered per cell at each zoom level, for bounding-box queries.

    Each level is rolled up from the previous one, so only the finest scans the stores table.
    """
    path = Output(spark, "map_markers", out_dir).path("markers")
    markers = build_store_markers(read_table(spark, data_dir, "stores"))
    pyramid = None
    for level in ZOOM_LEVELS:
        markers = write_by_area(
            cluster_markers(markers, level), f"{path}/level_{level}"
        )
        pyramid = markers if pyramid is None else pyramid.union(markers)
    return pyramid
