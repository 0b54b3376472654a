"""Map layers of observed closures on the 250 m grid."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics
from shopspan.functions.grid import CELL_COLUMNS, point_to_cell, cell_to_centre
from shopspan.jobs import job
from shopspan.operators import crs
from shopspan.operators.lookup import join_lookup
from shopspan.operators.projection import project_valid_points, with_lon_lat
from shopspan.operators.zones import with_zones
from shopspan.sources.tables import read_table

_MIN_STORES_PER_RISKY_CELL = 3
_ZONE_KEY = ["zone_x", "zone_y"]


def aggregate_closures_by_cell(stores: DataFrame) -> DataFrame:
    return (
        project_valid_points(stores)
        .withColumns(point_to_cell())
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.count("*").alias("store_count"),
            F.count_if("is_closed").alias("closed_count"),
        )
        .withColumn("closure_rate", F.col("closed_count") / F.col("store_count"))
    )


def find_high_risk_zones(cells: DataFrame) -> DataFrame:
    """Return cells whose closure rate exceeds the overall rate, each with its connected zone."""
    cells, metrics = materialize_with_metrics(
        cells, rate=F.expr("sum(closed_count) / sum(store_count)")
    )
    high_risk_cells = cells.filter(
        (F.col("store_count") >= _MIN_STORES_PER_RISKY_CELL)
        & (F.col("closure_rate") > F.lit(metrics["rate"]))
    )
    zoned_cells = with_zones(high_risk_cells)
    zone_stats = zoned_cells.groupBy(*_ZONE_KEY).agg(
        F.count("*").alias("zone_cells"),
        F.sum("store_count").alias("zone_stores"),
        (F.sum("closed_count") / F.sum("store_count")).alias("zone_closure_rate"),
    )
    return join_lookup(
        zoned_cells.select(*CELL_COLUMNS, *_ZONE_KEY), zone_stats, _ZONE_KEY, "inner"
    )


@job
def grid_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heatmap layer with each cell's store count, observed closure rate and centre."""
    cells = aggregate_closures_by_cell(read_table(spark, data_dir, "stores"))
    centres = cells.withColumns(cell_to_centre())
    output_columns = ("center_lon", "center_lat")
    return with_lon_lat(centres, "x", "y", crs.UNIFIED, output_columns).drop("x", "y")


@job
def risk_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells with above-average closure rates into connected zones."""
    return find_high_risk_zones(
        aggregate_closures_by_cell(read_table(spark, data_dir, "stores"))
    )
