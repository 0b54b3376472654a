"""Living population: the number of people present in each 250 m grid cell."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.functions.grid import CELL_COLUMNS, CELL_SIZE_M, point_to_cell
from shopspan.functions.text import parse_date, parse_number
from shopspan.jobs import job
from shopspan.operators.catchments import with_catchments
from shopspan.operators.clipping import clip_districts_to_cells
from shopspan.operators.lookup import Lookup, join_lookup, cross_join_distinct_values
from shopspan.operators.projection import project_valid_points
from shopspan.settings import STUDY_DAY
from shopspan.sources.tables import read_repartitioned, read_table


def parse_population_readings(living_pop: DataFrame) -> DataFrame:
    """Parse readings, keeping those with a date and a cell. ``people`` is null where masked."""
    parsed_columns = {"pop_date": parse_date("ymd"), "people": parse_number("spop")}
    return living_pop.withColumns(parsed_columns).filter(
        "cell_x IS NOT NULL AND cell_y IS NOT NULL AND pop_date IS NOT NULL"
    )


def filter_readings_by_day(living_pop: DataFrame, day: date = STUDY_DAY) -> DataFrame:
    """Filter raw readings to ``day``, in either ``yyyyMMdd`` or ``yyyy-MM-dd`` format."""
    compact_date = f"{day:%Y%m%d}"
    iso_date = day.isoformat()
    # The substring predicate can be pushed down to skip row groups; the trimmed match cannot.
    contains_date = F.col("ymd").contains(compact_date) | F.col("ymd").contains(
        iso_date
    )
    return living_pop.filter(contains_date & F.trim("ymd").isin(compact_date, iso_date))


def _aggregate_cells_for_day(living_pop: DataFrame, day: date) -> DataFrame:
    return (
        filter_readings_by_day(living_pop, day)
        .withColumn("people", parse_number("spop"))
        .groupBy(*CELL_COLUMNS)
        .agg(F.count("people").alias("readings"), F.avg("people").alias("mean_pop"))
    )


def with_living_pop(
    points: DataFrame, living_pop: DataFrame, day: date = STUDY_DAY
) -> DataFrame:
    """Add each point's grid cell and that cell's ``readings`` count and ``mean_pop`` on ``day``."""
    cell_stats = _aggregate_cells_for_day(living_pop, day)
    return join_lookup(
        points.withColumns(point_to_cell()), cell_stats, CELL_COLUMNS
    ).fillna(0, ["readings"])


def apportion_to_districts(overlaps: DataFrame, daily_pop: Lookup) -> DataFrame:
    """Compute the total area, covered area and area-weighted population per district and day.

    ``overlaps`` is the output of ``clip_districts_to_cells``. Population is assumed to be uniform
    within a cell. Cells with no population value are not imputed.
    """
    areas = overlaps.groupBy("bas_id").agg(F.sum("part_m2").alias("area_m2"))
    shares = daily_pop.join(
        overlaps, CELL_COLUMNS, "inner", where=F.col("mean_pop").isNotNull()
    ).selectExpr(
        "bas_id",
        "pop_date",
        "part_m2 AS covered_m2",
        f"mean_pop * part_m2 / {CELL_SIZE_M**2}D AS population",
    )
    metric_columns = ["area_m2", "covered_m2", "population"]
    return (
        cross_join_distinct_values(areas, daily_pop.table.select("pop_date"))
        .unionByName(shares, allowMissingColumns=True)
        .groupBy("bas_id", "pop_date")
        .agg(
            *(
                F.coalesce(F.sum(name), F.lit(0.0)).alias(name)
                for name in metric_columns
            )
        )
    )


@job
def living_pop_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw readings to the mean and peak population per day and cell."""
    return (
        parse_population_readings(read_table(spark, data_dir, "living_pop"))
        .groupBy("pop_date", *CELL_COLUMNS)
        .agg(
            F.count("*").alias("readings"),
            F.count_if(F.col("people").isNull()).alias("masked"),
            F.avg("people").alias("mean_pop"),
            F.max("people").alias("peak_pop"),
        )
    )


@job
def store_living_pop(
    spark: SparkSession, data_dir: str, day: date = STUDY_DAY
) -> DataFrame:
    """Join each store with valid coordinates to the living population of its grid cell."""
    stores = project_valid_points(read_table(spark, data_dir, "stores"))
    enriched = with_living_pop(stores, read_table(spark, data_dir, "living_pop"), day)
    return enriched.select("id", *CELL_COLUMNS, "readings", "mean_pop")


@job
def district_living_pop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily population per district, weighting each grid cell by its overlap area."""
    overlaps, daily_pop = run_concurrently(
        spark,
        lambda: materialize(
            clip_districts_to_cells(read_repartitioned(spark, data_dir, "districts"))
        ),
        lambda: Lookup(
            living_pop_daily(spark, data_dir).select(
                "pop_date", *CELL_COLUMNS, "mean_pop"
            )
        ),
    )
    return apportion_to_districts(overlaps, daily_pop)


@job
def store_catchments(
    spark: SparkSession, data_dir: str, day: date = STUDY_DAY, metres: float = 500.0
) -> DataFrame:
    """Compute each shop's catchment population within ``metres`` and its share among competitors.

    Includes shops with valid coordinates and a business type whose dates show they were open on
    ``day``. Unlike a single-cell lookup, these metrics are continuous across cell boundaries.
    """
    has_not_closed = F.col("close_date").isNull() | (F.col("close_date") > day)
    stores_with_type = read_table(spark, data_dir, "stores").filter(
        "business_type IS NOT NULL"
    )
    open_stores = stores_with_type.filter((F.col("open_date") <= day) & has_not_closed)
    shops = materialize(
        project_valid_points(open_stores.select("id", "business_type", "lon", "lat"))
    )
    cells = _aggregate_cells_for_day(
        read_table(spark, data_dir, "living_pop"), day
    ).drop("readings")
    return with_catchments(shops, cells, "business_type", metres).drop("x", "y")
