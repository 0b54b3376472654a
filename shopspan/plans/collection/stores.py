"""Normalize the permit ledger and national shop list to one schema and compute store survival."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.functions.durations import days_to_months
from shopspan.functions.status import closed_by_date, closed_by_status, permit_status
from shopspan.functions.text import finite_or_null, parse_date, parse_number
from shopspan.jobs import job
from shopspan.settings import AS_OF, FOOD_SECTOR, PORTAL_PERMIT_YMD
from shopspan.sources.tables import read_repartitioned, read_table

_SOURCE_TABLES = ("permits", "portal_stores")


def permit_is_closed() -> Column:
    """Return the closed flag (1 or 0) derived from a ledger row's two status columns."""
    return closed_by_status(permit_status("trdstatenm", "dtlstatenm"))


def normalize_permits(permits: DataFrame, *lineage_columns: Column | str) -> DataFrame:
    """Convert ledger rows to the store schema, dropping rows with an empty-string coordinate."""
    return permits.filter("NOT (x <=> '' OR y <=> '')").select(
        F.lit("permit").alias("origin"),
        *lineage_columns,
        F.col("mgtno").alias("store_id"),
        F.col("bplcnm").alias("store_name"),
        parse_number("x").alias("lon"),
        parse_number("y").alias("lat"),
        F.col("apvpermymd").alias("permit_ymd"),
        F.col("dcbymd").alias("close_ymd"),
        permit_is_closed().alias("is_closed"),
    )


def normalize_portal_shops(
    shops: DataFrame, *lineage_columns: Column | str
) -> DataFrame:
    """Convert portal shops to the store schema. The portal has no dates and only open shops."""
    return shops.select(
        F.lit("portal").alias("origin"),
        *lineage_columns,
        F.col("bizesid").alias("store_id"),
        F.col("bizesnm").alias("store_name"),
        finite_or_null("lon").alias("lon"),
        finite_or_null("lat").alias("lat"),
        F.lit(PORTAL_PERMIT_YMD).alias("permit_ymd"),
        F.lit(None).cast("string").alias("close_ymd"),
        F.lit(0).alias("is_closed"),
    )


def union_store_sources(permits: DataFrame, portal_stores: DataFrame) -> DataFrame:
    """Union permits and portal food shops. ``origin`` and ``row_no`` identify the source row."""
    food_shops = portal_stores.filter(F.col("indslclscd") == FOOD_SECTOR)
    return normalize_permits(permits, F.col("ledger_no").alias("row_no")).unionByName(
        normalize_portal_shops(food_shops, F.col("item_no").alias("row_no"))
    )


def with_survival(stores: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add ``open_date``, ``close_date``, ``end_date`` and ``survival_months``.

    Missing input columns are supported. Without ``permit_ymd``, ``open_date`` defaults to one year
    before ``as_of``. Without ``close_ymd``, ``close_date`` is null. Without ``is_closed``, the flag
    is derived from the presence of a closure date.
    """
    missing = {"permit_ymd", "close_ymd", "is_closed"} - set(stores.columns)
    close_ymd = (
        F.lit(None).cast("string") if "close_ymd" in missing else F.col("close_ymd")
    )
    default_open_date = F.lit(as_of - timedelta(days=365))
    derived_columns = {
        "open_date": (
            default_open_date if "permit_ymd" in missing else parse_date("permit_ymd")
        ),
        "close_date": parse_date(close_ymd),
    }
    if "is_closed" in missing:
        derived_columns["is_closed"] = closed_by_date(close_ymd)
    return (
        stores.withColumns(derived_columns)
        .withColumn("end_date", F.coalesce("close_date", F.lit(as_of)))
        .withColumn(
            "survival_months", days_to_months(F.datediff("end_date", "open_date"))
        )
    )


def read_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the unified stores, repartitioned to parallelize downstream spatial operations."""
    return union_store_sources(
        *(read_repartitioned(spark, data_dir, name) for name in _SOURCE_TABLES)
    )


@job
def unified_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the permit ledger and the portal food shops into one table with a closed flag.

    Rows are not deduplicated, and ``lon`` and ``lat`` remain in the source CRS.
    """
    return union_store_sources(
        *(read_table(spark, data_dir, name) for name in _SOURCE_TABLES)
    )


@job
def status_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count permit rows and valid closure dates per raw status and derived closed flag."""
    return (
        read_table(spark, data_dir, "permits")
        .withColumn("status", permit_status("trdstatenm", "dtlstatenm"))
        .groupBy("status", closed_by_status(F.col("status")).alias("is_closed"))
        .agg(
            F.count("*").alias("permit_rows"),
            F.count(parse_date("dcbymd")).alias("with_close_date"),
        )
    )


@job
def survival_durations(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each store's survival duration in months.

    ``end_imputed`` flags closed stores whose end date was imputed because ``close_date`` is null.
    """
    return with_survival(unified_stores(spark, data_dir), as_of).selectExpr(
        "origin",
        "row_no",
        "open_date",
        "close_date",
        "end_date",
        "survival_months",
        "is_closed",
        "is_closed = 1 AND close_date IS NULL AS end_imputed",
    )
