"""The master table: one row per store and district, with age, competition, sales and traffic."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.jobs import Output, job
from shopspan.operators.lookup import Lookup, join_lookup
from shopspan.plans.collection.stores import with_survival
from shopspan.plans.economy.macro import build_yearly_features, read_macro
from shopspan.plans.economy.trade_areas import (
    compute_quarterly_means,
    filter_by_quarter,
)
from shopspan.plans.geography.districts import mapped_stores
from shopspan.settings import AS_OF, STUDY_QUARTER, UNKNOWN_OPEN_YEAR
from shopspan.sources.exports import export_csv
from shopspan.sources.tables import read_optional

MASTER_KEY = ["origin", "row_no", "bas_id"]
MASTER_SCHEMA = """
    origin string, row_no bigint, bas_id string, store_id string, store_name string,
    is_closed int, survival_months double, open_year int, store_age int, local_competitors bigint,
    avg_sales double, pop_density double, saturation double, sales_per_store double"""
MASTER_COLUMNS = [field.split()[0] for field in MASTER_SCHEMA.split(",")]


@dataclass(frozen=True)
class CityMeans:
    """Mean restaurant sales and foot traffic for one quarter; 0 when data is missing."""

    sales: float = 0.0
    traffic: float = 0.0

    @classmethod
    def from_row(cls, row: Row | None) -> "CityMeans":
        return cls(row.sales_mean or 0.0, row.traffic_mean or 0.0) if row else cls()

    @classmethod
    def of(cls, sales: DataFrame, traffic: DataFrame) -> "CityMeans":
        """Compute the means from inputs already filtered to a single quarter."""
        return cls.from_row(compute_quarterly_means(sales, traffic).first())

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, quarter: str = STUDY_QUARTER
    ) -> "CityMeans":
        tables = (
            read_optional(spark, data_dir, name)
            for name in ("area_sales", "area_traffic")
        )
        return cls.of(*(filter_by_quarter(table, quarter) for table in tables))


def _adjust_mean_by_region(mean: float, levels: int, step: float) -> Column:
    """Scale a city-wide mean by region, since trade areas cannot be joined to districts.

    The region is the three-digit prefix of the district id. Provisional ids get the unscaled mean.
    """
    region = F.when(
        F.col("bas_id").rlike("^[0-9]{3}"), F.substring("bas_id", 1, 3).cast("int")
    )
    return mean * (1 + step * F.coalesce(region % levels - levels // 2, F.lit(0)))


def with_open_year(stores: DataFrame, as_of: date = AS_OF) -> DataFrame:
    open_year = F.coalesce(F.year("open_date"), F.lit(UNKNOWN_OPEN_YEAR))
    return with_survival(stores, as_of).withColumn("open_year", open_year)


def period_feature_columns(means: CityMeans, as_of: date) -> dict[str, Column]:
    """Return the feature expressions that depend on the as-of date or the quarter."""
    return {
        "store_age": as_of.year - F.col("open_year"),
        "avg_sales": _adjust_mean_by_region(means.sales, levels=10, step=0.05),
        "pop_density": _adjust_mean_by_region(means.traffic, levels=7, step=0.1),
    }


def build_row_features(
    stores: DataFrame, means: CityMeans, as_of: date = AS_OF, more: Sequence[str] = ()
) -> DataFrame:
    """Build the row-level master columns of mapped stores, passing through the ``more`` columns."""
    months = F.coalesce("survival_months", F.lit(0.0)).alias("survival_months")
    return (
        with_open_year(stores, as_of)
        .select(
            *MASTER_KEY,
            "store_id",
            "store_name",
            "is_closed",
            months,
            "open_year",
            *more
        )
        .withColumns(period_feature_columns(means, as_of))
    )


def competition_feature_columns() -> dict[str, Column]:
    """Return the feature expressions derived from ``local_competitors``."""
    return {
        "saturation": F.expr("local_competitors / greatest(store_age, 1)"),
        "sales_per_store": F.expr("avg_sales / local_competitors"),
    }


def with_district_counts(df: DataFrame) -> DataFrame:
    """Add the row count per district and the competition features derived from it.

    Aggregates and joins back to avoid skew: a window would send all rows of the market district
    to a single task. ``df`` is scanned twice.
    """
    counts = df.groupBy("bas_id").agg(F.count("*").alias("local_competitors"))
    return join_lookup(df, counts, ["bas_id"], "inner").withColumns(
        competition_feature_columns()
    )


def with_competition_features(df: DataFrame) -> DataFrame:
    """Add competition features to ``build_row_features`` output; non-master columns come last."""
    extra_columns = [name for name in df.columns if name not in MASTER_COLUMNS]
    return with_district_counts(df).select(*MASTER_COLUMNS, *extra_columns)


def build_master(stores: DataFrame, means: CityMeans, as_of: date = AS_OF) -> DataFrame:
    """Build the master table from mapped stores, materializing so the spatial join runs once."""
    return with_competition_features(
        materialize(build_row_features(stores, means, as_of))
    )


def read_master(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    quarter: str = STUDY_QUARTER,
) -> DataFrame:
    stores, means = run_concurrently(
        spark,
        lambda: mapped_stores(spark, data_dir),
        lambda: CityMeans.read(spark, data_dir, quarter),
    )
    return build_master(stores, means, as_of)


def build_macro_lookup(readings: DataFrame) -> Lookup:
    return Lookup(
        build_yearly_features(readings).withColumnRenamed("year", "open_year")
    )


def profile_years(df: DataFrame) -> DataFrame:
    """Count rows by ``open_year`` and label. Totals use a global window over one row per year."""
    global_window = Window.partitionBy()
    return (
        df.groupBy("open_year")
        .agg(
            F.count("*").alias("store_rows"),
            F.count_if(F.col("is_closed") == 0).alias("open_rows"),
            F.count_if(F.col("is_closed") == 1).alias("closed_rows"),
        )
        .select(
            "*",
            F.min("open_year").over(global_window).alias("first_year"),
            F.max("open_year").over(global_window).alias("last_year"),
            F.sum("open_rows").over(global_window).alias("total_open"),
            F.sum("closed_rows").over(global_window).alias("total_closed"),
        )
    )


@job
def master_table(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    quarter: str = STUDY_QUARTER,
) -> DataFrame:
    """Build the store-level training table and write it to the CSV export ``master_table``."""
    path = Output(spark, "master_table", out_dir).path("master_table")
    return export_csv(read_master(spark, data_dir, as_of, quarter), path)


@job
def master_with_macro(
    spark: SparkSession,
    data_dir: str,
    as_of: date = AS_OF,
    quarter: str = STUDY_QUARTER,
) -> DataFrame:
    """Join property, interest, price and wage indicators to the master table by opening year."""
    master, macro_lookup = run_concurrently(
        spark,
        lambda: read_master(spark, data_dir, as_of, quarter),
        lambda: build_macro_lookup(read_macro(spark, data_dir)),
    )
    return macro_lookup.join(master, ["open_year"])


@job
def master_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training data: opening year range, stores per year and class balance."""
    return profile_years(with_open_year(mapped_stores(spark, data_dir)))
