"""Sales, restaurant counts and foot traffic per trade area and quarter."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.functions.text import parse_number
from shopspan.jobs import Output, job
from shopspan.operators.fill import fill_with_means
from shopspan.settings import RESTAURANT_INDUSTRY, STUDY_QUARTER
from shopspan.sources import pages
from shopspan.sources.exports import export_parquet
from shopspan.sources.publishing import current
from shopspan.sources.tables import read_repartitioned, read_table

QUARTER_CODE_PATTERN = "[0-9]{4}[1-4]"
QUARTER_SALES_SCHEMA = (
    "year_quarter string, area_code string, amount double, masked boolean"
)
_PARTITION_COLUMN = "year_quarter_folder"
_AREA_QUARTER_KEY = ["year_quarter", "area_code"]
_COLUMN_RENAMES = {
    "stdr_yyqu_cd": "year_quarter",
    "trdar_cd": "area_code",
    "svc_induty_cd": "industry_code",
}


def filter_restaurant_sales(area_sales: DataFrame) -> DataFrame:
    return area_sales.filter(F.col("svc_induty_cd") == RESTAURANT_INDUSTRY)


def filter_by_quarter(df: DataFrame, year_quarter: str = STUDY_QUARTER) -> DataFrame:
    return df.filter(F.col("stdr_yyqu_cd") == year_quarter)


def parse_sales(area_sales: DataFrame) -> DataFrame:
    """Rename the sales columns and parse ``amount``, which is null where masked at the source."""
    amount = parse_number("thsmon_selng_amt").alias("amount")
    return area_sales.withColumnsRenamed(_COLUMN_RENAMES).select(
        *_COLUMN_RENAMES.values(), amount
    )


def _partition_value(code: Column) -> Column:
    """Return the quarter code, or 'other' for malformed codes, which may not be path-safe."""
    return F.when(code.rlike(rf"^{QUARTER_CODE_PATTERN}\z"), code).otherwise("other")


def read_quarter_sales(spark: SparkSession, path: str, year_quarter: str) -> DataFrame:
    """Read one quarter of the ``quarter_sales`` output, using partition pruning."""
    reader = spark.read.schema(f"{QUARTER_SALES_SCHEMA}, {_PARTITION_COLUMN} string")
    partition_filter = F.col(_PARTITION_COLUMN) == _partition_value(F.lit(year_quarter))
    table = (
        reader.parquet(current(spark, path))
        .filter(partition_filter)
        .drop(_PARTITION_COLUMN)
    )
    return table.filter(F.col("year_quarter") == year_quarter)


def compute_quarterly_means(
    area_sales: DataFrame, area_traffic: DataFrame
) -> DataFrame:
    """Compute mean restaurant sales and foot traffic per quarter.

    Quarters with no foot traffic values fall back to the resident population.
    """
    sales = filter_restaurant_sales(area_sales).withColumn("is_sales", F.lit(True))
    combined = sales.unionByName(area_traffic, allowMissingColumns=True)
    traffic_mean = F.when(
        F.count("tot_flpop_co") > 0, F.avg(parse_number("tot_flpop_co"))
    )
    return (
        combined.filter("stdr_yyqu_cd IS NOT NULL")
        .groupBy(F.col("stdr_yyqu_cd").alias("year_quarter"))
        .agg(
            F.count("is_sales").alias("sales_rows"),
            F.avg(parse_number("thsmon_selng_amt")).alias("sales_mean"),
            F.count_if(F.col("is_sales").isNull()).alias("traffic_rows"),
            traffic_mean.otherwise(F.avg(parse_number("resdnt_popltn_cnt"))).alias(
                "traffic_mean"
            ),
        )
    )


@job
def quarter_sales(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Publish typed restaurant sales to ``quarter_sales``, partitioned by quarter."""
    sales = (
        parse_sales(filter_restaurant_sales(read_table(spark, data_dir, "area_sales")))
        .filter("year_quarter != ''")
        .selectExpr(*_AREA_QUARTER_KEY, "amount", "amount IS NULL AS masked")
        .withColumn(_PARTITION_COLUMN, _partition_value(F.col("year_quarter")))
        .hint("rebalance", _PARTITION_COLUMN)
    )
    path = Output(spark, "quarter_sales", out_dir).path("quarter_sales")
    return export_parquet(sales, path, _PARTITION_COLUMN).drop(_PARTITION_COLUMN)


@job
def quarter_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean restaurant sales and foot traffic per quarter, excluding masked values."""
    return compute_quarterly_means(
        read_table(spark, data_dir, "area_sales"),
        read_table(spark, data_dir, "area_traffic"),
    )


@job
def masked_sales_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute masked sales with the mean per quarter and area, falling back to the global mean."""
    sales = parse_sales(read_table(spark, data_dir, "area_sales"))
    return fill_with_means(sales, "amount", _AREA_QUARTER_KEY)


@job
def area_store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract restaurant counts per trade area and quarter from ingested API response pages."""
    parsed = pages.parse_pages(
        read_repartitioned(spark, data_dir, "api_pages"), pages.AREA_STORES
    )
    return (
        pages.explode_page_records(parsed, "page_id")
        .filter(F.col("record.SVC_INDUTY_CD") == RESTAURANT_INDUSTRY)
        .select(
            "page_id",
            "record_no",
            F.col("record.STDR_YYQU_CD").alias("year_quarter"),
            F.col("record.TRDAR_CD").alias("area_code"),
            parse_number("record.STOR_CO").alias("store_count"),
        )
    )


@job
def area_quarter_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine restaurant sales, restaurant counts and foot traffic per area and quarter."""
    sales = masked_sales_fill(spark, data_dir).filter(
        F.col("industry_code") == RESTAURANT_INDUSTRY
    )
    traffic = read_table(spark, data_dir, "area_traffic").withColumnsRenamed(
        _COLUMN_RENAMES
    )
    # Union instead of joining: it needs only one shuffle and avoids fan-out from duplicate keys.
    return (
        sales.unionByName(area_store_counts(spark, data_dir), allowMissingColumns=True)
        .unionByName(traffic, allowMissingColumns=True)
        .filter("year_quarter IS NOT NULL AND area_code IS NOT NULL")
        .groupBy(*_AREA_QUARTER_KEY)
        .agg(
            F.avg("amount").alias("sales"),
            F.avg("store_count").alias("store_count"),
            F.avg(parse_number("tot_flpop_co")).alias("foot_traffic"),
        )
        .withColumn("sales_per_store", F.try_divide("sales", "store_count"))
    )
