"""Yearly interest rates, prices, wages and property prices, and the trends derived from them."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspan.jobs import Output, job
from shopspan.sources.exports import export_parquet
from shopspan.sources.macro_csv import parse_macro_files
from shopspan.sources.tables import read_table

# Korean for "subtotal"; marks a region's subtotal row in the source data.
_SUBTOTAL_LABEL = "소계"

# Maps each series' indicators to feature column names.
_FEATURES_BY_SERIES = {
    "real_estate": {"reading": "real_estate_index"},
    "interest_rate": {
        "reading": "interest_rate",
        "delta": "ir_delta",
        "avg_gap": "ir_3y_avg_diff",
    },
    "cpi": {"reading": "cpi", "growth": "cpi_growth_rate"},
    "min_wage": {
        "reading": "min_wage_hourly",
        "growth": "wage_growth_rate",
        "avg_gap": "wage_3y_avg_diff",
    },
}
MACRO_FEATURES = [
    name for features in _FEATURES_BY_SERIES.values() for name in features.values()
]
MACRO_LEVEL_FEATURES = [
    features["reading"] for features in _FEATURES_BY_SERIES.values()
]


def read_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_macro_files(read_table(spark, data_dir, "macro_files")).readings


def compute_trends(readings: DataFrame) -> DataFrame:
    """Compute each national series' delta, gap to the three-year moving average and growth rate.

    Each series has one row per year, so window partitions are small. Values that cannot be
    computed default to 0; indicators that do not apply to a series are null.
    """
    window = Window.partitionBy("series").orderBy("year", "line_no")
    reading = F.col("reading")
    lag_1, lag_2 = (F.lag(reading, offset).over(window) for offset in (1, 2))
    last_non_null = F.last(reading, ignorenulls=True)
    filled_current, filled_previous = (
        last_non_null.over(window.rowsBetween(Window.unboundedPreceding, end))
        for end in (0, -1)
    )
    indicators = {
        "reading": reading,
        "delta": reading - lag_1,
        "avg_gap": reading - (reading + lag_1 + lag_2) / 3,
        "growth": (F.try_divide(filled_current, filled_previous) - 1) * 100,
    }

    def build_indicator(name: str) -> Column:
        applicable_series = [
            series
            for series, features in _FEATURES_BY_SERIES.items()
            if name in features
        ]
        value = F.coalesce(indicators[name], F.lit(0.0))
        return F.when(F.col("series").isin(applicable_series), value).alias(name)

    national = readings.filter("series != 'real_estate'")
    return national.select(
        "series", "line_no", "year", *map(build_indicator, indicators)
    )


def compute_property_prices(readings: DataFrame) -> DataFrame:
    """Average the regional subtotals of the property price index per year."""
    subtotals = readings.filter(
        (F.col("series") == "real_estate") & (F.col("region_2") == _SUBTOTAL_LABEL)
    )
    return subtotals.groupBy("year").agg(
        F.count("*").alias("subtotal_rows"), F.avg("reading").alias("real_estate_index")
    )


def build_yearly_features(readings: DataFrame) -> DataFrame:
    """Pivot to ``MACRO_FEATURES`` per ``year``. Duplicate years yield one row per combination."""
    prices = compute_property_prices(readings).selectExpr(
        "'real_estate' AS series", "year", "real_estate_index AS reading"
    )
    indicators = compute_trends(readings).unionByName(prices, allowMissingColumns=True)

    def collect_features(series: str) -> Column:
        values = F.struct(
            *(
                F.col(column).alias(name)
                for column, name in _FEATURES_BY_SERIES[series].items()
            )
        )
        return F.collect_list(F.when(F.col("series") == series, values)).alias(
            f"{series}_lines"
        )

    per_year = indicators.groupBy("year").agg(
        *map(collect_features, _FEATURES_BY_SERIES)
    )
    for series in _FEATURES_BY_SERIES:
        per_year = per_year.select("*", F.inline_outer(f"{series}_lines"))
    return per_year.select("year", *MACRO_FEATURES)


@job
def macro_csv_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the four macro CSVs into one typed table; write rejected lines to ``left_out_lines``."""
    output = Output(spark, "macro_csv_load", out_dir)
    parsed = parse_macro_files(read_table(spark, data_dir, "macro_files"))
    output.report("unusable_headers", parsed.header_problems)
    rejected_lines = export_parquet(parsed.left_out, output.path("left_out_lines"))
    output.report(
        "left_out_lines", dict(rejected_lines.groupBy("series").count().collect())
    )
    return parsed.readings


@job
def macro_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute deltas, growth rates and gaps to the three-year mean for interest, CPI and wages."""
    return compute_trends(read_macro(spark, data_dir))


@job
def real_estate_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the regional property price index to one value per year."""
    return compute_property_prices(read_macro(spark, data_dir))
