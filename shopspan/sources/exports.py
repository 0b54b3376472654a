"""CSV, JSON Lines and Parquet exports. Each supersedes the last and round-trips losslessly."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopspan.sources.publishing import current, get_current_version_dirs, publish

# Use RFC 4180 quoting instead of Spark's backslash escaping, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
# nullValue is set to some other string, so use a sentinel made of Unicode noncharacters.
_NULL_SENTINEL = chr(0xFDD0) + chr(0xFDD1)


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Publish a new export version as UTF-8 CSV with a header, and read it back."""
    publish(df.sparkSession, path, df.write.options(**_CSV_OPTIONS).csv)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(
        current(spark, path), multiLine=True, nullValue=_NULL_SENTINEL, mode="FAILFAST"
    )


def export_json(df: DataFrame, path: str) -> DataFrame:
    """Publish a new export version as JSON Lines, including null fields, and read it back."""
    version_dir = publish(
        df.sparkSession, path, df.write.option("ignoreNullFields", False).json
    )
    return df.sparkSession.read.schema(df.schema).json(version_dir, mode="FAILFAST")


def export_parquet(df: DataFrame, path: str, *partition_columns: str) -> DataFrame:
    """Publish a new export version as Parquet, and read it back."""
    version_dir = publish(
        df.sparkSession, path, df.write.partitionBy(*partition_columns).parquet
    )
    quoted_columns = ("`{}`".format(name.replace("`", "``")) for name in df.columns)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(version_dir)
        .select(*quoted_columns)
    )


def read_parquet(spark: SparkSession, pattern: str) -> DataFrame:
    """Read the Parquet exports that match a path or a glob such as ``failed_pages/*``."""
    version_dirs = get_current_version_dirs(spark, pattern).values()
    if not version_dirs:
        raise FileNotFoundError(f"nothing has been published at {pattern}")
    return spark.read.parquet(*version_dirs)
