"""Input table schemas and readers. Each table is a file or directory named ``<name>.parquet``."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopspan.execution import spread
from shopspan.sources import files

# Limit the files per micro-batch so that an interruption during a backlog loses little work.
FILES_PER_BATCH = 256

_RAW_PAGES_SCHEMA = """
    page_id bigint, crawl_id bigint, service string, page_no int, page_size int,
    fetched_at timestamp, payload string"""

SCHEMAS = {
    "permits": """
        ledger_no bigint, mgtno string, bplcnm string, uptaenm string, trdstatenm string,
        dtlstatenm string, apvpermymd string, dcbymd string, x string, y string,
        rdnwhladdr string, updatedt timestamp""",
    "portal_stores": """
        item_no bigint, bizesid string, bizesnm string, indslclscd string, lon double,
        lat double""",
    "api_pages": _RAW_PAGES_SCHEMA,
    "area_pages": _RAW_PAGES_SCHEMA,
    "area_sales": """
        stdr_yyqu_cd string, trdar_cd string, svc_induty_cd string, thsmon_selng_amt string""",
    "area_traffic": """
        stdr_yyqu_cd string, trdar_cd string, tot_flpop_co string, resdnt_popltn_cnt string""",
    "living_pop": "ymd string, hh int, cell_x int, cell_y int, spop string, fetched_at timestamp",
    "districts": "bas_id string, epsg int, rings array<array<struct<x: double, y: double>>>",
    "macro_files": "file_name string, csv_text string",
    "geocodes": """
        address string, status string, geo_point struct<x: string, y: string>,
        fetched_at timestamp""",
    "stores": """
        id bigint, store_name string, business_type string, address string, lon double,
        lat double, open_date date, close_date date, is_closed boolean""",
    "poi": "id bigint, poi_type string, poi_name string, lon double, lat double, metadata string",
    "poi_dates": "poi_id bigint, open_date date, close_date date",
    "predict_requests": """
        request_id bigint, requested_at timestamp, lat double, lng double, business_type string""",
    "pages": "page_id bigint, url string, html string",
}


class MissingInputError(FileNotFoundError):
    """Raised when a required input table does not exist."""


def create_small_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Create a DataFrame from a few local rows, using Arrow to avoid starting Python workers."""
    fields = StructType.fromDDL(schema)
    records = [dict(zip(fields.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(fields)), fields
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    fields = StructType.fromDDL(schema)
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in fields
    )
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    return files.exists(spark, f"{data_dir}/{name}.parquet")


def require_tables(spark: SparkSession, data_dir: str, *names: str) -> None:
    missing = [name for name in names if not has_table(spark, data_dir, name)]
    if missing:
        raise MissingInputError(f"missing input in {data_dir}: {', '.join(missing)}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    require_tables(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_optional(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return create_empty_df(spark, SCHEMAS[name])


def read_repartitioned(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table for expensive per-row work. If small, repartition by its leading ID column."""
    df = read_table(spark, data_dir, name)
    return spread(df, df.columns[0])


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream that picks up new files as they arrive."""
    require_tables(spark, data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source requires a directory or a glob. A glob also matches single-file tables.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
