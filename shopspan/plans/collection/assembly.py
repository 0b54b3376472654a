"""Build source tables for downstream jobs from landed API pages."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopspan.execution import materialize, run_concurrently
from shopspan.functions.text import parse_number
from shopspan.jobs import Output, job
from shopspan.operators.lookup import Lookup
from shopspan.operators.versions import latest_per_key
from shopspan.plans.collection.crawls import get_valid_portal_pages
from shopspan.sources import pages
from shopspan.sources.publishing import publish
from shopspan.sources.tables import SCHEMAS, has_table, read_repartitioned, read_table

SERVICES = {
    "permits": pages.PERMITS,
    "portal_stores": pages.PORTAL,
    "area_sales": pages.AREA_SALES,
    "area_traffic": pages.AREA_TRAFFIC,
    "living_pop": pages.LIVING_POP,
}
_STORE_SERVICES = (pages.PERMITS, pages.PORTAL)
_PAGE_KEY = ["crawl_id", "page_no"]
# Closure pipeline inputs that are delivered as files, never as API pages.
_FILE_INPUTS = ("districts", "macro_files")

# Exclusive upper bounds of the crawl, page and record numbers packed into a decimal row number.
_CRAWLS, _PAGES, _RECORDS = 10**7, 10**7, 10**4


def _stable_row_number() -> Column:
    """Derive a deterministic row number from a record's crawl, page and position.

    Numbers increase in (crawl, page, record) order. Out-of-range ids fall back to a negative hash.
    """
    crawl_id, page_no, record_no = (
        F.col(name).cast("long") for name in (*_PAGE_KEY, "record_no")
    )
    in_range = (
        crawl_id.between(0, _CRAWLS - 1)
        & page_no.between(0, _PAGES - 1)
        & (record_no < _RECORDS)
    )
    fallback_hash = -1 - F.shiftrightunsigned(
        F.xxhash64(crawl_id, page_no, record_no), 1
    )
    return F.when(
        in_range, (crawl_id * _PAGES + page_no) * _RECORDS + record_no
    ).otherwise(fallback_hash)


def get_current_records(raw_pages: DataFrame, service: pages.ServiceSpec) -> DataFrame:
    """Return a service's current records with lowercase field names and lineage columns.

    Uses the latest valid fetch of each page and truncates a portal crawl at its first unreadable
    page. If a business key appears in several crawls, only its records from the highest
    ``crawl_id`` are kept. Duplicates within that crawl and records without a key are retained.
    """
    is_portal = service is pages.PORTAL
    parsed = (
        get_valid_portal_pages(raw_pages)
        if is_portal
        else pages.parse_pages(raw_pages, service)
    )
    lineage_cols = [*_PAGE_KEY, "page_id", "fetched_at"]
    valid_pages = parsed.filter(pages.is_valid_page()).select(*lineage_cols, "records")
    records = pages.explode_page_records(
        latest_per_key(valid_pages, _PAGE_KEY, ["page_id"]), *lineage_cols
    )
    records = materialize(
        records.select(*lineage_cols, "record_no", *service.record_columns())
    )

    key_cols = [field.lower() for field in service.subject]
    recrawled_keys = Lookup(
        records.filter(" AND ".join(f"string({name}) != ''" for name in key_cols))
        .groupBy(*key_cols)
        .agg(
            F.min("crawl_id").alias("first_crawl"),
            F.max("crawl_id").alias("last_crawl"),
        )
        .filter("first_crawl < last_crawl")
    )
    return recrawled_keys.join(
        records, key_cols, "anti", where=F.expr("crawl_id < last_crawl")
    )


def assemble_table(raw_pages: DataFrame, name: str) -> DataFrame:
    """Build the input table ``name``, including each row's ``page_id`` and ``record_no``.

    Columns missing from the pages are null. Permits use the fetch time as their update timestamp.
    """
    records = get_current_records(raw_pages, SERVICES[name])
    if name == "permits":
        records = records.withColumns(
            {"ledger_no": _stable_row_number(), "updatedt": F.col("fetched_at")}
        )
    elif name == "portal_stores":
        coordinate_cols = {axis: parse_number(axis) for axis in ("lon", "lat")}
        records = records.withColumns(
            {"item_no": _stable_row_number(), **coordinate_cols}
        )
    return records.to(
        StructType.fromDDL(f"{SCHEMAS[name]}, page_id bigint, record_no int")
    )


def read_crawled_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = tuple(SERVICES),
    crawl_ids: Sequence[int] = (),
    area_crawl_ids: Sequence[int] = (),
) -> dict[str, DataFrame]:
    """Return tables built from the given crawls (all crawls by default), keyed by table name.

    Stores are read from ``api_pages``. Area metrics are read from ``area_pages`` if it exists,
    falling back to ``api_pages``.
    """
    area_pages_table = (
        "area_pages" if has_table(spark, data_dir, "area_pages") else "api_pages"
    )

    def load_table(name: str) -> DataFrame:
        is_store_table = SERVICES[name] in _STORE_SERVICES
        raw_pages = read_repartitioned(
            spark, data_dir, "api_pages" if is_store_table else area_pages_table
        )
        if selected_ids := crawl_ids if is_store_table else area_crawl_ids:
            raw_pages = raw_pages.filter(F.col("crawl_id").isin(*selected_ids))
        return assemble_table(raw_pages, name)

    return dict(
        zip(
            names,
            run_concurrently(spark, *(partial(load_table, name) for name in names)),
        )
    )


@job
def tables_from_pages(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    crawl_ids: Sequence[int] = (),
    area_crawl_ids: Sequence[int] = (),
) -> DataFrame:
    """Publish landed pages to ``tables`` as input for the master and closure jobs.

    Refetched pages are deduplicated, later crawls replace records with the same key, and row
    numbers are stable across runs. Tables with no crawled rows are copied from the data directory,
    as are the district layer and the yearly series. Returns the crawled row count per table. The
    published directory is reported as ``data_dir`` and the copied tables as ``carried_over``.
    """
    output = Output(spark, "tables_from_pages", out_dir)
    crawled_tables = read_crawled_tables(
        spark, data_dir, tuple(SERVICES), crawl_ids, area_crawl_ids
    )
    counts = (
        df.selectExpr(f"'{name}'", "count(*)") for name, df in crawled_tables.items()
    )
    counts = materialize(
        reduce(DataFrame.union, counts).toDF("table_name", "row_count")
    )
    missing_tables = [
        *(name for name, count in counts.collect() if not count),
        *_FILE_INPUTS,
    ]
    tables_to_copy = [
        name for name in missing_tables if has_table(spark, data_dir, name)
    ]
    tables = crawled_tables | {
        name: read_table(spark, data_dir, name) for name in tables_to_copy
    }

    def write_tables(directory: str) -> None:
        paths = {name: f"{directory}/{name}.parquet" for name in tables}
        run_concurrently(
            spark,
            *(partial(tables[name].write.parquet, paths[name]) for name in tables),
        )

    output.report("data_dir", publish(spark, output.path("tables"), write_tables))
    output.report("carried_over", tables_to_copy)
    return counts
