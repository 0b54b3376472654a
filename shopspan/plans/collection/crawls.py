"""Extract store records from ingested API response pages and audit failed fetches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics
from shopspan.functions.text import parse_number
from shopspan.jobs import Output, job, log
from shopspan.operators.lookup import join_lookup
from shopspan.plans.collection.stores import normalize_permits, normalize_portal_shops
from shopspan.settings import FOOD_SECTOR
from shopspan.sources import pages
from shopspan.sources.exports import export_parquet
from shopspan.sources.tables import read_repartitioned

_CRAWL_KEY = ["crawl_id", "service", "page_size"]
_PAGES_PER_BLOCK = 10_000
_MAX_PAGE_NO = 2**31 - 1


def extract_permit_records(parsed: DataFrame, *page_columns: str) -> DataFrame:
    """Explode parsed permit pages into records with the ledger's column names."""
    records = pages.explode_page_records(parsed, *page_columns)
    return records.withColumns(
        {f.lower(): F.col("record")[f] for f in pages.PERMITS.fields}
    )


def get_valid_portal_pages(api_pages: DataFrame) -> DataFrame:
    """Return the parsed portal pages before each crawl's first page with no readable fetch."""
    parsed = pages.drop_valid_payloads(pages.parse_pages(api_pages, pages.PORTAL))
    parsed = materialize(parsed.drop("service", "page_size", "payload", "total"))
    cutoffs = (
        parsed.groupBy("crawl_id", "page_no")
        .agg(
            F.every(F.col("outcome").isin("no_answer", "not_json")).alias("unreadable")
        )
        .filter("unreadable")
        .groupBy("crawl_id")
        .agg(F.min("page_no").alias("stop"))
    )
    return join_lookup(parsed, cutoffs, ["crawl_id"]).filter(
        "stop IS NULL OR page_no < stop"
    )


def extract_food_shops(api_pages: DataFrame) -> DataFrame:
    """Extract food-sector shops from the valid portal pages."""
    return (
        pages.explode_page_records(
            get_valid_portal_pages(api_pages), "page_id", "crawl_id", "page_no"
        )
        .filter(F.col("record.indsLclsCd") == FOOD_SECTOR)
        .select(
            "page_id",
            "record_no",
            "crawl_id",
            "page_no",
            F.col("record.bizesId").alias("bizesid"),
            F.col("record.bizesNm").alias("bizesnm"),
            parse_number("record.lon").alias("lon"),
            parse_number("record.lat").alias("lat"),
        )
    )


def extract_stores(api_pages: DataFrame) -> DataFrame:
    """Extract stores from permit and portal pages, with their source page and record number."""
    lineage_columns = ("page_id", "record_no")
    permits = extract_permit_records(
        pages.parse_pages(api_pages, pages.PERMITS, pages.FIELD_MAP_TYPE), "page_id"
    )
    permits_with_xy = permits.filter(
        "map_contains_key(record, 'X') AND map_contains_key(record, 'Y')"
    )
    stores = normalize_permits(permits_with_xy, *lineage_columns).unionByName(
        normalize_portal_shops(extract_food_shops(api_pages), *lineage_columns)
    )
    return stores.select(*lineage_columns, *stores.drop(*lineage_columns).columns)


def summarize_page_fetches(api_pages: DataFrame) -> DataFrame:
    """Return the number of ``fetches``, ``done`` flag and reported ``total`` per crawl and page."""
    total = parse_number("total")
    valid_total = F.when(
        pages.is_valid_page() & (total >= 0) & (total == F.rint(total)), total
    )
    return materialize(
        pages.parse_page_metadata(api_pages.filter("page_size >= 1"))
        .groupBy(*_CRAWL_KEY, "page_no")
        .agg(
            F.bool_or(pages.is_valid_page()).alias("done"),
            F.count("*").alias("fetches"),
            F.max(valid_total).alias("total"),
        )
    )


def overlong_crawls(fetch_summary: DataFrame) -> DataFrame:
    """Return the crawls whose reported total requires more than ``_MAX_PAGE_NO`` pages."""
    totals = fetch_summary.groupBy(*_CRAWL_KEY).agg(F.max("total").alias("total"))
    return totals.filter(f"total / page_size > {_MAX_PAGE_NO}")


def find_missing_pages(fetch_summary: DataFrame) -> DataFrame:
    """Return the pages expected from each crawl's reported total that have no valid fetch."""
    last_page = f"least(coalesce(ceil(max(total) / page_size), 1), {_MAX_PAGE_NO})"
    # Generate page numbers in blocks so that a long crawl is distributed across many tasks.
    expected_pages = (
        fetch_summary.groupBy(*_CRAWL_KEY)
        .agg(F.expr(last_page).alias("last_page"))
        .filter("last_page >= 1")
        .selectExpr(
            "*", f"explode(sequence(1, last_page, {_PAGES_PER_BLOCK})) AS block"
        )
        .repartition(
            fetch_summary.sparkSession.sparkContext.defaultParallelism,
            "crawl_id",
            "block",
        )
        .selectExpr(
            *_CRAWL_KEY,
            f"explode(sequence(int(block), int(least(block + {_PAGES_PER_BLOCK - 1}, last_page))))"
            " AS page_no",
        )
    )
    return (
        expected_pages.join(fetch_summary, [*_CRAWL_KEY, "page_no"], "left")
        .filter("done IS NOT TRUE")
        .selectExpr(
            *_CRAWL_KEY,
            "page_no",
            "(page_no - 1L) * page_size + 1 AS first_row",
            "bigint(page_no) * page_size AS last_row",
            "coalesce(fetches, 0) AS failed_fetches",
        )
    )


@job
def permit_page_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Parse permit pages into raw ledger rows and write failed pages to ``failed_pages``."""
    output = Output(spark, "permit_page_rows", out_dir)
    parsed = pages.parse_pages(
        read_repartitioned(spark, data_dir, "api_pages"), pages.PERMITS
    )
    parsed, counts = materialize_with_metrics(
        pages.drop_valid_payloads(parsed),
        landed=F.count("*"),
        failed=F.count_if(~pages.is_valid_page()),
    )
    export_parquet(pages.failed_pages(parsed), output.path("failed_pages"))
    output.report("pages", counts)
    return extract_permit_records(parsed, "page_id").drop("record")


@job
def portal_page_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract food shops from portal pages, truncating each crawl at its first unreadable page."""
    return extract_food_shops(read_repartitioned(spark, data_dir, "api_pages"))


@job
def store_collection(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine ingested permit and portal pages into one table of open and closed stores."""
    stores, counts = materialize_with_metrics(
        extract_stores(read_repartitioned(spark, data_dir, "api_pages")),
        total=F.count("*"),
        open=F.count_if(F.col("is_closed") == 0),
        closed=F.count_if(F.col("is_closed") == 1),
    )
    Output(spark, "store_collection", out_dir).report("stores", counts)
    return stores


@job
def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches, distinct pages and records per service and fetch outcome."""
    return (
        pages.parse_page_metadata(read_repartitioned(spark, data_dir, "api_pages"))
        .withColumn("outcome", pages.page_outcome())
        .groupBy("service", "outcome")
        .agg(
            F.count("*").alias("fetches"),
            F.count_distinct("crawl_id", "page_no").alias("distinct_pages"),
            F.coalesce(F.sum(F.array_size("records")), F.lit(0)).alias("records"),
        )
    )


@job
def crawl_resume_list(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """List the pages and row ranges that interrupted or failed crawls still need to fetch.

    Each list is capped at page 2,147,483,647. Crawls that report more pages are written to
    ``overlong_crawls`` and a warning is logged.
    """
    fetch_summary = summarize_page_fetches(
        read_repartitioned(spark, data_dir, "api_pages")
    )
    path = Output(spark, "crawl_resume_list", out_dir).path("overlong_crawls")
    if count := export_parquet(overlong_crawls(fetch_summary), path).count():
        log.warning(
            "the lists of %d crawls end at page %d; see %s", count, _MAX_PAGE_NO, path
        )
    return find_missing_pages(fetch_summary)
