"""Streaming ingestion of permit API pages."""

from pyspark.sql import DataFrame, SparkSession

from shopspan.execution import materialize, run_concurrently
from shopspan.jobs import Output, job
from shopspan.operators.versions import latest_per_key
from shopspan.plans.collection.crawls import extract_permit_records
from shopspan.plans.collection.stores import permit_is_closed
from shopspan.sources import pages
from shopspan.sources.exports import export_parquet
from shopspan.sources.keyed_table import KeyedTable
from shopspan.sources.tables import FILES_PER_BATCH, stream_table
from shopspan.streaming.runner import run_available_now

_PAGE_KEY = ["crawl_id", "page_no"]
_SCHEMA = f"""
    crawl_id bigint, page_no int, page_id bigint, records array<{pages.PERMITS.record_type}>"""


class PageIngestor:
    """Write each page's latest valid fetch to ``permit_pages`` and failures to ``failed_pages``.

    A page's records are stored in one row, so a refetch with fewer records replaces all of them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._pages = KeyedTable(
            spark, f"{folder}/permit_pages", _SCHEMA, _PAGE_KEY, ["page_id"]
        )

    def __call__(self, landed: DataFrame, batch_id: int) -> None:
        parsed_pages = materialize(
            pages.drop_valid_payloads(pages.parse_pages(landed, pages.PERMITS))
        )
        valid_pages = parsed_pages.filter(pages.is_valid_page()).select(
            *_PAGE_KEY, "page_id", "records"
        )
        failed_path = f"{self._folder}/failed_pages/batch={batch_id}"
        run_concurrently(
            landed.sparkSession,
            lambda: export_parquet(pages.failed_pages(parsed_pages), failed_path),
            lambda: self._pages.upsert(
                latest_per_key(valid_pages, _PAGE_KEY, ["page_id"]), batch_id
            ),
        )

    def records(self) -> DataFrame:
        """Return the records of the current pages as ledger rows."""
        return extract_permit_records(self._pages.read(), *_PAGE_KEY, "page_id").drop(
            "record"
        )


@job
def stream_page_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Ingest a stream of permit pages, deduplicating across retries and restarts."""
    folder = Output(spark, "stream_page_ingest", out_dir).folder
    ingestor = PageIngestor(spark, folder)
    run_available_now(
        stream_table(spark, data_dir, "api_pages", files_per_batch), ingestor, folder
    )
    is_closed = permit_is_closed().alias("is_closed")
    return ingestor.records().select(
        *_PAGE_KEY, "record_no", "page_id", "mgtno", is_closed
    )
