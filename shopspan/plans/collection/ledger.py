"""Tables derived from the permit ledger: a balanced sample, typed shops and current state."""

import uuid
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopspan.functions.durations import calendar_months
from shopspan.functions.text import parse_date, parse_number
from shopspan.jobs import Output, job
from shopspan.operators.projection import infer_epsg, reproject_to_wgs84
from shopspan.operators.versions import latest_per_key
from shopspan.plans.collection.stores import permit_is_closed
from shopspan.sources import files
from shopspan.sources.exports import export_parquet
from shopspan.sources.keyed_table import KeyedTable
from shopspan.sources.tables import (
    FILES_PER_BATCH,
    create_empty_df,
    read_repartitioned,
    read_table,
)

# Balanced sample defaults: both slice sizes, and the latest slice's offset from the ledger's end.
_OLD_ROWS = 20_000
_LATEST_ROWS = 5_000
_LATEST_LEAD = 20_000

SHOP_TABLE_SCHEMA = """
    id bigint, store_name string, business_type string, address string, lon double, lat double,
    open_date date, close_date date, duration_months int, is_closed boolean"""
# Length limits of the shop table, as ledger column -> (label, maximum length).
_MAX_LENGTHS = {"bplcnm": ("name", 200), "uptaenm": ("type", 100)}

PERMIT_STATE_SCHEMA = """
    mgtno string, ledger_no bigint, store_name string, open_date date, close_date date,
    is_closed int, updatedt timestamp"""
# The most recently updated row is a permit's current version; the ledger number breaks ties.
PERMIT_VERSION_COLUMNS = ("updatedt", "ledger_no")
HAS_PERMIT_NUMBER = "mgtno IS NOT NULL AND mgtno != ''"


def with_permit_wgs84(permits: DataFrame) -> DataFrame:
    """Replace the ``x`` and ``y`` strings with WGS84 ``lon`` and ``lat``, null if invalid."""
    parsed = permits.withColumns({"lon": parse_number("x"), "lat": parse_number("y")})
    return reproject_to_wgs84(parsed.drop("x", "y"), infer_epsg("lat"))


def _extent(permits: DataFrame) -> tuple[int, int, int]:
    """Return the row count and the minimum and maximum ledger numbers."""
    row_count, min_no, max_no = permits.selectExpr(
        "count(*)", "min(ledger_no)", "max(ledger_no)"
    ).first()
    return row_count, min_no or 0, max_no or 0


def _take_from_ledger_end(
    permits: DataFrame, start_no: int, end_no: int, count: int
) -> DataFrame:
    """Return the ``count`` rows closest to ledger number ``start_no``, with their ``rank``.

    The ledger number range is widened until it contains enough rows. This lets the scan skip
    data outside the range and avoids merging top-k candidates from every input split.
    """
    range_size = 4 * count
    while range_size < abs(end_no - start_no):
        bound = start_no + range_size if end_no > start_no else start_no - range_size
        candidates = permits.filter(
            F.col("ledger_no").between(min(start_no, bound), max(start_no, bound))
        )
        if candidates.count() >= count:
            permits = candidates
            break
        range_size *= 16
    order = F.asc("ledger_no") if end_no >= start_no else F.desc("ledger_no")
    rank = F.row_number().over(Window.orderBy(order)).cast("bigint")
    return permits.orderBy(order).limit(count).withColumn("rank", rank)


def select_balanced_slices(
    permits: DataFrame,
    old_rows: int = _OLD_ROWS,
    latest_rows: int = _LATEST_ROWS,
    latest_lead: int = _LATEST_LEAD,
) -> DataFrame:
    """Return the 'old' and 'latest' slices, with each row's ``ordinal`` in the full ledger."""
    row_count, min_no, max_no = _extent(permits)
    start = max(1, row_count - latest_lead)
    old = _take_from_ledger_end(permits, min_no, max_no, old_rows)
    tail = _take_from_ledger_end(permits, max_no, min_no, latest_lead + 1)
    latest = tail.selectExpr(
        "'latest'", f"{row_count + 1} - rank AS ordinal", *permits.columns
    )
    return old.selectExpr(
        "'old' AS slice_name", "rank AS ordinal", *permits.columns
    ).union(latest.filter(F.col("ordinal") < start + latest_rows))


def to_shop_schema(permits: DataFrame) -> DataFrame:
    """Convert ledger rows to the shop table schema."""
    parsed = with_permit_wgs84(permits).withColumns(
        {"open_date": parse_date("apvpermymd"), "close_date": parse_date("dcbymd")}
    )
    return parsed.select(
        F.col("ledger_no").alias("id"),
        F.col("bplcnm").alias("store_name"),
        F.col("uptaenm").alias("business_type"),
        F.col("rdnwhladdr").alias("address"),
        "lon",
        "lat",
        "open_date",
        "close_date",
        calendar_months("open_date", "close_date").alias("duration_months"),
        (permit_is_closed() == 1).alias("is_closed"),
    )


def load_shops(permits: DataFrame, table_path: str, rejected_path: str) -> DataFrame:
    """Append new ledger rows that pass length validation to the shop table and return the table."""
    spark = permits.sparkSession
    length_errors = (
        F.when(F.length(column) > limit, f"{label} longer than {limit} characters")
        for column, (label, limit) in _MAX_LENGTHS.items()
    )
    validated = permits.withColumn("reason", F.coalesce(*length_errors))
    export_parquet(validated.filter("reason IS NOT NULL"), rejected_path)

    create_empty_df(spark, SHOP_TABLE_SCHEMA).write.mode("ignore").parquet(
        f"{table_path}/load=none"
    )
    existing_keys = read_shop_table(spark, table_path).selectExpr("id AS ledger_no")
    new_permits = validated.filter("reason IS NULL").join(
        existing_keys, "ledger_no", "anti"
    )
    # Use one partition per load: appending to a shared one would commit an aborted load's files.
    to_shop_schema(new_permits).write.parquet(f"{table_path}/load={uuid.uuid4()}")
    return read_shop_table(spark, table_path)


def read_shop_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SHOP_TABLE_SCHEMA).parquet(path).drop("load")


def get_permit_state_table(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(
        spark, path, PERMIT_STATE_SCHEMA, ["mgtno"], PERMIT_VERSION_COLUMNS
    )


def merge_permit_batches(
    table: KeyedTable, batches: Mapping[str, DataFrame], unnumbered_path: str
) -> None:
    """Upsert labelled batches of ledger rows, skipping those completed by an earlier run."""
    finished_labels = table.finished_labels()
    for label, permits in batches.items():
        if label in finished_labels:
            continue
        batch_id = table.next_batch()
        unnumbered = permits.filter(f"NOT ({HAS_PERMIT_NUMBER})")
        export_parquet(unnumbered, f"{unnumbered_path}/batch={batch_id}")
        versions = permits.filter(HAS_PERMIT_NUMBER).select(
            "mgtno",
            "ledger_no",
            F.col("bplcnm").alias("store_name"),
            parse_date("apvpermymd").alias("open_date"),
            parse_date("dcbymd").alias("close_date"),
            permit_is_closed().alias("is_closed"),
            "updatedt",
        )
        table.upsert(
            latest_per_key(versions, table.keys, table.version), batch_id, label
        )


def get_pending_batches(
    permits: DataFrame, finished_labels: Iterable[str], files_per_batch: int
) -> dict[str, DataFrame]:
    """Group the unprocessed or modified input files of ``permits`` into labelled batches.

    A label lists the (ledger number parity, file signature) pairs that its batch covers. Batches
    usually cover both parities, but work that would fit in one batch is split into even and odd
    ledger numbers.
    """
    spark = permits.sparkSession
    processed = {line for label in finished_labels for line in label.splitlines()}
    signatures = {
        uri: files.get_file_signature(spark, uri)
        for uri in sorted(permits.inputFiles())
    }
    pending: dict[tuple[int, ...], list[str]] = {}
    for uri, signature in signatures.items():
        if parities := tuple(
            parity for parity in (0, 1) if f"{parity} {signature}" not in processed
        ):
            pending.setdefault(parities, []).append(uri)
    if len(pending.get((0, 1), ())) <= files_per_batch:
        uris_to_split = pending.pop((0, 1), [])
        pending = {
            (parity,): pending.get((parity,), []) + uris_to_split for parity in (0, 1)
        }

    batches = {}
    for parities, uris in pending.items():
        for start in range(0, len(uris), files_per_batch):
            batch_uris = uris[start : start + files_per_batch]
            label = "\n".join(
                f"{parity} {signatures[uri]}"
                for uri in batch_uris
                for parity in parities
            )
            batch_df = spark.read.schema(permits.schema).parquet(
                *map(unquote, batch_uris)
            )
            batches[label] = batch_df.filter(
                F.pmod("ledger_no", F.lit(2)).isin(*parities)
            )
    return batches


@job
def ledger_slices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return a balanced sample of the oldest (mostly closed) and recent (mostly open) permits."""
    permits = read_table(spark, data_dir, "permits").select(
        "ledger_no", "mgtno", "trdstatenm"
    )
    slices = select_balanced_slices(permits)
    preview_rows = slices.filter("slice_name = 'latest'").orderBy("ordinal").take(5)
    statuses = [row.trdstatenm for row in preview_rows]
    Output(spark, "ledger_slices", out_dir).report("first_latest_statuses", statuses)
    return slices


@job
def stores_table_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the ledger into the typed ``stores`` table and write invalid rows to ``rejected``."""
    output = Output(spark, "stores_table_load", out_dir)
    permits = read_repartitioned(spark, data_dir, "permits")
    return load_shops(permits, output.path("stores"), output.path("rejected"))


@job
def permit_state_upsert(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Upsert the ledger into ``permit_state`` in batches, keeping each permit's latest version.

    Rows without a permit number are written to ``unnumbered``. A rerun with the same output
    directory resumes after the last completed batch and merges only new or modified files.
    """
    output = Output(spark, "permit_state_upsert", out_dir)
    table = get_permit_state_table(spark, output.path("permit_state"))
    permits = read_table(spark, data_dir, "permits")
    batches = get_pending_batches(permits, table.finished_labels(), files_per_batch)
    merge_permit_batches(table, batches, output.path("unnumbered"))
    return table.read()
