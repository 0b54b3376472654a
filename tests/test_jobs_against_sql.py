"""Parity tests comparing each job with its reference SQL query, where one exists."""

import math
import random
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shopspan.jobs import get_all_jobs
from shopspan.sources.tables import SCHEMAS
from shopspan.sql_text import sql_files
from tests.support import assert_matches_sql, assert_same_rows, append_rows, run_sql

JOBS_WITH_SQL = sorted(get_all_jobs().keys() & sql_files().keys())

# Synthetic values to inject at random into the sample tables.
EDGE_CASE_VALUES = {
    pa.string(): [
        *("", " ", "\t", "\n", '"', "\\", "\0", "a\rb", "🍜", "a/b=c", "None", "nan"),
        *(
            " 1 ",
            "-0",
            "1e-400",
            "9" * 400,
            "999.9999",
            "-1000",
            "20240101",
            "2024-01-01 ",
        ),
        *("20241", "CS100001", "I2", "OK", "subway", "영업", '{"line": ",a,,a, b"}'),
    ],
    pa.float64(): [math.nan, math.inf, -0.0, 1e308, 122.0, 135.0, 28.0, 41.0],
    pa.date32(): [date.min, date.max, date(2015, 1, 1), date(2026, 5, 1)],
    pa.int32(): [0, -1, 2**31 - 1],
}
PROTECTED_COLUMNS = {
    *("ledger_no", "item_no", "id", "bas_id", "file_name", "csv_text", "fetched_at"),
    *(
        "page_id",
        "crawl_id",
        "service",
        "page_no",
        "page_size",
        "request_id",
        "requested_at",
    ),
}


def _inject_edge_cases(table: pa.Table) -> list[dict]:
    """Replace about 1/8 of the values with edge cases or nulls. Duplicate rows stay identical."""
    rows = table.to_pylist()
    for row in rows:
        rng = random.Random(repr(row))
        for field in table.schema:
            if field.name not in PROTECTED_COLUMNS and rng.random() < 1 / 8:
                row[field.name] = rng.choice(
                    [None, None, *EDGE_CASE_VALUES.get(field.type, [])]
                )
    return rows


@pytest.fixture(scope="module", params=["sample", "spoiled", "empty"])
def tables(request, data_dir, tiny_dir, tmp_path_factory):
    if request.param == "sample":
        return data_dir
    tables_dir = tmp_path_factory.mktemp(request.param)
    for name in SCHEMAS:
        sample = pq.read_table(f"{tiny_dir}/{name}.parquet")
        append_rows(
            tables_dir,
            name,
            _inject_edge_cases(sample) if request.param == "spoiled" else [],
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def running(spark, tables):
    """Yield result futures keyed by job name. The jobs are small, so they run concurrently."""

    def run_job(name):
        return get_all_jobs()[name](spark, tables).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, name) for name in JOBS_WITH_SQL}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(running, tables, name):
    expected = run_sql(tables, f"FROM @{name}")
    actual = running[name].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "name",
    [
        "address_geocoding",
        "address_interpolation",
        "address_refinement",
        "business_contrasts",
        "competitors_at_opening",
        "gazetteer_recovery",
        "masked_sales_fill",
        "master_with_macro",
        "nearest_poi",
        "permit_life_bounds",
        "poi_radius_counts",
        "request_features",
        "store_catchments",
        "store_districts",
        "store_living_pop",
        "store_year_episodes",
        "subway_at_opening",
        "viewport_lookup",
    ],
)
def test_shuffled_and_salted_joins_match_reference_sql(
    spark, tiny_dir, no_broadcast, name
):
    assert_matches_sql(get_all_jobs()[name](spark, tiny_dir), tiny_dir, name)
