"""Test input table assembly from landed pages and reruns as pages arrive. All pages are synthetic."""

import json
from datetime import UTC, datetime

import pytest

from shopspan.plans.collection.assembly import (
    assemble_table,
    read_crawled_tables,
    tables_from_pages,
)
from shopspan.plans.master.refresh import master_table_refresh
from shopspan.plans.master.table import master_table
from shopspan.sources import pages
from shopspan.sources.tables import read_table
from tests.support import assert_same_rows, append_rows, link_tables, report


@pytest.fixture
def land_page(tmp_path):
    """Provide a function that writes a page (records or raw payload) and returns the data directory."""
    page_ids = iter(range(1, 100))

    def write_page(service, crawl_id, page_no, content, month=3, table="api_pages"):
        if isinstance(content, list):
            body = {service.records_member: content}
            content = json.dumps({service.envelope or service.name: body})
        page = {
            "page_id": next(page_ids),
            "crawl_id": crawl_id,
            "service": service.name,
            "page_no": page_no,
            "fetched_at": datetime(2026, month, 1, tzinfo=UTC),
            "payload": content,
        }
        return append_rows(tmp_path / "data", table, [page])

    return write_page


def _permits(*permit_numbers):
    return [{"MGTNO": number, "X": "127", "Y": "37.5"} for number in permit_numbers]


def _run_assembly_report(spark, data_dir, tmp_path):
    tables_from_pages(spark, data_dir, str(tmp_path))
    return report(tmp_path, "data_dir")


def test_row_numbers_do_not_depend_on_partitions(spark, data_dir):
    api_pages = read_table(spark, data_dir, "api_pages")
    few_partitions, many_partitions = (
        assemble_table(api_pages.repartition(count), "permits") for count in (2, 7)
    )
    assert_same_rows(few_partitions, many_partitions)
    assert (
        few_partitions.select("ledger_no").distinct().count()
        == few_partitions.count()
        > 0
    )


def test_out_of_range_ids_get_unique_row_numbers(spark, land_page):
    for crawl_id, page_no in [(2**62, 1), (-1, 1), (1, 2**31 - 1), (1, 1)]:
        data_dir = land_page(pages.PERMITS, crawl_id, page_no, _permits(None, None))
    permits = assemble_table(read_table(spark, data_dir, "api_pages"), "permits")
    row_numbers = sorted({row.ledger_no for row in permits.collect()})
    assert (
        len(row_numbers) == 8
        and row_numbers[5] < 0
        and row_numbers[6:] == [100000010001, 100000010002]
    )


def test_late_arriving_page_updates_master_table_without_renumbering(
    spark, land_page, tmp_path
):
    triangle = [
        {"x": 126.9, "y": 37.4},
        {"x": 127.1, "y": 37.4},
        {"x": 127.0, "y": 37.6},
    ]
    append_rows(
        tmp_path / "data",
        "districts",
        [{"bas_id": "T1", "epsg": 4326, "rings": [triangle]}],
    )
    tables_dir = _run_assembly_report(
        spark, land_page(pages.PERMITS, 1, 2, _permits("c", "d")), tmp_path
    )
    saved = master_table_refresh(spark, tables_dir, str(tmp_path))
    initial_rows = saved.select("store_id", "row_no").collect()

    data_dir = land_page(pages.PERMITS, 1, 1, _permits("a", "b"), month=4)
    tables_dir = _run_assembly_report(spark, data_dir, tmp_path)
    refreshed = master_table_refresh(spark, tables_dir, str(tmp_path))
    assert_same_rows(
        refreshed.filter("outcome = 'updated'").select("store_id", "row_no"),
        initial_rows,
    )
    assert_same_rows(refreshed.drop("outcome"), master_table(spark, tables_dir))
    assert refreshed.count() == 4


def test_recrawl_replaces_saved_master_rows(spark, land_page, tmp_path):
    triangle = [
        {"x": 126.9, "y": 37.4},
        {"x": 127.1, "y": 37.4},
        {"x": 127.0, "y": 37.6},
    ]
    append_rows(
        tmp_path / "data",
        "districts",
        [{"bas_id": "T1", "epsg": 4326, "rings": [triangle]}],
    )
    a, b, c, d = (permit | {"TRDSTATENM": "영업"} for permit in _permits(*"abcd"))
    closed = b | {"TRDSTATENM": "폐업"}
    relocated = c | {"X": "130"}
    # The last fetch updates a page within the same crawl, so its row numbers are unchanged.
    for crawl_id, records in [
        (1, [a, b, c, d]),
        (2, [a, b, c]),
        (2, [a, closed, relocated]),
    ]:
        tables_dir = _run_assembly_report(
            spark, land_page(pages.PERMITS, crawl_id, 1, records), tmp_path
        )
        refreshed = master_table_refresh(spark, tables_dir, str(tmp_path))
        assert_same_rows(refreshed.drop("outcome"), master_table(spark, tables_dir))
    assert_same_rows(
        refreshed.select("store_id", "is_closed", "local_competitors", "outcome"),
        [("a", 0, 3, "updated"), ("b", 1, 3, "inserted"), ("d", 0, 3, "updated")],
    )


def test_later_crawl_replaces_only_records_with_matching_keys(spark, land_page):
    land_page(pages.PERMITS, 2, 1, _permits("again", "twice", "twice", ""))
    data_dir = land_page(
        pages.PERMITS, 1, 1, _permits("again", "twice", "once", "", None)
    )

    def read_permits(**kwargs):
        return read_crawled_tables(spark, data_dir, ["permits"], **kwargs)["permits"]

    newer_rows = [(1, "again"), (1, "twice"), (1, "twice"), (1, "")]
    older_rows = [(2, "once"), (2, ""), (2, None)]
    assert_same_rows(read_permits().select("page_id", "mgtno"), newer_rows + older_rows)
    assert_same_rows(read_permits(crawl_ids=[1]).select("page_id"), [(2,)] * 5)


def test_portal_crawl_stops_at_first_malformed_page(spark, land_page):
    land_page(pages.PORTAL, 1, 1, [{"bizesId": "kept"}])
    land_page(pages.PORTAL, 1, 2, "{")
    data_dir = land_page(pages.PORTAL, 1, 3, [{"bizesId": "lost"}])
    stores = assemble_table(read_table(spark, data_dir, "api_pages"), "portal_stores")
    assert_same_rows(stores.select("bizesid"), [("kept",)])


def test_population_hours_and_cells_must_be_integers(spark, land_page):
    hours = [6, -1, "6", 6.5, 2**31, 10**30, True, None]
    readings = [{"YMD": "20240101", "HH": hh, "CELL_X": 1, "SPOP": "*"} for hh in hours]
    data_dir = land_page(pages.LIVING_POP, 1, 1, readings, table="area_pages")
    population = read_crawled_tables(spark, data_dir, ["living_pop"])["living_pop"]
    assert_same_rows(
        population.drop("page_id", "record_no"),
        [
            ("20240101", hh, 1, None, "*", datetime(2026, 3, 1))
            for hh in [6, -1, *[None] * 6]
        ],
    )


@pytest.mark.parametrize(
    "given", [["area_pages"], ["area_sales", "area_traffic", "living_pop"]]
)
def test_sales_and_traffic_come_from_pages_or_are_carried_over(
    spark, tiny_dir, tmp_path, given
):
    data_dir = link_tables(
        tiny_dir, tmp_path / "data", "api_pages", "districts", *given
    )
    tables_dir = _run_assembly_report(spark, data_dir, tmp_path)
    assert set(report(tmp_path, "carried_over")) == {"districts", *given} - {
        "area_pages"
    }
    assert (
        master_table(spark, tables_dir)
        .selectExpr("min(avg_sales * pop_density)")
        .first()[0]
        > 0
    )
    assert not read_table(spark, tables_dir, "living_pop").isEmpty()
