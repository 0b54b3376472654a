"""Tests for store ingestion: malformed API pages, permit ledger tables and snapshots."""

import json
from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest

from shopspan.plans.collection import crawls, ledger
from shopspan.plans.collection.assembly import tables_from_pages
from shopspan.plans.collection.snapshot import Snapshot, raw_snapshot
from shopspan.plans.collection.stores import with_survival
from shopspan.plans.master.table import CityMeans, master_table
from shopspan.sources.exports import read_parquet
from shopspan.sources.tables import read_table, create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_rows,
    link_tables,
    report,
)

PERMITS_SERVICE = "LOCALDATA_072405"


def _pages(tmp_path, *pages):
    """Append (service, crawl_id, page_no, payload) tuples to the api_pages table."""
    common_fields = {"page_size": 2, "fetched_at": datetime(2026, 4, 1, tzinfo=UTC)}
    rows = [
        dict(
            zip(("service", "crawl_id", "page_no", "payload"), page),
            page_id=page_id,
            **common_fields,
        )
        for page_id, page in enumerate(pages, 1)
    ]
    return append_rows(tmp_path / "data", "api_pages", rows)


def _make_payload(records, total_count=2, service=PERMITS_SERVICE, **json_options):
    return json.dumps(
        {service: {"list_total_count": total_count, "row": records}}, **json_options
    )


def _shops(*shop_ids):
    items = [
        {"bizesId": shop_id, "indsLclsCd": "I2", "lon": "127", "lat": 37.5}
        for shop_id in shop_ids
    ]
    return json.dumps({"body": {"totalCount": 9, "items": items}})


def test_failed_pages_are_quarantined_with_full_payload(spark, tmp_path):
    # The malformed payloads are synthetic.
    valid = _make_payload(
        [{"MGTNO": "한\n글", "mgtno": "wrong case", "X": "", "EXTRA": [1]}, {}],
        indent=2,
    )
    not_json = [valid[:-9], valid + valid, "", "<html></html>", valid.replace('"', "'")]
    no_records = [
        _make_payload(records)
        for records in ({}, None, "[]", [{}, 5], [{}, None], [[{}]])
    ] + ["[]"]
    payloads = [valid, _make_payload([]), None, *not_json, *no_records]
    data_dir = _pages(
        tmp_path, *((PERMITS_SERVICE, 1, 1, payload) for payload in payloads)
    )

    permits_df = crawls.permit_page_rows(spark, data_dir, str(tmp_path))
    assert_same_rows(
        permits_df.select("page_id", "record_no", "mgtno", "x"),
        [(1, 1, "한\n글", ""), (1, 2, None, None)],
    )
    assert report(tmp_path, "pages") == {"landed": 15, "failed": 13}
    assert_same_rows(
        read_parquet(spark, f"{tmp_path}/failed_pages").select("outcome", "payload"),
        [
            ("no_answer", None),
            *(("not_json", payload) for payload in not_json),
            *(("no_records", payload) for payload in no_records),
        ],
    )


def test_page_audit_includes_unknown_services(spark, tmp_path):
    service = 'bus "stops"'
    data_dir = _pages(
        tmp_path,
        (service, 1, 1, _make_payload([{"a": 1}, {}], service=service)),
        (service, 1, 2, _make_payload([])),
    )
    assert_same_rows(
        crawls.page_audit(spark, data_dir),
        [(service, "sound", 1, 1, 2), (service, "no_records", 1, 1, 0)],
    )


def test_builds_master_table_from_raw_pages(spark, tmp_path):
    def make_permit_payload(*permit_ids):
        return _make_payload(
            [{"MGTNO": permit_id, "X": "127", "Y": "37.5"} for permit_id in permit_ids]
        )

    def make_quarterly_page(service, **fields):
        return (
            service,
            3,
            1,
            _make_payload([{"STDR_YYQU_CD": "20241", **fields}], service=service),
        )

    data_dir = _pages(
        tmp_path,
        (PERMITS_SERVICE, 1, 2, make_permit_payload("c")),
        (
            PERMITS_SERVICE,
            1,
            1,
            make_permit_payload("replaced", "replaced", "replaced"),
        ),
        (PERMITS_SERVICE, 1, 1, make_permit_payload("a", "b")),
        (PERMITS_SERVICE, 1, 1, None),
        ("portal", 2, 1, _shops("listed")),
        make_quarterly_page(
            "VwsmTrdarSelngQq", SVC_INDUTY_CD="CS100001", THSMON_SELNG_AMT=8.0e9
        ),
        make_quarterly_page("VwsmTrdarFlpopQq", TOT_FLPOP_CO="700"),
    )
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

    tables_from_pages(spark, data_dir, str(tmp_path))
    assembled_dir = report(tmp_path, "data_dir")
    sorted_permits = (
        read_table(spark, assembled_dir, "permits").orderBy("ledger_no").collect()
    )
    assert [row.mgtno for row in sorted_permits] == ["a", "b", "c"]
    assert_same_rows(
        master_table(spark, assembled_dir).select(
            "store_id", "sales_per_store", "pop_density"
        ),
        [(store_id, 2.0e9, 700.0) for store_id in ("a", "b", "c", "listed")],
    )


def test_drops_records_with_absent_or_empty_coordinates_but_keeps_nulls(
    spark, tmp_path
):
    records = [
        {"X": "1"},
        {"X": "", "Y": "2"},
        {"X": None, "Y": " "},
        {"X": "1", "Y": "2", "DTLSTATENM": "정상"},
    ]
    data_dir = _pages(
        tmp_path,
        (PERMITS_SERVICE, 1, 1, _make_payload(records)),
        ("portal", 2, 1, _shops("a")),
    )
    stores_df = crawls.store_collection(spark, data_dir, str(tmp_path))
    assert_same_rows(
        stores_df.select("origin", "record_no", "lon", "is_closed"),
        [("permit", 3, None, 1), ("permit", 4, 1.0, 0), ("portal", 1, 127.0, 0)],
    )
    assert report(tmp_path, "stores") == {"total": 3, "open": 2, "closed": 1}


def test_portal_crawl_stops_at_first_page_with_no_successful_attempt(spark, tmp_path):
    first_crawl = [
        (1, None),
        (1, _shops("retried")),
        (2, "{}"),
        (4, _shops("after a gap")),
        (5, "{"),
        (6, _shops("lost")),
    ]
    pages = [("portal", 1, *page) for page in first_crawl] + [
        ("portal", 2, 6, _shops("other crawl"))
    ]
    shops_df = crawls.portal_page_rows(spark, _pages(tmp_path, *pages))
    assert {row.bizesid for row in shops_df.collect()} == {
        "retried",
        "after a gap",
        "other crawl",
    }


def test_resume_list_contains_missing_and_failed_pages(spark, tmp_path):
    crawls_by_id = {
        1: [
            (1, _make_payload([], 3)),
            (1, None),
            (2, None),
            (2, "{"),
            (4, _make_payload([], 7.0)),
        ],
        2: [(3, _make_payload([], 8.5)), (2, _make_payload(None, 99))],
        3: [(1, _make_payload([], 2))],
        4: [(1, _make_payload([], 50_001))],
    }
    pages = [
        (PERMITS_SERVICE, crawl_id, *page)
        for crawl_id, crawl_pages in crawls_by_id.items()
        for page in crawl_pages
    ]
    missing_df = crawls.crawl_resume_list(spark, _pages(tmp_path, *pages)).drop(
        "service", "page_size"
    )
    long_crawl_rows = [
        (4, page_no, 2 * page_no - 1, 2 * page_no, 0) for page_no in range(2, 25_002)
    ]
    assert_same_rows(
        missing_df,
        [(1, 2, 3, 4, 2), (1, 3, 5, 6, 0), (2, 1, 1, 2, 0), *long_crawl_rows],
    )


def test_reports_crawl_whose_page_count_overflows_int32(spark, tmp_path, caplog):
    totals = {1: 2 * (2**31 - 1), 2: 2 * (2**31 - 1) + 1}
    pages = [
        (PERMITS_SERVICE, crawl_id, 1, _make_payload([], total))
        for crawl_id, total in totals.items()
    ]
    crawls.crawl_resume_list(spark, _pages(tmp_path, *pages), str(tmp_path))
    overlong_df = read_parquet(spark, f"{tmp_path}/overlong_crawls")
    assert_same_rows(overlong_df, [(2, PERMITS_SERVICE, 2, float(totals[2]))])
    assert "overlong_crawls" in caplog.text


@pytest.mark.parametrize(
    ("columns", "expected"),
    [
        (
            ["permit_ymd", "close_ymd", "is_closed"],
            (date(2020, 1, 1), date(2020, 1, 31), 0),
        ),
        (["permit_ymd", "close_ymd"], (date(2020, 1, 1), date(2020, 1, 31), 1)),
        (["permit_ymd"], (date(2020, 1, 1), date(2026, 5, 1), 0)),
        (["close_ymd"], (date(2025, 5, 1), date(2020, 1, 31), 1)),
    ],
)
def test_with_survival_handles_missing_columns(spark, columns, expected):
    store_df = create_small_df(
        spark,
        [("20200101", "2020-01-31", 0)],
        "permit_ymd string, close_ymd string, is_closed int",
    )
    row = with_survival(store_df.select(*columns)).first()
    assert (row.open_date, row.end_date, row.is_closed) == expected
    assert row.survival_months == (row.end_date - row.open_date).days / 30.44


def test_balanced_slices_handle_sparse_ledger_numbers(spark):
    ledger_numbers = [-(10**9), *range(0, 30_000, 100), 10**12]
    permits_df = create_small_df(
        spark, [(n,) for n in reversed(ledger_numbers)], "ledger_no bigint"
    )
    slices_df = ledger.select_balanced_slices(
        permits_df, old_rows=20, latest_rows=5, latest_lead=20
    )
    ordinals = {"old": range(1, 21), "latest": range(282, 287)}
    assert_same_rows(
        slices_df,
        [(name, n, ledger_numbers[n - 1]) for name in ordinals for n in ordinals[name]],
    )


def test_reloading_stores_table_inserts_only_new_ids(spark, tmp_path):
    permits = [
        {"ledger_no": 1, "bplcnm": "🍜" * 200},
        {"ledger_no": 2, "bplcnm": "a" * 201},
        {"ledger_no": 3, "uptaenm": "b" * 101},
    ]
    data_dir = append_rows(tmp_path / "data", "permits", permits)
    assert_same_rows(
        ledger.stores_table_load(spark, data_dir, str(tmp_path)).select("id"), [(1,)]
    )
    append_rows(tmp_path / "data", "permits", [{"ledger_no": 4}])
    assert_same_rows(
        ledger.stores_table_load(spark, data_dir, str(tmp_path)).select("id"),
        [(1,), (4,)],
    )
    assert_same_rows(
        read_parquet(spark, f"{tmp_path}/rejected").select("ledger_no", "reason"),
        [
            (2, "name longer than 200 characters"),
            (3, "type longer than 100 characters"),
        ],
    )


def test_permit_merge_resumes_after_failure_with_out_of_order_batches(
    spark, tiny_dir, tmp_path
):
    permits_df = read_table(spark, tiny_dir, "permits")
    batch_expr = (
        f"ledger_no * 3 DIV {permits_df.selectExpr('max(ledger_no) + 1').first()[0]}"
    )
    oldest_df, middle_df, newest_df = (
        permits_df.filter(f"{batch_expr} = {batch_no}") for batch_no in range(3)
    )
    state_table = ledger.get_permit_state_table(spark, f"{tmp_path}/state")
    quarantine_dir = f"{tmp_path}/unnumbered"
    failing_df = middle_df.filter("raise_error('disk lost ' || ledger_no) IS NULL")
    with pytest.raises(Exception, match="disk lost"):
        ledger.merge_permit_batches(
            state_table, {"new": newest_df, "middle": failing_df}, quarantine_dir
        )

    retry_batches = {"new": failing_df, "middle": middle_df, "old": oldest_df}
    ledger.merge_permit_batches(state_table, retry_batches, quarantine_dir)
    assert (
        read_parquet(spark, f"{quarantine_dir}/*").count()
        == permits_df.filter("nvl(mgtno, '') = ''").count()
        > 0
    )
    ledger.merge_permit_batches(state_table, {"old again": oldest_df}, quarantine_dir)
    assert_matches_sql(state_table.read(), tiny_dir, "permit_state_upsert")


def _make_permit(ledger_no, status="영업", day=1):
    updated_at = datetime(2026, 4, day, tzinfo=UTC)
    return {
        "ledger_no": ledger_no,
        "mgtno": f"p{ledger_no}",
        "trdstatenm": status,
        "updatedt": updated_at,
    }


def test_upsert_updates_permit_state_when_source_file_is_overwritten(spark, tmp_path):
    data_dir = append_rows(
        tmp_path / "my data+%", "permits", [_make_permit(n) for n in range(10)]
    )
    state_df = ledger.permit_state_upsert(spark, data_dir, str(tmp_path))
    assert state_df.filter("is_closed = 1").isEmpty()
    assert len(list(tmp_path.glob("permit_state/batch=*"))) == 2

    updated_permits = [
        _make_permit(n, "폐업", day=2) if n == 3 else _make_permit(n) for n in range(10)
    ]
    updated_permits = pq.read_table(
        f"{append_rows(tmp_path / 'revised', 'permits', updated_permits)}/permits.parquet"
    )
    pq.write_table(updated_permits, f"{data_dir}/permits.parquet/part-0000.parquet")
    state_df = ledger.permit_state_upsert(spark, data_dir, str(tmp_path))
    assert state_df.count() == 10
    assert_same_rows(
        state_df.filter("is_closed = 1").select("mgtno", "updatedt"),
        [("p3", datetime(2026, 4, 2))],
    )


def test_incremental_upsert_merges_only_new_files(spark, tmp_path):
    def upsert_and_read_changes():
        ledger.permit_state_upsert(
            spark, f"{tmp_path}/data", str(tmp_path), files_per_batch=2
        )
        return read_parquet(spark, f"{tmp_path}/permit_state/*/changes").select(
            "ledger_no"
        )

    for start in (0, 3, 6):
        append_rows(
            tmp_path / "data",
            "permits",
            [_make_permit(start + offset) for offset in range(3)],
        )
    assert_same_rows(upsert_and_read_changes(), [(n,) for n in range(9)])
    append_rows(tmp_path / "data", "permits", [_make_permit(9)])
    for _ in range(2):
        assert_same_rows(upsert_and_read_changes(), [(n,) for n in range(10)])


def test_snapshot_filters_to_requested_quarter_and_day(spark, tiny_dir, tmp_path):
    raw_snapshot(
        spark, tiny_dir, str(tmp_path), quarter="20233", day=date(2023, 12, 27)
    )
    snapshot = Snapshot.load(spark, f"{tmp_path}/snapshot")
    for df in (snapshot.sales, snapshot.pop):
        assert_same_rows(df.select("stdr_yyqu_cd").distinct(), [("20233",)])
    days_df = snapshot.living_pop.selectExpr("replace(trim(ymd), '-')").distinct()
    assert_same_rows(days_df, [("20231227",)])
    means = CityMeans.of(snapshot.sales, snapshot.pop)
    assert (
        means.sales
        == pytest.approx(CityMeans.read(spark, tiny_dir, "20233").sales)
        != 0
    )


def test_snapshot_overwrites_previous_and_loads_after_source_deletion(
    spark, tiny_dir, tmp_path
):
    raw_snapshot(spark, tiny_dir, str(tmp_path))
    full_snapshot = Snapshot.load(spark, f"{tmp_path}/snapshot")
    full_counts = full_snapshot.row_counts()

    raw_snapshot(
        spark,
        link_tables(tiny_dir, tmp_path / "data", "permits", "portal_stores"),
        str(tmp_path),
    )
    (tmp_path / "data" / "permits.parquet").unlink()
    partial_snapshot = Snapshot.load(spark, f"{tmp_path}/snapshot")
    assert partial_snapshot.row_counts() == {
        "stores": full_counts["stores"],
        "sales": 0,
        "pop": 0,
        "living_pop": 0,
    }
    assert partial_snapshot.living_pop.schema == full_snapshot.living_pop.schema
