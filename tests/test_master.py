"""Tests for the master table export and refresh, the feature matrix and the station upsert."""

from datetime import UTC, date, datetime

import pytest

from shopspan.execution import ROWS_PER_TASK
from shopspan.plans.geography.districts import district_layer, store_districts
from shopspan.plans.master.backfill import master_backfill, read_history_partition
from shopspan.plans.master.features import to_feature_matrix
from shopspan.plans.master.refresh import master_table_refresh
from shopspan.plans.master.table import master_table
from shopspan.plans.places.stations import upsert_stations
from shopspan.sources.tables import SCHEMAS, MissingInputError, create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_rows,
    link_tables,
    report,
    run_sql,
    collect_stage_metrics,
)


def test_missing_district_layer_raises(spark, tiny_dir, tmp_path):
    with pytest.raises(MissingInputError, match="districts"):
        store_districts(
            spark, link_tables(tiny_dir, tmp_path, "permits", "portal_stores")
        )


def test_converted_district_layer_can_replace_original(spark, tiny_dir, tmp_path):
    layer_df = district_layer(spark, tiny_dir, str(tmp_path))
    assert report(tmp_path, "polygons")["districts"] == layer_df.count()
    data_dir = link_tables(tiny_dir, tmp_path / "data", "permits", "portal_stores")
    (tmp_path / "data" / "districts.parquet").symlink_to(
        tmp_path / "district_layer" / "v000001"
    )
    assert_matches_sql(store_districts(spark, data_dir), tiny_dir, "store_districts")


def test_sales_and_traffic_features_default_to_zero_without_inputs(
    spark, tiny_dir, tmp_path
):
    data_dir = link_tables(
        tiny_dir, tmp_path / "data", "permits", "portal_stores", "districts"
    )
    master_df = master_table(spark, data_dir, str(tmp_path))
    assert_same_rows(
        master_df.select("avg_sales", "pop_density", "sales_per_store").distinct(),
        [(0.0, 0.0, 0.0)],
    )
    part_files = tmp_path.glob("master_table/*/*.csv")
    assert {path.read_text("utf-8").split("\n")[0] for path in part_files} == {
        ",".join(master_df.columns)
    }


def test_refresh_is_idempotent_after_interruption_and_rerun(spark, data_dir, tmp_path):
    master_table_refresh(spark, data_dir, str(tmp_path))
    (marker,) = tmp_path.glob("master/batch=1/*/*/_DONE")
    marker.unlink()
    for _ in range(2):
        assert_matches_sql(
            master_table_refresh(spark, data_dir, str(tmp_path)),
            data_dir,
            "master_table_refresh",
        )


def test_refresh_without_new_rows_preserves_existing_rows(spark, tiny_dir):
    refreshed_df = master_table_refresh(spark, tiny_dir, since=date(2100, 1, 1))
    assert_matches_sql(
        refreshed_df.where("outcome = 'kept'").drop("outcome"), tiny_dir, "master_table"
    )


def _make_permit(ledger_no, x="127", is_new=False):
    updated_at = datetime(2026, 4, 2, tzinfo=UTC) if is_new else None
    return {"ledger_no": ledger_no, "x": x, "y": "37.5", "updatedt": updated_at}


def _write_two_district_tables(data_dir, permits):
    """Write the given permits plus districts T127 and T128, centered on longitudes 127 and 128."""
    for x in (127, 128):
        triangle = [
            {"x": x - 0.1, "y": 37.4},
            {"x": x + 0.1, "y": 37.4},
            {"x": x, "y": 37.6},
        ]
        append_rows(
            data_dir,
            "districts",
            [{"bas_id": f"T{x}", "epsg": 4326, "rings": [triangle]}],
        )
    append_rows(data_dir, "portal_stores", [])
    return append_rows(data_dir, "permits", permits)


def test_refresh_scans_ledger_once(spark, tmp_path):
    unlocated_permits = [_make_permit(ledger_no, "0") for ledger_no in range(2, 1002)]
    data_dir = _write_two_district_tables(
        tmp_path / "data", [_make_permit(0), *unlocated_permits]
    )
    master_table_refresh(spark, data_dir, str(tmp_path))
    append_rows(tmp_path / "data", "permits", [_make_permit(1)])
    stages = collect_stage_metrics(
        spark, lambda: master_table_refresh(spark, data_dir, str(tmp_path))
    )
    assert 1000 < sum(stage.inputRecords() for stage in stages) < 1100


def test_large_initial_load_is_written_once(spark, tiny_dir, tmp_path, request):
    spark.conf.set(ROWS_PER_TASK, 200)
    request.addfinalizer(lambda: spark.conf.unset(ROWS_PER_TASK))
    refreshed_df = master_table_refresh(spark, tiny_dir, str(tmp_path))
    assert_matches_sql(refreshed_df, tiny_dir, "master_table_refresh")
    assert len(list(tmp_path.glob("master/batch=0/changes/*/_bucket=*"))) > 1
    assert not list(tmp_path.glob("master/*/merged"))


def test_refresh_does_not_shuffle_replaced_rows(spark, tmp_path):
    permits = [
        _make_permit(ledger_no, is_new=ledger_no == 0) for ledger_no in range(500)
    ]
    refreshed_df = master_table_refresh(
        spark, _write_two_district_tables(tmp_path, permits)
    )
    assert (
        sum(
            stage.shuffleWriteRecords()
            for stage in collect_stage_metrics(spark, refreshed_df.collect)
        )
        <= 500
    )


def test_refresh_handles_duplicates_null_keys_and_missing_coordinates(spark, tmp_path):
    existing = [
        _make_permit(1),
        _make_permit(1),
        _make_permit(2, "128"),
        _make_permit(2, "128"),
        _make_permit(3, None),
    ]
    incoming = [(4, "127"), (4, "127"), (2, "128"), (None, "128"), (5, ""), (6, None)]
    data_dir = _write_two_district_tables(
        tmp_path, existing + [_make_permit(*row, is_new=True) for row in incoming]
    )
    refreshed_df = master_table_refresh(spark, data_dir)
    assert_same_rows(
        refreshed_df.select("row_no", "bas_id", "local_competitors", "outcome"),
        [(1, "T127", 4, "updated"), (4, "T127", 4, "inserted"), (2, "T128", 2, "kept")],
    )


def test_refresh_returns_no_rows_without_stores(spark, tmp_path):
    assert (
        master_table_refresh(spark, _write_two_district_tables(tmp_path, [])).count()
        == 0
    )


def test_backfill_overwrites_only_requested_quarter(spark, tmp_path):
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
    date_ranges = [("20211130", "20240101"), ("20240101", None), (None, None)]
    permits = [
        {
            "ledger_no": ledger_no,
            "x": "127",
            "y": "37.5",
            "apvpermymd": open_date,
            "dcbymd": close_date,
        }
        for ledger_no, (open_date, close_date) in enumerate(date_ranges)
    ]
    append_rows(tmp_path / "data", "permits", permits)
    append_rows(tmp_path / "data", "portal_stores", [])
    amounts = {"20234": "80", "20241": "90", "20245": "1", "16774": "1", "20241\n": "1"}
    sales = [
        {
            "stdr_yyqu_cd": quarter,
            "svc_induty_cd": "CS100001",
            "thsmon_selng_amt": amount,
        }
        for quarter, amount in amounts.items()
    ]
    data_dir = append_rows(tmp_path / "data", "area_sales", sales)
    history_path = f"{tmp_path}/master_history"

    def read_quarter(quarter):
        columns = (
            "row_no",
            "is_closed",
            "survival_months",
            "store_age",
            "sales_per_store",
        )
        return read_history_partition(spark, history_path, quarter).select(*columns)

    assert master_backfill(spark, data_dir, str(tmp_path)).count() == 5
    expected_q4 = [(0, 0, 25.0, 2, 40.0), (2, 1, 0.0, 3, 40.0)]
    expected_q1 = [
        (0, 1, 762 / 30.44, 3, 30.0),
        (1, 1, 90 / 30.44, 0, 30.0),
        (2, 1, 0.0, 4, 30.0),
    ]
    assert_same_rows(read_quarter("20234"), expected_q4)
    assert_same_rows(read_quarter("20241"), expected_q1)

    master_backfill(spark, data_dir, str(tmp_path), "20234", as_of=date(2020, 6, 1))
    assert_same_rows(read_quarter("20234"), [(2, 1, 0.0, 0, 80.0)])
    assert_same_rows(read_quarter("20241"), expected_q1)
    with pytest.raises(ValueError, match="quarter"):
        master_backfill(spark, data_dir, str(tmp_path), "../20234")


def test_feature_matrix_is_numeric_and_requires_target_column(spark):
    df = create_small_df(
        spark,
        [("3", None, -1.7), ("*", float("nan"), 2.9)],
        "a string, b double, months double",
    )
    assert_same_rows(
        to_feature_matrix(df, ["a", "b"], {"label": "months"}, keys=[]),
        [(3.0, 0.0, -1), (0.0, 0.0, 2)],
    )
    with pytest.raises(ValueError, match="is_closed"):
        to_feature_matrix(df, ["a"], {"label": "is_closed"}, keys=[])


def test_upsert_stations_updates_inserts_and_is_idempotent(spark):
    poi = [
        (1, "subway", "A", 0.0, 0.0, '{"exits": 4, "line": "old"}'),
        (5, "subway", "A", 127.0, 37.0, "[]"),
        (7, "mart", "B", 127.0, 37.0, None),
        (8, "subway", "C", 127.0, 37.0, '{"line":  "9"}'),
        (9, None, "A", None, None, None),
    ]
    crawled = [
        (2, 1, "A", "2", 127.2, 37.2),
        (1, 9, "A", "10", 127.1, 37.1),
        (3, 1, "A", "unplaced", 0.0, 0.0),
        (1, 1, "B", None, 127.3, 37.3),
        (1, 2, None, "1", 127.4, 37.4),
    ]
    schema = """
        page_id bigint, record_no int, station_name string, line_num string, lon double,
        lat double"""
    stations_df = create_small_df(spark, crawled, schema)
    merged_df = upsert_stations(
        create_small_df(spark, poi, SCHEMAS["poi"]), stations_df
    )
    expected_upserts = [
        (1, "subway", "A", 127.2, 37.2, '{"exits":4,"line":"10, 2"}', "updated"),
        (5, "subway", "A", 127.2, 37.2, '{"line":"10, 2"}', "updated"),
        (10, "subway", "B", 127.3, 37.3, '{"line":""}', "inserted"),
    ]
    assert_same_rows(merged_df, expected_upserts + [(*row, "kept") for row in poi[2:]])
    assert_same_rows(
        upsert_stations(merged_df, stations_df).drop("outcome"),
        merged_df.drop("outcome"),
    )


def test_station_merge_includes_all_existing_rows_and_crawled_stations(
    result, data_dir
):
    merged = result("poi_station_merge")
    poi = run_sql(data_dir, "FROM poi").to_pandas()
    crawled = run_sql(
        data_dir, "WITH s AS (FROM @station_export) FROM @placed(s)"
    ).to_pandas()
    assert merged["id"].is_unique and sorted(merged["old_id"].dropna()) == sorted(
        poi["id"]
    )
    assert set(merged.loc[merged["outcome"] != "kept", "poi_name"]) == set(
        crawled["station_name"].dropna()
    )
