"""Test that streaming jobs match batch results regardless of arrival order or restarts."""

from types import SimpleNamespace

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from shopspan.jobs import get_all_jobs
from shopspan.plans.survival.requests import request_scoring
from shopspan.sources import files
from shopspan.sources.buckets import Bucketed
from shopspan.sources.exports import read_parquet
from shopspan.sources.tables import FILES_PER_BATCH, stream_table
from shopspan.streaming import permit_versions
from shopspan.streaming.permit_versions import version_changes
from shopspan.streaming.runner import start
from shopspan.streaming.scoring import first_deliveries
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_rows,
    link_tables,
    run_sql,
)


def _run_stream_with_restarts(
    spark, monkeypatch, source_dir, tmp_path, name, table, last_written
):
    """Stream a table as four randomly ordered files, with a batch replay and a mid-batch crash."""
    rows = pq.read_table(f"{source_dir}/{table}.parquet")
    first_chunk, *remaining_chunks = np.array_split(
        np.random.default_rng(0).permutation(len(rows)), 4
    )
    data_dir = link_tables(source_dir, tmp_path / "data", "districts", "stores", "poi")

    def run_job():
        return get_all_jobs()[name](spark, data_dir, str(tmp_path), files_per_batch=1)

    append_rows(tmp_path / "data", table, rows.take(first_chunk))
    run_job()
    for commit in (tmp_path / "progress" / "commits").iterdir():
        commit.unlink()
    for chunk in remaining_chunks:
        append_rows(tmp_path / "data", table, rows.take(chunk))

    write_text = files.write_text

    def write_text_with_failure(session, path, text):
        if f"/{last_written}/batch=2/" in path:
            raise OSError("connection lost")
        write_text(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="connection lost"
    ):
        patch.setattr(files, "write_text", write_text_with_failure)
        run_job()
    return run_job()


@pytest.mark.parametrize(
    ("name", "table", "last_written"),
    [
        ("stream_district_counts", "permits", "district_counts"),
        ("stream_district_counts", "permits", "permits"),
        ("stream_living_pop", "living_pop", "daily"),
    ],
)
def test_stream_matches_batch_result_after_restarts(
    spark, monkeypatch, data_dir, tmp_path, name, table, last_written
):
    result_df = _run_stream_with_restarts(
        spark, monkeypatch, data_dir, tmp_path, name, table, last_written
    )
    assert_matches_sql(result_df, data_dir, name)


def test_pages_are_ingested_or_quarantined_exactly_once(
    spark, monkeypatch, data_dir, tmp_path
):
    name = "stream_page_ingest"
    result_df = _run_stream_with_restarts(
        spark, monkeypatch, data_dir, tmp_path, name, "api_pages", "permit_pages"
    )
    assert_matches_sql(result_df, data_dir, name)
    failed_pages_sql = """
        SELECT page_id, payload FROM @checked_pages
        WHERE service = 'LOCALDATA_072405' AND outcome <> 'sound'"""
    assert_same_rows(
        read_parquet(spark, f"{tmp_path}/failed_pages/*").select("page_id", "payload"),
        run_sql(data_dir, failed_pages_sql),
    )


def test_requests_are_scored_exactly_once_and_match_batch_scores(
    spark, monkeypatch, data_dir, tmp_path
):
    name = "stream_request_scoring"
    result_df = _run_stream_with_restarts(
        spark, monkeypatch, data_dir, tmp_path, name, "predict_requests", "answers"
    )
    written_df = read_parquet(spark, f"{tmp_path}/answers/*/changes").select(
        "request_id", "requested_at"
    )
    assert_same_rows(
        written_df,
        run_sql(
            data_dir, "SELECT DISTINCT request_id, requested_at FROM predict_requests"
        ),
    )

    batch_df = request_scoring(spark, data_dir, model_dir=f"{tmp_path}/model").drop(
        "business_type"
    )
    assert_same_rows(result_df.where("is_valid").select(*batch_df.columns), batch_df)
    assert_same_rows(
        result_df.where("NOT is_valid").select(*batch_df.columns[1:]).distinct(),
        [(None,) * 6],
    )


def test_backlog_is_split_into_batches_by_default(spark, tmp_path):
    for hour in range(FILES_PER_BATCH + 1):
        reading = {"ymd": "20240101", "hh": hour, "cell_x": 1, "cell_y": 1}
        data_dir = append_rows(tmp_path / "data", "living_pop", [reading])
    daily_df = get_all_jobs()["stream_living_pop"](spark, data_dir, str(tmp_path))
    assert daily_df.first().hour_count == FILES_PER_BATCH + 1
    assert len(list(tmp_path.glob("daily/batch=*"))) == 2


def test_competitors_are_read_by_tile_when_too_large_to_broadcast(
    spark, tiny_dir, tmp_path, no_broadcast
):
    result_df = get_all_jobs()["stream_request_scoring"](spark, tiny_dir, str(tmp_path))
    assert len(list(tmp_path.glob("competitors/*/_bucket=*"))) > 1
    assert_same_rows(
        result_df.where("is_valid").select("request_id", "cnt_competitor_500m"),
        run_sql(
            tiny_dir, "SELECT request_id, cnt_competitor_500m FROM @request_features"
        ),
    )


def _run_micro_batch(spark, tmp_path, table, rows, transform):
    """Append rows, resume the stream, and return its output and the number of updated state rows."""
    stream_df = stream_table(spark, append_rows(tmp_path / "data", table, rows), table)
    output_rows = []
    query = start(
        transform(stream_df),
        lambda batch_df, _: output_rows.extend(batch_df.collect()),
        str(tmp_path),
    )
    query.awaitTermination()
    return output_rows, query.lastProgress.stateOperators[0].numRowsUpdated


def test_permit_batch_updates_only_affected_state_rows(spark, tmp_path):
    def process_versions(*versions):
        rows = [
            {"mgtno": mgtno, "ledger_no": ledger_no} for mgtno, ledger_no in versions
        ]
        output_rows, state_updates = _run_micro_batch(
            spark, tmp_path, "permits", rows, version_changes
        )
        return (
            sorted(
                (row.mgtno, row.ledger_no, row.sign, row.updatedt)
                for row in output_rows
            ),
            state_updates,
        )

    initial_changes, state_updates = process_versions(
        *((f"P{i:05}", 2**60) for i in range(30_000))
    )
    assert (len(initial_changes), state_updates) == (30_000, 30)
    hot_key_versions = [("P00007", 2**60 + offset) for offset in range(25_000)]
    expected = [("P00007", 2**60, -1, None), (*hot_key_versions[-1], 1, None)]
    assert process_versions(*hot_key_versions, ("P01000", 5), ("P02000", 2**60)) == (
        expected,
        1,
    )


def test_serialized_changes_list_field_names_once_per_state_row():
    state = SimpleNamespace(
        exists=True, get=('[["P1", 0, 1, null, null, 0]]',), update=id
    )
    input_pdf = pd.DataFrame(
        {"versions": ['[["P1", 0, 2, "1", "2", 1], ["P2", 0, 3, "1", "2", 0]]']}
    )
    (changes_pdf,) = permit_versions._emit_version_changes(("",), [input_pdf], state)
    (payload,) = changes_pdf["changes"]
    assert (payload.count('"P'), payload.count("mgtno")) == (3, 1)


def test_edge_case_versions_round_trip_through_state(spark, tmp_path):
    def process_versions(*versions):
        rows = [dict(zip(("mgtno", "ledger_no", "x"), version)) for version in versions]
        output_rows, _ = _run_micro_batch(
            spark, tmp_path, "permits", rows, version_changes
        )
        return [(row.mgtno, row.ledger_no, row.x, row.sign) for row in output_rows]

    # The garbled text is synthetic test data.
    garbled = ('가"', 2**60 + 1, "],\\\n😀")
    empty_x = ("B", 2, "")
    null_ledger_no = ("C", None, None)
    assert_same_rows(
        process_versions(
            garbled, garbled, empty_x, null_ledger_no, (None, 3, "1"), ("", 4, "1")
        ),
        [(*garbled, 1), (*empty_x, 1), (*null_ledger_no, 1)],
    )
    newer_version = (garbled[0], 2**60 + 3, None)
    assert_same_rows(
        process_versions(newer_version, empty_x), [(*garbled, -1), (*newer_version, 1)]
    )
    assert process_versions() == []


def test_request_batch_updates_state_only_for_new_ids(spark, tmp_path):
    for request_ids, new_ids in (
        (range(2_000), range(2_000)),
        ([5, 2_000, 2_000], [2_000]),
    ):
        rows = [{"request_id": request_id} for request_id in request_ids]
        output_rows, state_updates = _run_micro_batch(
            spark, tmp_path, "predict_requests", rows, first_deliveries
        )
        assert (sorted(row.request_id for row in output_rows), state_updates) == (
            list(new_ids),
            len(new_ids),
        )


def test_updating_all_cells_for_one_day_reads_one_bucket(
    spark, tmp_path, monkeypatch, no_broadcast
):
    def ingest_readings(days, population):
        cells = [
            {"hh": 0, "cell_x": x, "cell_y": 0, "spop": population} for x in range(40)
        ]
        rows = [cell | {"ymd": f"202401{day:02}"} for day in days for cell in cells]
        data_dir = append_rows(tmp_path / "data", "living_pop", rows)
        return get_all_jobs()["stream_living_pop"](spark, data_dir, str(tmp_path))

    def record_paths(bucketed, touched=None):
        paths_read.extend(original_paths(bucketed, touched) if touched else ())
        return original_paths(bucketed, touched)

    paths_read, original_paths = [], Bucketed.paths
    monkeypatch.setattr(Bucketed, "paths", record_paths)
    ingest_readings(range(1, 21), "1")
    assert ingest_readings([7], "2").where("mean_pop = 2").count() == 40
    assert len(list(tmp_path.glob("hourly/*/merged/*/_bucket=*"))) > 10
    assert sum("_bucket=" in path for path in paths_read) == 1
