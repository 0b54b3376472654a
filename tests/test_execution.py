"""Test the shared directory, physical query plans and the CLI."""

from types import SimpleNamespace

import pytest

from shopspan import cli
from shopspan.execution import get_shared_dir, compute_task_count
from shopspan.jobs import Output, get_all_jobs
from shopspan.sources.exports import read_parquet
from tests.support import physical_plan


def _make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_shared_dir_is_read_from_cluster_config():
    session, checkpoint_dirs = _make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_cluster_never_falls_back_to_local_dir():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(_make_fake_session("yarn", {})[0])


def test_output_defaults_to_unique_path_under_shared_dir(spark):
    first, second = (Output(spark, "some_job").folder for _ in range(2))
    assert first != second and first.startswith(get_shared_dir(spark))


def test_task_count_respects_max_rows_per_task_regardless_of_cores(spark):
    assert compute_task_count(spark, 10**9, at_least=10, at_most=1_000) == 10**6


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("area_store_counts", "EqualTo(service,VwsmTrdarStorQq)", "fetched_at"),
        ("grid_heatmap", "GreaterThanOrEqual(lon,122.0)", "address"),
        ("quarter_means", "EqualTo(svc_induty_cd,CS100001)", "trdar_cd"),
        ("store_districts", "EqualTo(indslclscd,I2)", "bplcnm"),
    ],
)
def test_filters_are_pushed_down_and_rows_stay_in_jvm(
    spark, tiny_dir, name, pushed, unread
):
    plan = physical_plan(get_all_jobs()[name](spark, tiny_dir))
    assert pushed in plan and unread not in plan
    assert not any(slow_op in plan for slow_op in ("Python", "Cartesian", "NestedLoop"))


def test_neighbour_search_uses_arrow_batches_after_pruned_scan(spark, tiny_dir):
    plan = physical_plan(get_all_jobs()["competitor_counts"](spark, tiny_dir))
    assert "GreaterThanOrEqual(lon,122.0)" in plan and "address" not in plan
    assert "MapInArrow" in plan
    assert not any(slow_op in plan for slow_op in ("Python", "Cartesian", "NestedLoop"))


def test_json_payload_is_parsed_once(spark, tiny_dir):
    assert (
        physical_plan(get_all_jobs()["area_store_counts"](spark, tiny_dir)).count(
            "from_json"
        )
        == 1
    )


@pytest.fixture
def command_line(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda cores: spark)
    return lambda *args: cli.main([str(arg) for arg in args])


def test_boolean_parameters_become_cli_flags():
    parse = cli.build_parser().parse_args
    recovery_args = ["geocode_recovery", "--data", "tables"]
    assert parse(recovery_args).refine is False
    assert parse([*recovery_args, "--refine"]).refine is True
    backtest_args = ["point_in_time_backtest", "--data", "tables"]
    assert parse(backtest_args).dated_stations is True
    assert parse([*backtest_args, "--no-dated-stations"]).dated_stations is False


def test_job_parameters_become_cli_options(spark, command_line, tiny_dir, tmp_path):
    command_line(
        "temporal_split", "--data", tiny_dir, "--out", tmp_path, "--cutoff-year", 2020
    )
    test_df = read_parquet(spark, f"{tmp_path}/result").filter("is_test")
    assert test_df.selectExpr("min(open_year)").first()[0] == 2020


def test_missing_input_exits_with_error_message(command_line, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        command_line("kaplan_meier", "--data", tmp_path)
    assert exc_info.value.code == 1 and "stores" in capsys.readouterr().err


def test_every_job_has_help(capsys):
    parser = cli.build_parser()
    for name in get_all_jobs():
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert name in parser.format_help() and "--data" in capsys.readouterr().out
