"""Helpers for building small tables and comparing results."""

import json
import math
import uuid
from collections.abc import Callable, Iterable
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopspan.sources.tables import SCHEMAS
from shopspan.sql_text import expand_includes


def append_rows(data_dir: Path, table_name: str, rows: list[dict] | pa.Table) -> str:
    """Append rows to a table in ``data_dir`` as a new Parquet file. Omitted columns are null."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    if isinstance(rows, list):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
        )
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04}.parquet"
    )
    return str(data_dir)


def link_tables(source_dir: str, data_dir: Path, *table_names: str) -> str:
    """Symlink the named tables from ``source_dir`` into ``data_dir``."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in table_names:
        (data_dir / f"{name}.parquet").symlink_to(
            Path(source_dir, f"{name}.parquet").resolve()
        )
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Expand library SQL includes and run the query in DuckDB on the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            pattern = f"{path}/*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{pattern}'")
        return connection.sql(expand_includes(sql)).to_arrow_table()


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def sorted_rows(table: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples, sorted by non-float values first so approximately equal rows align."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            "" if isinstance(value, float) else repr(value) for value in row
        ]
        return exact_values, [
            float(f"{value:.7g}") for value in row if isinstance(value, float)
        ]

    return sorted((tuple(map(_normalize_value, row)) for row in table), key=sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return type(one) is type(other) and one == other


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, comparing floats to about nine significant digits."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(actual: DataFrame, data_dir: str, query_name: str) -> None:
    expected = run_sql(data_dir, f"FROM @{query_name}")
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)


def physical_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_stage_metrics(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` and return the Spark metrics for each stage it executed."""
    context = spark.sparkContext
    tag = uuid.uuid4().hex
    context.addJobTag(tag)
    try:
        action()
    finally:
        context.removeJobTag(tag)
    scala_context = context._jsc.sc()
    scala_context.listenerBus().waitUntilEmpty()
    jobs = map(
        context.statusTracker().getJobInfo,
        scala_context.statusTracker().getJobIdsForTag(tag),
    )
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = filter(context.statusTracker().getStageInfo, stage_ids)
    stages = map(scala_context.statusStore().lastStageAttempt, tracked_stage_ids)
    return [stage for stage in stages if stage.numCompleteTasks()]


def report(out_dir: Path, name: str) -> object:
    return json.loads(
        (out_dir / "reports" / f"{name}.json").read_text(encoding="utf-8")
    )
