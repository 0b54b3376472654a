"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from shopspan.sources.tables import create_small_df

BLANK_TEXTS = [None, "", " \t\r\n\x0b\x0c"]
EDGE_CASE_TEXTS = [
    *BLANK_TEXTS,
    "a",
    "İK 🍜 Ünï\x00code  한글",
    "x" * 70_000,
    "\n".join("ab"),
]

# Column names the operators use internally. Added to every test table to catch name collisions.
CONFLICTING_COLUMNS = """
    _salt _table_doc_id anchor block bytes candidates count digest draw found held_out ids item_id
    length lists new offset part place position quality rank row score shingle sign size spans start
    version window words""".split()

_SYLLABLES = ("ka", "lo", "mi", "ne", "pu", "ra", "si", "tu", "vo", "ze")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("clash")))


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    langs: Iterable[str | None] | None = None,
) -> DataFrame:
    rows = list(
        zip(ids or range(len(texts)), texts, langs or [None] * len(texts), strict=True)
    )
    return with_conflicting_columns(
        create_small_df(spark, rows, "doc_id long, text string, lang string")
    )


def words(seed: object, count: int, syllables: Sequence[str] = _SYLLABLES) -> list[str]:
    rng = random.Random(str(seed))
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def prose(seed: object, count: int, syllables: Sequence[str] = _SYLLABLES) -> str:
    return " ".join(words(seed, count, syllables)).capitalize() + "."


def collect_sorted_by_id(df: DataFrame) -> list[Row]:
    """Collect rows sorted by ``doc_id``, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row.doc_id is None, row.doc_id or 0))


def read_sample_column(data_dir: str, table: str, column: str) -> list:
    return pq.read_table(f"{data_dir}/{table}.parquet")[column].to_pylist()
