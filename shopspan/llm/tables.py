"""Helpers for reading corpus tables and joining them to tables that scale with the corpus."""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import get_shared_dir
from shopspan.llm.batches import CHUNK_BYTES
from shopspan.operators.lookup import Lookup
from shopspan.sources import files
from shopspan.sources.tables import require_tables

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALL_TABLE_BYTES = 64 << 20
_SMALL_TABLE_PARTITIONS = 8
_BROADCAST_THRESHOLD_BYTES = 8 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<name>.parquet`` without enforcing a schema."""
    require_tables(spark, data_dir, name)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``documents``. A small table is repartitioned by doc_id, identically on any machine."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_small = files.size(spark, f"{data_dir}/documents.parquet") <= _SMALL_TABLE_BYTES
    return docs.repartition(_SMALL_TABLE_PARTITIONS, "doc_id") if is_small else docs


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select only ``doc_id``, ``text`` (null as empty) and ``extra_columns`` to avoid name collisions."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), *extra_columns
    )


def limit_arrow_batch_size(docs: DataFrame) -> DataFrame:
    """Limit the session's Arrow batches to one chunk, unless already configured, and return ``docs``.

    Spark's default suits narrow rows. With text columns, the JVM and every Python worker would each
    hold several 64 MiB batches.
    """
    if docs.sparkSession.conf.get(_ARROW_BATCH_BYTES, None) is None:
        docs.sparkSession.conf.set(_ARROW_BATCH_BYTES, CHUNK_BYTES)
    return docs


def materialize_as_parquet(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared directory and read it back. For many narrow rows this is
    much smaller and faster than a checkpoint, and it allows column and partition pruning.
    """
    path = f"{get_shared_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_columns).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def build_lookup(df: DataFrame, **aggregates: Column) -> Lookup:
    """Build a size-aware lookup: broadcast up to 8 MiB, otherwise shuffled with hot keys salted."""
    return Lookup(df, _BROADCAST_THRESHOLD_BYTES, **aggregates)


def with_salt(
    df: DataFrame, key: str, row_id: str, weight: Column, target_weight: int
) -> DataFrame:
    """Add a salt column, ``part``, that splits each ``key`` into groups of about ``target_weight``.

    The salt is a hash of ``key`` and ``row_id``, so it is deterministic across task retries. ``df``
    is scanned twice.
    """
    hot_keys = (
        df.groupBy(key)
        .agg(F.ceil(F.sum(weight) / target_weight).alias("parts"))
        .filter("parts > 1")
    )
    salt = F.pmod(F.xxhash64(key, row_id), F.coalesce("parts", F.lit(1)))
    return (
        build_lookup(hot_keys).join(df, [key]).select(*df.columns, salt.alias("part"))
    )


def _pack_rows_as_struct(docs: DataFrame) -> DataFrame:
    return docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` with a non-null doc_id not in ``excluded``, keeping all columns."""
    excluded = build_lookup(excluded.select("doc_id"))
    return excluded.join(_pack_rows_as_struct(docs), ["doc_id"], "anti").select("row.*")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Deduplicate by doc_id, keeping the row with the smallest text hash.

    Rows with a null id are dropped. Only rows with duplicate ids are shuffled.
    """
    duplicate_ids = build_lookup(
        docs.groupBy("doc_id").count().filter("count > 1").drop("count")
    )
    rows = _pack_rows_as_struct(docs)
    if duplicate_ids.row_count:
        sort_key = F.expr(
            "struct(xxhash64(coalesce(row.text, '')), xxhash64(to_json(row)))"
        )
        duplicates = duplicate_ids.join(rows, ["doc_id"], "semi")
        deduplicated = duplicates.groupBy("doc_id").agg(F.min_by("row", sort_key))
        rows = duplicate_ids.join(rows, ["doc_id"], "anti").union(deduplicated)
    return rows.select("row.*")
