"""Skew-aware joins between a large DataFrame and a lookup table of unknown size.

The lookup table is materialized once and its size is estimated. A small table is broadcast to avoid
a shuffle. Otherwise both sides are shuffled, and each hot key is salted across a number of tasks
proportional to its row count. Two session settings tune this:

``spark.shopspan.broadcastBytes``
    the maximum size of a table to broadcast (default 64 MiB)
``spark.shopspan.rowsPerTask``
    the maximum number of rows with the same key to send to one task (default 100,000)
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, DataType, StringType, StructType

from shopspan.execution import materialize, materialize_with_metrics, get_rows_per_task

BROADCAST_BYTES_KEY = "spark.shopspan.broadcastBytes"

# Caps the broadcast list of salted keys. Any key left out has under a millionth of the rows.
_MAX_SALTED_KEYS = 1_000_000
_MAX_LITERAL_VALUES = 1_000


def _size_in_bytes_expr(value_expr: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StringType):
        return f"16 + coalesce(octet_length({value_expr}), 0)"
    if isinstance(data_type, StructType):
        field_sizes = (
            _size_in_bytes_expr(f"{value_expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join(["16", *field_sizes])
    if isinstance(data_type, ArrayType):
        element_size = _size_in_bytes_expr("element", data_type.elementType)
        if "element" in element_size:
            total_size = f"aggregate({value_expr}, 0L, (total, element) -> total + {element_size})"
        else:
            total_size = f"bigint(array_size({value_expr})) * ({element_size})"
        return f"16 + coalesce({total_size}, 0)"
    return "8"


class Lookup:
    """A lookup table that is materialized once and can be reused across joins."""

    def __init__(
        self,
        table: DataFrame,
        default_broadcast_bytes: int = 64 << 20,
        **aggregates: Column,
    ):
        """Materialize ``table``, evaluating ``aggregates`` and storing the results in ``totals``.

        ``default_broadcast_bytes`` is the broadcast threshold if the session does not set one.
        """
        row_bytes = " + ".join(
            _size_in_bytes_expr(f"`{f.name}`", f.dataType) for f in table.schema
        )
        self.table, self.totals = materialize_with_metrics(
            table,
            _rows=F.count("*"),
            _bytes=F.expr(f"coalesce(sum(8L + {row_bytes}), 0)"),
            **aggregates,
        )
        self.row_count: int = self.totals.pop("_rows")
        threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_KEY, str(default_broadcast_bytes)
            )
        )
        self.is_small: bool = self.totals.pop("_bytes") <= threshold

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        where: Column | None = None,
        null_safe: bool = False,
    ) -> DataFrame:
        """Join ``df`` to the lookup table on ``keys`` and the optional ``where`` condition.

        ``how`` is 'left', 'inner', 'semi' or 'anti'. A table too large to broadcast requires an
        extra pass over the keys of ``df``, so materialize ``df`` first if it is expensive.
        """
        table, keys = self.table, list(keys)
        if self.is_small:
            table = F.broadcast(table)
        else:
            df, table = _salt_hot_keys(df, table, keys)
            table = table.hint("merge")
            keys.append("_salt")
        key_aliases = {key: f"_table_{key}" for key in keys}
        equality_op = "<=>" if null_safe else "="
        condition = F.expr(
            " AND ".join(f"`{a}` {equality_op} `{b}`" for a, b in key_aliases.items())
        )
        if where is not None:
            condition &= where
        joined = df.join(table.withColumnsRenamed(key_aliases), condition, how)
        return joined.drop("_salt", *key_aliases.values())


def _salt_hot_keys(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``_salt``, splitting hot keys in ``df`` and replicating their ``table`` rows per salt."""
    key_hash = F.xxhash64(
        *(F.col(key).cast(table.schema[key].dataType) for key in keys)
    )
    hot_keys = materialize(
        df.groupBy(key_hash.alias("_hot_key"))
        .agg(F.ceil(F.count("*") / get_rows_per_task(df.sparkSession)).alias("_ways"))
        .filter("_ways > 1")
        .orderBy(F.desc("_ways"))
        .limit(_MAX_SALTED_KEYS)
    )
    num_salts = F.coalesce("_ways", F.lit(1))

    def with_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        joined = input_df.join(
            F.broadcast(hot_keys), key_hash == F.col("_hot_key"), "left"
        )
        return joined.withColumn("_salt", salt).drop(*hot_keys.columns)

    # Hashing the partition id spreads exact duplicate rows across salts. Unlike a random salt, it
    # is deterministic across task retries.
    atomic_cols = [
        field.name for field in df.schema if isinstance(field.dataType, AtomicType)
    ]
    return (
        with_salt(
            df, F.pmod(F.xxhash64(F.spark_partition_id(), *atomic_cols), num_salts)
        ),
        with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a lookup table that is needed only once."""
    return Lookup(table).join(df, keys, how)


def cross_join_distinct_values(df: DataFrame, values_df: DataFrame) -> DataFrame:
    """Cross join ``df`` with the distinct non-null values of the single-column ``values_df``.

    Intended for results that require one row per category. A short list of categories is exploded
    from an array literal; a long one is joined in chunks.
    """
    (field,) = values_df.schema
    values_df = values_df.dropna().distinct()
    values = [value for (value,) in values_df.take(_MAX_LITERAL_VALUES + 1)]
    if len(values) <= _MAX_LITERAL_VALUES:
        literal = F.lit(sorted(values)).cast(ArrayType(field.dataType))
        return df.withColumn(field.name, F.explode(literal))
    values_df, metrics = materialize_with_metrics(values_df, count=F.count("*"))
    num_chunks = metrics["count"] // _MAX_LITERAL_VALUES
    chunked_values = values_df.withColumn(
        "_chunk", F.pmod(F.hash(field.name), F.lit(num_chunks))
    )
    replicated = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), F.lit(num_chunks - 1)))
    )
    return join_lookup(replicated, chunked_values, ["_chunk"], "inner").drop("_chunk")
