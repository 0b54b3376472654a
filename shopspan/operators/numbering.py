"""Consecutive row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize
from shopspan.operators.lookup import Lookup
from shopspan.settings import SEED
from shopspan.sources.tables import create_small_df

# Fixed so that row numbers do not depend on cluster size.
_NUM_BUCKETS = 1 << 16
# monotonically_increasing_id() stores the row position in these low bits, below the partition id.
_POSITION_BITS = 33


def with_row_number(
    df: DataFrame, output_col: str, keys: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each ``within`` group from 0, in a deterministic pseudorandom order.

    ``keys`` must uniquely identify a row. Rows are hashed into buckets, which are numbered
    independently and then offset by the total size of the preceding buckets. ``df`` is read twice.
    """
    bucket_keys = [*within, "_bucket"]
    bucketed = df.withColumn(
        "_bucket", F.pmod(F.hash(F.lit(SEED), *keys), F.lit(_NUM_BUCKETS))
    )
    running_total = F.sum("count").over(Window.partitionBy(*within).orderBy("_bucket"))
    bucket_sizes = bucketed.groupBy(*bucket_keys).count()
    offsets = Lookup(
        bucket_sizes.select(
            *bucket_keys, (running_total - F.col("count")).alias("_start")
        )
    )
    position = F.row_number().over(Window.partitionBy(*bucket_keys).orderBy(*keys)) - 1
    joined = offsets.join(bucketed, bucket_keys, "inner", null_safe=True)
    return joined.select(*df.columns, (F.col("_start") + position).alias(output_col))


def with_sorted_rank(
    df: DataFrame, output_col: str, *order_by: Column | str
) -> DataFrame:
    """Materialize ``df`` and number its rows from 0 in the given sort order.

    Rows are range-partitioned and sorted within each partition, and their positions are offset by
    the total size of the preceding partitions. ``df`` is read twice.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumn("_place", F.monotonically_increasing_id())
    )
    sorted_df = sorted_df.withColumn("_range", F.shiftright("_place", _POSITION_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    offsets = list(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    offsets = create_small_df(df.sparkSession, offsets, "_range long, _start long")
    rank = F.col("_start") + F.col("_place") % (1 << _POSITION_BITS)
    return sorted_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, rank.alias(output_col)
    )


def with_rank_within_partition(
    df: DataFrame,
    output_col: str,
    key: str,
    order_by: Sequence[Column | str],
    rows_per_key: int,
) -> DataFrame:
    """Rank each key's rows from 1, avoiding the shuffle of a window function.

    Each key must have exactly ``rows_per_key`` rows, all already in the same partition.
    """
    position = F.monotonically_increasing_id().bitwiseAND((1 << _POSITION_BITS) - 1)
    rank = (position % max(rows_per_key, 1) + 1).cast("int")
    return df.sortWithinPartitions(key, *order_by).withColumn(output_col, rank)
