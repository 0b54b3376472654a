"""Distributed false discovery rate (FDR) correction, following Benjamini and Hochberg (1995).

A q-value requires a global rank and a cumulative minimum over all larger p-values. The p-values are
deduplicated with their counts, then range-partitioned. Each partition is ranked in its own task and
needs only the test count of earlier partitions and the minimum ratio of later ones.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import (
    materialize,
    materialize_with_metrics,
    get_rows_per_task,
    compute_task_count,
)
from shopspan.operators.lookup import join_lookup


def with_q_values(df: DataFrame) -> DataFrame:
    """Add a ``q_value`` for each ``p_value``. Null p-values are not counted as tests and get null.

    Selecting tests with a q-value of at most 0.05 controls the false discovery rate at 5%.
    """
    spark = df.sparkSession
    df, metrics = materialize_with_metrics(df, tests=F.count("p_value"))
    num_partitions = compute_task_count(
        spark, metrics["tests"], at_least=1_000, at_most=get_rows_per_task(spark)
    )
    counts_df = df.filter("p_value IS NOT NULL").groupBy("p_value").count()
    partitioned_df = materialize(
        counts_df.repartitionByRange(num_partitions, "p_value").withColumn(
            "part", F.spark_partition_id()
        )
    )

    # The two unpartitioned windows process only one row per range partition.
    partition_sizes = partitioned_df.groupBy("part").agg(F.sum("count").alias("size"))
    offsets = partition_sizes.selectExpr(
        "part", "sum(size) OVER (ORDER BY part) - size AS before"
    )
    partition_window = Window.partitionBy("part")
    rank = F.col("before") + F.sum("count").over(partition_window.orderBy("p_value"))
    ranked_df = materialize(
        join_lookup(partitioned_df, offsets, ["part"])
        .repartitionById(num_partitions, "part")
        .withColumn("ratio", F.col("p_value") * (F.lit(metrics["tests"]) / rank))
        .withColumn(
            "least", F.min("ratio").over(partition_window.orderBy(F.desc("p_value")))
        )
    )
    partition_mins = ranked_df.groupBy("part").agg(F.min("least").alias("low"))
    suffix_window = Window.orderBy(F.desc("part")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    upper_bounds = partition_mins.select(
        "part", F.min("low").over(suffix_window).alias("ceiling")
    )
    q_value = F.least("least", "ceiling").alias("q_value")
    return join_lookup(
        df,
        join_lookup(ranked_df, upper_bounds, ["part"]).select("p_value", q_value),
        ["p_value"],
    )
