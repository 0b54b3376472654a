"""Exact concordance index for censored durations, computed without materializing pairs.

Rows are ranked by duration, with events before censored rows of the same duration. A pair is
*usable* if its lower-ranked row is an event. Its two ranks share a binary prefix and differ in the
next bit, so each bit and prefix defines a split into *early* events and *late* rows, and each
usable pair belongs to exactly one split. Within a split, concordant pairs are counted with a
running sum ordered by score. The sum is computed within score range partitions and then across
partition totals, which bounds the load per task. Total work is O(n log d) for d distinct durations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics, compute_task_count
from shopspan.functions.text import as_column
from shopspan.operators.lookup import Lookup

# Maximum rows hashed and sorted per task, counted after exploding each row into its splits.
_SPLIT_ROWS_PER_TASK = 500_000


def _pairs(left: Column, right: Column) -> Column:
    """Multiply row counts as decimals, since a bigint overflows at about four billion rows."""
    return left.cast("decimal(18, 0)") * right.cast("decimal(18, 0)")


def _count_preceding_early(partition_cols: Sequence[str], order_col: str) -> Column:
    window = Window.partitionBy(*partition_cols).orderBy(order_col)
    return F.sum("early").over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("early")


def concordance(
    df: DataFrame,
    score: Column | str,
    days: Column | str = "duration_days",
    event: Column | str = "event",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute Harrell's C-index per ``by`` group, where a higher score predicts longer survival.

    ``days`` is a non-negative integer and ``event`` is 1 or 0. Returns ``row_count``,
    ``event_count``, ``usable_pairs``, ``concordant_pairs``, ``tied_pairs`` and ``c_index``, in
    which ties count as 0.5. Pair counts that overflow a bigint are null; the index is unaffected.
    """
    rank = as_column(days).cast("bigint") * 2 + 1 - as_column(event)
    counts_df, metrics = materialize_with_metrics(
        df.groupBy(*by, as_column(score).alias("_score"), rank.alias("_rank")).count(),
        size=F.count("*"),
        top_rank=F.coalesce(F.max("_rank"), F.lit(0)),
    )
    top_bit = max(metrics["top_rank"].bit_length() - 1, 0)
    max_task_rows = _SPLIT_ROWS_PER_TASK // (top_bit + 1)
    num_partitions = compute_task_count(
        df.sparkSession, metrics["size"], at_least=1_000, at_most=max_task_rows
    )
    # Range-partition before the explode so that the exploded rows are never shuffled.
    partitioned_df = (
        counts_df.repartitionByRange(num_partitions, *by, "_score")
        .withColumn("_range", F.spark_partition_id())
        .repartitionById(num_partitions, "_range")
    )
    split_keys = [*by, "_bit", "_leading"]
    early, late = F.col("early"), F.col("late")
    per_score = (
        partitioned_df.selectExpr("*", f"explode(sequence(0, {top_bit})) AS _bit")
        .selectExpr(
            "*",
            "shiftright(_rank, _bit + 1) AS _leading",
            "if(getbit(_rank, _bit) = 0 AND getbit(_rank, 0) = 0, count, 0) AS early",
            "if(getbit(_rank, _bit) = 1, count, 0) AS late",
        )
        .filter("early + late > 0")
        .groupBy("_range", *split_keys, "_score")
        .agg(F.sum(early).alias("early"), F.sum(late).alias("late"))
        .withColumn("lower", _count_preceding_early(["_range", *split_keys], "_score"))
    )
    per_range = (
        per_score.groupBy("_range", *split_keys)
        .agg(
            F.sum(early).alias("early"),
            F.sum(late).alias("late"),
            F.sum(_pairs(F.col("lower"), late)).alias("concordant"),
            F.sum(_pairs(early, late)).alias("tied"),
        )
        .withColumn("lower", _count_preceding_early(split_keys, "_range"))
        .withColumn("all_early", F.sum(early).over(Window.partitionBy(*split_keys)))
    )
    is_lowest_bit = F.col("_bit") == 0
    totals = {
        "row_count": F.sum(F.when(is_lowest_bit, early + late)),
        "event_count": F.sum(F.when(is_lowest_bit, early)),
        "usable_pairs": F.sum(_pairs(F.col("all_early"), late)),
        "concordant_pairs": F.sum(F.col("concordant") + _pairs(F.col("lower"), late)),
        "tied_pairs": F.sum("tied"),
    }
    concordant, tied, usable = (
        totals[f"{name}_pairs"].cast("double")
        for name in ("concordant", "tied", "usable")
    )
    return per_range.groupBy(*by).agg(
        *(
            F.coalesce(v, F.lit(0)).try_cast("bigint").alias(name)
            for name, v in totals.items()
        ),
        F.try_divide(concordant + tied / 2, usable).alias("c_index"),
    )


def approximate_concordance(
    df: DataFrame, score: str, by: Sequence[str], tolerance: float = 0.01
) -> DataFrame:
    """Estimate ``c_index`` per group to within ``tolerance``, for non-negative scores.

    Scores are binned in steps of 0.5%, leaving a few thousand values to shuffle regardless of row
    count. Binning can only turn ordered pairs into ties, each shifting the index by half a pair,
    so the tie fraction bounds the error. Groups whose bound exceeds ``tolerance`` are recomputed
    exactly, in which case ``df`` is read twice.
    """
    approx_df = materialize(concordance(df, F.floor(F.log1p(score) * 200), by=by))
    tie_fraction = F.coalesce(F.try_divide("tied_pairs", "usable_pairs"), F.lit(1.0))
    within_tolerance = F.col("c_index").isNull() | (tie_fraction / 2 <= tolerance)
    result = approx_df.filter(within_tolerance)
    groups_to_recompute = Lookup(approx_df.filter(~within_tolerance).select(*by))
    if groups_to_recompute.row_count:
        recompute_df = groups_to_recompute.join(df, by, "semi", null_safe=True)
        result = result.unionByName(concordance(recompute_df, score, by=by))
    return result.select(*by, "row_count", "event_count", "c_index")


def roc_auc(df: DataFrame, score: str, label: str, by: Sequence[str] = ()) -> DataFrame:
    """Compute the ROC ``auc`` per group for a 0/1 label, counting tied scores as 0.5."""
    concordance_df = concordance(
        df, score, days=F.lit(0), event=1 - F.col(label), by=by
    )
    return concordance_df.select(*by, F.col("c_index").alias("auc"))
