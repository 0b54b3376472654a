"""Exact jackknife standard errors for differences between models evaluated on the same rows.

Model errors are correlated, so a paired difference is far more precise than the individual
confidence intervals suggest. The jackknife captures this from each row's leave-one-out effect on
each model's metric.

For concordance, this requires per-row pair counts, derived from the splits described in
``concordance``: an early event is concordant with higher-scoring late rows, and a late row with
lower-scoring early events. Both counts are running sums, so pairs are never materialized. Within a
score range partition, the sums are computed over arrays. For cross-partition pairs, a partition's
rows of equal rank are interchangeable, so only its per-rank totals are exploded into splits.
"""

from collections.abc import Sequence
from itertools import combinations
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import (
    materialize,
    materialize_with_metrics,
    register_pickle_by_value,
    compute_task_count,
)
from shopspan.functions.normal import two_sided_p_value
from shopspan.operators.lookup import join_lookup

register_pickle_by_value(__name__)

_CELL_KEYS = ["model", "score", "rank"]
_PART_RANK_KEYS = ["model", "part", "rank"]
_SPLIT_KEYS = ["model", "bit", "leading"]


def _count_cross_partition_pairs(cells: DataFrame, top_bit: int) -> DataFrame:
    """Count a row's total ``usable`` pairs and cross-partition ``credit`` per model, part, rank."""
    exploded_df = (
        cells.groupBy(*_PART_RANK_KEYS)
        .agg(F.sum("count").alias("count"))
        .selectExpr("*", f"explode(sequence(0, {top_bit})) AS bit")
        .selectExpr(
            "*",
            "shiftright(rank, bit + 1) AS `leading`",
            "if(getbit(rank, bit) = 0 AND getbit(rank, 0) = 0, count, 0) AS early",
            "if(getbit(rank, bit) = 1, count, 0) AS late",
        )
        .filter("early + late > 0")
    )
    window = Window.partitionBy(*_SPLIT_KEYS)
    early = F.sum("early")
    late = F.sum("late")
    totals = (
        exploded_df.groupBy("part", *_SPLIT_KEYS)
        .agg(early.alias("early"), late.alias("late"))
        .select(
            "part",
            *_SPLIT_KEYS,
            early.over(window).alias("all_early"),
            late.over(window).alias("all_late"),
            (early.over(window.orderBy("part")) - F.col("early")).alias("early_below"),
            (late.over(window) - late.over(window.orderBy("part"))).alias("late_above"),
        )
    )
    return (
        join_lookup(exploded_df, totals, ["part", *_SPLIT_KEYS], "inner")
        .groupBy(*_PART_RANK_KEYS)
        .agg(
            F.expr("sum(if(late > 0, all_early, all_late)) AS usable"),
            F.expr("double(sum(if(late > 0, early_below, late_above))) AS credit"),
        )
    )


def _runs(is_boundary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's run start and exclusive end, given a mask of differing neighbours."""
    offsets = np.flatnonzero(np.r_[True, is_boundary, True])
    return offsets[:-1].repeat(np.diff(offsets)), offsets[1:].repeat(np.diff(offsets))


def _add_within_partition_credit(cells: pa.Table) -> pa.Table:
    """Add the ``credit`` from pairs within a single model and partition."""
    scores = np.unique(cells["score"].to_numpy(), return_inverse=True)[1]
    ranks, counts, credit = (
        cells[name].to_numpy().copy() for name in ("rank", "count", "credit")
    )
    order = np.argsort(scores)
    for bit in reversed(range(int(ranks.max()).bit_length())):
        rank, count = ranks[order], counts[order]
        is_late = (rank >> bit) % 2 == 1
        is_early = ~is_late & (rank % 2 == 0)
        early, late = (
            np.append(0, np.cumsum(count * mask)) for mask in (is_early, is_late)
        )
        is_split_boundary = np.diff(rank >> (bit + 1)) != 0
        start, end = _runs(is_split_boundary)
        tie_start, tie_end = _runs(is_split_boundary | (np.diff(scores[order]) != 0))
        early_below = (early[tie_start] + early[tie_end]) / 2 - early[start]
        late_above = late[end] - (late[tie_start] + late[tie_end]) / 2
        credit[order] += is_late * early_below + is_early * late_above
        # A stable partition keeps each split for the next bit contiguous and sorted by score.
        order = np.append(order[~is_late], order[is_late])
    return cells.set_column(
        cells.column_names.index("credit"), "credit", pa.array(credit)
    )


def count_pairs_per_cell(df: DataFrame) -> DataFrame:
    """Count a single row's ``usable`` pairs and ``credit`` per distinct model, score and rank.

    The credit is the number of concordant pairs plus half the number of tied pairs.
    """
    cells, metrics = materialize_with_metrics(
        df.groupBy(*_CELL_KEYS).count(), size=F.count("*"), top_rank=F.max("rank")
    )
    num_partitions = compute_task_count(
        df.sparkSession, metrics["size"], at_least=1_000, at_most=500_000
    )
    partitioned_df = cells.repartitionByRange(num_partitions, "model", "score")
    cells = materialize(partitioned_df.withColumn("part", F.spark_partition_id()))
    top_bit = max((metrics["top_rank"] or 0).bit_length() - 1, 0)
    cells = join_lookup(
        cells, _count_cross_partition_pairs(cells, top_bit), _PART_RANK_KEYS, "inner"
    )
    return (
        cells.repartitionById(num_partitions, "part")
        .groupBy("part", "model")
        .applyInArrow(_add_within_partition_credit, cells.schema)
        .select(*_CELL_KEYS, "usable", "credit", "count")
    )


def concordance_shifts(scored: DataFrame, score: str) -> DataFrame:
    """Return the concordance ``estimate`` and leave-one-out ``shift`` per ``id`` and ``model``.

    The shift is the change in the estimate when the row is removed, or null if no usable pairs
    would remain. ``scored`` must have one row per labelled shop and model, with a non-null score.
    """
    rank = F.expr("2L * duration_days + 1 - event AS rank")
    ranked_df = scored.select("id", "model", F.col(score).alias("score"), rank)
    cells = materialize(count_pairs_per_cell(ranked_df))
    # Each pair is counted twice, once from each of its rows.
    totals = cells.groupBy("model").agg(
        F.expr("sum(double(count) * usable) / 2 AS pairs"),
        F.expr(
            "try_divide(sum(count * credit), sum(double(count) * usable)) AS estimate"
        ),
    )
    shifts = join_lookup(cells, totals, ["model"]).selectExpr(
        *_CELL_KEYS,
        "estimate",
        "try_divide(estimate * usable - credit, pairs - usable) AS shift",
    )
    return join_lookup(ranked_df, shifts, _CELL_KEYS).select(
        "id", "model", "estimate", "shift"
    )


def mean_shifts(scored: DataFrame, loss: str) -> DataFrame:
    """Like ``concordance_shifts``, but for the mean of a column such as per-row squared error."""
    totals = scored.groupBy("model").agg(
        F.avg(loss).alias("estimate"), F.count("*").alias("_rows")
    )
    shift = F.try_divide(F.col("estimate") - F.col(loss), F.col("_rows") - 1).alias(
        "shift"
    )
    return join_lookup(scored, totals, ["model"]).select(
        "id", "model", "estimate", shift
    )


def paired_differences(
    shifts: DataFrame, models: Sequence[str], confidence: float = 0.95
) -> DataFrame:
    """Compare each model with every earlier one in ``models``, per ``metric``.

    ``shifts`` holds the output of ``concordance_shifts`` or ``mean_shifts`` plus a metric column.
    The standard error, confidence limits and p-value are null if any leave-one-out estimate is
    undefined. The p-value is also null if the standard error is zero.
    """
    if not 0 < confidence < 1 or len(models) < 2:
        raise ValueError(
            "it takes two or more models, and a confidence between 0 and 1"
        )

    def model_value(model: str, col_name: str) -> Column:
        return F.max(F.when(F.col("model") == model, F.col(col_name)))

    comparisons = (
        F.struct(
            F.lit(model).alias("model"),
            F.lit(baseline).alias("versus"),
            model_value(model, "estimate").alias("estimate"),
            (model_value(model, "estimate") - model_value(baseline, "estimate")).alias(
                "difference"
            ),
            (model_value(model, "shift") - model_value(baseline, "shift")).alias(
                "shift"
            ),
        )
        for baseline, model in combinations(models, 2)
    )
    std_error_expr = (
        "if(count(shift) = count(*), sqrt((count(*) - 1) * var_pop(shift)), NULL)"
    )
    difference = F.col("difference")
    std_error = F.col("std_error")
    margin = std_error * NormalDist().inv_cdf((1 + confidence) / 2)
    return (
        shifts.groupBy("metric", "id")
        .agg(F.array(*comparisons).alias("duels"))
        .select("metric", F.inline("duels"))
        .groupBy("metric", "model", "versus")
        .agg(
            F.count("*").alias("unit_count"),
            *(F.max(name).alias(name) for name in ("estimate", "difference")),
            F.expr(std_error_expr).alias("std_error"),
        )
        .withColumns({"ci_low": difference - margin, "ci_high": difference + margin})
        .withColumn("z", F.try_divide(difference, std_error))
        .withColumn("p_value", two_sided_p_value(F.col("z")))
        .drop("z")
    )
