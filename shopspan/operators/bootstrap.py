"""Confidence intervals for concordance or AUC, using a single-pass Poisson bootstrap.

Each resample gives every row a Poisson weight. Rows with the same score and outcome are grouped
into one *cell*, whose weight is also Poisson, so rows are counted once and never replicated. Cells
are range-partitioned into blocks by score. Each block counts its own pairs for a batch of resamples
and keeps only its totals per outcome, which are used to count cross-block pairs when adjacent
blocks are merged. Blocks and seeds depend only on the data, so the result is deterministic
regardless of partitioning or task retries.
"""

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import (
    materialize_with_metrics,
    register_pickle_by_value,
    compute_task_count,
)
from shopspan.operators.numbering import with_sorted_rank
from shopspan.settings import SEED

register_pickle_by_value(__name__)

NUM_RESAMPLES = 256
CELLS_PER_BLOCK = 100_000

_RESAMPLES_PER_TASK = 32
_BLOCKS_PER_MERGE = 8
_BLOCK_KEYS = ("metric", "batch", "block")
_SUMMARY_SCHEMA = """
    metric string, batch int, block long, ranks array<long>, totals binary, credit array<double>,
    usable array<double>, units long"""


def _unit_columns(metric: str, score_col: str, rank: Column) -> list[Column]:
    base_columns = F.lit(metric).alias("metric"), F.col(score_col).cast("double").alias(
        "score"
    )
    return [*base_columns, rank.cast("long").alias("rank")]


def survival_unit_columns(metric: str, score_col: str) -> list[Column]:
    """Return the ``bootstrap_metrics`` input columns for the concordance of labelled shops."""
    return _unit_columns(metric, score_col, F.expr("2L * duration_days + 1 - event"))


def classification_unit_columns(
    metric: str, score_col: str, label_col: str
) -> list[Column]:
    """Return the ``bootstrap_metrics`` input columns for the AUC of a score against a 0/1 label."""
    return _unit_columns(metric, score_col, F.col(label_col))


def draw_weights(counts: np.ndarray, metric: str, batch: int, block: int) -> np.ndarray:
    """Return a weight matrix: the observed cell counts, then one Poisson column per resample."""
    rng = np.random.default_rng([SEED, zlib.crc32(metric.encode()), batch, block])
    resampled_counts = rng.poisson(counts[:, None], (len(counts), _RESAMPLES_PER_TASK))
    return np.column_stack([counts, resampled_counts]).astype(np.float64)


def _count_ascending_pairs(ranks: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the weighted count of pairs in which an event precedes a higher rank, per column.

    Events have even ranks. Each such pair is counted at the highest bit in which its ranks differ.
    """
    pair_counts = np.zeros(weights.shape[1])
    for bit in range(int(ranks.max()).bit_length()):
        order = np.argsort(ranks >> bit + 1, kind="stable")
        high_bits = ranks[order] >> bit + 1
        is_late = (ranks[order] >> bit) % 2 == 1
        is_early = ~is_late & (ranks[order] % 2 == 0)
        prefix_sums = np.cumsum(
            np.vstack([0 * pair_counts, weights[order[is_early]]]), axis=0
        )
        prior_events = np.cumsum(is_early) - is_early
        run_start = prior_events[np.searchsorted(high_bits, high_bits[is_late])]
        pair_counts += (
            weights[order[is_late]]
            * (prefix_sums[prior_events[is_late]] - prefix_sums[run_start])
        ).sum(axis=0)
    return pair_counts


def _build_summary(
    key: tuple, ranks: np.ndarray, weights: np.ndarray, concordant: np.ndarray
) -> pa.Table:
    order = np.argsort(ranks)
    distinct_ranks, starts = np.unique(ranks[order], return_index=True)
    totals = np.add.reduceat(weights[order], starts)
    summary = {
        "ranks": distinct_ranks,
        "totals": totals.tobytes(),
        "credit": concordant,
        "usable": _count_ascending_pairs(distinct_ranks, totals),
        "units": int(totals[:, 0].sum()),
    }
    return pa.table(
        {
            name: [value]
            for name, value in (dict(zip(_BLOCK_KEYS, key)) | summary).items()
        }
    )


def _count_block_pairs(key: tuple, cells: pa.Table) -> pa.Table:
    """Count the concordant pairs within a block and return its summary.

    Tied scores count as half, by averaging the counts with their ranks ascending and descending.
    """
    cells = cells.sort_by([("score", "ascending"), ("rank", "ascending")])
    scores, ranks, counts = (
        cells[name].to_numpy() for name in ("score", "rank", "count")
    )
    weights = draw_weights(counts, *(part.as_py() for part in key))
    desc_order = np.lexsort((-ranks, scores))
    doubled_counts = _count_ascending_pairs(ranks, weights) + _count_ascending_pairs(
        ranks[desc_order], weights[desc_order]
    )
    return _build_summary(key, ranks, weights, doubled_counts / 2)


def _merge_blocks(key: tuple, blocks: pa.Table) -> pa.Table:
    """Merge adjacent block summaries, adding the concordant pairs that span blocks.

    Ranks are put in descending order within each block, so only cross-block pairs are ascending.
    """
    blocks = blocks.sort_by([("part", "descending")])
    ranks = np.concatenate(blocks["ranks"].to_numpy())[::-1]
    weights = np.frombuffer(b"".join(blocks["totals"].to_pylist())).reshape(
        len(ranks), -1
    )[::-1]
    concordant = np.sum(blocks["credit"].to_numpy()) + _count_ascending_pairs(
        ranks, weights
    )
    return _build_summary(key, ranks, weights, concordant)


def bootstrap_metrics(
    units: DataFrame,
    num_resamples: int = NUM_RESAMPLES,
    block_cells: int = CELLS_PER_BLOCK,
) -> DataFrame:
    """Return ``unit_count``, the exact ``estimate`` and sorted bootstrap ``values`` per ``metric``.

    ``units`` has the columns from ``survival_unit_columns`` or ``classification_unit_columns``, for
    any number of metrics. At least ``num_resamples`` resamples are drawn; those with no comparable
    pair are omitted.
    """
    cells, stats = materialize_with_metrics(
        units.groupBy("metric", "score", "rank").count(), cells=F.count("*")
    )
    num_batches = math.ceil(num_resamples / _RESAMPLES_PER_TASK)
    num_blocks = math.ceil(stats["cells"] / block_cells)
    num_tasks = compute_task_count(
        units.sparkSession, num_blocks * num_batches, at_least=1, at_most=4
    )
    score_start = F.min("place").over(Window.partitionBy("metric", "score"))
    summaries = (
        with_sorted_rank(cells, "place", "metric", "score", "rank")
        .withColumn("block", F.floor(score_start / block_cells))
        .withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(num_batches - 1))))
        .repartition(num_tasks, *_BLOCK_KEYS)
        .groupBy(*_BLOCK_KEYS)
        .applyInArrow(
            lambda key, table: _count_block_pairs(key, table), _SUMMARY_SCHEMA
        )
    )
    while num_blocks > 1:
        num_blocks = math.ceil(num_blocks / _BLOCKS_PER_MERGE)
        merge_columns = {
            "part": F.col("block"),
            "block": F.expr(f"block div {_BLOCKS_PER_MERGE}"),
        }
        grouped = summaries.withColumns(merge_columns).groupBy(*_BLOCK_KEYS)
        summaries = grouped.applyInArrow(
            lambda key, table: _merge_blocks(key, table), _SUMMARY_SCHEMA
        )
    replicates_expr = f"array_compact(slice(shares, 2, {_RESAMPLES_PER_TASK}))"
    return (
        summaries.withColumn("shares", F.zip_with("credit", "usable", F.try_divide))
        .groupBy("metric")
        .agg(
            F.max("units").alias("unit_count"),
            F.expr("max(shares[0]) AS estimate"),
            F.expr(f"sort_array(flatten(collect_list({replicates_expr}))) AS values"),
        )
    )


def _percentile(quantile: float) -> Column:
    index = (F.size("values") - 1) * quantile
    lower, upper = (
        F.get("values", round_fn(index).cast("int")) for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (index - F.floor(index))


def confidence_intervals(
    units: DataFrame, confidence: float = 0.95, num_resamples: int = NUM_RESAMPLES
) -> DataFrame:
    """Return each metric's ``std_error`` and percentile interval (``ci_low``, ``ci_high``).

    See ``bootstrap_metrics`` for the input columns.
    """

    def sum_values(transform) -> Column:
        return F.aggregate(
            "values", F.lit(0.0), lambda acc, value: acc + transform(value)
        )

    count, mean = F.size("values"), F.col("mean")
    variance = F.when(
        count > 1, sum_values(lambda value: (value - mean) ** 2) / (count - 1)
    )
    return (
        bootstrap_metrics(units, num_resamples)
        .withColumn("mean", F.try_divide(sum_values(lambda value: value), count))
        .select(
            "metric",
            "unit_count",
            "estimate",
            F.sqrt(variance).alias("std_error"),
            _percentile((1 - confidence) / 2).alias("ci_low"),
            _percentile((1 + confidence) / 2).alias("ci_high"),
        )
    )
