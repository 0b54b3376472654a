"""Partition a spatial neighbour search into blocks that each fit in one task.

*Probes* are the query points and *targets* are the points being searched. If the measured target
count is small, the targets are broadcast and the probes are not shuffled. Otherwise both sides are
partitioned into tiles, and each target is replicated to every tile where it could match a probe.
Two kinds of skew are handled:

- A tile with too many targets is split. Each subtile gets only the candidate targets for its
  probes' bounding box, and is split again if there are still too many.
- A tile with too many probes is salted. The targets are replicated to each salt bucket.

Every probe therefore lands in exactly one block, with all of its candidate targets. Probe-target
pairs are never materialized as rows, and the per-block results need no merging.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import (
    materialize,
    get_rows_per_task,
    register_pickle_by_value,
    compute_task_count,
)
from shopspan.operators.lookup import Lookup

register_pickle_by_value(__name__)

TILE_COLUMN = "_tile"

# Result columns, with one value per probe in a block.
SearchResult = Mapping[str, pa.Array | pa.ChunkedArray | np.ndarray]
# Takes one row per target and subtile, with the subtile's _min_x, _max_x, _min_y and _max_y.
# Returns the targets that each subtile needs.
CandidateFilter = Callable[[DataFrame], DataFrame]
# Joins targets to their subtiles' bounding boxes, skipping pairs no candidate filter would need.
CandidateGenerator = Callable[[DataFrame, Lookup], DataFrame]

# With more targets than this, scanning them in every task costs more than shuffling the probes.
_MAX_BROADCAST_TARGETS = 100_000
_BATCHES_PER_BLOCK = 10
_SPLITS_PER_AXIS = 8
_MIN_PROBES_PER_SPLIT = 50

_COUNT_EXPRS = ["count_if(_is_probe) AS _probes", "count_if(NOT _is_probe) AS _targets"]
_BBOX_EXPRS = [
    f"{agg}(if(_is_probe, {axis}, NULL)) AS _{agg}_{axis}"
    for axis in "xy"
    for agg in ("min", "max")
]
_SUBTILE_INDEX_EXPRS = [
    f"floor({_SPLITS_PER_AXIS} * try_divide({axis} - _min_{axis}, _max_{axis} - _min_{axis}))"
    for axis in "xy"
]


@dataclass(frozen=True)
class SearchSpec:
    """A per-block search function (``answers``) and the DDL schema of its results (``fields``)."""

    answers: Callable[[pa.Table, pa.Table], Iterable[SearchResult]]
    fields: str

    def run(self, probes: pa.Table, targets: pa.Table) -> Iterator[pa.RecordBatch]:
        """Yield the probes once per search result, with the result columns appended."""
        probe_columns = dict(zip(probes.column_names, probes.columns))
        for result in self.answers(probes, targets):
            yield from pa.table({**probe_columns, **result}).to_batches()

    def schema(self, probes: DataFrame) -> str:
        return f"{probes.schema.toDDL()}, {self.fields}"


def can_broadcast(targets: Lookup, most_targets: int) -> bool:
    return targets.is_small and targets.row_count <= min(
        most_targets, _MAX_BROADCAST_TARGETS
    )


def search_broadcast(
    probes: DataFrame, targets: Lookup, search: SearchSpec
) -> DataFrame:
    """Search without a shuffle by broadcasting the targets. They must satisfy ``can_broadcast``."""
    broadcast_targets = probes.sparkSession.sparkContext.broadcast(
        targets.table.toArrow().combine_chunks()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while block := list(islice(batches, _BATCHES_PER_BLOCK)):
            yield from search.run(pa.Table.from_batches(block), broadcast_targets.value)

    return probes.mapInArrow(search_partition, search.schema(probes))


def search_tiles(
    probes: DataFrame,
    targets: DataFrame,
    search: SearchSpec,
    filter_candidates: CandidateFilter,
    most_targets: int,
    by: Sequence[str] = (),
    offer: CandidateGenerator | None = None,
) -> DataFrame:
    """Run a tile-partitioned search over any number of targets.

    Both sides need ``x``, ``y`` and an initial ``TILE_COLUMN``. ``by`` lists additional equi-join
    keys. ``probes`` is evaluated once; ``targets`` is read several times and should be cheap to
    compute. Without ``offer``, each target is a candidate for every subtile of its tile.
    """
    spark = probes.sparkSession
    untiled_probes = probes.drop(TILE_COLUMN)
    probe_columns = untiled_probes.columns

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = pa.Table.from_batches(batches)
        is_probe = block["_is_probe"].to_numpy()
        return search.run(
            block.select(probe_columns).filter(is_probe), block.filter(~is_probe)
        )

    tiled, probe_count = _partition_into_tiles(
        probes, targets, filter_candidates, most_targets, by, offer
    )
    rows_per_task = get_rows_per_task(spark)
    num_tasks = compute_task_count(
        spark, probe_count, at_least=_MIN_PROBES_PER_SPLIT, at_most=rows_per_task
    )
    salted = _salt(
        tiled,
        probe_columns,
        min(rows_per_task, math.ceil(max(probe_count, 1) / num_tasks)),
    )
    # Assign salt buckets round-robin; hashing would give one task several from the largest tile.
    partition_id = F.expr(f"int(pmod(hash({TILE_COLUMN}) + _share, {num_tasks}))")
    partitioned = salted.withColumn("_task", partition_id).repartitionById(
        num_tasks, "_task"
    )
    return partitioned.groupBy("_task", TILE_COLUMN, "_share").applyInArrow(
        search_block, search.schema(untiled_probes)
    )


def _partition_into_tiles(
    probes: DataFrame,
    targets: DataFrame,
    filter_candidates: CandidateFilter,
    most_targets: int,
    by: Sequence[str],
    offer: CandidateGenerator | None,
) -> tuple[DataFrame, int]:
    """Split tiles until none is skewed, and return the union of both sides and the probe count."""
    finished_dfs, probe_count = [], 0
    while True:
        tagged_probes = materialize(probes).withColumn("_is_probe", F.lit(True))
        tagged_targets = targets.withColumn("_is_probe", F.lit(False))
        combined = tagged_probes.unionByName(tagged_targets, allowMissingColumns=True)
        tile_stats = _compute_tile_stats(
            combined, most_targets, narrowed=bool(finished_dfs)
        )
        with_stats = tile_stats.join(combined, [TILE_COLUMN], "inner")
        finished_dfs.append(
            with_stats.filter("NOT _crowded").select(*combined.columns, "_probes")
        )
        probe_count += tile_stats.totals["settled_probes"]
        if not tile_stats.totals["crowded"]:
            return reduce(DataFrame.unionByName, finished_dfs), probe_count
        split_probes, candidates = _split_skewed_tiles(
            with_stats.filter("_crowded"), targets.columns, by, offer
        )
        probes = split_probes.select(*probes.columns)
        targets = materialize(filter_candidates(candidates).select(*targets.columns))


def _compute_tile_stats(df: DataFrame, most_targets: int, narrowed: bool) -> Lookup:
    """Compute row counts, the bounding box and the ``_crowded`` skew flag for tiles with probes."""
    is_skewed = F.col("_targets") > most_targets
    if narrowed:
        # If all probes share one position, their candidates cannot be pruned any further.
        is_skewed &= F.expr("_min_x < _max_x OR _min_y < _max_y")
    tiles = (
        df.groupBy(TILE_COLUMN)
        .agg(*map(F.expr, _COUNT_EXPRS + _BBOX_EXPRS))
        .filter("_probes > 0")
    )
    return Lookup(
        tiles.withColumn("_crowded", is_skewed),
        crowded=F.count_if("_crowded"),
        settled_probes=F.expr("coalesce(sum(if(_crowded, 0, _probes)), 0)"),
    )


def _split_skewed_tiles(
    skewed: DataFrame,
    target_columns: Sequence[str],
    by: Sequence[str],
    offer: CandidateGenerator | None,
) -> tuple[DataFrame, DataFrame]:
    """Assign probes to subtiles and join the targets to each subtile's bounding box."""
    subtile_key = F.concat_ws(
        "/", TILE_COLUMN, *map(F.expr, _SUBTILE_INDEX_EXPRS), *map(F.hash, by)
    )
    probes = skewed.filter("_is_probe").withColumn("_part", subtile_key)
    boxes = Lookup(
        probes.groupBy(TILE_COLUMN, *by, "_part").agg(*map(F.expr, _BBOX_EXPRS))
    )
    targets = skewed.filter("NOT _is_probe").select(*target_columns)
    candidates = (
        offer(targets, boxes)
        if offer
        else boxes.join(targets, [TILE_COLUMN, *by], "inner")
    )
    return probes.withColumn(TILE_COLUMN, F.col("_part")), candidates.withColumn(
        TILE_COLUMN, F.col("_part")
    )


def _salt(
    df: DataFrame, probe_columns: Sequence[str], probes_per_bucket: int
) -> DataFrame:
    """Hash each probe to one of its tile's salt buckets (``_share``); replicate targets to all."""
    num_buckets = F.ceil(F.col("_probes") / probes_per_bucket)
    probe_salt = F.array(F.pmod(F.xxhash64(*probe_columns), num_buckets))
    salts = F.when(F.col("_is_probe"), probe_salt).otherwise(
        F.sequence(F.lit(0), num_buckets - 1)
    )
    return df.withColumn("_share", F.explode_outer(salts)).drop("_probes")
