"""Jaccard similarity join that groups candidate sets into bounded-size blocks and searches each.

Two sets are linked if their similarity meets the threshold. The *index side* partitions sets into
cells, co-locating likely near-duplicates. The *probe side* routes a set to each cell where a
smaller set has one of its rarest shingles; prefix filtering guarantees that no link is missed. A
block is one cell and a bounded subset of its probes. Its task builds an inverted index of the cell
and runs a T-occurrence search per probe. It returns a spanning forest rather than the pairs.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize, compute_task_count
from shopspan.llm.columns import ceil_fraction
from shopspan.llm.components import connected_components
from shopspan.llm.divide_skip import InvertedIndex
from shopspan.llm.tables import build_lookup, with_salt
from shopspan.operators.lookup import Lookup

# Sets that share an anchor form a hot group if they fill more than this many blocks.
_HOT_GROUP_BLOCKS = 4
# The number of hubs per cell, and the cells of each hot group to probe in successive rounds.
_NUM_HUBS = 32
_HUB_CELLS = (range(0, 1), range(1, 5), range(5, 21))

# Any two sets in a block may link, so cap each side at about this many, however small the sets are.
_SETS_PER_SIDE = 128
_PROBE_POSTINGS_PER_TASK = 500_000

_BLOCK_ASSIGNMENT_COLUMNS = ("cell", "part", "resides", "visits")


def _search_block(block: pa.Table, threshold: Fraction, only_smaller: bool) -> pa.Table:
    """Return each linked set's root (smallest connected id) and link count within the block."""
    block = block.sort_by([("size", "ascending"), ("doc_id", "ascending")])
    ids, sizes, copies, sets = (
        block[name].to_numpy() for name in ("doc_id", "size", "copies", "shingles")
    )
    indexed_rows = np.flatnonzero(block["resides"].to_numpy())
    roots = ids.copy()
    links = np.zeros(len(ids), np.int64)
    indexed_sizes = sizes[indexed_rows]
    index = InvertedIndex(sets[indexed_rows])
    overlap_ratio = threshold / (1 + threshold)
    for probe in np.flatnonzero(block["visits"].to_numpy()):
        size = int(sizes[probe])
        start = np.searchsorted(indexed_sizes, math.ceil(threshold * size))
        stop = (
            np.searchsorted(indexed_rows, probe) if only_smaller else len(indexed_rows)
        )
        if start >= stop:
            continue
        min_overlap = math.ceil(overlap_ratio * (size + int(indexed_sizes[start])))
        candidates, overlaps = index.search(
            sets[probe], min_overlap, range(start, stop)
        )
        unions = size + indexed_sizes[candidates] - overlaps
        linked = indexed_rows[
            candidates[overlaps * threshold.denominator >= unions * threshold.numerator]
        ]
        links[probe] += copies[linked].sum()
        links[linked] += copies[probe]
        merged_roots = np.unique(np.append(roots[linked], roots[probe]))
        roots[np.isin(roots, merged_roots)] = merged_roots[0]
    return pa.table({"doc_id": ids, "root": roots, "links": links}).filter(links > 0)


def _search_blocks(
    members: DataFrame, threshold: Fraction, only_smaller: bool
) -> DataFrame:
    projected = members.select(
        "doc_id", "size", "copies", "shingles", *_BLOCK_ASSIGNMENT_COLUMNS
    )
    return projected.groupBy("cell", "part").applyInArrow(
        lambda block: _search_block(block, threshold, only_smaller),
        "doc_id long, root long, links long",
    )


def _prefix_shingles(overlap_ratio: Fraction) -> Column:
    """Return the prefix that any set overlapping this one by ``overlap_ratio`` must intersect."""
    prefix_length = F.size("shingles") - ceil_fraction(F.col("size"), overlap_ratio) + 1
    return F.slice("shingles", 1, F.greatest(prefix_length, F.lit(0)).cast("int"))


def _weight(block_postings: int) -> Column:
    return F.greatest("size", F.lit(block_postings // _SETS_PER_SIDE))


def _build_index_side(
    sets: DataFrame, threshold: Fraction, block_postings: int
) -> DataFrame:
    """Assign cells to the sets that can be the smaller side of a link.

    The smaller set must share at least 2t / (1 + t) of its shingles.
    """
    indexable = sets.withColumn(
        "shingles", _prefix_shingles(2 * threshold / (1 + threshold))
    )
    indexable = indexable.filter(F.size("shingles") > 0)
    salted = with_salt(
        indexable, "anchor", "doc_id", _weight(block_postings), block_postings
    )
    return salted.withColumn("cell", F.xxhash64("anchor", "part"))


def _build_probe_side(
    sets: DataFrame, index_side: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return doc_id, size and each cell to probe, excluding cells of the set's own ``crowd``."""
    group_keys = ["crowd"] if "crowd" in sets.columns else []
    keys = ["shingle", *group_keys]
    sort_key = F.struct("size", "doc_id")
    cell_lookup = build_lookup(
        index_side.withColumn("shingle", F.explode("shingles"))
        .groupBy(*keys, "cell")
        .agg(F.min(sort_key).alias("smallest"), F.max("size").alias("largest"))
    )
    prefix_shingle = F.explode(_prefix_shingles(threshold)).alias("shingle")
    probes = sets.select(
        "doc_id", "size", *group_keys, prefix_shingle
    ).withColumnRenamed("crowd", "own")
    if group_keys:
        is_other_group = F.expr("own IS NULL OR NOT own <=> crowd")
        group_lookup = build_lookup(cell_lookup.table.select(keys).distinct())
        probes = group_lookup.join(probes, ["shingle"], "inner", where=is_other_group)
    is_large_enough = F.col("largest") >= ceil_fraction(F.col("size"), threshold)
    is_candidate = (F.col("smallest") < sort_key) & is_large_enough
    hits = cell_lookup.join(
        probes, keys, "inner", where=is_candidate, null_safe=bool(group_keys)
    )
    return materialize(hits.select("doc_id", "size", "cell").distinct())


def _assign_blocks(
    sets: DataFrame, index_side: DataFrame, probe_side: DataFrame, block_postings: int
) -> DataFrame:
    """Return one row per set and assigned block, flagged as index side, probe side or both."""
    probe_side = with_salt(
        probe_side, "cell", "doc_id", _weight(block_postings), block_postings
    )
    blocks = build_lookup(
        probe_side.groupBy("cell", "part").agg(F.sum("size").alias("postings")),
        postings=F.coalesce(F.sum("postings"), F.lit(0)),
    )
    num_tasks = compute_task_count(
        sets.sparkSession,
        blocks.totals["postings"],
        block_postings,
        _PROBE_POSTINGS_PER_TASK,
    )
    replicated_index = blocks.join(
        index_side.select("doc_id", "cell"), ["cell"], "inner"
    )
    member_keys = ["doc_id", "cell", "part"]
    members = (
        replicated_index.select(*member_keys, F.lit(True).alias("resides"))
        .union(probe_side.select(*member_keys, F.lit(False)))
        .groupBy(*member_keys)
        .agg(F.max("resides").alias("resides"), (~F.min("resides")).alias("visits"))
    )
    return members.join(sets, "doc_id").repartition(num_tasks, "cell", "part")


def link_forests(
    sets: DataFrame, threshold: Fraction, block_postings: int
) -> DataFrame:
    """Return doc_id, ``root`` and ``links`` per block. Each link is found in exactly one block.

    ``sets`` comes from ``build_candidate_sets`` and is read several times.
    """
    index_side = _build_index_side(sets, threshold, block_postings)
    blocks = _assign_blocks(
        sets, index_side, _build_probe_side(sets, index_side, threshold), block_postings
    )
    return materialize(_search_blocks(blocks, threshold, only_smaller=True))


def _find_hot_groups(sets: DataFrame, block_postings: int) -> Lookup:
    """Return each hot group's anchor, set count (``count``) and block count (``parts``)."""
    return build_lookup(
        sets.groupBy("anchor")
        .agg(
            F.ceil(F.sum("size") / block_postings).alias("parts"),
            F.count("*").alias("count"),
        )
        .filter(F.col("parts") > _HOT_GROUP_BLOCKS),
        members=F.sum("count"),
    )


def _link_forests_across_components(
    known: DataFrame, sets: DataFrame, threshold: Fraction, block_postings: int
) -> DataFrame:
    """Run ``link_forests``, skipping links between sets that share a root in ``known``."""
    labeled = build_lookup(known.toDF("doc_id", "crowd")).join(sets, ["doc_id"])
    labeled = labeled.withColumn("anchor", F.coalesce("crowd", "anchor"))
    return link_forests(materialize(labeled), threshold, block_postings)


def _find_cliques(
    sets: DataFrame, hot_groups: Lookup, threshold: Fraction
) -> DataFrame:
    """Return doc_id, root and links for sets close enough to their group's core to form a clique.

    The core C is the shingles present in most of a hot group's sets, so it is under twice the mean
    set size. Sets with a and b core shingles overlap in at least a + b - |C|, and a link requires
    t / (1 + t) of their combined size. Sets that each meet their half of this bound all link.
    """
    cores = build_lookup(
        hot_groups.join(sets, ["anchor"], "inner")
        .select("anchor", "count", F.explode("shingles").alias("shingle"))
        .groupBy("anchor", "count", "shingle")
        .agg(F.count("*").alias("holders"))
        .filter("2 * holders > count")
        .groupBy("anchor")
        .agg(F.collect_list("shingle").alias("core"))
    )
    overlap_bound = 2 * F.size(F.array_intersect("shingles", "core")) - F.size("core")
    in_clique = overlap_bound >= ceil_fraction(
        F.col("size"), 2 * threshold / (1 + threshold)
    )
    members = materialize(
        cores.join(sets, ["anchor"], "inner", where=in_clique).select(
            "doc_id", "anchor", "copies"
        )
    )
    totals = members.groupBy("anchor").agg(
        F.min("doc_id").alias("root"), F.sum("copies").alias("all")
    )
    with_totals = build_lookup(totals).join(members, ["anchor"], "inner")
    return with_totals.select(
        "doc_id", "root", (F.col("all") - F.col("copies")).alias("links")
    )


def counted_forests(
    sets: DataFrame, threshold: Fraction, block_postings: int
) -> DataFrame:
    """Return forests with the same components and link counts as ``link_forests``.

    Links within a hot group's clique are counted by aggregation; only the rest are searched.
    """
    hot_groups = _find_hot_groups(sets, block_postings)
    if not hot_groups.row_count:
        return link_forests(sets, threshold, block_postings)
    cliques = _find_cliques(sets, hot_groups, threshold)
    known = cliques.select("doc_id", "root")
    return cliques.union(
        _link_forests_across_components(known, sets, threshold, block_postings)
    )


def _select_hubs(sets: DataFrame, hot_groups: Lookup) -> DataFrame:
    """Assign each hot group's hubs, the sets with the fewest unique shingles, to numbered cells."""
    unique_count = F.col("size") - F.size("shingles")
    rank_window = Window.partitionBy("anchor").orderBy(
        unique_count, F.xxhash64("doc_id")
    )
    return materialize(
        hot_groups.join(sets, ["anchor"], "semi")
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= _NUM_HUBS * _HUB_CELLS[-1].stop)
        .withColumn("number", F.expr(f"(rank - 1) div {_NUM_HUBS}"))
        .withColumn("cell", F.xxhash64("anchor", "number"))
    )


def _find_hub_candidates(
    sets: DataFrame, hot_groups: Lookup, hubs: DataFrame
) -> DataFrame:
    """Return the sets whose anchor occurs in a hot group's first hub cell.

    ``host`` is the largest such group. A near-duplicate that lost its group's anchor to an edit is
    anchored on another of the group's shingles, so one join key finds the group without checking
    the set's other shingles.
    """
    hub_shingle = F.explode(F.array_append("shingles", F.col("anchor")))
    host_groups = (
        hot_groups.join(hubs.filter("number = 0"), ["anchor"], "inner")
        .select(F.struct("count", "anchor").alias("crowd"), hub_shingle.alias("anchor"))
        .groupBy("anchor")
        .agg(F.max("crowd")["anchor"].alias("host"))
    )
    return materialize(build_lookup(host_groups).join(sets, ["anchor"], "inner"))


def _link_to_hubs(
    sets: DataFrame,
    probes: DataFrame,
    hubs: DataFrame,
    threshold: Fraction,
    block_postings: int,
) -> DataFrame:
    """Return the forests linking ``probes`` to the ``hubs`` of their own and ``host`` groups."""
    group_anchor = F.explode(F.array_distinct(F.array("anchor", "host"))).alias(
        "anchor"
    )
    cells = build_lookup(hubs.select("anchor", "cell").distinct())
    probe_side = cells.join(
        probes.select("doc_id", "size", group_anchor), ["anchor"], "inner"
    )
    blocks = _assign_blocks(
        sets, hubs, materialize(probe_side.drop("anchor")), block_postings
    )
    return materialize(_search_blocks(blocks, threshold, only_smaller=False))


def spanning_forests(
    sets: DataFrame, threshold: Fraction, block_postings: int
) -> DataFrame:
    """Return forests with the components of ``link_forests``, skipping redundant hot group links.

    A hot group's candidates are first matched against a few of its hubs. The remainder are matched
    against more hubs for as long as each round halves their number. Links between sets that are
    already connected cannot change a component, so the final search skips them.
    """
    hot_groups = _find_hot_groups(sets, block_postings)
    if not hot_groups.row_count:
        return link_forests(sets, threshold, block_postings)
    hubs = _select_hubs(sets, hot_groups)
    unmatched_count = hot_groups.totals["members"]
    forests = None
    candidates = probes = _find_hub_candidates(sets, hot_groups, hubs)
    for cells in _HUB_CELLS:
        round_hubs = hubs.filter(F.col("number").isin(*cells))
        round_forests = _link_to_hubs(
            candidates, probes, round_hubs, threshold, block_postings
        )
        forests = round_forests if forests is None else forests.union(round_forests)
        known = connected_components(forests.select("doc_id", "root")).toDF(
            "doc_id", "root"
        )
        known = materialize(known.union(known.select("root", "root").distinct()))
        large_components = build_lookup(
            known.groupBy("root").count().filter(F.col("count") > _NUM_HUBS)
        )
        probes = candidates.join(
            large_components.join(known, ["root"], "semi"), "doc_id", "anti"
        )
        previous_count = unmatched_count
        unmatched_count = hot_groups.join(probes, ["anchor"], "semi").count()
        if not _NUM_HUBS * hot_groups.row_count < unmatched_count <= previous_count / 2:
            break
    return forests.union(
        _link_forests_across_components(known, sets, threshold, block_postings)
    )
