"""Approximate nearest neighbour search over balanced posting lists.

Based on Chen et al., "SPANN" (2021). Centroids are fitted on a bounded sample. Each vector is
assigned to its nearest centroid, and vectors near a boundary are replicated to several. A query
searches a centroid graph and probes the lists whose centroids are within a given ratio of the
nearest centroids' distance. That ratio and the replica count are tuned by measuring recall against
brute force, minimizing the distance computations per query.

Neighbouring lists are grouped into a shard (the ``shelf`` column), so a query is shuffled once per
shard rather than once per list. Shards are cogrouped with their queries in blocks of bounded size:
both large shards and large query sets are split, and no rows are dropped.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce
from statistics import fmean

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize
from shopspan.jobs import log
from shopspan.llm.batches import list_array
from shopspan.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_inverted_lists,
    squared_distances,
)
from shopspan.sources.tables import create_empty_df

NUM_NEIGHBOURS = 10
SAMPLE_ROWS = 50_000
TUNING_QUERIES = 200
TARGET_RECALL = 0.97
REPLICAS = 3
BOUNDARY_RATIO = 1.1
BLOCK_ROWS = 2_048

_LISTS_PER_SQRT_ROWS = 8
_SAMPLE_ROWS_PER_LIST = 8
_MATCH_SCHEMA = "query_id long, vec_id long, score double"
_RANKED_SCHEMA = "query_id long, rank int, vec_id long, score double"


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return vec_id and embedding for rows with an id and a non-zero vector of finite values."""
    return df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(
        """vec_id IS NOT NULL AND exists(embedding, x -> x <> 0)
           AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
    )


def _to_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    values = pa.chunked_array(table["embedding"]).combine_chunks().flatten()
    return values.to_numpy().astype(np.float64).reshape(len(table), -1)


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    """Map each posting list id in the ``lists`` column to the indices of its rows."""
    list_ids = pc.list_flatten(table["lists"]).to_numpy()
    row_indices = pc.list_parent_indices(table["lists"])
    order = np.argsort(list_ids, kind="stable")
    unique_ids, starts = np.unique(list_ids[order], return_index=True)
    return dict(
        zip(unique_ids.tolist(), np.split(row_indices.to_numpy()[order], starts[1:]))
    )


def _nearest_in_block(
    queries: pa.Table, block: pa.Table | pa.RecordBatch, k: int
) -> pa.Table:
    """Return each query's ``k`` nearest neighbours in ``block``, excluding self-matches.

    If the queries have a ``lists`` column, the search uses those posting lists. Candidates are
    selected by matrix multiplication, with a tolerance for rounding error, then reranked by exact
    distance.
    """
    matches: list[tuple[int, int, float]] = []
    if len(queries) and len(block):
        query_vecs = _to_matrix(queries)
        vectors = _to_matrix(block)
        ids = block["vec_id"].to_numpy()
        kth = min(k + len(ids) - len(np.unique(ids)), len(ids) - 1)
        if "lists" in queries.column_names:
            sq_dists = np.full((len(query_vecs), len(vectors)), np.inf)
            rows_by_list = _group_rows_by_list(block)
            for list_id, query_idx in _group_rows_by_list(queries).items():
                vec_idx = rows_by_list.get(list_id, query_idx[:0])
                sq_dists[np.ix_(query_idx, vec_idx)] = squared_distances(
                    query_vecs[query_idx], vectors[vec_idx]
                )
        else:
            sq_dists = squared_distances(query_vecs, vectors)
        tolerance = 1e-12 * (
            (query_vecs**2).sum(axis=1) + (vectors**2).sum(axis=1).max()
        )
        cutoffs = np.partition(sq_dists, kth, axis=1)[:, kth] + tolerance
        for query_id, query, row, cutoff in zip(
            queries["vec_id"].to_pylist(), query_vecs, sq_dists, cutoffs
        ):
            candidates = np.flatnonzero(~(row > cutoff) & (ids != query_id))
            scores = np.sqrt(((vectors[candidates] - query) ** 2).sum(axis=1))
            top_k = sorted(set(zip(scores.tolist(), ids[candidates].tolist())))[:k]
            matches += [(query_id, vec_id, score) for score, vec_id in top_k]
    fields = [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
    return pa.Table.from_struct_array(pa.array(matches, pa.struct(fields)))


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), BLOCK_ROWS):
            yield batch[start : start + BLOCK_ROWS]


def _with_lists(
    vectors: DataFrame, select_lists: Callable[[np.ndarray], list[np.ndarray]]
) -> DataFrame:
    def append_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches):
            lists = select_lists(_to_matrix(block))
            sizes = [len(list_ids) for list_ids in lists]
            yield block.append_column("lists", list_array(np.concatenate(lists), sizes))

    embedding_type = vectors.schema["embedding"].dataType.simpleString()
    return vectors.mapInArrow(
        append_lists, f"vec_id long, embedding {embedding_type}, lists array<long>"
    )


def _rank_top_k(matches: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` matches per query, deduplicating replicas.

    Spark applies the limit before the shuffle.
    """
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = matches.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k).distinct()


def _count_by_dimension(df: DataFrame) -> dict[int, int]:
    return dict(filter_valid_vectors(df).groupBy(F.size("embedding")).count().collect())


class NeighbourIndex:
    """An index over the valid vectors in ``embeddings`` (vec_id, embedding), all of one dimension.

    Posting lists are fitted on at most ``sample_rows`` vectors, sampled by a hash of the id. There
    are 8 * sqrt(n) lists, capped at one per eight sampled vectors; when the cap applies, a larger
    sample makes queries cheaper. The first ``tuning_queries`` sampled vectors are searched by brute
    force to select the ``replicas`` and ``ratio`` that reach ``target_recall`` at ``k`` while
    scanning the fewest vectors. ``recall`` is the measured recall, and ``distances`` is the mean
    number of vectors scanned per query.

    Rows with a null id are excluded, as are vectors that are null, all zero, or contain a null or
    non-finite value. Duplicate rows count once. Other columns are ignored.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        k: int = NUM_NEIGHBOURS,
        target_recall: float = TARGET_RECALL,
        sample_rows: int = SAMPLE_ROWS,
        tuning_queries: int = TUNING_QUERIES,
    ):
        self.k = k
        self.replicas = 1
        self.ratio = 1.0
        self.recall = 1.0
        self.distances = 0.0
        dim_counts = _count_by_dimension(embeddings)
        if len(dim_counts) > 1:
            raise ValueError(
                f"one index cannot hold vectors of the lengths {sorted(dim_counts)}"
            )
        self.dimensions, self.size = next(iter(dim_counts.items()), (0, 0))
        if not self.size:
            return
        vectors = filter_valid_vectors(embeddings)
        sample_key = F.shiftrightunsigned(F.xxhash64("vec_id"), 11) / 2**53
        oversampled = vectors.filter(sample_key < (sample_rows + 100) * 1.1 / self.size)
        sample = (
            oversampled.orderBy(sample_key, "embedding").limit(sample_rows).toArrow()
        )
        sample = sample if len(sample) else vectors.limit(1).toArrow()
        max_lists = math.ceil(len(sample) / _SAMPLE_ROWS_PER_LIST)
        num_lists = min(_LISTS_PER_SQRT_ROWS * math.isqrt(self.size), max_lists)
        self.graph = CentroidGraph(
            fit_balanced_centroids(_to_matrix(sample), num_lists)
        )
        self.postings = materialize(self._posted(vectors))
        self._tune(sample[:tuning_queries], target_recall)

    def _posted(self, vectors: DataFrame) -> DataFrame:
        centroids = self.graph.centroids

        def assign_lists(block: np.ndarray) -> list[np.ndarray]:
            return [
                row[row >= 0]
                for row in assign_inverted_lists(
                    block, centroids, REPLICAS, BOUNDARY_RATIO
                )
            ]

        return _with_lists(vectors, assign_lists)

    def brute_force(self, queries: pa.Table) -> DataFrame:
        """Return exact neighbours for a small query set (vec_id, embedding), sent to every task."""
        k, queries = self.k, queries.take(np.arange(len(queries)))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _iter_blocks(batches):
                yield from _nearest_in_block(queries, block, k).to_batches()

        return _rank_top_k(
            self.postings.drop("lists").mapInArrow(scan, _MATCH_SCHEMA), k
        )

    def _tune(self, queries: pa.Table, target_recall: float) -> None:
        exact = F.broadcast(self.brute_force(queries))
        ground_truth = self.postings.join(exact, "vec_id").select(
            "query_id", "vec_id", "lists"
        )
        ground_truth = ground_truth.distinct().collect()
        if not ground_truth:
            return
        ids = queries["vec_id"].to_pylist()
        vectors = _to_matrix(queries)
        distances = np.sqrt(squared_distances(vectors, self.graph.centroids))
        reference_distances = np.sort(distances, axis=1)[:, : self.k + 1][:, -1:]
        ratios = (distances / reference_distances.clip(min=1e-150)).clip(min=1)
        list_sizes = np.zeros((REPLICAS + 1, len(self.graph.centroids)))
        posting_counts = (
            self.postings.select(F.posexplode("lists")).groupBy("pos", "col").count()
        )
        for replica, list_id, count in posting_counts.collect():
            list_sizes[replica + 1 :, list_id] += count

        ratios_by_query = dict(zip(ids, ratios))
        candidates = []
        for replicas in range(1, REPLICAS + 1):
            min_ratios = [
                ratios_by_query[query_id][lists[:replicas]].min()
                for query_id, _, lists in ground_truth
            ]
            ratio = float(np.quantile(min_ratios, target_recall, method="higher"))
            candidates.append(
                (((ratios <= ratio) @ list_sizes[replicas]).mean(), replicas, ratio)
            )
        _, self.replicas, self.ratio = min(candidates)

        probe_lists = [
            self.graph.lists_for(query, self.ratio, self.k + 1) for query in vectors
        ]
        probed = dict(zip(ids, map(set, probe_lists)))
        self.recall = fmean(
            not probed[i].isdisjoint(lists[: self.replicas])
            for i, _, lists in ground_truth
        )
        self.distances = fmean(
            list_sizes[self.replicas, lists].sum() for lists in probe_lists
        )
        log.info(
            "recall is %.3f from %d of %d vectors",
            self.recall,
            self.distances,
            self.size,
        )

    def search(self, queries: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
        """Return query_id, one-based rank, vec_id and the exact Euclidean distance as ``score``.

        Each valid row of ``queries`` (vec_id, embedding) gets the ``k`` nearest vectors found, or
        all of them if there are fewer, excluding any with its own id. Ties go to the smaller
        vec_id. A query of a different dimension has no candidates. The result is empty if there are
        no vectors or no queries.
        """
        if not self.size:
            return create_empty_df(queries.sparkSession, _RANKED_SCHEMA)
        graph, ratio, k = self.graph, self.ratio, self.k

        # No list is empty, so k + 1 lists hold at least k vectors other than the query itself.
        def select_probe_lists(block: np.ndarray) -> list[np.ndarray]:
            return [graph.lists_for(query, ratio, k + 1) for query in block]

        valid_queries = filter_valid_vectors(queries).filter(
            F.size("embedding") == self.dimensions
        )
        lists_per_shard = max(len(graph.centroids) * block_rows // (2 * self.size), 1)
        shard_sql = f"explode(array_distinct(transform(lists, n -> n div {lists_per_shard}))) AS shelf"
        lists_sql = f"filter(lists, n -> n div {lists_per_shard} = shelf) AS lists"
        active_postings = self.postings.withColumn(
            "lists", F.slice("lists", 1, self.replicas)
        )
        probes, postings = (
            df.selectExpr("*", shard_sql).selectExpr(
                "vec_id", "embedding", "shelf", lists_sql
            )
            for df in (
                materialize(_with_lists(valid_queries, select_probe_lists)),
                active_postings,
            )
        )
        num_splits = F.ceil(F.count("*") / block_rows)
        split_counts = materialize(
            probes.groupBy("shelf")
            .agg(num_splits.alias("query_part"))
            .join(
                postings.groupBy("shelf").agg(num_splits.alias("shelf_part")), "shelf"
            )
        )

        def group_into_blocks(df: DataFrame, salt_col: str, other_col: str):
            """Salt each row by hash and replicate it across all salt values of the other side."""
            return (
                df.join(F.broadcast(split_counts), "shelf")
                .withColumn(
                    salt_col, F.pmod(F.xxhash64("vec_id", "shelf"), F.col(salt_col))
                )
                .withColumn(
                    other_col, F.explode(F.sequence(F.lit(0), F.col(other_col) - 1))
                )
                .groupBy("shelf", "query_part", "shelf_part")
            )

        matches = (
            group_into_blocks(probes, "query_part", "shelf_part")
            .cogroup(group_into_blocks(postings, "shelf_part", "query_part"))
            .applyInArrow(
                lambda left, right: _nearest_in_block(left, right, k), _MATCH_SCHEMA
            )
        )
        return _rank_top_k(matches, k)


def search_all_dimensions(
    embeddings: DataFrame, queries: DataFrame, k: int = NUM_NEIGHBOURS
) -> DataFrame:
    """Run ``NeighbourIndex.search`` with a separate index for each dimension in ``queries``."""
    results = (
        NeighbourIndex(embeddings.filter(F.size("embedding") == dimension), k).search(
            queries
        )
        for dimension in _count_by_dimension(queries)
    )
    return reduce(
        DataFrame.union, results, create_empty_df(queries.sparkSession, _RANKED_SCHEMA)
    )
