"""Corpus-wide stages of the Jaccard join: fingerprinting and shingle document frequencies.

Each document has several hundred postings, so they are shuffled as packed arrays, one row per
(document chunk, bucket), and counted with NumPy in buckets of bounded size.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from shopspan.execution import compute_task_count
from shopspan.llm.batches import binary_array, iter_chunks, list_array, sizes_to_offsets
from shopspan.llm.shingles import is_run_start, shingle_sets
from shopspan.llm.word_hashes import mix64

_POSTINGS_PER_BUCKET = 800_000
_BUCKETS_PER_TASK = 4
_MAX_HASH = np.iinfo(np.int64).max

# A shingle is common if it has at least _COMMON_POSTINGS postings across the chunks where it repeats.
# Common shingles are salted across all buckets. All others are bucketed by their hash alone.
_MIN_REPEATS_PER_CHUNK = 4
_COMMON_POSTINGS = 1_000
_MAX_COMMON_SHINGLES = 500_000


def fingerprint_chunks(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Fingerprint ``docs`` (doc_id, version, text), returning one row of two arrays per chunk.

    ``documents`` holds the size and 128-bit digest of each input row's shingle set. ``repeated``
    holds the shingles that occur in several distinct sets within the chunk, with their counts.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            sets = shingle_sets(chunk["text"], shingle_size)
            digests = [xxh3_128_digest(shingles.tobytes()) for shingles in sets]
            distinct_sets = list(dict(zip(digests, sets)).values())
            shingles, counts = np.unique(
                np.concatenate(distinct_sets), return_counts=True
            )
            is_frequent = counts >= _MIN_REPEATS_PER_CHUNK
            documents = pa.StructArray.from_arrays(
                [chunk["doc_id"], chunk["version"], list(map(len, sets)), digests],
                ["doc_id", "version", "size", "digest"],
            )
            repeated = pa.StructArray.from_arrays(
                [shingles[is_frequent], counts[is_frequent]], ["shingle", "count"]
            )
            yield pa.record_batch(
                {
                    "documents": list_array(documents, [len(documents)]),
                    "repeated": list_array(repeated, [len(repeated)]),
                }
            )

    return docs.mapInArrow(
        fingerprint_batches,
        """documents array<struct<doc_id: long, version: long, size: long, digest: binary>>,
           repeated array<struct<shingle: long, count: long>>""",
    )


class CommonShingles:
    """Estimated counts of the most common shingles, small enough to send to every task."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("shingle")
        self._shingles = np.append(table["shingle"].to_numpy(), _MAX_HASH)
        self._counts = np.append(table["count"].to_numpy(), 0)

    def counts(self, shingles: np.ndarray) -> np.ndarray:
        """Return the estimated count of each shingle, or 0 if it is not common."""
        indices = np.searchsorted(self._shingles, shingles)
        return np.where(self._shingles[indices] == shingles, self._counts[indices], 0)


def find_common_shingles(fingerprints: DataFrame) -> CommonShingles:
    totals = fingerprints.select(F.inline("repeated")).groupBy("shingle").sum("count")
    common = totals.toDF("shingle", "count").filter(F.col("count") >= _COMMON_POSTINGS)
    return CommonShingles(
        common.orderBy(F.desc("count")).limit(_MAX_COMMON_SHINGLES).toArrow()
    )


def _pack_buckets(
    buckets: np.ndarray, ids: np.ndarray, **columns: np.ndarray
) -> pa.RecordBatch:
    """Pack the columns into one row per bucket. The ascending ``ids`` are delta-encoded, and each
    array is downcast to the smallest integer type that fits its values."""

    def downcast(values: np.ndarray) -> np.ndarray:
        return values.astype(np.min_scalar_type(values.view(np.uint64).max(initial=0)))

    order = np.argsort(downcast(buckets), kind="stable")
    starts = np.flatnonzero(is_run_start(buckets[order]))
    sizes = np.diff(starts, append=len(order))
    ids = ids[order]
    deltas = np.diff(ids, prepend=0)
    deltas[starts] = 0
    arrays = {"steps": deltas} | {
        name: values[order] for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]], "length": sizes, "first_id": ids[starts]}
        | {
            name: binary_array(downcast(values), sizes)
            for name, values in arrays.items()
        }
    )


def _packed_schema(*columns: str) -> str:
    array_fields = ", ".join(f"{name} binary" for name in ("steps", *columns))
    return f"bucket long, length long, first_id long, {array_fields}"


def _unpacked(bucket: pa.Table, *columns: str) -> list[np.ndarray]:
    """Unpack a bucket's rows into an array of ids followed by one array per requested column."""
    sizes = bucket["length"].to_numpy()

    def decode_column(name: str) -> np.ndarray:
        rows = zip(bucket[name].to_pylist(), sizes)
        parts = [np.frombuffer(data, f"u{len(data) // size}") for data, size in rows]
        return np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)

    delta_sums = decode_column("steps").cumsum()
    ids = delta_sums + np.repeat(
        bucket["first_id"].to_numpy() - delta_sums[sizes_to_offsets(sizes)[:-1]], sizes
    )
    return [ids, *map(decode_column, columns)]


def build_candidate_sets(
    docs: DataFrame,
    doc_stats: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    posting_count: int,
    common_shingles: CommonShingles,
) -> DataFrame:
    """Return the documents that share at least ``threshold`` of their shingles with other documents.

    Only these documents can have a match. ``doc_stats`` holds the set ``size`` and the number of
    ``copies`` per doc_id, and ``posting_count`` is the sum of those sizes. The result has these
    columns, the shared ``shingles`` in ascending order of frequency, and an ``anchor`` that
    near-duplicates are likely to share: the smallest shingle with a frequency near the median.
    """
    bucket_count = posting_count // _POSTINGS_PER_BUCKET + 1
    task_count = compute_task_count(
        docs.sparkSession, bucket_count, at_least=1, at_most=_BUCKETS_PER_TASK
    )

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartition(task_count, "bucket").groupBy("bucket")

    def bucket_by_shingle(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids, first_indices = np.unique(
                chunk["doc_id"].to_numpy(), return_index=True
            )
            sets = shingle_sets(chunk["text"].take(first_indices), shingle_size)
            shingles = np.concatenate(sets)
            ids = np.repeat(ids, list(map(len, sets)))
            salt = np.where(common_shingles.counts(shingles) > 0, ids, 0)
            yield _pack_buckets(
                mix64(shingles + salt) % bucket_count, ids, shingles=shingles
            )

    def rebucket_shared_postings(bucket: pa.Table) -> pa.Table:
        ids, shingles = _unpacked(bucket, "shingles")
        distinct_shingles, inverse, local_counts = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        estimates = common_shingles.counts(distinct_shingles)
        counts = np.where(estimates > 0, estimates, local_counts)[inverse]
        shared = np.flatnonzero(counts > 1)
        shared = shared[np.argsort(ids[shared])]
        ids = ids[shared]
        shingles = shingles[shared]
        counts = counts[shared]
        return pa.table(
            _pack_buckets(
                mix64(ids) % bucket_count, ids, shingles=shingles, counts=counts
            )
        )

    def bucket_by_doc_id(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "bucket", mix64(batch["doc_id"].to_numpy()) % bucket_count
            )

    def assemble_candidates(bucket: pa.Table, documents: pa.Table) -> pa.Table:
        ids, shingles, counts = _unpacked(bucket, "shingles", "counts")
        order = np.lexsort([shingles, counts, ids])
        order = order[is_run_start(shingles[order]) | is_run_start(ids[order])]
        shingles, counts = shingles[order], counts[order]
        ids, starts, lengths = np.unique(
            ids[order], return_index=True, return_counts=True
        )
        median = np.repeat(counts[starts + lengths // 2], lengths)
        is_near_median = (2 * counts >= median) & (counts <= 2 * median)
        anchors = np.minimum.reduceat(
            np.where(is_near_median, shingles, _MAX_HASH), starts
        )
        candidates = documents.take(pc.index_in(ids, documents["doc_id"])).drop_columns(
            "bucket"
        )
        scaled_min_overlap = candidates["size"].to_numpy() * threshold.numerator
        candidates = candidates.append_column("anchor", pa.array(anchors))
        candidates = candidates.append_column("shingles", list_array(shingles, lengths))
        return candidates.filter(lengths * threshold.denominator >= scaled_min_overlap)

    doc_schema = "doc_id long, size long, copies long"
    documents = doc_stats.select("doc_id", "size", "copies")
    postings = group_by_bucket(
        docs.mapInArrow(bucket_by_shingle, _packed_schema("shingles"))
    )
    return (
        group_by_bucket(
            postings.applyInArrow(
                rebucket_shared_postings, _packed_schema("shingles", "counts")
            )
        )
        .cogroup(
            group_by_bucket(
                documents.mapInArrow(bucket_by_doc_id, f"{doc_schema}, bucket long")
            )
        )
        .applyInArrow(
            assemble_candidates, f"{doc_schema}, anchor long, shingles array<long>"
        )
    )
