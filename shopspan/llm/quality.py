"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

The CRF is fitted on a bounded sample of labelled documents, and scoring needs no shuffle.
"""

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.llm.batches import (
    iter_chunks,
    list_array,
    sizes_to_offsets,
    sizes_to_group_ids,
    concat_ranges,
)
from shopspan.llm.crf import LineCRF, fit_crf
from shopspan.llm.line_features import FEATURE_COUNT, line_features
from shopspan.llm.tables import select_id_and_text, limit_arrow_batch_size

SAMPLE_DOCUMENTS = 10_000
SAMPLE_LINES = 100

_CHUNK_BYTES = 1 << 20
_LINE_FEATURES_SCHEMA = (
    "place long, features array<float>, labels array<byte>, chains array<long>"
)


def _line_quota(line_counts: np.ndarray, max_lines: int) -> int:
    """Return the largest per-document line quota that keeps the total within ``max_lines``."""
    return bisect_right(
        range(1, max_lines + 1),
        max_lines,
        key=lambda quota: line_counts.clip(max=quota).sum(),
    )


def _sample_chains(
    line_count: int, quota: int, max_chain_lines: int, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of evenly sized chains that cover a document.

    If it has more than ``quota`` lines, the chains cover ``quota`` lines sampled from across it.
    """
    sample_size = min(line_count, quota)
    chain_count = -(-sample_size // max_chain_lines)
    boundaries = np.arange(chain_count + 1) * sample_size // chain_count
    shifts = np.random.default_rng(abs(seed)).integers(
        line_count - sample_size + 1, size=chain_count
    )
    return boundaries[:-1] + np.sort(shifts), np.diff(boundaries)


def _featurize_batches(
    batches: Iterator[pa.RecordBatch], quota: int, max_chain_lines: int
) -> Iterator[pa.RecordBatch]:
    """Yield the features and labels of the sampled lines.

    All lines of a good document are labelled good. In a bad document, only the longer lines, which
    hold most of its text, are labelled bad, since a heading or footer could be either.
    """
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        features, line_sizes, line_counts = line_features(chunk["text"])
        doc_indices = sizes_to_group_ids(line_counts)
        is_long = (
            line_sizes * line_counts[doc_indices]
            >= np.bincount(doc_indices, line_sizes, len(line_counts))[doc_indices]
        )
        labels = np.where(
            chunk["quality"].to_numpy()[doc_indices] == 1, 1, -1 * is_long
        )
        counts_and_seeds = zip(line_counts, chunk["place"].to_pylist())
        starts, chain_lengths = zip(
            *(
                _sample_chains(n, quota, max_chain_lines, seed)
                for n, seed in counts_and_seeds
            )
        )
        chain_counts = list(map(len, chain_lengths))
        chain_lengths = np.concatenate(chain_lengths)
        line_indices = concat_ranges(
            np.concatenate(starts)
            + sizes_to_offsets(line_counts)[sizes_to_group_ids(chain_counts)],
            chain_lengths,
        )
        sample_sizes = line_counts.clip(max=quota)
        yield pa.record_batch(
            {
                "place": chunk["place"],
                "features": list_array(
                    features[line_indices].ravel(), sample_sizes * FEATURE_COUNT
                ),
                "labels": list_array(
                    labels[line_indices].astype(np.int8), sample_sizes
                ),
                "chains": list_array(chain_lengths, chain_counts),
            }
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_lines: int = SAMPLE_LINES,
) -> LineCRF:
    """Fit a CRF on the texts of ``docs`` that ``labels`` (doc_id, quality) marks as 1 or 0.

    Up to ``sample_documents`` documents are sampled by id hash, regardless of length, and split
    into chains of at most ``sample_lines`` lines. If they exceed
    ``sample_documents * sample_lines`` lines in total, the longest documents are downsampled to an
    equal number of lines, drawn from across their text, to stay within that limit.

    Null labels, blank texts and rows with a null id are ignored. If an id has conflicting labels,
    the lower one is used. With no training data, every line scores 0.5.
    """
    docs = select_id_and_text(limit_arrow_batch_size(docs))
    id_hash = F.xxhash64("doc_id")
    sampled_labels = (
        labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
        .filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .join(docs.select("doc_id"), "doc_id", "semi")
        .orderBy(id_hash)
        .limit(sample_documents)
    )
    sampled_docs = (
        docs.join(F.broadcast(sampled_labels), "doc_id")
        .filter(F.col("text").rlike(r"\S"))
        .select("text", "quality", F.xxhash64("doc_id", "text").alias("place"))
    )
    line_counts_df = sampled_docs.select(
        "place", F.regexp_count("text", F.lit(r"\S[^\n]*")).alias("lines")
    )
    line_counts = (
        line_counts_df.orderBy("place")
        .limit(sample_documents)
        .toArrow()["lines"]
        .to_numpy()
    )
    quota = _line_quota(line_counts.astype(np.int64), sample_documents * sample_lines)
    sample = (
        sampled_docs.mapInArrow(
            lambda batches: _featurize_batches(batches, quota, sample_lines),
            _LINE_FEATURES_SCHEMA,
        )
        .orderBy("place")
        .limit(sample_documents)
        .toArrow()
    )
    features, line_labels, chain_lengths = (
        sample[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "labels", "chains")
    )
    # Shuffle the chains so that one long document does not fill entire training batches.
    order = np.random.default_rng(0).permutation(len(chain_lengths))
    line_indices = concat_ranges(
        sizes_to_offsets(chain_lengths)[order], chain_lengths[order]
    )
    return fit_crf(
        features.reshape(-1, FEATURE_COUNT)[line_indices],
        chain_lengths[order],
        line_labels[line_indices],
    )


def score_quality(docs: DataFrame, model: LineCRF) -> DataFrame:
    """Return doc_id, ``score`` and the ``line_scores`` of non-blank lines for each row.

    A line's score is its probability of being good given the whole text. The document's score is
    the mean line score, weighted by line length. Scores depend only on the text.

    Null, empty or blank texts score 0, and texts are never truncated. Duplicate rows and rows with
    a null or duplicate id are processed independently. Empty input returns no rows. Other columns
    are ignored.
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, _CHUNK_BYTES):
            features, line_sizes, line_counts = line_features(chunk["text"])
            line_scores, doc_indices = model.good_chances(
                features, line_counts
            ), sizes_to_group_ids(line_counts)
            weighted_sums, total_sizes = (
                np.bincount(doc_indices, w, len(line_counts))
                for w in (line_scores * line_sizes, line_sizes)
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "score": weighted_sums / np.maximum(total_sizes, 1),
                    "line_scores": list_array(line_scores, line_counts),
                }
            )

    schema = "doc_id long, score double, line_scores array<double>"
    return select_id_and_text(limit_arrow_batch_size(docs)).mapInArrow(
        score_batches, schema
    )
