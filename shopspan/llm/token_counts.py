"""Exact token counts, with large documents split into overlapping chunks and encoded in parallel.

Chunks start and end at arbitrary offsets, so their first and last tokens may be wrong. However, a
tokenizer carries no state across a word boundary. If two adjacent chunks share such a boundary,
with the same offsets and ids on both sides and away from both chunk edges, the second is correct
from that point on, provided the first was correct up to it. The first chunk starts correctly, so by
induction a document whose chunks are all stitched together has the same tokens as its full text.

An overlap without such a boundary is widened and absorbs any nearby overlaps. Only the affected
chunks are re-encoded, so one long word adds little cost to a large document. All overlaps are then
revalidated. In the worst case, the rest of the text becomes a single chunk.
"""

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics
from shopspan.jobs import log
from shopspan.llm.batches import CHUNK_BYTES, iter_chunks
from shopspan.llm.tables import select_id_and_text, limit_arrow_batch_size, build_lookup
from shopspan.llm.token_counters import TokenCounter, CounterFile

CHUNK_CHARS = 32_768
OVERLAP_CHARS = 256

_OVERLAP_GROWTH_FACTOR = 8
_MIN_OVERLAPS_PER_CHUNK = 4
_DOCUMENT_COLUMNS = ("doc_id", "digest", "n_bytes")
_SPAN_COLUMNS = ("start", "end", "head_chars", "tail_chars")
_CHUNK_KEY_SCHEMA = "doc_id long, digest binary, n_bytes long, " + ", ".join(
    f"{name} long" for name in _SPAN_COLUMNS
)
_BOUNDARIES_TYPE = pa.map_(pa.string(), pa.int64())


class ChunkOverlap(NamedTuple):
    """The character range shared by two adjacent chunks."""

    start: int
    end: int


@dataclass(frozen=True)
class ChunkingConfig:
    """The chunk ``size`` and the ``overlap`` between adjacent chunks, both in characters."""

    size: int
    overlap: int

    def starts(self, length: int) -> range:
        return range(0, max(length - self.overlap, 1), self.size - self.overlap)

    def seams(self, length: int) -> list[ChunkOverlap]:
        return [
            ChunkOverlap(start, start + self.overlap)
            for start in self.starts(length)[1:]
        ]


def widen_failed_overlaps(
    is_stitched: Mapping[ChunkOverlap, bool], overlap: int, length: int
) -> Iterator[ChunkOverlap]:
    """Yield a text's overlaps, widening those that failed to stitch to ``overlap`` characters."""
    min_start = 0
    for region in sorted(is_stitched):
        if region.start < min_start:
            continue
        width = region.end - region.start if is_stitched[region] else overlap
        if region.start + width >= length:
            return
        yield ChunkOverlap(region.start, region.start + width)
        min_start = region.start + width * (_MIN_OVERLAPS_PER_CHUNK - 1)


def _compute_chunk_spans(
    overlaps: Iterable[ChunkOverlap], length: int
) -> list[tuple[int, int, int, int]]:
    """Return the ``_SPAN_COLUMNS`` values for each chunk of a text with the given overlaps."""
    return [
        (head.start, tail.end, head.end - head.start, tail.end - tail.start)
        for head, tail in pairwise(
            [ChunkOverlap(0, 0), *sorted(overlaps), ChunkOverlap(length, length)]
        )
    ]


def stable_boundaries(
    counter: TokenCounter, chunk: str, overlap: int, at_end: bool
) -> dict[str, int]:
    """Find the word boundaries in a chunk's head or tail overlap that chunking cannot have caused.

    Each boundary is keyed by the offsets and ids of its two adjacent words, and maps to the number
    of the chunk's tokens that are discarded when stitching there.
    """
    start = len(chunk) - overlap if at_end else 0
    words = counter.words(chunk, start, start + overlap)
    safe_start = start + counter.margin
    safe_end = start + overlap - counter.margin
    boundaries = {}
    tokens_before = 0
    total_tokens = sum(len(word.ids) for word in words)
    for left, right in zip(words, words[1:]):
        tokens_before += len(left.ids)
        if safe_start < left.start and right.end < safe_end:
            key = [
                (word.start - start, word.end - start, word.ids)
                for word in (left, right)
            ]
            boundaries[str(key)] = (
                total_tokens - tokens_before if at_end else tokens_before
            )
    return boundaries


def _count_unchunked_batches(
    file: CounterFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = None
    for batch in iter_chunks(batches):
        counter = counter or file.open()
        counts = pa.array(counter.count(batch["text"]))
        yield batch.drop_columns("text").append_column("n_tokens", counts)


def _split_text(
    text: str, attempts: list[dict], chunking: ChunkingConfig, overlap: int
) -> Iterator[tuple[int, int, int, int, str | None]]:
    """Yield each chunk's span and text. The text is None if the previous pass had the same span."""
    is_stitched = {
        ChunkOverlap(attempt["start"], attempt["end"]): attempt["holds"]
        for attempt in attempts
    }
    overlaps = (
        widen_failed_overlaps(is_stitched, overlap, len(text))
        if is_stitched
        else chunking.seams(len(text))
    )
    encoded_spans = (
        set(_compute_chunk_spans(is_stitched, len(text))) if is_stitched else set()
    )
    for span in _compute_chunk_spans(overlaps, len(text)):
        yield *span, None if span in encoded_spans else text[span[0] : span[1]]


def _split_text_batches(
    chunking: ChunkingConfig, overlap: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks_per_batch = max(
        CHUNK_BYTES // max(chunking.size, overlap * _MIN_OVERLAPS_PER_CHUNK), 1
    )
    for batch in batches:
        for row_index, (text, attempts) in enumerate(
            zip(batch["text"], batch["tried"])
        ):
            chunks = _split_text(text.as_py(), attempts.as_py(), chunking, overlap)
            while chunk_batch := list(islice(chunks, chunks_per_batch)):
                *spans, texts = zip(*chunk_batch)
                doc_columns = (
                    batch.select(_DOCUMENT_COLUMNS)
                    .take([row_index] * len(chunk_batch))
                    .columns
                )
                columns = [
                    *doc_columns,
                    *map(pa.array, spans),
                    pa.array(texts, pa.string()),
                ]
                yield pa.record_batch(
                    columns, [*_DOCUMENT_COLUMNS, *_SPAN_COLUMNS, "text"]
                )


def _split_documents(
    docs: DataFrame, chunking: ChunkingConfig, overlap: int
) -> DataFrame:
    """Split documents into deduplicated chunks with a ``copies`` count, shuffled across all tasks."""
    chunks = docs.mapInArrow(
        partial(_split_text_batches, chunking, overlap),
        f"{_CHUNK_KEY_SCHEMA}, text string",
    )
    return chunks.groupBy(*chunks.columns).agg(F.count("*").alias("copies"))


def _encode_batches(
    file: CounterFile, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counter = None
    for batch in iter_chunks(batches):
        counter = counter or file.open()
        heads = []
        tails = []
        for row in batch.select(["head_chars", "tail_chars", "text"]).to_pylist():
            find_boundaries = partial(stable_boundaries, counter, row["text"])
            heads.append(
                find_boundaries(row["head_chars"], at_end=False)
                if row["head_chars"]
                else {}
            )
            tails.append(
                find_boundaries(row["tail_chars"], at_end=True)
                if row["tail_chars"]
                else {}
            )
        yield (
            batch.drop_columns("text")
            .append_column("tokens", pa.array(counter.count(batch["text"])))
            .append_column("head", pa.array(heads, _BOUNDARIES_TYPE))
            .append_column("tail", pa.array(tails, _BOUNDARIES_TYPE))
        )


def _encode_chunks(chunks: DataFrame, file: CounterFile) -> DataFrame:
    return chunks.filter("text IS NOT NULL").mapInArrow(
        partial(_encode_batches, file),
        f"{_CHUNK_KEY_SCHEMA}, copies long, tokens long, head map<string, long>, tail map<string, long>",
    )


def _stitch_chunks(encoded: DataFrame) -> DataFrame:
    """Add ``kept``, each chunk's token count after stitching to the previous one, or null on failure.

    Documents with a failed stitch are flagged ``is_open``, and only their chunks retain boundaries.
    """
    doc_window = Window.partitionBy(*_DOCUMENT_COLUMNS)
    shared_boundary = F.get(
        F.array_intersect(F.map_keys("previous"), F.map_keys("head")), 0
    )
    discarded = F.try_element_at("previous", shared_boundary) + F.try_element_at(
        "head", shared_boundary
    )
    return (
        encoded.withColumn("previous", F.lag("tail").over(doc_window.orderBy("start")))
        .withColumn(
            "kept",
            F.col("tokens") - F.when(F.col("start") == 0, 0).otherwise(discarded),
        )
        .drop("previous")
        .withColumn("is_open", F.bool_or(F.col("kept").isNull()).over(doc_window))
        .withColumns(
            {name: F.when(F.col("is_open"), F.col(name)) for name in ("head", "tail")}
        )
    )


def _get_attempted_overlaps(pending: DataFrame) -> DataFrame:
    """Collect the attempted overlaps per text ``digest``, and whether each stitched, as ``tried``."""
    attempt = F.expr(
        "struct(start, start + head_chars AS end, kept IS NOT NULL AS holds)"
    )
    return (
        pending.filter("start > 0")
        .groupBy("digest")
        .agg(F.collect_set(attempt).alias("tried"))
    )


def _count_large_documents(
    large_docs: DataFrame, file: CounterFile, chunking: ChunkingConfig
) -> Iterator[DataFrame]:
    """Yield doc_id, n_bytes and n_tokens for the documents completed in each overlap-widening pass."""
    overlap = chunking.overlap
    tokens_per_copy = F.expr("explode(array_repeat(total, int(copies))) AS n_tokens")
    no_attempts = F.array().cast(
        "array<struct<start: long, end: long, holds: boolean>>"
    )
    encoded = _encode_chunks(
        _split_documents(
            large_docs.withColumn("tried", no_attempts), chunking, overlap
        ),
        file,
    )
    while True:
        stitched, stitch_metrics = materialize_with_metrics(
            _stitch_chunks(encoded), open=F.expr("count_if(is_open AND start = 0)")
        )
        yield (
            stitched.filter("NOT is_open")
            .groupBy(*_DOCUMENT_COLUMNS, "copies")
            .agg(F.sum("kept").alias("total"))
            .select("doc_id", "n_bytes", tokens_per_copy)
        )
        if not stitch_metrics["open"]:
            return
        overlap *= _OVERLAP_GROWTH_FACTOR
        log.info(
            "%d documents need overlaps of %d characters",
            stitch_metrics["open"],
            overlap,
        )
        pending = stitched.filter("is_open")
        retry_docs = build_lookup(_get_attempted_overlaps(pending)).join(
            large_docs, ["digest"], "inner"
        )
        chunks, split_metrics = materialize_with_metrics(
            _split_documents(retry_docs, chunking, overlap),
            chars=F.sum(F.length("text")),
        )
        log.info("%d characters are encoded again", split_metrics["chars"])
        unchanged = pending.join(
            chunks.filter("text IS NULL"), ["digest", *_SPAN_COLUMNS], "semi"
        )
        encoded = _encode_chunks(chunks, file).union(unchanged.select(encoded.columns))


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    chunk_chars: int = CHUNK_CHARS,
    overlap_chars: int = OVERLAP_CHARS,
) -> DataFrame:
    """Return doc_id, ``n_bytes`` (UTF-8 text size) and ``n_tokens`` for each row of ``docs``.

    The count matches tokenizing the whole text without BOS or EOS tokens, truncation or padding,
    regardless of chunk and overlap sizes. The tokenizer file, a ``tokenizers`` ``.json`` or a
    ``sentencepiece`` ``.model``, is read on the driver. Texts that fit in one chunk are counted
    without a shuffle; only the chunks of longer texts are shuffled.

    Null and empty texts have 0 bytes and 0 tokens. Malformed bytes are replaced with U+FFFD.
    Duplicate rows and rows with a null or duplicate id each produce their own output row. Empty
    input produces no rows. Other columns are ignored.
    """
    if not 0 < overlap_chars * _MIN_OVERLAPS_PER_CHUNK <= chunk_chars:
        raise ValueError(
            "overlap_chars must be positive, and at most a quarter of chunk_chars"
        )
    file = CounterFile.read(tokenizer_path)
    chunking = ChunkingConfig(chunk_chars, overlap_chars)
    docs = select_id_and_text(limit_arrow_batch_size(docs)).selectExpr(
        "doc_id",
        "bigint(octet_length(text)) AS n_bytes",
        "make_valid_utf8(text) AS text",
    )
    fits_in_chunk = F.col("n_bytes") <= chunk_chars
    small_doc_counts = docs.filter(fits_in_chunk).mapInArrow(
        partial(_count_unchunked_batches, file),
        "doc_id long, n_bytes long, n_tokens long",
    )
    digest = F.unhex(F.sha2("text", 256))
    large_docs = (
        docs.filter(~fits_in_chunk)
        .withColumn("digest", digest)
        .select(*_DOCUMENT_COLUMNS, "text")
    )
    return reduce(
        DataFrame.union,
        _count_large_documents(large_docs, file, chunking),
        small_doc_counts,
    )
