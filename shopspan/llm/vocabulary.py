"""Count the words in a corpus and encode its documents as symbols for a network to predict.

The most frequent words, up to a target coverage of the text, get dedicated symbols. Every other
word shares a symbol with words of the same shape (first two bytes and trailing punctuation) and
gets a share of that symbol's probability proportional to its count plus one. Each shape reserves a
pseudo-count for unseen words. The vocabulary thus holds every corpus word, keyed by 64-bit hash.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.execution import run_concurrently
from shopspan.jobs import log
from shopspan.llm.batches import binary_array, iter_chunks, list_array, sizes_to_offsets
from shopspan.llm.tables import materialize_as_parquet
from shopspan.llm.word_hashes import hash_words

# Maximum number of word counts sent to tasks. Any other word accounts for under 1 / 2 ** 18 of all
# tokens, so the join that looks up its count has no hot key.
MAX_BROADCAST_WORDS = 1 << 18

_SHAPE_SYMBOLS = 512
_CHUNKS_PER_MERGE = 10
_END_WORD, _END_SHAPE = 0, -1
_PUNCTUATION_TABLE = np.array(
    [byte * (chr(byte) in string.punctuation) for byte in range(256)]
)


class _TokenizedChunk:
    """Tokenized texts: ``numbers`` indexes distinct ``words``; ``lengths`` is tokens per text."""

    def __init__(self, texts: pa.Array):
        hashed = hash_words(texts)
        codes, words = pd.factorize(hashed.hashes, size_hint=len(hashed.hashes) // 4)
        example_idx = np.empty(len(words), np.int64)
        example_idx[codes] = np.arange(len(codes))
        punctuation = _PUNCTUATION_TABLE[hashed.last_byte[example_idx]]
        self.shapes = np.append(
            punctuation << 16 | hashed.first_bytes[example_idx] & 0xFFFF, _END_SHAPE
        )
        self.words = np.append(words, _END_WORD)
        self.numbers = np.insert(codes, np.cumsum(hashed.per_text), len(words))
        self.lengths = hashed.per_text + 1

    def summed(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over the tokens of each text."""
        return np.add.reduceat(
            word_values[self.numbers], sizes_to_offsets(self.lengths)[:-1]
        )


def _merge_word_counts(partial_counts: list[pa.RecordBatch]) -> pa.RecordBatch:
    rows = pa.concat_batches(partial_counts)
    codes, words = pd.factorize(rows["word"].to_numpy(), size_hint=len(rows) // 2)
    shapes = np.empty_like(words)
    shapes[codes] = rows["shape"]
    sums = {
        name: np.bincount(codes, rows[name]).astype(np.int64)
        for name in ("count", "seen")
    }
    return pa.record_batch({"word": words, "shape": shapes, **sums})


def _count_partition_words(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield training (``count``) and overall (``seen``) word counts, a few chunks at a time."""

    def count_words(chunk: pa.RecordBatch) -> pa.RecordBatch:
        tokens = _TokenizedChunk(chunk["text"])
        held_out = np.repeat(
            chunk["held_out"].to_numpy(zero_copy_only=False), tokens.lengths
        )
        seen = np.bincount(tokens.numbers)
        count = seen - np.bincount(tokens.numbers[held_out], minlength=len(seen))
        return pa.record_batch(
            {"word": tokens.words, "shape": tokens.shapes, "count": count, "seen": seen}
        )

    chunk_counts = map(count_words, iter_chunks(batches))
    while partial_counts := list(islice(chunk_counts, _CHUNKS_PER_MERGE)):
        yield _merge_word_counts(partial_counts)


def _places(values: np.ndarray, index: pd.Index) -> np.ndarray:
    """Return each value's position in ``index``, or ``len(index)`` if it is missing."""
    return index.get_indexer(values) % (len(index) + 1)


@dataclass(frozen=True)
class _SymbolTable:
    """The subset of the vocabulary that is sent to tasks."""

    own_words: pd.Index
    shapes: pd.Index
    shipped_words: pd.Index
    shipped_counts: np.ndarray

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            tokens = _TokenizedChunk(chunk["text"])
            word_idx = _places(tokens.words, self.own_words)
            symbols = word_idx + (word_idx == len(self.own_words)) * _places(
                tokens.shapes, self.shapes
            )
            count_idx = _places(tokens.words, self.shipped_words)
            counts = np.append(self.shipped_counts, 0)[count_idx]
            is_rare = count_idx == len(self.shipped_words)
            rare_words = tokens.words[tokens.numbers[is_rare[tokens.numbers]]]
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "held_out": chunk["held_out"],
                    "symbols": binary_array(
                        symbols.astype("<u2")[tokens.numbers], tokens.lengths
                    ),
                    "known": tokens.summed(counts > 0),
                    "log_counts": tokens.summed(np.log10(counts + 1)),
                    "rare": list_array(rare_words, tokens.summed(is_rare)),
                }
            )


class Vocabulary:
    """Token counts over the rows of ``docs`` (doc_id, text, held_out) that are not held out.

    Each text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The
    most frequent words get dedicated symbols until they reach ``coverage`` of all word occurrences,
    subject to ``max_symbols``; ``covered`` is the coverage achieved. ``masses`` holds each symbol's
    total smoothed count.
    """

    def __init__(
        self,
        docs: DataFrame,
        coverage: float,
        max_symbols: int,
        shipped_words: int = MAX_BROADCAST_WORDS,
    ):
        self.counts = materialize_as_parquet(
            docs.select("text", "held_out")
            .mapInArrow(
                _count_partition_words, "word long, shape long, count long, seen long"
            )
            .groupBy("word")
            .agg(
                F.min("shape").alias("shape"),
                *(F.sum(c).alias(c) for c in ("count", "seen")),
            )
        )
        known_df = self.counts.where("count > 0").withColumn("mass", F.col("count") + 1)
        words_df = known_df.where("shape >= 0")
        frequent_df = (
            self.counts.where("seen > 1").orderBy(F.desc("seen")).limit(shipped_words)
        )
        shape_count = min(_SHAPE_SYMBOLS, max_symbols // 2)
        totals, top_words, broadcast_counts = run_concurrently(
            docs.sparkSession,
            known_df.selectExpr(
                "sum(count)", "count(*)", "sum(count) FILTER (WHERE shape < 0)"
            ).first,
            words_df.orderBy(F.desc("count"), "word")
            .limit(max_symbols - shape_count - 1)
            .toArrow,
            frequent_df.select("word", "count").toArrow,
        )
        self.tokens, self.size, doc_count = (total or 0 for total in totals)
        cum_coverage = sizes_to_offsets(top_words["count"].to_numpy()) / max(
            self.tokens - doc_count, 1
        )
        top_words = top_words[: np.searchsorted(cum_coverage, coverage)]
        self.covered = float(cum_coverage[len(top_words)])
        log.info(
            "%d words with symbols of their own cover %.3f of all",
            len(top_words),
            self.covered,
        )
        shapes = (
            words_df.join(
                F.broadcast(docs.sparkSession.createDataFrame(top_words)),
                "word",
                "anti",
            )
            .groupBy("shape")
            .agg(F.sum("mass").alias("mass"))
            .orderBy(F.desc("mass"), "shape")
            .limit(shape_count - 1)
            .toArrow()
        )

        shape_masses = shapes["mass"].to_numpy()
        word_masses = np.append(doc_count + 1, top_words["mass"].to_numpy())
        remaining_mass = max(
            self.tokens + self.size - word_masses.sum() - shape_masses.sum(), 0
        )
        self.masses = np.concatenate(
            [word_masses, shape_masses + 1, [remaining_mass + 1.0]]
        )
        self._symbols = _SymbolTable(
            pd.Index(np.append(_END_WORD, top_words["word"])),
            pd.Index(shapes["shape"].to_numpy()),
            pd.Index(broadcast_counts["word"].to_numpy()),
            broadcast_counts["count"].to_numpy(),
        )

    def encode(self, docs: DataFrame) -> DataFrame:
        """Encode ``docs`` as a materialized table with doc_id, held_out and 16-bit ``symbols``."""
        encoded_df = docs.mapInArrow(
            self._symbols.encode,
            """doc_id long, held_out boolean, symbols binary, known long, log_counts double,
               rare array<long>""",
        )
        return materialize_as_parquet(
            encoded_df.withColumn("row", F.monotonically_increasing_id())
        )

    def token_counts(self, encoded_df: DataFrame) -> DataFrame:
        """Return the ``known`` token count and the sum of log10(count + 1) for each ``row``."""
        rare_df = (
            encoded_df.select("row", F.explode("rare").alias("word"))
            .join(self.counts.where("count > 0"), "word")
            .selectExpr("row", "1L AS known", "log10(count + 1) AS log_counts")
        )
        return (
            encoded_df.select(rare_df.columns)
            .union(rare_df)
            .groupBy("row")
            .agg(F.sum("known").alias("known"), F.sum("log_counts").alias("log_counts"))
        )
