"""Score documents with a recurrent language model trained on the corpus itself.

Training is data-parallel and runs for one epoch. Documents are hash-partitioned into phases and
shards. In each phase, every shard trains its own copy of the network, and Spark averages the
weights. The phase and shard counts grow with the token count and depend on nothing else, so the
model is independent of the cluster and the input partitioning.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopspan.llm import gru
from shopspan.llm.adam import Weights
from shopspan.llm.batches import sizes_to_offsets, get_text_buffers, iter_text_slices
from shopspan.llm.tables import (
    select_id_and_text,
    limit_arrow_batch_size,
    materialize_as_parquet,
)
from shopspan.llm.vocabulary import MAX_BROADCAST_WORDS, Vocabulary
from shopspan.settings import SEED

_WEIGHTS_PER_ROW = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Network and training hyperparameters.

    The words that account for ``coverage`` of the training tokens are predicted individually,
    capped by ``symbols`` (4 to 65,536). ``classes`` defaults to the square root of the number of
    symbols. ``phases`` is a minimum; n shards in total are split into 2 * cbrt(n) phases.
    """

    hidden: int = 16
    coverage: float = 0.65
    symbols: int = 1 << 16
    classes: int | None = None
    phases: int = 4
    shard_tokens: int = 1_000_000
    learning_rate: float = 0.03
    shipped_words: int = MAX_BROADCAST_WORDS


def _unpack_symbols(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = get_text_buffers(packed)
    return data.view("<u2"), np.diff(offsets) // 2


@dataclass(frozen=True)
class Network:
    weights: Weights
    classes: gru.Classes


def _train_and_average(
    shards: DataFrame, network: Network, learning_rates: tuple[float, float]
) -> Network:
    """Train a copy of ``network`` on each shard and average the resulting weights."""

    def train_shard(shard: pa.Table) -> pa.Table:
        symbols, _ = _unpack_symbols(shard.sort_by("place")["symbols"].combine_chunks())
        trained_weights = gru.train(
            network.weights, network.classes, symbols, learning_rates
        )
        flat_weights = np.concatenate(
            [values.ravel() for values in trained_weights.values()]
        )
        chunks = np.array_split(
            flat_weights, math.ceil(len(flat_weights) / _WEIGHTS_PER_ROW)
        )
        return pa.table({"piece": np.arange(len(chunks)), "values": chunks})

    mean_expr = vector_to_array(
        Summarizer.mean(array_to_vector(F.col("values"))), "float32"
    )
    weight_chunks = shards.groupBy("shard").applyInArrow(
        train_shard, "piece long, values array<float>"
    )
    means = (
        weight_chunks.groupBy("piece")
        .agg(mean_expr.alias("values"))
        .toArrow()
        .sort_by("piece")
    )
    if not len(means):
        return network
    end_offsets = sizes_to_offsets(
        [values.size for values in network.weights.values()]
    )[1:]
    updates = zip(
        network.weights.items(),
        np.split(np.concatenate(means["values"].to_numpy()), end_offsets),
    )
    return Network(
        {name: new.reshape(old.shape) for (name, old), new in updates}, network.classes
    )


def train_network(
    encoded_docs: DataFrame, vocabulary: Vocabulary, config: TrainingConfig
) -> Network:
    """Train for one epoch on the rows that are not held out, with a decaying learning rate."""
    num_classes = config.classes or math.isqrt(len(vocabulary.masses))
    classes = gru.Classes.by_frequency(vocabulary.masses, num_classes)
    weights = gru.init_weights(vocabulary.masses, classes, config.hidden, SEED)
    network = Network(weights, classes)
    total_shards = vocabulary.tokens / config.shard_tokens
    num_phases = max(config.phases, round(2 * math.cbrt(total_shards)))
    shards_per_phase = math.ceil(total_shards / num_phases) or 1
    train_df = encoded_docs.filter("NOT held_out").select(
        "symbols",
        F.pmod(F.hash("doc_id"), F.lit(num_phases)).alias("phase"),
        F.xxhash64("doc_id", "symbols").alias("place"),
    )
    train_df = train_df.withColumn(
        "shard", F.pmod("place", F.lit(shards_per_phase)).cast("int")
    )
    train_df = materialize_as_parquet(train_df.hint("rebalance", "phase"), "phase")
    learning_rates = np.linspace(
        config.learning_rate, config.learning_rate / 10, num_phases + 1
    )
    for phase in range(num_phases):
        # Force one task per shard: shards are small in bytes, so Spark would over-coalesce them.
        shards = train_df.filter(F.col("phase") == phase).repartitionById(
            shards_per_phase, "shard"
        )
        network = _train_and_average(
            shards, network, (learning_rates[phase], learning_rates[phase + 1])
        )
    return network


def score_encoded(
    encoded_docs: DataFrame, vocabulary: Vocabulary, network: Network
) -> DataFrame:
    """Score documents already encoded with ``vocabulary``; see ``score_documents``."""
    log_masses = np.log10(vocabulary.masses)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in iter_text_slices(batch["symbols"], 8 << 20):
                symbols, lengths = _unpack_symbols(batch["symbols"][rows])
                log_probs = gru.log10_likelihoods(
                    network.weights, network.classes, symbols, lengths
                )
                log_probs -= np.add.reduceat(
                    log_masses[symbols], sizes_to_offsets(lengths)[:-1]
                )
                output_batch = (
                    batch[rows]
                    .drop_columns("symbols")
                    .append_column("n_tokens", lengths)
                )
                yield output_batch.append_column("log_per_part", log_probs)

    scored_docs = encoded_docs.select(
        "row", "doc_id", "held_out", "symbols"
    ).mapInArrow(
        score_batches,
        "row long, doc_id long, held_out boolean, n_tokens long, log_per_part double",
    )
    log_normalizer = math.log10(vocabulary.tokens + vocabulary.size + 1)
    return scored_docs.join(vocabulary.token_counts(encoded_docs), "row").select(
        "doc_id",
        "held_out",
        "n_tokens",
        F.col("known").alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") - F.col("n_tokens") * log_normalizer).alias("base_score"),
        (F.col("log_counts") + F.col("log_per_part")).alias("score"),
    )


def score_documents(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Train on the rows of ``docs`` where ``held_out`` is false or null, then score all rows.

    Returns doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens, and two
    log10 probabilities of the full text: ``base_score`` from a unigram model with add-one
    smoothing, and ``score`` from the network, which carries its hidden state across the whole text.

    A null or empty text consists of just the end token. Texts are never truncated. Every row is
    counted and scored independently, including duplicate rows and rows with a null or duplicate id.
    Without training data, all tokens are unknown. Empty input returns no rows. Other columns are
    ignored.
    """
    if not 4 <= config.symbols <= 1 << 16:
        raise ValueError("there must be 4 to 65,536 symbols")
    docs = select_id_and_text(
        limit_arrow_batch_size(docs), held_out.eqNullSafe(True).alias("held_out")
    )
    vocabulary = Vocabulary(docs, config.coverage, config.symbols, config.shipped_words)
    encoded_docs = vocabulary.encode(docs)
    return score_encoded(
        encoded_docs, vocabulary, train_network(encoded_docs, vocabulary, config)
    )
