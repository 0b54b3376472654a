"""Test the language model's gradients, probabilities, token counts and held-out performance."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopspan.llm import gru
from shopspan.llm.language_model import TrainingConfig, score_documents
from shopspan.llm.queries import language_model_scores
from shopspan.llm.vocabulary import Vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_column,
)

SMALL_SETTINGS = TrainingConfig(
    hidden=8, classes=4, symbols=32, phases=2, shard_tokens=4_000, shipped_words=20
)
CLASSES = gru.Classes(
    ranks=np.array([2, 0, 5, 1, 4, 3], np.uint16), bounds=np.array([0, 1, 3, 6])
)


@pytest.fixture
def weights():
    rng = np.random.default_rng(0)
    initial_weights = gru.init_weights(np.ones(6), CLASSES, 4, seed=0)
    return {
        name: rng.normal(0, 0.7, values.shape)
        for name, values in initial_weights.items()
    }


def _reference_log_probability(weights, document):
    """Compute a document's natural log probability using the standard GRU equations."""
    state, previous, total = np.zeros(4), gru.END_SYMBOL, 0.0
    for symbol in document:
        input_proj = weights["input"][:, previous]
        hidden_proj = state @ weights["recurrent"]
        update, reset = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        rank = CLASSES.ranks[symbol]
        class_id = [0, 1, 1, 2, 2, 2][rank]
        class_scores, member_scores = (
            np.exp(weights[name] @ [*state, 1]) for name in ("class", "member")
        )
        in_class_scores = member_scores[slice(*CLASSES.bounds[class_id : class_id + 2])]
        total += math.log(
            class_scores[class_id]
            / class_scores.sum()
            * member_scores[rank]
            / in_class_scores.sum()
        )
        previous = symbol
    return total


def _assert_counts(rows, texts):
    tokenized_docs = [[*(text or "").encode().lower().split(), None] for text in texts]
    counts = Counter(
        token
        for row, tokens in zip(rows, tokenized_docs)
        if not row.held_out
        for token in tokens
    )
    total = counts.total()
    for row, tokens in zip(rows, tokenized_docs, strict=True):
        assert row[2:5] == (
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        unigram_score = sum(
            math.log10((counts[token] + 1) / (total + len(counts) + 1))
            for token in tokens
        )
        assert row.base_score == pytest.approx(unigram_score, rel=1e-9, abs=1e-9)
        assert -math.inf < row.score <= 0


def test_hidden_state_propagates_through_documents_of_any_length(weights):
    rng = random.Random(0)
    texts = [
        [*rng.choices(range(1, 6), k=count), gru.END_SYMBOL]
        for count in (3, 0, 9_000, 40, 3)
    ]
    symbols = np.concatenate(texts).astype(np.uint16)
    lengths = np.array(list(map(len, texts)))
    expected = [
        _reference_log_probability(weights, text) / math.log(10) for text in texts
    ]
    assert gru.log10_likelihoods(weights, CLASSES, symbols, lengths) == pytest.approx(
        expected
    )


def test_gradients_match_finite_differences(weights):
    batch = [[[3, 5, 0], [2, 2]], [[1, 4, 4, 1, 0]]]
    targets = np.array([sum(sequence, []) for sequence in batch], np.uint16).T
    previous = np.vstack([[gru.END_SYMBOL] * 2, targets[:-1]])
    gradients, _ = gru.window_gradients(
        weights, CLASSES, np.zeros((2, 4)), previous, targets
    )

    def compute_loss():
        return -sum(
            _reference_log_probability(weights, document)
            for sequence in batch
            for document in sequence
        )

    for name, values in weights.items():
        for index in np.ndindex(values.shape):
            base_loss = compute_loss()
            values[index] += 1e-6
            assert gradients[name][index] == pytest.approx(
                (compute_loss() - base_loss) / 1e-6, abs=1e-4
            )
            values[index] -= 1e-6


def test_counts_include_rare_words_and_edge_case_rows(spark):
    texts = [
        *(prose(n, 40) for n in range(30)),
        "y" * 40 + " " + "y" * 41,
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = collect_sorted_by_id(
        score_documents(
            documents(spark, texts), F.expr("doc_id % 4 = 0"), SMALL_SETTINGS
        )
    )
    _assert_counts(rows, texts)


@pytest.mark.parametrize(
    ("coverage", "symbols", "covered"), [(0.75, 99, 0.8), (1, 4, 0.5)]
)
def test_vocabulary_meets_coverage_target_up_to_symbol_limit(
    spark, coverage, symbols, covered
):
    docs = documents(spark, ["a a a a a b b b c d"]).withColumn(
        "held_out", F.lit(False)
    )
    assert Vocabulary(docs, coverage, symbols).covered == covered


def test_learns_word_order_independently_of_partitioning_and_held_out_texts(spark):
    rng = random.Random(0)
    cycle = "one two three four five six".split()
    texts = [" ".join((cycle * 11)[n % 6 :][:60]) for n in range(300)]

    def compute_scores(held_out_text, num_partitions):
        docs = documents(spark, [*texts, held_out_text]).repartition(num_partitions)
        return collect_sorted_by_id(
            score_documents(docs, F.expr("doc_id >= 299"), SMALL_SETTINGS)
        )

    *rows, shuffled = compute_scores(" ".join(rng.sample(cycle * 10, 60)), 1)
    assert rows[-1].base_score == pytest.approx(shuffled.base_score)
    assert (
        rows[-1].score > rows[-1].base_score / 4
        and shuffled.score < shuffled.base_score
    )
    repartitioned_rows = compute_scores("something else", 5)[:-1]
    assert [row.score for row in repartitioned_rows] == pytest.approx(
        [row.score for row in rows], rel=1e-4
    )


def test_counts_include_duplicate_rows_and_null_ids(spark):
    docs = documents(spark, ["a b", "a b", "b c"], [1, 1, None])
    rows = collect_sorted_by_id(
        score_documents(
            docs, F.expr("doc_id = 0"), replace(SMALL_SETTINGS, shipped_words=1)
        )
    )
    _assert_counts(rows, ["a b", "a b", "b c"])
    assert rows[0] == rows[1] and not rows[2].held_out


@pytest.mark.parametrize("texts", [[], [None], ["all of it", "is held out"]])
def test_empty_training_set(spark, texts):
    _assert_counts(
        collect_sorted_by_id(
            score_documents(documents(spark, texts), F.lit(True), SMALL_SETTINGS)
        ),
        texts,
    )


def test_gru_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    rows = collect_sorted_by_id(language_model_scores(spark, data_dir))
    _assert_counts(rows, read_sample_column(data_dir, "documents", "text"))
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 7 == 2) for row in rows
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
