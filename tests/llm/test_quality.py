"""Test the line CRF against brute-force enumeration and check its held-out accuracy."""

import math
import re
import tracemalloc
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from shopspan.llm.crf import LineCRF, marginals
from shopspan.llm.line_features import line_features
from shopspan.llm.quality import fit_quality_model, score_quality
from shopspan.llm.queries import quality_scores
from shopspan.sources.tables import create_small_df
from tests.llm.support import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_column,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def _enumerate_labellings(scores, coupling):
    """Return a document's possible labellings, their neighbour agreement counts and weights."""
    labellings = np.array(list(product((0, 1), repeat=len(scores))))
    agreements = (np.diff(labellings) == 0).sum(axis=1)
    return labellings, agreements, np.exp(labellings @ scores + coupling * agreements)


def _make_junk_text(seed, count):
    return " ".join(f"{word.upper()}!!" for word in words(seed, count))


def _reference_line_features(text):
    """Yield the features of each non-blank line using a naive word-by-word implementation."""
    seen = set()

    def check_and_mark_seen(*key):
        already_seen = key in seen
        seen.add(key)
        return already_seen

    for line_no, line in enumerate(
        filter(None, map(bytes.strip, text.encode().split(b"\n")))
    ):
        char_classes = (rb"[a-z\x80-\xff]", rb"[A-Z]", rb"[0-9]", rb"[ \t]", rb"[.,]")
        counts, line_words = [
            len(re.findall(pattern, line)) for pattern in char_classes
        ], line.lower().split()
        word_flags = [
            (len(word) == 1, len(word) <= 3, len(word) > 20, word == prev_word)
            + (
                check_and_mark_seen("word", word),
                check_and_mark_seen("pair", prev_word, word),
                check_and_mark_seen(line_no, word),
            )
            for prev_word, word in zip([None, *line_words], line_words)
        ]
        yield [
            *np.sqrt(np.divide([*counts, len(line) - sum(counts)], len(line))),
            *(math.log(len(line)), math.log(len(line_words))),
            *(
                line[:1].isupper(),
                line[-1] in b'.!?"',
                check_and_mark_seen("line", line),
            ),
            *np.mean(word_flags, axis=0),
        ]


@pytest.fixture(scope="module")
def training(spark):
    """Return synthetic documents with short headings, and their labels: 1 for prose, 0 for junk."""
    bodies = (
        [(_make_junk_text, prose)[n % 2]((n, i), 30) for i in range(n % 5 + 1)]
        for n in range(200)
    )
    texts = ["\n".join([prose(n, 3), *lines]) for n, lines in enumerate(bodies)]
    return documents(spark, texts), [(n, n % 2) for n in range(200)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_quality_model(
        training[0], create_small_df(spark, training[1], LABELS_SCHEMA)
    )


@pytest.mark.parametrize("coupling", [-1.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    lengths = np.array([3, 0, 1, 6, 2, 0])
    scores = np.random.default_rng(0).normal(0, 2, lengths.sum())
    expected, expected_agreements = [], 0
    for doc_scores in filter(len, np.split(scores, np.cumsum(lengths))):
        labellings, agreements, weights = _enumerate_labellings(doc_scores, coupling)
        expected += list(weights @ labellings / weights.sum())
        expected_agreements += weights @ agreements / weights.sum()
    probabilities, agreements = marginals(scores, lengths, coupling)
    assert probabilities == pytest.approx(expected) and agreements == pytest.approx(
        expected_agreements
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    lengths = np.array([5])
    labels = np.array([1, 0, -1, -1, 0])
    features = rng.normal(size=(5, 2))
    model = LineCRF(np.zeros(2), np.ones(2), rng.normal(size=9), np.array(0.7))

    def loss():
        scores = model.inputs(features, lengths) @ model.weights
        labellings, _, weights = _enumerate_labellings(scores, model.coupling)
        return -np.log(
            weights[((2 * labellings - 1) * labels >= 0).all(axis=1)].sum()
            / weights.sum()
        )

    for name, gradient in model.gradients(features, lengths, labels).items():
        values = getattr(model, name)
        for index in np.ndindex(values.shape):
            base_loss = loss()
            values[index] += 1e-6
            assert gradient[index] == pytest.approx(
                (loss() - base_loss) / 1e-6, abs=1e-4
            )
            values[index] -= 1e-6


def test_neighbour_features_do_not_cross_document_boundaries():
    model = LineCRF(np.zeros(1), np.ones(1), np.zeros(6), np.zeros(()))
    inputs = model.inputs(np.array([[5.0], [6.0], [7.0]]), np.array([2, 1]))
    assert inputs.tolist() == [
        [5, 1, 0, 0, 6, 1],
        [6, 1, 5, 1, 0, 0],
        [7, 1, 0, 0, 0, 0],
    ]


def test_scores_equal_weighted_sum_of_inputs(monkeypatch):
    monkeypatch.setattr("shopspan.llm.crf._LINES_AT_ONCE", 2)
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 1, 5])
    features = rng.normal(size=(9, 2))
    model = LineCRF(
        rng.normal(size=2), rng.uniform(1, 2, 2), rng.normal(size=9), np.zeros(())
    )
    expected = model.inputs(features, lengths) @ model.weights
    assert model.scores(features, lengths) == pytest.approx(expected)


@pytest.mark.parametrize("piece_bytes", [3, 50, 1 << 21])
def test_features_match_reference_for_any_chunk_size(monkeypatch, piece_bytes):
    monkeypatch.setattr("shopspan.llm.line_features._PIECE_BYTES", piece_bytes)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        prose(0, 400),
        "No  no NO,\t \x0c  7 no\r\n\nno no\n no no ",
    ]
    texts += ["\n".join(prose(n % 7, n % 5 + 1) for n in range(60))] * 2
    expected = [line for text in texts for line in _reference_line_features(text)]
    assert line_features(pa.array(texts))[0] == pytest.approx(np.array(expected))


@pytest.mark.parametrize("between", [" ", "\n"])
def test_peak_memory_is_bounded_relative_to_text_size(monkeypatch, between):
    monkeypatch.setattr("shopspan.llm.line_features._PIECE_BYTES", 1 << 16)
    text = between.join([prose(n, 20) for n in range(2_000)] * 20)
    tracemalloc.start()
    line_features(pa.array([text]))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 3 * len(text)


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        *(prose(n, 30) for n in range(9)),
        *(_make_junk_text(n, 25) for n in range(4)),
    ]
    (row,) = score_quality(documents(spark, ["\n\n".join(lines)]), model).collect()
    assert min(row.line_scores[:8]) > 0.9 and max(row.line_scores[10:]) < 0.1
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_scores_edge_case_documents(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "\n".join(prose(n, 12) for n in range(20_000)),
        *[_make_junk_text(0, 40)] * 3,
    ]
    rows = collect_sorted_by_id(
        score_quality(documents(spark, texts, [*range(8), 8, 8, None]), model)
    )
    assert [row[1:] for row in rows[: len(BLANK_TEXTS)]] == [(0.0, [])] * len(
        BLANK_TEXTS
    )
    assert (
        all(0 <= row.score <= 1 for row in rows) and len(rows[7].line_scores) == 20_000
    )
    assert [row.score for row in rows[8:]] == pytest.approx([rows[8].score] * 3)
    assert rows[8].score < 0.5


def test_model_is_unaffected_by_dirty_labels_and_partitioning(spark, training, model):
    docs, labels = training
    dirty_labels = [*labels, *labels, (0, 1), (1, None), (3, 7), (999, 0), (None, 0)]
    refit_model = fit_quality_model(
        docs.repartition(3), create_small_df(spark, dirty_labels, LABELS_SCHEMA)
    )
    assert refit_model.weights == pytest.approx(model.weights)


def test_model_trains_when_all_documents_are_long(spark):
    # Synthetic junk is labelled 0 and prose is labelled 1.
    texts = [
        "\n".join((_make_junk_text, prose)[n % 2]((n, i), 12) for i in range(150))
        for n in range(6)
    ]
    labels = create_small_df(spark, [(n, n % 2) for n in range(6)], LABELS_SCHEMA)
    model = fit_quality_model(documents(spark, texts), labels)
    junk_row, prose_row = collect_sorted_by_id(
        score_quality(documents(spark, [_make_junk_text(9, 12), prose(9, 12)]), model)
    )
    assert junk_row.score < 0.3 and prose_row.score > 0.7


@pytest.mark.parametrize(
    ("sample_documents", "good", "bad"), [(20, 255, 1_000), (3, 152, 147)]
)
def test_training_sample_is_limited_only_by_total_line_count(
    spark, monkeypatch, sample_documents, good, bad
):
    monkeypatch.setattr("shopspan.llm.quality.fit_crf", lambda *sample: sample)
    docs = documents(
        spark, ["Short.\n \n" * 5, "Longer.\r\n" * 250, "LONGEST\n" * 1_000]
    )
    labels = create_small_df(spark, [(0, 1), (1, 1), (2, 0)], LABELS_SCHEMA)
    features, chain_lengths, line_labels = fit_quality_model(
        docs, labels, sample_documents
    )
    assert ((line_labels == 1).sum(), (line_labels == -1).sum()) == (good, bad)
    assert (
        len(features) == chain_lengths.sum() == good + bad
        and chain_lengths.max() <= 100
    )


def test_empty_tables(spark, model):
    docs = documents(spark, ["Some text."])
    untrained_model = fit_quality_model(docs, create_small_df(spark, [], LABELS_SCHEMA))
    assert score_quality(docs, untrained_model).first().score == 0.5
    assert score_quality(documents(spark, []), model).isEmpty()


def test_query_is_accurate_on_held_out_labels(spark, data_dir):
    labels = dict(
        zip(
            *(
                read_sample_column(data_dir, "labels", name)
                for name in ("doc_id", "quality")
            )
        )
    )
    rows = quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert all(row.predicted == (row.score >= 0.5) for row in rows)
    for label in (0, 1):
        held_out_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) > 0.9
