"""Test language identification on synthetic languages, two of which are closely related."""

import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopspan.llm import svm
from shopspan.llm.language_id import (
    fit_language_classifier,
    identify_languages,
    filter_identified,
)
from shopspan.llm.queries import language_predictions
from shopspan.llm.svm import (
    NUM_FEATURES,
    fit_svm,
    build_ngram_vectors,
    predict_one_vs_one,
)
from shopspan.llm.tables import read_documents
from tests.llm.support import (
    BLANK_TEXTS,
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_sample_column,
    words,
)

SYLLABLES = {
    "north": ("sk", "ar", "tor", "vin", "ge", "ø"),
    "nørth": ("sk", "ar", "tor", "vin", "ge", "ö"),
    "south": ("la", "mi", "cio", "que", "do"),
    "east": ("가", "나", "다", "람"),
}
FAMILIES = {"northern": ("north", "nørth")}


def _make_corpus(spark, seeds):
    langs = [list(SYLLABLES)[seed % 4] for seed in seeds]
    texts = [prose(seed, 30, SYLLABLES[lang]) for seed, lang in zip(seeds, langs)]
    return documents(spark, texts, langs=langs)


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_classifier(
        _make_corpus(spark, range(400)), FAMILIES, sample_per_language=50
    )


def test_ngram_vectors_ignore_case_non_letters_and_adjacent_texts():
    vectors = build_ngram_vectors(pa.array(["Éa bc", "", "éA!! 12 BC", "other"]))
    assert (vectors[0] == vectors[2]).all() and not vectors[1].any()
    assert np.linalg.norm(vectors[0]) == pytest.approx(1)


def _reference_feature_vector(text):
    letters = re.sub(rb"[^a-z\x80-\xff]+", b" ", f" {text.lower()} ".encode())
    counts = Counter()
    for start in range(len(letters) - 2):
        for size in (2, 3):
            counts[
                int.from_bytes(letters[start : start + size]) * 0x9E3779B1 % 2**32 >> 19
            ] += 1
    return np.sqrt(
        [counts[feature] / max(counts.total(), 1) for feature in range(NUM_FEATURES)]
    )


def _reference_predict_language(vector, svm_weights, labels):
    margins = {label: [np.inf] for label in labels}
    for (positive, negative), weights in zip(
        combinations(labels, 2), svm_weights, strict=True
    ):
        margins[positive].append(weights @ vector)
        margins[negative].append(-weights @ vector)
    return max(
        labels,
        key=lambda label: (sum(m > 0 for m in margins[label]), min(margins[label])),
    )


@pytest.mark.parametrize("piece_bytes", [1, 7, 10**6])
def test_ngram_vectors_match_reference_for_any_chunk_size(monkeypatch, piece_bytes):
    monkeypatch.setattr(svm, "_PIECE_BYTES", piece_bytes)
    texts = ["", "a", " 1 ", "Éa   bc,,, 가나다 d ", "", prose(0, 20)]
    assert np.allclose(
        build_ngram_vectors(pa.array(texts)),
        list(map(_reference_feature_vector, texts)),
    )


def test_predictions_match_reference_one_vs_one_voting(spark, model):
    texts = [prose(seed, 3, sum(SYLLABLES.values(), ())) for seed in range(100)]
    for text, actual in zip(
        texts, collect_sorted_by_id(identify_languages(documents(spark, texts), model))
    ):
        vector = _reference_feature_vector(text)
        families = list(model.families)
        family = _reference_predict_language(vector, model.machines[0], families)
        language_weights = model.machines[families.index(family) + 1]
        assert actual[1:3] == (
            _reference_predict_language(
                vector, language_weights, model.families[family]
            ),
            family,
        )


@pytest.mark.parametrize("noise", ["en-US", "nl"])
def test_language_filter_is_robust_to_label_noise(spark, data_dir, noise):
    docs = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    english_df = docs.filter("lang = 'en'")
    foreign_df = documents(spark, ["Жили были щуки и ужи"], [-1])
    noisy_df = docs.withColumn(
        "lang", F.expr(f"if(lang = 'en' AND doc_id % 99 = 0, '{noise}', lang)")
    )
    identified = filter_identified(
        english_df.union(foreign_df[docs.columns]), fit_language_classifier(noisy_df)
    )
    identified = [row.doc_id for row in identified.select("doc_id").collect()]
    assert len(identified) >= 0.995 * english_df.count() and -1 not in identified


def test_svm_maximizes_margin():
    points = np.array(
        [[0.6, 0.8], [-0.6, 0.8], [0.0, 1.0], [0.0, -1.0], [0.6, -0.8], [-0.6, -0.8]]
    )
    weights = fit_svm([np.arange(2)] * 6, list(points), np.repeat([1, -1], 3))
    assert weights[:2] == pytest.approx([0, 1.25], abs=0.06)


def test_vote_tie_is_broken_by_largest_minimum_margin():
    predictions, margins = predict_one_vs_one(
        np.ones((1, 1)), np.array([[1.0], [-2.0], [3.0]]), classes=3
    )
    assert (predictions.tolist(), margins.tolist()) == ([1], [-1.0])


def test_distinguishes_similar_languages_within_family(spark, model):
    assert model.families == {
        "east": ["east"],
        "northern": ["north", "nørth"],
        "south": ["south"],
    }
    held_out_df = _make_corpus(spark, range(400, 600))
    for actual, expected in zip(
        collect_sorted_by_id(identify_languages(held_out_df, model)),
        collect_sorted_by_id(held_out_df),
        strict=True,
    ):
        assert (
            actual.lang_pred == expected.lang
            and expected.lang in model.families[actual.family]
        )
        assert 0.2 < actual.score <= 1


def test_partitions_and_unlabelled_rows_do_not_change_the_model(spark, model):
    invalid_df = documents(
        spark, ["unlabelled", "123", None], langs=[None, "digits", "nothing"]
    )
    docs = _make_corpus(spark, range(400)).union(invalid_df).repartition(3)
    retrained_model = fit_language_classifier(docs, FAMILIES, sample_per_language=50)
    assert np.array_equal(
        np.concatenate(retrained_model.machines), np.concatenate(model.machines)
    )


def test_edge_case_rows(spark, model):
    mostly_south = (
        f"{prose(0, 2_000, SYLLABLES['east'])} {prose(0, 200_000, SYLLABLES['south'])}"
    )
    texts = [*EDGE_CASE_TEXTS, "12 + 3 🍜", mostly_south, *["가나 다람"] * 3]
    rows = collect_sorted_by_id(
        identify_languages(documents(spark, texts, [*range(9), 9, 9, None]), model)
    )
    assert {row[1:] for row in [*rows[: len(BLANK_TEXTS)], rows[7]]} == {
        ("und", "und", 0, 0)
    }
    assert all(row.lang_pred in SYLLABLES and 0 <= row.score <= 1 for row in rows[3:7])
    assert [row.lang_pred for row in rows[8:]] == ["south", "east", "east", "east"]


def test_texts_in_unknown_languages_are_filtered_out(spark, model):
    docs = documents(
        spark, [prose(0, 30, SYLLABLES["south"]), "Жили были щуки и ужи", "42", None]
    )
    assert filter_identified(docs, model).collect() == collect_sorted_by_id(docs)[:1]


def test_rarest_of_many_languages_is_predicted_and_retained(spark):
    syllables = {
        f"common{n}": words(n, 6, "abcdefghijklmnopqrstuvwxyz") for n in range(69)
    }
    langs = [*list(syllables) * 4, *["rare"] * 3]
    syllables["rare"] = ("жи", "ли", "бы", "щу")
    texts = [prose(seed, 30, syllables[lang]) for seed, lang in enumerate(langs)]
    model = fit_language_classifier(documents(spark, texts, langs=langs))
    held_out_df = documents(
        spark, [prose(-1, 30, lang_syllables) for lang_syllables in syllables.values()]
    ).coalesce(1)
    assert [
        row.lang_pred
        for row in collect_sorted_by_id(identify_languages(held_out_df, model))
    ] == list(syllables)
    assert collect_sorted_by_id(
        filter_identified(held_out_df, model)
    ) == collect_sorted_by_id(held_out_df)


@pytest.mark.parametrize(("sample_texts", "quota"), [(40, 10), (3, 1)])
def test_stratified_sample_includes_every_language(spark, sample_texts, quota):
    docs = _make_corpus(spark, range(400))
    total_budget_model = fit_language_classifier(
        docs, FAMILIES, sample_texts=sample_texts
    )
    fixed_quota_model = fit_language_classifier(
        docs, FAMILIES, sample_per_language=quota
    )
    svm_weights = np.concatenate(total_budget_model.machines)
    assert np.array_equal(svm_weights, np.concatenate(fixed_quota_model.machines))
    assert (svm_weights.min(axis=1) < 0).all() and (svm_weights.max(axis=1) > 0).all()


@pytest.mark.parametrize(
    ("lang", "expected"), [(None, ("und", 0.0)), ("only", ("only", 1.0))]
)
def test_fewer_than_two_languages(spark, lang, expected):
    docs = documents(spark, ["Some text", ""], langs=[lang, lang])
    model = fit_language_classifier(docs)
    actual = collect_sorted_by_id(identify_languages(docs, model))
    assert [(row.lang_pred, row.score) for row in actual] == [expected, ("und", 0.0)]
    assert filter_identified(docs, model).collect() == collect_sorted_by_id(docs)[:1]


def test_empty_input(spark):
    docs = documents(spark, [])
    assert identify_languages(docs, fit_language_classifier(docs)).isEmpty()


def test_query_is_accurate_on_held_out_documents(spark, data_dir):
    rows = collect_sorted_by_id(language_predictions(spark, data_dir))
    langs = read_sample_column(data_dir, "documents", "lang")
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == lang for row, lang in zip(rows, langs) if row.held_out]
        )
        > 0.97
    )
