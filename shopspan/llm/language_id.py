"""Two-stage language identification: predict the family, then the language within it.

Each stage uses one-vs-one voting among linear support vector machines (SVMs), so closely related
languages are separated by SVMs trained only on those languages. The SVMs are fitted in parallel,
one per task, on a bounded sample. Prediction requires no shuffle.

Voting always picks a class, so it cannot detect text in an unknown language. That is checked
separately, using the fraction of the text's n-grams that are common in a trained language.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from shopspan.execution import materialize
from shopspan.llm.batches import (
    iter_chunks,
    list_array,
    sizes_to_offsets,
    iter_text_slices,
)
from shopspan.llm.svm import (
    NUM_FEATURES,
    fit_svm,
    build_ngram_vectors,
    predict_one_vs_one,
)
from shopspan.llm.tables import limit_arrow_batch_size
from shopspan.sources.tables import create_small_df

UNDETERMINED = "und"
SAMPLE_PER_LANGUAGE = 1_000
SAMPLE_TEXTS = 64_000
MIN_COVERAGE = 0.5

# Groups of related languages by their ISO 639-1 codes. Any other language is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indic": ("bn", "hi", "mr", "ne"),
    "malayic": ("id", "ms"),
}

# A language's common n-grams are its most frequent ones, up to this cumulative frequency.
_COMMON_FEATURE_COVERAGE = 0.95
_CHUNK_LIMITS = {"max_bytes": 1 << 20, "max_rows": 256}


@dataclass(frozen=True)
class LanguageClassifier:
    """A fitted two-stage classifier. ``families`` lists the trained languages by family.
    ``machines[0]`` holds the SVM weights that select the family, and each later entry those that
    select a language within one family. ``usual`` is a mask of each language's common n-grams.
    """

    families: dict[str, list[str]]
    machines: list[np.ndarray]
    usual: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        vectors = build_ngram_vectors(texts)
        languages = np.full(len(texts), UNDETERMINED, object)
        families = languages.copy()
        scores = np.zeros(len(texts))
        if self.families:
            family_ids, family_margins = predict_one_vs_one(
                vectors, self.machines[0], len(self.families)
            )
            family_ids[~vectors.any(axis=1)] = -1
            for family_id, (family, members) in enumerate(self.families.items()):
                rows = np.flatnonzero(family_ids == family_id)
                lang_ids, lang_margins = predict_one_vs_one(
                    vectors[rows], self.machines[family_id + 1], len(members)
                )
                languages[rows], families[rows] = (
                    np.array(members, object)[lang_ids],
                    family,
                )
                scores[rows] = np.tanh(
                    2 * np.minimum(family_margins[rows], lang_margins).clip(min=0)
                )
        coverage = (
            (vectors**2 @ self.usual.T).max(axis=1, initial=0).clip(max=1).astype(float)
        )
        return pa.StructArray.from_arrays(
            [languages, families, scores, coverage],
            ["lang_pred", "family", "score", "coverage"],
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _uniform_hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 11) / 2**53


def _to_sparse_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches, **_CHUNK_LIMITS):
        vectors = build_ngram_vectors(chunk["text"])
        rows, columns = np.nonzero(vectors)
        sizes = np.bincount(rows, minlength=len(chunk))
        yield (
            chunk.drop_columns("text")
            .append_column("columns", list_array(columns.astype(np.int16), sizes))
            .append_column("values", list_array(vectors[rows, columns], sizes))
        )


def _fit_pairwise_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("draw", "ascending"), ("sign", "ascending")])
    weights = fit_svm(
        *(examples[name].to_numpy() for name in ("columns", "values", "sign"))
    )
    return pa.table(
        {"duel": examples["duel"][:1], "weights": list_array(weights, [NUM_FEATURES])}
    )


def _sample_per_language(
    labelled_docs: DataFrame, lang_stats: Sequence[Row], sample_size: int
) -> DataFrame:
    """Sample and vectorize 1 to ``sample_size`` texts per language. Prefiltering by hash keeps the
    sort small. The cutoff is never below a language's minimum hash, so no sample is empty.
    """
    fractions = [
        (lang, max(1.2 * sample_size / count, min_hash))
        for lang, count, min_hash in lang_stats
    ]
    fractions = create_small_df(
        labelled_docs.sparkSession, fractions, "lang string, share double"
    )
    return (
        labelled_docs.join(F.broadcast(fractions), "lang")
        .filter(_uniform_hash() <= F.col("share"))
        .select(
            "lang",
            _uniform_hash().alias("draw"),
            F.make_valid_utf8("text").alias("text"),
        )
        .mapInArrow(
            _to_sparse_vectors,
            "lang string, draw double, columns array<short>, values array<float>",
        )
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
        )
        .filter(F.col("rank") <= sample_size)
    )


def _find_common_features(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by("draw")
    columns, values = (
        np.concatenate(examples[name].to_numpy()) for name in ("columns", "values")
    )
    freqs = np.bincount(columns, values**2, NUM_FEATURES) / len(examples)
    sorted_freqs = np.sort(freqs)[::-1]
    min_freq = sorted_freqs[
        np.searchsorted(sorted_freqs.cumsum(), _COMMON_FEATURE_COVERAGE)
    ]
    return pa.table({"usual": [(freqs >= min_freq).tobytes()]})


def fit_language_classifier(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    sample_per_language: int = SAMPLE_PER_LANGUAGE,
    sample_texts: int = SAMPLE_TEXTS,
) -> LanguageClassifier:
    """Fit a classifier on the rows of ``docs`` with a non-null ``lang`` and a letter in ``text``.

    Every language is trained on a hash-based sample of at most ``sample_per_language`` texts. With
    many languages, the quota drops to an equal share of ``sample_texts``, but never below one text.
    The model takes 32 KiB for each pair of families and each pair of languages within a family.
    """
    labelled_docs = (
        docs.select("doc_id", "text", "lang")
        .filter("lang IS NOT NULL")
        .filter(_has_letter())
    )
    stats_df = labelled_docs.groupBy("lang").agg(
        F.count("*").alias("texts"), F.min(_uniform_hash())
    )
    lang_stats = sorted(stats_df.collect(), key=lambda row: (-row.texts, row.lang))
    family_by_lang = {
        lang: family for family, members in families.items() for lang in members
    }
    langs_by_family: dict[str, list[str]] = {}
    for lang, *_ in lang_stats:
        langs_by_family.setdefault(family_by_lang.get(lang, lang), []).append(lang)

    quota = min(sample_per_language, max(sample_texts // max(len(lang_stats), 1), 1))
    sample = materialize(_sample_per_language(labelled_docs, lang_stats, quota))
    common_features = (
        sample.groupBy("lang")
        .applyInArrow(_find_common_features, "usual binary")
        .collect()
    )
    common_features = np.frombuffer(
        b"".join(row.usual for row in common_features), bool
    ).reshape(-1, NUM_FEATURES)

    class_sets = [
        list(langs_by_family.values()),
        *([[lang] for lang in members] for members in langs_by_family.values()),
    ]
    class_pairs = [list(combinations(classes, 2)) for classes in class_sets]
    pair_labels = [
        (pair_id, lang, sign)
        for pair_id, pair in enumerate(pair for pairs in class_pairs for pair in pairs)
        for class_langs, sign in zip(pair, (1, -1))
        for lang in class_langs
    ]
    offsets = sizes_to_offsets([len(pairs) for pairs in class_pairs])
    svm_weights = np.zeros((offsets[-1], NUM_FEATURES), np.float32)
    if pair_labels:
        pair_labels = create_small_df(
            docs.sparkSession, pair_labels, "duel int, lang string, sign int"
        )
        fitted_svms = (
            sample.join(F.broadcast(pair_labels), "lang")
            .groupBy("duel")
            .applyInArrow(_fit_pairwise_svm, "duel int, weights array<float>")
            .toArrow()
        )
        for pair_id, weights in zip(
            fitted_svms["duel"].to_numpy(), fitted_svms["weights"].to_numpy()
        ):
            svm_weights[pair_id] = weights
    return LanguageClassifier(
        langs_by_family, np.split(svm_weights, offsets[1:-1]), common_features
    )


def _predict_language(model: LanguageClassifier) -> Column:
    @F.arrow_udf("lang_pred string, family string, score double, coverage double")
    def predict(texts: pa.Array) -> pa.Array:
        predictions = [
            model.identify(texts[rows])
            for rows in iter_text_slices(texts, **_CHUNK_LIMITS)
        ]
        return pa.concat_arrays(predictions)

    text = F.when(_has_letter(), F.make_valid_utf8("text")).otherwise("")
    return predict.asNondeterministic()(text)


def identify_languages(docs: DataFrame, model: LanguageClassifier) -> DataFrame:
    """Return doc_id, lang_pred, family, score and coverage for each row of ``docs``.

    ``score`` increases with the smallest pairwise margin of the predicted family and language; 0
    means the text is ambiguous between two classes. Ties go to the more frequent language.
    ``coverage`` is the largest fraction of the text's n-grams that are common in a single language.
    Both range from 0 to 1. Predictions depend only on the text.

    Null texts and texts without letters are labelled 'und' with score 0, as are all texts if the
    model is empty. Texts are never truncated. Duplicate rows and rows with a null or duplicate id
    are processed independently. Empty input returns no rows. Other columns are ignored.
    """
    predictions = limit_arrow_batch_size(docs).select(
        "doc_id", _predict_language(model).alias("found")
    )
    return predictions.select("doc_id", "found.*")


def filter_identified(
    docs: DataFrame, model: LanguageClassifier, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Keep rows that reach ``min_coverage`` in a trained language, preserving all columns.

    Texts that are only ambiguous between trained languages are kept, so noisy labels do not cause
    documents to be dropped. An empty model only filters out texts without letters.
    """
    if not model.families:
        return docs.filter(_has_letter())
    return limit_arrow_batch_size(docs).filter(
        _predict_language(model)["coverage"] >= min_coverage
    )
