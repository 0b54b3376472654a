"""Tests that boosting on binned features matches Spark ML without its full-data training passes."""

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor

from shopspan.execution import ROWS_PER_TASK
from shopspan.models.boosting import BoostingParams, Classifier, Regressor

FEATURES = ["wide", "skewed", "few", "flat"]


def _make_session(spark, rows_per_task, num_partitions=4):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK, rows_per_task)
    session.conf.set("spark.sql.shuffle.partitions", num_partitions)
    return session


def _rows(session, count, num_partitions=4):
    features_df = session.range(0, count, numPartitions=num_partitions).selectExpr(
        "id",
        "hash(id) % 5000 AS wide",
        "exp(hash(id, 1) % 40 / 10) AS skewed",
        "pmod(hash(id, 2), 7) AS few",
        "1D AS flat",
    )
    amount_expr = "wide / 4000 + ln(skewed) / 3 + few % 3 + hash(id, 3) / 1e9"
    return features_df.selectExpr(
        "*", f"{amount_expr} AS amount", f"int({amount_expr} > 1.5) AS label"
    )


def _forbid_row_passes(monkeypatch):
    for estimator_cls in (GBTClassifier, GBTRegressor):
        monkeypatch.setattr(
            estimator_cls, "fit", lambda *_: pytest.fail("passed over every row")
        )


def _column(scored_df, name):
    return scored_df.select("id", name).toArrow().sort_by("id")[name].to_numpy()


def _assert_same_importances(model, reference_model):
    assert model.importances() == pytest.approx(reference_model.importances(), abs=1e-9)


def test_classifier_on_large_input_matches_spark_ml(spark, monkeypatch, tmp_path):
    df = _rows(_make_session(spark, 10**9), 120_000)
    params = BoostingParams(22, depth=3, learning_rate=0.1)
    reference_model = Classifier.fit(df, FEATURES, "label", params, 1.7)
    _forbid_row_passes(monkeypatch)
    Classifier.fit(_rows(spark, 120_000), FEATURES, "label", params, 1.7).save(
        str(tmp_path / "model")
    )
    model = Classifier.load(str(tmp_path / "model"))
    scores = [_column(m.score(df), "probability") for m in (model, reference_model)]
    assert np.allclose(*scores, rtol=0, atol=1e-10)
    _assert_same_importances(model, reference_model)


@pytest.mark.parametrize("count", [40, 25_000])
def test_binned_regressor_matches_spark_ml(spark, monkeypatch, count):
    df = _rows(_make_session(spark, 10**9), count)
    params = BoostingParams(4, depth=4, learning_rate=0.3)
    reference_model = Regressor.fit(df, FEATURES, "amount", params)
    _forbid_row_passes(monkeypatch)
    model = Regressor.fit(
        _rows(_make_session(spark, 20), count), FEATURES, "amount", params
    )
    scores = [_column(m.score(df, "guess"), "guess") for m in (model, reference_model)]
    assert np.allclose(*scores, rtol=0, atol=1e-10)


def test_binned_training_is_independent_of_partition_count(spark, monkeypatch):
    def fit_and_score(num_partitions):
        df = _rows(_make_session(spark, 20, num_partitions), 15_000, num_partitions)
        model = Classifier.fit(
            df, FEATURES, "label", BoostingParams(3, depth=3, learning_rate=0.3)
        )
        return _column(model.score(df), "probability")

    _forbid_row_passes(monkeypatch)
    assert np.array_equal(fit_and_score(2), fit_and_score(7))


def test_binned_model_is_constant_for_single_class_or_constant_feature(
    spark, monkeypatch
):
    _forbid_row_passes(monkeypatch)
    df = _rows(_make_session(spark, 1), 200)
    params = BoostingParams(2, depth=2, learning_rate=0.1)
    no_split_model = Classifier.fit(df, ["flat"], "label", params)
    assert no_split_model.importances() == {"flat": 0.0}
    single_class_model = Classifier.fit(
        df.filter("label = 1"), FEATURES, "label", params
    )
    assert np.ptp(_column(single_class_model.score(df), "probability")) < 1e-12


@pytest.mark.parametrize(
    ("column", "spoiled", "message"),
    [("few", "nullif(few, 3)", "null or NaN"), ("label", "label * 2", "0 or 1")],
)
def test_binned_training_rejects_null_features_and_non_binary_labels(
    spark, column, spoiled, message
):
    df = _rows(_make_session(spark, 20), 200)
    df = df.selectExpr(*df.drop(column).columns, f"{spoiled} AS {column}")
    with pytest.raises(Exception, match=message):
        Classifier.fit(
            df, FEATURES, "label", BoostingParams(2, depth=2, learning_rate=0.1)
        )
