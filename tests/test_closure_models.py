"""Tests for the boosted-tree jobs: train/test splits, metric consistency and held-out accuracy."""

import math
from datetime import date
from functools import partial

import numpy as np
import pytest
from pyspark import SparkContext

from shopspan.execution import run_concurrently
from shopspan.jobs import get_all_jobs
from shopspan.models.boosting import BoostingParams, Classifier
from shopspan.plans.closure.classifier import (
    closure_batch_scoring,
    closure_feature_importance,
    closure_prediction_run,
)
from shopspan.plans.closure.crawl_scoring import crawl_closure_scoring
from shopspan.plans.closure.ladder import model_ladder
from shopspan.plans.collection.assembly import tables_from_pages
from shopspan.plans.collection.snapshot import raw_snapshot
from shopspan.plans.master.features import STORE_FEATURES
from shopspan.plans.master.table import MASTER_KEY, MASTER_SCHEMA
from shopspan.sources.exports import read_csv
from shopspan.sources.publishing import current
from shopspan.sources.tables import MissingInputError
from tests.brute_force import auc
from tests.support import assert_same_rows, append_rows, link_tables, report, run_sql

TRAINING_JOBS = [
    "block_regressor",
    "closure_batch_scoring",
    "closure_cross_validation",
    "closure_feature_importance",
    "closure_prediction_run",
    "duration_regressor",
]


@pytest.fixture(scope="module")
def master(data_dir):
    return run_sql(data_dir, "FROM @master_table").to_pandas()


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Look up results by job name. Jobs run concurrently as boosting mostly waits on small stages."""
    job_names = [name for name in TRAINING_JOBS if name != "closure_prediction_run"]
    dfs = run_concurrently(
        spark, *(partial(get_all_jobs()[name], spark, data_dir) for name in job_names)
    )
    return {name: df.toPandas() for name, df in zip(job_names, dfs)}.get


def _join_master(df, master):
    joined = df.merge(master, validate="one_to_one")
    assert len(joined) == len(df) == len(master)
    return joined


def _assert_test_fraction(is_test):
    assert abs(is_test.sum() - 0.2 * len(is_test)) <= 1.6 * math.sqrt(len(is_test))


def _rmse(actual, predicted):
    return math.sqrt(np.mean((actual - predicted) ** 2))


@pytest.fixture(scope="module")
def main_run(spark, data_dir, tmp_path_factory):
    """Run the closure prediction job and return its result and output directory."""
    out_dir = tmp_path_factory.mktemp("main_run")
    return closure_prediction_run(spark, data_dir, str(out_dir)), out_dir


def test_prediction_run_produces_scores_reports_and_export(spark, master, main_run):
    scores = _join_master(main_run[0].toPandas(), master)
    out_dir = main_run[1]
    test = scores[scores["is_test"]]
    _assert_test_fraction(scores["is_test"])
    assert scores["probability"].between(0, 1).all()
    assert (scores["predicted"] == (scores["probability"] > 0.5)).all()
    assert scores.groupby(["bas_id", "open_year"])["probability"].nunique().max() == 1
    assert np.allclose(
        scores["test_accuracy"], (test["predicted"] == test["is_closed"]).mean()
    )
    assert np.allclose(scores["test_auc"], auc(test["is_closed"], test["probability"]))
    assert scores["test_auc"][0] > auc(test["is_closed"], test["store_age"])

    assert report(out_dir, "input_records").keys() == {
        "stores",
        "sales",
        "pop",
        "living_pop",
    }
    assert report(out_dir, "mapped_stores")["closed"] == master["is_closed"].sum()
    assert report(out_dir, "year_range") == [
        master["open_year"].min(),
        master["open_year"].max(),
    ]
    assert sum(report(out_dir, "stores_per_year").values()) == len(master)
    report_sizes = [
        len(report(out_dir, name))
        for name in ("sample_predictions", "top_features", "macro_importance")
    ]
    assert report_sizes == [10, 10, 4]
    export_dir = current(spark, f"{out_dir}/master_table")
    exported_df = spark.read.csv(export_dir, header=True, multiLine=True, escape='"')
    assert exported_df.columns == list(master.columns) and exported_df.count() == len(
        master
    )


def test_saved_model_scores_and_ranks_features_without_retraining(
    spark, data_dir, main_run, result
):
    scored_df = main_run[0]
    model_dir = f"{main_run[1]}/model"
    rescored_df = closure_batch_scoring(spark, data_dir, model_dir=model_dir)
    assert_same_rows(rescored_df, scored_df.select(rescored_df.columns))
    ranking = closure_feature_importance(spark, "no tables here", model_dir).toPandas()
    assert ranking.equals(result("closure_feature_importance"))


def test_scores_crawl_from_raw_pages_with_saved_model(
    spark, data_dir, main_run, tmp_path
):
    input_tables = ("api_pages", "area_pages", "districts", "macro_files")
    crawl_dir = link_tables(data_dir, tmp_path / "data", *input_tables)
    model_dir = f"{main_run[1]}/model"
    scored_df = crawl_closure_scoring(spark, crawl_dir, str(tmp_path), model_dir)
    assert (
        report(tmp_path, "feature_importance")
        == Classifier.load(model_dir).importances()
    )

    tables_from_pages(spark, crawl_dir, str(tmp_path))
    expected_sql = """
        WITH records AS (
            SELECT 'permit' AS origin, ledger_no AS row_no, page_id, record_no FROM permits
            UNION ALL SELECT 'portal', item_no, page_id, record_no FROM portal_stores)
        SELECT origin, page_id, record_no, bas_id, label_closed, store_age, local_competitors,
               avg_sales, pop_density
        FROM @feature_matrix JOIN records USING (origin, row_no)"""
    features_df = scored_df.drop("probability", "predicted", "auc")
    assert_same_rows(features_df, run_sql(report(tmp_path, "data_dir"), expected_sql))
    scores = scored_df.toPandas()
    assert np.allclose(scores["auc"], auc(scores["is_closed"], scores["probability"]))
    assert scores["auc"][0] > auc(scores["is_closed"], scores["store_age"]) - 0.03


def test_prediction_run_applies_quarter_and_date_options(spark, tiny_dir, tmp_path):
    metric_tables = ("area_sales", "area_traffic", "living_pop")
    link_tables(tiny_dir, tmp_path / "data", "districts", "macro_files", *metric_tables)
    append_rows(
        tmp_path / "data",
        "permits",
        run_sql(tiny_dir, "FROM permits ORDER BY ledger_no LIMIT 4"),
    )
    data_dir = append_rows(tmp_path / "data", "portal_stores", [])

    def run_and_read_first_row(**options):
        closure_prediction_run(spark, data_dir, str(tmp_path), **options)
        return min(read_csv(spark, f"{tmp_path}/master_table", MASTER_SCHEMA).collect())

    default_row = run_and_read_first_row()
    assert (
        default_row.avg_sales > 0
        and report(tmp_path, "input_records")["living_pop"] > 0
    )
    custom_row = run_and_read_first_row(
        as_of=date(2030, 1, 1), quarter="20233", day=date(1999, 1, 1)
    )
    assert (
        custom_row.store_age == default_row.store_age + 4
        and 0 < custom_row.avg_sales != default_row.avg_sales
    )
    assert report(tmp_path, "input_records")["living_pop"] == 0


@pytest.mark.parametrize("missing", ["districts", "permits"])
def test_prediction_run_requires_districts_and_permits(
    spark, tiny_dir, tmp_path, missing
):
    available_tables = {"districts", "permits", "portal_stores", "macro_files"} - {
        missing
    }
    with pytest.raises(MissingInputError, match=missing):
        closure_prediction_run(
            spark, link_tables(tiny_dir, tmp_path, *available_tables)
        )


def test_importances_sum_to_one_and_opening_year_feature_ranks_first(result):
    ranking = result("closure_feature_importance").sort_values("importance_rank")
    assert ranking["importance_rank"].tolist() == list(range(1, 17))
    assert ranking["importance"].is_monotonic_decreasing
    assert ranking["importance"].sum() == pytest.approx(1)
    assert ranking["feature"].iloc[0] not in {
        "local_competitors",
        "avg_sales",
        "pop_density",
        "sales_per_store",
    }
    assert (ranking["in_top10"].sum(), ranking["is_macro_level"].sum()) == (10, 4)


def test_batch_scores_are_class_balanced_and_beat_age_baseline(result, master):
    scores = _join_master(result("closure_batch_scoring"), master)
    assert auc(scores["is_closed"], scores["probability"]) > auc(
        scores["is_closed"], scores["store_age"]
    )
    assert scores.groupby("is_closed")["probability"].mean().sum() == pytest.approx(
        1, abs=0.1
    )


def test_cross_validation_is_stratified_and_consistent(result, master):
    scores = _join_master(result("closure_cross_validation"), master)
    fold_sizes = scores.groupby(["is_closed", "fold"]).size().unstack()
    assert list(fold_sizes.columns) == list(range(5))
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    aucs = np.array(
        [
            auc(fold["is_closed"], fold["probability"])
            for _, fold in scores.groupby("fold")
        ]
    )
    assert np.allclose(scores["fold_auc"], aucs[scores["fold"]])
    assert np.allclose(scores["auc_mean"], aucs.mean()) and np.allclose(
        scores["auc_spread"], 2 * aucs.std()
    )
    assert aucs.mean() > auc(scores["is_closed"], scores["store_age"])


def test_duration_regressor_beats_mean_baseline_on_test_set(result, master):
    predictions = result("duration_regressor")
    train = predictions[~predictions["is_test"]]
    test = predictions[predictions["is_test"]]
    assert len(predictions.merge(master, on=MASTER_KEY)) == len(master)
    _assert_test_fraction(predictions["is_test"])
    assert np.allclose(
        predictions["test_rmse"], _rmse(test["label_months"], test["predicted_months"])
    )
    assert predictions["test_rmse"][0] < _rmse(
        test["label_months"], train["label_months"].mean()
    )


def test_block_regressor_fits_training_districts(result):
    predictions = result("block_regressor")
    train = predictions[~predictions["is_test"]]
    test = predictions[predictions["is_test"]]
    assert predictions.groupby("competitor_cnt")["predicted_rate"].nunique().max() == 1
    assert train["predicted_rate"].mean() == pytest.approx(
        train["closure_rate"].mean(), abs=0.02
    )
    assert _rmse(train["closure_rate"], train["predicted_rate"]) <= np.std(
        train["closure_rate"]
    )
    assert np.allclose(
        predictions["test_rmse"], _rmse(test["closure_rate"], test["predicted_rate"])
    )


def test_model_ladder_runs_from_snapshot(spark, data_dir, master, tmp_path):
    raw_snapshot(spark, data_dir, str(tmp_path))
    districts_only_dir = link_tables(data_dir, tmp_path / "data", "districts")
    metrics = model_ladder(
        spark, districts_only_dir, str(tmp_path), f"{tmp_path}/snapshot"
    ).toPandas()
    assert list(zip(metrics["step"], metrics["metric"])) == [
        (1, "rmse"),
        (2, "rmse"),
        (7, "accuracy"),
        (7, "auc"),
        (8, "accuracy"),
        (8, "auc"),
        (9, "auc_mean"),
        (9, "auc_spread"),
    ]
    assert (
        metrics["score"].between(0, 1).all()
        and (metrics["input_rows"][2:] == len(master)).all()
    )
    aucs = metrics.loc[metrics["metric"].isin(["auc", "auc_mean"]), "score"]
    assert aucs.min() > auc(master["is_closed"], master["store_age"]) - 0.04
    assert report(tmp_path, "final_feature_importance").keys() == set(STORE_FEATURES)


@pytest.mark.parametrize("name", [*TRAINING_JOBS, "crawl_closure_scoring"])
def test_skips_training_with_too_few_stores(spark, tiny_dir, tmp_path, name):
    link_tables(tiny_dir, tmp_path, "districts", "macro_files", "api_pages")
    append_rows(
        tmp_path,
        "permits",
        run_sql(tiny_dir, "FROM permits ORDER BY ledger_no LIMIT 4"),
    )
    assert get_all_jobs()[name](
        spark, append_rows(tmp_path, "portal_stores", [])
    ).isEmpty()


def test_classifier_save_and_load_preserves_features_and_scores(spark, tmp_path):
    df = spark.range(200).selectExpr(
        "id", "id % 20 AS age", "1D AS flat", "int(id % 20 > 12) AS label"
    )
    model = Classifier.fit(
        df,
        ["flat", "age"],
        "label",
        BoostingParams(trees=3, depth=2, learning_rate=0.1),
    )
    model.save(str(tmp_path / "model"))
    reloaded = Classifier.load(str(tmp_path / "model"))
    assert reloaded.features == ["flat", "age"] and reloaded.importances() == {
        "age": 1.0,
        "flat": 0.0,
    }
    assert reloaded.score(df).collect() == model.score(df).collect()
    assert reloaded.score(df).where("predicted != label").isEmpty()


def test_training_is_independent_of_parallelism_and_partition_count(spark, monkeypatch):
    def fit_and_score(parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", parallelism)
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
        df = session.range(0, 35_000, numPartitions=parallelism).selectExpr(
            "id",
            "hash(id) AS a",
            "hash(id, 1) AS b",
            "int(a / 2 + b / 3 > hash(id, 2)) AS label",
        )
        model = Classifier.fit(
            df, ["a", "b"], "label", BoostingParams(3, depth=3, learning_rate=0.3)
        )
        return model.score(df).toArrow().sort_by("id")["probability"].to_numpy()

    assert np.array_equal(fit_and_score(2), fit_and_score(7))
