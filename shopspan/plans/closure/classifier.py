"""Closure classifier jobs: end-to-end training, feature importance and batch scoring."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    spread,
)
from shopspan.jobs import Output, job
from shopspan.models import metrics
from shopspan.models.boosting import (
    BoostingParams,
    Classifier,
    compute_positive_class_weight,
)
from shopspan.plans.closure.holdout import MIN_ROWS, STORE_KEY, Holdout, sample_pairs
from shopspan.plans.collection.snapshot import Snapshot
from shopspan.plans.economy.macro import MACRO_LEVEL_FEATURES, read_macro
from shopspan.plans.geography.districts import assign_districts, read_districts
from shopspan.plans.master.features import (
    STORE_FEATURES,
    get_feature_names,
    read_feature_matrix,
    to_feature_matrix,
)
from shopspan.plans.master.table import (
    MASTER_KEY,
    CityMeans,
    build_master,
    build_macro_lookup,
    profile_years,
    read_master,
)
from shopspan.settings import AS_OF, STUDY_DAY, STUDY_QUARTER
from shopspan.sources.exports import export_csv
from shopspan.sources.tables import create_empty_df, require_tables, create_small_df

CLOSURE_BOOSTING_PARAMS = BoostingParams(trees=100, depth=4, learning_rate=0.05)

_LABELLED_STORE_SCHEMA = "origin string, row_no bigint, bas_id string, is_closed int"
_RUN_SCHEMA = f"""
    {_LABELLED_STORE_SCHEMA}, is_test boolean, probability double, predicted int, test_accuracy double,
    test_auc double"""
_SCORES_SCHEMA = f"{_LABELLED_STORE_SCHEMA}, probability double, predicted int"
_IMPORTANCE_SCHEMA = """
    feature string, importance double, importance_rank int, in_top10 boolean,
    is_macro_level boolean"""


def count_labels(master: DataFrame) -> tuple[DataFrame, int, int]:
    """Materialize the labelled store features and return them with the open and closed row counts."""
    labelled_df, counts = materialize_with_metrics(
        master.select(*MASTER_KEY, "is_closed", *STORE_FEATURES),
        open=F.count_if(F.col("is_closed") == 0),
        closed=F.count_if(F.col("is_closed") == 1),
    )
    return labelled_df, counts["open"], counts["closed"]


def train_on_matrix(matrix: DataFrame) -> tuple[Holdout, Classifier | None]:
    """Fit a class-weighted classifier on an 80/20 split. The model is None if data is insufficient."""
    split = Holdout.draw(matrix, STORE_KEY, closed="label_closed")
    if not split.is_enough:
        return split, None
    features = get_feature_names(matrix)
    pos_weight = split.closed_weight
    return split, Classifier.fit(
        split.train, features, "label_closed", CLOSURE_BOOSTING_PARAMS, pos_weight
    )


def _build_and_report_master(
    spark: SparkSession,
    data_dir: str,
    output: Output,
    as_of: date,
    quarter: str,
    day: date,
) -> DataFrame:
    snapshot = Snapshot.collect(spark, data_dir, quarter, day)
    record_counts, districts, means = run_concurrently(
        spark,
        snapshot.row_counts,
        lambda: read_districts(spark, data_dir),
        lambda: CityMeans.of(snapshot.sales, snapshot.pop),
    )
    output.report("input_records", record_counts)
    return build_master(
        assign_districts(spread(snapshot.stores, "row_no"), districts), means, as_of
    )


def _report_and_export(master: DataFrame, output: Output) -> None:
    yearly_stats = sorted(profile_years(master).collect())
    label_counts = {
        name: sum(row[f"{name}_rows"] for row in yearly_stats)
        for name in ("open", "closed")
    }
    output.report(
        "mapped_stores", {"total": sum(label_counts.values()), **label_counts}
    )
    output.report(
        "year_range",
        (
            [yearly_stats[0].open_year, yearly_stats[-1].open_year]
            if yearly_stats
            else None
        ),
    )
    output.report(
        "stores_per_year", {row.open_year: row.store_rows for row in yearly_stats}
    )
    output.report("label_counts", {0: label_counts["open"], 1: label_counts["closed"]})
    export_csv(master, output.path("master_table"))


@job
def closure_prediction_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = AS_OF,
    quarter: str = STUDY_QUARTER,
    day: date = STUDY_DAY,
) -> DataFrame:
    """Run the main pipeline: export a master table from raw records, then fit and evaluate ``model``.

    Returns every master row with its closure probability and the test accuracy and AUC. Row counts
    per stage, sample predictions and feature importances are written to ``reports``. Store ages are
    computed at ``as_of``, sales and traffic come from ``quarter``, and population from ``day``.
    """
    require_tables(spark, data_dir, "districts", "permits", "portal_stores")
    output = Output(spark, "closure_prediction_run", out_dir)
    master, macro_lookup = run_concurrently(
        spark,
        lambda: _build_and_report_master(spark, data_dir, output, as_of, quarter, day),
        lambda: build_macro_lookup(read_macro(spark, data_dir)),
    )
    enriched = macro_lookup.join(master, ["open_year"])
    _, (split, model) = run_concurrently(
        spark,
        lambda: _report_and_export(master, output),
        lambda: train_on_matrix(
            to_feature_matrix(enriched, get_feature_names(enriched))
        ),
    )
    if model is None:
        output.report("stopped", f"{split.row_count} rows are too few to train on")
        return create_empty_df(spark, _RUN_SCHEMA)

    scored = materialize(
        model.score(split.rows).selectExpr(
            *MASTER_KEY,
            "label_closed AS is_closed",
            "is_test",
            "probability",
            "predicted",
        )
    )
    test_df = scored.filter("is_test")
    accuracy, auc, sample_predictions, _ = run_concurrently(
        spark,
        lambda: metrics.accuracy(test_df, "is_closed"),
        lambda: metrics.auc(test_df, "is_closed"),
        lambda: sample_pairs(test_df, "is_closed", "predicted"),
        lambda: model.save(output.path("model")),
    )
    test_metrics = {"test_accuracy": accuracy, "test_auc": auc}
    importances = model.importances()
    output.report("features", model.features)
    output.report("quality", test_metrics)
    output.report("sample_predictions", sample_predictions)
    output.report("top_features", dict(list(importances.items())[:10]))
    output.report(
        "macro_importance", {name: importances[name] for name in MACRO_LEVEL_FEATURES}
    )
    return scored.withColumns(
        {name: F.lit(value).cast("double") for name, value in test_metrics.items()}
    )


@job
def closure_feature_importance(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Rank the classifier's features by importance, flagging the top ten and macro-level features.

    If ``model_dir`` is set, reads only that model. Otherwise, trains the main job's model first.
    """
    if model_dir:
        model = Classifier.load(model_dir)
    else:
        _, model = train_on_matrix(read_feature_matrix(spark, data_dir))
    ranked = enumerate(model.importances().items() if model else [], 1)
    rows = [
        (name, importance, rank, rank <= 10, name in MACRO_LEVEL_FEATURES)
        for rank, (name, importance) in ranked
    ]
    return create_small_df(spark, rows, _IMPORTANCE_SCHEMA)


@job
def closure_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
    as_of: date = AS_OF,
    quarter: str = STUDY_QUARTER,
) -> DataFrame:
    """Predict every store's closure probability with a saved classifier or one fitted on all rows.

    ``model_dir`` points to a model saved by this job or the main job. If omitted, the final
    classifier is fitted first and saved as ``model``.
    """
    if model_dir:
        model = Classifier.load(model_dir)
        if set(model.features) <= set(STORE_FEATURES):
            matrix = to_feature_matrix(
                read_master(spark, data_dir, as_of, quarter), model.features
            )
        else:
            matrix = read_feature_matrix(spark, data_dir, as_of, quarter)
        store_cols = (*MASTER_KEY, "label_closed AS is_closed")
        return model.score(matrix).selectExpr(*store_cols, "probability", "predicted")

    labelled_df, open_count, closed_count = count_labels(
        read_master(spark, data_dir, as_of, quarter)
    )
    if open_count + closed_count < MIN_ROWS or not (open_count and closed_count):
        return create_empty_df(spark, _SCORES_SCHEMA)
    model_path = Output(spark, "closure_batch_scoring", out_dir).path("model")
    pos_weight = compute_positive_class_weight(open_count, closed_count)
    Classifier.fit(
        labelled_df, STORE_FEATURES, "is_closed", CLOSURE_BOOSTING_PARAMS, pos_weight
    ).save(model_path)
    return Classifier.load(model_path).score(labelled_df).drop(*STORE_FEATURES)
