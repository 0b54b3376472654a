"""Ablation study of closure models, from district-level regression to the store-level classifier.

Steps 1 and 2 regress a district's closure rate on its store count, then also on mean sales.
Steps 7 and 8 classify stores using two features, then six. Step 9 cross-validates the classifier.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently, spread
from shopspan.jobs import Output, job
from shopspan.models import metrics
from shopspan.models.boosting import (
    BoostingParams,
    Classifier,
    Regressor,
    compute_positive_class_weight,
)
from shopspan.operators.polygons import DistrictIndex
from shopspan.plans.closure.classifier import CLOSURE_BOOSTING_PARAMS, count_labels
from shopspan.plans.closure.holdout import STORE_KEY, Holdout
from shopspan.plans.closure.regressors import BLOCK_BOOSTING_PARAMS
from shopspan.plans.closure.validation import cross_validate
from shopspan.plans.collection.snapshot import Snapshot
from shopspan.plans.geography.districts import (
    assign_districts,
    read_districts,
    aggregate_blocks,
)
from shopspan.plans.master.features import STORE_FEATURES
from shopspan.plans.master.table import CityMeans, build_master
from shopspan.settings import AS_OF, STUDY_DAY, STUDY_QUARTER
from shopspan.sources.tables import create_small_df

_DEFAULT_BOOSTING_PARAMS = BoostingParams(trees=100, depth=5, learning_rate=0.3)
_LOW_RATE_BOOSTING_PARAMS = BoostingParams(trees=100, depth=5, learning_rate=0.05)

Scores = dict[str, float | None]


def _evaluate_district_model(split: Holdout, features: Sequence[str]) -> Scores:
    if split.train_count == 0:
        return {"rmse": None}
    model = Regressor.fit(split.train, features, "closure_rate", BLOCK_BOOSTING_PARAMS)
    return {
        "rmse": metrics.rmse(model.score(split.test, "rate"), "closure_rate", "rate")
    }


def _evaluate_store_model(
    split: Holdout, features: Sequence[str], params: BoostingParams, pos_weight: float
) -> Scores:
    if split.train_count == 0:
        return {"accuracy": None, "auc": None}
    scored = Classifier.fit(
        split.train, features, "is_closed", params, pos_weight
    ).score(split.test)
    test_df = materialize(scored.select("is_closed", "probability", "predicted"))
    return {
        "accuracy": metrics.accuracy(test_df, "is_closed"),
        "auc": metrics.auc(test_df, "is_closed"),
    }


def _evaluate_with_cross_validation(
    df: DataFrame, open_count: int, closed_count: int
) -> Scores:
    result = cross_validate(df, open_count, closed_count)
    return {
        "auc_mean": result and result.auc_mean,
        "auc_spread": result and result.auc_spread,
    }


def _compute_final_importances(
    df: DataFrame, open_count: int, closed_count: int
) -> dict[str, float]:
    if open_count + closed_count == 0:
        return {}
    pos_weight = compute_positive_class_weight(open_count, closed_count)
    return Classifier.fit(
        df, STORE_FEATURES, "is_closed", CLOSURE_BOOSTING_PARAMS, pos_weight
    ).importances()


def run_ablation(
    snapshot: Snapshot, districts: DistrictIndex, as_of: date = AS_OF
) -> tuple[DataFrame, dict[str, float]]:
    """Return each step's scores and the feature importances of the final model fitted on all rows.

    Stores are mapped to districts once. The steps are independent and train concurrently.
    """
    spark = snapshot.stores.sparkSession
    means = CityMeans.of(snapshot.sales, snapshot.pop)
    mapped = assign_districts(spread(snapshot.stores, "row_no"), districts)
    master = build_master(mapped, means, as_of)
    district_features = aggregate_blocks(master).withColumn(
        "avg_sales", F.lit(means.sales)
    )
    store_features = master.select(
        *STORE_KEY, "is_closed", "open_year", *STORE_FEATURES
    )
    district_split, store_split, labelled_with_counts = run_concurrently(
        spark,
        lambda: Holdout.draw(materialize(district_features), ["bas_id"]),
        lambda: Holdout.draw(store_features, STORE_KEY, closed="is_closed"),
        lambda: count_labels(master),
    )
    steps = {
        1: lambda: _evaluate_district_model(district_split, ["competitor_cnt"]),
        2: lambda: _evaluate_district_model(
            district_split, ["competitor_cnt", "avg_sales"]
        ),
        7: lambda: _evaluate_store_model(
            store_split,
            ["local_competitors", "open_year"],
            _DEFAULT_BOOSTING_PARAMS,
            1.0,
        ),
        8: lambda: _evaluate_store_model(
            store_split,
            STORE_FEATURES,
            _LOW_RATE_BOOSTING_PARAMS,
            store_split.closed_weight,
        ),
        9: lambda: _evaluate_with_cross_validation(*labelled_with_counts),
    }
    *scores, importances = run_concurrently(
        spark,
        *steps.values(),
        lambda: _compute_final_importances(*labelled_with_counts)
    )
    results = [
        (
            step,
            metric,
            (district_split if metric == "rmse" else store_split).row_count,
            score,
        )
        for step, step_scores in zip(steps, scores)
        for metric, score in step_scores.items()
    ]
    schema = "step int, metric string, input_rows bigint, score double"
    return create_small_df(spark, results, schema), importances


@job
def model_ladder(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    snapshot_dir: str | None = None,
    as_of: date = AS_OF,
    quarter: str = STUDY_QUARTER,
    day: date = STUDY_DAY,
) -> DataFrame:
    """Compare district-level and store-level closure models with growing feature sets.

    Loads the snapshot in ``snapshot_dir``. If omitted, a snapshot for ``quarter`` and ``day`` is
    saved as ``snapshot`` first.
    """
    output = Output(spark, "model_ladder", out_dir)
    districts = read_districts(spark, data_dir)
    if snapshot_dir is None:
        snapshot_dir = output.path("snapshot")
        Snapshot.collect(spark, data_dir, quarter, day).save(snapshot_dir)
    scores, importances = run_ablation(
        Snapshot.load(spark, snapshot_dir), districts, as_of
    )
    output.report("final_feature_importance", importances)
    return scores
