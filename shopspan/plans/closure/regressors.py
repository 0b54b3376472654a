"""Regression baselines for a store's months in business and a district's closure rate."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize
from shopspan.jobs import Output, job
from shopspan.models.boosting import BoostingParams, Regressor
from shopspan.models.metrics import rmse
from shopspan.plans.closure.holdout import STORE_KEY, Holdout, sample_pairs
from shopspan.plans.geography.districts import block_rollup
from shopspan.plans.master.features import get_feature_names, read_feature_matrix
from shopspan.plans.master.table import MASTER_KEY
from shopspan.sources.tables import create_empty_df

DURATION_BOOSTING_PARAMS = BoostingParams(trees=50, depth=3, learning_rate=0.05)
BLOCK_BOOSTING_PARAMS = BoostingParams(trees=100, depth=3, learning_rate=0.3)

_DURATION_SCHEMA = """
    origin string, row_no bigint, bas_id string, label_months int, is_test boolean,
    predicted_months double, test_rmse double"""
_BLOCK_SCHEMA = """
    bas_id string, competitor_cnt bigint, closure_rate double, is_test boolean,
    predicted_rate double, test_rmse double"""


@job
def duration_regressor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict each store's months in business and compute the RMSE on a 20% test set.

    Open stores are labelled with their current age, ignoring right-censoring, so this is only a
    baseline for the survival model.
    """
    matrix = read_feature_matrix(spark, data_dir)
    split = Holdout.draw(matrix, STORE_KEY)
    if not split.is_enough:
        return create_empty_df(spark, _DURATION_SCHEMA)
    model = Regressor.fit(
        split.train, get_feature_names(matrix), "label_months", DURATION_BOOSTING_PARAMS
    )
    scored = model.score(split.rows, "predicted_months")
    scored = materialize(
        scored.select(*MASTER_KEY, "label_months", "is_test", "predicted_months")
    )
    test_df = scored.filter("is_test")

    output = Output(spark, "duration_regressor", out_dir)
    output.report(
        "sample_predictions", sample_pairs(test_df, "label_months", "predicted_months")
    )
    output.report("feature_importance", model.importances())
    test_rmse = rmse(test_df, "label_months", "predicted_months")
    return scored.withColumn("test_rmse", F.lit(test_rmse).cast("double"))


@job
def block_regressor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each district's closure rate using store count as the only feature."""
    split = Holdout.draw(materialize(block_rollup(spark, data_dir)), ["bas_id"])
    if not split.is_enough:
        return create_empty_df(spark, _BLOCK_SCHEMA)
    model = Regressor.fit(
        split.train, ["competitor_cnt"], "closure_rate", BLOCK_BOOSTING_PARAMS
    )
    scored = model.score(split.rows, "predicted_rate")
    test_rmse = rmse(scored.filter("is_test"), "closure_rate", "predicted_rate")
    return scored.withColumn("test_rmse", F.lit(test_rmse).cast("double"))
