"""Closure classifier evaluation: single-feature baselines and cross-validation."""

import statistics
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics, run_concurrently
from shopspan.jobs import job
from shopspan.models.boosting import Classifier, compute_positive_class_weight
from shopspan.operators.concordance import roc_auc
from shopspan.operators.numbering import with_row_number
from shopspan.plans.closure.classifier import CLOSURE_BOOSTING_PARAMS, count_labels
from shopspan.plans.geography.districts import mapped_stores
from shopspan.plans.master.features import STORE_FEATURES
from shopspan.plans.master.table import MASTER_KEY, CityMeans, build_master, read_master
from shopspan.sources.tables import create_empty_df, create_small_df

NUM_FOLDS = 5
BASELINE_SCORES = ("store_age", "local_competitors", "saturation")
_BASELINE_SCHEMA = """
    score_name string, closed_rows bigint, open_rows bigint, class_ratio double, auc double,
    accuracy double"""
_VALIDATION_SCHEMA = """
    origin string, row_no bigint, bas_id string, is_closed int, fold int, probability double,
    fold_auc double, auc_mean double, auc_spread double"""


@dataclass(frozen=True)
class CrossValidationResult:
    """Every row's ``fold`` and out-of-fold ``probability``, and the AUC of each fold."""

    scored: DataFrame
    fold_aucs: list[float]

    @property
    def auc_mean(self) -> float:
        return statistics.fmean(self.fold_aucs)

    @property
    def auc_spread(self) -> float:
        return 2 * statistics.pstdev(self.fold_aucs)


def with_stratified_folds(df: DataFrame) -> DataFrame:
    """Assign shuffled rows to folds round-robin, so per-class fold sizes differ by at most one."""
    numbered = with_row_number(df, "fold", MASTER_KEY, within=["is_closed"])
    return numbered.withColumn("fold", (F.col("fold") % NUM_FOLDS).cast("int"))


def cross_validate(
    df: DataFrame, open_count: int, closed_count: int
) -> CrossValidationResult | None:
    """Train and evaluate one model per fold concurrently. Return None if a fold would lack a class."""
    if min(open_count, closed_count) < NUM_FOLDS:
        return None
    folds_df = materialize(with_stratified_folds(df))
    pos_weight = compute_positive_class_weight(open_count, closed_count)

    def score_fold(fold: int) -> DataFrame:
        is_validation = F.col("fold") == fold
        train_df = folds_df.filter(~is_validation)
        model = Classifier.fit(
            train_df, STORE_FEATURES, "is_closed", CLOSURE_BOOSTING_PARAMS, pos_weight
        )
        scored = model.score(folds_df.filter(is_validation))
        return scored.select(*MASTER_KEY, "is_closed", "fold", "probability")

    scored_folds = run_concurrently(
        df.sparkSession, *(partial(score_fold, fold) for fold in range(NUM_FOLDS))
    )
    scored = materialize(reduce(DataFrame.union, scored_folds))
    aucs = dict(roc_auc(scored, "probability", "is_closed", by=["fold"]).collect())
    return CrossValidationResult(scored, [aucs[fold] for fold in range(NUM_FOLDS)])


@job
def closure_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the classifier's AUC and its spread with five-fold stratified cross-validation."""
    result = cross_validate(*count_labels(read_master(spark, data_dir)))
    if result is None:
        return create_empty_df(spark, _VALIDATION_SCHEMA)
    return result.scored.withColumns(
        {
            "fold_auc": F.lit(result.fold_aucs)[F.col("fold")],
            "auc_mean": F.lit(result.auc_mean),
            "auc_spread": F.lit(result.auc_spread),
        }
    )


@job
def closure_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute baseline AUC and accuracy using single features as closure scores.

    For accuracy, a store is predicted closed when its score is above the mean.
    """
    master = build_master(mapped_stores(spark, data_dir), CityMeans())
    labelled_df, stats = materialize_with_metrics(
        master.select(
            "is_closed", *(F.col(name).cast("double") for name in BASELINE_SCORES)
        ),
        open=F.count_if(F.col("is_closed") == 0),
        closed=F.count_if(F.col("is_closed") == 1),
        **{name: F.avg(name) for name in BASELINE_SCORES},
    )
    accuracy_exprs = [
        F.avg(
            ((F.col(name) > F.lit(stats[name])) == (F.col("is_closed") == 1)).cast(
                "int"
            )
        )
        for name in BASELINE_SCORES
    ]
    scores = labelled_df.unpivot("is_closed", BASELINE_SCORES, "score_name", "score")
    aucs = dict(roc_auc(scores, "score", "is_closed", by=["score_name"]).collect())
    class_ratio = stats["open"] / stats["closed"] if stats["closed"] else 1.0
    results = [
        (name, stats["closed"], stats["open"], class_ratio, aucs.get(name), accuracy)
        for name, accuracy in zip(
            BASELINE_SCORES, labelled_df.agg(*accuracy_exprs).first()
        )
    ]
    return create_small_df(spark, results, _BASELINE_SCHEMA)
