"""Spark ML gradient-boosted trees, trained on deduplicated, weighted feature rows.

Boosting makes on the order of a hundred passes over its input. Master features depend only on a
store's district and opening year, so aggregating duplicate rows first shrinks the input by orders
of magnitude, removes the skew from dense districts, and leaves the training objective unchanged.

Spark ML scans each of those rows once per tree level. When they exceed the per-task row limit, the
same trees are trained on binned cells instead and converted to a Spark ML model.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics, get_rows_per_task
from shopspan.models.binned_boosting import grow_trees
from shopspan.models.tree_models import to_spark_model, find_candidate_splits
from shopspan.settings import SEED
from shopspan.sources.publishing import current, publish

# Enough candidate splits to distinguish all opening years.
_MAX_BINS = 64


def _choose_partition_count(row_count: int) -> int:
    """Choose a partition count. Each tree level is a job, so few tasks suit small inputs best."""
    return math.ceil(max(math.sqrt(row_count / 4_000), row_count / 1_000_000, 1))


def _fit_on_binned_cells(
    estimator: Estimator,
    weighted_df: DataFrame,
    partitioned_df: DataFrame,
    features: Sequence[str],
    metrics: dict,
) -> Model:
    """Build the model ``estimator`` would fit to ``partitioned_df``, using binned cells.

    ``partitioned_df`` holds the same rows as ``weighted_df``. Ties between splits of equal gain are
    broken only by floating-point rounding, so either split may be chosen.
    """
    columns = [F.col(name).cast("double") for name in (*features, "_label", "_weight")]
    thresholds = find_candidate_splits(
        partitioned_df.select(columns), metrics["count"], metrics["weight"], estimator
    )
    logistic = isinstance(estimator, GBTClassifier)
    tree_weights = [1.0] + [estimator.getStepSize()] * (estimator.getMaxIter() - 1)
    train_df = weighted_df.select(columns)
    max_depth = estimator.getMaxDepth()
    trees = grow_trees(
        train_df, metrics["count"], thresholds, logistic, tree_weights, max_depth
    )
    model_cls = GBTClassificationModel if logistic else GBTRegressionModel
    return to_spark_model(
        weighted_df.sparkSession, model_cls, estimator, trees, thresholds
    )


@dataclass(frozen=True)
class BoostingParams:
    trees: int
    depth: int
    learning_rate: float


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted tree ensemble and its input feature list."""

    stages: PipelineModel

    @classmethod
    def _fit(
        cls,
        estimator_cls: type,
        weighted_df: DataFrame,
        features: Sequence[str],
        params: BoostingParams,
    ) -> Self:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        weighted_df, metrics = materialize_with_metrics(
            weighted_df, count=F.count("*"), weight=F.sum("_weight")
        )
        # Spark ML samples its split points by partition and position. Partitioning and sorting by
        # value makes the same rows produce the same trees on any cluster.
        partitioned_df = weighted_df.repartition(
            _choose_partition_count(metrics["count"]), *features
        )
        partitioned_df = partitioned_df.sortWithinPartitions(*features, "_label")
        estimator = estimator_cls(
            labelCol="_label",
            weightCol="_weight",
            maxIter=params.trees,
            maxDepth=params.depth,
            stepSize=params.learning_rate,
            maxBins=_MAX_BINS,
            checkpointInterval=5,
            seed=SEED,
        )
        if (
            metrics["count"] > get_rows_per_task(weighted_df.sparkSession)
            and params.depth > 0
        ):
            model = _fit_on_binned_cells(
                estimator, weighted_df, partitioned_df, features, metrics
            )
        else:
            model = estimator.fit(assembler.transform(partitioned_df))
        return cls(PipelineModel([assembler, model]))

    @classmethod
    def load(cls, path: str) -> Self:
        return cls(PipelineModel.load(current(SparkSession.active(), path)))

    def save(self, path: str) -> None:
        publish(SparkSession.active(), path, self.stages.save)

    @property
    def features(self) -> list[str]:
        return self.stages.stages[0].getInputCols()

    def importances(self) -> dict[str, float]:
        """Return gain-based feature importances in descending order, breaking ties by name."""
        importances = zip(
            self.features, self.stages.stages[1].featureImportances.toArray().tolist()
        )
        return dict(sorted(importances, key=lambda item: (-item[1], item[0])))


class Classifier(BoostedTrees):
    @classmethod
    def fit(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        params: BoostingParams,
        positive_weight: float = 1.0,
    ) -> "Classifier":
        """Fit a classifier to a 0/1 ``label``, weighting positive rows by ``positive_weight``."""
        weight = F.count("*") * F.when(F.col(label) == 1, positive_weight).otherwise(
            1.0
        )
        weighted_df = df.groupBy(*features, label).agg(weight.alias("_weight"))
        return cls._fit(
            GBTClassifier,
            weighted_df.withColumnRenamed(label, "_label"),
            features,
            params,
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add the ``probability`` of label 1 and the ``predicted`` label."""
        probability = vector_to_array(F.col("probability"))[1].alias("probability")
        scored_df = self.stages.transform(df).select(*df.columns, probability)
        return scored_df.withColumn(
            "predicted", (F.col("probability") > 0.5).cast("int")
        )


class Regressor(BoostedTrees):
    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, params: BoostingParams
    ) -> "Regressor":
        """Fit ``label`` with squared error, which allows averaging it over identical features."""
        weighted_df = df.groupBy(*features).agg(
            F.avg(label).alias("_label"), F.count("*").alias("_weight")
        )
        return cls._fit(GBTRegressor, weighted_df, features, params)

    def score(self, df: DataFrame, output_col: str) -> DataFrame:
        return self.stages.transform(df).select(
            *df.columns, F.col("prediction").alias(output_col)
        )


def compute_positive_class_weight(negatives: int, positives: int) -> float:
    """Return the positive-row weight that balances the classes, or 1 if there is only one class."""
    return negatives / positives if negatives and positives else 1.0
