"""What makes trees grown over cells Spark ML's own: its candidate splits, and its model files."""

import json
import uuid
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame, SparkSession

from shopspan.execution import get_shared_dir, run_concurrently
from shopspan.models.binned_boosting import Tree, variance
from shopspan.sources.tables import create_small_df

_SAMPLE_ROWS = 10_000
_TREE_CLASS = "org.apache.spark.ml.regression.DecisionTreeRegressionModel"
_NODE_SCHEMA = """
    treeID int,
    nodeData struct<
        id int, prediction double, impurity double, impurityStats array<double>, rawCount bigint,
        gain double, leftChild int, rightChild int,
        split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>
    """


def _weighted_quantile_thresholds(
    values: np.ndarray, weights: np.ndarray, total: float, bins: int
) -> np.ndarray:
    """Cuts into bins of like weight. What the sample lacks of ``total`` counts as zeros."""
    values, weights = values[values != 0], weights[values != 0]
    if (lacking := total - weights.sum()) > np.finfo(float).eps * len(values) * 100:
        values = np.append(values, 0.0)
        weights = np.append(weights, lacking)
    distinct, position = np.unique(values, return_inverse=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= bins:
        return midpoints
    so_far = np.bincount(position, weights).cumsum().tolist()
    cuts, target = [], total / bins
    for midpoint, before, after in zip(midpoints, so_far, so_far[1:]):
        if abs(before - target) < abs(after - target):
            cuts.append(midpoint)
            target += total / bins
    return np.array(cuts)


def find_candidate_splits(
    rows: DataFrame, row_count: int, weight: float, estimator: Estimator
) -> list[np.ndarray]:
    """Each feature's thresholds, from the sample of about 10,000 rows that ``estimator`` draws.

    ``rows`` holds doubles: the features, a label, and weights that add up to ``weight``.
    """
    spark = rows.sparkSession
    share = min(_SAMPLE_ROWS / row_count, 1.0)
    # Only the JVM's sampler picks the same rows as the estimator.
    seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(
        estimator.getSeed()
    ).nextInt()
    drawn = rows._jdf.javaRDD().sample(False, share, seed)
    sample = DataFrame(
        spark._jsparkSession.createDataFrame(drawn, rows._jdf.schema()), spark
    )
    *features, _, weights = (column.to_numpy() for column in sample.toArrow().columns)
    bins = min(estimator.getMaxBins(), row_count)
    return [
        _weighted_quantile_thresholds(values, weights, share * weight, bins)
        for values in features
    ]


def _serialize_nodes(tree: Tree, thresholds: Sequence[np.ndarray]) -> Iterator[dict]:
    """A tree's saved nodes, parents first. -1 stands for what is absent or was not counted."""
    ids = {node: index for index, node in enumerate(sorted(tree.sums))}
    for node, index in ids.items():
        sums = tree.sums[node]
        feature, last_left = tree.splits.get(node, (-1, None))
        threshold = [] if feature < 0 else [thresholds[feature][last_left]]
        yield {
            "id": index,
            "prediction": sums[1] / sums[0],
            "impurity": variance(sums),
            "impurityStats": sums.tolist(),
            "rawCount": -1,
            "gain": tree.gains.get(node, -1.0),
            "leftChild": ids.get(2 * node, -1),
            "rightChild": ids.get(2 * node + 1, -1),
            "split": {
                "featureIndex": feature,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }


def to_spark_model(
    spark: SparkSession,
    kind: type[Model],
    estimator: Estimator,
    trees: Sequence[Tree],
    thresholds: Sequence[np.ndarray],
) -> Model:
    """``trees`` as a model of ``kind``, loaded from files written to the shared folder."""

    def metadata(name: str, params: dict, **more: int) -> str:
        head = {
            "class": name,
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": estimator.uid,
        }
        return json.dumps({**head, "paramMap": params, "defaultParamMap": {}, **more})

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    name = f"{kind.__module__.replace('pyspark', 'org.apache.spark')}.{kind.__name__}"
    about = metadata(name, params, numFeatures=len(thresholds), numTrees=len(trees))
    weights = [
        (index, metadata(_TREE_CLASS, {}), tree.weight)
        for index, tree in enumerate(trees)
    ]
    nodes = [
        (index, node)
        for index, tree in enumerate(trees)
        for node in _serialize_nodes(tree, thresholds)
    ]
    folder = f"{get_shared_dir(spark)}/trees-{uuid.uuid4().hex}"

    def write(part: str, rows: list[tuple], schema: str, form: str) -> None:
        create_small_df(spark, rows, schema).coalesce(1).write.save(
            f"{folder}/{part}", form
        )

    run_concurrently(
        spark,
        partial(write, "metadata", [(about,)], "value string", "text"),
        partial(
            write, "treesMetadata", weights, "_1 int, _2 string, _3 double", "parquet"
        ),
        partial(write, "data", nodes, _NODE_SCHEMA, "parquet"),
    )
    return kind.read().session(spark).load(folder)
