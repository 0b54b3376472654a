"""Model evaluation metrics. Each returns None if it is undefined for the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopspan.operators.concordance import roc_auc


def accuracy(scored_df: DataFrame, label_col: str) -> float | None:
    return scored_df.agg(
        F.avg((F.col("predicted") == F.col(label_col)).cast("int"))
    ).first()[0]


def auc(scored_df: DataFrame, label_col: str) -> float | None:
    return roc_auc(scored_df, "probability", label_col).first()[0]


def rmse(scored_df: DataFrame, label_col: str, prediction_col: str) -> float | None:
    return scored_df.agg(
        F.sqrt(F.avg((F.col(label_col) - F.col(prediction_col)) ** 2))
    ).first()[0]
