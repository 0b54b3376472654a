"""Baseline lifetime predictors used to benchmark the survival model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics
from shopspan.functions.grid import CELL_COLUMNS, point_to_cell
from shopspan.jobs import job
from shopspan.operators.concordance import approximate_concordance, concordance
from shopspan.operators.lookup import Lookup
from shopspan.operators.projection import project_valid_points
from shopspan.plans.survival.labels import is_opened_since, read_labelled
from shopspan.settings import CUTOFF_YEAR


def predict_location_baseline(labelled: DataFrame, cutoff_year: int) -> DataFrame:
    """Return in-bounds test shops with ``predicted_days``: their cell's training days per closure.

    Add-one smoothing keeps the prediction finite for cells with no closures. Cells without
    training data fall back to the city-wide estimate.
    """
    shops = project_valid_points(labelled).withColumns(point_to_cell())
    is_test = is_opened_since(cutoff_year)
    cell_stats = Lookup(
        shops.filter(~is_test)
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("duration_days").alias("past_days"),
            F.sum("event").alias("past_events"),
        ),
        overall=F.expr("coalesce(sum(past_days) div (sum(past_events) + 1), 0)"),
    )
    prediction = F.coalesce(
        F.expr("past_days div (past_events + 1)"), F.lit(cell_stats.totals["overall"])
    )
    return cell_stats.join(shops.filter(is_test), CELL_COLUMNS).withColumn(
        "predicted_days", prediction
    )


@job
def concordance_index(
    spark: SparkSession, data_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Compute the location baseline's exact concordance index against the censored outcomes."""
    predictions = predict_location_baseline(read_labelled(spark, data_dir), cutoff_year)
    metrics = concordance(predictions, "predicted_days")
    return metrics.withColumnRenamed("row_count", "test_rows").drop("event_count")


@job
def approx_concordance(
    spark: SparkSession, data_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Approximate the location baseline's concordance index per business type to within 0.01."""
    predictions = predict_location_baseline(read_labelled(spark, data_dir), cutoff_year)
    estimates = approximate_concordance(
        predictions, "predicted_days", ["business_type"], tolerance=0.01
    )
    return estimates.withColumnsRenamed(
        {"row_count": "test_rows", "event_count": "test_events"}
    )


@job
def duration_baseline_rmse(
    spark: SparkSession, data_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Compute the RMSE of predicting a closed shop's lifetime as its type's training mean.

    The MSE of a constant prediction is the variance plus the squared bias, so a single pass is
    enough and predictions do not need to be joined back to the shops.
    """
    is_test = is_opened_since(cutoff_year)
    train_duration = F.when(~is_test, F.col("duration"))
    test_duration = F.when(is_test, F.col("duration"))
    type_stats, global_stats = materialize_with_metrics(
        read_labelled(spark, data_dir)
        .filter("is_closed")
        .groupBy("business_type")
        .agg(
            F.count(train_duration).alias("past_rows"),
            F.avg(train_duration).alias("past_mean"),
            F.count(test_duration).alias("test_rows"),
            F.avg(test_duration).alias("test_mean"),
            F.var_pop(test_duration).alias("test_variance"),
        ),
        past_mean=F.expr("try_divide(sum(past_mean * past_rows), sum(past_rows))"),
    )
    errors = (
        type_stats.filter("test_rows > 0")
        .withColumn(
            "predicted_months",
            F.coalesce("past_mean", F.lit(global_stats["past_mean"])),
        )
        .withColumn(
            "squared", F.expr("test_variance + pow(test_mean - predicted_months, 2)")
        )
    )
    overall_rmse = errors.selectExpr(
        "sqrt(sum(squared * test_rows) / sum(test_rows))"
    ).scalar()
    return errors.select(
        "business_type",
        "test_rows",
        "predicted_months",
        F.sqrt("squared").alias("rmse"),
        overall_rmse.alias("overall_rmse"),
    )
