"""Statistical validation: Brier scores, log-rank tests and bootstrap confidence intervals."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, materialize_with_metrics, run_concurrently
from shopspan.functions.grid import CELL_COLUMNS, point_to_cell
from shopspan.jobs import job
from shopspan.operators.bootstrap import (
    NUM_RESAMPLES,
    classification_unit_columns,
    confidence_intervals,
    survival_unit_columns,
)
from shopspan.operators.censoring import with_censoring_weights
from shopspan.operators.discoveries import with_q_values
from shopspan.operators.life_table import life_table, survival_at
from shopspan.operators.logrank import one_vs_rest_contrasts, logrank_test
from shopspan.operators.projection import project_valid_points
from shopspan.plans.closure.validation import BASELINE_SCORES
from shopspan.plans.geography.districts import mapped_stores
from shopspan.plans.master.table import CityMeans, build_master
from shopspan.plans.survival.backtest import fit_and_predict
from shopspan.plans.survival.baselines import predict_location_baseline
from shopspan.plans.survival.labels import is_opened_since, read_labelled
from shopspan.plans.survival.training import City
from shopspan.settings import AS_OF, CUTOFF_YEAR
from shopspan.sources.tables import create_small_df


def _lookup_by_horizon(
    horizons: Sequence[int], values: Sequence[float | None]
) -> Column:
    literals = F.array(*(F.lit(value).cast("double") for value in values))
    return F.map_from_arrays(F.lit(list(horizons)), literals)[F.col("months")]


@job
def backtest_brier_scores(
    spark: SparkSession,
    data_dir: str,
    cutoff_year: int = CUTOFF_YEAR,
    horizons: Sequence[int] = (12, 36),
    as_of: date = AS_OF,
) -> DataFrame:
    """Compute censoring-weighted Brier scores for the backtest's survival probabilities.

    Returns one row per test shop and horizon (in months). ``baseline_score`` predicts the training
    set's observed survival for every shop; a useful model has a ``brier_score`` below it.
    """
    horizons = sorted(set(horizons))
    shops = City.read(spark, data_dir).training_shops(as_of)
    train_life_table = life_table(shops.filter(~is_opened_since(cutoff_year)))
    (model, predictions), baseline_survival = run_concurrently(
        spark,
        lambda: fit_and_predict(shops, cutoff_year),
        train_life_table.agg(*map(survival_at, horizons)).first,
    )
    predictions = predictions if model.is_fitted else predictions.limit(0)
    weighted = with_censoring_weights(predictions, horizons)
    survival_probability = model.chance_of_outlasting(F.col("months")).alias(
        "probability"
    )

    def compute_brier_scores(probability: Column) -> Column:
        error = F.col("weight") * (F.col("survived") - probability) ** 2
        return F.array(
            *(F.avg(F.when(F.col("months") == months, error)) for months in horizons)
        )

    scored, metrics = materialize_with_metrics(
        weighted.select("id", "months", "survived", "weight", survival_probability),
        brier_score=compute_brier_scores(F.col("probability")),
        baseline_score=compute_brier_scores(
            _lookup_by_horizon(horizons, baseline_survival)
        ),
    )
    return scored.withColumns(
        {name: _lookup_by_horizon(horizons, values) for name, values in metrics.items()}
    )


def _read_typed_shops_with_cells(
    spark: SparkSession, data_dir: str, as_of: date
) -> DataFrame:
    typed_shops = read_labelled(spark, data_dir, as_of).filter(
        "business_type IS NOT NULL"
    )
    return project_valid_points(typed_shops).withColumns(point_to_cell())


@job
def business_logrank(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Run a log-rank test for survival differences between business types in each 250 m cell."""
    return logrank_test(
        _read_typed_shops_with_cells(spark, data_dir, as_of),
        CELL_COLUMNS,
        "business_type",
    )


@job
def business_contrasts(
    spark: SparkSession,
    data_dir: str,
    false_discoveries: float = 0.05,
    as_of: date = AS_OF,
) -> DataFrame:
    """Test each business type's survival against that of the other shops in its 250 m cell.

    Running thousands of tests yields many false positives, so ``finding`` is only set where the
    q-value is at most ``false_discoveries``, the target false discovery rate.
    """
    shops = _read_typed_shops_with_cells(spark, data_dir, as_of)
    direction = F.expr(
        "if(closures > expected_closures, 'closes sooner', 'lasts longer')"
    )
    finding = F.when(F.col("q_value") <= false_discoveries, direction)
    return with_q_values(
        one_vs_rest_contrasts(shops, CELL_COLUMNS, "business_type")
    ).withColumn("finding", finding)


@job
def metric_intervals(
    spark: SparkSession,
    data_dir: str,
    cutoff_year: int = CUTOFF_YEAR,
    confidence: float = 0.95,
    resamples: int = NUM_RESAMPLES,
) -> DataFrame:
    """Compute bootstrap intervals for baseline C-index and AUCs, to separate gains from noise."""
    test_predictions, master = run_concurrently(
        spark,
        lambda: predict_location_baseline(read_labelled(spark, data_dir), cutoff_year),
        lambda: materialize(
            build_master(mapped_stores(spark, data_dir), CityMeans()).select(
                "is_closed", *BASELINE_SCORES
            )
        ),
    )
    units = {
        "c_index": test_predictions.select(
            survival_unit_columns("c_index", "predicted_days")
        )
    }
    for score in BASELINE_SCORES:
        units[f"auc_{score}"] = master.select(
            classification_unit_columns(f"auc_{score}", score, "is_closed")
        )
    intervals = confidence_intervals(
        reduce(DataFrame.union, units.values()), confidence, resamples
    )
    metrics = create_small_df(spark, [(metric,) for metric in units], "metric string")
    return metrics.join(intervals, "metric", "left").fillna(0, ["unit_count"])
