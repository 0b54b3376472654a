"""Inverse probability of censoring weights (IPCW) for shop survival outcomes."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopspan.operators.life_table import life_table
from shopspan.operators.lookup import Lookup


def with_censoring_weights(labels: DataFrame, horizons: Sequence[int]) -> DataFrame:
    """Return one row per labelled shop and horizon (``months``), with ``survived`` and ``weight``.

    The weight is the inverse Kaplan-Meier probability of being uncensored just before the horizon
    if the shop survived, or just before its closure otherwise (Graf et al., 1999). Shops censored
    before the horizon get weight 0. ``labels`` is read twice.
    """
    return fit_censoring_weights(labels, horizons)(labels)


def fit_censoring_weights(
    labels: DataFrame, horizons: Sequence[int]
) -> Callable[[DataFrame], DataFrame]:
    """Estimate the censoring distribution once and return a function that applies the weights.

    The function works like ``with_censoring_weights`` on any DataFrame of shops from ``labels``.
    """
    censoring_table = life_table(labels.withColumn("event", 1 - F.col("event")))
    prev_survival = F.lag("survival", 1, 1.0).over(Window.orderBy("duration_days"))
    censoring_lookup = Lookup(
        censoring_table.select(
            "duration_days",
            prev_survival.alias("_before"),
            F.struct("duration", "survival").alias("_after"),
        ),
        **{
            str(months): F.expr(
                f"min(if(_after.duration < {months}, _after.survival, 1D))"
            )
            for months in horizons
        },
    )
    horizon_probs = F.array(
        *(
            F.struct(
                F.lit(int(months)).alias("months"),
                F.lit(prob).cast("double").alias("_at"),
            )
            for months, prob in censoring_lookup.totals.items()
        )
    )
    return lambda shops: (
        censoring_lookup.join(shops, ["duration_days"], "inner")
        .select("*", F.inline(horizon_probs))
        .select(
            *shops.columns,
            "months",
            F.expr("int(duration > months) AS survived"),
            F.expr("if(duration > months, 1 / _at, event / _before) AS weight"),
        )
    )
