"""Kaplan-Meier survival estimates from censored durations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspan.functions.durations import days_to_months


def count_exits_per_day(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count ``exits`` (closed or censored) and ``closures`` per group and ``duration_days``.

    Each group is reduced to at most one row per day of its longest duration, regardless of size.
    """
    return labels.groupBy(*by, "duration_days").agg(
        F.count("*").alias("exits"), F.sum("event").alias("closures")
    )


def life_table(labels: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extend ``count_exits_per_day`` with ``duration`` in months, ``at_risk`` and ``survival``."""
    window = Window.partitionBy(*by).orderBy("duration_days")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    at_risk = (
        F.sum("exits").over(full_window)
        - F.sum("exits").over(running_window)
        + F.col("exits")
    )
    return (
        count_exits_per_day(labels, by)
        .withColumns({"duration": days_to_months("duration_days"), "at_risk": at_risk})
        .withColumn(
            "survival",
            F.product(1 - F.col("closures") / F.col("at_risk")).over(running_window),
        )
    )


def survival_at(months: Column | float) -> Column:
    """Aggregate a group's life table to its survival probability at ``months``."""
    return F.coalesce(
        F.min(F.when(F.col("duration") <= months, F.col("survival"))), F.lit(1.0)
    )


def count_at_risk(months: Column | float) -> Column:
    """Aggregate a group's life table to the number of shops observed for at least ``months``."""
    return F.coalesce(
        F.sum(F.when(F.col("duration") >= months, F.col("exits"))), F.lit(0)
    )


def median_lifetime() -> Column:
    """Aggregate a group's life table to its median survival time in months; null if not reached."""
    # Allow for floating-point error in a product that should be exactly 0.5.
    return F.min(F.when(F.col("survival") <= 0.5 + 1e-9, F.col("duration")))
