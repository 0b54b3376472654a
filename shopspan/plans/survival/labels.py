"""Labels, durations and train/test splits of the shop table for survival models."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.functions.durations import calendar_months, days_to_months
from shopspan.functions.sampling import is_held_out
from shopspan.jobs import job
from shopspan.settings import AS_OF, CUTOFF_YEAR
from shopspan.sources.tables import read_table


def _is_closed() -> Column:
    return F.coalesce("is_closed", F.lit(False)).alias("is_closed")


def is_opened_since(year: int) -> Column:
    """Return the test set predicate of a temporal split. Comparing dates allows filter pushdown."""
    return F.col("open_date") >= date(year, 1, 1)


def with_labels(stores: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add ``duration_days``, ``duration`` and ``event``, keeping shops observed for at least a day.

    ``is_closed`` determines ``event``, even when it conflicts with ``close_date``.
    """
    days = F.datediff(F.coalesce("close_date", F.lit(as_of)), "open_date")
    labels = {
        "duration_days": days,
        "duration": days_to_months(days),
        "event": _is_closed().cast("int"),
    }
    return stores.withColumns(labels).filter("duration_days > 0")


def survival_bound_columns() -> dict[str, Column]:
    """Return the duration as ``y_lower`` and ``y_upper``; ``y_upper`` is infinite if censored."""
    upper = F.when(F.col("event") == 1, F.col("duration")).otherwise(math.inf)
    return {"y_lower": F.col("duration"), "y_upper": upper}


def read_labelled(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    return with_labels(read_table(spark, data_dir, "stores"), as_of)


@job
def survival_labels(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each shop's duration, event and lifetime bounds; open shops are right-censored."""
    shops = read_labelled(spark, data_dir, as_of)
    return shops.select("id", "duration_days", "duration", "event").withColumns(
        survival_bound_columns()
    )


@job
def calendar_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shop's lifetime in whole calendar months, or null if either date is missing."""
    months = calendar_months("open_date", "close_date").alias("duration_months")
    return read_table(spark, data_dir, "stores").select("id", months, _is_closed())


@job
def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shops to a reproducible random 80/20 train/test split."""
    stores = read_table(spark, data_dir, "stores")
    return stores.select("id", _is_closed(), is_held_out("id").alias("is_test"))


@job
def temporal_split(
    spark: SparkSession, data_dir: str, cutoff_year: int = CUTOFF_YEAR
) -> DataFrame:
    """Split shops with a known open date into train and test sets at ``cutoff_year``."""
    return (
        read_table(spark, data_dir, "stores")
        .filter("open_date IS NOT NULL")
        .select(
            "id",
            "open_date",
            "close_date",
            _is_closed(),
            F.year("open_date").alias("open_year"),
            is_opened_since(cutoff_year).alias("is_test"),
        )
    )
