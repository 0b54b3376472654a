"""Cox hazard ratios for competitor and subway features, by shop age."""

import math
from collections.abc import Sequence
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import run_concurrently
from shopspan.functions.grid import CELL_COLUMNS, point_to_cell
from shopspan.jobs import job
from shopspan.models.cox import fit_cox
from shopspan.models.survival import LOCATION_FEATURES
from shopspan.plans.survival.training import City
from shopspan.settings import AS_OF
from shopspan.sources.tables import create_small_df

_EFFECTS_SCHEMA = """from_months double, to_months double, feature string, closures bigint, slope double,
    std_error double, robust_error double, drift double, drift_p_value double"""


def restrict_to_age_interval(shops: DataFrame, start: float, end: float) -> DataFrame:
    """Keep shops still at risk after ``start`` months, and censor closures after ``end`` months."""
    event = F.when(F.col("duration") <= end, F.col("event")).otherwise(0)
    return shops.filter(F.col("duration") > start).withColumn("event", event)


@job
def hazard_ratios_by_age(
    spark: SparkSession,
    data_dir: str,
    ages: Sequence[int] = (12, 36),
    as_of: date = AS_OF,
) -> DataFrame:
    """Estimate each location feature's effect on the closure hazard, overall and by age interval.

    The Cox model assumes no lifetime distribution. ``hazard_ratio`` is per doubling of 1 + feature,
    and ``robust_error`` is the standard error clustered by cell. A small ``drift_p_value``
    indicates non-proportional hazards, which the Weibull models cannot capture.
    ``ages`` are the interval boundaries in months. Closures without a date are excluded.
    """
    shops = City.read(spark, data_dir).training_shops(
        as_of, more=["close_date", "x", "y"]
    )
    shops = shops.filter("event = 0 OR close_date IS NOT NULL").withColumns(
        point_to_cell()
    )
    boundaries = sorted({0.0, *map(float, ages), math.inf})
    bands = list(dict.fromkeys([(0.0, math.inf), *pairwise(boundaries)]))
    tasks = (
        partial(
            fit_cox,
            restrict_to_age_interval(shops, *band),
            LOCATION_FEATURES,
            CELL_COLUMNS,
        )
        for band in bands
    )
    band_effects = zip(bands, run_concurrently(spark, *tasks))
    rows = [(*band, *effect) for band, effects in band_effects for effect in effects]
    return create_small_df(spark, rows, _EFFECTS_SCHEMA).withColumn(
        "hazard_ratio", F.pow(2.0, "slope")
    )
