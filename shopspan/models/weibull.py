"""Maximum-likelihood Weibull lifetimes per group, with right-censoring."""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from shopspan.execution import register_pickle_by_value
from shopspan.functions.durations import days_to_months
from shopspan.operators.life_table import count_exits_per_day

register_pickle_by_value(__name__)

_FIT_SCHEMA = """
    store_count bigint, closures bigint, shape double, scale_months double, median_months double,
    log_likelihood double"""
_LOG_SHAPE_RANGE = (-10.0, 50.0)
_BISECTION_STEPS = 64


def _maximise_likelihood(
    months: np.ndarray, exits: np.ndarray, closures: np.ndarray
) -> dict[str, float]:
    """Estimate the Weibull parameters by bisection on the log of the shape.

    For a given shape the optimal scale has a closed form, and the derivative of the profile
    log-likelihood decreases monotonically with the shape.
    """
    max_duration = months.max()
    event_count = closures.sum()
    log_time = np.log(months / max_duration)
    mean_log_event_time = closures @ log_time / event_count
    low, high = _LOG_SHAPE_RANGE
    for _ in range(_BISECTION_STEPS):
        middle = (low + high) / 2
        shape = math.exp(middle)
        exposure = exits * np.exp(shape * log_time)
        is_increasing = (
            1 / shape + mean_log_event_time > exposure @ log_time / exposure.sum()
        )
        low, high = (middle, high) if is_increasing else (low, middle)
    log_rate = math.log(event_count / exposure.sum())
    scale = max_duration * math.exp(-log_rate / shape)
    return {
        "store_count": exits.sum(),
        "closures": event_count,
        "shape": shape,
        "scale_months": scale,
        "median_months": scale * math.log(2) ** (1 / shape),
        "log_likelihood": event_count
        * (
            math.log(shape / max_duration)
            + log_rate
            + (shape - 1) * mean_log_event_time
            - 1
        ),
    }


def fit_weibull(labels: DataFrame, by: Sequence[str]) -> DataFrame:
    """Fit a Weibull distribution to each group with at least two distinct closure durations.

    The likelihood depends only on the counts per duration in days, so Spark aggregates each group
    first and passes only that small table to the solver.
    """

    def fit_group(pdf: pd.DataFrame) -> pd.DataFrame:
        if (pdf["closures"] > 0).sum() < 2:
            return pd.DataFrame()
        pdf = pdf.sort_values("duration")
        fit = _maximise_likelihood(
            *(pdf[name].to_numpy() for name in ("duration", "exits", "closures"))
        )
        return pdf[list(by)].head(1).assign(**fit)

    daily_counts = count_exits_per_day(labels, by).withColumn(
        "duration", days_to_months("duration_days")
    )
    schema = f"{labels.select(*by).schema.toDDL()}, {_FIT_SCHEMA}"
    return daily_counts.groupBy(*by).applyInPandas(fit_group, schema)
