"""Log-rank test for differences in survival between groups, per stratum.

Spark aggregates each stratum to counts per group and duration, which is all the test needs. The
covariance matrix is never materialized: the conjugate gradient solver computes matrix-vector
products with running sums, so time and memory stay linear in the number of aggregated rows.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopspan.execution import register_pickle_by_value
from shopspan.functions.normal import two_sided_p_value
from shopspan.operators.life_table import count_exits_per_day

register_pickle_by_value(__name__)

_RESULT_SCHEMA = "expected array<double>, chi_square double, dof int, p_value double"
_RESULT_TYPES = [pa.list_(pa.float64()), pa.float64(), pa.int32(), pa.float64()]


def chi_square_sf(statistic: float, dof: int) -> float:
    """Return the chi-square upper-tail probability, using the finite series for integer ``dof``."""
    half = statistic / 2
    if half <= 0:
        return 1.0
    powers = (dof / 2 - step for step in range(1, dof // 2 + 1))
    terms = (
        math.exp(power * math.log(half) - half - math.lgamma(power + 1))
        for power in powers
    )
    return min(math.fsum(terms) + (dof % 2) * math.erfc(math.sqrt(half)), 1.0)


def _inverse_quadratic_form(
    matvec: Callable, vector: np.ndarray, preconditioner: np.ndarray
) -> float:
    """Compute ``vector @ inv(M) @ vector`` by conjugate gradients, where ``matvec`` applies M.

    Only components with a nonzero entry in the diagonal ``preconditioner`` are included.
    """
    residual = vector.copy()
    direction = vector * preconditioner
    result = 0.0
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(10 * len(vector)):
        if norm_sq <= 1e-24 * initial_norm_sq:
            break
        product = matvec(direction)
        step = norm_sq / (direction @ product)
        result += step * norm_sq
        residual -= step * product
        norm_sq, prev_norm_sq = residual @ (residual * preconditioner), norm_sq
        direction = residual * preconditioner + norm_sq / prev_norm_sq * direction
    return float(result)


def _test_stratum(
    group: np.ndarray, days: np.ndarray, exits: np.ndarray, closures: np.ndarray
) -> tuple:
    time_idx = np.unique(days, return_inverse=True)[1]

    def sum_at_risk(weights: np.ndarray) -> np.ndarray:
        return np.bincount(time_idx, weights)[::-1].cumsum()[::-1]

    def sum_exposure(rates: np.ndarray) -> np.ndarray:
        """Sum the daily rate times the number at risk over all days, per group."""
        return np.bincount(group, exits * rates.cumsum()[time_idx])

    at_risk = sum_at_risk(exits)
    events = np.bincount(time_idx, closures)
    expected = sum_exposure(events / at_risk)
    var_factor = events * (at_risk - events) / np.maximum(at_risk - 1, 1) / at_risk
    diagonal = sum_exposure(var_factor)
    # Risk sets only shrink, so these groups were all at risk at the first closure. Drop one, as
    # it is linearly dependent on the rest.
    is_free = diagonal > 0
    is_free[diagonal.argmax()] = False
    if not is_free.any():
        return expected, None, 0, None

    def covariance_matvec(vector: np.ndarray) -> np.ndarray:
        return diagonal * vector - sum_exposure(
            var_factor / at_risk * sum_at_risk(exits * vector[group])
        )

    preconditioner = np.divide(1, diagonal, out=np.zeros_like(diagonal), where=is_free)
    statistic = _inverse_quadratic_form(
        covariance_matvec, np.bincount(group, closures) - expected, preconditioner
    )
    dof = int(is_free.sum())
    return expected, statistic, dof, chi_square_sf(statistic, dof)


def _test_strata(strata: pa.Array) -> pa.Array:
    """Run the log-rank test on each stratum, given as one list of daily counts per group."""
    results = []
    for stratum in strata:
        groups = stratum.values
        counts = (field.to_numpy() for field in groups.flatten().flatten())
        results.append(_test_stratum(groups.value_parent_indices().to_numpy(), *counts))
    fields = [field.split()[0] for field in _RESULT_SCHEMA.split(", ")]
    return pa.array(results, pa.struct(zip(fields, _RESULT_TYPES)))


def logrank_test(labels: DataFrame, strata: Sequence[str], group: str) -> DataFrame:
    """Return store_count, closures and expected_closures per group, with its stratum's test result.

    ``chi_square`` uses the full hypergeometric covariance, so ties are handled exactly. ``dof`` is
    the number of groups with nonzero variance minus one; if it is 0, the statistic and ``p_value``
    are null.
    """
    per_group = (
        count_exits_per_day(labels, [*strata, group])
        .repartition(*strata)
        .groupBy(*strata, group)
        .agg(
            F.sum("exits").alias("store_count"),
            F.sum("closures").alias("closures"),
            F.collect_list(F.struct("duration_days", "exits", "closures")).alias(
                "days"
            ),
        )
    )
    members = F.sort_array(
        F.collect_list(F.struct(group, "store_count", "closures", "days"))
    )
    logrank_udf = F.arrow_udf(_test_strata, _RESULT_SCHEMA).asNondeterministic()
    return (
        per_group.groupBy(*strata)
        .agg(members.alias("members"))
        .withColumn("test", logrank_udf("members.days"))
        .select(*strata, "test", F.posexplode("members").alias("number", "member"))
        .select(
            *strata,
            *(f"member.{name}" for name in (group, "store_count", "closures")),
            F.expr("test.expected[number] AS expected_closures"),
            *(f"test.{name}" for name in ("chi_square", "dof", "p_value")),
        )
    )


def _deviance(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, 2 * observed * F.log(observed / expected)).otherwise(
        0.0
    )


def one_vs_rest_contrasts(
    labels: DataFrame, strata: Sequence[str], group: str
) -> DataFrame:
    """Compare each group's closures with those of all other groups in its stratum.

    ``hazard_ratio`` is the group's observed-to-expected closure ratio divided by that of the rest,
    or null if the rest had no closures. ``p_value`` comes from a likelihood-ratio test on the two
    counts, because the usual chi-square overstates the significance of an early closure in a
    single-shop group. Both are null unless the group and at least one other were at risk on a day
    with a closure.
    """
    window = Window.partitionBy(*strata)
    at_risk = F.sum("exits").over(window.orderBy(F.desc("duration_days")))
    cum_hazard = F.sum(F.col("closures") / F.col("at_risk")).over(
        window.orderBy("duration_days")
    )
    closures = F.col("closures")
    expected = F.col("expected_closures")
    temp_cols = {
        "other_closures": F.sum(closures).over(window) - closures,
        "other_expected": F.sum(expected).over(window) - expected,
        "is_tested": (expected > 0) & (F.count_if(expected > 0).over(window) > 1),
    }
    other_closures, other_expected, is_tested = map(F.col, temp_cols)
    hazard_ratio = F.try_divide(closures * other_expected, expected * other_closures)
    deviance = _deviance(closures, expected) + _deviance(other_closures, other_expected)
    return (
        count_exits_per_day(labels, [*strata, group])
        .withColumn("at_risk", at_risk)
        .withColumn("hazard", cum_hazard)
        .groupBy(*strata, group)
        .agg(
            F.sum("exits").alias("store_count"),
            F.sum("closures").alias("closures"),
            F.expr("sum(exits * hazard) AS expected_closures"),
        )
        .withColumns(temp_cols)
        .withColumn("hazard_ratio", F.when(is_tested, hazard_ratio))
        .withColumn(
            "z",
            F.when(is_tested, F.sqrt(F.greatest(F.round(deviance, 12), F.lit(0.0)))),
        )
        .withColumn("p_value", two_sided_p_value(F.col("z")))
        .drop("z", *temp_cols)
    )
