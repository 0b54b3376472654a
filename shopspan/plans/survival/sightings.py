"""Lifetime bounds derived from permit version history, and interval-censored survival curves."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.functions.durations import days_to_months
from shopspan.functions.text import parse_date
from shopspan.jobs import Output, job
from shopspan.models.bounded_likelihood import DISTRIBUTIONS
from shopspan.models.lifetime import fit_lifetime_model
from shopspan.operators.interval_curves import fit_interval_censored_curves
from shopspan.operators.lookup import join_lookup
from shopspan.plans.collection.ledger import HAS_PERMIT_NUMBER, PERMIT_VERSION_COLUMNS
from shopspan.plans.collection.stores import permit_is_closed
from shopspan.settings import AS_OF
from shopspan.sources.tables import read_table

_CURVE_MONTHS = tuple(range(0, 121, 6))
_UPDATE_DATE_UTC_SQL = "date_from_unix_date(int(floor(unix_seconds(updatedt) / 86400)))"


def _get_current_permits(versions: DataFrame, as_of: date) -> DataFrame:
    """Return the latest version of each permit opened before ``as_of``.

    The ``trading`` column is the last date on which the permit was observed open.
    """
    permit_fields = F.struct(
        F.col("uptaenm").alias("business_type"),
        parse_date("apvpermymd").alias("open_date"),
        parse_date("dcbymd").alias("close_date"),
        "is_closed",
    )
    is_valid_close = (F.col("open_date") < F.col("close_date")) & (
        F.col("close_date") <= as_of
    )
    return (
        versions.groupBy("mgtno")
        .agg(
            F.max_by(permit_fields, F.struct(*PERMIT_VERSION_COLUMNS)).alias("current"),
            F.expr("max(if(is_closed, NULL, seen)) AS trading"),
        )
        .selectExpr(
            "mgtno", "current.*", "greatest(trading, current.open_date) AS trading"
        )
        .filter(F.col("open_date") < as_of)
        .withColumn("close_date", F.when(is_valid_close, F.col("close_date")))
    )


def derive_bounds_from_versions(permits: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Return each permit's type, ``open_date``, ``evidence`` and lifetime bounds in months.

    The bounds are ``y_lower`` and ``y_upper``. The latest version determines whether and when the
    permit closed. ``evidence`` is 'trading' for an open permit, and 'dated' if the closing date is
    after the opening date and on or before ``as_of``. Any other closure is 'undated' and is
    interval-censored: it falls after the last date the permit was observed open, and on or before
    the next date it was observed closed (``as_of`` if there is none). Permits without a number or
    without an opening date before ``as_of`` are excluded.
    """
    update_date = F.expr(_UPDATE_DATE_UTC_SQL)
    status_columns = {
        "seen": F.when(update_date < as_of, update_date),
        "is_closed": permit_is_closed() == 1,
    }
    versions = permits.filter(HAS_PERMIT_NUMBER).withColumns(status_columns)
    shops = materialize(_get_current_permits(versions, as_of))
    undated = shops.filter("is_closed AND close_date IS NULL").select(
        "mgtno", "trading"
    )
    first_seen_closed = (
        join_lookup(
            versions.filter("is_closed").select("mgtno", "seen"),
            undated,
            ["mgtno"],
            "inner",
        )
        .filter("seen > trading")
        .groupBy("mgtno")
        .agg(F.min("seen").alias("closed"))
    )
    is_open = ~F.col("is_closed")
    as_of_date = F.lit(as_of)
    evidence = (
        F.when(is_open, "trading")
        .when(F.isnull("close_date"), "undated")
        .otherwise("dated")
    )
    lower_date = F.when(is_open, as_of_date).otherwise(
        F.coalesce("close_date", "trading")
    )
    upper_months = days_to_months(
        F.datediff(F.coalesce("close_date", "closed", as_of_date), "open_date")
    )
    return join_lookup(shops, first_seen_closed, ["mgtno"]).select(
        "mgtno",
        "business_type",
        "open_date",
        evidence.alias("evidence"),
        days_to_months(F.datediff(lower_date, "open_date")).alias("y_lower"),
        F.when(is_open, float("inf")).otherwise(upper_months).alias("y_upper"),
    )


@job
def permit_life_bounds(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute each permit's lifetime bounds, using its version history for undated closures."""
    return derive_bounds_from_versions(read_table(spark, data_dir, "permits"), as_of)


@job
def interval_survival_curves(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    months: Sequence[int] = _CURVE_MONTHS,
    as_of: date = AS_OF,
) -> DataFrame:
    """Fit nonparametric and parametric survival curves for each business type.

    Uses ``permit_life_bounds``. ``survival`` is the nonparametric estimate, so deviations from it
    show at which ages a parametric model fits poorly. The ``distributions`` report lists each
    distribution's shape and log-likelihood; a higher log-likelihood means a better fit.
    """
    bounds = materialize(permit_life_bounds(spark, data_dir, as_of).drop("mgtno"))
    fit_tasks = (
        partial(fit_lifetime_model, bounds, (), name, curved=True)
        for name in DISTRIBUTIONS
    )
    curves, *models = run_concurrently(
        spark,
        lambda: materialize(
            fit_interval_censored_curves(bounds, ["business_type"], months)
        ),
        *fit_tasks
    )
    fit_stats = {}
    for model in models:
        fit_stats[model.distribution] = {
            "shape": model.shape,
            "log_likelihood": model.log_likelihood,
        }
        fitted_survival = model.chance_of_outlasting(F.col("months")).alias(
            model.distribution
        )
        curves = model.with_factors(curves).select(*curves.columns, fitted_survival)
    Output(spark, "interval_survival_curves", out_dir).report(
        "distributions", fit_stats
    )
    return curves
