"""Geocoding of house numbers by interpolating between known addresses on the same road.

Both inputs are first aggregated to one row per road and number. Numbers have at most five digits,
so a road's window holds at most 100,000 rows regardless of address count. No pairwise join is used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_AXES = ("lat", "lng")
_HOUSE_NUMBER_PATTERN = r"^([0-9]{1,5})(-[0-9]+)?\z"


def extract_main_number(number: Column | str) -> Column:
    """Extract the main house number, e.g. 12 from '12' or '12-3'; null for any other format."""
    return F.regexp_extract(number, _HOUSE_NUMBER_PATTERN, 1).try_cast("int")


def _last_known_houses(order: Column) -> Column:
    """Forward-fill the last geocoded even and odd house on each road in the given sort order."""
    window = (
        Window.partitionBy("road")
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    template = "if(lat IS NOT NULL AND house % 2 = {}, struct(house, lat, lng), NULL)"
    return F.array(
        *(
            F.last(F.expr(template.format(parity)), True).over(window)
            for parity in (0, 1)
        )
    )


def interpolate_houses(query_df: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Geocode each distinct ``road`` and ``house`` in ``query_df`` that lies on a known road.

    ``reference_df`` has ``road``, ``house``, ``lat`` and ``lng``; duplicate houses are averaged.
    The result has the same columns plus ``outcome`` and ``number_gap``. The outcome is 'same_plot'
    for an exact match, or 'between' if known houses of the same parity lie below and above it.
    Otherwise the 'nearest' known number is used, preferring the lower on ties. ``number_gap`` is
    the difference in house number to the nearest reference house used.
    """
    houses = (
        reference_df.select("road", "house", *_AXES)
        .unionByName(query_df.selectExpr("road", "house", "true AS is_asked"), True)
        .dropna(subset=["road", "house"])
        .groupBy("road", "house")
        .agg(
            *(F.avg(axis).alias(axis) for axis in _AXES),
            F.max("is_asked").alias("is_asked"),
        )
    )
    candidates_expr = """transform(array_compact(concat(below, above)),
        other -> struct(abs(other.house - house) AS gap, other AS at))"""
    coordinate_exprs = (
        f"""if(outcome = 'between', low.{axis} + (high.{axis} - low.{axis})
            * (house - low.house) / (high.house - low.house), nearest.at.{axis}) AS {axis}"""
        for axis in _AXES
    )
    outcome_expr = """CASE WHEN lat IS NOT NULL THEN 'same_plot'
        WHEN low.house < high.house THEN 'between' ELSE 'nearest' END"""
    gap_expr = "if(outcome = 'between', least(house - low.house, high.house - house), nearest.gap)"
    return (
        houses.withColumn("below", _last_known_houses(F.asc("house")))
        .withColumn("above", _last_known_houses(F.desc("house")))
        .withColumn("nearest", F.array_min(F.expr(candidates_expr)))
        .filter("is_asked AND nearest IS NOT NULL")
        .selectExpr("*", "below[house % 2] AS low", "above[house % 2] AS high")
        .withColumn("outcome", F.expr(outcome_expr))
        .selectExpr(
            "road", "house", "outcome", f"{gap_expr} AS number_gap", *coordinate_exprs
        )
    )
