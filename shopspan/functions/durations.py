"""Shop lifetime in fractional months or whole calendar months."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopspan.functions.text import as_column
from shopspan.settings import DAYS_PER_MONTH


def days_to_months(days: Column | str) -> Column:
    """Convert days to fractional average-length months, the time unit used by all models."""
    return as_column(days) / DAYS_PER_MONTH


def calendar_months(start: Column | str, end: Column | str) -> Column:
    """Count whole calendar months. Unlike ``months_between``, 31 January to 28 February is 0."""
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    return months - (F.dayofmonth(end) < F.dayofmonth(start)).cast("int")
