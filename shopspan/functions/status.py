"""Derive a shop's closure status from the permit ledger."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopspan.functions.text import as_column, empty_to_null

# Korean status keywords that indicate an open shop: "trading" and "normal".
_OPEN_STATUS_KEYWORDS = ("영업", "정상")
# Placeholder strings that exports write for a null closure date.
_NULL_STRINGS = ("None", "nan")


def permit_status(status: Column | str, detail: Column | str) -> Column:
    """Return the status, falling back to the detailed status and then to the empty string."""
    return F.coalesce(empty_to_null(status), as_column(detail), F.lit(""))


def closed_by_status(status: Column) -> Column:
    """Return 0 if the status has an open keyword, else 1. Suspended and unknown count as closed."""
    trading, normal = _OPEN_STATUS_KEYWORDS
    return F.when(status.contains(trading) | status.contains(normal), 0).otherwise(1)


def closed_by_date(close_ymd: Column | str) -> Column:
    """Return 1 if a closure date is set, even if invalid, else 0. For extracts without a status."""
    close_ymd = as_column(close_ymd)
    return F.when(
        (F.trim(close_ymd) != "") & ~close_ymd.isin(*_NULL_STRINGS), 1
    ).otherwise(0)
