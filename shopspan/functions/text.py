"""Strict parsers for the numbers, dates and addresses that the sources store as strings."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark's built-in casts are too permissive: they accept '12d', 'nan' and '2011-7-4'.
_NUMBER_PATTERN = r"^ *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_DATE_PATTERN = r"^ *(?:[0-9]{8}|[0-9]{4}-[0-9]{2}-[0-9]{2}) *\z"

# Years outside this range, as in '00000000' and '99991231', are placeholders.
FIRST_YEAR, LAST_YEAR = 1678, 2261


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def finite_or_null(value: Column | str) -> Column:
    """Replace NaN and infinite doubles with null."""
    # x % inf is NaN only for non-finite x. Unlike a CASE, it evaluates the value once.
    return F.nanvl(as_column(value) % math.inf, F.lit(None))


def parse_number(text: Column | str) -> Column:
    """Parse a finite, optionally space-padded decimal. Masked values such as '*' become null."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER_PATTERN), finite_or_null(text.try_cast("double")))


def parse_date(text: Column | str) -> Column:
    """Parse an optionally space-padded yyyyMMdd or yyyy-MM-dd date. Invalid dates become null."""
    text = as_column(text)
    trimmed = F.trim(text)
    in_range = (trimmed >= str(FIRST_YEAR)) & (trimmed < str(LAST_YEAR + 1))
    dash = F.lit("-")
    iso_date = F.overlay(F.overlay(F.replace(trimmed, dash), dash, 7, 0), dash, 5, 0)
    return F.when(in_range & text.rlike(_DATE_PATTERN), iso_date.try_cast("date"))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    text = as_column(text)
    return F.when(text != "", text)


def address_key(address: Column | str) -> Column:
    """Trim an address and collapse repeated spaces, returning null if the result is empty."""
    return empty_to_null(F.regexp_replace(F.trim(address), " {2,}", " "))
