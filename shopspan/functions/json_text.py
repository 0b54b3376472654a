"""Strict JSON parsing.

``from_json`` is permissive: it accepts single quotes and NaN, keeps fields parsed before an error
and ignores content after the first value. A malformed response must not yield a partial result.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from shopspan.functions.text import as_column

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def _parse_with_sentinels(text: Column, schema: str) -> Column:
    """Return an array whose first element is the parsed value, or null if parsing fails.

    The text is embedded in an object between two sentinel keys derived from its hash. These are
    the only keys in the parsed object if and only if the text is exactly one complete value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(
        F.lit('{"fence":{"'),
        sentinel,
        F.lit('":'),
        text,
        F.lit(',"/'),
        sentinel,
        F.lit('":null}}'),
    )
    parsed = F.from_json(
        wrapped, f"fence map<string, {schema}>, damage string", _STRICT_JSON_OPTIONS
    )
    expected_keys = F.array(sentinel, F.concat(F.lit("/"), sentinel))
    valid = F.filter(
        F.array(parsed),
        lambda p: p["damage"].isNull() & (F.map_keys(p["fence"]) == expected_keys),
    )
    return F.map_values(F.get(valid, 0)["fence"])


def parse_json(text: Column | str, schema: str) -> Column:
    """Parse the text, returning null unless all of it is valid JSON matching ``schema``."""
    return F.get(_parse_with_sentinels(as_column(text), schema), 0)


def is_json(text: Column | str) -> Column:
    """Return whether the entire text is valid JSON, regardless of schema."""
    return _parse_with_sentinels(as_column(text), "string").isNotNull()


def get_string_field(text: Column | str, name: str) -> Column:
    """Return a top-level field of a JSON object if it is a string, otherwise null."""
    field = parse_json(text, f"struct<`{name}`: variant>")[name]
    strings = F.filter(
        F.array(field), lambda value: F.schema_of_variant(value) == "STRING"
    )
    return F.get(strings, 0).cast("string")


def set_string_field(text: Column | str, name: str, value: Column) -> Column:
    """Add or replace a field in a JSON object. Any other input is treated as an empty object."""
    other_fields = F.map_filter(
        parse_json(text, "map<string, variant>"), lambda key, _: key != name
    )
    new_field = F.create_map(F.lit(name), value.cast("variant"))
    return F.to_json(F.coalesce(F.map_concat(other_fields, new_field), new_field))
