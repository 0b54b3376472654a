"""Tests for the column expressions, using the kinds of values found in real extracts."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from shopspan.functions.durations import calendar_months
from shopspan.functions.json_text import (
    is_json,
    parse_json,
    get_string_field,
    set_string_field,
)
from shopspan.functions.sampling import is_held_out
from shopspan.functions.status import closed_by_date, closed_by_status, permit_status
from shopspan.functions.text import address_key, parse_date, parse_number
from shopspan.sources.tables import create_small_df


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each input to its expected output."""

    def check_cases(expression, cases, schema="text string"):
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        results = create_small_df(spark, rows, schema).select(expression).collect()
        assert dict(zip(cases, (row[0] for row in results))) == cases

    return check_cases


def test_parse_number(check):
    valid = {
        "12": 12.0,
        " -1.5  ": -1.5,
        "+.5": 0.5,
        "7.": 7.0,
        "1.88E+05": 188000.0,
        "0": 0.0,
    }
    invalid = [
        "*",
        "None",
        "nan",
        "Infinity",
        "1,200",
        "12d",
        "1e999",
        "",
        " ",
        "\t1",
        "1\n",
        "１",
        ".",
    ]
    check(parse_number("text"), valid | dict.fromkeys([*invalid, None]))


def test_parse_date(check):
    valid = {
        "20240229": date(2024, 2, 29),
        " 2024-02-29  ": date(2024, 2, 29),
        "16780101": date(1678, 1, 1),
        "2261-12-31": date(2261, 12, 31),
    }
    out_of_range = [
        "20230229",
        "20231301",
        "20230100",
        "16771231",
        "22620101",
        "00000000",
        "99991231",
    ]
    malformed = [
        "201911",
        "2011-7-4",
        "2014.03.05",
        "2024-0229",
        "20240229\n",
        "미상",
        "",
        None,
    ]
    check(parse_date("text"), valid | dict.fromkeys(out_of_range + malformed))


def test_address_key_normalizes_only_spaces(check):
    cases = {"  A  b 1 ": "A b 1", "a\tb": "a\tb", "   ": None, "": None, None: None}
    check(address_key("text"), cases)


def test_status_is_closed_unless_it_contains_an_open_keyword(check):
    cases = {
        ("영업/정상", "폐업"): 0,
        ("폐업 후 영업", None): 0,
        ("", "정상"): 0,
        (None, "영업"): 0,
        (" ", "영업"): 1,
        ("폐업", "정상"): 1,
        ("휴업", None): 1,
        (None, None): 1,
    }
    check(
        closed_by_status(permit_status("status", "detail")),
        cases,
        "status string, detail string",
    )


def test_any_non_blank_closure_date_means_closed(check):
    blank = dict.fromkeys([None, "", "    ", "None", "nan"], 0)
    check(
        closed_by_date("text"),
        blank | dict.fromkeys(["20200101", "unknown", " None", "NaN"], 1),
    )


def test_calendar_months(check):
    cases = {
        (date(2018, 3, 1), date(2019, 8, 31)): 17,
        (date(2023, 1, 31), date(2023, 2, 28)): 0,
        (date(2023, 1, 15), date(2023, 2, 15)): 1,
        (date(2023, 3, 10), date(2023, 3, 9)): -1,
        (date(2023, 3, 10), None): None,
    }
    check(calendar_months("opened", "closed"), cases, "opened date, closed date")


def test_is_json_rejects_malformed_input_and_trailing_content(check):
    # The malformed inputs are synthetic.
    valid = ["{}", ' [1, {"a": null}]\n', "null", '"text"', "1e3", '{"a": 1, "a": 2}']
    malformed = [
        "",
        " ",
        '{"a": [1,',
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        "<html>",
        '"a\nb"',
        "01",
    ]
    trailing_content = [
        "{} {}",
        "{},{}",
        "{}]",
        "{} x",
        '{}],"mark":0}',
        '{}],"other":[',
    ]
    check(
        is_json("text"),
        dict.fromkeys(valid, True)
        | dict.fromkeys([*malformed, *trailing_content, None], False),
    )


def test_parse_json_returns_null_on_schema_mismatch(check):
    cases = {
        '{"a": [1, 2], "b": 3}': [1, 2],
        '{"a": [1, {}]}': None,
        '[{"a": [1]}]': None,
        '{"A": [1]}': None,
    }
    check(parse_json("text", "struct<a: array<int>>")["a"], cases)


def test_get_string_field_returns_only_top_level_strings(check):
    null_cases = [
        '{"line": 2}',
        '{"line": ["a"]}',
        '{"line": null}',
        '{"x": {"line": "a"}}',
        '["line"]',
        "{",
    ]
    cases = {'{"n": 1, "line": "\\u0032, 3"}': "2, 3", '{"line": ""}': ""}
    check(get_string_field("text", "line"), cases | dict.fromkeys([*null_cases, None]))


def test_set_string_field_preserves_other_fields(check):
    cases = {
        '{"exits": 5, "line": "old", "tags": ["a", null], "x": null}': (
            '{"exits":5,"tags":["a",null],"x":null,"line":"new"}'
        ),
        **dict.fromkeys(["{}", "[1]", "not json", None], '{"line":"new"}'),
    }
    check(set_string_field("text", "line", F.lit("new")), cases)


def test_holdout_selects_one_fifth_regardless_of_partitioning(spark):
    def get_holdout_ids(df):
        return {row.id for row in df.filter(is_held_out("id")).collect()}

    holdout_ids = get_holdout_ids(spark.range(0, 50_000, 5, numPartitions=1))
    assert abs(len(holdout_ids) - 2000) <= 160
    assert holdout_ids == get_holdout_ids(spark.range(49_995, -1, -5, numPartitions=7))
