"""Test address refinement and correction against all-pairs matching. All addresses are synthetic."""

import unicodedata
from datetime import UTC, datetime
from itertools import product

from pyspark.sql import functions as F

from shopspan.operators.house_numbers import interpolate_houses
from shopspan.operators.near_spellings import match_within_one_edit
from shopspan.plans.geography.geocoding import (
    address_interpolation,
    address_refinement,
    geocode_recovery,
    refinement_accuracy,
)
from shopspan.sources.tables import create_small_df
from tests.support import assert_same_rows, append_rows


def test_fuzzy_match_agrees_with_levenshtein_on_all_short_strings(spark, no_broadcast):
    roads = [
        "".join(letters)
        for size in range(6)
        for letters in product("a로🍜", repeat=size)
    ]
    addresses = create_small_df(
        spark, list(product(roads, ["1", "1-2"])), "road string, number string"
    )
    is_reference = F.hash("road", "number") % 6 == 0
    queries = addresses.filter(~is_reference)
    reference = addresses.filter(is_reference)
    expected = (
        queries.join(reference.toDF("other", "number"), "number")
        .filter("levenshtein(road, other) = 1")
        .groupBy("number", "road")
        .agg(F.count("*"), F.expr("if(count(*) = 1, min(other), NULL)"))
    )
    assert_same_rows(
        match_within_one_edit(queries, reference, "road", ["number"]), expected
    )


def test_fuzzy_match_counts_many_candidates_without_join_explosion(spark):
    def make_similar_roads(first_code_point):
        rows = [(f"{chr(first_code_point + n)}로", "1") for n in range(20_000)]
        return create_small_df(spark, rows, "road string, number string")

    matches = match_within_one_edit(
        make_similar_roads(0x20000), make_similar_roads(0x4E00), "road", ["number"]
    )
    assert matches.groupBy("candidates", "match").count().collect() == [
        (20_000, None, 20_000)
    ]


def test_address_refinement_outcomes(spark, tmp_path):
    responses = [
        ("가나로 1", "OK", "1", 2020),
        ("가나로  1, 2층", "OK", "2", 2021),
        ("가나로 1", "ERROR", "3", 2022),
        ("가다로 1", "OK", "4", 2020),
        ("가다로 2", "OK", "5", 2020),
        ("먼길 9", "OK", "*", 2020),
        (", 뒷문", "OK", "6", 2020),
        ("7", "OK", "7", 2020),
    ]
    geocodes = [
        {"address": address, "status": status, "geo_point": {"x": x, "y": "0"}}
        | {"fetched_at": datetime(year, 1, 1, tzinfo=UTC)}
        for address, status, x, year in responses
    ]
    unmatched = ("unmatched", 0, None, None)
    cases = {
        " 가나로 1": ("exact", 0, "가나로 1", 1.0),
        ", 뒷문": ("exact", 0, "", 6.0),
        "가나로 1 , 지하": ("refined", 0, "가나로 1", 2.0),
        unicodedata.normalize("NFD", "가나로 1"): ("refined", 0, "가나로 1", 2.0),
        "가나나로 1": ("corrected", 1, "가나로 1", 2.0),
        "다로 2, 옆": ("corrected", 1, "가다로 2", 5.0),
        "길 7": ("corrected", 1, "7", 7.0),
        "가라로 1": ("ambiguous", 2, None, None),
        **dict.fromkeys(
            ["가나로 2", "나가로 1", "먼길 9", ", 앞문", " ", None], unmatched
        ),
    }
    append_rows(tmp_path, "geocodes", geocodes)
    permits = [
        {"ledger_no": ledger_no, "rdnwhladdr": text}
        for ledger_no, text in enumerate(cases)
    ]
    actual = address_refinement(spark, append_rows(tmp_path, "permits", permits)).drop(
        "lat"
    )
    assert_same_rows(
        actual, [(ledger_no, *row) for ledger_no, row in enumerate(cases.values())]
    )


def test_geocode_recovery_with_refine_matches_address_refinement(
    spark, data_dir, result
):
    recovered = geocode_recovery(spark, data_dir, refine=True).select(
        "ledger_no", "lat", "lng"
    )
    refined = result("address_refinement")
    baseline = result("geocode_recovery")
    expected = refined[refined["ledger_no"].isin(baseline["ledger_no"])][
        recovered.columns
    ].dropna()
    assert_same_rows(recovered.dropna().distinct(), expected.itertuples(index=False))
    assert len(expected) > baseline.dropna(subset="lat")["ledger_no"].nunique()


def test_address_interpolation_outcomes(spark, tmp_path):
    lng_by_house_number = {
        "1": 127.1,
        "9-1": 127.4,
        "9-2": 127.6,
        "12": 128.0,
        "16": 129.0,
        "20": 0.0,
    }
    geocodes = [
        {
            "address": f"가나로 {number}",
            "status": "OK",
            "geo_point": {"x": str(x), "y": "37"},
        }
        | {"fetched_at": datetime(2020, 1, 1, tzinfo=UTC)}
        for number, x in lng_by_house_number.items()
    ]
    unmatched_addresses = [
        "가나로 3\n",
        "가나로 123456",
        "가나로 뒷문",
        "먼길 3",
        "3",
        None,
    ]
    cases = {
        "가나로 20": ("exact", None, 0.0),
        "가다로 12": ("corrected", None, 128.0),
        "가나로 9": ("same_plot", 0, 127.5),
        "가나로 3, 2층": ("between", 2, 127.2),
        "가나로 14-7": ("between", 2, 128.5),
        "가나로 2": ("nearest", 1, 127.1),
        "가나로 22": ("nearest", 6, 129.0),
        **dict.fromkeys(unmatched_addresses, ("unmatched", None, None)),
    }
    append_rows(tmp_path, "geocodes", geocodes)
    permits = [
        {"ledger_no": ledger_no, "rdnwhladdr": text}
        for ledger_no, text in enumerate(cases)
    ]
    actual = address_interpolation(
        spark, append_rows(tmp_path, "permits", permits)
    ).drop("lat")
    assert_same_rows(
        actual, [(ledger_no, *row) for ledger_no, row in enumerate(cases.values())]
    )


def test_interpolates_million_addresses_on_one_road_without_join_explosion(spark):
    houses = spark.range(1_000_000).selectExpr(
        "'대로' AS road", "int(id % 99992) AS house"
    )
    geocoded = houses.filter("house % 10 < 2").selectExpr(
        "*", "house / 8 AS lat", "house % 2 AS lng"
    )
    interpolated = interpolate_houses(houses, geocoded).filter(
        "lat = house / 8 AND lng = house % 2"
    )
    assert dict(interpolated.groupBy("outcome").count().collect()) == {
        "same_plot": 20_000,
        "between": 79_992,
    }


def test_interpolated_coordinates_are_close_to_permit_coordinates(spark, data_dir):
    outcomes = refinement_accuracy(spark, data_dir, within_m=250, interpolate=True)
    estimated = outcomes.filter("outcome IN ('between', 'nearest')").collect()
    assert len(estimated) == 2 and all(row.agreement > 0.85 for row in estimated)
