"""Test jobs on a synthetic town small enough to calculate the expected results by hand.

EPSG:5179 projects 127.5°E, 38°N to (1,000,000, 2,000,000). There, 0.001 degrees is 87.8 m to
the east and 111 m to the north. Measured from that origin, district A spans 0 to 200 m and B 150 to
400 m, and four points lie along one street:

    point      IN_A   IN_BOTH   IN_B   OUTSIDE
    metres       88       176    351       878
    cell_x     4000      4000   4001      4003
"""

import json
import math
from datetime import UTC, date, datetime, timedelta

import pytest

from shopspan.jobs import get_all_jobs
from shopspan.plans.geography.overlap import with_name_match_counts
from shopspan.sources.tables import create_small_df
from tests.support import assert_same_rows, append_rows, physical_plan

IN_A, IN_BOTH, IN_B, OUTSIDE = (
    (lon, 38.001) for lon in (127.501, 127.502, 127.504, 127.51)
)
MISSING_COORDINATES = (0.0, 0.0)
OPEN, CLOSED = "영업", "폐업"
FETCHED_AT = datetime(2026, 4, 1, tzinfo=UTC)


def _table(data_dir, name, columns, *rows):
    return append_rows(
        data_dir, name, [dict(zip(columns.split(), row, strict=True)) for row in rows]
    )


def _make_box(west, east):
    corners = [(west, 0), (east, 0), (east, 200), (west, 200)]
    return [[{"x": 1e6 + x, "y": 2e6 + y} for x, y in corners]]


def _shops(data_dir, *shops):
    """Append (business type, point, open date, days to closure or None, is_closed) store records."""
    rows = [
        (
            shop_id,
            business_type,
            *point,
            open_date,
            None if days is None else open_date + timedelta(days),
            is_closed,
        )
        for shop_id, (business_type, point, open_date, days, is_closed) in enumerate(
            shops, 1
        )
    ]
    columns = "id business_type lon lat open_date close_date is_closed"
    return _table(data_dir, "stores", columns, *rows)


@pytest.fixture(scope="module")
def town(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("town")
    districts = [
        ("A", _make_box(0, 200)),
        ("B", _make_box(150, 400)),
        ("shapeless", None),
    ]
    _table(data_dir, "districts", "bas_id rings", *districts)
    _table(
        data_dir,
        "permits",
        "ledger_no mgtno bplcnm x y trdstatenm apvpermymd rdnwhladdr",
        (1, "a", "Kim s", *map(str, IN_A), CLOSED, "20060101", None),
        (2, "", "Lee", *map(str, IN_A), OPEN, "2016-05-05", None),
        (3, None, "Park", *map(str, IN_BOTH), CLOSED, "20160101", None),
        (4, "d", "Cho", *map(str, IN_B), OPEN, "no date", None),
        (5, "e", "Han", *map(str, OUTSIDE), CLOSED, "20000101", "1 Main"),
        (6, "f", "Yu", "0", "0", OPEN, "20000101", " 1  Main "),
        (7, "g", "Oh", "None", None, OPEN, "20000101", "9 Far"),
        (8, "h", "Im", "", "", OPEN, "20000101", "1 main"),
    )
    _table(
        data_dir,
        "portal_stores",
        "item_no bizesid bizesnm indslclscd lon lat",
        (1, "p", "KIMS", "I2", *IN_A),
        (2, "q", "Cho", "I2", *OUTSIDE),
        (3, "r", "Lee", "i2", *IN_A),
    )
    _table(
        data_dir,
        "geocodes",
        "address status geo_point fetched_at",
        ("1 Main", "OK", dict(zip("xy", map(str, IN_BOTH))), FETCHED_AT),
        ("1 Main", "ERROR", None, FETCHED_AT + timedelta(1)),
        ("9 Far", "OK", {"x": "0", "y": "0"}, FETCHED_AT),
    )
    _table(
        data_dir,
        "poi",
        "id poi_type poi_name lon lat metadata",
        (1, "subway", "Central", *IN_A, '{"line": " 2, 10,,2 "}'),
        (2, "subway", "Central", *MISSING_COORDINATES, '{"line": 2}'),
        (3, "mart", "Big", *OUTSIDE, '{"line": "7"}'),
        (4, None, "Unknown", *IN_BOTH, "{"),
    )
    _table(
        data_dir,
        "living_pop",
        "ymd cell_x cell_y spop",
        ("20240101", 4000, 8000, "10"),
        ("20240101", 4000, 8000, "10"),
        (" 2024-01-01", 4000, 8000, "4e1"),
        ("20240101", 4000, 8000, "*"),
        ("20240101", 4001, 8000, "*"),
        ("20240102", 4001, 8000, "7"),
        ("20240230", 4000, 8000, "99"),
        ("20240101", None, 8000, "99"),
    )
    _table(
        data_dir,
        "area_sales",
        "stdr_yyqu_cd trdar_cd svc_induty_cd thsmon_selng_amt",
        ("20241", "x", "CS100001", "100"),
        ("20241", "x", "CS100001", "*"),
        ("20241", "x", "other", "500"),
        ("20241", None, "CS100001", "0"),
        ("20242", "x", "CS100001", "1,200"),
    )
    _table(
        data_dir,
        "area_traffic",
        "stdr_yyqu_cd trdar_cd tot_flpop_co resdnt_popltn_cnt",
        ("20241", "x", "30", "1"),
        ("20241", "x", "50", "1"),
        ("20241", None, None, "1"),
        ("20242", None, None, "6"),
        ("20242", None, None, "8"),
        ("20243", "y", "*", "9"),
        (None, "y", "5", "5"),
    )
    fields = ("STDR_YYQU_CD", "TRDAR_CD", "SVC_INDUTY_CD", "STOR_CO")
    store_counts = [
        ("20241", "x", "other", 9),
        ("20241", "x", "CS100001", 3),
        ("20241", "x", "CS100001", " 5"),
        ("20242", "x", "CS100001", 0),
        (None, "x", "CS100001", "*"),
    ]
    payload = json.dumps(
        {"VwsmTrdarStorQq": {"row": [dict(zip(fields, row)) for row in store_counts]}}
    )
    api_pages = [(1, "VwsmTrdarStorQq", payload), (2, "VwsmTrdarStorQq", payload[:-1])]
    _table(data_dir, "api_pages", "page_id service payload", *api_pages)
    return _shops(
        data_dir,
        ("cafe", IN_A, date(2005, 6, 1), 761, True),
        ("cafe", IN_BOTH, date(2010, 6, 1), 1522, True),
        ("grill", IN_B, date(2024, 3, 31), None, None),
        (None, OUTSIDE, date(2020, 1, 1), 761, True),
        ("cafe", MISSING_COORDINATES, date(2020, 1, 1), None, False),
    )


def _make_turnover_rows(bas_id, opening_years, closure_years, active_years):
    return [
        (
            bas_id,
            year,
            int(year in opening_years),
            int(year in closure_years),
            int(year in active_years),
        )
        for year in range(2006, 2026)
    ]


BOUNDS = (1e6, 2e6, 1e6 + 400, 2e6 + 200)

# District A's master rows are permits 1, 2, 3 and a portal store, aged 20, 10, 10 and 6 years. B's
# are permits 3 and 4, aged 10 and 6. Permits 1 and 3 are closed. A 761-day lifetime is 25 months.
EXPECTED = {
    "layer_bounds_check": [
        ("permit", 4326, 6, 4, 1, 1, *BOUNDS),
        ("portal", 4326, 2, 1, 1, 0, *BOUNDS),
    ],
    "mapping_rate": [
        ("permit", 0, 4, 3, 3, 2, 2, 2 / 3),
        ("permit", 1, 3, 3, 4, 3, 2, 3 / 4),
        ("portal", 0, 2, 2, 2, 1, 1, 1 / 2),
    ],
    "block_rollup": [("A", 3, 2 / 4)],
    "geocode_recovery": [
        (6, "A", 38.001, 127.502, "mapped"),
        (6, "B", 38.001, 127.502, "mapped"),
        (7, None, 0.0, 0.0, "no_district"),
        (8, None, None, None, "no_answer"),
    ],
    "source_overlap": [
        (1, "p", 0, 1, "closed_in_ledger"),
        (2, "q", 0, 0, "only_listed"),
    ],
    "master_profile": [
        (2006, 1, 0, 1, 2006, 2020, 3, 3),
        (2016, 3, 1, 2, 2006, 2020, 3, 3),
        (2020, 2, 2, 0, 2006, 2020, 3, 3),
    ],
    "closure_baseline_metrics": [
        ("store_age", 3, 3, 1.0, 8 / 9, 4 / 6),
        ("local_competitors", 3, 3, 1.0, 4.5 / 9, 3 / 6),
        ("saturation", 3, 3, 1.0, 1.5 / 9, 2 / 6),
    ],
    "district_profile": [
        ("A", 2, 2, 1, 2, 1, 20.0),
        ("B", 2, 1, 2, 1, 0, 20.0),
        ("shapeless", 0, 0, 0, 0, 0, None),
    ],
    "district_yearly_turnover": [
        *_make_turnover_rows("A", {2010}, {2007, 2014}, {2006, 2010, 2011, 2012, 2013}),
        *_make_turnover_rows(
            "B", {2010, 2024}, {2014}, {2010, 2011, 2012, 2013, 2024, 2025}
        ),
    ],
    "living_pop_daily": [
        (date(2024, 1, 1), 4000, 8000, 4, 1, 20.0, 40.0),
        (date(2024, 1, 1), 4001, 8000, 1, 1, None, None),
        (date(2024, 1, 2), 4001, 8000, 1, 0, 7.0, 7.0),
    ],
    "store_living_pop": [
        (1, 4000, 8000, 3, 20.0),
        (2, 4000, 8000, 3, 20.0),
        (3, 4001, 8000, 0, None),
        (4, 4003, 8000, 0, None),
    ],
    "quarter_means": [
        ("20241", 3, 50.0, 3, 40.0),
        ("20242", 1, None, 2, 7.0),
        ("20243", 0, None, 1, None),
    ],
    "area_store_counts": [
        (1, 2, "20241", "x", 3.0),
        (1, 3, "20241", "x", 5.0),
        (1, 4, "20242", "x", 0.0),
        (1, 5, None, "x", None),
    ],
    "area_quarter_profile": [
        ("20241", "x", (100 + 300) / 2, 4.0, 40.0, 50.0),
        ("20242", "x", (100 + 300 + 500 + 0) / 4, 0.0, None, None),
        ("20243", "y", None, None, None, None),
    ],
    "station_lines": [(1, "10", "Central", 2), (1, "2", "Central", 2)],
    "business_compare": [
        (4000, 8000, "cafe", 2, 2, 37.5, 0.5),
        (4001, 8000, "grill", 1, 0, 25.0, 1.0),
    ],
    "poi_closure_rates": [
        ("subway", 2, 2, 2 / (75 / 12), 1 / (50 / 12), 4 / 3),
        ("mart", 1, 3, 1 / (25 / 12), 2 / (100 / 12), 2.0),
    ],
}


@pytest.mark.parametrize("name", EXPECTED)
def test_job_output_matches_expected_rows(spark, town, name):
    assert_same_rows(get_all_jobs()[name](spark, town), EXPECTED[name])


def test_heatmap_includes_cell_centres(spark, town):
    heatmap = sorted(get_all_jobs()["grid_heatmap"](spark, town).collect())
    assert [row[:5] for row in heatmap] == [
        (4000, 8000, 2, 2, 1.0),
        (4001, 8000, 1, 0, 0.0),
        (4003, 8000, 1, 1, 1.0),
    ]
    assert heatmap[0][5:] == pytest.approx(
        (127.5 + 125 / 87_797, 38 + 125 / 110_952), abs=1e-6
    )


def test_crs_vote_distinguishes_candidate_systems(spark, tmp_path):
    # 38°N lies at a northing of 500,000 in EPSG:5181 and about 300 m lower on the older datum. At a
    # northing of 450,000, 126°E lies at an easting of 111,640 in 5181, 111,830 in 2097 and 111,570
    # in 5174, whose central meridian is 255 m further east.
    points = [
        (200_000, 499_850),
        (111_700, 450_000),
        (954_000, 1_951_000),
        (1e8, 1e8),
        (127, 37),
    ]
    rows = [(ledger_no, str(x), str(y)) for ledger_no, (x, y) in enumerate(points)]
    data_dir = _table(
        tmp_path, "permits", "ledger_no x y", *rows, (9, "450000", "200000")
    )
    hits = {2097: (0, 1), 5174: (1, 1), 5181: (2, 1), 5179: (1, 0)}
    assert_same_rows(
        get_all_jobs()["crs_vote"](spark, data_dir),
        [
            (epsg, axes, 5, n, n / 5)
            for epsg in hits
            for axes, n in zip(("xy", "yx"), hits[epsg])
        ],
    )


def test_cohort_survival_is_null_for_unobserved_horizons(spark, tmp_path):
    data_dir = _shops(
        tmp_path,
        ("cafe", IN_A, date(2024, 1, 1), 100, True),
        ("cafe", IN_A, date(2024, 1, 1), 200, False),
        ("cafe", IN_A, date(2024, 1, 1), None, False),
        (None, IN_A, date(2024, 1, 1), 761, True),
        (None, IN_A, date(2026, 1, 1), None, None),
    )
    assert_same_rows(
        get_all_jobs()["cohort_survival"](spark, data_dir),
        [
            (2024, "cafe", 3, 1, 2 / 3, None, None),
            (2024, None, 1, 1, 1.0, 0.0, 25.0),
            (2026, None, 1, 0, None, None, None),
        ],
    )


def test_unseen_business_type_falls_back_to_overall_baseline(spark, tmp_path):
    train_date = date(2014, 12, 31)
    test_date = date(2015, 1, 1)
    data_dir = _shops(
        tmp_path,
        ("cafe", IN_A, train_date, 761, True),
        (None, IN_A, train_date, 3 * 761, True),
        ("cafe", IN_A, train_date, None, False),
        ("cafe", IN_A, test_date, 761, True),
        ("cafe", IN_A, test_date, 3 * 761, True),
        (None, IN_A, test_date, 3 * 761, True),
        ("new", IN_A, test_date, 761, True),
    )
    overall_rmse = math.sqrt((0 + 50**2 + 0 + 25**2) / 4)
    assert_same_rows(
        get_all_jobs()["duration_baseline_rmse"](spark, data_dir),
        [
            ("cafe", 2, 25.0, math.sqrt(50**2 / 2), overall_rmse),
            (None, 1, 75.0, 0.0, overall_rmse),
            ("new", 1, 50.0, 25.0, overall_rmse),
        ],
    )


def test_counts_name_matches_within_radius_including_hot_keys(spark, no_broadcast):
    shop_schema = "name string, x double, y double"
    branches = [("chain", 30.0 * i, 0.0) for i in range(200)]
    shops = [("solo", 19.0, 19.0), (None, 19.0, 19.0), *branches]
    permits = [
        *(
            ("solo", 19 + 9.9, 19.0, 0),
            ("solo", 19.0, 19 - 9.9, 1),
            ("solo", 25.0, 27.0, 1),
        ),
        *(("solo", 19 + 10.1, 19.0, 0), ("solo", 27.0, 27.0, 0), (None, 19.0, 19.0, 0)),
        *((*branch, 0) for branch in branches * 3),
    ]
    result_df = with_name_match_counts(
        create_small_df(spark, shops, shop_schema),
        create_small_df(spark, permits, f"{shop_schema}, is_closed int"),
        10,
    )
    assert_same_rows(
        result_df,
        [(*shops[0], 1, 2), (*shops[1], 0, 0), *((*b, 3, 0) for b in branches)],
    )


def test_source_overlap_avoids_python_udfs_and_nested_loop_joins(
    spark, town, monkeypatch
):
    plans = []
    original_checkpoint = type(spark.range(0)).checkpoint

    def record_plan_and_checkpoint(df):
        plans.append(physical_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(type(spark.range(0)), "checkpoint", record_plan_and_checkpoint)
    plans.append(physical_plan(get_all_jobs()["source_overlap"](spark, town)))
    assert not any(
        slow_operator in plan
        for plan in plans
        for slow_operator in ("Python", "Arrow", "NestedLoop")
    )
