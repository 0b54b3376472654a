"""Tests for geocoding addresses by consensus of permit locations. Inline addresses are synthetic."""

from datetime import UTC, datetime

from pyspark.sql import functions as F

from shopspan.operators.consensus import find_consensus_points
from shopspan.operators.projection import with_xy
from shopspan.plans.geography.gazetteer import (
    address_gazetteer,
    normalize_permit_locations,
    build_gazetteer,
    gazetteer_recovery,
    geocode_by_address,
)
from shopspan.sources.tables import read_table, create_small_df
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    append_rows,
    physical_plan,
)

HERE, THERE = 127.0, 127.01


def _compute_consensus(votes_df):
    return find_consensus_points(votes_df, "key").select(
        "key", "votes", "support", "point.x"
    )


def test_cluster_spanning_cell_boundary_outvotes_densest_cell(spark):
    xs_by_key = {
        "edge": [-1.0, -1.0, 1.0, 2.0, 900.0, 900.0, 900.0],
        "tie": [0.0, 900.0],
        None: [5.0],
    }
    rows = [(key, n, x) for key, xs in xs_by_key.items() for n, x in enumerate(xs)]
    votes_df = create_small_df(spark, rows, "key string, serial long, x double")
    consensus_df = _compute_consensus(
        votes_df.withColumn("point", F.expr("struct(x, 0D AS y)"))
    )
    assert_same_rows(
        consensus_df, [("edge", 7, 4, 2.0), ("tie", 2, 1, 900.0), (None, 1, 1, 5.0)]
    )


def test_hot_key_is_aggregated_without_window_join_or_collect(spark):
    point_expr = (
        "struct(double(if(id % 4 = 0, id % 1000 * 500, 7)) AS x, 0D AS y) AS point"
    )
    consensus_df = _compute_consensus(
        spark.range(1_000_000).selectExpr("'market' AS key", "id AS serial", point_expr)
    )
    assert not any(
        name in physical_plan(consensus_df) for name in ("Window", "Join", "collect_")
    )
    assert consensus_df.collect() == [("market", 1_000_000, 751_000, 7.0)]


def test_gazetteer_classifies_addresses_and_recovers_coordinates(spark, tmp_path):
    ledger_rows = [
        *(("a", "New 1", HERE), ("b", " New  1, 2F", HERE), ("c", "New 1", THERE)),
        ("d", "Right 1", HERE),
        *((None, "Wrong 1", THERE), (None, "Wrong 1", THERE)),
        *(("e", "Copied 1", HERE), ("e", "Copied 1", THERE), ("e", "Copied 1", THERE)),
        *(("f", "Torn 1", HERE), ("g", "Torn 1", THERE)),
        *(("h", "", HERE), ("i", None, HERE)),
        *(
            ("j", address, "")
            for address in ("New 1, B1", "Wrong 1", "Quiet 1", "Torn 1", "")
        ),
    ]
    permits = [
        {
            "ledger_no": n,
            "mgtno": permit_no,
            "rdnwhladdr": address,
            "x": str(lon),
            "y": "37.5",
        }
        for n, (permit_no, address, lon) in enumerate(ledger_rows)
    ]
    base_geocode = {"status": "OK", "fetched_at": datetime(2026, 1, 1, tzinfo=UTC)}
    geocodes = [
        base_geocode
        | {"address": f"{road} 1", "geo_point": {"x": str(HERE), "y": "37.5"}}
        for road in ("Right", "Wrong", "Copied", "Quiet")
    ]
    append_rows(tmp_path, "permits", permits)
    data_dir = append_rows(tmp_path, "geocodes", geocodes)
    gazetteer_df = address_gazetteer(spark, data_dir)
    expected = [
        ("New 1", "learned", 3, 2, HERE),
        ("Right 1", "confirmed", 1, 1, HERE),
        ("Wrong 1", "overruled", 2, 2, THERE),
        ("Copied 1", "disputed", 1, 1, HERE),
        ("Torn 1", "scattered", 2, 1, None),
        ("Quiet 1", "unchecked", 0, 0, HERE),
    ]
    assert_same_rows(gazetteer_df.drop("gap_m", "lat"), expected)
    assert_matches_sql(gazetteer_df, data_dir, "address_gazetteer")
    expected_recovery = [
        ("ledger", HERE),
        ("ledger", THERE),
        ("geocoder", HERE),
        *[("none", None)] * 2,
    ]
    assert_same_rows(
        gazetteer_recovery(spark, data_dir).select("source", "lng"), expected_recovery
    )


def test_holdout_permits_are_geocoded_near_their_recorded_location(spark, data_dir):
    permits_df = normalize_permit_locations(read_table(spark, data_dir, "permits"))
    is_holdout = F.pmod(F.xxhash64("mgtno"), F.lit(5)) == 0
    geocodes_df = read_table(spark, data_dir, "geocodes")
    gazetteer_df = build_gazetteer(permits_df.filter(~is_holdout), geocodes_df)
    holdout_df = geocode_by_address(
        permits_df.filter(is_holdout).filter("point IS NOT NULL"), gazetteer_df
    )
    ledger_matches_df = with_xy(holdout_df.filter("source = 'ledger'"), lon="lng")
    is_near = "int(hypot(x - point.x, y - point.y) <= 100)"
    count, accuracy = ledger_matches_df.selectExpr(
        "count(*)", f"avg({is_near})"
    ).first()
    assert count > 100 and accuracy > 0.9
