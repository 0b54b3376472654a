"""An address lookup table built from both permit coordinates and geocoder results.

Most addresses have had several stores. Those with coordinates can locate the others, even if the
address was never geocoded, and can reveal incorrect geocoder results.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize
from shopspan.functions.addresses import normalize_address
from shopspan.jobs import Output, job
from shopspan.operators.consensus import find_consensus_points
from shopspan.operators.lookup import join_lookup
from shopspan.operators.projection import is_in_bounds, with_xy
from shopspan.operators.versions import latest_per_key
from shopspan.plans.collection.ledger import (
    HAS_PERMIT_NUMBER,
    PERMIT_VERSION_COLUMNS,
    with_permit_wgs84,
)
from shopspan.plans.geography.geocoding import get_geocodes_by_refined_address
from shopspan.sources.exports import export_parquet
from shopspan.sources.tables import read_repartitioned, read_table

AGREEMENT_RADIUS_M = 100.0

_IS_FROM_LEDGER = "finding IN ('learned', 'overruled')"


def normalize_permit_locations(permits: DataFrame) -> DataFrame:
    """Return each ledger row's normalized ``address`` and its ``point`` (null if unusable)."""
    permit_points = materialize(
        with_xy(with_permit_wgs84(permits)).selectExpr(
            *("ledger_no", "mgtno", "updatedt", "rdnwhladdr"),
            "if(x IS NULL, NULL, struct(x, y, lat, lon AS lng)) AS point",
        )
    )
    raw_addresses = permit_points.select("rdnwhladdr").distinct()
    normalized = raw_addresses.withColumn("address", normalize_address("rdnwhladdr"))
    return join_lookup(permit_points, normalized, ["rdnwhladdr"]).drop("rdnwhladdr")


def _get_address_votes(locations: DataFrame) -> DataFrame:
    """Return one vote per permit and address, taken from the latest row with coordinates.

    Each row without a permit number counts as a separate vote.
    """
    fallback_key = F.expr(f"if({HAS_PERMIT_NUMBER}, NULL, ledger_no)")
    valid_locations = locations.filter(
        "address != '' AND point IS NOT NULL"
    ).withColumn("alone", fallback_key)
    latest = latest_per_key(
        valid_locations, ["address", "mgtno", "alone"], PERMIT_VERSION_COLUMNS
    )
    return latest.selectExpr("address", "ledger_no AS serial", "point")


def build_gazetteer(
    locations: DataFrame, geocodes: DataFrame, agreement_m: float = AGREEMENT_RADIUS_M
) -> DataFrame:
    """Reconcile permit and geocoder coordinates into a ``finding``, lat and lng per address.

    ``locations`` is the output of ``normalize_permit_locations``. ``support`` counts the permit
    ``votes`` that agree on a consensus point, and ``gap_m`` is that point's distance from the
    geocode in whole metres. The consensus point is used if there is no geocode ('learned') or two
    or more permits contradict it ('overruled'). Otherwise the geocode is kept as 'confirmed',
    'disputed' (by a single permit) or 'unchecked' (no votes). If no point has a strict majority,
    the address is 'scattered' and uses only the geocode, if any.
    """
    valid_geocodes = get_geocodes_by_refined_address(geocodes).filter(
        is_in_bounds("lng", "lat")
    )
    geocode_points = with_xy(valid_geocodes, lon="lng").selectExpr(
        "address", "struct(x, y, lat, lng) AS answer"
    )
    finding = f"""CASE WHEN votes = 0 THEN 'unchecked' WHEN 2 * support <= votes THEN 'scattered'
        WHEN answer IS NULL THEN 'learned' WHEN gap_m <= {float(agreement_m)!r}D THEN 'confirmed'
        WHEN support > 1 THEN 'overruled' ELSE 'disputed' END"""
    return (
        find_consensus_points(_get_address_votes(locations), "address")
        .join(geocode_points, "address", "full")
        .fillna(0, ["votes", "support"])
        .withColumn(
            "gap_m",
            F.expr("bigint(round(hypot(point.x - answer.x, point.y - answer.y)))"),
        )
        .withColumn("finding", F.expr(finding))
        .withColumn("chosen", F.expr(f"if({_IS_FROM_LEDGER}, point, answer)"))
        .select(
            "address",
            "finding",
            "votes",
            "support",
            "gap_m",
            "chosen.lat",
            "chosen.lng",
        )
    )


def geocode_by_address(addresses: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Add each address's lat and lng, and their ``source``: 'ledger', 'geocoder' or 'none'."""
    coordinates = gazetteer.filter("lat IS NOT NULL").selectExpr(
        "address",
        f"if({_IS_FROM_LEDGER}, 'ledger', 'geocoder') AS source",
        "lat",
        "lng",
    )
    return join_lookup(addresses, coordinates, ["address"]).fillna({"source": "none"})


@job
def address_gazetteer(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    agreement_m: float = AGREEMENT_RADIUS_M,
) -> DataFrame:
    """Write ``gazetteer``: each address's coordinates from the geocoder or permit consensus."""
    locations = normalize_permit_locations(
        read_repartitioned(spark, data_dir, "permits")
    )
    gazetteer = build_gazetteer(
        locations, read_table(spark, data_dir, "geocodes"), agreement_m
    )
    return export_parquet(
        gazetteer, Output(spark, "address_gazetteer", out_dir).path("gazetteer")
    )


@job
def gazetteer_recovery(
    spark: SparkSession, data_dir: str, agreement_m: float = AGREEMENT_RADIUS_M
) -> DataFrame:
    """Locate permits without usable coordinates, including those with no geocoder result."""
    locations = normalize_permit_locations(
        read_repartitioned(spark, data_dir, "permits")
    )
    gazetteer = build_gazetteer(
        locations, read_table(spark, data_dir, "geocodes"), agreement_m
    )
    permits_without_coords = locations.filter("point IS NULL").select(
        "ledger_no", "address"
    )
    return geocode_by_address(permits_without_coords, gazetteer).drop("address")
