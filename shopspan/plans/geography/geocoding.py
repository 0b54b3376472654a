"""Geocode permits by road address using cached geocoder results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.functions.addresses import split_address, normalize_address
from shopspan.functions.text import address_key, parse_number
from shopspan.jobs import job
from shopspan.operators.house_numbers import interpolate_houses, extract_main_number
from shopspan.operators.lookup import Lookup, join_lookup
from shopspan.operators.near_spellings import match_within_one_edit
from shopspan.operators.projection import is_in_bounds, with_xy
from shopspan.operators.versions import latest_per_key
from shopspan.plans.collection.ledger import with_permit_wgs84
from shopspan.plans.geography.districts import read_districts
from shopspan.sources.tables import read_repartitioned, read_table

_ADDRESS_PART_COLUMNS = ["road", "number"]


def _deduplicate_geocodes(geocodes: DataFrame, keys: list[str]) -> DataFrame:
    """Keep the latest geocode per key, breaking ties by lowest longitude, then lowest latitude."""
    return latest_per_key(geocodes, keys, ["fetched_at", -F.col("lng"), -F.col("lat")])


def _get_timestamped_geocodes(geocodes: DataFrame) -> DataFrame:
    """Return the latest successful geocode per ``address``, including ``fetched_at``."""
    successful = geocodes.filter("status = 'OK'").select(
        address_key("address").alias("address"),
        parse_number("geo_point.y").alias("lat"),
        parse_number("geo_point.x").alias("lng"),
        "fetched_at",
    )
    return _deduplicate_geocodes(successful.dropna(), ["address"])


def get_best_geocodes(geocodes: DataFrame) -> DataFrame:
    """Return the ``lat`` and ``lng`` of the latest successful geocode per ``address``."""
    return _get_timestamped_geocodes(geocodes).drop("fetched_at")


def geocode_permits(permits: DataFrame, geocodes: DataFrame) -> DataFrame:
    """Return each ``ledger_no`` with its address's ``lat`` and ``lng``, or nulls if unmatched."""
    addresses = permits.select("ledger_no", address_key("rdnwhladdr").alias("address"))
    return join_lookup(addresses, get_best_geocodes(geocodes), ["address"]).drop(
        "address"
    )


def _with_address_parts(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with its normalized address as ``refined``, then add road and number."""
    normalized = materialize(df.withColumn("refined", normalize_address("address")))
    return normalized.withColumns(split_address("refined"))


def get_geocodes_by_refined_address(geocodes: DataFrame) -> DataFrame:
    """Like ``get_best_geocodes``, but deduplicate on the result of ``normalize_address``."""
    normalized = _with_address_parts(_get_timestamped_geocodes(geocodes)).filter(
        "refined != ''"
    )
    return _deduplicate_geocodes(normalized, ["refined"]).selectExpr(
        "refined AS address", "lat", "lng"
    )


def _interpolate_addresses(
    unmatched: DataFrame, known_addresses: DataFrame
) -> DataFrame:
    """Interpolate unmatched addresses by house number from valid geocodes on the same road."""
    house_number = extract_main_number("number").alias("house")
    targets = unmatched.select("address", "road", house_number).filter(
        "road != '' AND house IS NOT NULL"
    )
    reference_points = known_addresses.select("road", house_number, "answer.*").filter(
        is_in_bounds("lng", "lat")
    )
    return join_lookup(
        targets,
        interpolate_houses(targets, reference_points),
        ["road", "house"],
        "inner",
    ).selectExpr(
        "address",
        "outcome",
        "0L AS candidates",
        "struct(string(NULL) AS matched_address, lat, lng) AS answer",
        "number_gap",
    )


def resolve_addresses(
    addresses: DataFrame, geocodes: DataFrame, interpolate: bool = False
) -> DataFrame:
    """Return ``outcome``, ``candidates`` and ``answer`` for each distinct matched ``address``.

    The outcome is 'exact' if the address itself was geocoded, or 'refined' if it matches after
    ``normalize_address``. An address on an unknown road is 'corrected' if exactly one known address
    has the same number and a road name one edit away, and 'ambiguous' if several do. With
    ``interpolate``, unmatched addresses on known roads are estimated by ``interpolate_houses``.
    """
    targets, parsed_geocodes = run_concurrently(
        addresses.sparkSession,
        lambda: _with_address_parts(addresses.select("address").dropna().distinct()),
        lambda: _with_address_parts(_get_timestamped_geocodes(geocodes)),
    )
    geocode_struct = F.struct(F.col("refined").alias("matched_address"), "lat", "lng")
    geocode_lookup = Lookup(
        _deduplicate_geocodes(
            parsed_geocodes.filter("refined != ''"), _ADDRESS_PART_COLUMNS
        ).select(*_ADDRESS_PART_COLUMNS, geocode_struct.alias("answer"))
    )
    exact_geocodes = parsed_geocodes.select(
        "address", geocode_struct.alias("exact")
    ).hint("merge")
    targets = geocode_lookup.join(
        targets.join(exact_geocodes, "address", "left"), _ADDRESS_PART_COLUMNS
    )
    targets = materialize(targets.withColumn("answer", F.coalesce("exact", "answer")))
    direct_matches = targets.filter("answer IS NOT NULL").selectExpr(
        "address",
        "if(exact IS NULL, 'refined', 'exact') AS outcome",
        "0L AS candidates",
        "answer",
    )

    known_roads = geocode_lookup.table.select("road").distinct()
    unknown_road_addresses = materialize(
        join_lookup(targets.filter("answer IS NULL"), known_roads, ["road"], "anti")
    )
    match_inputs = unknown_road_addresses.select(
        _ADDRESS_PART_COLUMNS
    ).distinct(), geocode_lookup.table.select(_ADDRESS_PART_COLUMNS)
    road_matches = match_within_one_edit(*match_inputs, text="road", by=["number"])
    fuzzy_matches = join_lookup(
        unknown_road_addresses, road_matches, _ADDRESS_PART_COLUMNS, "inner"
    ).selectExpr(
        "address",
        "if(candidates = 1, 'corrected', 'ambiguous') AS outcome",
        "candidates",
        "match AS road",
        "number",
    )
    resolved = direct_matches.union(
        geocode_lookup.join(fuzzy_matches, _ADDRESS_PART_COLUMNS).drop(
            *_ADDRESS_PART_COLUMNS
        )
    )
    if not interpolate:
        return resolved
    interpolated = _interpolate_addresses(
        targets.filter("answer IS NULL"), geocode_lookup.table
    )
    return resolved.unionByName(interpolated, allowMissingColumns=True)


def refine_permits(
    permits: DataFrame, geocodes: DataFrame, interpolate: bool = False
) -> DataFrame:
    """Join ``permits`` to the output of ``resolve_addresses`` and flatten the ``answer`` struct.

    Addresses with no match get the outcome 'unmatched'. ``permits`` is read twice.
    """
    addresses = permits.withColumn("address", address_key("rdnwhladdr"))
    resolved = resolve_addresses(addresses, geocodes, interpolate)
    return (
        join_lookup(addresses, resolved, ["address"])
        .fillna({"outcome": "unmatched", "candidates": 0})
        .select(
            *permits.columns, *resolved.drop("address", "answer").columns, "answer.*"
        )
    )


@job
def address_geocoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the geocoded coordinates of each permit's road address."""
    return geocode_permits(
        read_table(spark, data_dir, "permits"), read_table(spark, data_dir, "geocodes")
    )


@job
def address_refinement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geocode permits, tolerating address suffixes, Unicode variants and a one-character typo."""
    permits = read_table(spark, data_dir, "permits").select("ledger_no", "rdnwhladdr")
    return refine_permits(permits, read_table(spark, data_dir, "geocodes")).drop(
        "rdnwhladdr"
    )


@job
def address_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like ``address_refinement``, but also interpolate unknown house numbers along their road.

    Estimates get less precise as ``number_gap`` grows. It is null for rows that were not estimated.
    """
    permits = read_table(spark, data_dir, "permits").select("ledger_no", "rdnwhladdr")
    geocoded = refine_permits(
        permits, read_table(spark, data_dir, "geocodes"), interpolate=True
    )
    return geocoded.select("ledger_no", "outcome", "number_gap", "lat", "lng")


@job
def refinement_accuracy(
    spark: SparkSession,
    data_dir: str,
    within_m: float = 100.0,
    interpolate: bool = False,
) -> DataFrame:
    """Report recovered permits and geocoding accuracy per ``address_refinement`` outcome.

    Geocoded permits count as ``compared`` if they have usable coordinates of their own, otherwise
    as ``recovered``. ``agreement`` is the share of compared permits within ``within_m`` metres of
    their geocode. With ``interpolate``, the outcomes are those of ``address_interpolation``.
    """
    projected = with_xy(
        with_permit_wgs84(read_repartitioned(spark, data_dir, "permits"))
    )
    permits = materialize(
        projected.selectExpr("rdnwhladdr", "x AS own_x", "y AS own_y")
    )
    geocodes = read_table(spark, data_dir, "geocodes")
    geocoded = with_xy(refine_permits(permits, geocodes, interpolate), lon="lng")
    return (
        geocoded.withColumn("metres", F.expr("hypot(x - own_x, y - own_y)"))
        .groupBy("outcome")
        .agg(
            F.count("*").alias("permit_count"),
            F.expr("count_if(x IS NOT NULL AND own_x IS NULL) AS recovered"),
            F.count("metres").alias("compared"),
            F.avg((F.col("metres") <= within_m).cast("int")).alias("agreement"),
            F.avg("metres").alias("mean_metres"),
        )
    )


@job
def geocode_recovery(
    spark: SparkSession, data_dir: str, refine: bool = False
) -> DataFrame:
    """Assign districts to permits without usable coordinates by geocoding their addresses.

    With ``refine``, also use the normalized and fuzzy matches of ``address_refinement``.
    """
    permits_without_coords = with_permit_wgs84(
        read_repartitioned(spark, data_dir, "permits")
    ).filter("lon IS NULL")
    geocode = refine_permits if refine else geocode_permits
    geocodes = read_table(spark, data_dir, "geocodes")
    geocoded = geocode(
        permits_without_coords.select("ledger_no", "rdnwhladdr"), geocodes
    )
    assigned = read_districts(spark, data_dir).assign(with_xy(geocoded, lon="lng"))
    outcome = (
        F.when(F.col("bas_id").isNotNull(), "mapped")
        .when(F.col("lat").isNotNull(), "no_district")
        .otherwise("no_answer")
    )
    return assigned.select(
        "ledger_no", "bas_id", "lat", "lng", outcome.alias("outcome")
    )
