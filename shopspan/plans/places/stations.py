"""Extract subway stations from crawled pages, export them and upsert them into the POI table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize
from shopspan.functions.json_text import get_string_field, set_string_field
from shopspan.functions.text import parse_number
from shopspan.jobs import Output, job
from shopspan.operators.lookup import Lookup
from shopspan.operators.numbering import with_row_number
from shopspan.operators.projection import is_in_bounds
from shopspan.sources import pages
from shopspan.sources.exports import export_csv, export_parquet
from shopspan.sources.tables import read_table

SUBWAY = "subway"


def extract_station_records(api_pages: DataFrame) -> DataFrame:
    """Parse valid station pages into one row per station and line, with page id and position."""
    parsed = pages.parse_pages(api_pages, pages.STATIONS)
    return pages.explode_page_records(parsed, "page_id").select(
        "page_id",
        "record_no",
        "record.station_name",
        "record.line_num",
        parse_number("record.lon").alias("lon"),
        parse_number("record.lat").alias("lat"),
    )


def _aggregate_stations_by_name(records: DataFrame) -> DataFrame:
    """Return one row per station name with its latest ``crawled`` coordinates and all ``lines``."""
    valid_records = records.filter(
        F.col("station_name").isNotNull() & is_in_bounds("lon", "lat")
    )
    return valid_records.groupBy(F.col("station_name").alias("poi_name")).agg(
        F.lit(SUBWAY).alias("poi_type"),
        F.max_by(F.struct("lon", "lat"), F.struct("page_id", "record_no")).alias(
            "crawled"
        ),
        F.array_join(F.sort_array(F.collect_set("line_num")), ", ").alias("lines"),
    )


def _find_free_id_range_start(poi: DataFrame, count: int) -> int:
    """Return the first of ``count`` unused ids above the max id, or below the min on overflow."""
    min_id, max_id = poi.selectExpr(
        "coalesce(min(id), 0)", "coalesce(max(id), 0)"
    ).first()
    return max_id + 1 if max_id + count < 2**63 else min_id - count


def upsert_stations(poi: DataFrame, records: DataFrame) -> DataFrame:
    """Upsert station records into ``poi`` and tag each row with its ``outcome``.

    The upsert is idempotent: merging the same records again leaves the POI data unchanged.
    """
    join_keys = ["poi_type", "poi_name"]
    poi = poi.select("id", *join_keys, "lon", "lat", "metadata")
    stations = Lookup(_aggregate_stations_by_name(records))
    subway_poi = poi.filter(F.col("poi_type") == SUBWAY)
    other_poi = poi.filter(~F.col("poi_type").eqNullSafe(SUBWAY))

    unmatched = materialize(
        stations.table.join(subway_poi.select(*join_keys).distinct(), join_keys, "anti")
    )
    first_id = _find_free_id_range_start(poi, stations.row_count)
    inserts = with_row_number(unmatched, "offset", ["poi_name"])
    candidates = stations.join(subway_poi, join_keys).unionByName(
        inserts, allowMissingColumns=True
    )

    was_crawled = F.col("crawled").isNotNull()
    updated_metadata = set_string_field("metadata", "line", F.col("lines"))
    outcome = F.when(F.col("id").isNull(), "inserted").when(was_crawled, "updated")
    merged = candidates.select(
        F.coalesce("id", F.col("offset") + first_id).alias("id"),
        *join_keys,
        F.coalesce("crawled.lon", "lon").alias("lon"),
        F.coalesce("crawled.lat", "lat").alias("lat"),
        F.when(was_crawled, updated_metadata)
        .otherwise(F.col("metadata"))
        .alias("metadata"),
        outcome.otherwise("kept").alias("outcome"),
    )
    return merged.unionByName(other_poi.withColumn("outcome", F.lit("kept")))


@job
def station_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the records of the crawled subway pages to the CSV export ``stations``."""
    output = Output(spark, "station_export", out_dir)
    records = extract_station_records(read_table(spark, data_dir, "api_pages"))
    stations = export_csv(records.drop("page_id", "record_no"), output.path("stations"))
    output.report("rows", stations.count())
    return stations


@job
def station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per subway station and line, parsed from the POI metadata."""
    lines = F.transform(
        F.split(get_string_field("metadata", "line"), ","), lambda x: F.trim(x)
    )
    return (
        read_table(spark, data_dir, "poi")
        .filter(F.col("poi_type") == SUBWAY)
        .withColumn("lines", F.array_remove(F.array_distinct(lines), ""))
        .selectExpr(
            "id",
            "explode_outer(lines) AS line",
            "poi_name",
            "size(lines) AS line_count",
        )
        .filter("line IS NOT NULL")
    )


@job
def poi_station_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert crawled stations into the POI table and write the result to ``merged_poi``."""
    records = extract_station_records(read_table(spark, data_dir, "api_pages"))
    merged = upsert_stations(read_table(spark, data_dir, "poi"), records)
    path = Output(spark, "poi_station_merge", out_dir).path("merged_poi")
    return export_parquet(merged, path).select(
        "id",
        F.when(F.col("outcome") != "inserted", F.col("id")).alias("old_id"),
        "poi_type",
        "poi_name",
        "lon",
        "lat",
        get_string_field("metadata", "line").alias("line"),
        "outcome",
    )
