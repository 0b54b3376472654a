"""Extract points of interest (POIs) from crawled web pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.jobs import job
from shopspan.operators.projection import is_in_bounds
from shopspan.sources.tables import read_repartitioned
from shopspan.sources.web_places import extract_places

# Mentions are deduplicated by name and coordinates rounded to this many decimals (about 1 m).
_DEDUP_COORD_DECIMALS = 5


def extract_poi(pages: DataFrame) -> DataFrame:
    """Extract deduplicated places with a name and valid coordinates, in the ``poi`` table schema.

    ``id`` is a hash of the name and coordinates, so it is stable across crawls. ``metadata``
    holds the URL of the first page that mentions the place and the mention count.
    """
    mentions = extract_places(pages).filter(
        F.col("poi_name").isNotNull() & is_in_bounds("lon", "lat")
    )
    rounded_coords = [
        F.round(axis, _DEDUP_COORD_DECIMALS).alias(axis) for axis in ("lon", "lat")
    ]
    places = mentions.groupBy("poi_name", *rounded_coords).agg(
        F.min("poi_type").alias("poi_type"),
        F.min_by("url", "page_id").alias("url"),
        F.count("*").alias("mentions"),
    )
    return places.select(
        F.xxhash64("poi_name", "lon", "lat").alias("id"),
        "poi_type",
        "poi_name",
        "lon",
        "lat",
        F.to_json(F.struct("url", "mentions")).alias("metadata"),
    )


@job
def poi_web_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract POIs from crawled web pages for use in the proximity features."""
    return extract_poi(read_repartitioned(spark, data_dir, "pages"))
