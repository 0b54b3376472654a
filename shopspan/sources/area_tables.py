"""Point tables stored in Z-order for efficient bounding box queries.

Files, row groups and pages each cover a narrow key range. A bounding box maps to a few key ranges,
so Parquet's min/max statistics can skip the remaining data without a separate index.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.functions.zorder import BoundingBox, key_ranges, with_zorder_key
from shopspan.operators.projection import is_in_bounds
from shopspan.sources.publishing import current, publish

_AREA_KEY_COLUMN = "area_key"
_PARQUET_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.row.count.limit": 1_000,
}


def write_by_area(rows: DataFrame, path: str) -> DataFrame:
    """Publish rows with an ``id``, ``lon`` and ``lat`` in Z-order, and read them back.

    Rows with missing or out-of-bounds coordinates are kept with a null key. Partitioning by ``id``
    as well avoids skew when many rows share a location.
    """
    keyed_df = with_zorder_key(rows, _AREA_KEY_COLUMN, is_in_bounds("lon", "lat"))
    sorted_df = keyed_df.repartitionByRange(
        _AREA_KEY_COLUMN, "id"
    ).sortWithinPartitions(_AREA_KEY_COLUMN, "id")
    version_dir = publish(
        rows.sparkSession, path, sorted_df.write.options(**_PARQUET_OPTIONS).parquet
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(version_dir)


def read_bounding_box(spark: SparkSession, path: str, bbox: BoundingBox) -> DataFrame:
    """Read rows with valid coordinates inside ``bbox`` from a ``write_by_area`` table."""
    range_filters = [
        f"({_AREA_KEY_COLUMN} >= {lower}L AND {_AREA_KEY_COLUMN} <= {upper}L)"
        for lower, upper in key_ranges(bbox)
    ]
    in_bbox = F.col("lon").between(bbox.west, bbox.east) & F.col("lat").between(
        bbox.south, bbox.north
    )
    df = spark.read.parquet(current(spark, path))
    return (
        df.filter(" OR ".join(range_filters) or "false")
        .filter(in_bbox)
        .drop(_AREA_KEY_COLUMN)
    )
