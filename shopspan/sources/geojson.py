"""Reader for district polygons in line-delimited GeoJSON, as GIS tools export from shapefiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.operators import crs

_POLYGON_TYPE = "array<array<array<double>>>"
_RINGS_SQL = f"""
    transform(
        CASE geometry.type
            WHEN 'Polygon' THEN from_json(geometry.coordinates, '{_POLYGON_TYPE}')
            WHEN 'MultiPolygon' THEN flatten(from_json(geometry.coordinates, 'array<{_POLYGON_TYPE}>'))
        END,
        ring -> transform(ring, v -> named_struct('x', get(v, 0), 'y', get(v, 1))))"""


def read_geojson_districts(
    spark: SparkSession, path: str, id_property: str = "BAS_ID", epsg: int = crs.DEGREES
) -> DataFrame:
    """Read features into the ``districts`` schema. Non-polygon geometries get null ``rings``."""
    schema = f"""
        properties struct<`{id_property}`: string>,
        geometry struct<type: string, coordinates: string>"""
    features = spark.read.schema(schema).json(path, mode="FAILFAST")
    return features.select(
        F.col("properties")[id_property].alias("bas_id"),
        F.lit(epsg).alias("epsg"),
        F.expr(_RINGS_SQL).alias("rings"),
    )
