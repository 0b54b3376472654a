"""Postal base districts and the spatial join that assigns collected stores to them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import run_concurrently
from shopspan.functions.text import empty_to_null
from shopspan.jobs import Output, job
from shopspan.operators import crs
from shopspan.operators.polygons import DistrictIndex, perimeter, project_shapes
from shopspan.plans.collection.stores import read_stores
from shopspan.plans.geography.coordinates import (
    HAS_COORDINATES,
    project_stores_with_coordinates,
    project_stores,
)
from shopspan.sources.exports import export_parquet
from shopspan.sources.tables import read_repartitioned

_MIN_STORES_PER_BLOCK = 3
# Gives a standard error of 0.8%. Low-cardinality sketches stay small and are nearly exact.
_HLL_LG_CONFIG_K = 14


def read_districts(spark: SparkSession, data_dir: str) -> DistrictIndex:
    """Load the district layer as a spatial index. Raises an error if the layer is missing."""
    return DistrictIndex(read_repartitioned(spark, data_dir, "districts"))


def assign_districts(stores: DataFrame, districts: DistrictIndex) -> DataFrame:
    """Spatially join unified stores to districts, returning one row per containing district."""
    return districts.assign(project_stores(stores), "inner")


def mapped_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the collected stores and return one row per store and containing district."""
    districts, stores = run_concurrently(
        spark,
        lambda: read_districts(spark, data_dir),
        lambda: project_stores(read_stores(spark, data_dir)),
    )
    return districts.assign(stores, "inner")


def aggregate_blocks(district_stores: DataFrame) -> DataFrame:
    """Compute store count and closure rate for districts large enough for a meaningful rate."""
    return (
        district_stores.groupBy("bas_id")
        .agg(
            F.count("store_id").alias("competitor_cnt"),
            F.avg("is_closed").alias("closure_rate"),
        )
        .filter(F.col("competitor_cnt") >= _MIN_STORES_PER_BLOCK)
    )


def estimate_distinct_stores(district_stores: DataFrame) -> DataFrame:
    """Count rows and estimate distinct stores per district, shuffling HLL sketches, not ids."""
    store_key = F.concat("origin", F.lit(":"), empty_to_null("store_id"))
    sketch = F.hll_sketch_agg(store_key, _HLL_LG_CONFIG_K)
    # An unmerged sketch's estimate depends on insertion order. After a self-union it depends
    # only on the registers, so neither row order nor duplicates can change the result.
    estimate = F.hll_sketch_estimate(F.hll_union(sketch, sketch))
    return district_stores.groupBy("bas_id").agg(
        F.count("*").alias("store_rows"), estimate.alias("approx_stores")
    )


@job
def district_layer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Reproject districts to EPSG:5179, write ``district_layer`` and return geometry metrics."""
    output = Output(spark, "district_layer", out_dir)
    districts = read_repartitioned(spark, data_dir, "districts")
    district_crs = districts.select(
        "bas_id", F.coalesce("epsg", F.lit(crs.UNIFIED)).alias("source_epsg")
    )
    layer = district_crs.join(project_shapes(districts), "bas_id", "left").select(
        "bas_id",
        "source_epsg",
        F.expr("coalesce(array_size(rings), 0) AS ring_count"),
        F.expr("coalesce(array_size(flatten(rings)), 0) AS vertex_count"),
        "min_x",
        "min_y",
        "max_x",
        "max_y",
        perimeter().alias("perimeter_m"),
        F.lit(crs.UNIFIED).alias("epsg"),
        "rings",
    )
    layer = export_parquet(layer, output.path("district_layer"))
    counts = layer.selectExpr(
        "count(*) AS districts", "count_if(ring_count > 0) AS with_shape"
    )
    output.report("polygons", counts.first().asDict())
    return layer.drop("epsg", "rings")


@job
def store_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join stores that have coordinates to each containing district, or null if there is none."""
    districts, stores = run_concurrently(
        spark,
        lambda: read_districts(spark, data_dir),
        lambda: project_stores_with_coordinates(read_stores(spark, data_dir)),
    )
    return districts.assign(stores).select(
        "origin", "row_no", "bas_id", "store_id", "is_closed"
    )


@job
def mapping_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many collected stores map to a district, by source and closure status."""
    stores = read_stores(spark, data_dir).withColumn(
        "has_coords", F.expr(HAS_COORDINATES)
    )
    return (
        read_districts(spark, data_dir)
        .assign(project_stores(stores))
        .groupBy("origin", "row_no", "is_closed", "has_coords")
        .agg(F.count("bas_id").alias("districts"))
        .groupBy("origin", "is_closed")
        .agg(
            F.count("*").alias("collected"),
            F.count_if("has_coords").alias("with_coords"),
            F.expr("sum(if(has_coords, greatest(districts, 1), 0)) AS joined_rows"),
            F.sum("districts").alias("mapped_rows"),
            F.count_if(F.col("districts") > 0).alias("mapped_stores"),
        )
        .withColumn("mapped_share", F.try_divide("mapped_rows", "joined_rows"))
    )


@job
def block_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the store count and closure rate of each district with at least three stores."""
    return aggregate_blocks(mapped_stores(spark, data_dir))


@job
def approx_distinct_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stores per district to show how duplicates inflate competitor counts."""
    return estimate_distinct_stores(mapped_stores(spark, data_dir))
