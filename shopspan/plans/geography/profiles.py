"""District-level summaries of stores, amenities and yearly store turnover."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.jobs import job
from shopspan.operators.projection import project_valid_points
from shopspan.plans.economy.population import with_living_pop
from shopspan.plans.geography.districts import read_districts
from shopspan.settings import AS_OF
from shopspan.sources.tables import read_repartitioned, read_table


@job
def district_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each district's stores, points of interest and mean population around stores."""
    stores = project_valid_points(read_repartitioned(spark, data_dir, "stores"))
    stores = with_living_pop(stores, read_table(spark, data_dir, "living_pop"))
    poi = project_valid_points(read_table(spark, data_dir, "poi")).withColumn(
        "is_store", F.lit(False)
    )
    points = stores.withColumn("is_store", F.lit(True)).unionByName(
        poi, allowMissingColumns=True
    )
    district_ids = read_table(spark, data_dir, "districts").select("bas_id")
    return (
        read_districts(spark, data_dir)
        .assign(points, "inner")
        .unionByName(district_ids, allowMissingColumns=True)
        .groupBy("bas_id")
        .agg(
            F.count_if("is_store").alias("store_count"),
            F.count_if("is_closed").alias("closed_count"),
            F.count_distinct("business_type").alias("business_types"),
            F.count_if(~F.col("is_store")).alias("poi_count"),
            F.count_if(F.col("poi_type") == "subway").alias("subway_count"),
            F.avg("mean_pop").alias("mean_pop"),
        )
    )


@job
def district_yearly_turnover(
    spark: SparkSession,
    data_dir: str,
    first_year: int = AS_OF.year - 20,
    last_year: int = AS_OF.year - 1,
) -> DataFrame:
    """Count openings, closures and stores active at year end, per district and year."""
    stores = read_repartitioned(spark, data_dir, "stores").filter(
        "open_date IS NOT NULL AND (close_date IS NULL OR close_date >= open_date)"
    )
    # Pre-aggregate by opening and closing year to avoid exploding every store row across years.
    return (
        read_districts(spark, data_dir)
        .assign(project_valid_points(stores), "inner")
        .groupBy(
            "bas_id",
            F.year("open_date").alias("opened"),
            F.year("close_date").alias("closed"),
        )
        .count()
        .withColumn("year", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))))
        .groupBy("bas_id", "year")
        .agg(
            F.expr("sum(if(opened = year, count, 0)) AS openings"),
            F.expr("sum(if(closed = year, count, 0)) AS closures"),
            F.expr("sum(if(opened > year OR closed <= year, 0, count)) AS trading"),
        )
    )
