"""Snapshot the four input datasets so that experiments can reuse them."""

from dataclasses import dataclass, fields
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shopspan.execution import run_concurrently
from shopspan.jobs import Output, job
from shopspan.plans.collection.stores import union_store_sources
from shopspan.plans.economy.population import filter_readings_by_day
from shopspan.plans.economy.trade_areas import (
    filter_by_quarter,
    filter_restaurant_sales,
)
from shopspan.settings import STUDY_DAY, STUDY_QUARTER
from shopspan.sources.publishing import current, publish
from shopspan.sources.tables import read_optional


@dataclass(frozen=True)
class Snapshot:
    """All stores, one quarter's sales and foot traffic, and one day's population."""

    stores: DataFrame
    sales: DataFrame
    pop: DataFrame
    living_pop: DataFrame

    @classmethod
    def collect(
        cls,
        spark: SparkSession,
        data_dir: str,
        quarter: str = STUDY_QUARTER,
        day: date = STUDY_DAY,
    ) -> "Snapshot":
        """Build a snapshot, reading missing source tables as empty with the expected schema."""
        read = partial(read_optional, spark, data_dir)
        return cls(
            stores=union_store_sources(read("permits"), read("portal_stores")),
            sales=filter_by_quarter(
                filter_restaurant_sales(read("area_sales")), quarter
            ),
            pop=filter_by_quarter(read("area_traffic"), quarter),
            living_pop=filter_readings_by_day(read("living_pop"), day),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Snapshot":
        snapshot_dir = current(spark, path)
        return cls(
            *(
                spark.read.parquet(f"{snapshot_dir}/{field.name}")
                for field in fields(cls)
            )
        )

    def save(self, path: str) -> None:
        """Publish the four datasets together, replacing any previous snapshot."""
        spark, datasets = self.stores.sparkSession, vars(self).items()

        def write_datasets(snapshot_dir: str) -> None:
            tasks = (
                partial(df.write.parquet, f"{snapshot_dir}/{name}")
                for name, df in datasets
            )
            run_concurrently(spark, *tasks)

        publish(spark, path, write_datasets)

    def row_counts(self) -> dict[str, int]:
        counts = run_concurrently(
            self.stores.sparkSession, *(df.count for df in vars(self).values())
        )
        return dict(zip(vars(self), counts))

    def describe(self) -> DataFrame:
        """Return the total and distinct row counts per dataset, ignoring ``row_no``."""
        summaries = (
            df.groupBy(*df.drop("row_no").columns)
            .count()
            .selectExpr(
                f"'{name}' AS dataset",
                "coalesce(sum(count), 0) AS row_count",
                "count(*) AS distinct_rows",
            )
            for name, df in vars(self).items()
        )
        return reduce(DataFrame.union, summaries)


@job
def raw_snapshot(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarter: str = STUDY_QUARTER,
    day: date = STUDY_DAY,
) -> DataFrame:
    """Save stores, sales, traffic and population to ``snapshot`` and return their row counts."""
    path = Output(spark, "raw_snapshot", out_dir).path("snapshot")
    Snapshot.collect(spark, data_dir, quarter, day).save(path)
    return Snapshot.load(spark, path).describe()
