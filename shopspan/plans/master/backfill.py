"""Backfill point-in-time snapshots of the master table at the end of each past quarter."""

import re
from collections.abc import Iterable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopspan.execution import materialize, run_concurrently
from shopspan.functions.durations import days_to_months
from shopspan.functions.text import FIRST_YEAR, LAST_YEAR
from shopspan.jobs import Output, job
from shopspan.operators.lookup import Lookup
from shopspan.plans.economy.trade_areas import (
    QUARTER_CODE_PATTERN,
    compute_quarterly_means,
)
from shopspan.plans.geography.districts import mapped_stores
from shopspan.plans.master.table import (
    MASTER_KEY,
    CityMeans,
    competition_feature_columns,
    period_feature_columns,
    with_open_year,
)
from shopspan.sources.publishing import current, publish
from shopspan.sources.tables import create_empty_df, read_optional

HISTORY_SCHEMA = """
    year_quarter string, origin string, row_no bigint, bas_id string, as_of date, is_closed int,
    survival_months double, open_year int, store_age int, local_competitors bigint,
    avg_sales double, pop_density double, saturation double, sales_per_store double"""

_QUARTER_END_DAYS = {"1": (3, 31), "2": (6, 30), "3": (9, 30), "4": (12, 31)}


def get_quarter_end(quarter: str) -> date:
    return date(int(quarter[:4]), *_QUARTER_END_DAYS[quarter[4]])


def _is_opened_by(as_of: date) -> Column:
    return F.col("open_date").isNull() | (F.col("open_date") <= as_of)


def count_cumulative_openings(
    stores: DataFrame, snapshot_dates: Iterable[date]
) -> Lookup:
    """Count cumulative openings per district in one pass, as a date-to-count map in ``opened``."""
    entries = (
        F.struct(F.lit(as_of), F.count_if(_is_opened_by(as_of)))
        for as_of in snapshot_dates
    )
    openings_by_date = F.map_from_entries(F.array(*entries)).alias("opened")
    return Lookup(stores.groupBy("bas_id").agg(openings_by_date))


def build_master_snapshot(
    stores: DataFrame, openings: Lookup, means: CityMeans, as_of: date
) -> DataFrame:
    """Build master features for stores opened by ``as_of``, ignoring later closures."""
    survival_days = F.datediff(F.least("close_date", F.lit(as_of)), "open_date")
    snapshot_columns = {
        "as_of": F.lit(as_of),
        "is_closed": F.when(F.col("close_date") > as_of, 0).otherwise(
            F.col("is_closed")
        ),
        "survival_months": F.coalesce(days_to_months(survival_days), F.lit(0.0)),
        "local_competitors": F.col("opened")[F.lit(as_of)],
    }
    stores_with_counts = openings.join(
        stores.filter(_is_opened_by(as_of)), ["bas_id"], "inner"
    )
    row_features = stores_with_counts.withColumns(
        snapshot_columns | period_feature_columns(means, as_of)
    )
    return row_features.withColumns(competition_feature_columns())


def read_history_partition(spark: SparkSession, path: str, quarter: str) -> DataFrame:
    """Read one quarter written by ``master_backfill`` without scanning other partitions."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(
        current(spark, f"{path}/{quarter}")
    )


def _load_means_by_quarter(
    spark: SparkSession, data_dir: str
) -> Mapping[str, CityMeans]:
    """Collect city means per valid quarter: at most about 2,000 rows, regardless of input size."""
    tables = (
        read_optional(spark, data_dir, name) for name in ("area_sales", "area_traffic")
    )
    quarter_code = F.col("year_quarter")
    is_valid = quarter_code.rlike(rf"^{QUARTER_CODE_PATTERN}\z") & quarter_code.between(
        f"{FIRST_YEAR}1", f"{LAST_YEAR}4"
    )
    valid_rows = compute_quarterly_means(*tables).filter(is_valid).collect()
    return {row.year_quarter: CityMeans.from_row(row) for row in valid_rows}


@job
def master_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    quarter: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Rebuild the master table for every past quarter, each as a partition of ``master_history``.

    Each snapshot uses that quarter's sales and traffic, and store status at quarter end. Passing a
    ``quarter`` such as 20241 overwrites only that partition, optionally at a custom ``as_of`` date.
    District assignment and store counts run once for all quarters. Returns the rebuilt snapshots.
    """
    if (quarter or as_of) and not re.fullmatch(QUARTER_CODE_PATTERN, quarter or ""):
        raise ValueError("name one quarter as its year and a digit from 1 to 4")
    path = Output(spark, "master_backfill", out_dir).path("master_history")
    store_columns = [*MASTER_KEY, "is_closed", "open_date", "close_date", "open_year"]
    stores, means_by_quarter = run_concurrently(
        spark,
        lambda: materialize(
            with_open_year(mapped_stores(spark, data_dir)).select(*store_columns)
        ),
        lambda: _load_means_by_quarter(spark, data_dir),
    )
    snapshot_dates = {
        quarter_code: as_of or get_quarter_end(quarter_code)
        for quarter_code in ([quarter] if quarter else sorted(means_by_quarter))
    }
    if not snapshot_dates:
        return create_empty_df(spark, HISTORY_SCHEMA)
    openings = count_cumulative_openings(stores, snapshot_dates.values())

    def publish_snapshot(quarter_code: str) -> str:
        snapshot = build_master_snapshot(
            stores,
            openings,
            means_by_quarter.get(quarter_code, CityMeans()),
            snapshot_dates[quarter_code],
        )
        partition = snapshot.withColumn("year_quarter", F.lit(quarter_code)).to(
            StructType.fromDDL(HISTORY_SCHEMA)
        )
        return publish(spark, f"{path}/{quarter_code}", partition.write.parquet)

    partition_paths = run_concurrently(
        spark,
        *(partial(publish_snapshot, quarter_code) for quarter_code in snapshot_dates),
    )
    return spark.read.schema(HISTORY_SCHEMA).parquet(*partition_paths)
