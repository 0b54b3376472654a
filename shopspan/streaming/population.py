"""Maintain daily population aggregates per cell from late, duplicate and revised readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize
from shopspan.functions.grid import CELL_COLUMNS
from shopspan.jobs import Output, job
from shopspan.operators.lookup import join_lookup
from shopspan.operators.versions import latest_per_key
from shopspan.plans.economy.population import parse_population_readings
from shopspan.sources.keyed_table import KeyedTable
from shopspan.sources.tables import FILES_PER_BATCH, stream_table
from shopspan.streaming.runner import run_available_now

_DAY_KEY = ["pop_date", *CELL_COLUMNS]
_HOUR_KEY = [*_DAY_KEY, "hh"]
# Keep the most recently fetched reading. Break ties by highest value, with masked values last.
_VERSION_COLUMNS = ["fetched_at", "people"]

_DAY_FIELDS = "pop_date date, cell_x int, cell_y int"
_HOURLY_SCHEMA = f"{_DAY_FIELDS}, hh int, fetched_at timestamp, people double"
_DAILY_SCHEMA = (
    f"{_DAY_FIELDS}, hour_count bigint, masked_hours bigint, mean_pop double"
)


class DailyPopulationAggregator:
    """Maintain the latest reading per hour in ``hourly`` and daily aggregates in ``daily``.

    Readings are stored by date, so a batch reads only its own few dates, regardless of cell count.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._hourly = KeyedTable(
            spark,
            f"{folder}/hourly",
            _HOURLY_SCHEMA,
            _HOUR_KEY,
            _VERSION_COLUMNS,
            found_by=["pop_date"],
        )
        self._daily = KeyedTable(spark, f"{folder}/daily", _DAILY_SCHEMA, _DAY_KEY)

    def __call__(self, living_pop: DataFrame, batch_id: int) -> None:
        readings = (
            parse_population_readings(living_pop)
            .filter("hh IS NOT NULL")
            .select(*_HOUR_KEY, *_VERSION_COLUMNS)
        )
        updates = materialize(latest_per_key(readings, _HOUR_KEY, _VERSION_COLUMNS))
        self._hourly.upsert(updates, batch_id)
        readings_for_dates = self._hourly.read(
            before=batch_id + 1, among=updates.select("pop_date")
        )
        affected_readings = join_lookup(
            readings_for_dates, updates.select(*_DAY_KEY).distinct(), _DAY_KEY, "semi"
        )
        daily_aggregates = affected_readings.groupBy(*_DAY_KEY).agg(
            F.count("*").alias("hour_count"),
            F.count_if(F.col("people").isNull()).alias("masked_hours"),
            F.avg("people").alias("mean_pop"),
        )
        self._daily.upsert(daily_aggregates, batch_id)

    def daily(self) -> DataFrame:
        return self._daily.read()


@job
def stream_living_pop(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream population readings and update the daily aggregates per cell."""
    folder = Output(spark, "stream_living_pop", out_dir).folder
    aggregator = DailyPopulationAggregator(spark, folder)
    run_available_now(
        stream_table(spark, data_dir, "living_pop", files_per_batch), aggregator, folder
    )
    return aggregator.daily()
