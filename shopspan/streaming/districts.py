"""Incrementally update open and closed permit counts per district from ledger changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize, run_concurrently
from shopspan.jobs import Output, job
from shopspan.operators.polygons import DistrictIndex
from shopspan.operators.projection import with_xy
from shopspan.plans.collection.ledger import PERMIT_VERSION_COLUMNS, with_permit_wgs84
from shopspan.plans.geography.districts import read_districts
from shopspan.sources.keyed_table import KeyedTable
from shopspan.sources.tables import FILES_PER_BATCH, stream_table
from shopspan.streaming.permit_versions import version_changes
from shopspan.streaming.runner import run_available_now

_PERMIT_SCHEMA = """
    mgtno string, updatedt timestamp, ledger_no bigint, x string, y string, closed int"""
_COUNT_SCHEMA = "bas_id string, open_permits bigint, closed_permits bigint"


class DistrictCounter:
    """Maintain the latest permit versions in ``permits`` and their counts in ``district_counts``.

    Consumes ``version_changes``: each new version increments the counts of its districts and
    decrements those of the superseded version. Stored permits are never rescanned or recounted.
    """

    def __init__(self, spark: SparkSession, folder: str, districts: DistrictIndex):
        self._districts = districts
        self._permits = KeyedTable(
            spark,
            f"{folder}/permits",
            _PERMIT_SCHEMA,
            ["mgtno"],
            PERMIT_VERSION_COLUMNS,
        )
        self._counts = KeyedTable(
            spark, f"{folder}/district_counts", _COUNT_SCHEMA, ["bas_id"]
        )

    def __call__(self, changes: DataFrame, batch_id: int) -> None:
        changes = materialize(changes)
        run_concurrently(
            changes.sparkSession,
            lambda: self._permits.upsert(
                changes.filter("sign = 1").drop("sign"), batch_id
            ),
            lambda: self._counts.upsert(self._recount(changes, batch_id), batch_id),
        )

    def _recount(self, changes: DataFrame, batch_id: int) -> DataFrame:
        """Return updated counts for the districts affected by ``changes``."""
        sum_exprs = [
            F.sum(name).alias(name) for name in ("open_permits", "closed_permits")
        ]
        deltas = materialize(
            self._districts.assign(with_xy(with_permit_wgs84(changes)), "inner")
            .selectExpr(
                "bas_id",
                "sign * (1 - closed) AS open_permits",
                "sign * closed AS closed_permits",
            )
            .groupBy("bas_id")
            .agg(*sum_exprs)
        )
        previous_counts = self._counts.read(
            before=batch_id, among=deltas.select("bas_id")
        )
        return previous_counts.unionByName(deltas).groupBy("bas_id").agg(*sum_exprs)

    def counts(self) -> DataFrame:
        """Return counts and closure rates for districts with at least one current permit."""
        total = F.col("open_permits") + F.col("closed_permits")
        nonempty_districts = self._counts.read().filter(total > 0)
        return nonempty_districts.withColumn(
            "closure_rate", F.col("closed_permits") / total
        )


@job
def stream_district_counts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream ledger changes and update the open and closed permit counts per district."""
    folder = Output(spark, "stream_district_counts", out_dir).folder
    counter = DistrictCounter(spark, folder, read_districts(spark, data_dir))
    ledger = stream_table(spark, data_dir, "permits", files_per_batch)
    run_available_now(version_changes(ledger), counter, folder)
    return counter.counts()
