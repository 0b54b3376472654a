"""Incrementally refresh the persisted master table without remapping unchanged stores."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopspan.execution import materialize_with_metrics, run_concurrently
from shopspan.jobs import Output, job
from shopspan.operators.lookup import Lookup
from shopspan.operators.polygons import DistrictIndex
from shopspan.plans.collection.stores import union_store_sources
from shopspan.plans.geography.districts import assign_districts, read_districts
from shopspan.plans.master.table import (
    MASTER_KEY,
    MASTER_SCHEMA,
    CityMeans,
    build_row_features,
    with_competition_features,
)
from shopspan.sources.keyed_table import KeyedTable
from shopspan.sources.tables import read_repartitioned

_SOURCE_VERSION_KEY = ["origin", "row_no", "fingerprint"]
_IS_ACTIVE = "outcome != 'removed'"


def _fingerprint(stores: DataFrame, means: CityMeans) -> Column:
    """Hash all inputs to a store's row-level features, rounding means to ignore float noise."""
    hash_inputs = (
        column for name in stores.columns for column in (F.isnull(name), F.col(name))
    )
    return F.xxhash64(*hash_inputs, F.lit(f"{means.sales:.9g} {means.traffic:.9g}"))


class PersistedMasterTable:
    """A master table on disk. ``outcome`` records how the latest batch affected each row."""

    def __init__(self, spark: SparkSession, path: str, districts: DistrictIndex):
        schema = f"{MASTER_SCHEMA}, outcome string, fingerprint bigint"
        self._table = KeyedTable(spark, path, schema, MASTER_KEY, found_by=["bas_id"])
        self._districts = districts
        self._rewritten: Lookup | None = None

    def exists(self) -> bool:
        return not self._table.is_empty()

    def _mapped(self, stores: DataFrame, means: CityMeans, outcome: str) -> DataFrame:
        row_features = build_row_features(
            assign_districts(stores, self._districts), means, more=["fingerprint"]
        )
        return row_features.withColumn("outcome", F.lit(outcome))

    def create(self, stores: DataFrame, means: CityMeans) -> None:
        stores = stores.withColumn("fingerprint", _fingerprint(stores, means))
        row_features, metrics = materialize_with_metrics(
            self._mapped(stores, means, "kept"), count=F.count("*")
        )
        self._table.upsert(
            with_competition_features(row_features), 0, size=metrics["count"]
        )

    def update(self, stores: DataFrame, means: CityMeans) -> None:
        """Sync the table to a full snapshot of unified ``stores``, writing only changed districts.

        Source and target rows are joined on origin, row number and fingerprint. Rows become stale
        when a later crawl renumbers, updates or deletes their store. Only unmatched source rows are
        mapped to districts. The join retains all their columns, so ``stores`` is read once.
        """
        stores = stores.withColumn("fingerprint", _fingerprint(stores, means))
        target = (
            self._table.read().filter(_IS_ACTIVE).select(*_SOURCE_VERSION_KEY, "bas_id")
        )
        source = stores.withColumn("is_given", F.lit(True))
        unmatched = target.join(source, _SOURCE_VERSION_KEY, "full").filter(
            "is_given IS NULL OR bas_id IS NULL"
        )
        unmatched, stale_metrics = materialize_with_metrics(
            unmatched, count=F.count("bas_id")
        )
        incoming_stores = unmatched.filter("is_given AND row_no IS NOT NULL").select(
            stores.columns
        )
        inserts, insert_metrics = materialize_with_metrics(
            self._mapped(incoming_stores, means, "inserted"), count=F.count("*")
        )
        if not stale_metrics["count"] + insert_metrics["count"]:
            return

        stale_keys = (
            unmatched.filter("bas_id IS NOT NULL").select(MASTER_KEY).hint("merge")
        )
        if not stale_metrics["count"]:
            # limit(0) tells the optimizer the relation is empty, so it can eliminate these joins.
            stale_keys = stale_keys.limit(0)
        affected_districts = Lookup(
            inserts.select("bas_id").union(stale_keys.select("bas_id")).distinct()
        )
        affected_rows = self._table.read(among=affected_districts.table)
        retained_rows = affected_rows.filter(_IS_ACTIVE).join(
            stale_keys, MASTER_KEY, "anti"
        )
        upserts = inserts.union(
            retained_rows.withColumn("outcome", F.lit("updated")).select(
                inserts.columns
            )
        )
        tombstones = stale_keys.join(inserts, MASTER_KEY, "anti").withColumn(
            "outcome", F.lit("removed")
        )
        changes = with_competition_features(upserts).unionByName(
            tombstones, allowMissingColumns=True
        )
        self._table.upsert(changes, self._table.next_batch())
        self._rewritten = affected_districts

    def read(self) -> DataFrame:
        is_latest_batch = F.col("batch") == self._table.next_batch() - 1
        outcome = F.when(is_latest_batch, F.col("outcome")).otherwise("kept")
        active_rows = self._table.read_with_batch(rewritten=self._rewritten).filter(
            _IS_ACTIVE
        )
        return active_rows.withColumn("outcome", outcome).drop("batch", "fingerprint")


@job
def master_table_refresh(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    since: date = date(2026, 4, 1),
) -> DataFrame:
    """Merge new, updated and deleted stores into the persisted ``master`` table.

    If the table does not exist yet, the initial load excludes ledger rows updated on or after
    ``since`` (UTC). Changing the district layer requires a full rebuild.
    """
    permits, portal_stores = (
        read_repartitioned(spark, data_dir, name)
        for name in ("permits", "portal_stores")
    )
    districts, means = run_concurrently(
        spark,
        lambda: read_districts(spark, data_dir),
        lambda: CityMeans.read(spark, data_dir),
    )
    path = Output(spark, "master_table_refresh", out_dir).path("master")
    master = PersistedMasterTable(spark, path, districts)
    if not master.exists():
        updated_at = F.col("updatedt")
        is_new = updated_at.isNotNull() & (
            updated_at >= datetime.combine(since, time(), UTC)
        )
        master.create(
            union_store_sources(permits.filter(~is_new), portal_stores), means
        )
    master.update(union_store_sources(permits, portal_stores), means)
    return master.read()
