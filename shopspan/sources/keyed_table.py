"""A merge-on-read Parquet table whose upsert cost is proportional to the batch size.

Each batch writes a directory of changed rows (a part), and readers select each key's latest
version. Size-tiered compaction merges similarly sized parts into hash buckets, so write
amplification is logarithmic and a key lookup reads only the matching buckets. Each batch also
writes a manifest of the active parts and is committed only when published, so a job can stop at
any point and safely retry the same batch.
"""

import json
import math
from bisect import bisect_left
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopspan.execution import get_rows_per_task
from shopspan.operators.lookup import Lookup
from shopspan.operators.versions import latest_per_key
from shopspan.sources import files
from shopspan.sources.buckets import Bucketed, hash_bucket
from shopspan.sources.publishing import get_current_version_dirs, publish
from shopspan.sources.tables import create_empty_df


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer table at ``path``. Its batch listing is cached on first use.

    For each key, the row with the highest ``version`` is current, with ties going to the latest
    batch. ``found_by`` names the key columns used for bucketing and lookups (all by default).
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str] = ()
    found_by: Sequence[str] = ()
    compact_after: int = 4

    @cached_property
    def _finished(self) -> list[tuple[int, str]]:
        """The ID and directory of each committed batch, sorted by ID."""
        version_dirs = get_current_version_dirs(
            self.spark, f"{self.path}/batch=*/changes"
        )
        batch_ids = (
            int(path.split("/")[-2].removeprefix("batch=")) for path in version_dirs
        )
        return sorted(zip(batch_ids, version_dirs.values()))

    def _parts(self, before: int | None) -> list[Bucketed]:
        num_batches = bisect_left(
            self._finished, (math.inf if before is None else before,)
        )
        if not num_batches:
            return []
        manifest = json.loads(
            files.read_text(self.spark, f"{self._finished[num_batches - 1][1]}/_PARTS")
        )
        return [
            Bucketed(**part | {"folder": self.path + part["folder"]})
            for part in manifest
        ]

    def _current(
        self,
        parts: list[Bucketed],
        among: DataFrame | None = None,
        rewritten: Lookup | None = None,
    ) -> DataFrame:
        schema, key_lookup, bucket_ids = f"{self.schema}, batch bigint", None, None
        bucket_columns = list(self.found_by or self.keys)
        if parts and among is not None:
            fields = StructType.fromDDL(self.schema)
            bucket = hash_bucket(bucket_columns, max(part.buckets for part in parts))
            keys_df = among.to(StructType([fields[name] for name in bucket_columns]))
            key_lookup = Lookup(keys_df.distinct(), touched=F.collect_set(bucket))
            bucket_ids = key_lookup.totals["touched"]
        paths = [path for part in parts for path in part.paths(bucket_ids)]
        if not paths:
            return create_empty_df(self.spark, schema)
        df = self.spark.read.schema(schema).parquet(*paths)
        df = key_lookup.join(df, bucket_columns, "semi") if key_lookup else df
        if rewritten and rewritten.is_small:
            df = rewritten.join(
                df, bucket_columns, "anti", F.col("batch") < self.next_batch() - 1
            )
            # Few duplicate keys remain, so sorting for map-side aggregation would not pay off.
            df = df.repartition(*self.keys) if parts[1:] else df
        return (
            latest_per_key(df, self.keys, [*self.version, "batch"]) if parts[1:] else df
        )

    def _overflows(self, num_rows: int, num_buckets: int = 1) -> bool:
        return num_rows > 2 * get_rows_per_task(self.spark) * num_buckets

    def _due_for_merging(self, parts: list[Bucketed]) -> list[Bucketed]:
        """Return the parts to compact: a full size tier, or else parts that need more buckets."""
        size_tiers: dict[int, list[Bucketed]] = {}
        for part in sorted(parts, key=lambda part: part.rows):
            size_tiers.setdefault(
                int(math.log(part.rows, self.compact_after)), []
            ).append(part)
        oversized = [part for part in parts if self._overflows(part.rows, part.buckets)]
        return next(
            (tier for tier in size_tiers.values() if len(tier) >= self.compact_after),
            oversized,
        )

    def is_empty(self, before: int | None = None) -> bool:
        """Return whether no batch has been committed, or none with an ID below ``before``."""
        return not self._finished or (
            before is not None and self._finished[0][0] >= before
        )

    def next_batch(self) -> int:
        return self._finished[-1][0] + 1 if self._finished else 0

    def finished_labels(self) -> set[str]:
        return {
            files.read_text(self.spark, f"{version_dir}/_LABEL")
            for _, version_dir in self._finished
        }

    def read_with_batch(
        self,
        before: int | None = None,
        among: DataFrame | None = None,
        rewritten: Lookup | None = None,
    ) -> DataFrame:
        """Like ``read``, but include the ID of the ``batch`` that last wrote each row.

        ``rewritten`` holds the ``found_by`` values whose rows were all replaced by the last batch.
        Their earlier versions are then filtered out before the shuffle.
        """
        return self._current(
            self._parts(before), among, rewritten if before is None else None
        )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the snapshot preceding batch ``before``.

        ``among`` filters to the given ``found_by`` values; only their buckets are read.
        """
        return self.read_with_batch(before, among).drop("batch")

    def upsert(
        self, df: DataFrame, batch_id: int, label: str = "", size: int = 0
    ) -> None:
        """Upsert ``df`` as batch ``batch_id``, unless that batch is already committed.

        ``df`` must have at most one row per key. If its row count is passed as ``size``, a large
        batch is bucketed on write. Otherwise the next batch has to read and rewrite it.
        """
        if batch_id < self.next_batch():
            return
        df = df.to(StructType.fromDDL(self.schema)).withColumn(
            "batch", F.expr(f"{batch_id}L")
        )
        parts, bucket_columns = self._parts(batch_id), self.found_by or self.keys
        to_compact = self._due_for_merging(parts)
        parts = [part for part in parts if part not in to_compact]

        def write_compacted(version_dir: str) -> None:
            estimated_rows = sum(part.rows for part in to_compact)
            parts.append(
                Bucketed.write(
                    self._current(to_compact),
                    version_dir,
                    bucket_columns,
                    estimated_rows,
                )
            )

        def write_changes(version_dir: str) -> None:
            estimated_rows = size if self._overflows(size) else 0
            parts.append(
                Bucketed.write(df, version_dir, bucket_columns, estimated_rows)
            )
            manifest = [
                asdict(part) | {"folder": part.folder.removeprefix(self.path)}
                for part in parts
                if part.rows
            ]
            files.write_text(self.spark, f"{version_dir}/_PARTS", json.dumps(manifest))
            files.write_text(self.spark, f"{version_dir}/_LABEL", label)

        if to_compact:
            publish(self.spark, f"{self.path}/batch={batch_id}/merged", write_compacted)
        version_dir = publish(
            self.spark, f"{self.path}/batch={batch_id}/changes", write_changes
        )
        self._finished.append((batch_id, version_dir))
