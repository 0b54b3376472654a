"""Hash-bucketed Parquet directories that support key lookups without a full scan."""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shopspan.execution import get_rows_per_task
from shopspan.sources import files


def hash_bucket(keys: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(num_buckets))


@dataclass(frozen=True)
class Bucketed:
    """A hash-bucketed directory with its row count, bucket count and empty bucket IDs.

    The bucket count is a power of two that grows with the row count, so bucket size stays roughly
    constant. A key's bucket in a smaller directory is its bucket in a larger one modulo the
    smaller bucket count.
    """

    folder: str
    rows: int
    buckets: int = 1
    empty: Sequence[int] = ()

    @classmethod
    def write(
        cls, df: DataFrame, folder: str, keys: Sequence[str], estimated_rows: int
    ) -> "Bucketed":
        """Write ``df`` to buckets sized for ``estimated_rows``. One bucket needs no shuffle."""
        min_buckets = math.ceil(estimated_rows / get_rows_per_task(df.sparkSession))
        num_buckets = 1 << max(min_buckets - 1, 0).bit_length()
        observation = Observation()
        if num_buckets == 1:
            df.observe(observation, F.count("*").alias("rows")).write.parquet(folder)
            return cls(folder, observation.get["rows"])
        bucketed_df = df.withColumn("_bucket", hash_bucket(keys, num_buckets)).hint(
            "rebalance", "_bucket"
        )
        bucketed_df.observe(observation, F.count("*").alias("rows")).write.parquet(
            folder, None, "_bucket"
        )
        paths = files.glob_paths(df.sparkSession, f"{folder}/_bucket=*")
        empty_buckets = set(range(num_buckets)) - {
            int(path.rpartition("=")[2]) for path in paths
        }
        return cls(folder, observation.get["rows"], num_buckets, sorted(empty_buckets))

    def paths(self, bucket_ids: Iterable[int] | None = None) -> list[str]:
        """Return the paths to read for ``bucket_ids``, or for all buckets by default.

        The IDs may come from this directory or from any directory with more buckets.
        """
        if self.buckets == 1:
            return [self.folder]
        selected_buckets = range(self.buckets) if bucket_ids is None else bucket_ids
        selected_buckets = {bucket % self.buckets for bucket in selected_buckets} - set(
            self.empty
        )
        return [
            f"{self.folder}/_bucket={bucket}" for bucket in sorted(selected_buckets)
        ]
