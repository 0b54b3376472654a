"""Helpers for checkpointing, partitioning and running independent steps concurrently."""

import math
import sys
import tempfile
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

ROWS_PER_TASK = "spark.shopspan.rowsPerTask"
_MAX_CONCURRENT_STEPS = 16


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="shopspan-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and evaluate ``aggregates`` over it in the same pass."""
    observation = Observation()
    metrics = (column.alias(name) for name, column in aggregates.items())
    return materialize(df.observe(observation, *metrics)), observation.get


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition a table scan or checkpoint across all cores for expensive per-row work.

    The shuffle is skipped if the input already has more partitions than there are cores.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df if df.rdd.getNumPartitions() > cores else df.repartition(cores, *keys)


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows per key for a single task. Keys above this limit are salted."""
    return int(spark.conf.get(ROWS_PER_TASK, "100000"))


def compute_task_count(
    spark: SparkSession, num_rows: int, at_least: int, at_most: int
) -> int:
    """Return the task count: one per core, adjusted to keep rows per task within the limits."""
    cores = spark.sparkContext.defaultParallelism
    return max(
        min(cores, math.ceil(num_rows / at_least)), math.ceil(num_rows / at_most), 1
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that small stages don't leave the cluster idle."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that it need not be installed on executors."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
