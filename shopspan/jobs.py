"""Shared job infrastructure: the CLI job registry and output directory handling."""

import importlib
import json
import logging
import pkgutil
import uuid
from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shopspan.execution import get_shared_dir
from shopspan.sources import files

log = logging.getLogger("shopspan")

Job = Callable[..., DataFrame]
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register a function with the signature ``(spark, data_dir, ...)`` as a CLI job."""
    _JOBS[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Discover all batch and streaming jobs and return them keyed by name."""
    for name in ("shopspan.plans", "shopspan.streaming"):
        package = importlib.import_module(name)
        for module in pkgutil.walk_packages(package.__path__, f"{name}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))


class Output:
    """Output location for the tables, models and reports of a job run.

    Without ``out_dir``, the run uses a new subdirectory of the cluster's shared directory. To
    overwrite or resume an earlier run, pass the same ``out_dir``.
    """

    def __init__(self, spark: SparkSession, job_name: str, out_dir: str | None = None):
        self._spark = spark
        self._job_name = job_name
        self.folder = (
            out_dir or f"{get_shared_dir(spark)}/{job_name}-{uuid.uuid4().hex}"
        )
        log.info("%s writes to %s", job_name, self.folder)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def report(self, name: str, content: Any) -> None:
        """Log a small report and write it to ``reports/<name>.json``."""
        text = json.dumps(content, ensure_ascii=False, default=str)
        log.info("%s %s: %s", self._job_name, name, text)
        files.write_text(self._spark, self.path(f"reports/{name}.json"), text)
