"""Shared pytest fixtures. Sample tables are read from TEST_DATA_DIR."""

import os
from collections.abc import Callable, Iterator
from contextlib import chdir
from functools import cache

import pandas as pd
import pytest
from pyspark.sql import SparkSession

from shopspan.execution import ROWS_PER_TASK
from shopspan.jobs import get_all_jobs
from shopspan.operators.lookup import BROADCAST_BYTES_KEY
from shopspan.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Start a session outside the project directory so workers cannot import the package."""
    with chdir(tmp_path_factory.mktemp("session")):
        session = build_session(local_cores=8, memory="6g")
    session.sparkContext.setLogLevel("ERROR")
    return session


def _sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder with the sample tables in {name}", False
        )
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def data_dir() -> str:
    return _sample_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return _sample_dir("sf0.001")


@pytest.fixture(scope="session")
def result(spark: SparkSession, data_dir: str) -> Callable[[str], pd.DataFrame]:
    """Return a function that runs a job by name on ``data_dir``, caching results across tests."""
    return cache(
        lambda job_name: get_all_jobs()[job_name](spark, data_dir).toArrow().to_pandas()
    )


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable broadcast joins and treat any key with more than 20 rows as a hot key."""
    overrides = {
        BROADCAST_BYTES_KEY: -1,
        ROWS_PER_TASK: 20,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for key, value in overrides.items():
        spark.conf.set(key, value)
    yield
    for key in overrides:
        spark.conf.unset(key)
