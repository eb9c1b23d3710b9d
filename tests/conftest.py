"""Shared Spark session and dataset fixtures."""

import os
from collections.abc import Callable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from feedpulse import catalog
from feedpulse.operators.skew import ROWS_PER_TASK_SETTING
from feedpulse.session import build_session
from feedpulse.storage import drop_scratch_tables
from tests.awkward import write_edge_case_tables, write_degenerate_tables
from tests.support import write_tables


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--scale", default="sf0.01", help="the sub-folder of TEST_DATA_DIR to test on"
    )
    parser.addoption(
        "--tables",
        default="awkward",
        help="which tables to compare every query on, of: awkward,sample,stray,empty",
    )


def pytest_generate_tests(metafunc: pytest.Metafunc) -> None:
    if "tables" in metafunc.fixturenames:
        metafunc.parametrize(
            "tables", metafunc.config.option.tables.split(","), indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session with a large UTC offset and a low hot-key threshold, to exercise salting."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            ROWS_PER_TASK_SETTING: "25",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    drop_scratch_tables(session)
    session.stop()


@pytest.fixture(scope="session")
def narrow(spark: SparkSession) -> SparkSession:
    """A session with two shuffle partitions, so that streaming state stores load quickly."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(scope="session")
def sample(pytestconfig: pytest.Config) -> str:
    """The path to a realistic dataset that is large enough to train on."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / pytestconfig.option.scale)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def stray(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_degenerate_tables(tmp_path_factory.mktemp("stray"))


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def result_of(spark: SparkSession) -> Callable[[str, str], pa.Table]:
    """A function that runs a named query on a dataset and caches the result across tests."""
    return cache(lambda name, tables: catalog.queries()[name](spark, tables).toArrow())


@pytest.fixture
def tables(request: pytest.FixtureRequest) -> str:
    """The dataset path, parametrized over the datasets listed in ``--tables``."""
    return request.getfixturevalue(request.param)
