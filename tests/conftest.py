from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.source_tables import generate_edge_case_tables, write_source_tables
from weekledger import STORE_WEEKS, KeyedTable, Quarantine
from weekledger.session import generate_unique_name


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so test with one that has a UTC offset and DST.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = (
        SparkSession.builder.master("local[*]")
        .appName("tests")
        .config(map=spark_conf)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_source_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_source_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable.create(spark, str(tmp_path / "table"), STORE_WEEKS)


@pytest.fixture
def quarantine(tmp_path) -> Quarantine:
    return Quarantine(str(tmp_path / "quarantine"))


@pytest.fixture
def name() -> str:
    """Return a unique name that is not yet used in the catalog."""
    return generate_unique_name("weeks")
