"""Shared fixtures for the Spark session and the input table directories."""

import os
import uuid
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from keyloom.session import build_session, get_java_class
from keyloom.storage.warehouse import Warehouse
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    spark_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "keyloom-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Pin parallelism so partitioning does not depend on the machine's core count.
            "spark.default.parallelism": "8",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(spark_dir / "warehouse"),
            # Results must not depend on the session time zone, so test in one with daylight saving time.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    get_java_class(session, "java.lang.System").setProperty(
        "derby.stream.error.file", str(spark_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_tables.write(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(params=["sample", "awkward", "empty"])
def tables_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "ware house"))
