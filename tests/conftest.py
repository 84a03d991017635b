"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rosterflow.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import settings, write_tables

# The suite runs thousands of tiny jobs, which need memory for generated code more than for data.
JVM_OPTIONS = (
    "-XX:+UseParallelGC -Xmn500m -XX:MetaspaceSize=512m -XX:ReservedCodeCacheSize=512m"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(base_dir / "catalog"),
            "spark.sql.shuffle.partitions": "8",
            # Use a zone far from UTC to expose dates that depend on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.system.home={base_dir}",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcast(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins to exercise the code paths for large tables."""
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.fixture(scope="session")
def sample() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=7)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
