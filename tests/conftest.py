"""Shared fixtures for the Spark session and test data directories."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests import by_hand, odd_tables
from tests.support import settings, read_table_rows
from tillsift.limits import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_ROWS, UPLOAD_BYTES
from tillsift.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a small local session, using a non-UTC time zone to expose time zone bugs."""
    session = build_session(
        "local[4]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
            "spark.log.level": "ERROR",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.shuffle.partitions": "3",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the standard test dataset (35,000 orders)."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the smallest dataset with edge-case rows added and return its directory."""
    source_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    return odd_tables.write_edge_case_tables(source_dir, tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="module", params=["odd_dir", "data_dir"])
def folder(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the edge-case and standard data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_cleaned(odd_dir: str) -> list[dict]:
    """Return the edge-case orders cleaned by the Python reference implementation."""
    return by_hand.clean(read_table_rows(odd_dir, "order_rows"))


@pytest.fixture
def tight_limits(spark: SparkSession) -> Iterator[None]:
    """Lower the size thresholds to force large-table query plans on small inputs."""
    conf_overrides = {
        TASK_ROWS.setting: "5",
        BROADCAST_BYTES.setting: "0",
        HOT_KEY_ROWS.setting: "50",
        UPLOAD_BYTES.setting: "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture(params=["small_plan", "large_plan"])
def either_plan(request: pytest.FixtureRequest) -> None:
    """Parametrize a test over the default and lowered size thresholds."""
    if request.param == "large_plan":
        request.getfixturevalue("tight_limits")
