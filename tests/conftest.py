"""Fixtures shared by all tests. `TEST_DATA_DIR` points to the folder of sample datasets."""

import os
from pathlib import Path

import pytest

from earshot.session import build_session
from tests.support import setting


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_sample_path("sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return _get_sample_path("sf0.01")


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins to simulate production-sized tables."""
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        yield


def _get_sample_path(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)
