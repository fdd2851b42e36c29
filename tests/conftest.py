"""Shared pytest fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import pytest

from tests.odd_tables import write_empty_tables, write_odd_tables
from tests.support import session_settings
from voltatlas.operators.sizing import SMALL_INPUT_SETTING, TASK_ROWS_SETTING
from voltatlas.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "voltatlas-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            # Disable the optimising JIT compiler (C2): thousands of tiny jobs run faster without it.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "warehouse"),
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(tables_dir) -> str:
    return str(tables_dir / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir(tables_dir) -> str:
    return str(tables_dir / "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_odd_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request) -> str:
    """Parametrize a test over the sample, edge-case and empty tables."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def large_input_plans(spark):
    """Force large-input query plans and treat groups of more than 20 rows as oversized."""
    settings = {
        SMALL_INPUT_SETTING: "0",
        TASK_ROWS_SETTING: "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        yield
