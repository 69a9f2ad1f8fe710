"""Shared Spark session and data directory fixtures."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from blotter import settings
from blotter.session import build_session
from tests.awkward import generate_edge_case_tables
from tests.helpers import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a session in a time zone that observes DST. Results must not depend on the session time zone."""
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def strained_spark(spark):
    """Return a session that forces large-table code paths by disabling broadcasts and lowering the skew threshold."""
    session = spark.newSession()
    session.conf.set(settings.HOT_GROUP_ROWS, "9")
    session.conf.set(settings.BROADCAST_BYTES, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_dir(data_root) -> str:
    """Return the path to a dataset large enough to evaluate an estimate or a model."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
