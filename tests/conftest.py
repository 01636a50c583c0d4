"""Shared Spark session and test data fixtures."""

from __future__ import annotations

import os

import pytest

from modelyard.session import (
    BROADCAST_BYTES,
    SINGLE_TASK_ROWS,
    SPARK_ML_TREE_ROWS,
    build_session,
)
from modelyard.storage import Folder
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # Use a time zone with daylight saving time, since results must not depend on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("tests", "local[*]", **settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture
def out(spark, tmp_path):
    return Folder(spark, str(tmp_path / "out"))


@pytest.fixture
def as_if_huge(spark):
    """Disable broadcast and single-task optimizations so that small inputs exercise the large-input code paths."""
    thresholds = {
        BROADCAST_BYTES: "-1",
        SINGLE_TASK_ROWS: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in thresholds.items():
        spark.conf.set(name, value)
    yield
    for name in thresholds:
        spark.conf.unset(name)


@pytest.fixture
def binned_trees(spark):
    """Force small tables to use the tree training code path for large tables."""
    spark.conf.set(SPARK_ML_TREE_ROWS, "0")
    yield
    spark.conf.unset(SPARK_ML_TREE_ROWS)


@pytest.fixture(params=["small", "huge"])
def any_size(request):
    """Run a test against both the small-input and large-input code paths."""
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")
