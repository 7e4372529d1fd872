import os
from pathlib import Path

import pytest

from barloom.session import (
    BLOCK_ROWS_SETTING,
    BROADCAST_ROWS_SETTING,
    build_session,
    session_settings,
)


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="run the query tests on this folder of TEST_DATA_DIR instead"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession tuned for tiny tables, where compilation costs more than it saves."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.default.parallelism": "2",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.codegen.wholeStage": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def at_scale(spark):
    """Return a context manager factory that forces large-table code paths on small tables."""

    def override_limits(block_rows):
        limits = {BLOCK_ROWS_SETTING: str(block_rows), BROADCAST_ROWS_SETTING: "0"}
        return session_settings(spark, limits)

    return override_limits
