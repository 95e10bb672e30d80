"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from surgecast.lake.lakehouse import Lakehouse
from surgecast.session import build_session
from tests.comparison import connect_duckdb
from tests.odd_rows import write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a local Spark session. The time zone is deliberately far from UTC, as results must not depend on it."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.driver.memory": "4g",
        # On tiny datasets the optimising JIT compiler costs more time than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the folder containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Return a folder containing the smallest sample tables with hand-written edge-case rows added."""
    folder = tmp_path_factory.mktemp("inputs")
    write_tables_with_edge_cases(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def duck(data_dir):
    """Yield a DuckDB connection with views over the tables in ``data_dir``."""
    with connect_duckdb(data_dir) as connection:
        yield connection


@pytest.fixture
def lake(spark, tmp_path) -> Lakehouse:
    """Return an empty lakehouse."""
    return Lakehouse(spark, str(tmp_path / "lake"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark session config for the duration of the test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
