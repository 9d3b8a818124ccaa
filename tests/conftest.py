"""Fixtures shared by all tests."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.variants import (
    write_empty_tables,
    write_dirty_tables,
    write_tables_with_rows,
)
from tidemark import build_session

pytest.register_assert_rewrite("tests.support")

# The suite runs thousands of tiny jobs, which finish faster without the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a local session in a time zone with DST. Results must not depend on the time zone."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.log.level": "FATAL",
        }
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the root directory containing the tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def fleet_data(
    data_root: str, tmp_path_factory: pytest.TempPathFactory
) -> dict[str, str]:
    """Return the directories of the original, dirty and empty fleet datasets."""
    smallest_sf_dir = f"{data_root}/sf0.001"
    return {
        "given": f"{data_root}/sf0.01",
        "rough": write_dirty_tables(smallest_sf_dir, tmp_path_factory.mktemp("rough")),
        "empty": write_empty_tables(smallest_sf_dir, tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture
def fleet_of(
    data_root: str, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., str]:
    """Provide a factory that writes fleet rows, keyed by table name, and returns the directory."""
    return lambda **rows: write_tables_with_rows(
        f"{data_root}/sf0.001", tmp_path_factory.mktemp("few"), rows
    )


@pytest.fixture
def path(tmp_path) -> str:
    """Return a path for a table that does not exist yet."""
    return str(tmp_path / "table")
