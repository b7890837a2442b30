"""Shared fixtures: the Spark session and the datasets that queries are tested against."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from rxtally.session import build_session
from tests.support.clinic import ClinicBuilder
from tests.support.messy import generate_messy_tables
from tests.support.tables import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        # This zone has a DST gap from 02:00 to 03:00 on 2024-03-31, which must not affect any result.
        "spark.sql.session.timeZone": "Europe/Berlin",
        "spark.driver.memory": "4g",
        # The tables are small, so JIT compilation and codegen would otherwise dominate the run time.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.log.level": "ERROR",
    }
    # Retry failed tasks, as on a cluster.
    session = build_session("local[*,2]", settings)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def hospital() -> str:
    """Return a data directory with one quarter of realistic hospital exports."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds the data folder sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of small tables with nulls, duplicates, ties and edge-case strings."""
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["hospital", "messy"])
def data_dir(request: pytest.FixtureRequest) -> str:
    """Parametrize a test over the two non-empty data directories."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def clinic(spark: SparkSession, tmp_path) -> ClinicBuilder:
    """Return a builder with empty feeds for the test to populate."""
    return ClinicBuilder(spark, tmp_path / "clinic")


@pytest.fixture
def out_dir(tmp_path) -> str:
    """Return a job output path containing spaces and Cyrillic characters, as production paths do."""
    return str(tmp_path / "отчёты за день")


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable auto-broadcast joins and partition coalescing so small inputs are planned like large ones."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
