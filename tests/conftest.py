"""Shared fixtures for the Spark session and test tables."""

import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from foldscan.session import build_session
from tests.support.awkward import write_edge_case_tables, write_empty_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a large UTC offset to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.driver.memory": "6g",
        # The inputs are tiny, so the optimizing JIT compiler would cost more time than it saves.
        "spark.driver.extraJavaOptions": (
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC -XX:+UseTransparentHugePages"
        ),
        # Allow extra stage retries: one test loses shuffle output far more often than a real cluster would.
        "spark.stage.maxConsecutiveAttempts": "1000",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "ERROR",
    }
    return build_session("foldscan-tests", settings)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of the test."""
    previous_settings = []

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            previous_settings.append((name, spark.conf.get(name)))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in reversed(previous_settings):
        spark.conf.set(name, value)


@pytest.fixture
def explained_writes(monkeypatch):
    """Print the physical plan of every DataFrame that is written during the test."""
    original_init = DataFrameWriter.__init__

    def explain_and_init(writer, df) -> None:
        df.explain()
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", explain_and_init)


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the tables for each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_tables(data_dir, tmp_path_factory) -> str:
    """Return the path to the smallest tables with nulls, duplicates, hot keys and boundary cases added."""
    output_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir / "sf0.001", output_dir)
    return str(output_dir)


@pytest.fixture(scope="session")
def empty_tables(data_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_dir / "sf0.001", output_dir)
    return str(output_dir)
