"""Shared fixtures for the Spark session and input directories."""

import os
from pathlib import Path

import pytest

from martwright.operators import joins, windows
from martwright.runtime import build_session
from martwright.sources.tables import Layer
from tests import awkward
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.driver.memory": "8g",
        "spark.sql.codegen.cache.maxEntries": "2000",
        # A time zone with DST and a half-hour offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tables() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_inputs(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("awkward"), **awkward.generate_tables())


@pytest.fixture(scope="session")
def empty_inputs(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def sample_inputs(tables) -> str:
    return str(tables / "sf0.01")


@pytest.fixture
def stage(spark, tmp_path) -> Layer:
    return Layer(spark, tmp_path / "stage")


@pytest.fixture
def mart(spark, tmp_path) -> Layer:
    return Layer(spark, tmp_path / "mart")


@pytest.fixture
def without_shortcuts(spark, monkeypatch):
    """Force large-data plans: disable auto-broadcast and partition coalescing, and shrink salt and slice sizes."""
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 20)
    monkeypatch.setattr(windows, "MIN_ROWS_PER_SLICE", 5)
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in spark_conf.items():
        spark.conf.set(key, value)
    yield
    for key in spark_conf:
        spark.conf.unset(key)
