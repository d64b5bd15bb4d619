"""The shared session and data folders. TEST_DATA_DIR names the folder with sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from roadledger.operators import slices
from roadledger.session import build_session
from tests.building import write_corrupted_tables


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # An unusual UTC offset exposes results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
        # Tiny tables do not need Spark's large memory pages.
        "spark.buffer.pageSize": "1m",
        # Write a single uncompressed event log that `counted_work` can read while the session runs.
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
    }
    session = build_session("roadledger tests", "local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(autouse=True)
def small_keys_can_be_hot(monkeypatch):
    """Tune skew detection so the hot vehicle key is split in small test tables, as it would be at scale."""
    monkeypatch.setattr(slices, "SMALL_GROUP_ROWS", 100)
    monkeypatch.setattr(slices, "MEASURED_SHARE", 1.0)


def _sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def small_dir():
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def data_dir():
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return _sample_data_dir("sf0.1")


@pytest.fixture(scope="session")
def rough_dir(data_dir, tmp_path_factory):
    return write_corrupted_tables(data_dir, tmp_path_factory.mktemp("rough"))


@pytest.fixture
def settings(spark):
    """Yield a function that overrides the session config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides: dict[str, str]) -> None:
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)
