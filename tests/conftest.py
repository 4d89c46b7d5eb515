"""Shared fixtures. TEST_DATA_DIR points to the directory containing sf0.001, sf0.01 and sf0.1."""

import os
from pathlib import Path

import pytest

from tallyard.operators import joins, ordering
from tallyard.session import build_session
from tallyard.sources import scratch
from tests.support import assert_scalable

# Tests run many short queries, for which the JVM's optimizing compiler never pays off.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a local session that retries a failed task once, to mimic a cluster."""
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "tallyard-tests",
        {
            "spark.master": "local[*, 2]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={base_dir} {FAST_JIT_OPTIONS}",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(autouse=True)
def checked_plans(monkeypatch):
    """Assert that every intermediate table written during a test has a scalable query plan."""
    original_store = scratch.store

    def check_and_store(df, path):
        assert_scalable(df)
        return original_store(df, path)

    monkeypatch.setattr(scratch, "store", check_and_store)


@pytest.fixture
def settings(spark):
    """Override Spark config values for the duration of a test."""
    original_values = {}

    def set_conf(name: str, value: str) -> None:
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch, settings):
    """Run a test twice: with default settings, and with broadcast joins disabled."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "TINY_BYTES", -1)
        settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def many_partitions(monkeypatch, settings):
    """Spread small inputs across multiple partitions and ranges to simulate a large table."""
    monkeypatch.setattr(ordering, "SMALL_TABLE_ROWS", 0)
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
