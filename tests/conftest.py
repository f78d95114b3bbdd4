"""Shared fixtures for the Spark session, test data directories and temporary namespaces."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward_data
from triplake.operators.joins import BROADCAST_LIMIT_SETTING
from triplake.session import build_session, scoped_settings
from triplake.sources.landing import Landing
from triplake.storage.tables import create_temp_namespace

# Tests run many short jobs on local disk, so favor fast JIT compilation and cheap process startup.
_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC "
    "-Djdk.lang.Process.launchMechanism=VFORK"
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[8]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Use a time zone with DST to verify that wall-clock timestamps are never shifted.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
            "spark.checkpoint.dir": str(base_dir / "shared"),
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": _JVM_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_data() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    return awkward_data.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def namespace(spark: SparkSession) -> str:
    return create_temp_namespace(spark)


@pytest.fixture
def landing(spark: SparkSession, tmp_path: Path) -> Landing:
    (tmp_path / "landing").mkdir()
    return Landing(spark, str(tmp_path / "landing"))


@pytest.fixture
def nothing_fits_a_broadcast(spark: SparkSession) -> Iterator[None]:
    broadcast_limits = {
        BROADCAST_LIMIT_SETTING: "-1",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with scoped_settings(spark, broadcast_limits):
        yield
