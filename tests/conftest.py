"""Shared fixtures for Spark sessions and input data directories."""

from __future__ import annotations

import os
from pathlib import Path

import pytest
from hypothesis import HealthCheck, settings
from pyspark.sql import SparkSession

from tests import awkward_shop
from tillhouse.operators.sequences import MIN_CHUNK_ROWS_SETTING
from tillhouse.session import apply_default_conf

# The tests run many tiny jobs, so the optimizing JIT compiler costs more time than it saves.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)

settings.register_profile(
    "spark",
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
settings.load_profile("spark")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", FAST_STARTUP_JVM_OPTIONS)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.codegen.cache.maxEntries", "4000")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("catalog")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield apply_default_conf(session)
    session.stop()


@pytest.fixture(scope="session")
def harsh_spark(spark):
    """Return a session in a daylight saving time zone that splits even keys with few rows into chunks."""
    session = apply_default_conf(spark.newSession())
    session.conf.set("spark.sql.session.timeZone", "America/New_York")
    session.conf.set(MIN_CHUNK_ROWS_SETTING, "4")
    return session


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory):
    return awkward_shop.write(tmp_path_factory.mktemp("awkward"))
