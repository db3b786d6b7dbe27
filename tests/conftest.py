"""Shared Spark session and data fixtures for all tests."""

import os
import time
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pulseloom.session import STARTUP_SETTINGS, overridden
from tests.odd_tables import make_edge_case_tables
from tests.support import write_data_dir

# The suite runs hundreds of tiny queries, so compilation dominates execution time.
FAST_STARTUP_SETTINGS = {
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "3000",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # PySpark returns timestamps in the local time zone; the tests expect UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = (
        # Retry failed tasks, as on a cluster.
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config(map=STARTUP_SETTINGS | FAST_STARTUP_SETTINGS)
        # Use a zone with DST and a half-hour offset to catch results that depend on the time zone.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the folder containing the sample tables at several scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    """Write each edge-case table as three files, so colocating related rows requires a shuffle."""
    folder = tmp_path_factory.mktemp("odd")
    tables = make_edge_case_tables()
    for part in range(3):
        write_data_dir(folder, **{name: rows[part::3] for name, rows in tables.items()})
    return str(folder)


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory) -> str:
    return write_data_dir(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def few_partitions(spark):
    """Use fewer shuffle partitions so tiny streams do not spend their time committing empty state."""
    with overridden(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield
