"""Shared Spark settings and data fixtures for the corpus tests."""

import pytest

from pulseloom.session import overridden


@pytest.fixture(autouse=True)
def separate_partitions(spark):
    """Use three shuffle partitions without AQE coalescing to expose partition boundary bugs."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, settings):
        yield


@pytest.fixture(scope="session")
def sample_corpus(sample_data) -> str:
    return str(sample_data / "sf0.01")
