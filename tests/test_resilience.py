"""Tests for job resilience under large-cluster conditions: task failures and data skew."""

import pytest
from pyspark.sql.functions import expr, format_string, xxhash64

from pulseloom.operators.joins import join_lookup
from pulseloom.session import overridden
from pulseloom.sql_definitions import sql_definitions
from pulseloom.streaming.measurements import baseline_deviations
from tests.support import payload, run_sql

# Disable auto-broadcast and lower AQE thresholds so Spark plans small inputs like large ones.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.shuffle.partitions": "32",
}


def get_expected_rows(data_dir, query_name):
    return run_sql(data_dir, sql_definitions()[query_name])[1]


def uses_skew_join(df, capsys) -> bool:
    with overridden(df.sparkSession, LARGE_DATA_CONF):
        df.collect()
        df.explain()
    return "skew=true" in capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one third of the rows share the same key."""
    return spark.range(30_000, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id)")
    )


def test_join_with_own_aggregate_uses_skew_join(skewed, capsys):
    assert uses_skew_join(
        join_lookup(skewed, skewed.groupBy("key").count(), ["key"]), capsys
    )


def test_uses_skew_join_when_patient_table_is_too_large_to_broadcast(skewed, capsys):
    payload_col = format_string(payload(patient="%s"), "key")
    posts_df = skewed.select(
        xxhash64("id").alias("post_id"), payload_col.alias("payload")
    )
    patients_df = skewed.selectExpr(
        "string(id) AS patient_id", "int(60 + id % 50) AS base_rate"
    )
    assert uses_skew_join(baseline_deviations(posts_df, patients_df), capsys)
