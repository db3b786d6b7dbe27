"""Skew tests: one patient sends a million alerts in an hour, each with a unique timestamp."""

import numpy as np
import pytest
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

from pulseloom.functions.times import format_utc_timestamp
from pulseloom.plans.alerts.response import alert_notifications
from pulseloom.streaming.escalations import stream_low_to_critical
from tests.support import assert_same_rows

NUM_ALERTS = 1_000_000
SPACING_US = 3_599
FIVE_MINUTES_US = 300_000_000

# Number of initial alerts that alternate between low and critical; the rest are all critical.
NUM_MIXED_ALERTS = 200_000


@pytest.fixture(scope="module")
def storm(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("storm")
    timestamp = format_utc_timestamp(timestamp_micros(col("id") * SPACING_US))
    is_low = (col("id") < NUM_MIXED_ALERTS) & (col("id") % 2 == 0)
    spark.range(NUM_ALERTS).select(
        lit("p1").alias("patient_id"),
        lit("d1").alias("device_id"),
        concat(replace(timestamp, lit(" "), lit("T")), lit("Z")).alias(
            "timestamp_text"
        ),
        when(is_low, 40).otherwise(140).alias("heart_rate"),
        lit("rest").alias("activity"),
        when(is_low, "low_alert").otherwise("critical_alert").alias("alert_type"),
    ).write.parquet(f"{data_dir}/readings.parquet")
    return str(data_dir)


def alert_times() -> dict[str, np.ndarray]:
    times = np.arange(NUM_ALERTS) * SPACING_US
    low_times = times[:NUM_MIXED_ALERTS:2]
    return {"low_alert": low_times, "critical_alert": np.setdiff1d(times, low_times)}


def test_notifications_match_sequential_reference(spark, storm):
    expected = []
    for alert_type, times in alert_times().items():
        while len(times):
            alert_count = int(np.searchsorted(times, times[0] + FIVE_MINUTES_US))
            expected.append((alert_type, int(times[0]), alert_count))
            times = times[alert_count:]
    notifications_df = alert_notifications(spark, storm).withColumn(
        "at", unix_micros("notified_at")
    )
    assert_same_rows(
        notifications_df.select("alert_type", "at", "alert_count"), expected
    )


def test_critical_alerts_join_latest_low_alert_within_five_minutes(spark, storm):
    low_times, critical_times = alert_times().values()
    latest_low_times = low_times[np.searchsorted(low_times, critical_times) - 1]
    expected = np.array([critical_times, latest_low_times])[
        :, critical_times - latest_low_times <= FIVE_MINUTES_US
    ]
    escalations_df = stream_low_to_critical(spark, storm).orderBy("critical_time")
    times = escalations_df.select(
        *map(unix_micros, ("critical_time", "low_time"))
    ).toArrow()
    assert np.array_equal(times.columns, expected)
