"""Alert latency from event time to display."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, when

from pulseloom.config import FLUSH_INTERVAL, PROFILE_WINDOWS, TRIGGER_INTERVAL
from pulseloom.functions.times import (
    micros_to_seconds,
    to_micros,
    micros_between,
    shift_timestamp,
    truncate_timestamp,
    utc_day,
)
from pulseloom.operators.readings import valid_alerts
from pulseloom.sources.tables import read_table


def measure_display_latency(
    readings: DataFrame,
    trigger_interval: timedelta = TRIGGER_INTERVAL,
    target_latency: timedelta = FLUSH_INTERVAL + TRIGGER_INTERVAL,
    stale_after: timedelta = PROFILE_WINDOWS.length,
) -> DataFrame:
    """Summarise display latency per landing day and alert type.

    Latency runs from event time to the first trigger after landing. An alert is on time within
    `target_latency` (by default one flush plus one trigger interval), delayed up to `stale_after`,
    and stale beyond that. An event time later than the landing time means the device clock runs
    ahead, so the alert is counted as untimed.
    """
    displayed_at = shift_timestamp(
        truncate_timestamp("landed_at", trigger_interval), trigger_interval
    )
    is_measurable = col("event_time") <= col("landed_at")
    latency_us = when(is_measurable, micros_between("event_time", displayed_at))
    is_on_time = latency_us <= to_micros(target_latency)
    is_stale = latency_us > to_micros(stale_after)
    return (
        valid_alerts(readings)
        .groupBy(utc_day("landed_at").alias("landed_day"), "alert_type")
        .agg(
            count("*").alias("alert_count"),
            count_if(is_on_time).alias("on_time_alerts"),
            count_if(~is_on_time & ~is_stale).alias("delayed_alerts"),
            count_if(is_stale).alias("stale_alerts"),
            count_if(~is_measurable).alias("untimed_alerts"),
            micros_to_seconds(avg(when(~is_stale, latency_us))).alias(
                "mean_fresh_seconds"
            ),
        )
    )


def alert_display_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether alerts reach the live display within the 25-second latency target."""
    return measure_display_latency(read_table(spark, data_dir, "readings"))
