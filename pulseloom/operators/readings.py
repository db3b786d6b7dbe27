"""Base views of stored records for downstream analyses."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from pulseloom.functions.times import event_time, parse_iso_timestamp, shift_timestamp
from pulseloom.functions.validation import is_valid_reading
from pulseloom.operators.evaluation import with_column_once
from pulseloom.schema import NORMAL


def timed_readings(records: DataFrame) -> DataFrame:
    """Add `event_time` and drop records without a usable timestamp. Nothing else is validated."""
    timestamped = with_column_once(
        records, "event_time", event_time(col("timestamp_text"))
    )
    return timestamped.filter(col("event_time").isNotNull())


def valid_readings(records: DataFrame) -> DataFrame:
    """Return the records that pass full schema validation, with their `event_time`."""
    timestamped = with_column_once(
        records, "event_time", parse_iso_timestamp(col("timestamp_text"))
    )
    return timestamped.filter(is_valid_reading(col("event_time")))


def valid_alerts(records: DataFrame) -> DataFrame:
    """Return the valid readings whose stored `alert_type` is not normal."""
    return valid_readings(records.filter(col("alert_type") != NORMAL))


def is_future_dated(max_clock_skew: timedelta) -> Column:
    """Check whether the event time is more than `max_clock_skew` after `landed_at`; never null."""
    return (
        event_time(col("timestamp_text")) > shift_timestamp("landed_at", max_clock_skew)
    ).eqNullSafe(True)


def drop_future_records(
    records: DataFrame, max_clock_skew: timedelta | None
) -> DataFrame:
    """Drop records dated more than `max_clock_skew` after `landed_at`; `None` disables the filter.

    In a windowed stream, one such record advances the watermark and closes every patient's current
    windows. Streaming queries report the number of dropped records with each batch.
    """
    if max_clock_skew is None:
        return records
    flagged = with_column_once(records, "is_ahead", is_future_dated(max_clock_skew))
    if records.isStreaming:
        flagged = flagged.observe("clocks", count_if("is_ahead").alias("dated_ahead"))
    return flagged.filter(~col("is_ahead")).drop("is_ahead")


def deduplicate_by_max_rate(
    readings: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Deduplicate by key and event time, keeping the highest heart rate so resends are idempotent."""
    return readings.groupBy(*keys, "event_time").agg(
        F.max("heart_rate").alias("heart_rate"), *extra_aggs
    )
