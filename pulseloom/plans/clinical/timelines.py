"""Time-series analysis of each patient's heart rate across consecutive readings."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    sequence,
    when,
)

from pulseloom.functions.metrics import sum_if
from pulseloom.functions.times import (
    DAY,
    MINUTE,
    micros_to_seconds,
    to_micros,
    period_index,
    period_start,
    truncate_timestamp,
    utc_day,
)
from pulseloom.operators.readings import deduplicate_by_max_rate, valid_readings
from pulseloom.operators.slices import assign_time_slices, slice_window
from pulseloom.schema import CRITICAL_ALERT, HIGH_ALERT, LOW_ALERT, NORMAL, RUNNING
from pulseloom.sources.tables import read_table

# A longer gap is a dropout, and the readings on either side are not treated as consecutive.
MAX_STEP = timedelta(seconds=60)

# Maps each alert type to its zone, in ascending order of severity.
_ZONES = {
    NORMAL: "normal",
    HIGH_ALERT: "high",
    LOW_ALERT: "low",
    CRITICAL_ALERT: "critical",
}
_PATIENT_DEVICE_KEYS = ("patient_id", "device_id")


def daily_zone_times(readings: DataFrame, max_step: timedelta = MAX_STEP) -> DataFrame:
    """Compute the seconds spent in each alert state per patient and day.

    A state lasts until the patient's next reading, capped at `max_step`, and is attributed to the
    day on which it starts. When readings share a timestamp, the highest severity is used.
    """
    severity = coalesce(
        *(when(col("alert_type") == label, level) for level, label in enumerate(_ZONES))
    )
    points = (
        valid_readings(readings)
        .groupBy("patient_id", "event_time")
        .agg(F.max(severity).alias("severity"))
    )
    max_step_us = to_micros(max_step)
    next_gap_us = lead("time_us").over(slice_window(["patient_id"])) - col("time_us")
    zones = list(enumerate(_ZONES.values()))
    daily_totals = (
        assign_time_slices(points, ahead=max_step)
        .withColumn("duration", least(next_gap_us, lit(max_step_us)))
        .filter("is_own")
        .groupBy("patient_id", utc_day("event_time").alias("event_day"))
        .agg(
            *(
                sum_if(col("severity") == level, "duration").alias(zone)
                for level, zone in zones
            ),
            max_by("severity", "time_us").alias("last_severity"),
        )
    )

    # Within a slice, a patient's final reading is indistinguishable from one before a dropout.
    # It can only be identified across the daily totals, so its duration is subtracted here.
    is_last_day = col("event_day") == F.max("event_day").over(
        Window.partitionBy("patient_id")
    )
    daily_totals = daily_totals.withColumn(
        "open_severity", when(is_last_day, col("last_severity"))
    )
    durations = {
        zone: col(zone) - when(col("open_severity") == level, max_step_us).otherwise(0)
        for level, zone in zones
    }
    durations["covered"] = sum(durations.values())
    return daily_totals.select(
        "patient_id",
        "event_day",
        *(
            micros_to_seconds(durations[zone]).alias(f"{zone}_seconds")
            for zone in ("normal", "low", "high", "critical", "covered")
        ),
    )


def time_in_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report time in each alert state, which unlike a count is independent of the sampling rate."""
    return daily_zone_times(read_table(spark, data_dir, "readings"))


def resample_to_minutes(readings: DataFrame, max_missing: int = 5) -> DataFrame:
    """Average the rate per patient and minute, interpolating gaps up to `max_missing` minutes."""
    observed = (
        valid_readings(readings)
        .groupBy(
            "patient_id", truncate_timestamp("event_time", MINUTE).alias("minute_start")
        )
        .agg(avg("heart_rate").alias("rate"), count("*").alias("reading_count"))
    )
    window_spec = slice_window(["patient_id"])
    minute = period_index("minute_start", MINUTE)
    step = col("step")
    rate = col("rate")
    minutes_to_next = (
        period_index(lead("minute_start").over(window_spec), MINUTE) - minute
    )
    fill_count = when(
        col("distance") <= max_missing + 1, col("distance") - 1
    ).otherwise(0)
    interpolated_rate = rate + (col("next_rate") - rate) * step / col("distance")
    return (
        assign_time_slices(
            observed, ahead=(max_missing + 1) * MINUTE, width=DAY, time="minute_start"
        )
        .withColumns(
            {"distance": minutes_to_next, "next_rate": lead("rate").over(window_spec)}
        )
        .filter("is_own")
        .withColumn("step", explode(sequence(lit(0), fill_count)))
        .select(
            "patient_id",
            period_start(minute + step, MINUTE).alias("minute_start"),
            when(step == 0, rate).otherwise(interpolated_rate).alias("minute_rate"),
            when(step == 0, col("reading_count")).otherwise(0).alias("reading_count"),
            (step > 0).alias("is_filled"),
        )
    )


def minute_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each patient's readings to one-minute intervals, interpolating short dropouts."""
    return resample_to_minutes(read_table(spark, data_dir, "readings"))


def find_rate_jumps(
    readings: DataFrame,
    min_change: int = 30,
    spike_tolerance: int = 10,
    max_step: timedelta = MAX_STEP,
) -> DataFrame:
    """Find readings that differ by at least `min_change` from the device's previous reading.

    A jump is a spike if the next reading returns to within `spike_tolerance` of the pre-jump rate.
    """
    window_spec = slice_window(_PATIENT_DEVICE_KEYS)
    max_step_us = to_micros(max_step)
    time_us = col("time_us")
    rate = col("heart_rate")
    previous_rate = col("previous_rate")
    adjacent_rates = {
        name: when(
            F.abs(offset_fn("time_us").over(window_spec) - time_us) <= max_step_us,
            offset_fn(rate).over(window_spec),
        )
        for name, offset_fn in (("previous_rate", lag), ("next_rate", lead))
    }
    returns_to_baseline = F.abs(col("next_rate") - previous_rate) <= spike_tolerance
    return (
        assign_time_slices(
            deduplicate_by_max_rate(valid_readings(readings), _PATIENT_DEVICE_KEYS),
            behind=max_step,
            ahead=max_step,
        )
        .withColumns(adjacent_rates)
        .filter(col("is_own") & (F.abs(rate - previous_rate) >= min_change))
        .select(
            *_PATIENT_DEVICE_KEYS,
            "event_time",
            rate,
            previous_rate,
            (rate - previous_rate).alias("rate_change"),
            coalesce(returns_to_baseline, lit(False)).alias("is_spike"),
        )
    )


def sudden_rate_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abrupt heart rate changes, distinguishing sensor spikes from sustained shifts."""
    return find_rate_jumps(read_table(spark, data_dir, "readings"))


def recovery_after_running(
    readings: DataFrame,
    min_elapsed: timedelta = timedelta(seconds=60),
    max_elapsed: timedelta = timedelta(seconds=90),
    max_step: timedelta = MAX_STEP,
) -> DataFrame:
    """Compute heart rate recovery each time a patient stops running.

    The recovery rate comes from the first reading `min_elapsed` to `max_elapsed` after the stop.
    It is null if there is no such reading or the patient has resumed running by then.
    """
    is_running = bool_or(col("activity") == RUNNING).alias("is_running")
    points = deduplicate_by_max_rate(
        valid_readings(readings), _PATIENT_DEVICE_KEYS, is_running
    )

    # In descending time order every frame is expanding, so each slice needs only one pass.
    descending_window = Window.partitionBy(*_PATIENT_DEVICE_KEYS, "slice").orderBy(
        desc("time_us")
    )
    lookahead_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    recovery_window = descending_window.rangeBetween(
        Window.unboundedPreceding, -to_micros(min_elapsed)
    )
    time_us = col("time_us")
    lookahead_columns = {
        "to_next": F.min(time_us).over(lookahead_window) - time_us,
        "to_running": F.min(when(col("is_running"), time_us)).over(lookahead_window)
        - time_us,
        "to_recovery": F.min(time_us).over(recovery_window) - time_us,
        "rate_then": last("heart_rate").over(recovery_window),
    }

    def is_recovering_within(offset_col: str, limit: timedelta) -> Column:
        is_before_next_run = col("to_running").isNull() | (
            col("to_running") > col(offset_col)
        )
        return (col(offset_col) <= to_micros(limit)) & is_before_next_run

    recovery_rate = when(
        is_recovering_within("to_recovery", max_elapsed), col("rate_then")
    )
    return (
        assign_time_slices(points, ahead=max(max_elapsed, max_step))
        .withColumns(lookahead_columns)
        .filter(
            col("is_own")
            & col("is_running")
            & is_recovering_within("to_next", max_step)
        )
        .select(
            *_PATIENT_DEVICE_KEYS,
            col("event_time").alias("stop_time"),
            col("heart_rate").alias("stop_rate"),
            recovery_rate.alias("recovery_rate"),
            (col("heart_rate") - recovery_rate).alias("rate_drop"),
        )
    )


def exertion_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the heart rate drop in the minute after running stops, a measure of fitness."""
    return recovery_after_running(read_table(spark, data_dir, "readings"))
