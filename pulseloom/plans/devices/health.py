"""Device health checks: wear gaps, stuck sensors, delivery delays and clock skew."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lag, when

from pulseloom.config import PROFILE_WINDOWS
from pulseloom.functions.metrics import sum_if
from pulseloom.functions.times import (
    SECOND,
    micros_to_seconds,
    to_micros,
    micros_between,
)
from pulseloom.operators.percentiles import histogram, high_cardinality_median
from pulseloom.operators.readings import (
    deduplicate_by_max_rate,
    timed_readings,
    valid_readings,
)
from pulseloom.operators.runs import find_value_runs
from pulseloom.operators.sessions import (
    aggregate_cell_spans,
    with_time_cell,
    merge_spans,
)
from pulseloom.operators.slices import assign_time_slices
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize


def find_wear_sessions(
    readings: DataFrame, max_gap: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Sessionize readings per patient and device, splitting at gaps longer than `max_gap`."""
    keys = ["patient_id", "device_id"]
    event_times = (
        timed_readings(readings.dropna(subset=keys))
        .select(*keys, "event_time")
        .distinct()
    )
    previous_time = lag("event_time").over(
        Window.partitionBy(*keys, "cell").orderBy("event_time")
    )
    spans = aggregate_cell_spans(
        with_time_cell(event_times, max_gap).withColumn(
            "step_us", micros_between(previous_time, "event_time")
        ),
        keys,
        [count("*").alias("samples"), F.max("step_us").alias("longest_step_us")],
    )
    is_session_start = col("opens_session")
    gap_us = col("gap_us")
    longest_gap_us = F.max(greatest("longest_step_us", when(~is_session_start, gap_us)))
    session_aggs = [
        F.sum("samples").alias("sample_count"),
        micros_to_seconds(longest_gap_us).alias("longest_gap_seconds"),
        micros_to_seconds(F.max(when(is_session_start, gap_us))).alias(
            "seconds_since_previous"
        ),
    ]
    return merge_spans(spans, keys, max_gap, session_aggs).withColumnsRenamed(
        {"span_start": "session_start", "span_end": "session_end"}
    )


def wear_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report wear sessions per patient and device, with the unmonitored time between them."""
    return find_wear_sessions(read_table(spark, data_dir, "readings"))


def find_stuck_runs(
    readings: DataFrame,
    min_points: int = 10,
    max_gap: timedelta = timedelta(seconds=60),
) -> DataFrame:
    """Find runs in which a device reports the same rate at least `min_points` times in a row."""
    points = assign_time_slices(
        deduplicate_by_max_rate(valid_readings(readings), ["device_id"])
    )
    runs = find_value_runs(
        points, ["device_id"], "heart_rate", max_gap=max_gap, min_points=min_points
    )
    return runs.select("device_id", "run_start", "run_end", "heart_rate", "point_count")


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stuck sensors, whose constant output could be mistaken for a stable heart rate."""
    return find_stuck_runs(read_table(spark, data_dir, "readings"))


def measure_delays(
    readings: DataFrame, lateness: timedelta = PROFILE_WINDOWS.lateness
) -> DataFrame:
    """Summarize the delay from event time to landing per device, in seconds.

    A negative delay means the device clock is ahead. Clock skew beyond `lateness` advances the
    stream's watermark past the current time, so on-time readings from all patients count as late.
    """
    delay = col("delay")
    lateness_us = to_micros(lateness)
    device_readings = timed_readings(readings.dropna(subset="device_id"))
    delays = device_readings.withColumn(
        "delay", micros_between("event_time", "landed_at")
    )
    delay_histogram = materialize(histogram(delays, ["device_id"], "delay"), "delays")
    device_stats = delay_histogram.groupBy("device_id").agg(
        F.sum("frequency").alias("reading_count"),
        F.min(delay).alias("least"),
        F.max(delay).alias("greatest"),
        sum_if(delay > lateness_us, "frequency").alias("late_rows"),
        sum_if(delay < 0, "frequency").alias("future_rows"),
    )
    medians = high_cardinality_median(
        delay_histogram, ["device_id"], "delay", band_width=to_micros(SECOND)
    )
    return device_stats.join(medians, "device_id").select(
        "device_id",
        "reading_count",
        micros_to_seconds(col("least")).alias("min_delay"),
        micros_to_seconds(col("median")).alias("median_delay"),
        micros_to_seconds(col("greatest")).alias("max_delay"),
        "late_rows",
        "future_rows",
        (col("least") < -lateness_us).alias("endangers_others"),
    )


def device_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late delivery and fast clocks per device; both make the streaming job drop data."""
    return measure_delays(read_table(spark, data_dir, "readings"))
