"""Correct the timestamps of readings from faulty device clocks."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    replace,
    timestamp_micros,
    unix_micros,
    when,
)

from pulseloom.config import MAX_CLOCK_LEAD
from pulseloom.functions.times import (
    parse_iso_timestamp,
    to_micros,
    micros_between,
    utc_day,
    format_utc_timestamp,
)
from pulseloom.functions.validation import is_valid_reading
from pulseloom.operators.evaluation import with_column_once
from pulseloom.operators.joins import join_lookup
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize, create_scratch_folder, write_table

# No device buffers a reading for longer than this; a larger delay indicates a clock reset.
MAX_DELAY = timedelta(days=365)

ORIGINAL_TIMESTAMP = "original_timestamp_text"

_CLOCK_FAULT_KEYS = ("device_id", "landed_day", "event_day")


def repair_clocks(
    readings: DataFrame,
    output_path: str,
    max_lead: timedelta = MAX_CLOCK_LEAD,
    max_delay: timedelta = MAX_DELAY,
) -> DataFrame:
    """Correct clock faults, write all readings to a new table and return the corrected rows.

    A valid reading has a clock fault if its event time is more than `max_lead` after it landed
    (`ahead`) or more than `max_delay` before (`reset`). Faulty readings with the same device,
    landing day and event day are shifted by their minimum delay, which preserves their spacing
    and keeps each at or before its landing time. In the output table, corrected rows retain
    their `original_timestamp_text`, even across later repairs.

    Only the faulty readings are shuffled.
    """
    delay = micros_between("event_time", "landed_at")
    fault = when(delay < -to_micros(max_lead), "ahead").when(
        delay > to_micros(max_delay), "reset"
    )
    if ORIGINAL_TIMESTAMP not in readings.columns:
        readings = readings.withColumn(ORIGINAL_TIMESTAMP, lit(None).cast("string"))
    parsed = with_column_once(
        readings, "event_time", parse_iso_timestamp(col("timestamp_text"))
    )
    flagged = parsed.withColumn(
        "clock_fault", when(is_valid_reading(col("event_time")), fault)
    )

    day_cols = {"landed_day": utc_day("landed_at"), "event_day": utc_day("event_time")}
    # A faulty clock can report years outside Parquet's range, so drop and re-parse `event_time`.
    staged = materialize(
        flagged.dropna(subset="clock_fault").drop("event_time"), "misdated"
    )
    faulty = with_column_once(
        staged, "event_time", parse_iso_timestamp(col("timestamp_text"))
    )
    faulty = faulty.withColumns(day_cols)
    offsets = faulty.groupBy(*_CLOCK_FAULT_KEYS).agg(F.min(delay).alias("shift"))
    shifted = join_lookup(faulty, offsets, _CLOCK_FAULT_KEYS).withColumn(
        "corrected_time", timestamp_micros(unix_micros("event_time") + col("shift"))
    )

    iso_datetime = replace(format_utc_timestamp("corrected_time"), lit(" "), lit("T"))
    corrected = shifted.withColumns(
        {
            "timestamp_text": concat(iso_datetime, lit("Z")),
            ORIGINAL_TIMESTAMP: coalesce(ORIGINAL_TIMESTAMP, "timestamp_text"),
        }
    )
    unchanged = flagged.filter(col("clock_fault").isNull())
    write_table(
        unchanged.select(readings.columns).union(corrected.select(readings.columns)),
        output_path,
    )
    return shifted.select(
        "patient_id",
        "device_id",
        "heart_rate",
        "alert_type",
        "landed_at",
        "event_time",
        "clock_fault",
        "corrected_time",
    )


def repair_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the timestamps of readings whose device clock ran ahead or was reset."""
    readings = read_table(spark, data_dir, "readings")
    return repair_clocks(
        readings, f"{create_scratch_folder(spark, 'clock-repair')}/readings"
    )
