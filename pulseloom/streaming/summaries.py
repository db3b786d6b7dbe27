"""Per-patient streaming aggregations. No data is dropped as late; state is one row per patient."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, struct, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from pulseloom.config import TRIGGER_INTERVAL
from pulseloom.functions.metrics import (
    SUMMARY_METRICS,
    reading_total_aggs,
    with_metrics,
)
from pulseloom.functions.times import utc_day
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import CRITICAL_ALERT
from pulseloom.sources.tables import read_table
from pulseloom.streaming.deliveries import restored_folder_stream, run_per_delivery
from pulseloom.streaming.runtime import (
    run_to_completion,
    start_change_stream,
    start_table_stream,
)


def start_patient_summary(
    records: DataFrame,
    table: str | None,
    checkpoint: str,
    *,
    trigger: timedelta | None = TRIGGER_INTERVAL,
    console_rows: int = 0,
) -> StreamingQuery:
    """Emit the running mean, range and alert counts for the patients updated by each trigger.

    Args:
        table: path of the table to upsert into by patient, or None to store nothing.
        console_rows: number of rows to print, patients with the most critical alerts first.
    """
    summary = with_metrics(records.groupBy("patient_id").agg(*reading_total_aggs()))
    return start_change_stream(
        summary.select("patient_id", *SUMMARY_METRICS),
        table,
        checkpoint,
        trigger,
        key=["patient_id"],
        console_rows=console_rows,
        console_order=[desc("critical_alerts"), desc("low_alerts"), asc("patient_id")],
    )


def stream_patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the JSON-lines folder and return each patient's final running summary."""
    with restored_folder_stream(spark, data_dir) as records:
        return run_to_completion(start_patient_summary, records).read()


def start_summary_changelog(
    records: DataFrame,
    table: str,
    checkpoint: str,
    *,
    trigger: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append each update to a patient's running summary, dated by their latest `landed_at`."""
    totals = (
        records.dropna(subset="patient_id")
        .groupBy("patient_id")
        .agg(utc_day(F.max("landed_at")).alias("delivery_day"), *reading_total_aggs())
    )
    changes = with_metrics(totals).select(
        "delivery_day", "patient_id", *SUMMARY_METRICS
    )
    return start_table_stream(changes, table, checkpoint, trigger)


def stream_summary_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running summary's changelog over daily deliveries, restarting before each."""
    readings = read_table(spark, data_dir, "readings")
    input_df = readings.select("patient_id", "heart_rate", "alert_type", "landed_at")
    return run_per_delivery(start_summary_changelog, input_df).read()


def start_latest_vitals(
    records: DataFrame,
    table: str,
    checkpoint: str,
    *,
    trigger: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain a table of each patient's latest valid reading and last critical alert time.

    Readings are ordered by event time, so a late arrival never overwrites a newer value. Ties are
    broken by highest heart rate, then by ascending device ID, activity and alert type.
    """
    tiebreaker_cols = ["device_id", "activity", "alert_type"]
    latest_reading = F.min(
        struct(
            (-unix_micros("event_time")).alias("latest_first"),
            (-col("heart_rate")).alias("highest_first"),
            *tiebreaker_cols,
        )
    )
    critical_time = when(col("alert_type") == CRITICAL_ALERT, col("event_time"))
    vitals = (
        valid_readings(records)
        .groupBy("patient_id")
        .agg(
            F.max("event_time").alias("event_time"),
            latest_reading["device_id"].alias("device_id"),
            (-latest_reading["highest_first"]).alias("heart_rate"),
            latest_reading["activity"].alias("activity"),
            latest_reading["alert_type"].alias("alert_type"),
            F.max(critical_time).alias("last_critical_time"),
        )
    )
    return start_table_stream(vitals, table, checkpoint, trigger, key=["patient_id"])


def stream_latest_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archive in three-day deliveries and return each patient's latest reading."""
    readings = read_table(spark, data_dir, "readings").drop("file_name")
    return run_per_delivery(start_latest_vitals, readings, days_per_delivery=3).read()
