"""Summaries and clinical profiles over a patient's full history, latest window or day."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, dense_rank, desc, first

from pulseloom.config import PROFILE_WINDOWS, RATIO_LIMIT, Windowing
from pulseloom.functions.metrics import (
    ALERT_COUNTS,
    SUMMARY_METRICS,
    clinical_profile,
    merged_total_aggs,
    reading_total_aggs,
    with_metrics,
)
from pulseloom.functions.times import utc_day
from pulseloom.operators.readings import valid_alerts, valid_readings
from pulseloom.operators.sliding import pane, window_bounds
from pulseloom.schema import CRITICAL_ALERT, LOW_ALERT, RESTING_ACTIVITIES
from pulseloom.sources.tables import read_table


def patient_metrics(readings: DataFrame, ratio_limit: float = RATIO_LIMIT) -> DataFrame:
    """Compute all metrics and the clinical profile per patient, for batch or streaming input."""
    return with_metrics(
        readings.groupBy("patient_id").agg(*reading_total_aggs()), ratio_limit
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's heart rate mean, range and alert counts from the unvalidated archive."""
    readings = read_table(spark, data_dir, "readings")
    return patient_metrics(readings).select("patient_id", *SUMMARY_METRICS)


def patient_clinical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's volatility, resting-alert ratio and profile over all valid readings."""
    return patient_metrics(
        valid_readings(read_table(spark, data_dir, "readings"))
    ).select(
        "patient_id",
        "total_readings",
        "average_heart_rate",
        "min_heart_rate",
        "max_heart_rate",
        "sdhr",
        *ALERT_COUNTS,
        "total_alerts",
        "rest_alert_ratio",
        "clinical_profile",
    )


def latest_windows(
    readings: DataFrame, windowing: Windowing = PROFILE_WINDOWS
) -> DataFrame:
    """Return each patient's metrics for the first window that ends after their `last_event`."""
    panes = (
        valid_readings(readings)
        .groupBy("patient_id", *pane(windowing))
        .agg(*reading_total_aggs(), F.max("event_time").alias("last_event"))
    )
    # A window spans at most this many slides. Spark applies the rank limit before the shuffle,
    # so a high-volume patient's older panes never end up in a single partition.
    max_slides = math.ceil(windowing.length / windowing.slide)
    recency_window = Window.partitionBy("patient_id").orderBy(desc("first_window"))
    totals = (
        panes.withColumn("age", dense_rank().over(recency_window))
        .filter(col("age") <= max_slides)
        .withColumn("window_no", first("first_window").over(recency_window))
        .filter(col("last_window") >= col("window_no"))
        .groupBy("patient_id", "window_no")
        .agg(*merged_total_aggs(), F.max("last_event").alias("last_event"))
    )
    return with_metrics(totals).withColumns(window_bounds(windowing))


def current_patient_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enrolled patient's latest five-minute profile, keeping those with no readings."""
    latest_metrics = latest_windows(read_table(spark, data_dir, "readings"))
    return (
        read_table(spark, data_dir, "patients")
        .join(latest_metrics, "patient_id", "left")
        .select(
            "patient_id",
            "base_rate",
            "last_event",
            "window_end",
            "total_readings",
            "total_alerts",
            "average_heart_rate",
            "sdhr",
            "clinical_profile",
        )
        .fillna(0, ["total_readings", "total_alerts"])
    )


def crosscheck_resting_alerts(
    readings: DataFrame, ratio_limit: float = RATIO_LIMIT
) -> DataFrame:
    """Compare daily patient profiles with resting alerts identified by type versus by activity."""
    is_resting_by_type = col("alert_type").isin(LOW_ALERT, CRITICAL_ALERT)
    is_resting_by_activity = col("activity").isin(*RESTING_ACTIVITIES)
    profile_cols = {
        f"profile_by_{method}": clinical_profile(
            col(f"resting_by_{method}"), col("total_alerts"), ratio_limit
        )
        for method in ("type", "activity")
    }
    return (
        valid_alerts(readings)
        .groupBy("patient_id", utc_day("event_time").alias("event_day"))
        .agg(
            count("*").alias("total_alerts"),
            count_if(is_resting_by_type).alias("resting_by_type"),
            count_if(is_resting_by_activity).alias("resting_by_activity"),
        )
        .withColumns(profile_cols)
        .withColumn(
            "profiles_differ", col("profile_by_type") != col("profile_by_activity")
        )
    )


def profile_activity_crosscheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag profiles misclassified by treating every low or critical alert as a resting alert."""
    return crosscheck_resting_alerts(read_table(spark, data_dir, "readings"))
