"""Responder reports: triage ranking, critical alert context and throttled notifications."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
    when,
)

from pulseloom.functions.metrics import (
    alert_count_aggs,
    merged_rate_range_aggs,
    rate_range_aggs,
    sum_columns,
)
from pulseloom.functions.times import to_micros, micros_between, period_index, utc_day
from pulseloom.operators.chains import throttle_points
from pulseloom.operators.readings import valid_alerts, valid_readings
from pulseloom.operators.slices import assign_time_slices, slice_window
from pulseloom.schema import CRITICAL_ALERT
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize


def rank_for_triage(readings: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's `top_n` patients, ranked by critical, then low, then high alert counts.

    Resent alerts are deduplicated, and patients with only high alerts are excluded.
    """
    triage_window = Window.partitionBy("event_day").orderBy(
        desc("critical_alerts"), desc("low_alerts"), desc("high_alerts"), "patient_id"
    )
    # Spark applies the rank limit in every task first, so no task sorts a whole day.
    return (
        valid_alerts(readings)
        .select("patient_id", "device_id", "event_time", "alert_type")
        .distinct()
        .groupBy(utc_day("event_time").alias("event_day"), "patient_id")
        .agg(*alert_count_aggs())
        .filter(col("critical_alerts") + col("low_alerts") > 0)
        .withColumn("triage_rank", row_number().over(triage_window))
        .filter(col("triage_rank") <= top_n)
        .select(
            "event_day",
            "triage_rank",
            "patient_id",
            "critical_alerts",
            "low_alerts",
            "high_alerts",
        )
    )


def daily_triage_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 highest-priority patients per day."""
    return rank_for_triage(read_table(spark, data_dir, "readings"))


def get_critical_alert_context(
    readings: DataFrame, interval: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Summarise a patient's readings within `interval` before and after each critical alert time."""
    is_critical = col("alert_type") == CRITICAL_ALERT
    points = (
        valid_readings(readings)
        .groupBy("patient_id", "event_time")
        .agg(
            count("*").alias("readings"),
            F.sum("heart_rate").alias("rate_sum"),
            count_if(is_critical).alias("critical"),
            F.max(when(is_critical, col("heart_rate"))).alias("alert_rate"),
        )
    )

    # A sliding frame would be recomputed for every row; cumulative sums need only one pass.
    def cumulative_sum(column: str, offset_us: int) -> Column:
        frame = slice_window(["patient_id"]).rangeBetween(
            Window.unboundedPreceding, offset_us
        )
        return coalesce(F.sum(column).over(frame), lit(0))

    def sum_before(column: str) -> Column:
        return (
            cumulative_sum(column, 0)
            - col(column)
            - cumulative_sum(column, -to_micros(interval) - 1)
        )

    def sum_after(column: str) -> Column:
        return cumulative_sum(column, to_micros(interval)) - cumulative_sum(column, 0)

    context_cols = {
        "readings_before": sum_before("readings"),
        "sum_before": sum_before("rate_sum"),
        "critical_before": sum_before("critical"),
        "readings_after": sum_after("readings"),
        "sum_after": sum_after("rate_sum"),
    }
    return (
        assign_time_slices(points, behind=interval, ahead=interval, width=12 * interval)
        .withColumns(context_cols)
        .filter(col("is_own") & (col("critical") > 0))
        .select(
            "patient_id",
            "event_time",
            "alert_rate",
            "readings_before",
            try_divide("sum_before", "readings_before").alias("mean_before"),
            "critical_before",
            "readings_after",
            try_divide("sum_after", "readings_after").alias("mean_after"),
        )
    )


def critical_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each critical alert with heart rate statistics for five minutes before and after."""
    return get_critical_alert_context(read_table(spark, data_dir, "readings"))


def throttle_alerts(
    readings: DataFrame, cooldown: timedelta = timedelta(minutes=5)
) -> DataFrame:
    """Throttle alerts to at most one notification per patient and alert type every `cooldown`.

    Suppressed alerts count towards the preceding notification and do not extend the cooldown.
    """
    keys = ["patient_id", "alert_type"]
    aggs = [count("*").alias("alert_count"), *rate_range_aggs()]
    points = materialize(
        valid_alerts(readings).groupBy(*keys, "event_time").agg(*aggs), "alerts"
    )
    notifications = throttle_points(points, keys, cooldown).withColumnRenamed(
        "event_time", "notified_at"
    )

    # Bucket the range join: a period as long as the cooldown matches at most two notifications.
    start_period = period_index("notified_at", cooldown)
    bucketed = notifications.withColumn(
        "period", explode(array(start_period, start_period + 1))
    )
    return (
        points.withColumn("period", period_index("event_time", cooldown))
        .join(bucketed, [*keys, "period"])
        .filter(
            micros_between("notified_at", "event_time").between(
                0, to_micros(cooldown) - 1
            )
        )
        .groupBy(*keys, "notified_at")
        .agg(*sum_columns(["alert_count"]), *merged_rate_range_aggs())
    )


def alert_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one notification per patient and alert type every five minutes."""
    return throttle_alerts(read_table(spark, data_dir, "readings"))
