"""Pattern analysis across each patient's sliding windows."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    struct,
    when,
    zeroifnull,
)

from pulseloom.config import PROFILE_WINDOWS, RATIO_LIMIT, Windowing
from pulseloom.functions.metrics import (
    merged_total_aggs,
    reading_total_aggs,
    with_metrics,
)
from pulseloom.functions.times import shift_timestamp
from pulseloom.operators.readings import timed_readings, valid_readings
from pulseloom.operators.runs import find_value_runs
from pulseloom.operators.sliding import readings_to_windows, window_metrics
from pulseloom.schema import ALERTS, RESTING_ACTIVITIES
from pulseloom.sources.tables import read_table


def profile_timeline(
    readings: DataFrame, windowing: Windowing = PROFILE_WINDOWS
) -> DataFrame:
    """Group consecutive windows with the same profile into runs; an empty window ends a run.

    `previous_profile` is the profile of the preceding run if the two are adjacent, otherwise null.
    """
    runs = find_value_runs(
        window_metrics(valid_readings(readings), windowing),
        ["patient_id"],
        "clinical_profile",
        max_gap=windowing.slide,
        time="window_start",
    )
    # A patient has at most one run per window start, regardless of their number of readings.
    patient_window = Window.partitionBy("patient_id").orderBy("run_start")
    is_adjacent = shift_timestamp(
        lag("run_end").over(patient_window), windowing.slide
    ) == col("run_start")
    return runs.select(
        "patient_id",
        col("run_start").alias("first_window_start"),
        col("run_end").alias("last_window_start"),
        col("point_count").alias("window_count"),
        "clinical_profile",
        when(is_adjacent, lag("clinical_profile").over(patient_window)).alias(
            "previous_profile"
        ),
    )


def profile_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each patient's overlapping windows into episodes with the same clinical profile."""
    return profile_timeline(read_table(spark, data_dir, "readings"))


def volatility_at_rest(
    readings: DataFrame, windowing: Windowing = PROFILE_WINDOWS
) -> DataFrame:
    """Compute mean and max `sdhr` over windows with two or more readings, all at rest or asleep."""
    at_rest = bool_and(col("activity").isin(*RESTING_ACTIVITIES)).alias("at_rest")
    partial_aggs = [*reading_total_aggs(), at_rest]
    merge_aggs = [*merged_total_aggs(), bool_and("at_rest").alias("at_rest")]
    return (
        with_metrics(
            readings_to_windows(
                valid_readings(readings), windowing, partial_aggs, merge_aggs
            )
        )
        .filter(col("at_rest") & (col("rate_count") >= 2))
        .groupBy("patient_id")
        .agg(
            count("*").alias("resting_windows"),
            avg("sdhr").alias("mean_sdhr"),
            F.max("sdhr").alias("max_sdhr"),
        )
    )


def resting_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each patient's heart-rate volatility at rest, where exertion is not a factor."""
    return volatility_at_rest(read_table(spark, data_dir, "readings"))


def sweep_profile_rule(
    readings: DataFrame,
    ratio_limits: Sequence[float] = (0.25, RATIO_LIMIT, 0.75),
    min_resting_alerts: Sequence[int] = (1, 3, 5, 10),
    windowing: Windowing = PROFILE_WINDOWS,
) -> DataFrame:
    """Count the windows and patients that each rule variant flags as suspected arrhythmia.

    A variant requires a resting-alert ratio above its limit and a minimum number of resting
    alerts. The live job requires only one, so a single outlier can flag a window.
    """
    variants = list(product(ratio_limits, min_resting_alerts))
    ratio = col("rest_alert_ratio")
    resting_alerts = col("resting_alerts")
    count_aggs = [
        count_if((ratio > limit) & (resting_alerts >= min_alerts))
        for limit, min_alerts in variants
    ]
    alerts = readings.filter(
        col("patient_id").isNotNull() & col("alert_type").isin(*ALERTS)
    )
    patient_counts = (
        window_metrics(timed_readings(alerts), windowing)
        .groupBy("patient_id")
        .agg(array(*count_aggs).alias("suspected"))
    )
    variant_aggs = [
        struct(
            lit(float(limit)).alias("ratio_limit"),
            lit(min_alerts).alias("min_resting_alerts"),
            zeroifnull(F.sum(col("suspected")[index])).alias("suspected_windows"),
            count_if(col("suspected")[index] > 0).alias("suspected_patients"),
        )
        for index, (limit, min_alerts) in enumerate(variants)
    ]
    return patient_counts.agg(array(*variant_aggs).alias("outcomes")).select(
        inline("outcomes")
    )


def profile_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suspected arrhythmias under stricter and looser variants of the profile rule."""
    return sweep_profile_rule(read_table(spark, data_dir, "readings"))
