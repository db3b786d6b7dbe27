"""Per-patient anomaly detection for windows that trigger no threshold alert."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    hypot,
    sqrt,
    try_divide,
    var_pop,
    zeroifnull,
)

from pulseloom.config import CURRENT_RULES, PROFILE_WINDOWS, AlertRules
from pulseloom.functions.alerts import classify_reading
from pulseloom.functions.times import shift_timestamp, truncate_timestamp
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import NORMAL
from pulseloom.sources.tables import read_table

# Each patient's variance is smoothed with this many pseudo-observations at a prior standard
# deviation (in bpm), so that a short or low-variance history does not inflate anomaly scores.
_PRIOR_WINDOWS = 3
_PRIOR_SPREADS = {"level": 6.0, "volatility": 3.0}


def score_non_alert_windows(
    readings_df: DataFrame,
    window_duration: timedelta = PROFILE_WINDOWS.length,
    rules: AlertRules = CURRENT_RULES,
    anomaly_threshold: float = 3.0,
) -> DataFrame:
    """Score each alert-free tumbling window against the patient's other alert-free windows.

    A window's `expected_heart_rate` comes from the patient's baseline rate per activity. Two
    per-patient z-scores are computed: one for the deviation from that rate (`level_z`) and one
    for the within-activity standard deviation (`volatility_z`). `unusual_score` is their
    Euclidean norm. Each window is excluded from its own reference distribution.
    """
    rate = col("heart_rate")
    triggers_alert = classify_reading(rate, col("activity"), rules) != NORMAL
    activity_stats_df = (
        valid_readings(readings_df)
        .groupBy(
            "patient_id",
            truncate_timestamp("event_time", window_duration).alias("window_start"),
            "activity",
        )
        .agg(
            count("*").alias("n"),
            F.sum(rate).alias("rate_sum"),
            (var_pop(rate) * count("*")).alias("scatter"),
            bool_or(triggers_alert | (col("alert_type") != NORMAL)).alias("has_alert"),
        )
        # Aggregation leaves at most four rows per patient and window, which limits partition skew.
        .repartition("patient_id")
    )
    by_patient_window = Window.partitionBy("patient_id", "window_start")
    by_patient_activity = Window.partitionBy("patient_id", "activity")
    baseline_rate = F.sum("rate_sum").over(by_patient_activity) / F.sum("n").over(
        by_patient_activity
    )
    window_stats_df = (
        activity_stats_df.withColumn(
            "is_quiet", ~bool_or("has_alert").over(by_patient_window)
        )
        .filter("is_quiet")
        .withColumn("usual_rate", baseline_rate)
        .groupBy("patient_id", "window_start")
        .agg(
            F.sum("n").alias("reading_count"),
            (F.sum("rate_sum") / F.sum("n")).alias("average_heart_rate"),
            (F.sum(col("usual_rate") * col("n")) / F.sum("n")).alias(
                "expected_heart_rate"
            ),
            sqrt(try_divide(F.sum("scatter"), F.sum(col("n") - 1))).alias("volatility"),
        )
        .withColumn("level", col("average_heart_rate") - col("expected_heart_rate"))
    )
    score = hypot("level_z", "volatility_z")
    return window_stats_df.withColumns(
        {f"{name}_z": _z_score(name) for name in _PRIOR_SPREADS}
    ).select(
        "patient_id",
        "window_start",
        shift_timestamp("window_start", window_duration).alias("window_end"),
        "reading_count",
        "average_heart_rate",
        "expected_heart_rate",
        "level_z",
        "volatility_z",
        score.alias("unusual_score"),
        (score > anomaly_threshold).alias("is_unusual"),
    )


def unusual_pattern_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each patient's alert-free five-minute windows for level and volatility anomalies."""
    return score_non_alert_windows(read_table(spark, data_dir, "readings"))


def _z_score(name: str) -> Column:
    """Compute a window's leave-one-out z-score per patient, or 0 if there is nothing to compare."""
    value = col(name)
    by_patient = Window.partitionBy("patient_id")
    other_count = count(value).over(by_patient) - 1
    mean = try_divide(F.sum(value).over(by_patient) - value, other_count)
    sum_sq_dev = F.sum(value**2).over(by_patient) - value**2 - other_count * mean**2
    prior = _PRIOR_WINDOWS * _PRIOR_SPREADS[name] ** 2
    return zeroifnull(
        (value - mean) / sqrt((sum_sq_dev + prior) / (other_count - 1 + _PRIOR_WINDOWS))
    )
