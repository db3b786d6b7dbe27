"""Per-patient heart rate baselines.

A valid heart rate is one of 221 integers, so any number of readings aggregates to a small
histogram that gives exact percentiles and trimmed means.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    forall,
    greatest,
    lit,
    percentile,
    sqrt,
    struct,
    try_divide,
    unix_date,
    when,
)

from pulseloom.functions.times import utc_day
from pulseloom.operators.percentiles import exact_percentiles, histogram, with_ranks
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import REST
from pulseloom.sources.tables import read_table


def compute_typical_ranges(readings: DataFrame) -> DataFrame:
    """Compute percentiles per patient and activity, and the share of peers with a lower median."""
    ranges = exact_percentiles(
        valid_readings(readings),
        ["patient_id", "activity"],
        "heart_rate",
        {"p05_rate": 0.05, "median_rate": 0.5, "p95_rate": 0.95},
    ).withColumnRenamed("total", "reading_count")
    # Safe to broadcast: medians are multiples of 0.5, so there are at most 441 rows per activity.
    peer_ranks = with_ranks(
        histogram(ranges, ["activity"], "median_rate"), ["activity"], "median_rate"
    ).select(
        "activity",
        "median_rate",
        (col("below") / col("total")).alias("peer_share_below"),
    )
    return ranges.join(broadcast(peer_ranks), ["activity", "median_rate"]).select(
        *ranges.columns, "peer_share_below"
    )


def activity_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's typical heart rate range and peer percentile rank per activity."""
    return compute_typical_ranges(read_table(spark, data_dir, "readings"))


def daily_resting_trend(
    readings: DataFrame, baseline_days: int = 7, min_days: int = 2, min_rise: float = 10
) -> DataFrame:
    """Compare each day's median resting rate with the rolling median of the patient's prior days.

    A day is rising if it is at least `min_rise` above a baseline of at least `min_days` days.
    """
    resting = _filter_resting_readings(readings).withColumn(
        "event_day", utc_day("event_time")
    )
    keys = ["patient_id", "event_day"]
    baseline_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("event_day"))
        .rangeBetween(-baseline_days, -1)
    )
    is_rising = (col("baseline_days") >= min_days) & (col("rate_rise") >= min_rise)
    return (
        exact_percentiles(resting, keys, "heart_rate", {"resting_rate": 0.5})
        .select(
            *keys,
            "resting_rate",
            count("*").over(baseline_window).cast("int").alias("baseline_days"),
            percentile("resting_rate", 0.5)
            .over(baseline_window)
            .alias("baseline_rate"),
        )
        .withColumn("rate_rise", col("resting_rate") - col("baseline_rate"))
        .withColumn("is_rising", coalesce(is_rising, lit(False)))
    )


def resting_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days on which a patient's resting rate rises above their trailing seven-day baseline."""
    return daily_resting_trend(read_table(spark, data_dir, "readings"))


def clipped_resting_baseline(
    readings: DataFrame, max_deviations: float = 3
) -> DataFrame:
    """Compute each patient's resting mean and standard deviation with iterative sigma clipping.

    Rates more than `max_deviations` sample standard deviations from the mean of the remaining
    rates are removed until convergence. All iterations run in one expression over the patient's
    histogram, so the readings are scanned only once.
    """
    rate_bin = struct(
        col("heart_rate").cast("double").alias("rate"), col("frequency").alias("n")
    )
    patient_histograms = (
        histogram(_filter_resting_readings(readings), ["patient_id"], "heart_rate")
        .groupBy("patient_id")
        .agg(collect_list(rate_bin).alias("bins"), F.sum("frequency").alias("readings"))
    )

    def build_state(bins: Column, passes: Column, is_stable: bool) -> Column:
        def power_sum(power: int) -> Column:
            return aggregate(
                bins, lit(0.0), lambda acc, b: acc + b["n"] * b["rate"] ** power
            )

        sums = (
            power_sum(power).alias(name)
            for power, name in enumerate(("n", "sum", "squares"))
        )
        return struct(
            bins.alias("bins"),
            passes.alias("passes"),
            lit(is_stable).alias("is_stable"),
            *sums,
        )

    def scaled_variance(state: Column) -> Column:
        return greatest(state["n"] * state["squares"] - state["sum"] ** 2, lit(0.0))

    def discard_outliers(state: Column, _: Column) -> Column:
        n = state["n"]

        def is_inlier(b: Column) -> Column:
            # Cross-multiply to avoid rounding errors for a rate exactly on the threshold.
            scaled_sq_deviation = (n * b["rate"] - state["sum"]) ** 2 * (n - 1)
            return scaled_sq_deviation <= max_deviations**2 * n * scaled_variance(state)

        return (
            when(state["is_stable"], state)
            .when(
                forall(state["bins"], is_inlier),
                state.withField("is_stable", lit(True)),
            )
            .otherwise(
                build_state(
                    F.filter(state["bins"], is_inlier), state["passes"] + 1, False
                )
            )
        )

    # Each pass either converges or removes a bin, so one iteration per bin is always enough.
    final_state = aggregate(
        "bins", build_state(col("bins"), lit(0), False), discard_outliers
    )
    state = col("kept")
    n = state["n"]
    return patient_histograms.withColumn("kept", final_state).select(
        "patient_id",
        try_divide(state["sum"], n).alias("baseline_rate"),
        when(n > 1, sqrt(scaled_variance(state) / (n * (n - 1)))).alias(
            "baseline_sdhr"
        ),
        n.cast("bigint").alias("kept_count"),
        (col("readings") - n.cast("bigint")).alias("discarded_count"),
        state["passes"].alias("round_count"),
    )


def robust_resting_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's resting baseline, excluding outliers such as spikes and episodes."""
    return clipped_resting_baseline(read_table(spark, data_dir, "readings"))


def _filter_resting_readings(readings: DataFrame) -> DataFrame:
    return valid_readings(readings.filter(col("activity") == REST))
