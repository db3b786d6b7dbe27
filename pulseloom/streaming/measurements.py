"""Streaming jobs that deduplicate valid posts or filter them by deviation from baseline."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp
from pyspark.sql.streaming import StreamingQuery

from pulseloom.config import CURRENT_RULES, TRIGGER_INTERVAL, AlertRules
from pulseloom.functions.alerts import classify_reading
from pulseloom.functions.validation import is_plausible_rate
from pulseloom.operators.posts import valid_posts
from pulseloom.schema import NORMAL, RESTING_ACTIVITIES
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.tables import read_table, stream_table
from pulseloom.streaming.runtime import (
    run_to_completion,
    start_stream,
    start_table_stream,
    table_sink,
)

_MEASUREMENT_KEYS = ("patient_id", "device_id", "event_time", "heart_rate", "activity")


def start_deduplication(
    posts: DataFrame,
    table: str,
    checkpoint: str,
    *,
    trigger: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Deduplicate measurements, appending the first occurrence of each to `table`.

    Duplicates can arrive at any time, so the state keeps one entry per measurement indefinitely
    and should use the RocksDB state store.
    """
    # Unlike `dropDuplicates`, an aggregation collapses bursts of duplicates before the shuffle.
    # In a stream, `current_timestamp` is the batch timestamp and stays the same on replay.
    # It is only used to distinguish batches, so a clock that moves backwards is harmless.
    new_measurements = (
        valid_posts(posts)
        .withColumn("batch_time", current_timestamp())
        .groupBy(*_MEASUREMENT_KEYS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return start_table_stream(new_measurements, table, checkpoint, trigger)


def stream_deduplicate_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all posts and return the distinct measurements, ignoring formatting differences."""
    return run_to_completion(
        start_deduplication, stream_table(spark, data_dir, "device_posts")
    ).read()


def baseline_deviations(
    posts: DataFrame,
    patients: DataFrame,
    min_deviation: int = 30,
    rules: AlertRules = CURRENT_RULES,
) -> DataFrame:
    """Return valid resting or sleeping posts at least `min_deviation` from the patient's base rate.

    The patients table grows with the data, so the join has no broadcast hint. Spark broadcasts
    the table while it is small, and otherwise splits partitions skewed by high-volume patients.
    """
    base_rates = patients.filter(is_plausible_rate(col("base_rate")))
    heart_rate = col("heart_rate")
    deviation = heart_rate - col("base_rate")
    return (
        valid_posts(posts)
        .filter(col("activity").isin(*RESTING_ACTIVITIES))
        .join(base_rates.select("patient_id", "base_rate"), "patient_id")
        .filter(F.abs(deviation) >= min_deviation)
        .select(
            "post_id",
            "patient_id",
            "event_time",
            "heart_rate",
            "base_rate",
            deviation.alias("deviation"),
            (classify_reading(heart_rate, col("activity"), rules) == NORMAL).alias(
                "missed_by_thresholds"
            ),
        )
    )


def start_baseline_deviations(
    posts: DataFrame,
    table: str,
    checkpoint: str,
    *,
    patients: DataFrame,
    min_deviation: int = 30,
    trigger: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Append the `baseline_deviations` of a stream to `table`, writing each post exactly once."""
    find_deviations = partial(
        baseline_deviations, patients=patients, min_deviation=min_deviation
    )
    target = BatchTable.ensure(posts.sparkSession, table, find_deviations(posts).schema)
    sink = table_sink(
        target,
        lambda batch_df, batch_id: target.commit(find_deviations(batch_df), batch_id),
    )
    return start_stream(posts, sink, checkpoint, trigger, mode="append")


def stream_baseline_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return resting posts far from the patient's base rate, even if no fixed threshold fires."""
    posts = stream_table(spark, data_dir, "device_posts")
    patients = read_table(spark, data_dir, "patients")
    return run_to_completion(start_baseline_deviations, posts, patients=patients).read()
