"""Ingestion reports: rejection reasons, label overrides and peak load."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, octet_length, split, zeroifnull

from pulseloom.config import CURRENT_RULES, FLUSH_INTERVAL, AlertRules
from pulseloom.functions.metrics import sum_columns
from pulseloom.functions.times import (
    HOUR,
    SECOND,
    period_index,
    truncate_timestamp,
    utc_day,
)
from pulseloom.operators.posts import validate_posts, route_posts
from pulseloom.schema import NORMAL
from pulseloom.sources.tables import read_table


def count_rejections(posts: DataFrame) -> DataFrame:
    """Count rejected posts and their share of all posts per node, received day and reason.

    A post that fails several checks is counted once per reason.
    """
    keys = ["ingest_node", "received_day"]
    return (
        validate_posts(posts)
        .withColumn("received_day", utc_day("received_at"))
        .groupBy(*keys, "is_valid", "reasons")
        .agg(count("*").alias("post_count"))
        .withColumn("received", F.sum("post_count").over(Window.partitionBy(*keys)))
        .filter(~col("is_valid"))
        .withColumn("reason", explode(split("reasons", ",")))
        .groupBy(*keys, "reason")
        .agg(
            *sum_columns(["post_count"]),
            (F.sum("post_count") / F.max("received")).alias("post_share"),
        )
    )


def quarantine_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily rejection reasons per node to help detect faulty firmware releases."""
    return count_rejections(read_table(spark, data_dir, "device_posts"))


def find_overridden_labels(
    posts: DataFrame, rules: AlertRules = CURRENT_RULES
) -> DataFrame:
    """Count valid posts per device whose supplied `alert_type` differs from their `alert_status`.

    Ingestion preserves device-supplied labels. `hides_alert` is set if that label is normal: the
    reading is logged as an alert, but is never counted as one in a profile.
    """
    return (
        route_posts(posts, rules)
        .filter(col("alert_type") != col("alert_status"))
        .groupBy("device_id", "alert_status", "alert_type")
        .agg(
            count("*").alias("post_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
        .withColumn("hides_alert", col("alert_type") == NORMAL)
    )


def overridden_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report devices whose labels override the alert rules and distort the clinical profiles."""
    return find_overridden_labels(read_table(spark, data_dir, "device_posts"))


def hourly_load(
    posts: DataFrame, flush_interval: timedelta = FLUSH_INTERVAL
) -> DataFrame:
    """Count posts and bytes per node and hour, with peak posts per second and flush interval."""
    keys = ["ingest_node", "hour_start"]
    period_columns = {
        "hour_start": truncate_timestamp("received_at", HOUR),
        "flush_no": period_index("received_at", flush_interval),
        "second_no": period_index("received_at", SECOND),
    }
    flush_window = Window.partitionBy(*keys, "flush_no")
    return (
        posts.withColumns(period_columns)
        .groupBy("ingest_node", *period_columns)
        .agg(
            count("*").alias("post_count"),
            zeroifnull(F.sum(octet_length("payload"))).alias("payload_bytes"),
        )
        # The aggregation leaves at most 3,600 rows per node and hour.
        .repartition(*keys)
        .withColumn("flush_posts", F.sum("post_count").over(flush_window))
        .groupBy(*keys)
        .agg(
            *sum_columns(["post_count", "payload_bytes"]),
            F.max("post_count").alias("peak_per_second"),
            F.max("flush_posts").alias("peak_per_flush"),
        )
    )


def node_peak_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly volume and peak load per ingest node for capacity planning."""
    return hourly_load(read_table(spark, data_dir, "device_posts"))
