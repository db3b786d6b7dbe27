"""Individual ingestion steps, run as batch queries over a stored table of posts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from pulseloom.config import CURRENT_RULES, AlertRules
from pulseloom.functions.alerts import ALERT_ROUTE
from pulseloom.operators.lines import with_parsed_record
from pulseloom.operators.posts import (
    QUARANTINE_COLUMNS,
    alert_log_entry,
    validate_posts,
    enriched_payload,
    route_posts,
)
from pulseloom.sinks.json_lines import JSON_OPTIONS
from pulseloom.sources.json_lines import read_alert_log
from pulseloom.sources.tables import read_table
from pulseloom.storage import create_scratch_folder, write_table


def extract_post_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the five record fields from each payload as strings to inspect raw device output."""
    return with_parsed_record(
        read_table(spark, data_dir, "device_posts"), "payload"
    ).select(
        "post_id",
        "is_object",
        "patient_id",
        "device_id",
        "timestamp_text",
        "heart_rate_text",
        "activity",
    )


def write_quarantine(posts: DataFrame, table_path: str) -> DataFrame:
    """Write invalid posts with their payload and rejection reasons to a new table and return it."""
    rejected = validate_posts(posts).filter(~col("is_valid"))
    return write_table(rejected.select(*QUARANTINE_COLUMNS), table_path)


def quarantine_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected posts and return each raw payload with all its rejection reasons."""
    posts = read_table(spark, data_dir, "device_posts")
    quarantined = write_quarantine(
        posts, f"{create_scratch_folder(spark, 'quarantine')}/posts"
    )
    return quarantined.select("post_id", "ingest_node", "payload", "reasons")


def routed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid post with its alert status and route under the current rules."""
    return (
        route_posts(read_table(spark, data_dir, "device_posts"))
        .filter("is_valid")
        .select(
            "post_id",
            "patient_id",
            "event_time",
            "heart_rate",
            "activity",
            "alert_status",
            "route",
        )
    )


def enrich_post_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid payload as its stored JSON line: all members plus the alert label."""
    return (
        route_posts(read_table(spark, data_dir, "device_posts"))
        .filter("is_valid")
        .select(
            "post_id",
            "alert_status",
            "alert_type",
            enriched_payload().alias("enriched_json"),
        )
    )


def write_alert_log(
    posts: DataFrame, log_dir: str, rules: AlertRules = CURRENT_RULES
) -> DataFrame:
    """Log abnormal posts to a new directory and read the entries back.

    Each entry is one JSON line, which prevents log injection through a newline in a patient id.
    """
    alerts = route_posts(posts, rules).filter(col("route") == ALERT_ROUTE)
    entries = alerts.select(*alert_log_entry())
    entries.write.mode("errorifexists").options(**JSON_OPTIONS).json(log_dir)
    return read_alert_log(posts.sparkSession, log_dir)


def alert_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warning logged for each valid post with an abnormal heart rate."""
    posts = read_table(spark, data_dir, "device_posts")
    entries = write_alert_log(
        posts, f"{create_scratch_folder(spark, 'alert-log')}/entries"
    )
    return entries.select("post_id", "severity", "log_text")
