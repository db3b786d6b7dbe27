"""Validation, classification and enrichment of raw device posts.

Every step is a row-level transformation, so the whole pipeline runs in one stage without a
shuffle, in batch or streaming mode.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when

from pulseloom.config import CURRENT_RULES, AlertRules
from pulseloom.functions.alerts import (
    ALERT_SEVERITY,
    format_alert_line,
    classify_reading,
    route_by_status,
)
from pulseloom.functions.strict_json import is_string_member, set_json_member
from pulseloom.functions.times import parse_iso_timestamp
from pulseloom.functions.validation import field_checks
from pulseloom.operators.evaluation import with_column_once
from pulseloom.operators.lines import with_parsed_record
from pulseloom.schema import RECORD_COLUMNS

NOT_JSON_OBJECT = "not_json_object"
QUARANTINE_COLUMNS = ("post_id", "ingest_node", "received_at", "payload", "reasons")


def validate_posts(posts: DataFrame) -> DataFrame:
    """Add each post's parsed record fields, `event_time`, `is_valid` and rejection `reasons`.

    `reasons` lists every failing field in schema order, for example
    `missing_device_id,bad_heart_rate`. The `alert_type` field is optional.
    """
    records = with_parsed_record(posts, "payload")
    timestamped = with_column_once(
        records, "event_time", parse_iso_timestamp(col("timestamp_text"))
    )
    validated = with_column_once(timestamped, "reasons", _rejection_reasons())
    return validated.withColumn("is_valid", col("reasons") == "")


def valid_posts(posts: DataFrame) -> DataFrame:
    """Return the posts that pass `validate_posts`."""
    return validate_posts(posts).filter("is_valid")


def route_posts(posts: DataFrame, rules: AlertRules = CURRENT_RULES) -> DataFrame:
    """Validate posts and set `alert_status`, `route` and `alert_type` on the valid ones.

    The status is always derived from `rules` and determines the route. An existing `alert_type`
    is preserved; a missing one defaults to the status.
    """
    status = classify_reading(col("heart_rate"), col("activity"), rules)
    labels = {
        "alert_status": status,
        "route": route_by_status(status),
        "alert_type": coalesce("alert_type", status),
    }
    return validate_posts(posts).withColumns(
        {name: when(col("is_valid"), value) for name, value in labels.items()}
    )


def enriched_payload(label_column: str = "alert_type") -> Column:
    """Build the line to store for a routed post: its payload plus the label, or null if invalid."""
    enriched = set_json_member(col("payload"), label_column, col(label_column))
    return when(col("is_valid"), enriched)


def alert_log_entry() -> list[Column]:
    """Return the log entry columns for a routed post: the node log schema plus `post_id`."""
    text = format_alert_line(
        col("patient_id"), col("heart_rate"), col("alert_status"), col("activity")
    )
    return [
        col("post_id"),
        col("ingest_node"),
        col("received_at").alias("logged_at"),
        lit(ALERT_SEVERITY).alias("severity"),
        text.alias("log_text"),
    ]


def _rejection_reasons() -> Column:
    checks = field_checks(col("event_time"))
    # Only the ids need a JSON type check; the other fields' checks already reject wrong types.
    for name in ("patient_id", "device_id"):
        checks[name] = is_string_member(col("payload"), name, col(name))
    raw_cols = {**RECORD_COLUMNS, "heart_rate": "heart_rate_text"}

    reasons = []
    for name, is_valid in checks.items():
        missing_reason = None if name == "alert_type" else f"missing_{name}"
        is_missing = col(raw_cols[name]).isNull()
        reasons.append(
            when(is_missing, missing_reason)
            .when(is_valid, None)
            .otherwise(f"bad_{name}")
        )
    return when(col("is_object"), concat_ws(",", *reasons)).otherwise(NOT_JSON_OBJECT)
