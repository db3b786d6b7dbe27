"""Heart-rate record fields, allowed values and table schemas."""

# Alert types for a single reading.
NORMAL = "normal"
LOW_ALERT = "low_alert"
HIGH_ALERT = "high_alert"
CRITICAL_ALERT = "critical_alert"
ALERTS = (LOW_ALERT, HIGH_ALERT, CRITICAL_ALERT)
ALERT_TYPES = (NORMAL, *ALERTS)

# Activities that a device can report.
REST = "rest"
WALKING = "walking"
RUNNING = "running"
SLEEPING = "sleeping"
ACTIVITIES = (REST, WALKING, RUNNING, SLEEPING)
RESTING_ACTIVITIES = (REST, SLEEPING)

# Clinical profiles of a group of readings.
STABLE = "STABLE"
ARRHYTHMIA_SUSPECTED = "ARRHYTHMIA SUSPECTED"
PHYSIOLOGICAL_EXERTION = "PHYSIOLOGICAL EXERTION"

# Plausible heart-rate range in beats per minute (inclusive).
MIN_HEART_RATE = 30
MAX_HEART_RATE = 250

# Maps JSON field names to column names.
RECORD_COLUMNS = {
    "patient_id": "patient_id",
    "device_id": "device_id",
    "timestamp": "timestamp_text",
    "heart_rate": "heart_rate",
    "activity": "activity",
    "alert_type": "alert_type",
}

TABLE_SCHEMAS = {
    # Raw requests received by the ingest nodes, before validation.
    "device_posts": "post_id bigint, ingest_node string, received_at timestamp, payload string",
    # The JSON-lines folder that ingestion publishes, one row per file.
    "batch_files": "file_name string, landed_at timestamp, ndjson string",
    # The archive, one row per line of an archived file.
    "readings": (
        "patient_id string, device_id string, timestamp_text string, heart_rate int, "
        "activity string, alert_type string, file_name string, landed_at timestamp"
    ),
    # The ingest nodes' log.
    "flow_log": "ingest_node string, logged_at timestamp, severity string, log_text string",
    # Enrolled patients.
    "patients": (
        "patient_id string, device_id string, base_rate int, usual_activity string, "
        "profile_label string"
    ),
}
