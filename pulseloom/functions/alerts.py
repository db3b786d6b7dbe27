"""Alert classification, routing, and log line formatting and parsing."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    format_string,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    when,
)

from pulseloom.config import CURRENT_RULES, AlertRules
from pulseloom.schema import CRITICAL_ALERT, HIGH_ALERT, LOW_ALERT, NORMAL, REST

NORMAL_ROUTE = "normal"
ALERT_ROUTE = "alerts"

# Downstream consumers of the alert log depend on this exact format.
ALERT_SEVERITY = "WARN"
ALERT_PREFIX = "[DEMO ALERT]"
ALERT_LINE = "[DEMO ALERT] Paziente: %s | Battito: %s | Stato: %s | Attività: %s"
ALERT_LINE_PARTS = ("patient_id", "rate_text", "alert_status", "activity")


def classify_reading(
    heart_rate: Column, activity: Column, rules: AlertRules = CURRENT_RULES
) -> Column:
    """Return a reading's alert label, or null if the heart rate is null.

    An elevated rate with a missing or unknown activity is a high alert, never normal.
    """
    is_elevated = (
        heart_rate >= rules.high_limit
        if rules.high_inclusive
        else heart_rate > rules.high_limit
    )
    label = when(heart_rate < rules.low_limit, LOW_ALERT)
    if rules.critical_at_rest:
        label = label.when(is_elevated & (activity == REST), CRITICAL_ALERT)
    return label.when(is_elevated, HIGH_ALERT).when(heart_rate.isNotNull(), NORMAL)


def route_by_status(status: Column) -> Column:
    """Return a record's route. Any non-normal status, including null, is routed to alerts."""
    return when(status == NORMAL, NORMAL_ROUTE).otherwise(ALERT_ROUTE)


def format_alert_line(
    patient_id: Column, heart_rate: Column, status: Column, activity: Column
) -> Column:
    """Format an alert log line, rendering null fields as empty strings."""
    fields = (patient_id, heart_rate.cast("string"), status, activity)
    return format_string(ALERT_LINE, *(coalesce(field, lit("")) for field in fields))


def parse_alert_line(log_text: Column) -> Column:
    """Parse `format_alert_line` output into an array of its four fields; null for other text."""
    pattern = r"([^|\n]*)".join(
        re.escape(literal) for literal in ALERT_LINE.split("%s")
    )
    delimited_fields = regexp_replace(log_text, rf"\A{pattern}\z", "$1|$2|$3|$4")
    return split(nullif(delimited_fields, log_text), r"\|")


def extract_alert_status(log_text: Column) -> Column:
    """Extract the status from a valid post's alert line. The patient id may hold any characters."""
    *_, status_prefix, activity_prefix, _ = map(re.escape, ALERT_LINE.split("%s"))
    status = regexp_extract(log_text, rf"{status_prefix}(\w+){activity_prefix}\w+\z", 1)
    return nullif(status, lit(""))
