"""Field-level validation rules for the record schema."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, least, lit

from pulseloom.schema import ACTIVITIES, ALERT_TYPES, MAX_HEART_RATE, MIN_HEART_RATE


def is_plausible_rate(rate: Column) -> Column:
    """Check whether a heart rate is physiologically plausible rather than a sensor fault."""
    return rate.between(MIN_HEART_RATE, MAX_HEART_RATE)


def clamp_heart_rate(rate: Column) -> Column:
    return least(greatest(rate, lit(MIN_HEART_RATE)), lit(MAX_HEART_RATE))


def field_checks(parsed_timestamp: Column) -> dict[str, Column]:
    """Map each record field to a predicate that is true only if its value is valid.

    Args:
        parsed_timestamp: The record's timestamp from `parse_iso_timestamp`. Parsing is the only
            expensive check, so callers that also need the result compute it once and pass it in.
    """
    return {
        "patient_id": col("patient_id").isNotNull(),
        "device_id": col("device_id").isNotNull(),
        "timestamp": parsed_timestamp.isNotNull(),
        "heart_rate": is_plausible_rate(col("heart_rate")),
        "activity": col("activity").isin(*ACTIVITIES),
        "alert_type": col("alert_type").isin(*ALERT_TYPES),
    }


def is_valid_reading(parsed_timestamp: Column) -> Column:
    """Return true if all six fields pass `field_checks`; otherwise false or null."""
    return reduce(and_, field_checks(parsed_timestamp).values())
