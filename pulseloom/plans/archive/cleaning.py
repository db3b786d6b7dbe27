"""Write relabelled and deduplicated copies of the archive. The archive itself is never modified."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    lit,
    max_by,
    unix_micros,
)

from pulseloom.config import CURRENT_RULES, AlertRules
from pulseloom.functions.alerts import classify_reading
from pulseloom.operators.readings import valid_readings
from pulseloom.schema import ACTIVITIES, ALERT_TYPES, MAX_HEART_RATE
from pulseloom.sources.tables import read_table
from pulseloom.storage import create_scratch_folder, write_table

# Allowed values of each categorical column, from lowest to highest tie-break priority.
_CATEGORY_VALUES = {
    "activity": sorted(ACTIVITIES, reverse=True),
    "alert_type": sorted(ALERT_TYPES, reverse=True),
}
_NUM_CONTENT_CODES = (MAX_HEART_RATE + 1) * len(ACTIVITIES) * len(ALERT_TYPES)


def relabel(
    readings: DataFrame, output_path: str, rules: AlertRules = CURRENT_RULES
) -> DataFrame:
    """Relabel all readings using `rules`, write them to a new table and return the changed rows.

    Readings without a heart rate cannot be classified and keep their label.
    """
    old_label = col("alert_type")
    new_label = coalesce(
        classify_reading(col("heart_rate"), col("activity"), rules), old_label
    )
    write_table(readings.withColumn("alert_type", new_label), output_path)
    return readings.filter(~new_label.eqNullSafe(old_label)).select(
        "file_name",
        "patient_id",
        "device_id",
        "timestamp_text",
        "heart_rate",
        "activity",
        old_label.alias("old_alert_type"),
        new_label.alias("new_alert_type"),
    )


def relabel_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix missing and incorrect labels using the current rules, and return the changed rows."""
    readings = read_table(spark, data_dir, "readings")
    return relabel(readings, f"{create_scratch_folder(spark, 'relabel')}/readings")


def deduplicate_resends(readings: DataFrame) -> DataFrame:
    """Deduplicate valid readings by patient, device and event time, and count their `copies`.

    The row that landed last is treated as the correction. Ties are broken by highest heart rate,
    then by activity and label in ascending order, so the result never depends on row order.
    """
    # A numeric ordering key allows hash aggregation; comparing structs would sort all readings.
    content = col("content")
    precedence = (
        unix_micros("landed_at").cast("decimal(19, 0)") * _NUM_CONTENT_CODES + content
    )
    keys = ["patient_id", "device_id", "event_time"]
    return (
        valid_readings(readings)
        .withColumn("content", _encode_content())
        .groupBy(*keys)
        .agg(
            max_by(content, precedence).alias("winner"),
            F.max("landed_at").alias("landed_at"),
            count("*").alias("copies"),
            (F.min(content) != F.max(content)).alias("has_conflict"),
        )
        .select(
            *keys,
            *_decode_content(col("winner")),
            "landed_at",
            "copies",
            "has_conflict",
        )
    )


def deduplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated readings table, with resends and corrections resolved."""
    deduplicated = deduplicate_resends(read_table(spark, data_dir, "readings"))
    return write_table(
        deduplicated, f"{create_scratch_folder(spark, 'deduplicate')}/readings"
    )


def _encode_content() -> Column:
    """Encode a valid reading's heart rate, activity and label as one mixed-radix integer."""
    code = col("heart_rate")
    for name, values in _CATEGORY_VALUES.items():
        code = (
            code * len(values) + array_position(lit(values), col(name)).cast("int") - 1
        )
    return code


def _decode_content(code: Column) -> list[Column]:
    """Decode the output of `_encode_content` into heart rate, activity and label columns."""
    columns = []
    for name, values in reversed(_CATEGORY_VALUES.items()):
        columns.append(lit(values)[code % len(values)].alias(name))
        code = (code / len(values)).cast("int")
    return [code.alias("heart_rate"), *reversed(columns)]
