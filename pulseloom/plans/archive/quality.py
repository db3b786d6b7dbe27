"""Data quality checks that validate the archive against the record schema."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from pulseloom.functions.times import event_time, parse_iso_timestamp, utc_day
from pulseloom.functions.validation import field_checks
from pulseloom.operators.evaluation import with_column_once
from pulseloom.schema import RECORD_COLUMNS
from pulseloom.sources.tables import read_table


def count_violations(readings: DataFrame) -> DataFrame:
    """Count missing and invalid values per landing day and field.

    The field `any` gives row-level counts: a row is missing if any field is null, and otherwise
    bad if any field is invalid.
    """
    parsed = with_column_once(
        readings, "instant", parse_iso_timestamp(col("timestamp_text"))
    )
    is_valid = field_checks(col("instant"))
    is_null = {name: col(column).isNull() for name, column in RECORD_COLUMNS.items()}
    is_valid["any"], is_null["any"] = reduce(and_, is_valid.values()), reduce(
        or_, is_null.values()
    )
    field_aggs = [
        struct(
            lit(name).alias("field_name"),
            count("*").alias("checked_rows"),
            count_if(is_null[name]).alias("missing_rows"),
            count_if(is_valid[name]).alias("good_rows"),
        )
        for name in is_valid
    ]
    checked = col("checked_rows")
    passed = col("good_rows")
    return (
        parsed.groupBy(utc_day("landed_at").alias("landed_day"))
        .agg(array(*field_aggs).alias("fields"))
        .select("landed_day", inline("fields"))
        .withColumns(
            {
                "bad_rows": checked - col("missing_rows") - passed,
                "pass_share": passed / checked,
            }
        )
        .drop("good_rows")
    )


def stored_schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily counts of schema violations in the archive, by field."""
    return count_violations(read_table(spark, data_dir, "readings"))


def with_time_quality(readings: DataFrame) -> DataFrame:
    """Add `event_time` and `time_quality`: full, partial, unreadable or missing."""
    timestamp_text = col("timestamp_text")
    quality = (
        when(timestamp_text.isNull(), "missing")
        .when(col("full_time").isNotNull(), "full")
        .when(col("event_time").isNotNull(), "partial")
        .otherwise("unreadable")
    )
    return (
        readings.withColumn("full_time", parse_iso_timestamp(timestamp_text))
        .withColumn("event_time", coalesce("full_time", event_time(timestamp_text)))
        .withColumn("time_quality", quality)
        .drop("full_time")
    )


def normalise_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's UTC event time. Windowed results exclude readings where it is null."""
    return with_time_quality(read_table(spark, data_dir, "readings")).select(
        "patient_id", "device_id", "timestamp_text", "event_time", "time_quality"
    )
