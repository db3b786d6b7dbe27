"""Audits of published file contents and of the file count reduction from batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    octet_length,
    size,
    split,
    try_divide,
    when,
)

from pulseloom.config import FLUSH_RECORDS
from pulseloom.functions.times import (
    HOUR,
    event_time,
    parse_iso_timestamp,
    truncate_timestamp,
)
from pulseloom.functions.validation import is_valid_reading
from pulseloom.operators.evaluation import with_column_once
from pulseloom.operators.lines import (
    explode_lines,
    is_record,
    is_visible,
    filter_visible_files,
    with_parsed_record,
)
from pulseloom.schema import ALERTS, RECORD_COLUMNS
from pulseloom.sources.tables import read_table


def traced_records(files: DataFrame) -> DataFrame:
    """Parse visible files into records with lineage, keeping the raw text of corrupt lines.

    A line is corrupt if it is not a single JSON object or its heart rate is not a 32-bit integer.
    """
    is_rate_malformed = col("heart_rate_text").isNotNull() & col("heart_rate").isNull()
    corrupt_line = when(~col("is_object") | is_rate_malformed, col("line"))
    return with_parsed_record(explode_lines(filter_visible_files(files))).select(
        "file_name",
        "line_no",
        *RECORD_COLUMNS.values(),
        corrupt_line.alias("corrupt_line")
    )


def read_batch_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read every record in the folder with its source file and line number."""
    return traced_records(read_table(spark, data_dir, "batch_files"))


def audit_files(files: DataFrame) -> DataFrame:
    """Compute size, counts and event-time range per file, including hidden and empty files."""
    # Compute the size before exploding so that the file content is not copied to every line.
    files_with_size = with_column_once(
        files, "size_bytes", octet_length("ndjson").cast("bigint")
    )
    lines = files_with_size.withColumn("line", explode(split("ndjson", "\n")))
    timestamp_text = col("timestamp_text")
    records = with_column_once(
        with_parsed_record(lines), "event_time", event_time(timestamp_text)
    )
    is_record_line = is_record(col("line"))
    return records.groupBy(
        "file_name", is_visible(col("file_name")).alias("is_visible"), "size_bytes"
    ).agg(
        count_if(is_record_line).alias("record_count"),
        count_if(is_record_line & ~col("is_object")).alias("unreadable_count"),
        count_if(is_valid_reading(parse_iso_timestamp(timestamp_text))).alias(
            "valid_count"
        ),
        count_if(col("alert_type").isin(*ALERTS)).alias("alert_count"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )


def batch_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a folder inventory that identifies corrupt, hidden and empty files."""
    return audit_files(read_table(spark, data_dir, "batch_files"))


def hourly_file_savings(
    files: DataFrame, target_records: int = FLUSH_RECORDS
) -> DataFrame:
    """Compute the hourly file count reduction relative to writing one file per record.

    The target is an average of `target_records` records per file; 20 is a 95 percent reduction.
    """
    records_per_file = size(F.filter(split("ndjson", "\n"), is_record))
    file_count = col("file_count")
    record_count = col("record_count")
    return (
        with_column_once(filter_visible_files(files), "records", records_per_file)
        .groupBy(truncate_timestamp("landed_at", HOUR).alias("hour_start"))
        .agg(
            count("*").alias("file_count"),
            F.sum("records").alias("record_count"),
            F.sum(octet_length("ndjson")).alias("total_bytes"),
            count_if(col("records") == 1).alias("single_record_files"),
        )
        .withColumns(
            {
                "file_reduction": try_divide(record_count - file_count, record_count),
                "meets_goal": record_count >= target_records * file_count,
            }
        )
    )


def small_file_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether batching reduces the hourly file count by the intended 95 percent."""
    return hourly_file_savings(read_table(spark, data_dir, "batch_files"))
