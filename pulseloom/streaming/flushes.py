"""Measure how well ingestion coalesces each flush into a few files by inspecting its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, try_divide

from pulseloom.functions.times import event_time
from pulseloom.operators.lines import with_parsed_record
from pulseloom.sinks.console import show_figures
from pulseloom.sinks.json_lines import FileLimits, flush_no
from pulseloom.sources.json_lines import list_files, read_lines
from pulseloom.sources.tables import read_table
from pulseloom.storage import materialize, create_scratch_folder
from pulseloom.streaming.deliveries import daily_deliveries
from pulseloom.streaming.ingestion import IngestFolders, start_ingestion
from pulseloom.streaming.runtime import UNTIL_DRAINED, await_queries

DAILY_FILE_LIMITS = FileLimits(target_bytes=4_000_000)


def summarise_flushes(spark: SparkSession, folder: str) -> DataFrame:
    """Return record and patient counts, event time range and file sizes per `flush_no`.

    Files that do not follow ingestion's naming pattern are excluded. Jobs that write to the same
    folder share flush numbers.
    """
    flush_no_col = flush_no(col("file_name")).alias("flush_no")
    record_stats = (
        with_parsed_record(read_lines(spark, folder))
        .select(
            flush_no_col,
            "patient_id",
            event_time(col("timestamp_text")).alias("event_time"),
        )
        .groupBy("flush_no")
        .agg(
            count("*").alias("record_count"),
            count_distinct("patient_id").alias("patient_count"),
            F.min("event_time").alias("first_event"),
            F.max("event_time").alias("last_event"),
        )
    )
    file_stats = (
        list_files(spark, folder)
        .groupBy(flush_no_col)
        .agg(
            count("*").alias("file_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("size_bytes").alias("largest_file_bytes"),
        )
    )
    return record_stats.join(file_stats, "flush_no")


def compute_file_savings(flushes: DataFrame) -> dict[str, float | None]:
    """Return file and record totals, and the fraction of files saved versus one file per record."""
    total_files = F.sum("file_count")
    total_records = F.sum("record_count")
    reduction = (1 - try_divide(total_files, total_records)).alias("file_reduction")
    return (
        flushes.agg(
            total_files.alias("files"), total_records.alias("records"), reduction
        )
        .first()
        .asDict()
    )


def publish_merged_flushes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each day's posts as one flush and return statistics on the published files."""
    posts = read_table(spark, data_dir, "device_posts")
    folders = IngestFolders.under(create_scratch_folder(spark, "flushes"))
    flush_days = []
    with daily_deliveries(posts, "device_posts", "received_at") as (stream, deliveries):
        for days in deliveries:
            ingestion_query = start_ingestion(
                stream,
                folders,
                flush_interval=UNTIL_DRAINED,
                file_limits=DAILY_FILE_LIMITS,
            )
            await_queries(ingestion_query)
            flush_days += days
    flushes = materialize(summarise_flushes(spark, folders.records), "flush-summary")
    show_figures("merged flushes", compute_file_savings(flushes))
    delivery_day = lit(flush_days).cast("array<date>")[col("flush_no")]
    return flushes.select(delivery_day.alias("delivery_day"), "*").drop("flush_no")
