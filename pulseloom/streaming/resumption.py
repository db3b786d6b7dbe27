"""Resume the running patient summary after checkpoint loss by backfilling from the archive.

The archive is aggregated once into per-patient totals and a list of its file names. The stream
reads those totals as a second source, so its checkpoint guarantees they are counted exactly once.
Files in the live folder that appear in the list are skipped.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from pulseloom.config import TRIGGER_INTERVAL
from pulseloom.functions.metrics import (
    SUMMARY_METRICS,
    merged_total_aggs,
    reading_total_aggs,
    single_reading_totals,
    sum_if,
    with_metrics,
)
from pulseloom.operators.lines import (
    explode_lines,
    filter_visible_files,
    with_parsed_record,
)
from pulseloom.sources.tables import file_stream_reader, read_table, stream_table
from pulseloom.storage import Location, OwnedFolder
from pulseloom.streaming.runtime import run_to_completion, start_table_stream


def start_resumed_summary(
    lines: DataFrame,
    table: str,
    checkpoint: str,
    *,
    archive: DataFrame,
    trigger: timedelta | None = TRIGGER_INTERVAL,
) -> StreamingQuery:
    """Maintain a per-patient summary table covering the archive and any unarchived files.

    Args:
        lines: lines from the live folder, as returned by `stream_lines`.
        checkpoint: a new checkpoint location, which also stores the initial totals.
        archive: read only on the first start. Files archived later are treated as live.
    """
    spark = lines.sparkSession
    history_dir = _get_history_location(archive, Location(spark, checkpoint))
    totals_path = (history_dir / "totals").path
    file_names_path = (history_dir / "files").path
    archive_totals = (
        file_stream_reader(spark, None)
        .schema(spark.read.parquet(totals_path).schema)
        .parquet(totals_path)
    )
    unarchived_lines = lines.join(
        spark.read.parquet(file_names_path), "file_name", "left_anti"
    )
    live_totals = with_parsed_record(unarchived_lines).select(
        "patient_id", lit(1).alias("records"), *single_reading_totals()
    )

    is_live = col("is_live")
    merged_totals = (
        archive_totals.withColumn("is_live", lit(False))
        .unionByName(live_totals.withColumn("is_live", lit(True)))
        .groupBy("patient_id")
        .agg(
            sum_if(~is_live, "records").alias("archive_records"),
            sum_if(is_live, "records").alias("live_records"),
            *merged_total_aggs(),
        )
    )
    summary = with_metrics(merged_totals).select(
        "patient_id", "archive_records", "live_records", *SUMMARY_METRICS
    )
    return start_table_stream(summary, table, checkpoint, trigger, key=["patient_id"])


def resume_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each patient's running summary from the archive and update it from the live files."""
    lines = explode_lines(
        filter_visible_files(stream_table(spark, data_dir, "batch_files"))
    )
    archive = read_table(spark, data_dir, "readings")
    return run_to_completion(start_resumed_summary, lines, archive=archive).read()


def _get_history_location(archive: DataFrame, checkpoint: Location) -> Location:
    """Return the folder of the archive's `totals` and `files`, creating it atomically if absent."""
    history_dir = checkpoint / "history"
    if not history_dir.exists():
        staging_dir = OwnedFolder(checkpoint, "_draft")
        totals = archive.groupBy("patient_id").agg(
            count("*").alias("records"), *reading_total_aggs()
        )
        totals.write.parquet((staging_dir / "totals").path)
        archive.select("file_name").distinct().write.parquet(
            (staging_dir / "files").path
        )
        staging_dir.publish_as(history_dir)
    return history_dir
