"""Repair and reprocess quarantined posts so that formatting errors do not cause missed alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from pulseloom.config import CURRENT_RULES, AlertRules
from pulseloom.functions.origins import origin_of
from pulseloom.functions.times import parse_iso_timestamp
from pulseloom.operators.lines import with_parsed_record
from pulseloom.operators.repairs import repair_posts
from pulseloom.sources.json_lines import read_lines, stream_quarantine
from pulseloom.sources.tables import stream_table
from pulseloom.storage import create_scratch_folder
from pulseloom.streaming.ingestion import IngestFolders, start_ingestion
from pulseloom.streaming.runtime import UNTIL_DRAINED, await_queries


def start_recovery(
    spark: SparkSession,
    quarantine_path: str,
    folders: IngestFolders,
    *,
    rules: AlertRules = CURRENT_RULES,
    flush_interval: timedelta | None = UNTIL_DRAINED,
) -> StreamingQuery:
    """Repair quarantined posts with `repair_posts` and re-ingest each exactly once.

    Recovered records are published and their alerts logged, all with `post_id` and `item_no`.
    `quarantine_path` is never modified, and later runs process only newly added posts.

    Args:
        folders: the records folder and alert log may be shared with ingestion. This job needs its
            own checkpoint and its own quarantine, which receives everything still rejected.
    """
    if folders.quarantine.rstrip("/") == quarantine_path.rstrip("/"):
        raise ValueError(
            "what stays rejected needs a folder other than the quarantine being read"
        )
    return start_ingestion(
        repair_posts(stream_quarantine(spark, quarantine_path).drop("reasons")),
        folders,
        rules=rules,
        flush_interval=flush_interval,
        origin=["post_id", "item_no"],
    )


def read_recovered(spark: SparkSession, folder: str) -> DataFrame:
    """Read the recovered records in `folder`, with their source `post_id` and `item_no`."""
    lines = read_lines(spark, folder).withColumn("origin", origin_of(col("line")))
    return with_parsed_record(lines.filter(col("origin.item_no").isNotNull())).select(
        "origin.post_id",
        "origin.item_no",
        "patient_id",
        "device_id",
        parse_iso_timestamp(col("timestamp_text")).alias("event_time"),
        "heart_rate",
        "activity",
        "alert_type",
    )


def recover_rejected_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all posts, then recover the readings that were rejected only for formatting errors."""
    root = create_scratch_folder(spark, "recovery")
    ingest_folders, recovery_folders = (
        IngestFolders.under(f"{root}/{name}") for name in ("ingested", "recovered")
    )
    posts = stream_table(spark, data_dir, "device_posts")
    await_queries(start_ingestion(posts, ingest_folders, flush_interval=UNTIL_DRAINED))
    await_queries(start_recovery(spark, ingest_folders.quarantine, recovery_folders))
    return read_recovered(spark, recovery_folders.records)
