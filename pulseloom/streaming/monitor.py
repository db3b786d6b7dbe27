"""End-to-end pipeline: ingestion and live profiles, coupled only by the JSON-lines folder."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from pulseloom.config import (
    CURRENT_RULES,
    FLUSH_INTERVAL,
    PROFILE_WINDOWS,
    RATIO_LIMIT,
    TRIGGER_INTERVAL,
    AlertRules,
    Windowing,
)
from pulseloom.operators.readings import drop_future_records
from pulseloom.operators.sliding import profile_display
from pulseloom.sinks.json_lines import LARGE_FILES, FileLimits
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.json_lines import stream_records
from pulseloom.sources.tables import stream_table
from pulseloom.storage import create_scratch_folder
from pulseloom.streaming.ingestion import IngestFolders, start_ingestion
from pulseloom.streaming.profiles import start_profile_stream
from pulseloom.streaming.runtime import UNTIL_DRAINED, await_queries


def run_monitor(
    posts: DataFrame,
    root: str,
    *,
    rules: AlertRules = CURRENT_RULES,
    windowing: Windowing = PROFILE_WINDOWS,
    ratio_limit: float = RATIO_LIMIT,
    max_clock_lead: timedelta | None = None,
    flush_interval: timedelta = FLUSH_INTERVAL,
    file_limits: FileLimits = LARGE_FILES,
    trigger: timedelta = TRIGGER_INTERVAL,
    console_rows: int = 0,
    drain: bool = False,
) -> BatchTable:
    """Run ingestion and profiling under `root` until either stops, and return the profile table.

    `root` contains `records`, `quarantine`, `alert_log`, `profiles` and a checkpoint per stage.

    Args:
        max_clock_lead: records future-dated by more than this are stored but not profiled.
        drain: ingest all available posts, profile them in a single batch, then stop.
    """
    spark = posts.sparkSession
    folders = IngestFolders.under(root)
    table_path = f"{root}/profiles"
    ingestion_query = start_ingestion(
        posts,
        folders,
        rules=rules,
        flush_interval=UNTIL_DRAINED if drain else flush_interval,
        file_limits=file_limits,
    )
    try:
        if drain:
            await_queries(ingestion_query)
        profile_query = start_profile_stream(
            drop_future_records(stream_records(spark, folders.records), max_clock_lead),
            table_path,
            f"{root}/checkpoints/profiles",
            windowing=windowing,
            ratio_limit=ratio_limit,
            trigger=UNTIL_DRAINED if drain else trigger,
            console_rows=console_rows,
        )
        active_queries = [profile_query] if drain else [ingestion_query, profile_query]
        await_queries(*active_queries)
    finally:
        ingestion_query.stop()
    return BatchTable(spark, table_path)


def monitor_posts_to_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all posts through the end-to-end pipeline and return each window's final profile."""
    posts = stream_table(spark, data_dir, "device_posts")
    return profile_display(
        run_monitor(posts, create_scratch_folder(spark, "monitor"), drain=True).read()
    )
