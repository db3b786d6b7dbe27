"""Streaming subcommands. Each runs until interrupted or, with `--drain`, until it catches up."""

import signal
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable
from datetime import timedelta
from functools import wraps
from threading import Thread

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pulseloom.cli import options
from pulseloom.config import FLUSH_INTERVAL, TRIGGER_INTERVAL
from pulseloom.operators.readings import drop_future_records
from pulseloom.sinks.console import DISPLAY_ROWS
from pulseloom.sinks.json_lines import LARGE_FILES, FileLimits
from pulseloom.sources.json_lines import stream_lines, stream_raw_posts, stream_records
from pulseloom.sources.tables import read_parquet, stream_parquet
from pulseloom.streaming.episodes import start_alert_episodes
from pulseloom.streaming.escalations import start_escalation_watch
from pulseloom.streaming.ingestion import (
    IngestFolders,
    start_flow_counters,
    start_ingestion,
    start_split_ingestion,
)
from pulseloom.streaming.measurements import (
    start_baseline_deviations,
    start_deduplication,
)
from pulseloom.streaming.monitor import run_monitor
from pulseloom.streaming.profiles import run_live_display, start_closed_windows
from pulseloom.streaming.recovery import start_recovery
from pulseloom.streaming.resumption import start_resumed_summary
from pulseloom.streaming.runtime import UNTIL_DRAINED, await_queries
from pulseloom.streaming.silence import start_silence_watch
from pulseloom.streaming.summaries import (
    start_latest_vitals,
    start_patient_summary,
    start_summary_changelog,
)

# Jobs that only need an input, a table and a checkpoint, grouped by input type.
_POST_JOBS = {
    "counters": start_flow_counters,
    "measurements": start_deduplication,
    "silence": start_silence_watch,
}
_RECORD_JOBS = {
    "changelog": start_summary_changelog,
    "latest-vitals": start_latest_vitals,
    "episodes": start_alert_episodes,
    "escalations": start_escalation_watch,
}


def register(subparsers: Action) -> None:
    """Register the streaming subcommands."""
    _register_ingestion_commands(subparsers)
    _register_analytics_commands(subparsers)
    for name, start_job in _POST_JOBS.items():
        parser = options.add_command(
            subparsers, name, _make_table_command(start_job, _read_post_stream)
        )
        _add_post_source_options(parser)
        _add_table_options(parser)
    for name, start_job in _RECORD_JOBS.items():
        parser = options.add_command(
            subparsers, name, _make_table_command(start_job, _read_record_stream)
        )
        _add_record_source_options(parser)
        _add_table_options(parser)


def ingest(args: Namespace) -> None:
    """Validate, label and publish posts as JSON-lines files; log alerts and quarantine rejects."""
    if args.post_ids and not args.parquet:
        raise SystemExit(
            "--post-ids needs --parquet, as raw request bodies have no ids"
        )
    query = start_ingestion(
        _read_post_stream(args),
        _folders_from_args(args),
        rules=options.alert_rules_from_args(args),
        flush_interval=_resolve_trigger(args, args.flush_interval),
        file_limits=_file_limits_from_args(args),
        origin=["post_id"] if args.post_ids else [],
    )
    await_queries(query)


def ingest_split(args: Namespace) -> None:
    """Ingest with the legacy rules into separate folders for normal readings and alerts."""
    query = start_split_ingestion(
        _read_post_stream(args),
        _folders_from_args(args),
        critical_rule=not args.no_critical_rule,
        flush_interval=_resolve_trigger(args, args.flush_interval),
        file_limits=_file_limits_from_args(args),
    )
    await_queries(query)


def recover(args: Namespace) -> None:
    """Recover readings quarantined only for format errors, publishing each once."""
    query = start_recovery(
        _build_streaming_session(args),
        args.input,
        _folders_from_args(args),
        rules=options.alert_rules_from_args(args),
        flush_interval=_resolve_trigger(args, args.trigger),
    )
    await_queries(query)


def monitor(args: Namespace) -> None:
    """Run ingestion and the live profiles together, with all their folders under one root."""
    run_monitor(
        _read_post_stream(args),
        args.root,
        rules=options.alert_rules_from_args(args),
        windowing=options.windowing_from_args(args),
        ratio_limit=args.ratio_limit,
        max_clock_lead=args.max_clock_lead,
        flush_interval=args.flush_interval,
        file_limits=_file_limits_from_args(args),
        trigger=args.trigger,
        console_rows=args.console_rows,
        drain=args.drain,
    )


def profiles(args: Namespace) -> None:
    """Show, and optionally store, the clinical profile of each updated patient window."""
    run_live_display(
        drop_future_records(_read_record_stream(args), args.max_clock_lead),
        args.table,
        args.checkpoint,
        windowing=options.windowing_from_args(args),
        ratio_limit=args.ratio_limit,
        trigger=_resolve_trigger(args, args.trigger),
        console_rows=args.console_rows,
    )


def summary(args: Namespace) -> None:
    """Show, and optionally store, updates to per-patient running mean, range and alert counts."""
    query = start_patient_summary(
        _read_record_stream(args),
        args.table,
        args.checkpoint,
        trigger=_resolve_trigger(args, args.trigger),
        console_rows=args.console_rows,
    )
    await_queries(query)


def resume(args: Namespace) -> None:
    """Rebuild each patient's running summary from the archive, then stream from the live folder."""
    spark = _build_streaming_session(args)
    lines = stream_lines(spark, args.input)
    archive_df = read_parquet(spark, args.archive, "readings")
    _run_table_job(start_resumed_summary, lines, args, archive=archive_df)


def closed_windows(args: Namespace) -> None:
    """Append each window to a summary table once late data can no longer change it."""
    records = drop_future_records(_read_record_stream(args), args.max_clock_lead)
    _run_table_job(
        start_closed_windows, records, args, windowing=options.windowing_from_args(args)
    )


def deviations(args: Namespace) -> None:
    """Append resting posts that deviate widely from the patient's enrolled baseline to a table."""
    posts = _read_post_stream(args)
    patients = read_parquet(posts.sparkSession, args.patients, "patients")
    _run_table_job(start_baseline_deviations, posts, args, patients=patients)


def _register_ingestion_commands(subparsers: Action) -> None:
    parser = options.add_command(subparsers, "ingest", ingest)
    _add_ingestion_options(parser)
    options.add_alert_rule_options(parser)
    parser.add_argument(
        "--post-ids", action="store_true", help="note each post's id on its record"
    )

    parser = options.add_command(subparsers, "recover", recover)
    options.add_path_option(
        parser, "--input", "the quarantine that ingestion writes; it is only read"
    )
    _add_folder_options(parser)
    options.add_alert_rule_options(parser)
    _add_trigger_option(parser)
    _add_drain_option(parser)

    parser = options.add_command(subparsers, "ingest-split", ingest_split)
    _add_ingestion_options(parser)
    parser.add_argument(
        "--no-critical-rule",
        action="store_true",
        help="label a fast rate at rest as high",
    )

    parser = options.add_command(subparsers, "monitor", monitor)
    _add_post_source_options(parser)
    options.add_path_option(
        parser, "--root", "the folder for all output and checkpoints"
    )
    options.add_alert_rule_options(parser)
    options.add_window_options(parser)
    options.add_ratio_limit_option(parser)
    _add_flush_options(parser)
    _add_trigger_option(parser)
    _add_console_options(parser)


def _register_analytics_commands(subparsers: Action) -> None:
    parser = options.add_command(subparsers, "profiles", profiles)
    _add_record_source_options(parser)
    _add_table_options(parser, required=False)
    _add_console_options(parser)
    options.add_window_options(parser)
    options.add_ratio_limit_option(parser)

    parser = options.add_command(subparsers, "summary", summary)
    _add_record_source_options(parser)
    _add_table_options(parser, required=False)
    _add_console_options(parser)

    parser = options.add_command(subparsers, "resume", resume)
    options.add_path_option(
        parser, "--input", "the growing JSON-lines folder that ingestion publishes"
    )
    options.add_path_option(parser, "--archive", "the archive of readings, as Parquet")
    _add_table_options(parser)
    _add_drain_option(parser)

    parser = options.add_command(subparsers, "closed-windows", closed_windows)
    _add_record_source_options(parser)
    _add_table_options(parser)
    options.add_window_options(parser)

    parser = options.add_command(subparsers, "deviations", deviations)
    _add_post_source_options(parser)
    _add_table_options(parser)
    options.add_path_option(parser, "--patients", "the enrolment list, as Parquet")


def _build_streaming_session(args: Namespace) -> SparkSession:
    """Build a Spark session whose active queries stop cleanly on SIGINT or SIGTERM."""
    spark = options.session_from_args(args)

    def stop_streams() -> None:
        for query in spark.streams.active:
            query.stop()

    # The handler interrupts a JVM call, so it needs a separate thread with its own Py4J connection.
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: Thread(target=stop_streams).start())
    return spark


def _add_input_options(parser: ArgumentParser, description: str) -> None:
    options.add_path_option(parser, "--input", description)
    parser.add_argument(
        "--parquet", action="store_true", help="the input is a Parquet table"
    )
    options.add_number_option(
        parser, "--batch-files", 0, "new input files per batch; 0 for all"
    )
    _add_drain_option(parser)


def _add_drain_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--drain", action="store_true", help="process what is waiting, then stop"
    )


def _add_post_source_options(parser: ArgumentParser) -> None:
    _add_input_options(
        parser, "a growing folder of files with one request body per line"
    )
    parser.add_argument(
        "--node", default="landing", help="the ingest node that wrote those files"
    )


def _read_post_stream(args: Namespace) -> DataFrame:
    spark = _build_streaming_session(args)
    if args.parquet:
        return stream_parquet(spark, args.input, "device_posts", args.batch_files)
    return stream_raw_posts(spark, args.input, args.node, args.batch_files)


def _add_record_source_options(parser: ArgumentParser) -> None:
    _add_input_options(parser, "the growing JSON-lines folder that ingestion publishes")


def _read_record_stream(args: Namespace) -> DataFrame:
    spark = _build_streaming_session(args)
    if args.parquet:
        return stream_parquet(spark, args.input, "readings", args.batch_files)
    return stream_records(spark, args.input, args.batch_files)


def _add_ingestion_options(parser: ArgumentParser) -> None:
    _add_post_source_options(parser)
    _add_folder_options(parser)
    _add_flush_options(parser)


def _add_folder_options(parser: ArgumentParser) -> None:
    options.add_path_option(parser, "--records", "where valid posts are published")
    options.add_path_option(parser, "--quarantine", "where rejected posts are kept")
    options.add_path_option(parser, "--alert-log", "where abnormal posts are logged")
    options.add_path_option(parser, "--checkpoint", "where progress is saved")


def _folders_from_args(args: Namespace) -> IngestFolders:
    return IngestFolders(args.records, args.quarantine, args.alert_log, args.checkpoint)


def _add_table_options(parser: ArgumentParser, required: bool = True) -> None:
    options.add_path_option(parser, "--table", "the table to keep up to date", required)
    options.add_path_option(
        parser, "--checkpoint", "where progress and state are saved"
    )
    _add_trigger_option(parser)


def _add_flush_options(parser: ArgumentParser) -> None:
    options.add_duration_option(
        parser, "--flush-interval", FLUSH_INTERVAL, "how often to publish files"
    )
    megabytes = LARGE_FILES.target_bytes // options.MEGABYTE
    options.add_number_option(parser, "--file-megabytes", megabytes, "size per file")
    options.add_number_option(parser, "--max-records-per-file", 0, "0 for no limit")


def _file_limits_from_args(args: Namespace) -> FileLimits:
    return FileLimits(args.file_megabytes * options.MEGABYTE, args.max_records_per_file)


def _add_trigger_option(parser: ArgumentParser) -> None:
    options.add_duration_option(
        parser, "--trigger", TRIGGER_INTERVAL, "how often to look for new input"
    )


def _add_console_options(parser: ArgumentParser) -> None:
    options.add_number_option(
        parser, "--console-rows", DISPLAY_ROWS, "changed rows to print per batch"
    )


def _resolve_trigger(args: Namespace, interval: timedelta) -> timedelta | None:
    return UNTIL_DRAINED if args.drain else interval


def _run_table_job(
    start_job: Callable[..., StreamingQuery],
    stream_df: DataFrame,
    args: Namespace,
    **job_kwargs
) -> None:
    trigger = _resolve_trigger(args, args.trigger)
    await_queries(
        start_job(stream_df, args.table, args.checkpoint, trigger=trigger, **job_kwargs)
    )


def _make_table_command(
    start_job: Callable[..., StreamingQuery],
    read_input: Callable[[Namespace], DataFrame],
) -> Callable[[Namespace], None]:
    @wraps(start_job)
    def run(args: Namespace) -> None:
        _run_table_job(start_job, read_input(args), args)

    return run
