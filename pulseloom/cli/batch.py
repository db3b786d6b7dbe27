"""Subcommands for batch reports and maintenance jobs."""

from argparse import Action, ArgumentParser, Namespace
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pulseloom.catalog import QUERIES
from pulseloom.cli import options
from pulseloom.config import MAX_CLOCK_LEAD
from pulseloom.functions.times import utc_midnight
from pulseloom.plans.alerts.log import digest_log, find_lost_alerts
from pulseloom.plans.archive.cleaning import relabel
from pulseloom.plans.archive.clocks import repair_clocks
from pulseloom.plans.archive.daily_summary import load_landed_days, read_daily_summary
from pulseloom.plans.archive.merge import merge_folder, open_archive
from pulseloom.plans.archive.reconciliation import reconcile_folder
from pulseloom.plans.folder.audit import (
    audit_files,
    hourly_file_savings,
    traced_records,
)
from pulseloom.plans.folder.compaction import (
    TARGET_FILE_BYTES,
    compact_lines,
    read_lines_as_landed,
)
from pulseloom.plans.windows.backfill import backfill_windows, read_window_summary
from pulseloom.sinks.console import DISPLAY_ROWS
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.json_lines import (
    list_files,
    read_alert_log,
    read_files,
    read_records,
)
from pulseloom.sources.tables import read_parquet
from pulseloom.storage import write_table
from pulseloom.streaming.flushes import summarise_flushes
from pulseloom.streaming.ingestion import IngestFolders
from pulseloom.streaming.silence import silence_alarms
from pulseloom.streaming.tracing import audit_run

# Readers for job output tables, keyed by the `--view` option.
_VIEWS = {
    "rows": lambda spark, path: BatchTable(spark, path).read(),
    "changes": lambda spark, path: BatchTable(spark, path).changes(),
    "backfill": read_window_summary,
    "daily-summary": read_daily_summary,
    "silence": lambda spark, path: silence_alarms(BatchTable(spark, path).read()),
}

_FILE_REPORTS = {
    "files": audit_files,
    "savings": hourly_file_savings,
    "lines": traced_records,
}


def register(subparsers: Action) -> None:
    """Register the batch subcommands."""
    _register_report_commands(subparsers)
    _register_audit_commands(subparsers)
    _register_maintenance_commands(subparsers)


def list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query_fn in QUERIES.items():
        print(f"{name:29}{options.get_docstring_summary(query_fn)}")


def query(args: Namespace) -> None:
    """Run a built-in query over a data folder."""
    _write_or_show(QUERIES[args.name](options.session_from_args(args), args.data), args)


def show(args: Namespace) -> None:
    """Print or export a job's output table."""
    _write_or_show(_VIEWS[args.view](options.session_from_args(args), args.table), args)


def audit(args: Namespace) -> None:
    """Audit the files in a JSON-lines folder."""
    _write_or_show(
        _FILE_REPORTS[args.report](
            read_files(options.session_from_args(args), args.input)
        ),
        args,
    )


def reconcile(args: Namespace) -> None:
    """Reconcile a JSON-lines folder with the archive to find files that are safe to expire."""
    spark = options.session_from_args(args)
    archive_df = read_parquet(spark, args.archive, "readings")
    _write_or_show(reconcile_folder(args.input, archive_df), args)


def inspect(args: Namespace) -> None:
    """List the files in a JSON-lines folder with their modification time, size and record count."""
    report_fn = summarise_flushes if args.by_flush else list_files
    _write_or_show(report_fn(options.session_from_args(args), args.input), args)


def trace(args: Namespace) -> None:
    """Trace every post through a previous run's outputs; fail if any is missing or duplicated."""
    spark = options.session_from_args(args)
    posts = read_parquet(spark, args.input, "device_posts")
    folders = IngestFolders(
        args.records, args.quarantine, args.alert_log, checkpoint=""
    )
    archive_df = BatchTable(spark, args.archive).read()
    if "post_id" not in archive_df.columns:
        raise SystemExit("tracing needs an archive that was loaded with --post-ids")
    _write_or_show(
        audit_run(posts, folders, archive_df, options.alert_rules_from_args(args)), args
    )


def alerts(args: Namespace) -> None:
    """Aggregate the alert log by hour, or list logged alerts with no matching record."""
    spark = options.session_from_args(args)
    alert_log = read_alert_log(spark, args.input)
    if args.missing_from:
        _write_or_show(
            find_lost_alerts(alert_log, read_records(spark, args.missing_from)), args
        )
    else:
        _write_or_show(digest_log(alert_log), args)


def backfill(args: Namespace) -> None:
    """Recompute sliding-window metrics from the archive, overwriting results for that range."""
    backfill_windows(
        _load_readings(args),
        args.table,
        options.windowing_from_args(args),
        args.ratio_limit,
        args.since,
        args.until,
    )


def daily_summary(args: Namespace) -> None:
    """Incrementally merge completed landing days into the daily patient summary."""
    completed_days_df = _load_readings(args).filter(
        col("landed_at") < utc_midnight(args.before)
    )
    for day in load_landed_days(completed_days_df, args.table):
        print(f"loaded {day}")


def relabel_copy(args: Namespace) -> None:
    """Write a copy of the archive with corrected labels, and list the changes."""
    _write_or_show(
        relabel(_load_readings(args), args.target, options.alert_rules_from_args(args)),
        args,
    )


def repair_clocks_copy(args: Namespace) -> None:
    """Write a copy of the archive with corrected timestamps, and list the affected readings."""
    _write_or_show(
        repair_clocks(_load_readings(args), args.target, args.max_clock_lead), args
    )


def archive(args: Namespace) -> None:
    """Merge a JSON-lines folder into the archive, loading each file only once."""
    spark = options.session_from_args(args)
    history = read_parquet(spark, args.history, "readings") if args.history else None
    merge_folder(
        args.input, open_archive(spark, args.table, history, post_ids=args.post_ids)
    )


def compact_files(args: Namespace) -> None:
    """Compact small JSON-lines files into larger files in a new folder."""
    lines = read_lines_as_landed(options.session_from_args(args), args.input)
    line_count = compact_lines(
        lines, args.target, args.file_megabytes * options.MEGABYTE
    )
    print(f"wrote {line_count} lines")


def compact_table(args: Namespace) -> None:
    """Snapshot a stopped stream's table to avoid a shuffle on read."""
    BatchTable(options.session_from_args(args), args.table).compact()


def _register_report_commands(subparsers: Action) -> None:
    options.add_command(subparsers, "list", list_queries)

    parser = options.add_command(subparsers, "query", query)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see `pulseloom list`"
    )
    options.add_path_option(
        parser, "--data", "the folder that holds the Parquet tables"
    )
    _add_output_options(parser)

    parser = options.add_command(subparsers, "show", show)
    options.add_path_option(parser, "--table", "the table to read")
    parser.add_argument(
        "--view",
        choices=_VIEWS,
        default="rows",
        help="its present rows, all its changes, or the result of the command of that name",
    )
    _add_output_options(parser)


def _register_audit_commands(subparsers: Action) -> None:
    parser = options.add_command(subparsers, "audit", audit)
    options.add_path_option(parser, "--input", "the JSON-lines folder")
    parser.add_argument(
        "--report",
        choices=_FILE_REPORTS,
        default="files",
        help="counts per file, files saved by batching per hour, or every record with its origin",
    )
    _add_output_options(parser)

    parser = options.add_command(subparsers, "reconcile", reconcile)
    options.add_path_option(parser, "--input", "the JSON-lines folder")
    options.add_path_option(parser, "--archive", "the archive of readings, as Parquet")
    _add_output_options(parser)

    parser = options.add_command(subparsers, "inspect", inspect)
    options.add_path_option(parser, "--input", "the JSON-lines folder")
    parser.add_argument(
        "--by-flush", action="store_true", help="sum up each flush of ingestion"
    )
    _add_output_options(parser)

    parser = options.add_command(subparsers, "trace", trace)
    options.add_path_option(
        parser, "--input", "the posts that were ingested with --post-ids, as Parquet"
    )
    options.add_path_option(parser, "--records", "where valid posts were published")
    options.add_path_option(parser, "--quarantine", "where rejected posts were kept")
    options.add_path_option(parser, "--alert-log", "where abnormal posts were logged")
    options.add_path_option(
        parser, "--archive", "the archive that was loaded with --post-ids"
    )
    options.add_alert_rule_options(parser)
    _add_output_options(parser)

    parser = options.add_command(subparsers, "alerts", alerts)
    options.add_path_option(parser, "--input", "the alert log that ingestion writes")
    options.add_path_option(
        parser, "--missing-from", "the JSON-lines folder to look for them in", False
    )
    _add_output_options(parser)


def _register_maintenance_commands(subparsers: Action) -> None:
    parser = options.add_command(subparsers, "backfill", backfill)
    _add_readings_option(parser)
    options.add_path_option(parser, "--table", "the summary table")
    options.add_window_options(parser, live=False)
    options.add_ratio_limit_option(parser)
    for flag, comparison in (("--since", "at or after"), ("--until", "before")):
        help_text = (
            f"only windows that start {comparison} this time; UTC unless it has a zone"
        )
        parser.add_argument(
            flag, type=datetime.fromisoformat, metavar="ISO_TIME", help=help_text
        )

    parser = options.add_command(subparsers, "daily-summary", daily_summary)
    _add_readings_option(parser)
    options.add_path_option(parser, "--table", "the summary table")
    parser.add_argument(
        "--before",
        type=date.fromisoformat,
        default=datetime.now(UTC).date(),
        metavar="ISO_DATE",
        help="the first landing day that is not over yet (default: today in UTC)",
    )

    parser = options.add_command(subparsers, "relabel", relabel_copy)
    _add_readings_option(parser)
    options.add_path_option(
        parser, "--target", "a new folder for the corrected archive"
    )
    options.add_alert_rule_options(parser)
    _add_output_options(parser)

    parser = options.add_command(subparsers, "repair-clocks", repair_clocks_copy)
    _add_readings_option(parser)
    options.add_path_option(
        parser, "--target", "a new folder for the corrected archive"
    )
    options.add_duration_option(
        parser, "--max-clock-lead", MAX_CLOCK_LEAD, "how far a clock may be ahead"
    )
    _add_output_options(parser)

    parser = options.add_command(subparsers, "archive", archive)
    options.add_path_option(parser, "--input", "the JSON-lines folder")
    options.add_path_option(parser, "--table", "the archive")
    options.add_path_option(
        parser, "--history", "Parquet readings to start a new archive with", False
    )
    parser.add_argument(
        "--post-ids", action="store_true", help="keep the ids that ingestion noted"
    )

    parser = options.add_command(subparsers, "compact-files", compact_files)
    options.add_path_option(
        parser, "--input", "the JSON-lines folder, which is left as it is"
    )
    options.add_path_option(parser, "--target", "a new folder for the large files")
    megabytes = TARGET_FILE_BYTES // options.MEGABYTE
    options.add_number_option(parser, "--file-megabytes", megabytes, "size per file")

    parser = options.add_command(subparsers, "compact-table", compact_table)
    options.add_path_option(parser, "--table", "the table")


def _add_readings_option(parser: ArgumentParser) -> None:
    options.add_path_option(parser, "--input", "the archive of readings, as Parquet")


def _load_readings(args: Namespace) -> DataFrame:
    return read_parquet(options.session_from_args(args), args.input, "readings")


def _add_output_options(parser: ArgumentParser) -> None:
    options.add_path_option(
        parser, "--output", "write all rows to this new Parquet folder", False
    )
    options.add_number_option(
        parser, "--rows", DISPLAY_ROWS, "rows to print if there is no --output"
    )


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        write_table(df, args.output)
    else:
        df.show(args.rows, truncate=60)
