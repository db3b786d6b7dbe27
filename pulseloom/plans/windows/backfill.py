"""Backfills of the streaming job's windows from stored data, with no rows dropped as late."""

import json
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, from_json, inline, lit, unix_micros

from pulseloom.config import PROFILE_WINDOWS, RATIO_LIMIT, Windowing
from pulseloom.functions.metrics import SUMMARY_METRICS
from pulseloom.functions.times import (
    epoch_micros,
    timestamp_literal,
    timestamp_range_prefilter,
    to_micros,
)
from pulseloom.operators.lines import (
    explode_lines,
    filter_visible_files,
    with_parsed_record,
)
from pulseloom.operators.readings import timed_readings
from pulseloom.operators.sliding import profile_display, window_metrics
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.tables import read_table
from pulseloom.storage import create_scratch_folder

_SUMMARY_COLUMNS = (
    "window_start",
    "window_end",
    "patient_id",
    *SUMMARY_METRICS,
    "sdhr",
    "total_alerts",
    "resting_alerts",
    "rest_alert_ratio",
    "clinical_profile",
)

_RANGES_SCHEMA = "array<struct<run: bigint, since: bigint, until: bigint>>"
_UNBOUNDED = 2**63 - 1


class _Range(NamedTuple):
    run: int
    since: int
    until: int


def sliding_clinical_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a profile per sliding window over the whole archive, in the live display format."""
    readings = timed_readings(read_table(spark, data_dir, "readings"))
    return profile_display(window_metrics(readings))


def replay_folder_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the streaming output for the files still in the folder, without streaming state."""
    records = with_parsed_record(
        explode_lines(filter_visible_files(read_table(spark, data_dir, "batch_files")))
    )
    return profile_display(window_metrics(timed_readings(records)))


def backfill_windows(
    readings: DataFrame,
    path: str,
    windowing: Windowing = PROFILE_WINDOWS,
    ratio_limit: float = RATIO_LIMIT,
    since: datetime | None = None,
    until: datetime | None = None,
) -> None:
    """Recompute the windows that start in `[since, until)` and commit them to a summary table.

    The run supersedes any existing rows in that range; read the table with
    `read_window_summary`. A `None` bound is unbounded, and naive datetimes are treated as UTC.
    """
    start_us, end_us = (
        None if bound is None else epoch_micros(bound) for bound in (since, until)
    )
    # The last windows extend past the end of the range, so read one extra window length.
    read_end_us = None if end_us is None else end_us + to_micros(windowing.length)
    prefiltered = readings.filter(
        timestamp_range_prefilter(col("timestamp_text"), start_us, read_end_us)
    )
    readings_in_range = timed_readings(prefiltered).filter(
        _in_range("event_time", start_us, read_end_us)
    )
    windows = (
        window_metrics(readings_in_range, windowing, ratio_limit)
        .filter(_in_range("window_start", start_us, end_us))
        .select(*_SUMMARY_COLUMNS)
    )
    table = BatchTable.ensure(readings.sparkSession, path, windows.schema)
    table.commit(
        windows, table.next_batch_id(), note={"first": start_us, "stop": end_us}
    )


def read_window_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read each window from the latest backfill run that covered it.

    Fully superseded runs are skipped, and no shuffle is required.
    """
    table = BatchTable(spark, path)
    active_ranges = _resolve_run_ranges(table)
    # Each run adds at most two ranges, so the broadcast size is independent of the window count.
    ranges_array = from_json(
        lit(json.dumps([run_range._asdict() for run_range in active_ranges])),
        _RANGES_SCHEMA,
    )
    ranges = broadcast(spark.range(1, numPartitions=1).select(inline(ranges_array)))
    start_us = unix_micros("window_start")
    join_condition = (
        (col("batch_id") == ranges.run)
        & (start_us >= ranges.since)
        & (start_us < ranges.until)
    )
    windows = table.changes(sorted({run_range.run for run_range in active_ranges}))
    return windows.join(ranges, join_condition, "left_semi").select(*_SUMMARY_COLUMNS)


def replay_window_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all window metrics from the archive, as required after checkpoint loss."""
    path = f"{create_scratch_folder(spark, 'backfill')}/windows"
    backfill_windows(read_table(spark, data_dir, "readings"), path)
    return read_window_summary(spark, path)


def _resolve_run_ranges(table: BatchTable) -> list[_Range]:
    """Return disjoint ranges of window start times, each with the latest run that covered it."""
    active_ranges: list[_Range] = []
    for run_id in table.batch_ids():
        bounds = {
            name: time_us
            for name, time_us in table.note(run_id).items()
            if time_us is not None
        }
        new = _Range(
            run_id, bounds.get("first", -_UNBOUNDED), bounds.get("stop", _UNBOUNDED)
        )
        before = [
            old._replace(until=min(old.until, new.since)) for old in active_ranges
        ]
        after = [
            old._replace(since=max(old.since, new.since, new.until))
            for old in active_ranges
        ]
        active_ranges = [
            run_range
            for run_range in (*before, new, *after)
            if run_range.since < run_range.until
        ]
    return active_ranges


def _in_range(column: str, start_us: int | None, end_us: int | None) -> Column:
    condition = lit(True)
    if start_us is not None:
        condition &= col(column) >= timestamp_literal(start_us)
    if end_us is not None:
        condition &= col(column) < timestamp_literal(end_us)
    return condition
