"""Tests for jobs that rewrite or extend stored data. The corrupt lines are synthetic."""

import json
import shutil
from datetime import timedelta
from pathlib import Path

import pytest

from pulseloom import Windowing
from pulseloom.functions.times import epoch_micros
from pulseloom.plans.archive.cleaning import relabel
from pulseloom.plans.windows.backfill import backfill_windows, read_window_summary
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.tables import read_parquet, read_table
from tests.odd_tables import SECONDS_PER_DAY
from tests.support import assert_same_rows, at, make_df, make_reading

pytestmark = pytest.mark.usefixtures("few_partitions")


def write_files(directory: Path, files: dict[str, str]) -> str:
    directory.mkdir(exist_ok=True)
    for name, content in files.items():
        (directory / name).write_bytes(content.encode())
    return str(directory)


def test_relabel_changes_only_labels_and_is_idempotent(spark, odd_data, tmp_path):
    readings = read_table(spark, odd_data, "readings")
    assert not relabel(readings, f"{tmp_path}/once").isEmpty()
    corrected = read_parquet(spark, f"{tmp_path}/once", "readings")
    assert_same_rows(corrected.drop("alert_type"), readings.drop("alert_type"))
    assert_same_rows(
        corrected.filter("heart_rate IS NULL"), readings.filter("heart_rate IS NULL")
    )
    assert relabel(corrected, f"{tmp_path}/twice").isEmpty()


def test_backfill_computes_complete_windows_and_overwrites_only_its_range(
    spark, tmp_path
):
    def run_backfill(seconds, **time_range):
        readings = make_df(
            spark, "readings", [make_reading(second) for second in seconds]
        )
        windowing = Windowing(timedelta(seconds=30), timedelta(seconds=10))
        backfill_windows(readings, str(tmp_path), windowing, **time_range)
        return read_window_summary(spark, str(tmp_path)).select(
            "window_start", "total_readings"
        )

    def make_window_rows(counts):
        return [(at(start), count) for start, count in counts.items()]

    all_windows = make_window_rows({-20: 1, -10: 1, 0: 2, 10: 1, 20: 1})
    assert_same_rows(run_backfill([0, 25]), all_windows)
    assert_same_rows(run_backfill([0, 25]), all_windows)
    # The window at 10s is now empty; the window at 20s needs readings past the end of the range.
    corrected = run_backfill([0, 41, 49], since=at(0), until=at(21))
    assert_same_rows(corrected, make_window_rows({-20: 1, -10: 1, 0: 1, 20: 2}))


def test_reading_year_of_overlapping_backfills_skips_superseded_batches(
    spark, tmp_path
):
    daily_windowing = Windowing(timedelta(days=1), timedelta(days=1))
    readings = make_df(
        spark, "readings", [make_reading(day * SECONDS_PER_DAY) for day in range(365)]
    )
    backfill_windows(readings, str(tmp_path), daily_windowing)
    for day in range(365):
        batch_dir = tmp_path / f"batch_id={day + 1}"
        ignore_hidden = shutil.ignore_patterns(".*")
        shutil.copytree(tmp_path / "batch_id=0", batch_dir, ignore=ignore_hidden)
        start, end = (
            epoch_micros(at((day + offset) * SECONDS_PER_DAY)) for offset in (-3, 0)
        )
        (batch_dir / "_note.json").write_text(json.dumps({"first": start, "stop": end}))

    summary = read_window_summary(spark, str(tmp_path))
    assert_same_rows(
        summary, BatchTable(spark, str(tmp_path)).changes([0]).select(summary.columns)
    )
    backfill_windows(readings, str(tmp_path), daily_windowing)
    assert all(
        "=366/" in path
        for path in read_window_summary(spark, str(tmp_path)).inputFiles()
    )
