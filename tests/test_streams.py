"""Tests for multi-batch streaming jobs: restarts, batch replays, late and out-of-order data."""

import logging
import os
import time
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pulseloom.operators.readings import drop_future_records
from pulseloom.session import CLUSTER_STREAM_SETTINGS, overridden
from pulseloom.sinks.tables import BatchTable
from pulseloom.sources.tables import read_table, stream_parquet
from pulseloom.streaming.episodes import start_alert_episodes
from pulseloom.streaming.profiles import (
    start_closed_windows,
    start_profile_stream,
    stream_profile_upsert,
)
from pulseloom.streaming.runtime import UNTIL_DRAINED, monitor_queries, await_queries
from pulseloom.streaming.silence import silence_alarms, start_silence_watch
from pulseloom.streaming.summaries import (
    start_patient_summary,
    start_summary_changelog,
)
from tests.support import (
    assert_same_rows,
    at,
    append_parquet_file,
    remove_last_commit,
    payload,
    make_post,
    make_reading,
    write_data_dir,
)

pytestmark = pytest.mark.usefixtures("few_partitions")


class RestartableStreamingJob:
    """A streaming job that restarts from the same checkpoint for each input batch."""

    def __init__(self, spark, root: Path, start_job, source="readings", **settings):
        self.spark = spark
        self.start_job = start_job
        self.source = source
        self.settings = settings
        self.inbox = root / "inbox"
        self.path = f"{root}/table"
        self.checkpoint = f"{root}/progress"
        self.inbox.mkdir()

    def start(self, *rows):
        if rows:
            append_parquet_file(self.inbox, self.source, list(rows))
        stream_df = stream_parquet(self.spark, str(self.inbox), self.source)
        return self.start_job(
            stream_df,
            self.path,
            self.checkpoint,
            trigger=UNTIL_DRAINED,
            **self.settings,
        )

    def run(self, *rows):
        return list(monitor_queries(self.start(*rows)))

    def table(self):
        return BatchTable(self.spark, self.path).read()


@pytest.fixture
def cluster_state_store(spark):
    with overridden(spark, CLUSTER_STREAM_SETTINGS):
        yield


@pytest.mark.usefixtures("cluster_state_store")
def test_late_readings_update_only_open_windows_and_expired_state_is_evicted(
    spark, tmp_path
):
    job = RestartableStreamingJob(spark, tmp_path, start_profile_stream)
    (first,) = job.run(make_reading(0, 72), make_reading(30, 130))
    (second,) = job.run(make_reading(30 * 60))
    # The watermark is now 10:20, closing all 30 windows containing 10:01 and 12 containing 10:18.
    (third,) = job.run(
        make_reading(60), make_reading(18 * 60), make_reading(timestamp_text="never")
    )

    assert [report.changed_rows for report in (first, second, third)] == [33, 30, 18]
    assert (third.late_rows, third.released_rows, third.state_rows) == (42, 33, 48)
    stored_rows = job.table().collect()
    assert sum(row.total_readings for row in stored_rows) == 60 + 30 + 18

    remove_last_commit(job.checkpoint)
    job.run()
    assert_same_rows(job.table(), stored_rows)


def test_reading_within_watermark_updates_windows_and_late_drops_are_logged(
    spark, tmp_path, caplog
):
    job = RestartableStreamingJob(spark, tmp_path, start_profile_stream)
    job.run(make_reading(0, 70), make_reading(600, patient="clock"))
    with caplog.at_level(logging.WARNING):
        await_queries(job.start(make_reading(5, 130), make_reading(-3_600)))

    windows = job.table().filter("patient_id = 'p1'").collect()
    assert [(row.average_heart_rate, row.clinical_profile) for row in windows] == [
        (100.0, "ARRHYTHMIA SUSPECTED")
    ] * 30
    assert "30 patient windows dropped as late" in caplog.text


def test_daily_upsert_reports_dropped_late_readings(spark, tmp_path, capsys):
    late = [make_reading(seconds, landed_at=at(86_400)) for seconds in (60, 18 * 60)]
    stream_profile_upsert(
        spark, write_data_dir(tmp_path, readings=[make_reading(30 * 60), *late])
    )
    assert "partly_lost_rows 1, lost_rows 1, lost_windows 42" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("max_lead", "windows_kept"), [(None, 0), (timedelta(minutes=1), 30)]
)
def test_dropping_future_records_prevents_premature_watermark_advance(
    spark, tmp_path, max_lead, windows_kept
):
    def start_filtered_stream(records_df, *paths, trigger):
        filtered_df = drop_future_records(records_df, max_lead)
        return start_profile_stream(filtered_df, *paths, trigger=trigger)

    job = RestartableStreamingJob(spark, tmp_path, start_filtered_stream)
    job.run(make_reading(3_600, patient="an hour ahead", landed_at=at(0)))
    job.run(make_reading(70, landed_at=at(10)))
    assert job.table().filter("patient_id = 'p1'").count() == windows_kept


@pytest.mark.usefixtures("cluster_state_store")
def test_windows_are_written_exactly_once_after_closing(spark, tmp_path):
    def get_window_ends():
        return sorted(row.window_end for row in job.table().collect())

    job = RestartableStreamingJob(spark, tmp_path, start_closed_windows)
    job.run(make_reading(0))
    assert get_window_ends() == []
    job.run(make_reading(600 + 100))
    assert get_window_ends() == [at(second) for second in range(10, 101, 10)]
    remove_last_commit(job.checkpoint)
    job.run(make_reading(600 + 300))
    assert get_window_ends() == [at(second) for second in range(10, 301, 10)]


def test_backlog_finalizes_windows_from_panes_and_retains_only_open_panes(
    spark, tmp_path, caplog
):
    job = RestartableStreamingJob(spark, tmp_path, start_closed_windows)
    reports = job.run(*(make_reading(second) for second in range(0, 6001, 100)))
    assert sum(report.changed_rows for report in reports) == 0
    assert spark.read.parquet(f"{job.checkpoint}/open-panes/after-0").count() == 9

    job.run(make_reading(5200, 100), make_reading(0, 100), make_reading(7000))
    assert "50 patient windows dropped as late" in caplog.text
    windows = job.table().collect()
    assert sorted(row.window_end for row in windows) == [
        at(n) for n in range(10, 6301, 10)
    ]
    updated_window_ends = sorted(
        row.window_end for row in windows if row.max_heart_rate == 100
    )
    assert updated_window_ends == [at(second) for second in range(5410, 5501, 10)]


def test_changelog_emits_only_patients_updated_in_batch(spark, tmp_path):
    job = RestartableStreamingJob(spark, tmp_path, start_summary_changelog)
    next_day = 86_400
    job.run(
        make_reading(0, 60),
        make_reading(0, 80, patient="p2"),
        make_reading(patient=None),
    )
    assert job.run() == []
    job.run(make_reading(next_day, 90))
    assert_same_rows(
        job.table().select("delivery_day", "patient_id", "average_heart_rate"),
        [
            (at(0).date(), "p1", 60.0),
            (at(0).date(), "p2", 80.0),
            (at(next_day).date(), "p1", 75.0),
        ],
    )


def test_late_alert_merges_two_episodes(spark, tmp_path):
    job = RestartableStreamingJob(spark, tmp_path, start_alert_episodes)
    job.run(make_reading(0, 45), make_reading(120, 42), make_reading(180.000001, 44))
    assert job.table().count() == 3
    job.run(make_reading(60, 48))
    assert_same_rows(
        job.table().drop("patient_id", "alert_type"),
        [
            (at(0), at(120), 3, 42, 48, True),
            (at(180.000001), at(180.000001), 1, 44, 44, False),
        ],
    )


def test_silence_alarm_is_raised_on_timeout_closed_by_new_post_and_retracted_by_late_post(
    spark, tmp_path
):
    def get_alarms():
        return [tuple(row) for row in silence_alarms(job.table()).collect()]

    job = RestartableStreamingJob(spark, tmp_path, start_silence_watch, "device_posts")
    job.run(make_post(1, payload(), 0), make_post(2, None, 600))
    assert get_alarms() == []
    job.run(make_post(3, None, 601))
    assert get_alarms() == [("d1", at(0), at(600), None)]
    job.run(make_post(4, payload(), 1_000))
    assert get_alarms() == [("d1", at(0), at(600), at(1_000))]
    job.run(make_post(5, payload(), 500))
    assert get_alarms() == []


def test_table_rejects_stream_with_different_checkpoint(spark, tmp_path):
    job = RestartableStreamingJob(spark, tmp_path, start_patient_summary)
    job.run(make_reading())
    job.checkpoint = f"{tmp_path}/new-progress"
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        job.run()
