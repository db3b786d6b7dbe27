"""Tests that task count scales with input while task size stays bounded, using synthetic data."""

import re
from pathlib import Path

import pytest

from pulseloom.catalog import QUERIES
from pulseloom.operators import spreading
from pulseloom.sinks.tables import BatchTable


@pytest.fixture(scope="module")
def archives(spark, tmp_path_factory) -> list[str]:
    """Create two data directories, the second three times the size of the first in bytes."""
    data_dirs = [str(tmp_path_factory.mktemp("archive")) for _ in range(2)]
    for data_dir, scale in zip(data_dirs, (1, 3)):
        spark.range(scale * 50_000 * spark.sparkContext.defaultParallelism).selectExpr(
            "concat('p', id % 50) AS patient_id",
            "concat('d', id % 50) AS device_id",
            "concat('2026-05-29T10:00:', 10 + id % 49, 'Z') AS timestamp_text",
            "70 AS heart_rate",
            "'rest' AS activity",
            "'normal' AS alert_type",
            "sha2(string(id), 256) AS file_name",
        ).write.parquet(f"{data_dir}/readings.parquet")
    return data_dirs


def count_slice_tasks(df, capsys) -> int:
    df.explain()
    (count,) = set(
        re.findall(r"hashpartitioning\(.*slice#\w+, (\d+)\)", capsys.readouterr().out)
    )
    return int(count)


def test_episode_task_count_scales_with_input_size(spark, archives, capsys):
    query = QUERIES["profile_episodes"]
    small_count, large_count = (
        count_slice_tasks(query(spark, path), capsys) for path in archives
    )
    assert large_count >= 2.5 * small_count


def test_stuck_sensor_task_count_scales_with_input_size(spark, archives, capsys):
    query = QUERIES["stuck_sensor_runs"]
    small_count, large_count = (
        count_slice_tasks(query(spark, path), capsys) for path in archives
    )
    assert large_count >= 2.5 * small_count


def test_sliding_profile_task_count_scales_with_input_size(spark, archives, capsys):
    query = QUERIES["sliding_clinical_profile"]
    small_count, large_count = (
        count_slice_tasks(query(spark, path), capsys) for path in archives
    )
    assert large_count >= 2.5 * small_count


def test_resting_volatility_task_count_scales_with_input_size(spark, archives, capsys):
    query = QUERIES["resting_volatility"]
    small_count, large_count = (
        count_slice_tasks(query(spark, path), capsys) for path in archives
    )
    assert large_count >= 2.5 * small_count


def test_backfill_task_count_scales_with_input_size(
    spark, archives, capsys, monkeypatch
):
    def commit_spy(table, df, *args, **kwargs):
        task_counts.append(count_slice_tasks(df, capsys))
        return original_commit(table, df, *args, **kwargs)

    original_commit = BatchTable.commit
    task_counts = []
    monkeypatch.setattr(BatchTable, "commit", commit_spy)
    for path in archives:
        QUERIES["replay_window_metrics"](spark, path)
    small_count, large_count = task_counts
    assert large_count >= 2.5 * small_count


def count_pane_tasks(df, capsys) -> int:
    """Return the pane aggregation task count, asserting that the scan stage does not aggregate."""
    df.explain()
    first_stage = capsys.readouterr().out.rpartition("Exchange ")[2]
    assert "Aggregate" not in first_stage
    return int(re.match(r"hashpartitioning\(.*last_window#.*, (\d+)\)", first_stage)[1])


def test_sliding_profile_pane_aggregation_has_bounded_task_size(
    spark, archives, capsys
):
    query = QUERIES["sliding_clinical_profile"]
    small_count, large_count = (
        count_pane_tasks(query(spark, path), capsys) for path in archives
    )
    assert large_count >= 2.5 * small_count


def test_resting_volatility_pane_aggregation_has_bounded_task_size(
    spark, archives, capsys
):
    query = QUERIES["resting_volatility"]
    small_count, large_count = (
        count_pane_tasks(query(spark, path), capsys) for path in archives
    )
    assert large_count >= 2.5 * small_count


def test_backfill_pane_aggregation_has_bounded_task_size(
    spark, archives, capsys, monkeypatch
):
    def commit_spy(table, df, *args, **kwargs):
        task_counts.append(count_pane_tasks(df, capsys))
        return original_commit(table, df, *args, **kwargs)

    original_commit = BatchTable.commit
    task_counts = []
    monkeypatch.setattr(BatchTable, "commit", commit_spy)
    for path in archives:
        QUERIES["replay_window_metrics"](spark, path)
    small_count, large_count = task_counts
    assert large_count >= 2.5 * small_count


@pytest.mark.parametrize(
    "name", ["replay_window_metrics", "sliding_clinical_profile", "resting_volatility"]
)
def test_large_input_scan_avoids_map_side_sort(
    spark, archives, capsys, monkeypatch, name
):
    def commit_stub(table, df, *args, **kwargs):
        captured_dfs.append(df)

    # With more than 200 shuffle partitions, Spark sorts each map task's output in memory.
    input_bytes = sum(
        file.stat().st_size for file in Path(archives[0]).rglob("part-*.parquet")
    )
    captured_dfs = []
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", input_bytes // 1000)
    monkeypatch.setattr(BatchTable, "commit", commit_stub)
    captured_dfs.append(QUERIES[name](spark, archives[0]))
    assert count_pane_tasks(captured_dfs[0], capsys) == 200
    assert count_slice_tasks(captured_dfs[0], capsys) >= 1000


def test_pane_task_count_still_scales_for_very_large_input(
    spark, archives, capsys, monkeypatch
):
    input_bytes = sum(
        file.stat().st_size for file in Path(archives[0]).rglob("part-*.parquet")
    )
    monkeypatch.setattr(spreading, "STORED_BYTES_PER_TASK", input_bytes // 5000)
    assert (
        count_pane_tasks(
            QUERIES["sliding_clinical_profile"](spark, archives[0]), capsys
        )
        >= 5000
    )
