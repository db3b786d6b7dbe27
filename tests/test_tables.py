"""Tests for incrementally updated batch tables and the underlying scratch storage."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col, timestamp_seconds, unix_seconds
from pyspark.sql.types import StructType

from pulseloom.session import overridden
from pulseloom.sinks.snapshots import TimeRangeColumns
from pulseloom.sinks.tables import BatchTable
from pulseloom.storage import Location, materialize, write_table
from tests.support import assert_same_rows

SCHEMA = "name string, value int"


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(values, SCHEMA).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return BatchTable.ensure(
        spark, f"{tmp_path}/table", StructType.fromDDL(SCHEMA), ["name"]
    )


def test_commit_upserts_rows_and_ignores_replayed_batch(table, rows):
    assert table.read().isEmpty()
    table.commit(rows(("a", 1), ("b", 1), (None, 1)), 9)
    previous_df = table.read()
    assert table.commit(rows(("a", 2), (None, 2)), 10)
    assert not table.commit(rows(("a", 3)), 10)
    assert_same_rows(table.read(), [("a", 2), ("b", 1), (None, 2)])
    assert_same_rows(previous_df, [("a", 1), ("b", 1), (None, 1)])


def test_commit_difference_stores_only_changes_and_survives_compaction(table, rows):
    table.commit(rows(("same", 1), ("changed", 1), ("gone", 1)), 0)
    expected = [("same", 1), ("changed", None), ("new", 1)]
    table.commit_difference(table.read(), rows(*expected), 1)
    assert table.changes([1]).count() == 3
    assert_same_rows(table.read(), expected)

    table.compact()
    table.compact()
    table.commit(rows(("gone", 2)), 2)
    assert_same_rows(table.read(), [*expected, ("gone", 2)])
    assert not any("batch_id=0" in path for path in table.read().inputFiles())


def test_filtered_read_excludes_superseded_rows(table, rows):
    table.commit(rows(("falls", 9), ("rises", 1), ("stays", 9)), 0)
    table.compact()
    table.commit(rows(("falls", 1), ("rises", 9)), 1)
    assert_same_rows(table.read(col("value") > 5), [("rises", 9), ("stays", 9)])


class StaysTable:
    """A table of time intervals, written and read as (name, start hour, end hour, value)."""

    def __init__(self, spark, path):
        self.spark = spark
        time_range = TimeRangeColumns("start", "end")
        schema = self._rows().schema
        self.table = BatchTable.ensure(
            spark, str(path), schema, ["name", "end"], time_range
        )

    def add(self, *stays):
        self.table.commit(self._rows(*stays), self.table.next_batch_id())

    def read(self, **filters):
        hour_cols = {
            name: (unix_seconds(name) / 3600).cast("int") for name in ("start", "end")
        }
        return self.table.read(**filters).withColumns(hour_cols)

    def parts_opened(self, **filters):
        files = " ".join(self.read(**filters).inputFiles())
        return {
            (int(n), int(hour)) for n, hour in re.findall(r"=(\d+)/hour=(-?\d+)", files)
        }

    def _rows(self, *stays):
        df = self.spark.createDataFrame(
            stays, "name string, start int, end int, value int"
        )
        time_cols = {
            name: timestamp_seconds(col(name) * 3600) for name in ("start", "end")
        }
        return df.withColumns(time_cols).coalesce(1)


def test_compaction_rewrites_only_changed_partitions_and_reads_prune_by_time(
    spark, tmp_path
):
    stays = StaysTable(spark, tmp_path)
    old = ("old", -9, -9, 1)
    long = ("long", 20, 50, 1)
    recent = ("recent", 60, 60, 1)
    stays.add(old, long, recent)
    stays.table.compact()
    stays.add(("recent", 60, 60, 2))
    assert_same_rows(stays.read(), [old, long, ("recent", 60, 60, 2)])
    stays.table.compact()

    assert_same_rows(stays.read(), [old, long, ("recent", 60, 60, 2)])
    assert stays.parts_opened() == {(0, -9), (0, 50), (1, 60)}
    assert stays.parts_opened(during=[(-9, -9), (60, 61)]) == {(0, -9), (1, 60)}
    assert stays.parts_opened(during=[(30, 30)]) == {(0, 50)}


def test_cleanup_removes_only_superseded_files_written_by_current_job(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pulseloom.sinks.tables.SNAPSHOTS_KEPT", 1)
    StaysTable(spark, tmp_path).add(("inherited", 1, 1, 0))
    stays = StaysTable(spark, tmp_path)
    for value in range(1, 6):
        previous_df = stays.read()
        stays.add(("open", 2, None, value))
        stays.table.compact()

    assert_same_rows(previous_df, [("inherited", 1, 1, 0), ("open", 2, None, 4)])
    assert_same_rows(stays.read(), [("inherited", 1, 1, 0), ("open", 2, None, 5)])
    assert stays.table.batch_ids() == [0, 5] and stays.table.has(2)
    assert len(list(tmp_path.rglob("hour=*"))) == 3


def test_failed_commit_is_not_visible_to_readers(table, rows):
    failing_df = rows(("a", 1), ("b", 0)).filter(assert_true(col("value") > 0).isNull())
    with pytest.raises(PySparkException):
        table.commit(failing_df, 0)
    assert table.batch_ids() == []
    assert table.commit(rows(("a", 1)), 0)


def test_table_rejects_schema_or_key_mismatch(spark, table):
    for schema, key in ((SCHEMA, ["value"]), ("name string", ["name"])):
        with pytest.raises(ValueError, match="other columns or another key"):
            BatchTable.ensure(spark, table.folder.path, StructType.fromDDL(schema), key)


def test_existing_paths_are_not_overwritten(spark, rows, tmp_path):
    base_dir = Location(spark, str(tmp_path))
    for name in ("old", "new"):
        (base_dir / name).write_text(name)
    with pytest.raises(FileExistsError):
        (base_dir / "new").publish_as(base_dir / "old")
    with pytest.raises(PySparkException, match="already exists"):
        write_table(rows(("a", 1)), str(tmp_path))
    assert (base_dir / "old").read_text() == "old"


def test_materialize_writes_to_session_checkpoint_dir(spark, rows):
    checkpoint_uri = Path(spark.conf.get("spark.checkpoint.dir")).as_uri()
    (file_uri,) = materialize(rows(("a", 1)), "test").inputFiles()
    assert file_uri.startswith(checkpoint_uri)


def test_overridden_settings_are_restored_after_an_error(spark):
    original_conf = spark.conf.getAll
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    with pytest.raises(KeyError), overridden(spark, settings):
        raise KeyError
    assert spark.conf.getAll == original_conf
