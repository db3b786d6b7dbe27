"""Parquet tables with exactly-once batch commits."""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, desc, lit, row_number, struct
from pyspark.sql.types import StructType

from pulseloom.sinks.snapshots import (
    HourRange,
    SnapshotPartition,
    SnapshotStore,
    TimeRangeColumns,
)
from pulseloom.storage import Location, OwnedFolder

# Jobs compact a keyed table after this many commits.
COMPACT_AFTER = 20

# Retain files for active readers for this many more snapshots: an hour at a 15-second trigger.
SNAPSHOTS_KEPT = 12

_DEFINITION_FILE = "_table.json"
_BATCH_METADATA_FILE = "_note.json"
_TOMBSTONE_COLUMN = "is_deleted"


class BatchTable:
    """A table stored as one Parquet sub-folder per committed batch.

    Commits are atomic and idempotent: a batch is written to a hidden staging folder and renamed
    when complete, and committing the same batch id again is a no-op. Keyed tables use
    merge-on-read upserts, so the cost of a commit scales with the changed rows, not with the
    table's size. `compact` keeps reads fast and eventually deletes the obsolete batches and
    snapshots written by this instance.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        """Open an existing table."""
        self.spark = spark
        self.folder = Location(spark, path)
        definition = json.loads((self.folder / _DEFINITION_FILE).read_text())
        self.schema = StructType.fromJson(definition["schema"])
        self.key: list[str] = definition["key"]
        timeline = definition.get("timeline")
        self._snapshots = SnapshotStore(
            self.folder / "_hours", timeline and TimeRangeColumns(*timeline)
        )
        self._written: dict[int, OwnedFolder] = {}

    @classmethod
    def ensure(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: Sequence[str] = (),
        timeline: TimeRangeColumns | None = None,
    ) -> BatchTable:
        """Open the table, creating it if needed; fail on a schema or key mismatch.

        Args:
            timeline: time range columns that enable compaction by hourly partition, for a keyed
                table that grows over time.
        """
        if timeline and timeline.end not in key:
            raise ValueError(
                f"a row could change its hour unless {timeline.end} is in the key"
            )
        folder = Location(spark, path)
        normalized_schema = StructType()
        for field in schema:
            normalized_schema.add(field.name, field.dataType)
        if not (folder / _DEFINITION_FILE).exists():
            definition = {
                "schema": normalized_schema.jsonValue(),
                "key": list(key),
                "timeline": timeline,
            }
            staging_file = folder / f"_draft-{uuid.uuid4().hex}"
            staging_file.write_text(json.dumps(definition))
            staging_file.publish_as(folder / _DEFINITION_FILE)
        table = cls(spark, path)
        if table.schema != normalized_schema or table.key != list(key):
            raise ValueError(f"{path} holds a table with other columns or another key")
        return table

    def claim(self, stream_id: str) -> None:
        """Bind the table to the single stream that supplies its batch ids.

        A stream with a new checkpoint restarts at batch 0, so its batches would be mistaken for
        replays and skipped.
        """
        marker = self.folder / f"_stream-{stream_id}"
        if not marker.exists():
            if self.batch_ids():
                raise ValueError(
                    f"{self.folder.path} was written from another checkpoint"
                )
            marker.make_folder()

    def has(self, batch_id: int) -> bool:
        return self._batch(batch_id).exists() or batch_id <= self._compacted_until()

    def batch_ids(self) -> list[int]:
        """Return the sorted ids of the retained batches. The latest batch is always retained."""
        return sorted(map(int, self.folder.partition_values("batch_id")))

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def note(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata committed with a batch."""
        return json.loads((self._batch(batch_id) / _BATCH_METADATA_FILE).read_text())

    def commit(
        self, rows: DataFrame, batch_id: int, note: Mapping[str, Any] | None = None
    ) -> bool:
        """Commit `rows`, which must be unique by key. Return False if already committed."""
        if self.has(batch_id):
            return False
        staging_dir = OwnedFolder(self.folder, "_draft")
        rows.write.mode("append").parquet(staging_dir.path)
        if note is not None:
            (staging_dir / _BATCH_METADATA_FILE).write_text(json.dumps(note))
        staging_dir.move_to(self._batch(batch_id))
        if self.key:
            self._written[batch_id] = staging_dir
        return True

    def commit_difference(
        self,
        old_df: DataFrame,
        new_df: DataFrame,
        batch_id: int,
        note: Mapping[str, Any] | None = None,
    ) -> bool:
        """Commit the diff from the stored `old_df` to `new_df` as upserts and tombstones."""
        if not self.batch_ids():
            return self.commit(new_df, batch_id, note)

        def to_key_value(df: DataFrame, alias: str) -> DataFrame:
            row = struct(*self.schema.names).alias(alias)
            return df.select(struct(*self.key).alias("key"), row)

        changes = (
            to_key_value(old_df, "old")
            .join(to_key_value(new_df, "new"), "key", "full")
            .filter(~col("old").eqNullSafe(col("new")))
            .select(
                coalesce("new", "old").alias("row"),
                col("new").isNull().alias(_TOMBSTONE_COLUMN),
            )
        )
        return self.commit(changes.select("row.*", _TOMBSTONE_COLUMN), batch_id, note)

    def changes(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all retained), including `batch_id` and `is_deleted`."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        return self._load(
            self.folder, [f"{self.folder.path}/batch_id={n}" for n in batch_ids]
        )

    def read(
        self, predicate: Column | None = None, during: Sequence[HourRange] | None = None
    ) -> DataFrame:
        """Read the current state of the table; later commits do not affect the result.

        Args:
            predicate: a row filter. Unlike a filter applied to the result, it is pushed down to
                the snapshot scan even for non-key columns.
            during: hour ranges for partition pruning. Rows that overlap none of them may be
                omitted.
        """
        delta_ids, partitions = self._contents()
        partitions = [p for p in partitions if during is None or p.meets(during)]
        predicate = lit(True) if predicate is None else predicate
        stale, unchanged = self._by_touch(delta_ids, partitions)
        merged_df = self._resolved(delta_ids, stale, predicate)
        # Unchanged partitions already have one row per key, so they need no shuffle.
        return (
            merged_df.union(self._resolved([], unchanged, predicate))
            if unchanged
            else merged_df
        )

    def compact(self, min_batches: int = 1) -> None:
        """Merge a keyed table's uncompacted batches into the hourly partitions they affect.

        Args:
            min_batches: do nothing unless this many batches were committed since the last snapshot.
        """
        delta_ids, partitions = self._contents() if self.key else ([], [])
        if len(delta_ids) < min_batches:
            return
        stale, unchanged = self._by_touch(delta_ids, partitions)
        self._snapshots.add(
            delta_ids[-1], self._resolved(delta_ids, stale, lit(True)), unchanged
        )
        oldest_retained_id = self._snapshots.retire(SNAPSHOTS_KEPT)
        for batch_id in [n for n in self._written if n <= oldest_retained_id]:
            self._written.pop(batch_id).remove()

    def _batch(self, batch_id: int) -> Location:
        return self.folder / f"batch_id={batch_id}"

    def _compacted_until(self) -> int:
        return max(self._snapshots.ids(), default=-1)

    def _contents(self) -> tuple[list[int], list[SnapshotPartition]]:
        """Return the delta (uncompacted) batch ids and the latest snapshot's partitions."""
        snapshot_id = self._compacted_until()
        partitions = self._snapshots.parts(snapshot_id) if snapshot_id >= 0 else []
        return [
            batch_id for batch_id in self.batch_ids() if batch_id > snapshot_id
        ], partitions

    def _by_touch(
        self, delta_ids: list[int], partitions: list[SnapshotPartition]
    ) -> tuple[list[SnapshotPartition], list[SnapshotPartition]]:
        """Split `partitions` into those affected by the delta batches and those unchanged."""
        affected_hours = (
            self._snapshots.first_hours(self.changes(delta_ids))
            if delta_ids and partitions
            else {}
        )
        stale = [p for p in partitions if p.hour in affected_hours]
        return stale, [p for p in partitions if p.hour not in affected_hours]

    def _resolved(
        self,
        delta_ids: list[int],
        partitions: list[SnapshotPartition],
        predicate: Column,
    ) -> DataFrame:
        df = self.changes(delta_ids)
        if partitions:
            # Filter deltas only after deduplication: a non-matching row may replace a matching one.
            snapshot_df = self._load(
                self._snapshots.folder, list(map(self._snapshots.path, partitions))
            )
            df = df.unionByName(snapshot_df.filter(predicate))
        if self.key and bool(partitions) + len(delta_ids) > 1:
            dedup_window = Window.partitionBy(*self.key).orderBy(desc("batch_id"))
            df = df.withColumn("age", row_number().over(dedup_window)).filter("age = 1")
        return df.filter(~col(_TOMBSTONE_COLUMN) & predicate).select(*self.schema.names)

    def _load(self, base_dir: Location, paths: Sequence[str]) -> DataFrame:
        schema = (
            StructType(list(self.schema))
            .add(_TOMBSTONE_COLUMN, "boolean")
            .add("batch_id", "long")
        )
        df = (
            self.spark.read.schema(schema)
            .option("basePath", base_dir.path)
            .parquet(*paths)
        )
        return (
            (df if paths else df.limit(0))
            .select(schema.names)
            .fillna({_TOMBSTONE_COLUMN: False})
        )
