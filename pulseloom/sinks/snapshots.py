"""Incremental snapshots of a keyed table, partitioned by hour.

A snapshot is a folder with the partitions it rewrote and a manifest of all live partitions, most of
which are stored in earlier snapshots. Its cost scales with the changes, not with the table's size.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from pulseloom.functions.times import HOUR, period_index
from pulseloom.storage import Location, OwnedFolder

# Sentinel hour for rows with no end time, and for all rows of a table without a timeline.
UNBOUNDED = 2**62

_MANIFEST_FILE = "_manifest.json"

# An inclusive (first, last) range, in hours since the epoch.
HourRange = tuple[int, int]


class TimeRangeColumns(NamedTuple):
    """The columns that define a row's validity interval. `end` must be part of the key."""

    start: str
    end: str


class SnapshotPartition(NamedTuple):
    """Partition of rows ending in `hour`, written by `snapshot`; `first_hour` is their earliest start."""

    hour: int
    first_hour: int
    snapshot: int

    def meets(self, hour_ranges: Iterable[HourRange]) -> bool:
        return any(
            self.first_hour <= last and first <= self.hour
            for first, last in hour_ranges
        )


def get_hour_ranges(df: DataFrame, start: Column, end: Column) -> list[HourRange]:
    """Collect the rows' distinct hour ranges. The result size is bounded by the time span covered."""
    hours = df.select(
        period_index(start, HOUR).alias("first"), period_index(end, HOUR).alias("last")
    )
    return [(first, last) for first, last in hours.distinct().collect()]


class SnapshotStore:
    """Manages the snapshots in a folder, each identified by the last batch id that it includes."""

    def __init__(self, folder: Location, timeline: TimeRangeColumns | None) -> None:
        self.folder = folder
        self._timeline = timeline
        self._written: dict[int, OwnedFolder] = {}

    def ids(self) -> list[int]:
        return sorted(map(int, self.folder.partition_values("batch_id")))

    def parts(self, snapshot_id: int) -> list[SnapshotPartition]:
        manifest = self.folder / f"batch_id={snapshot_id}" / _MANIFEST_FILE
        return [SnapshotPartition(*entry) for entry in json.loads(manifest.read_text())]

    def path(self, partition: SnapshotPartition) -> str:
        return f"{self.folder.path}/batch_id={partition.snapshot}/hour={partition.hour}"

    def first_hours(self, df: DataFrame) -> dict[int, int]:
        """Map each end hour in `df` to the earliest start hour of its rows."""
        hours = df.select(self._hours()).toDF("start", "end")
        return dict(hours.groupBy("end").min("start").collect())

    def add(
        self, snapshot_id: int, df: DataFrame, unchanged: Sequence[SnapshotPartition]
    ) -> None:
        """Write a snapshot with new hourly partitions for `df`, referencing the `unchanged` ones."""
        staging_dir = OwnedFolder(self.folder, "_draft")
        with_hour = df.withColumn("hour", self._hours()[1])
        with_hour.write.mode("append").partitionBy("hour").parquet(staging_dir.path)
        staged_df = df.sparkSession.read.schema(df.schema).parquet(staging_dir.path)
        partitions = [
            SnapshotPartition(*hours, snapshot_id)
            for hours in self.first_hours(staged_df).items()
        ]
        (staging_dir / _MANIFEST_FILE).write_text(
            json.dumps(sorted([*unchanged, *partitions]))
        )
        staging_dir.move_to(self.folder / f"batch_id={snapshot_id}")
        self._written[snapshot_id] = staging_dir

    def retire(self, max_newer_snapshots: int) -> int:
        """Expire the latest snapshot that has more than `max_newer_snapshots` snapshots after it.

        Partitions that are no longer referenced are deleted, provided this instance wrote them.

        Returns:
            The id of the oldest snapshot that a reader may still use, or -1 if a reader may still
            be reading without a snapshot.
        """
        *expired_ids, oldest_id = self.ids()[:-max_newer_snapshots] or [-1]
        if not expired_ids:
            return oldest_id
        referenced = set(self.parts(oldest_id))
        unreferenced = set(self.parts(expired_ids[-1])) - referenced
        for snapshot_id in {
            expired_ids[-1],
            *(p.snapshot for p in unreferenced),
        } & self._written.keys():
            retained_dirs = {
                f"hour={p.hour}" for p in referenced if p.snapshot == snapshot_id
            }
            if retained_dirs:
                self._written[snapshot_id].remove_entries(keep=retained_dirs)
            else:
                self._written.pop(snapshot_id).remove()
        return oldest_id

    def _hours(self) -> list[Column]:
        if self._timeline is None:
            return [lit(UNBOUNDED)] * 2
        return [
            coalesce(period_index(name, HOUR), lit(UNBOUNDED))
            for name in self._timeline
        ]
