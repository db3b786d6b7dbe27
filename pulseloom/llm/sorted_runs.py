"""A directory of immutable Parquet runs, all bucketed and sorted by `digest`.

Spark joins new rows against these files bucket by bucket, so stored data is never reshuffled.
"""

import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from pulseloom.session import overridden
from pulseloom.storage import Location, OwnedFolder

# Spark skips the shuffle for rows read from bucketed files, or a union of them, but may then fall
# back to a non-bucketed scan. Merging runs would then write as many files as it read.
_BUCKETED_SCAN_SETTINGS = {
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.unionOutputPartitioning": "false",
}


class SortedRuns:
    """Manages the sorted runs under `path`. Supports one writer at a time.

    Args:
        buckets: Number of files per run, fixed when the directory is first used. Defaults to the
            session's number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: str, buckets: int | None
    ) -> None:
        self._spark, self._schema = spark, schema
        self._root = Location(spark, path).make_folder()
        self._written: dict[str, OwnedFolder] = {}
        buckets_file = self._root / "_buckets"
        if not buckets_file.exists():
            buckets_file.write_text(
                str(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
            )
        self._buckets = int(buckets_file.read_text())
        if buckets not in (None, self._buckets):
            raise ValueError(f"{path} has {self._buckets} buckets, not {buckets}")

    def names(self) -> list[str]:
        return [name for name in self._root.names() if name[0] not in "._"]

    def read(self, name: str | None = None) -> DataFrame:
        """Read the named run, or all current runs if no name is given."""
        folder = self._root / name if name else self._root
        escaped_path = folder.path.replace("\\", "\\\\").replace("'", "\\'")
        with self._catalog_entry() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({self._schema}) USING parquet"
                " OPTIONS (recursiveFileLookup true)"
                f" CLUSTERED BY (digest) SORTED BY (digest) INTO {self._buckets} BUCKETS"
                f" LOCATION '{escaped_path}'"
            )
            return self._spark.table(table)

    def unseen(self, df: DataFrame, runs: Iterable[DataFrame]) -> DataFrame:
        """Anti-join `df` against `runs` on digest, using one shuffle and one merge join per run."""
        # The optimizer would push the anti-join below the aggregate that deduplicates hot digests.
        # `observe` acts as an optimization barrier that prevents this.
        df = df.repartition(self._buckets, "digest").observe("offered", count("*"))
        for run in runs:
            df = df.join(run.select("digest").hint("merge"), "digest", "left_anti")
        return df

    def write(self, name: str, df: DataFrame) -> None:
        """Atomically write `df` as a new run. Its digests must be unique."""
        staging_dir = OwnedFolder(self._root, "_draft")
        writer = df.repartition(self._buckets, "digest").write.option(
            "path", staging_dir.path
        )
        try:
            with overridden(
                self._spark, _BUCKETED_SCAN_SETTINGS
            ), self._catalog_entry() as table:
                writer.bucketBy(self._buckets, "digest").sortBy("digest")
                writer.saveAsTable(table, format="parquet")
            staging_dir.move_to(self._root / name)
        except Exception:
            staging_dir.remove()
            raise
        self._written[name] = staging_dir

    def discard(self, name: str) -> None:
        """Delete a run if this instance wrote it. Runs from earlier jobs are left untouched."""
        if name in self._written:
            self._written.pop(name).remove()

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only supports bucketing on catalog tables. Dropping an external table keeps its files.
        """
        table = f"pulseloom_run_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {table}")
