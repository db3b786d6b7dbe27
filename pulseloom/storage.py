"""Path and scratch-space utilities for the cluster's shared file system."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Container, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from pulseloom.session import is_local_mode


class Location:
    """A file or folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> Location:
        return Location(
            self.spark, self._files.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def partition_values(self, column: str) -> list[str]:
        """Return the values of the folder's `column=value` partitions, sorted lexicographically."""
        split_names = (name.partition("=") for name in self.names())
        return [value for key, _, value in split_names if key == column]

    def size_bytes(self) -> int:
        """Return the size of a file, or the total size of all files under a folder."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self) -> Location:
        """Create this folder and its parents if they do not exist."""
        self._files.mkdirs(self._path)
        return self

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small text file; fail if it exists."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Create a small file; fail if it exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_as(self, target: Location) -> None:
        """Atomically rename completed output to `target`; fail if `target` exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")


class OwnedFolder(Location):
    """A uniquely named folder created by this run. A run may only delete paths that it owns."""

    def __init__(self, parent: Location, label: str) -> None:
        super().__init__(
            parent.spark, f"{parent.path.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        )
        self.make_folder()

    def move_to(self, target: Location) -> None:
        """Publish the folder as `target` and track the new path, so this run can delete it later."""
        self.publish_as(target)
        self.path, self._path = target.path, target._path

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_entries(self, keep: Container[str]) -> None:
        """Delete the folder's entries, except those named in `keep`."""
        for name in self.names():
            if name not in keep:
                self._files.delete((self / name)._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """A new folder under `spark.checkpoint.dir` that lasts until the application ends."""
    folder = OwnedFolder(
        Location(spark, _get_checkpoint_root(spark)), f"pulseloom-{label}"
    )
    folder.remove_at_exit()
    return folder.path


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[Location]:
    """Yield a scratch folder for large intermediate data and delete it after the `with` block."""
    folder = OwnedFolder(
        Location(spark, _get_checkpoint_root(spark)), f"pulseloom-{label}"
    )
    try:
        yield folder
    finally:
        folder.remove()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared storage, so it can be reused even after executor loss."""
    return write_table(df, f"{create_scratch_folder(df.sparkSession, label)}/rows")


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back; fail if `path` exists."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not is_local_mode(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pulseloom-"))
    return sc.getCheckpointDir()
