"""Incremental line-level deduplication across documents.

Text is split on line feeds. Lines are compared by a 128-bit SHA-256 prefix after trimming ASCII
whitespace and lowercasing A to Z. Each line is owned by the lowest `doc_id` in the first batch that
contains it. Rows with that ID keep every occurrence; the line is removed from all other rows.

Rows with a null ID are treated as a single document that sorts last. Duplicate rows get identical
results, and texts are never truncated. An empty batch adds an empty run. Only the `doc_id` and
`text` columns are read.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    inline,
    length,
    lit,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from pulseloom.llm.corpus import (
    document_key,
    split_by_id_range,
    let,
    lower_ascii,
    store,
    no_broadcast,
    text_or_empty,
)
from pulseloom.llm.sorted_runs import SortedRuns
from pulseloom.session import overridden

_INDEX_ENTRY_SCHEMA = "digest binary, owner bigint, batch bigint"
_DIGEST_BYTES = 16
_TRIM_CHARS = " \t\x0b\x0c\r"

# Lets a sort-merge join use the existing order of a run's files instead of sorting them again.
_BUCKET_ORDERING_CONF = {"spark.sql.legacy.bucketedTableScan.outputOrdering": "true"}


class SortedRun(NamedTuple):
    """A run of the lines first seen in batches `first` to `last`, compacted `level` times."""

    first: int
    last: int
    level: int

    @classmethod
    def named(cls, name: str) -> SortedRun:
        _, first, last, _, level = name.split("-")
        return cls(int(first), int(last), int(level))

    @property
    def name(self) -> str:
        return f"batches-{self.first}-{self.last}-level-{self.level}"

    def holds(self, batch: int) -> bool:
        return self.first <= batch <= self.last


class LineIndex:
    """An LSM-style index of all line hashes seen so far, stored as sorted runs under `path`.

    Each batch adds a level 0 run, and `fan_in` runs at one level are compacted into a single run
    at the next. Read amplification (runs checked per batch) and write amplification (rewrites per
    hash) therefore both grow logarithmically with the number of batches.

    Args:
        min_length: lines with fewer code points than this after trimming are never removed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        buckets: int | None = None,
        fan_in: int = 2,
        min_length: int = 10,
    ) -> None:
        if fan_in < 2:
            raise ValueError("a merge needs at least two runs")
        self._files = SortedRuns(spark, path, _INDEX_ENTRY_SCHEMA, buckets)
        self._fan_in = fan_in
        self._min_length = min_length

    def runs(self) -> list[SortedRun]:
        """Return active runs, oldest first. Any other run in the directory is safe to delete."""
        all_runs = [SortedRun.named(name) for name in self._files.names()]
        return sorted(
            run
            for run in all_runs
            if not any(
                other.level > run.level and other.holds(run.first) for other in all_runs
            )
        )

    def deduplicate(self, docs: DataFrame, batch: int) -> DataFrame:
        """Index a batch and remove lines that occur in earlier documents.

        Args:
            batch: sequential batch number, starting at 0. Reprocessing a batch with the same
                number is idempotent and returns the same rows, so failed jobs can be retried.

        Returns:
            For each input row, `doc_id`, the deduplicated `text`, the original `n_lines`, and the
            zero-based indices of the `dropped_lines`. Null or empty text counts as one empty line.
        """
        next_batch = max((run.last + 1 for run in self.runs()), default=0)
        if not 0 <= batch <= next_batch:
            raise ValueError(f"the next batch is number {next_batch}, not {batch}")
        lines = store(self._hashed_lines(docs), "lines")
        if batch == next_batch:
            self._add_run(lines, batch)
        self._compact()

        (run,) = (run for run in self.runs() if run.holds(batch))
        entries = self._files.read(run.name).filter(col("batch") == batch)
        is_owner = (lines.digest == entries.digest) & lines.key.doc_id.eqNullSafe(
            entries.owner
        )
        duplicates = (
            lines.join(entries, is_owner, "left_anti")
            .groupBy("key")
            .agg(sort_array(collect_set("number")).alias("dropped_lines"))
        )
        return _remove_lines(docs, store(duplicates, "dropped-lines"))

    def backfill(self, docs: DataFrame, n_batches: int = 3) -> DataFrame:
        """Deduplicate a full corpus into an empty index, in `n_batches` ascending ID ranges."""
        if self.runs():
            raise ValueError("a backfill needs an empty index")
        batches = enumerate(split_by_id_range(docs, n_batches))
        return _union_by_name(
            [self.deduplicate(batch_df, batch_id) for batch_id, batch_df in batches]
        )

    def _hashed_lines(self, docs: DataFrame) -> DataFrame:
        trimmed = btrim("line", lit(_TRIM_CHARS))
        digest = unhex(substring(sha2(lower_ascii(trimmed), 256), 1, 2 * _DIGEST_BYTES))
        return (
            docs.select(document_key(), "text")
            .select("key", posexplode(split("text", "\n")).alias("number", "line"))
            .filter(length(trimmed) >= self._min_length)
            .select("key", "number", digest.alias("digest"))
        )

    def _add_run(self, lines: DataFrame, batch: int) -> None:
        candidates = lines.groupBy("digest").agg(F.min("key.doc_id").alias("owner"))
        new_lines = self._files.unseen(
            candidates, [self._files.read(run.name) for run in self.runs()]
        )
        with overridden(lines.sparkSession, _BUCKET_ORDERING_CONF):
            entries = new_lines.withColumn("batch", lit(batch).cast("long"))
            self._files.write(SortedRun(batch, batch, 0).name, entries)

    def _compact(self) -> None:
        level = 0
        while any(run.level >= level for run in self.runs()):
            level_runs = [run for run in self.runs() if run.level == level]
            level += 1
            if len(level_runs) >= self._fan_in:
                entries = _union_by_name(
                    [self._files.read(run.name) for run in level_runs]
                )
                self._files.write(
                    SortedRun(level_runs[0].first, level_runs[-1].last, level).name,
                    entries,
                )
                for run in level_runs:
                    self._files.discard(run.name)


def _remove_lines(docs: DataFrame, duplicates: DataFrame) -> DataFrame:
    dropped_lines = coalesce("dropped_lines", array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        retained_indices = array_except(
            sequence(lit(0), size(lines) - 1), dropped_lines
        )
        text = array_join(transform(retained_indices, lambda i: lines[i]), "\n")
        return array(
            struct(text.alias("text"), size(lines).cast("long").alias("n_lines"))
        )

    return (
        docs.select(document_key(), "text")
        .join(no_broadcast(duplicates), "key", "left")
        .select(
            "key.doc_id",
            inline(let(split(text_or_empty(), "\n"), rebuild_text)),
            dropped_lines.alias("dropped_lines"),
        )
    )


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
