"""Exact deduplication against a persistent index of text digests.

Texts are duplicates if they are identical after ASCII lowercasing. Each text is retained from the
first batch that contains it. Within a batch, the row with the largest `doc_id` is retained, and
duplicate rows are reduced to exactly one.

Null text is treated as an empty string, texts are hashed in full regardless of length, and null ids
have the lowest priority. An empty batch adds no entries. Other columns do not affect deduplication,
regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    max_by,
    monotonically_increasing_id,
    sha2,
    unhex,
)

from pulseloom.llm.corpus import (
    document_key,
    split_by_id_range,
    lower_ascii,
    select_documents_by_key,
    store,
    text_or_empty,
)
from pulseloom.llm.sorted_runs import SortedRuns
from pulseloom.operators.joins import join_lookup

_INDEX_ENTRY_SCHEMA = "digest binary, keeper struct<doc_id: bigint, content: bigint>"


class DigestIndex:
    """An index under `path` mapping the SHA-256 of every text seen so far to its retained document.

    Each batch is deduplicated by digest and merged against the index buckets, and only new digests
    are appended. Processing is idempotent: rerunning a batch under the same name leaves the index
    unchanged and returns the same rows, so failed jobs are safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._runs = SortedRuns(spark, path, _INDEX_ENTRY_SCHEMA, buckets)

    def entries(self) -> DataFrame:
        """Return each `digest` with the key of its retained document (`keeper`)."""
        return self._runs.read()

    def deduplicate(self, docs: DataFrame, batch: int | str) -> DataFrame:
        """Index a batch and return one row per previously unseen text, preserving all columns."""
        new_entries_df = self._append(_compute_digests(docs), batch)
        return select_documents_by_key(
            docs, new_entries_df.select(col("keeper").alias("key"))
        )

    def backfill(self, docs: DataFrame, n_batches: int = 3) -> DataFrame:
        """Load a full corpus into an empty index in descending id order and report on every row.

        Returns:
            `doc_id`, the id retained for its text (`keep_id`), the number of rows with that text
            (`group_size`), whether this row is retained (`kept`), and the text's `digest`.
        """
        if self._runs.names():
            raise ValueError("a backfill needs an empty index")
        row_id = monotonically_increasing_id()
        digests_df = store(
            _compute_digests(docs).withColumn("serial", row_id), "digests"
        )
        digests_df = digests_df.withColumn("doc_id", col("key.doc_id"))
        for batch_index, batch in enumerate(
            split_by_id_range(digests_df, n_batches, descending=True)
        ):
            self._append(batch, f"backfill-{batch_index}")

        groups_df = digests_df.groupBy("digest").agg(
            count("*").alias("group_size"), max_by("serial", "key").alias("one_copy")
        )
        is_retained = (col("key") == col("keeper")) & (col("serial") == col("one_copy"))
        return join_lookup(
            digests_df, groups_df.join(self.entries(), "digest"), ["digest"]
        ).select(
            "doc_id",
            col("keeper.doc_id").alias("keep_id"),
            "group_size",
            is_retained.alias("kept"),
            "digest",
        )

    def compacted(self, path: str, buckets: int | None = None) -> "DigestIndex":
        """Write and return a replacement index at a new `path`, compacted to one file per bucket.

        Every batch adds a file to each bucket, so compact periodically and increase `buckets` as
        the corpus grows. This index is unchanged. The new index has all digests but no batch names,
        so retry any failed batch first: against the new index, it would return no rows.
        """
        entries_df = self.entries()
        compacted_index = DigestIndex(entries_df.sparkSession, path, buckets)
        if compacted_index._runs.names():
            raise ValueError("compaction needs an empty index to write to")
        compacted_index._runs.write("compacted", entries_df)
        return compacted_index

    def _append(self, digests_df: DataFrame, batch: int | str) -> DataFrame:
        """Idempotently append the batch's new digests and return their index entries."""
        run_name = f"batch-{batch}"
        if run_name not in self._runs.names():
            candidates_df = digests_df.groupBy("digest").agg(
                F.max("key").alias("keeper")
            )
            self._runs.write(
                run_name, self._runs.unseen(candidates_df, [self.entries()])
            )
        return self._runs.read(run_name)


def _compute_digests(docs: DataFrame) -> DataFrame:
    digest = unhex(sha2(lower_ascii(text_or_empty()), 256))
    return docs.select(document_key(), digest.alias("digest"))
