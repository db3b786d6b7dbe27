"""Test exact deduplication, digest index persistence and shuffle avoidance."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col

from pulseloom.llm.exact_dedup import DigestIndex
from pulseloom.llm.queries import EXACT_DUPLICATES_SQL, exact_duplicates
from pulseloom.llm.sorted_runs import SortedRuns
from tests.llm.support import (
    make_document,
    documents,
    make_documents,
    make_edge_case_documents,
    get_query_plan,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_query_matches_reference_sql(spark, sample_corpus, capsys):
    result = exact_duplicates(spark, sample_corpus)
    assert_same_rows(result, run_sql(sample_corpus, EXACT_DUPLICATES_SQL))
    assert "Arrow" not in get_query_plan(result, capsys)


def test_backfill_ignores_only_ascii_case_and_keeps_one_row_per_text(spark, tmp_path):
    rows = (
        make_documents(["Café", "CAFé", "CAFÉ", "café "])
        + [make_document(None, "café")]
        + make_edge_case_documents()
    )
    index = DigestIndex(spark, str(tmp_path))
    report = index.backfill(with_conflicting_columns(documents(spark, rows))).collect()

    actual = sorted((row[:4] for row in report if row.keep_id in range(4)), key=repr)
    assert actual == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        (2, 2, 1, True),
        (3, 3, 1, True),
        (None, 1, 3, False),
    ]
    assert [row[1:3] for row in report if row.doc_id == 9001] == [(9002, 3)]
    assert len(report) == len(rows)
    assert sorted(row.digest for row in report if row.kept) == sorted(
        {r.digest for r in report}
    )
    with pytest.raises(ValueError, match="empty index"):
        index.backfill(documents(spark, rows))


def test_index_persists_across_jobs_and_batch_replay_is_idempotent(spark, tmp_path):
    def deduplicate_batch(rows, batch_id):
        docs = with_conflicting_columns(documents(spark, rows))
        deduplicated = DigestIndex(spark, f"{tmp_path}/it's an index").deduplicate(
            docs, batch_id
        )
        assert deduplicated.columns == docs.columns
        return sorted(row.doc_id for row in deduplicated.collect())

    assert deduplicate_batch(make_documents(["a", "A", "b"]) * 2, 0) == [1, 2]
    assert deduplicate_batch([], 1) == []
    assert deduplicate_batch(make_documents(["B", "c", None], 10), 2) == [11, 12]
    assert deduplicate_batch(make_documents(["a", "A", "b"]), 0) == [1, 2]
    assert deduplicate_batch(make_documents(["", "C", "d"], 20), 3) == [22]


@pytest.mark.parametrize("buckets", [2, 3])
def test_compaction_writes_one_file_per_bucket_and_preserves_entries(
    spark, tmp_path, buckets
):
    def make_batch(start, end):
        return documents(
            spark, make_documents([f"text {n}" for n in range(start, end)], start)
        )

    index = DigestIndex(spark, f"{tmp_path}/old", buckets=2)
    for batch_id in range(3):
        index.deduplicate(make_batch(20 * batch_id, 20 * batch_id + 20), batch_id)
    compacted = index.compacted(f"{tmp_path}/new", buckets)

    assert len(list(tmp_path.glob("new/*/*.parquet"))) == buckets
    assert_same_rows(compacted.entries(), index.entries())
    assert [
        row.doc_id for row in compacted.deduplicate(make_batch(0, 61), 3).collect()
    ] == [60]
    with pytest.raises(ValueError, match="empty index"):
        index.compacted(f"{tmp_path}/old")


def test_bucketed_join_does_not_shuffle_stored_digests(spark, tmp_path, capsys):
    def make_digests(start, end):
        return spark.range(start, end).select(col("id").cast("string").alias("digest"))

    runs = SortedRuns(spark, str(tmp_path), "digest string", buckets=5)
    runs.write("early", make_digests(0, 50))
    runs.write("late", make_digests(50, 100))
    unseen = runs.unseen(make_digests(0, 102), [runs.read()])
    plan = get_query_plan(unseen, capsys)
    assert (
        "SortMergeJoin" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )
    assert_same_rows(unseen, [("100",), ("101",)])
    with pytest.raises(ValueError, match="5 buckets"):
        SortedRuns(spark, str(tmp_path), "digest string", buckets=6)


def test_aggregation_precedes_anti_join_even_with_empty_index(spark, tmp_path, capsys):
    runs = SortedRuns(spark, str(tmp_path), "digest bigint", buckets=2)
    candidates = (
        spark.range(100).groupBy((col("id") % 3).alias("digest")).agg(F.max("id"))
    )
    above, below = get_query_plan(runs.unseen(candidates, [runs.read()]), capsys).split(
        "LeftAnti"
    )
    assert (
        "Aggregate" not in above
        and "partial_max" in below
        and "Bucketed: true" in below
    )


def test_failed_batch_leaves_index_unchanged(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    docs = documents(spark, make_documents(["a", "b"]))
    with pytest.raises(PySparkException):
        index.deduplicate(docs.filter(assert_true(col("text") == "a").isNull()), 0)
    assert index.entries().isEmpty()
    assert index.deduplicate(docs, 0).count() == 2
