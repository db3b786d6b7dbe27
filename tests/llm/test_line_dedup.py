"""Test line deduplication against a sequential reference, and the sorted run lifecycle."""

import re

import pyarrow.parquet as pq
import pytest

from pulseloom.llm.line_dedup import LineIndex, SortedRun
from pulseloom.llm.queries import REPEATED_LINES_SQL, repeated_lines
from tests.llm.support import (
    make_document,
    documents,
    make_documents,
    make_edge_case_documents,
    run_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def deduplicate_sequentially(rows: list[dict]) -> list[tuple]:
    first_doc_ids, result = {}, []
    for row in sorted(
        rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0)
    ):
        lines, dropped = (row["text"] or "").split("\n"), []
        for line_no, line in enumerate(lines):
            key = re.sub(
                "[A-Z]", lambda match: match[0].lower(), line.strip(" \t\x0b\x0c\r")
            )
            if (
                len(key) >= 10
                and first_doc_ids.setdefault(key, row["doc_id"]) != row["doc_id"]
            ):
                dropped.append(line_no)
        text = "\n".join(
            line for line_no, line in enumerate(lines) if line_no not in dropped
        )
        result.append((row["doc_id"], text, len(lines), dropped))
    return result


def test_query_matches_reference_sql(spark, sample_corpus):
    result = repeated_lines(spark, sample_corpus)
    assert_same_rows(result, run_sql(sample_corpus, REPEATED_LINES_SQL))


def test_duplicate_line_is_kept_only_in_first_document(spark, tmp_path):
    texts = [
        "ten chars!\nnine char\nten chars!\nÉtude in blue\n" + "🙂" * 9,
        "\t TEN CHARS!\r\nnine char\nétude in blue\n ten chars!\n" + "🙂" * 9,
        "ten chars!",
        "\nten chars!\n\nÉTUDE IN BLUE\x0b\n",
    ]
    rows = (
        make_documents(texts) * 2
        + [make_document(None, "ten chars!\nown line here")]
        + make_edge_case_documents()
    )
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        LineIndex(spark, str(tmp_path)).backfill(docs), deduplicate_sequentially(rows)
    )


def test_runs_merge_by_level_and_any_batch_can_be_replayed(spark, tmp_path):
    def ingest_batch(index, batch_id):
        text = "\n".join(f"line of batch {i}" for i in range(batch_id + 1))
        return index.deduplicate(
            documents(spark, [make_document(-batch_id, text)]), batch_id
        )

    index = LineIndex(spark, str(tmp_path))
    results = [ingest_batch(index, batch_id) for batch_id in range(3)]
    assert index.runs() == [SortedRun(0, 1, 1), SortedRun(2, 2, 0)]
    assert len(list(tmp_path.glob("batches-*"))) == 2

    reopened = LineIndex(spark, str(tmp_path))
    results += [ingest_batch(reopened, 3), ingest_batch(reopened, 1)]
    assert reopened.runs() == [SortedRun(0, 3, 2)]
    assert (
        tmp_path / SortedRun(0, 1, 1).name
    ).exists(), "a job may not remove what another wrote"
    assert [df.first().text for df in results] == [
        f"line of batch {n}" for n in "01231"
    ]
    with pytest.raises(ValueError, match="number 4"):
        ingest_batch(reopened, 6)


def test_merged_run_has_one_sorted_file_per_bucket(spark, tmp_path):
    index = LineIndex(spark, str(tmp_path), buckets=2)
    for batch_id in range(2):
        text = "\n".join(f"line {line_no} of batch {batch_id}" for line_no in range(30))
        index.deduplicate(documents(spark, make_documents([text], batch_id)), batch_id)

    (run,) = index.runs()
    files = [
        pq.read_table(path)["digest"].to_pylist()
        for path in tmp_path.glob("*/*.parquet")
    ]
    assert run.level == 1 and len(files) == 2 and sum(map(len, files)) == 60
    assert all(digests == sorted(digests) for digests in files)
