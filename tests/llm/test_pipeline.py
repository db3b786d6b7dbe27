"""End-to-end pipeline and query tests, including empty input and task failures."""

from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from pulseloom.llm import queries
from pulseloom.llm.corpus import split_by_id_range, store
from pulseloom.llm.tasks import sum_over_partitions
from tests.llm.support import (
    make_document,
    documents,
    replace_words,
    junk,
    make_documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows, fail_first_task_attempt


def test_each_stage_removes_expected_documents_despite_task_failures(spark, tmp_path):
    clean_rows = [
        make_document(n, prose(n, 60 + 3 * n), source="ab"[n % 2]) for n in range(60)
    ]
    junk_rows = make_documents([junk(n, 60 + 9 * n) for n in range(20)], 100)
    duplicates = [
        make_document(200, clean_rows[40]["text"]),
        make_document(201, replace_words(clean_rows[41]["text"], 7)),
    ]
    labels = [
        (row["doc_id"], int(row in clean_rows), 0) for row in clean_rows + junk_rows
    ]
    data_dir = write_corpus(tmp_path, clean_rows + junk_rows, labels)

    docs = with_conflicting_columns(
        documents(
            spark, clean_rows * 2 + junk_rows + duplicates + make_edge_case_documents()
        )
    )
    columns, id_counts_by_stage = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = store(stage(spark, fail_first_task_attempt(docs), data_dir), name)
        id_counts_by_stage.append(
            Counter(
                row.doc_id for row in docs.filter("doc_id BETWEEN 0 AND 999").collect()
            )
        )

    filtered, exact_deduped, near_deduped, mixed, encoded = id_counts_by_stage
    assert filtered == Counter([*range(60), *range(60), 200, 201])
    assert exact_deduped == Counter(set(filtered) - {40})
    assert near_deduped == Counter(set(exact_deduped) - {201})
    assert set(mixed) <= set(near_deduped) and 1 < max(mixed.values()) <= 3
    assert encoded == mixed and docs.filter("NOT round_trip").isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[2:])
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, name, stage):
    docs = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    assert not store(stage(spark, docs, "unused"), name).isEmpty()


def test_pipeline_tokenizes_sample_corpus(spark, sample_data):
    rows = corpus_pipeline.run(spark, str(sample_data / "sf0.001")).collect()
    assert len(rows) > 100
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in rows
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.pseudo_likelihood_scores,
        queries.near_duplicates,
        queries.repeated_lines,
        queries.exact_duplicates,
        queries.source_mix,
        queries.quality_rule_verdicts,
        queries.repeated_passages,
        queries.quality_scores,
        queries.toxicity_scores,
        corpus_pipeline.run,
    ],
)
def test_empty_corpus_returns_no_rows(spark, tmp_path, query):
    result = query(spark, write_corpus(tmp_path, []))
    assert result.columns[0] == "doc_id" and result.collect() == []


@pytest.mark.parametrize("descending", [False, True])
def test_batches_contain_each_row_once_in_id_order(spark, descending):
    docs = documents(
        spark, make_documents([""] * 50) + make_edge_case_documents()
    ).select("doc_id")
    batches = [
        [row.doc_id for row in batch_df.collect()]
        for batch_df in split_by_id_range(docs, 4, descending)
    ]
    assert len(batches) == 4 and batches[-1].count(None) == 2
    assert_same_rows([(doc_id,) for batch in batches for doc_id in batch], docs)
    ids = [
        n for batch in batches for n in sorted(set(batch) - {None}, reverse=descending)
    ]
    assert ids == sorted(set(ids), reverse=descending)


def test_sum_over_partitions_counts_each_partition_once(spark):
    def compute_totals(batches):
        ids = [row_id for batch in batches for row_id in batch["id"].to_pylist()]
        return np.array([1, len(ids), sum(ids)])

    df = spark.range(30, numPartitions=40)
    assert sum_over_partitions(df, compute_totals, 3).tolist() == [40, 30, 435]
