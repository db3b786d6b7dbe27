"""Tests for the quality rules against reference counts. All low-quality texts are synthetic."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from pulseloom.llm.corpus import read_documents
from pulseloom.llm.quality_rules import (
    apply_rules,
    get_common_words,
    jensen_shannon_distance,
    compute_document_metrics,
)
from pulseloom.llm.queries import quality_rule_verdicts
from tests.llm.support import (
    make_document,
    documents,
    junk,
    make_documents,
    make_edge_case_documents,
    get_query_plan,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def counts_of(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        n + offset
        for n, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_counts_are_exact_and_only_base_rules_apply_without_language_references(spark):
    rng, snippets = random.Random(3), [*"abc<#é   \n\t ", "a b ", "\n\n", "🙂"]
    texts = ["".join(rng.choices(snippets, k=rng.randrange(300))) for _ in range(300)]
    rows = [
        row | {"lang": None}
        for row in make_documents(texts) + make_edge_case_documents()
    ]
    result = apply_rules(with_conflicting_columns(documents(spark, rows))).collect()
    assert_same_rows([row[:7] for row in result], list(map(counts_of, rows)))
    assert all(
        row.kept != row.base_failed and row.word_distance is None for row in result
    )


def test_jensen_shannon_distance_is_square_root_of_base_2_divergence(spark):
    pairs = [([1, 3], [10, 30]), ([5, 0], [0, 2]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = [
        jensen_shannon_distance(lit(left), lit(right)) for left, right in pairs
    ]
    partial_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert list(spark.range(1).select(distances).first()) == [
        0,
        1,
        pytest.approx(partial_overlap_distance),
        None,
    ]


def test_rejects_junk_and_keeps_prose_regardless_of_language_label(spark):
    languages = enumerate(["aa", "bb"] * 40)
    clean_rows = [
        make_document(n, prose(n, 50 + 5 * n, lang), lang) for n, lang in languages
    ]
    mislabelled_rows = [
        make_document(100, prose(100, lang="bb")),
        make_document(101, prose(101), lang=None),
    ]
    rows = (
        clean_rows
        + mislabelled_rows
        + make_documents(map(junk, range(12)), 200)
        + [make_document(300, prose(0, 49))]
    )
    rows += [
        make_document(
            102, prose(102).replace("a", "ø"), lang="too rare for a reference"
        )
    ]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_documents()))
    most_common = {lang: words[0] for lang, words in get_common_words(docs).items()}
    assert most_common == {"aa": "ka", "bb": "zé"}

    result = {
        row.doc_id: row for row in apply_rules(docs).filter("doc_id < 1000").collect()
    }
    assert {doc_id for doc_id, row in result.items() if row.kept} == {
        *range(80),
        100,
        101,
        102,
    }
    assert [result[doc_id].reference_lang for doc_id in (100, 101)] == ["bb", "aa"]


def test_rare_language_label_is_treated_as_missing(spark):
    texts = [prose(100), *map(junk, range(3))]
    rows = make_documents(map(prose, range(40)))
    for first_id, lang in ((100, None), (200, "misspelt")):
        rows += [make_document(n, text, lang) for n, text in enumerate(texts, first_id)]
    result = {row.doc_id: row for row in apply_rules(documents(spark, rows)).collect()}
    assert [result[200 + n].kept for n in range(4)] == [True, False, False, False]
    assert all(result[200 + n][1:] == result[100 + n][1:] for n in range(4))


def test_texts_are_split_once_and_never_shuffled(spark, sample_corpus, capsys):
    plan = get_query_plan(
        compute_document_metrics(read_documents(spark, sample_corpus), {"en": ["the"]}),
        capsys,
    )
    assert "Exchange" not in plan and "Arrow" not in plan
    assert plan.count("array_remove(split(") == 1


def test_query_agrees_with_sample_labels(spark, sample_corpus):
    result = quality_rule_verdicts(spark, sample_corpus).collect()
    assert_same_rows(
        [row[:7] for row in result],
        list(map(counts_of, read_stored_rows(sample_corpus))),
    )
    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(sample_corpus, "labels")
    }
    evaluated_rows = [
        row for row in result if row.doc_id in true_labels and not row.base_failed
    ]
    confusion_matrix = Counter(
        (true_labels[row.doc_id], row.kept) for row in evaluated_rows
    )
    assert (
        confusion_matrix[1, False] == 0
        and confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
    )
