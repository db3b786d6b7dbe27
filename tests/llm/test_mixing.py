"""Test source mixing against a reference that apportions one block at a time."""

from collections import Counter, defaultdict

import pytest

from pulseloom.llm.mixing import MixSettings, assign_cyclic_weights, plan_mix
from pulseloom.llm.queries import source_mix
from tests.llm.support import (
    make_document,
    documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

SMALL_BLOCKS = MixSettings(max_block_words=25, min_blocks=1, blocks_per_shard=16)


def compute_expected_targets(rows: list[dict], cycle=(5, 2, 1)) -> dict:
    """Allocate words by weight, capping each source at 3x its size and redistributing the rest."""
    sizes = Counter()
    for row in rows:
        sizes[row["source"]] += len(split_words(row["text"]))
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: cycle[n % len(cycle)] for n, source in enumerate(sources)}
    capped = {}
    while True:
        share = (sizes.total() - sum(capped.values())) / sum(weights.values())
        over_cap = [
            source for source in weights if share * weights[source] > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | {
                source: share * weight for source, weight in weights.items()
            }
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def make_skewed_corpus() -> list[dict]:
    sources = ["Z"] * 2 + ["a"] * 60 + ["é"] * 25 + ["🙂"] * 12 + [None] * 5
    return [
        make_document(n, prose(n, 5 + n * 7 % 90), source=name)
        for n, name in enumerate(sources)
    ]


def test_shard_quotas_follow_highest_quotient_method_and_spans_fill_them(spark):
    rows = make_skewed_corpus()
    docs = documents(spark, rows)
    targets = compute_expected_targets(rows)
    mix = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), settings=SMALL_BLOCKS)

    allocated, quotas = Counter(), Counter()
    for block_index in range(round(sum(targets.values()) / 25)):
        eligible = [
            source for source in targets if 25 * allocated[source] < targets[source]
        ]
        selected = min(
            eligible,
            key=lambda name: ((2 * allocated[name] + 1) / targets[name], name or ""),
        )
        allocated[selected] += 1
        quotas[block_index // 16, selected] += 1
    assert_same_rows(mix.quotas(), [(*key, blocks) for key, blocks in quotas.items()])

    word_counts = Counter()
    covered = defaultdict(list)
    for span in mix.spans().collect():
        word_counts[span.shard, span.source] += span.n_words
        covered[span.doc_id, span.epoch] += range(
            span.first_word, span.first_word + span.n_words
        )
    assert all(
        0 <= 25 * blocks - word_counts[key] < 25 for key, blocks in quotas.items()
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in covered.values()
    )
    for row in mix.usage().collect():
        assert row.taken == sum(len(covered[row.doc_id, epoch]) for epoch in range(3))
        assert row.target == pytest.approx(targets[rows[row.doc_id]["source"]])


def test_selection_depends_on_seed_but_not_partitioning(spark):
    def collect_usage(docs, seed):
        return sorted(
            plan_mix(docs, weights, 900, MixSettings(seed=seed)).usage().collect()
        )

    docs = documents(spark, make_skewed_corpus())
    weights = spark.sql(
        "VALUES ('a', 2), (NULL, 1), ('é', 0), ('absent', 9) AS w(source, weight)"
    )
    baseline = collect_usage(docs, 0)
    assert baseline == collect_usage(docs.repartition(1), 0) != collect_usage(docs, 1)
    assert sum(row.taken for row in baseline) == 900
    assert {row.target for row in baseline} == {0, 300, 600}


def test_mixing_edge_case_documents_preserves_full_text_and_columns(spark):
    rows = make_edge_case_documents() + make_skewed_corpus()
    docs = with_conflicting_columns(documents(spark, rows))
    mix = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    usage = mix.usage().collect()
    mixed = mix.documents(docs)

    assert sorted(row.size for row in usage) == sorted(
        len(split_words(row["text"])) for row in rows
    )
    assert all(0 <= row.taken <= 3 * row.size for row in usage)
    assert mixed.columns == docs.columns
    expected_copies = [
        [row[:2]] * int(row.taken / row.size + 0.5) for row in usage if row.size
    ]
    actual = [(row.doc_id, len(split_words(row.text))) for row in mixed.collect()]
    assert Counter(actual) == Counter(sum(expected_copies, []))


def test_each_source_in_sample_corpus_is_within_one_block_of_target(
    spark, sample_corpus
):
    rows_by_id = {row["doc_id"]: row for row in read_stored_rows(sample_corpus)}
    targets = compute_expected_targets(list(rows_by_id.values()))
    actual = Counter()
    for row in source_mix(spark, sample_corpus).collect():
        source = rows_by_id[row.doc_id]["source"]
        assert (
            row.target == pytest.approx(targets[source]) and row.taken <= 3 * row.size
        )
        actual[source] += row.taken
    assert actual == pytest.approx(
        targets, abs=sum(targets.values()) / MixSettings().min_blocks
    )
