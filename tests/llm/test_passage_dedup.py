"""Tests for compact windows and passage deduplication against brute-force references."""

from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import DataFrameWriter

from pulseloom.llm import passage_dedup
from pulseloom.llm.arrays import RaggedArray, lengths_to_offsets, mix64
from pulseloom.llm.compact_windows import compact_windows
from pulseloom.llm.passage_dedup import remove_repeated_passages
from pulseloom.llm.passage_probes import KnownShingles, choose_probes
from pulseloom.llm.passage_similarity import find_similar_spans
from pulseloom.llm.queries import repeated_passages
from tests.llm.support import (
    make_document,
    documents,
    replace_words,
    make_documents,
    make_edge_case_documents,
    shingle_bag,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)


def unique_words(prefix: str, count: int) -> str:
    return " ".join(f"{prefix}{n}" for n in range(count))


def removed_positions(row) -> set[int]:
    return {position for start, end in row.spans for position in range(start, end)}


def get_removed_spans(spark, texts: list[str]) -> dict[int, tuple]:
    result = remove_repeated_passages(documents(spark, make_documents(texts))).collect()
    return {row.doc_id: (row.spans, row.source_ids) for row in result if row.spans}


def test_compact_windows_cover_each_eligible_passage_once_and_anchor_on_min_hash():
    rng = np.random.default_rng(6)
    lengths = [0, 5, 6, 80, 0, 90, 60]
    values = [rng.integers(0, 10**9, 91), rng.integers(0, 4, 90), np.zeros(60, int)]
    hashes = RaggedArray(mix64(np.concatenate(values)), lengths_to_offsets(lengths))
    rows, coverage = hashes.rows(), Counter()
    for row, start, anchor, end in zip(*compact_windows(hashes, 6)):
        assert rows[row][anchor] == rows[row][start:end].min()
        starts, ends = range(start, anchor + 1), range(anchor + 1, end + 1)
        coverage.update((row, i, j) for i in starts for j in ends if j - i >= 6)
    assert set(coverage.values()) == {1}
    assert len(coverage) == sum((n - 5) * (n - 4) // 2 for n in lengths if n > 5)


def test_removes_only_exact_and_near_duplicate_passages(spark):
    passage, second_passage, third_passage = (
        unique_words(prefix, 80) for prefix in "pqr"
    )
    words = passage.split()
    third_words = third_passage.split()
    overlapping_parts = [third_words[start : start + 20] for start in range(0, 70, 10)]
    texts = {
        1: f"{unique_words('a', 30)} {passage} {second_passage}",
        2: f"  Before\tit. {passage.upper()}\n\nAfter  it.\n",
        3: f"{unique_words('b', 9)} {replace_words(passage, 40)} tail",
        4: " ".join([*words[:40], "inserted", *words[40:]]),
        5: f"{' '.join(words[:49])} {unique_words('c', 60)}",
        6: f"x {' '.join(words[10:60])} y",
        7: replace_words(passage, *range(5, 80, 15)),
        8: f"{second_passage} {unique_words('d', 70)} {passage}",
        # Every shingle of the third passage first occurs here, but never in a contiguous 50-word run.
        10: f" {unique_words('e', 3)} ".join(map(" ".join, overlapping_parts)),
        11: f"{unique_words('f', 20)} {third_passage}",
        12: f"{third_passage} {unique_words('g', 20)}",
        13: f"{unique_words('h', 60)} " * 2,
        14: "echo " * 70,
        15: "echo " * 200,
    }
    rows = [make_document(*item) for item in texts.items()] + [
        make_document(None, passage)
    ]
    rows += [
        make_document(2, texts[2]),
        make_document(2, "another text"),
        *make_edge_case_documents(),
    ]
    result = remove_repeated_passages(
        with_conflicting_columns(documents(spark, rows))
    ).collect()

    removals = [(row.doc_id, row.spans, row.source_ids) for row in result if row.spans]
    assert sorted(removals) == [
        (2, [(2, 82)], [1]),
        (2, [(2, 82)], [1]),
        (3, [(9, 89)], [1]),
        (4, [(0, 81)], [1]),
        (6, [(1, 51)], [1]),
        (8, [(0, 80), (150, 230)], [1]),
        (12, [(0, 80)], [11]),
        (15, [(0, 200)], [14]),
    ]
    assert {row.text for row in result if row.doc_id == 2} == {
        "  Before\tit. After  it.\n",
        "another text",
    }
    word_counts = Counter(
        (row.doc_id, len(split_words(row.text)) + row.n_removed) for row in result
    )
    assert word_counts == Counter(
        (row["doc_id"], len(split_words(row["text"]))) for row in rows
    )
    assert {row.text for row in result if not row.spans} <= {
        row["text"] or "" for row in rows
    }


def test_removes_exact_duplicate_when_source_repeats_a_fragment_in_its_heading(spark):
    texts = []
    for prefix in "pqrstu":
        passage = unique_words(prefix, 60)
        heading = " ".join(passage.split()[28:33])
        texts += [f"{heading} {unique_words(f'{prefix}x', 11)} {passage}", passage]
    assert get_removed_spans(spark, texts) == {
        n: ([(0, 60)], [n - 1]) for n in range(1, 12, 2)
    }


def test_removes_near_duplicate_when_many_earlier_documents_contain_its_fragments(
    spark,
):
    passage = unique_words("p", 80)
    fragments = [
        " ".join(passage.split()[start : start + 20]) for start in range(0, 70, 10)
    ]
    texts = [f" {unique_words(f'own{n}x', 3)} ".join(fragments) for n in range(200)]
    texts += [
        f"{unique_words('f', 20)} {passage}",
        f"{replace_words(passage, 40)} tail",
    ]
    assert get_removed_spans(spark, texts) == {201: ([(0, 80)], [200])}


def test_removes_transitive_near_duplicate_dissimilar_to_the_original(spark):
    passage = unique_words("p", 54)
    removals = get_removed_spans(
        spark, [passage, replace_words(passage, 20), replace_words(passage, 20, 30)]
    )
    assert removals == {1: ([(0, 54)], [0]), 2: ([(0, 54)], [1])}


def test_keeps_common_passage_only_in_the_first_document(spark):
    texts = [
        f"{unique_words(f'own{n}x', n % 40)} {unique_words('p', 55)}"
        for n in range(600)
    ]
    result = remove_repeated_passages(documents(spark, make_documents(texts))).collect()
    assert all(row.n_removed == (55 if row.doc_id else 0) for row in result)


def test_query_removes_all_exact_duplicates_and_only_previously_seen_text(
    spark, sample_corpus
):
    result = {
        row.doc_id: row for row in repeated_passages(spark, sample_corpus).collect()
    }
    first_doc_by_hash, seen_shingles = {}, set()
    for row in sorted(read_stored_rows(sample_corpus), key=lambda row: row["doc_id"]):
        doc_id, words = row["doc_id"], split_words(row["text"].lower())
        duplicate_positions = {
            position
            for start in range(len(words) - 49)
            if first_doc_by_hash.setdefault(
                hash(tuple(words[start : start + 50])), doc_id
            )
            != doc_id
            for position in range(start, start + 50)
        }
        assert duplicate_positions <= removed_positions(result[doc_id])
        for start, end in result[doc_id].spans:
            shingles = list(shingle_bag(words[start:end]).elements())
            assert end - start >= 50
            assert np.mean([shingle in seen_shingles for shingle in shingles]) >= 0.75
        seen_shingles.update(shingle_bag(words))


def test_unmatched_edits_do_not_trigger_all_pairs_comparison(spark, monkeypatch):
    def verify_spy(pairs, excerpts, settings):
        pair_counts.append(pairs.select("excerpt", "source").distinct().count())
        return original_verify(pairs, excerpts, settings)

    original_verify = passage_dedup._verified
    pair_counts = []
    words = unique_words("p", 50).split()
    monkeypatch.setattr(passage_dedup, "_verified", verify_spy)
    edits = [[f"a{n}", f"b{n}"] for n in range(300)]
    # Add two matches: one source shares the edit, and the other is short enough to be similar.
    edits += [["a7", "new"], [], ["last", "one"]]
    texts = [
        ["x", *words[:24], *edit, *words[26:], f"end{n}"]
        for n, edit in enumerate(edits)
    ]
    removals = get_removed_spans(spark, [" ".join(text) for text in texts])
    assert removals == {300: ([(0, 51)], [7]), 302: ([(0, 51)], [301])}
    assert sum(pair_counts) < 5 * len(edits)


def test_windows_unique_to_one_document_are_not_written(spark, monkeypatch):
    def write_spy(writer, path):
        original_write(writer, path)
        bytes_written.append(
            sum(file.stat().st_size for file in Path(path).glob("*.parquet"))
        )

    original_write = DataFrameWriter.parquet
    bytes_written = []
    texts = [unique_words(f"own{n}x", 2000) for n in range(200)]
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    assert get_removed_spans(spark, [*texts, unique_words("own7x", 60)]) == {
        200: ([(0, 60)], [7])
    }
    assert 0 < sum(bytes_written) < sum(map(len, texts)) / 20


def test_unprobed_shingle_occurrences_are_not_materialized(spark, monkeypatch):
    def sources_spy(occurrences_df, *columns):
        row_counts.append(occurrences_df.count())
        return original_sources(occurrences_df, *columns)

    original_sources = passage_dedup._sources
    row_counts = []
    monkeypatch.setattr(passage_dedup, "_sources", sources_spy)
    passage = unique_words("p", 54)
    long_text = unique_words("q", 3000)
    texts = [passage, replace_words(passage, 20), replace_words(passage, 20, 30)]
    # These two texts share 2,000 shingles, but no span reaches the similarity threshold.
    texts += [long_text, replace_words(long_text, *range(5, 3000, 15))]
    assert get_removed_spans(spark, texts) == {1: ([(0, 54)], [0]), 2: ([(0, 54)], [1])}
    assert 0 < sum(row_counts) < 100


def test_packed_and_array_excerpts_contain_the_same_shingles(spark):
    docs = documents(
        spark, make_documents([unique_words("p", 70), "two words", "", None])
    )
    spans = [
        (doc_id, *span) for doc_id in range(4) for span in [(0, 50), (9, 99), (80, 140)]
    ]
    spans_df = spark.createDataFrame(spans, "doc_id bigint, start int, end int")

    def collect_excerpts(packed: bool) -> dict:
        excerpts_df = passage_dedup._extract_excerpts(
            docs, spans_df, passage_dedup.PassageSettings(), packed
        )
        return {(row.doc_id, row.start): row.shingles for row in excerpts_df.collect()}

    unpacked = {
        span: np.frombuffer(buffer, np.int64).tolist()
        for span, buffer in collect_excerpts(True).items()
    }
    assert unpacked == collect_excerpts(False)
    assert [len(unpacked[0, start]) for start in (0, 9, 80)] == [46, 57, 0]


@pytest.fixture
def close_ends(monkeypatch) -> list[int]:
    """Record the output row count of each search for shorter source passages."""

    def search_spy(*args):
        result_df = original_search(*args)
        row_counts.append(result_df.count())
        return result_df

    original_search = passage_dedup._close_ends
    row_counts = []
    monkeypatch.setattr(passage_dedup, "_close_ends", search_spy)
    return row_counts


def test_shorter_dissimilar_copies_are_not_candidates_for_every_edit(spark, close_ends):
    words = unique_words("p", 50).split()
    edits = [unique_words(f"own{n}x", 3 + n % 3).split() for n in range(300)]
    texts = [" ".join([*words[:24], *edit, *words[26:]]) for edit in edits]
    assert get_removed_spans(spark, [*texts, replace_words(texts[9], 25)]) == {
        300: ([(0, 51)], [9])
    }
    assert close_ends and sum(close_ends) < len(texts)


def test_repeated_phrase_does_not_cause_candidate_explosion(spark, close_ends):
    # The endpoints of every long passage also occur close together in all the short texts.
    repeated_words = unique_words("r", 20).split() * 3
    texts = [
        " ".join([*repeated_words[:45], *unique_words(f"own{n}x", 9).split()])
        for n in range(200)
    ]
    texts += [
        " ".join([*repeated_words[:26], *edit, *repeated_words[29:]])
        for edit in ("abc", "def", "abg")
    ]
    spans = {
        doc_id: spans for doc_id, (spans, _) in get_removed_spans(spark, texts).items()
    }
    assert spans == {200: [(2, 53)], 201: [(2, 53)], 202: [(0, 60)]}
    assert close_ends and sum(close_ends) < 5 * len(texts)


def test_probes_find_every_similar_source_for_a_high_frequency_passage():
    rng, num_matches = np.random.default_rng(3), 0
    for _ in range(1500):
        passage, gap = np.arange(1, 61), rng.integers(5, 45)
        positions = np.delete(np.arange(60), np.arange(gap, gap + rng.integers(0, 10)))
        is_rare = (positions >= gap - rng.integers(0, 6)) & (positions < gap)
        doc_freqs = np.where(is_rare, 2, 1000)
        zeros = np.zeros(len(positions), int)
        known = KnownShingles(
            zeros, positions, positions, positions, passage[positions], doc_freqs, zeros
        )
        shared_shingles = passage[
            positions[~is_rare | (rng.random(len(positions)) < 0.1)]
        ]
        source = np.insert(
            shared_shingles,
            np.searchsorted(shared_shingles, gap + 1),
            [0] * rng.integers(0, 8),
        )

        source_positions = {
            shingle: position for position, shingle in enumerate(source)
        }
        covered_positions = set()
        for probe, other, first, last, _, limit in zip(
            *choose_probes(known, 46, 58, 0.8)
        ):
            probe_pos, other_pos = (
                source_positions.get(known.shingle[end], np.nan)
                for end in (probe, other)
            )
            if probe_pos >= 0 and (limit == 0 or abs(other_pos - probe_pos) < limit):
                covered_positions.update(range(positions[first], positions[last] + 1))
        hashes = (
            RaggedArray(mix64(values), lengths_to_offsets([len(values)]))
            for values in (passage, source)
        )
        for _, first, last in zip(
            *find_similar_spans(*hashes, np.zeros(1, int), 46, 0.8)
        ):
            assert covered_positions >= set(range(first, last + 1))
            num_matches += 1
    assert num_matches > 300
