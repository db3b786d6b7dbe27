"""Test BagMinHash against weighted Jaccard similarity, and clustering against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from pulseloom.llm.arrays import RaggedArray, lengths_to_offsets, mix64
from pulseloom.llm.bag_minhash import bag_minhash
from pulseloom.llm.near_dedup import (
    NearDedupSettings,
    drop_near_duplicates,
    near_duplicate_classes,
)
from pulseloom.llm.queries import near_duplicates
from tests.llm.support import (
    make_document,
    documents,
    replace_words,
    jaccard,
    make_documents,
    make_edge_case_documents,
    prose,
    shingle_bag,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def compute_signatures(bags: list[Counter], size: int) -> np.ndarray:
    elements = mix64(np.array([element for bag in bags for element in bag]))
    weights = np.array([weight for bag in bags for weight in bag.values()])
    return bag_minhash(
        RaggedArray(elements, lengths_to_offsets(list(map(len, bags)))), weights, size
    )


def cluster_by_brute_force(rows: list[dict]) -> list[tuple]:
    rows = sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"] or 0))
    bags, roots = [shingle_bag(split_words(row["text"])) for row in rows], list(
        range(len(rows))
    )
    shingle_sets = list(map(set, bags))
    for i, j in combinations(range(len(rows)), 2):
        if (
            not shingle_sets[i].isdisjoint(shingle_sets[j])
            and jaccard(bags[i], bags[j]) >= 0.8
        ):
            low, high = sorted((roots[i], roots[j]))
            roots = [low if root == high else root for root in roots]
    return [
        (row["doc_id"], rows[roots[n]]["doc_id"], roots.count(roots[n]), roots[n] == n)
        for n, row in enumerate(rows)
    ]


@pytest.mark.parametrize(
    ("one", "other"),
    [
        ({1: 1}, {1: 2}),
        ({1: 5}, {1: 7}),
        ({1: 1_000_000, 2: 3}, {1: 600_001, 3: 90_000}),
        (dict.fromkeys(range(900), 1), dict.fromkeys(range(100, 1000), 1)),
        ({n: n for n in range(1, 40)}, {n: 40 - n for n in range(1, 40)}),
        ({1: 4}, {2: 4}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(one, other):
    bags = [Counter(one), Counter(other)]
    first, second = compute_signatures(bags, 20_000)
    assert np.mean(first == second) == pytest.approx(jaccard(*bags), abs=0.012)


def test_signature_is_independent_of_other_bags_in_batch():
    bag = Counter({1: 3, 2: 1})
    large_bag = Counter(range(5000))
    signatures = compute_signatures([large_bag, Counter(), bag], 64)
    assert (signatures[2] == compute_signatures([bag], 64)[0]).all() and not signatures[
        1
    ].any()


@pytest.mark.parametrize("block_shingles", [NearDedupSettings().block_shingles, 1500])
def test_clusters_match_brute_force(spark, block_shingles):
    rng, base_text = random.Random(5), prose(0, 140)
    variants = [
        replace_words(base_text, *rng.sample(range(140), 1 + n % 5)) for n in range(90)
    ]
    chain = [
        replace_words(prose(1, 140), *range(10, 10 + 20 * n, 10)) for n in range(6)
    ]
    borderline = [
        replace_words(prose(size, size), *positions)
        for size in (48, 49)
        for positions in ([], [20])
    ]
    repetitive = ["ha " * 100, "ha " * 90, "ha " * 40]
    short_texts = ["Two words", "two\n WORDS", "two other"]
    rows = make_documents(
        variants + chain + borderline + repetitive + short_texts + variants[:5]
    )
    rows += [make_document(None, chain[0]), *make_edge_case_documents()]
    docs = with_conflicting_columns(documents(spark, rows))
    clusters = near_duplicate_classes(
        docs, NearDedupSettings(block_shingles=block_shingles)
    )
    assert_same_rows(clusters, cluster_by_brute_force(rows))


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = (
        make_documents([prose(0), replace_words(prose(0), 9), prose(1), None, ""]) * 2
    )
    docs = with_conflicting_columns(documents(spark, rows))
    assert_same_rows(
        drop_near_duplicates(docs), docs.filter("doc_id IN (0, 2, 3)").distinct()
    )


def test_query_finds_all_clusters_in_sample_corpus(spark, sample_corpus):
    expected = cluster_by_brute_force(read_stored_rows(sample_corpus))
    assert_same_rows(near_duplicates(spark, sample_corpus), expected)
