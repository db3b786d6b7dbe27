"""Test the masked language model's numerical correctness and training on synthetic text."""

import pickle
import random
from collections import Counter

import numpy as np
import pytest

from pulseloom.llm import window_network as network
from pulseloom.llm.arrays import word_hashes
from pulseloom.llm.language_model import (
    MaskedModel,
    TrainingSettings,
    WordCounts,
    count_words,
    train_masked_model,
)
from pulseloom.llm.queries import pseudo_likelihood_scores
from tests.llm.support import (
    documents,
    make_documents,
    make_edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
    split_words,
)


def random_weights() -> np.ndarray:
    return np.random.default_rng(0).normal(0, 0.3, network.NUM_WEIGHTS)


@pytest.fixture(scope="module")
def untrained() -> MaskedModel:
    """Return a model with random weights, words w0 to w2999 and four out-of-vocabulary words."""
    hashes = word_hashes([f"w{n}" for n in range(3000)]).values.view(np.int64)
    return MaskedModel(
        WordCounts(hashes, np.arange(3000, 0, -1), 4, 4), random_weights()
    )


def test_gradients_match_finite_differences():
    def compute_loss(weights):
        return -network.WindowNetwork(weights).log_probabilities(inputs, outputs).sum()

    rng = np.random.default_rng(1)
    weights = random_weights()
    inputs = rng.integers(0, 9, (3, 20 + 2 * network.CONTEXT_RADIUS))
    outputs = rng.integers(0, network.NUM_OUTPUTS, (3, 20))
    outputs[1, 5:8] = network.NO_OUTPUT
    used_ids, (used_grads, *other_grads) = network.WindowNetwork(weights).gradients(
        inputs, outputs
    )
    embedding_grad = np.zeros((network.NUM_INPUTS, used_grads.shape[1]))
    embedding_grad[used_ids] = used_grads
    gradient = np.concatenate([grad.ravel() for grad in (embedding_grad, *other_grads)])
    for step in rng.normal(0, 1e-7, (10, network.NUM_WEIGHTS)):
        central_difference = (
            compute_loss(weights + step) - compute_loss(weights - step)
        ) / 2
        assert gradient @ step == pytest.approx(central_difference, rel=1e-4)


def test_word_probabilities_at_masked_position_sum_to_one(untrained):
    candidates = [f"w{n}" for n in range(3000)] + [f"rare{n}" for n in range(5)]
    scores = untrained.word_scores([f"w1 w2 {word} w3 w4" for word in candidates])
    assert np.exp(scores.values[2::5]).sum() == pytest.approx(1)


def test_context_is_bidirectional_and_does_not_cross_documents(untrained):
    words = [f"w{n}" for n in range(70)]
    altered = [*words[:32], "w99", *words[33:]]
    standalone_scores = untrained.word_scores([" ".join(words)]).values
    _, scores, altered_scores = untrained.word_scores(
        ["w5", " ".join(words), " ".join(altered)]
    ).rows()
    assert scores == pytest.approx(standalone_scores)
    assert np.flatnonzero(~np.isclose(scores, altered_scores)).tolist() == [
        30,
        31,
        32,
        33,
        34,
    ]


def test_counts_all_words_and_keeps_most_frequent(spark):
    rows = make_edge_case_documents()
    counts = Counter(word for row in rows for word in split_words(row["text"]))
    actual = count_words(
        with_conflicting_columns(documents(spark, rows)), vocabulary_size=100
    )
    assert actual.counts.tolist() == [count for _, count in counts.most_common(100)]
    assert actual.rare_words == len(counts) - 100
    assert actual.rare_count == counts.total() - actual.counts.sum()


def test_out_of_vocabulary_words_are_scored_by_frequency(spark):
    counts = {"a": 500, "b": 400, "often": 300, "seldom": 7, "once": 1}
    corpus = documents(
        spark, make_documents(f"{word} " * count for word, count in counts.items())
    )
    model = train_masked_model(corpus, TrainingSettings(vocabulary_size=2))
    texts = [*counts, "never", "often a often seldom"]
    docs = documents(spark, make_documents(texts) * 2)
    result = pickle.loads(pickle.dumps(model)).score(docs).collect()
    totals = [row.pseudo_log_likelihood for row in sorted(result)]
    assert len(totals) == 2 * len(texts) and totals[::2] == pytest.approx(totals[1::2])

    scores = dict(zip(texts, totals[::2]))
    odds = [
        np.exp(scores[word] - scores["once"]) for word in ("often", "seldom", "never")
    ]
    assert odds == pytest.approx([300, 7, 1], rel=1e-5)
    assert np.exp([scores[word] for word in texts[:-1]]).sum() == pytest.approx(
        1, abs=1e-3
    )
    unit_count_score = model.word_scores(texts[-1:]).values.sum()
    assert scores[texts[-1]] - unit_count_score == pytest.approx(
        np.log(300 * 300 * 7), abs=1e-4
    )


def test_held_out_text_has_lower_perplexity_than_shuffled_text(spark):
    def generate_phrases(seed):
        rng = random.Random(seed)
        return [
            f"{prefix}{n}" for n in rng.choices(range(30), k=200) for prefix in "abc"
        ]

    corpus = make_documents(" ".join(generate_phrases(seed)) for seed in range(600))
    model = train_masked_model(documents(spark, corpus))
    held_out = generate_phrases(-1000)
    rows = make_documents(
        map(" ".join, [held_out, random.Random(0).sample(held_out, 600)])
    )
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_documents()))
    result = model.score(docs).collect()

    by_id = {row.doc_id: row for row in result}
    assert by_id[0].pseudo_perplexity < 9 and by_id[1].pseudo_perplexity > 90
    assert {by_id[doc_id][1:] for doc_id in (9001, 9002, 9003)} == {(0, 0.0, None)}
    assert len(result) == docs.count() and by_id[9007].n_words == 90_000


def test_model_outperforms_unigram_baseline_on_sample_corpus(spark, sample_corpus):
    counts = Counter(
        word
        for row in read_stored_rows(sample_corpus)
        for word in split_words(row["text"])
    )
    freqs = np.array(list(counts.values()))
    rows = pseudo_likelihood_scores(spark, sample_corpus).collect()
    assert sum(row.n_words for row in rows) == freqs.sum()
    gain = sum(row.pseudo_log_likelihood for row in rows) - freqs @ np.log(
        freqs / freqs.sum()
    )
    assert gain / freqs.sum() > 0.2
