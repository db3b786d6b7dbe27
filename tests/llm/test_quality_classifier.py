"""Quality classifier tests: components against exact references, and held-out accuracy."""

import zlib

import numpy as np
import pytest

from pulseloom.llm.labels import join_labels
from pulseloom.llm.quality_classifier import (
    FourierFeatures,
    KernelSettings,
    fit_quality_model,
    isotonic_fit,
)
from pulseloom.llm.queries import quality_scores
from pulseloom.llm.text_statistics import STATISTICS, compute_text_statistics
from tests.llm.support import (
    documents,
    junk,
    make_labels_df,
    make_documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_same_rows


def test_text_statistics_are_independent_of_batching():
    texts = ["", "Go go go go, 42 #\nlonger words", " \n", "words words"]
    batch_stats = compute_text_statistics(texts)
    assert batch_stats == pytest.approx(
        np.vstack([compute_text_statistics([text]) for text in texts])
    )
    assert not batch_stats[[0, 2]].any()
    shares = dict(zip(STATISTICS, batch_stats[1] ** 2))
    assert (shares["digit_share"], shares["stutter_share"]) == pytest.approx(
        (2 / 23, 1 / 8)
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).normal(size=(20, 3))
    bandwidths = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(bandwidths, 20_000, seed=1)(points)
    exact_kernel = np.exp(
        -(((points[:, None] - points) / bandwidths) ** 2).sum(axis=2) / 2
    )
    assert features @ features.T == pytest.approx(exact_kernel, abs=0.03)


def test_isotonic_fit_matches_max_min_formula():
    values, weights = np.random.default_rng(2).random((2, 25))
    expected = [
        max(
            min(
                np.average(values[i:j], weights=weights[i:j])
                for j in range(index + 1, 26)
            )
            for i in range(index + 1)
        )
        for index in range(25)
    ]
    assert isotonic_fit(values, weights) == pytest.approx(expected)


def test_distributed_fit_matches_ridge_solution_and_classifies_unseen_documents(spark):
    texts = [
        junk(n // 3, 40 + n) if n % 3 == 0 else prose(n, 20 + n) for n in range(240)
    ]
    true_labels = np.array([n % 3 > 0 for n in range(240)], float)
    labels = [
        *enumerate(map(int, true_labels[:120])),
        (0, 0),
        (130, None),
        (None, 1),
        (999, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, make_documents(texts) + make_edge_case_documents())
    )
    model = fit_quality_model(docs, make_labels_df(spark, labels))

    features = model.features(compute_text_statistics(texts[:120]))
    residuals = true_labels[:120] - model.base_rate - features @ model.weights
    assert features.T @ residuals == pytest.approx(
        KernelSettings().ridge * model.weights, abs=1e-9
    )

    scores = model.score(docs).collect()
    accepted_df = model.accepted(docs, 0.3)
    assert len(scores) == docs.count() and all(0 <= row.score <= 1 for row in scores)
    assert accepted_df.columns == docs.columns
    unseen_df = accepted_df.filter("doc_id BETWEEN 120 AND 239").select("doc_id")
    assert_same_rows(unseen_df, [(n,) for n in range(120, 240) if true_labels[n]])


@pytest.mark.parametrize(("given", "score"), [([], 0.5), ([(0, 1), (1, 1)], 1.0)])
def test_scores_are_constant_with_empty_or_single_class_labels(spark, given, score):
    docs = documents(spark, make_documents([prose(0), junk(1), None]))
    model = fit_quality_model(docs, make_labels_df(spark, given))
    assert {row.score for row in model.score(docs).collect()} == {score}


def test_training_set_size_is_capped(spark):
    docs = documents(spark, make_documents(["text"] * 500))
    assert (
        join_labels(
            docs, make_labels_df(spark, [(n, 1) for n in range(500)]), 40
        ).count()
        == 40
    )


def test_held_out_predictions_are_accurate_despite_flipped_labels(
    spark, sample_corpus, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 5 == 0

    true_labels = {
        row["doc_id"]: row["quality"]
        for row in read_stored_rows(sample_corpus, "labels")
    }
    labels = [
        (doc_id, label ^ is_held_out(doc_id), 0)
        for doc_id, label in true_labels.items()
    ]
    data_dir = write_corpus(tmp_path, read_stored_rows(sample_corpus), labels)
    rows = quality_scores(spark, data_dir).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    assert all(row.predicted == (row.score >= 0.3) for row in rows)
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in true_labels]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out_rows])
        > 0.97
    )
