"""Tests for the abuse grammar and toxicity model training. All insults and threats are synthetic."""

import math
import random
import zlib
from collections import Counter

import pytest

from pulseloom.llm.abuse_grammar import GRAMMAR, Lexicon, Symbol, composed_grammar
from pulseloom.llm.queries import toxicity_scores
from pulseloom.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.llm.support import (
    documents,
    make_labels_df,
    make_documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus,
)

# Maps each text to the expected weights of its matched clauses.
WEIGHTS = {
    "": [],
    "What an idiot.": [1],
    "You are an IDIOT": [2],
    "you utter idiot": [3],
    "You aren't an idiot!": [0.2],
    "No, you are an idiot.": [2],
    "It is not late but you are an idiot.": [2],
    "She said you are an idiot. Loser!": [0.2, 1],
    'The note read "Go. You idiot." You moron.': [0.2, 2],
    'An "open quote\nYou moron': [2],
    "I will kill you": [3],
    "I'll never hurt you": [0.3],
    "We will kill the process, you know.": [],
    "He shouted “I will shoot you”": [0.3],
    "An idiotic idiom": [],
}


def test_clause_weight_depends_on_context():
    clauses = Lexicon().match(list(WEIGHTS))
    for index, (text, weights) in enumerate(WEIGHTS.items()):
        expected = [1 - math.exp(-weight) for weight in weights]
        assert clauses.scores[clauses.texts == index] == pytest.approx(expected), text


def test_composed_automaton_matches_sequential_transducers():
    symbols = random.Random(4).choices(list(Symbol)[:-1], k=20_000)
    tape = [(symbol, 1.0) for symbol in symbols]
    for state, transition in GRAMMAR:
        for position, (symbol, weight) in enumerate(tape):
            state, output, factor = transition(state, symbol)
            tape[position] = output, weight * factor

    (successors, weights), state = composed_grammar(), 0
    for symbol, (output, weight) in zip(symbols, tape):
        assert math.isclose(
            weights[state, symbol], weight if output == Symbol.ATTACK else 0
        )
        state = successors[state][symbol]


def test_lexicon_prefers_exact_match_then_longest_prefix():
    lexicon = Lexicon({"grob*": 0.5, "grobel*": 0.7, "grobeln": 0.9})
    clauses = lexicon.match(["grob. Grobi. grobeli. grobeln. xgrobi"])
    assert [-math.log(1 - score) for score in clauses.scores] == pytest.approx(
        [0.5, 0.7, 0.9]
    )


def test_falls_back_to_grammar_without_labels_and_reports_correct_clause_offsets(spark):
    texts = [
        "İİ 🙂 fine. You stupid clown! Bye",
        "You are not stupid.",
        "He said you are a clown.",
    ]
    docs = with_conflicting_columns(
        documents(spark, make_documents(texts) + make_edge_case_documents())
    )
    model = fit_toxicity_model(docs, make_labels_df(spark, []))
    assert model == ToxicityModel()

    rows = model.score(docs).collect()
    assert len(rows) == docs.count() and all(0 < row.score < 1 for row in rows)
    ((doc_id, _, (clause,)),) = [row for row in rows if row.score >= 0.3]
    assert texts[doc_id][clause.start : clause.end] == "You stupid clown"


def test_learns_new_insults_but_not_benign_words_from_duplicated_text(spark):
    def make_abusive_text(seed):
        suffixes = random.Random(seed).sample(range(40), 3)
        return " ".join([prose(seed, 60), *(f"grumf{suffix}" for suffix in suffixes)])

    texts = [make_abusive_text(n) if n % 5 == 0 else prose(n, 60) for n in range(200)]
    texts += [f"bystander {make_abusive_text(0)}"] * 30
    labels = [(n, int("grumf" in text)) for n, text in enumerate(texts)] + [
        (None, 1),
        (1, None),
    ]
    model = fit_toxicity_model(
        documents(spark, make_documents(texts)), make_labels_df(spark, labels)
    )
    assert set(model.lexicon.insults) == {"grumf*"}

    unseen_texts = [
        f"{prose(500, 60)} grumfa grumfo grumfu",
        f"bystander {prose(501, 60)}",
    ]
    scores = dict(
        model.score(documents(spark, make_documents(unseen_texts)))
        .drop("clauses")
        .collect()
    )
    assert scores[0] > 0.9 > 0.1 > scores[1]


def test_held_out_predictions_are_accurate_despite_flipped_labels(
    spark, sample_data, tmp_path
):
    def is_held_out(doc_id):
        return zlib.crc32(str(doc_id).encode()) % 4 == 2

    corpus_dir = str(sample_data / "sf0.1")
    label_rows = read_stored_rows(corpus_dir, "labels")
    labels = [
        (row["doc_id"], 1, row["toxic"] ^ is_held_out(row["doc_id"]))
        for row in label_rows
    ]
    # Some low-quality sample documents are labelled toxic but no longer contain an insult.
    true_labels = {
        row["doc_id"]: row["toxic"]
        for row in label_rows
        if row["quality"] or not row["toxic"]
    }
    rows = toxicity_scores(
        spark, write_corpus(tmp_path, read_stored_rows(corpus_dir), labels)
    ).collect()
    assert all(row.held_out == is_held_out(row.doc_id) for row in rows)
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert confusion_matrix[1, 1] > 49 * max(
        confusion_matrix[1, 0], confusion_matrix[0, 1]
    ), confusion_matrix
