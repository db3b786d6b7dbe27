"""Toxicity scoring based on the clauses matched by the abuse grammar.

Labels are used both to learn insults missing from the built-in lexicon, in any language, and to
fit a logistic regression that maps a document's clause scores to a probability. The document text
is the model's only input.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    desc,
    explode,
    left,
    lit,
    log,
    lower,
    max_by,
    row_number,
    split,
    struct,
    when,
)

from pulseloom.llm.abuse_grammar import STEM_WILDCARD, Clauses, Lexicon
from pulseloom.llm.corpus import store, text_or_empty
from pulseloom.llm.labels import MAX_EXAMPLES, join_labels
from pulseloom.llm.tasks import Arrays, map_texts

# Features and their prior coefficients: intercept, maximum clause score, total clause score, and
# total score per 100 tokens. Under the prior, one plain insult in a long text scores about 0.5.
_FEATURE_NAMES = ("constant", "worst", "amount", "density")
_PRIOR = (-3.5, 4.5, 1.0, 0.5)
_PRIOR_WEIGHT = 0.1
_MAX_NEWTON_ITERATIONS = 100

_STEM_LENGTHS = range(4, 9)
_VOTES_PER_DOCUMENT = 3
_CLAUSES_SCHEMA = "array<struct<start: bigint, end: bigint, score: double>>"


@dataclass(frozen=True)
class LexiconSettings:
    """Thresholds and limits for learning which words and stems are insults.

    Attributes:
        min_precision: minimum fraction of a term's mentions that must be in toxic documents.
        min_documents: minimum number of toxic documents in which it must be a top-ranked term.
        max_terms: maximum size of the learned lexicon, which is sent to every task.
        max_examples: maximum number of labelled ids to train on.
    """

    min_precision: float = 0.7
    min_documents: int = 2
    max_terms: int = 10_000
    max_examples: int = MAX_EXAMPLES


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model over lexicon matches. The defaults work without training."""

    lexicon: Lexicon = Lexicon()
    coefficients: Sequence[float] = _PRIOR

    def score(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` columns, a `score` from 0 to 1 and the matched `clauses` for each row.

        Each clause has zero-based `start` and `end` code point offsets and its own `score`. Texts
        without a match, including null and empty ones, all get the same low score. Long texts are
        not truncated. Each input row, including duplicates, produces one output row, so empty input
        gives empty output. Other columns are not read.
        """
        return map_texts(
            docs, self._score_texts, f"score double, clauses {_CLAUSES_SCHEMA}", keep
        )

    def _score_texts(self, texts: list[str]) -> Arrays:
        clauses = self.lexicon.match(texts)
        fields = {"start": clauses.starts, "end": clauses.ends, "score": clauses.scores}
        offsets = np.searchsorted(clauses.texts, np.arange(len(texts) + 1)).astype(
            np.int32
        )
        clause_lists = pa.ListArray.from_arrays(
            offsets, pa.record_batch(fields).to_struct_array()
        )
        return (
            _sigmoid(np.array(self.coefficients) @ _extract_features(clauses)),
            clause_lists,
        )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: LexiconSettings = LexiconSettings()
) -> ToxicityModel:
    """Fit a model to `labels` (`doc_id`, and a `label` of 1 for toxic or 0 for clean).

    With fewer labels the model stays closer to the defaults; with none it equals them.
    """
    examples = join_labels(docs, labels, settings.max_examples)
    lexicon = Lexicon(learn_insult_lexicon(examples, settings))
    schema = ", ".join(f"{name} double" for name in _FEATURE_NAMES)
    features = map_texts(
        examples,
        lambda texts: _extract_features(lexicon.match(texts)),
        schema,
        ["label"],
    )
    binned = features.groupBy(
        *(F.round(col(name) * 20) / 20 for name in _FEATURE_NAMES)
    )
    bins = np.array(binned.agg(F.sum("label"), F.count("*")).collect(), float)
    bins = bins.reshape(-1, len(_FEATURE_NAMES) + 2)
    return ToxicityModel(
        lexicon, _fit_logistic_regression(bins[:, :-2], bins[:, -2], bins[:, -1])
    )


def learn_insult_lexicon(
    examples: DataFrame, settings: LexiconSettings
) -> dict[str, float]:
    """Return the words and stems that predict a toxic label, mapped to their precision.

    Counts alone would select every rare word in a heavily duplicated toxic text. Instead, each
    toxic document votes only for its strongest terms, and terms with too few votes are dropped.
    """
    words = array_distinct(split(lower(text_or_empty()), r"[^a-z\p{L}\p{N}]+"))
    mentions = examples.select("doc_id", "label", explode(words).alias("word")).filter(
        "word > ''"
    )
    rank_window = Window.partitionBy("doc_id").orderBy(desc("strength"), "word")
    votes = (
        mentions.filter(col("label") > 0.5)
        .join(_find_predictive_words(mentions, settings.min_precision), "word")
        .withColumn("choice", row_number().over(rank_window))
        .filter(col("choice") <= _VOTES_PER_DOCUMENT)
        .groupBy("term", "precision")
        .agg(count_distinct("doc_id").alias("votes"))
        .filter(col("votes") >= settings.min_documents)
    )
    top_terms = votes.orderBy(desc("votes"), "term").limit(settings.max_terms)
    return {row.term: row.precision for row in top_terms.collect()}


def _find_predictive_words(mentions: DataFrame, min_precision: float) -> DataFrame:
    """Find each `word` significantly associated with toxicity, directly or via its strongest stem."""
    word = col("word")
    toxic_count = col("toxic")
    mention_count = col("seen")
    counts = mentions.groupBy("word").agg(
        F.sum("label").alias("toxic"), F.count("*").alias("seen")
    )
    counts = store(counts, "word-labels")
    totals = counts.agg(
        count_if(mention_count > 1), F.sum(toxic_count), F.sum(mention_count)
    )
    n_recurring, total_toxic, total_mentions = totals.first()
    base_rate = ((total_toxic or 0) + 1) / ((total_mentions or 0) + 2)

    def log_ratio(count: Column, expected_rate: float) -> Column:
        return coalesce(count * log(count / mention_count / expected_rate), lit(0.0))

    stems = [
        when(
            F.length(word) > length, concat(left(word, lit(length)), lit(STEM_WILDCARD))
        )
        for length in _STEM_LENGTHS
    ]
    candidate_terms = counts.withColumn("term", explode(array(word, *stems))).dropna()
    strength = log_ratio(toxic_count, base_rate) + log_ratio(
        mention_count - toxic_count, 1 - base_rate
    )
    # Correct for multiple testing: one of n recurring words reaches a likelihood ratio near n by chance.
    strength_threshold = math.log(n_recurring + 1)
    predictive_terms = (
        candidate_terms.groupBy("term")
        .agg(F.sum(toxic_count).alias("toxic"), F.sum(mention_count).alias("seen"))
        .filter(
            (toxic_count >= max(min_precision, base_rate) * mention_count)
            & (strength > strength_threshold)
        )
        .select(
            "term",
            strength.alias("strength"),
            (toxic_count / (mention_count + 1)).alias("precision"),
        )
    )
    term = col("term")
    ranking_key = struct("strength", ~term.endswith(STEM_WILDCARD), F.length(term))
    best_term = max_by(struct("term", "strength", "precision"), ranking_key).alias(
        "best"
    )
    best_by_word = (
        candidate_terms.join(store(predictive_terms, "terms"), "term")
        .groupBy("word")
        .agg(best_term)
    )
    return store(best_by_word.select("word", "best.*"), "telling-words")


def _extract_features(clauses: Clauses) -> np.ndarray:
    """Build a feature matrix with one row per entry of `_FEATURE_NAMES` and one column per text."""
    n_texts = len(clauses.text_tokens)
    max_scores = np.zeros(n_texts)
    total_scores = np.bincount(clauses.texts, clauses.scores, n_texts)
    np.maximum.at(max_scores, clauses.texts, clauses.scores)
    density = 100 * total_scores / clauses.text_tokens
    return np.array(
        [np.ones(n_texts), max_scores, np.log1p(total_scores), np.log1p(density)]
    )


def _fit_logistic_regression(
    features: np.ndarray, n_toxic: np.ndarray, n_total: np.ndarray
) -> tuple[float, ...]:
    """Fit a binomial logistic regression by clipped Newton steps, regularized towards the prior."""
    coefficients = np.array(_PRIOR)
    for _ in range(_MAX_NEWTON_ITERATIONS):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (n_toxic - n_total * probs) - _PRIOR_WEIGHT * (
            coefficients - _PRIOR
        )
        hessian = features.T * (n_total * probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + _PRIOR_WEIGHT * np.eye(len(_PRIOR)), gradient)
        coefficients += step / max(1.0, np.linalg.norm(step))
    return tuple(coefficients.tolist())


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
