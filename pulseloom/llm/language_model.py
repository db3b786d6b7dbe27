"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Each word is masked in turn and predicted from its left and right context. The document score is
the sum of the log-probabilities. Text is tokenized on ASCII whitespace without normalization.

Both the vocabulary and the network are fitted on every word of the corpus. Training runs in rounds
over disjoint subsets of the documents: each partition trains a local copy of the weights, and the
copies are averaged. A failed task only recomputes its own partition for one round.

Only the counts of the most frequent words are broadcast. The remaining counts are joined from a
table, so every word is scored using its actual count.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    desc,
    exp,
    floor,
    inline,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    xxhash64,
)

from pulseloom.llm import window_network as network
from pulseloom.llm.arrays import RaggedArray, lengths_to_offsets, word_hashes
from pulseloom.llm.corpus import store, no_broadcast
from pulseloom.llm.tasks import (
    Arrays,
    Batches,
    map_texts,
    prepare_workers,
    sum_over_partitions,
    sanitized_text,
    iter_text_chunks,
)
from pulseloom.storage import create_scratch_folder, write_table

# ID 0 represents all out-of-vocabulary (OOV) words; other IDs are assigned by frequency rank.
_OOV_ID = 0
_BOUNDARY_INPUT_ID = network.NUM_INPUTS - 1
_FREQUENT_WORD_OUTPUTS = network.NUM_OUTPUTS * 3 // 4

_SEGMENT_WORDS = 32
_SEGMENTS_PER_STEP = 96

_WORD_COUNT_SCHEMA = "word bigint, seen bigint"
# Logarithms are summed in fixed point with this unit, so the result is independent of row order.
_LOG_UNIT = 2.0**-30


@dataclass(frozen=True)
class TrainingSettings:
    """Training hyperparameters.

    Attributes:
        vocabulary_size: number of most frequent words in the network's vocabulary. Bounds the
            broadcast size, at 16 bytes per word.
        rounds: number of times the partitions' weights are averaged per epoch.
    """

    vocabulary_size: int = 2**17
    epochs: int = 1
    rounds: int = 3
    learning_rate: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class WordCounts:
    """Vocabulary `hashes` and `counts` in descending frequency order, plus totals for OOV words.

    The top few hundred words each have their own output class. Rarer words share a class with
    words of similar frequency and split its probability in proportion to their counts. OOV words
    share one class in the same way, with a pseudocount of one for unseen words. Their counts are
    in the Parquet table at `path`; without a path, each is treated as occurring once.
    """

    hashes: np.ndarray
    counts: np.ndarray
    rare_words: int
    rare_count: int
    path: str | None = None

    def numbers(self, texts: Sequence[str]) -> RaggedArray:
        """Encode each text as a sequence of word IDs."""
        return self.numbers_of(word_hashes(texts))

    def numbers_of(self, words: RaggedArray) -> RaggedArray:
        return RaggedArray(
            self._index.get_indexer(words.values.view(np.int64)) + 1, words.bounds
        )

    @cached_property
    def outputs(self) -> np.ndarray:
        """The network's output class for each word ID."""
        word_ids = np.arange(len(self.counts) + 1)
        n_bins = network.NUM_OUTPUTS - _FREQUENT_WORD_OUTPUTS
        upper_bound = max(len(word_ids), network.NUM_OUTPUTS)
        bin_starts = np.geomspace(
            _FREQUENT_WORD_OUTPUTS, upper_bound, n_bins, endpoint=False
        )
        binned = _FREQUENT_WORD_OUTPUTS + np.searchsorted(
            bin_starts[1:], word_ids, side="right"
        )
        return np.where(word_ids < _FREQUENT_WORD_OUTPUTS, word_ids, binned).astype(
            np.int16
        )

    @cached_property
    def output_shares(self) -> np.ndarray:
        return np.bincount(self.outputs, self._shares, network.NUM_OUTPUTS)

    @cached_property
    def log_shares_of_output(self) -> np.ndarray:
        """The log-probability of each word ID, conditional on its output class.

        The OOV entry assumes a word count of one.
        """
        probabilities = self._shares / self.output_shares[self.outputs]
        probabilities[_OOV_ID] /= self.rare_count + 1
        return np.log(probabilities)

    @cached_property
    def _shares(self) -> np.ndarray:
        counts = np.concatenate([[self.rare_count + 1], self.counts])
        return counts / counts.sum()

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.hashes)


@dataclass(frozen=True)
class MaskedModel:
    """A trained masked language model, consisting of a vocabulary and network weights."""

    vocabulary: WordCounts
    weights: np.ndarray

    def word_scores(self, texts: Sequence[str]) -> RaggedArray:
        """Return the natural log-probability of each word given its context.

        Does not read the counts table. OOV words are treated as occurring once, and `score`
        corrects for this by adding their log-counts.
        """
        return self._scores(self.vocabulary.numbers(texts))

    def _scores(self, word_ids: RaggedArray) -> RaggedArray:
        inputs, targets = _build_segments(word_ids, self.vocabulary)
        model = network.WindowNetwork(self.weights)
        scores = np.zeros(targets.shape)
        for minibatch in _iter_minibatches(np.arange(len(targets))):
            scores[minibatch] = model.log_probabilities(
                inputs[minibatch], targets[minibatch]
            )
        in_class_log_probs = self.vocabulary.log_shares_of_output[word_ids.values]
        return RaggedArray(
            scores[targets != network.NO_OUTPUT] + in_class_log_probs, word_ids.bounds
        )

    def score(
        self, docs: DataFrame, keep: Sequence[Column | str] = ("doc_id",)
    ) -> DataFrame:
        """Return the `keep` columns plus `n_words`, `pseudo_log_likelihood`, `pseudo_perplexity`.

        Perplexity is per word, and lower for more typical text. Null texts and texts without words
        have a log-likelihood of 0 and a null perplexity. Long texts are not truncated. Each input
        row, including duplicates, produces one output row, so empty input gives empty output.
        Other columns are not read.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)

        def score_texts(texts: list[str]) -> Arrays:
            words = word_hashes(texts)
            word_ids = broadcast_model.value.vocabulary.numbers_of(words)
            scores = broadcast_model.value._scores(word_ids)
            is_oov = word_ids.values == _OOV_ID
            offsets = lengths_to_offsets(is_oov)[words.bounds]
            oov_words, oov_counts = RaggedArray(
                words.values[is_oov].view(np.int64), offsets
            ).counted()
            oov_columns = (
                oov_words.to_arrow(),
                RaggedArray(oov_counts, oov_words.bounds).to_arrow(),
            )
            return scores.lengths, scores.row_sums(scores.values), *oov_columns

        schema = "n_words bigint, pseudo_log_likelihood double, _rare array<long>, _uses array<int>"
        scored = map_texts(docs, score_texts, schema, keep)
        if (
            self.vocabulary.path
            and self.vocabulary.rare_count > self.vocabulary.rare_words
        ):
            scored = _with_rare_counts(scored, self.vocabulary.path)
        scored = scored.drop("_rare", "_uses")
        mean_log_likelihood = try_divide("pseudo_log_likelihood", "n_words")
        return scored.withColumn("pseudo_perplexity", exp(-mean_log_likelihood))


def train_masked_model(
    docs: DataFrame,
    settings: TrainingSettings = TrainingSettings(),
    counts_path: str | None = None,
) -> MaskedModel:
    """Train on all words of `docs`. Deterministic given the same settings and partitioning.

    The model references a word counts table. The table only lasts until the application ends,
    unless `counts_path` specifies a new directory to persist it in.
    """
    vocabulary = count_words(docs, settings.vocabulary_size, counts_path)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)
    weights = network.initial_weights(vocabulary.output_shares, settings.seed)
    for epoch in range(settings.epochs):
        assigned_round = pmod(
            xxhash64(lit(settings.seed + epoch), "doc_id"), lit(settings.rounds)
        )
        for round_index in range(settings.rounds):
            texts = docs.where(assigned_round == round_index).select(sanitized_text())
            # Adagrad state resets each round, so the learning rate must decay across rounds.
            learning_rate = (
                settings.learning_rate
                / (1 + epoch * settings.rounds + round_index) ** 0.5
            )
            weights = _train_round(
                texts, broadcast_vocabulary, weights, learning_rate, settings.seed
            )
    broadcast_vocabulary.destroy()
    return MaskedModel(vocabulary, weights)


def count_words(
    docs: DataFrame, vocabulary_size: int, path: str | None = None
) -> WordCounts:
    """Write all word counts to a table and collect the top words, breaking ties by lowest hash."""

    def count_batch_words(batches: Batches) -> Batches:
        for batch in batches:
            chunks = [
                word_hashes(chunk["text"].to_pylist())
                for chunk in iter_text_chunks([batch])
            ]
            hashes = np.concatenate([words.values.view(np.int64) for words in chunks])
            yield pa.record_batch(
                list(np.unique_counts(hashes)), names=["word", "seen"]
            )

    prepare_workers(docs.sparkSession)
    partial_counts = docs.select(sanitized_text()).mapInArrow(
        count_batch_words, _WORD_COUNT_SCHEMA
    )
    path = path or f"{create_scratch_folder(docs.sparkSession, 'vocabulary')}/rows"
    counts = write_table(
        partial_counts.groupBy("word").agg(F.sum("seen").alias("seen")), path
    )
    n_distinct, total_count = counts.agg(
        count("*"), coalesce(F.sum("seen"), lit(0))
    ).first()
    top_words = _collect_top_words(counts, vocabulary_size)
    hashes = top_words["word"].to_numpy()
    top_counts = top_words["seen"].to_numpy()
    return WordCounts(
        hashes,
        top_counts,
        n_distinct - len(hashes),
        total_count - int(top_counts.sum()),
        path,
    )


def _with_rare_counts(scored: DataFrame, path: str) -> DataFrame:
    """Add the log-counts of each row's `_rare` words to its log-likelihood, weighted by `_uses`."""
    indexed = store(scored.withColumn("_row", monotonically_increasing_id()), "scores")
    # Skip words that occur once, since log(1) = 0.
    counts = (
        scored.sparkSession.read.schema(_WORD_COUNT_SCHEMA)
        .parquet(path)
        .where(col("seen") > 1)
    )
    scaled_log_count = rint(log("seen") / _LOG_UNIT).cast("long")
    corrections = (
        indexed.select("_row", inline(arrays_zip("_rare", "_uses")))
        .join(no_broadcast(counts), col("_rare") == col("word"))
        .groupBy("_row")
        .agg((F.sum(col("_uses") * scaled_log_count) * _LOG_UNIT).alias("_gain"))
    )
    log_likelihood = col("pseudo_log_likelihood") + coalesce("_gain", lit(0.0))
    joined = indexed.join(no_broadcast(corrections), "_row", "left")
    return joined.withColumn("pseudo_log_likelihood", log_likelihood).drop(
        "_row", "_gain"
    )


def _collect_top_words(counts: DataFrame, limit: int) -> pa.Table:
    """Collect the top words, pre-filtering by count so partitions don't each send `limit` rows."""
    magnitude = floor(log2("seen"))
    min_magnitude, n_candidates = 0, 0
    for min_magnitude, n_words in sorted(
        counts.groupBy(magnitude).count().collect(), reverse=True
    ):
        n_candidates += n_words
        if n_candidates >= limit:
            break
    return (
        counts.where(magnitude >= min_magnitude)
        .orderBy(desc("seen"), "word")
        .limit(limit)
        .toArrow()
    )


def _train_round(
    texts: DataFrame,
    vocabulary: Broadcast,
    weights: np.ndarray,
    learning_rate: float,
    seed: int,
) -> np.ndarray:
    """Train on each partition and average the resulting weights, weighted by word count."""

    def train_partition(batches: Batches) -> np.ndarray:
        model = network.WindowNetwork(weights)
        rng = np.random.default_rng(seed)
        n_words = 0
        for chunk in iter_text_chunks(batches):
            word_ids = vocabulary.value.numbers(chunk["text"].to_pylist())
            inputs, targets = _build_segments(word_ids, vocabulary.value)
            for minibatch in _iter_minibatches(rng.permutation(len(targets))):
                model.learn(inputs[minibatch], targets[minibatch], learning_rate)
            n_words += len(word_ids.values)
        return np.append(model.weights, 1.0) * n_words

    sums = sum_over_partitions(texts, train_partition, network.NUM_WEIGHTS + 1)
    return (sums[:-1] / sums[-1]).astype(weights.dtype) if sums[-1] else weights


def _build_segments(
    word_ids: RaggedArray, vocabulary: WordCounts
) -> tuple[np.ndarray, np.ndarray]:
    """Pack texts into input and target segments, padded so no context window spans two texts."""
    positions = (
        np.arange(len(word_ids.values)) + network.CONTEXT_RADIUS * word_ids.owners
    )
    n_segments = (
        len(positions) + network.CONTEXT_RADIUS * len(word_ids)
    ) // _SEGMENT_WORDS + 1
    targets = np.full(n_segments * _SEGMENT_WORDS, network.NO_OUTPUT, np.int16)
    targets[positions] = vocabulary.outputs[word_ids.values]
    inputs = np.full(
        len(targets) + 2 * network.CONTEXT_RADIUS, _BOUNDARY_INPUT_ID, np.int32
    )
    inputs[positions + network.CONTEXT_RADIUS] = np.where(
        word_ids.values < _BOUNDARY_INPUT_ID, word_ids.values, _OOV_ID
    )
    windows = np.lib.stride_tricks.sliding_window_view(
        inputs, _SEGMENT_WORDS + 2 * network.CONTEXT_RADIUS
    )
    return windows[::_SEGMENT_WORDS], targets.reshape(n_segments, _SEGMENT_WORDS)


def _iter_minibatches(segment_indices: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(segment_indices), _SEGMENTS_PER_STEP):
        yield segment_indices[start : start + _SEGMENTS_PER_STEP]
