"""Language- and topic-independent statistics of a text's surface form."""

from collections.abc import Sequence
from functools import cache

import numpy as np

from pulseloom.llm import arrays

STATISTICS = (
    "log_words",
    "log_word_length",
    "log_line_words",
    "capital_share",
    "digit_share",
    "sentence_mark_share",
    "symbol_share",
    "short_word_share",
    "top_word_share",
    "repeated_word_share",
    "stutter_share",
    "repeated_trigram_share",
)

_SENTENCE_MARK = arrays.OTHER + 1
_LINE_FEED = arrays.OTHER + 2
_NUM_CHAR_CLASSES = _LINE_FEED + 1
_SHORT_WORD_LENGTH = 3


def compute_text_statistics(texts: Sequence[str]) -> np.ndarray:
    """Return one row of `STATISTICS` per text, with all zeros for a text without words.

    Ratios are square-root transformed to spread out the small values, where texts differ most.
    """
    characters = arrays.code_points(texts)
    flat_indices = (
        characters.owners * _NUM_CHAR_CLASSES
        + _build_char_class_table().take(characters.values)
    )
    class_counts = np.bincount(
        flat_indices, minlength=len(texts) * _NUM_CHAR_CLASSES
    ).reshape(-1, _NUM_CHAR_CLASSES)

    starts, ends = arrays.word_spans(characters.values)
    words = arrays.hash_tokens(characters, starts, ends)
    n_words = words.lengths
    word_chars = words.row_sums(ends - starts)
    distinct_words, word_counts = words.counted()
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, distinct_words.owners, word_counts - 1)
    is_consecutive_repeat = ~(
        arrays.changes(words.values) | arrays.changes(words.owners)
    )
    trigrams = arrays.hash_ngrams(words, 3)

    char_features = class_counts[
        :, [arrays.UPPER, arrays.DIGIT, _SENTENCE_MARK, arrays.OTHER]
    ].T
    word_features = [
        words.row_sums(ends - starts <= _SHORT_WORD_LENGTH),
        max_repeats,
        n_words - distinct_words.lengths,
        words.row_sums(is_consecutive_repeat),
        trigrams.lengths - trigrams.counted()[0].lengths,
    ]
    length_features = [
        n_words,
        word_chars / np.maximum(n_words, 1),
        n_words / class_counts[:, _LINE_FEED],
    ]
    return np.vstack(
        [
            np.log1p(length_features),
            np.sqrt(char_features / np.maximum(word_chars, 1)),
            np.sqrt(word_features / np.maximum(n_words, 1)),
        ]
    ).T


@cache
def _build_char_class_table() -> np.ndarray:
    classes = arrays.unicode_classes().copy()
    classes[[ord(mark) for mark in ".,;:?'\"()-"]] = _SENTENCE_MARK
    classes[ord("\n")] = _LINE_FEED
    return classes
