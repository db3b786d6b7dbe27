"""Vectorised text processing on flat NumPy arrays of code points, word hashes or shingle hashes."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Columns = dict[str, np.ndarray]

# Character classes returned by `unicode_classes`. Uncased letters count as lowercase.
LOWER, UPPER, DIGIT, SPACE, OTHER = range(5)

# The code points with Unicode's White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously: row i is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def rows(self) -> list[np.ndarray]:
        return [self.values[start:end] for start, end in pairwise(self.bounds.tolist())]

    def row_sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights` by row, given one weight per value."""
        return np.bincount(self.owners, weights, len(self))

    def counted(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each row's sorted distinct values and their counts within that row."""
        sorted_array = RaggedArray(self.values.copy(), self.bounds)
        for row in sorted_array.rows():
            row.sort()
        starts = np.flatnonzero(changes(sorted_array.values) | changes(self.owners))
        distinct = RaggedArray(
            sorted_array.values[starts], np.searchsorted(starts, self.bounds)
        )
        return distinct, np.diff(starts, append=len(self.values))

    def occurrences(self) -> RaggedArray:
        """Hash each value together with its occurrence index within its row.

        The number of hashes two rows share equals the size of their multiset intersection.
        """
        keys = self.values + mix64(self.owners)
        order = np.argsort(keys, kind="stable")
        run_lengths = np.diff(np.flatnonzero(changes(keys[order])), append=len(order))
        occurrence_indices = np.empty(len(order), np.uint64)
        occurrence_indices[order] = positions_within_rows(run_lengths)
        return RaggedArray(
            mix64(self.values + occurrence_indices * GOLDEN_RATIO_64), self.bounds
        )

    def to_arrow(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.bounds.astype(np.int32), self.values)


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its row, given the row lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def changes(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    bits = values.astype(np.uint64)
    bits ^= bits >> 30
    bits *= _MULTIPLIERS[0]
    bits ^= bits >> 27
    bits *= _MULTIPLIERS[1]
    bits ^= bits >> 31
    return bits


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable `argsort` of uint64 values. Fast when their high bits are distinct."""
    index_bits = len(hashes).bit_length()
    packed_keys = hashes >> index_bits << index_bits | np.arange(
        len(hashes), dtype=np.uint64
    )
    packed_keys.sort()
    order = (packed_keys & (2**index_bits - 1)).view(np.int64)
    reordered = hashes[order]
    if (reordered[1:] < reordered[:-1]).any():
        return order[np.argsort(reordered, kind="stable")]
    return order


def hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of the given integer columns."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes + GOLDEN_RATIO_64 + column.astype(np.uint64))
    return hashes


def take(columns: Columns, mask: np.ndarray) -> Columns:
    """Filter the rows of `columns` by a boolean mask."""
    if mask.all():
        return columns
    indices = np.flatnonzero(mask)
    return {name: values[indices] for name, values in columns.items()}


def hash_spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial rolling hash of each `values[start:end]` using prefix sums."""
    powers, inverses = _power_tables(max(len(values).bit_length(), 20))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.multiply(values, powers[: len(values)], out=sums[1:])
    np.cumsum(sums, out=sums)
    return mix64((sums[ends] - sums[starts]) * inverses[starts] + mix64(ends - starts))


def code_points(texts: Sequence[str]) -> RaggedArray:
    """Convert texts to code points, appending a newline to each so that words never span texts."""
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return RaggedArray(codes, lengths_to_offsets([len(text) + 1 for text in texts]))


def utf8_lengths(codes: np.ndarray) -> np.ndarray:
    return np.uint8(1) + (codes >= 0x80) + (codes >= 0x800) + (codes >= 0x10000)


@cache
def unicode_classes() -> np.ndarray:
    """Classify every code point using Arrow's Unicode tables, which are newer than Python's."""
    codes = np.arange(0x110000, dtype="<u4")
    codes[0xD800:0xE000] = 0xFFFD
    offsets = lengths_to_offsets(utf8_lengths(codes))
    content = codes.tobytes().decode("utf-32-le").encode()
    characters = byte_slices(content, offsets).view(pa.large_string())

    def compute_mask(predicate) -> np.ndarray:
        return predicate(characters).to_numpy(zero_copy_only=False)

    classes = np.full(len(codes), OTHER, np.uint8)
    classes[compute_mask(pc.utf8_is_numeric)] = DIGIT
    classes[compute_mask(pc.utf8_is_alpha)] = LOWER
    classes[compute_mask(pc.utf8_is_upper) & (classes == LOWER)] = UPPER
    classes[_WHITE_SPACE] = SPACE
    return classes


def byte_slices(content: bytes | pa.Buffer, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Return zero-copy slices of `content` between consecutive 64-bit `offsets`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(content)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def word_spans(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of words delimited by ASCII whitespace."""
    return runs((codes != 0x20) & ((codes < 0x09) | (codes > 0x0D)))


def hash_tokens(
    characters: RaggedArray, starts: np.ndarray, ends: np.ndarray
) -> RaggedArray:
    """Hash the given spans of a `code_points` array, returning one row per text."""
    hashes = hash_spans(characters.values, starts, ends)
    return RaggedArray(hashes, np.searchsorted(starts, characters.bounds))


def word_hashes(texts: Sequence[str]) -> RaggedArray:
    characters = code_points(texts)
    return hash_tokens(characters, *word_spans(characters.values))


def hash_ngrams(words: RaggedArray, ngram_size: int) -> RaggedArray:
    """Hash each word n-gram. A non-empty row shorter than `ngram_size` produces one hash."""
    counts = np.maximum(words.lengths - ngram_size + 1, words.lengths > 0)
    starts = np.repeat(words.bounds[:-1], counts) + positions_within_rows(counts)
    ends = starts + np.repeat(np.minimum(words.lengths, ngram_size), counts)
    return RaggedArray(
        hash_spans(words.values, starts, ends), lengths_to_offsets(counts)
    )


def shingles(texts: Sequence[str], ngram_size: int) -> RaggedArray:
    """Hash each text's word n-grams, ignoring case and the type and amount of whitespace."""
    return hash_ngrams(word_hashes([text.lower() for text in texts]), ngram_size)


@lru_cache(maxsize=1)
def _power_tables(exponent_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Precompute the powers of an odd base and of its inverse, modulo 2**64."""
    inverse = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 2**64))
    size = 2**exponent_bits
    return np.cumprod(np.full(size, GOLDEN_RATIO_64)), np.cumprod(
        np.full(size, inverse)
    )
