"""Passage-level similarity between rows of shingles and their corresponding source rows."""

import numpy as np

from pulseloom.llm import arrays
from pulseloom.llm.arrays import RaggedArray

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def find_similar_spans(
    targets: RaggedArray,
    sources: RaggedArray,
    margins: np.ndarray,
    width: int,
    threshold: float,
) -> Spans:
    """Return the row, first and last shingle of each span covered by passages similar to the source.

    A source may begin with a margin of shingles to allow for inserted words. A margin that repeats
    a phrase from the passage misaligns the match, so those rows are also compared without it.
    """
    positions = _match_occurrences(sources, targets)
    spans = _find_covered_spans(targets, positions, width, threshold)

    in_margin = (positions >= 0) & (
        positions < (sources.bounds[:-1] + margins).repeat(targets.lengths)
    )
    recheck = np.unique(targets.owners[in_margin])
    targets = _drop_row_prefixes(targets, recheck, 0)
    sources = _drop_row_prefixes(sources, recheck, margins[recheck])
    rows, first, last = _find_covered_spans(
        targets, _match_occurrences(sources, targets), width, threshold
    )
    return tuple(map(np.concatenate, zip(spans, (recheck[rows], first, last))))


def _find_covered_spans(
    targets: RaggedArray, positions: np.ndarray, width: int, threshold: float
) -> Spans:
    """Find and merge similar passages in `targets`, given their shingles' `positions` in the source.

    Starting at each shared shingle, take the shortest passage of at least `width` shingles that ends
    at a shared shingle, and compare it with the source range spanned by its shared shingles.
    """
    shared = np.flatnonzero(positions >= 0)
    shared_before = arrays.lengths_to_offsets(positions >= 0)
    rows = np.append(targets.owners[shared], -1)
    positions = np.append(positions[shared], 0)

    last = shared_before.take(shared + width - 1, mode="clip")
    first = np.flatnonzero(rows[last] == rows[:-1])
    last = last[first]
    overlap = last - first + 1
    length = shared[last] - shared[first] + 1

    # The endpoints define the source range, unless the source has the shingles in a different order.
    extent = positions[last] - positions[first]
    descents = arrays.lengths_to_offsets(np.diff(positions) < 0)
    is_dense = overlap / length >= threshold
    reordered = np.flatnonzero(is_dense & (descents[first] < descents[last]))
    ranges = np.column_stack([first[reordered], last[reordered] + 1]).ravel()
    extent[reordered] = (
        np.maximum.reduceat(positions, ranges) - np.minimum.reduceat(positions, ranges)
    )[::2]
    union = length + np.where(is_dense, extent + 1 - overlap, 0)
    is_similar = overlap / union >= threshold
    first, last = first[is_similar], last[is_similar]

    is_span_start = first > np.concatenate([[-1], last])[:-1]
    first = first[is_span_start]
    last = last[np.roll(is_span_start, -1)]
    row_offsets = targets.bounds[rows[first]]
    return rows[first], shared[first] - row_offsets, shared[last] - row_offsets


def _match_occurrences(sources: RaggedArray, targets: RaggedArray) -> np.ndarray:
    """Map each target value's nth occurrence to the index of its nth in the same source row, or -1."""
    row_salts = arrays.mix64(np.arange(len(targets)))
    salted = np.concatenate(
        [s.values + row_salts.repeat(s.lengths) for s in (sources, targets)]
    )
    order = arrays.argsort_hashes(salted)
    source_size = len(sources.values)

    # Within a run of equal values, source values come first and each side keeps its original order.
    is_run_start = arrays.changes(salted[order])
    is_target = order >= source_size
    target_starts = np.flatnonzero(arrays.changes(is_target) & ~is_run_start)
    run_bounds = np.append(np.flatnonzero(is_run_start), len(order))
    run_ids = np.cumsum(is_run_start)[target_starts]
    source_starts = run_bounds[run_ids - 1]
    counts = np.minimum(
        target_starts - source_starts, run_bounds[run_ids] - target_starts
    )

    positions = np.full(len(targets.values), -1)
    positions[order[target_starts] - source_size] = order[source_starts]
    repeated = np.flatnonzero(counts > 1)
    match_idx = repeated.repeat(counts[repeated])
    nth = arrays.positions_within_rows(counts[repeated])
    positions[order[target_starts[match_idx] + nth] - source_size] = order[
        source_starts[match_idx] + nth
    ]
    return positions


def _drop_row_prefixes(
    ragged: RaggedArray, rows: np.ndarray, prefix_lengths: np.ndarray | int
) -> RaggedArray:
    """Select `rows` and drop the first `prefix_lengths` values from each."""
    lengths = np.maximum(ragged.lengths[rows] - prefix_lengths, 0)
    indices = (ragged.bounds[rows] + prefix_lengths).repeat(
        lengths
    ) + arrays.positions_within_rows(lengths)
    return RaggedArray(ragged.values[indices], arrays.lengths_to_offsets(lengths))
