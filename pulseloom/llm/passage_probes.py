"""Choose a few probe shingles per remaining passage so that every similar source contains one.

A source shares both endpoints of a passage, so looking up the rarer endpoint finds all sources. In
a large cluster of near duplicates, however, both endpoints are frequent, and a passage remains only
because of its own edits. A source then either shares one of the passage's rarest shingles, or
overlaps so little that it can only meet the threshold by being shorter; the smaller the overlap,
the shorter it must be. Both kinds are rare and are looked up separately.
"""

from typing import NamedTuple

import numpy as np
import pandas as pd

from pulseloom.llm.arrays import RaggedArray, positions_within_rows

# Up to this document frequency, comparing with every candidate is cheaper than pruning.
RARE_SHINGLE_MAX_DOCS = 128

# Minimum number of matching positions before the match rate can mark a pair as unselective.
_SELECTIVE_POSITIONS = 16


class KnownShingles(NamedTuple):
    """Shingles that occur in an earlier document, sorted by `row` and position (`place`).

    The same shingle repeats at every position from `low` to `high`. The shingles from `place` up to
    `cut_until` lie within a span that has already been removed.
    """

    row: np.ndarray
    place: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shingle: np.ndarray
    holders: np.ndarray
    cut_until: np.ndarray


class Probes(NamedTuple):
    """Indices into the known shingles: `own` is the probe for the passages from `first` to `last`.

    The source must also contain `other`, unless it is -1. If `closer_than` is nonzero, the distance
    between the two in the source must be less than that value.
    """

    own: np.ndarray
    other: np.ndarray
    first: np.ndarray
    last: np.ndarray
    is_end: np.ndarray
    closer_than: np.ndarray


def choose_probes(
    known: KnownShingles, min_shingles: int, max_shingles: int, threshold: float
) -> Probes:
    """Choose probes for all remaining passages in the length range with enough known shingles."""
    position = (known.row.astype(np.int64) << 32) + known.place
    first, last = _find_candidate_passages(
        known, position, min_shingles, max_shingles, threshold
    )
    use_last = known.holders[last] * np.bincount(first)[first] < known.holders[first]
    probe = np.where(use_last, last, first)
    other = np.where(use_last, first, last)

    # A repeated-word run has no unique distance to the other endpoint or shift to its source.
    run_prefix_sum = np.concatenate([[0], np.cumsum(known.low < known.high)])
    is_splittable = (run_prefix_sum[last + 1] == run_prefix_sum[first]) & (first < last)
    frequent_idx = np.flatnonzero(
        is_splittable & (known.holders[probe] > RARE_SHINGLE_MAX_DOCS)
    )
    rarest, distance_limit = _select_rarest_shingles(
        known.holders,
        position,
        first[frequent_idx],
        last[frequent_idx],
        min_shingles,
        threshold,
    )
    cost = np.where(rarest >= 0, known.holders[rarest], 0).sum(axis=1)
    is_cheaper = 2 * cost < known.holders[probe[frequent_idx]]
    split_idx = frequent_idx[is_cheaper]
    rarest = rarest[is_cheaper]
    distance_limit = distance_limit[is_cheaper]
    is_unsplit = np.ones(len(first), bool)
    is_unsplit[split_idx] = False

    def build_passage_probes(
        selected: np.ndarray, closer_than: np.ndarray | int
    ) -> tuple:
        return (
            probe[selected],
            other[selected],
            first[selected],
            last[selected],
            True,
            closer_than,
        )

    def build_grouped_probes(
        keys: np.ndarray, selected: np.ndarray, is_endpoint: bool
    ) -> tuple:
        order = np.argsort(keys, kind="stable")
        (keys, group_starts), selected = (
            np.unique(keys[order], return_index=True),
            selected[order],
        )
        ends = known.shingle[last[selected]]
        has_same_end = np.minimum.reduceat(ends, group_starts) == np.maximum.reduceat(
            ends, group_starts
        )
        max_last = np.maximum.reduceat(last[selected], group_starts)
        min_first = np.minimum.reduceat(first[selected], group_starts)
        return (
            keys,
            np.where(has_same_end & is_endpoint, max_last, -1),
            min_first,
            max_last,
            is_endpoint,
            0,
        )

    use_first_idx = np.flatnonzero(is_unsplit & ~use_last)
    parts = [
        build_passage_probes(is_unsplit & use_last, 0),
        build_grouped_probes(first[use_first_idx], use_first_idx, True),
        build_passage_probes(
            split_idx[distance_limit > 0], distance_limit[distance_limit > 0]
        ),
        build_grouped_probes(
            rarest[rarest >= 0], split_idx[np.nonzero(rarest >= 0)[0]], False
        ),
    ]
    return Probes(
        *map(np.concatenate, zip(*(np.broadcast_arrays(*part) for part in parts)))
    )


def find_close_pairs(
    shingles: RaggedArray, probe: np.ndarray, other: np.ndarray, closer_than: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find where a row has a `probe` shingle and its `other` one less than `closer_than` apart.

    Returns the flat index of each match among all shingles, the index of the matching pair, and
    the indices of unselective pairs. A pair is unselective if it matches at most occurrences of
    `probe`, as in repetitive text. Its matches are omitted because they would prune few candidates
    and be duplicated for every such pair.
    """
    codes, distinct = pd.factorize(np.concatenate([probe, other]))
    probe, other = np.split(codes, 2)
    shingle_codes = pd.Index(distinct).get_indexer(shingles.values)
    flat_idx = np.flatnonzero(shingle_codes >= 0)
    flat_idx = flat_idx[np.argsort(shingle_codes[flat_idx], kind="stable")]
    shingle_codes = shingle_codes[flat_idx]

    # Build one sort key with gaps wide enough that no search range crosses rows or shingle codes.
    row_gap = int(closer_than.max()) + 1
    stride = len(shingles.values) + (len(shingles) + 1) * row_gap
    position = flat_idx + shingles.owners[flat_idx] * row_gap
    sort_keys = np.append(shingle_codes * stride + position, np.iinfo(np.int64).max)

    bounds = np.searchsorted(shingle_codes, np.arange(len(distinct) + 1))
    counts = np.diff(bounds)[probe]
    pair_idx = np.arange(len(probe)).repeat(counts)
    entry_idx = bounds[probe].repeat(counts) + positions_within_rows(counts)
    centre = other[pair_idx] * stride + position[entry_idx]
    radius = closer_than[pair_idx]
    is_close = (
        sort_keys[np.searchsorted(sort_keys, centre - radius, side="right")]
        < centre + radius
    )
    match_counts = np.bincount(pair_idx[is_close], minlength=len(probe))
    is_unselective = (match_counts >= _SELECTIVE_POSITIONS) & (
        2 * match_counts > counts
    )
    is_selected = is_close & ~is_unselective[pair_idx]
    return (
        flat_idx[entry_idx[is_selected]],
        pair_idx[is_selected],
        np.flatnonzero(is_unselective),
    )


def _find_candidate_passages(
    known: KnownShingles,
    position: np.ndarray,
    min_shingles: int,
    max_shingles: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last shingle index of each remaining passage that could have a match."""
    min_known = max(int(min_shingles * threshold), 1)
    padded_position = np.append(position, np.full(max_shingles, 2**62))
    is_dense = (
        padded_position[min_known - 1 :][: len(position)] - position < max_shingles
    )
    starts = np.flatnonzero(is_dense & (known.place + max_shingles > known.cut_until))

    counts = np.arange(min_known, max_shingles + 1)
    length = padded_position[starts[:, None] + counts - 1] - position[starts, None] + 1
    is_valid_end = (length >= min_shingles) & (
        np.minimum(counts, min_shingles) / length >= threshold
    )
    is_valid_end &= length > (known.cut_until - known.place)[starts, None]
    start_idx, count_idx = np.nonzero(is_valid_end)
    return starts[start_idx], starts[start_idx] + counts[count_idx] - 1


def _select_rarest_shingles(
    doc_counts: np.ndarray,
    position: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    min_shingles: int,
    threshold: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Select each passage's rarest shingles so that any source at least as long must contain one.

    Only the passage's first `min_shingles - 1` shingles and its last count as shared. Rows are
    padded with -1. Also returns the exclusive upper bound on the endpoint distance at which a
    source with none of these shingles can still be similar, or 0 if no such source can be.
    """
    starts, start_idx = np.unique(first, return_inverse=True)
    prefix_counts = (
        np.searchsorted(position, position[starts] + min_shingles - 1) - starts
    )
    length = position[last] - position[first] + 1
    min_overlap = np.ceil(2 * length * threshold / (1 + threshold) - 1e-9).astype(int)
    probe_counts = prefix_counts[start_idx] + 2 - np.maximum(min_overlap, 2)

    offsets = np.arange(min_shingles - 1)
    costs = doc_counts[np.minimum(starts[:, None] + offsets, len(doc_counts) - 1)]
    costs[offsets >= prefix_counts[:, None]] = np.iinfo(costs.dtype).max
    order = np.argsort(costs, axis=1, kind="stable")[:, : probe_counts.max(initial=0)]
    is_selected = offsets[: order.shape[1]] < probe_counts[:, None]

    # Jaccard similarity is overlap / (length + distance + 1 - overlap); solve for the distance.
    overlap = prefix_counts[start_idx] + 1 - np.maximum(probe_counts, 0)
    distance_limit = np.floor(overlap / threshold + overlap - length + 1e-9).astype(int)
    distance_limit[overlap / length < threshold] = 0
    return np.where(is_selected, first[:, None] + order[start_idx], -1), distance_limit
