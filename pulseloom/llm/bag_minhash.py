"""BagMinHash (Ertl, 2018): signatures for estimating the weighted Jaccard similarity of multisets.

Each unit of an element's weight drives a rate-1 Poisson process whose points are assigned to random
signature components, and each component keeps its earliest point. Two bags share the processes for
their common weight, so the probability that a component matches equals their weighted Jaccard
similarity.

Units are grouped into a hierarchy of ranges: (0, 1], (1, 2], (2, 4], (4, 8] and so on. Each range
runs one process with a rate equal to its width. A point is assigned to a unit by unbiased binary
splits and accepted if that unit is within the element's weight, so the number of processes is
logarithmic in the weight. A process stops once it passes the latest point in its bag's signature.
"""

from typing import NamedTuple

import numpy as np

from pulseloom.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    lengths_to_offsets,
    mix64,
    positions_within_rows,
)

# Number of points each bag samples in one pass, per signature component.
_POINTS_PER_PASS = 2


class _PoissonProcesses(NamedTuple):
    """The weight range and current state of each active Poisson process."""

    bag: np.ndarray
    width: np.ndarray
    units_held: np.ndarray
    points_per_pass: np.ndarray
    counter: np.ndarray
    time: np.ndarray


def bag_minhash(
    elements: RaggedArray, weights: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Compute a signature of `size` 64-bit values for each bag. Empty bags get all zeros.

    Args:
        elements: the distinct 64-bit hashes of each bag.
        weights: an integer from 1 to 2**32 for each element.
    """
    min_times = np.full((len(elements), size), np.inf)
    signatures = np.zeros(min_times.shape, np.uint64)
    processes = _init_processes(elements, weights, size, seed)
    while len(processes.bag):
        processes = _advance_processes(processes, min_times, signatures)
        active_indices = np.flatnonzero(
            processes.time < min_times.max(axis=1)[processes.bag]
        )
        processes = _PoissonProcesses(*(column[active_indices] for column in processes))
    return signatures


def _init_processes(
    elements: RaggedArray, weights: np.ndarray, size: int, seed: int
) -> _PoissonProcesses:
    n_ranges = np.frexp(weights - 1)[1] + 1
    element_ids = np.repeat(np.arange(len(weights)), n_ranges)
    level = positions_within_rows(n_ranges)
    lower_bound = (1 << level) >> 1
    width = np.maximum(lower_bound, 1)
    bag = elements.owners[element_ids]
    n_points = np.ceil(
        _POINTS_PER_PASS * size * width / elements.row_sums(weights)[bag]
    )
    counter = mix64(
        mix64(elements.values)[element_ids] + (level + (seed << 8)).view(np.uint64)
    )
    remaining_weight = weights[element_ids] - lower_bound
    return _PoissonProcesses(
        bag,
        width,
        remaining_weight,
        n_points.astype(np.int64),
        counter,
        np.zeros(len(bag)),
    )


def _advance_processes(
    processes: _PoissonProcesses, min_times: np.ndarray, signatures: np.ndarray
) -> _PoissonProcesses:
    """Sample the next points of each process and update the per-component minima in place."""
    counts = processes.points_per_pass
    size = min_times.shape[1]
    process_ids = np.repeat(np.arange(len(counts)), counts)
    offsets = lengths_to_offsets(counts)
    points = mix64(
        processes.counter[process_ids]
        + positions_within_rows(counts).view(np.uint64) * GOLDEN_RATIO_64
    )

    uniform = ((points >> 12).view(np.int64) + 0.5) * 2.0**-52
    elapsed = np.concatenate(
        [[0], np.cumsum(-np.log(uniform) / processes.width[process_ids])]
    )
    times = elapsed[1:] + (processes.time - elapsed[offsets[:-1]])[process_ids]

    random_bits = (mix64(points) >> 1).view(np.int64)
    is_accepted = (
        random_bits & (processes.width - 1)[process_ids]
        < processes.units_held[process_ids]
    )
    slots = (processes.bag * size)[process_ids] + ((random_bits >> 32) * size >> 31)
    candidates = np.flatnonzero(is_accepted & (times < min_times.take(slots)))
    np.minimum.at(min_times.ravel(), slots[candidates], times[candidates])
    min_indices = candidates[min_times.take(slots[candidates]) == times[candidates]]
    signatures.ravel()[slots[min_indices]] = points[min_indices]

    counter = processes.counter + counts.view(np.uint64) * GOLDEN_RATIO_64
    return processes._replace(counter=counter, time=times[offsets[1:] - 1])
