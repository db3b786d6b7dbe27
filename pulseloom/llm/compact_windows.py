"""Compact windows (Peng, Wang and Deng, 2023): group all passages of a text by their min-hash.

The Cartesian tree of a hash sequence has the minimum at its root, with subtrees built recursively
from the values to its left and right. Every passage that contains a node and lies within its
subtree has that node as its min-hash, so the subtree represents all such passages. Subtrees shorter
than the minimum passage length are pruned, which leaves about two nodes per passage length.
"""

from typing import NamedTuple

import numpy as np

from pulseloom.llm.arrays import RaggedArray, positions_within_rows

# An odd multiplier and its inverse modulo 2**32, used to permute positions and restore them.
_PERMUTATION_MULTIPLIER = np.uint32(0x9E3779B1)
_INVERSE_MULTIPLIER = np.uint32(pow(int(_PERMUTATION_MULTIPLIER), -1, 2**32))


class Windows(NamedTuple):
    """Cartesian tree nodes: `anchor` is the position of the min-hash in `[start, end)` of `row`."""

    row: np.ndarray
    start: np.ndarray
    anchor: np.ndarray
    end: np.ndarray


def compact_windows(hashes: RaggedArray, min_width: int) -> Windows:
    """Return each row's Cartesian tree nodes whose subtrees span at least `min_width` positions.

    The trees for all rows are built together, one level at a time.
    """
    # The low 32 bits of a priority encode its position. Positions are permuted so that tied hashes
    # in repetitive text split their range evenly instead of producing a tree of linear depth.
    permuted_positions = (
        positions_within_rows(hashes.lengths).astype(np.uint32)
        * _PERMUTATION_MULTIPLIER
    )
    priorities = np.append(hashes.values >> 32 << 32 | permuted_positions, np.uint64(0))

    # Each subtree is three offsets into the flat values: (text start, subtree start, subtree end).
    subtrees = np.column_stack(
        [hashes.bounds[:-1], hashes.bounds[:-1], hashes.bounds[1:]]
    )
    nodes = [subtrees[:0]]
    anchors = [hashes.bounds[:0]]
    while len(
        subtrees := subtrees.compress(
            subtrees[:, 2] - subtrees[:, 1] >= min_width, axis=0
        )
    ):
        min_priorities = np.minimum.reduceat(priorities, subtrees[:, 1:].ravel())[::2]
        roots = subtrees[:, 0] + min_priorities.astype(np.uint32) * _INVERSE_MULTIPLIER
        nodes.append(subtrees)
        anchors.append(roots)
        subtrees = subtrees.repeat(2, axis=0)
        subtrees[::2, 2], subtrees[1::2, 1] = roots, roots + 1

    offsets, starts, ends = np.concatenate(nodes).T
    row_indices = np.searchsorted(hashes.bounds, offsets, side="right") - 1
    return Windows(
        row_indices, starts - offsets, np.concatenate(anchors) - offsets, ends - offsets
    )
