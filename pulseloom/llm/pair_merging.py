"""Byte pair encoding (BPE): merge a piece's lowest-ranked, leftmost pair until no merges remain."""

import heapq
from array import array
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from pulseloom.llm.arrays import RaggedArray, lengths_to_offsets

_MAX_CACHED_PIECES = 2**18
_MAX_SHORT_PIECE_LENGTH = 64

_ID_BYTES = 4
_NO_RANK = 2**31 - 1
_TOMBSTONE = -1


class PairMerger:
    """Applies BPE merges in vocabulary rank order and caches the results for short pieces."""

    def __init__(self, token_ranks: dict[bytes, int]) -> None:
        self._ranks = token_ranks
        self._cache: dict[bytes, bytes] = {}

    def tokens_of(self, pieces: list[bytes]) -> RaggedArray:
        """Return the token ids for each piece. Pieces already in the vocabulary are never split."""
        if len(self._cache) > _MAX_CACHED_PIECES:
            self._cache.clear()
        packed_ids = list(map(self._cache.get, pieces))
        short_pieces = {}
        for index in [index for index, ids in enumerate(packed_ids) if ids is None]:
            piece = pieces[index]
            if piece in self._ranks:
                packed_ids[index] = self._cache[piece] = array(
                    "i", [self._ranks[piece]]
                ).tobytes()
            elif len(piece) > _MAX_SHORT_PIECE_LENGTH:
                packed_ids[index] = self._merge_long(piece)
            else:
                short_pieces[index] = piece
        for (index, piece), ids in zip(
            short_pieces.items(), self._merge_short(list(short_pieces.values()))
        ):
            packed_ids[index] = self._cache[piece] = ids
        offsets = lengths_to_offsets(list(map(len, packed_ids))) // _ID_BYTES
        return RaggedArray(np.frombuffer(b"".join(packed_ids), np.int32), offsets)

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Encode pieces as a vectorized batch, merging at most one pair per piece per iteration."""
        pair_index, pair_ranks = self._pairs
        lengths = np.array(list(map(len, pieces)), np.int64)
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)]
        offsets = lengths_to_offsets(lengths)
        active_indices = np.arange(len(ids))
        while len(lengths):
            active_ids = ids[active_indices]
            active_offsets = lengths_to_offsets(lengths)
            ranks = pair_ranks[
                pair_index.get_indexer(active_ids * _NO_RANK + np.roll(active_ids, -1))
            ]
            ranks[active_offsets[1:] - 1] = _NO_RANK
            left_indices = (
                np.minimum.reduceat(
                    ranks << 32 | np.arange(len(active_ids)), active_offsets[:-1]
                )
                % 2**32
            )
            can_merge = ranks[left_indices] != _NO_RANK
            left_indices = left_indices[can_merge]
            ids[active_indices[left_indices]], ids[active_indices[left_indices + 1]] = (
                ranks[left_indices],
                _TOMBSTONE,
            )
            active_indices = active_indices[
                np.repeat(can_merge, lengths) & (ids[active_indices] != _TOMBSTONE)
            ]
            lengths = lengths[can_merge] - 1
        token_indices = np.flatnonzero(ids != _TOMBSTONE)
        packed_ids = ids[token_indices].astype(np.int32).tobytes()
        token_offsets = np.searchsorted(token_indices, offsets)
        return [
            packed_ids[start:end]
            for start, end in pairwise((token_offsets * _ID_BYTES).tolist())
        ]

    def _merge_long(self, piece: bytes) -> bytes:
        """Encode one piece using a min-heap of pairs, in O(n log n) time instead of O(n^2)."""
        get_rank, length = self._ranks.get, len(piece)
        # The token starting at byte i ends at ends[i]; the token ending at i starts at starts[i].
        ends = list(range(1, length + 1))
        starts = list(range(-1, length))
        heap = [
            (rank, start, start + 1, start + 2)
            for start in range(length - 1)
            if (rank := get_rank(piece[start : start + 2])) is not None
        ]
        heapq.heapify(heap)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start > 0 and (rank := get_rank(piece[starts[start] : end])) is not None:
                heapq.heappush(heap, (rank, starts[start], start, end))
            if (
                end < length
                and (rank := get_rank(piece[start : ends[end]])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, ends[end]))
        ids = [get_rank(piece[start:end]) for start, end in enumerate(ends) if end]
        return array("i", ids).tobytes()

    @cached_property
    def _byte_ids(self) -> np.ndarray:
        return np.array([self._ranks[bytes([byte])] for byte in range(256)])

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """Mergeable token pairs and their ranks. The last rank is a sentinel for unknown pairs."""
        ranks = self._ranks
        merges = {
            ranks[token[:split]] * _NO_RANK + ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        return pd.Index(list(merges), dtype=np.int64), np.array(
            [*merges.values(), _NO_RANK]
        )
