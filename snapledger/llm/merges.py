"""Priority-based BPE merging with seeded BPE-dropout (Provilkov, Emelianenko and Voita, 2020).

Two adjacent symbols are a merge candidate if they form a vocabulary piece. Each step merges the
highest-scoring candidate (leftmost on ties) and enqueues the two new adjacent pairs. A candidate
is skipped if the hash of its position key and piece id falls below the dropout threshold.
"""

import heapq
from collections.abc import Mapping, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd

TOMBSTONE = -1

_NO_MERGE = np.iinfo(np.int64).max
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_UINT64_MASK = (1 << 64) - 1
_HASH_BITS = 32
# Runs up to this length are merged in one vectorized batch. A longer run would stall the batch.
_LONGEST_SHARED_RUN = 64


class MergeTable:
    """BPE merge rules for a vocabulary. `len(scores)` is a sentinel id that never merges."""

    def __init__(self, ids: Mapping[str, int], scores: Sequence[float]):
        self.inert = len(scores)
        self._ranks = np.unique(-np.asarray(scores), return_inverse=True)[1]
        self._merges = {
            self._pair(ids[piece[:split]], ids[piece[split:]]): piece_id
            for piece, piece_id in ids.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        }
        self._pairs = pd.Index(np.fromiter(self._merges, np.int64))
        self._results = np.fromiter(self._merges.values(), np.int64)
        bigrams = {
            self._pair(ids[a], ids[b]) for piece in ids for a, b in pairwise(piece)
        }
        self._inside_a_piece = pd.Index(np.fromiter(bigrams, np.int64))

    def merge(self, symbols: np.ndarray, keys: np.ndarray, dropout: float) -> None:
        """Merge character symbols in place, storing each piece at its first character's position.

        `symbols` must end with the `inert` sentinel. `keys` holds one uint64 key per position.
        """
        threshold = int(dropout * 2**_HASH_BITS)
        # No merge crosses a bigram that occurs in no piece, so splitting there gives independent runs.
        is_boundary = (
            self._inside_a_piece.get_indexer(self._pair(symbols[:-1], symbols[1:])) < 0
        )
        ends = np.flatnonzero(is_boundary) + 1
        lengths = np.diff(ends, prepend=0)
        runs = np.column_stack([ends - lengths, ends])
        is_short = (lengths > 1) & (lengths <= _LONGEST_SHARED_RUN)
        self._merge_together(
            symbols, keys, threshold, runs[is_short], np.flatnonzero(~is_boundary)
        )
        for start, end in runs[lengths > _LONGEST_SHARED_RUN]:
            run = slice(start, end)
            symbols[run] = self._merge_alone(
                symbols[run].tolist(), keys[run].tolist(), threshold
            )

    def _merge_together(self, symbols, keys, threshold: int, runs, changed) -> None:
        """Merge short runs as a batch, applying each run's best remaining merge per iteration."""
        priorities = np.full(len(symbols), _NO_MERGE)
        merged_ids = np.empty_like(symbols)
        next_pos, prev_pos = (
            np.roll(np.arange(len(symbols)), shift) for shift in (-1, 1)
        )
        while len(runs):
            rule_idx = self._pairs.get_indexer(
                self._pair(symbols[changed], symbols[next_pos[changed]])
            )
            merged_ids[changed] = piece_ids = self._results[rule_idx]
            can_merge = (rule_idx >= 0) & (
                keyed_hash(keys[changed], piece_ids.view(np.uint64)) >= threshold
            )
            priority = self._ranks[piece_ids] << _POSITION_BITS | changed
            priorities[changed] = np.where(can_merge, priority, _NO_MERGE)

            best = np.minimum.reduceat(priorities, runs.ravel())[::2]
            active = np.flatnonzero(best != _NO_MERGE)
            runs = runs.take(active, axis=0)
            left = best[active] & _POSITION_MASK
            right = next_pos[left]
            symbols[left], symbols[right], priorities[right] = (
                merged_ids[left],
                TOMBSTONE,
                _NO_MERGE,
            )
            next_pos[left] = successors = next_pos[right]
            prev_pos[successors] = left
            changed = np.concatenate([prev_pos[left], left])

    def _merge_alone(
        self, symbols: list[int], keys: list[int], threshold: int
    ) -> list[int]:
        """Merge one long run using a heap. The result is the same as with batched merging."""
        symbols.append(self.inert)
        next_pos = [*range(1, len(symbols)), 0]
        prev_pos = list(range(-1, len(symbols) - 1))
        heap = []

        def lookup_merge(left: int) -> int | None:
            return self._merges.get(self._pair(symbols[left], symbols[next_pos[left]]))

        def push_candidate(left: int) -> None:
            piece_id = lookup_merge(left)
            if piece_id is not None and keyed_hash(keys[left], piece_id) >= threshold:
                heapq.heappush(heap, (self._ranks.item(piece_id), left, piece_id))

        for pos in range(len(keys)):
            push_candidate(pos)
        while heap:
            _, left, piece_id = heapq.heappop(heap)
            if lookup_merge(left) == piece_id:
                right = next_pos[left]
                symbols[left], symbols[right] = piece_id, TOMBSTONE
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return symbols[:-1]

    def _pair(self, left, right):
        return left * (self.inert + 1) + right


def keyed_hash(key, piece_id):
    """Return a 32-bit hash of a position key and a piece id. Accepts ints or unsigned arrays."""
    mixed = (
        key ^ (piece_id * 0x9E3779B97F4A7C15 & _UINT64_MASK)
    ) * 0xBF58476D1CE4E5B9 & _UINT64_MASK
    return mixed >> (64 - _HASH_BITS)
