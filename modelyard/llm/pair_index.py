"""Vectorized BPE merging over many words, using an inverted index from each symbol pair to its positions."""

import heapq
from collections.abc import Sequence

import numpy as np

NO_RANK = -1
DELETED = -1
SLOT_BITS = 20
# The Fibonacci hashing multiplier: 2**64 divided by the golden ratio.
FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Merges:
    """BPE merge rules as ``(left, right, merged)`` token ids in rank order. All ids are below the word separator ``border``."""

    def __init__(self, rules: Sequence[tuple[int, int, int]], border: int):
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        self.border = border
        left, right, merged = self.rules.T
        ranks = np.arange(len(self.rules))
        creation_rank = np.full(border, NO_RANK)
        np.maximum.at(creation_rank, merged, ranks)
        if (np.maximum(creation_rank[left], creation_rank[right]) >= ranks).any():
            raise ValueError(
                "a merge uses a token that a later merge makes, so ranks cannot be applied in order"
            )

        # The last key is a sentinel for NO_RANK and is greater than every pair key.
        self._keys = np.append(left * (border + 1) + right, (border + 1) ** 2)
        self._key_order = np.argsort(self._keys)
        self._sorted_keys = self._keys[self._key_order]
        self._rank_in_slot = np.full(2**SLOT_BITS, NO_RANK, np.int32)
        slots, lowest_ranks = np.unique(
            _hash_to_slots(self._keys[:-1]), return_index=True
        )
        self._rank_in_slot[slots] = lowest_ranks

    def find(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and ranks of the mergeable pairs. Rare hash collisions fall back to binary search."""
        keys = left.astype(np.int64) * (self.border + 1) + right
        ranks = self._rank_in_slot.take(_hash_to_slots(keys))
        candidates = np.flatnonzero(ranks != NO_RANK)
        keys = keys.take(candidates)
        ranks = ranks.take(candidates)
        collisions = np.flatnonzero(self._keys.take(ranks) != keys)
        if not len(collisions):
            return candidates, ranks
        ranks[collisions] = self._key_order.take(
            self._sorted_keys.searchsorted(keys.take(collisions))
        )
        is_match = self._keys.take(ranks) == keys
        return candidates[is_match], ranks[is_match]


def _hash_to_slots(keys: np.ndarray) -> np.ndarray:
    return (keys.view(np.uint64) * FIBONACCI_HASH_MULTIPLIER >> 64 - SLOT_BITS).view(
        np.int64
    )


class PairIndex:
    """Words stored as one doubly linked list of symbols, with the positions of mergeable pairs indexed by rank.

    A merge only creates pairs of higher rank, so each active rank is processed once, in ascending order, at all of its
    positions together. Only the pairs adjacent to those positions are reindexed. Entries invalidated by a merge stay
    in the index and are skipped when their rank is processed (lazy deletion).
    """

    POSITIONS_PER_STEP = 2**18

    def __init__(self, symbols: np.ndarray, merges: Merges):
        """``symbols`` must have ``merges.border`` at both ends and between words. It is modified in place."""
        self._symbols, self._merges = symbols, merges
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        for start in range(0, len(symbols) - 1, self.POSITIONS_PER_STEP):
            self._list(
                np.arange(
                    start,
                    min(start + self.POSITIONS_PER_STEP, len(symbols) - 1),
                    dtype=np.int32,
                )
            )

    def merge_all(self) -> np.ndarray:
        """Merge until no mergeable pairs remain, and return the resulting symbols, including word separators."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            self._merge(
                np.concatenate(self._positions.pop(rank)),
                *self._merges.rules[rank].tolist()
            )
        return self._symbols[self._symbols != DELETED]

    def _list(self, positions: np.ndarray) -> None:
        """Index the mergeable pairs that start at the given positions."""
        match_indices, ranks = self._merges.find(
            self._symbols.take(positions),
            self._symbols.take(self._next.take(positions)),
        )
        if not len(ranks):
            return
        order = np.argsort(
            ranks.astype(np.min_scalar_type(len(self._merges.rules))), kind="stable"
        )
        positions = positions.take(match_indices.take(order))
        ranks = ranks.take(order)
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist()]
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]
        ):
            if rank not in self._positions:
                heapq.heappush(self._active_ranks, rank)
            self._positions.setdefault(rank, []).append(positions[start:stop])

    def _merge(self, positions: np.ndarray, left: int, right: int, merged: int) -> None:
        symbols = self._symbols
        positions = positions.compress(symbols.take(positions) == left)
        positions = positions.compress(
            symbols.take(self._next.take(positions)) == right
        )
        if not len(positions):
            return
        if left == right:
            positions = self._without_overlaps(np.sort(positions))
        right_positions = self._next.take(positions)
        next_positions = self._next.take(right_positions)
        self._next.put(positions, next_positions)
        self._previous.put(next_positions, positions)
        # Temporarily mark both symbols as deleted to detect adjacent merges and avoid indexing the same pair twice.
        symbols.put(np.concatenate([positions, right_positions]), DELETED)
        prev_positions = self._previous.take(positions)
        prev_positions = prev_positions[symbols.take(prev_positions) != DELETED]
        symbols.put(positions, merged)
        self._list(np.concatenate([prev_positions, positions]))

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Remove overlaps in runs such as ``a a a a a`` by keeping every other pair, starting with the leftmost."""
        indices = np.arange(len(positions))
        overlaps_previous = np.append(
            False, self._next[positions[:-1]] == positions[1:]
        )
        run_starts = np.maximum.accumulate(np.where(overlaps_previous, 0, indices))
        return positions[(indices - run_starts) % 2 == 0]
