"""Internal pattern matching over concatenated texts: a suffix array, and a wavelet tree for range-successor queries.

Both answer queries in vectorized batches and use memory linear in the number of symbols.
"""

import numpy as np

ABSENT = -1
NEVER = np.iinfo(np.uint8).max


class SuffixArray:
    """Suffix array over non-negative ``symbols``, built by prefix doubling. The last symbol must be unique.

    Each doubling step sorts only the suffixes that are still tied. ``slots[start]`` is a suffix's rank, and
    ``parted[rank]`` is the first level at which that suffix differs from its predecessor, where level k compares 2^k
    symbols. This one byte per suffix gives every dyadic block's range and replaces a longest common prefix (LCP) array.
    """

    def __init__(self, symbols: np.ndarray):
        size = len(symbols)
        self.suffixes = np.arange(size, dtype=np.int32)
        self.slots = np.empty(size, np.int32)
        self.parted = np.full(size, NEVER, np.uint8)
        self.n_levels = 0
        tied_ranks, keys = self.suffixes.copy(), symbols
        while len(tied_ranks):
            order = np.argsort(keys)
            self.suffixes[tied_ranks] = starts = self.suffixes[tied_ranks][order]
            is_group_start = np.diff(keys[order], prepend=-1) != 0
            self.parted[tied_ranks[is_group_start]] = np.minimum(
                self.parted[tied_ranks[is_group_start]], self.n_levels
            )
            self.slots[starts] = np.maximum.accumulate(tied_ranks * is_group_start)
            is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
            tied_ranks = tied_ranks[is_tied]
            starts = starts[is_tied]
            keys = (
                self.slots[starts].astype(np.int64) * size
                + self.slots[starts + 2**self.n_levels]
            )
            self.n_levels += 1

    def repeated_slots(self, level: int) -> np.ndarray:
        """Return the ranks of the suffixes whose first 2^level symbols occur more than once."""
        matches_previous = self.parted > level
        return np.flatnonzero(matches_previous | np.append(matches_previous[1:], False))

    def block_ranges(
        self, starts: np.ndarray, level: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the half-open rank range of the suffixes that begin with the 2^level symbols at each start."""
        boundaries = np.append(np.flatnonzero(self.parted <= level), len(self.parted))
        end_indices = boundaries.searchsorted(self.slots[starts], "right")
        return boundaries[end_indices - 1], boundaries[end_indices]

    def periodic_stretches(
        self, anchors: np.ndarray, periods: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end of the maximal span with each period that contains ``[anchor, anchor + period)``."""
        starts = anchors.copy()
        match_ends = anchors.copy()
        for level in reversed(range(self.n_levels - 1 if len(anchors) else 0)):
            prefix_ids = np.cumsum(self.parted <= level, dtype=np.int32)
            step = 2**level
            match_ends += step * (
                prefix_ids[self.slots[match_ends]]
                == prefix_ids[self.slots[match_ends + periods]]
            )
            candidate_starts = np.maximum(starts - step, 0)
            starts -= step * (
                (starts >= step)
                & (
                    prefix_ids[self.slots[candidate_starts]]
                    == prefix_ids[self.slots[candidate_starts + periods]]
                )
            )
        return starts, match_ends + periods


class _RankBitVector:
    """Packed bit vector that supports rank queries by storing the cumulative popcount before each 64-bit word."""

    def __init__(self, bits: np.ndarray):
        padded = np.append(bits, np.zeros(64 - len(bits) % 64, bool))
        self._words = np.packbits(padded, bitorder="little").view("<u8")
        self._ones_before = np.append(
            0, np.cumsum(np.bitwise_count(self._words), dtype=np.int64)
        )
        self._n_zeros = len(bits) - self._ones_before[-1]

    def children(self, ranges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map each range to its zero-bit and one-bit child ranges on the next level."""
        word_indices = ranges >> 6
        low_bit_masks = (np.uint64(1) << (ranges & 63).astype(np.uint64)) - np.uint64(1)
        n_ones = self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & low_bit_masks
        )
        return ranges - n_ones, self._n_zeros + n_ones


class WaveletTree:
    """Wavelet matrix (Claude and Navarro, 2012) over non-negative ``values``, with one bit vector per tree level."""

    def __init__(self, values: np.ndarray):
        self._rows: dict[int, _RankBitVector] = {}
        for shift in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = (values >> shift & 1).astype(bool)
            self._rows[shift] = _RankBitVector(bits)
            values = np.concatenate([values[~bits], values[bits]])

    def successors(self, ranges: np.ndarray, lower_bounds: np.ndarray) -> np.ndarray:
        """Return the smallest value >= each bound in ``values[low:high]``, or ABSENT. ``ranges`` is [lows, highs].

        The main descent follows the bits of the lower bound. A fallback descent tracks the minimum of the most recently
        skipped non-empty right subtree, which is the answer if the main path's range becomes empty.
        """
        path_ranges = ranges * (lower_bounds < 2 ** len(self._rows))
        fallback_ranges = np.zeros_like(ranges)
        fallback_values = np.zeros_like(lower_bounds)
        for shift, bit_vector in self._rows.items():
            zeros, ones = bit_vector.children(fallback_ranges)
            only_ones = zeros[0] == zeros[1]
            fallback_ranges = np.where(only_ones, ones, zeros)
            fallback_values = 2 * fallback_values + only_ones

            zeros, ones = bit_vector.children(path_ranges)
            goes_right = (lower_bounds >> shift & 1).astype(bool)
            skips_right_subtree = ~goes_right & (ones[0] < ones[1])
            fallback_ranges = np.where(skips_right_subtree, ones, fallback_ranges)
            fallback_values = np.where(
                skips_right_subtree, lower_bounds >> shift | 1, fallback_values
            )
            path_ranges = np.where(goes_right, ones, zeros)
        return np.where(
            path_ranges[0] < path_ranges[1],
            lower_bounds,
            np.where(fallback_ranges[0] < fallback_ranges[1], fallback_values, ABSENT),
        )
