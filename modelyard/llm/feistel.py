"""A keyed permutation of 0 .. size - 1 without a lookup table, using a Feistel network with cycle-walking."""

import hashlib

import numpy as np

from modelyard.functions.draws import splitmix64

ROUNDS = 8


def permute(numbers: np.ndarray, size: int, key: str) -> np.ndarray:
    """Return the permuted value of each number.

    The network's domain is ``size`` rounded up to a power of four. Out-of-range values are permuted again until they
    are in range, which keeps the mapping bijective and takes at most four passes on average (Black and Rogaway, 2002).
    """
    if len(numbers) and not 0 <= numbers.min() <= numbers.max() < size:
        raise ValueError(f"numbers must be from 0 to {size - 1}")
    half_bits = ((size - 1).bit_length() + 1) // 2
    half_mask = np.uint64((1 << half_bits) - 1)
    round_keys = np.frombuffer(
        hashlib.shake_128(key.encode()).digest(8 * ROUNDS), "<u8"
    )

    permuted = numbers.astype(np.uint64)
    pending = np.arange(len(numbers))
    while len(pending):
        left = permuted[pending] >> half_bits
        right = permuted[pending] & half_mask
        for round_key in round_keys:
            left, right = right, left ^ (splitmix64(right + round_key) & half_mask)
        permuted[pending] = (left << half_bits) | right
        pending = pending[permuted[pending] >= size]
    return permuted.astype(np.int64)
