"""Deterministic pseudorandom values derived from a seed and a row key.

Unlike ``rand`` and ``randomSplit``, they are independent of partitioning, row order and task retries, and any
system with MD5 can reproduce them. Use a separate seed for each purpose, or two samples will select the same rows.
"""

import hashlib

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, conv, lit, md5, substring

HASH_RANGE = 2**32


def hash_integer(seed: str | int, *keys: Column) -> Column:
    """Return an integer in [0, 2^32) from the first eight hex digits of ``MD5("seed:key:...")``."""
    hash_input = concat_ws(":", lit(str(seed)), *[key.cast("string") for key in keys])
    return conv(substring(md5(hash_input), 1, 8), 16, 10).cast("bigint")


def hash_uniform(seed: str | int, *keys: Column) -> Column:
    """Hash the seed and keys to a uniform value in [0, 1)."""
    return hash_integer(seed, *keys) / float(HASH_RANGE)


def hash_uniform_scalar(seed: str | int, key: str | int) -> float:
    """Compute ``hash_uniform`` for a single key in pure Python."""
    digest = hashlib.md5(f"{seed}:{key}".encode(), usedforsecurity=False).hexdigest()
    return int(digest[:8], 16) / HASH_RANGE


def splitmix64(keys: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit keys with the SplitMix64 finalizer, for random sampling within a task."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def splitmix64_uniform(keys: np.ndarray) -> np.ndarray:
    """Hash each unsigned 64-bit key to a uniform value in [0, 1)."""
    return (splitmix64(keys) >> 11) / 2.0**53
