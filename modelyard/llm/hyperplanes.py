"""Executor-side helpers for random-hyperplane locality-sensitive hashing (LSH) and candidate pair verification."""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

from modelyard.functions.draws import splitmix64

# Extra signature bits beyond log2(n_vectors), so that unrelated vectors rarely collide.
SPARE_BITS = 4
MIN_BITS = 12
TABLE_BITS = 12


@dataclass(frozen=True)
class SignHash:
    """Random-hyperplane LSH with ``n_tables`` hashes of ``n_bits`` sign bits each (Charikar, 2002).

    For two vectors at angle a, each bit differs with probability a / pi.
    """

    n_bits: int
    n_tables: int
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.n_bits < 64 and 0 < self.n_tables <= 2**TABLE_BITS):
            raise ValueError(
                f"cannot hash with {self.n_tables:,} tables of {self.n_bits} bits; raise the threshold"
            )

    @classmethod
    def sized_for(
        cls, n_vectors: int, threshold: float, miss_rate: float, seed: int = 0
    ) -> SignHash:
        """Choose enough bits for small buckets and enough tables to miss at most ``miss_rate`` of threshold pairs."""
        n_bits = max(MIN_BITS, n_vectors.bit_length() + SPARE_BITS)
        p_collision = (1 - math.acos(threshold) / math.pi) ** n_bits
        return cls(
            n_bits,
            (
                1
                if p_collision == 1
                else math.ceil(math.log(miss_rate) / math.log1p(-p_collision))
            ),
            seed,
        )

    def signatures(self, vectors: np.ndarray) -> np.ndarray:
        """Return one signature per vector and hash table. Expects the output of ``rescale_vectors``.

        The dot products are exact, so signatures are deterministic across tasks.
        """
        sign_bits = (
            np.rint(vectors * 2**20) @ _generate_hyperplanes(self, vectors.shape[1]) > 0
        )
        return sign_bits.reshape(len(vectors), self.n_tables, self.n_bits) @ (
            1 << np.arange(self.n_bits)
        )

    def buckets(self, vectors: np.ndarray, scopes: np.ndarray) -> np.ndarray:
        """Hash each signature and its vector's scope into a bucket id whose low ``TABLE_BITS`` hold the table index."""
        hashes = splitmix64(
            splitmix64(self.signatures(vectors).view(np.uint64))
            + scopes.view(np.uint64)[:, None]
        )
        return hashes.view(np.int64) << TABLE_BITS | np.arange(self.n_tables)


@lru_cache(maxsize=4)
def _generate_hyperplanes(hashing: SignHash, dimensions: int) -> np.ndarray:
    normals = np.random.default_rng(hashing.seed).standard_normal(
        (dimensions, hashing.n_tables * hashing.n_bits)
    )
    return np.rint(normals * 2**10)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each row so that its largest magnitude is in [0.5, 1).

    Scaling by powers of two leaves cosine similarities unchanged.
    """
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def find_similar_pairs(
    left: np.ndarray, right: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the pairs whose cosine similarity is at least ``threshold``."""
    squared_norms = [np.einsum("ij,ij->i", matrix, matrix) for matrix in (left, right)]
    return np.nonzero(left @ right.T / np.sqrt(np.outer(*squared_norms)) >= threshold)


def label_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
