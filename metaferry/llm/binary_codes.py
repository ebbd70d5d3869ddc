"""Binary quantization for unbiased cosine similarity estimates with a known error bound.

A unit vector is randomly rotated and only its signs are kept, along with a correction factor: the
cosine between the vector and its code. The code divided by that factor is an unbiased estimate of
the vector, as Gao and Long show in "RaBitQ: Quantizing High-Dimensional Vectors with a Theoretical
Error Bound for Approximate Nearest Neighbor Search" (2024). Here every vector has two codes, under
independent rotations. The dot product of one vector's first estimate and another's second is then
also unbiased, so candidate pairs can be filtered without loading either original vector.
"""

import math
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from metaferry.llm.pairs import Pairs

_MIN_BITS = 256


class Codes(NamedTuple):
    """Packed signs and correction factors for both rotations of each `dims`-dimensional vector."""

    signs: np.ndarray
    factors: np.ndarray
    dims: int

    def take(self, indices: np.ndarray) -> "Codes":
        return Codes(self.signs[indices], self.factors[indices], self.dims)


def rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector losslessly by a power of two to avoid overflow or underflow in its norm."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


@dataclass
class Quantizer:
    """Encodes vectors and estimates cosine similarities using seeded random rotations."""

    seed: int = 0
    _rotations: dict[int, np.ndarray] = field(default_factory=dict, repr=False)

    def encode(self, vectors: np.ndarray) -> Codes:
        scaled = rescale_vectors(vectors)
        unit_vectors = scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
        rotated = (
            unit_vectors.astype(np.float32) @ self._rotations_for(vectors.shape[1])
        ).swapaxes(0, 1)
        factors = np.abs(rotated).sum(axis=2) / math.sqrt(rotated.shape[2])
        return Codes(
            np.packbits(rotated > 0).reshape(len(vectors), -1),
            factors,
            vectors.shape[1],
        )

    def estimate(self, left: Codes, right: Codes) -> np.ndarray:
        """Return unbiased estimates of the pairwise cosine similarities between two vector sets."""
        return self._decode(left, 0) @ self._decode(right, 1).T

    def may_reach(
        self, left: Codes, right: Codes, threshold: float, num_stddevs: float
    ) -> Pairs:
        """Return row pairs whose estimated cosine is at most `num_stddevs` below `threshold`."""
        bits = 4 * left.signs.shape[1]
        left_variance = (left.factors[:, 0] ** -2 - 1) / (bits - 1)
        right_variance = (right.factors[:, 1] ** -2 - 1) / (bits - 1)

        def get_lower_bound(left_var, right_var):
            variance = (1 - threshold**2) * (
                left_var + right_var
            ) + left.dims * left_var * right_var
            return threshold - num_stddevs * np.sqrt(variance)

        estimates = self.estimate(left, right)
        is_candidate = estimates >= get_lower_bound(
            left_variance.max(), right_variance.max()
        )
        rows, columns, _ = candidates = Pairs.among(
            *map(np.arange, estimates.shape), is_candidate
        )
        lower_bounds = get_lower_bound(
            left_variance[rows, None], right_variance[columns]
        )
        return candidates.where(estimates[rows].take(columns, axis=1) >= lower_bounds)

    def cells(self, codes: Codes, bands: int, bits: int) -> np.ndarray:
        """Return an LSH bucket ID per vector and band, from `bits` sign bits sampled per band."""
        signs = np.unpackbits(codes.signs, axis=1)
        rng = np.random.default_rng([self.seed, codes.dims, 1])
        permutations = [
            rng.permutation(signs.shape[1])
            for _ in range(bands * bits // _MIN_BITS + 1)
        ]
        bit_indices = np.concatenate(permutations)[: bands * bits].reshape(bands, bits)
        return signs[:, bit_indices] @ (1 << np.arange(bits))

    def _decode(self, codes: Codes, rotation_idx: int) -> np.ndarray:
        rotation = self._rotations_for(codes.dims)[rotation_idx]
        signs = (
            np.unpackbits(np.hsplit(codes.signs, 2)[rotation_idx], axis=1).astype(
                np.float32
            )
            * 2
            - 1
        )
        return (
            signs
            @ rotation.T
            / (codes.factors[:, rotation_idx, None] * math.sqrt(signs.shape[1]))
        )

    def _rotations_for(self, dims: int) -> np.ndarray:
        """Return both cached rotations. Short vectors are implicitly zero-padded for more bits."""
        if dims not in self._rotations:
            bits = max(_MIN_BITS, 8 * math.ceil(dims / 8))
            gaussian = np.random.default_rng([self.seed, dims]).normal(
                size=(2, bits, dims)
            )
            q, r = np.linalg.qr(gaussian)
            q *= np.sign(np.diagonal(r, axis1=1, axis2=2))[:, None]
            self._rotations[dims] = np.ascontiguousarray(q.swapaxes(1, 2), np.float32)
        return self._rotations[dims]
