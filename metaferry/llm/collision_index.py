"""A collision-counting LSH index over one shard of vectors.

Implements the method of Huang et al., "Query-Aware Locality-Sensitive Hashing for Approximate
Nearest Neighbor Search" (2015).
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np


@dataclass(frozen=True)
class LSHConfig:
    """LSH parameters for searching a shard.

    For a radius `r`, each of the `projections` has a window of `window * r` on both sides of the
    query. A vector within `r` of the query misses the collision threshold with probability at most
    `miss_rate`, regardless of the data. The radius grows by a factor of at least `growth`.
    """

    projections: int = 128
    window: float = 1.2
    miss_rate: float = 0.02
    growth: float = 1.2
    seed: int = 0

    def collision_threshold(self) -> int:
        """Return the `miss_rate` quantile of the collision count at exactly the search radius."""
        p = math.erf(self.window / math.sqrt(2))
        n = self.projections
        binomial_pmf = (math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf)))


def euclidean_distances(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    differences = vectors - query
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))


class CollisionIndex:
    """Stores row indices sorted by projected value for each random projection."""

    def __init__(self, vectors: np.ndarray, hashing: LSHConfig):
        n_vectors, dims = vectors.shape
        self._vectors, self._hashing = vectors, hashing
        self._threshold = hashing.collision_threshold()
        self._axes = np.random.default_rng(hashing.seed).normal(
            size=(hashing.projections, dims)
        )
        projected = self._axes @ vectors.T
        self._rows = (
            projected.argsort(axis=1).astype(np.min_scalar_type(n_vectors)).ravel()
        )
        projected.sort(axis=1)
        self._keys = self._as_keys(projected.T).T.ravel()
        median_iqr = np.median(
            projected[:, 3 * n_vectors // 4] - projected[:, n_vectors // 4]
        )
        self._first_radius = (median_iqr or np.abs(projected).max()) / 16

    def _as_keys(self, projected: np.ndarray) -> np.ndarray:
        """Encode `(projection index, value)` pairs as complex sort keys.

        Complex numbers sort by their real part first, so one search covers all projections.
        """
        keys = np.empty_like(projected, np.complex128)
        keys.real, keys.imag = np.arange(self._hashing.projections), projected
        return keys

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the verified row indices and distances once `k` of them lie within the radius.

        The radius grows by virtual rehashing: the windows widen over the same sorted arrays, and
        only newly covered entries are counted.
        """
        n_vectors = len(self._vectors)
        projected_query = self._axes @ query
        lows = highs = self._keys.searchsorted(self._as_keys(projected_query))
        collisions = np.zeros(n_vectors, np.int64)
        distances = np.full(n_vectors, np.nan)
        radius = self._first_radius
        while k < n_vectors and 0 < radius < math.inf:
            half_width = self._hashing.window * radius
            new_lows = self._keys.searchsorted(
                self._as_keys(projected_query - half_width)
            )
            new_highs = self._keys.searchsorted(
                self._as_keys(projected_query + half_width), "right"
            )
            new_spans = map(
                slice, np.r_[new_lows, highs].tolist(), np.r_[lows, new_highs].tolist()
            )
            covered_rows = np.concatenate(
                [self._rows[span] for span in new_spans], dtype=np.intp
            )
            collisions += np.bincount(covered_rows, minlength=n_vectors)
            lows, highs = new_lows, new_highs

            new_candidates = np.flatnonzero(
                (collisions >= self._threshold) & np.isnan(distances)
            )
            distances[new_candidates] = euclidean_distances(
                self._vectors[new_candidates], query
            )
            verified = np.flatnonzero(~np.isnan(distances))
            if len(verified) < k:
                # Collisions grow at most linearly with the radius, so this rarely overshoots.
                shortfall_ratio = self._threshold / max(
                    np.partition(collisions, -k)[-k], 1
                )
                radius *= shortfall_ratio * self._hashing.growth
            elif (
                kth_distance := np.partition(distances[verified], k - 1)[k - 1]
            ) > radius:
                radius = kth_distance
            else:
                return verified, distances[verified]
        return np.arange(n_vectors), euclidean_distances(self._vectors, query)
