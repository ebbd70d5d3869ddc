"""Row pairs within one tile, stored as a boolean mask so dense clusters cost one byte per pair."""

from typing import NamedTuple

import numpy as np

from metaferry.llm.arrays import reduce_to_star_edges

# At or above this mask density, one matrix product is faster than gathering the rows of each pair.
_DENSITY_THRESHOLD = 1 / 32


class Pairs(NamedTuple):
    """Row pairs `(left[i], right[j])` where `mask[i, j]` is set. Each row is in at least one."""

    left: np.ndarray
    right: np.ndarray
    mask: np.ndarray

    @classmethod
    def among(cls, left: np.ndarray, right: np.ndarray, mask: np.ndarray) -> "Pairs":
        rows, columns = mask.any(axis=1), mask.any(axis=0)
        return cls(left[rows], right[columns], mask[rows].compress(columns, axis=1))

    def where(self, condition: np.ndarray) -> "Pairs":
        return self.among(self.left, self.right, self.mask & condition)

    def differing_in(self, values: np.ndarray) -> "Pairs":
        """Return the pairs whose two rows have different `values`."""
        return self.where(values[self.left, None] != values[self.right])

    def listed(self) -> tuple[np.ndarray, np.ndarray]:
        rows, columns = self.mask.nonzero()
        return self.left[rows], self.right[columns]

    def products(self, vectors: np.ndarray) -> np.ndarray:
        """Return the pairs' inner products, shaped like `mask`. Other entries are unspecified."""
        left = vectors[self.left]
        right = vectors[self.right]
        if np.count_nonzero(self.mask) >= _DENSITY_THRESHOLD * self.mask.size:
            return left @ right.T
        products = np.zeros(self.mask.shape)
        for row, row_mask in enumerate(self.mask):
            products[row, row_mask] = right[row_mask] @ left[row]
        return products

    def partner_totals(self, weights: np.ndarray) -> np.ndarray:
        """For each row, sum the `weights` of the rows it is paired with."""
        totals = np.zeros_like(weights)
        totals[self.left] += np.einsum("ij,j->i", self.mask, weights[self.right])
        totals[self.right] += np.einsum("ij,i->j", self.mask, weights[self.left])
        return totals

    def spanning(self) -> tuple[np.ndarray, np.ndarray]:
        """Return a reduced edge list with the same connected components.

        In a dense cluster, linking each row to its first neighbour leaves few edges to add.
        """
        if not self.mask.size:
            return self.left, self.right
        rows = np.r_[self.left, self.right]
        first_neighbours = np.r_[
            self.right[self.mask.argmax(axis=1)], self.left[self.mask.argmax(axis=0)]
        ]
        leaves, roots = reduce_to_star_edges(rows, first_neighbours)
        component_ids = np.arange(rows.max() + 1)
        component_ids[leaves] = roots
        left, right = self.differing_in(component_ids).listed()
        return np.r_[leaves, left], np.r_[roots, right]
