"""Plan the bin packing of chunks into sequences using only the histogram of chunk lengths.

A plan is a list of layouts with repeat counts. Its size and cost depend on the sequence capacity
and are nearly independent of the number of chunks.
"""

from collections import Counter, defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class Layout(NamedTuple):
    """An ordered list of chunk `lengths`, used for `repeats` sequences."""

    lengths: tuple[int, ...]
    repeats: int


def plan_layouts(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Return layouts that use each length exactly as many times as it occurs in `histogram`.

    Each sequence starts with the longest remaining chunk and ends with up to three chunks that
    fill its remaining space exactly. Chunks with no exact fill are packed last, using best-fit
    decreasing.
    """
    if any(length is None or not 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}.")
    pool = _ChunkPool(histogram, capacity)
    layouts = []
    residuals = {}
    while longest := pool.longest(capacity):
        if lengths := _find_exact_fill(pool, longest, capacity):
            length_counts = Counter(lengths)
            repeats = min(
                int(pool.counts[length]) // count
                for length, count in length_counts.items()
            )
            for length, count in length_counts.items():
                pool.add(length, -count * repeats)
            layouts.append(Layout(lengths, repeats))
        else:
            residuals[longest] = int(pool.counts[longest])
            pool.add(longest, -residuals[longest])
    return layouts + _best_fit_decreasing(residuals, capacity)


class _ChunkPool:
    """Unassigned chunks, with an index of the sums of one, two and three of their lengths.

    `_ways[k][total]` counts the ordered choices of `k` available lengths that sum to `total`. It
    changes only when a length's availability does. `counts` determines if a length can be reused.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self._ways = np.zeros((4, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, count: int) -> None:
        was_available = bool(self.counts[length])
        self.counts[length] += count
        if not (sign := bool(self.counts[length]) - was_available):
            return
        # The binomial expansion of (S + x^length)^k, highest k first since it uses the lower ones.
        for n_chunks, coefficients in ((3, (3, 3, 1)), (2, (2, 1)), (1, (1,))):
            for power, coefficient in enumerate(coefficients, 1):
                shifted = self._ways[n_chunks, power * length :]
                shifted += (
                    coefficient
                    * sign**power
                    * self._ways[n_chunks - power, : len(shifted)]
                )

    def longest(self, limit: int) -> int:
        """Return the largest available length up to `limit`, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def complement(self, gap: int) -> tuple[int, ...] | None:
        """Return the fewest chunk lengths (at most three) that fill `gap` exactly, or None."""
        combinations = (self._combination(gap, n_chunks) for n_chunks in range(4))
        return next((lengths for lengths in combinations if lengths is not None), None)

    def _combination(self, gap: int, n_chunks: int) -> tuple[int, ...] | None:
        if not self._ways[n_chunks, gap]:
            return None
        if not n_chunks:
            return ()
        candidates = np.flatnonzero(
            self.counts[: gap + 1] * (self._ways[n_chunks - 1, gap::-1] > 0)
        )
        # Use the most frequent lengths first to keep the most sums reachable for later gaps.
        for length in candidates[
            np.argsort(-self.counts[candidates], kind="stable")
        ].tolist():
            self.counts[length] -= 1
            rest = self._combination(gap - length, n_chunks - 1)
            self.counts[length] += 1
            if rest is not None:
                return length, *rest
        return None


def _find_exact_fill(
    pool: _ChunkPool, first_length: int, capacity: int
) -> tuple[int, ...] | None:
    """Return lengths that exactly fill a sequence starting with `first_length`, or None.

    Greedily adds the longest chunk that fits until at most three chunks can fill the gap.
    """
    prefix = []
    suffix = None
    length = first_length
    gap = capacity
    while length and suffix is None:
        prefix.append(length)
        pool.add(length, -1)
        gap -= length
        suffix = pool.complement(gap)
        length = pool.longest(gap)
    for length in prefix:
        pool.add(length, 1)
    return None if suffix is None else (*prefix, *suffix)


def _best_fit_decreasing(histogram: Mapping[int, int], capacity: int) -> list[Layout]:
    """Assign each chunk, longest first, to the fullest sequence that has room for it."""
    by_gap: dict[int, list[Layout]] = defaultdict(list)
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            gap = next(
                (gap for gap in range(length, capacity) if by_gap.get(gap)), capacity
            )
            lengths, repeats = by_gap[gap].pop() if gap < capacity else ((), remaining)
            per_sequence = min(gap // length, remaining)
            n_sequences = min(repeats, remaining // per_sequence)
            by_gap[gap - per_sequence * length].append(
                Layout(lengths + (length,) * per_sequence, n_sequences)
            )
            if lengths and n_sequences < repeats:
                by_gap[gap].append(Layout(lengths, repeats - n_sequences))
            remaining -= per_sequence * n_sequences
    return [layout for gap in sorted(by_gap) for layout in by_gap[gap]]
