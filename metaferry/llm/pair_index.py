"""Vectorized byte-pair encoding (BPE) of a batch of words, using an index of pair positions."""

import heapq
from itertools import pairwise

import numpy as np

from metaferry.llm.arrays import lengths_to_offsets

_LEFT, _RIGHT = 0, 1


class MergeRules:
    """Ranked BPE merge rules `(left, right) -> merged`, indexed by rank and by input token."""

    def __init__(self, merges: np.ndarray, vocab_size: int):
        last_output_rank = np.full(vocab_size, -1)
        ranks = np.arange(len(merges))
        np.maximum.at(last_output_rank, merges[:, 2], ranks)
        if (last_output_rank[merges[:, :2]] >= ranks[:, None]).any():
            raise ValueError(
                "A merge must rank after every merge that makes one of its parts."
            )

        self.merges = merges
        self.no_token = vocab_size
        self.dtype = np.min_scalar_type(vocab_size)
        self.widths = [1] * vocab_size
        for left, right, merged in merges.tolist():
            self.widths[merged] = self.widths[left] + self.widths[right]
        self._sides = [self._by_token(side) for side in (_LEFT, _RIGHT)]

    def _by_token(self, side: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ranks = np.argsort(self.merges[:, side], kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(self.merges[:, side], minlength=self.no_token + 1)
        )
        return offsets, self.merges[ranks, 1 - side].astype(self.dtype), ranks

    def partners(self, token: int, side: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the paired tokens and ranks of all merges with `token` on the given side."""
        offsets, paired_tokens, ranks = self._sides[side]
        token_slice = slice(offsets[token], offsets[token + 1])
        return paired_tokens[token_slice], ranks[token_slice]


class PairIndex:
    """An index of the positions of all mergeable pairs in a sequence of concatenated words.

    A position is the boundary between two bytes and stores the tokens that end and start there.
    Merges run in ascending rank order, each applied to all of its positions at once. Only the two
    boundaries of a new token are reindexed; stale entries are skipped when their rank is processed.
    """

    def __init__(self, rules: MergeRules, tokens: np.ndarray, word_offsets: np.ndarray):
        self._rules = rules
        self._word_offsets = word_offsets
        self._pairs = np.full((len(tokens) + 1, 2), rules.no_token, rules.dtype)
        self._ending, self._starting = self._pairs.T
        self._ending[1:], self._starting[:-1] = tokens, tokens
        self._ending[word_offsets] = rules.no_token
        self._places_by_rank: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []

        by_token = self._ending.argsort(kind="stable")
        counts = np.bincount(self._ending)
        token_ids = np.flatnonzero(counts)
        for token, (start, end) in zip(
            token_ids, pairwise(lengths_to_offsets(counts[token_ids]))
        ):
            self._file(token, _LEFT, by_token[start:end])

    def merged(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the resulting tokens and their word offsets."""
        while self._active_ranks:
            self._apply(heapq.heappop(self._active_ranks))
        starts = np.flatnonzero(self._starting != self._rules.no_token)
        return self._starting[starts].astype(np.int32), starts.searchsorted(
            self._word_offsets
        )

    def _apply(self, rank: int) -> None:
        rules = self._rules
        left_tokens = self._ending
        right_tokens = self._starting
        left, right, merged = rules.merges[rank].tolist()
        positions = np.concatenate(self._places_by_rank.pop(rank))
        pairs = self._pairs.take(positions, axis=0)
        positions = positions[(pairs[:, _LEFT] == left) & (pairs[:, _RIGHT] == right)]
        if not len(positions):
            return
        if left == right:
            positions = _drop_overlaps(np.unique(positions), rules.widths[left])
        starts = positions - rules.widths[left]
        ends = positions + rules.widths[right]
        inner_ends = ends[left_tokens[ends] != rules.no_token]
        right_tokens[positions] = rules.no_token
        right_tokens[starts] = left_tokens[inner_ends] = merged
        self._file(merged, _LEFT, inner_ends)
        self._file(merged, _RIGHT, starts)

    def _file(self, token: int, side: int, positions: np.ndarray) -> None:
        """Index the pairs at `positions`, all of which must have `token` on the given side."""
        paired_tokens, ranks = self._rules.partners(token, side)
        if not len(ranks):
            return
        adjacent = self._pairs.take(positions, axis=0)[:, 1 - side]
        order = adjacent.argsort(kind="stable")
        adjacent = adjacent[order]
        positions = positions[order]
        starts = adjacent.searchsorted(paired_tokens)
        ends = adjacent.searchsorted(paired_tokens, "right")
        matched = ends > starts
        for rank, start, end in zip(
            ranks[matched].tolist(), starts[matched].tolist(), ends[matched].tolist()
        ):
            if rank not in self._places_by_rank:
                self._places_by_rank[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._places_by_rank[rank].append(positions[start:end])


def _drop_overlaps(positions: np.ndarray, width: int) -> np.ndarray:
    """Drop every second position in a run of identical tokens, as pairs merge left to right."""
    indices = np.arange(len(positions))
    continues_run = np.append(False, np.diff(positions) == width)
    run_starts = np.maximum.accumulate(np.where(continues_run, 0, indices))
    return positions[(indices - run_starts) % 2 == 0]
