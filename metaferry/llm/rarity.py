"""Compute the corpus-wide document frequency of each shingle and return it to every block.

Shuffling one row per shingle would move many times the size of the text. Instead, each block packs
its distinct shingles and their counts into one message per counting node, and receives one byte per
shingle in response. When there are so many nodes that messages would be small, they are routed
through relay nodes that merge them. Each node then has at most `fan` senders, which bounds skew:
even a shingle that occurs in every document costs a node at most that many entries.

Shingles are identified by a short hash key, and colliding shingles are counted together. Collisions
can only overestimate a frequency, and do so consistently across documents.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metaferry.llm.arrays import to_binary_array, from_binary, lengths_to_offsets

MAX_FAN = 1 << 14

REQUESTS = "sender long, receiver long, keys binary, excess binary"
_ANSWERS = "sender long, receiver long, levels binary"


@dataclass(frozen=True)
class Network:
    """A routing network whose node IDs and block IDs have `hops` digits in base `fan`.

    A key is the ID of the node that counts it, followed by 32 more bits. Each hop strips the leading
    digit from the key and routes to the node that has that digit in the same position.
    """

    fan: int
    hops: int

    @classmethod
    def of_at_least(cls, min_nodes: int) -> "Network":
        hops = max(math.ceil(math.log(min_nodes, MAX_FAN)), 1)
        return cls(math.ceil(min_nodes ** (1 / hops)), hops)

    @property
    def nodes(self) -> int:
        return self.fan**self.hops

    def requests(self, block_id: int, shingles: np.ndarray) -> pa.Table:
        """Build a block's request messages. `shingles` must be deduplicated per document."""
        return self._send(
            block_id, 0, *np.unique(self._keys(shingles), return_counts=True)
        )

    def levels(self, shingles: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return log-scaled counts for the requested shingles. Only a count of 1 maps to 0."""
        return _levels_in_key_order(responses)[
            np.unique(self._keys(shingles), return_inverse=True)[1]
        ]

    def answer(self, requests: DataFrame, hop: int = 0) -> DataFrame:
        """Return one response per request, to be grouped by `sender`."""

        def count_keys(messages: pa.Table) -> pa.Table:
            received = _ReceivedMessages(messages, self._key_bytes(hop))
            return received.answers((4 * np.log2(received.counts)).astype(np.uint8))

        def forward_requests(messages: pa.Table) -> pa.Table:
            received = _ReceivedMessages(messages, self._key_bytes(hop))
            return self._send(
                messages["receiver"][0].as_py(), hop + 1, received.keys, received.counts
            )

        def relay_responses(messages: pa.Table, responses: pa.Table) -> pa.Table:
            return _ReceivedMessages(messages, self._key_bytes(hop)).answers(
                _levels_in_key_order(responses)
            )

        by_receiver = requests.repartition("receiver").groupBy("receiver")
        if hop == self.hops - 1:
            return by_receiver.applyInArrow(count_keys, _ANSWERS)
        responses_df = self.answer(
            by_receiver.applyInArrow(forward_requests, REQUESTS), hop + 1
        )
        return by_receiver.cogroup(responses_df.groupBy("sender")).applyInArrow(
            relay_responses, _ANSWERS
        )

    def _keys(self, shingles: np.ndarray) -> np.ndarray:
        return shingles % np.uint64(self.nodes << 32)

    def _digit_worth(self, hop: int) -> int:
        return self.fan ** (self.hops - 1 - hop)

    def _key_bytes(self, hop: int) -> int:
        return 4 + math.ceil((self._digit_worth(hop) - 1).bit_length() / 8)

    def _send(
        self, node_id: int, hop: int, keys: np.ndarray, counts: np.ndarray
    ) -> pa.Table:
        place_value = self._digit_worth(hop)
        key_bytes = self._key_bytes(hop)
        digits, remainders = np.divmod(keys, np.uint64(place_value << 32))
        digits, sizes = np.unique(digits.view(np.int64), return_counts=True)
        offsets = lengths_to_offsets(sizes)
        packed_keys = remainders.view(np.uint8).reshape(-1, 8)[:, :key_bytes]
        # Most counts are 1, so send only the others, as sparse (position, count - 1) pairs.
        repeated_indices = np.flatnonzero(counts > 1)
        repeated_offsets = repeated_indices.searchsorted(offsets)
        positions = repeated_indices - np.repeat(
            offsets[:-1], np.diff(repeated_offsets)
        )
        excess = np.stack(
            [positions, np.minimum(counts[repeated_indices], 1 << 32) - 1], axis=1
        )
        return pa.table(
            {
                "sender": np.full(len(digits), node_id),
                "receiver": node_id
                + (digits - node_id // place_value % self.fan) * place_value,
                "keys": to_binary_array(packed_keys.ravel(), key_bytes * offsets),
                "excess": to_binary_array(
                    excess.astype(np.uint32).ravel(), 2 * repeated_offsets
                ),
            }
        )


class _ReceivedMessages:
    """A node's decoded incoming messages, with their distinct `keys` and total `counts`."""

    def __init__(self, messages: pa.Table, key_bytes: int):
        packed_keys, offsets = from_binary(messages["keys"])
        self._addresses = messages.select(["sender", "receiver"])
        self._offsets = offsets // key_bytes
        keys = np.pad(
            packed_keys.reshape(-1, key_bytes), [(0, 0), (0, 8 - key_bytes)]
        ).view(np.uint64)
        self.keys, self._numbers, self.counts = np.unique(
            keys.ravel(), return_inverse=True, return_counts=True
        )
        pairs, pair_offsets = from_binary(messages["excess"], np.uint32)
        positions, excess = pairs.astype(np.int64).reshape(-1, 2).T
        positions += np.repeat(self._offsets[:-1], np.diff(pair_offsets) // 2)
        np.add.at(self.counts, self._numbers[positions], excess)

    def answers(self, levels: np.ndarray) -> pa.Table:
        """Build responses from the levels of the distinct keys, preserving request order."""
        packed_levels = to_binary_array(levels[self._numbers], self._offsets)
        return self._addresses.append_column("levels", packed_levels)


def _levels_in_key_order(responses: pa.Table) -> np.ndarray:
    return from_binary(responses.sort_by("receiver")["levels"])[0]
