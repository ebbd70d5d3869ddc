"""Shingle sets and their prefixes for prefix filtering, globally ordered by ascending frequency.

Two sets with Jaccard similarity of at least `t` must overlap in their first `n - ceil(t n) + 1`
shingles. With rare shingles first, most documents have no prefix overlap with any other and are
pruned here, while boilerplate shared by many documents falls outside their prefixes.
"""

from collections.abc import Iterator
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from metaferry.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from metaferry.llm.frames import hash_bucket
from metaferry.llm.rarity import REQUESTS, Network
from metaferry.llm.texts import to_line_buffer, find_spans, hash_spans, iter_text_blocks
from metaferry.session import get_shuffle_partitions

_BLOCK_BYTES = 4 << 20

_SETS_SCHEMA = """
    id long, size long, private long, prefix array<long>, commonness double, shared binary,
    set_key binary, group_key binary"""


def hash_shingles(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's word shingles."""
    for block in iter_text_blocks(texts):
        data, text_offsets = to_line_buffer(pc.ascii_lower(texts[block]))
        spans = find_spans(
            (data != 0x20) & ((data < 0x09) | (data > 0x0D)), text_offsets
        )
        # Pad each text so that one with too few words still yields a single, shorter shingle.
        pad_indices = np.repeat(spans.offsets[1:], shingle_size)
        word_hashes = np.insert(
            hash_spans(data, spans.starts, spans.lengths), pad_indices, 0
        )
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = mix64(hashes + word_hashes[offset : offset + len(hashes)])
        for i, (start, end) in enumerate(pairwise(spans.offsets.tolist())):
            num_shingles = max(end - start - shingle_size + 1, min(end - start, 1))
            shingles = np.sort(hashes[start + i * shingle_size :][:num_shingles])
            yield np.concatenate(
                [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
            )


def build_prefix_sets(
    texts: DataFrame, shingle_size: int, threshold: Fraction
) -> DataFrame:
    """Build the input to the prefix join, with one shingle set per `(id, text)` row.

    `size` is the number of shingles and `private` the number unique to the document, which come
    first in its prefix. `prefix` lists the remaining prefix shingles, and `commonness` is their
    mean frequency level. `shared` holds all non-private shingles. Identical sets have the same
    `set_key`, and sets with the same size and prefix have the same `group_key`. Both keys are null
    if `prefix` is empty.
    """
    total_bytes = (
        texts.agg(F.sum(F.zeroifnull(F.octet_length("text")) + 64)).first()[0] or 0
    )
    min_blocks = max(
        total_bytes // _BLOCK_BYTES + 1, get_shuffle_partitions(texts.sparkSession)
    )
    network = Network.of_at_least(min_blocks)
    blocks = texts.withColumn("block", hash_bucket(network.nodes, "id")).repartition(
        "block"
    )

    def build_requests(block: pa.Table) -> pa.Table:
        shingle_sets = list(hash_shingles(block["text"].combine_chunks(), shingle_size))
        return network.requests(block["block"][0].as_py(), np.concatenate(shingle_sets))

    def build_prefixes(block: pa.Table, responses: pa.Table) -> pa.Table:
        shingle_sets = list(hash_shingles(block["text"].combine_chunks(), shingle_size))
        frequency_levels = network.levels(np.concatenate(shingle_sets), responses)
        return _build_prefix_table(
            block["id"], shingle_sets, frequency_levels, threshold
        )

    responses = network.answer(
        blocks.groupBy("block").applyInArrow(build_requests, REQUESTS)
    )
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("sender"))
        .applyInArrow(build_prefixes, _SETS_SCHEMA)
    )


def _build_prefix_table(
    ids: pa.ChunkedArray,
    shingle_sets: list[np.ndarray],
    frequency_levels: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = lengths_to_offsets(sizes)
    private_counts = np.diff(lengths_to_offsets(frequency_levels == 0)[offsets])
    min_overlap = np.maximum(
        -(-sizes * threshold.numerator // threshold.denominator), 1
    )
    prefix_lengths = np.maximum(sizes - min_overlap + 1 - private_counts, 0)

    shared = [np.empty(0, np.uint64)] * len(shingle_sets)
    mean_levels = np.zeros(len(shingle_sets))
    set_keys = [None] * len(shingle_sets)
    group_keys = [None] * len(shingle_sets)
    for i in np.flatnonzero(prefix_lengths):
        shingles, levels = (
            shingle_sets[i],
            frequency_levels[offsets[i] : offsets[i + 1]],
        )
        order = levels.argsort(kind="stable")[private_counts[i] :]
        prefix_indices = order[: prefix_lengths[i]]
        shared[i], mean_levels[i] = shingles[order], levels[prefix_indices].mean()
        set_keys[i] = xxh3_128_digest(shingles)
        group_keys[i] = xxh3_128_digest(shingles[prefix_indices], seed=len(shingles))

    all_shared = np.concatenate(shared)
    shared_offsets = lengths_to_offsets([len(shingles) for shingles in shared])
    prefixes = all_shared[concat_ranges(shared_offsets[:-1], prefix_lengths)].view(
        np.int64
    )
    return pa.table(
        {
            "id": ids,
            "size": sizes,
            "private": private_counts,
            "prefix": to_list_array(prefixes, lengths_to_offsets(prefix_lengths)),
            "commonness": mean_levels,
            "shared": to_binary_array(all_shared, shared_offsets),
            "set_key": pa.array(set_keys, pa.binary()),
            "group_key": pa.array(group_keys, pa.binary()),
        }
    )
