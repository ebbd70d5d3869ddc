"""Pack tokenized documents into as few training sequences as possible.

`chunk_documents` tokenizes, `pack` assigns each chunk a position, and `assemble_sequences`
concatenates each sequence's token ids. Packing is global, but only the length histogram is collected
to the driver: the plan allocates slots for each length, and chunks are joined to slots by their rank
within that length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaferry.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
)
from metaferry.llm.bpe import INDEX_BYTES, BpeTokenizer
from metaferry.llm.frames import hash_bucket, sanitise_utf8
from metaferry.llm.packing_plan import Layout, plan_layouts
from metaferry.llm.texts import iter_text_blocks
from metaferry.session import get_shuffle_partitions
from metaferry.sources.local import create_local_dataframe
from metaferry.sources.workspace import materialize

CAPACITY = 2048

_SLOT_SCHEMA = """
    slot_length long, first_rank long, end_rank long, side_by_side long, first_sequence long,
    first_offset long"""


def chunk_documents(
    docs: DataFrame,
    tokenizer: BpeTokenizer,
    *,
    capacity: int = CAPACITY,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize, append `end_id` and split into `(doc_id, piece, start, length, ids)` chunks.

    Only documents longer than `capacity` are split, and all their chunks but the first are full.
    `start` is the chunk's token offset in the document, and `ids` holds little-endian uint32 values.
    Null or empty text yields one chunk containing only `end_id`. Every row is chunked independently,
    even with a null or duplicate id. Other columns are ignored.
    """

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in iter_text_blocks(batch["text"], INDEX_BYTES):
                token_ids = tokenizer.encode_block(batch["text"][block])
                yield _build_chunk_batch(
                    batch["doc_id"][block], token_ids, capacity, end_id
                )

    texts = docs.select(F.col(id_col).cast("long"), sanitise_utf8(text_col)).toDF(
        "doc_id", "text"
    )
    return texts.mapInArrow(
        chunk_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _build_chunk_batch(
    doc_ids: pa.Array, token_ids: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = token_ids.offsets.to_numpy().astype(np.int64)
    ids = np.insert(token_ids.values.to_numpy(), offsets[1:], end_id).astype("<u4")
    n_full_chunks, first_lengths = np.divmod(np.diff(offsets), capacity)
    doc_indices = offsets_to_row_indices(lengths_to_offsets(n_full_chunks + 1))
    chunk_indices = concat_ranges(0, n_full_chunks + 1)
    ends = first_lengths[doc_indices] + 1 + chunk_indices * capacity
    lengths = np.minimum(ends, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": to_binary_array(ids, lengths_to_offsets(lengths)),
        }
    )


def pack(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add `sequence_id` and `offset` to rows that have `doc_id`, `piece` and `length`.

    Sequences are numbered from 0 and filled contiguously from offset 0. Chunks of equal length are
    placed in an order determined by their ids, and each duplicate row gets its own position.
    Existing output columns are replaced and all others are carried through a single shuffle. Empty
    input gives empty output. Raises `ValueError` if a length is null or outside 1 to `capacity`.
    """
    spark = chunks.sparkSession
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    histogram = dict(
        materialized.groupBy("length").count().limit(capacity + 1).collect()
    )
    slots = create_local_dataframe(
        spark, list(_iter_slots(plan_layouts(histogram, capacity))), _SLOT_SCHEMA
    )

    rank, length = F.col("rank"), F.col("length")
    in_slot = (rank >= F.col("first_rank")) & (rank < F.col("end_rank"))
    assigned = _rank_within_length(materialized).join(
        F.broadcast(slots), (length == F.col("slot_length")) & in_slot
    )
    return assigned.select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div side_by_side").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % side_by_side * length").alias(
            "offset"
        ),
    )


def _rank_within_length(chunks: DataFrame) -> DataFrame:
    """Return `(length, rank, row)`, ranking via hash buckets since lengths may be heavily skewed."""
    bucket = hash_bucket(get_shuffle_partitions(chunks.sparkSession), "doc_id", "piece")
    bucketed = chunks.select(
        "length", bucket.alias("share"), F.struct("*").alias("row")
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("share"))
    counts = chunks.groupBy("length", bucket.alias("share")).count()
    bucket_offsets = counts.select(
        "length", "share", (running_total - F.col("count")).alias("first")
    )
    bucket_window = Window.partitionBy("length", "share").orderBy(
        "row.doc_id", "row.piece"
    )
    rank = F.col("first") + F.row_number().over(bucket_window) - 1
    return bucketed.join(bucket_offsets, ["length", "share"]).select(
        "length", rank.alias("rank"), "row"
    )


def _iter_slots(layouts: list[Layout]) -> Iterator[tuple[int, ...]]:
    """Yield a slot with its range of chunk ranks for each run of equal lengths in a layout."""
    next_rank, sequence_id = Counter(), 0
    for lengths, repeats in layouts:
        offset = 0
        for length, run in groupby(lengths):
            count = len(list(run))
            first_rank = next_rank[length]
            next_rank[length] += count * repeats
            yield length, first_rank, next_rank[length], count, sequence_id, offset
            offset += count * length
        sequence_id += repeats


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one `(sequence_id, length, doc_ids, offsets, ids)` row per training sequence."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_chunks.alias("pieces")
    )
    return grouped.select(
        "sequence_id",
        "length",
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.offset").alias("offsets"),
        F.aggregate(
            "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
        ).alias("ids"),
    )
