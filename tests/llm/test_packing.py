"""Tests for document chunking and sequence packing."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from metaferry.llm import packing
from metaferry.llm.jobs import pack_documents
from metaferry.llm.packing_plan import plan_layouts
from metaferry.sources.local import create_local_dataframe
from tests.llm.corpus import documents, prose
from tests.llm.test_bpe import both, run_reference_tokenizer
from tests.support import assert_rows_equal

TOKENIZER_FILE = "byte_bpe_50k.json"


def split_into_chunks(
    text: str | None, capacity: int
) -> list[tuple[int, int, int, bytes]]:
    ids = np.array([*run_reference_tokenizer(TOKENIZER_FILE, text)[0], 0], "<u4")
    ends = range(len(ids), 0, -capacity)[::-1]
    spans = [(max(end - capacity, 0), end) for end in ends]
    return [
        (n, start, stop - start, ids[start:stop].tobytes())
        for n, (start, stop) in enumerate(spans)
    ]


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Count the sequences, asserting that each is contiguous from offset 0 and within capacity."""
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_df.collect(), key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return len(sequence_lengths)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.dictionaries(st.integers(1, 40), st.integers(1, 9) | st.just(10**12)))
def test_plan_assigns_each_chunk_once_within_capacity(histogram):
    assigned_counts = Counter()
    for lengths, repeats in plan_layouts(histogram, 40):
        assert 0 < sum(lengths) <= 40 and repeats > 0
        for length in lengths:
            assigned_counts[length] += repeats
    assert assigned_counts == histogram


def test_exact_fit_packing_outperforms_best_fit():
    # Best fit alone would pack 5 and 4 together and need three sequences.
    layouts = plan_layouts({5: 1, 4: 1, 3: 3, 2: 1}, 10)
    assert sorted(sorted(lengths) for lengths, _ in layouts) == [[2, 3, 5], [3, 3, 4]]
    assert plan_layouts({7: 2, 1: 6}, 10) == [((7, 1, 1, 1), 2)]


def test_plan_for_trillions_of_chunks_is_compact_and_near_optimal():
    rng = random.Random(1)
    weights = {length: length * math.exp(-length / 300) for length in range(1, 2049)}
    histogram = {
        length: int(1e10 * rng.random() * weights[length]) + 1 for length in weights
    }
    layouts = plan_layouts(histogram, 2048)
    min_sequences = sum(length * count for length, count in histogram.items()) / 2048
    assert (
        len(layouts) < 10_000
        and sum(repeats for _, repeats in layouts) < 1.001 * min_sequences
    )


def test_edge_case_documents_round_trip_through_packing(spark, as_on_a_cluster):
    texts = [
        None,
        "",
        " a" * 31,
        " a" * 32,
        " a" * 63,
        "x<|endoftext|>",
        prose(1, 3000),
        "b",
        "b",
    ]
    docs_df = documents(spark, texts).withColumn("length", F.lit("clash"))
    chunks_df = packing.chunk_documents(
        docs_df.union(docs_df), both(TOKENIZER_FILE)[0], capacity=32
    )
    packed_df = packing.pack(chunks_df, 32)
    expected = [
        (n, *chunk)
        for n, text in enumerate(texts)
        for chunk in split_into_chunks(text, 32)
    ]
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected * 2)

    sequences = {
        row.sequence_id: row.ids
        for row in packing.assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == validate_and_count_sequences(packed_df, 32)
    for row in packed_df.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_pack_handles_skewed_lengths_and_column_name_collisions(spark):
    rows = [(n, 0, 3 if n % 4 else 1, "mine", "mine", -1) for n in range(400)]
    schema = "doc_id long, piece int, length long, rank string, row string, offset int"
    packed_df = packing.pack(create_local_dataframe(spark, rows, schema), 10)
    assert validate_and_count_sequences(packed_df, 10) == 100
    assert_rows_equal(
        packed_df.drop("sequence_id", "offset"), [row[:-1] for row in rows]
    )


def test_pack_handles_empty_input_and_rejects_oversized_chunks(spark):
    assert packing.pack(
        packing.chunk_documents(documents(spark, []), both(TOKENIZER_FILE)[0])
    ).isEmpty()
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing.pack(
            create_local_dataframe(
                spark, [(1, 0, 11)], "doc_id long, piece int, length long"
            ),
            10,
        )


def test_pack_documents_job_is_near_optimal_on_sample_data(spark, sample_data):
    expected = [
        (doc["doc_id"], *chunk_metadata, zlib.crc32(ids))
        for doc in pq.read_table(sample_data / "sf0.01/documents.parquet").to_pylist()
        for *chunk_metadata, ids in split_into_chunks(doc["text"], 2048)
    ]
    packed_df = pack_documents(spark, str(sample_data / "sf0.01"))
    assert_rows_equal(packed_df.drop("sequence_id", "offset"), expected)
    assert (
        validate_and_count_sequences(packed_df, 2048)
        <= 1.01 * sum(row[3] for row in expected) / 2048
    )
