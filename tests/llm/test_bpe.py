"""Tests for byte-pair encoding, using the `tokenizers` library as the reference."""

import json
import os
from functools import cache
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from metaferry.llm import bpe
from metaferry.llm.jobs import token_digests
from metaferry.llm.pair_index import MergeRules
from metaferry.sources.local import create_local_dataframe
from tests.llm.corpus import documents, prose
from tests.support import assert_rows_equal, get_explain_output

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
EDGE_CASE_TEXTS = [
    *(None, "", " ", "\n", "a" * 1001, "!" * 64),
    *("<|endo", "ftext|>", "x <|endoftext|><|endoftext|> y"),
    *(
        "ΟΔΟΣ İstanbul é ǅ",
        "I'LL it's 'Sun\n\nnew \n line\t\x1c\x85\xa0",
        "日本語 😀 12345",
    ),
]
TEXT_FRAGMENTS = [
    *"ab sS'tΣİé́\n\t.,1×\x1c\x85\xa0ж日",
    "<|endoftext|>",
    "<|startoftext|>",
    "the",
    "ll",
]


@cache
def both(name: str) -> tuple[bpe.BpeTokenizer, Tokenizer]:
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    return bpe.BpeTokenizer.from_file(path), Tokenizer.from_file(path)


def run_reference_tokenizer(name: str, text: str | None) -> tuple[tuple[int, ...], str]:
    ids = both(name)[1].encode(text or "", add_special_tokens=False).ids
    return tuple(ids), both(name)[1].decode(ids, skip_special_tokens=False)


def assert_matches_reference(name: str, texts: list[str | None]) -> None:
    ids = both(name)[0].encode_block(pa.array(texts, pa.string()))
    actual = zip(
        map(tuple, ids.to_pylist()), both(name)[0].decode_block(ids).to_pylist()
    )
    assert list(actual) == [run_reference_tokenizer(name, text) for text in texts]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1
    )
)
def test_tokenizer_matches_reference_on_arbitrary_text(name, texts):
    assert_matches_reference(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_tokenizer_matches_reference_on_low_code_points(name):
    assert_matches_reference(
        name, [f"a{chr(code)}b {chr(code)}\n{chr(code)}" for code in range(0x900)]
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_round_trip_handles_edge_cases_and_column_name_collisions(spark, name):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, prose(1, 60_000, "south")]
    docs_df = documents(spark, texts).withColumns(
        {"token_ids": F.lit(1), "decoded": F.lit(2)}
    )
    expected = [
        (n, text, *run_reference_tokenizer(name, text)) for n, text in enumerate(texts)
    ]
    tokenizer = both(name)[0]
    assert_rows_equal(bpe.decode(bpe.encode(docs_df, tokenizer), tokenizer), expected)
    assert_rows_equal(bpe.round_trip(docs_df, tokenizer), expected)
    assert bpe.round_trip(docs_df.limit(0), tokenizer).isEmpty()


def test_decode_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    tokenizer, reference = both("byte_bpe_50k.json")
    truncated_ids = reference.encode("😀").ids[:1]
    invalid_rows = [(None,), ([64, None, -1, 10**6, 65],), (truncated_ids,)]
    tokens_df = create_local_dataframe(spark, invalid_rows, "token_ids array<int>")
    assert_rows_equal(
        bpe.decode(tokens_df, tokenizer).select("decoded"), [("",), ("ab",), ("�",)]
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="rank after"):
        MergeRules(np.array([[2, 0, 3], [0, 1, 2]]), 4)
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILES[0]).read_bytes()
    )
    with pytest.raises(ValueError, match="byte-level"):
        bpe.BpeTokenizer(config | {"pre_tokenizer": {"type": "Whitespace"}})


def test_token_digests_job_matches_reference_without_shuffle(spark, sample_data):
    expected = []
    for doc in pq.read_table(sample_data / "sf0.001/documents.parquet").to_pylist():
        ids, decoded = run_reference_tokenizer(TOKENIZER_FILES[0], doc["text"])
        digests = [
            sha256(text.encode()).hexdigest()
            for text in (" ".join(map(str, ids)), decoded)
        ]
        expected.append((doc["doc_id"], len(ids), *digests))
    result_df = token_digests(spark, str(sample_data / "sf0.001"))
    assert_rows_equal(result_df, expected)
    assert "Exchange" not in get_explain_output(result_df)
