"""Byte-pair encoding and decoding of text columns, for a vocabulary in `tokenizer.json` format.

Each task concatenates the distinct words of its partition and applies merges to all of them through
a pair occurrence index, in batches of a few megabytes of text. There is no shuffle, and only the
vocabulary is broadcast. The token ids and decoded texts match those of the `tokenizers` library
without added special tokens, truncation or padding.
"""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.llm.arrays import from_binary, to_list_array, lengths_to_offsets
from metaferry.llm.pair_index import MergeRules, PairIndex
from metaferry.llm.pretokens import UNICODE_TO_BYTE, WordSplitter, token_to_bytes
from metaferry.llm.texts import with_text_derived_columns

# Bytes of text per pair index. Larger batches are faster, but need about 30x their size in memory.
INDEX_BYTES = 4 << 20


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix."""

    def __init__(self, config: dict):
        model = config["model"]
        decoder = config["decoder"]
        unsupported = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model["type"] != "BPE" or any(model.get(option) for option in unsupported):
            raise ValueError(f"The model must be BPE without any of {unsupported}.")
        if decoder and decoder["type"] != "ByteLevel":
            raise ValueError(f"The decoder {decoder['type']} is not supported.")
        self._splitter = WordSplitter(config)
        self._special_ids = np.array(
            [token["id"] for token in config["added_tokens"]], np.int32
        )

        vocab = model["vocab"] | {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        alphabet = [
            chr(code_point)
            for code_point in sorted(UNICODE_TO_BYTE, key=UNICODE_TO_BYTE.get)
        ]
        word_suffix = model.get("end_of_word_suffix") or ""
        self._inner_ids = np.array([vocab[char] for char in alphabet], np.int32)
        self._last_ids = np.array(
            [vocab[char + word_suffix] for char in alphabet], np.int32
        )

        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        vocab_size = max(vocab.values()) + 1
        self._rules = MergeRules(np.array(merges, np.int32).reshape(-1, 3), vocab_size)

        # Without a decoder, decoding joins the raw token strings with spaces.
        self._separator = b"" if decoder else b" "
        id_to_bytes = [None] * vocab_size
        for token, token_id in vocab.items():
            is_byte_level = decoder and all(
                ord(char) in UNICODE_TO_BYTE for char in token
            )
            id_to_bytes[token_id] = (
                token_to_bytes(token) if is_byte_level else token.encode()
            )
        self._spellings = pa.array(id_to_bytes, pa.binary())

    @classmethod
    def from_file(cls, path: str) -> "BpeTokenizer":
        """Load a tokenizer from a local file. Executors do not need access to the file."""
        return cls(json.loads(Path(path).read_bytes()))

    def encode_block(self, texts: pa.Array) -> pa.ListArray:
        chunks = self._splitter.split(texts)
        word_bytes, word_offsets = from_binary(chunks.words)
        tokens = self._inner_ids[word_bytes]
        last_indices = word_offsets[1:] - 1
        tokens[last_indices] = self._last_ids[word_bytes[last_indices]]
        tokens, word_offsets = PairIndex(self._rules, tokens, word_offsets).merged()

        special_ends = len(tokens) + 1 + np.arange(len(self._special_ids))
        chunk_offsets = np.append(word_offsets[chunks.word_offsets], special_ends)
        chunk_tokens = to_list_array(
            np.append(tokens, self._special_ids), chunk_offsets
        )
        ordered = chunk_tokens.take(chunks.sequence)
        return to_list_array(
            ordered.values, ordered.offsets.to_numpy()[chunks.text_offsets]
        )

    def decode_block(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        is_known = np.append(
            self._spellings.is_valid().to_numpy(zero_copy_only=False), False
        )
        unknown_indices = np.flatnonzero(~is_known[ids.clip(-1, len(self._spellings))])
        tokens = self._spellings.take(np.delete(ids, unknown_indices))
        token_lists = to_list_array(
            tokens, offsets - unknown_indices.searchsorted(offsets)
        )
        joined = pc.binary_join(token_lists, self._separator)
        try:
            return joined.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )


def encode(df: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text") -> DataFrame:
    """Tokenize the full text into a `token_ids` column.

    Null or empty text yields an empty array. A special token that appears in the text maps to its
    own id. All rows are kept, including duplicates, and any existing `token_ids` is replaced.
    """

    def encode_batch(texts: pa.Array) -> tuple:
        return (tokenizer.encode_block(texts),)

    return with_text_derived_columns(
        df, text_col, encode_batch, "token_ids array<int>", INDEX_BYTES
    )


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids, including special tokens, into a new or replaced `decoded` column.

    A null array decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    bytes are replaced with U+FFFD.
    """

    @F.arrow_udf("string")
    def decode_udf(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode_block(id_lists)

    return df.withColumn("decoded", decode_udf(ids_col))


def round_trip(
    df: DataFrame, tokenizer: BpeTokenizer, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and then `decode` in one pass, to inspect the text a model would receive."""

    def round_trip_batch(texts: pa.Array) -> tuple:
        id_lists = tokenizer.encode_block(texts)
        return id_lists, tokenizer.decode_block(id_lists)

    schema = "token_ids array<int>, decoded string"
    return with_text_derived_columns(
        df, text_col, round_trip_batch, schema, INDEX_BYTES
    )
