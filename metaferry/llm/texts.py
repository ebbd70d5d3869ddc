"""Utilities for vectorised processing of whole texts in size-bounded blocks."""

import unicodedata
from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from metaferry.llm.arrays import from_binary, lengths_to_offsets, concat_ranges, mix64
from metaferry.llm.frames import sanitise_utf8, with_struct_fields

BLOCK_BYTES = 1 << 20

# Overhead added to the size of each text, so that a block's row count is bounded too.
_BYTES_PER_ROW = 256

# Character classes. Uncased letters and combining marks are treated as lowercase.
LOWER, UPPER, DIGIT, STOP, PAUSE, SYMBOL, SPACE, NEWLINE = range(8)


def iter_text_blocks(
    texts: pa.Array, block_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield evenly sized slices of up to roughly `block_bytes`.

    Texts are never split, so a long text can push its block over the limit.
    """
    offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + _BYTES_PER_ROW
    )
    total_bytes = max(offsets[-1], 1)
    block_ids = offsets[:-1] * -(-total_bytes // block_bytes) // total_bytes
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(texts)]
    yield from (slice(start, end) for start, end in pairwise(boundaries))
    # Python workers are reused across tasks and would otherwise retain their peak memory.
    pa.default_memory_pool().release_unused()


def with_text_derived_columns(
    df: DataFrame,
    text_col: str,
    compute: Callable[[pa.Array], tuple],
    schema_ddl: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in `schema_ddl`. `compute` maps a block of texts to one array per column.

    Only the text is sent to Python and there is no shuffle. Columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)

    @F.arrow_udf(schema)
    def derive_columns(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in iter_text_blocks(texts, block_bytes):
                yield pa.StructArray.from_arrays(compute(texts[block]), schema.names)

    # Mark the UDF nondeterministic so that filtering on a new column does not evaluate it twice.
    return with_struct_fields(
        df, derive_columns.asNondeterministic()(sanitise_utf8(text_col))
    )


def to_line_buffer(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a byte buffer of newline-terminated texts and their offsets. Treat nulls as empty."""
    empty = pa.scalar("", texts.type)
    newline = pa.scalar("\n", texts.type)
    return from_binary(pc.binary_join_element_wise(texts.fill_null(""), empty, newline))


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), np.uint8)


def kind_of(character: str) -> int:
    if character.isspace():
        return NEWLINE if character == "\n" else SPACE
    if character in ".!?…。！？؟।":
        return STOP
    if character in ",;:'\"()-–—‘’“”«»¿¡，、；：،":
        return PAUSE
    category = unicodedata.category(character)
    if category[0] in "LM":
        return UPPER if category == "Lu" else LOWER
    return DIGIT if category[0] == "N" else SYMBOL


def classify_bytes(
    data: np.ndarray, classifier: Callable[[str], int] = kind_of
) -> np.ndarray:
    """Label each UTF-8 byte with the class that `classifier` assigns to its character."""
    classes = translate(
        data, bytes(classifier(chr(code)) for code in range(128)).ljust(256)
    )
    non_ascii = np.flatnonzero(data >= 128)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    lookup = np.bincount(code_points)
    distinct_codes = np.flatnonzero(lookup)
    lookup[distinct_codes] = [classifier(chr(code)) for code in distinct_codes]
    classes[non_ascii] = np.repeat(
        lookup[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


class Spans(NamedTuple):
    """Byte ranges, such as words. The spans of text `i` are at `offsets[i]:offsets[i + 1]`."""

    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def find_spans(mask: np.ndarray, text_offsets: np.ndarray) -> Spans:
    """Find contiguous runs of True in `mask`, which must be False at the last byte of each text."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[::2].copy()
    return Spans(starts, edges[1::2] - starts, starts.searchsorted(text_offsets))


def read_uint64_at(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte position, zero-padding past the end of `data`."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))[positions]


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each full span, in 8-byte chunks."""
    masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

    def hash_chunks(positions: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        chunks = read_uint64_at(data, positions) & masks[np.minimum(bytes_left, 8)]
        return mix64(chunks ^ mix64(bytes_left))

    hashes = hash_chunks(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    chunk_counts = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, chunk_counts)
    offsets = 8 * concat_ranges(1, chunk_counts)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + offsets, lengths[span_ids] - offsets),
    )
    return hashes
