"""Pre-tokenization: split texts into the words to which byte-level BPE merges are applied.

A tokenizer's normalizer and split pattern are slow, but text is repetitive. Texts are therefore
split into chunks at context-independent word boundaries and deduplicated. Most distinct chunks are
a single plain word. The rest go through the tokenizer's own normalizer and pattern, once each.
"""

import json
import re
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from metaferry.llm.arrays import to_binary_array, from_binary
from metaferry.llm.texts import classify_bytes

# Byte-level vocabularies map these bytes to themselves, and the rest to code points from U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
UNICODE_TO_BYTE = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(_UNPRINTABLE, 0x100)
)

# The two common (normalizer, pre-tokenizer) configs for which chunking is known to be safe.
_SPACE_PRESERVING_CONFIG = None, {
    "type": "ByteLevel",
    "add_prefix_space": False,
    "use_regex": True,
}
_LOWERCASE_CONFIG = (
    {
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ]
    },
    {
        "pretokenizers": [
            {
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]
    },
)

_LETTER, _VISIBLE, _SPACE, _NEWLINE, _OTHER = range(5)


def token_to_bytes(token: str) -> bytes:
    """Decode a token from a byte-level vocabulary into its raw bytes."""
    return token.translate(UNICODE_TO_BYTE).encode("latin-1")


class Chunks(NamedTuple):
    """A block of texts as dictionary-encoded chunks, each of which is a sequence of words.

    Special tokens take the chunk IDs after those of the word chunks, in their configured order.
    """

    words: pa.Array
    word_offsets: np.ndarray
    sequence: np.ndarray
    text_offsets: np.ndarray


class WordSplitter:
    """Splits texts according to a tokenizer's `normalizer`, `pre_tokenizer` and `added_tokens`."""

    def __init__(self, config: dict):
        added_tokens = config["added_tokens"]
        if any(
            token[flag]
            for token in added_tokens
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError("Added tokens must match literally.")
        if config["normalizer"] and any(token["normalized"] for token in added_tokens):
            raise ValueError("Added tokens must match before the text is normalized.")
        if "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
            raise ValueError("The tokenizer must be byte-level.")
        self.specials = [token["content"].encode() for token in added_tokens]

        pipeline_config = config["normalizer"], config["pre_tokenizer"]
        self._lowers = _matches_config(pipeline_config, _LOWERCASE_CONFIG)
        self._can_cut = self._lowers or _matches_config(
            pipeline_config, _SPACE_PRESERVING_CONFIG
        )
        empty_model_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []}
        }
        self._steps = Tokenizer.from_str(
            json.dumps(empty_model_config | {"added_tokens": []})
        )

    def split(self, texts: pa.Array) -> Chunks:
        data, text_offsets = from_binary(texts)
        boundaries = self._cuts(data, text_offsets)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        chunks = encoded.dictionary

        special_ids = (
            pc.index_in(chunks, pa.array(self.specials, pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        is_plain = self._are_plain(chunks) & (special_ids < 0)
        plain = np.flatnonzero(is_plain)
        mixed = np.flatnonzero(~is_plain & (special_ids < 0))
        chunk_ids = special_ids + len(plain) + len(mixed)
        chunk_ids[np.append(plain, mixed)] = np.arange(len(plain) + len(mixed))

        plain_words = chunks.take(plain)
        if self._lowers:
            lowercased = pc.utf8_lower(
                pc.ascii_ltrim(plain_words.view(pa.string()), " ")
            )
            plain_words = lowercased.view(pa.binary())
        mixed_words = pa.array(
            [self._words(chunk.decode()) for chunk in chunks.take(mixed).to_pylist()],
            pa.list_(pa.binary()),
        )
        return Chunks(
            pa.concat_arrays([plain_words, mixed_words.flatten()]),
            np.append(
                np.arange(len(plain)), len(plain) + mixed_words.offsets.to_numpy()
            ),
            chunk_ids[encoded.indices.to_numpy()],
            boundaries.searchsorted(text_offsets),
        )

    def _words(self, chunk: str) -> list[bytes]:
        if normalizer := self._steps.normalizer:
            chunk = normalizer.normalize_str(chunk)
        words = self._steps.pre_tokenizer.pre_tokenize_str(chunk)
        return [token_to_bytes(word) for word, _ in words]

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the chunk boundaries.

        Splits after runs of letters and single newlines, before spaces, and around special tokens.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._can_cut:
            classes = classify_bytes(data, _classify_boundary_char)
            is_boundary[1:-1] = (
                (classes[:-1] < classes[1:])
                & (classes[:-1] < _SPACE)
                & (classes[1:] != _OTHER)
            )
            newlines = np.flatnonzero(classes[1:-1] == _NEWLINE) + 1
            is_isolated = (classes[newlines - 1] < _SPACE) & (
                classes[newlines + 1] == _LETTER
            )
            is_boundary[newlines[is_isolated] + 1] = True
        if self.specials:
            longest_first = sorted(self.specials, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in zip(
                text_offsets[:-1].tolist(), text_offsets[1:].tolist()
            ):
                for match in pattern.finditer(data, start, end):
                    is_boundary[match.start() : match.end()] = False
                    is_boundary[list(match.span())] = True
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _are_plain(self, chunks: pa.Array) -> np.ndarray:
        """Return whether each chunk contains only letters, with at most one leading space."""
        data, offsets = from_binary(chunks)
        classes = classify_bytes(data, _classify_boundary_char)
        is_disallowed = classes != _LETTER
        starts = offsets[:-1]
        is_disallowed[starts] &= (classes[starts] != _SPACE) | (np.diff(offsets) == 1)
        return ~np.logical_or.reduceat(is_disallowed, starts) & self._can_cut


def _classify_boundary_char(character: str) -> int:
    """Return the character class used to detect chunk boundaries.

    Only letters that are stable across Unicode versions and normalization count as `_LETTER`.
    """
    is_stable_letter = (
        character < "\u0700" and unicodedata.ucd_3_2_0.category(character)[0] == "L"
    )
    if is_stable_letter and character.isalpha() and len(character.lower()) == 1:
        return _LETTER if unicodedata.is_normalized("NFC", character) else _OTHER
    if "!" <= character <= "~":
        return _VISIBLE
    return {" ": _SPACE, "\n": _NEWLINE}.get(character, _OTHER)


def _matches_config(found, wanted) -> bool:
    """Return whether `found` recursively matches `wanted`, ignoring extra keys in `found`."""
    if isinstance(wanted, dict):
        return isinstance(found, dict) and all(
            _matches_config(found.get(k), wanted[k]) for k in wanted
        )
    if isinstance(wanted, list | tuple):
        return len(found or ()) == len(wanted) and all(
            map(_matches_config, found, wanted)
        )
    return found == wanted
