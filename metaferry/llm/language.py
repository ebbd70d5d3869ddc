"""Compression-based language identification.

Each language has a zstandard raw-content dictionary of its most frequent words. A text is compressed
with each dictionary, and the smallest output determines its language. Low-margin predictions are
rejected. Prediction takes one pass and no shuffle.
"""

import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metaferry.llm.arrays import lengths_to_offsets
from metaferry.llm.frames import hash_bucket, sanitise_utf8
from metaferry.llm.texts import (
    with_text_derived_columns,
    to_line_buffer,
    classify_bytes,
)

UNDETERMINED = "und"

# Without segmenting, a long text would soon back-reference only itself, so only its start would count.
_SEGMENT_BYTES = 2048

# Each language's words are ranked in this many hash buckets to avoid task skew.
_WORD_SHARES = 100

_MAX_LANGUAGES = 256
_OTHER, _MARK, _LETTER = range(3)


@dataclass(frozen=True)
class LanguageModel:
    """Compression dictionaries by language. The most frequent language is first, so it wins ties."""

    dictionaries: dict[str, bytes]
    # Lower levels skip parts of the dictionary and misclassify 5% of texts.
    level: int = 5

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        docs_per_language: int = 1000,
        words_per_language: int = 5000,
        id_col: str = "doc_id",
        text_col: str = "text",
        lang_col: str = "lang",
    ) -> "LanguageModel":
        """Train on the full texts of at most `docs_per_language` sampled ids per language.

        Rows with a null language or id are ignored, as are texts without letters. Raises
        `ValueError` if there are more than 256 languages.
        """
        labelled = docs.select(id_col, lang_col, sanitise_utf8(text_col)).toDF(
            "id", "lang", "text"
        )
        ids = labelled.select("id", "lang").dropna()
        sample_buckets = ids.groupBy("lang", hash_bucket(docs_per_language, "id"))
        sample = sample_buckets.agg(
            F.min_by("id", F.xxhash64("id")).alias("id")
        ).select("id", "lang")
        doc_counts = ids.groupBy("lang").count().orderBy(F.desc("count"), "lang")
        languages = [row.lang for row in doc_counts.take(_MAX_LANGUAGES + 1)]
        if len(languages) > _MAX_LANGUAGES:
            raise ValueError(f"{lang_col} has more than {_MAX_LANGUAGES} values.")

        # Scripts written without spaces yield 24-letter runs instead of words.
        words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{M}]{1,24}"), 0)
        tie_breaker = F.xxhash64("word")
        bucket_window = Window.partitionBy("lang", hash_bucket(_WORD_SHARES, "word"))
        top_words = (
            labelled.join(F.broadcast(sample), ["id", "lang"], "left_semi")
            .select("lang", F.explode(F.array_distinct(words)).alias("word"))
            .groupBy("lang", "word")
            .count()
            .withColumn(
                "rank",
                F.row_number().over(
                    bucket_window.orderBy(F.desc("count"), tie_breaker)
                ),
            )
            .where(F.col("rank") <= -(-words_per_language // _WORD_SHARES))
            .select("count", tie_breaker, "lang", "word")
        )
        # The end of a dictionary is cheapest to reference, so the most frequent words go last.
        vocab = defaultdict(list)
        for *_, lang, word in sorted(top_words.collect()):
            vocab[lang].append(f"{word} ")
        return cls(
            {lang: "".join(vocab[lang]).encode() for lang in languages if lang in vocab}
        )

    def predict(
        self, docs: DataFrame, *, min_margin: float = 0.02, text_col: str = "text"
    ) -> DataFrame:
        """Add `lang_best`, `margin`, `is_rejected` and `lang_pred`, based only on the full text.

        `margin` is the fraction of bytes the best dictionary saves over the runner-up, from 0 to 1.
        Below `min_margin` the prediction is rejected, and `lang_pred` is `und`, not `lang_best`.
        If the text is null or has no letters, or the model is empty, both are `und` and the margin
        is 0. All rows are kept, including duplicates, and columns with these names are replaced.
        """
        scored = with_text_derived_columns(
            docs, text_col, self.judge, "lang_best string, margin double"
        )
        is_rejected = (F.col("margin") < min_margin) | (
            F.col("lang_best") == UNDETERMINED
        )
        prediction = F.when(is_rejected, UNDETERMINED).otherwise(F.col("lang_best"))
        return scored.withColumns({"is_rejected": is_rejected, "lang_pred": prediction})

    def judge(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the best language and its margin for each text in a block."""
        normalised, has_letter = _normalise_texts(texts)
        segment_starts = [
            range(0, len(text) or 1, _SEGMENT_BYTES) for text in normalised
        ]
        segments = [
            text[start:][:_SEGMENT_BYTES]
            for text, starts in zip(normalised, segment_starts)
            for start in starts
        ]
        # With a single language, the baseline is compression without a dictionary.
        candidates = [*self.dictionaries.values(), b"", b""][
            : max(len(self.dictionaries), 2)
        ]
        sizes = np.array(
            [self._sizes(dictionary, segments) for dictionary in candidates]
        )
        sizes = np.add.reduceat(
            sizes, lengths_to_offsets(list(map(len, segment_starts)))[:-1], axis=1
        )
        best = sizes[: len(self.dictionaries) or 1].argmin(axis=0)
        margins = (
            1 - sizes[best, np.arange(len(normalised))] / np.sort(sizes, axis=0)[1]
        )
        has_prediction = has_letter & bool(self.dictionaries)
        labels = pa.array([UNDETERMINED, *self.dictionaries])
        return labels.take((best + 1) * has_prediction), margins * has_prediction

    def _sizes(self, content: bytes, texts: list[np.ndarray]) -> list[int]:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(level=self.level)
        compressor = zstandard.ZstdCompressor(
            self.level, dictionary, write_content_size=False
        )
        return [len(compressor.compress(text)) for text in texts]


def _normalise_texts(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return each text as single-spaced lower-case words, and whether it contains a letter."""
    data, offsets = to_line_buffer(pc.utf8_lower(texts))
    categories = classify_bytes(data, _classify_character)
    in_word = categories != _OTHER
    keep_mask = in_word | np.append(False, in_word[:-1])
    normalised = np.where(in_word, data, ord(" "))[keep_mask]
    lengths = [
        np.count_nonzero(keep_mask[start:end]) for start, end in pairwise(offsets)
    ]
    has_letter = np.maximum.reduceat(categories, offsets[:-1]) == _LETTER
    return np.split(normalised, lengths_to_offsets(lengths)[1:-1]), has_letter


def _classify_character(character: str) -> int:
    return {"L": _LETTER, "M": _MARK}.get(unicodedata.category(character)[0], _OTHER)
