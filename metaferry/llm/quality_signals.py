"""Inputs to the quality classifier: heuristic labeling function votes and hashed features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from metaferry.llm.arrays import lengths_to_offsets, offsets_to_row_indices, mix64
from metaferry.llm.texts import (
    DIGIT,
    LOWER,
    NEWLINE,
    SPACE,
    STOP,
    SYMBOL,
    UPPER,
    to_line_buffer,
    classify_bytes,
    find_spans,
    hash_spans,
)
from metaferry.llm.weak_labels import ABSTAIN, BAD, GOOD

NUM_FEATURES = 512

# Fractions are unreliable below this word count, so all labeling functions abstain.
_MIN_WORDS = 5


class LabelingFunction(NamedTuple):
    """Votes good if its metric is <= `good_up_to`, bad if >= `bad_from`, and otherwise abstains."""

    good_up_to: float
    bad_from: float


# Each metric is a fraction of words or lines. They overlap by design, so bad text triggers several.
LABELING_FUNCTIONS = {
    "words_with_symbols": LabelingFunction(0.1, 0.25),
    "words_in_capitals": LabelingFunction(0.15, 0.4),
    "words_without_letters": LabelingFunction(0.15, 0.3),
    "words_that_are_not_plain": LabelingFunction(0.2, 0.3),
    "words_like_the_one_before": LabelingFunction(0.1, 0.3),
    "words_like_one_of_the_two_before": LabelingFunction(0.2, 0.4),
    "repeated_word_pairs": LabelingFunction(0.4, 0.6),
    "repeated_word_triples": LabelingFunction(0.35, 0.55),
    "repeated_lines": LabelingFunction(0.35, 0.5),
    "words_that_end_a_sentence": LabelingFunction(0.3, 0.6),
    "words_in_endless_sentences": LabelingFunction(0.3, 0.7),
}


class TextSignals:
    """Word shape and repetition statistics for a block of complete texts."""

    def __init__(self, texts: pa.Array):
        data, offsets = to_line_buffer(texts)
        classes = classify_bytes(data)
        words = find_spans(classes < SPACE, offsets)
        lines = find_spans(classes != NEWLINE, offsets)
        self._offsets = words.offsets
        self._owners = offsets_to_row_indices(words.offsets)
        self.word_counts = np.diff(words.offsets)
        self._lengths = words.lengths
        self._firsts = classes[words.starts]
        self._lasts = classes[words.starts + words.lengths - 1]

        # Build a bitmask of each word's character classes. A leading capital counts as lowercase.
        bits = (np.uint8(1) << classes) * (data & 0xC0 != 0x80)
        bits[words.starts[self._firsts == UPPER]] = 1 << LOWER
        self._kinds = np.bitwise_or.reduceat(bits, words.starts) & (1 << SPACE) - 1

        self._hashes = hash_spans(data, words.starts, words.lengths)
        prev_hashes = self._previous(self._hashes)
        bigrams = mix64(prev_hashes) + self._hashes
        trigrams = mix64(self._previous(bigrams)) + self._hashes
        line_hashes = np.add.reduceat(
            self._hashes, words.starts.searchsorted(lines.starts)
        )
        matches_lag1 = self._hashes == prev_hashes
        matches_lag2 = self._hashes == self._previous(prev_hashes)
        self._repeats = {
            "words_like_the_one_before": self._share(matches_lag1),
            "words_like_one_of_the_two_before": self._share(
                matches_lag1 | matches_lag2
            ),
            "repeated_word_pairs": _duplicate_fraction(bigrams, words.offsets),
            "repeated_word_triples": _duplicate_fraction(trigrams, words.offsets),
            "repeated_lines": _duplicate_fraction(line_hashes, lines.offsets),
        }

    def votes(self) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeling function."""
        has_letter = self._has(LOWER, UPPER)
        ends_sentence = self._lasts == STOP
        sentence_ids = np.cumsum(~self._previous(~ends_sentence))
        metrics = self._repeats | {
            "words_with_symbols": self._share(self._has(SYMBOL)),
            "words_in_capitals": self._share(self._has(UPPER)),
            "words_without_letters": self._share(~has_letter),
            "words_that_are_not_plain": self._share(
                ~has_letter | self._has(UPPER, DIGIT, SYMBOL)
            ),
            "words_that_end_a_sentence": self._share(ends_sentence),
            "words_in_endless_sentences": self._share(
                np.bincount(sentence_ids)[sentence_ids] > 100
            ),
        }
        values = np.stack([metrics[name] for name in LABELING_FUNCTIONS], axis=1)
        good_thresholds, bad_thresholds = np.array(list(LABELING_FUNCTIONS.values())).T
        is_short = self.word_counts[:, None] < _MIN_WORDS
        conditions = [is_short, values <= good_thresholds, values >= bad_thresholds]
        return np.select(conditions, [ABSTAIN, GOOD, BAD], ABSTAIN).astype(np.uint8)

    def features(self) -> np.ndarray:
        """Return one row per text with the rates of hashed word shapes, shape bigrams and repeats.

        Rates are smoothed towards zero, so short texts score close to the classifier's baseline.
        """
        shapes = (self._kinds.astype(np.int64) << 3 | self._firsts) << 3 | self._lasts
        shapes_with_length = shapes << 4 | np.minimum(self._lengths // 2, 15)
        shape_bigrams = 1 << 24 | shapes << 12 | self._previous(shapes)
        num_buckets = NUM_FEATURES - len(self._repeats)
        num_texts = len(self.word_counts)
        counts = np.zeros(num_texts * num_buckets)
        for codes in (shapes_with_length, shape_bigrams):
            buckets = (mix64(codes) >> 32).view(np.int64) * num_buckets >> 32
            counts += np.bincount(
                self._owners * num_buckets + buckets, minlength=len(counts)
            )
        repeat_counts = (
            np.stack(list(self._repeats.values()), axis=1) * self.word_counts[:, None]
        )
        counts = np.hstack([counts.reshape(num_texts, num_buckets), repeat_counts])
        return (counts / (self.word_counts[:, None] + _MIN_WORDS)).astype(np.float32)

    def _has(self, *classes: int) -> np.ndarray:
        return self._kinds & sum(1 << char_class for char_class in classes) != 0

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag `values` by one word, filling with zero at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[self._offsets[:-1][self.word_counts > 0]] = 0
        return shifted

    def _share(self, word_mask: np.ndarray) -> np.ndarray:
        return np.diff(lengths_to_offsets(word_mask)[self._offsets]) / np.maximum(
            self.word_counts, 1
        )


def _duplicate_fraction(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in that text."""
    keys = np.sort(
        offsets_to_row_indices(offsets) << 40 | (hashes >> 24).view(np.int64)
    )
    duplicate_counts = np.bincount(
        keys[1:][keys[1:] == keys[:-1]] >> 40, minlength=len(offsets) - 1
    )
    return duplicate_counts / np.maximum(np.diff(offsets), 1)
