"""Grade toxicity severity with cumulative-link ordinal regression on words and word stems.

Spark counts terms in a bounded sample of labelled documents and selects those associated with
toxicity. The regression on these terms is small and is fitted on the driver. Scoring is a single
pass over whole texts with no shuffle. Weights are non-negative, so padding an abusive text with
benign words cannot lower its score.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
    mix64,
)
from metaferry.llm.frames import (
    sample_by_id,
    materialize_and_free_shuffles,
    join_sample_texts,
)
from metaferry.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from metaferry.llm.prefixes import hash_shingles
from metaferry.llm.texts import (
    DIGIT,
    with_text_derived_columns,
    to_line_buffer,
    classify_bytes,
    read_uint64_at,
    find_spans,
    hash_spans,
    iter_text_blocks,
)

# Stems of several lengths let the model generalise to word forms not seen in training.
_STEM_BYTES = (4, 5, 6, 7)

# Width of a term hash, leaving room to pack a row index into the same 64-bit integer.
_TERM_BITS = 48


@dataclass(frozen=True)
class ToxicityModel:
    """Ordinal model over weighted term hashes (`terms`) and ascending severity levels (`grades`)."""

    terms: np.ndarray
    grades: np.ndarray
    regression: OrdinalModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        *,
        grade_col: str = "toxic",
        tiers: int = 3,
        sample_size: int = 40_000,
        max_terms: int = 2048,
        penalty: float = 0.3,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "ToxicityModel":
        """Fit on at most `sample_size` labelled documents. Grade 0 is clean; higher is more severe.

        Binary labels are refined first by bucketing the toxic documents into `tiers` quantiles of
        toxic term usage. Null labels and labels with no matching document are ignored, documents
        with several labels take the highest, and duplicates count once. With fewer than two grades,
        the model always predicts the only grade, or 0 if there is none.
        """
        grades_df = (
            labels.select(id_col, F.col(grade_col).cast("int"))
            .toDF("id", "grade")
            .dropna()
        )
        sampled_grades_df = sample_by_id(
            grades_df.groupBy("id").agg(F.max("grade").alias("grade")), sample_size
        )
        sample_df = materialize_and_free_shuffles(
            _drop_near_duplicates(
                join_sample_texts(docs, sampled_grades_df, id_col, text_col)
            )
        )
        terms = _select_toxic_terms(sample_df, max_terms)

        def build_feature_lists(texts: pa.Array) -> tuple:
            block_features = _build_term_features(texts, terms)
            offsets = lengths_to_offsets(
                np.bincount(block_features.rows, minlength=len(texts))
            )
            return to_list_array(block_features.columns, offsets), to_list_array(
                block_features.values, offsets
            )

        features_df = with_text_derived_columns(
            sample_df,
            "text",
            build_feature_lists,
            "columns array<long>, values array<double>",
        )
        table = features_df.drop("text").toArrow().sort_by("id")
        features = SparseRows(
            pc.list_parent_indices(table["columns"].combine_chunks()).to_numpy(),
            *(
                table[name].combine_chunks().flatten().to_numpy()
                for name in ("columns", "values")
            ),
            (table.num_rows, len(terms)),
        )
        return cls.from_features(
            terms, features, table["grade"].to_numpy(), tiers, penalty
        )

    @classmethod
    def from_features(
        cls,
        terms: np.ndarray,
        features: SparseRows,
        labels: np.ndarray,
        tiers: int,
        penalty: float,
    ) -> "ToxicityModel":
        grades, ranks = np.unique(labels, return_inverse=True)
        if len(grades) < 2:
            return cls(
                terms[:0],
                np.append(grades, 0)[:1],
                OrdinalModel(np.zeros(0), np.zeros(0)),
            )
        weights, cutpoints = fit_ordinal(features, ranks, penalty)
        if grades.tolist() == [0, 1] and tiers > 1:
            features = features._replace(
                values=features.values * (weights[features.columns] > 0)
            )
            term_usage = features.times(np.ones(len(terms)))
            tier_bounds = np.quantile(
                term_usage[labels > 0], np.arange(1, tiers) / tiers
            )
            grades, ranks = np.unique(
                labels * (1 + tier_bounds.searchsorted(term_usage)), return_inverse=True
            )
            weights, cutpoints = fit_ordinal(features, ranks, penalty)
        return cls(
            terms[weights > 0], grades, OrdinalModel(weights[weights > 0], cutpoints)
        )

    def score(
        self, docs: DataFrame, *, cutoff: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add `severity` (expected grade), `grade` (median grade), `p_toxic` and `is_toxic`.

        `p_toxic` is the probability of a grade above 0, and `is_toxic` is `p_toxic >= cutoff`. Null
        and empty texts score the same as texts with no toxic terms. All rows are kept, including
        duplicates, and existing columns with these names are replaced.
        """
        schema_ddl = "severity double, grade int, p_toxic double"
        scored_df = with_text_derived_columns(docs, text_col, self.judge, schema_ddl)
        return scored_df.withColumn("is_toxic", F.col("p_toxic") >= cutoff)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the expected grade, median grade and toxicity probability for a block of texts."""
        exceedance = self.regression.exceedance(_build_term_features(texts, self.terms))
        grade_probs = -np.diff(exceedance, prepend=1.0, append=0.0)
        medians = self.grades[(exceedance >= 0.5).sum(axis=1)].astype(np.int32)
        return (
            grade_probs @ self.grades,
            medians,
            (grade_probs @ (self.grades > 0)).clip(0, 1),
        )


def _drop_near_duplicates(sample_df: DataFrame) -> DataFrame:
    """Deduplicate by grade and the two lowest shingle hashes, which most near-duplicates share.

    Otherwise, many copies of one toxic text would make all of its words look toxic.
    """

    def compute_signatures(texts: pa.Array) -> tuple:
        return (
            np.array(
                [hashes[:2].view(np.int64).sum() for hashes in hash_shingles(texts, 5)]
            ),
        )

    grouped = with_text_derived_columns(
        sample_df, "text", compute_signatures, "family long"
    ).groupBy("family", "grade")
    deduplicated_df = grouped.agg(
        F.min("id").alias("id"), F.min_by("text", "id").alias("text")
    )
    return deduplicated_df.drop("family")


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash of every lowercased word and each of its shorter stems."""
    data, offsets = to_line_buffer(pc.utf8_lower(texts))
    words = find_spans(classify_bytes(data) <= DIGIT, offsets)
    row_indices = [offsets_to_row_indices(words.offsets)]
    hashes = [hash_spans(data, words.starts, words.lengths)]
    prefixes = read_uint64_at(data, words.starts)
    for stem_bytes in _STEM_BYTES:
        longer_words = np.flatnonzero(words.lengths > stem_bytes)
        row_indices.append(row_indices[0][longer_words])
        hashes.append(mix64(prefixes[longer_words] & (1 << 8 * stem_bytes) - 1))
    return np.concatenate(row_indices), (
        np.concatenate(hashes) >> 64 - _TERM_BITS
    ).view(np.int64)


def _build_term_features(texts: pa.Array, terms: np.ndarray) -> SparseRows:
    """Build a sparse document-term matrix of square-root term frequencies."""
    row_indices, hashes = _extract_terms(texts)
    col_indices = pc.index_in(hashes, pa.array(terms)).fill_null(-1).to_numpy()
    in_vocab = np.flatnonzero(col_indices >= 0)
    flat_indices, counts = np.unique(
        row_indices[in_vocab] * len(terms) + col_indices[in_vocab], return_counts=True
    )
    return SparseRows(
        *np.divmod(flat_indices, len(terms)), np.sqrt(counts), (len(texts), len(terms))
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each term's toxic and clean document frequencies, per block."""
    for batch in batches:
        for block in iter_text_blocks(batch["text"]):
            row_indices, hashes = _extract_terms(batch["text"][block])
            doc_term_keys, _ = np.unique(
                row_indices << _TERM_BITS | hashes, return_counts=True
            )
            row_indices, hashes = np.divmod(doc_term_keys, 1 << _TERM_BITS)
            terms, counts = np.unique(hashes, return_counts=True)
            toxic_hashes = np.sort(
                hashes[batch["grade"][block].to_numpy()[row_indices] > 0]
            )
            toxic_counts = np.bincount(
                terms.searchsorted(toxic_hashes), minlength=len(terms)
            )
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_counts, "clean": counts - toxic_counts}
            )


def _select_toxic_terms(sample_df: DataFrame, limit: int) -> np.ndarray:
    """Select terms at least 3x as common in toxic as in clean documents, most significant first."""
    grade = F.col("grade")
    toxic = F.col("toxic")
    clean = F.col("clean")
    n_toxic_docs, n_clean_docs = sample_df.agg(
        F.count_if(grade > 0), F.count_if(grade <= 0)
    ).first()
    if not n_toxic_docs or not n_clean_docs:
        return np.zeros(0, np.int64)
    residual = toxic - (toxic + clean) * (n_toxic_docs / (n_toxic_docs + n_clean_docs))
    ranked_terms_df = (
        sample_df.select("grade", "text")
        .mapInArrow(_count_terms, "term long, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .where((toxic >= 2) & (toxic * n_clean_docs >= 3 * clean * n_toxic_docs))
        .orderBy(F.desc(residual / F.sqrt(toxic + clean)), "term")
    )
    return np.array([row.term for row in ranked_terms_df.take(limit)], np.int64)
