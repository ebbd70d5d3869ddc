"""A weakly supervised text quality classifier that needs no manual labels.

Heuristic labeling functions vote on every document. Spark counts the vote patterns across the
corpus (at most 3^n for n labeling functions), and expectation-maximisation estimates each
function's accuracy from the counts. The posterior labels of a bounded sample then train a linear
model on hashed features, which can also score texts on which all labeling functions abstain.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metaferry.llm.arrays import matrix_to_binary, from_binary, sigmoid
from metaferry.llm.frames import sample_by_id, join_sample_texts
from metaferry.llm.quality_signals import NUM_FEATURES, LABELING_FUNCTIONS, TextSignals
from metaferry.llm.texts import with_text_derived_columns
from metaferry.llm.weak_labels import LabelModel, fit_label_model
from metaferry.session import side_by_side


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model and the linear classifier trained on its probabilistic labels."""

    labellers: LabelModel
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        *,
        sample_size: int = 10_000,
        penalty: float = 0.01,
        id_col: str = "doc_id",
        text_col: str = "text",
    ) -> "QualityModel":
        """Fit the label model on all documents and the classifier on at most `sample_size`.

        If `docs` is empty, the model classifies every text with at least one word as good.
        """
        votes = with_text_derived_columns(
            docs.select(text_col), text_col, _compute_votes, "votes binary"
        )
        ids = sample_by_id(docs.select(F.col(id_col).alias("id")), sample_size)
        texts = join_sample_texts(docs, ids, id_col, text_col)
        examples = with_text_derived_columns(
            texts, "text", _compute_votes_and_features, "votes binary, features binary"
        )
        patterns, sample = side_by_side(
            docs.sparkSession,
            votes.groupBy("votes").count().toArrow,
            examples.drop("text").toArrow,
        )
        patterns = patterns.sort_by("votes")
        sample = sample.sort_by("id")

        label_model = fit_label_model(
            _to_vote_matrix(patterns), patterns["count"].to_numpy()
        )
        features = from_binary(sample["features"], np.float32)[0].reshape(
            -1, NUM_FEATURES
        )
        coefs = _fit_logistic(
            features, label_model.posterior(_to_vote_matrix(sample)), penalty
        )
        return cls(label_model, coefs[:-1], coefs[-1])

    def score(
        self, docs: DataFrame, *, cutoff: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add `quality_score`, the probability that the full text is good, and `is_good`.

        `is_good` is true for scores of at least `cutoff`. Null texts and texts without words score
        0. All rows are preserved, including duplicates, and existing columns with these names are
        overwritten.
        """
        scored = with_text_derived_columns(
            docs, text_col, self.judge, "quality_score double"
        )
        return scored.withColumn("is_good", F.col("quality_score") >= cutoff)

    def judge(self, texts: pa.Array) -> tuple[np.ndarray]:
        """Compute the quality scores for a block of texts."""
        signals = TextSignals(texts)
        return (
            sigmoid(signals.features() @ self.weights + self.bias)
            * (signals.word_counts > 0),
        )


def _compute_votes(texts: pa.Array) -> tuple:
    return (matrix_to_binary(TextSignals(texts).votes()),)


def _compute_votes_and_features(texts: pa.Array) -> tuple:
    signals = TextSignals(texts)
    return matrix_to_binary(signals.votes()), matrix_to_binary(signals.features())


def _to_vote_matrix(table: pa.Table) -> np.ndarray:
    return from_binary(table["votes"])[0].reshape(-1, len(LABELING_FUNCTIONS))


def _fit_logistic(
    features: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit ridge logistic regression on soft targets using Newton's method.

    Returns the weights, with the bias as the last element.
    """
    design = np.hstack([features, np.ones((len(features), 1), np.float32)])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probabilities = sigmoid(design @ weights.astype(np.float32))
        gradient = (probabilities - targets).astype(
            np.float32
        ) @ design + penalty * weights
        scaled = design * np.sqrt(probabilities * (1 - probabilities))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + penalty * np.eye(len(weights)), gradient
        )
        weights -= step
        if step @ gradient < 1e-3:
            break
    return weights
