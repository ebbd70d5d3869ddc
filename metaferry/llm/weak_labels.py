"""Estimate the accuracy of several noisy labellers without ground-truth labels.

Implements the two-class model of Dawid and Skene, "Maximum Likelihood Estimation of Observer
Error-Rates Using the EM Algorithm" (1979). Abstentions are treated as uninformative.
"""

from typing import NamedTuple

import numpy as np

from metaferry.llm.arrays import sigmoid

ABSTAIN, GOOD, BAD = range(3)


class LabelModel(NamedTuple):
    """The prior probability that an item is good, and each labeller's per-class accuracy."""

    prior: float
    accuracy_on_good: np.ndarray
    accuracy_on_bad: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability that an item is good, for each row of votes."""
        good_weights = np.log(self.accuracy_on_good / (1 - self.accuracy_on_bad))
        bad_weights = np.log(self.accuracy_on_bad / (1 - self.accuracy_on_good))
        prior_log_odds = np.log(self.prior / (1 - self.prior))
        return sigmoid(
            prior_log_odds
            + (votes == GOOD) @ good_weights
            - (votes == BAD) @ bad_weights
        )


def fit_label_model(
    votes: np.ndarray, counts: np.ndarray, max_iter: int = 500
) -> LabelModel:
    """Fit the model by expectation-maximisation over distinct vote patterns and their counts.

    The initial model assumes that labellers rarely flag good items and often miss bad ones. Every
    estimate is smoothed with pseudo-counts from that model, for stability when one class is rare.
    """
    initial_model = LabelModel(
        0.8, np.full(votes.shape[1], 0.98), np.full(votes.shape[1], 0.5)
    )

    def smooth_rate(hits, total, prior_rate):
        return (hits + 5 * prior_rate) / (total + 5)

    model, has_voted = initial_model, votes != ABSTAIN
    for _ in range(max_iter):
        good_counts = counts * model.posterior(votes)
        bad_counts = counts - good_counts
        previous_model = model
        model = LabelModel(
            smooth_rate(good_counts.sum(), counts.sum(), initial_model.prior),
            smooth_rate(
                good_counts @ (votes == GOOD),
                good_counts @ has_voted,
                initial_model.accuracy_on_good,
            ),
            smooth_rate(
                bad_counts @ (votes == BAD),
                bad_counts @ has_voted,
                initial_model.accuracy_on_bad,
            ),
        )
        if np.allclose(np.hstack(model), np.hstack(previous_model), rtol=0, atol=1e-9):
            break
    return model
