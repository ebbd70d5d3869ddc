"""Cumulative-link ordinal regression on sparse rows: `P(grade > k) = sigmoid(w x - cut[k])`."""

from typing import NamedTuple

import numpy as np

from metaferry.llm.arrays import sigmoid


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


class OrdinalModel(NamedTuple):
    """A weight vector shared by all grades, and ascending cutpoints between the grades."""

    weights: np.ndarray
    cuts: np.ndarray

    def exceedance(self, features: SparseRows) -> np.ndarray:
        """Return `P(grade > k)` for each row and each grade `k` except the highest."""
        return sigmoid(features.times(self.weights)[:, None] - self.cuts)


def fit_ordinal(
    features: SparseRows, grades: np.ndarray, penalty: float, steps: int = 600
) -> OrdinalModel:
    """Fit by maximum likelihood with Adam. Every grade from 0 to the highest must be present.

    Weights are non-negative and L1-regularised by `penalty`, which leaves most of them at zero.
    """
    n_features = features.shape[1]
    cum_probs = np.bincount(grades).cumsum()[:-1] / len(grades)
    # Store each cutpoint as a delta from the previous one, so ordering becomes a bound constraint.
    cut_deltas = np.diff(np.log(cum_probs / (1 - cum_probs)), prepend=0)
    parameters = np.append(np.zeros(n_features), cut_deltas)
    lower_bounds = np.append(
        np.zeros(n_features), np.where(np.arange(len(cut_deltas)), 1e-3, -np.inf)
    )
    moment1 = np.zeros_like(parameters)
    moment2 = np.zeros_like(parameters)
    for step in range(1, steps + 1):
        model = OrdinalModel(parameters[:n_features], parameters[n_features:].cumsum())
        weight_grad, cut_grad = _loss_gradient(model, features, grades)
        gradient = np.append(weight_grad + penalty, cut_grad[::-1].cumsum()[::-1])
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.95 * moment2 + 0.05 * gradient**2
        update = (
            moment1 / (1 - 0.9**step) / (np.sqrt(moment2 / (1 - 0.95**step)) + 1e-8)
        )
        parameters = np.maximum(
            parameters - 0.3 * (1 - step / steps) * update, lower_bounds
        )
    return OrdinalModel(parameters[:n_features], parameters[n_features:].cumsum())


def _loss_gradient(
    model: OrdinalModel, features: SparseRows, grades: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    scores = features.times(model.weights)
    bounds = np.r_[-np.inf, model.cuts, np.inf]
    p_at_least = sigmoid(scores - bounds[grades])
    p_above = sigmoid(scores - bounds[grades + 1])
    # This form avoids dividing by the probability of the observed grade, which may underflow.
    gap_term = (1 / np.expm1(np.diff(bounds)))[grades]
    lower_cut_grad = np.bincount(
        grades, 1 - p_at_least + gap_term, len(model.cuts) + 1
    )[1:]
    upper_cut_grad = np.bincount(grades, p_above + gap_term, len(model.cuts) + 1)[:-1]
    return (
        features.transposed_times(p_at_least + p_above - 1),
        lower_cut_grad - upper_cut_grad,
    )
