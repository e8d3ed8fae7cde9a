"""The cumulative-link model with a logistic link (McCullagh, 1980), on sparse binary features.

``P(grade > k) = sigmoid(score - thresholds[k])``, where the score is the sum of the weights of an
example's features. All thresholds share the same weights.
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 1_000
LBFGS_HISTORY_SIZE = 20
TOLERANCE = 1e-9


class SparseFeatureMatrix(NamedTuple):
    """A sparse binary matrix in COO format: example ``rows[i]`` has feature ``features[i]``."""

    rows: np.ndarray
    features: np.ndarray
    shape: tuple[int, int]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, weights[self.features], self.shape[0])


def fit_cumulative_link(
    examples: SparseFeatureMatrix, grades: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the weights and ascending thresholds by maximum likelihood with a ridge penalty.

    Every grade from 0 to the highest must occur.
    """
    counts = np.bincount(grades)
    n_features = examples.shape[1]

    def compute_loss_and_grad(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = np.split(params, [n_features])
        # Grade k lies between cutpoints[k] and cutpoints[k + 1]. Its probability, a difference of two
        # sigmoids, is computed as the equivalent sigmoid(-upper) * sigmoid(-lower) * (1 - exp(-gap)).
        cutpoints = np.concatenate([[-np.inf], thresholds, [np.inf]])
        if (gaps := np.diff(cutpoints)).min() <= 0:
            return np.inf, params
        scores = examples.scores(weights)
        gap_factors = -np.expm1(-gaps)
        upper, lower = scores - cutpoints[grades + 1], cutpoints[grades] - scores
        nll = (
            np.logaddexp(0, upper).sum()
            + np.logaddexp(0, lower).sum()
            - counts @ np.log(gap_factors)
        )

        upper, lower, gap_terms = (
            _sigmoid(upper),
            _sigmoid(lower),
            counts * (1 - gap_factors) / gap_factors,
        )
        weight_grad = np.bincount(
            examples.features, (upper - lower)[examples.rows], n_features
        )
        lower_sums, upper_sums = (
            np.bincount(grades, terms) + gap_terms for terms in (lower, upper)
        )
        grad = np.append(
            weight_grad + ridge * weights, lower_sums[1:] - upper_sums[:-1]
        )
        return nll + ridge * weights @ weights / 2, grad

    cumulative_probs = np.cumsum(counts)[:-1] / len(grades)
    initial_params = np.append(
        np.zeros(n_features), np.log(cumulative_probs / (1 - cumulative_probs))
    )
    weights, thresholds = np.split(
        _minimize_lbfgs(compute_loss_and_grad, initial_params), [n_features]
    )
    return weights, thresholds


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a convex loss by L-BFGS with backtracking line search. ``loss_fn`` returns (loss, gradient)."""
    loss, grad = loss_fn(params)
    history = deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -grad, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        if history:
            param_delta, grad_delta = history[-1]
            step = step * (param_delta @ grad_delta) / (grad_delta @ grad_delta)
        for (param_delta, grad_delta), alpha in zip(history, reversed(alphas)):
            step = (
                step
                + (alpha - grad_delta @ step / (param_delta @ grad_delta)) * param_delta
            )

        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * grad @ step:
            step = step / 2
        if loss - trial[0] <= TOLERANCE * loss:
            break
        history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2
