"""Ordinal (cumulative-link) regression on a bounded sample; logistic regression for two grades."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format, with left and right vector multiplication."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    # Make NumPy defer ``vector @ matrix`` to ``__rmatmul__``.
    __array_ufunc__ = None

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])
            + 0.0
        )

    def __rmatmul__(self, vector: np.ndarray) -> np.ndarray:
        return (
            np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])
            + 0.0
        )


class CumulativeLink(NamedTuple):
    """``P(grade > k) = sigmoid(features @ weights - thresholds[k])``, thresholds ascending."""

    weights: np.ndarray
    thresholds: np.ndarray


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_cumulative_link(
    features: np.ndarray | SparseMatrix,
    grades: np.ndarray,
    n_grades: int,
    penalty: float,
) -> CumulativeLink:
    """Fit ``grades`` from 0 to ``n_grades - 1`` by maximum likelihood with a ridge ``penalty``.

    One all-zero pseudo-observation is added per grade, which keeps the thresholds finite and
    distinct even when some or all grades have no training examples.
    """
    n_samples, n_features = features.shape
    grades = np.concatenate([grades, np.arange(n_grades)]).astype(np.int64)

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:n_features]
        thresholds = np.concatenate([[-np.inf], params[n_features:], [np.inf]])
        if (np.diff(thresholds) <= 0).any():
            return np.inf, params
        scores = np.concatenate([features @ weights, np.zeros(n_grades)])
        lower = thresholds[grades] - scores
        upper = thresholds[grades + 1] - scores
        # Factor sigmoid(upper) - sigmoid(lower) into three terms for numerical stability.
        interval_factor = -np.expm1(lower - upper)
        loss = (
            np.logaddexp(0, -upper) + np.logaddexp(0, lower) - np.log(interval_factor)
        )
        grad_upper = 1 - 1 / interval_factor - sigmoid(-upper)
        grad_lower = 1 / interval_factor - 1 + sigmoid(lower)
        grad_weights = (
            penalty * weights - (grad_upper + grad_lower)[:n_samples] @ features
        )
        grad_thresholds = (
            np.bincount(grades, grad_upper)[:-1] + np.bincount(grades, grad_lower)[1:]
        )
        return loss.sum() + penalty * weights @ weights / 2, np.concatenate(
            [grad_weights, grad_thresholds]
        )

    cumulative_counts = np.bincount(grades).cumsum()[:-1]
    initial_params = np.concatenate(
        [
            np.zeros(n_features),
            np.log(cumulative_counts / (len(grades) - cumulative_counts)),
        ]
    )
    fitted_params = _minimize(loss_and_gradient, initial_params)
    return CumulativeLink(fitted_params[:n_features], fitted_params[n_features:])


def _minimize(
    objective: Objective, params: np.ndarray, max_iter: int = 300
) -> np.ndarray:
    """Minimize a convex objective using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=20)
    loss, gradient = objective(params)
    for _ in range(max_iter):
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        if loss - trial[0] <= 1e-8 * max(loss, 1):
            break
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply the gradient by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / max(1.0, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for step, grad_delta in history:
        direction += (
            alphas.pop() - grad_delta @ direction / (step @ grad_delta)
        ) * step
    return direction
