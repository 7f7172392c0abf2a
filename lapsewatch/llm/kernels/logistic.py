"""Logistic regression on a bounded sample of sparse rows, fitted by Newton-CG."""

from dataclasses import dataclass

import numpy as np


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return np.exp(-np.logaddexp(0, -log_odds))


@dataclass(frozen=True)
class Design:
    """A design matrix: `n_flags` sparse binary columns set at (`rows`, `flags`), then `dense` columns."""

    rows: np.ndarray
    flags: np.ndarray
    n_flags: int
    dense: np.ndarray

    def with_column(self, values: np.ndarray) -> "Design":
        """Return a new matrix with `values` appended as a dense column."""
        return Design(
            self.rows, self.flags, self.n_flags, np.column_stack([self.dense, values])
        )

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product `X @ weights`."""
        sparse = np.bincount(self.rows, weights[self.flags], len(self.dense))
        return sparse + self.dense @ weights[self.n_flags :]

    def transposed_times(self, values: np.ndarray) -> np.ndarray:
        """Compute the matrix-vector product `X.T @ values`."""
        sparse = np.bincount(self.flags, values[self.rows], self.n_flags)
        return np.concatenate([sparse, values @ self.dense])


def _newton_step(
    design: Design, curvature: np.ndarray, l2_penalty: float, gradient: np.ndarray
) -> np.ndarray:
    preconditioner = design.transposed_times(curvature) + l2_penalty
    step, residual = np.zeros_like(gradient), gradient
    direction = residual / preconditioner
    sq_norm = initial_sq_norm = residual @ direction
    for _ in range(50):
        hessian_product = (
            design.transposed_times(curvature * design.times(direction))
            + l2_penalty * direction
        )
        alpha = sq_norm / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        prev_sq_norm = sq_norm
        sq_norm = residual @ (residual / preconditioner)
        if sq_norm < 1e-3 * initial_sq_norm:
            break
        direction = residual / preconditioner + sq_norm / prev_sq_norm * direction
    return step


def fit_logistic(
    design: Design, target: np.ndarray, train_mask: np.ndarray, l2_penalty: float
) -> np.ndarray:
    """Fit weights w that minimise the log loss on `train_mask` rows plus `l2_penalty` / 2 * ||w||^2."""
    target = np.where(train_mask, target, 0.0)

    def compute_loss(weights: np.ndarray) -> float:
        log_odds = design.times(weights)
        row_losses = np.logaddexp(0, log_odds) - target * log_odds
        return row_losses @ train_mask + l2_penalty / 2 * weights @ weights

    weights = np.zeros(design.n_flags + design.dense.shape[1])
    for _ in range(100):
        probs = sigmoid(design.times(weights))
        gradient = (
            design.transposed_times((probs - target) * train_mask)
            + l2_penalty * weights
        )
        if np.abs(gradient).max() < 1e-3:
            break
        step = _newton_step(
            design, probs * (1 - probs) * train_mask, l2_penalty, gradient
        )
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights = weights - step
    return weights
