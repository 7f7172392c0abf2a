"""Minimise a log loss with few coefficients using Newton's method, with one aggregation per step.

Spark ML's logistic regression uses L-BFGS, which handles many coefficients well but is sensitive to
feature scaling. A single house account dominates the standard deviation of the count features,
increasingly so as the data grows, and L-BFGS then needs hundreds of passes or stops well short of
the minimum. Newton's method is scale-invariant and converges in about ten passes.
"""

import math
from collections.abc import Sequence
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from lapsewatch.numerics.log_loss import LOSS_SUMS_SCHEMA, loss_lines

MAX_PASSES = 1_000

# Convergence thresholds, relative to the loss. Stop when a step's predicted decrease is below
# _TOLERANCE, or when it is below _NOISE and the decrease is lost to rounding error in the sums.
_TOLERANCE, _NOISE = 1e-14, 1e-9


def log_loss_sums(
    df: DataFrame, feature_cols: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's weighted log loss, gradient and Hessian, with one row per coefficient.

    `df` must contain `feature_cols`, the per-class weights `as_1` and `as_0`, and the array `point`,
    which holds the feature coefficients followed by the intercept. The two class probabilities are
    computed separately to preserve precision near 1. Summing the Hessian row by row keeps the
    aggregate narrow enough for whole-stage code generation.
    """
    factors = [*(f"`{name}`" for name in feature_cols), "1D"]
    log_odds = " + ".join(f"point[{i}] * {x}" for i, x in enumerate(factors))
    hessian_row = ", ".join(f"sum(curvature * factor * {x})" for x in factors)
    return (
        df.selectExpr("*", f"{log_odds} AS z")
        .selectExpr(
            "*", "1 / (1 + exp(-z)) AS chance_1", "1 / (1 + exp(z)) AS chance_0"
        )
        .selectExpr(
            "*",
            "(as_1 + as_0) * log1p(exp(-abs(z))) + greatest(as_0 * z, -as_1 * z) AS loss",
            "as_0 * chance_1 - as_1 * chance_0 AS slope",
            "(as_1 + as_0) * chance_1 * chance_0 AS curvature",
        )
        .selectExpr("*", f"posexplode(array({', '.join(factors)})) AS (place, factor)")
        .groupBy(*by, "place")
        .agg(
            F.expr("sum(loss) AS loss"),
            F.expr("sum(slope * factor) AS gradient"),
            F.expr(f"array({hessian_row}) AS hessian"),
        )
    )


def compute_batched_loss_sums(
    df: DataFrame, feature_cols: Sequence[str], coefficients: np.ndarray
) -> DataFrame:
    """Compute `log_loss_sums` over all rows at `coefficients`, using matrix products in each task.

    This is cheaper per row but has more overhead per task, so it suits large partitions.
    """
    partial_sums_df = df.select(*feature_cols, "as_1", "as_0").mapInArrow(
        partial(loss_lines, coefficients), LOSS_SUMS_SCHEMA
    )
    return partial_sums_df.groupBy("place").agg(
        F.sum("loss").alias("loss"),
        F.sum("gradient").alias("gradient"),
        F.array(*(F.sum(F.col("hessian")[i]) for i in range(len(coefficients)))).alias(
            "hessian"
        ),
    )


class NewtonSolver:
    """Damped Newton solver for the coefficients (intercept last) that minimise an L2-penalised loss.

    The penalty is `ridge` times half the sum of squared coefficients, excluding the intercept. Pass
    `intercept=None` to fit without one. Until `done` is true, evaluate the loss at `point` and call
    `advance` with the `log_loss_sums` rows, or `descend` for any other convex loss.
    """

    def __init__(
        self, n_features: int, intercept: float | None = 0.0, ridge: float = 0.0
    ) -> None:
        unpenalized = [] if intercept is None else [intercept]
        self.point = np.append(np.zeros(n_features), unpenalized)
        self.done = False
        self._penalties = np.append(
            np.full(n_features, ridge), np.zeros(len(unpenalized))
        )
        self._best_point = self.point
        self._best_loss = math.inf
        self._step = np.zeros_like(self.point)
        self._promised = math.inf
        self._stride = 1.0
        self._passes = 0

    def advance(self, loss_sums: Sequence[Row]) -> None:
        """Run one iteration using the `log_loss_sums` rows evaluated at the current point."""
        rows = sorted(loss_sums, key=lambda row: row.place)
        gradient, hessian = (
            [row[name] for row in rows] for name in ("gradient", "hessian")
        )
        self.descend(rows[0].loss, np.array(gradient), np.array(hessian))

    def descend(self, loss: float, gradient: np.ndarray, hessian: np.ndarray) -> None:
        """Take a Newton step, or backtrack by halving the last step if it did not reduce the loss.

        After backtracking, the step size gradually returns to 1.
        """
        self._passes += 1
        loss = loss + self._penalties @ self.point**2 / 2
        if self._passes > MAX_PASSES or not math.isfinite(loss):
            raise ValueError(
                f"The fit does not converge: loss {loss} in pass {self._passes}"
            )

        if loss < self._best_loss:
            gradient = gradient + self._penalties * self.point
            hessian = hessian + np.diag(self._penalties)
            self._best_point, self._best_loss = self.point, loss
            self._step = _solve_newton_step(hessian, gradient)
            self._promised = abs(gradient @ self._step)
            self._stride = min(4 * self._stride, 1.0)
            self.done = self._promised <= _TOLERANCE * loss
        elif (
            max(self._stride * self._promised, loss - self._best_loss) <= _NOISE * loss
        ):
            self.done = True
        else:
            self._stride /= 2
        self.point = self._best_point - self._stride * self._step


def _solve_newton_step(hessian: np.ndarray, gradient: np.ndarray) -> np.ndarray:
    """Solve for the Newton step. Diagonal jitter keeps an all-zero feature's coefficient at exactly 0."""
    diagonal = np.diag(hessian)
    return np.linalg.solve(
        hessian + np.diag(np.where(diagonal > 0, diagonal * 1e-15, 1)), gradient
    )
