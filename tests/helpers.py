"""Helpers for writing small test inputs and comparing results with DuckDB and Python references."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from lapsewatch.sources.schemas import INPUT_TABLES


def to_arrow_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Convert rows to an Arrow table with the schema of the input table `name`."""
    schema = to_arrow_schema(INPUT_TABLES[name])
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_inputs(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            to_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    """Return the modification time of every file under `folder`, recursively."""
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def run_sql(input_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the tables in `input_dir`."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    arrow_table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def _sort_key(row: tuple) -> tuple:
    non_float_key = [
        (value is None, str(value)) for value in row if not isinstance(value, float)
    ]
    return non_float_key, [
        str(round(value + 0.0, 7)) for value in row if isinstance(value, float)
    ]


def _values_match(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected


def assert_rows(
    result: DataFrame | list[tuple], expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Assert that the result has exactly the expected rows, in any order.

    Expected values for floating-point columns must be given as floats.
    """
    actual_rows = sorted(
        result if isinstance(result, list) else to_tuples(result), key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for got, want in zip(actual_rows, expected_rows, strict=False):
        is_match = all(
            _values_match(a, b, tolerance) for a, b in zip(got, want, strict=True)
        )
        assert (
            is_match
        ), f"got {got}, expected {want} ({len(actual_rows)} rows for {len(expected_rows)})"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(result: DataFrame, input_dir: str, sql: str) -> None:
    """Assert that the result has the same column names, types and rows as the DuckDB query."""
    actual = result.toArrow()
    expected = run_sql(input_dir, sql)
    actual_fields = [(field.name, field.type) for field in actual.schema]
    assert actual_fields == [
        (field.name, field.type) for field in expected.schema
    ], expected.schema
    assert_rows(to_tuples(actual), to_tuples(expected))


def auc(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Compute ROC AUC: the fraction of correctly ranked positive-negative pairs, ties counting half."""
    is_positive = np.asarray(labels) == 1
    n_positive = is_positive.sum()
    n_negative = (~is_positive).sum()
    rank_sum = pd.Series(np.asarray(scores)).rank().to_numpy()[is_positive].sum()
    return (rank_sum - n_positive * (n_positive + 1) / 2) / (n_positive * n_negative)


def sigmoid(z: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -z))


def minimise_log_loss(
    design: np.ndarray, targets: np.ndarray, weights: np.ndarray, penalties: np.ndarray
) -> np.ndarray:
    """Return the coefficients that minimise the weighted log loss plus a per-coefficient L2 penalty."""

    def objective(beta: np.ndarray) -> float:
        z = design @ beta
        return weights @ (np.logaddexp(0, z) - targets * z) + penalties @ beta**2 / 2

    beta = np.zeros(design.shape[1])
    for _ in range(100):
        p = sigmoid(design @ beta)
        gradient = design.T @ (weights * (p - targets)) + penalties * beta
        hessian = (design.T * (weights * p * (1 - p))) @ design + np.diag(penalties)
        step = np.linalg.lstsq(hessian, gradient, rcond=None)[0]
        while objective(beta - step) > objective(beta) + 1e-9:
            step /= 2
        beta -= step
    return beta


class ExactRegression:
    """Single-node reference for the primary logistic regression model, fitted with Newton's method."""

    def __init__(
        self, inputs: pd.DataFrame, labels: pd.Series, loss_weight: float = 0.5
    ) -> None:
        features = inputs.to_numpy(float)
        self.labels = labels.to_numpy(float)
        self.center = features.mean(axis=0)
        self.spread = np.where(np.ptp(features, axis=0) > 0, features.std(axis=0), 1.0)
        self.design = self._design(inputs)
        class_sizes = np.where(
            self.labels == 1, self.labels.sum(), (1 - self.labels).sum()
        )
        self.weights = loss_weight * len(labels) / (2 * class_sizes)
        self.penalties = np.append(np.ones(features.shape[1]), 0.0)
        self.beta = minimise_log_loss(
            self.design, self.labels, self.weights, self.penalties
        )

    def _design(self, inputs: pd.DataFrame) -> np.ndarray:
        scaled = (inputs.to_numpy(float) - self.center) / self.spread
        return np.column_stack([scaled, np.ones(len(inputs))])

    def scores(self, inputs: pd.DataFrame) -> np.ndarray:
        return sigmoid(self._design(inputs) @ self.beta)

    def objective(self, beta: np.ndarray) -> float:
        z = self.design @ beta
        return (
            self.weights @ (np.logaddexp(0, z) - self.labels * z)
            + self.penalties @ beta**2 / 2
        )


def fit_exact_platt(
    labels: Sequence[int], scores: Sequence[float]
) -> tuple[float, float]:
    """Fit Platt scaling and return the slope and intercept."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    n_positive = labels.sum()
    n_negative = (1 - labels).sum()
    targets = np.where(
        labels == 1, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
    )
    if np.ptp(scores) == 0:
        return 0.0, math.log(targets.mean() / (1 - targets.mean()))
    design = np.column_stack(
        [(scores - scores.mean()) / scores.std(), np.ones(len(scores))]
    )
    slope, intercept = minimise_log_loss(
        design, targets, np.ones(len(scores)), np.zeros(2)
    )
    return slope / scores.std(), intercept - slope * scores.mean() / scores.std()
