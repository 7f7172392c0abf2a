"""Exact Shapley values for tree ensembles (TreeSHAP, Lundberg et al. 2020), computed per leaf.

A leaf's contribution to the value of a feature coalition is a product with one factor per feature on
its path. For a feature in the coalition, the factor indicates whether the row satisfies its split
conditions; otherwise it is the fraction of training weight that satisfied them. The Shapley values of
this product depend only on which conditions the row satisfies, so they are precomputed in a lookup
table indexed by a bitmask of those conditions.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa

# Leaves grouped by the exact set of features on their path. Each entry holds the leaf values and, with
# one column per feature, the bounds `low < x <= high` and the fractions of training weight.
Leaves = Mapping[tuple[int, ...], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

_LEAF_BATCH_SIZE = 32


def _build_shapley_tables(values: np.ndarray, fractions: np.ndarray) -> np.ndarray:
    """Return Shapley values by leaf, bitmask and feature. Bit k is set if condition k is satisfied.

    Each value is the feature's marginal contribution, integrated over the probability (0 to 1) that
    each other feature is present. The integrand is a polynomial, so Gauss-Legendre quadrature is exact.
    """
    depth = fractions.shape[1]
    satisfied = np.arange(1 << depth)[:, None] >> np.arange(depth) & 1
    deltas = satisfied - fractions[:, None, :]
    integral = 0.0
    for point, weight in zip(
        *np.polynomial.legendre.leggauss((depth + 1) // 2), strict=True
    ):
        factors = fractions[:, None, :] + deltas * (point + 1) / 2
        integral = integral + weight / 2 * factors.prod(axis=2, keepdims=True) / factors
    return values[:, None, None] * deltas * integral


def compute_shapley_values(features: np.ndarray, leaves: Leaves) -> np.ndarray:
    """Return the contribution of each feature to each row's prediction."""
    columns = np.ascontiguousarray(features.T)
    result = np.zeros(features.shape)
    for path_features, arrays in leaves.items():
        total = np.zeros((len(features), len(path_features)))
        dtype = np.min_scalar_type((1 << len(path_features)) - 1)
        for start in range(0, len(arrays[0]) if path_features else 0, _LEAF_BATCH_SIZE):
            values, lows, highs, fractions = (
                array[start : start + _LEAF_BATCH_SIZE] for array in arrays
            )
            bitmasks = np.zeros((len(values), len(features)), dtype)
            for bit, x in enumerate(columns[list(path_features)]):
                satisfied = (x > lows[:, bit, None]) & (x <= highs[:, bit, None])
                bitmasks += satisfied * dtype.type(1 << bit)
            for table, bitmask in zip(
                _build_shapley_tables(values, fractions), bitmasks, strict=True
            ):
                total += table.take(bitmask, axis=0)
        result[:, list(path_features)] += total
    return result


def with_contributions(batch: pa.RecordBatch, leaves: Leaves) -> pa.RecordBatch:
    """Append a `contributions` list column with the Shapley values of the `inputs` list column."""
    features = batch["inputs"].flatten().to_numpy().reshape(len(batch), -1)
    offsets = np.arange(len(batch) + 1, dtype=np.int32) * features.shape[1]
    contributions = pa.ListArray.from_arrays(
        offsets, compute_shapley_values(features, leaves).ravel()
    )
    return batch.append_column("contributions", contributions)
