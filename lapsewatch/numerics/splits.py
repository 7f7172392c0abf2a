"""Per-node histograms for blocks of binned rows, and Gini split selection from the merged histograms."""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext

# Each cell is encoded as `2 * bin + label` and must fit in 16 bits.
MAX_BINS = 1 << 15

# The splits from the root to a node, each as (column, last bin that goes left, 0 for left or 1 for right).
Path = tuple[tuple[int, int, int], ...]

# Poisson(1) bootstrap: maps a random 16-bit integer to the number of times a row is sampled.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(1 << 16) + 0.5) / (1 << 16)
).astype(np.uint8)
_FIRST_NONZERO_INDEX = int(np.searchsorted(_POISSON_LOOKUP, 1))


class Split(NamedTuple):
    """A split with the label counts of the node and its `left` child. A node with no `gain` is a leaf."""

    column: int
    last_bin: int
    gain: float
    counts: np.ndarray
    left: np.ndarray

    def branches(self, path: Path) -> list[tuple[Path, np.ndarray]]:
        """Return the path and label counts of each child of the node at `path`."""
        children = enumerate([self.left, self.counts - self.left])
        return [
            ((*path, (self.column, self.last_bin, side)), counts)
            for side, counts in children
        ]


def compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return the midpoints between distinct values, or those after each quantile if there are too many."""
    distinct, counts = np.unique(values.astype(float), return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    quantile_idx = np.searchsorted(
        counts.cumsum(), np.arange(1, n_bins) * len(values) / n_bins
    )
    return midpoints[np.unique(np.minimum(quantile_idx, len(midpoints) - 1))]


def binned(
    edges: list[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin a partition into a single `block`, whose `cells` encode each value as `2 * bin + label`."""
    chunks = []
    for batch in batches:
        *values, labels = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        if np.isnan(values).any():
            raise ValueError("A forest's inputs must not be null or NaN")
        bins = np.array(list(map(np.searchsorted, edges, values)))
        chunks.append((2 * bins + labels).astype(np.uint16))
    if chunks:
        block_id = TaskContext.get().partitionId()
        cells = np.hstack(chunks).tobytes()
        yield pa.record_batch(
            {"block": pa.array([block_id], pa.int32()), "cells": [cells]}
        )


def compute_node_histograms(
    cells: np.ndarray,
    columns_by_node: Mapping[Path, Sequence[int]],
    n_bins: int,
    seed: Sequence[int],
) -> np.ndarray:
    """Count one tree's seeded bootstrap sample by node, candidate column, bin and label.

    Each node passes its row indices to its children, so a split never rescans the rest of the block.
    """
    draws = np.random.default_rng(seed).integers(
        1 << 16, size=cells.shape[1], dtype=np.uint16
    )
    histograms = []
    stack = [((), np.flatnonzero(draws >= _FIRST_NONZERO_INDEX), {})]
    for path, columns in columns_by_node.items():
        while path[: len(stack) - 1] != stack[-1][0]:
            stack.pop()
        for column, last_bin, side in path[len(stack) - 1 :]:
            _, rows, mask_cache = stack[-1]
            if (column, last_bin) not in mask_cache:
                mask_cache[column, last_bin] = (
                    cells[column].take(rows) > 2 * last_bin + 1
                )
            mask = (
                mask_cache[column, last_bin] if side else ~mask_cache[column, last_bin]
            )
            stack.append((path[: len(stack)], rows.compress(mask), {}))
        rows = stack[-1][1]
        sample_weights = _POISSON_LOOKUP.take(draws.take(rows)).astype(float)
        histograms += [
            np.bincount(cells[column].take(rows), sample_weights, 2 * n_bins)
            for column in columns
        ]
    return np.array(histograms, np.int64).reshape(len(columns_by_node), -1, n_bins, 2)


def gini_impurity(weighted_counts: np.ndarray) -> np.ndarray:
    """Return the binary Gini impurity along the last axis, or 0 where the total weight is 0."""
    neg = weighted_counts[..., 0]
    pos = weighted_counts[..., 1]
    return 2 * neg * pos / np.where(neg + pos > 0, neg + pos, 1) ** 2


def find_best_split(
    histogram: np.ndarray,
    columns: Sequence[int],
    class_weights: np.ndarray,
    min_leaf_rows: int,
) -> Split:
    """Return the split with the largest impurity decrease and at least `min_leaf_rows` rows per child.

    `histogram` is one node's entry from `compute_node_histograms`.
    """
    left = histogram.cumsum(axis=1)
    parent = left[0, -1].copy()
    right = parent - left
    impurity = gini_impurity(parent * class_weights)
    decrease = sum(
        side @ class_weights * (impurity - gini_impurity(side * class_weights))
        for side in (left, right)
    )
    decrease[np.minimum(left.sum(axis=2), right.sum(axis=2)) < min_leaf_rows] = 0
    column_idx, last_bin = np.unravel_index(decrease.argmax(), decrease.shape)
    gain = float(decrease[column_idx, last_bin] / (parent @ class_weights or 1))
    return Split(
        columns[column_idx],
        int(last_bin),
        gain,
        parent,
        left[column_idx, last_bin].copy(),
    )
