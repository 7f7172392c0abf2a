"""Vectorised random forest scoring, applying one tree at a time to a batch of rows."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np


class Tree(NamedTuple):
    """A decision tree in preorder, with each node's split column, threshold and class probabilities."""

    tests: list[tuple[int, float | None]]
    shares: np.ndarray

    @classmethod
    def of(cls, nodes: Sequence[Mapping]) -> "Tree":
        """Build a tree from nodes in preorder. Leaves have a `threshold` of None."""
        weights = np.array([node["weights"] for node in nodes])
        totals = weights.sum(axis=1, keepdims=True)
        splits = [(node["column"], node["threshold"]) for node in nodes]
        return cls(splits, weights / np.where(totals > 0, totals, 1))

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return each row's leaf index, evaluated bottom-up with each node selecting one child's result."""
        stack = []
        index_type = np.min_scalar_type(len(self.tests)).type
        for node_id, (column, threshold) in reversed(list(enumerate(self.tests))):
            if threshold is None:
                stack.append(index_type(node_id))
            else:
                left, right = stack.pop(), stack.pop()
                stack.append(
                    left + (columns[column] > threshold).view(np.uint8) * (right - left)
                )
        return stack.pop()


def predict_probability(trees: Sequence[Tree], features: np.ndarray) -> np.ndarray:
    """Return each row's probability of label 1, averaged over the trees."""
    columns = np.ascontiguousarray(features.T)
    votes = np.zeros((len(features), trees[0].shares.shape[1]))
    for tree in trees:
        votes += tree.shares.take(tree.leaves(columns), axis=0)
    return votes[:, 1] / votes.sum(axis=1)
