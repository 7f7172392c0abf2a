"""Vectorised weighted log loss, gradient and Hessian for a partition."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

LOSS_SUMS_SCHEMA = "place long, loss double, gradient double, hessian array<double>"


def loss_lines(
    point: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's loss, gradient and Hessian at `point`, with one row per coefficient.

    Input columns are the features, followed by the weights for class 1 and class 0.
    """
    dim = len(point)
    loss = np.zeros(dim)
    gradient = np.zeros(dim)
    hessian = np.zeros((dim, dim))
    for batch in batches:
        *features, pos_weight, neg_weight = (
            column.to_numpy(zero_copy_only=False) for column in batch.columns
        )
        design = np.array([*features, np.ones(len(batch))])
        # Skip rows containing nulls, matching SQL SUM semantics.
        if any(column.null_count for column in batch.columns):
            valid = np.all(
                [np.asarray(column.is_valid()) for column in batch.columns], axis=0
            )
            design = design[:, valid]
            pos_weight = pos_weight[valid]
            neg_weight = neg_weight[valid]
        z = point @ design
        exp_term = np.exp(-np.abs(z))
        pos_prob, neg_prob = (
            np.where(mask, 1, exp_term) / (1 + exp_term) for mask in (z >= 0, z <= 0)
        )
        loss += np.sum(
            (pos_weight + neg_weight) * np.log1p(exp_term)
            + np.maximum(neg_weight * z, -pos_weight * z)
        )
        gradient += design @ (neg_weight * pos_prob - pos_weight * neg_prob)
        hessian += (
            design * ((pos_weight + neg_weight) * pos_prob * neg_prob)
        ) @ design.T
    yield pa.record_batch(
        {
            "place": np.arange(dim),
            "loss": loss,
            "gradient": gradient,
            "hessian": hessian.tolist(),
        }
    )
