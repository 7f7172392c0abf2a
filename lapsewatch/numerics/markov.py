"""Smoothing and decoding for hidden Markov models (Rabiner 1989), vectorised across sequences."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa


class HmmParams(NamedTuple):
    """Initial-state (`start`), transition (`move`) and emission (`show`) probabilities."""

    start: np.ndarray
    move: np.ndarray
    show: np.ndarray


def _flatten_sequences(
    sequences: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return the concatenated symbols, the sequence offsets, and the symbol indices for each time step."""
    offsets = sequences.offsets.to_numpy()
    offsets = offsets - offsets[0]
    steps, idx, ends = [], offsets[:-1], offsets[1:]
    while (active := idx < ends).any():
        steps.append(idx[active])
        idx, ends = steps[-1] + 1, ends[active]
    return sequences.flatten().to_numpy(), offsets, steps


def _forward_backward(
    symbols: np.ndarray, steps: list[np.ndarray], weights: np.ndarray, params: HmmParams
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return the state posteriors per position, weighted expected transition counts and log likelihood.

    The backward pass uses probabilities rather than scaled likelihoods, so it cannot overflow.
    """
    posterior = params.show.T[symbols]
    log_likelihood = 0.0
    for t, idx in enumerate(steps):
        joint = posterior[idx] * (
            posterior[idx - 1] @ params.move if t else params.start
        )
        evidence = joint.sum(axis=1)
        posterior[idx], log_likelihood = joint / evidence[
            :, None
        ], log_likelihood + weights[idx] @ np.log(evidence)
    transitions = np.zeros_like(params.move)
    for idx in reversed(steps[1:]):
        pair_probs = posterior[idx - 1, :, None] * params.move
        predicted = pair_probs.sum(axis=1, keepdims=True)
        pair_probs = (
            pair_probs / np.where(predicted > 0, predicted, 1) * posterior[idx, None, :]
        )
        posterior[idx - 1] = pair_probs.sum(axis=2)
        transitions += np.tensordot(weights[idx], pair_probs, 1)
    return posterior / posterior.sum(axis=1, keepdims=True), transitions, log_likelihood


def compute_expected_counts(batch: pa.RecordBatch, params: HmmParams) -> pa.RecordBatch:
    """Run the Baum-Welch E-step on `symbols` sequences, each weighted by its `count`.

    The expected initial-state, transition and emission counts and the log likelihood are flattened
    into a single `total` column, indexed by `place`.
    """
    symbols, offsets, steps = _flatten_sequences(batch["symbols"])
    weights = np.repeat(batch["count"].to_numpy(), np.diff(offsets)).astype(float)
    posterior, transitions, log_likelihood = _forward_backward(
        symbols, steps, weights, params
    )
    weighted = posterior * weights[:, None]
    emissions = [
        np.bincount(symbols, state_weights, params.show.shape[1])
        for state_weights in weighted.T
    ]
    totals = np.concatenate(
        [
            weighted[steps[0]].sum(axis=0),
            transitions.ravel(),
            *emissions,
            [log_likelihood],
        ]
    )
    return pa.record_batch({"place": np.arange(len(totals)), "total": totals})


def _viterbi(
    symbols: np.ndarray, steps: list[np.ndarray], params: HmmParams
) -> np.ndarray:
    with np.errstate(divide="ignore"):
        log_start, log_transition, log_emission = map(np.log, params)
    scores = log_emission.T[symbols]
    scores[steps[0]] += log_start
    for idx in steps[1:]:
        scores[idx] += (scores[idx - 1, :, None] + log_transition).max(axis=1)
    path = scores.argmax(axis=1)
    for idx in reversed(steps[1:]):
        path[idx - 1] = (scores[idx - 1] + log_transition.T[path[idx]]).argmax(axis=1)
    return path


def decode_sequences(batch: pa.RecordBatch, params: HmmParams) -> pa.RecordBatch:
    """Add each sequence's Viterbi `path` and `chance`, the per-step posterior of the highest-index state."""
    symbols, offsets, steps = _flatten_sequences(batch["symbols"])
    posterior, _, _ = _forward_backward(symbols, steps, np.ones(len(symbols)), params)
    new_columns = {
        "path": _viterbi(symbols, steps, params),
        "chance": posterior[:, -1].copy(),
    }
    for name, values in new_columns.items():
        batch = batch.append_column(name, pa.ListArray.from_arrays(offsets, values))
    return batch
