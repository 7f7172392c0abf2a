"""Change point detection: optimal partitioning of daily coverage series into constant-mean segments."""

import numpy as np
import pyarrow as pa

SEGMENTS_SCHEMA = """
    patient_id string, segment_no long, start long, stop long, days_covered long, previous_pdc double
"""

# Total costs within this tolerance of the minimum are treated as ties.
_TIE_TOLERANCE = 1e-9


def _find_next_change_points(
    candidates: np.ndarray, cum_covered: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the index of the optimal next change point after each candidate.

    All series must have the same number of candidates. `cum_covered` counts the covered days before
    each candidate. Iterating backwards gives the required tie-break order: fewest segments, then
    earliest next change point.
    """
    rows = np.arange(len(candidates))
    min_cost, chosen_cost = np.zeros((2, *candidates.shape))
    n_segments, next_idx = np.zeros((2, *candidates.shape), np.int64)
    for i in reversed(range(candidates.shape[1] - 1)):
        suffix = np.s_[:, i + 1 :]
        n_days = candidates[suffix] - candidates[:, [i]]
        n_covered = cum_covered[suffix] - cum_covered[:, [i]]
        cost = n_covered * (n_days - n_covered) / n_days + penalty
        totals, min_cost[:, i] = cost + chosen_cost[suffix], (
            cost + min_cost[suffix]
        ).min(axis=1)
        ties = (
            totals
            <= np.maximum(min_cost[:, i] + _TIE_TOLERANCE, totals.min(axis=1))[:, None]
        )
        best = np.where(ties, n_segments[suffix], candidates.shape[1]).argmin(axis=1)
        chosen_cost[:, i], next_idx[:, i] = totals[rows, best], i + 1 + best
        n_segments[:, i] = n_segments[suffix][rows, best] + 1
    return next_idx


def find_optimal_segments(batch: pa.RecordBatch, penalty: float) -> pa.RecordBatch:
    """Segment each patient's `days` series and return rows matching `SEGMENTS_SCHEMA`.

    `days` values must be equal-length strings of 0s and 1s, each with at least one 1. A series starts
    on its first covered day. The cost is concave in a change point's position within a run of equal
    values, so an optimal change point never falls inside a run and only run boundaries are searched.
    """
    encoded = "".join(batch["days"].to_pylist()).encode()
    days = np.frombuffer(encoded, np.uint8).reshape(len(batch), -1) == ord("1")
    prefix_sums = np.pad(days, ((0, 0), (1, 0))).cumsum(axis=1, dtype=np.int32)
    is_candidate = np.pad(
        np.diff(days, axis=1, prepend=False), ((0, 0), (0, 1)), constant_values=True
    )
    n_candidates = is_candidate.sum(axis=1)
    segments = []
    for count in np.unique(n_candidates):
        group_rows = np.flatnonzero(n_candidates == count)
        candidates = np.nonzero(is_candidate[group_rows])[1].reshape(-1, count)
        cum_covered = prefix_sums[group_rows[:, None], candidates].astype(np.int64)
        next_idx = _find_next_change_points(candidates, cum_covered, penalty)
        rows = np.arange(len(group_rows))
        i = np.zeros(len(group_rows), np.int64)
        segment_no = 1
        previous_pdc = np.full(len(group_rows), np.nan)
        while len(rows):
            j = next_idx[rows, i]
            start = candidates[rows, i]
            stop = candidates[rows, j]
            n_covered = cum_covered[rows, j] - cum_covered[rows, i]
            segments.append(
                (
                    group_rows[rows],
                    np.full(len(rows), segment_no),
                    start,
                    stop,
                    n_covered,
                    previous_pdc,
                )
            )
            has_next = j < count - 1
            segment_no = segment_no + 1
            rows = rows[has_next]
            i = j[has_next]
            previous_pdc = (n_covered / (stop - start))[has_next]
    patient_idx, *arrays = map(np.concatenate, zip(*segments, strict=True))
    columns = [
        batch["patient_id"].take(patient_idx),
        *(pa.array(x, from_pandas=True) for x in arrays),
    ]
    return pa.record_batch(
        columns, names=[field.split()[0] for field in SEGMENTS_SCHEMA.split(",")]
    )
