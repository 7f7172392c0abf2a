"""Tests that compare change points, hidden states and frequent sequences with brute-force references."""

import json
import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from functools import reduce
from itertools import combinations, pairwise, product
from operator import or_

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.models.habits import INITIAL_HMM_PARAMS, OBSERVATIONS, HIDDEN_STATES
from lapsewatch.numerics import markov, projection
from lapsewatch.numerics.partitioning import find_optimal_segments
from lapsewatch.operators.patterns import Mining
from lapsewatch.plans import behaviour, measures_sql
from lapsewatch.study import DRUG_CLASSES, STUDY_END, STUDY_START
from tests.helpers import assert_rows, run_sql, to_tuples


def read_cohort_fills(input_dir: str) -> list[dict]:
    return run_sql(
        input_dir, "FROM refills SEMI JOIN patients USING (patient_id)"
    ).to_pylist()


@pytest.mark.parametrize(
    "penalty", [Fraction(1, 2), Fraction(2, 3), Fraction(1)], ids=str
)
def test_optimal_segments_match_brute_force_including_ties(penalty):
    series = [f"{number:08b}" for number in range(1, 256)]
    segments = find_optimal_segments(
        pa.record_batch({"patient_id": series, "days": series}), float(penalty)
    )
    starts = (
        segments.to_pandas()
        .sort_values("segment_no")
        .groupby("patient_id")
        .start.agg(tuple)
    )
    for days in series:
        first_covered = days.index("1")

        def sort_key(cuts: tuple[int, ...], days: str = days) -> tuple:
            parts = (days[a:b] for a, b in pairwise([*cuts, len(days)]))
            cost = sum(
                Fraction(part.count("1") * part.count("0"), len(part)) + penalty
                for part in parts
            )
            return cost, len(cuts), cuts

        candidates = (
            (first_covered, *extra_cuts)
            for n in range(8)
            for extra_cuts in combinations(range(first_covered + 1, 8), n)
        )
        assert starts[days] == min(candidates, key=sort_key)


def test_change_points_match_daily_dynamic_programming_reference(
    spark, odd_dir, as_if_large
):
    coverage = defaultdict(lambda: np.zeros((STUDY_END - STUDY_START).days, int))
    expected = []
    for fill in read_cohort_fills(odd_dir):
        if fill["fill_date"] and (fill["days_supply"] or 0) > 0:
            start = (fill["fill_date"] - STUDY_START).days
            coverage[fill["patient_id"]][
                max(start, 0) : max(start + fill["days_supply"], 0)
            ] = 1
    for patient_id, days in coverage.items():
        prefix_sums, min_cost, next_cut = (
            np.append(0, days.cumsum()),
            np.zeros(len(days) + 1),
            {},
        )
        for pos in reversed(range(len(days))):
            n, c = (
                np.arange(1, len(days) - pos + 1),
                prefix_sums[pos + 1 :] - prefix_sums[pos],
            )
            costs = c * (n - c) / n + 20 + min_cost[pos + 1 :]
            min_cost[pos], next_cut[pos] = costs.min(), pos + 1 + int(costs.argmin())
        pos, segment_no, prev_pdc = int(days.argmax()), 1, None
        while days.any() and pos < len(days):
            segment = days[pos : next_cut[pos]]
            bounds = (STUDY_START + timedelta(n) for n in (pos, next_cut[pos] - 1))
            pdc = float(segment.mean())
            change = None if prev_pdc is None else pdc - prev_pdc
            expected.append(
                (patient_id, segment_no, *bounds, int(segment.sum()), pdc, change)
            )
            pos, segment_no, prev_pdc = next_cut[pos], segment_no + 1, pdc
    assert_rows(behaviour.adherence_change_points(spark, odd_dir), expected)


def path_probability(path, symbols, params) -> float:
    transition_prob = math.prod(params.move[step] for step in pairwise(path))
    return (
        params.start[path[0]]
        * transition_prob
        * math.prod(params.show[pair] for pair in zip(path, symbols))
    )


def test_smoothing_and_decoding_match_path_enumeration():
    rng = random.Random(1)
    sequences = [rng.choices(range(3), k=rng.randint(1, 9)) for _ in range(41)]
    for params in (
        INITIAL_HMM_PARAMS,
        INITIAL_HMM_PARAMS._replace(start=np.array([1.0, 0]), move=np.eye(2)),
    ):
        for row in markov.decode_sequences(
            pa.record_batch({"symbols": sequences})[1:], params
        ).to_pylist():
            paths = list(product((0, 1), repeat=len(row["symbols"])))
            weights = np.array(
                [path_probability(path, row["symbols"], params) for path in paths]
            )
            assert np.allclose(row["chance"], weights @ paths / weights.sum())
            assert path_probability(
                row["path"], row["symbols"], params
            ) == pytest.approx(weights.max())


def reference_forward_backward(
    symbols: list[int], params
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-step state posteriors and expected transition counts using log-space forward-backward."""
    log_initial, log_transition, log_emission = map(np.log, params)
    forward = [log_initial + log_emission[:, symbols[0]]]
    backward = [np.zeros(2)]
    for forward_symbol, backward_symbol in zip(
        symbols[1:], symbols[:0:-1], strict=True
    ):
        forward.append(
            np.logaddexp.reduce(forward[-1][:, None] + log_transition)
            + log_emission[:, forward_symbol]
        )
        backward.insert(
            0,
            np.logaddexp.reduce(
                log_transition + log_emission[:, backward_symbol] + backward[0], axis=1
            ),
        )
    forward = np.array(forward) - np.logaddexp.reduce(forward[-1])
    backward = np.array(backward)
    suffix_log_prob = (log_emission.T[symbols] + backward)[1:, None]
    return np.exp(forward + backward), np.exp(
        forward[:-1, :, None] + log_transition + suffix_log_prob
    ).sum(axis=0)


def test_hidden_states_match_twenty_baum_welch_iterations(spark, odd_dir, tmp_path):
    gaps = defaultdict(lambda: defaultdict(list))
    for fill in read_cohort_fills(odd_dir):
        is_refill = (fill["fill_number"] or 0) > 0 and fill[
            "refill_gap_days"
        ] is not None
        if is_refill and STUDY_START <= (fill["fill_date"] or date.min) <= STUDY_END:
            gaps[fill["patient_id"]][fill["fill_date"]].append(fill["refill_gap_days"])
    sequences = {
        patient_id: [
            (max(gaps_by_date[day]) > 0) + (max(gaps_by_date[day]) > 18)
            for day in sorted(gaps_by_date)
        ]
        for patient_id, gaps_by_date in gaps.items()
    }
    params = INITIAL_HMM_PARAMS
    for _ in range(20):
        initial = transition = emission = 0
        for symbols in sequences.values():
            posteriors, transition_counts = reference_forward_backward(symbols, params)
            initial, transition, emission = (
                initial + posteriors[0],
                transition + transition_counts,
                emission + posteriors.T @ np.eye(3)[symbols],
            )
        params = markov.HmmParams(
            *(
                counts / counts.sum(-1, keepdims=True)
                for counts in (initial, transition, emission)
            )
        )

    actual = behaviour.hidden_adherence_states(spark, odd_dir, str(tmp_path)).toPandas()
    assert set(actual.patient_id) == set(sequences)
    for patient_id, patient_rows in actual.sort_values("fill_date").groupby(
        "patient_id"
    ):
        symbols = sequences[patient_id]
        assert patient_rows.fill_date.tolist() == sorted(gaps[patient_id])
        assert patient_rows.observed.tolist() == [
            OBSERVATIONS[symbol] for symbol in symbols
        ]
        assert np.allclose(
            patient_rows.p_slipping,
            reference_forward_backward(symbols, params)[0][:, 1],
        )
        path = markov.decode_sequences(pa.record_batch({"symbols": [symbols]}), params)[
            "path"
        ][0].as_py()
        assert patient_rows.state.tolist() == [HIDDEN_STATES[state] for state in path]
    saved_model = json.loads((tmp_path / "models" / "refill_habits.json").read_text())
    assert saved_model["move"]["steady"]["slipping"] == pytest.approx(params.move[0, 1])
    assert saved_model["observation"]["slipping"]["lapse"] == pytest.approx(
        params.show[1, 2]
    )
    assert (
        len(saved_model["log_likelihoods"]) == 20
        and (np.diff(saved_model["log_likelihoods"]) > 0).all()
    )


def reference_frequent_sequences(input_dir: str, mining: Mining) -> list[tuple]:
    """Mine frequent sequences by depth-first search, storing each patient's event days as a bitmask."""
    labels = {
        row[0]: row[-1]
        for row in to_tuples(run_sql(input_dir, measures_sql.CLIPPED_LABEL))
    }
    masks_by_item = defaultdict(lambda: defaultdict(int))
    for fill in read_cohort_fills(input_dir):
        if (fill["days_supply"] or 0) > 0 and STUDY_START <= (
            fill["fill_date"] or date.min
        ) <= date(2023, 10, 1):
            drug_class = (fill["drug_class"] or "").strip(" ").lower()
            item = (drug_class if drug_class in DRUG_CLASSES else "other") + ":late" * (
                (fill["refill_gap_days"] or 0) > 0
            )
            masks_by_item[item][fill["patient_id"]] |= (
                1 << (fill["fill_date"] - STUDY_START).days
            )
    label_counts = Counter(
        labels[patient_id] for patient_id in set().union(*masks_by_item.values())
    )
    gaps = range(mining.min_gap_days, mining.max_gap_days + 1)
    results = []

    def extend_pattern(pattern: list[str], end_masks: dict[str, int]) -> None:
        end_masks = {patient_id: mask for patient_id, mask in end_masks.items() if mask}
        support = Counter(labels[patient_id] for patient_id in end_masks)
        if support[1] >= max(mining.min_patients, mining.min_share * label_counts[1]):
            lift = (
                support[1] / support.total() / (label_counts[1] / label_counts.total())
            )
            results.append(
                (">".join(pattern), len(pattern), support[1], support[0], lift)
            )
            reachable = {
                patient_id: reduce(or_, map(mask.__lshift__, gaps))
                for patient_id, mask in end_masks.items()
            }
            for item, masks in masks_by_item.items():
                extend_pattern(
                    [*pattern, item],
                    {
                        patient_id: masks.get(patient_id, 0) & reachable[patient_id]
                        for patient_id in end_masks
                    },
                )

    for item, masks in masks_by_item.items():
        extend_pattern([item], masks)
    return results


@pytest.mark.parametrize(
    ("folder", "mining"),
    [("tiny_dir", Mining()), ("odd_dir", Mining(2, 90, 1, 0.06, patterns_per_pass=9))],
    ids=["ordinary", "odd"],
)
def test_frequent_sequences_match_reference(spark, request, folder, mining):
    input_dir = request.getfixturevalue(folder)
    expected = reference_frequent_sequences(input_dir, mining)
    assert_rows(
        behaviour.sequences_before_lapse(spark, input_dir, mining=mining), expected
    )
    assert max(row[1] for row in expected) > 1


def test_later_occurrence_satisfies_max_gap_when_first_does_not(monkeypatch):
    monkeypatch.setattr(projection, "_EVENTS_AT_ONCE", 4)
    histories = [
        [(0, 0), (50, 0), (170, 1)],
        [(0, 0), (121, 1)],
        [(7, 0), (7, 1)],
        [(0, 0)],
        [(1, 1)],
    ]
    events = [[2 * day + item for day, item in history] for history in histories]
    batch = pa.record_batch({"events": events, "label": [1] * 5})
    (counts,) = projection.count_extensions([batch], [(0,)], 2, range(1, 121))
    assert to_tuples(counts) == [([0, 0], 0, 1), ([0, 1], 0, 1)]


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert behaviour.adherence_change_points(spark, empty_dir).collect() == []
    assert (
        behaviour.hidden_adherence_states(spark, empty_dir, iterations=1).collect()
        == []
    )
    assert behaviour.sequences_before_lapse(spark, empty_dir).collect() == []
