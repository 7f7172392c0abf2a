"""Test score and feature reports against reference implementations in Python and NumPy."""

import math
import statistics
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import combinations, pairwise

import numpy as np
import pytest

from lapsewatch.plans import features, monitoring, risk
from lapsewatch.study import LABEL, MODEL_INPUTS, STUDY_END, STUDY_START
from tests.helpers import assert_rows, auc, sigmoid
from tests.plain import (
    COHORT,
    ROWS,
    group_by_patient,
    get_covered_dates,
    group_rows,
    ks_distance,
    mean,
    reference_model_table,
    get_subgroups,
    get_supply_end,
    compute_unimputed_inputs,
    filter_usable_fills,
    get_window_dates,
)

VALID_SCORES = [
    row for row in ROWS["score_log"] if row.score is not None and 0 <= row.score <= 1
]
LABELLED_SCORES = [row for row in VALID_SCORES if row.outcome in (0, 1)]
ANCHORS = [date(2023, 1, 5), date(2023, 4, 5), date(2023, 7, 4), date(2023, 10, 2)]


def group_by_model(rows=LABELLED_SCORES):
    return group_rows(rows, lambda row: row.model_name).items()


def get_latest_cases(rows):
    sorted_rows = sorted(
        (row for row in rows if row.patient_id is not None),
        key=lambda row: row.score_id,
    )
    return {
        name: {(row.patient_id, row.scored_on): row for row in group}
        for name, group in group_by_model(sorted_rows)
    }


def compute_class_metrics(rows, label):
    """Return precision, recall, F1 and support for the given class label."""
    precision = (
        mean(row.outcome == label for row in rows if (row.score > 0.5) == label) or 0.0
    )
    recall = (
        mean((row.score > 0.5) == label for row in rows if row.outcome == label) or 0.0
    )
    f1 = float(statistics.harmonic_mean([precision, recall]))
    return precision, recall, f1, sum(row.outcome == label for row in rows)


def test_classification_report(spark, odd_dir):
    expected = []
    for name, rows in group_by_model():
        class_metrics = [compute_class_metrics(rows, label) for label in (0, 1)]
        report, metric_matrix = {
            "Adherent": class_metrics[0],
            "Non-Adherent": class_metrics[1],
        }, np.array(class_metrics)
        for entry, weights in (
            ("macro avg", None),
            ("weighted avg", metric_matrix[:, 3]),
        ):
            report[entry] = *np.average(metric_matrix[:, :3], 0, weights).tolist(), len(
                rows
            )
        accuracy = mean((row.score > 0.5) == row.outcome for row in rows)
        expected += [
            (name, entry, *metrics, accuracy) for entry, metrics in report.items()
        ]
    assert_rows(monitoring.classification_report(spark, odd_dir), expected)


def test_model_comparison(spark, odd_dir):
    def round_half_up(value, unit):
        return value and float(
            Decimal(f"{value:.12f}").quantize(Decimal(unit), ROUND_HALF_UP)
        )

    model_metrics = {}
    for name, rows in group_by_model():
        precision, recall, f1, n_positives = compute_class_metrics(rows, 1)
        labels_and_scores = [row.outcome for row in rows], [row.score for row in rows]
        values = (
            auc(*labels_and_scores) if 0 < n_positives < len(rows) else None,
            f1,
            recall,
            precision,
        )
        model_metrics[name, len(rows)] = [
            round_half_up(value, "0.0001") for value in values
        ]
    aucs = sorted(
        (metrics[0] for metrics in model_metrics.values() if metrics[0] is not None),
        reverse=True,
    )
    expected = [
        (
            *key,
            *(round_half_up(value, "0.001") for value in metrics),
            metrics[0] and aucs.index(metrics[0]) + 1,
        )
        for key, metrics in model_metrics.items()
    ]
    assert_rows(monitoring.model_comparison(spark, odd_dir), expected)


def test_subgroup_fairness(spark, odd_dir):
    def compute_flag_rate(rows, outcome):
        return mean(row.score > 0.5 for row in rows if row.outcome == outcome)

    expected = []
    for name, rows in group_by_model(
        row for row in LABELLED_SCORES if row.patient_id in COHORT
    ):
        members = [
            (subgroup, row)
            for row in rows
            for subgroup in get_subgroups(COHORT[row.patient_id]).items()
        ]
        for subgroup, pairs in group_rows(members, lambda pair: pair[0]).items():
            group = [row for _, row in pairs]
            recall = compute_flag_rate(group, 1)
            precision = mean(r.outcome for r in group if r.score > 0.5)
            recall_gap = None if recall is None else recall - compute_flag_rate(rows, 1)
            counts = len(group), sum(row.outcome for row in group)
            expected.append(
                (
                    name,
                    *subgroup,
                    *counts,
                    recall,
                    precision,
                    compute_flag_rate(group, 0),
                    recall_gap,
                )
            )
    assert_rows(monitoring.subgroup_fairness(spark, odd_dir), expected)


def test_cost_optimal_threshold(spark, odd_dir):
    def evaluate_threshold(rows, cost_ratio, threshold):
        flagged = [
            row.outcome
            for row in rows
            if threshold is not None and row.score >= threshold
        ]
        fp = flagged.count(0)
        fn = sum(row.outcome for row in rows) - sum(flagged)
        return fp + cost_ratio * fn, len(flagged), fp, fn, threshold

    expected = []
    for name, rows in group_by_model():
        for cost_ratio in (1, 2, 5, 10):
            candidates = [None, *{row.score for row in rows}]
            cost, *counts, threshold = min(
                evaluate_threshold(rows, cost_ratio, candidate)
                for candidate in candidates
            )
            default_cost = evaluate_threshold(rows, cost_ratio, math.nextafter(0.5, 1))[
                0
            ]
            expected.append((name, cost_ratio, threshold, *counts, cost, default_cost))
    assert_rows(monitoring.cost_optimal_threshold(spark, odd_dir), expected)


def test_risk_decile_gains(spark, odd_dir):
    expected = []
    for name, rows in group_by_model():
        deciles = {
            row: 1 + 10 * sum(r.score > row.score for r in rows) // len(rows)
            for row in rows
        }
        for decile, group in group_rows(rows, deciles.get).items():
            outcomes = [row.outcome for row in group]
            base_rate = mean(row.outcome for row in rows)
            cumulative_gain = mean(
                deciles[row] <= decile for row in rows if row.outcome
            )
            min_score = min(row.score for row in group)
            lift = mean(outcomes) / base_rate if base_rate else None
            expected.append(
                (
                    name,
                    decile,
                    len(group),
                    sum(outcomes),
                    min_score,
                    cumulative_gain,
                    lift,
                )
            )
    assert_rows(monitoring.risk_decile_gains(spark, odd_dir), expected)


def test_calibration_table(spark, odd_dir):
    expected = []
    for name, rows in group_by_model():
        bins = [
            (
                bin_index,
                len(group),
                mean(row.score for row in group),
                mean(row.outcome for row in group),
            )
            for bin_index, group in group_rows(
                rows, lambda row: min(int(10 * row.score), 9)
            ).items()
        ]
        brier = mean((row.score - row.outcome) ** 2 for row in rows)
        calibration_error = sum(
            n * abs(score - rate) for _, n, score, rate in bins
        ) / len(rows)
        expected += [(name, *bin_stats, brier, calibration_error) for bin_stats in bins]
    assert_rows(monitoring.calibration_table(spark, odd_dir), expected)


def test_score_drift(spark, odd_dir):
    expected = []
    for name, rows in group_by_model(VALID_SCORES):
        months = group_rows(rows, lambda row: row.scored_on.replace(day=1))
        scores = {key: [row.score for row in group] for key, group in months.items()}
        baseline = min(months)
        for month, values in scores.items():
            expected.append(
                (
                    name,
                    month,
                    baseline,
                    len(values),
                    mean(values),
                    ks_distance(values, scores[baseline]),
                )
            )
    assert_rows(monitoring.score_drift(spark, odd_dir), expected)


def test_model_agreement(spark, odd_dir):
    cases = get_latest_cases(VALID_SCORES)
    expected = []
    for a, b in combinations(sorted(cases), 2):
        if shared := [
            (cases[a][case], cases[b][case]) for case in cases[a].keys() & cases[b]
        ]:
            flags = [(row_a.score > 0.5, row_b.score > 0.5) for row_a, row_b in shared]
            discordant = [
                pair
                for pair, (flag_a, flag_b) in zip(shared, flags, strict=True)
                if flag_a != flag_b
            ]
            n_correct = (
                sum((p[side].score > 0.5) == p[side].outcome for p in discordant)
                for side in (0, 1)
            )
            counts = map(flags.count, [(True, True), (True, False), (False, True)])
            expected.append(
                (
                    a,
                    b,
                    len(shared),
                    *counts,
                    1 - len(discordant) / len(shared),
                    *n_correct,
                )
            )
    assert_rows(monitoring.model_agreement(spark, odd_dir), expected)


def test_auc_differences_match_delong_on_shared_cases(spark, odd_dir):
    cases = get_latest_cases(LABELLED_SCORES)
    champion = cases.pop(max(cases, key=lambda name: len(cases[name])))
    actual = {
        row.model_name: row
        for row in monitoring.auc_difference_test(spark, odd_dir).collect()
    }
    assert sum(row.n_conflicts for row in actual.values()) > 0
    assert sum(row.p_value is not None for row in actual.values()) > 1
    for name, challenger in cases.items():
        pairs = [
            (challenger[case], champion[case]) for case in challenger.keys() & champion
        ]
        assert actual[name][2:4] == (
            len(pairs),
            sum(a.outcome != b.outcome for a, b in pairs),
        )
        lapsed = np.array([max(pair).outcome == 1 for pair in pairs])
        if min(lapsed.sum(), (~lapsed).sum()) < 2:
            assert actual[name].p_value is None
            continue
        scores = np.array([[row.score for row in pair] for pair in pairs])
        concordance = (1 + np.sign(scores[lapsed][:, None] - scores[~lapsed])) / 2
        covariance = sum(
            np.cov(concordance.mean(axis).T) / concordance.shape[1 - axis]
            for axis in (0, 1)
        )
        aucs = concordance.mean((0, 1))
        contrast = np.array([1, -1])
        auc_diff = aucs @ contrast
        std_error = math.sqrt(contrast @ covariance @ contrast)
        interval = (auc_diff - 1.959964 * std_error, auc_diff + 1.959964 * std_error)
        z = auc_diff / std_error
        expected = (*aucs, auc_diff, *interval, z, math.erfc(abs(z) / math.sqrt(2)))
        assert actual[name][4:] == pytest.approx(expected, abs=2e-7)


def test_outreach_top_patients(spark, odd_dir):
    fills, expected = group_by_patient(), []
    sorted_scores = sorted(VALID_SCORES, key=lambda row: (row.scored_on, row.score_id))
    for name, rows in group_by_model(
        row for row in sorted_scores if row.patient_id in COHORT
    ):
        latest_flagged = [
            row
            for row in {row.patient_id: row for row in rows}.values()
            if row.score > 0.5
        ]
        for rank, row in enumerate(
            sorted(latest_flagged, key=lambda r: (-r.score, r.patient_id)), 1
        ):
            supply_end = get_supply_end(fills[row.patient_id])
            expected.append(
                (name, rank, row.patient_id, row.score, row.scored_on, supply_end)
            )
    assert_rows(risk.outreach_top_patients(spark, odd_dir), expected)


@pytest.mark.parametrize("as_of", [date(2023, 2, 20), date(2023, 4, 15), STUDY_END])
def test_label_logged_scores(spark, odd_dir, as_of):
    fills, expected = group_by_patient(), []
    calendars = {patient: get_covered_dates(fills[patient]) for patient in COHORT}
    for row in {
        row.score_id: row for row in ROWS["score_log"] if row.patient_id in COHORT
    }.values():
        observed_dates = {
            day
            for day in get_window_dates(90, row.scored_on + timedelta(90))
            if day < as_of
        }
        n_covered = len(observed_dates & calendars[row.patient_id])
        label = (
            0
            if n_covered >= 72
            else 1 if len(observed_dates) - n_covered >= 19 else None
        )
        is_mismatch = None not in (label, row.outcome) and label != row.outcome
        expected.append(
            (*row[:4], row.outcome, len(observed_dates), n_covered, label, is_mismatch)
        )
    assert_rows(monitoring.label_logged_scores(spark, odd_dir, as_of=as_of), expected)


def test_warning_lead_time(spark, odd_dir, tmp_path):
    fills = group_by_patient()
    scores = group_by_patient(set(VALID_SCORES))
    expected = []
    for patient in COHORT:
        days = get_covered_dates(
            fill
            for fill in filter_usable_fills(fills[patient])
            if fill.fill_date >= STUDY_START
        )
        for last_covered, next_covered in pairwise(
            [*sorted(day for day in days if day < STUDY_END), STUDY_END]
        ):
            gap_start, gap_days = (
                last_covered + timedelta(1),
                (next_covered - last_covered).days - 1,
            )
            prior_scores = [
                row
                for row in scores[patient]
                if 1 <= (gap_start - row.scored_on).days <= 90
            ]
            for name, rows in group_by_model(prior_scores if gap_days >= 19 else []):
                warnings = [row.scored_on for row in rows if row.score > 0.5]
                first_warning = min(warnings, default=None)
                metrics = (
                    len(rows),
                    len(warnings),
                    first_warning,
                    first_warning and (gap_start - first_warning).days,
                )
                expected.append((name, patient, gap_start, gap_days, *metrics))
    assert_rows(monitoring.warning_lead_time(spark, odd_dir, str(tmp_path)), expected)

    expected_summary = []
    for name, rows in group_rows(expected, lambda row: row[0]).items():
        lead_times = [float(row[-1]) for row in rows if row[-1]]
        median = statistics.median(lead_times) if lead_times else None
        expected_summary.append((name, len(rows), len(lead_times) / len(rows), median))
    assert_rows(
        spark.read.parquet(str(tmp_path / "reports" / "warning_leads")),
        expected_summary,
    )


def test_scorecard_scores_and_risk_drivers(spark, odd_dir):
    scores, drivers = [], []
    for patient, inputs in reference_model_table().items():
        for scorecard, intercept, terms in ROWS["scorecards"]:
            valid_terms = [
                term
                for term in terms
                if term and None not in term and term[0] in MODEL_INPUTS
            ]
            contributions = [
                (f, inputs[f], w * (inputs[f] - c) / (s or 1))
                for f, c, s, w in valid_terms
            ]
            z = intercept + sum(term[2] for term in contributions)
            scores.append((scorecard, patient, float(sigmoid(z)), int(z > 0)))
            positive_terms = sorted(
                (term for term in contributions if min(z, term[2]) > 0),
                key=lambda t: -t[2],
            )
            drivers += [
                (scorecard, patient, rank, *term)
                for rank, term in enumerate(positive_terms[:3], 1)
            ]
    assert_rows(risk.scorecard_scores(spark, odd_dir), scores)
    assert_rows(risk.risk_drivers(spark, odd_dir), drivers)


def test_missing_value_audit(spark, odd_dir):
    fills = group_by_patient()
    rows = [
        compute_unimputed_inputs(patient, fills[patient_id])
        for patient_id, patient in COHORT.items()
    ]
    missing = {name: [row[name] is None for row in rows] for name in MODEL_INPUTS}
    missing["total"] = sum(missing.values(), [])
    expected = [
        (name, sum(null_flags), mean(null_flags))
        for name, null_flags in missing.items()
    ]
    assert_rows(features.missing_value_audit(spark, odd_dir), expected)


def test_feature_correlations(spark, odd_dir):
    rows = reference_model_table().values()
    columns = {
        name: [row[name] for row in rows] for name in sorted([*MODEL_INPUTS, LABEL])
    }
    expected = [
        (a, b, statistics.correlation(columns[a], columns[b]), len(rows))
        for a, b in combinations(columns, 2)
    ]
    assert_rows(features.feature_correlations(spark, odd_dir), expected)


def test_leakage_audit(spark, odd_dir):
    tables = [
        reference_model_table().values(),
        reference_model_table(ANCHORS[-1]).values(),
    ]
    expected = []
    for name in MODEL_INPUTS:
        leaky_auc, forecast_auc = (
            auc([r[LABEL] for r in rows], [r[name] for r in rows]) for rows in tables
        )
        expected.append(
            (
                name,
                leaky_auc,
                forecast_auc,
                abs(leaky_auc - 0.5) - abs(forecast_auc - 0.5),
            )
        )
    assert_rows(features.leakage_audit(spark, odd_dir), expected, tolerance=1.01e-4)


def test_feature_drift(spark, odd_dir):
    snapshots = {
        day: [row for row in reference_model_table(day).values() if row["n"]]
        for day in ANCHORS
    }
    expected = []
    for name in MODEL_INPUTS:
        baseline = [row[name] for row in snapshots[ANCHORS[0]]]
        for day, rows in snapshots.items():
            values = [row[name] for row in rows]
            expected.append(
                (
                    name,
                    day,
                    ANCHORS[0],
                    len(values),
                    mean(values),
                    ks_distance(values, baseline),
                )
            )
    assert_rows(features.feature_drift(spark, odd_dir), expected)
