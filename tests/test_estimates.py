"""Check that sketch and bootstrap estimates stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from lapsewatch.evaluation.bootstrap import compute_auc_intervals
from lapsewatch.evaluation.scores import filter_labelled_scores
from lapsewatch.functions.kernels import sample_poisson
from lapsewatch.plans import monitoring, quality, therapy
from lapsewatch.plans.shared_sql import CLASS_OR_UNKNOWN, IN_STUDY_PERIOD
from lapsewatch.sources.tables import read_table
from tests.helpers import assert_rows, auc, run_sql, to_tuples

LABELLED_SCORES_SQL = """
SELECT model_name, date_trunc('month', scored_on)::DATE AS score_month, score, outcome
FROM score_log
WHERE score BETWEEN 0 AND 1 AND outcome IN (0, 1)
"""


@pytest.fixture(params=["medium_dir", "odd_dir", "empty_dir"])
def inputs(request):
    return request.getfixturevalue(request.param)


def test_approx_gap_quantiles_are_within_rank_error_bound(spark, inputs):
    sql = f"""
    SELECT {CLASS_OR_UNKNOWN}, list(refill_gap_days)
    FROM refills
    WHERE refill_gap_days > 0
    GROUP BY 1
    """
    gaps = {
        drug_class: np.array(values)
        for drug_class, values in to_tuples(run_sql(inputs, sql))
    }
    rows = to_tuples(therapy.approx_gap_quantiles(spark, inputs))
    assert len(set(row[:2] for row in rows)) == len(rows) == 5 * len(gaps)
    for drug_class, percentile, n, value in rows:
        assert n == len(gaps[drug_class]) and value in gaps[drug_class]
        assert (gaps[drug_class] < value).sum() <= (percentile / 100 + 0.001) * n + 1
        assert (gaps[drug_class] <= value).sum() >= (percentile / 100 - 0.001) * n - 1


def test_approx_active_patients_are_within_five_percent(spark, inputs):
    sql = f"""
    WITH fills AS (
        SELECT {CLASS_OR_UNKNOWN} AS name, date_trunc('month', fill_date)::DATE AS month, patient_id
        FROM refills
        WHERE patient_id IS NOT NULL AND fill_date {IN_STUDY_PERIOD}
    )
    SELECT name, month, count(*), count(DISTINCT patient_id),
           (SELECT count(DISTINCT patient_id) FROM fills
            WHERE name = own.name AND month BETWEEN own.month - INTERVAL 2 MONTH AND own.month)
    FROM fills own
    GROUP BY name, month
    """
    rows = sorted(to_tuples(therapy.approx_active_patients(spark, inputs)))
    for row, exact in zip(rows, sorted(to_tuples(run_sql(inputs, sql))), strict=True):
        assert row[:3] == exact[:3]
        assert row[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def test_reports_all_heavy_hitters_and_no_infrequent_patients(spark, inputs):
    sql = "SELECT patient_id, count(*) FROM refills WHERE patient_id IS NOT NULL GROUP BY 1"
    fill_counts = dict(to_tuples(run_sql(inputs, sql)))
    n = sum(fill_counts.values())
    rows = to_tuples(quality.approx_heavy_patients(spark, inputs))
    assert {row[0] for row in rows} >= {
        patient for patient in fill_counts if fill_counts[patient] > 0.002 * n
    }
    for patient, estimate, total in rows:
        assert total == n and fill_counts[patient] >= 0.001 * n
        assert abs(estimate - fill_counts[patient]) <= 0.001 * n


def test_approx_monthly_auc_is_within_tolerance(spark, inputs):
    expected = []
    for key, group in (
        run_sql(inputs, LABELLED_SCORES_SQL)
        .to_pandas()
        .groupby(["model_name", "score_month"])
    ):
        positives = group.outcome.sum()
        negatives = (1 - group.outcome).sum()
        exact_auc = auc(group.outcome, group.score) if positives and negatives else None
        expected.append((*key, positives, negatives, exact_auc))
    rows = to_tuples(monitoring.approx_roc_auc(spark, inputs))
    assert_rows(rows, expected, tolerance=0.002)
    assert {row[-1] for row in rows if row[0].startswith("flat")} <= {0.5, None}


def delong_standard_error(scores: pd.DataFrame) -> float:
    variance = 0.0
    for _, group in scores.groupby("outcome"):
        placements = scores.score.rank()[group.index] - group.score.rank()
        variance += (placements / (len(scores) - len(group))).var() / len(group)
    return variance**0.5


def test_bootstrap_intervals_match_delong_intervals(spark, inputs):
    scores_by_model = {
        name: scores
        for name, scores in run_sql(inputs, LABELLED_SCORES_SQL)
        .to_pandas()
        .groupby("model_name")
        if 2 <= scores.outcome.sum() <= len(scores) - 2
    }
    rows = to_tuples(monitoring.auc_confidence_interval(spark, inputs))
    assert sorted(row[0] for row in rows) == sorted(scores_by_model)
    for name, n, estimate, low, high in rows:
        scores = scores_by_model[name]
        assert (n, estimate) == (
            len(scores),
            pytest.approx(auc(scores.outcome, scores.score), abs=1e-12),
        )
        assert 0 <= low <= high <= 1
        std_error = delong_standard_error(scores)
        delong_interval = (estimate - 1.96 * std_error, estimate + 1.96 * std_error)
        assert (low, high) == pytest.approx(delong_interval, abs=std_error + 0.001)


def test_bootstrap_depends_on_seed_but_not_partitioning(spark, odd_dir, request):
    scores = filter_labelled_scores(read_table(spark, odd_dir, "score_log"))
    intervals = sorted(to_tuples(compute_auc_intervals(scores)))
    assert sorted(to_tuples(compute_auc_intervals(scores, seed=1))) != intervals
    request.getfixturevalue("as_if_large")
    assert (
        sorted(to_tuples(compute_auc_intervals(scores.repartition(3), slice_bits=4)))
        == intervals
    )


@pytest.mark.parametrize("mean", [0, 1, 7, 10**9])
def test_poisson_samples_have_expected_mean_and_variance(mean):
    samples = sample_poisson(np.full(200, mean), np.arange(-100, 100), range(1, 501))
    assert samples.mean() == pytest.approx(mean, abs=0.02 * mean**0.5)
    assert samples.var() == pytest.approx(mean, rel=0.03)
