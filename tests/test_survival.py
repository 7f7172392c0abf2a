"""Test the Cox model against a reference fit with explicit risk sets. All patients are synthetic."""

import json
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest

from lapsewatch.evaluation.concordance import concordance
from lapsewatch.models.survival import (
    ALL_INPUTS,
    CoxModel,
    chi_square_p_value,
    fit_cox,
    check_proportional_hazards,
    with_time_to_lapse,
)
from lapsewatch.plans import features_sql
from lapsewatch.plans.risk import (
    lapse_outlook,
    proportional_hazards_check,
    time_to_lapse_model,
)
from lapsewatch.plans.risk_sql import TIMES_TO_LAPSE
from lapsewatch.study import MODEL_INPUTS
from tests.helpers import assert_matches_sql, assert_rows, run_sql

INPUTS = list(MODEL_INPUTS)
TRAIN_DAY = date(2023, 1, 5)


class ReferenceCox:
    """Reference Cox model, fitted by damped Newton steps on a dense lapse-by-observation matrix."""

    def __init__(self, train: pd.DataFrame) -> None:
        values = train[INPUTS].to_numpy(float)
        durations = train.duration_days.to_numpy()
        self.center = values.mean(0)
        self.spread = np.where(np.ptp(values, 0) > 0, values.std(0), 1)
        x = (values - self.center) / self.spread
        lapsed = train.lapsed.to_numpy() == 1
        log_risk_mask = np.where(durations >= durations[lapsed, None], 0, -np.inf)

        def risk_set_logsumexp(beta: np.ndarray) -> np.ndarray:
            return np.logaddexp.reduce(x @ beta + log_risk_mask, axis=1)

        def objective(beta: np.ndarray) -> float:
            return (
                beta @ beta / 2
                - 0.5 * (x[lapsed] @ beta - risk_set_logsumexp(beta)).sum()
            )

        beta = np.zeros(len(INPUTS))
        for _ in range(15):
            weights = np.exp(
                x @ beta + log_risk_mask - risk_set_logsumexp(beta)[:, None]
            )
            means = weights @ x
            hessian = np.eye(len(beta)) + 0.5 * (
                x.T * weights.sum(0) @ x - means.T @ means
            )
            step = np.linalg.solve(hessian, beta + 0.5 * (means - x[lapsed]).sum(0))
            while objective(beta - step) > objective(beta) + 1e-9:
                step /= 2
            beta -= step
        self.beta = beta
        self.log_baseline = np.logaddexp.reduce(
            -risk_set_logsumexp(beta)[durations[lapsed] <= 89]
        )

    def log_hazards(self, pdf: pd.DataFrame) -> np.ndarray:
        return (pdf[INPUTS].to_numpy(float) - self.center) / self.spread @ self.beta


def reference_concordance(pdf: pd.DataFrame) -> tuple[int, float]:
    time, lapsed, risk = (
        pdf[name].to_numpy() for name in ("duration_days", "lapsed", "log_hazard")
    )
    survives_longer = (time > time[:, None]) | ((time == time[:, None]) & (lapsed == 0))
    pair_scores = (np.sign(risk[:, None] - risk) + 1)[
        survives_longer & (lapsed[:, None] == 1)
    ] / 2
    return len(pair_scores), pair_scores.mean()


def generate_survival_rows(n: int) -> pd.DataFrame:
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(n, len(INPUTS))), columns=INPUTS)
    event_times = rng.exponential(100 * np.exp(pdf.prior_pdc)).astype("int32")
    return pdf.assign(
        duration_days=np.minimum(event_times, 162),
        lapsed=(event_times < 162).astype("int32"),
    )


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_job_matches_reference_fit_and_reports_holdout_concordance(
    spark, request, tmp_path, folder
):
    input_dir = request.getfixturevalue(folder)
    result_df = time_to_lapse_model(spark, input_dir, str(tmp_path))
    assert_matches_sql(
        result_df.drop("log_hazard", "lapse_within_90d"), input_dir, TIMES_TO_LAPSE
    )

    snapshots = run_sql(input_dir, features_sql.TRAINING_SNAPSHOTS).to_pandas()
    pdf = result_df.toPandas().merge(snapshots, on=["as_of", "patient_id"])
    reference = ReferenceCox(pdf[pdf.as_of == TRAIN_DAY])
    assert np.allclose(pdf.log_hazard, reference.log_hazards(pdf), atol=1e-6)
    expected_probabilities = -np.expm1(
        -np.exp(reference.log_baseline + reference.log_hazards(pdf))
    )
    assert np.allclose(pdf.lapse_within_90d, expected_probabilities, atol=1e-6)

    ratios = (
        pd.read_parquet(tmp_path / "reports" / "hazard_ratios")
        .set_index("feature")
        .loc[INPUTS]
    )
    assert np.allclose(ratios.hazard_ratio, np.exp(reference.beta))
    report = json.loads((tmp_path / "reports" / "time_to_lapse.json").read_text())
    assert tuple(report.values()) == pytest.approx(
        reference_concordance(pdf[pdf.as_of != TRAIN_DAY])
    )
    assert folder == "odd_dir" or report["concordance"] > 0.6


def test_lapse_requires_19_day_gap_starting_by_day_161(spark, table):
    fills_by_patient = {
        "at once": [(-1, 1)],
        "18 days are none": [(-1, 11), (28, 999)],
        "19 days are one": [(-1, 11), (29, 999)],
        "last seen": [(-1, 162)],
        "unseen": [(-1, 163)],
        "not covered": [(-9, 8), (0, 30)],
    }
    fills = [
        (
            f"{patient_id}{offset}",
            "RX1",
            patient_id,
            "statin",
            TRAIN_DAY + timedelta(offset),
            supply,
            0,
            0,
            0,
        )
        for patient_id, patient_fills in fills_by_patient.items()
        for offset, supply in patient_fills
    ]
    cohort_df = spark.createDataFrame(
        pd.DataFrame({"as_of": TRAIN_DAY, "patient_id": list(fills_by_patient)})
    )
    outcomes_df = with_time_to_lapse(
        cohort_df, table("refills", fills), [TRAIN_DAY], 180
    ).drop("as_of")
    expected = [(0, 1), (162, 0), (10, 1), (161, 1), (162, 0)]
    assert_rows(
        outcomes_df,
        [
            (patient_id, *outcome)
            for patient_id, outcome in zip(fills_by_patient, expected, strict=False)
        ],
    )


def test_fit_handles_outlier_and_constant_and_collinear_features(spark, tmp_path):
    pdf = generate_survival_rows(600).assign(
        chronic_flag=1.0, switch_count=lambda df: df.num_drug_classes
    )
    pdf.loc[0, ["overlap_days", "duration_days", "lapsed"]] = 1e12, 0, 1
    model = fit_cox(spark.createDataFrame(pdf))
    assert np.allclose(model.coefficients, ReferenceCox(pdf).beta, atol=1e-6)
    pdc_row = model.hazard_ratios(spark).where("feature = 'prior_pdc'").first()
    assert pdc_row.ratio_low < np.exp(-pdc_row.spread) < pdc_row.ratio_high < 0.5

    model.save(spark, str(tmp_path / "model.json"))
    assert CoxModel.load(spark, str(tmp_path / "model.json")) == model
    extremes_df = spark.createDataFrame(pdf[:2].assign(prior_pdc=[-1e9, 1e9]))
    assert_rows(
        extremes_df.select(model.lapse_within(90), model.lapse_within(0)),
        [(1.0, 0.0), (0.0, 0.0)],
    )


def test_fit_is_unchanged_with_narrow_log_hazard_bands(spark, monkeypatch):
    monkeypatch.setattr("lapsewatch.models.survival._LOG_HAZARD_BAND", 1)
    pdf = generate_survival_rows(200)
    assert np.allclose(
        fit_cox(spark.createDataFrame(pdf)).coefficients, ReferenceCox(pdf).beta
    )


def test_concordance_counts_tied_risks_as_half_and_excludes_tied_events(
    spark, as_if_large
):
    rng = np.random.default_rng(2)
    cardinalities = {"duration_days": 17, "lapsed": 2, "log_hazard": 5}
    pdf = pd.DataFrame(
        {name: rng.integers(0, n, 400, "int32") for name, n in cardinalities.items()}
    )
    actual = concordance(spark.createDataFrame(pdf), "log_hazard", 16).first()
    assert tuple(actual) == pytest.approx(reference_concordance(pdf))


def test_training_without_lapse_events_raises(spark, empty_dir):
    with pytest.raises(ValueError, match="none of the train rows has one"):
        time_to_lapse_model(spark, empty_dir)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_lapse_outlook_matches_daily_survival_curves(spark, request, tmp_path, folder):
    input_dir = request.getfixturevalue(folder)
    as_of = date(2023, 7, 4)
    trends = proportional_hazards_check(spark, input_dir, str(tmp_path)).toPandas()
    assert sorted(trends.feature) == sorted([*INPUTS, ALL_INPUTS])
    assert trends.p_value[trends.degrees > 0].between(0, 1).all()
    model_path = tmp_path / "models" / "time_to_lapse.json"
    model = CoxModel.load(spark, str(model_path))
    saved_at = model_path.stat().st_mtime_ns

    outlook = lapse_outlook(spark, input_dir, str(tmp_path), as_of).toPandas()
    assert model_path.stat().st_mtime_ns == saved_at
    snapshots = run_sql(input_dir, features_sql.TRAINING_SNAPSHOTS).to_pandas()
    covered = (
        run_sql(input_dir, TIMES_TO_LAPSE)
        .to_pandas()
        .merge(snapshots, on=["as_of", "patient_id"])
    )
    assert sorted(outlook.patient_id) == sorted(
        covered[covered.as_of == as_of].patient_id
    )

    pdf = outlook.merge(covered, on=["as_of", "patient_id"])
    log_baseline = np.full(162, -np.inf)
    log_baseline[model.durations] = model.log_cumulative_hazards
    log_hazards = ReferenceCox(covered[covered.as_of == TRAIN_DAY]).log_hazards(pdf)
    survival = np.exp(
        -np.exp(log_hazards[:, None] + np.maximum.accumulate(log_baseline))
    )
    for days in (30, 60, 90):
        assert np.allclose(
            pdf[f"lapse_within_{days}d"], 1 - survival[:, days - 1], atol=1e-6
        )
    assert np.allclose(pdf.expected_days, survival[:, :90].sum(1), atol=1e-4)
    for column, threshold in (("call_by", 0.75), ("likely_by", 0.5)):
        days_to_threshold = (survival > threshold).sum(1).tolist()
        assert pdf[column].tolist() == [
            as_of + timedelta(n) if n < 162 else None for n in days_to_threshold
        ]


def test_proportional_hazards_check_matches_time_interaction_score_test(spark):
    pdf = generate_survival_rows(300)
    model = fit_cox(spark.createDataFrame(pdf[:200]))
    x = (pdf[INPUTS].to_numpy() - model.centers) / model.spreads
    score, information = np.zeros(24), np.zeros((24, 24))
    for i, event_time in pdf.duration_days[pdf.lapsed == 1].items():
        design_matrix = np.hstack([x, x * event_time / 100])
        hazards = np.exp(x @ model.coefficients)
        weights = hazards * (pdf.duration_days >= event_time)
        score += design_matrix[i] - np.average(design_matrix, axis=0, weights=weights)
        information += np.cov(design_matrix.T, aweights=weights, bias=True)

    def score_statistic(interaction_indices: list[int]) -> float:
        indices = [*range(12), *interaction_indices]
        return score[indices] @ np.linalg.solve(
            information[np.ix_(indices, indices)], score[indices]
        )

    expected = [
        *(score_statistic([j]) for j in range(12, 24)),
        score_statistic(list(range(12, 24))),
    ]
    actual = (
        check_proportional_hazards(spark.createDataFrame(pdf), model)
        .toPandas()
        .set_index("feature")
    )
    assert np.allclose(
        actual.chi_square[[*INPUTS, ALL_INPUTS]],
        np.array(expected) - score_statistic([]),
    )


def test_proportional_hazards_check_flags_only_time_varying_effect(spark):
    pdf = generate_survival_rows(1_500).assign(
        chronic_flag=1.0, switch_count=lambda df: df.num_drug_classes
    )
    rng = np.random.default_rng(5)
    early_times = rng.exponential(100 * np.exp(-pdf.age))
    late_times = 40 + rng.exponential(100, len(pdf))
    event_times = np.where(early_times < 40, early_times, late_times).astype("int32")
    pdf = pdf.assign(
        duration_days=np.minimum(event_times, 162),
        lapsed=(event_times < 162).astype("int32"),
    )
    patients_df = spark.createDataFrame(pdf)
    model = fit_cox(patients_df)
    trends = (
        check_proportional_hazards(patients_df, model).toPandas().set_index("feature")
    )
    assert set(trends.index[trends.p_value < 0.001]) == {"age", ALL_INPUTS}
    assert trends.change_per_100_days["age"] < -0.5
    assert trends.degrees[["chronic_flag", "age", ALL_INPUTS]].tolist() == [0, 1, 10]
    for too_few_events_filter in (
        "lapsed = 0",
        "lapsed = 0 or duration_days = 3",
        "false",
    ):
        assert (
            check_proportional_hazards(patients_df.where(too_few_events_filter), model)
            .toPandas()
            .p_value.isna()
            .all()
        )


@pytest.mark.parametrize(
    "degrees, statistic", [(1, 3.8415), (2, 5.9915), (5, 11.0705), (12, 21.0261)]
)
def test_chi_square_p_value_matches_five_percent_critical_values(degrees, statistic):
    assert chi_square_p_value(statistic, degrees) == pytest.approx(0.05, abs=1e-5)
    assert (chi_square_p_value(0, degrees), chi_square_p_value(1e9, degrees)) == (1, 0)
