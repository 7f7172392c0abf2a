"""Hand-calculated test cases for every window boundary. Patients and scores are synthetic."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lapsewatch.evaluation import curves, distributions, metrics
from lapsewatch.evaluation.scores import compute_threshold_counts
from lapsewatch.functions.numbers import rounded_ratio
from lapsewatch.models.inputs import compute_class_balance
from lapsewatch.operators import adherence, features, gaps, regimen, therapy
from lapsewatch.operators.sequence import find_misreported_fills
from lapsewatch.study import LABEL, STUDY_END, Windows
from tests.helpers import assert_rows, to_tuples

# Fields: rx_id, drug class, fill date, days supply, fill number, gap days and overlap days.
# The patient_id is the first letter of the rx_id.
FILLS = [
    ("A1", "statin", "2023-06-24", 90, 0, 0, 0),
    ("A1", "statin", "2023-09-22", 90, 1, 0, 0),
    ("B1", "statin", "2023-10-02", 30, 0, 0, 0),
    ("B1", "statin", "2023-10-22", 30, 1, 0, 10),
    ("B2", "antidiabetic", "2023-11-13", 30, 0, 0, 0),
    ("C1", "anticoagulant", "2023-10-21", 90, 0, 0, 0),
    ("E1", "antidepressant", "2022-03-01", 30, 0, 0, 0),
    ("E1", "antidepressant", "2022-04-10", 30, 1, 10, 0),
    ("F1", "antihypertensive", "2023-07-04", 90, 0, 0, 0),
    ("F1", "antihypertensive", "2023-10-02", 90, 1, 0, 0),
    ("F1", "antihypertensive", "2023-12-31", 90, 2, 0, 0),
    ("G1", "statin", "2023-09-01", 90, 0, 0, 0),
    ("G2", "statin", "2023-09-10", 30, 0, 0, 0),
    ("G2", "statin", "2023-10-20", 30, 1, 10, 0),
    ("H1", "statin", "2023-08-13", 30, 0, 0, 0),
    ("H1", "statin", "2023-10-02", 30, 1, 20, 0),
    ("H1", "statin", "2024-01-10", 30, 2, 70, 0),
    ("I1", "statin", "2023-12-31", 30, 0, 0, 0),
]
COHORT = "ABCDEFGHI"


def make_fill_rows(fills: list[tuple]) -> list[tuple]:
    return [
        (
            f"r{i}",
            rx_id,
            rx_id[0],
            drug_class,
            date.fromisoformat(fill_date),
            *numeric_fields,
        )
        for i, (rx_id, drug_class, fill_date, *numeric_fields) in enumerate(fills)
    ]


def collect_by_patient(df, column: str) -> dict:
    return dict(to_tuples(df.select("patient_id", column)))


@pytest.fixture
def fills(table):
    return table("refills", make_fill_rows(FILLS))


@pytest.fixture
def patients(table):
    return table("patients", [(patient_id, 50, 1, 0) for patient_id in COHORT])


@pytest.fixture
def scores(table):
    def make_score_log(*score_label_pairs):
        rows = [
            (i, "m", "P", STUDY_END, *pair) for i, pair in enumerate(score_label_pairs)
        ]
        return table("score_log", rows)

    return make_score_log


def test_clipped_pdc_includes_carryover_and_excludes_days_after_anchor(fills):
    days_covered = collect_by_patient(
        adherence.compute_clipped_pdc(fills, STUDY_END), "days_covered"
    )
    assert days_covered == {
        "A": 170,
        "B": 72,
        "C": 71,
        "E": 0,
        "F": 180,
        "G": 90,
        "H": 60,
        "I": 0,
    }


def test_dispensed_pdc_counts_full_supply_of_recent_fills_only(fills):
    pdc_df = adherence.compute_dispensed_pdc(fills, STUDY_END)
    days_covered = collect_by_patient(pdc_df, "days_covered")
    assert days_covered == {
        "A": 90,
        "B": 72,
        "C": 90,
        "F": 270,
        "G": 90,
        "H": 90,
        "I": 30,
    }
    assert collect_by_patient(pdc_df, "prior_pdc")["F"] == 1.5


def test_only_dispensed_mpr_includes_fills_after_anchor(fills):
    clipped_supply = {"A": 90, "B": 90, "C": 90, "F": 270, "G": 150, "H": 60, "I": 30}
    assert (
        collect_by_patient(
            adherence.compute_clipped_mpr(fills, STUDY_END), "total_days_supply"
        )
        == clipped_supply
    )
    dispensed_df = adherence.compute_dispensed_mpr(fills, STUDY_END)
    assert collect_by_patient(dispensed_df, "total_days_supply") == {
        **clipped_supply,
        "H": 90,
    }
    assert (
        collect_by_patient(dispensed_df, "prior_mpr").items()
        >= {"F": 1.0, "G": 0.8333}.items()
    )


def test_adherence_threshold_is_72_of_90_days(patients, fills):
    labels_df = adherence.compute_clipped_label(patients, fills, STUDY_END)
    expected_days = [80, 72, 71, 0, 0, 90, 59, 30, 0]
    assert collect_by_patient(labels_df, "days_covered_90d") == dict(
        zip(COHORT, expected_days)
    )
    assert collect_by_patient(labels_df, LABEL) == dict(
        zip(COHORT, [0, 0, 1, 1, 1, 0, 1, 1, 1])
    )
    assert_rows(
        compute_class_balance(labels_df),
        [(0, 3, 1 / 3, 1.5, 1 / 3), (1, 6, 2 / 3, 0.75, 1 / 3)],
    )


def test_dispensed_label_counts_full_supply_of_fills_in_last_90_days(patients, fills):
    expected = [
        *((patient_id, 0, 0.0, 1) for patient_id in "ADE"),
        ("B", 72, 0.8, 0),
        ("C", 90, 1.0, 0),
        ("F", 180, 2.0, 0),
        ("G", 30, 0.3333, 1),
        ("H", 60, 0.6667, 1),
        ("I", 30, 0.3333, 1),
    ]
    assert_rows(adherence.compute_dispensed_label(patients, fills, STUDY_END), expected)


def test_clipped_and_dispensed_labels_differ_on_carryover_and_future_days(
    patients, fills
):
    assert_rows(
        adherence.find_label_mismatches(patients, fills, STUDY_END),
        [("A", 80, 0, 80, 0, 0, 1), ("C", 71, 90, 0, 19, 1, 0)],
    )


def test_patient_without_fills_gets_default_feature_values(patients, fills):
    is_patient_d = F.col("patient_id") == "D"
    features_df = features.feature_table(patients, fills, STUDY_END).filter(
        is_patient_d
    )
    assert to_tuples(features_df) == [("D", 50, 1, *[0] * 12, 1)]
    warehouse_df = features.build_warehouse_features(patients, fills, STUDY_END).filter(
        is_patient_d
    )
    assert to_tuples(warehouse_df) == [("D", 50, 1, 0, 30, *[0] * 8, 1)]


def test_windows_and_adherence_threshold_are_configurable(patients, fills):
    windows = Windows(feature_days=30, label_days=200, adherent_percent=90)
    table = features.feature_table(patients, fills, STUDY_END, windows)
    assert (
        collect_by_patient(table, "prior_pdc").items()
        >= {"A": 20 / 30, "C": 1.0, "G": 0.0}.items()
    )
    assert {
        patient_id
        for patient_id, label in collect_by_patient(table, LABEL).items()
        if not label
    } == {"A", "F"}


def test_boundary_day_is_included_in_both_trend_periods(fills):
    gap_stats_df = gaps.compute_gap_statistics(fills, STUDY_END).filter(
        "patient_id = 'H'"
    )
    assert_rows(gap_stats_df, [("H", 30.0, 1300**0.5, 70, 0, 3, 45.0, 10.0, 35.0)])


def test_regimen_profile_counts_drug_classes_and_early_fills(fills):
    profile_df = regimen.build_regimen_profile(fills).filter("patient_id IN ('B', 'G')")
    assert_rows(profile_df, [("B", 2, 2, 1, 30.0, 0.3333), ("G", 2, 1, 0, 50.0, 0.0)])


def test_reported_gaps_and_overlaps_are_validated_against_fill_dates(fills):
    assert find_misreported_fills(fills).isEmpty()
    assert (
        find_misreported_fills(fills.withColumn("overlap_days", F.lit(0)))
        .first()
        .refill_id
        == "r3"
    )


def test_early_refill_supply_carries_over(fills):
    pdc_df = therapy.compute_carryover_pdc(fills.filter("rx_id = 'B1'"), STUDY_END)
    assert_rows(pdc_df, [("B", "statin", 50, 60, 60 / 180, 0)])


def test_fills_on_or_after_anchor_affect_only_forecast_label(patients, fills):
    anchor = date(2023, 10, 2)
    full_df = features.build_forecast_features(patients, fills, [anchor])
    prior_fills_df = fills.filter(F.col("fill_date") < anchor)
    prior_only_df = features.build_forecast_features(patients, prior_fills_df, [anchor])
    assert_rows(full_df.drop(LABEL), to_tuples(prior_only_df.drop(LABEL)))
    assert (
        collect_by_patient(full_df, LABEL)["F"],
        collect_by_patient(prior_only_df, LABEL)["F"],
    ) == (0, 1)


def test_max_int_supplies_and_gaps_do_not_overflow(table, patients):
    max_int = 2**31 - 1
    extreme_fills = [
        ("A1", "statin", day, max_int, 0, max_int, max_int)
        for day in ("2023-12-01", "2023-12-02")
    ]
    fills = table(
        "refills",
        make_fill_rows(
            [*extreme_fills, ("B1", "statin", "1900-01-01", -max_int, 0, 0, 0)]
        ),
    )
    row = (
        features.feature_table(patients, fills, STUDY_END)
        .filter("patient_id = 'A'")
        .first()
    )
    assert (row.prior_pdc, row.refill_gap_std, row.overlap_days) == (
        30 / 180,
        0,
        2 * max_int,
    )
    assert collect_by_patient(
        adherence.compute_dispensed_pdc(fills, STUDY_END), "days_covered"
    ) == {"A": max_int + 1}
    assert collect_by_patient(
        therapy.compute_carryover_pdc(fills, STUDY_END), "stock_left"
    ) == {"A": 2 * max_int - 30}


@pytest.mark.parametrize(
    ("numerator", "denominator", "places", "expected"),
    [
        (1, 32, 4, 0.0313),
        (-1, 32, 4, -0.0313),
        (1, 160, 4, 0.0063),
        (29, 20, 1, 1.5),
        (1, 0, 4, None),
    ],
)
def test_rounded_ratio_rounds_half_away_from_zero(
    spark, numerator, denominator, places, expected
):
    ratio = rounded_ratio(F.lit(numerator).cast("long"), denominator, places)
    assert spark.range(1).select(ratio).first()[0] == expected


def test_metrics_roc_curve_and_histogram_match_expected_values(scores):
    positives = [(score, 1) for score in (0.9, 0.8, 0.6, 0.5)]
    score_log_df = scores(
        *positives, *((score, 0) for score in (0.8, 0.7, 0.4, 0.3, 0.2, 0.1))
    )
    counts_df = compute_threshold_counts(score_log_df)
    assert to_tuples(metrics.compute_headline_metrics(counts_df)) == [
        ("m", 10, 0.8125, 0.7333, 0.6, 0.75, 0.6667, 0.7)
    ]
    roc_vertices = [(0, 0), (0, 1), (1, 2), (2, 2), (2, 4), (6, 4)]
    assert_rows(
        curves.roc_points(counts_df).select("point_no", "fpr", "tpr"),
        [(point_no, fp / 6, tp / 4) for point_no, (fp, tp) in enumerate(roc_vertices)],
    )
    nonempty_bins_df = distributions.compute_class_histograms(score_log_df).filter(
        "outcome = 1 AND n > 0"
    )
    assert_rows(
        nonempty_bins_df.select("bin", "density"),
        [(bin_no, 18.75) for bin_no in (0, 7, 22, 29)],
    )


@pytest.mark.parametrize(
    ("cells", "expected"),
    [
        ((210, 27, 25, 338), (0.8861, 0.8936, 0.8898, 0.9133)),
        ((214, 38, 21, 327), (0.8492, 0.9106, 0.8789, 0.9017)),
    ],
)
def test_threshold_metrics_match_confusion_matrix(scores, cells, expected):
    tp, fp, fn, tn = cells
    score_log_df = scores(
        *[(0.9, 1)] * tp, *[(0.9, 0)] * fp, *[(0.5, 1)] * fn, *[(0.5, 0)] * tn
    )
    assert (
        to_tuples(
            metrics.compute_headline_metrics(compute_threshold_counts(score_log_df))
        )[0][4:]
        == expected
    )


def test_sweep_uses_each_distinct_score_as_inclusive_threshold(scores):
    sweep_df = curves.sweep_thresholds(
        compute_threshold_counts(
            scores((0.9, 1), (0.5, 0), (0.5, 1), (0.5, 0), (0.2, 0))
        )
    )
    expected = [
        (1, 0.9, 1, 0, 1, 3, 1.0, 0.5),
        (2, 0.5, 2, 2, 0, 1, 0.5, 1.0),
        (3, 0.2, 2, 3, 0, 0, 0.4, 1.0),
    ]
    assert_rows(sweep_df.drop("model_name"), expected)


def test_auc_does_not_overflow_with_trillions_of_scores(scores):
    counts_df = compute_threshold_counts(scores((0.9, 1), (0.8, 0), (0.7, 1), (0.1, 0)))
    scaled_columns = {
        name: F.col(name) * 10**12 for name in ("positives", "negatives", "tp", "fp")
    }
    assert (
        metrics.compute_headline_metrics(counts_df.withColumns(scaled_columns))
        .first()
        .roc_auc
        == 0.75
    )
