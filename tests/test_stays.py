"""Hospital stay tests with hand-computed expected values. All patients are synthetic."""

from datetime import date, timedelta

from lapsewatch.plans.care import admissions_after_gaps, stay_adjusted_adherence
from lapsewatch.study import STUDY_END, Windows
from tests.helpers import assert_rows, write_inputs


def days_before_end(days: int) -> date:
    return STUDY_END - timedelta(days)


def make_fill(patient_id: str, days_ago: int, supply: int) -> tuple:
    return (
        f"{patient_id}{days_ago}",
        "RX1",
        patient_id,
        "statin",
        days_before_end(days_ago),
        supply,
        0,
        0,
        0,
    )


def test_inpatient_days_are_excluded_from_adherence(spark, tmp_path):
    stays = [
        *[
            (1, "A", days_before_end(6), days_before_end(3)),
            (2, "A", days_before_end(4), days_before_end(2)),
        ]
        * 2,
        (3, "B", days_before_end(12), None),
        *[
            (4, "C", None, days_before_end(1)),
            (5, "C", days_before_end(1), days_before_end(9)),
        ]
        * 2,
        (6, None, days_before_end(9), days_before_end(1)),
        (7, "stranger", days_before_end(9), days_before_end(1)),
    ]
    patients = [(patient_id, 50, 0, 0) for patient_id in "ABC"]
    input_dir = write_inputs(
        tmp_path / "in",
        patients=patients,
        refills=[make_fill("A", 10, 6)],
        hospital_stays=stays,
    )
    assert_rows(
        stay_adjusted_adherence(
            spark, input_dir, str(tmp_path), windows=Windows(20, 10)
        ),
        [
            ("A", 5, 4 / 15, 5, 0.8, 0, 1, True),
            ("B", 12, 0.0, 10, None, None, 1, True),
            ("C", 0, 0.0, 0, 0.0, 1, 1, False),
        ],
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "quarantine" / "hospital_stays"))[
            "stay_id", "reason"
        ],
        [
            (4, "no_first_day"),
            (5, "ends_before_start"),
            (6, "no_patient"),
            (7, "unknown_patient"),
        ],
    )


def test_adjacent_stays_merge_into_one_admission_and_stay_ends_gap(spark, tmp_path):
    stays = [
        (1, "A", days_before_end(95), days_before_end(95)),
        (2, "A", days_before_end(60), days_before_end(56)),
        (3, "A", days_before_end(55), days_before_end(11)),
    ]
    input_dir = write_inputs(
        tmp_path,
        patients=[("A", 50, None, 0)],
        refills=[make_fill("A", 100, 10)],
        hospital_stays=stays,
    )
    # In days before the study end: covered 99 to 90, gap 89 to 72 and 9 to 1, lapse 71 to 60.
    # Days that follow an inpatient day (94 and 59 to 10) are excluded from the time at risk.
    assert_rows(
        admissions_after_gaps(spark, input_dir),
        [
            ("unknown", "covered", 1, 9, 1, 1_000 / 9, 1.0),
            ("unknown", "gap", 1, 27, 0, 0.0, 0.0),
            ("unknown", "lapse", 1, 12, 1, 1_000 / 12, 9 / 12),
        ],
    )
