"""Refill behaviour over time: change points, hidden states and sequences that precede a lapse."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.days import day_of, subtract_days
from lapsewatch.functions.masks import DayMask
from lapsewatch.models.habits import (
    DEFAULT_ITERATIONS,
    fit_refill_hmm,
    build_refill_sequences,
)
from lapsewatch.operators.adherence import compute_clipped_label
from lapsewatch.operators.coverage import build_coverage_masks
from lapsewatch.operators.patterns import (
    Mining,
    build_fill_events,
    mine_frequent_sequences,
)
from lapsewatch.operators.segments import SEGMENT_PENALTY, segment_coverage
from lapsewatch.sources.files import child, write_json
from lapsewatch.sources.tables import read_tables
from lapsewatch.sources.workspace import (
    checkpoint_to_shared_folder,
    resolve_output_folder,
)
from lapsewatch.study import STANDARD_WINDOWS, STUDY_END, STUDY_START, Windows


def adherence_change_points(
    spark: SparkSession,
    input_dir: str,
    first_day: date = STUDY_START,
    as_of: date = STUDY_END,
    penalty: float = SEGMENT_PENALTY,
) -> DataFrame:
    """Detect the date and size of each sustained change in a patient's coverage.

    A patient's series runs from their first covered day on or after `first_day` to the day before
    `as_of`. A higher `penalty` gives fewer segments.
    """
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    period = DayMask(day_of(first_day), day_of(as_of))
    masks = build_coverage_masks(fills, period).join(
        patients, "patient_id", "left_semi"
    )
    return segment_coverage(masks, period, penalty)


def hidden_adherence_states(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
    iterations: int = DEFAULT_ITERATIONS,
) -> DataFrame:
    """Fit an HMM with steady and slipping states to tell a one-off late refill from a decline.

    The fitted probabilities are written to `models/refill_habits.json`.
    """
    output_folder = resolve_output_folder(spark, output_dir, "hidden_adherence_states")
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    sequences = checkpoint_to_shared_folder(
        build_refill_sequences(patients, fills, first_day, last_day)
    )
    model = fit_refill_hmm(sequences, iterations)
    write_json(
        spark, child(output_folder, "models", "refill_habits.json"), model.document()
    )
    return model.states(sequences)


def sequences_before_lapse(
    spark: SparkSession,
    input_dir: str,
    first_day: date = STUDY_START,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
    mining: Mining = Mining(),
) -> DataFrame:
    """Mine frequent sequences of drug classes and late refills that precede non-adherence.

    Only fills from before the label window are used, to avoid label leakage.
    """
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    events = build_fill_events(
        fills, first_day, subtract_days(as_of, windows.label_days + 1)
    )
    labels = compute_clipped_label(patients.select("patient_id"), fills, as_of, windows)
    return mine_frequent_sequences(events.join(labels, "patient_id"), mining=mining)
