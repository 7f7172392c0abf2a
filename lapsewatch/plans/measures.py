"""Per-patient medication adherence reports.

The 180-day window, 90-day window and 80% threshold mentioned below are the defaults of `windows`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.days import subtract_days
from lapsewatch.operators import adherence, coverage, gaps, regimen
from lapsewatch.sources.tables import read_table, read_tables
from lapsewatch.study import STANDARD_WINDOWS, STUDY_END, Windows


def pdc_clipped(
    spark: SparkSession,
    input_dir: str,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute each patient's proportion of days covered (PDC) in the 180 days before `as_of`."""
    return adherence.compute_clipped_pdc(
        read_table(spark, input_dir, "refills"), as_of, windows
    )


def mpr_clipped(
    spark: SparkSession,
    input_dir: str,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute each patient's medication possession ratio (MPR) from in-window fills, capped at 1."""
    return adherence.compute_clipped_mpr(
        read_table(spark, input_dir, "refills"), as_of, windows
    )


def label_clipped(
    spark: SparkSession,
    input_dir: str,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Flag patients with medication coverage for less than 80% of the last 90 days."""
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    return adherence.compute_clipped_label(
        patients.select("patient_id"), fills, as_of, windows
    )


def pdc_dispensed(
    spark: SparkSession,
    input_dir: str,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute the warehouse PDC from fills since the window start, including future covered days."""
    return adherence.compute_dispensed_pdc(
        read_table(spark, input_dir, "refills"), as_of, windows
    )


def mpr_dispensed(
    spark: SparkSession,
    input_dir: str,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute the warehouse MPR from all supply dispensed since the window start, capped at 1."""
    return adherence.compute_dispensed_mpr(
        read_table(spark, input_dir, "refills"), as_of, windows
    )


def label_dispensed(
    spark: SparkSession,
    input_dir: str,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Flag patients whose fills from 90 days before `as_of` onward cover under 80% of 90 days."""
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    return adherence.compute_dispensed_label(patients, fills, as_of, windows)


def label_disagreement(
    spark: SparkSession,
    input_dir: str,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """List patients whose main and warehouse labels differ, with the day counts that explain why."""
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    return adherence.find_label_mismatches(patients, fills, as_of, windows)


def gap_trend(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Compute each patient's refill gap statistics and the trend from prior to recent gaps."""
    return gaps.compute_gap_statistics(read_table(spark, input_dir, "refills"), as_of)


def rolling_gap_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the rolling refill gap trend for each patient and fill date."""
    return gaps.compute_rolling_gaps(read_table(spark, input_dir, "refills"))


def regimen_complexity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute per-patient prescription, class and switch counts, mean supply and early-fill rate."""
    return regimen.build_regimen_profile(read_table(spark, input_dir, "refills"))


def coverage_days(
    spark: SparkSession,
    input_dir: str,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Explode fills from 180 days before `as_of` onward into one row per covered patient-day."""
    is_recent = F.col("fill_date") >= subtract_days(as_of, windows.feature_days)
    return coverage.build_coverage_calendar(
        read_table(spark, input_dir, "refills").filter(is_recent)
    )


def coverage_episodes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Merge each patient's overlapping and adjacent fills into continuous coverage episodes."""
    return coverage.build_coverage_episodes(read_table(spark, input_dir, "refills"))


def clipped_intervals(
    spark: SparkSession,
    input_dir: str,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Clip each fill's supply interval to the 180-day window, to trace a PDC back to its fills."""
    window = coverage.window_before(as_of, windows.feature_days)
    return coverage.clip_supply_to_window(
        read_table(spark, input_dir, "refills"), window
    ).distinct()
