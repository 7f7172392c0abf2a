"""Jobs that relate adherence to hospital and care home stays."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.functions.days import day_of
from lapsewatch.functions.masks import DayMask
from lapsewatch.operators.stays import (
    compute_admission_rates,
    compute_home_adherence,
    find_invalid_stays,
)
from lapsewatch.session import run_concurrently
from lapsewatch.sources.files import child
from lapsewatch.sources.tables import read_tables, write_table
from lapsewatch.sources.workspace import resolve_output_folder
from lapsewatch.study import STANDARD_WINDOWS, STUDY_END, STUDY_START, Windows

_TABLES = ("patients", "refills", "hospital_stays")


def stay_adjusted_adherence(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Write coverage and labels that exclude days in care, flagging patients excused by a stay.

    The facility provides medication during a stay, so days in care say nothing about the patient's
    own refills. Invalid stays are quarantined with a reason.
    """
    output_folder = resolve_output_folder(spark, output_dir, "stay_adjusted_adherence")
    patients, fills, stays = read_tables(spark, input_dir, *_TABLES)
    adjusted_adherence = compute_home_adherence(patients, fills, stays, as_of, windows)
    invalid_stays = find_invalid_stays(stays, patients)
    written_df, _ = run_concurrently(
        spark,
        partial(
            write_table,
            adjusted_adherence,
            child(output_folder, "stay_adjusted_adherence"),
        ),
        partial(
            write_table,
            invalid_stays,
            child(output_folder, "quarantine", "hospital_stays"),
        ),
    )
    return written_df


def admissions_after_gaps(
    spark: SparkSession,
    input_dir: str,
    first_day: date = STUDY_START,
    as_of: date = STUDY_END,
) -> DataFrame:
    """Compare admission rates while covered, in a short gap and in a lapse, by chronic status."""
    period = DayMask(day_of(first_day), day_of(as_of))
    return compute_admission_rates(*read_tables(spark, input_dir, *_TABLES), period)
