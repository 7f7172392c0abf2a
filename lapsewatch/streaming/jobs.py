"""Entry points that run a streaming job until it has processed all available rows of an input table.

A job rerun with the same `output_dir` resumes from its checkpoint. To run a job continuously on a
directory, pass `read_file_stream(...)` to the `start` method of its class instead.

See `read_table_stream` for `batches`. `state_partitions` cannot change after the first run, so size
it for the expected data volume. It defaults to the session's number of shuffle partitions.

The cohort and the initial fills are static inputs: a job refuses to resume if they have changed.
Prescriptions may be added, and each claim is joined to those that exist when it arrives.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.scorecards import Scorecards
from lapsewatch.operators.skew import Skew
from lapsewatch.sources.files import child
from lapsewatch.sources.tables import read_table, read_tables
from lapsewatch.sources.workspace import resolve_output_folder
from lapsewatch.streaming.base import StreamJob
from lapsewatch.streaming.feeds import (
    DEFAULT_BATCHES,
    read_static_table,
    read_ordered_stream,
    read_table_stream,
)
from lapsewatch.streaming.intake import ClaimIngest, RefillChanges
from lapsewatch.streaming.overdue import MAX_LAG_DAYS, OVERDUE_DAYS, OverdueAlerts
from lapsewatch.streaming.patients import AdherenceLabels, LapseAlerts, RiskScores
from lapsewatch.streaming.totals import ScoreMonitor, WeeklyFills
from lapsewatch.study import STANDARD_WINDOWS, STUDY_END, STUDY_START, Windows


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return child(resolve_output_folder(spark, output_dir, "stream"), name)


def _run_available_batches(
    job: StreamJob,
    input_dir: str,
    table_name: str,
    batches: int,
    state_partitions: int | None,
) -> DataFrame:
    stream_df = read_table_stream(
        job.spark, input_dir, table_name, child(job.folder, "feed"), batches
    )
    return job.catch_up(stream_df, state_partitions)


def stream_claim_ingest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Ingest claims exactly once, joining prescriptions and quarantining invalid claims."""
    prescriptions = read_table(spark, input_dir, "prescriptions")
    job = ClaimIngest(spark, _folder(spark, output_dir, "claim_ingest"), prescriptions)
    return _run_available_batches(job, input_dir, "claims", batches, state_partitions)


def stream_refill_changes(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Apply the CDC stream to the stored fills and update medication possession ratios."""
    folder = _folder(spark, output_dir, "refill_changes")
    fills = read_static_table(spark, input_dir, "refills", folder)
    job = RefillChanges(spark, folder, fills, as_of, windows)
    return _run_available_batches(
        job, input_dir, "refill_changes", batches, state_partitions
    )


def stream_weekly_fills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Aggregate dispensing volume and late and early refill counts by week and drug class."""
    job = WeeklyFills(
        spark, _folder(spark, output_dir, "weekly_fills"), first_day, last_day
    )
    return _run_available_batches(job, input_dir, "refills", batches, state_partitions)


def stream_adherence_label(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Update each patient's days covered and adherence label as fills arrive, in any order."""
    folder = _folder(spark, output_dir, "adherence_labels")
    patients = read_static_table(spark, input_dir, "patients", folder)
    job = AdherenceLabels(spark, folder, patients, as_of, windows)
    return _run_available_batches(job, input_dir, "refills", batches, state_partitions)


def stream_lapse_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    as_of: date = STUDY_END,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Raise an alert for each long coverage gap, and correct it when a late fill arrives."""
    folder = _folder(spark, output_dir, "lapse_alerts")
    job = LapseAlerts(spark, folder, first_day, as_of, windows.lapse_days)
    return _run_available_batches(job, input_dir, "refills", batches, state_partitions)


def stream_overdue_alerts(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    overdue_days: int = OVERDUE_DAYS,
    max_lag_days: int = MAX_LAG_DAYS,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Raise an alert when a refill is `overdue_days` overdue, and close it when a refill arrives.

    Each day is evaluated using only the claims received by that day.
    """
    folder = _folder(spark, output_dir, "overdue_alerts")
    claims, prescriptions = read_tables(spark, input_dir, "claims", "prescriptions")
    skew = Skew.of(claims, ["rx_id"])
    job = OverdueAlerts(spark, folder, prescriptions, skew, overdue_days, max_lag_days)
    order_by = ["received_at", "claim_no"]
    stream_df = read_ordered_stream(
        spark, input_dir, "claims", child(folder, "feed"), order_by, batches
    )
    return job.catch_up(stream_df, state_partitions)


def stream_risk_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Rescore patients with the stored scorecards whenever their fills arrive."""
    folder = _folder(spark, output_dir, "risk_scores")
    patients = read_static_table(spark, input_dir, "patients", folder)
    scorecards = Scorecards(read_table(spark, input_dir, "scorecards"))
    job = RiskScores(spark, folder, patients, scorecards, as_of, windows)
    return _run_available_batches(job, input_dir, "refills", batches, state_partitions)


def stream_score_monitor(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    state_partitions: int | None = None,
) -> DataFrame:
    """Monitor deployed models by month: score volume, invalid scores, flagged counts and recall."""
    job = ScoreMonitor(spark, _folder(spark, output_dir, "score_monitor"))
    return _run_available_batches(
        job, input_dir, "score_log", batches, state_partitions
    )
