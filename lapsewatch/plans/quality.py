"""Data quality jobs that validate fills before analysis and publish a curated table."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.days import truncate_to_month
from lapsewatch.operators import validation
from lapsewatch.operators.sequence import find_misreported_fills
from lapsewatch.operators.skew import find_frequent_keys
from lapsewatch.session import run_concurrently
from lapsewatch.sources.files import child
from lapsewatch.sources.tables import (
    read_table,
    read_tables,
    overwrite_partitions,
    write_table,
)
from lapsewatch.sources.workspace import resolve_output_folder
from lapsewatch.study import STUDY_END, STUDY_START


def refill_validation_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
) -> DataFrame:
    """Count the rows failing each of twelve checks and quarantine them with their failed checks."""
    folder = resolve_output_folder(spark, output_dir, "refill_validation_report")
    fills, patients, prescriptions = read_tables(
        spark, input_dir, "refills", "patients", "prescriptions"
    )
    failed_fills, n_rows = validation.find_failing_fills(
        fills, patients, prescriptions, first_day, last_day
    )
    quarantined_fills = write_table(
        failed_fills, child(folder, "quarantine", "failed_checks")
    )
    return validation.count_check_failures(quarantined_fills, n_rows)


def clean_refills(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
    months: Sequence[date] | None = None,
) -> DataFrame:
    """Write the valid fills of known patients, partitioned by month, and quarantine the rest.

    If `months` is given, only those months are read and only their partitions are overwritten.
    The quarantine table uses the same partitioning, with one extra partition for fills whose date
    is null or outside the period.
    """
    folder = resolve_output_folder(spark, output_dir, "clean_refills")
    fills, patients = read_tables(spark, input_dir, "refills", "patients")
    if months is not None:
        months = [month.replace(day=1) for month in months]
        # The coarse range predicate is pushed down to the file scan; the month predicate cannot be.
        in_date_range = F.col("fill_date").between(
            min(months), max(months) + timedelta(days=30)
        )
        fills = fills.filter(
            in_date_range & truncate_to_month("fill_date").isin(months)
        )

    def write_monthly_partitions(df: DataFrame, *path_parts: str) -> DataFrame:
        return overwrite_partitions(
            df, child(folder, *path_parts), "fill_month", months
        )

    validated_fills = validation.validate_fills(fills, patients, first_day, last_day)
    rejected_fills = validated_fills.filter(F.col("reason").isNotNull())
    curated_fills, _ = run_concurrently(
        spark,
        partial(
            write_monthly_partitions,
            validation.curate_fills(validated_fills),
            "clean_refills",
        ),
        partial(
            write_monthly_partitions, rejected_fills, "quarantine", "dropped_refills"
        ),
    )
    return curated_fills


def reported_gap_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find fills whose reported fill number, gap or overlap is inconsistent with the fill dates."""
    return find_misreported_fills(read_table(spark, input_dir, "refills"))


def approx_heavy_patients(
    spark: SparkSession, input_dir: str, share: float = 0.0015
) -> DataFrame:
    """Find heavy-hitter patient IDs (house accounts) with more than about `share` of all fills."""
    patient_id = F.col("patient_id")
    fills_with_patient_id = read_table(spark, input_dir, "refills").filter(
        patient_id.isNotNull()
    )
    return find_frequent_keys(fills_with_patient_id, patient_id, share).toDF(
        "patient_id", "approx_fills", "total_fills"
    )
