"""Reports by drug class: hidden lapses, concurrent use, switches, persistence and reminders."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.operators import gaps, population, therapy
from lapsewatch.sources.tables import read_table, read_tables
from lapsewatch.study import STUDY_END, STUDY_START


def pdc_by_drug_class(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Compute PDC per patient and drug class, flagging lapses that pooled coverage hides."""
    return therapy.compute_class_pdc(read_table(spark, input_dir, "refills"), as_of)


def yearly_adherence_rates(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Compute each class's share of patients with PDC >= 80% since their first fill of the year."""
    return therapy.compute_yearly_adherence_rates(
        *read_tables(spark, input_dir, "patients", "refills"), as_of
    )


def pdc_with_carryover(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Compute days covered with and without carrying over the supply from early refills."""
    return therapy.compute_carryover_pdc(read_table(spark, input_dir, "refills"), as_of)


def concurrent_therapy(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Count the drug classes that each patient had on hand concurrently."""
    return therapy.count_concurrent_classes(
        *read_tables(spark, input_dir, "patients", "refills"), as_of
    )


def class_switches(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """List switches between drug classes, excluding concurrent use."""
    return therapy.find_class_switches(read_table(spark, input_dir, "refills"), as_of)


def refill_reminders(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """List the patients whose refill of a drug class is due soon or recently became overdue."""
    return therapy.find_due_reminders(
        *read_tables(spark, input_dir, "patients", "refills"), as_of
    )


def persistence_curve(
    spark: SparkSession,
    input_dir: str,
    first_day: date = STUDY_START,
    as_of: date = STUDY_END,
) -> DataFrame:
    """Compute a Kaplan-Meier curve of time to discontinuation for each drug class."""
    return therapy.compute_persistence_curves(
        read_table(spark, input_dir, "refills"), first_day, as_of
    )


def daily_covered_patients(
    spark: SparkSession,
    input_dir: str,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
) -> DataFrame:
    """Count the patients with medication on hand, by day and drug class."""
    return therapy.compute_daily_census(
        read_table(spark, input_dir, "refills"), first_day, last_day
    )


def first_fill_delay(
    spark: SparkSession,
    input_dir: str,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
) -> DataFrame:
    """Count prescriptions never filled in any network, and measure the delay to the first fill."""
    prescriptions_df = read_table(spark, input_dir, "prescriptions")
    fills_df, claims_df = read_tables(spark, input_dir, "refills", "claims")
    all_fills_df = fills_df.select("rx_id", "fill_date").union(
        claims_df.select("rx_id", "fill_date")
    )
    return therapy.first_fills(prescriptions_df, all_fills_df, first_day, last_day)


def approx_gap_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute approximate percentiles of the delay among late refills, by drug class."""
    return gaps.compute_late_refill_quantiles(read_table(spark, input_dir, "refills"))


def approx_active_patients(
    spark: SparkSession,
    input_dir: str,
    first_day: date = STUDY_START,
    last_day: date = STUDY_END,
) -> DataFrame:
    """Estimate distinct patients per drug class, monthly and over a trailing three-month window."""
    return population.estimate_active_patients(
        read_table(spark, input_dir, "refills"), first_day, last_day
    )
