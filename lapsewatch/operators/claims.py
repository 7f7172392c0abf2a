"""Enrich and validate raw pharmacy claims, convert them to refills, and measure arrival lag."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import truncate_to_month
from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.functions.rows import first_failed_check
from lapsewatch.functions.text import format_key
from lapsewatch.operators.joins import salted_join
from lapsewatch.operators.sequence import DERIVED_COLUMNS, with_fill_sequence
from lapsewatch.operators.skew import Skew

CLAIM_COLUMNS = (
    "claim_no",
    "rx_id",
    "patient_id",
    "drug_class",
    "fill_date",
    "days_supply",
)


def _deduplicate_claims(claims: DataFrame) -> DataFrame:
    return claims.select("claim_no", "rx_id", "fill_date", "days_supply").distinct()


def with_prescription(
    claims: DataFrame, prescriptions: DataFrame, skew_of: DataFrame | Skew | None = None
) -> DataFrame:
    """Left join deduplicated claims to their prescriptions, flagging matches with `known_rx`.

    A null `days_supply` on the claim falls back to the prescribed supply.
    """
    rx_lookup = (
        prescriptions.drop("rx_start_date")
        .withColumnRenamed("days_supply", "prescribed_supply")
        .withColumn("known_rx", F.lit(True))
    )
    return (
        salted_join(claims, rx_lookup, ["rx_id"], "left", skew_of)
        .withColumn("days_supply", F.coalesce("days_supply", "prescribed_supply"))
        .drop("prescribed_supply")
    )


def enriched(
    claims: DataFrame, prescriptions: DataFrame, patients: DataFrame
) -> DataFrame:
    """Deduplicate claims and add prescription and patient details, dropping unmatched claims."""
    patient_details = patients.select("patient_id", "age", "chronic_flag")
    cohort_prescriptions = salted_join(prescriptions, patient_details, ["patient_id"])
    return (
        with_prescription(
            _deduplicate_claims(claims), cohort_prescriptions, skew_of=claims
        )
        .filter("known_rx")
        .select(*CLAIM_COLUMNS, "age", "chronic_flag")
    )


def claim_rejection_reason(is_valid_date: Column) -> Column:
    """Return the rejection reason for a claim from `with_prescription`, or null if it is valid."""
    return first_failed_check(
        {
            "unknown_rx": F.col("known_rx"),
            "bad_date": is_valid_date,
            "bad_supply": F.col("days_supply") > 0,
        }
    )


def validate_claims(
    claims: DataFrame,
    prescriptions: DataFrame,
    start_date: date,
    end_date: date,
    skew: Skew | None = None,
) -> DataFrame:
    """Deduplicate claims, join their prescriptions and add a rejection `reason` (null if valid)."""
    reason = claim_rejection_reason(F.col("fill_date").between(start_date, end_date))
    joined = with_prescription(
        _deduplicate_claims(claims), prescriptions, skew_of=skew or claims
    )
    return joined.select(*CLAIM_COLUMNS, reason.alias("reason"))


def convert_to_refills(claims: DataFrame, skew: Skew | None = None) -> DataFrame:
    """Convert claims that passed validation to the refills table schema."""
    return with_fill_sequence(claims, "claim_no", skew).select(
        format_key("RF", F.col("claim_no"), 7).alias("refill_id"),
        *CLAIM_COLUMNS[1:],
        *(
            F.col(derived_col).alias(name)
            for name, derived_col in DERIVED_COLUMNS.items()
        ),
    )


def compute_arrival_lags(
    claims: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute claim arrival lag statistics per fill month, including an exact 95th percentile.

    The percentile comes from the cumulative sum of a histogram with one row per month and lag.
    """
    lag, claim_count = F.col("lag"), F.col("count")
    histogram = (
        claims.filter(F.col("fill_date").between(start_date, end_date))
        .select(
            "claim_no",
            truncate_to_month("fill_date").alias("fill_month"),
            F.datediff(F.to_date("received_at"), "fill_date").alias("lag"),
        )
        .distinct()
        .groupBy("fill_month", "lag")
        .count()
    )
    month_window = Window.partitionBy("fill_month")
    reaches_p95 = (
        F.sum(claim_count).over(month_window.orderBy(lag)) * 100
        >= F.sum(claim_count).over(month_window) * 95
    )
    return (
        histogram.withColumn("reaches_95", reaches_p95)
        .groupBy("fill_month")
        .agg(
            F.sum(claim_count).alias("n_claims"),
            *(
                (
                    coalesce_zero(F.sum(F.when(lag <= days, claim_count)))
                    / F.sum(claim_count)
                ).alias(f"within_{days}d")
                for days in (7, 30, 90)
            ),
            F.min(F.when(F.col("reaches_95"), lag)).alias("p95_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
