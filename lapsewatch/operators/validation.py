"""Validate fills against the cohort, prescriptions and expected values, and curate them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.days import truncate_to_month
from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.functions.rows import first_failed_check, explode_records
from lapsewatch.functions.text import normalise_drug_class
from lapsewatch.operators.joins import broadcast_or_salted_join, salted_join
from lapsewatch.operators.skew import (
    Skew,
    build_hot_key_condition,
    spread,
    deduplicate_rows,
)
from lapsewatch.sources.schemas import REFILLS
from lapsewatch.sources.workspace import checkpoint_to_shared_folder
from lapsewatch.study import DRUG_CLASSES, USUAL_SUPPLIES

DUPLICATE_ROW_CHECK = "repeated_row"
CHECKS = (
    "missing_patient",
    "missing_rx",
    "missing_date",
    "missing_supply",
    "unknown_patient",
    "unknown_rx",
    "patient_mismatch",
    "before_rx_start",
    "outside_period",
    "unusual_supply",
    "unknown_class",
    DUPLICATE_ROW_CHECK,
)


def deduplicate_fills(fills: DataFrame) -> DataFrame:
    """Deduplicate stored fills in bounded-size tasks. Rows sharing an ID are exact duplicates."""
    return deduplicate_rows(
        fills.select(*REFILLS.names), "refill_id", Skew.of(fills, ["refill_id"])
    )


def with_known_patient(
    fills: DataFrame, patients: DataFrame, source_df: DataFrame
) -> DataFrame:
    """Add `known_patient`: true if the fill's patient is in the cohort, otherwise null.

    `source_df` is the stored table that the fills come from. Unknown patients are found from its IDs
    alone. They are usually few enough to broadcast, which avoids shuffling the fills.
    """
    has_patient_id = F.col("patient_id").isNotNull()
    patient_ids = source_df.filter(has_patient_id).select("patient_id").distinct()
    unknown_patients = patient_ids.join(patients, "patient_id", "left_anti").withColumn(
        "stranger", F.lit(True)
    )
    flagged_fills = broadcast_or_salted_join(
        fills,
        checkpoint_to_shared_folder(unknown_patients),
        ["patient_id"],
        "left",
        skew_of=source_df,
    )
    is_known = F.when(has_patient_id & F.col("stranger").isNull(), True)
    return flagged_fills.withColumn("known_patient", is_known).drop("stranger")


def _count_copies_and_join(
    fills: DataFrame, rx_lookup: DataFrame, skew: Skew
) -> DataFrame:
    """Deduplicate fills, adding `n_copies`, and left-join them to `rx_lookup`.

    Duplicates have the same `rx_id`, so one shuffle serves both the count and the join.
    """

    def count_copies(df: DataFrame) -> DataFrame:
        return df.groupBy(*REFILLS.names).agg(F.count("*").alias("n_copies"))

    is_hot = build_hot_key_condition(skew, "rx_id")
    non_hot_fills = spread(
        fills if is_hot is None else fills.filter(~is_hot), skew.n_rows, "rx_id"
    )
    non_hot_joined = count_copies(non_hot_fills).join(rx_lookup, "rx_id", "left")
    if is_hot is None:
        return non_hot_joined
    hot_joined = salted_join(
        count_copies(fills.filter(is_hot)),
        rx_lookup.filter(is_hot),
        ["rx_id"],
        "left",
        skew,
    )
    return non_hot_joined.unionByName(hot_joined)


def find_failing_fills(
    fills: DataFrame,
    patients: DataFrame,
    prescriptions: DataFrame,
    first_day: date,
    last_day: date,
) -> tuple[DataFrame, int]:
    """Return the distinct failing fills with `n_copies` and `failed_checks`, and the input row count.

    Apart from the checks for missing values, a check passes if a value that it compares is null.
    """
    rx_lookup = prescriptions.select(
        "rx_id",
        "rx_start_date",
        F.col("patient_id").alias("rx_patient_id"),
        F.lit(True).alias("known_rx"),
    )
    skew = Skew.of(fills, ["rx_id"])
    enriched_fills = with_known_patient(
        _count_copies_and_join(fills, rx_lookup, skew), patients, fills
    )

    patient_id = F.col("patient_id")
    rx_id = F.col("rx_id")
    fill_date = F.col("fill_date")
    days_supply = F.col("days_supply")
    failure_conditions = {
        "missing_patient": patient_id.isNull(),
        "missing_rx": rx_id.isNull(),
        "missing_date": fill_date.isNull(),
        "missing_supply": days_supply.isNull(),
        "unknown_patient": patient_id.isNotNull() & F.col("known_patient").isNull(),
        "unknown_rx": rx_id.isNotNull() & F.col("known_rx").isNull(),
        "patient_mismatch": patient_id != F.col("rx_patient_id"),
        "before_rx_start": fill_date < F.col("rx_start_date"),
        "outside_period": ~fill_date.between(first_day, last_day),
        "unusual_supply": ~days_supply.isin(*USUAL_SUPPLIES),
        "unknown_class": ~F.col("drug_class").isin(*DRUG_CLASSES),
        DUPLICATE_ROW_CHECK: F.col("n_copies") > 1,
    }
    failed_checks = [F.when(failure_conditions[name], name) for name in CHECKS]
    failing_fills = enriched_fills.filter(
        F.coalesce(*failed_checks).isNotNull()
    ).select(
        *REFILLS.names,
        "n_copies",
        F.array_compact(F.array(*failed_checks)).alias("failed_checks")
    )
    return failing_fills, skew.n_rows


def count_check_failures(failing_fills: DataFrame, n_rows: int) -> DataFrame:
    """Count how many of `n_rows` rows fail each check. A fill's first copy is not a duplicate."""

    def count_failures(name: str) -> Column:
        n_failed = F.col("n_copies") - int(name == DUPLICATE_ROW_CHECK)
        return coalesce_zero(
            F.sum(F.when(F.array_contains("failed_checks", name), n_failed))
        ).alias(name)

    n_checked = F.lit(n_rows).cast("long")
    return failing_fills.agg(*map(count_failures, CHECKS)).select(
        explode_records(
            {"check_name": name, "n_rows": n_checked, "n_failed": F.col(name)}
            for name in CHECKS
        )
    )


def fill_rejection_reason(first_day: date, last_day: date) -> Column:
    """Return the rejection reason for a fill from `with_known_patient`, or null if it is valid."""
    return first_failed_check(
        {
            "unknown_patient": F.col("known_patient"),
            "bad_supply": F.col("days_supply") > 0,
            "outside_period": F.col("fill_date").between(first_day, last_day),
        }
    )


def validate_fills(
    fills: DataFrame, patients: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Deduplicate the raw fills and add a rejection `reason`, which is null for valid fills.

    The result is range-partitioned by `fill_month`, which is null outside the period. Duplicates share
    a month and a reason, so that shuffle removes them, and a filter on `reason` is pushed below it.
    """
    fill_month = F.when(
        F.col("fill_date").between(first_day, last_day), truncate_to_month("fill_date")
    )
    validated_fills = with_known_patient(fills, patients, fills).select(
        *REFILLS.names,
        fill_rejection_reason(first_day, last_day).alias("reason"),
        fill_month.alias("fill_month")
    )
    return deduplicate_rows(
        validated_fills, "refill_id", Skew.of(fills, ["refill_id"]), by="fill_month"
    )


def curate_fills(validated_fills: DataFrame) -> DataFrame:
    """Return the fills that passed validation, with a normalised drug class and their month."""
    accepted_fills = validated_fills.filter(F.col("reason").isNull()).drop("reason")
    return accepted_fills.withColumn("drug_class", normalise_drug_class())
