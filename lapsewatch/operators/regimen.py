"""Per-patient prescription counts, drug class counts and supply statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import rounded_ratio
from lapsewatch.functions.rows import explode_records
from lapsewatch.operators.coverage import PATIENT_KEY


def build_regimen_entries(fills: DataFrame) -> DataFrame:
    """Return each patient's distinct prescription and class pairs with their earliest `fill_date`."""
    grouped = fills.groupBy("patient_id", "rx_id", "drug_class")
    return grouped.agg(F.min("fill_date").alias("fill_date"))


def compute_regimen_counts(
    entries: DataFrame, keys: Sequence[str] = PATIENT_KEY
) -> DataFrame:
    """Return exact distinct prescription and class counts per key from `build_regimen_entries`.

    These are computed separately from a patient's other aggregates, whose wide buffers Spark would
    otherwise carry with every distinct value. No set of values is ever collected in one task. Unlike
    two `count_distinct` calls, a generator preserves partitioning, so bucketed fills are not shuffled.
    """
    distinct_cols = ("rx_id", "drug_class")
    unpivoted_values = explode_records(
        {"is_rx": name == "rx_id", "value": F.col(name)} for name in distinct_cols
    )
    is_rx, value = F.col("is_rx"), F.col("value")
    return (
        entries.select(*keys, unpivoted_values)
        .distinct()
        .groupBy(*keys)
        .agg(
            F.count(F.when(is_rx, value)).alias("num_prescriptions"),
            F.count(F.when(~is_rx, value)).alias("num_drug_classes"),
        )
    )


def extra_class_count() -> Column:
    """Return the warehouse's switch count: the number of drug classes minus one, floored at 0."""
    return F.greatest(F.col("num_drug_classes") - 1, F.lit(0))


def rounded_mean_supply() -> Column:
    """Return an aggregate for the mean non-null `days_supply`, rounded to 1 decimal place."""
    return rounded_ratio(F.sum("days_supply"), F.count("days_supply"), 1)


def build_regimen_profile(fills: DataFrame) -> DataFrame:
    """Compute each patient's prescription, class and switch counts, mean supply and early-fill share."""
    patient_fills = fills.filter(F.col("patient_id").isNotNull())
    early_fill_share = rounded_ratio(
        F.count_if(F.col("overlap_days") > 0), F.count("*"), 4
    )
    supply_stats = patient_fills.groupBy("patient_id").agg(
        rounded_mean_supply().alias("avg_days_supply"),
        early_fill_share.alias("pct_fills_with_overlap"),
    )
    counts = compute_regimen_counts(build_regimen_entries(patient_fills)).withColumn(
        "switch_count", extra_class_count()
    )
    return counts.join(supply_stats, "patient_id")
