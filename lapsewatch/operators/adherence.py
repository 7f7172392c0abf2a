"""Proportion of days covered (PDC), medication possession ratio (MPR) and the lapse label.

Each has two conventions. The *clipped* convention, used for modelling, counts the days inside the
window: supply carried over from earlier fills is included, and supply past the anchor date is not.
The *dispensed* convention, used in the warehouse, counts the full supply of every fill since the
window start, so its PDC can exceed 1.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.days import (
    SUPPLY_END_COL,
    SUPPLY_START_COL,
    day_of,
    subtract_days,
)
from lapsewatch.functions.numbers import (
    clip_upper,
    lapse_flag,
    coalesce_zero,
    rounded_ratio,
)
from lapsewatch.functions.rows import all_not_null
from lapsewatch.operators.coverage import (
    build_coverage_masks,
    filter_covering_fills,
    count_distinct_days,
    window_before,
    with_supply_interval,
)
from lapsewatch.operators.joins import left_join_to_cohort
from lapsewatch.study import LABEL, STANDARD_WINDOWS, Windows


def adherence_label(
    days_covered: Column, windows: Windows = STANDARD_WINDOWS
) -> Column:
    """Return the lapse label for the number of days covered in the label window."""
    return lapse_flag(days_covered, windows.label_days, windows.adherent_percent)


def compute_clipped_pdc(
    fills: DataFrame, as_of: date, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute the clipped PDC over the feature window for every patient with at least one fill."""
    window = window_before(as_of, windows.feature_days)
    patient_fills = with_supply_interval(fills.filter(F.col("patient_id").isNotNull()))
    return (
        patient_fills.groupBy("patient_id")
        .agg(*window.of_supply())
        .select("patient_id", window.count().alias("days_covered"))
        .withColumn("prior_pdc", F.col("days_covered") / windows.feature_days)
    )


def is_in_mpr_window(as_of: date, windows: Windows = STANDARD_WINDOWS) -> Column:
    """Check whether a fill counts toward the clipped MPR, whose window includes the anchor date."""
    in_window = F.col("fill_date").between(
        subtract_days(as_of, windows.feature_days), as_of
    )
    return F.col("patient_id").isNotNull() & in_window


def possession_ratio(
    total_supply: Column, windows: Windows = STANDARD_WINDOWS
) -> Column:
    """Return total supply divided by the feature window length, capped at 1."""
    return clip_upper(total_supply / windows.feature_days, 1.0)


def compute_clipped_mpr(
    fills: DataFrame, as_of: date, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute total supply and the clipped MPR for patients with a fill in the feature window."""
    return (
        fills.filter(is_in_mpr_window(as_of, windows))
        .groupBy("patient_id")
        .agg(coalesce_zero(F.sum("days_supply")).alias("total_days_supply"))
        .withColumn("prior_mpr", possession_ratio(F.col("total_days_supply"), windows))
    )


def compute_clipped_label(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Append the label window's days covered, PDC and label to the columns of `patients`."""
    window = window_before(as_of, windows.label_days)
    days_covered = F.col("days_covered_90d")
    return (
        left_join_to_cohort(patients, build_coverage_masks(fills, window))
        .select(*patients.columns, window.count().alias("days_covered_90d"))
        .withColumns(
            {
                "pdc_90d": days_covered / windows.label_days,
                LABEL: adherence_label(days_covered, windows),
            }
        )
    )


def dispensed_interval_since(window_start: date) -> tuple[Column, Column]:
    """Return the full supply interval of fills since `window_start`, for `count_distinct_days`."""
    return F.col(SUPPLY_START_COL), F.when(
        F.col(SUPPLY_START_COL) >= day_of(window_start), F.col(SUPPLY_END_COL)
    )


def count_dispensed_days(
    fills: DataFrame, as_of: date, **window_days: int
) -> DataFrame:
    """Count each patient's distinct days supplied by fills since the start of each named window."""
    window_starts = {
        name: subtract_days(as_of, days) for name, days in window_days.items()
    }
    recent_fills = filter_covering_fills(
        fills.filter(F.col("fill_date") >= min(window_starts.values()))
    )
    return count_distinct_days(
        recent_fills,
        {name: dispensed_interval_since(day) for name, day in window_starts.items()},
    )


def compute_dispensed_pdc(
    fills: DataFrame, as_of: date, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute the warehouse PDC for patients with a covering fill since the feature window start."""
    window_days = windows.feature_days
    return count_dispensed_days(fills, as_of, days_covered=window_days).withColumns(
        {
            "window_days": F.lit(window_days),
            "prior_pdc": rounded_ratio(F.col("days_covered"), window_days, 4),
        }
    )


def dispensed_possession_ratio(
    total_supply: Column, windows: Windows = STANDARD_WINDOWS
) -> Column:
    """Return the warehouse MPR for a total supply, rounded to 4 decimal places and capped at 1."""
    return clip_upper(rounded_ratio(total_supply, windows.feature_days, 4), 1.0)


def compute_dispensed_mpr(
    fills: DataFrame, as_of: date, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute the warehouse MPR for patients with non-null supply since the feature window start."""
    is_recent = F.col("fill_date") >= subtract_days(as_of, windows.feature_days)
    return (
        fills.filter(is_recent & all_not_null("patient_id", "days_supply"))
        .groupBy("patient_id")
        .agg(F.sum("days_supply").alias("total_days_supply"))
        .withColumn("window_days", F.lit(windows.feature_days))
        .withColumn(
            "prior_mpr", dispensed_possession_ratio(F.col("total_days_supply"), windows)
        )
    )


def compute_dispensed_label(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute the warehouse label for every patient, with the underlying days covered and PDC."""
    days_covered = coalesce_zero("days")
    return left_join_to_cohort(
        patients, count_dispensed_days(fills, as_of, days=windows.label_days)
    ).select(
        "patient_id",
        days_covered.alias("days_covered_90d"),
        rounded_ratio(days_covered, windows.label_days, 4).alias("pdc_90d"),
        adherence_label(days_covered, windows).alias(LABEL),
    )


def find_label_mismatches(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Find patients whose clipped and dispensed labels differ, with carried-in and future days."""
    window_start = subtract_days(as_of, windows.label_days)
    start_day = F.lit(day_of(window_start))
    anchor_day = F.lit(day_of(as_of))
    supply_start, dispensed_end = dispensed_interval_since(window_start)
    day_counts = count_distinct_days(
        filter_covering_fills(fills).filter(F.col(SUPPLY_END_COL) > start_day),
        {
            "clipped_days": (
                F.greatest(supply_start, start_day),
                F.least(SUPPLY_END_COL, anchor_day),
            ),
            "dispensed_days": (supply_start, dispensed_end),
            "future_days": (F.greatest(supply_start, anchor_day), dispensed_end),
        },
    )
    clipped_days = F.col("clipped_days")
    dispensed_days = F.col("dispensed_days")
    return (
        day_counts.select(
            "patient_id",
            clipped_days,
            dispensed_days,
            (clipped_days - dispensed_days + F.col("future_days")).alias(
                "carried_in_days"
            ),
            "future_days",
            adherence_label(clipped_days, windows).alias("clipped_label"),
            adherence_label(dispensed_days, windows).alias("dispensed_label"),
        )
        .filter(F.col("clipped_label") != F.col("dispensed_label"))
        .join(patients, "patient_id", "left_semi")
    )
