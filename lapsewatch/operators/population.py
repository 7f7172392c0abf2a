"""Cohort-level adherence by subgroup, over time, and under alternative definitions."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.days import (
    day_of,
    subtract_days,
    truncate_to_month,
    month_boundaries,
)
from lapsewatch.functions.masks import DayMask
from lapsewatch.functions.numbers import lapse_flag, coalesce_zero, total
from lapsewatch.functions.rows import explode_records
from lapsewatch.functions.text import drug_class_or_unknown, subgroup_columns
from lapsewatch.operators.adherence import compute_clipped_label, adherence_label
from lapsewatch.operators.coverage import build_coverage_masks
from lapsewatch.operators.joins import left_join_to_cohort
from lapsewatch.study import LABEL, STANDARD_WINDOWS, Windows

ADHERENCE_STATES = ("adherent", "partial", "uncovered")

# HyperLogLog sketches with 2 ** 14 buckets have a standard error of about 0.8%.
_SKETCH_BITS = 14


def count_covered_days_by_period(
    patients: DataFrame, fills: DataFrame, periods: Sequence[tuple[int, int]]
) -> DataFrame:
    """Count each patient's covered days per period [start, stop) of epoch days, as array `days`.

    One mask spans all the periods, so the fills are read and shuffled once.
    """
    mask = DayMask(min(start for start, _ in periods), max(stop for _, stop in periods))
    day_counts = F.array(*(mask.count(*period) for period in periods))
    return left_join_to_cohort(patients, build_coverage_masks(fills, mask)).select(
        "patient_id", day_counts.alias("days")
    )


def compute_subgroup_adherence(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute adherence by age band, chronic status and gender proxy, with subtotals named 'all'."""
    dimensions = subgroup_columns()
    subgroup_totals = (
        compute_clipped_label(patients, fills, as_of, windows)
        .withColumns(dimensions)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("n"),
            F.sum(LABEL).alias("lapsed"),
            F.sum("days_covered_90d").alias("days"),
        )
    )
    n_patients = F.sum("n")
    n_non_adherent = F.sum("lapsed")
    return (
        subgroup_totals.cube(*dimensions)
        .agg(
            n_patients.alias("n_patients"),
            n_non_adherent.alias("n_non_adherent"),
            (1 - n_non_adherent / n_patients).alias("adherence_rate"),
            (F.sum("days") / (n_patients * windows.label_days)).alias("mean_pdc_90d"),
        )
        .fillna("all", subset=list(dimensions))
    )


def compute_monthly_adherence(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    n_months: int = 12,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute each patient's adherence, monthly change and lapse streak at recent month ends."""
    month_ends = [
        subtract_days(start, 1) for start in month_boundaries(as_of, n_months)[1:]
    ]
    periods = [
        (day_of(month_end) - windows.label_days, day_of(month_end))
        for month_end in month_ends
    ]
    labels = F.array_join(
        F.transform("days", lambda n: adherence_label(n, windows).cast("string")), ""
    )
    month_index = F.col("month")
    days_covered = F.col("days_covered")
    labels_to_date = F.left("labels", month_index + 1)
    return (
        count_covered_days_by_period(patients, fills, periods)
        .withColumn("labels", labels)
        .select("*", F.posexplode("days").alias("month", "days_covered"))
        .select(
            "patient_id",
            F.get(F.lit(month_ends), month_index).alias("as_of"),
            days_covered,
            (days_covered / windows.label_days).alias("pdc_90d"),
            adherence_label(days_covered, windows).alias(LABEL),
            (days_covered - F.get("days", month_index - 1)).alias("days_change"),
            F.length(F.substring_index(labels_to_date, "0", -1)).alias("lapse_streak"),
        )
    )


def compute_definition_sensitivity(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    window_lengths: Sequence[int] = (30, 90, 180, 365),
    threshold_pcts: Sequence[int] = (50, 60, 70, 80, 90, 100),
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Count flagged patients and label changes for each window length and threshold."""
    stop = day_of(as_of)
    periods = [
        (stop - length, stop) for length in (*window_lengths, windows.label_days)
    ]
    baseline_label = adherence_label(F.col("days")[len(window_lengths)], windows)
    aggregates = [F.count("*").alias("n")]
    records = []
    for index, length in enumerate(window_lengths):
        for threshold_pct in threshold_pcts:
            flag = lapse_flag(F.col("days")[index], length, threshold_pct)
            flagged_col = f"flagged_{length}_{threshold_pct}"
            changed_col = f"changed_{length}_{threshold_pct}"
            aggregates.append(F.count_if(flag == 1).alias(flagged_col))
            aggregates.append(F.count_if(flag != baseline_label).alias(changed_col))
            records.append(
                {
                    "window_days": length,
                    "threshold_pct": threshold_pct,
                    "n_flagged": F.col(flagged_col),
                    "flagged_share": F.try_divide(flagged_col, "n"),
                    "n_changed": F.col(changed_col),
                }
            )
    return (
        count_covered_days_by_period(patients, fills, periods)
        .agg(*aggregates)
        .select(explode_records(records))
    )


def project_adherence_states(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    n_past_windows: int = 4,
    n_steps: int = 8,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Project the cohort's share in each adherence state over future windows with a Markov chain.

    Transition probabilities are estimated from the past windows; a state with no observed outgoing
    transitions is absorbing. The cohort is aggregated to a single row before the chain is run.
    """
    boundaries = [
        day_of(as_of) - offset * windows.label_days
        for offset in range(n_past_windows, -1, -1)
    ]
    states = range(len(ADHERENCE_STATES))

    def classify_state(days_covered: Column) -> Column:
        return (
            F.when(adherence_label(days_covered, windows) == 0, 0)
            .when(days_covered > 0, 1)
            .otherwise(2)
        )

    def count_matches(*conditions: Column) -> Column:
        return coalesce_zero(
            F.sum(
                F.col("count")
                * total(condition.cast("int") for condition in conditions)
            )
        )

    state_cols = [F.col(f"state_{index}") for index in range(n_past_windows)]

    def estimate_transition_probability(src: int, dst: int) -> Column:
        n_transitions = count_matches(
            *((prev == src) & (curr == dst) for prev, curr in pairwise(state_cols))
        )
        n_outgoing = count_matches(*(state == src for state in state_cols[:-1]))
        return F.coalesce(
            F.try_divide(n_transitions, n_outgoing), F.lit(float(src == dst))
        )

    def apply_transition(shares: Column, _: Column) -> Column:
        return F.array(
            *(
                total(shares[src] * F.col(f"p_{src}_{dst}") for src in states)
                for dst in states
            )
        )

    latest_shares = (
        F.try_divide(count_matches(state_cols[-1] == state), F.sum("count"))
        for state in states
    )
    markov_chain = (
        count_covered_days_by_period(patients, fills, list(pairwise(boundaries)))
        .groupBy(
            *(
                classify_state(F.col("days")[n]).alias(f"state_{n}")
                for n in range(n_past_windows)
            )
        )
        .count()
        .agg(
            F.array(*latest_shares).alias("latest"),
            *(
                estimate_transition_probability(src, dst).alias(f"p_{src}_{dst}")
                for src in states
                for dst in states
            ),
        )
    )
    shares = F.col("shares")
    return (
        markov_chain.withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(n_steps))))
        .withColumn(
            "shares",
            F.aggregate(F.array_repeat(F.lit(0), "step"), "latest", apply_transition),
        )
        .select(
            "step",
            explode_records(
                {"state": name, "share": shares[n]}
                for n, name in enumerate(ADHERENCE_STATES)
            ),
        )
    )


def estimate_active_patients(
    fills: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Estimate distinct patients per drug class for each month and its trailing three months.

    One HyperLogLog sketch is built per class and month; the trailing estimate unions those sketches.
    """
    is_eligible = F.col("patient_id").isNotNull() & F.col("fill_date").between(
        first_day, last_day
    )
    monthly_sketches = (
        fills.filter(is_eligible)
        .groupBy(
            drug_class_or_unknown().alias("drug_class"),
            truncate_to_month("fill_date").alias("month"),
        )
        .agg(
            F.count("*").alias("n"),
            F.hll_sketch_agg(F.xxhash64("patient_id"), _SKETCH_BITS).alias("sketch"),
        )
    )
    is_current_month = F.col("later") == 0
    return (
        monthly_sketches.withColumn("later", F.explode(F.lit([0, 1, 2])))
        .groupBy("drug_class", F.add_months("month", "later").alias("fill_month"))
        .agg(
            F.max(F.when(is_current_month, F.col("n"))).alias("n_fills"),
            F.max(F.when(is_current_month, F.hll_sketch_estimate("sketch"))).alias(
                "patients_month"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("patients_3m"),
        )
        .filter(F.col("n_fills").isNotNull())
        .withColumn("patients_3m", F.greatest("patients_3m", "patients_month"))
    )
