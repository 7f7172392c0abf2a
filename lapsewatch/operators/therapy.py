"""Adherence by drug class. A *therapy* is one patient's use of one normalised drug class."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import (
    SUPPLY_END_COL,
    SUPPLY_START_COL,
    from_epoch_day,
    day_of,
    truncate_to_month,
)
from lapsewatch.functions.masks import DayMask
from lapsewatch.functions.numbers import lapse_flag
from lapsewatch.functions.text import drug_class_or_unknown, normalise_drug_class
from lapsewatch.operators.coverage import (
    PATIENT_KEY,
    build_coverage_masks,
    filter_covering_fills,
    aggregate_daily_supply,
    compute_running_levels,
    newly_covered_days,
    window_before,
    with_supply_interval,
)
from lapsewatch.operators.joins import (
    left_join_to_cohort,
    salted_join,
    with_group_aggregates,
)
from lapsewatch.sources.workspace import checkpoint_to_shared_folder
from lapsewatch.study import STANDARD_WINDOWS, Windows

THERAPY_KEY = ("patient_id", "drug_class")

# Width, in days, of the time buckets used to range-join stopped classes to started ones.
_SWITCH_BUCKET_DAYS = 32


def filter_fills_with_class(fills: DataFrame) -> DataFrame:
    """Keep fills that have both a patient ID and a drug class, and normalise the class."""
    has_therapy_key = F.col("patient_id").isNotNull() & (F.trim("drug_class") != "")
    return fills.filter(has_therapy_key).withColumn(
        "drug_class", normalise_drug_class()
    )


def _compute_therapy_spans(fills: DataFrame, as_of: date) -> DataFrame:
    """Compute each therapy's first fill, last fill and supply end from fills through `as_of`."""
    eligible_fills = filter_covering_fills(
        filter_fills_with_class(fills.filter(F.col("fill_date") <= as_of))
    )
    return eligible_fills.groupBy(*THERAPY_KEY).agg(
        F.min(SUPPLY_START_COL).alias("first_fill"),
        F.max(SUPPLY_START_COL).alias("last_fill"),
        F.max(SUPPLY_END_COL).alias(SUPPLY_END_COL),
    )


def compute_class_pdc(
    fills: DataFrame, as_of: date, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute the PDC of each therapy, flagging lapses hidden by the patient's other classes."""
    window = window_before(as_of, windows.feature_days)

    def is_lapsed(days_covered: Column) -> Column:
        return (
            lapse_flag(days_covered, windows.feature_days, windows.adherent_percent)
            == 1
        )

    therapies = checkpoint_to_shared_folder(
        with_supply_interval(filter_fills_with_class(fills))
        .groupBy(*THERAPY_KEY)
        .agg(*window.of_supply())
        .withColumn("days_covered", window.count())
    )
    pooled_days = window.count_pooled().alias("pooled_days")
    days_covered = F.col("days_covered")
    return with_group_aggregates(
        therapies, PATIENT_KEY, [pooled_days], "drug_class"
    ).select(
        *THERAPY_KEY,
        days_covered,
        (days_covered / windows.feature_days).alias("pdc"),
        (is_lapsed(days_covered) & ~is_lapsed(F.col("pooled_days"))).alias(
            "hidden_lapse"
        ),
    )


def compute_yearly_adherence_rates(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    min_days: int = 91,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute the share of adherent patients per drug class for the calendar year through `as_of`.

    As in pharmacy quality measures, a therapy is measured from its first fill of the year, and only
    if it was filled on two or more dates and that treatment period lasts at least `min_days`.
    """
    year_start = as_of.replace(month=1, day=1)
    year_mask = DayMask(day_of(year_start), day_of(as_of) + 1)
    therapies = (
        filter_covering_fills(
            filter_fills_with_class(
                fills.filter(F.col("fill_date").between(year_start, as_of))
            )
        )
        .groupBy(*THERAPY_KEY)
        .agg(
            *year_mask.of_supply(),
            F.min(SUPPLY_START_COL).alias("first_fill"),
            F.max(SUPPLY_START_COL).alias("last_fill"),
        )
        .join(patients.select("patient_id"), "patient_id")
    )
    treatment_days = year_mask.stop - F.col("first_fill")
    is_measured = (F.col("last_fill") > F.col("first_fill")) & (
        treatment_days >= min_days
    )
    is_adherent = is_measured & (
        lapse_flag(year_mask.count(), treatment_days, windows.adherent_percent) == 0
    )
    return therapies.groupBy("drug_class").agg(
        F.count("*").alias("n_patients"),
        F.count_if(is_measured).alias("n_measured"),
        F.count_if(is_adherent).alias("n_adherent"),
        F.try_divide(F.count_if(is_adherent), F.count_if(is_measured)).alias(
            "adherence_rate"
        ),
        F.avg(F.when(is_measured, year_mask.count() / treatment_days)).alias(
            "mean_pdc"
        ),
    )


def _find_coverage_boundaries(fills: DataFrame, window: DayMask, key: str) -> DataFrame:
    """Return each therapy's coverage start and exclusive end days, identified only by `key`."""
    return window.edges(
        build_coverage_masks(filter_fills_with_class(fills), window, THERAPY_KEY), [key]
    )


def compute_daily_census(
    fills: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Count patients covered, starting coverage and on their last covered day, per class and day.

    Only coverage boundaries are aggregated; the census is their running sum over time.
    """
    first_epoch_day = day_of(first_day)
    last_epoch_day = day_of(last_day)
    deltas = (
        _find_coverage_boundaries(
            fills, DayMask(first_epoch_day - 1, last_epoch_day + 2), "drug_class"
        )
        .groupBy("drug_class", "day")
        .agg(F.sum("step").alias("step"), F.count_if(F.col("step") > 0).alias("starts"))
    )
    class_window = Window.partitionBy("drug_class").orderBy("day")
    census_day = F.col("today")
    interval_last_day = F.col("until") - 1
    return (
        compute_running_levels(deltas, ["drug_class"])
        .withColumn("ends", F.lead(F.col("starts") - F.col("step")).over(class_window))
        .filter(F.col("level") > 0)
        .withColumn("today", F.explode(F.sequence("day", interval_last_day)))
        .filter(census_day.between(first_epoch_day, last_epoch_day))
        .select(
            "drug_class",
            from_epoch_day(census_day).alias("census_day"),
            F.col("level").alias("n_covered"),
            F.when(census_day == F.col("day"), F.col("starts"))
            .otherwise(0)
            .alias("n_starting"),
            F.when(census_day == interval_last_day, F.col("ends"))
            .otherwise(0)
            .alias("n_ending"),
        )
    )


def count_concurrent_classes(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Count the drug classes each patient had on hand concurrently during the feature window."""
    deltas = (
        _find_coverage_boundaries(
            fills, window_before(as_of, windows.feature_days), "patient_id"
        )
        .groupBy("patient_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    n_classes = F.col("level")
    n_days = F.col("until") - F.col("day")
    concurrency_stats = (
        compute_running_levels(deltas, PATIENT_KEY)
        .groupBy("patient_id")
        .agg(
            F.max(n_classes).cast("int").alias("max_concurrent_classes"),
            F.sum(F.when(n_classes == 1, n_days)).alias("days_on_one"),
            F.sum(F.when(n_classes == 2, n_days)).alias("days_on_two"),
            F.sum(F.when(n_classes >= 3, n_days)).alias("days_on_three_plus"),
            (F.sum(n_classes * n_days) / windows.feature_days).alias("mean_classes"),
        )
    )
    return left_join_to_cohort(patients.select("patient_id"), concurrency_stats).fillna(
        0
    )


def find_class_switches(
    fills: DataFrame, as_of: date, grace_days: int = 30
) -> DataFrame:
    """Find switches from a class whose supply has ended to a newly started class.

    The new class must start after the old one's last fill, and no later than `grace_days` after its
    supply ends. This is a bucketed range join: a stopped class is replicated only to the time buckets
    in which a successor could start, which avoids a cross join of each patient's classes. Skewed
    buckets, such as a house account's, are salted.
    """

    def to_bucket(day: Column) -> Column:
        return F.floor(day / _SWITCH_BUCKET_DAYS)

    spans = checkpoint_to_shared_folder(_compute_therapy_spans(fills, as_of))
    earliest_start = F.col("old.last_fill") + 1
    latest_start = F.col(f"old.{SUPPLY_END_COL}") + grace_days
    switch_day = F.col("new.first_fill")
    stopped = (
        spans.alias("old")
        .filter(F.col(SUPPLY_END_COL) <= day_of(as_of))
        .withColumn(
            "bucket",
            F.explode(F.sequence(to_bucket(earliest_start), to_bucket(latest_start))),
        )
    )
    started = spans.alias("new").withColumn("bucket", to_bucket(switch_day))
    return (
        salted_join(stopped, started, ["patient_id", "bucket"])
        .filter(switch_day.between(earliest_start, latest_start))
        .select(
            "patient_id",
            F.col("old.drug_class").alias("from_class"),
            F.col("new.drug_class").alias("to_class"),
            from_epoch_day(switch_day).alias("switch_date"),
            (switch_day - F.col(f"old.{SUPPLY_END_COL}"))
            .cast("int")
            .alias("days_between"),
        )
    )


def compute_persistence_curves(
    fills: DataFrame, first_day: date, as_of: date, break_days: int = 60
) -> DataFrame:
    """Compute Kaplan-Meier curves of time on therapy for each drug class.

    A therapy is discontinued at the start of its first gap of `break_days`, provided those days have
    elapsed before `as_of`; otherwise it is censored on `as_of`.
    """
    in_period = (F.col("fill_date") >= first_day) & (F.col("fill_date") < as_of)
    censor_day = F.lit(day_of(as_of))
    therapy_window = Window.partitionBy(*THERAPY_KEY).orderBy(SUPPLY_START_COL)
    coverage_end = F.max(SUPPLY_END_COL).over(therapy_window)
    next_fill = F.coalesce(F.lead(SUPPLY_START_COL).over(therapy_window), censor_day)
    therapies = (
        aggregate_daily_supply(
            filter_covering_fills(filter_fills_with_class(fills.filter(in_period))),
            THERAPY_KEY,
        )
        .withColumn(
            "stop", F.when(next_fill - coverage_end >= break_days, coverage_end)
        )
        .groupBy(*THERAPY_KEY)
        .agg(F.min(SUPPLY_START_COL).alias("began"), F.min("stop").alias("stop"))
    )
    duration = (
        (F.coalesce("stop", censor_day) - F.col("began"))
        .cast("int")
        .alias("duration_days")
    )
    duration_window = Window.partitionBy("drug_class").orderBy("duration_days")
    at_risk_window = duration_window.rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    conditional_survival = 1 - F.col("n_stopped") / F.col("n_at_risk")
    return (
        therapies.groupBy("drug_class", duration)
        .agg(F.count("*").alias("n"), F.count("stop").alias("n_stopped"))
        .select(
            "drug_class",
            "duration_days",
            F.sum("n").over(at_risk_window).alias("n_at_risk"),
            "n_stopped",
        )
        .filter(F.col("n_stopped") > 0)
        .withColumn(
            "persistence", F.product(conditional_survival).over(duration_window)
        )
    )


def find_due_reminders(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    days_ahead: int = 7,
    days_late: int = 30,
) -> DataFrame:
    """Find the cohort's therapies due for refill within `days_ahead` or up to `days_late` overdue."""
    days_overdue = day_of(as_of) - F.col(SUPPLY_END_COL)
    return (
        _compute_therapy_spans(fills, as_of)
        .filter(days_overdue.between(-days_ahead, days_late))
        .join(patients.select("patient_id"), "patient_id")
        .select(
            *THERAPY_KEY,
            from_epoch_day(F.col("last_fill")).alias("last_fill_date"),
            from_epoch_day(F.col(SUPPLY_END_COL)).alias("due_date"),
            days_overdue.cast("int").alias("days_overdue"),
            F.when(days_overdue > 0, "overdue").otherwise("due").alias("status"),
        )
    )


def compute_carryover_pdc(
    fills: DataFrame, as_of: date, windows: Windows = STANDARD_WINDOWS
) -> DataFrame:
    """Compute each therapy's covered days with and without carryover from early refills.

    Stock runs out at end[i] = max(end[i-1], day[i]) + supply[i]. With S the running sum of the
    supplies, that unrolls to S[i] + the running maximum of day[j] - S[j-1], so two window functions
    replace the loop.
    """
    window = window_before(as_of, windows.feature_days)
    window_start = F.lit(window.start)
    window_stop = F.lit(window.stop)
    eligible_fills = filter_covering_fills(
        filter_fills_with_class(fills.filter(F.col("fill_date") < as_of))
    )
    distinct_fills = with_supply_interval(
        eligible_fills.select(
            "refill_id", *THERAPY_KEY, "fill_date", "days_supply"
        ).distinct()
    )

    therapy_window = Window.partitionBy(*THERAPY_KEY).orderBy(SUPPLY_START_COL)
    supply = F.col("days_supply")
    cumulative_supply = F.col("supplied")
    stock_end = F.col("stock_end")
    used_in_window = F.least(stock_end, window_stop) - F.greatest(
        stock_end - supply, window_start
    )
    carryover_days = F.sum(F.greatest(used_in_window, F.lit(0)))
    return (
        aggregate_daily_supply(distinct_fills, THERAPY_KEY)
        .withColumn("supplied", F.sum(supply).over(therapy_window))
        .withColumn(
            "plain",
            newly_covered_days(
                F.greatest(SUPPLY_START_COL, window_start),
                F.least(SUPPLY_END_COL, window_stop),
                THERAPY_KEY,
            ),
        )
        .withColumn(
            "stock_end",
            cumulative_supply
            + F.max(F.col(SUPPLY_START_COL) - cumulative_supply + supply).over(
                therapy_window
            ),
        )
        .groupBy(*THERAPY_KEY)
        .agg(
            F.sum("plain").alias("plain_days"),
            carryover_days.alias("carryover_days"),
            (carryover_days / windows.feature_days).alias("carryover_pdc"),
            F.greatest(F.max(stock_end) - window_stop, F.lit(0)).alias("stock_left"),
        )
    )


def first_fills(
    prescriptions: DataFrame, fills: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Summarise unfilled prescriptions and time to first fill, by drug class and start month.

    `fills` needs only `rx_id` and `fill_date`. These are deduplicated before the join, so each
    prescription matches at most one row per day of the period.
    """
    rx_start = F.col("rx_start_date")
    fill_dates = (
        fills.filter(F.col("fill_date").between(first_day, last_day))
        .select("rx_id", "fill_date")
        .distinct()
    )
    period_prescriptions = prescriptions.filter(
        rx_start.between(first_day, last_day)
    ).select("rx_id", drug_class_or_unknown().alias("drug_class"), rx_start)
    days_to_fill = F.datediff("fill_date", rx_start)
    delay = F.col("delay")
    return (
        period_prescriptions.join(fill_dates, "rx_id", "left")
        .groupBy(*period_prescriptions.columns)
        .agg(F.min(F.when(days_to_fill >= 0, days_to_fill)).alias("delay"))
        .groupBy("drug_class", truncate_to_month(rx_start).alias("start_month"))
        .agg(
            F.count("*").alias("n_prescriptions"),
            F.count_if(delay.isNull()).alias("n_unfilled"),
            F.count_if(delay <= 30).alias("n_within_30d"),
            F.avg(delay).alias("mean_delay_days"),
        )
    )
