"""Compute the days on which a patient has medication on hand.

A fill covers `days_supply` days starting on `fill_date`, and none if either is null or the supply
is not positive. An early fill is not shifted forward.

Within a fixed window, coverage is a bitmask (`build_coverage_masks`). Otherwise, fills are first
aggregated to one row per fill date (`aggregate_daily_supply`), so the size of each window
partition is bounded by the number of dates, regardless of how many fills a patient has.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import (
    SUPPLY_END_COL,
    EPOCH,
    SUPPLY_START_COL,
    from_epoch_day,
    to_epoch_day,
    day_of,
)
from lapsewatch.functions.masks import DayMask
from lapsewatch.functions.rows import all_not_null, explode_records

PATIENT_KEY = ("patient_id",)

# Explode intervals in chunks of this many days, so an outlier supply does not build a huge array.
_DAYS_PER_CHUNK = 1_024


def window_before(as_of: date, days: int) -> DayMask:
    """Return the window of `days` days before `as_of`, excluding `as_of` itself."""
    return DayMask(day_of(as_of) - days, day_of(as_of))


def with_supply_interval(fills: DataFrame, origin: Column | None = None) -> DataFrame:
    """Add each fill's supply interval, in epoch days or in days since the `origin` date."""
    start = to_epoch_day("fill_date")
    if origin is not None:
        start = start - to_epoch_day(origin)
    return fills.withColumns(
        {SUPPLY_START_COL: start, SUPPLY_END_COL: start + F.col("days_supply")}
    )


def filter_covering_fills(fills: DataFrame) -> DataFrame:
    """Keep fills with a patient ID, fill date and positive supply, and add supply intervals."""
    has_patient_and_date = all_not_null("patient_id", "fill_date")
    return with_supply_interval(
        fills.filter(has_patient_and_date & (F.col("days_supply") > 0))
    )


def filter_fills_overlapping(fills: DataFrame, window: DayMask) -> DataFrame:
    """Keep fills whose supply overlaps the window. The date filter is pushed down to the scan."""
    filled_before_end = F.col("fill_date") < EPOCH + timedelta(days=window.stop)
    return filter_covering_fills(fills).filter(
        filled_before_end & (F.col(SUPPLY_END_COL) > window.start)
    )


def build_coverage_masks(
    fills: DataFrame, window: DayMask, keys: Sequence[str] = PATIENT_KEY
) -> DataFrame:
    """Build a bitmask of covered days for each key with coverage in the window."""
    return (
        filter_fills_overlapping(fills, window).groupBy(*keys).agg(*window.of_supply())
    )


def clip_supply_to_window(fills: DataFrame, window: DayMask) -> DataFrame:
    """Clip each fill's supply interval to the window, for tracing a measure back to its fills."""
    clipped_start = F.greatest(SUPPLY_START_COL, F.lit(window.start))
    clipped_end = F.least(SUPPLY_END_COL, F.lit(window.stop))
    return filter_fills_overlapping(fills, window).select(
        "refill_id",
        "patient_id",
        from_epoch_day(clipped_start).alias("first_day"),
        from_epoch_day(clipped_end - 1).alias("last_day"),
        (clipped_end - clipped_start).cast("int").alias("days_inside"),
        (clipped_start - F.col(SUPPLY_START_COL)).cast("int").alias("days_before"),
        (F.col(SUPPLY_END_COL) - clipped_end).cast("int").alias("days_after"),
    )


def aggregate_daily_supply(
    supply: DataFrame, keys: Sequence[str] = PATIENT_KEY
) -> DataFrame:
    """Aggregate supply intervals to one row per key and fill date, keeping the latest end."""
    return supply.groupBy(*keys, SUPPLY_START_COL).agg(
        F.max(SUPPLY_END_COL).alias(SUPPLY_END_COL),
        F.count("*").alias("n_fills"),
        F.sum("days_supply").alias("days_supply"),
    )


def previous_max_end(
    keys: Sequence[str] = PATIENT_KEY, end: Column | str = SUPPLY_END_COL
) -> Column:
    """Return the maximum `end` of preceding `aggregate_daily_supply` rows; null on the first row.

    A running maximum is needed because a short interval may be contained in a longer one.
    """
    preceding_rows = (
        Window.partitionBy(*keys)
        .orderBy(SUPPLY_START_COL)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(end).over(preceding_rows)


def newly_covered_days(
    start: Column, end: Column, keys: Sequence[str] = PATIENT_KEY
) -> Column:
    """Count the days in [start, end) not covered by a preceding `aggregate_daily_supply` row."""
    return F.greatest(end - F.greatest(start, previous_max_end(keys, end)), F.lit(0))


def count_distinct_days(
    supply: DataFrame, intervals: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Count each patient's distinct covered days for each named interval.

    An interval is a (start, end) pair derived from `SUPPLY_START_COL` and `SUPPLY_END_COL` that
    preserves their ordering, such as the supply interval clipped to a window. A null end excludes
    the fill.
    """
    increment_cols = {
        name: newly_covered_days(*interval) for name, interval in intervals.items()
    }
    daily_increments = aggregate_daily_supply(supply).withColumns(increment_cols)
    return daily_increments.groupBy("patient_id").agg(
        *(F.sum(name).alias(name) for name in intervals)
    )


def build_coverage_episodes(fills: DataFrame) -> DataFrame:
    """Build each patient's continuous coverage episodes, numbered by date, with preceding gaps."""
    columns = ("refill_id", "patient_id", "fill_date", "days_supply")
    deduplicated = with_supply_interval(
        filter_covering_fills(fills).select(*columns).distinct()
    )
    gap = F.col("gap")
    is_episode_start = gap.isNull() | (gap > 0)
    running_window = Window.partitionBy("patient_id").orderBy(SUPPLY_START_COL)
    numbered = (
        aggregate_daily_supply(deduplicated)
        .withColumn("gap", F.col(SUPPLY_START_COL) - previous_max_end())
        .withColumn(
            "episode_no", F.count_if(is_episode_start).over(running_window).cast("int")
        )
    )
    return numbered.groupBy("patient_id", "episode_no").agg(
        from_epoch_day(F.min(SUPPLY_START_COL)).alias("start_date"),
        from_epoch_day(F.max(SUPPLY_END_COL) - 1).alias("end_date"),
        (F.max(SUPPLY_END_COL) - F.min(SUPPLY_START_COL))
        .try_cast("int")
        .alias("n_days"),
        F.sum("n_fills").alias("n_fills"),
        F.max(F.when(is_episode_start, gap)).try_cast("int").alias("gap_before_days"),
    )


def compute_running_levels(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `level`, the running sum of `step`, and `until`, the next row's `day`.

    Expects one net `step` per key and `day`.
    """
    running_window = Window.partitionBy(*keys).orderBy("day")
    return deltas.withColumns(
        {
            "level": F.sum("step").over(running_window),
            "until": F.lead("day").over(running_window),
        }
    )


def build_coverage_calendar(fills: DataFrame) -> DataFrame:
    """Build one row per patient and covered day, with the number of fills that cover it.

    Only the days on which that count changes are shuffled; the days between are exploded last.
    """
    boundary_events = explode_records(
        [
            {"day": F.col(SUPPLY_START_COL), "step": 1},
            {"day": F.col(SUPPLY_END_COL), "step": -1},
        ]
    )
    deltas = (
        filter_covering_fills(fills)
        .select("patient_id", boundary_events)
        .groupBy("patient_id", "day")
        .agg(F.sum("step").alias("step"))
    )
    day, last_day = F.col("day"), F.col("until") - 1
    return (
        compute_running_levels(deltas, PATIENT_KEY)
        .filter(F.col("level") > 0)
        .withColumn("day", F.explode(F.sequence(day, last_day, F.lit(_DAYS_PER_CHUNK))))
        .withColumn(
            "day",
            F.explode(F.sequence(day, F.least(day + (_DAYS_PER_CHUNK - 1), last_day))),
        )
        .select(
            "patient_id",
            from_epoch_day(F.col("day")).alias("coverage_day"),
            F.col("level").alias("n_fills"),
        )
    )


def find_lapses(masks: DataFrame, window: DayMask, min_days: int) -> DataFrame:
    """Find gaps of at least `min_days` after a covered day in `build_coverage_masks` output."""
    day, stop = F.col("day"), F.col("stop")
    next_edge_day = F.lead(day, default=window.stop).over(
        Window.partitionBy("patient_id").orderBy(day)
    )
    return (
        window.edges(masks, PATIENT_KEY)
        .withColumn("stop", next_edge_day)
        .filter((F.col("step") < 0) & (stop - day >= min_days))
        .select(
            "patient_id",
            from_epoch_day(day).alias("lapse_start"),
            from_epoch_day(stop - 1).alias("lapse_end"),
            (stop - day).cast("int").alias("lapse_days"),
            (stop == window.stop).alias("ongoing"),
        )
    )
