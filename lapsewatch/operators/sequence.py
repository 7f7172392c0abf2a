"""Derive each fill's number within its prescription and its gap or overlap with the previous fill."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import SUPPLY_END_COL, SUPPLY_START_COL
from lapsewatch.functions.rows import all_not_null
from lapsewatch.operators.coverage import with_supply_interval
from lapsewatch.operators.ordering import with_window_columns, sort_into_slices
from lapsewatch.operators.skew import (
    Skew,
    build_hot_key_condition,
    get_shuffle_partitions,
    spread,
    deduplicate_rows,
)

# Maps each pharmacy-reported column to its counterpart derived from the fill dates.
DERIVED_COLUMNS = {
    "fill_number": "true_fill_number",
    "refill_gap_days": "true_gap_days",
    "overlap_days": "true_overlap_days",
}


def with_fill_sequence(
    fills: DataFrame, id_column: str, skew_of: DataFrame | Skew | None = None
) -> DataFrame:
    """Add the derived columns to deduplicated fills with a non-null prescription, date and supply.

    Fills are ordered by date, supply and `id_column`. Most prescriptions use a regular window; hot
    keys that would overload a task are sliced across many. See `salted_join` for `skew_of`.
    """
    sort_cols = ["fill_date", "days_supply", id_column]
    intervals = with_supply_interval(fills)
    skew_source = fills if skew_of is None else skew_of
    skew = (
        skew_source
        if isinstance(skew_source, Skew)
        else Skew.of(skew_source, ["rx_id"])
    )
    is_hot = build_hot_key_condition(skew, "rx_id")

    rx_window = Window.partitionBy("rx_id").orderBy(*sort_cols)
    non_hot_fills = intervals if is_hot is None else intervals.filter(~is_hot)
    sequenced = spread(non_hot_fills, skew.n_rows, "rx_id").withColumns(
        {
            "place": F.row_number().over(rx_window),
            "previous_end": F.lag(SUPPLY_END_COL).over(rx_window),
        }
    )
    if is_hot is not None:
        # Sorted rows of one key compress so well that sizing by bytes would give too few tasks.
        hot_fills = with_window_columns(
            sort_into_slices(intervals.filter(is_hot), ["rx_id", *sort_cols]),
            ["rx_id"],
            running={"place": F.lit(1)},
            previous={"previous_end": F.col(SUPPLY_END_COL)},
            tasks=get_shuffle_partitions(fills),
        )
        sequenced = sequenced.unionByName(hot_fills.select(*sequenced.columns))

    days_late = F.col(SUPPLY_START_COL) - F.col("previous_end")
    return sequenced.select(
        *fills.columns,
        (F.col("place") - 1).try_cast("int").alias("true_fill_number"),
        F.greatest(days_late, F.lit(0)).try_cast("int").alias("true_gap_days"),
        F.greatest(-days_late, F.lit(0)).try_cast("int").alias("true_overlap_days"),
    )


def find_misreported_fills(fills: DataFrame) -> DataFrame:
    """Return fills whose reported number, gap or overlap is null or differs from the derived value."""
    complete_fills = fills.filter(all_not_null("rx_id", "fill_date", "days_supply"))
    projected = complete_fills.select(
        "refill_id", "rx_id", "fill_date", "days_supply", *DERIVED_COLUMNS
    )
    skew = Skew.of(complete_fills, ["rx_id"], ["refill_id"])
    # Duplicates share an `rx_id`, so unless there is a hot key, deduplication reuses the window's shuffle.
    partition_key = (
        "rx_id" if build_hot_key_condition(skew, "rx_id") is None else "refill_id"
    )
    matches_derived = F.array(*DERIVED_COLUMNS).eqNullSafe(
        F.array(*DERIVED_COLUMNS.values())
    )
    return (
        with_fill_sequence(
            deduplicate_rows(projected, partition_key, skew), "refill_id", skew
        )
        .filter(~matches_derived)
        .select("refill_id", "rx_id", *DERIVED_COLUMNS, *DERIVED_COLUMNS.values())
    )
