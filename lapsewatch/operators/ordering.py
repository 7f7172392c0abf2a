"""Running totals, ranks and lag/lead values over groups too large for one task.

A window partitioned by model or label would sort a large share of a table in a single task.
Instead, each group is split into consecutive slices. Window functions run within each slice, and
values that cross slice boundaries come from a summary with one row per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.sources.workspace import checkpoint_to_shared_folder

SLICE_COL = "_slice"
POSITION_COL = "_position"
SLICE_BITS = 16

# A position's low bits hold the row index within its partition; the high bits hold the partition id.
ROW_BITS = 33


def sort_into_slices(
    df: DataFrame, sort_cols: Sequence[Column | str], slice_bits: int = SLICE_BITS
) -> DataFrame:
    """Sort by the unique key `sort_cols` and split into slices of at most 2 ** slice_bits rows.

    `POSITION_COL` and `SLICE_COL` increase with the sort order but are not consecutive. Spark
    samples the data to choose range boundaries, so the result is checkpointed to give every reader
    the same slices.
    """
    sorted_df = df.orderBy(*sort_cols).withColumn(
        POSITION_COL, F.monotonically_increasing_id()
    )
    # Slices start small and grow to an eighth of the preceding rows in the partition. Even a small
    # partition then has many slices, so hash partitioning distributes them evenly across tasks.
    row_index = F.col(POSITION_COL) % (1 << ROW_BITS)
    magnitude = F.floor(F.log2(F.greatest(row_index, F.lit(512)) + 0.5))
    size_bits = F.least(magnitude - 3, F.lit(slice_bits))
    slice_start = F.col(POSITION_COL) - row_index % F.pow(2, size_bits).cast("long")
    return checkpoint_to_shared_folder(sorted_df.withColumn(SLICE_COL, slice_start))


def with_window_columns(
    df: DataFrame,
    group_cols: Sequence[str],
    *,
    running: Mapping[str, Column] | None = None,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Add window columns to sliced rows, partitioned by `group_cols` and ordered by `POSITION_COL`.

    Each mapping is from an output column name to its input expression: `running` is a cumulative
    sum including the current row, `totals` is the group sum, and `previous` and `following` are lag
    and lead. Neither the input values nor the group columns may be null. If `tasks` is not given,
    adaptive query execution chooses the number of partitions.
    """
    slice_keys = [SLICE_COL, *group_cols]
    across_slices = Window.partitionBy(*group_cols).orderBy(SLICE_COL)
    preceding_slices = across_slices.rowsBetween(Window.unboundedPreceding, -1)
    within_slice = Window.partitionBy(*slice_keys).orderBy(POSITION_COL)
    running_window = within_slice.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    slice_aggs, carry_exprs, output_exprs = {}, {}, {}
    for name, value in (running or {}).items():
        slice_aggs[name] = F.sum(value)
        carry_exprs[name] = coalesce_zero(F.sum(name).over(preceding_slices))
        output_exprs[name] = F.col(name) + F.sum(value).over(running_window)
    for name, value in (totals or {}).items():
        slice_aggs[name] = F.sum(value)
        carry_exprs[name] = F.sum(name).over(Window.partitionBy(*group_cols))
    for name, value in (previous or {}).items():
        slice_aggs[name] = F.max_by(value, POSITION_COL)
        carry_exprs[name] = F.lag(name).over(across_slices)
        output_exprs[name] = F.coalesce(F.lag(value).over(within_slice), F.col(name))
    for name, value in (following or {}).items():
        slice_aggs[name] = F.min_by(value, POSITION_COL)
        carry_exprs[name] = F.lead(name).over(across_slices)
        output_exprs[name] = F.coalesce(F.lead(value).over(within_slice), F.col(name))

    slice_summary = df.groupBy(*slice_keys).agg(
        *(value.alias(name) for name, value in slice_aggs.items())
    )
    # The windows already need a shuffle by slice, so the join reuses it.
    # An outer join lets the optimiser prune it from any plan that uses none of the new columns.
    carry_df = slice_summary.withColumns(carry_exprs).hint("shuffle_hash")
    partitioned_df = df.repartition(tasks, *slice_keys) if tasks else df
    return partitioned_df.join(carry_df, slice_keys, "left").withColumns(output_exprs)
