"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import coalesce_zero, total
from lapsewatch.operators.skew import (
    Skew,
    build_hot_key_condition,
    get_shuffle_partitions,
    spread,
    get_required_tasks,
)

# Session config key for the maximum measured size at which a computed table is broadcast.
MAX_BROADCAST_BYTES_SETTING = "spark.lapsewatch.maxBroadcastBytes"
MAX_BROADCAST_BYTES = 64 << 20

_SALT_COL = "_salt"


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    skew_of: DataFrame | Skew | None = None,
) -> DataFrame:
    """Join `df` to a lookup table of any size with few rows per key, salting the hot keys.

    Rows with a hot key are distributed over all tasks, and only the matching rows of `lookup_df`
    are replicated. The salt hashes the row's content and partition id, so it also separates exact
    duplicates and is deterministic on task retry regardless of row order. `how` must be inner,
    left, left_semi or left_anti.

    Detecting hot keys takes one scan of the key columns. If `df` is expensive to compute, pass its
    stored source table as `skew_of`, or that table's `Skew` if it is already known.
    """
    is_hot = build_hot_key_condition(df if skew_of is None else skew_of, *keys)
    if is_hot is None:
        return df.join(lookup_df, list(keys), how)
    n_salts = 4 * get_shuffle_partitions(df)
    row_hash = F.hash(F.spark_partition_id(), *df.columns)
    salt = F.when(is_hot, F.pmod(row_hash, F.lit(n_salts))).otherwise(0)
    exploded_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot, n_salts - 1).otherwise(0))
    )
    return (
        df.withColumn(_SALT_COL, salt)
        .join(lookup_df.withColumn(_SALT_COL, exploded_salts), [*keys, _SALT_COL], how)
        .drop(_SALT_COL)
    )


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the session's broadcast threshold, in measured bytes."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES_SETTING, str(MAX_BROADCAST_BYTES)))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a DataFrame with a flat schema is small enough to broadcast."""
    string_bytes = (
        coalesce_zero(F.octet_length(name))
        for name, dtype in df.dtypes
        if dtype == "string"
    )
    row_bytes = total(string_bytes) + 8 * (len(df.columns) + 1)
    return df.agg(coalesce_zero(F.sum(row_bytes))).first()[0] <= get_broadcast_limit(
        df.sparkSession
    )


def broadcast_or_salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    fits: bool | None = None,
    skew_of: DataFrame | Skew | None = None,
) -> DataFrame:
    """Join `df` to a lookup table that has one row per key and is usually, but not always, small.

    Broadcast `lookup_df` if it fits, which avoids shuffling `df`; otherwise use `salted_join`.
    Unless `fits` gives a precomputed `can_broadcast` result, `lookup_df` is measured first, so it
    should be stored, cached or checkpointed. See `salted_join` for `skew_of`.
    """
    if can_broadcast(lookup_df) if fits is None else fits:
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return salted_join(df, lookup_df, keys, how, skew_of)


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Sequence[Column], salt_by: str
) -> DataFrame:
    """Add each group's `aggregates` to its rows, like a window partitioned by `keys`.

    A window would put a whole group in one task. Instead, rows are salted by a hash of the column
    `salt_by`, and a group's aggregates are replicated only for the salts it actually uses.
    """
    salted = df.withColumn(
        _SALT_COL, F.pmod(F.hash(salt_by), F.lit(4 * get_shuffle_partitions(df)))
    )
    summary = salted.groupBy(*keys).agg(
        *aggregates, F.collect_set(_SALT_COL).alias(_SALT_COL)
    )
    return salted.join(
        summary.withColumn(_SALT_COL, F.explode(_SALT_COL)), [*keys, _SALT_COL]
    ).drop(_SALT_COL)


def left_join_to_cohort(patients: DataFrame, measures: DataFrame) -> DataFrame:
    """Return one row per patient, with nulls for missing measures; unknown patients are dropped."""
    return patients.join(measures, "patient_id", "left")


def join_snapshots(df: DataFrame, measures: DataFrame, how: str = "inner") -> DataFrame:
    """Inner or left join on `as_of` and `patient_id`, partitioning by `patient_id` only.

    Inputs already partitioned by patient avoid the shuffle that an equi-join on both keys needs.
    """
    keys = ["as_of", "patient_id"]
    right_keys = ["_as_of", "_patient_id"]
    join_condition = (F.col("patient_id") == F.col("_patient_id")) & (
        F.datediff("as_of", "_as_of") == 0
    )
    renamed = measures.withColumnsRenamed(dict(zip(keys, right_keys, strict=True)))
    joined = df.join(renamed, join_condition, how)
    return joined.select(*keys, *joined.drop(*keys, *right_keys).columns)


def per_patient(
    patients: DataFrame,
    fills: DataFrame,
    measure_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Apply `measure_fn(patients, fills)`, which must use only each patient's own fills.

    In a large table each scan task sees few fills per patient, so partial aggregation builds large
    hash maps for little gain. Such a table is first repartitioned by patient with `spread`, after
    which the measure's aggregates, windows and joins need no further shuffle. Only hot keys (house
    accounts) still use map-side aggregation.
    """
    skew = Skew.of(fills, ["patient_id"])
    if get_required_tasks(fills.sparkSession, skew.n_rows) is None:
        return measure_fn(patients, fills)

    def repartition_and_measure(*dfs: DataFrame) -> DataFrame:
        return measure_fn(*(spread(df, skew.n_rows, "patient_id") for df in dfs))

    is_hot = build_hot_key_condition(skew, "patient_id")
    if is_hot is None:
        return repartition_and_measure(patients, fills)
    hot_measures = measure_fn(patients.filter(is_hot), fills.filter(is_hot))
    return repartition_and_measure(
        patients.filter(~is_hot), fills.filter(~is_hot)
    ).unionByName(hot_measures)
