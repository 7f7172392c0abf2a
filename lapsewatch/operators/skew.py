"""Detect hot keys in a table without shuffling its rows."""

import math
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.session import session_settings

# Session config for the minimum row count of a hot key.
MIN_HOT_ROWS_SETTING = "spark.lapsewatch.minHotKeyRows"
MIN_HOT_ROWS = 1_000

# Session config for the target number of rows per task when sorting or deduplicating.
TASK_ROWS_SETTING = "spark.lapsewatch.rowsPerTask"
TASK_ROWS = 500_000

_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)

# A frequent-items sketch that tracks k keys overcounts by at most 3 / k of all rows.
_SKETCH_ERROR = 3
_MERGE_GROUPS = 256


def _sketch_frequent_keys(
    df: DataFrame, keys: Sequence[Column], min_share: float
) -> DataFrame:
    """Return one row with `total_rows` and, in `tops`, the most frequent values of each key.

    Each task builds one sketch per key, and the sketches are merged in two stages.
    """
    max_tracked = math.ceil(4 * _SKETCH_ERROR / min_share)
    top_k = math.ceil(2 / min_share)
    key_names = [f"key_{i}" for i in range(len(keys))]
    sketch_aggs = (
        F.expr(f"approx_top_k_accumulate({name}, {max_tracked}) AS {name}")
        for name in key_names
    )
    sketches = (
        df.select(F.spark_partition_id() % _MERGE_GROUPS, *keys)
        .toDF("group", *key_names)
        .groupBy("group")
        .agg(F.count("*").alias("n"), *sketch_aggs)
    )
    top_k_estimates = (
        F.expr(
            f"approx_top_k_estimate(approx_top_k_combine({name}, {max_tracked}), {top_k})"
        )
        for name in key_names
    )
    # Group by a constant so that an empty table yields no row, and thus no sketch to estimate from.
    grouped = sketches.groupBy(F.lit(True).alias("any_rows"))
    return grouped.agg(
        F.sum("n").alias("total_rows"), F.array(*top_k_estimates).alias("tops")
    ).drop("any_rows")


def find_frequent_keys(df: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Return keys with more than `min_share` of the rows, as `key`, `approx_rows` and `total_rows`.

    There are no false negatives. Counts are overestimated by at most a quarter of `min_share`, so
    keys above three quarters of it may also appear. The result has fewer than 2 / min_share rows.
    """
    return (
        _sketch_frequent_keys(df, [key], min_share)
        .select(F.inline(F.col("tops")[0]).alias("key", "approx_rows"), "total_rows")
        .filter(F.col("approx_rows") > F.col("total_rows") * min_share)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


@dataclass(frozen=True)
class Skew:
    """A table's row count and the hot-key condition for each key, computed in a single scan."""

    n_rows: int
    tests: Mapping[tuple[str, ...], Column | None]

    @classmethod
    def of(cls, df: DataFrame, *keys: Sequence[str]) -> "Skew":
        """Measure skew in `df`. Each of `keys` lists the key columns of one join or window."""
        min_share = 1 / min(max(get_shuffle_partitions(df), 100), 2_000)
        min_rows = int(
            df.sparkSession.conf.get(MIN_HOT_ROWS_SETTING, str(MIN_HOT_ROWS))
        )
        key_hashes = [F.xxhash64(*columns) for columns in keys]
        sketch_rows = _sketch_frequent_keys(df, key_hashes, min_share).collect()
        n_rows, top_items_per_key = (
            sketch_rows[0] if sketch_rows else (0, [[]] * len(keys))
        )
        conditions = {}
        for columns, key_hash, top_items in zip(
            keys, key_hashes, top_items_per_key, strict=True
        ):
            hot_hashes = [
                value
                for value, n in top_items
                if n > n_rows * min_share and n >= min_rows
            ]
            conditions[tuple(columns)] = (
                key_hash.isin(hot_hashes) if hot_hashes else None
            )
        return cls(n_rows, conditions)


def build_hot_key_condition(source: DataFrame | Skew, *keys: str) -> Column | None:
    """Return a condition matching keys that would overload a task, or None if there are none.

    A key is hot if it has more rows than one partition of an even shuffle, clamped to between 0.05%
    and 1% of all rows. Null counts as a key. The condition lists fewer than 4,000 hashes.
    """
    return (source if isinstance(source, Skew) else Skew.of(source, keys)).tests[keys]


def get_required_tasks(spark: SparkSession, n_rows: int) -> int | None:
    """Return the number of bounded-size tasks needed for `n_rows`, or None if any number suffices."""
    n_tasks = math.ceil(n_rows / int(spark.conf.get(TASK_ROWS_SETTING, str(TASK_ROWS))))
    return max(n_tasks, spark.sparkContext.defaultParallelism) if n_tasks > 2 else None


def scaled_shuffle_partitions(
    spark: SparkSession, n_rows: int
) -> AbstractContextManager:
    """Return a context manager in which shuffles start with enough partitions for `n_rows` rows.

    AQE coalesces small partitions, but does not split partitions that are uniformly too large.
    Unlike `spread`, this still lets AQE choose a broadcast join instead.
    """
    current_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, None
    ) or spark.conf.get("spark.sql.shuffle.partitions")
    n_tasks = get_required_tasks(spark, n_rows) or 0
    return session_settings(
        spark,
        (
            {_INITIAL_PARTITIONS_SETTING: str(n_tasks)}
            if n_tasks > int(current_partitions)
            else {}
        ),
    )


def spread(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by non-skewed keys, scaling the partition count to the approximate `n_rows`.

    Aggregations, windows and joins on those keys then reuse this shuffle, and their per-task memory
    does not grow with the table.
    """
    n_tasks = get_required_tasks(df.sparkSession, n_rows)
    return df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys)


def deduplicate_rows(
    df: DataFrame, key: str, skew: Skew, by: str | None = None
) -> DataFrame:
    """Deduplicate a table whose `key`, measured by `skew`, has few rows for most values.

    A plain `distinct` would buffer each scan task's entire input for a partial aggregation that
    removes almost nothing. Here only hot-key rows are deduplicated before the shuffle.

    If `by` is given, the same shuffle range-partitions on that column and then `key`, so each task
    holds few values of `by`, however many rows any one value has.
    """
    is_hot = build_hot_key_condition(skew, key)
    if is_hot is not None:
        df = df.filter(~is_hot).union(df.filter(is_hot).distinct())
    if by is None:
        return spread(df, skew.n_rows, key).distinct()
    n_tasks = get_required_tasks(df.sparkSession, skew.n_rows)
    partitioned_df = (
        df.repartitionByRange(n_tasks, by, key)
        if n_tasks
        else df.repartitionByRange(by, key)
    )
    return partitioned_df.distinct()
