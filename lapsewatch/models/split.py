"""Assign patients to splits, folds and partitions deterministically, using a seed and their IDs."""

import math
from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import POSITION_COL, SLICE_COL, with_window_columns
from lapsewatch.operators.skew import get_shuffle_partitions
from lapsewatch.sources.workspace import checkpoint_to_shared_folder
from lapsewatch.study import LABEL, SEED

TEST_FRACTION = Fraction(1, 5)

_MAX_TASK_ROWS = 500_000


def label_sizes(df: DataFrame) -> dict[int, int]:
    """Return the row count of each observed label. Raise ValueError for labels other than 0 and 1."""
    label = F.col(LABEL)
    n_rows, *class_counts = df.agg(
        F.count("*"), F.count_if(label == 0), F.count_if(label == 1)
    ).first()
    if sum(class_counts) != n_rows:
        raise ValueError(
            f"{n_rows - sum(class_counts)} rows have a {LABEL} that is neither 0 nor 1"
        )
    return {value: count for value, count in enumerate(class_counts) if count}


def value_for_label(values_by_label: Mapping[int, float]) -> Column:
    """Look up the value for each row's label, defaulting to 0."""
    return F.when(F.col(LABEL) == 1, values_by_label.get(1, 0)).otherwise(
        values_by_label.get(0, 0)
    )


def compute_train_sizes(
    class_counts: Mapping[int, int], test_fraction: Fraction = TEST_FRACTION
) -> dict[int, int]:
    """Return the number of training rows per label.

    The test size is rounded up, and the remaining rows are allocated by the largest remainder method.
    """
    n_rows = sum(class_counts.values())
    n_train = n_rows - math.ceil(n_rows * test_fraction)
    train_sizes = {
        label: n_train * count // n_rows for label, count in class_counts.items()
    }
    by_remainder = sorted(
        class_counts,
        key=lambda label: (-(n_train * class_counts[label] % n_rows), label),
    )
    for label in by_remainder[: n_train - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return train_sizes


def _with_random_rank(df: DataFrame, seed: int) -> DataFrame:
    """Add `draw`, a 1-based rank within each label, ordered by a seeded hash of the patient ID.

    Hashes are uniform, so their leading bits range-partition each label evenly without a sampling pass.
    """
    id_hash = F.xxhash64(F.lit(seed), "patient_id")
    slice_bits = (4 * get_shuffle_partitions(df)).bit_length()
    hashed_df = df.withColumns(
        {
            POSITION_COL: F.struct(id_hash, "patient_id"),
            SLICE_COL: F.shiftright(id_hash, 64 - slice_bits),
        }
    )
    return with_window_columns(hashed_df, [LABEL], running={"draw": F.lit(1)})


def stratified_split(
    df: DataFrame,
    seed: int = SEED,
    test_fraction: Fraction = TEST_FRACTION,
    class_counts: Mapping[int, int] | None = None,
) -> DataFrame:
    """Add a `split` column ('train' or 'test') with exact row counts per label.

    Pass `class_counts` from `label_sizes` to avoid an extra pass over the data.
    """
    train_size = value_for_label(
        compute_train_sizes(
            label_sizes(df) if class_counts is None else class_counts, test_fraction
        )
    )
    split = F.when(F.col("draw") <= train_size, "train").otherwise("test")
    return _with_random_rank(df, seed).select(*df.columns, split.alias("split"))


def assign_stratified_folds(df: DataFrame, n_folds: int, seed: int = SEED) -> DataFrame:
    """Add a 0-based `fold` column. Within each label, fold sizes differ by at most one row."""
    fold = (F.col("draw") % n_folds).cast("int")
    return _with_random_rank(df, seed).select(*df.columns, fold.alias("fold"))


def repartition_deterministically(
    df: DataFrame, n_rows: int, min_partition_rows: int
) -> DataFrame:
    """Checkpoint `df` with a partitioning and row order that depend only on its content.

    Spark seeds its sampling per partition, so this makes a seeded fit independent of both the file
    layout and the cluster. Every iteration launches one task per partition, so partition count and
    partition size grow together.
    """
    n_partitions = max(
        math.ceil(n_rows / _MAX_TASK_ROWS),
        math.isqrt(3 * n_rows // min_partition_rows),
        4,
    )
    return checkpoint_to_shared_folder(
        df.repartition(n_partitions, "patient_id").sortWithinPartitions(*df.columns)
    )
