"""Test hot key detection and check that skew-aware operators balance partitions and return exact results."""

from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapsewatch.operators.coverage import build_coverage_calendar
from lapsewatch.operators.joins import (
    broadcast_or_salted_join,
    salted_join,
    with_group_aggregates,
)
from lapsewatch.operators.ordering import (
    SLICE_COL,
    with_window_columns,
    sort_into_slices,
)
from lapsewatch.operators.sequence import with_fill_sequence
from lapsewatch.operators.skew import Skew, find_frequent_keys, build_hot_key_condition
from lapsewatch.operators.therapy import find_class_switches
from tests.helpers import assert_rows, to_tuples

N_ROWS = 9_000


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the keys are 0, a third are null, and the rest are unique."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id)
    return spark.range(0, N_ROWS, 1, 5).select(row_id, key.alias("key"))


@pytest.fixture
def dimension(spark):
    return spark.range(0, N_ROWS, 2).toDF("key").withColumn("value", F.col("key") + 1)


def largest_task_share(df) -> float:
    partition_sizes = [
        n for _, n in to_tuples(df.groupBy(F.spark_partition_id()).count())
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_finds_frequent_key_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    key = F.when(row_id % 19 == 0, -1).when(row_id % 40 == 1, -2).otherwise(row_id)
    (result,) = find_frequent_keys(spark.range(0, 190_000, 1, 300), key, 0.05).collect()
    assert (result.key, result.total_rows) == (-1, 190_000)
    assert 10_000 <= result.approx_rows <= 10_000 + 190_000 * 0.05 / 4


def test_hot_key_requires_minimum_share_and_row_count(skewed):
    assert set(
        to_tuples(skewed.filter(build_hot_key_condition(skewed, "key")).select("key"))
    ) == {(0,), (None,)}
    assert build_hot_key_condition(skewed.filter("id < 900"), "key") is None
    assert build_hot_key_condition(skewed.filter("id < 0"), "key") is None


def test_skew_profile_reports_row_count_and_hot_keys_for_multiple_joins(skewed):
    df = skewed.withColumn("capped", F.least("id", F.lit(N_ROWS - 1_500)))
    skew = Skew.of(df, ["key"], ["capped"], ["id", "key"])
    assert skew.n_rows == N_ROWS
    assert df.filter(build_hot_key_condition(skew, "key")).count() == 6_000
    assert df.filter(build_hot_key_condition(skew, "capped")).count() == 1_500
    assert build_hot_key_condition(skew, "id", "key") is None
    assert Skew.of(df.filter("id < 0"), ["key"]) == Skew(0, {("key",): None})


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, skewed, dimension, how):
    assert_rows(
        salted_join(skewed, dimension, ["key"], how),
        to_tuples(skewed.join(dimension, "key", how)),
    )


def test_salted_join_distributes_hot_and_null_keys(as_if_large, skewed, dimension):
    assert largest_task_share(skewed.join(dimension, "key", "left")) > 1 / 3
    assert largest_task_share(salted_join(skewed, dimension, ["key"], "left")) < 1 / 4


def test_salted_join_distributes_duplicate_rows(spark, as_if_large, dimension):
    duplicates_df = spark.range(0, N_ROWS, 1, 60).select((F.col("id") * 0).alias("key"))
    assert largest_task_share(salted_join(duplicates_df, dimension, ["key"])) < 1 / 2


def test_join_broadcasts_only_within_size_threshold(request, skewed, dimension, capsys):
    broadcast_or_salted_join(skewed, dimension, ["key"]).explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
    request.getfixturevalue("as_if_large")
    broadcast_or_salted_join(skewed, dimension, ["key"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_group_aggregates_match_window_without_partition_skew(as_if_large, skewed):
    df = skewed.dropna()
    result_df = with_group_aggregates(df, ["key"], [F.sum("id").alias("total")], "id")
    expected_df = df.withColumn("total", F.sum("id").over(Window.partitionBy("key")))
    assert_rows(result_df.select(*expected_df.columns), to_tuples(expected_df))
    assert largest_task_share(result_df) < 1 / 3


@pytest.mark.parametrize("slice_bits", [0, 5])
def test_sliced_window_columns_match_native_window(as_if_large, skewed, slice_bits):
    df, value = skewed.dropna(), F.col("id")
    sliced_df = sort_into_slices(df, ["key", F.desc("id")], slice_bits)
    assert (
        max(n for _, n in to_tuples(sliced_df.groupBy(SLICE_COL).count()))
        == 2**slice_bits
    )

    window = Window.partitionBy("key").orderBy(F.desc("id"))
    expected_df = df.withColumns(
        {
            "so_far": F.sum(value).over(window),
            "total": F.sum(value).over(Window.partitionBy("key")),
            "before": F.lag(value).over(window),
            "after": F.lead(value).over(window),
        }
    )
    result_df = with_window_columns(
        sliced_df,
        ["key"],
        running={"so_far": value},
        totals={"total": value},
        previous={"before": value},
        following={"after": value},
    )
    assert_rows(result_df.select(*expected_df.columns), to_tuples(expected_df))


def test_fill_sequence_distributes_same_day_fills_of_one_prescription(
    spark, as_if_large
):
    fills_df = spark.range(N_ROWS).withColumns(
        {
            "rx_id": F.lit("RX"),
            "fill_date": F.lit(date(2023, 1, 1)),
            "days_supply": F.lit(30),
        }
    )
    sequenced_df = with_fill_sequence(fills_df, "id")
    assert_rows(
        sequenced_df.select("id", "true_fill_number", "true_overlap_days"),
        [(i, i, 30 if i else 0) for i in range(N_ROWS)],
    )
    assert largest_task_share(sequenced_df) < 1 / 2


def test_class_switches_distribute_hot_patient_key(spark, as_if_large):
    row_id = F.col("id")
    fills_df = spark.range(205).select(
        F.lit("P0").alias("patient_id"),
        F.format_string("class %d", row_id).alias("drug_class"),
        F.when(row_id < 200, date(2023, 1, 1))
        .otherwise(date(2023, 2, 5))
        .alias("fill_date"),
        F.lit(30).alias("days_supply"),
    )
    switches_df = find_class_switches(fills_df, date(2023, 12, 31))
    expected = [
        (f"class {old}", f"class {new}", 5)
        for old in range(200)
        for new in range(200, 205)
    ]
    assert_rows(switches_df.select("from_class", "to_class", "days_between"), expected)
    assert largest_task_share(switches_df) < 1 / 2


def test_calendar_has_one_row_per_day_for_very_long_supply(spark):
    start_date = date(2023, 1, 1)
    fills_df = spark.range(1, 3).select(
        F.lit("P1").alias("patient_id"),
        F.lit(start_date).alias("fill_date"),
        F.when(F.col("id") == 1, 1_024).otherwise(3_073).alias("days_supply"),
    )
    expected = [
        ("P1", start_date + timedelta(day), 1 + (day < 1_024)) for day in range(3_073)
    ]
    assert_rows(build_coverage_calendar(fills_df), expected)
