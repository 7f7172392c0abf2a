"""Distribution drift of scores and model features, using their first period as the baseline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.evaluation.scores import is_valid_score
from lapsewatch.functions.days import truncate_to_month
from lapsewatch.functions.rows import explode_records
from lapsewatch.operators.joins import broadcast_or_salted_join
from lapsewatch.operators.ordering import with_window_columns, sort_into_slices
from lapsewatch.sources.workspace import checkpoint_to_shared_folder
from lapsewatch.study import MODEL_INPUTS


def compute_ks_distances(values: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance of each `period` of a `series` from its first.

    A period's empirical CDF is furthest above the baseline CDF at one of its own `value`s, and
    furthest below it just before one. Both baseline counts come from a single ordered scan of the
    series in which each baseline row is duplicated: the original sorts before equal values from
    other periods, and the copy (`is_echo`) sorts after them.
    """
    base_periods = values.groupBy("series").agg(F.min("period").alias("base_period"))
    n, is_copy = F.col("count"), F.col("is_echo")
    is_base = F.col("period") == F.col("base_period")
    value_counts = (
        broadcast_or_salted_join(
            values, checkpoint_to_shared_folder(base_periods), ["series"]
        )
        .groupBy("series", "value", "period", "base_period")
        .count()
        .withColumn("is_echo", F.explode(F.lit([False, True])))
        .filter(is_base | ~is_copy)
    )

    def count_when(condition: Column) -> Column:
        return F.when(condition, n).otherwise(0)

    period_n = count_when(~is_copy)
    base_n = count_when(is_base & ~is_copy)
    base_running_counts = {"base_through": base_n, "base_below": count_when(is_copy)}
    value_counts = sort_into_slices(
        value_counts, ["series", "value", "is_echo", "period"]
    )
    value_counts = with_window_columns(
        value_counts,
        ["series"],
        running=base_running_counts,
        totals={"base_all": base_n},
    )
    value_counts = with_window_columns(
        value_counts,
        ["series", "period"],
        running={"through": period_n},
        totals={"all": period_n},
    )

    def cdf_distance(period_count: Column, base_count_col: str) -> Column:
        return F.abs(
            period_count / F.col("all") - F.col(base_count_col) / F.col("base_all")
        )

    cumulative_n = F.col("through")
    distance = F.greatest(
        cdf_distance(cumulative_n, "base_through"),
        cdf_distance(cumulative_n - n, "base_below"),
    )
    return (
        value_counts.filter(~is_copy)
        .groupBy("series", "period", "base_period")
        .agg(
            F.sum(n).alias("n"),
            (F.sum(n * F.col("value")) / F.sum(n)).alias("mean"),
            F.max(distance).alias("ks_distance"),
        )
    )


def compute_score_drift(score_log: DataFrame) -> DataFrame:
    """Compute the KS distance of each month's valid scores from the model's first month."""
    values = score_log.filter(is_valid_score()).select(
        "model_name", truncate_to_month("scored_on"), "score"
    )
    return compute_ks_distances(values.toDF("series", "period", "value")).toDF(
        "model_name",
        "score_month",
        "base_month",
        "n_scores",
        "mean_score",
        "ks_distance",
    )


def compute_feature_drift(snapshots: DataFrame) -> DataFrame:
    """Compute each feature's KS distance between each training snapshot and the first one."""
    unpivoted_features = explode_records(
        {"series": name, "value": F.col(name).cast("double")} for name in MODEL_INPUTS
    )
    values = snapshots.select(F.col("as_of").alias("period"), unpivoted_features)
    # Round so that means and deviations differing only by floating-point error still count as ties.
    rounded_values = values.withColumn("value", F.rint(F.col("value") * 1e9) / 1e9)
    return compute_ks_distances(rounded_values).toDF(
        "feature", "as_of", "base_as_of", "n_patients", "mean_value", "ks_distance"
    )
