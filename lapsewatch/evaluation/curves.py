"""Exact curves over all decision thresholds, computed from `compute_threshold_counts` output."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.evaluation.scores import MODEL_KEYS
from lapsewatch.functions.numbers import is_flagged, coalesce_zero
from lapsewatch.functions.rows import record, explode_records
from lapsewatch.operators.ordering import with_window_columns


def sweep_thresholds(counts: DataFrame) -> DataFrame:
    """Compute confusion counts, precision and recall with each distinct score as the threshold."""
    tp, fp = F.col("tp"), F.col("fp")
    return counts.select(
        "model_name",
        "step_no",
        F.col("score").alias("threshold"),
        tp,
        fp,
        (F.col("all_positives") - tp).alias("fn"),
        (F.col("all_negatives") - fp).alias("tn"),
        (tp / (tp + fp)).alias("precision"),
        F.try_divide(tp, "all_positives").alias("recall"),
    )


def roc_points(counts: DataFrame) -> DataFrame:
    """Compute the ROC curve, from the origin to (1, 1), for each model that has both outcomes.

    An intermediate point is dropped when the steps before and after it are identical.
    """
    steps = counts.filter((F.col("all_positives") > 0) & (F.col("all_negatives") > 0))
    is_first = F.col("step_no") == 1
    is_redundant = F.expr(
        "positives <=> next_positives AND negatives <=> next_negatives"
    )
    vertices = with_window_columns(
        steps.filter(is_first | ~is_redundant),
        MODEL_KEYS,
        running={"corner_no": F.lit(1)},
    )
    point = record(
        {
            "point_no": F.col("corner_no"),
            "threshold": F.col("score"),
            "fpr": F.col("fp") / F.col("all_negatives"),
            "tpr": F.col("tp") / F.col("all_positives"),
        }
    )
    origin = record({"point_no": 0, "threshold": float("inf"), "fpr": 0.0, "tpr": 0.0})
    points = F.when(is_first, F.array(origin, point)).otherwise(F.array(point))
    return vertices.select("model_name", F.inline(points))


def find_min_cost_thresholds(
    counts: DataFrame, cost_ratios: Sequence[int] = (1, 2, 5, 10)
) -> DataFrame:
    """Find the minimum-cost threshold for each model and false negative to false positive cost ratio.

    Ties go to the threshold that flags the fewest rows; a null threshold flags none.
    """
    tp = F.col("tp")
    fp = F.col("fp")
    total_positives = F.col("all_positives")
    zero = F.lit(0).cast("long")

    def build_candidate(
        ratio: int, threshold: Column, true_positives: Column, false_positives: Column
    ) -> Column:
        return record(
            {
                "total_cost": false_positives
                + ratio * (total_positives - true_positives),
                "n_flagged": true_positives + false_positives,
                "threshold": threshold,
                "fp": false_positives,
                "fn": total_positives - true_positives,
            }
        )

    def select_best_candidate(ratio: int) -> dict:
        no_flag_candidate = build_candidate(
            ratio, F.lit(None).cast("double"), zero, zero
        )
        best = F.least(F.col(f"best_{ratio}"), no_flag_candidate)
        return {
            "cost_ratio": ratio,
            **{
                name: best[name]
                for name in ("threshold", "n_flagged", "fp", "fn", "total_cost")
            },
            "default_cost": F.col("default_fp")
            + ratio * (total_positives - F.col("default_tp")),
        }

    model_stats = counts.groupBy("model_name", total_positives).agg(
        coalesce_zero(F.max(F.when(is_flagged(), tp))).alias("default_tp"),
        coalesce_zero(F.max(F.when(is_flagged(), fp))).alias("default_fp"),
        *(
            F.min(build_candidate(ratio, F.col("score"), tp, fp)).alias(f"best_{ratio}")
            for ratio in cost_ratios
        ),
    )
    return model_stats.select(
        "model_name", explode_records(map(select_best_candidate, cost_ratios))
    )


def compute_decile_gains(counts: DataFrame) -> DataFrame:
    """Compute cumulative gains and lift by score decile, highest first. Ties share a decile."""
    total_positives = F.col("all_positives")
    n_rows = F.col("positives") + F.col("negatives")
    total_rows = total_positives + F.col("all_negatives")
    n_higher = F.col("tp") + F.col("fp") - n_rows
    decile = (
        (F.call_function("div", 10 * n_higher, total_rows) + 1)
        .cast("int")
        .alias("decile")
    )
    return counts.groupBy("model_name", decile).agg(
        F.sum(n_rows).alias("n"),
        F.sum("positives").alias("n_positive"),
        F.min("score").alias("min_score"),
        F.try_divide(F.max("tp"), F.max(total_positives)).alias("captured_share"),
        F.try_divide(
            F.sum("positives") / F.sum(n_rows), F.max(total_positives / total_rows)
        ).alias("lift"),
    )
