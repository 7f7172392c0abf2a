"""Score validation and per-threshold counts, used to compute all exact evaluation curves."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.ordering import with_window_columns, sort_into_slices

MODEL_KEYS = ("model_name",)


def is_valid_score() -> Column:
    """Check that the score is in [0, 1]. NaN fails because Spark sorts it above every number."""
    return F.col("score").between(0.0, 1.0)


def filter_labelled_scores(score_log: DataFrame) -> DataFrame:
    """Keep rows with a valid score and a known outcome."""
    return score_log.filter(is_valid_score() & F.col("outcome").isin(0, 1))


def count_outcomes_by_score(scores: DataFrame) -> DataFrame:
    """Count `positives` and `negatives` per model and distinct score."""
    return scores.groupBy("model_name", "score").agg(
        F.count_if(F.col("outcome") == 1).alias("positives"),
        F.count_if(F.col("outcome") == 0).alias("negatives"),
    )


def compute_threshold_counts(scores: DataFrame) -> DataFrame:
    """Compute cumulative counts per score threshold, ranked from highest to lowest by `step_no`.

    `tp` and `fp` count the positives and negatives scoring at or above the threshold.
    `all_positives` and `all_negatives` are the model's totals, and `next_positives` and
    `next_negatives` are the counts at the next lower score.
    """
    positives = F.col("positives")
    negatives = F.col("negatives")
    return with_window_columns(
        sort_into_slices(
            count_outcomes_by_score(scores), ["model_name", F.desc("score")]
        ),
        MODEL_KEYS,
        running={"step_no": F.lit(1), "tp": positives, "fp": negatives},
        totals={"all_positives": positives, "all_negatives": negatives},
        following={"next_positives": positives, "next_negatives": negatives},
    )
