"""Bootstrap confidence intervals for the ROC AUC, computed without materialising resamples.

Uses the Poisson bootstrap: each row appears Poisson(1) times in a resample, so n rows with the same
score and outcome appear Poisson(n) times. Each draw depends only on the seed, model and score, so
the interval is deterministic regardless of partitioning and task retries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.evaluation.scores import count_outcomes_by_score
from lapsewatch.functions.kernels import RESAMPLED_SLICES_SCHEMA, resample_slice
from lapsewatch.functions.numbers import clip_upper, coalesce_zero
from lapsewatch.operators.ordering import SLICE_COL, sort_into_slices
from lapsewatch.study import SEED

# Each task holds a (resamples x 2 ** 14 scores) matrix for a slice: 26 MB for 200 resamples.
_SLICE_BITS = 14


def compute_auc_intervals(
    scores: DataFrame,
    num_resamples: int = 200,
    seed: int = SEED,
    slice_bits: int = _SLICE_BITS,
) -> DataFrame:
    """Compute the exact AUC and 95% interval for each model with at least two rows per outcome."""
    slice_stats = (
        sort_into_slices(
            count_outcomes_by_score(scores), ["model_name", "score"], slice_bits
        )
        .withColumn("stream", F.xxhash64(F.lit(seed), "model_name", "score"))
        .groupBy("model_name", SLICE_COL)
        .applyInArrow(
            lambda score_counts: resample_slice(score_counts, num_resamples),
            RESAMPLED_SLICES_SCHEMA,
        )
    )
    preceding_window = (
        Window.partitionBy("model_name", "resample")
        .orderBy("lowest_score")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = F.col("won") + F.col("positives") * coalesce_zero(
        F.sum("negatives").over(preceding_window)
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    sample_aucs = (
        slice_stats.withColumn("won", concordant_pairs)
        .groupBy("model_name", "resample")
        .agg(
            (positives + negatives).cast("long").alias("n"),
            F.least(positives, negatives).alias("rarer"),
            clip_upper(F.try_divide(F.sum("won"), positives * negatives), 1.0).alias(
                "auc"
            ),
        )
    )
    resampled_auc = F.when(F.col("resample") > 0, F.col("auc"))
    is_original = F.col("resample") == 0
    return (
        sample_aucs.groupBy("model_name")
        .agg(
            F.max(F.when(is_original & (F.col("rarer") >= 2), F.col("n"))).alias(
                "n_scores"
            ),
            F.max(F.when(is_original, F.col("auc"))).alias("roc_auc"),
            F.percentile(resampled_auc, 0.025).alias("ci_low"),
            F.percentile(resampled_auc, 0.975).alias("ci_high"),
        )
        .filter(F.col("n_scores").isNotNull())
    )
