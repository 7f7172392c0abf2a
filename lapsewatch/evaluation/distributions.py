"""Score distributions: per-class histograms, calibration curves and monthly AUC."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import truncate_to_month
from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.operators.joins import broadcast_or_salted_join
from lapsewatch.sources.workspace import checkpoint_to_shared_folder


def compute_class_histograms(scores: DataFrame, num_bins: int = 30) -> DataFrame:
    """Compute a density histogram per model and outcome, with equal-width bins over its score range.

    A group with one distinct score gets a range of width 1 centred on it. Empty bins are included.
    """
    group_cols = ["model_name", "outcome"]
    min_score = F.min("score")
    max_score = F.max("score")
    padding = F.when(min_score == max_score, 0.5).otherwise(0.0)
    ranges = scores.groupBy(*group_cols).agg(
        (min_score - padding).alias("low"), (max_score + padding).alias("high")
    )
    low = F.col("low")
    range_width = F.col("high") - F.col("low")
    bin_index = F.col("bin")
    score_bin = F.least(
        F.floor(num_bins * (F.col("score") - low) / range_width), F.lit(num_bins - 1)
    ).cast("int")
    n = coalesce_zero(F.try_element_at("counts", bin_index))
    return (
        broadcast_or_salted_join(
            scores, checkpoint_to_shared_folder(ranges), group_cols
        )
        .groupBy(*ranges.columns, score_bin.alias("bin"))
        .count()
        .groupBy(*ranges.columns)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin", "count"))).alias(
                "counts"
            ),
            F.sum("count").alias("rows"),
        )
        .withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(num_bins - 1))))
        .select(
            *group_cols,
            bin_index,
            (low + bin_index * range_width / num_bins).alias("lo"),
            (low + (bin_index + 1) * range_width / num_bins).alias("hi"),
            n.alias("n"),
            F.try_divide(n / F.col("rows"), range_width / num_bins).alias("density"),
        )
    )


def compute_calibration_curve(scores: DataFrame, num_bins: int = 10) -> DataFrame:
    """Compute mean score and lapse rate per bin, plus Brier score and calibration error per model."""
    score = F.col("score")
    outcome = F.col("outcome")
    n = F.col("n")
    score_bin = (
        F.least(F.floor(num_bins * score), F.lit(num_bins - 1)).cast("int").alias("bin")
    )
    model_window = Window.partitionBy("model_name")

    def weighted_mean(value: Column) -> Column:
        return F.sum(n * value).over(model_window) / F.sum(n).over(model_window)

    return (
        scores.groupBy("model_name", score_bin)
        .agg(
            F.count("*").alias("n"),
            F.avg(score).alias("mean_score"),
            F.avg(outcome).alias("observed_rate"),
            F.avg((score - outcome) * (score - outcome)).alias("brier"),
        )
        .withColumns(
            {
                "brier": weighted_mean(F.col("brier")),
                "calibration_error": weighted_mean(
                    F.abs(F.col("mean_score") - F.col("observed_rate"))
                ),
            }
        )
    )


def compute_monthly_auc(scores: DataFrame, num_quantiles: int = 1_000) -> DataFrame:
    """Approximate the ROC AUC per model and month in one pass that shuffles only quantile sketches.

    Each outcome's scores are summarised by `num_quantiles` evenly spaced quantiles. The combined
    discretisation and sketch error is at most 1 / num_quantiles for each distribution, and twice
    that for the AUC.
    """
    group_cols = ["model_name", "score_month", "n_positive", "n_negative"]
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / num_quantiles}D' for i in range(num_quantiles))})"
    )

    def approx_quantiles(outcome: int) -> Column:
        class_score = F.when(F.col("outcome") == outcome, F.col("score"))
        return F.percentile_approx(class_score, probabilities, 2 * num_quantiles)

    monthly_quantiles = scores.groupBy(
        "model_name", truncate_to_month("scored_on").alias("score_month")
    ).agg(
        F.count_if(F.col("outcome") == 1).alias("n_positive"),
        F.count_if(F.col("outcome") == 0).alias("n_negative"),
        F.concat(approx_quantiles(1), approx_quantiles(0)).alias("points"),
    )
    negatives = F.col("negatives")
    negatives_below = (
        F.sum(negatives).over(Window.partitionBy(*group_cols).orderBy("score"))
        - negatives / 2
    )
    return (
        monthly_quantiles.select(
            *group_cols, F.posexplode_outer("points").alias("place", "score")
        )
        .groupBy(*group_cols, "score")
        .agg(
            F.count_if(F.col("place") < num_quantiles).alias("positives"),
            F.count_if(F.col("place") >= num_quantiles).alias("negatives"),
        )
        .withColumn("wins", F.col("positives") * negatives_below)
        .groupBy(*group_cols)
        .agg(
            F.try_divide(F.sum("wins"), F.sum("positives") * F.sum(negatives)).alias(
                "approx_auc"
            )
        )
    )
