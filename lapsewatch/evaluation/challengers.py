"""Champion-challenger comparison using DeLong's paired test of two ROC AUCs.

Models that score the same patients have correlated errors, so their AUC difference can be estimated
far more precisely than their separate confidence intervals suggest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.evaluation.scores import compute_threshold_counts
from lapsewatch.functions.numbers import normal_survival
from lapsewatch.operators.joins import salted_join
from lapsewatch.sources.workspace import checkpoint_to_shared_folder

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_95 = 1.959964

_RECORD_COLUMNS = ("score", "outcome", "score_id")


def _join_champion_scores(scores: DataFrame) -> DataFrame:
    """Join each challenger's scores to the champion's on patient and scoring date."""
    latest_scores = checkpoint_to_shared_folder(
        scores.filter(F.col("patient_id").isNotNull())
        .groupBy("model_name", "patient_id", "scored_on")
        .agg(*(F.max_by(name, "score_id").alias(name) for name in _RECORD_COLUMNS))
    )
    champion_row = (
        latest_scores.groupBy("model_name")
        .count()
        .orderBy(F.desc("count"), "model_name")
        .first()
    )
    is_champion = F.col("model_name") == (
        champion_row.model_name if champion_row else None
    )
    champion_scores = latest_scores.filter(is_champion).withColumnsRenamed(
        {"model_name": "champion"}
        | {name: f"champion_{name}" for name in _RECORD_COLUMNS}
    )
    challenger_outcome = F.col("outcome")
    champion_outcome = F.col("champion_outcome")
    latest_outcome = F.when(
        F.col("score_id") > F.col("champion_score_id"), challenger_outcome
    ).otherwise(champion_outcome)
    paired_scores = latest_scores.filter(~is_champion).join(
        champion_scores, ["patient_id", "scored_on"]
    )
    output_cols = ["model_name", "champion", "score", "champion_score"]
    return checkpoint_to_shared_folder(
        paired_scores.select(
            *output_cols,
            latest_outcome.alias("outcome"),
            (challenger_outcome != champion_outcome).alias("conflicts"),
        )
    )


def _compute_placement_values(paired_scores: DataFrame, score_col: str) -> DataFrame:
    """Compute DeLong placement values per model and distinct score, as an array indexed by outcome.

    A placement value is the fraction of a row's positive-negative pairs that are ranked correctly.
    Its mean over the rows of either outcome is the AUC.
    """
    counts = compute_threshold_counts(
        paired_scores.select("model_name", F.col(score_col).alias("score"), "outcome")
    )
    positive_share_above = F.try_divide(
        F.col("tp") - F.col("positives") / 2, "all_positives"
    )
    negative_share_above = F.try_divide(
        F.col("fp") - F.col("negatives") / 2, "all_negatives"
    )
    placements = F.array(positive_share_above, 1 - negative_share_above).alias(
        f"{score_col}_beats"
    )
    return counts.select("model_name", F.col("score").alias(score_col), placements)


def compare_to_champion(scores: DataFrame) -> DataFrame:
    """Compute each model's AUC minus the champion's on shared cases, with a 95% CI and a z-test.

    The champion is the model with the most cases. Scores are deduplicated per model and case by
    keeping the highest `score_id`. When two models' records disagree on the outcome, the one with
    the higher `score_id` is used; `n_conflicts` counts those cases. The interval requires two shared
    cases per outcome. `z` and the two-sided `p_value` also require a non-zero standard error.
    """
    paired_scores = with_placements = _join_champion_scores(scores)
    for score_col in ("score", "champion_score"):
        with_placements = salted_join(
            with_placements,
            _compute_placement_values(paired_scores, score_col),
            ["model_name", score_col],
            skew_of=paired_scores,
        )
    challenger_placement = F.get("score_beats", "outcome")
    champion_placement = F.get("champion_score_beats", "outcome")

    def variance_component(outcome: int) -> Column:
        differences = F.when(
            F.col("outcome") == outcome, challenger_placement - champion_placement
        )
        return F.try_divide(F.var_samp(differences), F.count(differences))

    auc_diff = F.avg(challenger_placement) - F.avg(champion_placement)
    std_error = F.sqrt(variance_component(0) + variance_component(1))
    margin = _Z_95 * std_error
    z = F.when(std_error > 1e-12, F.try_divide(auc_diff, std_error))
    return with_placements.groupBy("model_name", "champion").agg(
        F.count("*").alias("n_cases"),
        F.count_if("conflicts").alias("n_conflicts"),
        F.avg(challenger_placement).alias("roc_auc"),
        F.avg(champion_placement).alias("champion_auc"),
        auc_diff.alias("difference"),
        (auc_diff - margin).alias("ci_low"),
        (auc_diff + margin).alias("ci_high"),
        z.alias("z"),
        (2 * normal_survival(F.abs(z))).alias("p_value"),
    )
