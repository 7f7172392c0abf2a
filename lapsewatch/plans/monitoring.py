"""Monitoring reports computed from the score log of deployed models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.evaluation import (
    bootstrap,
    cases,
    challengers,
    curves,
    distributions,
    drift,
    metrics,
    outcomes,
)
from lapsewatch.evaluation.scores import (
    filter_labelled_scores,
    compute_threshold_counts,
)
from lapsewatch.functions.days import day_of
from lapsewatch.functions.masks import DayMask
from lapsewatch.operators.coverage import build_coverage_masks, find_lapses
from lapsewatch.sources.files import child, write_json
from lapsewatch.sources.tables import read_table, read_tables, write_table
from lapsewatch.sources.workspace import (
    checkpoint_to_shared_folder,
    resolve_output_folder,
)
from lapsewatch.study import SEED, STANDARD_WINDOWS, STUDY_END, STUDY_START


def _scores(spark: SparkSession, input_dir: str) -> DataFrame:
    return filter_labelled_scores(read_table(spark, input_dir, "score_log"))


def _load_threshold_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    return compute_threshold_counts(_scores(spark, input_dir))


def metrics_summary(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the six headline metrics for each logged model and write them as JSON."""
    folder = resolve_output_folder(spark, output_dir, "metrics_summary")
    summary = checkpoint_to_shared_folder(
        metrics.compute_headline_metrics(_load_threshold_counts(spark, input_dir)).drop(
            "n_scores"
        )
    )
    path = child(folder, "reports", "logged_metrics.json")
    write_json(spark, path, metrics.metrics_to_dict(summary))
    return summary


def model_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build a model leaderboard for selecting the model to deploy."""
    return metrics.build_leaderboard(
        checkpoint_to_shared_folder(
            metrics.compute_headline_metrics(_load_threshold_counts(spark, input_dir))
        )
    )


def confusion_matrix(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the confusion matrix for each model."""
    return metrics.compute_confusion_matrix(_scores(spark, input_dir))


def classification_report(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall, F1 and support, with their averages."""
    return metrics.build_classification_report(_scores(spark, input_dir))


def subgroup_fairness(spark: SparkSession, input_dir: str) -> DataFrame:
    """Audit each model's recall and false positives by age band, chronic status and gender proxy."""
    patients = read_table(spark, input_dir, "patients")
    return metrics.compute_subgroup_metrics(_scores(spark, input_dir), patients)


def roc_curve(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's ROC curve, dropping redundant intermediate points."""
    return curves.roc_points(_load_threshold_counts(spark, input_dir))


def threshold_sweep(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each model's confusion counts, precision and recall at every threshold."""
    return curves.sweep_thresholds(_load_threshold_counts(spark, input_dir))


def cost_optimal_threshold(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find each model's minimum-cost threshold per false-negative to false-positive cost ratio."""
    return curves.find_min_cost_thresholds(_load_threshold_counts(spark, input_dir))


def risk_decile_gains(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the cumulative share of lapses captured by each score decile, highest risk first."""
    return curves.compute_decile_gains(_load_threshold_counts(spark, input_dir))


def score_histogram(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a 30-bin density histogram of each model's scores by true class."""
    return distributions.compute_class_histograms(_scores(spark, input_dir))


def calibration_table(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each model's scores with the observed lapse rates."""
    return distributions.compute_calibration_curve(_scores(spark, input_dir))


def score_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Measure monthly score drift, using each model's first month as the baseline."""
    return drift.compute_score_drift(read_table(spark, input_dir, "score_log"))


def approx_roc_auc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute a fast approximate monthly ROC AUC per model, within 0.005 of the exact value."""
    return distributions.compute_monthly_auc(_scores(spark, input_dir))


def auc_confidence_interval(
    spark: SparkSession, input_dir: str, seed: int = SEED
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each model's ROC AUC."""
    return bootstrap.compute_auc_intervals(_scores(spark, input_dir), seed=seed)


def auc_difference_test(spark: SparkSession, input_dir: str) -> DataFrame:
    """Test each model's ROC AUC against the champion (most used) model on cases both scored."""
    return challengers.compare_to_champion(_scores(spark, input_dir))


def model_agreement(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare models pairwise on shared cases, counting agreements and correct predictions."""
    return cases.compute_pairwise_agreement(read_table(spark, input_dir, "score_log"))


def label_logged_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
) -> DataFrame:
    """Label logged scores with their observed 90-day outcome and flag logged outcomes that differ."""
    folder = resolve_output_folder(spark, output_dir, "label_logged_scores")
    tables = read_tables(spark, input_dir, "score_log", "patients", "refills")
    return write_table(
        outcomes.compute_observed_outcomes(*tables, as_of),
        child(folder, "labelled_scores"),
    )


def warning_lead_time(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    first_day: date = STUDY_START,
    as_of: date = STUDY_END,
) -> DataFrame:
    """Compute the lead time in days from each model's first warning to the start of each lapse.

    Writes each model's share of warned lapses and median lead time to `reports/warning_leads`.
    """
    folder = resolve_output_folder(spark, output_dir, "warning_lead_time")
    score_log, patients, fills = read_tables(
        spark, input_dir, "score_log", "patients", "refills"
    )
    period = DayMask(day_of(first_day), day_of(as_of))
    masks = build_coverage_masks(fills.filter(F.col("fill_date") >= first_day), period)
    lapses = find_lapses(
        masks.join(patients, "patient_id", "left_semi"),
        period,
        STANDARD_WINDOWS.lapse_days,
    )
    warnings = write_table(
        outcomes.find_warnings_before_lapses(lapses, score_log),
        child(folder, "lapse_warnings"),
    )
    write_table(
        outcomes.summarise_warnings(warnings), child(folder, "reports", "warning_leads")
    )
    return warnings
