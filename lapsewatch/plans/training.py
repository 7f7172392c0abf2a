"""Entry points for the modelling pipeline: individual stages and the full run.

A stage's entry point always reruns that stage. If `input_dir` is given, it first runs any upstream
stages that are missing or stale; otherwise it uses the existing artifacts in `output_dir`.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.evaluation.metrics import HEADLINE_METRICS
from lapsewatch.models.classifiers import (
    FOREST,
    LOGISTIC,
    rank_coefficients,
    rank_feature_importances,
    with_scores,
)
from lapsewatch.plans.stages import STAGES, ModelRun, StageResult
from lapsewatch.sources.schemas import DOUBLE, INT, LONG, TEXT, schema
from lapsewatch.sources.tables import create_small_df
from lapsewatch.sources.workspace import resolve_output_folder
from lapsewatch.study import LABEL, SEED, STANDARD_SETTINGS, STUDY_END, ModelSettings

_RUN_SUMMARY = schema(
    model_name=TEXT,
    n_patients=LONG,
    n_train=LONG,
    n_test=LONG,
    adherence_rate=DOUBLE,
    stages_reused=INT,
    **dict.fromkeys(HEADLINE_METRICS, DOUBLE),
)


def run_stages(
    run: ModelRun,
    input_dir: str,
    as_of: date = STUDY_END,
    seed: int = SEED,
    last: str = STAGES[-1],
    models: Sequence[str] = (LOGISTIC, FOREST),
) -> dict[str, StageResult]:
    """Run the stages in order through `last`, reusing up-to-date ones and stopping on failure."""
    stage_runners = {
        "features": lambda: run.build_features(input_dir, as_of, reuse=True),
        "split": lambda: run.split(seed, reuse=True),
        "train": lambda: run.train(models, seed, reuse=True),
        "evaluate": lambda: run.evaluate(reuse=True),
    }
    return {stage: stage_runners[stage]() for stage in STAGES[: STAGES.index(last) + 1]}


def _prepare_run(
    spark: SparkSession,
    input_dir: str | None,
    output_dir: str | None,
    as_of: date,
    seed: int,
    settings: ModelSettings,
    last: str,
    models: Sequence[str] = (LOGISTIC, FOREST),
) -> ModelRun:
    if input_dir is None and output_dir is None:
        raise ValueError(
            "Name an input folder, or an output folder that holds the earlier stages"
        )
    run = ModelRun(
        spark, resolve_output_folder(spark, output_dir, "model_run"), settings
    )
    if input_dir is not None:
        run_stages(run, input_dir, as_of, seed, last, models)
    return run


def _train_and_score(run: ModelRun, name: str, seed: int) -> DataFrame:
    run.train([name], seed)
    scored_df = with_scores(run.cohort(), run.model(name))
    return scored_df.select("patient_id", "split", LABEL, "score", "prediction")


def build_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Write one row per patient with the adherence features and the 90-day label."""
    run = ModelRun(
        spark, resolve_output_folder(spark, output_dir, "model_run"), settings
    )
    run.build_features(input_dir, as_of)
    return run.features()


def prepare_train_test(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Validate the model inputs and write an exact stratified 80/20 train/test split."""
    run = _prepare_run(spark, input_dir, output_dir, as_of, seed, settings, "features")
    run.split(seed)
    return run.cohort()


def train_logistic_model(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Train and save the primary model, a logistic regression, and score the cohort with it."""
    run = _prepare_run(spark, input_dir, output_dir, as_of, seed, settings, "split")
    return _train_and_score(run, LOGISTIC, seed)


def train_forest_model(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Train and save the secondary model, a random forest, and score the cohort with it."""
    run = _prepare_run(spark, input_dir, output_dir, as_of, seed, settings, "split")
    return _train_and_score(run, FOREST, seed)


def evaluate_saved_models(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Score the held-out patients with both saved models and write the metrics and reports."""
    run = _prepare_run(spark, input_dir, output_dir, as_of, seed, settings, "train")
    run.evaluate()
    return run.report("metrics").withColumnRenamed("n_scores", "n_test")


def coefficient_ranking(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Rank the saved logistic regression's standardised coefficients by magnitude."""
    run = _prepare_run(
        spark, input_dir, output_dir, as_of, seed, settings, "train", [LOGISTIC]
    )
    return rank_coefficients(spark, run.model(LOGISTIC))


def importance_ranking(
    spark: SparkSession,
    input_dir: str | None = None,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Rank the model inputs by feature importance in the saved random forest."""
    run = _prepare_run(
        spark, input_dir, output_dir, as_of, seed, settings, "train", [FOREST]
    )
    return rank_feature_importances(spark, run.model(FOREST))


def run_all_stages(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Run the full pipeline from raw tables to metrics, resuming where an earlier run stopped."""
    run = ModelRun(
        spark, resolve_output_folder(spark, output_dir, "model_run"), settings
    )
    results = run_stages(run, input_dir, as_of, seed)
    features_report = results["features"].report
    split_report = results["split"].report
    run_stats = (
        features_report["n_rows"],
        split_report["n_train"],
        split_report["n_test"],
        features_report["adherence_rate"],
        sum(result.reused for result in results.values()),
    )
    rows = [
        (name, *run_stats, *(metrics[metric] for metric in HEADLINE_METRICS))
        for name, metrics in run.metrics().items()
    ]
    return create_small_df(spark, rows, _RUN_SUMMARY)


def end_to_end_run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Run the pipeline in two passes: stop after the split stage, then resume to completion."""
    partial_run = _prepare_run(
        spark, input_dir, output_dir, as_of, seed, settings, "split"
    )
    return run_all_stages(spark, input_dir, partial_run.folder, as_of, seed, settings)
