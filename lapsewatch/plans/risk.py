"""Patient risk scoring jobs: stored scorecards, score calibration and out-of-time forecasts."""

import logging
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.evaluation import allocation
from lapsewatch.evaluation.cases import build_call_list
from lapsewatch.evaluation.concordance import concordance
from lapsewatch.evaluation.metrics import compute_headline_metrics, metrics_to_dict
from lapsewatch.evaluation.scores import (
    is_valid_score,
    filter_labelled_scores,
    compute_threshold_counts,
)
from lapsewatch.models import calibration, classifiers
from lapsewatch.models.histories import encode_histories
from lapsewatch.models.inputs import prepare_model_inputs
from lapsewatch.models.scorecards import Scorecards
from lapsewatch.models.survival import (
    CoxModel,
    filter_covered_before,
    fit_cox,
    check_proportional_hazards,
    with_time_to_lapse,
)
from lapsewatch.operators.features import (
    cross_join_anchors,
    feature_table,
    build_forecast_features,
    with_forecast_label,
)
from lapsewatch.operators.joins import join_snapshots, per_patient
from lapsewatch.plans.features import (
    cohort_features,
    get_snapshot_anchors,
    training_snapshots,
)
from lapsewatch.session import cached, run_concurrently
from lapsewatch.sources.files import child, exists, write_json
from lapsewatch.sources.tables import (
    is_table_committed,
    read_table,
    read_tables,
    write_table,
)
from lapsewatch.sources.workspace import (
    checkpoint_to_shared_folder,
    resolve_output_folder,
)
from lapsewatch.study import (
    LABEL,
    SEED,
    STANDARD_SETTINGS,
    STUDY_END,
    ModelSettings,
    Windows,
)

log = logging.getLogger(__name__)

SEQUENCE_MODEL = "Fill Sequence Forest"


def scorecard_scores(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
) -> DataFrame:
    """Score the whole cohort with every stored scorecard and write the scores."""
    folder = resolve_output_folder(spark, output_dir, "scorecard_scores")
    scorecards = Scorecards(read_table(spark, input_dir, "scorecards"))
    scores = scorecards.scores(cohort_features(spark, input_dir, as_of))
    return write_table(scores, child(folder, "scorecard_scores"))


def risk_drivers(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Return the three features that increase each flagged patient's risk most, for care staff."""
    scorecards = Scorecards(read_table(spark, input_dir, "scorecards"))
    return scorecards.strongest_terms(cohort_features(spark, input_dir, as_of))


def outreach_top_patients(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """List each model's top 100 patients by current risk, with their supply end dates."""
    return build_call_list(
        *read_tables(spark, input_dir, "score_log", "patients", "refills"), as_of
    )


def platt_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit Platt scaling for each logged model and write the parameters."""
    folder = resolve_output_folder(spark, output_dir, "platt_calibration")
    platt_params = calibration.fit_platt(
        filter_labelled_scores(read_table(spark, input_dir, "score_log"))
    )
    return write_table(platt_params, child(folder, "calibration", "platt"))


def isotonic_calibration(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and write an isotonic score-to-probability mapping for each logged model."""
    folder = resolve_output_folder(spark, output_dir, "isotonic_calibration")
    isotonic_mappings = calibration.fit_isotonic(
        filter_labelled_scores(read_table(spark, input_dir, "score_log"))
    )
    return write_table(isotonic_mappings, child(folder, "calibration", "isotonic"))


def calibrated_pending_scores(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert logged scores that have no outcome yet into calibrated lapse probabilities.

    Calibrations already stored in the output folder are reused unchanged. A missing or empty one
    is first fitted on the labelled scores in this log.
    """
    folder = resolve_output_folder(spark, output_dir, "calibrated_pending_scores")

    def load_or_fit(name: str, fit_fn: Callable[..., DataFrame]) -> DataFrame:
        path = child(folder, "calibration", name)
        if (
            is_table_committed(spark, path)
            and not (stored_calibration := spark.read.parquet(path)).isEmpty()
        ):
            return stored_calibration
        return fit_fn(spark, input_dir, folder)

    platt_params, isotonic_mappings = run_concurrently(
        spark,
        partial(load_or_fit, "platt", platt_calibration),
        partial(load_or_fit, "isotonic", isotonic_calibration),
    )
    score_log = read_table(spark, input_dir, "score_log")
    pending_scores = (
        score_log.filter(is_valid_score() & F.col("outcome").isNull())
        .drop("outcome")
        .distinct()
    )
    return calibration.apply_isotonic(
        calibration.apply_platt(pending_scores, platt_params), isotonic_mappings
    )


def cross_validated_calibration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Compute each patient's calibrated risk by Platt scaling of five-fold out-of-fold scores."""
    folder = resolve_output_folder(spark, output_dir, "cross_validated_calibration")
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    with cached(
        prepare_model_inputs(feature_table(patients, fills, as_of, settings.windows))
    ) as model_inputs:
        out_of_fold_scores = calibration.compute_out_of_fold_scores(
            model_inputs, seed=seed, loss_weight=settings.loss_weight
        )
        scores = checkpoint_to_shared_folder(out_of_fold_scores)
    raw_score = F.col("raw_score")
    model_scores = scores.select(F.lit(classifiers.LOGISTIC), raw_score, LABEL)
    labelled_scores = model_scores.toDF("model_name", "score", "outcome")
    platt_params = calibration.fit_platt(labelled_scores)
    write_table(platt_params, child(folder, "calibration", "cross_validated"))
    params_row = platt_params.first()
    calibrated_score = calibration.platt_score(
        raw_score, params_row.slope, params_row.intercept
    )
    return scores.withColumn("calibrated_score", calibrated_score)


def _write_holdout_scores(scores: DataFrame, folder: str, name: str) -> DataFrame:
    """Write the scores of a holdout snapshot, then log and write their six headline metrics."""
    stored_scores = write_table(scores, child(folder, f"{name}_scores"))
    threshold_counts = compute_threshold_counts(
        stored_scores.withColumnRenamed(LABEL, "outcome")
    )
    metrics = metrics_to_dict(compute_headline_metrics(threshold_counts))
    log.info("Metrics of the %s: %s", name, metrics)
    write_json(
        scores.sparkSession, child(folder, "reports", f"{name}_metrics.json"), metrics
    )
    return stored_scores


def forecast_backtest(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
) -> DataFrame:
    """Train both models on three earlier snapshots and backtest on the held-out last 90 days."""
    folder = resolve_output_folder(spark, output_dir, "forecast_backtest")
    *train_anchors, test_anchor = anchors = get_snapshot_anchors(as_of)
    snapshots = training_snapshots(spark, input_dir, folder, anchors)
    train_df = snapshots.filter(F.col("as_of").isin(train_anchors))
    model_names = (classifiers.LOGISTIC, classifiers.FOREST)
    fit_tasks = (
        partial(classifiers.fit_model, name, train_df, seed) for name in model_names
    )
    models = dict(zip(model_names, run_concurrently(spark, *fit_tasks), strict=True))
    scores = classifiers.score_with_models(
        snapshots.filter(F.col("as_of") == test_anchor), models
    )
    return _write_holdout_scores(scores, folder, "backtest")


def sequence_risk_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
) -> DataFrame:
    """Predict 90-day risk from each patient's ordered fill history, with out-of-time evaluation.

    The result, also written to `sequence_forecast`, has each patient's score for the 90 days
    starting at `as_of`. Patients with no prior fills have an empty history, with `n_visits` of 0.
    The model is trained on three earlier anchor dates and tested on a fourth; the test scores are
    written to `sequence_model_scores`.
    """
    folder = resolve_output_folder(spark, output_dir, "sequence_risk_model")
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    anchors = get_snapshot_anchors(as_of)

    def build_labelled_histories(
        cohort_patients: DataFrame, cohort_fills: DataFrame
    ) -> DataFrame:
        cohort = cross_join_anchors(
            cohort_patients.select("patient_id", "age", "chronic_flag"),
            [*anchors, as_of],
        )
        histories = encode_histories(cohort_fills, [*anchors, as_of])
        return with_forecast_label(
            join_snapshots(cohort, histories, "left").fillna(0), cohort_fills, anchors
        )

    snapshots = checkpoint_to_shared_folder(
        per_patient(patients, fills, build_labelled_histories)
    )
    feature_cols = snapshots.drop("patient_id", "as_of", LABEL).columns
    model = classifiers.fit_forest(
        snapshots.filter(F.col("as_of") < anchors[-1]), feature_cols, seed
    )
    classifiers.save_model(
        spark, model, child(folder, "models", "fill_sequence_forest")
    )

    test_scores = classifiers.score_with_models(
        snapshots.filter(F.col("as_of") == anchors[-1]), {SEQUENCE_MODEL: model}
    )
    forecast = classifiers.with_scores(
        snapshots.filter(F.col("as_of") == as_of), model
    ).select(
        "patient_id", "as_of", F.col("n_visits").cast("long"), "score", "prediction"
    )
    _, stored_forecast = run_concurrently(
        spark,
        partial(_write_holdout_scores, test_scores, folder, "sequence_model"),
        partial(write_table, forecast, child(folder, "sequence_forecast")),
    )
    return stored_forecast


def _build_survival_snapshots(
    spark: SparkSession, input_dir: str, anchors: Sequence[date], windows: Windows
) -> DataFrame:
    """Build covered patients' features at each anchor, with time to lapse over two label windows."""
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    snapshots = prepare_model_inputs(
        build_forecast_features(patients, fills, anchors, windows), "as_of"
    )
    follow_up_days = 2 * windows.label_days
    return checkpoint_to_shared_folder(
        with_time_to_lapse(
            snapshots, fills, anchors, follow_up_days, windows.lapse_days
        )
    )


def _survival_model_path(folder: str) -> str:
    return child(folder, "models", "time_to_lapse.json")


def _load_or_train_survival_model(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    as_of: date,
    settings: ModelSettings,
) -> CoxModel:
    """Load the survival model from `folder`, training and saving it first if none exists."""
    if not exists(spark, _survival_model_path(folder)):
        train_anchor, _ = get_snapshot_anchors(
            as_of, 2, 2 * settings.windows.label_days
        )
        train_df = _build_survival_snapshots(
            spark, input_dir, [train_anchor], settings.windows
        )
        fit_cox(train_df, settings.loss_weight).save(
            spark, _survival_model_path(folder)
        )
    return CoxModel.load(spark, _survival_model_path(folder))


def time_to_lapse_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Train, evaluate and save a Cox survival model of time to lapse for covered patients.

    Each snapshot has a follow-up period of two label windows. The test follow-up ends at `as_of`
    and the training follow-up ends where it begins, so the evaluation is out of time. The model is
    saved to `models/time_to_lapse.json`, and its hazard ratios and test concordance to `reports`.
    `lapse_within_90d` is the probability that a lapse starts within one label window.
    """
    folder = resolve_output_folder(spark, output_dir, "time_to_lapse_model")
    windows = settings.windows
    follow_up_days = 2 * windows.label_days
    train_anchor, test_anchor = anchors = get_snapshot_anchors(as_of, 2, follow_up_days)
    snapshots = _build_survival_snapshots(spark, input_dir, anchors, windows)

    model_path = _survival_model_path(folder)
    fit_cox(
        snapshots.filter(F.col("as_of") == train_anchor), settings.loss_weight
    ).save(spark, model_path)
    model = CoxModel.load(spark, model_path)
    scores = snapshots.select(
        "as_of",
        "patient_id",
        "duration_days",
        "lapsed",
        model.log_hazard().alias("log_hazard"),
        model.lapse_within(windows.label_days).alias("lapse_within_90d"),
    )
    write_table(model.hazard_ratios(spark), child(folder, "reports", "hazard_ratios"))
    test_metrics = concordance(
        scores.filter(F.col("as_of") == test_anchor), "log_hazard", follow_up_days
    ).first()
    write_json(
        spark, child(folder, "reports", "time_to_lapse.json"), test_metrics.asDict()
    )
    log.info(
        "Concordance on the snapshot of %s: %s", test_anchor, test_metrics.concordance
    )
    return scores


def lapse_outlook(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Forecast each covered patient's time to lapse and call-by date with the saved survival model.

    Only fills before `as_of` are used. `call_by` and `likely_by` are the dates when the cumulative
    lapse probability reaches 25% and 50%; each is null if it falls beyond the model's follow-up.
    `expected_days` is the mean time to lapse, restricted to one label window. A saved model is
    reused unchanged, so pass the windows it was trained with. The result is written to
    `lapse_outlook`.
    """
    folder = resolve_output_folder(spark, output_dir, "lapse_outlook")
    windows = settings.windows
    model = _load_or_train_survival_model(spark, input_dir, folder, as_of, settings)
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    cohort = prepare_model_inputs(
        build_forecast_features(patients, fills, [as_of], windows), "as_of"
    )
    forecast = filter_covered_before(cohort, fills, as_of).select(
        "as_of",
        "patient_id",
        *(
            model.lapse_within(days).alias(f"lapse_within_{days}d")
            for days in (30, 60, 90)
        ),
        model.expected_days(windows.label_days).alias("expected_days"),
        F.date_add("as_of", model.days_until(0.25)).alias("call_by"),
        F.date_add("as_of", model.days_until(0.5)).alias("likely_by"),
    )
    return write_table(forecast, child(folder, "lapse_outlook"))


def proportional_hazards_check(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Find features with time-varying effects, which violate the proportional hazards assumption.

    The saved model is checked against the latest snapshot whose follow-up has ended by `as_of`.
    The result is written to `reports/hazard_trends`.
    """
    folder = resolve_output_folder(spark, output_dir, "proportional_hazards_check")
    windows = settings.windows
    model = _load_or_train_survival_model(spark, input_dir, folder, as_of, settings)
    anchors = get_snapshot_anchors(as_of, 1, 2 * windows.label_days)
    hazard_trends = check_proportional_hazards(
        _build_survival_snapshots(spark, input_dir, anchors, windows), model
    )
    return write_table(hazard_trends, child(folder, "reports", "hazard_trends"))


def fair_outreach_plan(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    budget_share: float = allocation.BUDGET_SHARE,
    recall_floor: float = allocation.RECALL_FLOOR,
) -> DataFrame:
    """Choose each model's thresholds by age band to maximise the number of lapses captured.

    The thresholds are subject to an outreach budget and a recall floor. The plan is written to
    `outreach_thresholds`, and `with_planned_flags` can apply it to later scores. A plan that cannot
    meet the recall floor within the budget is marked as infeasible.
    """
    folder = resolve_output_folder(spark, output_dir, "fair_outreach_plan")
    scores, patients = read_tables(spark, input_dir, "score_log", "patients")
    scores_with_age_band = allocation.with_age_band(
        filter_labelled_scores(scores).drop("score_id", "scored_on"), patients
    )
    plan = allocation.build_outreach_plan(
        scores_with_age_band, budget_share, recall_floor
    )
    return write_table(plan, child(folder, "outreach_thresholds"))
