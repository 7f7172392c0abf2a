"""Model deployment jobs: hyperparameter tuning, batch scoring and score explanations."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lapsewatch.models import tuning
from lapsewatch.models.calibration import platt_score
from lapsewatch.models.classifiers import FOREST, LOGISTIC, save_model, with_scores
from lapsewatch.models.explanations import SavedForest, explain_scores
from lapsewatch.models.inputs import prepare_model_inputs
from lapsewatch.operators.changes import (
    PATIENT_UPDATES,
    REFILL_CHANGES,
    build_deduplicated_features,
)
from lapsewatch.operators.features import feature_table, build_forecast_features
from lapsewatch.operators.joins import can_broadcast
from lapsewatch.plans.features import get_snapshot_anchors
from lapsewatch.plans.risk import cross_validated_calibration
from lapsewatch.plans.stages import MODEL_FOLDERS, ModelRun
from lapsewatch.plans.training import run_stages
from lapsewatch.session import cached, run_concurrently
from lapsewatch.sources.files import child, write_json
from lapsewatch.sources.keyed_table import DELETED
from lapsewatch.sources.schemas import DOUBLE, INT, TEXT, schema
from lapsewatch.sources.tables import (
    is_table_committed,
    read_tables,
    create_small_df,
    write_table,
)
from lapsewatch.sources.workspace import (
    checkpoint_to_shared_folder,
    resolve_output_folder,
)
from lapsewatch.study import SEED, STANDARD_SETTINGS, STUDY_END, ModelSettings

_TUNING_RESULTS_SCHEMA = schema(
    model_name=TEXT,
    window_days=INT,
    setting=TEXT,
    validation_auc=DOUBLE,
    chosen=BooleanType(),
    test_auc=DOUBLE,
)


def tune_model_settings(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
    window_days: Sequence[int] = (90, 180),
    loss_weights: Sequence[float] = (0.005, 0.5, 50),
    depths: Sequence[int] = (3, 6),
    settings: ModelSettings = STANDARD_SETTINGS,
) -> DataFrame:
    """Tune each model's feature window and hyperparameters, then retrain, test and save it.

    Candidates are compared on a later validation snapshot. The last snapshot is held out from
    model selection, so the test AUCs are unbiased. The selected models are saved under
    `tuned_models`, each with a JSON file of its settings.
    """
    folder = resolve_output_folder(spark, output_dir, "tune_model_settings")
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    *_, validation_anchor, test_anchor = anchors = get_snapshot_anchors(
        as_of, label_days=settings.label_days
    )
    candidates = tuning.build_candidate_grid(
        settings, window_days, loss_weights, depths
    )
    snapshots = {}
    for windows in {candidate.settings.windows for candidate in candidates}:
        features_df = build_forecast_features(patients, fills, anchors, windows).filter(
            F.col("num_fills") > 0
        )
        snapshots[windows.feature_days] = checkpoint_to_shared_folder(
            prepare_model_inputs(features_df, "as_of")
        )

    validation_results = tuning.evaluate_candidates(
        candidates, snapshots, validation_anchor, seed
    )
    best_by_model = {}
    for candidate in sorted(candidates, key=lambda c: -validation_results[c][1]):
        best_by_model.setdefault(candidate.model_name, candidate)
    test_results = tuning.evaluate_candidates(
        list(best_by_model.values()), snapshots, test_anchor, seed
    )
    for best_candidate, (model, _) in test_results.items():
        path = child(folder, "tuned_models", MODEL_FOLDERS[best_candidate.model_name])
        save_model(spark, model, path)
        write_json(
            spark, f"{path}.json", {"seed": seed, **asdict(best_candidate.settings)}
        )

    def to_result_row(c: tuning.Candidate) -> tuple:
        test_fields = (True, test_results[c][1]) if c in test_results else (False, None)
        return (
            c.model_name,
            c.settings.feature_days,
            c.setting,
            validation_results[c][1],
            *test_fields,
        )

    return create_small_df(
        spark, map(to_result_row, candidates), _TUNING_RESULTS_SCHEMA
    )


def score_new_cohort(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    cost_ratio: float = 5,
    threshold: float | None = None,
) -> DataFrame:
    """Score the updated cohort with the saved models and calibration, and flag high-risk patients.

    A model or calibration is fitted only if it is missing from the output folder, using the cohort
    before the updates. A patient is flagged when their calibrated risk exceeds `threshold`, which
    defaults to the break-even risk for outreach when a missed lapse costs as much as `cost_ratio`
    unnecessary outreaches.
    """
    if cost_ratio < 0 or not 0 <= (threshold or 0) <= 1:
        raise ValueError(
            "The cost ratio must not be negative, and a threshold must be 0 to 1"
        )
    threshold = 1 / (1 + cost_ratio) if threshold is None else float(threshold)
    run = ModelRun.as_stored(
        spark, resolve_output_folder(spark, output_dir, "model_run")
    )
    calibration_path = child(run.folder, "calibration", "cross_validated")
    windows = run.settings.windows
    patients, fills, changes, updates = read_tables(
        spark, input_dir, "patients", "refills", "refill_changes", "patient_updates"
    )

    def load_or_train_models() -> dict:
        if missing := [name for name in MODEL_FOLDERS if not run.has_model(name)]:
            run_stages(run, input_dir, as_of, last="train", models=missing)
        return run.models()

    def load_or_fit_calibration() -> tuple[float, float]:
        if not is_table_committed(spark, calibration_path):
            cross_validated_calibration(
                spark, input_dir, run.folder, as_of, settings=run.settings
            )
        return spark.read.parquet(calibration_path).select("slope", "intercept").first()

    def build_updated_features() -> DataFrame:
        cohort = checkpoint_to_shared_folder(
            PATIENT_UPDATES.applied(patients, PATIENT_UPDATES.winners(updates))
        )
        latest_changes = checkpoint_to_shared_folder(REFILL_CHANGES.winners(changes))
        current_fills = REFILL_CHANGES.applied(
            fills, latest_changes, can_broadcast(latest_changes.select("refill_id"))
        )
        fill_versions = fills.unionByName(
            latest_changes.filter(~F.col(DELETED))[fills.columns]
        )
        return checkpoint_to_shared_folder(
            build_deduplicated_features(
                cohort, current_fills, as_of, windows, fill_versions
            )
        )

    # Training and calibration share this cached table. It is computed only if either has to run.
    with cached(feature_table(patients, fills, as_of, windows)):
        models, platt_params, df = run_concurrently(
            spark, load_or_train_models, load_or_fit_calibration, build_updated_features
        )
    for name, column in ((LOGISTIC, "logistic_score"), (FOREST, "forest_score")):
        df = (
            with_scores(df, models[name])
            .withColumnRenamed("score", column)
            .drop("prediction")
        )
    calibrated_score = platt_score(F.col("logistic_score"), *platt_params)
    scores = df.select(
        "patient_id",
        "logistic_score",
        "forest_score",
        calibrated_score.alias("calibrated_score"),
        F.lit(threshold).alias("threshold"),
        (calibrated_score > threshold).cast("int").alias("prediction"),
    )
    return write_table(scores, child(run.folder, "cohort_scores"))


def forest_explanations(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
) -> DataFrame:
    """Decompose each patient's score from the saved random forest into feature contributions.

    The features and the train/test split are refreshed first. The forest is trained only if it is
    missing from the output folder; an existing model is left unchanged.
    """
    run = ModelRun.as_stored(
        spark, resolve_output_folder(spark, output_dir, "model_run")
    )
    run_stages(
        run,
        input_dir,
        as_of,
        seed,
        "split" if run.has_model(FOREST) else "train",
        [FOREST],
    )
    explanations = explain_scores(
        run.cohort(), SavedForest.load(spark, run.model_folder(FOREST))
    )
    return write_table(explanations, child(run.folder, "forest_explanations"))
