"""The four pipeline stages from raw tables to metrics, and the artifacts passed between them.

    features  ->  split  ->  train (two models)  ->  evaluate

A completed stage writes a receipt: a JSON manifest of its settings, its report, and fingerprints
of its input and output files. The stage is reused only while the settings and fingerprints still
match, so output that is partial, corrupt, stale or built with other settings is never reused.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.evaluation.curves import roc_points
from lapsewatch.evaluation.distributions import compute_class_histograms
from lapsewatch.evaluation.metrics import (
    build_classification_report,
    compute_confusion_matrix,
    compute_headline_metrics,
    build_leaderboard,
    metrics_to_dict,
)
from lapsewatch.evaluation.scores import compute_threshold_counts
from lapsewatch.models.classifiers import (
    FOREST,
    LOGISTIC,
    fit_model,
    rank_coefficients,
    rank_feature_importances,
    save_model,
    score_with_models,
)
from lapsewatch.models.inputs import missing_count_aggregates, prepare_model_inputs
from lapsewatch.models.split import label_sizes, stratified_split, compute_train_sizes
from lapsewatch.operators.features import feature_table, is_valid_fill
from lapsewatch.session import cached, run_concurrently
from lapsewatch.sources.csv_folders import read_csv, write_csv
from lapsewatch.sources.files import child, exists, fingerprint, read_json, write_json
from lapsewatch.sources.schemas import FEATURES, MODEL_ROWS
from lapsewatch.sources.tables import read_tables, candidate_table_paths, write_table
from lapsewatch.study import LABEL, STANDARD_SETTINGS, ModelSettings

log = logging.getLogger(__name__)

STAGES = ("features", "split", "train", "evaluate")
MODEL_FOLDERS = {LOGISTIC: "logistic_regression", FOREST: "random_forest"}
SPLITS = ("train", "test")
REPORT_TABLES = (
    "metrics",
    "comparison",
    "confusion_matrices",
    "classification_reports",
    "roc_points",
    "score_histograms",
    "coefficients",
    "importances",
)

# The model settings that each stage depends on.
_SETTINGS_BY_STAGE = {
    "features": ("feature_days", "label_days", "adherent_percent"),
    "split": ("test_percent",),
    "train_logistic_regression": ("loss_weight",),
    "train_random_forest": ("trees", "depth", "leaf_rows", "bins"),
}


def _training_stage_name(model_name: str) -> str:
    return f"train_{MODEL_FOLDERS[model_name]}"


class StageFailed(RuntimeError):
    """Raised when a stage fails. Downstream stages are not started."""

    def __init__(self, stage: str, error: Exception) -> None:
        super().__init__(f"Stage '{stage}' failed: {error}")
        self.stage = stage


@dataclass(frozen=True)
class StageResult:
    """A stage's report, and whether its existing output was reused."""

    report: dict
    reused: bool


@dataclass(frozen=True)
class ModelRun:
    """A pipeline run in one output folder. Stages after the first read only from that folder."""

    spark: SparkSession
    folder: str
    settings: ModelSettings = STANDARD_SETTINGS

    @classmethod
    def as_stored(cls, spark: SparkSession, folder: str) -> "ModelRun":
        """Load a run with the settings of its completed stages, using defaults for the rest."""
        run, stored_settings = cls(spark, folder), {}
        for stage, names in _SETTINGS_BY_STAGE.items():
            stage_settings = run._receipt(stage).get("given", {}).get("settings", {})
            stored_settings |= {
                name: stage_settings[name] for name in names if name in stage_settings
            }
        return cls(spark, folder, ModelSettings(**stored_settings))

    def features(self) -> DataFrame:
        """Read the stored feature table."""
        return read_csv(
            self.spark, self._intact("features", self._path("features")), FEATURES
        )

    def rows(self, split: str) -> DataFrame:
        """Read the stored 'train' or 'test' split."""
        return read_csv(
            self.spark, self._intact("split", self._path(split)), MODEL_ROWS
        )

    def cohort(self) -> DataFrame:
        """Return the union of the train and test sets, with a `split` column identifying each."""
        train_df, test_df = (
            self.rows(split).withColumn("split", F.lit(split)) for split in SPLITS
        )
        return train_df.unionByName(test_df)

    def has_model(self, name: str) -> bool:
        """Return whether the model has been saved, either by a completed stage or externally."""
        return exists(self.spark, self._model_path(name)) and not self._stopped(
            _training_stage_name(name)
        )

    def model_folder(self, name: str) -> str:
        """Return the path of the saved `LOGISTIC` or `FOREST` model after an integrity check."""
        return self._intact(_training_stage_name(name), self._model_path(name))

    def model(self, name: str) -> PipelineModel:
        """Load the saved `LOGISTIC` or `FOREST` model."""
        return PipelineModel.load(self.model_folder(name))

    def models(self) -> dict[str, PipelineModel]:
        """Load both saved models, keyed by name."""
        load_tasks = (partial(self.model, name) for name in MODEL_FOLDERS)
        return dict(
            zip(MODEL_FOLDERS, run_concurrently(self.spark, *load_tasks), strict=True)
        )

    def report(self, table_name: str) -> DataFrame:
        """Read one of the stored `REPORT_TABLES`."""
        return self.spark.read.parquet(self._path("reports", table_name))

    def metrics(self) -> dict:
        """Read the stored JSON that maps each model name to its six metrics."""
        return read_json(self.spark, self._path("reports", "metrics.json"))

    def build_features(
        self, input_dir: str, as_of: date, reuse: bool = False
    ) -> StageResult:
        """Write the feature table and quarantine invalid fills."""
        features_path = self._path("features")
        quarantine_path = self._path("quarantine", "unusable_refills")
        source_tables = ("patients", "refills")

        def execute() -> dict:
            patients_df, fills_df = read_tables(self.spark, input_dir, *source_tables)
            features_df = feature_table(
                patients_df, fills_df, as_of, self.settings.windows
            )
            run_concurrently(
                self.spark,
                partial(write_csv, features_df, features_path),
                partial(
                    write_table, fills_df.filter(~is_valid_fill()), quarantine_path
                ),
            )
            stored_df = read_csv(self.spark, features_path, FEATURES)
            n_rows, adherence_rate = stored_df.agg(
                F.count("*"), 1 - F.avg(LABEL)
            ).first()
            return {
                "n_rows": n_rows,
                "n_columns": len(FEATURES),
                "adherence_rate": adherence_rate,
            }

        input_paths = [
            path
            for name in source_tables
            for path in candidate_table_paths(input_dir, name)
        ]
        output_paths = [features_path, quarantine_path]
        return self._stage(
            "features", {"as_of": str(as_of)}, input_paths, output_paths, execute, reuse
        )

    def split(self, seed: int, reuse: bool = False) -> StageResult:
        """Write an exact stratified train/test split of the model inputs."""
        test_fraction = Fraction(self.settings.test_percent, 100)

        def write_split(df: DataFrame, name: str) -> None:
            write_csv(df.filter(F.col("split") == name).drop("split"), self._path(name))

        def execute() -> dict:
            with cached(self.features()) as features_df:
                missing_counts = (
                    features_df.agg(*missing_count_aggregates()).first().asDict()
                )
                if any(missing_counts.values()):
                    log.warning("Filling missing inputs with 0: %s", missing_counts)
                label_counts = label_sizes(features_df)
                with cached(
                    stratified_split(
                        prepare_model_inputs(features_df),
                        seed,
                        test_fraction,
                        label_counts,
                    )
                ) as split_df:
                    run_concurrently(
                        self.spark,
                        *(partial(write_split, split_df, name) for name in SPLITS),
                    )
            train_sizes = compute_train_sizes(label_counts, test_fraction)
            return {
                "missing_inputs": missing_counts,
                "label_sizes": {
                    str(label): size for label, size in label_counts.items()
                },
                "train_sizes": {
                    str(label): size for label, size in train_sizes.items() if size
                },
                "n_train": sum(train_sizes.values()),
                "n_test": sum(label_counts.values()) - sum(train_sizes.values()),
            }

        input_paths = [self._path("features")]
        output_paths = [self._path(name) for name in SPLITS]
        return self._stage(
            "split", {"seed": seed}, input_paths, output_paths, execute, reuse
        )

    def train(
        self, names: Sequence[str], seed: int, reuse: bool = False
    ) -> StageResult:
        """Fit the named models concurrently on the training set and save them."""

        def execute(name: str) -> dict:
            stored_sizes = self._receipt("split").get("report", {}).get("train_sizes")
            train_sizes = (
                {int(label): size for label, size in stored_sizes.items()}
                if stored_sizes
                else None
            )
            model = fit_model(
                name, self.rows("train"), seed, self.settings, train_sizes
            )
            save_model(self.spark, model, self._model_path(name))
            return {"saved_to": self._model_path(name)}

        def run_training_stage(name: str) -> StageResult:
            input_paths = [self._path("train")]
            output_paths = [self._model_path(name)]
            stage_name = _training_stage_name(name)
            return self._stage(
                stage_name,
                {"seed": seed},
                input_paths,
                output_paths,
                partial(execute, name),
                reuse,
            )

        results = run_concurrently(
            self.spark, *(partial(run_training_stage, name) for name in names)
        )
        reports = {
            name: result.report for name, result in zip(names, results, strict=True)
        }
        return StageResult(reports, all(result.reused for result in results))

    def evaluate(self, reuse: bool = False) -> StageResult:
        """Score the test set with both saved models and write the metrics and report tables."""
        metrics_json_path = self._path("reports", "metrics.json")
        report_paths = {table: self._path("reports", table) for table in REPORT_TABLES}

        def execute() -> dict:
            models = self.models()
            stored_df = write_table(
                score_with_models(self.rows("test"), models), self._path("scores")
            )
            scores_df = stored_df.withColumnRenamed(LABEL, "outcome")
            threshold_counts_df = compute_threshold_counts(scores_df)
            metrics_df = write_table(
                compute_headline_metrics(threshold_counts_df), report_paths["metrics"]
            )
            report_dfs = {
                "comparison": build_leaderboard(metrics_df),
                "confusion_matrices": compute_confusion_matrix(scores_df),
                "classification_reports": build_classification_report(scores_df),
                "roc_points": roc_points(threshold_counts_df),
                "score_histograms": compute_class_histograms(scores_df),
                "coefficients": rank_coefficients(self.spark, models[LOGISTIC]),
                "importances": rank_feature_importances(self.spark, models[FOREST]),
            }
            write_tasks = (
                partial(write_table, df, report_paths[table])
                for table, df in report_dfs.items()
            )
            comparison_df, *_ = run_concurrently(self.spark, *write_tasks)
            write_json(self.spark, metrics_json_path, metrics_to_dict(metrics_df))
            return {"comparison": [row.asDict() for row in comparison_df.collect()]}

        input_paths = [self._path("test"), *map(self._model_path, MODEL_FOLDERS)]
        output_paths = [self._path("scores"), *report_paths.values(), metrics_json_path]
        return self._stage("evaluate", {}, input_paths, output_paths, execute, reuse)

    def _path(self, *names: str) -> str:
        return child(self.folder, *names)

    def _model_path(self, name: str) -> str:
        return self._path("models", MODEL_FOLDERS[name])

    def _receipt_path(self, stage: str) -> str:
        return self._path("receipts", f"{stage}.json")

    def _receipt(self, stage: str) -> dict:
        return read_json(self.spark, self._receipt_path(stage)) or {}

    def _own_name(self, path: str) -> str:
        return path.removeprefix(self._path(""))

    def _stopped(self, stage: str) -> bool:
        """Return whether the stage started but did not complete, which leaves its receipt empty."""
        return exists(self.spark, self._receipt_path(stage)) and not self._receipt(
            stage
        )

    def _intact(self, stage: str, path: str) -> str:
        """Return `path`, raising if the stage is incomplete or a recorded fingerprint differs."""
        if self._stopped(stage):
            raise ValueError(
                f"Stage '{stage}' did not finish in {self.folder}; run it again"
            )
        expected_fingerprint = (
            self._receipt(stage).get("written", {}).get(self._own_name(path))
        )
        if expected_fingerprint and expected_fingerprint != fingerprint(
            self.spark, path
        ):
            raise ValueError(
                f"{path} has changed since stage '{stage}' wrote it; run that again"
            )
        return path

    def _stage(
        self,
        name: str,
        settings: dict,
        input_paths: Sequence[str],
        output_paths: Sequence[str],
        execute: Callable[[], dict],
        reuse: bool,
    ) -> StageResult:
        def get_fingerprints(paths: Sequence[str]) -> dict:
            return {
                self._own_name(path): fingerprint(self.spark, path) for path in paths
            }

        receipt_path = self._receipt_path(name)
        model_settings = {
            key: getattr(self.settings, key) for key in _SETTINGS_BY_STAGE.get(name, ())
        }
        stage_inputs = {
            "settings": settings | model_settings,
            "read": get_fingerprints(input_paths),
        }
        receipt = read_json(self.spark, receipt_path) if reuse else None
        if (
            receipt
            and receipt["given"] == stage_inputs
            and receipt["written"] == get_fingerprints(output_paths)
        ):
            log.info("Stage %s is up to date", name)
            return StageResult(receipt["report"], reused=True)
        write_json(self.spark, receipt_path, {})
        try:
            report = execute()
        except Exception as error:
            raise StageFailed(name, error) from error
        log.info("Stage %s finished: %s", name, report)
        receipt = {
            "given": stage_inputs,
            "written": get_fingerprints(output_paths),
            "report": report,
        }
        write_json(self.spark, receipt_path, receipt)
        return StageResult(report, reused=False)
