"""Tuning against reference fits, scoring with saved models, and reproducibility across cluster sizes."""

import json
from datetime import date

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml import PipelineModel

from lapsewatch.models.classifiers import FOREST, LOGISTIC, fit_forest, with_scores
from lapsewatch.models.scorecards import Scorecards
from lapsewatch.models.trajectories import cluster_trajectories
from lapsewatch.operators.features import build_forecast_features
from lapsewatch.plans import deployment, features, training, upkeep_sql
from lapsewatch.plans.stages import ModelRun
from lapsewatch.sources.tables import read_tables
from lapsewatch.study import LABEL, MODEL_INPUTS, STUDY_END, ModelSettings, Windows
from tests.helpers import (
    ExactRegression,
    assert_rows,
    auc,
    get_file_mtimes,
    run_sql,
    sigmoid,
    to_tuples,
)

INPUTS = list(MODEL_INPUTS)


def test_tuning_validates_on_one_snapshot_and_tests_on_the_next(
    spark, small_dir, tmp_path
):
    rows = deployment.tune_model_settings(spark, small_dir, str(tmp_path)).collect()
    settings = ["C=0.005", "C=0.5", "C=50", "depth=3", "depth=6"]
    assert [row[1:3] for row in rows] == [
        (days, name) for days in (90, 180) for name in settings
    ]

    feature_args = *read_tables(
        spark, small_dir, "patients", "refills"
    ), features.get_snapshot_anchors(STUDY_END)
    snapshots = {
        days: build_forecast_features(*feature_args, Windows(days))
        .where("num_fills > 0")
        .toPandas()
        for days in (90, 180)
    }
    for row in rows:
        candidates = [other for other in rows if other.model_name == row.model_name]
        assert row.chosen == (
            row == max(candidates, key=lambda other: other.validation_auc)
        )
        assert row.chosen == (row.test_auc is not None)
        results = [
            (date(2023, 7, 4), row.validation_auc),
            (date(2023, 10, 2), row.test_auc),
        ]
        for anchor, actual_auc in results[: 1 + row.chosen]:
            dataset = snapshots[row.window_days]
            train = dataset[dataset.as_of < anchor]
            holdout = dataset[dataset.as_of == anchor]
            if row.model_name == LOGISTIC:
                reference = ExactRegression(
                    train[INPUTS], train[LABEL], float(row.setting[2:])
                )
                assert (
                    abs(
                        actual_auc
                        - auc(holdout[LABEL], reference.scores(holdout[INPUTS]))
                    )
                    < 1e-4
                )
            else:
                assert actual_auc >= auc(holdout[LABEL], 1 - holdout.prior_pdc)

    metadata = json.loads(
        (tmp_path / "tuned_models" / "random_forest.json").read_text()
    )
    forest = PipelineModel.load(
        str(tmp_path / "tuned_models" / "random_forest")
    ).stages[-1]
    best_config = (FOREST, metadata["feature_days"], f"depth={forest.getMaxDepth()}")
    assert best_config in [row[:3] for row in rows if row.chosen]
    assert not (tmp_path / "models").exists()


def test_tuning_requires_both_labels(spark, empty_dir):
    with pytest.raises(ValueError, match="needs both labels"):
        deployment.tune_model_settings(spark, empty_dir, window_days=[90])


def test_new_cohort_is_scored_without_modifying_saved_models(
    spark, odd_dir, tiny_dir, tmp_path
):
    initial_scores = deployment.score_new_cohort(
        spark, odd_dir, str(tmp_path)
    ).toPandas()
    assert (initial_scores.threshold == 1 / 6).all() and initial_scores.notna().all(
        axis=None
    )
    assert (
        initial_scores.prediction == (initial_scores.calibrated_score > 1 / 6)
    ).all()

    mtimes_before = get_file_mtimes(tmp_path)
    run = ModelRun(spark, str(tmp_path))
    scores = deployment.score_new_cohort(
        spark, tiny_dir, run.folder, threshold=0.7
    ).toPandas()
    changed_files = mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    assert {path.parent.name for path, _ in changed_files} == {"cohort_scores"}

    cohort = spark.createDataFrame(run_sql(tiny_dir, upkeep_sql.REFRESHED_FEATURES))
    rows = with_scores(cohort, run.model(FOREST)).drop("prediction").toPandas()
    rows = rows.merge(scores, "outer", on="patient_id", validate="1:1")
    train = run.rows("train").toPandas()
    reference = ExactRegression(train[INPUTS], train[LABEL])
    calibration = spark.read.parquet(
        str(tmp_path / "calibration" / "cross_validated")
    ).first()
    assert np.allclose(rows.logistic_score, reference.scores(rows[INPUTS]), atol=1e-3)
    assert np.allclose(rows.forest_score, rows.score)
    assert np.allclose(
        rows.calibrated_score,
        sigmoid(calibration.slope * rows.logistic_score + calibration.intercept),
    )
    assert (rows.prediction == (rows.calibrated_score > 0.7)).all()


def test_settings_invalidate_only_affected_stages_and_are_persisted(
    spark, odd_dir, tmp_path
):
    def run_and_get_reuse_flags(settings: ModelSettings) -> list[bool]:
        run = ModelRun(spark, str(tmp_path), settings)
        results = training.run_stages(run, odd_dir, last="train", models=[FOREST])
        return [result.reused for result in results.values()]

    assert (
        run_and_get_reuse_flags(ModelSettings(feature_days=7, test_percent=50, trees=3))
        == [False] * 3
    )
    settings = ModelSettings(feature_days=7, test_percent=50, trees=4, depth=2)
    assert run_and_get_reuse_flags(settings) == [True, True, False]
    run = ModelRun.as_stored(spark, str(tmp_path))
    assert run.settings == settings
    assert (run.model(FOREST).stages[-1].getNumTrees, run.rows("test").count()) == (
        4,
        33,
    )
    assert {row.prior_pdc for row in run.features().collect()} <= {
        days / 7 for days in range(8)
    }


def test_seeded_fits_are_independent_of_default_parallelism(spark, monkeypatch):
    patients = spark.range(150_000).selectExpr(
        "string(id) AS patient_id",
        "pmod(hash(id), 1000) / 1000 AS x",
        "pmod(hash(-id), 97) / 97 AS y",
    )
    labelled_df = patients.where("x < 0.1").selectExpr(
        "*", f"int(5 * x + y > 0.7) AS {LABEL}"
    )
    trajectories = patients.selectExpr(
        "patient_id",
        "concat(array_repeat(x, 6), array_repeat(round(y), 6)) AS trajectory",
    )

    def fit_and_predict(parallelism: int) -> list[list[tuple]]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        forest = fit_forest(labelled_df, ["x", "y"], settings=ModelSettings(trees=10))
        assignments = cluster_trajectories(trajectories)[0].select(
            "patient_id", "group_no"
        )
        return [
            sorted(to_tuples(df))
            for df in (with_scores(labelled_df, forest), assignments)
        ]

    assert fit_and_predict(2) == fit_and_predict(16)


def test_scorecard_sums_thousands_of_terms(spark, table):
    terms = [
        ("age", 40.0, 0.0, 1 / 1024),
        None,
        ("prior_pdc", 0.0, 2.0, -1 / 1024),
    ] * 1_500
    scorecards = Scorecards(table("scorecards", [("long", -1.0, terms)]))
    values = dict.fromkeys(INPUTS, 1.0) | {"patient_id": "P1", "age": 42.0}
    patient_df = spark.createDataFrame([values])
    assert_rows(
        scorecards.scores(patient_df),
        [("long", "P1", float(sigmoid(1_500 * 1.5 / 1024 - 1)), 1)],
    )
    assert_rows(
        scorecards.strongest_terms(patient_df),
        [("long", "P1", n, "age", 42.0, 2 / 1024) for n in (1, 2, 3)],
    )
