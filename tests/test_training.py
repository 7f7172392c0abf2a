"""Tests for the train/test split, both models, model evaluation, and pipeline resumption."""

import json
import math
import shutil
from collections import Counter
from datetime import date
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from lapsewatch.models.classifiers import (
    FOREST,
    LOGISTIC,
    fit_forest,
    fit_logistic,
    rank_coefficients,
    rank_feature_importances,
    with_scores,
)
from lapsewatch.models.inputs import prepare_model_inputs
from lapsewatch.models.newton import NewtonSolver, log_loss_sums
from lapsewatch.models.split import stratified_split, compute_train_sizes
from lapsewatch.plans import features, features_sql, training
from lapsewatch.plans.stages import ModelRun, StageFailed
from lapsewatch.sources.csv_folders import write_csv
from lapsewatch.sources.schemas import MODEL_ROWS
from lapsewatch.study import LABEL, MODEL_INPUTS
from tests.helpers import (
    ExactRegression,
    assert_matches_sql,
    assert_rows,
    auc,
    get_file_mtimes,
    sigmoid,
    to_tuples,
)

INPUTS = list(MODEL_INPUTS)

needs_thousands_of_patients = pytest.mark.parametrize(
    "inputs", ["small_dir"], indirect=True
)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir"])
def inputs(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def run(spark, inputs, tmp_path_factory):
    return ModelRun(spark, str(tmp_path_factory.mktemp("run")))


@pytest.fixture(scope="module")
def summary(spark, inputs, run):
    return (
        training.end_to_end_run(spark, inputs, run.folder)
        .toPandas()
        .set_index("model_name")
    )


@pytest.fixture(scope="module")
def cohort(run, summary):
    return run.cohort().toPandas()


@pytest.fixture(scope="module")
def exact(cohort):
    train_pdf = cohort[cohort.split == "train"]
    return ExactRegression(train_pdf[INPUTS], train_pdf[LABEL])


@pytest.mark.parametrize(
    ("sizes", "expected"),
    [
        ({0: 3, 1: 6}, {0: 2, 1: 5}),
        ({0: 1824, 1: 1176}, {0: 1459, 1: 941}),
        ({0: 7, 1: 8}, {0: 6, 1: 6}),
        ({1: 1}, {1: 0}),
        ({}, {}),
    ],
)
def test_train_sizes_use_largest_remainder_allocation(sizes, expected):
    assert compute_train_sizes(sizes) == expected


def test_split_has_exact_sizes(cohort):
    is_test = cohort.split == "test"
    assert is_test.sum() == math.ceil(len(cohort) / 5)
    class_sizes = cohort[LABEL].value_counts().to_dict()
    assert cohort[~is_test][LABEL].value_counts().to_dict() == compute_train_sizes(
        class_sizes
    )


@needs_thousands_of_patients
def test_split_is_uncorrelated_with_ids_and_features(cohort):
    ranks = cohort[["patient_id", *INPUTS]].rank()
    assert ranks.corrwith(cohort.split == "test").abs().max() < 0.06


def test_split_depends_on_seed_but_not_partitioning(run, cohort, as_if_large):
    df = run.cohort().select("patient_id", LABEL).repartition(5)
    saved_split = set(zip(cohort.patient_id, cohort.split))
    assert set(to_tuples(stratified_split(df).drop(LABEL))) == saved_split
    assert set(to_tuples(stratified_split(df, seed=1).drop(LABEL))) != saved_split


def test_saved_split_preserves_edge_case_feature_rows(spark, odd_dir):
    df = training.prepare_train_test(spark, odd_dir).drop("split")
    sql = f"SELECT {', '.join(MODEL_ROWS.names)} FROM ({features_sql.FEATURE_TABLE})"
    assert_matches_sql(df, odd_dir, sql)


def test_saved_logistic_model_matches_exact_solution(run, exact):
    scored_pdf = with_scores(run.cohort(), run.model(LOGISTIC)).toPandas()
    assert np.abs(scored_pdf.score - exact.scores(scored_pdf[INPUTS])).max() < 1e-3
    assert (scored_pdf.prediction == (scored_pdf.score > 0.5)).all()


@pytest.mark.parametrize("house_label", [0.0, 1.0])
def test_solver_converges_when_outlier_dominates_feature_variance(spark, house_label):
    # Each regular row is weighted as ten million patients; the last is one outlier house account.
    rng = np.random.default_rng(5)
    counts = np.append(rng.poisson(3, 1_000), 1e10)
    labels = np.append(rng.random(1_000) < sigmoid(3 - counts[:-1]), house_label)
    weights = np.append(np.full(1_000, 1e7), 1.0)
    centred = counts - np.average(counts, weights=weights)
    x = centred / np.average(centred**2, weights=weights) ** 0.5
    columns = {"x": x, "as_1": weights * labels, "as_0": weights * (1 - labels)}
    df = spark.createDataFrame(pa.table(columns))

    solver = NewtonSolver(1, ridge=2.0)
    while not solver.done:
        iteration_df = df.withColumn("point", F.lit(solver.point.tolist()))
        solver.advance(log_loss_sums(iteration_df, ["x"]).collect())
    design_matrix = np.column_stack([x, np.ones(len(x))])
    gradient = design_matrix.T @ (
        weights * (sigmoid(design_matrix @ solver.point) - labels)
    )
    assert gradient + [2 * solver.point[0], 0] == pytest.approx([0, 0], abs=0.05)


def test_solver_converges_on_near_separable_data_with_large_weights(spark):
    df = spark.createDataFrame(
        pa.table({"x": [-1, 1], "as_1": [1, 1e12], "as_0": [1e12, 1]})
    )
    solver = NewtonSolver(1)
    while not solver.done:
        iteration_df = df.withColumn("point", F.lit(solver.point.tolist()))
        solver.advance(log_loss_sums(iteration_df, ["x"]).collect())
    assert solver.point == pytest.approx([math.log(1e12), 0], abs=1e-9)


def test_ranked_coefficients_reproduce_model_scores(spark, run, cohort, exact):
    ranking_pdf = training.coefficient_ranking(spark, output_dir=run.folder).toPandas()
    assert ranking_pdf.sort_values("rank_no").coefficient.abs().is_monotonic_increasing
    terms = ranking_pdf.set_index("feature").loc[INPUTS]
    assert np.allclose(terms.center, exact.center) and np.allclose(
        terms.spread, exact.spread
    )
    assert (terms.direction == np.sign(terms.coefficient)).all()

    beta = np.append(terms.coefficient, terms.intercept.iloc[0])
    assert exact.objective(beta) < exact.objective(exact.beta) * (1 + 1e-6)
    logits = ((cohort[INPUTS] - terms.center) / terms.spread) @ beta[:-1] + beta[-1]
    assert np.abs(sigmoid(logits) - exact.scores(cohort[INPUTS])).max() < 1e-3


def test_feature_importances_sum_to_one_and_are_ranked(spark, run, summary):
    ranking_pdf = training.importance_ranking(spark, output_dir=run.folder).toPandas()
    assert ranking_pdf.importance.sum() == pytest.approx(1)
    assert ranking_pdf.sort_values("rank_no").importance.is_monotonic_increasing
    assert sorted(ranking_pdf.feature) == sorted(INPUTS)


@needs_thousands_of_patients
def test_prior_pdc_is_a_top_feature_and_models_match_its_baseline_auc(
    run, summary, cohort
):
    assert (
        run.report("importances").where("feature = 'prior_pdc'").first().rank_no >= 10
    )
    test_pdf = cohort[cohort.split == "test"]
    assert summary.roc_auc.min() >= auc(test_pdf[LABEL], 1 - test_pdf.prior_pdc) - 0.02


@pytest.mark.parametrize("name", [LOGISTIC, FOREST])
def test_saved_metrics_match_saved_scores(spark, run, summary, cohort, name):
    is_model = F.col("model_name") == name
    scores_pdf = spark.read.parquet(f"{run.folder}/scores").where(is_model).toPandas()
    test_pdf = cohort[cohort.split == "test"]
    assert sorted(scores_pdf.patient_id) == sorted(test_pdf.patient_id)

    metrics = json.loads(Path(run.folder, "reports", "metrics.json").read_text())[name]
    assert summary.loc[name, list(metrics)].to_dict() == metrics
    assert metrics["roc_auc"] == pytest.approx(
        auc(scores_pdf[LABEL], scores_pdf.score), abs=5e-5
    )
    confusion_df = run.report("confusion_matrices").where(is_model).drop("model_name")
    expected_counts = Counter(zip(scores_pdf[LABEL], scores_pdf.prediction))
    assert_rows(
        confusion_df,
        [(*cell, expected_counts[cell]) for cell in product((0, 1), repeat=2)],
    )
    assert run.report("score_histograms").where(is_model).count() == 60


def test_resume_reuses_two_stages_and_rerun_reuses_all_four(
    spark, inputs, run, summary, cohort
):
    n_test = math.ceil(len(cohort) / 5)
    expected = [len(cohort), len(cohort) - n_test, n_test, 1 - cohort[LABEL].mean(), 2]
    assert np.allclose(summary.iloc[:, :5], [expected, expected])

    mtimes_before = get_file_mtimes(Path(run.folder))
    assert training.run_all_stages(spark, inputs, run.folder).first().stages_reused == 4
    assert get_file_mtimes(Path(run.folder)) == mtimes_before


def test_stage_reruns_when_files_or_settings_change(spark, tiny_dir, odd_dir, tmp_path):
    input_dir = Path(shutil.copytree(odd_dir, tmp_path / "in"))
    run = ModelRun(spark, str(tmp_path / "out"))

    def run_and_get_reuse_flags(**settings) -> list[bool]:
        results = training.run_stages(run, str(input_dir), last="split", **settings)
        return [result.reused for result in results.values()]

    assert run_and_get_reuse_flags() == [False, False]
    next((tmp_path / "out" / "train").glob("part-*")).unlink()
    assert run_and_get_reuse_flags() == [True, False]
    assert run_and_get_reuse_flags(seed=1) == [True, False]
    assert run_and_get_reuse_flags(seed=1, as_of=date(2023, 6, 30)) == [False, False]
    shutil.copyfile(Path(tiny_dir, "patients.parquet"), input_dir / "patients.parquet")
    assert run_and_get_reuse_flags(seed=1, as_of=date(2023, 6, 30)) == [False, False]


def test_single_class_cohort_fails_at_training_stage(spark, empty_dir, tmp_path):
    with pytest.raises(StageFailed, match="train.*needs both labels"):
        training.run_all_stages(spark, empty_dir, str(tmp_path))
    completed = [
        path
        for path in tmp_path.glob("receipts/*.json")
        if json.loads(path.read_text())
    ]
    assert sorted(path.stem for path in completed) == ["features", "split"]
    assert not (tmp_path / "scores").exists()


def test_standalone_stage_rejects_partially_written_input(
    spark, odd_dir, tmp_path, monkeypatch
):
    def write_partial_csv(df, path):
        write_csv(df.limit(30), path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("lapsewatch.plans.stages.write_csv", write_partial_csv)
        training.build_feature_table(spark, odd_dir, str(tmp_path))
    with pytest.raises(StageFailed, match="'features' did not finish"):
        training.prepare_train_test(spark, output_dir=str(tmp_path))
    assert training.prepare_train_test(spark, odd_dir, str(tmp_path)).count() == 66


def test_standalone_stage_rejects_input_with_missing_part_file(
    spark, odd_dir, tmp_path
):
    training.prepare_train_test(spark, odd_dir, str(tmp_path))
    next((tmp_path / "train").glob("part-*")).unlink()
    with pytest.raises(StageFailed, match="has changed since stage 'split'"):
        training.train_logistic_model(spark, output_dir=str(tmp_path))


def test_standalone_stages_read_saved_upstream_outputs(spark, odd_dir, tmp_path):
    output_dir = str(tmp_path)
    split = set(
        to_tuples(
            training.prepare_train_test(spark, odd_dir, output_dir)[
                "patient_id", "split"
            ]
        )
    )
    expected = []
    trainers = {
        LOGISTIC: training.train_logistic_model,
        FOREST: training.train_forest_model,
    }
    for name, train_model in trainers.items():
        scored_pdf = train_model(spark, output_dir=output_dir).toPandas()
        assert sorted(zip(scored_pdf.patient_id, scored_pdf.split)) == sorted(split)
        assert scored_pdf.score.between(0, 1).all()
        test_pdf = scored_pdf[scored_pdf.split == "test"]
        accuracy = (test_pdf.prediction == test_pdf[LABEL]).mean()
        expected.append(
            (name, len(test_pdf), auc(test_pdf[LABEL], test_pdf.score), accuracy)
        )
    metrics_df = training.evaluate_saved_models(spark, output_dir=output_dir)
    assert_rows(
        metrics_df["model_name", "n_test", "roc_auc", "accuracy"],
        expected,
        tolerance=5e-5,
    )


def test_constant_feature_is_ignored_and_forest_is_independent_of_partitioning(
    spark, tiny_dir
):
    # A SparkSession that has used an Observation cannot be serialised along with a model.
    spark.range(1).observe(Observation(), F.count("*")).collect()
    df = prepare_model_inputs(features.cohort_features(spark, tiny_dir)).withColumn(
        "age", F.lit(0.1)
    )

    age = rank_coefficients(spark, fit_logistic(df)).where("feature = 'age'").first()
    assert (age.center, age.spread, age.coefficient, age.direction) == (
        pytest.approx(0.1),
        1,
        0,
        0,
    )
    forest = fit_forest(df)
    assert (
        rank_feature_importances(spark, forest)
        .where("feature = 'age'")
        .first()
        .importance
        == 0
    )
    refitted_forest = fit_forest(df.repartition(3))
    assert_rows(with_scores(df, refitted_forest), to_tuples(with_scores(df, forest)))
