"""Tests that compare score calibration with single-machine reference implementations."""

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.evaluation.scores import filter_labelled_scores
from lapsewatch.functions.kernels import pool_adjacent_violators
from lapsewatch.models.calibration import fit_isotonic, fit_platt
from lapsewatch.plans import features_sql, risk
from lapsewatch.sources.tables import read_table
from lapsewatch.study import LABEL, MODEL_INPUTS, STUDY_END
from tests.helpers import (
    ExactRegression,
    assert_rows,
    fit_exact_platt,
    get_file_mtimes,
    run_sql,
    sigmoid,
    to_tuples,
    write_inputs,
)
from tests.odd_rows import make_edge_case_tables

LABELLED_SCORES_SQL = "FROM score_log WHERE score BETWEEN 0 AND 1 AND outcome IN (0, 1)"


def reference_platt_rows(score_log) -> list[tuple]:
    rows = []
    for model_name, group in score_log.groupby("model_name"):
        if group.outcome.nunique() == 2:
            slope, intercept = fit_exact_platt(group.outcome, group.score)
            predictions = (group.score, sigmoid(slope * group.score + intercept))
            brier_scores = (
                ((predicted - group.outcome) ** 2).mean() for predicted in predictions
            )
            rows.append((model_name, len(group), slope, intercept, *brier_scores))
    return rows


def reference_isotonic_rows(score_log) -> list[tuple]:
    """Fit isotonic regression with the max-min formula.

    Each step's value is the maximum over starts of the minimum mean of any interval containing that step.
    """
    rows = []
    for model_name, group in score_log.groupby("model_name"):
        steps = group.groupby("score").outcome.agg(["sum", "count"])
        positives, counts = (np.append(0, steps[column].cumsum()) for column in steps)
        for i, (score, n) in enumerate(steps["count"].items(), 1):
            means = (positives[i:] - positives[:i, None]) / (
                counts[i:] - counts[:i, None]
            )
            rows.append((model_name, i, score, n, means.min(axis=1).max()))
    return rows


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir", "empty_dir"])
def test_platt_scaling_minimises_log_loss(spark, request, folder, tmp_path):
    input_dir = request.getfixturevalue(folder)
    fits = risk.platt_calibration(spark, input_dir, str(tmp_path))
    assert_rows(
        fits,
        reference_platt_rows(run_sql(input_dir, LABELLED_SCORES_SQL).to_pandas()),
        tolerance=1e-8,
    )
    assert_rows(
        spark.read.parquet(str(tmp_path / "calibration" / "platt")), to_tuples(fits)
    )


def test_platt_scaling_handles_separable_imbalanced_and_clustered_data(table):
    cases_by_model = {
        "separated": [(n / 400, int(n >= 200)) for n in range(400)],
        "rare": [(0.01, 0)] * 3_000 + [(0.99, 1)],
        "crowded": [(0.5 + n * 1e-9, int(n >= 150)) for n in range(300)] + [(0.0, 0)],
        "two rows": [(0.2, 1), (0.8, 0)],
    }
    score_log = table(
        "score_log",
        [
            (0, model_name, "P", STUDY_END, *case)
            for model_name, cases in cases_by_model.items()
            for case in cases
        ],
    )
    assert_rows(
        fit_platt(score_log, models_at_once=3),
        reference_platt_rows(score_log.toPandas()),
        tolerance=1e-7,
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir", "empty_dir"])
def test_isotonic_calibration_matches_reference(spark, request, folder):
    input_dir = request.getfixturevalue(folder)
    expected = reference_isotonic_rows(
        run_sql(input_dir, LABELLED_SCORES_SQL).to_pandas()
    )
    assert_rows(risk.isotonic_calibration(spark, input_dir), expected)


def test_isotonic_blocks_can_span_multiple_slices(spark, odd_dir, as_if_large):
    scores = filter_labelled_scores(read_table(spark, odd_dir, "score_log"))
    assert_rows(
        fit_isotonic(scores, slice_bits=2), reference_isotonic_rows(scores.toPandas())
    )


@pytest.mark.parametrize(
    ("blocks", "expected"),
    [
        (
            [(10**12, 10**12 - 1), (10**12 + 1, 10**12), (2, 2), (1, 1)],
            [10**12, 10**12 + 1, 3],
        ),
        (
            [*((100, positives) for positives in range(1, 100)), (10**6, 0)],
            [10**6 + 9_900],
        ),
    ],
    ids=["rates that doubles cannot tell apart", "a heavy block after a long rise"],
)
def test_pool_adjacent_violators_is_exact(blocks, expected):
    rows = [
        {"model_name": "m", "first_step": step, "n": n, "positives": positives}
        for step, (n, positives) in enumerate(blocks)
    ]
    assert (
        pool_adjacent_violators(pa.Table.from_pylist(rows))["n"].to_pylist() == expected
    )


def test_pending_only_score_log_reuses_saved_fits_without_overwriting(
    spark, odd_dir, tmp_path
):
    output_dir = tmp_path / "out"
    expected = to_tuples(
        risk.calibrated_pending_scores(spark, odd_dir, str(output_dir))
    )
    assert any(None not in row for row in expected)
    mtimes_before = get_file_mtimes(output_dir)
    pending_rows = [
        row for row in make_edge_case_tables()["score_log"] if row[-1] is None
    ]
    pending_dir = write_inputs(tmp_path / "in", score_log=pending_rows)
    assert_rows(
        risk.calibrated_pending_scores(spark, pending_dir, str(output_dir)), expected
    )
    assert get_file_mtimes(output_dir) == mtimes_before


def test_pending_scores_get_platt_and_isotonic_calibration(spark, odd_dir, as_if_large):
    score_log = run_sql(odd_dir, LABELLED_SCORES_SQL).to_pandas()
    platt_fits = {row[0]: row[2:4] for row in reference_platt_rows(score_log)}
    isotonic_steps = reference_isotonic_rows(score_log)

    def calibrate(model_name: str, score: float) -> tuple:
        model_steps = [step for step in isotonic_steps if step[0] == model_name]
        candidate_steps = model_steps[:1] + [
            step for step in model_steps if step[2] <= score
        ]
        platt = (
            sigmoid(platt_fits[model_name][0] * score + platt_fits[model_name][1])
            if model_name in platt_fits
            else None
        )
        return platt, candidate_steps[-1][-1] if model_steps else None

    pending_sql = """
    SELECT DISTINCT * EXCLUDE (outcome)
    FROM score_log
    WHERE score BETWEEN 0 AND 1 AND outcome IS NULL
    """
    expected = [
        (*row, *calibrate(row[1], row[4]))
        for row in to_tuples(run_sql(odd_dir, pending_sql))
    ]
    assert_rows(
        risk.calibrated_pending_scores(spark, odd_dir), expected, tolerance=1e-8
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "odd_dir"])
def test_cross_validated_scores_are_out_of_fold(spark, request, folder, tmp_path):
    input_dir = request.getfixturevalue(folder)
    result = risk.cross_validated_calibration(
        spark, input_dir, str(tmp_path)
    ).toPandas()
    features = run_sql(input_dir, features_sql.FEATURE_TABLE).to_pandas()
    rows = result.merge(features, on=["patient_id", LABEL], validate="1:1")
    assert len(rows) == len(features)

    fold_sizes = rows.value_counts([LABEL, "fold"]).unstack()
    assert list(fold_sizes) == [0, 1, 2, 3, 4]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1)).max() <= 1
    for fold, held_out in rows.groupby("fold"):
        train_rows = rows[rows.fold != fold]
        reference_model = ExactRegression(
            train_rows[list(MODEL_INPUTS)], train_rows[LABEL]
        )
        assert (
            np.abs(
                held_out.raw_score
                - reference_model.scores(held_out[list(MODEL_INPUTS)])
            ).max()
            < 1e-3
        )

    slope, intercept = fit_exact_platt(rows[LABEL], rows.raw_score)
    assert np.allclose(
        rows.calibrated_score, sigmoid(slope * rows.raw_score + intercept)
    )
    saved_fit = spark.read.parquet(
        str(tmp_path / "calibration" / "cross_validated")
    ).first()
    assert (saved_fit.slope, saved_fit.intercept) == pytest.approx((slope, intercept))


def test_cross_validation_requires_five_patients_per_label(spark, empty_dir):
    with pytest.raises(ValueError, match="at least 5 patients"):
        risk.cross_validated_calibration(spark, empty_dir)
