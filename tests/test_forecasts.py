"""Out-of-time forecasts and clustering of coverage trajectories."""

import json
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.types import ArrayType

from lapsewatch.models.classifiers import FOREST, LOGISTIC
from lapsewatch.models.histories import encode_histories
from lapsewatch.models.trajectories import cluster_trajectories
from lapsewatch.plans import features_sql, population, risk
from lapsewatch.plans.shared_sql import covered_days_sql
from lapsewatch.sources.schemas import DOUBLE, TEXT, schema
from lapsewatch.sources.tables import create_small_df
from lapsewatch.study import LABEL, MODEL_INPUTS
from tests.helpers import (
    ExactRegression,
    assert_rows,
    auc,
    run_sql,
    to_tuples,
    write_inputs,
)
from tests.odd_rows import make_edge_case_tables

INPUTS = list(MODEL_INPUTS)
LAST_ANCHOR = date(2023, 10, 2)


@pytest.fixture(scope="module")
def snapshots(small_dir):
    rows = (
        run_sql(small_dir, features_sql.TRAINING_SNAPSHOTS)
        .to_pandas()
        .set_index("patient_id")
    )
    return rows[rows.as_of < LAST_ANCHOR], rows[rows.as_of == LAST_ANCHOR]


def test_backtest_trains_only_on_earlier_snapshots(
    spark, small_dir, snapshots, tmp_path
):
    train, holdout = snapshots
    scores = risk.forecast_backtest(spark, small_dir, str(tmp_path)).toPandas()
    assert len(scores) == 2 * len(holdout)
    scores = (
        scores.set_index(["patient_id", "model_name"])
        .score.unstack()
        .loc[holdout.index]
    )

    reference = ExactRegression(train[INPUTS], train[LABEL])
    assert np.abs(scores[LOGISTIC] - reference.scores(holdout[INPUTS])).max() < 1e-3
    report = json.loads((tmp_path / "reports" / "backtest_metrics.json").read_text())
    for name in (LOGISTIC, FOREST):
        assert report[name]["roc_auc"] == pytest.approx(
            auc(holdout[LABEL], scores[name]), abs=5e-5
        )
        assert (
            report[name]["roc_auc"] >= auc(holdout[LABEL], 1 - holdout.prior_pdc) - 0.02
        )


def test_sequence_model_outperforms_snapshot_regression(
    spark, small_dir, snapshots, tmp_path
):
    train, holdout = snapshots
    forecast = risk.sequence_risk_model(spark, small_dir, str(tmp_path)).toPandas()
    holdout_scores_df = spark.read.parquet(str(tmp_path / "sequence_model_scores"))
    scores = holdout_scores_df.toPandas().set_index("patient_id")
    cohort = sorted(run_sql(small_dir, "FROM patients")["patient_id"].to_pylist())
    assert sorted(scores.index) == sorted(forecast.patient_id) == cohort
    scores = scores.loc[holdout.index]
    assert (scores[LABEL] == holdout[LABEL]).all()
    snapshot_scores = ExactRegression(train[INPUTS], train[LABEL]).scores(
        holdout[INPUTS]
    )
    assert (
        auc(holdout[LABEL], scores.score) > auc(holdout[LABEL], snapshot_scores) + 0.02
    )

    assert forecast.score.between(0, 1).all()
    assert set(forecast[forecast.n_visits == 0].prediction) == {1}


@pytest.mark.parametrize(
    ("job", "name"),
    [
        (risk.forecast_backtest, "backtest"),
        (risk.sequence_risk_model, "sequence_model"),
    ],
)
def test_future_fills_change_labels_but_do_not_leak_into_scores(
    spark, odd_dir, tmp_path, job, name
):
    def run_job(input_dir: str, output_name: str):
        job(spark, input_dir, str(tmp_path / output_name))
        return spark.read.parquet(str(tmp_path / output_name / f"{name}_scores"))

    tables = make_edge_case_tables()
    tables["refills"] = [
        fill for fill in tables["refills"] if (fill[4] or date.min) < LAST_ANCHOR
    ]
    full_df = run_job(odd_dir, "seeing")
    truncated_df = run_job(write_inputs(tmp_path, **tables), "blind")
    assert_rows(full_df.drop(LABEL), to_tuples(truncated_df.drop(LABEL)))
    assert (
        0
        < full_df.where(f"{LABEL} = 1").count()
        < truncated_df.where(f"{LABEL} = 1").count()
    )


def test_history_encoding_is_order_sensitive_and_ignores_fills_on_or_after_anchor(
    table,
):
    days_ago = {
        "recovered": [180, 60, 30],
        "lapsing": [180, 150, 30],
        "later": [180, 60, 30, 0, -9],
    }
    fills = [
        (
            f"{patient}{days}",
            "RX",
            patient,
            "statin",
            LAST_ANCHOR - timedelta(days=days),
            30,
            0,
            0,
            0,
        )
        for patient, history in days_ago.items()
        for days in history
    ]
    histories = encode_histories(table("refills", fills), [LAST_ANCHOR])
    rows = histories.toPandas().set_index("patient_id")
    assert rows.loc["later"].equals(rows.loc["recovered"])
    assert rows.memory_50_gap["lapsing"] == pytest.approx(90 / 1.75)
    assert rows.memory_50_gap["recovered"] == pytest.approx(45 / 1.75)


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def best_kmeans_cost(points: np.ndarray, n_init: int = 40) -> float:
    """Return the lowest k-means cost (k=4) over `n_init` random restarts of Lloyd's algorithm."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(n_init):
        centroids = rng.choice(np.unique(points, axis=0), 4, replace=False)
        for _ in range(40):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in set(assignments)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_trajectory_clusters_are_near_optimal_kmeans_solution(
    spark, request, folder, tmp_path
):
    input_dir = request.getfixturevalue(folder)
    monthly_pdc_sql = ", ".join(
        f"count(DISTINCT day) FILTER (month(day) = {month}) / day(last_day(DATE '2023-{month}-1'))"
        for month in range(1, 13)
    )
    days_sql = covered_days_sql("2023-01-01", "2023-12-31")
    from_clause = f"patients LEFT JOIN {days_sql} USING (patient_id)"
    sql = (
        f"SELECT patient_id, [{monthly_pdc_sql}] FROM {from_clause} GROUP BY patient_id"
    )
    trajectories = dict(to_tuples(run_sql(input_dir, sql)))

    assignments = population.trajectory_clusters(
        spark, input_dir, str(tmp_path)
    ).toPandas()
    assert sorted(assignments.patient_id) == sorted(trajectories)
    points = np.array([trajectories[patient] for patient in assignments.patient_id])
    centroids = np.array(
        [points[assignments.group_no == cluster].mean(axis=0) for cluster in range(4)]
    )
    distances = squared_distances(points, centroids)
    assert np.allclose(assignments.mean_pdc, points.mean(axis=1))
    assert np.allclose(
        assignments.distance**2, distances[np.arange(len(points)), assignments.group_no]
    )
    assert (np.diff(centroids.mean(axis=1)) >= 0).all()
    assert (distances.argmin(axis=1) == assignments.group_no).mean() >= 0.99
    assert (assignments.distance**2).sum() <= 1.15 * best_kmeans_cost(points)

    clusters = (
        spark.read.parquet(str(tmp_path / "trajectory_groups"))
        .orderBy("group_no")
        .toPandas()
    )
    assert np.allclose(clusters.mean_trajectory.tolist(), centroids)
    assert clusters.n_patients.tolist() == np.bincount(assignments.group_no).tolist()


@pytest.mark.parametrize("shapes", [0, 1, 3, 4])
def test_up_to_k_distinct_trajectories_each_form_a_cluster(spark, shapes):
    levels = [0] * 200 * (shapes > 0) + list(range(shapes))
    rows = [(f"P{i}", [level**3 / 27] * 12) for i, level in enumerate(levels)]
    trajectories = create_small_df(
        spark, rows, schema(patient_id=TEXT, trajectory=ArrayType(DOUBLE))
    )
    assignments, _ = cluster_trajectories(trajectories)
    cluster_by_patient = dict(to_tuples(assignments.select("patient_id", "group_no")))
    assert cluster_by_patient == {f"P{i}": level for i, level in enumerate(levels)}
