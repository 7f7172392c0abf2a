"""Compare forest explanations with brute-force Shapley values over all 4,096 feature coalitions."""

import math

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from lapsewatch.plans.deployment import forest_explanations
from lapsewatch.plans.training import train_forest_model
from lapsewatch.study import MODEL_INPUTS, ModelSettings
from tests.helpers import get_file_mtimes

INPUTS = list(MODEL_INPUTS)
COALITIONS = np.arange(1 << len(INPUTS))


def load_tree_nodes(output_dir) -> dict:
    files = list(output_dir.glob("models/random_forest/stages/*Forest*/data/part-*"))
    rows = (row for path in files for row in pq.read_table(path).to_pylist())
    return {(row["treeID"], row["nodeData"]["id"]): row["nodeData"] for row in rows}


def compute_coalition_values(nodes: dict, feature_values: np.ndarray) -> np.ndarray:
    """Return the expected score for each coalition, indexed by a bitmask where bit k marks feature k as known."""

    def evaluate_subtree(tree_id: int, node_id: int) -> np.ndarray | float:
        node = nodes[tree_id, node_id]
        if node["leftChild"] < 0:
            return np.full(
                len(COALITIONS), node["impurityStats"][1] / sum(node["impurityStats"])
            )
        left = evaluate_subtree(tree_id, node["leftChild"])
        right = evaluate_subtree(tree_id, node["rightChild"])
        left_weight = sum(nodes[tree_id, node["leftChild"]]["impurityStats"]) / sum(
            node["impurityStats"]
        )
        feature_idx, (threshold,) = (
            node["split"]["featureIndex"],
            node["split"]["leftCategoriesOrThreshold"],
        )
        taken_branch = left if feature_values[feature_idx] <= threshold else right
        return np.where(
            COALITIONS >> feature_idx & 1,
            taken_branch,
            left_weight * left + (1 - left_weight) * right,
        )

    return np.mean(
        [evaluate_subtree(tree_id, 0) for tree_id, node_id in nodes if node_id == 0],
        axis=0,
    )


def reference_shapley_values(coalition_values: np.ndarray) -> list[float]:
    weights = np.array(
        [1 / (len(INPUTS) * math.comb(len(INPUTS) - 1, k)) for k in range(len(INPUTS))]
    )
    subsets_without_feature = (
        COALITIONS[COALITIONS >> feature_idx & 1 == 0]
        for feature_idx in range(len(INPUTS))
    )
    return [
        weights[np.bitwise_count(subsets)]
        @ (coalition_values[subsets | 1 << feature_idx] - coalition_values[subsets])
        for feature_idx, subsets in enumerate(subsets_without_feature)
    ]


def assert_exact_shapley_values(
    explanations: pd.DataFrame, output_dir, n_brute_force: int
) -> None:
    nodes = load_tree_nodes(output_dir)
    by_patient = explanations.groupby("patient_id")
    assert np.allclose(
        by_patient.contribution.sum(),
        by_patient.score.first() - explanations.base_value[0],
    )
    for i, (_, patient_rows) in enumerate(by_patient):
        ranked = patient_rows.sort_values(
            ["contribution", "feature"], ascending=[False, True]
        )
        assert ranked.driver_no.tolist() == list(range(1, 13))
        if i < n_brute_force:
            patient_rows = patient_rows.set_index("feature").loc[INPUTS]
            coalition_values = compute_coalition_values(
                nodes, patient_rows.feature_value.to_numpy()
            )
            assert np.allclose(
                patient_rows.contribution,
                reference_shapley_values(coalition_values),
                atol=1e-12,
            )
            assert np.allclose(
                patient_rows[["base_value", "score"]],
                coalition_values[[0, -1]],
                atol=1e-12,
            )


def test_trains_and_explains_default_forest_when_no_model_is_saved(
    spark, small_dir, tmp_path
):
    explanations = forest_explanations(spark, small_dir, str(tmp_path)).toPandas()
    assert (
        len(explanations)
        == 12 * pq.read_metadata(f"{small_dir}/patients.parquet").num_rows
    )
    assert_exact_shapley_values(explanations, tmp_path, 3)
    assert "prior_pdc" in explanations.contribution.abs().groupby(
        explanations.feature
    ).mean().nlargest(3)

    wide = explanations.pivot(
        index="patient_id", columns="feature", values=["feature_value", "contribution"]
    )
    assert (
        len(wide.drop_duplicates())
        == len(wide.feature_value.drop_duplicates())
        < len(wide)
    )


@pytest.mark.parametrize("depth", [0, 14])
def test_explains_saved_forest_of_any_depth_without_modifying_it(
    spark, tiny_dir, tmp_path, depth
):
    settings = ModelSettings(trees=5, depth=depth, leaf_rows=1)
    scores = train_forest_model(
        spark, tiny_dir, str(tmp_path), settings=settings
    ).toPandas()
    mtimes_before = get_file_mtimes(tmp_path / "models")
    explanations = forest_explanations(
        spark, tiny_dir, str(tmp_path), seed=1
    ).toPandas()
    assert get_file_mtimes(tmp_path / "models") == mtimes_before
    assert_exact_shapley_values(explanations, tmp_path, 40)
    assert set(zip(explanations.patient_id, explanations.score)) == set(
        zip(scores.patient_id, scores.score)
    )
