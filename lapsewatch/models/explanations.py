"""Explain a saved forest's scores with exact per-feature Shapley values.

The value of a feature subset is the trees' mean prediction when splits on those features follow the
patient's values and all other splits average their branches, weighted by training cover.
"""

import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.rows import record
from lapsewatch.models.classifiers import with_scores
from lapsewatch.numerics.shapley import Leaves, with_contributions
from lapsewatch.operators.skew import get_shuffle_partitions
from lapsewatch.sources.files import child

_EXPLANATION_SCHEMA = (
    "patient_id string, score double, inputs array<double>, contributions array<double>"
)
_DEFAULT_PATH_CONDITION = (-math.inf, math.inf, 1.0)


@dataclass(frozen=True)
class SavedForest:
    """A forest pipeline and its leaves, each described by the feature intervals on its path."""

    model: PipelineModel
    leaves: Leaves

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedForest":
        """Load a saved pipeline. Its size depends on tree count and depth, not on data volume."""
        model = PipelineModel.load(path)
        nodes_df = spark.read.parquet(
            child(path, "stages", f"*_{model.stages[-1].uid}", "data")
        )
        nodes = {
            (tree_id, node.id): node
            for tree_id, node in nodes_df["treeID", "nodeData"].collect()
        }
        stack = [(tree_id, 0, {}) for tree_id, node_id in sorted(nodes) if node_id == 0]
        n_trees = len(stack)
        leaves_by_features = defaultdict(list)
        while stack:
            tree_id, node_id, conditions = stack.pop()
            node = nodes[tree_id, node_id]
            if node.leftChild < 0:
                value = node.impurityStats[1] / sum(node.impurityStats) / n_trees
                condition_fields = (
                    [conditions[feature][field] for feature in sorted(conditions)]
                    for field in range(3)
                )
                leaves_by_features[tuple(sorted(conditions))].append(
                    (value, *condition_fields)
                )
                continue
            feature, (threshold,) = (
                node.split.featureIndex,
                node.split.leftCategoriesOrThreshold,
            )
            low, high, cover_ratio = conditions.get(feature, _DEFAULT_PATH_CONDITION)
            child_bounds = {
                node.leftChild: (low, min(high, threshold)),
                node.rightChild: (max(low, threshold), high),
            }
            weights = {
                child_id: sum(nodes[tree_id, child_id].impurityStats)
                for child_id in child_bounds
            }
            for child_id, bounds in child_bounds.items():
                child_condition = (
                    *bounds,
                    cover_ratio * weights[child_id] / sum(weights.values()),
                )
                stack.append(
                    (tree_id, child_id, conditions | {feature: child_condition})
                )
        leaf_columns = {
            features: zip(*leaves, strict=True)
            for features, leaves in leaves_by_features.items()
        }
        return cls(
            model,
            {
                features: tuple(map(np.array, columns))
                for features, columns in leaf_columns.items()
            },
        )

    @property
    def base_value(self) -> float:
        """The expected prediction when no features are known."""
        leaf_groups = self.leaves.values()
        return float(
            sum(
                values @ cover_ratios.prod(axis=1)
                for values, _, _, cover_ratios in leaf_groups
            )
        )


def explain_scores(df: DataFrame, forest: SavedForest) -> DataFrame:
    """Return one row per patient and feature, with its `contribution` to `score - base_value`.

    `driver_no` ranks each patient's features by descending contribution, breaking ties by name. Rows
    are small but CPU-intensive to explain, so the input is first repartitioned across all tasks.
    """
    feature_names = forest.model.stages[0].getInputCols()
    broadcast_leaves = df.sparkSession.sparkContext.broadcast(forest.leaves)
    repartitioned = df.select("patient_id", *feature_names).repartition(
        get_shuffle_partitions(df), "patient_id"
    )
    feature_array = F.array(*feature_names).cast("array<double>").alias("inputs")
    scored = with_scores(repartitioned, forest.model).select(
        "patient_id", "score", feature_array
    )
    explained = scored.mapInArrow(
        lambda batches: (
            with_contributions(batch, broadcast_leaves.value) for batch in batches
        ),
        _EXPLANATION_SCHEMA,
    )
    contribution_structs = (
        record(
            {
                "order": -F.col("contributions")[index],
                "feature": name,
                "feature_value": F.col("inputs")[index],
                "contribution": F.col("contributions")[index],
            }
        )
        for index, name in enumerate(feature_names)
    )
    ranked = F.posexplode(F.sort_array(F.array(*contribution_structs))).alias(
        "place", "driver"
    )
    return explained.select("patient_id", "score", ranked).select(
        "patient_id",
        "driver.feature",
        "driver.feature_value",
        "driver.contribution",
        (F.col("place") + 1).alias("driver_no"),
        F.lit(forest.base_value).alias("base_value"),
        "score",
    )
