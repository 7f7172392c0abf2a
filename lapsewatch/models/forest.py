"""Train a random forest on a large table with one aggregation per tree level.

Spark ML's trainer stores a bootstrap count and a node ID for every row and tree, which is over
1,600 bytes per row for 200 trees and quickly exceeds cluster memory. This trainer stores only each
row's binned features and regenerates its bootstrap counts from the seed on every pass. Tasks build
histograms by node, bin and label, Spark sums them by tree, and only the selected splits are
collected. The result is a standard Spark ML model.
"""

import json
import math
import operator
import uuid
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import groupby
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lapsewatch.numerics.splits import (
    Path,
    Split,
    find_best_split,
    compute_bin_edges,
    binned,
    gini_impurity,
    compute_node_histograms,
)
from lapsewatch.numerics.trees import Tree, predict_probability
from lapsewatch.session import cached
from lapsewatch.sources.files import child
from lapsewatch.sources.workspace import resolve_output_folder

# Limits histogram memory per task. Levels with more nodes than this take multiple passes.
_NODES_PER_PASS = 8_192

_SAVED_NODE_SCHEMA = """treeID int, nodeData struct<id int, prediction double, impurity double,
    impurityStats array<double>, rawCount long, gain double, leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""

# Caches the extracted trees of each batch-scored model until the model is garbage collected.
_TREE_CACHE = WeakKeyDictionary()


def train_random_forest(
    train_df: DataFrame, estimator: RandomForestClassifier, class_counts: Sequence[int]
) -> RandomForestClassificationModel:
    """Fit `estimator` with balanced class weights derived from `class_counts`.

    `train_df` must be materialised and hold the feature columns followed by the label. As in
    Spark ML, bin edges are quantiles of a bounded sample, while the histograms use all rows.
    """
    seed = estimator.getSeed()
    max_bins = estimator.getMaxBins()
    n_rows = sum(class_counts)
    sample = train_df.sample(
        min(max(max_bins**2, 10_000) / n_rows, 1.0), seed
    ).toArrow()
    bin_edges = [
        compute_bin_edges(column.to_numpy(), max_bins) for column in sample.columns[:-1]
    ]
    class_weights = n_rows / (2 * np.array(class_counts))

    trees = [{} for _ in range(estimator.getNumTrees())]
    pending = [(tree_id, ()) for tree_id in range(len(trees))]
    with cached(
        train_df.mapInArrow(partial(binned, bin_edges), "block int, cells binary")
    ) as blocks_df:
        while pending:
            nodes, pending = pending[:_NODES_PER_PASS], pending[_NODES_PER_PASS:]
            for tree_id, path, split in _find_best_splits(
                blocks_df, nodes, len(bin_edges), estimator, class_weights
            ):
                trees[tree_id][path] = split
                if split.gain > 0 and len(path) + 1 < estimator.getMaxDepth():
                    pending += [
                        (tree_id, child_path)
                        for child_path, counts in split.branches(path)
                        if counts.all()
                    ]
    nodes = [
        (tree_id, node)
        for tree_id, splits in enumerate(trees)
        for node in _serialize_subtree(
            splits, (), splits[()].counts, 0, bin_edges, class_weights
        )
    ]
    return _build_forest_model(train_df.sparkSession, estimator, nodes, len(bin_edges))


def _find_best_splits(
    blocks_df: DataFrame,
    nodes: Sequence[tuple[int, Path]],
    n_features: int,
    estimator: RandomForestClassifier,
    class_weights: np.ndarray,
) -> list[tuple[int, Path, Split]]:
    """Find each node's best split over a random feature subset, in one pass over all blocks."""
    seed = estimator.getSeed() % 2**64
    max_bins = estimator.getMaxBins()
    min_leaf_rows = estimator.getMinInstancesPerNode()
    feature_subsets = defaultdict(dict)
    for tree_id, path in nodes:
        rng = np.random.default_rng(
            [seed, 1, tree_id, len(path), *(side for *_, side in path)]
        )
        feature_subsets[tree_id][path] = sorted(
            rng.permutation(n_features)[: math.isqrt(n_features)].tolist()
        )

    def build_histograms(block: Row) -> Iterator[tuple[int, np.ndarray]]:
        cells = np.frombuffer(block.cells, np.uint16).reshape(n_features, -1)
        for tree_id, columns in feature_subsets.items():
            yield tree_id, compute_node_histograms(
                cells, columns, max_bins, [seed, 0, tree_id, block.block]
            )

    def select_splits(
        tree_histograms: tuple[int, np.ndarray],
    ) -> Iterator[tuple[int, Path, Split]]:
        tree_id, histograms = tree_histograms
        for (path, columns), histogram in zip(
            feature_subsets[tree_id].items(), histograms, strict=True
        ):
            yield tree_id, path, find_best_split(
                histogram, columns, class_weights, min_leaf_rows
            )

    n_partitions = min(blocks_df.rdd.getNumPartitions(), len(feature_subsets))
    return (
        blocks_df.rdd.flatMap(build_histograms)
        .reduceByKey(operator.add, n_partitions)
        .flatMap(select_splits)
        .collect()
    )


def _serialize_subtree(
    splits: dict[Path, Split],
    path: Path,
    counts: np.ndarray,
    node_id: int,
    bin_edges: list[np.ndarray],
    class_weights: np.ndarray,
) -> list[tuple]:
    """Return a subtree's nodes in preorder, numbered from `node_id`.

    As in Spark ML, sibling leaves with the same prediction are merged.
    """
    weighted_counts = counts * class_weights
    stats = (
        float(gini_impurity(weighted_counts)),
        weighted_counts.tolist(),
        int(counts.sum()),
    )
    node = node_id, float(weighted_counts.argmax()), *stats
    leaf = [(*node, -1.0, -1, -1, (-1, [], -1))]
    split = splits.get(path)
    if split is None or split.gain <= 0:
        return leaf
    left_branch, right_branch = split.branches(path)
    left = _serialize_subtree(
        splits, *left_branch, node_id + 1, bin_edges, class_weights
    )
    right = _serialize_subtree(
        splits, *right_branch, node_id + 1 + len(left), bin_edges, class_weights
    )
    if len(left) == len(right) == 1 and left[0][1] == right[0][1]:
        return leaf
    split_data = split.column, [float(bin_edges[split.column][split.last_bin])], -1
    return [(*node, split.gain, left[0][0], right[0][0], split_data), *left, *right]


def _build_forest_model(
    spark: SparkSession,
    estimator: RandomForestClassifier,
    nodes: list[tuple],
    n_features: int,
) -> RandomForestClassificationModel:
    """Build a model from `nodes`.

    PySpark has no constructor for this, so write the nodes in Spark ML's save format and load them.
    """
    model_dir = resolve_output_folder(spark, None, "forest")
    n_trees = estimator.getNumTrees()

    def build_metadata(model_type: str, params: dict) -> str:
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.classification.{model_type}ClassificationModel",
                "timestamp": 0,
                "sparkVersion": spark.version,
                "uid": f"{model_type}Classifier_{uuid.uuid4().hex[:12]}",
                "paramMap": params,
                "defaultParamMap": {},
                "numFeatures": n_features,
                "numClasses": 2,
                "numTrees": n_trees,
            }
        )

    def write_table(
        name: str, rows: list[tuple], schema: str, file_format: str = "parquet"
    ) -> None:
        df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 1), schema)
        df.write.save(child(model_dir, name), file_format)

    params = {param.name: value for param, value in estimator.extractParamMap().items()}
    trees_metadata = [
        (tree_id, build_metadata("DecisionTree", {}), 1.0) for tree_id in range(n_trees)
    ]
    write_table(
        "metadata", [(build_metadata("RandomForest", params),)], "value string", "text"
    )
    write_table(
        "treesMetadata", trees_metadata, "treeID int, metadata string, weights double"
    )
    write_table("data", nodes, _SAVED_NODE_SCHEMA)
    return RandomForestClassificationModel.load(model_dir)


def batched_score(
    spark: SparkSession, model: RandomForestClassificationModel
) -> Column | None:
    """Return the model's probability of label 1 as a vectorised UDF column.

    Returns None if the model has categorical splits. Batching avoids the poor CPU cache locality of
    Spark ML, which traverses every tree for one row at a time.
    """
    if model not in _TREE_CACHE:
        _TREE_CACHE[model] = _extract_trees(spark, model)
    trees = _TREE_CACHE[model]
    n_features = model.numFeatures
    if trees is None:
        return None

    @F.arrow_udf("double")
    def score(features: pa.Array) -> pa.Array:
        return pa.array(
            predict_probability(
                trees, features.flatten().to_numpy().reshape(-1, n_features)
            )
        )

    return score(vector_to_array(F.col(model.getFeaturesCol())))


def _extract_trees(
    spark: SparkSession, model: RandomForestClassificationModel
) -> list[Tree] | None:
    """Return the model's trees, or None if any split is categorical.

    PySpark does not expose tree nodes, so save the model and read them back.
    """
    model.save(model_dir := resolve_output_folder(spark, None, "forest"))
    saved_df = spark.read.schema(_SAVED_NODE_SCHEMA).parquet(child(model_dir, "data"))
    nodes_df = saved_df.select("treeID", "nodeData.*").selectExpr(
        "treeID AS tree",
        "id",
        "split.featureIndex AS `column`",
        "get(split.leftCategoriesOrThreshold, 0) AS threshold",
        "split.numCategories AS categories",
        "array(leftChild, rightChild) AS children",
        "impurityStats AS weights",
    )
    nodes = sorted(nodes_df.collect())
    if any(node.categories >= 0 for node in nodes):
        return None
    return [
        Tree.of(list(tree_nodes))
        for _, tree_nodes in groupby(nodes, key=lambda node: node.tree)
    ]
