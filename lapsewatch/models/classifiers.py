"""Spark ML pipelines for the two risk models: logistic regression and random forest."""

import math
import uuid
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    LogisticRegressionModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import ElementwiseProduct, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import is_flagged
from lapsewatch.models.forest import batched_score, train_random_forest
from lapsewatch.models.newton import (
    NewtonSolver,
    compute_batched_loss_sums,
    log_loss_sums,
)
from lapsewatch.models.split import (
    value_for_label,
    label_sizes,
    repartition_deterministically,
)
from lapsewatch.numerics.splits import MAX_BINS
from lapsewatch.session import cached
from lapsewatch.sources.files import validate_overwrite_path
from lapsewatch.sources.schemas import DOUBLE, INT, TEXT, schema
from lapsewatch.sources.tables import create_small_df
from lapsewatch.study import LABEL, MODEL_INPUTS, SEED, STANDARD_SETTINGS, ModelSettings

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"

# Forest training is expensive per row, so even small partitions justify a task.
_MIN_FOREST_TASK_ROWS = 1_000

# Each `train_random_forest` task emits counts for every node, so it needs more rows to pay off.
_MIN_BLOCK_ROWS = 20_000

# Minimum rows per `compute_batched_loss_sums` task to amortise its startup cost.
_MIN_BATCHED_ROWS = 150_000

# Session config for the maximum rows * trees at which Spark ML's own training and scoring are used.
MAX_ROW_TREES_SETTING = "spark.lapsewatch.maxForestRowTrees"
MAX_ROW_TREES = 30_000_000


def _get_max_row_trees(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_ROW_TREES_SETTING, str(MAX_ROW_TREES)))


def compute_balanced_weight(
    rows: DataFrame, sizes: Mapping[int, int] | None = None
) -> tuple[Column, int]:
    """Return the class-balanced sample weight column and the total row count.

    Passing `sizes` from `label_sizes` saves a scan, here and in the fit functions below.
    """
    sizes = label_sizes(rows) if sizes is None else sizes
    if len(sizes) < 2:
        raise ValueError(
            f"Training needs both labels, but the rows per label are {sizes}"
        )
    n = sum(sizes.values())
    return value_for_label({label: n / (2 * size) for label, size in sizes.items()}), n


def _build_logistic_model(
    coefficients: np.ndarray, intercept: float
) -> LogisticRegressionModel:
    """Build a Spark ML model from coefficients via the JVM, as PySpark has no such constructor."""
    java_model = JavaWrapper._new_java_obj(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        f"logreg_{uuid.uuid4().hex[:12]}",
        Vectors.dense(coefficients),
        intercept,
    )
    return LogisticRegressionModel(java_model)


def _compute_loss_sums(
    rows: DataFrame, n: int, inputs: Sequence[str], point: np.ndarray
) -> DataFrame:
    """Compute `log_loss_sums` at `point`, using the batched implementation for a large row count `n`."""
    if n_tasks := n // _MIN_BATCHED_ROWS:
        return compute_batched_loss_sums(rows.coalesce(n_tasks), inputs, point)
    # Exploding keeps the point out of the generated code, so every pass reuses the compiled stage.
    return log_loss_sums(
        rows.withColumn("point", F.explode(F.lit([point.tolist()]))), inputs
    )


def fit_logistic(
    rows: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    loss_weight: float = STANDARD_SETTINGS.loss_weight,
    sizes: Mapping[int, int] | None = None,
) -> PipelineModel:
    """Fit a class-balanced, L2-regularised logistic regression pipeline, including feature scaling.

    Spark's `StandardScaler` divides by the sample standard deviation, so it is used only for
    centring. A second stage divides by the population standard deviation.
    """
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="inputs")
    scaler = StandardScaler(
        inputCol="inputs", outputCol="centred", withMean=True, withStd=False
    )
    with cached(rows.select(*inputs, LABEL)) as train_df:
        weight, n = compute_balanced_weight(train_df, sizes)
        centring_stage = scaler.fit(assembler.transform(train_df))
        stddevs = centring_stage.std.toArray() * math.sqrt((n - 1) / n)
        scale_factors = 1 / np.where(stddevs > 0, stddevs, 1.0)
        scaling_params = zip(
            inputs, centring_stage.mean.tolist(), scale_factors.tolist(), strict=True
        )
        weight_cols = {
            "as_1": weight * F.col(LABEL),
            "as_0": weight * (1 - F.col(LABEL)),
        }
        standardised = train_df.withColumns(weight_cols).withColumns(
            {
                name: (F.col(name) - mean) * factor
                for name, mean, factor in scaling_params
            }
        )
        solver = NewtonSolver(len(inputs), ridge=1 / loss_weight)
        while not solver.done:
            solver.advance(
                _compute_loss_sums(standardised, n, inputs, solver.point).collect()
            )

    scaling_stage = ElementwiseProduct(
        inputCol="centred",
        outputCol="features",
        scalingVec=Vectors.dense(scale_factors),
    )
    classifier = _build_logistic_model(solver.point[:-1], float(solver.point[-1]))
    return PipelineModel([assembler, centring_stage, scaling_stage, classifier])


def fit_forest(
    rows: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
    sizes: Mapping[int, int] | None = None,
) -> PipelineModel:
    """Fit a class-balanced random forest that considers floor(sqrt(n_features)) features per split.

    Features are cast to single precision so that rounding errors in a mean, which depend on
    summation order, cannot change a split. Data too large for Spark ML's per-row, per-tree state is
    handled by `train_random_forest`, which uses the same algorithm with different random draws.
    """
    sizes = label_sizes(rows) if sizes is None else sizes
    weight, n = compute_balanced_weight(rows, sizes)
    float32_df = rows.select(
        "patient_id", *(F.col(name).cast("float") for name in inputs), LABEL
    )
    assembler = VectorAssembler(inputCols=list(inputs), outputCol="features")
    forest = RandomForestClassifier(
        labelCol=LABEL,
        weightCol="weight",
        featureSubsetStrategy=str(math.isqrt(len(inputs))),
        cacheNodeIds=True,
        seed=seed,
        impurity="gini",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        minInstancesPerNode=settings.leaf_rows,
        maxBins=settings.bins,
    )
    max_row_trees = _get_max_row_trees(rows.sparkSession)
    if (
        n * settings.trees > max_row_trees
        and settings.depth > 0
        and settings.bins <= MAX_BINS
    ):
        train_df = repartition_deterministically(float32_df, n, _MIN_BLOCK_ROWS).drop(
            "patient_id"
        )
        return PipelineModel(
            [assembler, train_random_forest(train_df, forest, [sizes[0], sizes[1]])]
        )

    train_df = repartition_deterministically(
        float32_df, n, _MIN_FOREST_TASK_ROWS
    ).withColumn("weight", weight)
    classifier = forest.fit(assembler.transform(train_df))
    # Clear the training summary, as saving and loading would. It references the session, which
    # Spark 4.1 cannot serialise to executors with the model once an Observation has been used on it.
    classifier._java_obj.setSummary(rows.sparkSession._jvm.scala.Option.empty())
    return PipelineModel([assembler, classifier])


def fit_model(
    name: str,
    rows: DataFrame,
    seed: int = SEED,
    settings: ModelSettings = STANDARD_SETTINGS,
    sizes: Mapping[int, int] | None = None,
) -> PipelineModel:
    """Fit `LOGISTIC` or `FOREST` on the twelve model features."""
    if name == LOGISTIC:
        return fit_logistic(rows, loss_weight=settings.loss_weight, sizes=sizes)
    if name == FOREST:
        return fit_forest(rows, seed=seed, settings=settings, sizes=sizes)
    raise ValueError(f"Unknown model {name!r}")


def save_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a model, overwriting any existing one. Load it with `PipelineModel.load`."""
    model.write().overwrite().save(validate_overwrite_path(spark, path))


def with_scores(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, the probability of a lapse, and `prediction`.

    For large inputs, forests use `batched_score`, which gives the same scores faster. Checking the
    size triggers a count, so the input should be stored, cached or checkpointed.
    """
    spark = rows.sparkSession
    classifier = model.stages[-1]
    score = None
    can_batch = (
        isinstance(classifier, RandomForestClassificationModel) and not rows.isStreaming
    )
    if can_batch and rows.count() * classifier.getNumTrees > _get_max_row_trees(spark):
        score = batched_score(spark, classifier)
    if score is None:
        score = vector_to_array(F.col("probability"))[1]
    scored = model.transform(rows).select(*rows.columns, score.alias("score"))
    return scored.withColumn("prediction", is_flagged().cast("int"))


def score_with_models(
    rows: DataFrame, models: Mapping[str, PipelineModel]
) -> DataFrame:
    """Score the labelled rows with each model and union the results, tagged by `model_name`."""
    scored_dfs = (
        with_scores(rows, model).select(
            F.lit(name).alias("model_name"), "patient_id", LABEL, "score", "prediction"
        )
        for name, model in models.items()
    )
    return reduce(DataFrame.unionByName, scored_dfs)


def rank_coefficients(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a regression's scaling and coefficients, ranked by ascending absolute coefficient."""
    assembler, centring_stage, scaling_stage, classifier = model.stages
    terms = zip(
        assembler.getInputCols(),
        centring_stage.mean.toArray().tolist(),
        (1 / scaling_stage.getScalingVec().toArray()).tolist(),
        classifier.coefficients.toArray().tolist(),
        strict=True,
    )
    ranked = sorted(terms, key=lambda term: (abs(term[3]), term[0]))
    intercept = classifier.intercept
    return create_small_df(
        spark,
        [
            (*term, intercept, int(np.sign(term[3])), rank)
            for rank, term in enumerate(ranked, 1)
        ],
        schema(
            feature=TEXT,
            center=DOUBLE,
            spread=DOUBLE,
            coefficient=DOUBLE,
            intercept=DOUBLE,
            direction=INT,
            rank_no=INT,
        ),
    )


def rank_feature_importances(spark: SparkSession, model: PipelineModel) -> DataFrame:
    """Return a forest's impurity-based feature importances, ranked in ascending order."""
    assembler, classifier = model.stages
    importances = classifier.featureImportances.toArray().tolist()
    ranked = sorted(zip(importances, assembler.getInputCols(), strict=True))
    return create_small_df(
        spark,
        [(name, importance, rank) for rank, (importance, name) in enumerate(ranked, 1)],
        schema(feature=TEXT, importance=DOUBLE, rank_no=INT),
    )
