"""Calibrate risk scores so they can be interpreted as probabilities."""

import math
from collections.abc import Sequence
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from lapsewatch.evaluation.scores import MODEL_KEYS, count_outcomes_by_score
from lapsewatch.functions.kernels import POOLED_BLOCKS_SCHEMA, pool_adjacent_violators
from lapsewatch.functions.numbers import coalesce_zero, sigmoid
from lapsewatch.models.classifiers import fit_logistic, with_scores
from lapsewatch.models.newton import NewtonSolver, log_loss_sums
from lapsewatch.models.split import label_sizes, assign_stratified_folds
from lapsewatch.operators.joins import can_broadcast, broadcast_or_salted_join
from lapsewatch.operators.ordering import (
    POSITION_COL,
    ROW_BITS,
    SLICE_COL,
    SLICE_BITS,
    with_window_columns,
    sort_into_slices,
)
from lapsewatch.session import cached, run_concurrently
from lapsewatch.sources.schemas import DOUBLE, LONG, TEXT, schema
from lapsewatch.sources.tables import create_small_df
from lapsewatch.sources.workspace import checkpoint_to_shared_folder
from lapsewatch.study import LABEL, SEED, STANDARD_SETTINGS

# Per model: the positive and negative counts, the centre and scale that standardise its scores to
# x, and the candidate coefficients of the log-odds a * x + b.
_PLATT_TRIAL_SCHEMA = schema(
    model_name=TEXT, p=LONG, n=LONG, center=DOUBLE, scale=DOUBLE, a=DOUBLE, b=DOUBLE
)


def fit_platt(scores: DataFrame, models_at_once: int = 10_000) -> DataFrame:
    """Fit Platt scaling for each model with both outcomes, reporting Brier scores before and after.

    Models are fitted in batches of up to `models_at_once`, which bounds the data collected per pass.
    All models in a batch share one pass over the distinct scores per Newton iteration.
    """
    with cached(count_outcomes_by_score(scores)) as score_counts:
        model_stats = score_counts.groupBy("model_name").agg(
            F.sum("positives").alias("p"),
            F.sum("negatives").alias("n"),
            F.avg("score").alias("center"),
            coalesce_zero(F.try_divide(F.lit(1), F.stddev_pop("score"))).alias("scale"),
        )
        pending_models = model_stats.filter("p > 0 AND n > 0").orderBy("model_name")
        batch_results = []
        while True:
            models = pending_models.take(models_at_once)
            batch_results.append(_fit_platt_batch(score_counts, models))
            if len(models) < models_at_once:
                return reduce(DataFrame.union, batch_results)
            pending_models = pending_models.filter(
                F.col("model_name") > models[-1].model_name
            )


def _fit_platt_batch(score_counts: DataFrame, models: Sequence[Row]) -> DataFrame:
    """Fit Platt scaling for `models`, given as the first five columns of `_PLATT_TRIAL_SCHEMA`."""
    positives = F.col("positives")
    negatives = F.col("negatives")
    score = F.col("score")
    p, n, center, scale, a, b = map(F.col, _PLATT_TRIAL_SCHEMA.names[1:])
    row_count = positives + negatives
    # Platt's smoothed targets give the opposite label a small weight that shrinks with class size.
    loss_inputs = {
        "x": (score - center) * scale,
        "as_1": positives * ((p + 1) / (p + 2)) + negatives / (n + 2),
        "as_0": negatives * ((n + 1) / (n + 2)) + positives / (p + 2),
        "point": F.array(a, b),
    }
    solvers = {
        model.model_name: NewtonSolver(
            1, intercept=math.log((model.p + 1) / (model.n + 1))
        )
        for model in models
    }

    def build_params_df(subset: Sequence[Row]) -> DataFrame:
        param_rows = [
            (*model, *solvers[model.model_name].point.tolist()) for model in subset
        ]
        return create_small_df(
            score_counts.sparkSession, param_rows, _PLATT_TRIAL_SCHEMA
        )

    is_broadcastable = can_broadcast(build_params_df(models))

    def join_current_params(subset: Sequence[Row]) -> DataFrame:
        return broadcast_or_salted_join(
            score_counts, build_params_df(subset), MODEL_KEYS, fits=is_broadcastable
        ).withColumns(loss_inputs)

    while unconverged := [
        model for model in models if not solvers[model.model_name].done
    ]:
        loss_sums = sorted(
            log_loss_sums(
                join_current_params(unconverged), ["x"], by=MODEL_KEYS
            ).collect()
        )
        for model_name, model_rows in groupby(
            loss_sums, key=lambda row: row.model_name
        ):
            solvers[model_name].advance(list(model_rows))

    def brier_score(risk: Column) -> Column:
        return F.sum(
            positives * (1 - risk) * (1 - risk) + negatives * risk * risk
        ) / F.sum(row_count)

    by_model = join_current_params(models).groupBy("model_name")
    return checkpoint_to_shared_folder(
        by_model.agg(
            F.sum(row_count).alias("n_scores"),
            F.max(a * scale).alias("slope"),
            F.max(b - a * scale * center).alias("intercept"),
            brier_score(score).alias("brier_before"),
            brier_score(sigmoid(a * F.col("x") + b)).alias("brier_after"),
        )
    )


def platt_score(
    score: Column, slope: Column | float, intercept: Column | float
) -> Column:
    """Calibrate a score with fitted Platt scaling parameters."""
    return sigmoid(score * slope + intercept)


def fit_isotonic(scores: DataFrame, slice_bits: int = SLICE_BITS) -> DataFrame:
    """Fit an exact isotonic regression, returning the calibrated value per model and distinct score.

    Pooling adjacent violators is order-independent, so it runs per slice, then per range of 1,024
    partitions, then per model. Later stages see only the few remaining blocks: their rates are
    distinct fractions, and n rows allow only about n ** (2 / 3) of those. A running sum of the
    deltas between blocks then forward-fills each block's value to its scores.
    """
    score_counts = sort_into_slices(
        count_outcomes_by_score(scores), ["model_name", "score"], slice_bits
    )
    score_counts = score_counts.withColumn("n", F.col("positives") + F.col("negatives"))

    blocks = score_counts.withColumnRenamed(POSITION_COL, "first_step").drop(
        "score", "negatives"
    )
    for group_keys in ([SLICE_COL], [F.shiftright("first_step", ROW_BITS + 10)], []):
        blocks = blocks.groupBy(*MODEL_KEYS, *group_keys).applyInArrow(
            pool_adjacent_violators, POOLED_BLOCKS_SCHEMA
        )

    block_window = Window.partitionBy("model_name").orderBy("first_step")
    block_deltas = blocks.select(
        F.col("first_step").alias(POSITION_COL),
        *(
            (F.col(name) - F.lag(name, 1, 0).over(block_window)).alias(f"more_{name}")
            for name in ("n", "positives")
        ),
    )
    forward_filled = with_window_columns(
        score_counts.join(
            checkpoint_to_shared_folder(block_deltas), POSITION_COL, "left"
        ),
        MODEL_KEYS,
        running={
            "step_no": F.lit(1),
            "block_n": coalesce_zero("more_n"),
            "block_positives": coalesce_zero("more_positives"),
        },
    )
    calibrated = F.col("block_positives") / F.col("block_n")
    return forward_filled.select(
        "model_name", "step_no", "score", "n", calibrated.alias("calibrated")
    )


def apply_platt(scores: DataFrame, platt_params: DataFrame) -> DataFrame:
    """Add `platt_risk` using stored `fit_platt` output. It is null for models without a fit."""
    joined = broadcast_or_salted_join(
        scores,
        platt_params.select("model_name", "slope", "intercept"),
        MODEL_KEYS,
        "left",
    )
    risk = platt_score(F.col("score"), F.col("slope"), F.col("intercept"))
    return joined.select(*scores.columns, risk.alias("platt_risk"))


def apply_isotonic(scores: DataFrame, calibration_maps: DataFrame) -> DataFrame:
    """Add `isotonic_risk` using stored `fit_isotonic` output. Score IDs must be unique.

    Each score takes the value of the nearest fitted score at or below it, falling back to the lowest.
    This as-of join runs as a single ordered scan that keeps a running count of block starts.
    """
    block_no = (
        F.row_number()
        .over(Window.partitionBy("model_name").orderBy("score"))
        .cast("long")
    )
    blocks = checkpoint_to_shared_folder(
        calibration_maps.groupBy(
            "model_name", F.col("calibrated").alias("isotonic_risk")
        )
        .agg(F.min("score").alias("score"))
        .withColumn("block_no", block_no)
    )
    combined = scores.unionByName(
        blocks.select("model_name", "score"), allowMissingColumns=True
    )
    is_block_start = F.col("score_id").isNull()
    numbered = with_window_columns(
        sort_into_slices(
            combined, ["model_name", "score", F.asc_nulls_first("score_id")]
        ),
        MODEL_KEYS,
        running={"block_no": is_block_start.cast("int")},
    )
    binned_scores = numbered.filter(~is_block_start).withColumn(
        "block_no", F.greatest("block_no", F.lit(1))
    )
    calibrated = broadcast_or_salted_join(
        binned_scores, blocks.drop("score"), ["model_name", "block_no"], "left"
    )
    return calibrated.select(*scores.columns, "isotonic_risk")


def compute_out_of_fold_scores(
    df: DataFrame,
    n_folds: int = 5,
    seed: int = SEED,
    loss_weight: float = STANDARD_SETTINGS.loss_weight,
) -> DataFrame:
    """Return each patient's `fold` and the `raw_score` from a regression fitted on the other folds."""
    folds_df = checkpoint_to_shared_folder(assign_stratified_folds(df, n_folds, seed))
    label_counts = label_sizes(folds_df)
    if min(label_counts.get(0, 0), label_counts.get(1, 0)) < n_folds:
        raise ValueError(
            f"Each label needs at least {n_folds} patients, but they have {label_counts}"
        )
    fold = F.col("fold")
    fit = partial(fit_logistic, loss_weight=loss_weight)
    fit_tasks = (
        partial(fit, folds_df.filter(fold != held_out)) for held_out in range(n_folds)
    )
    scored_folds = (
        with_scores(folds_df.filter(fold == held_out), model)
        for held_out, model in enumerate(run_concurrently(df.sparkSession, *fit_tasks))
    )
    return reduce(DataFrame.unionByName, scored_folds).select(
        "patient_id", LABEL, "fold", F.col("score").alias("raw_score")
    )
