"""Grid search over look-back windows and hyperparameters, validated on a later snapshot."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial, reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.evaluation.metrics import compute_unrounded_auc
from lapsewatch.evaluation.scores import compute_threshold_counts
from lapsewatch.models.classifiers import FOREST, LOGISTIC, fit_model, score_with_models
from lapsewatch.models.split import label_sizes
from lapsewatch.session import run_concurrently
from lapsewatch.study import LABEL, ModelSettings


@dataclass(frozen=True)
class Candidate:
    """A model name, a description of the tuned hyperparameter, and the full model settings."""

    model_name: str
    setting: str
    settings: ModelSettings


def build_candidate_grid(
    base_settings: ModelSettings,
    window_days: Sequence[int],
    loss_weights: Sequence[float],
    depths: Sequence[int],
) -> list[Candidate]:
    """Return all combinations in tie-break order: smaller windows, then smaller hyperparameter values."""
    options = [
        (LOGISTIC, f"C={c:g}", {"loss_weight": c}) for c in sorted(set(loss_weights))
    ]
    options += [
        (FOREST, f"depth={depth}", {"depth": depth}) for depth in sorted(set(depths))
    ]
    return [
        Candidate(name, setting, replace(base_settings, feature_days=days, **overrides))
        for days in sorted(set(window_days))
        for name, setting, overrides in options
    ]


def evaluate_candidates(
    candidates: Sequence[Candidate],
    snapshots: Mapping[int, DataFrame],
    anchor: date,
    seed: int,
) -> dict[Candidate, tuple[PipelineModel, float]]:
    """Fit each candidate on the snapshots before `anchor` and compute its ROC AUC on the `anchor` snapshot.

    `snapshots` must hold the same labelled patients for every window. Models are fitted concurrently,
    and all their scores are ranked in a single pass.
    """
    is_train = F.col("as_of") < anchor
    is_validation = F.col("as_of") == anchor
    df = next(iter(snapshots.values()))
    train_counts, validation_counts = (
        label_sizes(df.filter(cond)) for cond in (is_train, is_validation)
    )
    if len(validation_counts) < 2:
        raise ValueError(
            f"Scoring {anchor} needs both labels, but the rows per label are {validation_counts}"
        )

    def fit(candidate: Candidate) -> PipelineModel:
        train = snapshots[candidate.settings.feature_days].filter(is_train)
        return fit_model(
            candidate.model_name, train, seed, candidate.settings, train_counts
        )

    models = run_concurrently(
        df.sparkSession, *(partial(fit, candidate) for candidate in candidates)
    )
    scores = (
        score_with_models(
            snapshots[candidate.settings.feature_days].filter(is_validation),
            {str(i): model},
        )
        for i, (candidate, model) in enumerate(zip(candidates, models, strict=True))
    )
    counts = compute_threshold_counts(
        reduce(DataFrame.union, scores).withColumnRenamed(LABEL, "outcome")
    )
    aucs = dict(compute_unrounded_auc(counts).collect())
    return {
        candidate: (models[i], aucs[str(i)]) for i, candidate in enumerate(candidates)
    }
