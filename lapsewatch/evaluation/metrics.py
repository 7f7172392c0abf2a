"""Headline metrics, confusion matrices and per-class and per-subgroup reports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import (
    is_flagged,
    coalesce_zero,
    ratio_or_zero,
    rounded_ratio,
)
from lapsewatch.functions.rows import explode_records
from lapsewatch.functions.text import subgroup_columns

HEADLINE_METRICS = (
    "roc_auc",
    "avg_precision",
    "precision_1",
    "recall_1",
    "f1_1",
    "accuracy",
)

# Maps each confusion matrix cell to its (actual, predicted) classes.
_CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}


def _confusion_count_columns() -> list[Column]:
    return [
        F.count_if(
            (F.col("outcome") == actual) & (is_flagged() == bool(predicted))
        ).alias(name)
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    ]


def compute_confusion_matrix(scores: DataFrame) -> DataFrame:
    """Return all four cells of each model's confusion matrix, including zero counts."""
    cells = explode_records(
        {"actual": actual, "predicted": predicted, "n": F.col(name)}
        for name, (actual, predicted) in _CONFUSION_CELLS.items()
    )
    return (
        scores.groupBy("model_name")
        .agg(*_confusion_count_columns())
        .select("model_name", cells)
    )


def build_classification_report(scores: DataFrame) -> DataFrame:
    """Report per-class precision, recall, F1 and support, macro and weighted averages, and accuracy."""
    tn, fp, fn, tp = map(F.col, _CONFUSION_CELLS)
    total_rows = tn + fp + fn + tp

    def build_class_entry(
        label: str,
        true_positives: Column,
        false_positives: Column,
        false_negatives: Column,
    ) -> dict:
        return {
            "entry": label,
            "precision": ratio_or_zero(
                true_positives, true_positives + false_positives
            ),
            "recall": ratio_or_zero(true_positives, true_positives + false_negatives),
            "f1": ratio_or_zero(
                2 * true_positives,
                2 * true_positives + false_positives + false_negatives,
            ),
            "support": true_positives + false_negatives,
        }

    adherent = build_class_entry("Adherent", tn, fn, fp)
    lapsed = build_class_entry("Non-Adherent", tp, fp, fn)

    def build_average_entry(
        label: str, adherent_weight: Column, lapsed_weight: Column
    ) -> dict:
        averages = {
            name: (adherent[name] * adherent_weight + lapsed[name] * lapsed_weight)
            / (adherent_weight + lapsed_weight)
            for name in ("precision", "recall", "f1")
        }
        return {"entry": label, **averages, "support": total_rows}

    entries = [
        adherent,
        lapsed,
        build_average_entry("macro avg", F.lit(1), F.lit(1)),
        build_average_entry("weighted avg", adherent["support"], lapsed["support"]),
    ]
    return (
        scores.groupBy("model_name")
        .agg(*_confusion_count_columns())
        .select(
            "model_name",
            explode_records(entries),
            ((tp + tn) / total_rows).alias("accuracy"),
        )
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal, because AUC pair counts overflow a long at a few billion scores."""
    return count.cast("decimal(19, 0)")


def _doubled_u_statistic() -> Column:
    """Aggregate threshold counts into twice the Mann-Whitney U: 2 per concordant pair, 1 per tie."""
    return F.sum(
        _widen_count(F.col("negatives"))
        * _widen_count(2 * F.col("tp") - F.col("positives"))
    )


def compute_unrounded_auc(counts: DataFrame) -> DataFrame:
    """Compute each model's `roc_auc` from threshold counts. Equal rankings give identical values."""
    doubled_pair_count = 2.0 * F.sum("positives") * F.sum("negatives")
    auc = F.try_divide(_doubled_u_statistic().cast("double"), doubled_pair_count)
    return counts.groupBy("model_name").agg(auc.alias("roc_auc"))


def compute_headline_metrics(counts: DataFrame) -> DataFrame:
    """Compute each model's `n_scores` and six metrics from `compute_threshold_counts` output.

    Metrics are rounded half up to 4 decimal places.
    """
    step_positives = F.col("positives")
    step_negatives = F.col("negatives")
    tp, fp = F.col("tp"), F.col("fp")
    model_totals = counts.groupBy("model_name").agg(
        F.sum(step_positives).alias("p"),
        F.sum(step_negatives).alias("n"),
        _doubled_u_statistic().alias("twice_won"),
        F.sum(step_positives * (tp / (tp + fp))).alias("precisions"),
        coalesce_zero(F.sum(F.when(is_flagged(), step_positives))).alias("hits"),
        coalesce_zero(F.sum(F.when(is_flagged(), step_negatives))).alias(
            "false_alarms"
        ),
    )
    p, n, true_positives, false_positives = map(
        F.col, ("p", "n", "hits", "false_alarms")
    )
    # Round to 13 places first so that floating-point error cannot make an exact half round down.
    avg_precision = F.round(F.round(ratio_or_zero(F.col("precisions"), p), 13), 4)
    return model_totals.select(
        "model_name",
        (p + n).alias("n_scores"),
        rounded_ratio(
            F.col("twice_won"), _widen_count(2 * p) * _widen_count(n), 4
        ).alias("roc_auc"),
        avg_precision.alias("avg_precision"),
        coalesce_zero(
            rounded_ratio(true_positives, true_positives + false_positives, 4)
        ).alias("precision_1"),
        coalesce_zero(rounded_ratio(true_positives, p, 4)).alias("recall_1"),
        coalesce_zero(
            rounded_ratio(2 * true_positives, true_positives + false_positives + p, 4)
        ).alias("f1_1"),
        rounded_ratio(true_positives + n - false_positives, p + n, 4).alias("accuracy"),
    )


def metrics_to_dict(metrics: DataFrame) -> dict[str, dict[str, float | None]]:
    """Collect `compute_headline_metrics` output into a dict from model name to its six metrics."""
    rows = sorted(metrics.select("model_name", *HEADLINE_METRICS).collect())
    return {
        name: dict(zip(HEADLINE_METRICS, values, strict=True)) for name, *values in rows
    }


def build_leaderboard(metrics: DataFrame) -> DataFrame:
    """Rank `compute_headline_metrics` output by AUC and round it to 3 places. Ties share a rank.

    Ranks are computed over the distinct 4-decimal AUC values, of which there are at most 10,001.
    """
    higher_aucs = F.filter("ladder", lambda entry: entry["roc_auc"] > F.col("roc_auc"))
    rank = F.aggregate(
        higher_aucs["count"], F.lit(1).cast("long"), lambda acc, n: acc + n
    )
    ranks = (
        metrics.groupBy("roc_auc")
        .count()
        .agg(F.collect_list(F.struct("roc_auc", "count")).alias("ladder"))
        .withColumn("roc_auc", F.explode("ladder.roc_auc"))
        .select("roc_auc", rank.cast("int").alias("auc_rank"))
    )
    metric_cols = ("roc_auc", "f1_1", "recall_1", "precision_1")
    return metrics.join(ranks, "roc_auc", "left").select(
        "model_name",
        "n_scores",
        *(F.round(name, 3).alias(name) for name in metric_cols),
        "auc_rank"
    )


def compute_subgroup_metrics(scores: DataFrame, patients: DataFrame) -> DataFrame:
    """Compute each model's recall, precision and false positive rate for every cohort subgroup.

    Scores are pre-aggregated per patient so that frequently scored patients do not skew the join.
    """
    subgroup_cols = subgroup_columns()
    cell_sums = [F.sum(name).alias(name) for name in _CONFUSION_CELLS]
    attributes = explode_records(
        {"attribute": name, "subgroup": F.col(name)} for name in subgroup_cols
    )
    subgroup_counts = (
        scores.groupBy("model_name", "patient_id")
        .agg(*_confusion_count_columns())
        .join(patients.withColumns(subgroup_cols), "patient_id")
        .select("model_name", attributes, *_CONFUSION_CELLS)
        .groupBy("model_name", "attribute", "subgroup")
        .agg(*cell_sums)
    )
    tn, fp, fn, tp = map(F.col, _CONFUSION_CELLS)
    attribute_window = Window.partitionBy("model_name", "attribute")
    recall = F.try_divide(tp, tp + fn)
    overall_recall = F.try_divide(
        F.sum(tp).over(attribute_window), F.sum(tp + fn).over(attribute_window)
    )
    return subgroup_counts.select(
        "model_name",
        "attribute",
        "subgroup",
        (tn + fp + fn + tp).alias("n"),
        (tp + fn).alias("n_positive"),
        recall.alias("recall"),
        F.try_divide(tp, tp + fp).alias("precision"),
        F.try_divide(fp, fp + tn).alias("false_positive_rate"),
        (recall - overall_recall).alias("recall_gap"),
    )
