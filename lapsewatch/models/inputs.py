"""Select, profile and standardise the model inputs of a feature table."""

import math
from functools import partial
from itertools import combinations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.evaluation.metrics import compute_headline_metrics
from lapsewatch.evaluation.scores import compute_threshold_counts
from lapsewatch.functions.numbers import coalesce_zero, total
from lapsewatch.functions.rows import record, explode_records
from lapsewatch.session import run_concurrently
from lapsewatch.sources.schemas import DOUBLE, LONG, TEXT, schema
from lapsewatch.sources.tables import create_small_df
from lapsewatch.sources.workspace import checkpoint_to_shared_folder
from lapsewatch.study import LABEL, MODEL_INPUTS


def prepare_model_inputs(features_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `extra_cols`, the patient ID, the inputs and the label. Fill null or NaN inputs with 0."""
    selected_df = features_df.select(*extra_cols, "patient_id", *MODEL_INPUTS, LABEL)
    return selected_df.fillna(0, subset=list(MODEL_INPUTS))


def missing_count_aggregates() -> list[Column]:
    """Return aggregates that count each input's nulls and NaNs, aliased to the input's name."""
    return [
        F.count_if(F.isnull(name) | F.isnan(name)).alias(name) for name in MODEL_INPUTS
    ]


def missing_inputs(features_df: DataFrame) -> DataFrame:
    """Return the count and share of missing values per input, followed by a 'total' row."""
    n_rows = F.col("rows")

    def build_record(name: str, n_missing: Column, n_values: Column) -> dict:
        share = F.try_divide(n_missing, n_values)
        return {"feature": name, "n_missing": n_missing, "missing_share": share}

    records = [build_record(name, F.col(name), n_rows) for name in MODEL_INPUTS]
    records.append(
        build_record(
            "total", total(map(F.col, MODEL_INPUTS)), n_rows * len(MODEL_INPUTS)
        )
    )
    return features_df.agg(
        F.count("*").alias("rows"), *missing_count_aggregates()
    ).select(explode_records(records))


def compute_class_balance(labelled_df: DataFrame) -> DataFrame:
    """Return each observed label's patient count, share and balanced class weight.

    Every row also includes the overall adherence rate.
    """
    class_counts = [F.col("label_0"), F.col("label_1")]
    n_patients = total(class_counts)
    n_classes = total((count > 0).cast("int") for count in class_counts)
    records = (
        {
            LABEL: label,
            "n_patients": count,
            "share": F.try_divide(count, n_patients),
            "class_weight": F.try_divide(n_patients, n_classes * count),
            "adherence_rate": F.try_divide(class_counts[0], n_patients),
        }
        for label, count in enumerate(class_counts)
    )
    aggregates = (
        F.count_if(F.col(LABEL) == label).alias(f"label_{label}") for label in (0, 1)
    )
    return (
        labelled_df.agg(*aggregates)
        .select(explode_records(records))
        .filter(F.col("n_patients") > 0)
    )


def fit_scaling(features_df: DataFrame) -> DataFrame:
    """Return each input's mean (`center`) and population standard deviation (`spread`).

    Constant inputs get a `spread` of 1.
    """

    def scaling_stats(name: str) -> Column:
        has_variance = F.min(name) < F.max(name)
        center = F.when(has_variance, F.avg(name)).otherwise(coalesce_zero(F.min(name)))
        spread = F.when(has_variance, F.stddev_pop(name)).otherwise(1.0)
        return record({"feature": name, "center": center, "spread": spread})

    return features_df.agg(
        F.array(*map(scaling_stats, MODEL_INPUTS)).alias("lines")
    ).select(F.inline("lines"))


def apply_scaling(df: DataFrame, scaling_df: DataFrame) -> DataFrame:
    """Standardise the inputs in `df` using the twelve rows returned by `fit_scaling`."""
    return df.withColumns(
        {
            name: (F.col(name) - center) / spread
            for name, center, spread in scaling_df.collect()
        }
    )


def audit_leakage(same_window_df: DataFrame, forecast_df: DataFrame) -> DataFrame:
    """Compare each input's univariate ROC AUC with and without access to the label window.

    `leaked_lift` is how much further the AUC is from 0.5 when the features overlap that window.
    """

    def compute_aucs(features_df: DataFrame, auc_col: str) -> DataFrame:
        unpivoted_inputs = explode_records(
            {"model_name": column, "score": F.col(column).cast("float")}
            for column in MODEL_INPUTS
        )
        counts_df = compute_threshold_counts(
            features_df.select(unpivoted_inputs, F.col(LABEL).alias("outcome"))
        )
        return (
            compute_headline_metrics(counts_df)
            .select("model_name", "roc_auc")
            .toDF("feature", auc_col)
        )

    same_window_auc_df, forecast_auc_df = run_concurrently(
        forecast_df.sparkSession,
        partial(compute_aucs, same_window_df, "auc_same_window"),
        partial(compute_aucs, forecast_df, "auc_forecast"),
    )
    lift = F.abs(F.col("auc_same_window") - 0.5) - F.abs(F.col("auc_forecast") - 0.5)
    return same_window_auc_df.join(forecast_auc_df, "feature").withColumn(
        "leaked_lift", F.round(lift, 4)
    )


def compute_correlations(features_df: DataFrame) -> DataFrame:
    """Return pairwise Pearson correlations of the inputs and label, null if either is constant."""
    columns = sorted([*MODEL_INPUTS, LABEL])
    values_df = checkpoint_to_shared_folder(features_df.select(*columns))
    n_rows, *has_variance = values_df.agg(
        F.count("*"), *(F.min(name) < F.max(name) for name in columns)
    ).first()
    vectors_df = values_df.select(array_to_vector(F.array(*columns)).alias("values"))
    matrix = (
        Correlation.corr(vectors_df, "values").first()[0] if any(has_variance) else None
    )

    def get_correlation(i: int, j: int) -> float | None:
        if not (has_variance[i] and has_variance[j]) or math.isnan(matrix[i, j]):
            return None
        return max(-1.0, min(float(matrix[i, j]), 1.0))

    pairs = combinations(range(len(columns)), 2)
    return create_small_df(
        features_df.sparkSession,
        [(columns[i], columns[j], get_correlation(i, j), n_rows) for i, j in pairs],
        schema(feature_a=TEXT, feature_b=TEXT, correlation=DOUBLE, n_patients=LONG),
    )
