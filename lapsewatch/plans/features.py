"""Jobs that build the feature tables and audit the model inputs."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.evaluation import drift
from lapsewatch.functions.days import subtract_days
from lapsewatch.models import inputs
from lapsewatch.operators import features
from lapsewatch.operators.adherence import compute_clipped_label
from lapsewatch.sources.buckets import PatientBuckets
from lapsewatch.sources.files import child
from lapsewatch.sources.tables import (
    read_tables,
    register_tables,
    overwrite_partitions,
    write_table,
)
from lapsewatch.sources.workspace import (
    checkpoint_to_shared_folder,
    resolve_output_folder,
)
from lapsewatch.study import STANDARD_WINDOWS, STUDY_END, Windows

WAREHOUSE_VIEW = "warehouse_features"


def cohort_features(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Compute the main feature table without storing it."""
    return features.feature_table(
        *read_tables(spark, input_dir, "patients", "refills"), as_of
    )


def bucketed_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    windows: Windows = STANDARD_WINDOWS,
    buckets: int | None = None,
) -> DataFrame:
    """Compute the main feature table from bucketed tables to avoid shuffling fills in later runs.

    The first run writes patients and fills to `patient_buckets`. Runs with other anchor dates or
    windows reuse them as long as the input files are unchanged.
    """
    folder = resolve_output_folder(spark, output_dir, "bucketed_feature_table")
    bucketed_tables = PatientBuckets(spark, child(folder, "patient_buckets"))
    bucketed_tables.refresh(input_dir, buckets)
    return bucketed_tables.per_patient(
        partial(features.feature_table, as_of=as_of, windows=windows)
    )


def publish_warehouse_features(
    spark: SparkSession,
    run_date: date | None = None,
    patients: str = "patients",
    refills: str = "refills",
    view: str = WAREHOUSE_VIEW,
) -> DataFrame:
    """Build warehouse features from two catalog tables as a temp view, by default as of today."""
    as_of = run_date or spark.range(1).select(F.current_date()).first()[0]
    features_df = features.build_warehouse_features(
        spark.table(patients), spark.table(refills), as_of
    )
    features_df.createOrReplaceTempView(view)
    return spark.table(view)


def warehouse_feature_table(
    spark: SparkSession, input_dir: str, as_of: date | None = None
) -> DataFrame:
    """Expose the warehouse features to SQL as `warehouse_features`, by default as of today."""
    register_tables(spark, input_dir, "patients", "refills")
    return publish_warehouse_features(spark, as_of)


def closing_warehouse_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Register the warehouse features view as of the last day of the observation period."""
    return warehouse_feature_table(spark, input_dir, STUDY_END)


def get_snapshot_anchors(
    as_of: date, count: int = 4, label_days: int = STANDARD_WINDOWS.label_days
) -> list[date]:
    """Return the start dates of the last `count` label windows before `as_of`, oldest first."""
    return [subtract_days(as_of, offset * label_days) for offset in range(count, 0, -1)]


def leak_free_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
) -> DataFrame:
    """Write a forecasting feature table whose inputs use only data before the label window."""
    folder = resolve_output_folder(spark, output_dir, "leak_free_features")
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    features_df = features.build_forecast_features(
        patients, fills, get_snapshot_anchors(as_of, 1)
    )
    return write_table(features_df.drop("as_of"), child(folder, "leak_free_features"))


def training_snapshots(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    anchors: Sequence[date] | None = None,
) -> DataFrame:
    """Write point-in-time inputs and next-90-day labels, overwriting only `anchors` partitions."""
    folder = resolve_output_folder(spark, output_dir, "training_snapshots")
    anchors = anchors or get_snapshot_anchors(STUDY_END)
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    snapshots = features.build_forecast_features(patients, fills, anchors)
    inputs_df = inputs.prepare_model_inputs(
        snapshots.filter(F.col("num_fills") > 0), "as_of"
    )
    return overwrite_partitions(
        inputs_df, child(folder, "training_snapshots"), "as_of", anchors
    )


def missing_value_audit(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Count the missing values of each model input before zero imputation."""
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    return inputs.missing_inputs(
        features.build_feature_availability(patients, fills, as_of)
    )


def class_balance(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Compute the label distribution, balanced class weights and adherence rate."""
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    return inputs.compute_class_balance(compute_clipped_label(patients, fills, as_of))


def standardized_features(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
) -> DataFrame:
    """Write each model input's mean and standard deviation, and return the standardized inputs."""
    folder = resolve_output_folder(spark, output_dir, "standardized_features")
    inputs_df = checkpoint_to_shared_folder(
        inputs.prepare_model_inputs(cohort_features(spark, input_dir, as_of))
    )
    scaling = write_table(inputs.fit_scaling(inputs_df), child(folder, "scaling"))
    return inputs.apply_scaling(inputs_df, scaling)


def feature_correlations(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Correlate the inputs with each other and the label to detect collinearity and leakage."""
    return inputs.compute_correlations(cohort_features(spark, input_dir, as_of))


def leakage_audit(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Measure how much of each input's predictive power is leakage from the label window."""
    patients, fills = read_tables(spark, input_dir, "patients", "refills")
    return inputs.audit_leakage(
        features.feature_table(patients, fills, as_of),
        features.build_forecast_features(
            patients, fills, get_snapshot_anchors(as_of, 1)
        ),
    )


def feature_drift(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
) -> DataFrame:
    """Measure each model input's drift relative to the earliest stored training snapshot."""
    snapshots = training_snapshots(
        spark, input_dir, output_dir, get_snapshot_anchors(as_of)
    )
    return drift.compute_feature_drift(snapshots)
