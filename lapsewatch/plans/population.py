"""Cohort-level reports: subgroups, trajectories, projections and label sensitivity."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.models.trajectories import (
    cluster_trajectories,
    compute_monthly_coverage,
)
from lapsewatch.operators import population
from lapsewatch.sources.files import child
from lapsewatch.sources.tables import read_tables, write_table
from lapsewatch.sources.workspace import resolve_output_folder
from lapsewatch.study import SEED, STUDY_END


def _read_patients_and_refills(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return read_tables(spark, input_dir, "patients", "refills")


def adherence_by_subgroup(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Report adherence by age band, chronic status and gender proxy, including all subtotals."""
    return population.compute_subgroup_adherence(
        *_read_patients_and_refills(spark, input_dir), as_of
    )


def rolling_pdc(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Compute each patient's 90-day proportion of days covered (PDC) at the last 12 month ends."""
    return population.compute_monthly_adherence(
        *_read_patients_and_refills(spark, input_dir), as_of
    )


def label_sensitivity(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Measure the non-adherence rate's sensitivity to window length and the 80% PDC threshold."""
    return population.compute_definition_sensitivity(
        *_read_patients_and_refills(spark, input_dir), as_of
    )


def adherence_projection(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """Project the cohort's adherence state distribution two years ahead from past transitions."""
    return population.project_adherence_states(
        *_read_patients_and_refills(spark, input_dir), as_of
    )


def trajectory_clusters(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
    seed: int = SEED,
) -> DataFrame:
    """Cluster patients by one-year coverage trajectory and write each cluster's mean and size."""
    folder = resolve_output_folder(spark, output_dir, "trajectory_clusters")
    trajectories = compute_monthly_coverage(
        *_read_patients_and_refills(spark, input_dir), as_of
    )
    assignments, clusters = cluster_trajectories(trajectories, seed=seed)
    write_table(clusters, child(folder, "trajectory_groups"))
    return assignments
