"""K-means clustering of patients by their monthly coverage trajectories."""

import math
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lapsewatch.functions.days import day_of, month_boundaries
from lapsewatch.functions.numbers import total
from lapsewatch.models.split import repartition_deterministically
from lapsewatch.operators.population import count_covered_days_by_period
from lapsewatch.session import run_concurrently
from lapsewatch.sources.schemas import DOUBLE, INT, LONG, schema
from lapsewatch.sources.tables import create_small_df
from lapsewatch.sources.workspace import checkpoint_to_shared_folder
from lapsewatch.study import SEED

MONTHS = 12

_CLUSTER_SUMMARY_SCHEMA = schema(
    group_no=INT, cluster=INT, n_patients=LONG, mean_trajectory=ArrayType(DOUBLE)
)

# K-means can converge to a poor local optimum, so keep the lowest-cost fit of several seeded restarts.
_KMEANS_RESTARTS = 4
_MIN_TASK_ROWS = 25_000


def compute_monthly_coverage(
    patients: DataFrame, fills: DataFrame, as_of: date
) -> DataFrame:
    """Return each patient's `trajectory`: proportion of days covered in each of the last 12 calendar months."""
    months = list(pairwise(map(day_of, month_boundaries(as_of, MONTHS))))
    monthly_pdc = (
        F.col("days")[i] / (stop - start) for i, (start, stop) in enumerate(months)
    )
    return count_covered_days_by_period(patients, fills, months).select(
        "patient_id", F.array(*monthly_pdc).alias("trajectory")
    )


def _with_cluster(trajectories: DataFrame, n_clusters: int, seed: int) -> DataFrame:
    n_rows = trajectories.count()
    if n_rows == 0:
        return trajectories.withColumn("cluster", F.lit(0))
    features = array_to_vector(F.col("trajectory")).alias("features")
    estimators = [
        KMeans(
            k=n_clusters,
            seed=seed + restart,
            initSteps=n_clusters,
            maxIter=300,
            predictionCol="cluster",
        )
        for restart in range(_KMEANS_RESTARTS)
    ]
    train_df = repartition_deterministically(
        trajectories, n_rows, _MIN_TASK_ROWS
    ).select(features)
    models = run_concurrently(
        train_df.sparkSession, *(partial(kmeans.fit, train_df) for kmeans in estimators)
    )
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost:.9e}")
    )
    return best_model.transform(trajectories.select("*", features)).drop("features")


def cluster_trajectories(
    trajectories: DataFrame, n_clusters: int = 4, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """Return k-means patient assignments and a cluster summary, numbered by ascending coverage."""
    clustered = _with_cluster(
        checkpoint_to_shared_folder(trajectories), n_clusters, seed
    )
    monthly_pdc = [F.col("trajectory")[month] for month in range(MONTHS)]
    centroids = clustered.groupBy("cluster").agg(
        F.count("*"), F.array(*map(F.avg, monthly_pdc)).alias("mean")
    )
    ranked = sorted(
        centroids.collect(), key=lambda row: (math.fsum(row["mean"]), row["mean"])
    )
    summary_rows = [(group_no, *row) for group_no, row in enumerate(ranked)]
    summary = create_small_df(
        clustered.sparkSession, summary_rows, _CLUSTER_SUMMARY_SCHEMA
    )

    def squared_deviation(month: int) -> Column:
        deviation = monthly_pdc[month] - F.col("mean_trajectory")[month]
        return deviation * deviation

    assignments = clustered.join(F.broadcast(summary), "cluster").select(
        "patient_id",
        (total(monthly_pdc) / MONTHS).alias("mean_pdc"),
        "group_no",
        F.sqrt(total(map(squared_deviation, range(MONTHS)))).alias("distance"),
    )
    return assignments, summary.drop("cluster")
