"""Patients and refills tables bucketed by patient ID, so that per-patient jobs avoid a shuffle."""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.skew import build_hot_key_condition, get_shuffle_partitions
from lapsewatch.session import run_concurrently
from lapsewatch.sources.files import (
    child,
    fingerprint,
    qualify_path,
    read_json,
    validate_overwrite_path,
    write_json,
)
from lapsewatch.sources.schemas import INPUT_TABLES
from lapsewatch.sources.tables import (
    read_output_table,
    read_table,
    resolve_table_path,
    write_table,
)

BUCKETED_TABLES = ("patients", "refills")


@dataclass(frozen=True)
class PatientBuckets:
    """The patients and refills catalog tables in `folder`, bucketed and sorted by patient ID.

    Each bucket is processed by a single task, so rows with a hot or null patient ID go to separate
    unbucketed tables to avoid skew. The layout metadata is stored alongside the data, so any
    session can register the tables in its own catalog without a metastore.
    """

    spark: SparkSession
    folder: str

    def refresh(self, input_dir: str, buckets: int | None = None) -> bool:
        """Rebuild the tables if they are missing or stale, and return whether they were rebuilt.

        `buckets` defaults to the previous bucket count, or to the number of shuffle partitions on
        the first run.
        """
        spark = self.spark
        previous_layout = self._layout()
        input_dfs = {
            name: read_table(spark, input_dir, name) for name in BUCKETED_TABLES
        }
        buckets = (
            buckets
            or previous_layout.get("buckets")
            or get_shuffle_partitions(input_dfs["refills"])
        )
        fingerprints = {
            name: fingerprint(spark, resolve_table_path(spark, input_dir, name))
            for name in BUCKETED_TABLES
        }
        if previous_layout == {
            "buckets": buckets,
            "sources": fingerprints,
            "written": self._written(),
        }:
            return False

        write_json(spark, child(self.folder, "layout.json"), {})
        is_hot_key = build_hot_key_condition(input_dfs["refills"], "patient_id")
        is_unbucketed = F.col("patient_id").isNull() | (
            F.lit(False) if is_hot_key is None else is_hot_key
        )

        def rebuild_table(name: str) -> None:
            write_table(
                input_dfs[name].filter(is_unbucketed), child(self.folder, "apart", name)
            )
            # Repartition to match the bucketing so that each bucket gets a single sorted file.
            writer = (
                input_dfs[name]
                .filter(~is_unbucketed)
                .repartition(buckets, "patient_id")
                .write
            )
            writer.bucketBy(buckets, "patient_id").sortBy("patient_id").saveAsTable(
                self._catalog_name(name, buckets),
                format="parquet",
                mode="overwrite",
                path=validate_overwrite_path(spark, self._location(name)),
            )

        run_concurrently(
            spark, *(partial(rebuild_table, name) for name in BUCKETED_TABLES)
        )
        layout = {
            "buckets": buckets,
            "sources": fingerprints,
            "written": self._written(),
        }
        write_json(spark, child(self.folder, "layout.json"), layout)
        return True

    def bucketed(self, name: str) -> DataFrame:
        """Read the bucketed table, registering it in the session catalog if needed."""
        buckets = self._layout().get("buckets")
        if buckets is None:
            raise FileNotFoundError(
                f"No bucketed tables have been finished in {self.folder}"
            )
        catalog_name = self._catalog_name(name, buckets)
        escaped_location = (
            self._location(name).replace("\\", "\\\\").replace("'", "\\'")
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {catalog_name} ({INPUT_TABLES[name].toDDL()}) USING parquet "
            f"CLUSTERED BY (patient_id) SORTED BY (patient_id) INTO {int(buckets)} BUCKETS "
            f"LOCATION '{escaped_location}'"
        )
        self.spark.catalog.refreshTable(catalog_name)
        return self.spark.table(catalog_name)

    def apart(self, name: str) -> DataFrame:
        """Read the unbucketed rows, which have a hot or null patient ID."""
        return read_output_table(
            self.spark, child(self.folder, "apart", name), INPUT_TABLES[name]
        )

    def per_patient(
        self, transform: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Union the results of `transform(patients, fills)` on the bucketed and unbucketed rows.

        `transform` must process each patient independently.
        """
        return transform(*map(self.bucketed, BUCKETED_TABLES)).unionByName(
            transform(*map(self.apart, BUCKETED_TABLES))
        )

    def _layout(self) -> dict:
        return read_json(self.spark, child(self.folder, "layout.json")) or {}

    def _written(self) -> list[str | None]:
        return [
            fingerprint(self.spark, child(self.folder, subdir))
            for subdir in ("bucketed", "apart")
        ]

    def _location(self, name: str) -> str:
        return qualify_path(self.spark, child(self.folder, "bucketed", name))

    def _catalog_name(self, name: str, buckets: int) -> str:
        return f"{name}_{buckets}_{hashlib.sha256(self._location(name).encode()).hexdigest()[:12]}"
