"""Incremental updates to the stored fills, cohort and features from change logs.

A change table may hold the full log or only a new batch (a delivery), in any order. Changes are
first compacted into a change store, which keeps the latest change per key, including deletes. Each
target table is then synced by upserting only the changed keys, and is reinitialised if its input
table has changed. An interrupted run leaves the previous version intact, a rerun completes the
update, and a run with nothing to apply creates no new version.
"""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.operators.changes import (
    PATIENT_UPDATES,
    REFILL_CHANGES,
    ChangeLogSpec,
    compute_feature_changes,
    build_deduplicated_features,
    find_flipped_labels,
    is_valid_operation,
    find_affected_patients,
)
from lapsewatch.operators.validation import deduplicate_fills
from lapsewatch.session import cached, run_concurrently
from lapsewatch.sources.files import child, fingerprint, write_json
from lapsewatch.sources.keyed_table import DELETED, KeyedTable
from lapsewatch.sources.tables import (
    append_new,
    read_table,
    read_tables,
    resolve_table_path,
)
from lapsewatch.sources.workspace import resolve_output_folder
from lapsewatch.study import STUDY_END

log = logging.getLogger(__name__)

_NO_DELIVERY_ID = -1


class _ChangeStore:
    """Compacted change log holding the latest change per key and the delivery it arrived in."""

    def __init__(
        self, spark: SparkSession, input_dir: str, folder: str, layout: ChangeLogSpec
    ) -> None:
        """Upsert the changes from `input_dir` that are newer than those already stored."""
        self._table = table = KeyedTable(
            spark, child(folder, "ledgers", layout.table), layout.key
        )
        latest_changes_df = layout.winners(read_table(spark, input_dir, layout.table))
        latest_changes_df = latest_changes_df.withColumnRenamed(DELETED, "is_delete")
        if not table.exists():
            table.create(latest_changes_df.withColumn("delivery", F.lit(0)))
        else:
            with cached(
                layout.newer(latest_changes_df, table.read())
            ) as new_changes_df:
                if new_changes_df.count():
                    table.upsert(
                        new_changes_df.withColumn(
                            "delivery", F.lit(table.version() + 1)
                        )
                    )
        self.delivery = table.version()

    def winners(
        self, after: int = _NO_DELIVERY_ID, until: int | None = None
    ) -> DataFrame:
        """Return the latest change per key as of delivery `until`, if it arrived after `after`."""
        snapshot_df = self._table.read(
            before=(self.delivery if until is None else until) + 1
        )
        return snapshot_df.filter(F.col("delivery") > after).withColumnRenamed(
            "is_delete", DELETED
        )


def _get_table_fingerprints(spark: SparkSession, input_dir: str, *names: str) -> list:
    return [
        fingerprint(spark, resolve_table_path(spark, input_dir, name)) for name in names
    ]


def _merge(
    spark: SparkSession,
    input_dir: str,
    folder: str,
    base: str,
    rows: DataFrame,
    layout: ChangeLogSpec,
) -> DataFrame:
    """Merge pending changes into the stored copy of table `base`, keeping each row's change ID."""
    table_name = f"current_{base}"
    input_fingerprints = _get_table_fingerprints(spark, input_dir, base)
    table = KeyedTable(spark, child(folder, table_name), layout.key)

    def initialize_if_stale() -> None:
        if table.origin().get("inputs") != input_fingerprints:
            initial_df = rows.withColumn(layout.id_column, F.lit(None).cast("long"))
            table.replace(
                initial_df,
                origin={"inputs": input_fingerprints, "delivery": _NO_DELIVERY_ID},
            )

    invalid_df = read_table(spark, input_dir, layout.table).filter(
        ~is_valid_operation()
    )
    change_store, *_ = run_concurrently(
        spark,
        partial(_ChangeStore, spark, input_dir, folder, layout),
        initialize_if_stale,
        partial(
            append_new,
            invalid_df,
            child(folder, "quarantine", table_name),
            [layout.id_column],
        ),
    )
    if (applied_id := table.origin()["delivery"]) < change_store.delivery:
        pending_df = change_store.winners(after=applied_id)
        merge_stats = layout.effects(table.read(), pending_df)
        write_json(
            spark, child(folder, "reports", f"{table_name}_merge.json"), merge_stats
        )
        table.upsert(
            pending_df,
            origin={"inputs": input_fingerprints, "delivery": change_store.delivery},
        )
        log.info("Merged changes into %s: %s", table_name, merge_stats)
    return table.read()


def merge_refill_changes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge late-arriving fills, corrections and reversals into the stored refills table."""
    folder = resolve_output_folder(spark, output_dir, "merge_refill_changes")
    fills_df = deduplicate_fills(read_table(spark, input_dir, "refills"))
    return _merge(spark, input_dir, folder, "refills", fills_df, REFILL_CHANGES).drop(
        "change_id"
    )


def upsert_patients(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply patient inserts, updates and deletes to the stored cohort."""
    folder = resolve_output_folder(spark, output_dir, "upsert_patients")
    patients_df = read_table(spark, input_dir, "patients")
    merged_df = _merge(
        spark, input_dir, folder, "patients", patients_df, PATIENT_UPDATES
    )
    return merged_df.withColumnRenamed("update_id", "last_update_id")


def refresh_feature_table(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date = STUDY_END,
) -> DataFrame:
    """Refresh the stored features incrementally, recomputing only the affected patients."""
    folder = resolve_output_folder(spark, output_dir, "refresh_feature_table")
    patients_df, fills_df = read_tables(spark, input_dir, "patients", "refills")
    input_fingerprints = _get_table_fingerprints(
        spark, input_dir, "patients", "refills"
    )
    table = KeyedTable(
        spark, child(folder, "current_features", str(as_of)), "patient_id"
    )
    initial_ids = [_NO_DELIVERY_ID] * 2

    def initialize_if_stale() -> None:
        if table.origin().get("inputs") != input_fingerprints:
            initial_df = build_deduplicated_features(patients_df, fills_df, as_of)
            origin = {"inputs": input_fingerprints, "deliveries": initial_ids}
            table.replace(
                initial_df.withColumn("refreshed", F.lit(False)), origin=origin
            )

    refill_changes, patient_updates, _ = run_concurrently(
        spark,
        partial(_ChangeStore, spark, input_dir, folder, REFILL_CHANGES),
        partial(_ChangeStore, spark, input_dir, folder, PATIENT_UPDATES),
        initialize_if_stale,
    )
    applied_ids = table.origin()["deliveries"]
    latest_ids = [refill_changes.delivery, patient_updates.delivery]
    if applied_ids != latest_ids:
        affected_df = None
        if applied_ids != initial_ids:
            # A new change can also remove a fill from the patient an earlier change assigned it to.
            prior_fills_df = fills_df.unionByName(
                refill_changes.winners(until=applied_ids[0])[fills_df.columns]
            )
            affected_df = find_affected_patients(
                prior_fills_df,
                refill_changes.winners(applied_ids[0]),
                patient_updates.winners(applied_ids[1]),
            )
        feature_changes_df = compute_feature_changes(
            patients_df,
            fills_df,
            refill_changes.winners(),
            patient_updates.winners(),
            as_of,
            affected_df,
        )
        table.upsert(
            feature_changes_df,
            origin={"inputs": input_fingerprints, "deliveries": latest_ids},
        )
    return table.read()


def restated_labels(
    spark: SparkSession, input_dir: str, as_of: date = STUDY_END
) -> DataFrame:
    """List the patients whose label flips after late-arriving fills, corrections and reversals."""
    input_dfs = read_tables(spark, input_dir, "patients", "refills", "refill_changes")
    return find_flipped_labels(*input_dfs, as_of)
