"""Change data capture (CDC): resolve and apply change logs, and recompute affected patients."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.operators.adherence import adherence_label
from lapsewatch.operators.coverage import (
    build_coverage_masks,
    filter_fills_overlapping,
    window_before,
)
from lapsewatch.operators.features import feature_table
from lapsewatch.operators.joins import can_broadcast, broadcast_or_salted_join
from lapsewatch.operators.skew import (
    Skew,
    build_hot_key_condition,
    spread,
    deduplicate_rows,
)
from lapsewatch.sources.keyed_table import DELETED
from lapsewatch.sources.schemas import PATIENTS, REFILLS
from lapsewatch.sources.workspace import checkpoint_to_shared_folder
from lapsewatch.study import STANDARD_WINDOWS, Windows


def is_valid_operation() -> Column:
    """Check whether `change_type` is exactly 'upsert' or 'delete'. The result is never null."""
    return (
        F.col("change_type").isin("upsert", "delete") & F.col("change_type").isNotNull()
    )


@dataclass(frozen=True)
class ChangeLogSpec:
    """Schema of a full-row change log: table name, change ID column and row columns (key first)."""

    table: str
    id_column: str
    columns: tuple[str, ...]

    @property
    def key(self) -> str:
        """The key column that identifies the changed row."""
        return self.columns[0]

    def winners(self, changes: DataFrame) -> DataFrame:
        """Return the latest change per key, breaking ties by highest ID, with a `DELETED` flag.

        Using an aggregate instead of a window allows partial aggregation before the shuffle and
        works on streaming DataFrames.
        """
        is_deleted = (F.col("change_type") == "delete").alias(DELETED)
        sortable_change = F.struct(
            "changed_at", self.id_column, is_deleted, *self.columns[1:]
        )
        return (
            changes.filter(is_valid_operation())
            .groupBy(self.key)
            .agg(F.max(sortable_change).alias("winner"))
            .select(self.key, "winner.*")
            .select(*self.columns, "changed_at", self.id_column, DELETED)
        )

    def newer(
        self, latest_changes: DataFrame, previous_changes: DataFrame
    ) -> DataFrame:
        """Keep changes that are newer than the previous change for their key, or have a new key."""
        version = F.struct("changed_at", self.id_column)
        joined = latest_changes.join(
            previous_changes.select(self.key, version.alias("to_beat")),
            self.key,
            "left",
        )
        return joined.filter(F.coalesce(version > F.col("to_beat"), F.lit(True))).drop(
            "to_beat"
        )

    def applied(
        self, target: DataFrame, latest_changes: DataFrame, broadcast_keys: bool = False
    ) -> DataFrame:
        """Apply upserts and deletes to `target`, preserving its columns and unchanged duplicates.

        Set `broadcast_keys` when the changed keys are known to be small enough to broadcast.
        """
        unchanged = target.join(
            F.broadcast(latest_changes) if broadcast_keys else latest_changes,
            self.key,
            "left_anti",
        )
        return unchanged.unionByName(
            latest_changes.filter(~F.col(DELETED)).select(*target.columns)
        )

    def effects(self, target: DataFrame, latest_changes: DataFrame) -> dict[str, int]:
        """Count the rows that `latest_changes` would insert, update and delete in `target`."""
        existing_keys = target.select(self.key, F.lit(True).alias("present"))
        is_matched = F.col("present").isNotNull()
        is_deleted = F.col(DELETED)
        counts = latest_changes.join(existing_keys, self.key, "left").agg(
            F.count_if(~is_matched & ~is_deleted).alias("inserted"),
            F.count_if(is_matched & ~is_deleted).alias("updated"),
            F.count_if(is_matched & is_deleted).alias("deleted"),
        )
        return counts.first().asDict()


REFILL_CHANGES = ChangeLogSpec("refill_changes", "change_id", tuple(REFILLS.names))
PATIENT_UPDATES = ChangeLogSpec("patient_updates", "update_id", tuple(PATIENTS.names))


def find_affected_patients(
    fills: DataFrame, latest_fill_changes: DataFrame, latest_patient_updates: DataFrame
) -> DataFrame:
    """Find patients with a patient update, a change to an existing fill, or an upserted fill."""
    fill_owners = fills.select("refill_id", "patient_id")
    old_owners = broadcast_or_salted_join(
        fill_owners, latest_fill_changes.select("refill_id"), ["refill_id"], "left_semi"
    )
    new_owners = latest_fill_changes.filter(~F.col(DELETED))
    updated, old_owners, new_owners = (
        df.select("patient_id")
        for df in (latest_patient_updates, old_owners, new_owners)
    )
    return updated.union(old_owners).union(new_owners).distinct()


def build_deduplicated_features(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
    skew_of: DataFrame | None = None,
) -> DataFrame:
    """Build the `feature_table` for `patients` from deduplicated fills.

    Deduplication and all aggregates share one shuffle by patient. Fills of hot keys (house
    accounts) are partitioned by refill ID instead. If `fills` is expensive to compute, pass its
    stored source table as `skew_of` to measure skew on that.
    """
    skew = Skew.of(fills if skew_of is None else skew_of, ["patient_id"], ["refill_id"])
    is_hot = build_hot_key_condition(skew, "patient_id")
    fills = fills.select(*REFILLS.names)

    def build_partitioned_by_patient(
        cohort: DataFrame, raw_fills: DataFrame
    ) -> DataFrame:
        deduplicated = spread(raw_fills, skew.n_rows, "patient_id").distinct()
        return feature_table(
            cohort, deduplicated.join(cohort, "patient_id", "left_semi"), as_of, windows
        )

    if is_hot is None:
        return build_partitioned_by_patient(patients, fills)
    hot_patients = patients.filter(is_hot)
    hot_fills = fills.filter(is_hot).join(
        F.broadcast(hot_patients), "patient_id", "left_semi"
    )
    hot_features = feature_table(
        hot_patients, deduplicate_rows(hot_fills, "refill_id", skew), as_of, windows
    )
    return build_partitioned_by_patient(
        patients.filter(~is_hot), fills.filter(~is_hot)
    ).unionByName(hot_features)


def compute_feature_changes(
    patients: DataFrame,
    fills: DataFrame,
    latest_fill_changes: DataFrame,
    latest_patient_updates: DataFrame,
    as_of: date,
    patients_to_recompute: DataFrame | None = None,
) -> DataFrame:
    """Compute the feature table upserts and deletes for stored fill changes and patient updates.

    Patients from `find_affected_patients` are flagged as `refreshed`, and only their fills are
    aggregated. If the table already reflects some of the changes, pass the distinct
    `patients_to_recompute` to recompute those instead.
    """
    affected = find_affected_patients(
        fills, latest_fill_changes, latest_patient_updates
    )
    affected = affected.withColumn("refreshed", F.lit(True))
    if patients_to_recompute is not None:
        affected = patients_to_recompute.join(affected, "patient_id", "left").fillna(
            False
        )
    affected = checkpoint_to_shared_folder(affected)

    candidate_fills = fills
    if can_broadcast(affected):
        candidate_fills = fills.join(F.broadcast(affected), "patient_id", "left_semi")
    broadcast_keys = can_broadcast(latest_fill_changes.select("refill_id"))
    cohort = PATIENT_UPDATES.applied(patients, latest_patient_updates)
    recomputed = build_deduplicated_features(
        checkpoint_to_shared_folder(cohort.join(affected, "patient_id", "left_semi")),
        REFILL_CHANGES.applied(candidate_fills, latest_fill_changes, broadcast_keys),
        as_of,
        skew_of=candidate_fills.unionByName(latest_fill_changes[fills.columns]),
    )
    upserts = recomputed.join(affected, "patient_id").withColumn(DELETED, F.lit(False))
    deletes = latest_patient_updates.filter(DELETED).join(
        affected, "patient_id", "left_semi"
    )
    return upserts.unionByName(deletes["patient_id", DELETED], allowMissingColumns=True)


def find_flipped_labels(
    patients: DataFrame,
    fills: DataFrame,
    changes: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Find patients whose label flips after applying `changes`, with old and new days covered.

    Only fills that overlap the label window are merged with the changes.
    """
    window = window_before(as_of, windows.label_days)
    columns = ("refill_id", "patient_id", "fill_date", "days_supply")
    old_fills = filter_fills_overlapping(fills, window).select(*columns)
    new_fills = REFILL_CHANGES.applied(
        old_fills.distinct(), REFILL_CHANGES.winners(changes)
    )

    def count_covered_days(df: DataFrame, output_col: str) -> DataFrame:
        return build_coverage_masks(df, window).select(
            "patient_id", window.count().alias(output_col)
        )

    return (
        patients.select("patient_id")
        .join(count_covered_days(old_fills, "old_days_covered"), "patient_id", "left")
        .join(count_covered_days(new_fills, "new_days_covered"), "patient_id", "left")
        .fillna(0)
        .withColumn("old_label", adherence_label(F.col("old_days_covered"), windows))
        .withColumn("new_label", adherence_label(F.col("new_days_covered"), windows))
        .filter(F.col("old_label") != F.col("new_label"))
    )
