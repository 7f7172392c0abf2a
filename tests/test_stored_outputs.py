"""Tests for the side outputs and rerun behavior of batch jobs."""

import json
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from lapsewatch.models.inputs import apply_scaling, prepare_model_inputs
from lapsewatch.plans import (
    features,
    features_sql,
    intake,
    intake_sql,
    monitoring,
    quality,
    quality_sql,
    upkeep,
    upkeep_sql,
)
from lapsewatch.sources import keyed_table
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.tables import read_table, register_tables
from tests.helpers import (
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    to_tuples,
    write_inputs,
)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (intake.load_raw_tables, intake_sql.RAW_TABLE_PROFILE),
        (intake.ingest_refill_csv, intake_sql.PARSED_REFILL_LINES),
        (intake.claims_to_refills, intake_sql.REFILLS_FROM_CLAIMS),
        (upkeep.merge_refill_changes, upkeep_sql.MERGED_REFILLS),
        (upkeep.upsert_patients, upkeep_sql.UPDATED_PATIENTS),
        (upkeep.refresh_feature_table, upkeep_sql.REFRESHED_FEATURES),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rerun_in_same_folder_is_idempotent(spark, odd_dir, tmp_path, job, sql):
    job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), odd_dir, sql)


def test_loaded_raw_tables_match_source_and_are_queryable_by_name(spark, odd_dir):
    intake.load_raw_tables(spark, odd_dir)
    for name in intake.RAW_TABLES:
        assert_matches_sql(spark.sql(f"SELECT * FROM {name}"), odd_dir, f"FROM {name}")


def test_incremental_ingest_appends_lines_and_quarantines_raw_text(
    spark, tmp_path, stored
):
    # Synthetic lines; the second is deliberately truncated.
    lines = [(1, "a.csv", "RF1,,P1,,2023-01-01,30,,,"), (2, "a.csv", "RF2,RX")]
    first_input_dir = write_inputs(tmp_path / "one", refill_lines=lines)
    intake.ingest_refill_csv(spark, first_input_dir, str(tmp_path))
    second_input_dir = write_inputs(
        tmp_path / "two", refill_lines=[lines[1], (3, "b.csv", lines[0][2])]
    )
    result_df = intake.ingest_refill_csv(spark, second_input_dir, str(tmp_path))
    assert_rows(
        result_df.select("line_id", "status"), [(1, "ok"), (2, "bad_shape"), (3, "ok")]
    )
    assert to_tuples(stored("quarantine/refill_lines")) == [
        (2, "a.csv", "RF2,RX", "bad_shape")
    ]


def test_every_claim_is_converted_to_fill_or_quarantined(
    spark, odd_dir, tmp_path, stored
):
    refills_df = intake.claims_to_refills(spark, odd_dir, str(tmp_path))
    quarantined_df = stored("quarantine/claims")
    assert (
        refills_df.count() + quarantined_df.count()
        == read_table(spark, odd_dir, "claims").distinct().count()
    )
    assert {row.reason for row in quarantined_df.collect()} == {
        "unknown_rx",
        "bad_date",
        "bad_supply",
    }


def test_invalid_fills_are_quarantined_with_all_failed_checks(spark, tmp_path, stored):
    valid_fill = ("RF1", "RX1", "P1", "statin", date(2023, 1, 1), 30, 0, 0, 0)
    invalid_fill = ("RF2", "RX1", "P2", "statin", None, 31, 0, 0, 0)
    input_dir = write_inputs(
        tmp_path / "in",
        patients=[("P1", 1, 1, 1)],
        prescriptions=[("RX1", "P1", "statin", date(2023, 1, 1), 30)],
        refills=[valid_fill, invalid_fill, invalid_fill],
    )
    quality.refill_validation_report(spark, input_dir, str(tmp_path))
    failed_checks = "missing_date unknown_patient patient_mismatch unusual_supply repeated_row".split()
    assert to_tuples(stored("quarantine/failed_checks")) == [
        (*invalid_fill, 2, failed_checks)
    ]


def test_clean_refills_accounts_for_every_fill_and_reprocesses_one_month(
    spark, odd_dir, tmp_path, stored
):
    quality.clean_refills(spark, odd_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    clean_df = quality.clean_refills(
        spark, odd_dir, str(tmp_path), months=[date(2023, 10, 15)]
    )

    changed_files = mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    changed_partitions = {
        path.parent.name for path, _ in changed_files if path.suffix == ".parquet"
    }
    assert changed_partitions == {"fill_month=2023-10-01"}
    assert_matches_sql(clean_df, odd_dir, quality_sql.CLEAN_REFILLS)
    ids_df = clean_df.select("refill_id").union(
        stored("quarantine/dropped_refills").select("refill_id")
    )
    assert_matches_sql(ids_df, odd_dir, "SELECT DISTINCT refill_id FROM refills")


def test_interrupted_merge_leaves_table_intact_and_rerun_completes(
    spark, odd_dir, tmp_path, stored, monkeypatch
):
    original_write_json = keyed_table.write_json

    def interrupt_before_second_commit(session, path, marker):
        if len(marker["layers"]) > 1:
            raise KeyboardInterrupt
        original_write_json(session, path, marker)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(keyed_table, "write_json", interrupt_before_second_commit)
        upkeep.merge_refill_changes(spark, odd_dir, str(tmp_path))
    pre_merge_df = KeyedTable(
        spark, str(tmp_path / "current_refills"), "refill_id"
    ).read()
    assert_matches_sql(
        pre_merge_df.drop("change_id"), odd_dir, "SELECT DISTINCT * FROM refills"
    )

    merged_df = upkeep.merge_refill_changes(spark, odd_dir, str(tmp_path))
    assert_matches_sql(merged_df, odd_dir, upkeep_sql.MERGED_REFILLS)
    old_ids, new_ids = (
        {row[0] for row in to_tuples(df)} for df in (pre_merge_df, merged_df)
    )
    report = json.loads(
        (tmp_path / "reports" / "current_refills_merge.json").read_text()
    )
    assert (report["inserted"], report["deleted"]) == (
        len(new_ids - old_ids),
        len(old_ids - new_ids),
    )
    assert report["updated"] > 0
    quarantined_types = {
        row.change_type for row in stored("quarantine/current_refills").collect()
    }
    assert quarantined_types == {"UPSERT", "pending", "", None}


def test_refresh_writes_only_affected_patients(spark, tiny_dir, tmp_path, stored):
    features_df = upkeep.refresh_feature_table(spark, tiny_dir, str(tmp_path))
    written_df = stored("current_features/2023-12-31/v0000000001").filter(
        "NOT _deleted"
    )
    assert_rows(
        written_df.select("patient_id"),
        to_tuples(features_df.filter("refreshed").select("patient_id")),
    )
    assert written_df.count() < features_df.count()


def test_later_refresh_removes_reassigned_fill_from_previous_patient(spark, tmp_path):
    def make_fill(patient_id: str) -> tuple:
        return "RF1", "RX1", patient_id, "statin", date(2023, 12, 1), 30, 0, 0, 0

    initial_changes = [(1, datetime(2024, 1, 1), "upsert", *make_fill("B"))]
    tables = {
        "patients": [(patient_id, 1, 1, 1) for patient_id in "ABC"],
        "refills": [make_fill("A")],
    }
    for change_log in (
        initial_changes,
        [*initial_changes, (2, datetime(2024, 1, 2), "upsert", *make_fill("C"))],
    ):
        input_dir = write_inputs(
            tmp_path / f"in{len(change_log)}", refill_changes=change_log, **tables
        )
        features_df = upkeep.refresh_feature_table(spark, input_dir, str(tmp_path))
    result_df = features_df.select("patient_id", "num_fills", "refreshed")
    assert_rows(result_df, [("A", 0, True), ("B", 0, False), ("C", 1, True)])


def test_rerunning_one_as_of_date_overwrites_only_its_partition(
    spark, odd_dir, tmp_path
):
    features.training_snapshots(spark, odd_dir, str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    snapshots_df = features.training_snapshots(
        spark, odd_dir, str(tmp_path), [date(2023, 4, 5)]
    )
    changed_files = mtimes_before.items() ^ get_file_mtimes(tmp_path).items()
    assert {
        path.parent.name for path, _ in changed_files if path.suffix == ".parquet"
    } == {"as_of=2023-04-05"}
    assert_matches_sql(snapshots_df, odd_dir, features_sql.TRAINING_SNAPSHOTS)


def test_warehouse_view_defaults_to_current_date(spark, tmp_path):
    today = spark.range(1).select(F.current_date()).first()[0]
    input_dir = write_inputs(
        tmp_path,
        patients=[("now", 1, 1, 1), ("then", 1, 1, 1)],
        refills=[
            ("RF1", "RX1", "now", "statin", today, 90, 0, 0, 0),
            ("RF2", "RX2", "then", "statin", date(2023, 12, 1), 90, 0, 0, 0),
        ],
    )
    register_tables(spark, input_dir, "patients", "refills")
    features.publish_warehouse_features(spark)
    result_df = spark.sql("SELECT patient_id, prior_pdc FROM warehouse_features")
    assert_rows(result_df, [("now", 0.5), ("then", 0.0)])


def test_stored_scaling_reproduces_standardized_features(
    spark, tiny_dir, tmp_path, stored
):
    in_sample = F.col("patient_id").endswith("7")
    scaled_df = features.standardized_features(spark, tiny_dir, str(tmp_path)).filter(
        in_sample
    )
    unscaled_df = prepare_model_inputs(
        features.cohort_features(spark, tiny_dir)
    ).filter(in_sample)
    assert_rows(apply_scaling(unscaled_df, stored("scaling")), to_tuples(scaled_df))


def test_logged_metrics_are_written_as_single_json_object(spark, odd_dir, tmp_path):
    rows = monitoring.metrics_summary(spark, odd_dir, str(tmp_path)).collect()
    report = json.loads((tmp_path / "reports" / "logged_metrics.json").read_text())
    assert [{"model_name": name, **metrics} for name, metrics in report.items()] == [
        row.asDict() for row in sorted(rows)
    ]
    assert report["one outcome"]["roc_auc"] is None
