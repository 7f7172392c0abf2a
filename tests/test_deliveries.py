"""Incremental table updates across change batches, and fill history consolidation from three sources."""

import json
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from lapsewatch.plans import intake, upkeep, upkeep_sql
from lapsewatch.sources.tables import read_table
from tests.helpers import (
    to_arrow_table,
    assert_matches_sql,
    assert_rows,
    get_file_mtimes,
    write_inputs,
)
from tests.odd_rows import make_edge_case_tables

SQL_BY_JOB = {
    upkeep.merge_refill_changes: upkeep_sql.MERGED_REFILLS,
    upkeep.upsert_patients: upkeep_sql.UPDATED_PATIENTS,
    upkeep.refresh_feature_table: upkeep_sql.REFRESHED_FEATURES,
}


def write_delivery(folder: str, **tables: list[tuple]) -> None:
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), Path(folder, f"{name}.parquet"))


def make_fill(
    refill_id: str, patient_id: str = "P1", day: int = 1, supply: int = 30
) -> tuple:
    return refill_id, "RX1", patient_id, "statin", date(2023, 12, day), supply, 0, 0, 0


def make_change(day: int, change_type: str, row: tuple) -> tuple:
    return day, datetime(2024, 1, day), change_type, *row


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_out_of_order_batches_match_full_log_and_replay_is_idempotent(
    spark, odd_dir, tmp_path, job
):
    tables = make_edge_case_tables()
    output_dir = tmp_path / "out"
    input_dir = write_inputs(tmp_path / "in", **tables)
    change_logs = {name: tables[name] for name in ("refill_changes", "patient_updates")}
    for batch in range(3):
        write_delivery(
            input_dir, **{name: rows[batch::3] for name, rows in change_logs.items()}
        )
        result = job(spark, input_dir, str(output_dir))
    assert_matches_sql(result, odd_dir, SQL_BY_JOB[job])

    mtimes_before = get_file_mtimes(output_dir)
    write_delivery(input_dir, **change_logs)
    job(spark, input_dir, str(output_dir))
    changed_files = mtimes_before.items() ^ get_file_mtimes(output_dir).items()
    assert [path for path, _ in changed_files if "quarantine" not in path.parts] == []


def test_stale_upsert_does_not_undo_delete_and_new_base_rows_are_ingested(
    spark, tmp_path
):
    patients = [("P1", 1, 1, 1), ("P2", 1, 1, 1)]
    output_dir = str(tmp_path / "out")
    input_dir = write_inputs(
        tmp_path / "in", patients=patients, refills=[make_fill("A")]
    )

    def apply_and_assert(
        expected: list[tuple], n_fills: list[int], **tables: list[tuple]
    ) -> None:
        write_delivery(input_dir, **tables)
        assert_rows(upkeep.merge_refill_changes(spark, input_dir, output_dir), expected)
        features_df = upkeep.refresh_feature_table(spark, input_dir, output_dir)
        assert_rows(
            features_df["patient_id", "num_fills"],
            zip(["P1", "P2"], n_fills, strict=True),
        )

    apply_and_assert(
        [], [0, 0], refill_changes=[make_change(9, "delete", make_fill("A"))]
    )
    apply_and_assert(
        [], [0, 0], refill_changes=[make_change(1, "upsert", make_fill("A"))]
    )
    report = json.loads(
        Path(output_dir, "reports", "current_refills_merge.json").read_text()
    )
    assert report == {"inserted": 0, "updated": 0, "deleted": 1}
    apply_and_assert(
        [make_fill("B", "P2")], [0, 1], refills=[make_fill("A"), make_fill("B", "P2")]
    )


def test_fill_history_deduplicates_by_source_priority_and_quarantines_rejects(
    spark, tmp_path
):
    # Synthetic CSV lines; the last one is deliberately truncated.
    lines = [
        "RF0000001,RX1,P1,statin,2023-12-02,1,,,",
        "RF0000002,RX1,P1,statin,2023-12-03,1,,,",
        "RF0000002,RX1,P1, Statin,2023-12-08,5,7,7,7",
        "RF0000005,,P1,statin,2023-12-09,5,7,7,7",
        "RF0000006,RX1,P1,statin,2023-12-09,5,,,",
        "RF0000007,RX1",
    ]
    input_dir = write_inputs(
        tmp_path / "in",
        patients=[("P1", 1, 1, 1)],
        prescriptions=[("RX1", "P1", "STATIN", None, 30)],
        refills=[make_fill("RF0000001", supply=10)] * 2
        + [make_fill("RF0000006", supply=0)],
        refill_changes=[make_change(1, "delete", make_fill("RF0000004"))],
        refill_lines=[(line_no, "a.csv", line) for line_no, line in enumerate(lines)],
        claims=[
            (n, "RX1", date(2023, 12, 20), None, datetime(2024, 1, 1))
            for n in (2, 3, 4)
        ],
    )
    expected = [
        ("RF0000001", "RX1", "P1", "statin", date(2023, 12, 1), 10, 0, 0, 0, "stored"),
        ("RF0000002", "RX1", "P1", "statin", date(2023, 12, 8), 5, 1, 0, 3, "file"),
        ("RF0000003", "RX1", "P1", "statin", date(2023, 12, 20), 30, 2, 7, 0, "claim"),
        (
            "RF0000005",
            None,
            "P1",
            "statin",
            date(2023, 12, 9),
            5,
            None,
            None,
            None,
            "file",
        ),
    ]
    assert_rows(
        intake.consolidate_fill_history(spark, input_dir, str(tmp_path)), expected
    )
    reloaded_df = read_table(spark, str(tmp_path / "fill_history"), "refills")
    assert_rows(reloaded_df, [row[:-1] for row in expected])
    rejected_df = spark.read.parquet(str(tmp_path / "quarantine" / "fill_history"))
    assert_rows(
        rejected_df["refill_id", "source", "reason"],
        [
            ("RF0000001", "file", "superseded"),
            ("RF0000002", "file", "superseded"),
            ("RF0000002", "claim", "superseded"),
            ("RF0000004", "claim", "deleted"),
            ("RF0000006", "stored", "bad_supply"),
            ("RF0000006", "file", "superseded"),
            (None, "file", "bad_shape"),
        ],
    )
