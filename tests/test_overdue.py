"""Test overdue alert timing, restart recovery and state cleanup. All claims are synthetic."""

from datetime import date, datetime, time, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.session import session_settings
from lapsewatch.streaming.base import StreamJob
from lapsewatch.streaming.jobs import stream_overdue_alerts
from lapsewatch.streaming.jobs_sql import OVERDUE_ALERTS
from lapsewatch.streaming.overdue import OverdueAlerts
from tests.helpers import assert_matches_sql, assert_rows, run_sql, to_tuples
from tests.test_streaming import LandingFolder

PRESCRIPTIONS = [("RX1", "P1", "statin", None, 30), ("RX2", None, None, None, None)]


def day(offset: int) -> date:
    return date(2023, 3, 1) + timedelta(offset)


def make_claim(
    claim_no: int,
    rx_id: str | None,
    fill_day: int,
    days_supply: int | None,
    received_day: int,
) -> tuple:
    return (
        claim_no,
        rx_id,
        day(fill_day),
        days_supply,
        datetime.combine(day(received_day), time(23, 59)),
    )


def test_alerts_fire_at_end_of_day_and_close_on_refill(spark, tmp_path, table):
    feed = LandingFolder(spark, tmp_path, "claims")
    job = OverdueAlerts(
        spark, str(tmp_path / "job"), table("prescriptions", PRESCRIPTIONS)
    )

    def process_claims(*claims: tuple) -> list[tuple]:
        with session_settings(
            spark, {"spark.sql.session.timeZone": "America/New_York"}
        ):
            return sorted(
                to_tuples(job.catch_up(feed.add(*claims), state_partitions=1))
            )

    first_claim = make_claim(1, "RX1", 0, None, 0)
    unknown_rx_claim = make_claim(2, None, 37, 30, 37)
    assert process_claims(first_claim, unknown_rx_claim) == []
    # This claim is quarantined, but it still advances event time past the end of day 37.
    assert process_claims(make_claim(3, "RX2", 7, 30, 38)) == [
        ("RX1", day(30), "P1", day(37), None)
    ]
    # Duplicates and a claim that does not extend the due date have no effect. A short extension closes the
    # alert and immediately opens another, which a refill closes before the end of the day it is received.
    new_claims = (
        make_claim(4, "RX1", 20, 10, 40),
        make_claim(5, "RX1", 21, 10, 42),
        make_claim(6, "RX1", 45, 30, 45),
    )
    assert process_claims(first_claim, unknown_rx_claim, *new_claims) == [
        ("RX1", day(30), "P1", day(37), day(42)),
        ("RX1", day(31), "P1", day(42), day(45)),
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "job" / "quarantine"))
    assert_rows(
        quarantine_df["claim_no", "reason"], [(2, "unknown_rx"), (3, "too_late")]
    )
    state_df = spark.read.format("statestore").load(
        str(tmp_path / "job" / "checkpoint")
    )
    assert state_df.count() == 1


def test_replaying_stored_but_uncommitted_batches_is_idempotent(
    spark, odd_dir, tmp_path, monkeypatch
):
    original_store_batch = StreamJob._store_batch
    batch_ids = []

    def store_then_fail(self, batch_df, batch_id):
        original_store_batch(self, batch_df, batch_id)
        batch_ids.append(batch_id)
        if batch_id and batch_ids.count(batch_id) == 1 and batch_id < 3:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(StreamJob, "_store_batch", store_then_fail)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            stream_overdue_alerts(spark, odd_dir, str(tmp_path), batches=2)
    result_df = stream_overdue_alerts(spark, odd_dir, str(tmp_path), batches=2)
    assert_matches_sql(result_df, odd_dir, OVERDUE_ALERTS)
    quarantine_df = spark.read.parquet(str(tmp_path / "overdue_alerts" / "quarantine"))
    assert (
        quarantine_df.count() == quarantine_df.select("claim_no").distinct().count() > 0
    )


def test_out_of_order_files_are_processed_in_received_order(spark, odd_dir, tmp_path):
    (tmp_path / "prescriptions.parquet").symlink_to(f"{odd_dir}/prescriptions.parquet")
    feed, claims = LandingFolder(spark, tmp_path, "claims"), to_tuples(
        run_sql(odd_dir, "FROM claims")
    )
    for is_early in (True, False):
        batch = [row for row in claims if (row[-1].year < 2023) == is_early]
        feed.add(*batch[::2])
        feed.add(*batch[1::2])
        result_df = stream_overdue_alerts(
            spark, str(tmp_path), str(tmp_path / "out"), batches=1
        )
    assert_matches_sql(result_df, odd_dir, OVERDUE_ALERTS)
