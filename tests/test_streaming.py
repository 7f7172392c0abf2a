"""Streams survive stops, take rows in any order, and correct what they said before."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lapsewatch.sources import keyed_table
from lapsewatch.sources.schemas import REFILLS
from lapsewatch.streaming import jobs, jobs_sql
from lapsewatch.streaming.base import StreamJob
from lapsewatch.streaming.feeds import read_file_stream
from lapsewatch.streaming.intake import RefillChanges
from lapsewatch.streaming.patients import LapseAlerts
from lapsewatch.streaming.totals import WeeklyFills
from lapsewatch.study import STUDY_END, STUDY_START, Windows
from tests.helpers import (
    to_arrow_table,
    assert_matches_sql,
    assert_rows,
    to_tuples,
    write_inputs,
)

SQL_BY_JOB = {
    jobs.stream_claim_ingest: jobs_sql.INGESTED_CLAIMS,
    jobs.stream_refill_changes: jobs_sql.POSSESSION_AFTER_CHANGES,
    jobs.stream_weekly_fills: jobs_sql.WEEKLY_FILLS,
    jobs.stream_adherence_label: jobs_sql.ADHERENCE_LABELS,
    jobs.stream_lapse_alerts: jobs_sql.LAPSE_ALERTS,
    jobs.stream_risk_scores: jobs_sql.LIVE_RISK_SCORES,
    jobs.stream_score_monitor: jobs_sql.SCORE_MONITOR,
}


class LandingFolder:
    """A folder into which a test drops files of one input table."""

    def __init__(self, spark, folder, table: str) -> None:
        self.spark = spark
        self.folder = folder / f"{table}.parquet"
        self.table = table
        self.folder.mkdir()

    def add(self, *rows):
        """Deliver one more file, and return the feed."""
        number = len(list(self.folder.iterdir()))
        pq.write_table(
            to_arrow_table(self.table, rows), self.folder / f"{number}.parquet"
        )
        return read_file_stream(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )


def make_fill(
    refill_id: str, day: date, supply: int = 30, patient: str = "P1"
) -> tuple:
    return refill_id, "RX1", patient, "statin", day, supply, 0, 0, 0


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
def test_a_batch_that_was_stored_but_not_acknowledged_counts_once(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    store, batches = StreamJob._store_batch, []

    def store_and_stop_once(self, batch, batch_id):
        store(self, batch, batch_id)
        batches.append(batch_id)
        if batches == [0, 1]:
            raise RuntimeError("stopped by the test")

    monkeypatch.setattr(StreamJob, "_store_batch", store_and_stop_once)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), odd_dir, SQL_BY_JOB[job])
    assert batches == [0, 1, 1, 2]


@pytest.mark.parametrize(
    ("job", "table"),
    [(jobs.stream_refill_changes, "possession"), (jobs.stream_risk_scores, "scores")],
    ids=["refill_changes", "risk_scores"],
)
def test_a_stop_between_a_batch_s_two_tables_is_made_good(
    spark, odd_dir, tmp_path, monkeypatch, job, table
):
    write_marker = keyed_table.write_json

    def stop_before_one_commit(session, path, marker):
        if f"/{table}/v0000000002/" in path:
            raise RuntimeError("stopped by the test")
        write_marker(session, path, marker)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(keyed_table, "write_json", stop_before_one_commit)
        job(spark, odd_dir, str(tmp_path))
    assert_matches_sql(job(spark, odd_dir, str(tmp_path)), odd_dir, SQL_BY_JOB[job])


def test_late_fills_split_shorten_and_withdraw_alerts(spark, tmp_path):
    feed = LandingFolder(spark, tmp_path, "refills")
    job = LapseAlerts(spark, str(tmp_path / "job"), STUDY_START, STUDY_END)

    def alerts_after(*fills):
        return job.catch_up(feed.add(*fills)).select(
            "lapse_start", "lapse_days", "ongoing"
        )

    assert_rows(
        alerts_after(make_fill("1", date(2023, 9, 1))), [(date(2023, 10, 1), 91, True)]
    )
    assert_rows(
        alerts_after(make_fill("2", date(2023, 11, 1))),
        [(date(2023, 10, 1), 31, False), (date(2023, 12, 1), 30, True)],
    )
    assert_rows(
        alerts_after(
            make_fill("3", date(2023, 10, 20)), make_fill("4", date(2023, 12, 19))
        ),
        [(date(2023, 10, 1), 19, False)],
    )
    assert alerts_after(make_fill("5", date(2023, 10, 1), supply=1)).isEmpty()


def test_an_older_change_that_comes_late_undoes_nothing(spark, tmp_path, table):
    day = date(2023, 12, 1)
    feed = LandingFolder(spark, tmp_path, "refill_changes")
    stored = table(
        "refills", [make_fill("A", day), make_fill("A", day), make_fill("B", day)]
    )
    job = RefillChanges(spark, str(tmp_path / "job"), stored, STUDY_END)

    def totals_after(hour: int, change_type: str, row: tuple):
        change = (hour, datetime(2024, 1, 1, hour), change_type, *row)
        return sorted(to_tuples(job.catch_up(feed.add(change)).drop("prior_mpr")))

    assert totals_after(9, "delete", make_fill("A", day)) == [("P1", 1, 30)]
    assert totals_after(8, "upsert", make_fill("A", day, 90)) == [("P1", 1, 30)]
    assert totals_after(7, "upsert", make_fill("B", day, 60, "P2")) == [("P2", 1, 60)]
    assert to_tuples(job.fills.read()) == [make_fill("B", day, 60, "P2")]


def test_a_job_refuses_to_resume_with_another_anchor_or_table(
    spark, empty_dir, odd_dir, tmp_path
):
    jobs.stream_adherence_label(spark, empty_dir, str(tmp_path))
    with pytest.raises(ValueError, match="2023-12-31"):
        jobs.stream_adherence_label(spark, empty_dir, str(tmp_path), date(2024, 1, 31))
    with pytest.raises(ValueError, match="has changed"):
        jobs.stream_adherence_label(spark, odd_dir, str(tmp_path))


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_adherence_label, "patients"),
        (jobs.stream_risk_scores, "patients"),
        (jobs.stream_refill_changes, "refills"),
    ],
    ids=["adherence_label", "risk_scores", "refill_changes"],
)
def test_a_job_refuses_to_resume_once_the_table_that_it_started_from_has_changed(
    spark, tmp_path, job, table
):
    inputs = write_inputs(tmp_path / "in")
    output = str(tmp_path / "out")
    job(spark, inputs, output)
    row = ("P2", 50, 0, 0) if table == "patients" else make_fill("1", STUDY_END)
    pq.write_table(to_arrow_table(table, [row]), f"{inputs}/{table}.parquet")
    with pytest.raises(ValueError, match=f"The {table} table has changed"):
        job(spark, inputs, output)


def test_streams_take_other_windows(spark, tmp_path):
    fills = [make_fill("1", date(2023, 12, 1), 20), make_fill("2", date(2023, 8, 1))]
    inputs = write_inputs(tmp_path, patients=[("P1", 50, 0, 0)], refills=fills)
    windows = Windows(40, 20, 50)
    assert to_tuples(jobs.stream_adherence_label(spark, inputs, windows=windows)) == [
        ("P1", 0.5, 0.5, 0)
    ]
    assert to_tuples(jobs.stream_refill_changes(spark, inputs, windows=windows)) == [
        ("P1", 1, 20, 0.5)
    ]


def test_a_running_job_takes_new_files_and_ignores_copies(spark, tmp_path):
    feed = LandingFolder(spark, tmp_path, "refills")
    monday = date(2023, 5, 1)
    job = WeeklyFills(spark, str(tmp_path / "job"), STUDY_START, STUDY_END)
    query = job.start(
        feed.add(make_fill("1", monday), make_fill("9", date(2099, 1, 1))),
        every="1 second",
    )
    try:
        query.processAllAvailable()
        feed.add(make_fill("1", monday), make_fill("2", date(2023, 5, 7)))
        query.processAllAvailable()
    finally:
        query.stop()
    assert to_tuples(job.result()) == [(monday, "statin", 2, 60, 0, 0)]


@pytest.mark.parametrize("n_files", [0, 1, 2, 3])
def test_a_folder_is_streamed_where_it_lies_and_may_grow(spark, tmp_path, n_files):
    feed = LandingFolder(spark, tmp_path, "refills")
    output = tmp_path / "out"

    def fills_counted() -> int:
        weeks = jobs.stream_weekly_fills(spark, str(tmp_path), str(output))
        return sum(week.n_fills for week in weeks.collect())

    for number in range(n_files):
        feed.add(make_fill(str(number), date(2023, 5, 1)))
    assert fills_counted() == n_files
    feed.add(
        *(make_fill(str(number), date(2023, 5, 1)) for number in range(n_files + 1))
    )
    assert fills_counted() == n_files + 1
    assert not (output / "weekly_fills" / "feed" / "refills").exists()


def test_a_csv_folder_is_streamed_in_place_too(spark, tmp_path):
    (folder := tmp_path / "refills.csv").mkdir()
    for number in (1, 2):
        record = f'{number},RX1,P1,"two\nlines",2023-05-01,30,0,0,0'
        (folder / f"{number}.csv").write_text(f"{','.join(REFILLS.names)}\n{record}\n")
        weeks = jobs.stream_weekly_fills(spark, str(tmp_path), str(tmp_path / "out"))
        assert to_tuples(weeks["drug_class", "n_fills"]) == [("two\nlines", number)]


@pytest.mark.parametrize(("asked", "expected"), [(None, 7), (2, 2)])
def test_state_partitions_follow_the_caller_or_the_session(
    spark, odd_dir, as_if_large, tmp_path, asked, expected
):
    jobs.stream_score_monitor(
        spark, odd_dir, str(tmp_path), batches=1, state_partitions=asked
    )
    checkpoint = tmp_path / "score_monitor" / "checkpoint"
    assert len(list(checkpoint.glob("state/0/[0-9]*"))) == expected
    assert len(list(checkpoint.glob("commits/[0-9]*"))) == 1
