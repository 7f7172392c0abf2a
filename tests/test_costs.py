"""Shuffle volume and memory usage of jobs, measured with Spark task metrics. All fills are synthetic."""

import random
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsewatch.models import matching
from lapsewatch.operators.features import build_forecast_features
from lapsewatch.operators.linkage import find_best_candidates
from lapsewatch.operators.skew import TASK_ROWS_SETTING
from lapsewatch.plans import (
    features,
    features_sql,
    intake,
    intake_sql,
    quality,
    quality_sql,
    upkeep,
)
from lapsewatch.session import session_settings
from lapsewatch.sources.csv_folders import write_csv
from lapsewatch.sources.tables import read_table, read_tables, create_small_df
from lapsewatch.streaming import jobs, jobs_sql
from lapsewatch.streaming.intake import RefillChanges
from lapsewatch.study import STUDY_END
from tests.helpers import to_arrow_table, assert_matches_sql, write_inputs
from tests.test_linkage import HISTORY_SCHEMA, day

N_FILLS = 12_000


@dataclass(frozen=True)
class Cost:
    shuffled_rows: int
    task_bytes: int


@pytest.fixture
def cost(spark) -> Callable[[Callable], Cost]:
    """Return a function that runs an action with auto-broadcast joins disabled and collects its task metrics."""
    sc = spark.sparkContext
    jvm_sc = sc._jsc.sc()

    def measure(action: Callable) -> Cost:
        sc.setLocalProperty("spark.jobGroup.id", job_group := uuid.uuid4().hex)
        try:
            with session_settings(
                spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
            ):
                action()
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        jvm_sc.listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {stage_id for job in job_infos for stage_id in job.stageIds}
        stages = [
            jvm_sc.statusStore().lastStageAttempt(n)
            for n in stage_ids
            if tracker.getStageInfo(n)
        ]
        return Cost(
            sum(stage.shuffleWriteRecords() for stage in stages),
            max(
                stage.peakExecutionMemory() // max(stage.numTasks(), 1)
                for stage in stages
            ),
        )

    return measure


@pytest.fixture(scope="module")
def history(spark):
    rng = random.Random(1)
    sources = ["stored"] * 6 + ["file", "claim"]
    fills = [
        (
            f"F{n}",
            f"P{n % 600}",
            rng.choice(sources),
            day(rng.randrange(120)),
            f"RX{n % 1800}",
            "statin",
            30,
        )
        for n in range(N_FILLS)
    ]
    return create_small_df(spark, fills, HISTORY_SCHEMA)


def test_match_weights_without_skew_avoid_shuffling_fills_per_field_set(history, cost):
    metrics = cost(
        lambda: matching.fit_match_weights(matching.with_volume_tier(history))
    )
    assert 0 < metrics.shuffled_rows < 2 * N_FILLS


def test_most_likely_candidates_without_skew_shuffle_about_once(spark, history, cost):
    weight_row = (
        0,
        "stored",
        "claim",
        7,
        0,
        "rx_id,drug_class,days_supply",
        1.0,
        0.9,
        3.2,
    )
    weights = create_small_df(spark, [weight_row], matching.MATCH_WEIGHTS_SCHEMA)
    metrics = cost(
        lambda: matching.find_most_likely_candidates(
            matching.with_volume_tier(history), weights
        ).collect()
    )
    assert 0 < metrics.shuffled_rows < 2 * N_FILLS


def test_best_candidates_without_skew_skip_blocking(history, cost):
    assert (
        0
        < cost(lambda: find_best_candidates(history).collect()).shuffled_rows
        < 2.5 * N_FILLS
    )


def make_refill_rows() -> list[tuple]:
    return [
        (f"F{n}", f"RX{n % 1800}", f"P{n % 600}", "statin", day(n // 50), 30, 0, 0, 0)
        for n in range(N_FILLS)
    ]


def write_cohort(directory, **tables) -> str:
    patients = [(f"P{n}", 50, 0, 0) for n in range(590)]
    prescriptions = [
        (f"RX{n}", f"P{n % 600}", "statin", day(0), 30) for n in range(1790)
    ]
    return write_inputs(
        directory, patients=patients, prescriptions=prescriptions, **tables
    )


@pytest.fixture(scope="module")
def even_dir(tmp_path_factory) -> str:
    return write_cohort(tmp_path_factory.mktemp("even"), refills=make_refill_rows())


@pytest.fixture(scope="module")
def copied_dir(tmp_path_factory) -> str:
    """Write inputs with some duplicate fills, one fill repeated 2,000 times, and one ID with 500 versions."""
    fills = make_refill_rows()[:2_000]
    lines = [
        (n, "a.csv", f"again,RX1,P1,statin,2023-05-01,{n + 1},0,0,0")
        for n in range(500)
    ]
    fills += fills[:100] + fills[:1] * 2_000
    return write_cohort(
        tmp_path_factory.mktemp("copied"), refills=fills, refill_lines=lines
    )


def test_fill_history_shuffles_once_by_id_and_once_by_prescription(
    spark, even_dir, cost
):
    assert (
        0
        < cost(lambda: intake.consolidate_fill_history(spark, even_dir)).shuffled_rows
        < 2.5 * N_FILLS
    )


def test_fill_history_deduplicates_hot_key(spark, copied_dir, as_if_large):
    with session_settings(spark, {TASK_ROWS_SETTING: "900"}):
        assert_matches_sql(
            intake.consolidate_fill_history(spark, copied_dir),
            copied_dir,
            intake_sql.FILL_HISTORY,
        )


def test_validation_shuffles_fills_once(spark, even_dir, cost):
    assert (
        0
        < cost(lambda: quality.refill_validation_report(spark, even_dir)).shuffled_rows
        < 1.5 * N_FILLS
    )


def test_validation_counts_all_duplicates_of_hot_key(spark, copied_dir, as_if_large):
    with session_settings(spark, {TASK_ROWS_SETTING: "900"}):
        counts = quality.refill_validation_report(spark, copied_dir)
    assert_matches_sql(counts, copied_dir, quality_sql.VALIDATION_COUNTS)


def test_feature_build_and_refresh_shuffle_fills_once_each(spark, tmp_path, cost):
    updates = [
        (n, datetime(2024, 1, 1), "upsert", f"P{n}", 51, 0, 0) for n in range(590)
    ]
    input_dir = write_cohort(
        tmp_path, refills=make_refill_rows(), patient_updates=updates
    )
    assert (
        0
        < cost(lambda: upkeep.refresh_feature_table(spark, input_dir)).shuffled_rows
        < 3 * N_FILLS
    )


@pytest.fixture(scope="module")
def one_large_file(tmp_path_factory) -> str:
    """Write 1.8 million fills, all older than any window, as one row group so a single task scans them."""
    input_dir = write_cohort(tmp_path_factory.mktemp("large"))
    old_fills = to_arrow_table(
        "refills", [(*fill[:4], day(-200), *fill[5:]) for fill in make_refill_rows()]
    )
    fills = pa.concat_tables([old_fills] * 150)
    ids = pa.array(range(len(fills))).cast(pa.string())
    pq.write_table(
        fills.set_column(0, "refill_id", ids),
        f"{input_dir}/refills.parquet",
        row_group_size=len(fills),
    )
    return input_dir


@pytest.fixture
def task_mb(spark, one_large_file, cost) -> Callable[[Callable], float]:
    def measure(job: Callable) -> float:
        with session_settings(spark, {TASK_ROWS_SETTING: "50000"}):
            metrics = cost(
                lambda: job(spark, one_large_file).write.save(
                    format="noop", mode="append"
                )
            )
        return metrics.task_bytes / 1e6

    return measure


def test_gap_audit_task_memory_is_bounded(task_mb):
    assert 0 < task_mb(quality.reported_gap_audit) < 150


def test_merge_task_memory_is_bounded(task_mb):
    assert 0 < task_mb(upkeep.merge_refill_changes) < 150


def test_large_partition_is_split_into_csv_files_with_headers(spark, tmp_path):
    write_csv(spark.range(600_000, numPartitions=1), str(tmp_path))
    files = [path.read_text().splitlines() for path in tmp_path.glob("part-*")]
    assert sorted(len(lines) - 1 for lines in files) == [100_000, 250_000, 250_000]
    assert {lines[0] for lines in files} == {"id"}


def test_cleaning_does_not_shuffle_fills_by_patient(spark, even_dir, cost):
    assert (
        0
        < cost(lambda: quality.clean_refills(spark, even_dir)).shuffled_rows
        < 2.5 * N_FILLS
    )


def test_change_stream_initial_load_task_memory_is_bounded(task_mb, tmp_path):
    def run_initial_load(spark, input_dir):
        job = RefillChanges(
            spark, str(tmp_path), read_table(spark, input_dir, "refills"), STUDY_END
        )
        job.prepare(read_table(spark, input_dir, "refill_changes"))
        return job.result()

    assert 0 < task_mb(run_initial_load) < 150


def test_large_snapshots_shuffle_only_once_per_scan(
    spark, even_dir, as_if_large, capsys
):
    with session_settings(spark, {TASK_ROWS_SETTING: "2000"}):
        tables = read_tables(spark, even_dir, "patients", "refills")
        build_forecast_features(
            *tables, features.get_snapshot_anchors(STUDY_END)
        ).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange ") == plan.count("FileScan") == 4


def test_large_snapshots_with_skewed_patients_match_sql(spark, odd_dir, as_if_large):
    task_rows = read_table(spark, odd_dir, "refills").count() // 5
    with session_settings(spark, {TASK_ROWS_SETTING: str(task_rows)}):
        snapshots = features.training_snapshots(spark, odd_dir)
    assert_matches_sql(snapshots, odd_dir, features_sql.TRAINING_SNAPSHOTS)


def test_cleaning_shuffles_each_fill_once(spark, even_dir, cost):
    assert (
        0
        < cost(lambda: quality.clean_refills(spark, even_dir)).shuffled_rows
        < 1.5 * N_FILLS
    )


def test_cleaning_deduplicates_hot_key_across_tasks(spark, copied_dir, as_if_large):
    with session_settings(spark, {TASK_ROWS_SETTING: "900"}):
        assert_matches_sql(
            quality.clean_refills(spark, copied_dir),
            copied_dir,
            quality_sql.CLEAN_REFILLS,
        )


def test_change_stream_sorts_in_more_tasks_than_shuffle_partitions(spark, tmp_path):
    fills = [(*fill[:4], STUDY_END, *fill[5:]) for fill in make_refill_rows()]
    changes = [
        (n, datetime(2024, 1, 1), "delete", *fill) for n, fill in enumerate(fills[::7])
    ]
    input_dir = write_cohort(tmp_path, refills=fills, refill_changes=changes)
    settings = {
        TASK_ROWS_SETTING: "2000",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    }
    with session_settings(spark, settings):
        ratios = jobs.stream_refill_changes(
            spark, input_dir, str(tmp_path / "out"), batches=1
        )
    assert_matches_sql(ratios, input_dir, jobs_sql.POSSESSION_AFTER_CHANGES)
    part_files = tmp_path.glob("out/refill_changes/counted_fills/v0000000000/part-*")
    row_counts = [pq.read_metadata(path).num_rows for path in part_files]
    assert sum(row_counts) == N_FILLS
    assert max(row_counts) < 4_000
