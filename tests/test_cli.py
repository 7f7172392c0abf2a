"""Tests for the command-line interface."""

from datetime import date
from pathlib import Path

import pytest

from lapsewatch.cli import build_parser, discover_jobs, main
from lapsewatch.plans import features_sql
from lapsewatch.sources.csv_folders import write_csv
from lapsewatch.sources.tables import read_table
from tests.helpers import assert_matches_sql, write_inputs


def test_every_job_is_listed_in_help_and_readme():
    readme = (Path(__file__).parent.parent / "README.md").read_text()
    help_text = build_parser().format_help()
    assert [
        name
        for name in discover_jobs()
        if name not in help_text or f"`{name}`" not in readme
    ] == []


def test_stages_run_individually_from_csv_input(spark, tiny_dir, tmp_path, capsys):
    raw_dir, output_dir, save_dir = (
        str(tmp_path / name) for name in ("raw", "output", "saved")
    )
    for name in ("patients", "refills"):
        write_csv(read_table(spark, tiny_dir, name), f"{raw_dir}/{name}.csv")

    options = [
        "--input",
        raw_dir,
        "--output",
        output_dir,
        "--as-of",
        "2023-12-31",
        "--save",
        save_dir,
    ]
    assert main(["build_feature_table", *options]) == 0
    assert_matches_sql(
        spark.read.parquet(save_dir), tiny_dir, features_sql.FEATURE_TABLE
    )
    assert main(["prepare_train_test", "--output", output_dir, "--seed", "7"]) == 0
    assert "split|" in capsys.readouterr().out


def test_failed_stage_is_logged_and_sets_exit_code(spark, tmp_path, caplog):
    options = ["--input", str(tmp_path), "--output", str(tmp_path / "out")]
    assert main(["run_all_stages", *options]) == 1
    assert "Stage 'features' failed" in caplog.text


def test_report_requires_input_option(capsys):
    with pytest.raises(SystemExit):
        main(["label_clipped"])
    assert "--input" in capsys.readouterr().err


def test_windows_option_overrides_measure_window(spark, tmp_path):
    fill = ("1", "RX1", "P1", "statin", date(2023, 3, 1), 73, 0, 0, 0)
    options = [
        "--input",
        write_inputs(tmp_path, refills=[fill]),
        "--windows",
        "feature_days=365",
    ]
    for job in ("pdc_clipped", "mpr_clipped"):
        assert main([job, *options, "--save", str(tmp_path / job)]) == 0
        assert spark.read.parquet(str(tmp_path / job)).collect() == [("P1", 73, 0.2)]
