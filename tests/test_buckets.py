"""Tests that bucketed tables avoid shuffles, isolate skewed patient keys and refresh when stale."""

from datetime import date

import pytest

from lapsewatch.operators.features import feature_table
from lapsewatch.plans.features import bucketed_feature_table, cohort_features
from lapsewatch.sources.buckets import BUCKETED_TABLES, PatientBuckets
from tests.helpers import assert_rows, get_file_mtimes, to_tuples, write_inputs


def test_later_build_reuses_buckets_without_shuffle(
    spark, odd_dir, as_if_large, tmp_path, capsys
):
    tables = PatientBuckets(spark, str(tmp_path / "patient_buckets"))
    assert tables.refresh(odd_dir, buckets=3)
    mtimes_before = get_file_mtimes(tmp_path)
    anchor = date(2023, 6, 30)
    # Simulate a new session, which starts with an empty catalog.
    for table in spark.catalog.listTables(pattern="*_3_*"):
        spark.sql(f"DROP TABLE {table.name}")
    features_df = bucketed_feature_table(spark, odd_dir, str(tmp_path), anchor)
    assert_rows(features_df, to_tuples(cohort_features(spark, odd_dir, anchor)))
    assert get_file_mtimes(tmp_path) == mtimes_before

    feature_table(*map(tables.bucketed, BUCKETED_TABLES), anchor).explain()
    plan = capsys.readouterr().out
    assert plan.count("Bucketed: true") == 3 and "Exchange" not in plan
    assert len(tables.bucketed("refills").inputFiles()) == 3
    assert tables.bucketed("refills").filter("patient_id = 'P0'").isEmpty()
    assert tables.apart("patients").filter("patient_id = 'P0'").count() == 1


def test_refresh_rewrites_buckets_when_input_changes(spark, tmp_path):
    tables = PatientBuckets(spark, str(tmp_path / "buckets"))
    with pytest.raises(FileNotFoundError):
        tables.bucketed("patients")
    for patient_id in ("P1", "P2"):
        input_dir = write_inputs(tmp_path / "in", patients=[(patient_id, 50, 0, 0)])
        assert [tables.refresh(input_dir), tables.refresh(input_dir)] == [True, False]
        assert to_tuples(tables.bucketed("patients")) == [(patient_id, 50, 0, 0)]
