"""Check physical plans for operators, shuffles and scans that would limit scalability."""

import re

import pytest

from lapsewatch.operators.features import build_forecast_features
from lapsewatch.operators.joins import MAX_BROADCAST_BYTES_SETTING
from lapsewatch.plans import (
    care,
    features,
    intake,
    measures,
    monitoring,
    population,
    risk,
    therapy,
)
from lapsewatch.session import session_settings
from lapsewatch.sources.tables import read_tables
from lapsewatch.study import MODEL_INPUTS, STUDY_END
from tests.helpers import write_inputs

FORBIDDEN_OPERATORS = (
    "CartesianProduct",
    "NestedLoop",
    "Broadcast",
    "EvalPython",
    "SinglePartition",
)

# Maximum number of planned shuffles for each report whose output grows with the input.
SHUFFLE_BUDGETS = {
    features.cohort_features: 5,
    features.warehouse_feature_table: 7,
    intake.enrich_claims: 5,
    measures.pdc_clipped: 1,
    measures.mpr_clipped: 1,
    measures.label_clipped: 2,
    measures.pdc_dispensed: 2,
    measures.label_disagreement: 3,
    measures.gap_trend: 1,
    measures.rolling_gap_features: 2,
    measures.coverage_days: 2,
    measures.coverage_episodes: 3,
    monitoring.threshold_sweep: 4,
    population.rolling_pdc: 2,
    risk.risk_drivers: 7,
    therapy.pdc_with_carryover: 3,
    therapy.concurrent_therapy: 4,
    therapy.class_switches: 2,
    therapy.daily_covered_patients: 3,
}


@pytest.fixture
def plan(spark, as_if_large, capsys):
    def explain(df) -> str:
        with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("job", SHUFFLE_BUDGETS, ids=lambda job: job.__name__)
def test_reports_avoid_forbidden_operators_and_meet_shuffle_budget(
    spark, tiny_dir, plan, job
):
    plan_text = plan(job(spark, tiny_dir))
    assert [operator for operator in FORBIDDEN_OPERATORS if operator in plan_text] == []
    assert plan_text.count("Exchange ") <= SHUFFLE_BUDGETS[job]


def test_admission_rates_avoid_date_explode_and_forbidden_operators(
    spark, tiny_dir, plan
):
    plan_text = plan(care.admissions_after_gaps(spark, tiny_dir))
    assert [
        operator
        for operator in (*FORBIDDEN_OPERATORS, "sequence(")
        if operator in plan_text
    ] == []
    assert plan_text.count("FileScan") == 3


def test_features_avoid_windows_and_collect_or_sort_aggregates(spark, tiny_dir, plan):
    patients_df, fills_df = read_tables(spark, tiny_dir, "patients", "refills")
    plan_text = plan(features.cohort_features(spark, tiny_dir))
    plan_text += plan(
        build_forecast_features(
            patients_df, fills_df, features.get_snapshot_anchors(STUDY_END)
        )
    )
    assert not re.search("Window|collect_set|collect_list|SortAggregate", plan_text)


def test_label_uses_column_pruning_and_predicate_pushdown(spark, tiny_dir, plan):
    plan_text = plan(measures.label_clipped(spark, tiny_dir))
    assert "struct<patient_id:string,fill_date:date,days_supply:int>" in plan_text
    assert "LessThan(fill_date,2023-12-31)" in plan_text
    assert "GreaterThan(days_supply,0)" in plan_text


def test_calendar_is_exploded_after_last_shuffle(spark, tiny_dir, plan):
    plan_text = plan(measures.coverage_days(spark, tiny_dir))
    assert plan_text.index("explode(sequence") < plan_text.index("Exchange")


def count_refill_scans(plan_text: str) -> int:
    return sum(
        "FileScan" in line and "refills.parquet" in line
        for line in plan_text.splitlines()
    )


@pytest.mark.parametrize("n_cards", [1, 100])
def test_scan_count_is_independent_of_scorecard_count(spark, tmp_path, plan, n_cards):
    scorecards = [
        (str(i), 0.0, [(name, 0.0, 1.0, 1.0) for name in MODEL_INPUTS])
        for i in range(n_cards)
    ]
    input_dir = write_inputs(tmp_path, scorecards=scorecards)
    assert count_refill_scans(plan(risk.risk_drivers(spark, input_dir))) == 2


def test_broadcast_scorecards_add_no_shuffle(spark, tiny_dir, plan):
    with session_settings(spark, {MAX_BROADCAST_BYTES_SETTING: "100000"}):
        assert plan(risk.risk_drivers(spark, tiny_dir)).count(" Exchange ") <= 5


def test_missing_value_audit_scans_refills_once(spark, tiny_dir, plan):
    plan_text = plan(features.missing_value_audit(spark, tiny_dir))
    assert count_refill_scans(plan_text) == 1
    assert "drug_class:string" not in plan_text
