"""Check that every job expressible in SQL returns the same rows as its DuckDB reference query."""

import pytest

from lapsewatch.plans import (
    care,
    care_sql,
    features,
    features_sql,
    intake,
    intake_sql,
    measures,
    measures_sql,
    monitoring,
    monitoring_sql,
    population,
    population_sql,
    quality,
    quality_sql,
    risk,
    risk_sql,
    therapy,
    therapy_sql,
    training,
    upkeep,
    upkeep_sql,
)
from lapsewatch.streaming import jobs as streams
from lapsewatch.streaming import jobs_sql as streams_sql
from tests.helpers import assert_matches_sql

SQL_BY_JOB = {
    intake.load_raw_tables: intake_sql.RAW_TABLE_PROFILE,
    intake.ingest_refill_csv: intake_sql.PARSED_REFILL_LINES,
    intake.enrich_claims: intake_sql.ENRICHED_CLAIMS,
    intake.claims_to_refills: intake_sql.REFILLS_FROM_CLAIMS,
    intake.consolidate_fill_history: intake_sql.FILL_HISTORY,
    intake.link_duplicate_fills: intake_sql.DUPLICATE_LINKS,
    intake.claim_arrival_lag: intake_sql.CLAIM_ARRIVAL_LAG,
    quality.refill_validation_report: quality_sql.VALIDATION_COUNTS,
    quality.clean_refills: quality_sql.CLEAN_REFILLS,
    quality.reported_gap_audit: quality_sql.MISREPORTED_FILLS,
    upkeep.merge_refill_changes: upkeep_sql.MERGED_REFILLS,
    upkeep.upsert_patients: upkeep_sql.UPDATED_PATIENTS,
    upkeep.refresh_feature_table: upkeep_sql.REFRESHED_FEATURES,
    upkeep.restated_labels: upkeep_sql.RESTATED_LABELS,
    measures.pdc_clipped: measures_sql.CLIPPED_PDC,
    measures.mpr_clipped: measures_sql.CLIPPED_MPR,
    measures.label_clipped: measures_sql.CLIPPED_LABEL,
    measures.pdc_dispensed: measures_sql.DISPENSED_PDC,
    measures.mpr_dispensed: measures_sql.DISPENSED_MPR,
    measures.label_dispensed: measures_sql.DISPENSED_LABEL,
    measures.label_disagreement: measures_sql.LABEL_DISAGREEMENT,
    measures.gap_trend: measures_sql.GAP_TREND,
    measures.rolling_gap_features: measures_sql.ROLLING_GAPS,
    measures.regimen_complexity: measures_sql.REGIMEN_COMPLEXITY,
    measures.coverage_days: measures_sql.COVERAGE_CALENDAR,
    measures.coverage_episodes: measures_sql.COVERAGE_EPISODES,
    measures.clipped_intervals: measures_sql.CLIPPED_INTERVALS,
    features.closing_warehouse_features: features_sql.WAREHOUSE_FEATURES,
    features.bucketed_feature_table: features_sql.FEATURE_TABLE,
    features.leak_free_features: features_sql.LEAK_FREE_FEATURES,
    features.training_snapshots: features_sql.TRAINING_SNAPSHOTS,
    features.missing_value_audit: features_sql.MISSING_INPUTS,
    features.class_balance: features_sql.CLASS_BALANCE,
    features.standardized_features: features_sql.STANDARDIZED_FEATURES,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    features.leakage_audit: features_sql.LEAKAGE_AUDIT,
    features.feature_drift: features_sql.FEATURE_DRIFT,
    training.build_feature_table: features_sql.FEATURE_TABLE,
    risk.scorecard_scores: risk_sql.SCORECARD_SCORES,
    risk.risk_drivers: risk_sql.RISK_DRIVERS,
    risk.outreach_top_patients: risk_sql.OUTREACH_LIST,
    monitoring.metrics_summary: monitoring_sql.HEADLINE_METRICS,
    monitoring.model_comparison: monitoring_sql.LEAGUE_TABLE,
    monitoring.confusion_matrix: monitoring_sql.CONFUSION_MATRIX,
    monitoring.classification_report: monitoring_sql.CLASSIFICATION_REPORT,
    monitoring.subgroup_fairness: monitoring_sql.SUBGROUP_FAIRNESS,
    monitoring.roc_curve: monitoring_sql.ROC_CURVE,
    monitoring.threshold_sweep: monitoring_sql.THRESHOLD_SWEEP,
    monitoring.cost_optimal_threshold: monitoring_sql.CHEAPEST_THRESHOLDS,
    monitoring.risk_decile_gains: monitoring_sql.DECILE_GAINS,
    monitoring.score_histogram: monitoring_sql.SCORE_HISTOGRAM,
    monitoring.calibration_table: monitoring_sql.CALIBRATION_TABLE,
    monitoring.score_drift: monitoring_sql.SCORE_DRIFT,
    monitoring.auc_difference_test: monitoring_sql.AUC_DIFFERENCES,
    monitoring.model_agreement: monitoring_sql.MODEL_AGREEMENT,
    monitoring.label_logged_scores: monitoring_sql.OBSERVED_OUTCOMES,
    monitoring.warning_lead_time: monitoring_sql.LAPSE_WARNINGS,
    therapy.pdc_by_drug_class: therapy_sql.PDC_BY_CLASS,
    therapy.yearly_adherence_rates: therapy_sql.YEARLY_ADHERENCE_RATES,
    therapy.pdc_with_carryover: therapy_sql.CARRYOVER_PDC,
    therapy.concurrent_therapy: therapy_sql.CONCURRENT_THERAPY,
    therapy.class_switches: therapy_sql.CLASS_SWITCHES,
    therapy.refill_reminders: therapy_sql.REFILL_REMINDERS,
    therapy.persistence_curve: therapy_sql.PERSISTENCE_CURVE,
    therapy.daily_covered_patients: therapy_sql.DAILY_CENSUS,
    therapy.first_fill_delay: therapy_sql.FIRST_FILL_DELAY,
    population.adherence_by_subgroup: population_sql.ADHERENCE_BY_SUBGROUP,
    population.rolling_pdc: population_sql.ROLLING_PDC,
    population.label_sensitivity: population_sql.LABEL_SENSITIVITY,
    population.adherence_projection: population_sql.ADHERENCE_PROJECTION,
    care.stay_adjusted_adherence: care_sql.HOME_ADHERENCE,
    care.admissions_after_gaps: care_sql.ADMISSION_RATES,
    streams.stream_claim_ingest: streams_sql.INGESTED_CLAIMS,
    streams.stream_refill_changes: streams_sql.POSSESSION_AFTER_CHANGES,
    streams.stream_weekly_fills: streams_sql.WEEKLY_FILLS,
    streams.stream_adherence_label: streams_sql.ADHERENCE_LABELS,
    streams.stream_lapse_alerts: streams_sql.LAPSE_ALERTS,
    streams.stream_overdue_alerts: streams_sql.OVERDUE_ALERTS,
    streams.stream_risk_scores: streams_sql.LIVE_RISK_SCORES,
    streams.stream_score_monitor: streams_sql.SCORE_MONITOR,
}

pytestmark = pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)


def test_matches_sql_on_typical_data(spark, tiny_dir, job):
    assert_matches_sql(job(spark, tiny_dir), tiny_dir, SQL_BY_JOB[job])


def test_matches_sql_on_edge_cases_with_salting_and_no_broadcast(
    spark, odd_dir, as_if_large, job
):
    assert_matches_sql(job(spark, odd_dir), odd_dir, SQL_BY_JOB[job])


def test_matches_sql_on_empty_tables(spark, empty_dir, job):
    assert_matches_sql(job(spark, empty_dir), empty_dir, SQL_BY_JOB[job])
