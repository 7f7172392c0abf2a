"""DuckDB reference queries for each streaming job's output after it has processed all its input."""

from lapsewatch.plans.risk_sql import SCORES_WITH_FILL_COUNTS
from lapsewatch.plans.shared_sql import (
    CLASS_OR_UNKNOWN,
    IN_STUDY_PERIOD,
    LAPSES,
    VALID_SCORE,
    cohort_covered_days_sql,
)
from lapsewatch.plans.upkeep_sql import MERGED_REFILLS

INGESTED_CLAIMS = """
SELECT DISTINCT claim_no, c.rx_id, patient_id, drug_class, fill_date,
       coalesce(c.days_supply, p.days_supply) AS days_supply,
       CASE WHEN p.rx_id IS NULL THEN 'unknown_rx'
            WHEN fill_date IS NULL OR fill_date > received_at::DATE THEN 'bad_date'
            WHEN coalesce(c.days_supply, p.days_supply, 0) <= 0 THEN 'bad_supply'
            ELSE 'ok' END AS status
FROM claims c LEFT JOIN prescriptions p ON p.rx_id = c.rx_id
"""

POSSESSION_AFTER_CHANGES = f"""
SELECT patient_id, count(*) AS n_fills, coalesce(sum(days_supply), 0)::BIGINT AS total_days_supply,
       least(total_days_supply / 180, 1) AS prior_mpr
FROM ({MERGED_REFILLS})
WHERE patient_id IS NOT NULL AND fill_date BETWEEN DATE '2023-07-04' AND DATE '2023-12-31'
GROUP BY patient_id
"""

WEEKLY_FILLS = f"""
SELECT date_trunc('week', fill_date)::DATE AS week_start, {CLASS_OR_UNKNOWN} AS drug_class,
       count(*) AS n_fills, coalesce(sum(days_supply), 0)::BIGINT AS total_days_supply,
       count(*) FILTER (refill_gap_days > 0) AS n_late,
       count(*) FILTER (overlap_days > 0) AS n_early
FROM (SELECT DISTINCT * FROM refills)
WHERE fill_date {IN_STUDY_PERIOD}
GROUP BY 1, 2
"""

ADHERENCE_LABELS = f"""
SELECT patient_id, half_year.days / 180 AS prior_pdc, last_quarter.days / 90 AS pdc_90d,
       (last_quarter.days < 72)::INT AS non_adherent_90d
FROM {cohort_covered_days_sql("2023-07-04", "2023-12-30")} half_year
JOIN {cohort_covered_days_sql("2023-10-02", "2023-12-30")} last_quarter USING (patient_id)
"""

LAPSE_ALERTS = LAPSES

LIVE_RISK_SCORES = SCORES_WITH_FILL_COUNTS

SCORE_MONITOR = f"""
SELECT model_name, date_trunc('month', scored_on)::DATE AS score_month, count(*) AS n_scores,
       count(*) - count(valid) AS n_invalid, avg(valid) AS mean_score,
       count(*) FILTER (valid > 0.5) AS n_flagged,
       count(valid) FILTER (outcome IN (0, 1)) AS n_labelled,
       avg((valid > 0.5)::INT) FILTER (outcome = 1) AS recall,
       avg(outcome) FILTER (valid > 0.5 AND outcome IN (0, 1)) AS precision
FROM (SELECT DISTINCT *, CASE WHEN {VALID_SCORE} THEN score END AS valid FROM score_log)
GROUP BY ALL
"""

# Evaluates each prescription on every completed day since its first claim.
OVERDUE_ALERTS = f"""
WITH used AS (
    SELECT DISTINCT i.rx_id, patient_id, received_at::DATE AS received,
           i.fill_date + i.days_supply AS due
    FROM ({INGESTED_CLAIMS}) i JOIN claims USING (claim_no)
    WHERE status = 'ok' AND received_at::DATE - i.fill_date <= 30
), days AS (
    SELECT rx_id, first + unnest(range((SELECT max(received_at)::DATE FROM claims) - first))::INT AS day
    FROM (SELECT rx_id, min(received) AS first FROM used GROUP BY rx_id)
), known AS (
    SELECT rx_id, patient_id, day, max(due) AS due_date
    FROM days JOIN used USING (rx_id)
    WHERE received <= day
    GROUP BY ALL
), alerts AS (
    SELECT rx_id, due_date, patient_id, min(day) AS alert_on
    FROM known
    WHERE due_date <= day - 7
    GROUP BY ALL
)
SELECT *, (SELECT min(received) FROM used WHERE rx_id = a.rx_id AND due > a.due_date) AS closed_on
FROM alerts a
"""
