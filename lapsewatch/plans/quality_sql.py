"""DuckDB reference queries for the jobs in `quality`."""

from lapsewatch.plans.shared_sql import IN_STUDY_PERIOD, NORMALIZED_CLASS
from lapsewatch.study import DRUG_CLASSES

VALIDATION_COUNTS = f"""
WITH counts AS (
    SELECT count(*) AS n_rows,
           count(*) FILTER (r.patient_id IS NULL) AS missing_patient,
           count(*) FILTER (r.rx_id IS NULL) AS missing_rx,
           count(*) FILTER (r.fill_date IS NULL) AS missing_date,
           count(*) FILTER (r.days_supply IS NULL) AS missing_supply,
           count(r.patient_id) - count(p.patient_id) AS unknown_patient,
           count(r.rx_id) - count(x.rx_id) AS unknown_rx,
           count(*) FILTER (r.patient_id <> x.patient_id) AS patient_mismatch,
           count(*) FILTER (r.fill_date < x.rx_start_date) AS before_rx_start,
           count(*) FILTER (r.fill_date NOT {IN_STUDY_PERIOD}) AS outside_period,
           count(*) FILTER (r.days_supply NOT IN (30, 60, 90)) AS unusual_supply,
           count(*) FILTER (r.drug_class NOT IN {DRUG_CLASSES}) AS unknown_class,
           count(*) - count(DISTINCT r.refill_id) AS repeated_row
    FROM refills r
    LEFT JOIN patients p ON p.patient_id = r.patient_id
    LEFT JOIN prescriptions x ON x.rx_id = r.rx_id
)
SELECT check_name, n_rows, n_failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME check_name VALUE n_failed)
"""

CLEAN_REFILLS = f"""
SELECT DISTINCT * REPLACE ({NORMALIZED_CLASS} AS drug_class),
       date_trunc('month', fill_date)::DATE AS fill_month
FROM refills
WHERE patient_id IN (SELECT patient_id FROM patients) AND days_supply > 0 AND fill_date {IN_STUDY_PERIOD}
"""

MISREPORTED_FILLS = """
WITH placed AS (
    SELECT *, row_number() OVER rx - 1 AS place,
           fill_date - lag(fill_date) OVER rx - lag(days_supply) OVER rx AS days_late
    FROM (SELECT DISTINCT * FROM refills)
    WHERE rx_id IS NOT NULL AND fill_date IS NOT NULL AND days_supply IS NOT NULL
    WINDOW rx AS (PARTITION BY rx_id ORDER BY fill_date, days_supply, refill_id)
)
SELECT refill_id, rx_id, fill_number, refill_gap_days, overlap_days,
       place::INT AS true_fill_number, greatest(days_late, 0)::INT AS true_gap_days,
       greatest(-days_late, 0)::INT AS true_overlap_days
FROM placed
WHERE fill_number IS DISTINCT FROM true_fill_number
   OR refill_gap_days IS DISTINCT FROM true_gap_days
   OR overlap_days IS DISTINCT FROM true_overlap_days
"""
