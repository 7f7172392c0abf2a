"""DuckDB reference queries for the jobs in `upkeep`, written as full rebuilds."""

from lapsewatch.plans.features_sql import feature_table_sql
from lapsewatch.plans.shared_sql import cohort_covered_days_sql

LATEST_REFILL_CHANGES = """(
    FROM refill_changes
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY refill_id ORDER BY changed_at DESC, change_id DESC) = 1
)"""

_LATEST_PATIENT_UPDATES = """(
    FROM patient_updates
    WHERE change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC, update_id DESC) = 1
)"""

MERGED_REFILLS = f"""
SELECT DISTINCT * FROM refills ANTI JOIN {LATEST_REFILL_CHANGES} USING (refill_id)
UNION ALL
SELECT * EXCLUDE (change_id, changed_at, change_type)
FROM {LATEST_REFILL_CHANGES}
WHERE change_type = 'upsert'
"""

UPDATED_PATIENTS = f"""
SELECT *, NULL::BIGINT AS last_update_id
FROM patients ANTI JOIN {_LATEST_PATIENT_UPDATES} USING (patient_id)
UNION ALL
SELECT patient_id, age, chronic_flag, gender_proxy, update_id
FROM {_LATEST_PATIENT_UPDATES}
WHERE change_type = 'upsert'
"""

REFRESHED_FEATURES = f"""
WITH new_fills AS ({MERGED_REFILLS}), new_cohort AS ({UPDATED_PATIENTS}), touched AS (
    SELECT patient_id FROM {_LATEST_PATIENT_UPDATES}
    UNION SELECT patient_id FROM refills SEMI JOIN {LATEST_REFILL_CHANGES} USING (refill_id)
    UNION SELECT patient_id FROM {LATEST_REFILL_CHANGES} WHERE change_type = 'upsert'
)
SELECT *, coalesce(patient_id IN (FROM touched), false) AS refreshed
FROM ({feature_table_sql("new_cohort", "new_fills")})
"""

RESTATED_LABELS = f"""
WITH new_fills AS ({MERGED_REFILLS})
SELECT patient_id, was.days AS old_days_covered, now.days AS new_days_covered,
       (was.days < 72)::INT AS old_label, (now.days < 72)::INT AS new_label
FROM {cohort_covered_days_sql("2023-10-02", "2023-12-30")} was
JOIN {cohort_covered_days_sql("2023-10-02", "2023-12-30", "new_fills")} now USING (patient_id)
WHERE old_label <> new_label
"""
