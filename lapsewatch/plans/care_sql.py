"""DuckDB reference queries for the jobs in `care`."""

from lapsewatch.plans.shared_sql import covered_days_sql


def _calendar_sql(first_day: str) -> str:
    """Build a subquery of `covered` and `in_care` per patient-day, `first_day` through 2023-12-30."""
    return f"""(
    SELECT *,
           EXISTS (
               FROM {covered_days_sql(first_day, "2023-12-30")} f
               WHERE f.patient_id = d.patient_id AND f.day = d.day
           ) AS covered,
           EXISTS (
               FROM hospital_stays s
               WHERE s.patient_id = d.patient_id
                 AND d.day BETWEEN first_day AND coalesce(last_day, DATE '9999-12-31')
           ) AS in_care
    FROM (
        SELECT patient_id, chronic_flag,
               DATE '{first_day}' + unnest(range(DATE '2023-12-31' - DATE '{first_day}'))::INT AS day
        FROM patients
    ) d
)"""


HOME_ADHERENCE = f"""
SELECT *, plain_label = 1 AND coalesce(non_adherent_90d, 0) = 0 AS excused
FROM (
    SELECT patient_id, count(*) FILTER (in_care) AS care_days,
           avg(covered::INT) FILTER (NOT in_care) AS prior_pdc,
           count(*) FILTER (in_care AND recent) AS care_days_90d,
           avg(covered::INT) FILTER (NOT in_care AND recent) AS pdc_90d,
           (sum(5 * covered::INT - 4) FILTER (NOT in_care AND recent) < 0)::INT AS non_adherent_90d,
           (count(*) FILTER (covered AND recent) < 72)::INT AS plain_label
    FROM (SELECT *, day >= DATE '2023-10-02' AS recent FROM {_calendar_sql("2023-07-04")})
    GROUP BY patient_id
)
"""

ADMISSION_RATES = f"""
WITH days AS (
    SELECT *, bool_or(covered) OVER before AS followed, lag(in_care) OVER in_time AS was_in_care,
           day - 1 - max(day) FILTER (covered OR in_care) OVER before AS days_without
    FROM {_calendar_sql("2022-01-01")}
    WINDOW in_time AS (PARTITION BY patient_id ORDER BY day),
           before AS (
               PARTITION BY patient_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )
), rates AS (
    SELECT coalesce(chronic_flag::VARCHAR, 'unknown') AS chronic_flag,
           CASE WHEN days_without = 0 THEN 'covered' WHEN days_without <= 18 THEN 'gap'
                ELSE 'lapse' END AS exposure,
           count(DISTINCT patient_id) AS n_patients, count(*) AS n_days,
           count(*) FILTER (in_care) AS n_admissions, 1000 * n_admissions / n_days AS rate
    FROM days
    WHERE followed AND NOT was_in_care
    GROUP BY 1, 2
)
SELECT *,
       rate / nullif(max(rate) FILTER (exposure = 'covered') OVER (PARTITION BY chronic_flag), 0)
           AS rate_ratio
FROM rates
"""
