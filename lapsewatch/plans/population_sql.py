"""DuckDB reference queries for the exact (non-approximate) reports in `population`."""

from lapsewatch.plans.shared_sql import (
    SUBGROUPS,
    cohort_covered_days_sql,
    covered_days_sql,
)


def _covered_days_by_period_sql(periods: str) -> str:
    """Build SQL counting covered `days` per patient and period (the `length` days before `stop`)."""
    return f"""(
    SELECT p.patient_id, stop, length, count(day) AS days
    FROM (SELECT patient_id, unnest({periods}, recursive := true) FROM patients) p
    LEFT JOIN (SELECT DISTINCT patient_id, day FROM {covered_days_sql("2022-10-01", "2023-12-31")}) d
        ON d.patient_id = p.patient_id AND day >= stop - length AND day < stop
    GROUP BY ALL
)"""


_MONTH_ENDS = (
    "[{stop: last_day(make_date(2023, m, 1)), length: 90} FOR m IN range(1, 13)]"
)
_WINDOW_LENGTHS = "[{stop: DATE '2023-12-31', length: n} FOR n IN [30, 90, 180, 365]]"
_QUARTERS = (
    "[{stop: DATE '2023-12-31' - back, length: 90} FOR back IN [270, 180, 90, 0]]"
)

ADHERENCE_BY_SUBGROUP = f"""
SELECT coalesce(s.age_band, 'all') AS age_band, coalesce(s.chronic_flag, 'all') AS chronic_flag,
       coalesce(s.gender_proxy, 'all') AS gender_proxy, count(*) AS n_patients,
       count(*) FILTER (days < 72) AS n_non_adherent,
       1 - n_non_adherent / n_patients AS adherence_rate, avg(days / 90) AS mean_pdc_90d
FROM {SUBGROUPS} s JOIN {cohort_covered_days_sql("2023-10-02", "2023-12-30")} USING (patient_id)
GROUP BY CUBE (s.age_band, s.chronic_flag, s.gender_proxy)
HAVING n_patients > 0
"""

ROLLING_PDC = f"""
SELECT patient_id, stop AS as_of, days AS days_covered, days / 90 AS pdc_90d,
       (days < 72)::INT AS non_adherent_90d, days - lag(days) OVER in_time AS days_change,
       (month(stop) - coalesce(max(month(stop)) FILTER (days >= 72) OVER in_time, 0))::INT
           AS lapse_streak
FROM {_covered_days_by_period_sql(_MONTH_ENDS)}
WINDOW in_time AS (PARTITION BY patient_id ORDER BY stop)
"""

LABEL_SENSITIVITY = f"""
SELECT length AS window_days, threshold_pct, count(*) FILTER (flagged) AS n_flagged,
       avg(flagged::INT) AS flagged_share, count(*) FILTER (flagged <> standard) AS n_changed
FROM (
    SELECT *, 100 * days < threshold_pct * length AS flagged,
           bool_or(length = 90 AND days < 72) OVER (PARTITION BY patient_id) AS standard
    FROM (
        SELECT *, unnest([50, 60, 70, 80, 90, 100]) AS threshold_pct
        FROM {_covered_days_by_period_sql(_WINDOW_LENGTHS)}
    )
)
GROUP BY ALL
"""

ADHERENCE_PROJECTION = f"""
WITH RECURSIVE names AS (SELECT unnest(['adherent', 'partial', 'uncovered']) AS state),
history AS MATERIALIZED (
    SELECT state, lead(state) OVER (PARTITION BY patient_id ORDER BY stop) AS next_state
    FROM (
        SELECT *, CASE WHEN days >= 72 THEN 'adherent' WHEN days > 0 THEN 'partial'
                       ELSE 'uncovered' END AS state
        FROM {_covered_days_by_period_sql(_QUARTERS)}
    )
), chances AS MATERIALIZED (
    SELECT state, coalesce(next_state, state) AS next_state,
           count(*) / sum(count(*)) OVER (PARTITION BY state) AS chance
    FROM names LEFT JOIN (FROM history WHERE next_state IS NOT NULL) USING (state)
    GROUP BY state, next_state
), chain AS (
    SELECT 0 AS step, state, count(*) / (SELECT count(*) FROM patients) AS share
    FROM history WHERE next_state IS NULL GROUP BY state
    UNION ALL
    SELECT step + 1, next_state, sum(share * chance)
    FROM chain JOIN chances USING (state) WHERE step < 8 GROUP BY step, next_state
)
SELECT step, state, coalesce(share, 0) AS share
FROM (SELECT unnest(range(9))::INT AS step, state FROM names) LEFT JOIN chain USING (step, state)
"""
