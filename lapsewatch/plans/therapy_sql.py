"""DuckDB reference queries for the exact (non-approximate) reports in `therapy`."""

from lapsewatch.plans.shared_sql import (
    CLASS_OR_UNKNOWN,
    CLASSIFIED_FILLS,
    IN_STUDY_PERIOD,
    covered_days_sql,
)

_WINDOW_DAYS = covered_days_sql("2023-07-04", "2023-12-30", CLASSIFIED_FILLS)

_THERAPIES = f"""(
    SELECT patient_id, drug_class, min(fill_date) AS first_fill, max(fill_date) AS last_fill,
           max(fill_date + days_supply) AS supply_end
    FROM {CLASSIFIED_FILLS}
    WHERE days_supply > 0 AND fill_date <= DATE '2023-12-31'
    GROUP BY ALL
)"""

PDC_BY_CLASS = f"""
WITH days AS {_WINDOW_DAYS}
SELECT patient_id, drug_class, count(DISTINCT day) AS days_covered, days_covered / 180 AS pdc,
       days_covered < 144 AND patient_id IN (
           SELECT patient_id FROM days GROUP BY patient_id HAVING count(DISTINCT day) >= 144
       ) AS hidden_lapse
FROM (SELECT DISTINCT patient_id, drug_class FROM {CLASSIFIED_FILLS})
LEFT JOIN days USING (patient_id, drug_class)
GROUP BY patient_id, drug_class
"""

YEARLY_ADHERENCE_RATES = f"""
WITH therapies AS (
    SELECT drug_class, count(DISTINCT day) AS days, DATE '2024-01-01' - min(fill_date) AS period,
           count(DISTINCT fill_date) >= 2 AND period >= 91 AS is_measured
    FROM {covered_days_sql("2023-01-01", "2023-12-31", CLASSIFIED_FILLS)}
    SEMI JOIN patients USING (patient_id)
    WHERE year(fill_date) = 2023
    GROUP BY patient_id, drug_class
)
SELECT drug_class, count(*) AS n_patients, count(*) FILTER (is_measured) AS n_measured,
       count(*) FILTER (is_measured AND 5 * days >= 4 * period) AS n_adherent,
       n_adherent / nullif(n_measured, 0) AS adherence_rate,
       avg(days / period) FILTER (is_measured) AS mean_pdc
FROM therapies
GROUP BY drug_class
"""

CARRYOVER_PDC = f"""
WITH RECURSIVE fills AS MATERIALIZED (
    SELECT *, fill_date - DATE '2023-12-31' AS day,
           row_number() OVER (PARTITION BY patient_id, drug_class ORDER BY fill_date) AS place
    FROM (
        SELECT patient_id, drug_class, fill_date, sum(days_supply)::BIGINT AS days_supply
        FROM (SELECT DISTINCT * FROM {CLASSIFIED_FILLS})
        WHERE days_supply > 0 AND fill_date < DATE '2023-12-31'
        GROUP BY ALL
    )
), shifted AS (
    SELECT patient_id, drug_class, place, day AS begins, day + days_supply AS ends
    FROM fills WHERE place = 1
    UNION ALL
    SELECT f.patient_id, f.drug_class, f.place, greatest(f.day, s.ends),
           greatest(f.day, s.ends) + f.days_supply
    FROM shifted s
    JOIN fills f
        ON f.patient_id = s.patient_id AND f.drug_class = s.drug_class AND f.place = s.place + 1
)
SELECT patient_id, drug_class, coalesce(plain, 0) AS plain_days,
       sum(greatest(least(ends, 0) - greatest(begins, -180), 0))::BIGINT AS carryover_days,
       carryover_days / 180 AS carryover_pdc, greatest(max(ends), 0) AS stock_left
FROM shifted
LEFT JOIN (
    SELECT patient_id, drug_class, count(DISTINCT day) AS plain FROM {_WINDOW_DAYS} GROUP BY ALL
) USING (patient_id, drug_class)
GROUP BY patient_id, drug_class, plain
"""

CONCURRENT_THERAPY = f"""
SELECT patient_id, coalesce(max(burden), 0)::INT AS max_concurrent_classes,
       count(*) FILTER (burden = 1) AS days_on_one, count(*) FILTER (burden = 2) AS days_on_two,
       count(*) FILTER (burden > 2) AS days_on_three_plus,
       coalesce(sum(burden), 0) / 180 AS mean_classes
FROM patients
LEFT JOIN (
    SELECT patient_id, day, count(DISTINCT drug_class) AS burden FROM {_WINDOW_DAYS} GROUP BY ALL
) USING (patient_id)
GROUP BY patient_id
"""

CLASS_SWITCHES = f"""
SELECT patient_id, a.drug_class AS from_class, b.drug_class AS to_class,
       b.first_fill AS switch_date, (b.first_fill - a.supply_end)::INT AS days_between
FROM {_THERAPIES} a JOIN {_THERAPIES} b USING (patient_id)
WHERE a.supply_end <= DATE '2023-12-31' AND b.first_fill > a.last_fill AND days_between <= 30
"""

REFILL_REMINDERS = f"""
SELECT patient_id, drug_class, last_fill AS last_fill_date, supply_end AS due_date,
       (DATE '2023-12-31' - supply_end)::INT AS days_overdue,
       CASE WHEN days_overdue > 0 THEN 'overdue' ELSE 'due' END AS status
FROM {_THERAPIES} SEMI JOIN patients USING (patient_id)
WHERE days_overdue BETWEEN -7 AND 30
"""

PERSISTENCE_CURVE = f"""
WITH days AS (
    SELECT *, lead(day, 1, DATE '2023-12-31') OVER (
        PARTITION BY patient_id, drug_class ORDER BY day
    ) AS next_day
    FROM (
        SELECT DISTINCT patient_id, drug_class, day
        FROM {covered_days_sql("2022-01-01", "2023-12-30", CLASSIFIED_FILLS)}
        WHERE fill_date >= DATE '2022-01-01'
    )
), therapies AS (
    SELECT drug_class, min(day + 1) FILTER (next_day - day > 60) AS stopped_on,
           (coalesce(stopped_on, DATE '2023-12-31') - min(day))::INT AS duration_days
    FROM days
    GROUP BY patient_id, drug_class
), steps AS (
    SELECT drug_class, duration_days,
           (sum(count(*)) OVER (PARTITION BY drug_class ORDER BY duration_days DESC))::BIGINT
               AS n_at_risk,
           count(stopped_on) AS n_stopped
    FROM therapies
    GROUP BY drug_class, duration_days
)
SELECT *, product(1 - n_stopped / n_at_risk) OVER (PARTITION BY drug_class ORDER BY duration_days)
              AS persistence
FROM steps
WHERE n_stopped > 0
"""

DAILY_CENSUS = f"""
SELECT drug_class, day AS census_day, count(*) AS n_covered,
       count(*) FILTER (earlier IS DISTINCT FROM day - 1) AS n_starting,
       count(*) FILTER (later IS DISTINCT FROM day + 1) AS n_ending
FROM (
    SELECT *, lag(day) OVER therapy AS earlier, lead(day) OVER therapy AS later
    FROM (
        SELECT DISTINCT patient_id, drug_class, day
        FROM {covered_days_sql("2021-12-01", "2024-01-31", CLASSIFIED_FILLS)}
    )
    WINDOW therapy AS (PARTITION BY patient_id, drug_class ORDER BY day)
)
WHERE day {IN_STUDY_PERIOD}
GROUP BY drug_class, day
"""

FIRST_FILL_DELAY = f"""
WITH pickups AS (
    SELECT rx_id, fill_date FROM refills UNION ALL SELECT rx_id, fill_date FROM claims
), delays AS (
    SELECT {CLASS_OR_UNKNOWN} AS drug_class,
           date_trunc('month', rx_start_date)::DATE AS start_month,
           (SELECT min(fill_date) FROM pickups
            WHERE rx_id = p.rx_id AND fill_date BETWEEN p.rx_start_date AND DATE '2023-12-31')
           - rx_start_date AS delay
    FROM prescriptions p
    WHERE rx_start_date {IN_STUDY_PERIOD}
)
SELECT drug_class, start_month, count(*) AS n_prescriptions, count(*) - count(delay) AS n_unfilled,
       count(*) FILTER (delay <= 30) AS n_within_30d, avg(delay) AS mean_delay_days
FROM delays
GROUP BY ALL
"""
