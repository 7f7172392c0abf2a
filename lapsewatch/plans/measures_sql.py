"""DuckDB reference queries for the reports in `measures`. Fills are exploded into daily rows."""

from lapsewatch.plans.shared_sql import (
    SUPPLIED_DAYS,
    cohort_covered_days_sql,
    covered_days_sql,
    round_half_up_sql,
)

_PATIENTS_WITH_FILLS = (
    "(SELECT DISTINCT patient_id FROM refills WHERE patient_id IS NOT NULL)"
)

CLIPPED_PDC = f"""
SELECT patient_id, days AS days_covered, days / 180 AS prior_pdc
FROM {cohort_covered_days_sql("2023-07-04", "2023-12-30", cohort=_PATIENTS_WITH_FILLS)}
"""

CLIPPED_MPR = """
SELECT patient_id, coalesce(sum(days_supply), 0)::BIGINT AS total_days_supply,
       least(total_days_supply / 180, 1) AS prior_mpr
FROM refills
WHERE patient_id IS NOT NULL AND fill_date BETWEEN DATE '2023-07-04' AND DATE '2023-12-31'
GROUP BY patient_id
"""

CLIPPED_LABEL = f"""
SELECT patient_id, days AS days_covered_90d, days / 90 AS pdc_90d,
       (days < 72)::INT AS non_adherent_90d
FROM {cohort_covered_days_sql("2023-10-02", "2023-12-30")}
"""

DISPENSED_PDC = f"""
SELECT patient_id, count(DISTINCT day) AS days_covered, 180 AS window_days,
       {round_half_up_sql("days_covered", "180", 4)} AS prior_pdc
FROM {SUPPLIED_DAYS}
WHERE fill_date >= DATE '2023-07-04'
GROUP BY patient_id
"""

DISPENSED_MPR = f"""
SELECT patient_id, sum(days_supply)::BIGINT AS total_days_supply, 180 AS window_days,
       least({round_half_up_sql("total_days_supply", "180", 4)}, 1) AS prior_mpr
FROM refills
WHERE patient_id IS NOT NULL AND days_supply IS NOT NULL AND fill_date >= DATE '2023-07-04'
GROUP BY patient_id
"""

DISPENSED_LABEL = f"""
SELECT patient_id, count(DISTINCT day) AS days_covered_90d,
       {round_half_up_sql("days_covered_90d", "90", 4)} AS pdc_90d,
       (days_covered_90d < 72)::INT AS non_adherent_90d
FROM patients
LEFT JOIN (FROM {SUPPLIED_DAYS} WHERE fill_date >= DATE '2023-10-02') USING (patient_id)
GROUP BY patient_id
"""

LABEL_DISAGREEMENT = f"""
WITH days AS (
    SELECT patient_id, day <= DATE '2023-12-30' AS inside,
           bool_or(fill_date >= DATE '2023-10-02') AS recent
    FROM {SUPPLIED_DAYS}
    WHERE day >= DATE '2023-10-02'
    GROUP BY patient_id, day
)
SELECT patient_id, count(*) FILTER (inside) AS clipped_days,
       count(*) FILTER (recent) AS dispensed_days,
       count(*) FILTER (inside AND NOT recent) AS carried_in_days,
       count(*) FILTER (recent AND NOT inside) AS future_days,
       (clipped_days < 72)::INT AS clipped_label, (dispensed_days < 72)::INT AS dispensed_label
FROM patients LEFT JOIN days USING (patient_id)
GROUP BY patient_id
HAVING clipped_label <> dispensed_label
"""

GAP_TREND = """
SELECT patient_id, avg(refill_gap_days) AS avg_refill_gap_days,
       stddev_samp(refill_gap_days) AS refill_gap_std, max(refill_gap_days) AS max_refill_gap_days,
       sum(overlap_days)::BIGINT AS total_overlap_days, count(*) AS num_fills,
       avg(CASE WHEN days_ago <= 90 THEN refill_gap_days END) AS recent_avg_gap_90d,
       avg(CASE WHEN days_ago BETWEEN 90 AND 180 THEN refill_gap_days END) AS prior_avg_gap_90d,
       coalesce(recent_avg_gap_90d - prior_avg_gap_90d, 0) AS gap_trend_delta
FROM (SELECT *, DATE '2023-12-31' - fill_date AS days_ago FROM refills)
WHERE patient_id IS NOT NULL
GROUP BY patient_id
"""

ROLLING_GAPS = """
WITH visits AS (
    SELECT DISTINCT patient_id, fill_date, count(*) OVER recent AS n_recent_fills,
           avg(refill_gap_days) OVER recent AS recent_avg_gap_90d,
           avg(refill_gap_days) OVER earlier AS prior_avg_gap_90d
    FROM (SELECT *, fill_date - DATE '2000-01-01' AS day FROM refills)
    WHERE patient_id IS NOT NULL AND fill_date IS NOT NULL
    WINDOW recent AS (PARTITION BY patient_id ORDER BY day RANGE 90 PRECEDING),
           earlier AS (PARTITION BY patient_id ORDER BY day
                       RANGE BETWEEN 180 PRECEDING AND 90 PRECEDING)
)
SELECT patient_id, fill_date,
       (fill_date - lag(fill_date) OVER (PARTITION BY patient_id ORDER BY fill_date))::INT
           AS days_since_previous,
       n_recent_fills, recent_avg_gap_90d, prior_avg_gap_90d,
       coalesce(recent_avg_gap_90d - prior_avg_gap_90d, 0) AS gap_trend_delta
FROM visits
"""

REGIMEN_COMPLEXITY = f"""
SELECT patient_id, len(list_distinct(list(rx_id))) AS num_prescriptions,
       len(list_distinct(list(drug_class))) AS num_drug_classes,
       greatest(num_drug_classes - 1, 0) AS switch_count,
       {round_half_up_sql("sum(days_supply)", "count(days_supply)", 1)} AS avg_days_supply,
       {round_half_up_sql("count(*) FILTER (overlap_days > 0)", "count(*)", 4)} AS pct_fills_with_overlap
FROM refills
WHERE patient_id IS NOT NULL
GROUP BY patient_id
"""

COVERAGE_CALENDAR = f"""
SELECT patient_id, day AS coverage_day, count(*) AS n_fills
FROM {SUPPLIED_DAYS}
WHERE fill_date >= DATE '2023-07-04'
GROUP BY ALL
"""

COVERAGE_EPISODES = f"""
WITH runs AS (
    SELECT patient_id, min(day) AS start_date, max(day) AS end_date,
           count(DISTINCT refill_id) AS n_fills
    FROM (
        SELECT patient_id, refill_id, day,
               day - (dense_rank() OVER (PARTITION BY patient_id ORDER BY day))::INT AS run
        FROM {SUPPLIED_DAYS}
    )
    GROUP BY patient_id, run
)
SELECT patient_id, (row_number() OVER in_time)::INT AS episode_no, start_date, end_date,
       (end_date - start_date + 1)::INT AS n_days, n_fills,
       (start_date - lag(end_date) OVER in_time - 1)::INT AS gap_before_days
FROM runs
WINDOW in_time AS (PARTITION BY patient_id ORDER BY start_date)
"""

CLIPPED_INTERVALS = f"""
SELECT refill_id, patient_id, min(day) AS first_day, max(day) AS last_day,
       count(DISTINCT day)::INT AS days_inside, (first_day - fill_date)::INT AS days_before,
       days_supply - days_inside - days_before AS days_after
FROM {covered_days_sql("2023-07-04", "2023-12-30")}
GROUP BY refill_id, patient_id, fill_date, days_supply
"""
