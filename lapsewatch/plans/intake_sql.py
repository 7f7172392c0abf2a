"""DuckDB reference queries for the jobs in `intake`."""

from lapsewatch.plans.intake import RAW_TABLES
from lapsewatch.plans.shared_sql import IN_STUDY_PERIOD, NORMALIZED_CLASS
from lapsewatch.plans.upkeep_sql import MERGED_REFILLS, LATEST_REFILL_CHANGES
from lapsewatch.sources.schemas import INPUT_TABLES, REFILLS

RAW_TABLE_PROFILE = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_no,
       count(*) AS n_rows, count(*) - count({column}) AS n_null,
       count(DISTINCT {column}) AS n_distinct
FROM {table}"""
    for table in RAW_TABLES
    for position, column in enumerate(INPUT_TABLES[table].names, 1)
)

_LINE_PATTERN = ",".join(['("(?:[^"]|"")*"|[^,"][^,]*|)'] * len(REFILLS))
_FIELD_EXTRACT_EXPRS = ", ".join(
    f"regexp_extract(line_text, '^{_LINE_PATTERN}$', {n})" for n in range(1, 10)
)

PARSED_REFILL_LINES = f"""
WITH cut AS (
    SELECT line_id, file_name, regexp_full_match(line_text, '{_LINE_PATTERN}') AS is_whole,
           [{_FIELD_EXTRACT_EXPRS}] AS raw
    FROM refill_lines
    WHERE line_text NOT IN ('', '{",".join(REFILLS.names)}')
), unquoted AS (
    SELECT *, [nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
               FOR x IN raw] AS f
    FROM cut
), judged AS (
    SELECT line_id, file_name, f, CASE
        WHEN NOT is_whole THEN 'bad_shape'
        WHEN f[1] IS NULL OR f[3] IS NULL THEN 'missing_key'
        WHEN try_cast(f[5] AS DATE) IS NULL OR f[5] LIKE '0000%'
             OR NOT regexp_full_match(f[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'bad_date'
        WHEN f[6] IS NULL OR len([x FOR x IN f[6:9] IF x IS NOT NULL AND (
             try_cast(x AS INT) IS NULL OR NOT regexp_full_match(x, '[+-]?[0-9]+'))]) > 0
             THEN 'bad_number'
        ELSE 'ok' END AS status
    FROM unquoted
)
SELECT line_id, file_name, status, f[1] AS refill_id, f[2] AS rx_id, f[3] AS patient_id,
       f[4] AS drug_class, f[5]::DATE AS fill_date, f[6]::INT AS days_supply,
       f[7]::INT AS fill_number, f[8]::INT AS refill_gap_days, f[9]::INT AS overlap_days
FROM (SELECT * REPLACE (CASE WHEN status = 'ok' THEN f END AS f) FROM judged)
"""

ENRICHED_CLAIMS = """
SELECT DISTINCT claim_no, rx_id, patient_id, drug_class, fill_date,
       coalesce(claims.days_supply, prescriptions.days_supply) AS days_supply, age, chronic_flag
FROM claims JOIN prescriptions USING (rx_id) JOIN patients USING (patient_id)
"""

REFILLS_FROM_CLAIMS = f"""
WITH attached AS (
    SELECT DISTINCT claim_no, rx_id, patient_id, drug_class, fill_date,
           coalesce(claims.days_supply, prescriptions.days_supply) AS days_supply
    FROM claims JOIN prescriptions USING (rx_id)
    WHERE fill_date {IN_STUDY_PERIOD}
), placed AS (
    SELECT *, row_number() OVER rx - 1 AS place,
           fill_date - lag(fill_date) OVER rx - lag(days_supply) OVER rx AS days_late
    FROM attached
    WHERE days_supply > 0
    WINDOW rx AS (PARTITION BY rx_id ORDER BY fill_date, days_supply, claim_no)
)
SELECT 'RF' || printf('%07d', claim_no) AS refill_id, rx_id, patient_id, drug_class, fill_date,
       days_supply, place::INT AS fill_number, greatest(days_late, 0)::INT AS refill_gap_days,
       greatest(-days_late, 0)::INT AS overlap_days
FROM placed
"""

FILL_HISTORY = f"""
WITH offered AS (
    SELECT *, 'stored' AS source FROM ({MERGED_REFILLS})
    UNION ALL BY NAME SELECT *, 'file' AS source FROM ({PARSED_REFILL_LINES}) WHERE status = 'ok'
    UNION ALL BY NAME SELECT *, 'claim' AS source FROM ({REFILLS_FROM_CLAIMS})
), taken AS (
    FROM offered
    WHERE refill_id NOT IN (SELECT refill_id FROM {LATEST_REFILL_CHANGES} WHERE change_type = 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY refill_id
        ORDER BY list_position(['stored', 'file', 'claim'], source), line_id DESC
    ) = 1
), placed AS (
    SELECT *, row_number() OVER rx - 1 AS place,
           fill_date - lag(fill_date) OVER rx - lag(days_supply) OVER rx AS days_late
    FROM taken SEMI JOIN patients USING (patient_id)
    WHERE days_supply > 0 AND fill_date {IN_STUDY_PERIOD}
    WINDOW rx AS (PARTITION BY rx_id ORDER BY fill_date, days_supply, refill_id)
)
SELECT refill_id, rx_id, patient_id, {NORMALIZED_CLASS} AS drug_class, fill_date, days_supply,
       if(rx_id IS NULL, NULL, place)::INT AS fill_number,
       if(rx_id IS NULL, NULL, greatest(days_late, 0))::INT AS refill_gap_days,
       if(rx_id IS NULL, NULL, greatest(-days_late, 0))::INT AS overlap_days, source
FROM placed
"""

CLAIM_ARRIVAL_LAG = f"""
SELECT date_trunc('month', fill_date)::DATE AS fill_month, count(*) AS n_claims,
       avg((days <= 7)::INT) AS within_7d, avg((days <= 30)::INT) AS within_30d,
       avg((days <= 90)::INT) AS within_90d,
       list_sort(list(days))[(95 * count(*) + 99) // 100]::INT AS p95_lag_days,
       max(days)::INT AS max_lag_days
FROM (SELECT DISTINCT *, received_at::DATE - fill_date AS days FROM claims)
WHERE fill_date {IN_STUDY_PERIOD}
GROUP BY fill_month
"""

DUPLICATE_LINKS = f"""
WITH history AS MATERIALIZED ({FILL_HISTORY}), candidates AS (
    SELECT a.refill_id AS id, b.refill_id AS other_id, patient_id, a.source, b.source AS other_source,
           list_count(list_filter(
               [a.rx_id = b.rx_id, a.drug_class = b.drug_class, a.days_supply = b.days_supply],
               lambda agrees: agrees
           ))::INT AS n_agree,
           abs(a.fill_date - b.fill_date)::INT AS days_apart
    FROM history a JOIN history b USING (patient_id)
    WHERE a.source <> b.source AND abs(a.fill_date - b.fill_date) <= 3
), best AS (
    FROM (
        FROM candidates
        WHERE n_agree >= 2
        QUALIFY rank() OVER (PARTITION BY id, other_source ORDER BY n_agree DESC, days_apart) = 1
    )
    QUALIFY count(*) OVER (PARTITION BY id, other_source) = 1
)
SELECT a.id AS original_id, b.id AS duplicate_id, a.patient_id, a.source AS original_source,
       b.source AS duplicate_source, a.n_agree, a.days_apart
FROM best a JOIN best b ON a.id = b.other_id AND a.other_id = b.id
WHERE a.source = 'stored' OR b.source = 'claim'
"""
