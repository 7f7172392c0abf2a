"""SQL fragments shared by the DuckDB reference queries."""

NORMALIZED_CLASS = "nullif(lower(trim(drug_class, ' ')), '')"
CLASS_OR_UNKNOWN = f"coalesce({NORMALIZED_CLASS}, 'unknown')"
IN_STUDY_PERIOD = "BETWEEN DATE '2022-01-01' AND DATE '2023-12-31'"
VALID_SCORE = "(NOT isnan(score) AND score BETWEEN 0 AND 1)"

CLASSIFIED_FILLS = f"""(
    SELECT * REPLACE ({NORMALIZED_CLASS} AS drug_class)
    FROM refills
    WHERE patient_id IS NOT NULL AND {NORMALIZED_CLASS} IS NOT NULL
)"""

SUBGROUPS = """(
    SELECT patient_id,
           coalesce((floor(age / 10) * 10)::BIGINT::VARCHAR, 'unknown') AS age_band,
           coalesce(chronic_flag::VARCHAR, 'unknown') AS chronic_flag,
           coalesce(gender_proxy::VARCHAR, 'unknown') AS gender_proxy
    FROM patients
)"""

# Fills with a non-null patient_id, exploded to one row per covered day.
SUPPLIED_DAYS = """(
    SELECT *, fill_date + unnest(range(days_supply))::INT AS day
    FROM refills
    WHERE patient_id IS NOT NULL AND fill_date IS NOT NULL AND days_supply > 0
)"""


def covered_days_sql(
    start_date: str, end_date: str, fills_table: str = "refills"
) -> str:
    """Build a subquery with one row per fill and covered `day` in the inclusive date range."""
    return f"""(
    SELECT *, fill_date + unnest(range(
        greatest(DATE '{start_date}' - fill_date, 0), least(DATE '{end_date}' - fill_date + 1, days_supply)
    ))::INT AS day
    FROM {fills_table}
    WHERE patient_id IS NOT NULL AND fill_date IS NOT NULL AND days_supply > 0
)"""


def cohort_covered_days_sql(
    start_date: str,
    end_date: str,
    fills_table: str = "refills",
    cohort: str = "patients",
) -> str:
    """Build a subquery that counts each patient's covered `days` in the inclusive date range."""
    return f"""(
    SELECT patient_id, count(DISTINCT day) AS days
    FROM {cohort} LEFT JOIN {covered_days_sql(start_date, end_date, fills_table)} USING (patient_id)
    GROUP BY patient_id
)"""


def round_half_up_sql(numerator: str, denominator: str, decimal_places: int) -> str:
    """Build an expression that rounds a ratio of integers exactly, with ties away from zero."""
    scale = 10**decimal_places
    doubled_numerator = f"abs({numerator})::HUGEINT * {2 * scale}"
    rounded_magnitude = (
        f"({doubled_numerator} + ({denominator})) // nullif(2 * ({denominator}), 0)"
    )
    return f"((sign({numerator}) * ({rounded_magnitude}))::DOUBLE / {scale})"


def baseline_drift_sql(values_query: str) -> str:
    """Build a subquery for each period's Kolmogorov-Smirnov distance from its series' first period.

    `values_query` must return (series, period, value) rows. Both empirical CDFs are evaluated at
    every value observed in either period.
    """
    return f"""(
    WITH curves AS (
        SELECT *, cume_dist() OVER (PARTITION BY series, period ORDER BY value) AS share,
               min(period) OVER (PARTITION BY series) AS base_period
        FROM ({values_query}) AS given(series, period, value)
    ), periods AS (
        SELECT series, period, base_period, count(*) AS n, avg(value) AS mean
        FROM curves
        GROUP BY ALL
    ), points AS (
        SELECT DISTINCT p.*, c.value AS x
        FROM periods p
        JOIN curves c ON c.series = p.series AND c.period IN (p.period, p.base_period)
    )
    SELECT p.* EXCLUDE (x), max(abs(coalesce(own.share, 0) - coalesce(base.share, 0)))
    FROM points p
    ASOF LEFT JOIN curves own
        ON own.series = p.series AND own.period = p.period AND p.x >= own.value
    ASOF LEFT JOIN curves base
        ON base.series = p.series AND base.period = p.base_period AND p.x >= base.value
    GROUP BY ALL
)"""


# Coverage gaps of 19 or more days that follow a covered day within the observation period.
LAPSES = f"""
SELECT patient_id, day + 1 AS lapse_start,
       lead(day, 1, DATE '2023-12-31') OVER (PARTITION BY patient_id ORDER BY day) - 1 AS lapse_end,
       (lapse_end - day)::INT AS lapse_days, lapse_end = DATE '2023-12-30' AS ongoing
FROM (
    SELECT DISTINCT patient_id, day
    FROM {covered_days_sql("2022-01-01", "2023-12-30")}
    WHERE fill_date >= DATE '2022-01-01'
)
QUALIFY lapse_days >= 19
"""
