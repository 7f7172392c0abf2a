"""DuckDB reference queries for the jobs in `risk`, covering results that need no model fitting."""

from lapsewatch.plans.features_sql import FEATURE_TABLE
from lapsewatch.plans.shared_sql import VALID_SCORE, covered_days_sql
from lapsewatch.study import MODEL_INPUTS

_INPUT_VALUE = " ".join(f"WHEN '{name}' THEN {name}::DOUBLE" for name in MODEL_INPUTS)

_CONTRIBUTIONS = f"""(
    SELECT *, coalesce(term.weight * (x - term.center)
                       / CASE WHEN term.spread = 0 THEN 1 ELSE term.spread END, 0) AS contribution
    FROM (
        SELECT scorecard, patient_id, num_fills, intercept, place, term,
               CASE term.feature {_INPUT_VALUE} END AS x
        FROM (
            SELECT *, unnest(list_append(terms, NULL)) AS term,
                   unnest(range(len(terms) + 1)) AS place
            FROM (
                SELECT *, unnest((SELECT list(scorecards) FROM scorecards), max_depth := 2)
                FROM ({FEATURE_TABLE})
            )
        )
    )
)"""

SCORES_WITH_FILL_COUNTS = f"""
SELECT scorecard, patient_id, num_fills, 1 / (1 + exp(-(intercept + sum(contribution)))) AS score,
       (score > 0.5)::INT AS prediction
FROM {_CONTRIBUTIONS}
GROUP BY scorecard, patient_id, num_fills, intercept
"""

SCORECARD_SCORES = f"SELECT * EXCLUDE (num_fills) FROM ({SCORES_WITH_FILL_COUNTS})"

RISK_DRIVERS = f"""
SELECT scorecard, patient_id,
       (row_number() OVER (of_patient ORDER BY contribution DESC, place))::INT AS driver_no,
       term.feature AS feature, x AS feature_value, contribution
FROM {_CONTRIBUTIONS}
WINDOW of_patient AS (PARTITION BY scorecard, patient_id)
QUALIFY driver_no <= 3 AND contribution > 0 AND intercept + sum(contribution) OVER of_patient > 0
"""

OUTREACH_LIST = f"""
WITH latest AS (
    FROM score_log
    WHERE {VALID_SCORE} AND patient_id IN (SELECT patient_id FROM patients)
    QUALIFY row_number() OVER (
        PARTITION BY model_name, patient_id ORDER BY scored_on DESC, score_id DESC
    ) = 1
)
SELECT model_name,
       (row_number() OVER (PARTITION BY model_name ORDER BY score DESC, patient_id))::INT
           AS priority,
       patient_id, score, scored_on, supply_end
FROM latest
LEFT JOIN (
    SELECT patient_id, max(fill_date + days_supply) AS supply_end
    FROM refills
    WHERE fill_date <= DATE '2023-12-31' AND days_supply > 0
    GROUP BY patient_id
) USING (patient_id)
WHERE score > 0.5
QUALIFY priority <= 100
"""

# Durations and event indicators for the survival model. A gap only counts after a covered day.
TIMES_TO_LAPSE = f"""
WITH covered AS (
    SELECT DISTINCT as_of, patient_id, day - as_of AS day
    FROM {covered_days_sql("2023-01-04", "2023-12-30")},
         (VALUES (DATE '2023-01-05'), (DATE '2023-07-04')) AS anchors(as_of)
), followed AS (
    SELECT *, lead(day, 1, 999) OVER (PARTITION BY as_of, patient_id ORDER BY day) - day - 1 AS gap
    FROM covered
    WHERE day >= -1
)
SELECT as_of, patient_id, least(min(day + 1) FILTER (gap >= 19), 162)::INT AS duration_days,
       (duration_days <= 161)::INT AS lapsed
FROM followed SEMI JOIN patients USING (patient_id)
GROUP BY as_of, patient_id
HAVING min(day) = -1
"""
