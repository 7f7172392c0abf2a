"""DuckDB reference queries for the exact (non-approximate) reports in `monitoring`."""

from lapsewatch.functions.numbers import TAIL_COEFFICIENTS, TAIL_SCALE
from lapsewatch.plans.shared_sql import (
    LAPSES,
    SUBGROUPS,
    SUPPLIED_DAYS,
    VALID_SCORE,
    baseline_drift_sql,
    round_half_up_sql,
)

_LABELLED_SCORES = f"(FROM score_log WHERE {VALID_SCORE} AND outcome IN (0, 1))"

_CONFUSION_COUNTS = """count(*) FILTER (outcome = 1 AND score > 0.5) AS tp,
           count(*) FILTER (outcome = 0 AND score > 0.5) AS fp,
           count(*) FILTER (outcome = 1 AND score <= 0.5) AS fn,
           count(*) FILTER (outcome = 0 AND score <= 0.5) AS tn"""

# The AUC is computed from the Mann-Whitney rank sum, using midranks for ties.
_METRICS = f"""(
    WITH ranked AS (
        SELECT *, rank() OVER rising + count(*) OVER rising AS twice_rank,
               avg(outcome) OVER (PARTITION BY model_name ORDER BY score DESC) AS precision_here
        FROM {_LABELLED_SCORES}
        WINDOW rising AS (PARTITION BY model_name ORDER BY score)
    ), counts AS (
        SELECT model_name, {_CONFUSION_COUNTS}, tp + fn AS p, fp + tn AS n,
               sum(twice_rank * outcome) - p * (p + 1) AS twice_won,
               coalesce(avg(precision_here) FILTER (outcome = 1), 0) AS mean_precision
        FROM ranked
        GROUP BY model_name
    )
    SELECT model_name, p + n AS n_scores, {round_half_up_sql("twice_won", "2 * p * n", 4)} AS roc_auc,
           round(mean_precision::DECIMAL(18, 13), 4)::DOUBLE AS avg_precision,
           coalesce({round_half_up_sql("tp", "tp + fp", 4)}, 0) AS precision_1,
           coalesce({round_half_up_sql("tp", "p", 4)}, 0) AS recall_1,
           coalesce({round_half_up_sql("2 * tp", "2 * tp + fp + fn", 4)}, 0) AS f1_1,
           {round_half_up_sql("tp + tn", "p + n", 4)} AS accuracy
    FROM counts
)"""

HEADLINE_METRICS = f"SELECT * EXCLUDE (n_scores) FROM {_METRICS}"

LEAGUE_TABLE = f"""
SELECT model_name, n_scores,
       round(m.roc_auc::DECIMAL(9, 4), 3)::DOUBLE AS roc_auc,
       round(f1_1::DECIMAL(9, 4), 3)::DOUBLE AS f1_1,
       round(recall_1::DECIMAL(9, 4), 3)::DOUBLE AS recall_1,
       round(precision_1::DECIMAL(9, 4), 3)::DOUBLE AS precision_1,
       CASE WHEN m.roc_auc IS NOT NULL THEN rank() OVER (ORDER BY m.roc_auc DESC) END::INT
           AS auc_rank
FROM {_METRICS} m
"""

CONFUSION_MATRIX = f"""
SELECT model_name, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted,
       unnest([tn, fp, fn, tp]) AS n
FROM (SELECT model_name, {_CONFUSION_COUNTS} FROM {_LABELLED_SCORES} GROUP BY model_name)
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS (
    SELECT model_name, ['Adherent', 'Non-Adherent'][class + 1] AS entry,
           coalesce(avg(is_right) FILTER (predicted = class), 0) AS precision,
           coalesce(avg(is_right) FILTER (outcome = class), 0) AS recall,
           coalesce(2 * precision * recall / nullif(precision + recall, 0), 0) AS f1,
           count(*) FILTER (outcome = class) AS support, avg(is_right) AS accuracy
    FROM (
        SELECT *, unnest([0, 1]) AS class, (score > 0.5)::INT AS predicted,
               (predicted = outcome)::INT AS is_right
        FROM {_LABELLED_SCORES}
    )
    GROUP BY model_name, class
)
FROM classes
UNION ALL
SELECT model_name, 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT,
       max(accuracy)
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted avg', weighted_avg(precision, support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
"""

SUBGROUP_FAIRNESS = f"""
WITH kept AS (FROM {_LABELLED_SCORES} JOIN {SUBGROUPS} USING (patient_id)), cells AS (
    SELECT model_name, attribute, subgroup, {_CONFUSION_COUNTS}
    FROM (UNPIVOT kept ON age_band, chronic_flag, gender_proxy INTO NAME attribute VALUE subgroup)
    GROUP BY ALL
)
SELECT model_name, attribute, subgroup, tp + fp + fn + tn AS n, tp + fn AS n_positive,
       tp / nullif(tp + fn, 0) AS recall, tp / nullif(tp + fp, 0) AS precision,
       fp / nullif(fp + tn, 0) AS false_positive_rate, recall - overall AS recall_gap
FROM cells
JOIN (
    SELECT model_name, avg((score > 0.5)::INT) FILTER (outcome = 1) AS overall
    FROM kept
    GROUP BY model_name
) USING (model_name)
"""

THRESHOLD_SWEEP = f"""
SELECT *, tp / (tp + fp) AS precision, tp / nullif(tp + fn, 0) AS recall
FROM (
    SELECT DISTINCT model_name, dense_rank() OVER falling AS step_no, score AS threshold,
           (sum(outcome) OVER falling)::BIGINT AS tp, (sum(1 - outcome) OVER falling)::BIGINT AS fp,
           (sum(outcome) OVER model)::BIGINT - tp AS fn,
           (sum(1 - outcome) OVER model)::BIGINT - fp AS tn
    FROM {_LABELLED_SCORES}
    WINDOW model AS (PARTITION BY model_name),
           falling AS (PARTITION BY model_name ORDER BY score DESC)
)
"""

ROC_CURVE = f"""
WITH corners AS (
    SELECT model_name, threshold, fp / (fp + tn) AS fpr, tp / (tp + fn) AS tpr
    FROM ({THRESHOLD_SWEEP})
    WHERE tp + fn > 0 AND fp + tn > 0
    WINDOW steps AS (PARTITION BY model_name ORDER BY step_no)
    QUALIFY NOT coalesce(2 * tp = lag(tp) OVER steps + lead(tp) OVER steps
                         AND 2 * fp = lag(fp) OVER steps + lead(fp) OVER steps, false)
)
SELECT model_name,
       row_number() OVER (PARTITION BY model_name ORDER BY threshold DESC) - 1 AS point_no,
       threshold, fpr, tpr
FROM (FROM corners UNION ALL SELECT DISTINCT model_name, 'inf'::DOUBLE, 0, 0 FROM corners)
"""

CHEAPEST_THRESHOLDS = f"""
WITH models AS (SELECT model_name, {_CONFUSION_COUNTS} FROM {_LABELLED_SCORES} GROUP BY model_name), candidates AS (
    SELECT *, unnest([1, 2, 5, 10]) AS cost_ratio
    FROM (
        SELECT model_name, threshold, tp + fp AS n_flagged, fp, fn FROM ({THRESHOLD_SWEEP})
        UNION ALL SELECT model_name, NULL, 0, 0, tp + fn FROM models
    )
)
SELECT model_name, cost_ratio, threshold, n_flagged, c.fp, c.fn,
       c.fp + cost_ratio * c.fn AS total_cost, m.fp + cost_ratio * m.fn AS default_cost
FROM candidates c JOIN models m USING (model_name)
QUALIFY row_number() OVER (PARTITION BY model_name, cost_ratio ORDER BY total_cost, n_flagged) = 1
"""

DECILE_GAINS = f"""
SELECT model_name, decile, count(*) AS n, sum(outcome)::BIGINT AS n_positive,
       min(score) AS min_score,
       sum(sum(outcome)) OVER (PARTITION BY model_name ORDER BY decile) / nullif(positives, 0)
           AS captured_share,
       avg(outcome) / nullif(positive_share, 0) AS lift
FROM (
    SELECT *, sum(outcome) OVER model AS positives, avg(outcome) OVER model AS positive_share,
           (1 + 10 * (rank() OVER (model ORDER BY score DESC) - 1) // count(*) OVER model)::INT
               AS decile
    FROM {_LABELLED_SCORES}
    WINDOW model AS (PARTITION BY model_name)
)
GROUP BY model_name, decile, positives, positive_share
"""

SCORE_HISTOGRAM = f"""
WITH ranges AS (
    SELECT model_name, outcome, count(*) AS total,
           CASE WHEN min(score) = max(score) THEN 0.5 ELSE 0 END AS margin,
           min(score) - margin AS a, max(score) + margin AS b
    FROM {_LABELLED_SCORES}
    GROUP BY model_name, outcome
), filled AS (
    SELECT model_name, outcome, least(floor((30 * (score - a)) / (b - a)), 29) AS bin,
           count(*) AS found
    FROM {_LABELLED_SCORES} JOIN ranges USING (model_name, outcome)
    GROUP BY ALL
)
SELECT model_name, outcome, every.bin, a + every.bin * (b - a) / 30 AS lo,
       a + (every.bin + 1) * (b - a) / 30 AS hi, coalesce(found, 0) AS n,
       n / total / ((b - a) / 30) AS density
FROM (SELECT *, unnest(range(30))::INT AS bin FROM ranges) every
LEFT JOIN filled USING (model_name, outcome, bin)
"""

CALIBRATION_TABLE = f"""
WITH bins AS (
    SELECT model_name, least(floor(10 * score), 9)::INT AS bin, count(*) AS n,
           avg(score) AS mean_score, avg(outcome) AS observed_rate
    FROM {_LABELLED_SCORES}
    GROUP BY ALL
)
FROM bins
JOIN (SELECT model_name, avg((score - outcome) ** 2) AS brier FROM {_LABELLED_SCORES} GROUP BY ALL)
    USING (model_name)
JOIN (
    SELECT model_name, weighted_avg(abs(mean_score - observed_rate), n) AS calibration_error
    FROM bins
    GROUP BY model_name
) USING (model_name)
"""

_MONTHLY_SCORES = f"""
SELECT model_name, date_trunc('month', scored_on)::DATE, score FROM score_log WHERE {VALID_SCORE}
"""

SCORE_DRIFT = f"""
FROM {baseline_drift_sql(_MONTHLY_SCORES)}
    AS drift(model_name, score_month, base_month, n_scores, mean_score, ks_distance)
"""


def _placement_value_sql(score_col: str) -> str:
    """Build SQL for a row's DeLong placement value, computed from two midranks.

    This is the share of opposite-class rows that the row is correctly ranked against.
    """

    def midrank_sql(partition_cols: str) -> str:
        window_spec = f"(PARTITION BY {partition_cols} ORDER BY {score_col})"
        return f"(rank() OVER {window_spec} + count(*) OVER {window_spec}) / 2"

    opposite_class_count = """nullif(
        count(*) OVER (PARTITION BY model_name) - count(*) OVER (PARTITION BY model_name, outcome),
        0
    )"""
    share_below = f"({midrank_sql('model_name')} - {midrank_sql('model_name, outcome')}) / {opposite_class_count}"
    return f"CASE WHEN outcome = 1 THEN {share_below} ELSE 1 - {share_below} END"


_TAIL_SERIES = " + ".join(
    f"{coefficient} / (1 + {TAIL_SCALE} * abs(z)) ** {power}"
    for power, coefficient in enumerate(TAIL_COEFFICIENTS, 1)
)

AUC_DIFFERENCES = f"""
WITH cases AS (
    FROM {_LABELLED_SCORES}
    WHERE patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name, patient_id, scored_on ORDER BY score_id DESC
    ) = 1
), pairs AS (
    SELECT a.model_name, b.model_name AS champion, a.score, b.score AS champion_score,
           if(a.score_id > b.score_id, a.outcome, b.outcome) AS outcome,
           a.outcome <> b.outcome AS conflicts
    FROM cases a JOIN cases b USING (patient_id, scored_on)
    WHERE a.model_name <> b.model_name AND b.model_name = (
        SELECT model_name FROM cases GROUP BY model_name ORDER BY count(*) DESC, model_name LIMIT 1
    )
), models AS (
    SELECT model_name, champion, count(*) AS n_cases, count(*) FILTER (conflicts) AS n_conflicts,
           avg(own) FILTER (outcome = 1) AS roc_auc,
           avg(other) FILTER (outcome = 1) AS champion_auc, roc_auc - champion_auc AS difference,
           sqrt(var_samp(own - other) FILTER (outcome = 1) / sum(outcome)
                + var_samp(own - other) FILTER (outcome = 0) / sum(1 - outcome)) AS error
    FROM (
        SELECT *, {_placement_value_sql("score")} AS own, {_placement_value_sql("champion_score")} AS other
        FROM pairs
    )
    GROUP BY model_name, champion
)
SELECT * EXCLUDE (error), difference - 1.959964 * error AS ci_low,
       difference + 1.959964 * error AS ci_high,
       if(error > 1e-12, difference / error, NULL) AS z,
       2 * exp(-z * z / 2) / sqrt(2 * pi()) * ({_TAIL_SERIES}) AS p_value
FROM models
"""

MODEL_AGREEMENT = f"""
WITH verdicts AS (
    SELECT *, (score > 0.5)::INT AS flag
    FROM score_log
    WHERE {VALID_SCORE} AND patient_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model_name, patient_id, scored_on ORDER BY score_id DESC
    ) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_cases,
       count(*) FILTER (a.flag = 1 AND b.flag = 1) AS n_both,
       count(*) FILTER (a.flag = 1 AND b.flag = 0) AS n_only_a,
       count(*) FILTER (a.flag = 0 AND b.flag = 1) AS n_only_b,
       avg((a.flag = b.flag)::INT) AS agreement,
       count(*) FILTER (a.flag <> b.flag AND a.flag = a.outcome) AS n_a_right,
       count(*) FILTER (a.flag <> b.flag AND b.flag = b.outcome) AS n_b_right
FROM verdicts a JOIN verdicts b USING (patient_id, scored_on)
WHERE a.model_name < b.model_name
GROUP BY ALL
"""

OBSERVED_OUTCOMES = f"""
WITH counted AS (
    SELECT score_id, model_name, s.patient_id, scored_on, outcome,
           least(greatest(DATE '2023-12-31' - scored_on, 0), 90)::INT AS days_observed,
           count(DISTINCT day) AS days_covered
    FROM (FROM score_log SEMI JOIN patients USING (patient_id)) s
    LEFT JOIN (SELECT DISTINCT patient_id, day FROM {SUPPLIED_DAYS} WHERE day < DATE '2023-12-31') d
        ON d.patient_id = s.patient_id AND day BETWEEN scored_on AND scored_on + 89
    GROUP BY ALL
)
SELECT *, CASE WHEN days_covered >= 72 THEN 0
               WHEN days_observed - days_covered >= 19 THEN 1 END AS observed_outcome,
       coalesce(outcome <> observed_outcome, false) AS disagrees
FROM counted
"""

LAPSE_WARNINGS = f"""
SELECT *, (lapse_start - first_warning_on)::INT AS lead_days
FROM (
    SELECT model_name, patient_id, lapse_start, lapse_days, count(*) AS n_scores,
           count(*) FILTER (score > 0.5) AS n_warnings,
           min(scored_on) FILTER (score > 0.5) AS first_warning_on
    FROM ({LAPSES})
    JOIN patients USING (patient_id)
    JOIN (SELECT DISTINCT * FROM score_log WHERE {VALID_SCORE}) USING (patient_id)
    WHERE lapse_start - scored_on BETWEEN 1 AND 90
    GROUP BY ALL
)
"""
