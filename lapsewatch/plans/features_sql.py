"""DuckDB reference queries for the feature tables and reports in `features`."""

from itertools import combinations

from lapsewatch.plans import measures_sql
from lapsewatch.plans.shared_sql import (
    cohort_covered_days_sql,
    baseline_drift_sql,
    round_half_up_sql,
)
from lapsewatch.sources.schemas import FEATURES
from lapsewatch.study import LABEL, MODEL_INPUTS


def _unimputed_features_sql(
    cohort: str, fills: str, feature_window: tuple[str, str], label_coverage_sql: str
) -> str:
    """Build the feature subquery before zero imputation.

    MPR also includes fills dated the day after `feature_window`.
    """
    first_day, last_day = feature_window
    return f"""(
    SELECT * EXCLUDE (covered, days), CASE WHEN num_fills > 0 THEN covered / 180 END AS prior_pdc,
           (days < 72)::INT AS non_adherent_90d
    FROM {cohort}
    JOIN {cohort_covered_days_sql(first_day, last_day, fills, cohort)} look_back(patient_id, covered) USING (patient_id)
    JOIN {label_coverage_sql} USING (patient_id)
    LEFT JOIN (
        SELECT patient_id, avg(refill_gap_days) AS avg_refill_gap_days,
               coalesce(stddev_samp(refill_gap_days), 0) AS refill_gap_std,
               max(refill_gap_days) AS max_refill_gap_days,
               coalesce(sum(overlap_days), 0)::BIGINT AS overlap_days, count(*) AS num_fills,
               count(DISTINCT rx_id) AS num_prescriptions, avg(days_supply) AS avg_days_supply,
               count(DISTINCT drug_class) AS num_drug_classes, num_drug_classes - 1 AS switch_count,
               sum(days_supply) FILTER (fill_date BETWEEN DATE '{first_day}' AND DATE '{last_day}' + 1)
                   AS supplied,
               CASE WHEN supplied > 180 THEN 1 ELSE supplied / 180 END AS prior_mpr
        FROM {fills}
        WHERE fill_date IS NOT NULL AND days_supply IS NOT NULL
        GROUP BY patient_id
    ) USING (patient_id)
)"""


def _zero_fill_sql(unimputed_sql: str) -> str:
    imputed_columns = ", ".join(
        f"coalesce({name}, 0) AS {name}" for name in FEATURES.names[1:]
    )
    return f"SELECT patient_id, {imputed_columns} FROM {unimputed_sql}"


def _year_end_features_sql(cohort: str, fills: str) -> str:
    label_coverage_sql = cohort_covered_days_sql(
        "2023-10-02", "2023-12-30", fills, cohort
    )
    return _unimputed_features_sql(
        cohort, fills, ("2023-07-04", "2023-12-30"), label_coverage_sql
    )


def feature_table_sql(cohort: str, fills: str) -> str:
    """Build the main feature table query for the given cohort and fills relations."""
    return _zero_fill_sql(_year_end_features_sql(cohort, fills))


def _forecast_features_sql(
    feature_window: tuple[str, str], label_window: tuple[str, str]
) -> str:
    prior_fills = f"(FROM refills WHERE fill_date < DATE '{label_window[0]}')"
    return _zero_fill_sql(
        _unimputed_features_sql(
            "patients",
            prior_fills,
            feature_window,
            cohort_covered_days_sql(*label_window),
        )
    )


# Inclusive start and end dates of each snapshot's feature window and label window.
_SNAPSHOT_WINDOWS = (
    (("2022-07-09", "2023-01-04"), ("2023-01-05", "2023-04-04")),
    (("2022-10-07", "2023-04-04"), ("2023-04-05", "2023-07-03")),
    (("2023-01-05", "2023-07-03"), ("2023-07-04", "2023-10-01")),
    (("2023-04-05", "2023-10-01"), ("2023-10-02", "2023-12-30")),
)

FEATURE_TABLE = feature_table_sql("patients", "refills")

LEAK_FREE_FEATURES = _forecast_features_sql(*_SNAPSHOT_WINDOWS[-1])

TRAINING_SNAPSHOTS = "\nUNION ALL\n".join(
    f"""SELECT DATE '{label_window[0]}' AS as_of, patient_id, {", ".join(MODEL_INPUTS)}, {LABEL}
FROM ({_forecast_features_sql(feature_window, label_window)})
WHERE num_fills > 0"""
    for feature_window, label_window in _SNAPSHOT_WINDOWS
)

# Default values for null measures in the warehouse features.
_DEFAULTS = {
    "num_prescriptions": 0,
    "avg_days_supply": 30,
    "num_drug_classes": 0,
    "switch_count": 0,
    "prior_pdc": 0,
    "prior_mpr": 0,
    "avg_refill_gap_days": 0,
    "refill_gap_std": 0,
    "max_refill_gap_days": 0,
}

WAREHOUSE_FEATURES = f"""
SELECT patient_id, age, chronic_flag,
       {", ".join(f"coalesce({name}, {value}) AS {name}" for name, value in _DEFAULTS.items())},
       coalesce(total_overlap_days, 0) AS overlap_days, non_adherent_90d
FROM patients
JOIN ({measures_sql.DISPENSED_LABEL}) USING (patient_id)
LEFT JOIN ({measures_sql.REGIMEN_COMPLEXITY}) USING (patient_id)
LEFT JOIN ({measures_sql.GAP_TREND}) USING (patient_id)
LEFT JOIN ({measures_sql.DISPENSED_PDC}) USING (patient_id)
LEFT JOIN ({measures_sql.DISPENSED_MPR}) USING (patient_id)
"""

MISSING_INPUTS = f"""
WITH counts AS (
    SELECT count(*) AS n, {", ".join(f"n - count({name}) AS {name}" for name in MODEL_INPUTS)}
    FROM {_year_end_features_sql("patients", "refills")}
)
SELECT coalesce(input, 'total') AS feature, sum(missing)::BIGINT AS n_missing,
       sum(missing) / nullif(sum(n), 0) AS missing_share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (n)) INTO NAME input VALUE missing)
GROUP BY ROLLUP (input)
"""

CLASS_BALANCE = f"""
WITH labels AS ({measures_sql.CLIPPED_LABEL})
SELECT non_adherent_90d, count(*) AS n_patients, count(*) / (SELECT count(*) FROM labels) AS share,
       (SELECT count(*) / count(DISTINCT non_adherent_90d) FROM labels) / count(*) AS class_weight,
       (SELECT 1 - avg(non_adherent_90d) FROM labels) AS adherence_rate
FROM labels
GROUP BY non_adherent_90d
"""

_SCALED_COLUMNS = ",\n".join(
    f"""CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0
     ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"""
    for name in MODEL_INPUTS
)

STANDARDIZED_FEATURES = (
    f"SELECT patient_id, {_SCALED_COLUMNS}, {LABEL} FROM ({FEATURE_TABLE})"
)

FEATURE_CORRELATIONS = f"WITH features AS MATERIALIZED ({FEATURE_TABLE})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS feature_a, '{b}' AS feature_b,
       CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation,
       count(*) AS n_patients
FROM features""" for a, b in combinations(sorted([*MODEL_INPUTS, LABEL]), 2)
)


def _unpivot_inputs_sql(features_sql: str) -> str:
    """Build a subquery that unpivots the model inputs into `feature` and `value` columns."""
    input_structs = ", ".join(
        f"{{feature: '{name}', value: {name}::DOUBLE}}" for name in MODEL_INPUTS
    )
    return f"(SELECT *, unnest([{input_structs}], recursive := true) FROM ({features_sql}))"


def _input_aucs_sql(features_sql: str) -> str:
    return f"""(
    SELECT feature, sum({LABEL}) AS p, count(*) - p AS n,
           {round_half_up_sql(f"sum(twice_rank * {LABEL}) - p * (p + 1)", "2 * p * n", 4)} AS auc
    FROM (
        SELECT *, rank() OVER rising + count(*) OVER rising AS twice_rank
        FROM {_unpivot_inputs_sql(features_sql)}
        WINDOW rising AS (PARTITION BY feature ORDER BY value::FLOAT)
    )
    GROUP BY feature
)"""


LEAKAGE_AUDIT = f"""
SELECT feature, seen.auc AS auc_same_window, unseen.auc AS auc_forecast,
       round(abs(seen.auc - 0.5) - abs(unseen.auc - 0.5), 4) AS leaked_lift
FROM {_input_aucs_sql(FEATURE_TABLE)} seen JOIN {_input_aucs_sql(LEAK_FREE_FEATURES)} unseen USING (feature)
"""

_SNAPSHOT_VALUES = f"""
SELECT feature, as_of, round(value, 9) FROM {_unpivot_inputs_sql(TRAINING_SNAPSHOTS)}
"""

FEATURE_DRIFT = f"""
FROM {baseline_drift_sql(_SNAPSHOT_VALUES)}
    AS drift(feature, as_of, base_as_of, n_patients, mean_value, ks_distance)
"""
