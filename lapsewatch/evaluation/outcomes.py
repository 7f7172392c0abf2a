"""Compare logged scores with the outcomes observed in subsequent fills."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.evaluation.scores import is_valid_score
from lapsewatch.functions.days import (
    SUPPLY_END_COL,
    SUPPLY_START_COL,
    to_epoch_day,
    day_of,
)
from lapsewatch.functions.numbers import is_flagged
from lapsewatch.functions.rows import explode_records
from lapsewatch.operators.coverage import (
    filter_covering_fills,
    aggregate_daily_supply,
    newly_covered_days,
)
from lapsewatch.operators.joins import salted_join
from lapsewatch.study import STANDARD_WINDOWS, Windows

_CASE_KEYS = ["patient_id", "scored_on"]


def _compute_days_covered(
    cases: DataFrame, fills: DataFrame, as_of: date, window_days: int
) -> DataFrame:
    """Count covered days before `as_of` in the window starting at each patient's scoring date.

    Both window boundaries are unioned into the patient's fill timeline, where a running total
    gives the days covered before each boundary. This avoids joining scores to fills.
    """
    window_start = to_epoch_day("scored_on")
    boundary_records = (
        {SUPPLY_START_COL: F.least(day, F.lit(day_of(as_of))), "sign": sign}
        for day, sign in ((window_start, -1), (window_start + window_days, 1))
    )
    boundaries = cases.select(
        *_CASE_KEYS, explode_records(boundary_records)
    ).withColumn(SUPPLY_END_COL, F.col(SUPPLY_START_COL))
    supply = aggregate_daily_supply(
        filter_covering_fills(fills.filter(F.col("fill_date") < as_of))
    )
    timeline = boundaries.unionByName(
        supply["patient_id", SUPPLY_START_COL, SUPPLY_END_COL], allowMissingColumns=True
    )

    running_window = Window.partitionBy("patient_id").orderBy(SUPPLY_START_COL)
    remaining_supply = F.max(SUPPLY_END_COL).over(running_window) - F.col(
        SUPPLY_START_COL
    )
    return (
        timeline.withColumn(
            "added", newly_covered_days(F.col(SUPPLY_START_COL), F.col(SUPPLY_END_COL))
        )
        .withColumn(
            "covered_before", F.sum("added").over(running_window) - remaining_supply
        )
        .filter(F.col("sign").isNotNull())
        .groupBy(*_CASE_KEYS)
        .agg(F.sum(F.col("sign") * F.col("covered_before")).alias("days_covered"))
    )


def compute_observed_outcomes(
    score_log: DataFrame,
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Return deduplicated scores of known patients with the outcome observed so far.

    The outcome is set as soon as the remaining days of the label window can no longer change it.
    """
    scores = score_log.drop("score").distinct()
    cases = score_log.select(*_CASE_KEYS).distinct()
    coverage = _compute_days_covered(cases, fills, as_of, windows.label_days)
    cohort_coverage = coverage.join(patients, "patient_id", "left_semi")

    days_since_scored = F.datediff(F.lit(as_of), "scored_on")
    days_observed = F.least(
        F.greatest(days_since_scored, F.lit(0)), F.lit(windows.label_days)
    )
    days_covered = F.col("days_covered")
    outcome = F.when(days_covered > windows.label_days - windows.lapse_days, 0)
    outcome = outcome.when(days_observed - days_covered >= windows.lapse_days, 1)
    return salted_join(scores, cohort_coverage, _CASE_KEYS, skew_of=score_log).select(
        *scores.columns,
        days_observed.alias("days_observed"),
        days_covered,
        outcome.alias("observed_outcome"),
        F.coalesce(outcome != F.col("outcome"), F.lit(False)).alias("disagrees"),
    )


def find_warnings_before_lapses(
    lapses: DataFrame, score_log: DataFrame, horizon_days: int = 90
) -> DataFrame:
    """Count valid scores and warnings per model in the `horizon_days` before each lapse.

    Scores are pre-aggregated by day, and the range join is bucketed by time so that each lapse
    only matches scores in its own bucket and the previous one.
    """
    daily_counts = (
        score_log.filter(is_valid_score())
        .select("score_id", "model_name", *_CASE_KEYS, is_flagged().alias("warns"))
        .distinct()
        .groupBy("model_name", *_CASE_KEYS)
        .agg(F.count("*").alias("n_scores"), F.count_if("warns").alias("n_warnings"))
        .withColumn("stretch", F.floor(to_epoch_day("scored_on") / horizon_days))
    )
    lapse_bucket = F.floor(to_epoch_day("lapse_start") / horizon_days)
    bucketed_lapses = lapses.withColumn(
        "stretch", F.explode(F.array(lapse_bucket - 1, lapse_bucket))
    )
    return (
        bucketed_lapses.join(daily_counts, ["patient_id", "stretch"])
        .filter(F.datediff("lapse_start", "scored_on").between(1, horizon_days))
        .groupBy("model_name", "patient_id", "lapse_start", "lapse_days")
        .agg(
            F.sum("n_scores").alias("n_scores"),
            F.sum("n_warnings").alias("n_warnings"),
            F.min(F.when(F.col("n_warnings") > 0, F.col("scored_on"))).alias(
                "first_warning_on"
            ),
        )
        .withColumn("lead_days", F.datediff("lapse_start", "first_warning_on"))
    )


def summarise_warnings(warnings: DataFrame) -> DataFrame:
    """Return each model's share of scored lapses with a warning, and the median lead time.

    The median is exact; its aggregation state is bounded to one count per day of the horizon.
    """
    return warnings.groupBy("model_name").agg(
        F.count("*").alias("n_lapses"),
        (F.count("lead_days") / F.count("*")).alias("warned_share"),
        F.median("lead_days").alias("median_lead_days"),
    )
