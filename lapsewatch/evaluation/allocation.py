"""Per-age-band thresholds that maximise detected lapses, subject to a budget and a recall floor.

Every score in a band is a candidate threshold, so choosing one per band is a multiple-choice
knapsack problem. Spark ranks the scores in bounded slices and downsamples each band's curve to
geometrically spaced candidates, whose number grows only logarithmically with the band's size. Each
model is then solved in a single task.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.rows import explode_records
from lapsewatch.functions.text import subgroup_columns
from lapsewatch.numerics.knapsack import allocate_budget
from lapsewatch.operators.joins import broadcast_or_salted_join, salted_join
from lapsewatch.operators.ordering import with_window_columns, sort_into_slices

BUDGET_SHARE = 0.4
RECALL_FLOOR = 0.6

# Fraction of the optimal plan's true positives that downsampling and the solver may each lose.
_RECALL_TOLERANCE = 0.004

_BAND_KEYS = ["model_name", "age_band"]
_PLAN_SCHEMA = """
    model_name string, age_band string, n long, n_positive long,
    threshold double, n_flagged long, tp long, budget long, feasible boolean
"""


def with_age_band(scores: DataFrame, patients: DataFrame) -> DataFrame:
    """Add each patient's `age_band` to the scores, keeping only patients in the cohort."""
    age_bands = patients.select(
        "patient_id", subgroup_columns()["age_band"].alias("age_band")
    )
    return salted_join(scores, age_bands, ["patient_id"])


def _candidate_thresholds(
    banded_scores: DataFrame, recall_floor: Fraction
) -> DataFrame:
    """Return thresholds meeting the recall floor, keeping the cheapest per log-scale `tp` bucket."""
    score_counts = banded_scores.groupBy(*_BAND_KEYS, "score").agg(
        F.count("*").alias("rows"), F.count_if(F.col("outcome") == 1).alias("positives")
    )
    curves = with_window_columns(
        sort_into_slices(score_counts, [*_BAND_KEYS, F.desc("score")]),
        _BAND_KEYS,
        running={"n_flagged": F.col("rows"), "tp": F.col("positives")},
        totals={"n": F.col("rows"), "n_positive": F.col("positives")},
    )
    tp = F.col("tp")
    group_cols = [*_BAND_KEYS, "n", "n_positive"]
    candidate = {"threshold": F.col("score"), "n_flagged": F.col("n_flagged"), "tp": tp}
    no_flag_candidate = {"threshold": None, "n_flagged": 0, "tp": 0}
    tp_bucket = F.floor(F.log(tp) / math.log1p(_RECALL_TOLERANCE)).alias("rung")
    return (
        curves.select(*group_cols, explode_records([candidate, no_flag_candidate]))
        .filter(
            tp * recall_floor.denominator
            >= F.col("n_positive") * recall_floor.numerator
        )
        .groupBy(*group_cols, tp_bucket)
        .agg(*(F.min_by(name, "n_flagged").alias(name) for name in candidate))
        .drop("rung")
    )


def build_outreach_plan(
    banded_scores: DataFrame,
    budget_share: float = BUDGET_SHARE,
    recall_floor: float = RECALL_FLOOR,
) -> DataFrame:
    """Choose a `threshold` per model and age band from labelled `with_age_band` output.

    Rows scoring at or above the threshold are flagged; a null threshold flags none. Every band
    meets `recall_floor`. The plan is `feasible` if this requires flagging at most `budget_share` of
    the model's rows. A feasible plan detects over 99% as many lapses as the optimal plan, and is
    optimal for small score logs. An infeasible plan flags the fewest rows that meet the floor.
    """
    if not (0 <= budget_share <= 1 and 0 <= recall_floor <= 1):
        raise ValueError("The budget share and the recall floor must be 0 to 1")
    max_share, min_recall = (
        Fraction(value).limit_denominator() for value in (budget_share, recall_floor)
    )
    by_model = _candidate_thresholds(banded_scores, min_recall).groupBy("model_name")
    plans = by_model.applyInArrow(
        lambda candidates: allocate_budget(candidates, max_share, _RECALL_TOLERANCE),
        _PLAN_SCHEMA,
    )
    recall = F.try_divide("tp", "n_positive").alias("recall")
    threshold_cols = "threshold", "n_flagged", "tp"
    return plans.select(
        *_BAND_KEYS, "n", "n_positive", "budget", "feasible", *threshold_cols, recall
    )


def with_planned_flags(banded_scores: DataFrame, plan: DataFrame) -> DataFrame:
    """Add `flagged` to `with_age_band` output using a stored plan; null for bands not in the plan."""
    thresholds = plan.select(
        *_BAND_KEYS, F.coalesce("threshold", F.lit(math.inf)).alias("_threshold")
    )
    flagged = F.col("score").between(F.col("_threshold"), 1.0).alias("flagged")
    return broadcast_or_salted_join(
        banded_scores, thresholds, _BAND_KEYS, "left"
    ).select(*banded_scores.columns, flagged)
