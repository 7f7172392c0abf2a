"""Encode a patient's ordered fill history as a fixed set of features.

A snapshot metric such as PDC cannot distinguish a patient who lapsed and recovered from one who is
lapsing now, so this encoding preserves order. The history is a sequence of visits, one per fill
date. The most recent visits become lag features, and the full sequence is summarised by
exponentially weighted means at several decay rates, like the state of a linear recurrent network
with fixed decays.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import (
    SUPPLY_END_COL,
    SUPPLY_START_COL,
    to_epoch_day,
    day_of,
)
from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.operators.coverage import (
    filter_covering_fills,
    aggregate_daily_supply,
    previous_max_end,
)
from lapsewatch.operators.features import cross_join_anchors
from lapsewatch.study import STANDARD_WINDOWS

RECENT_VISITS = 3

# Percentage of its weight that a visit retains with each subsequent visit.
DECAY_PERCENTS = (50, 90)


def _encoding_aggregates() -> dict[str, Column]:
    """Return the feature aggregates over a patient's visits, where `back` counts later visits."""
    visit_lag, gap = F.col("back"), F.col("gap")
    lag_values = {
        "days_ago": -F.col(SUPPLY_START_COL),
        "days_left": F.col(SUPPLY_END_COL),
        "gap": gap,
    }
    ewma_values = {
        "supply": F.col(SUPPLY_END_COL) - F.col(SUPPLY_START_COL),
        "days_left": F.col(SUPPLY_END_COL),
        "gap": gap,
        "long_break": (gap >= STANDARD_WINDOWS.lapse_days).cast("int"),
    }
    aggregates = {
        "n_visits": F.count("*"),
        "days_on_therapy": -F.min(SUPPLY_START_COL),
        "days_in_hand": F.max(SUPPLY_END_COL),
        "open_visits": F.count_if(F.col(SUPPLY_END_COL) > 0),
    }
    for lag in range(RECENT_VISITS):
        for name, value in lag_values.items():
            aggregates[f"visit_{lag}_{name}"] = coalesce_zero(
                F.max(F.when(visit_lag == lag, value))
            )
    for decay in DECAY_PERCENTS:
        weight = F.col(f"weight_{decay}")
        for name, value in ewma_values.items():
            aggregates[f"memory_{decay}_{name}"] = F.sum(weight * value) / F.sum(weight)
    return aggregates


def encode_histories(fills_df: DataFrame, anchors: Sequence[date]) -> DataFrame:
    """Return one feature row per anchor date (`as_of`) and patient with a visit before that date.

    A visit's gap is the number of days since all earlier supply ran out, and is negative if supply
    remained. Fills dated on or after an anchor never leak into that anchor's features.
    """
    keys = ["patient_id", "as_of"]
    visits_df = aggregate_daily_supply(
        filter_covering_fills(fills_df.filter(F.col("fill_date") < max(anchors)))
    )
    visits_df = visits_df.withColumn(
        "gap", coalesce_zero(F.col(SUPPLY_START_COL) - previous_max_end())
    )
    # Number the visits for all anchors before the cross join to avoid shuffling and sorting the copies.
    newest_first = Window.partitionBy("patient_id").orderBy(F.desc(SUPPLY_START_COL))
    later_visits = newest_first.rowsBetween(Window.unboundedPreceding, -1)
    anchor_by_col = {f"back_{index}": anchor for index, anchor in enumerate(anchors)}
    lag_cols = {
        name: F.count_if(F.col(SUPPLY_START_COL) < day_of(anchor)).over(later_visits)
        for name, anchor in anchor_by_col.items()
    }
    visit_lag = F.coalesce(
        *(
            F.when(F.col("as_of") == anchor, F.col(name))
            for name, anchor in anchor_by_col.items()
        )
    )
    return (
        cross_join_anchors(visits_df.withColumns(lag_cols), anchors)
        .withColumns(
            {
                bound: F.col(bound) - to_epoch_day("as_of")
                for bound in (SUPPLY_START_COL, SUPPLY_END_COL)
            }
        )
        .filter(F.col(SUPPLY_START_COL) < 0)
        .withColumn("back", visit_lag)
        .withColumns(
            {f"weight_{decay}": F.pow(decay / 100, "back") for decay in DECAY_PERCENTS}
        )
        .groupBy(*keys)
        .agg(
            *(
                value.cast("double").alias(name)
                for name, value in _encoding_aggregates().items()
            )
        )
    )
