"""Feature tables: one row of adherence measures and the lapse label for each patient.

Every measure is partially aggregated before the shuffle, and the cohort is joined one-to-one only
afterwards. This avoids partition skew even when a house account holds a third of all fills.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.functions.days import SUPPLY_END_COL, SUPPLY_START_COL, subtract_days
from lapsewatch.functions.masks import DayMask
from lapsewatch.functions.numbers import coalesce_zero, rounded_ratio
from lapsewatch.functions.rows import all_not_null
from lapsewatch.operators.adherence import (
    count_dispensed_days,
    dispensed_possession_ratio,
    adherence_label,
    possession_ratio,
)
from lapsewatch.operators.coverage import with_supply_interval
from lapsewatch.operators.gaps import gap_aggregates
from lapsewatch.operators.joins import left_join_to_cohort, join_snapshots, per_patient
from lapsewatch.operators.regimen import (
    extra_class_count,
    compute_regimen_counts,
    build_regimen_entries,
    rounded_mean_supply,
)
from lapsewatch.sources.schemas import FEATURES
from lapsewatch.study import LABEL, STANDARD_WINDOWS, Windows

# The warehouse's default days supply for a patient with no fills.
DEFAULT_SUPPLY_DAYS = 30.0


def is_valid_fill() -> Column:
    """Check whether a fill has the patient ID, fill date and supply that the features require."""
    return all_not_null("patient_id", "fill_date", "days_supply")


def align_fills_to_anchor(fills: DataFrame, anchor: Column) -> DataFrame:
    """Keep valid fills and add their supply intervals in days since the anchor date."""
    return with_supply_interval(fills.filter(is_valid_fill()), anchor)


def _lookback_window(windows: Windows) -> DayMask:
    return DayMask(-max(windows.feature_days, windows.label_days), 0)


def history_aggregates(windows: Windows = STANDARD_WINDOWS) -> list[Column]:
    """Return the aggregate expressions to apply to `align_fills_to_anchor` output.

    All measures are derived from these aggregates and the regimen counts.
    """
    in_window = F.col(SUPPLY_START_COL).between(-windows.feature_days, 0)
    return [
        *gap_aggregates(),
        F.avg("days_supply").alias("avg_days_supply"),
        F.sum(F.when(in_window, F.col("days_supply"))).alias("window_supply"),
        *_lookback_window(windows).of_supply(),
    ]


def with_measures(history: DataFrame, windows: Windows = STANDARD_WINDOWS) -> DataFrame:
    """Derive the remaining measures and the label from a patient's aggregated history.

    A row without history, from an outer join, gets null measures and is labelled non-adherent.
    """
    lookback_mask = _lookback_window(windows)
    has_fills = F.col("num_fills").isNotNull()
    return history.withColumns(
        {
            "refill_gap_std": F.when(has_fills, coalesce_zero("refill_gap_std")),
            "overlap_days": F.when(has_fills, coalesce_zero("total_overlap_days")),
            "switch_count": F.col("num_drug_classes") - 1,
            "prior_pdc": F.when(has_fills, lookback_mask.count(-windows.feature_days))
            / windows.feature_days,
            "prior_mpr": possession_ratio(F.col("window_supply"), windows),
            LABEL: adherence_label(lookback_mask.count(-windows.label_days), windows),
        }
    )


def build_unimputed_features(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Build the feature table without imputing nulls."""
    valid_fills = align_fills_to_anchor(fills, F.lit(as_of))
    fill_stats = valid_fills.groupBy("patient_id").agg(*history_aggregates(windows))
    history = fill_stats.join(
        compute_regimen_counts(build_regimen_entries(valid_fills)), "patient_id"
    )
    return with_measures(left_join_to_cohort(patients, history), windows).select(
        *FEATURES.names
    )


def build_feature_availability(
    patients: DataFrame, fills: DataFrame, as_of: date
) -> DataFrame:
    """Build a table with the same null pattern as `build_unimputed_features` in one aggregation.

    A distinct count is null only when a patient has no fills, so the fill count is used as a proxy.
    """
    fill_stats = (
        align_fills_to_anchor(fills, F.lit(as_of))
        .groupBy("patient_id")
        .agg(*history_aggregates())
    )
    proxy_counts = dict.fromkeys(
        ("num_prescriptions", "num_drug_classes"), F.col("num_fills")
    )
    return with_measures(
        left_join_to_cohort(patients, fill_stats.withColumns(proxy_counts))
    ).select(*FEATURES.names)


def feature_table(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Build the main feature table in the clipped convention, filling numeric nulls with 0.

    Its label window lies inside its feature window, so it describes adherence up to `as_of`.
    To predict adherence after a date, use `build_forecast_features`.
    """
    return build_unimputed_features(patients, fills, as_of, windows).fillna(0)


def build_forecast_features(
    patients: DataFrame,
    fills: DataFrame,
    anchors: Sequence[date],
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Build point-in-time features and a forward-looking label per patient and anchor (`as_of`).

    The measures use only fills dated before the anchor. The label uses all fills, and covers the
    label window that starts on the anchor.
    """
    return per_patient(
        patients, fills, partial(_build_snapshots, anchors=anchors, windows=windows)
    )


def _build_snapshots(
    patients: DataFrame, fills: DataFrame, anchors: Sequence[date], windows: Windows
) -> DataFrame:
    keys = ["as_of", "patient_id"]
    valid_fills = fills.filter(is_valid_fill() & (F.col("fill_date") < max(anchors)))
    prior_fills = align_fills_to_anchor(
        join_later_anchors(valid_fills, anchors), F.col("as_of")
    )
    fill_stats = prior_fills.groupBy(*keys).agg(*history_aggregates(windows))
    regimen_counts = compute_regimen_counts(
        join_later_anchors(build_regimen_entries(valid_fills), anchors), keys
    )
    history = join_snapshots(
        cross_join_anchors(patients, anchors),
        join_snapshots(fill_stats, regimen_counts),
        "left",
    )
    labelled = with_forecast_label(
        with_measures(history, windows), fills, anchors, windows
    )
    return labelled.select("as_of", *FEATURES.names).fillna(0)


def cross_join_anchors(df: DataFrame, anchors: Sequence[date]) -> DataFrame:
    """Replicate each row for every distinct anchor date, added as the `as_of` column."""
    return df.withColumn("as_of", F.explode(F.lit(sorted(set(anchors)))))


def join_later_anchors(df: DataFrame, anchors: Sequence[date]) -> DataFrame:
    """Replicate each row for every anchor date (`as_of`) after its `fill_date`."""
    return cross_join_anchors(df, anchors).filter(F.col("fill_date") < F.col("as_of"))


def with_forecast_label(
    snapshots: DataFrame,
    fills: DataFrame,
    anchors: Sequence[date],
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Label each (`as_of`, patient) row by its coverage in the label window starting on `as_of`."""
    keys = ["as_of", "patient_id"]
    label_window = DayMask(0, windows.label_days)
    future_coverage = (
        align_fills_to_anchor(cross_join_anchors(fills, anchors), F.col("as_of"))
        .filter(
            (F.col(SUPPLY_START_COL) < label_window.stop)
            & (F.col(SUPPLY_END_COL) > label_window.start)
        )
        .groupBy(*keys)
        .agg(*label_window.of_supply())
        .select(*keys, label_window.count().alias("days_ahead"))
    )
    label = adherence_label(coalesce_zero("days_ahead"), windows)
    return (
        join_snapshots(snapshots, future_coverage, "left")
        .withColumn(LABEL, label)
        .drop("days_ahead")
    )


def build_warehouse_features(
    patients: DataFrame,
    fills: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Build the feature table in the dispensed convention, with warehouse rounding and defaults."""
    patient_fills = fills.filter(F.col("patient_id").isNotNull())
    is_recent = F.col("fill_date") >= subtract_days(as_of, windows.feature_days)
    fill_stats = patient_fills.groupBy("patient_id").agg(
        *gap_aggregates(),
        rounded_mean_supply().alias("avg_days_supply"),
        F.sum(F.when(is_recent, F.col("days_supply"))).alias("window_supply"),
    )
    dispensed_days = count_dispensed_days(
        fills, as_of, feature_days=windows.feature_days, label_days=windows.label_days
    )
    regimen_counts = compute_regimen_counts(build_regimen_entries(patient_fills))
    history = fill_stats.join(regimen_counts, "patient_id").join(
        dispensed_days, "patient_id", "left"
    )
    measures = {
        "num_prescriptions": F.col("num_prescriptions"),
        "avg_days_supply": F.coalesce("avg_days_supply", F.lit(DEFAULT_SUPPLY_DAYS)),
        "num_drug_classes": F.col("num_drug_classes"),
        "switch_count": extra_class_count(),
        "prior_pdc": rounded_ratio(F.col("feature_days"), windows.feature_days, 4),
        "prior_mpr": dispensed_possession_ratio(F.col("window_supply"), windows),
        "avg_refill_gap_days": F.col("avg_refill_gap_days"),
        "refill_gap_std": F.col("refill_gap_std"),
        "max_refill_gap_days": F.col("max_refill_gap_days"),
        "overlap_days": F.col("total_overlap_days"),
    }
    return left_join_to_cohort(patients, history).select(
        "patient_id",
        "age",
        "chronic_flag",
        *(coalesce_zero(value).alias(name) for name, value in measures.items()),
        adherence_label(coalesce_zero("label_days"), windows).alias(LABEL),
    )
