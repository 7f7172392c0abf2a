"""Exclude hospital and care home stays from adherence, and relate admissions to coverage gaps.

As with supply, each patient's stays are merged into a bitmask before the shuffle. Overlapping,
nested, adjacent and duplicate stays need no sorting, and a house account reduces to a single row.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import SUPPLY_END_COL, SUPPLY_START_COL, to_epoch_day
from lapsewatch.functions.masks import DAYS_PER_WORD, DayMask
from lapsewatch.functions.numbers import lapse_flag, coalesce_zero
from lapsewatch.functions.rows import first_failed_check, explode_records
from lapsewatch.functions.text import subgroup_columns
from lapsewatch.operators.adherence import adherence_label
from lapsewatch.operators.coverage import build_coverage_masks, window_before
from lapsewatch.operators.joins import left_join_to_cohort
from lapsewatch.operators.validation import with_known_patient
from lapsewatch.study import LABEL, STANDARD_WINDOWS, Windows


def _has_valid_date_range() -> Column:
    return F.col("last_day").isNull() | (F.col("first_day") <= F.col("last_day"))


def find_invalid_stays(stays: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the distinct stays with invalid dates or no cohort patient, each with a `reason`."""
    reason = first_failed_check(
        {
            "no_first_day": F.col("first_day").isNotNull(),
            "ends_before_start": _has_valid_date_range(),
            "no_patient": F.col("patient_id").isNotNull(),
            "unknown_patient": F.col("known_patient"),
        }
    )
    validated_stays = with_known_patient(stays, patients, stays).select(
        *stays.columns, reason.alias("reason")
    )
    return validated_stays.filter(F.col("reason").isNotNull()).distinct()


def build_care_masks(stays: DataFrame, window: DayMask) -> DataFrame:
    """Build a bitmask of days in care for each patient with a stay in the window.

    A stay includes its first and last day, and is open-ended if `last_day` is null.
    """
    stay_end = F.coalesce(to_epoch_day("last_day") + 1, F.lit(window.stop))
    return (
        stays.filter(F.col("patient_id").isNotNull() & _has_valid_date_range())
        .withColumns(
            {SUPPLY_START_COL: to_epoch_day("first_day"), SUPPLY_END_COL: stay_end}
        )
        .filter(
            (F.col(SUPPLY_START_COL) < window.stop)
            & (F.col(SUPPLY_END_COL) > window.start)
        )
        .groupBy("patient_id")
        .agg(*window.of_supply())
    )


def compute_home_adherence(
    patients: DataFrame,
    fills: DataFrame,
    stays: DataFrame,
    as_of: date,
    windows: Windows = STANDARD_WINDOWS,
) -> DataFrame:
    """Compute each patient's PDCs and label over their days at home, or null if there are none.

    Supply is not shifted past a stay. `plain_label` counts all days, and a patient is `excused` if
    only that label flags them.
    """
    coverage_mask = window_before(as_of, max(windows.feature_days, windows.label_days))
    care_mask = coverage_mask.named("care")
    home_coverage_mask = coverage_mask.named("covered_at_home")
    word_names = zip(
        home_coverage_mask.words, coverage_mask.words, care_mask.words, strict=True
    )
    masks = left_join_to_cohort(
        left_join_to_cohort(patients, build_coverage_masks(fills, coverage_mask)),
        build_care_masks(stays, care_mask),
    )
    masks = masks.withColumns(
        {
            home_col: F.col(coverage_col).bitwiseAND(
                F.bitwise_not(coalesce_zero(care_col))
            )
            for home_col, coverage_col, care_col in word_names
        }
    )

    def count_trailing_days(days: int) -> tuple[Column, Column, Column]:
        """Count the days in care, at home, and covered at home within the last `days` days."""
        start = coverage_mask.stop - days
        return (
            care_mask.count(start),
            F.nullifzero(days - care_mask.count(start)),
            home_coverage_mask.count(start),
        )

    care_days, home_days, covered_days = count_trailing_days(windows.feature_days)
    recent_care_days, recent_home_days, recent_covered_days = count_trailing_days(
        windows.label_days
    )
    return masks.select(
        "patient_id",
        care_days.alias("care_days"),
        (covered_days / home_days).alias("prior_pdc"),
        recent_care_days.alias("care_days_90d"),
        (recent_covered_days / recent_home_days).alias("pdc_90d"),
        lapse_flag(
            recent_covered_days, recent_home_days, windows.adherent_percent
        ).alias(LABEL),
        adherence_label(
            coverage_mask.count(coverage_mask.stop - windows.label_days), windows
        ).alias("plain_label"),
    ).withColumn("excused", F.col("plain_label") > coalesce_zero(LABEL))


def _explode_mask_words(
    masks: DataFrame, coverage_mask: DayMask, care_mask: DayMask
) -> DataFrame:
    """Return one row per patient and mask word, with `followed`, `in_care` and `medicated` bits.

    A day is medicated if it is covered or in care. `in_care_before` and `medicated_before` hold the
    previous word's bits.
    """
    empty_word = F.lit(0).cast("long")
    records = []
    prior_coverage = empty_word
    in_care = empty_word
    medicated = empty_word
    for (name, days), care_name in zip(
        coverage_mask.words.items(), care_mask.words, strict=True
    ):
        word = F.col(name)
        previous_words = {"in_care_before": in_care, "medicated_before": medicated}
        in_care = coalesce_zero(care_name)
        medicated = word.bitwiseOR(coalesce_zero(care_name))
        # A word and its negation differ in exactly the bits above its lowest set bit.
        after_first_covered = F.when(prior_coverage != 0, -1).otherwise(
            word.bitwiseXOR(-word)
        )
        followed = after_first_covered.bitwiseAND(
            F.lit((1 << len(days)) - 1).cast("long")
        )
        records.append(
            {
                "followed": followed,
                "in_care": in_care,
                "medicated": medicated,
                **previous_words,
            }
        )
        prior_coverage = prior_coverage.bitwiseOR(word)
    return masks.select("patient_id", "chronic_flag", explode_records(records))


def _shift_mask(col_name: str, days: int) -> Column:
    """Shift an `_explode_mask_words` column forward by `days`, carrying from the previous word."""
    return F.shiftleft(col_name, days).bitwiseOR(
        F.shiftright(f"{col_name}_before", DAYS_PER_WORD - days)
    )


def compute_admission_rates(
    patients: DataFrame,
    fills: DataFrame,
    stays: DataFrame,
    period: DayMask,
    lapse_days: int = STANDARD_WINDOWS.lapse_days,
) -> DataFrame:
    """Compute admissions per 1,000 days at risk, by chronic status and time without supply.

    Follow-up starts the day after a patient's first covered day in the period. A day is at risk
    unless the previous day is in care, and is an admission if it is in care itself. Its `exposure` is
    `covered` if the previous day was covered or in care, `lapse` if none of the last `lapse_days` was,
    and otherwise `gap`. `rate_ratio` is relative to the `covered` rate for the same chronic status.
    """
    if not 1 <= lapse_days <= DAYS_PER_WORD:
        raise ValueError(
            f"A lapse must be 1 to {DAYS_PER_WORD} days long, not {lapse_days}"
        )
    care_mask = period.named("care")
    cohort = patients.select(
        "patient_id", subgroup_columns()["chronic_flag"].alias("chronic_flag")
    )
    masks = left_join_to_cohort(
        cohort.join(build_coverage_masks(fills, period), "patient_id"),
        build_care_masks(stays, care_mask),
    )

    at_risk = F.col("followed").bitwiseAND(F.bitwise_not(_shift_mask("in_care", 1)))
    medicated_lags = [_shift_mask("medicated", lag) for lag in range(1, lapse_days + 1)]
    recently_medicated = reduce(Column.bitwiseOR, medicated_lags)
    exposures = {
        "covered": medicated_lags[0],
        "gap": recently_medicated.bitwiseXOR(medicated_lags[0]),
        "lapse": F.bitwise_not(recently_medicated),
    }
    exposure_records = (
        {"exposure": name, "days": bits.bitwiseAND(at_risk)}
        for name, bits in exposures.items()
    )
    day_bits = F.col("days")
    n_days = F.col("n_days")
    n_admissions = F.col("n_admissions")
    totals = (
        _explode_mask_words(masks, period, care_mask)
        .select(
            "patient_id", "chronic_flag", "in_care", explode_records(exposure_records)
        )
        .filter(day_bits != 0)
        .groupBy("chronic_flag", "exposure")
        .agg(
            F.count_distinct("patient_id").alias("n_patients"),
            F.sum(F.bit_count(day_bits)).alias("n_days"),
            F.sum(F.bit_count(day_bits.bitwiseAND(F.col("in_care")))).alias(
                "n_admissions"
            ),
        )
        .withColumn("rate", 1_000 * n_admissions / n_days)
    )
    covered_rate = F.max(F.when(F.col("exposure") == "covered", F.col("rate")))
    rate_ratio = F.try_divide(
        "rate", covered_rate.over(Window.partitionBy("chronic_flag"))
    )
    return totals.withColumn("rate_ratio", rate_ratio)
