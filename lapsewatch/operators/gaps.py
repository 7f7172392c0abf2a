"""Statistics and trends for pharmacy-reported refill gaps."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapsewatch.functions.days import to_epoch_day, subtract_days
from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.functions.rows import all_not_null, explode_records
from lapsewatch.functions.text import drug_class_or_unknown

TREND_DAYS = 90

# The quantile sketch's relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 4_000


def gap_aggregates() -> list[Column]:
    """Return aggregates of a patient's gaps and overlaps. A statistic with no values is null."""
    return [
        F.avg("refill_gap_days").alias("avg_refill_gap_days"),
        F.stddev_samp("refill_gap_days").alias("refill_gap_std"),
        F.max("refill_gap_days").alias("max_refill_gap_days"),
        F.sum("overlap_days").alias("total_overlap_days"),
        F.count("*").alias("num_fills"),
    ]


def _with_trend(gap_stats: DataFrame) -> DataFrame:
    delta = F.col("recent_avg_gap_90d") - F.col("prior_avg_gap_90d")
    return gap_stats.withColumn("gap_trend_delta", coalesce_zero(delta))


def compute_gap_statistics(fills: DataFrame, as_of: date) -> DataFrame:
    """Compute each patient's gap statistics and the trend from the prior 90 days to the last 90.

    The recent period has no upper bound, and the boundary date is included in both periods.
    """
    fill_date = F.col("fill_date")
    gap = F.col("refill_gap_days")
    recent_start = subtract_days(as_of, TREND_DAYS)
    prior_start = subtract_days(as_of, 2 * TREND_DAYS)
    return _with_trend(
        fills.filter(F.col("patient_id").isNotNull())
        .groupBy("patient_id")
        .agg(
            *gap_aggregates(),
            F.avg(F.when(fill_date >= recent_start, gap)).alias("recent_avg_gap_90d"),
            F.avg(F.when(fill_date.between(prior_start, recent_start), gap)).alias(
                "prior_avg_gap_90d"
            ),
        )
    )


def compute_rolling_gaps(fills: DataFrame) -> DataFrame:
    """Compute the rolling gap trend as of each of a patient's fill dates.

    Fills are aggregated by day first, so each window partition has one row per date, not per fill.
    """
    daily_totals = (
        fills.filter(all_not_null("patient_id", "fill_date"))
        .groupBy("patient_id", "fill_date")
        .agg(
            F.count("*").alias("n_fills"),
            F.count("refill_gap_days").alias("n_gaps"),
            F.sum("refill_gap_days").alias("gap_days"),
        )
        .withColumn("day", to_epoch_day("fill_date"))
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    recent_window = patient_window.rangeBetween(-TREND_DAYS, 0)
    prior_window = patient_window.rangeBetween(-2 * TREND_DAYS, -TREND_DAYS)

    def mean_gap(window_spec: WindowSpec) -> Column:
        return F.try_divide(
            F.sum("gap_days").over(window_spec), F.sum("n_gaps").over(window_spec)
        )

    return _with_trend(
        daily_totals.select(
            "patient_id",
            "fill_date",
            (F.col("day") - F.lag("day").over(patient_window))
            .cast("int")
            .alias("days_since_previous"),
            F.sum("n_fills").over(recent_window).alias("n_recent_fills"),
            mean_gap(recent_window).alias("recent_avg_gap_90d"),
            mean_gap(prior_window).alias("prior_avg_gap_90d"),
        )
    )


def compute_late_refill_quantiles(
    fills: DataFrame, percentiles: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of positive gaps per drug class, using mergeable sketches."""
    probabilities = [percentile / 100 for percentile in percentiles]
    class_quantiles = (
        fills.filter(F.col("refill_gap_days") > 0)
        .groupBy(drug_class_or_unknown().alias("drug_class"))
        .agg(
            F.count("*").alias("n"),
            F.percentile_approx(
                "refill_gap_days", probabilities, _QUANTILE_ACCURACY
            ).alias("gaps"),
        )
    )
    return class_quantiles.select(
        "drug_class",
        explode_records(
            {
                "percentile": percentile,
                "n_fills": F.col("n"),
                "gap_days": F.col("gaps")[index],
            }
            for index, percentile in enumerate(percentiles)
        ),
    )
