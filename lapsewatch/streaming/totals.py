"""Streaming aggregates for dashboards: weekly dispensing by drug class, and model monitoring."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.evaluation.scores import is_valid_score
from lapsewatch.functions.days import truncate_to_month, truncate_to_week
from lapsewatch.functions.numbers import is_flagged, coalesce_zero
from lapsewatch.functions.text import drug_class_or_unknown
from lapsewatch.streaming.base import RunningTotals


class WeeklyFills(RunningTotals):
    """Aggregate fills, days supply, and late and early refills by week and drug class."""

    keys = ("week_start", "drug_class")

    def __init__(
        self, spark: SparkSession, folder: str, first_day: date, last_day: date
    ) -> None:
        super().__init__(spark, folder, first_day=first_day, last_day=last_day)
        self.first_day = first_day
        self.last_day = last_day

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(
            F.col("fill_date").between(self.first_day, self.last_day)
        ).select(
            "refill_id",
            truncate_to_week("fill_date").alias("week_start"),
            drug_class_or_unknown().alias("drug_class"),
            "days_supply",
            (F.col("refill_gap_days") > 0).alias("is_late"),
            (F.col("overlap_days") > 0).alias("is_early"),
        )

    def sums(self) -> dict[str, Column]:
        return {
            "n_fills": F.count("*"),
            "total_days_supply": coalesce_zero(F.sum("days_supply")),
            "n_late": F.count_if("is_late"),
            "n_early": F.count_if("is_early"),
        }


class ScoreMonitor(RunningTotals):
    """Track score volume, invalid scores, flagged counts, recall and precision by model and month."""

    keys = ("model_name", "score_month")

    def select(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "score_id",
            "model_name",
            truncate_to_month("scored_on").alias("score_month"),
            F.when(is_valid_score(), F.col("score")).alias("score"),
            F.when(is_valid_score(), F.col("outcome")).alias("outcome"),
        )

    def sums(self) -> dict[str, Column]:
        is_labelled = F.col("outcome").isin(0, 1)
        is_lapsed = F.col("outcome") == 1
        return {
            "n_scores": F.count("*"),
            "n_invalid": F.count_if(F.col("score").isNull()),
            "score_sum": F.sum("score"),
            "n_flagged": F.count_if(is_flagged()),
            "n_labelled": F.count_if(is_labelled),
            "n_lapsed": F.count_if(is_lapsed),
            "n_flagged_labelled": F.count_if(is_flagged() & is_labelled),
            "n_flagged_lapsed": F.count_if(is_flagged() & is_lapsed),
        }

    def derived(self) -> dict[str, Column]:
        return {
            "mean_score": F.try_divide(
                "score_sum", F.col("n_scores") - F.col("n_invalid")
            ),
            "recall": F.try_divide("n_flagged_lapsed", "n_lapsed"),
            "precision": F.try_divide("n_flagged_lapsed", "n_flagged_labelled"),
        }

    def result(self) -> DataFrame:
        metric_columns = (
            "n_scores",
            "n_invalid",
            "mean_score",
            "n_flagged",
            "n_labelled",
        )
        return (
            super().result().select(*self.keys, *metric_columns, "recall", "precision")
        )
