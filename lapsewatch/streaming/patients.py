"""Patient-level streaming jobs over fills: adherence labels, lapse alerts and risk scores.

Every state row has a fixed size. Covered days are stored as bitmasks, so duplicate and out-of-order
fills are safe, and a late fill simply closes a coverage gap.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.days import day_of
from lapsewatch.functions.masks import DayMask
from lapsewatch.functions.rows import explode_records
from lapsewatch.models.scorecards import Scorecards
from lapsewatch.operators.adherence import adherence_label
from lapsewatch.operators.coverage import (
    build_coverage_masks,
    find_lapses,
    window_before,
)
from lapsewatch.operators.features import (
    align_fills_to_anchor,
    history_aggregates,
    with_measures,
)
from lapsewatch.operators.joins import left_join_to_cohort
from lapsewatch.session import cached, run_concurrently
from lapsewatch.sources.keyed_table import DELETED
from lapsewatch.streaming.base import StreamJob
from lapsewatch.streaming.feeds import FIRST_ARRIVAL, aggregate_with_first_arrival
from lapsewatch.study import LABEL, STANDARD_WINDOWS, Windows


class AdherenceLabels(StreamJob):
    """Maintain each patient's adherence label and PDC over the feature and label windows."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patients: DataFrame,
        as_of: date,
        windows: Windows = STANDARD_WINDOWS,
    ) -> None:
        super().__init__(spark, folder, as_of=as_of, windows=windows)
        self.cohort = patients.select("patient_id")
        self.windows = windows
        self.mask = window_before(as_of, max(windows.feature_days, windows.label_days))
        self.labels = self.table("labels", "patient_id")

    def track(self, stream_df: DataFrame) -> DataFrame:
        return build_coverage_masks(stream_df, self.mask)

    def prepare(self, empty_df: DataFrame) -> None:
        self.labels.create(self._labelled(left_join_to_cohort(self.cohort, empty_df)))

    def store(self, batch_df: DataFrame, version: int) -> None:
        self.labels.upsert(
            self._labelled(self.cohort.join(batch_df, "patient_id")), version
        )

    def result(self) -> DataFrame:
        return self.labels.read()

    def _labelled(self, masks: DataFrame) -> DataFrame:
        def count_covered_days(window_days: int) -> Column:
            return self.mask.count(self.mask.stop - window_days)

        feature_days = self.windows.feature_days
        label_days = self.windows.label_days
        return masks.select(
            "patient_id",
            (count_covered_days(feature_days) / feature_days).alias("prior_pdc"),
            (count_covered_days(label_days) / label_days).alias("pdc_90d"),
            adherence_label(count_covered_days(label_days), self.windows).alias(LABEL),
        )


class LapseAlerts(StreamJob):
    """Raise an alert for each long gap in a patient's coverage, and correct it when late fills arrive.

    Each batch replaces all alerts of the affected patients, which may shorten, split or remove them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        first_day: date,
        as_of: date,
        min_days: int = STANDARD_WINDOWS.lapse_days,
    ) -> None:
        super().__init__(
            spark, folder, first_day=first_day, as_of=as_of, min_days=min_days
        )
        self.first_day = first_day
        self.min_days = min_days
        self.mask = DayMask(day_of(first_day), day_of(as_of))
        self.alerts = self.table("alerts", "patient_id")

    def track(self, stream_df: DataFrame) -> DataFrame:
        return build_coverage_masks(
            stream_df.filter(F.col("fill_date") >= self.first_day), self.mask
        )

    def prepare(self, empty_df: DataFrame) -> None:
        self.alerts.create(find_lapses(empty_df, self.mask, self.min_days))

    def store(self, batch_df: DataFrame, version: int) -> None:
        lapses = find_lapses(batch_df, self.mask, self.min_days).withColumn(
            DELETED, F.lit(False)
        )
        tombstones = batch_df.select("patient_id", F.lit(True).alias(DELETED))
        self.alerts.upsert(
            lapses.unionByName(tombstones, allowMissingColumns=True), version
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class RiskScores(StreamJob):
    """Rescore patients with the stored scorecards whenever their fills arrive.

    The state has one row of aggregates per patient, and one for each of their prescriptions and
    drug classes. A distinct count is incremented when such a row first appears, which avoids
    collecting a patient's distinct values into a set or rereading earlier fills.
    """

    # Maps each distinct-count column to its source column.
    COUNTS = {"num_prescriptions": "rx_id", "num_drug_classes": "drug_class"}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        patients: DataFrame,
        cards: Scorecards,
        as_of: date,
        windows: Windows = STANDARD_WINDOWS,
    ) -> None:
        super().__init__(
            spark, folder, as_of=as_of, cards=cards.version, windows=windows
        )
        self.windows = windows
        self.patients = patients
        self.cards = cards
        self.as_of = as_of
        self.counts = self.table("regimen_counts", "patient_id", ordered=True)
        self.scores = self.table("scores", "patient_id")

    def track(self, stream_df: DataFrame) -> DataFrame:
        count_records = [
            {"part": name, "value": F.col(column)}
            for name, column in self.COUNTS.items()
        ]
        exploded_df = (
            align_fills_to_anchor(stream_df, F.lit(self.as_of))
            .select(
                "*", explode_records([{"part": "history", "value": ""}, *count_records])
            )
            .filter(F.col("value").isNotNull())
        )
        group_keys = ["patient_id", "part", "value"]
        return aggregate_with_first_arrival(
            exploded_df, group_keys, *history_aggregates(self.windows)
        )

    def prepare(self, empty_df: DataFrame) -> None:
        counts = self._new_values(empty_df)
        initial_histories = left_join_to_cohort(
            self.patients, self._histories(empty_df, counts)
        )
        run_concurrently(
            self.spark,
            partial(self.counts.create, counts),
            partial(self.scores.create, self._scored(initial_histories)),
        )

    def store(self, batch_df: DataFrame, version: int) -> None:
        deltas = self._new_values(batch_df)
        previous_counts = self.counts.read(before=version, keys=deltas)
        sum_exprs = (F.sum(name).alias(name) for name in self.COUNTS)
        with cached(
            previous_counts.union(deltas).groupBy("patient_id").agg(*sum_exprs)
        ) as counts:
            histories = self._histories(batch_df, counts)
            updated_scores = self._scored(self.patients.join(histories, "patient_id"))
            run_concurrently(
                self.spark,
                partial(self.counts.upsert, counts, version),
                partial(self.scores.upsert, updated_scores, version),
            )

    def result(self) -> DataFrame:
        return self.scores.read()

    def _new_values(self, batch_df: DataFrame) -> DataFrame:
        is_new = F.col(FIRST_ARRIVAL)
        return batch_df.groupBy("patient_id").agg(
            *(
                F.count_if(is_new & (F.col("part") == name)).alias(name)
                for name in self.COUNTS
            )
        )

    @staticmethod
    def _histories(batch_df: DataFrame, counts: DataFrame) -> DataFrame:
        return batch_df.filter(F.col("part") == "history").join(counts, "patient_id")

    def _scored(self, histories: DataFrame) -> DataFrame:
        return self.cards.scores(
            with_measures(histories, self.windows).fillna(0), "num_fills"
        )
