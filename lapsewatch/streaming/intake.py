"""Streaming ingestion of claims and of change data capture (CDC) events for stored fills."""

from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.functions.numbers import coalesce_zero
from lapsewatch.operators.adherence import is_in_mpr_window, possession_ratio
from lapsewatch.operators.changes import REFILL_CHANGES
from lapsewatch.operators.claims import (
    CLAIM_COLUMNS,
    claim_rejection_reason,
    with_prescription,
)
from lapsewatch.operators.skew import scaled_shuffle_partitions
from lapsewatch.operators.validation import deduplicate_fills
from lapsewatch.session import cached, run_concurrently
from lapsewatch.sources.files import child
from lapsewatch.sources.keyed_table import DELETED
from lapsewatch.sources.schemas import DATE, INT, LONG, TEXT, schema
from lapsewatch.sources.tables import read_output_table, write_table
from lapsewatch.streaming.base import StreamJob
from lapsewatch.streaming.feeds import deduplicate_stream
from lapsewatch.study import STANDARD_WINDOWS, Windows

_INGESTED_CLAIMS = schema(
    claim_no=LONG,
    rx_id=TEXT,
    patient_id=TEXT,
    drug_class=TEXT,
    fill_date=DATE,
    days_supply=INT,
    status=TEXT,
)

_POSSESSION_COLUMNS = ["refill_id", "patient_id", "days_supply"]


class ClaimIngest(StreamJob):
    """Deduplicate claims, join prescriptions, and append to the accepted or quarantine table."""

    def __init__(
        self, spark: SparkSession, folder: str, prescriptions: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.prescriptions = prescriptions

    def track(self, stream_df: DataFrame) -> DataFrame:
        is_valid_date = (F.col("fill_date") <= F.to_date("received_at")).alias(
            "date_is_good"
        )
        claims = stream_df.select(
            "claim_no", "rx_id", "fill_date", "days_supply", is_valid_date
        )
        return deduplicate_stream(claims)

    def prepare(self, empty_df: DataFrame) -> None:
        """No-op: both tables are plain Parquet partitioned by batch and need no initialisation."""

    def store(self, batch_df: DataFrame, version: int) -> None:
        status = F.coalesce(
            claim_rejection_reason(F.col("date_is_good")), F.lit("ok")
        ).alias("status")
        is_accepted = F.col("status") == "ok"

        def write_batch(df: DataFrame, table_name: str) -> None:
            write_table(df, child(self.folder, table_name, f"batch={version}"))

        enriched_df = with_prescription(batch_df, self.prescriptions)
        with cached(enriched_df.select(*CLAIM_COLUMNS, status)) as claims:
            run_concurrently(
                self.spark,
                partial(write_batch, claims.filter(is_accepted), "accepted"),
                partial(write_batch, claims.filter(~is_accepted), "quarantine"),
            )

    def result(self) -> DataFrame:
        accepted_df, quarantined_df = (
            read_output_table(
                self.spark, child(self.folder, table_name), _INGESTED_CLAIMS
            )
            for table_name in ("accepted", "quarantine")
        )
        return accepted_df.unionByName(quarantined_df)


class RefillChanges(StreamJob):
    """Apply corrections and reversals to stored fills, and update medication possession ratios (MPR).

    The state holds the latest change for each fill, including tombstones, so an older change that
    arrives late has no effect. Patient totals are updated incrementally: a changed fill's previous
    contribution is subtracted and its new one is added. To support this, the fills inside the MPR
    window are also stored in a narrow table. That table and the totals are sorted by key, so a batch
    reads only the key ranges it changes. Shuffle partitions for their sorts and joins scale with the
    number of fills.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        fills: DataFrame,
        as_of: date,
        windows: Windows = STANDARD_WINDOWS,
    ) -> None:
        super().__init__(spark, folder, as_of=as_of, windows=windows)
        self.first_fills = fills
        self.windows = windows
        self.in_window = is_in_mpr_window(as_of, windows)
        self.fills = self.table("refills", "refill_id")
        self.counted = self.table("counted_fills", "refill_id", ordered=True)
        self.possession = self.table("possession", "patient_id", ordered=True)

    def track(self, stream_df: DataFrame) -> DataFrame:
        return REFILL_CHANGES.winners(stream_df).drop("changed_at", "change_id")

    def prepare(self, empty_df: DataFrame) -> None:
        self.fills.create(deduplicate_fills(self.first_fills))
        with scaled_shuffle_partitions(self.spark, self._n_first_fills):
            self.counted.create(
                self.fills.read().filter(self.in_window)[_POSSESSION_COLUMNS]
            )
            self.possession.create(self._summed(self._shares(self.counted.read(), 1)))

    def store(self, batch_df: DataFrame, version: int) -> None:
        is_counted = self.in_window.eqNullSafe(True) & ~F.col(DELETED)
        changes_df = batch_df.select(*_POSSESSION_COLUMNS, (~is_counted).alias(DELETED))
        with scaled_shuffle_partitions(
            self.spark, self._n_first_fills + batch_df.count()
        ):
            run_concurrently(
                self.spark,
                partial(self.fills.upsert, batch_df, version),
                partial(self.counted.upsert, changes_df, version),
                partial(self._adjust_possession, changes_df, version),
            )

    def result(self) -> DataFrame:
        return self.possession.read()

    @cached_property
    def _n_first_fills(self) -> int:
        return self.first_fills.count()

    def _adjust_possession(self, changes_df: DataFrame, version: int) -> None:
        old_fills = self.counted.read(before=version, keys=changes_df)
        new_fills = changes_df.filter(~F.col(DELETED))
        with cached(
            self._shares(old_fills, -1).union(self._shares(new_fills, 1))
        ) as deltas:
            affected_keys = deltas.select("patient_id").distinct()
            previous_totals = self.possession.read(before=version, keys=affected_keys)
            totals = self._summed(previous_totals.drop("prior_mpr").union(deltas))
            self.possession.upsert(
                totals.withColumn(DELETED, F.col("n_fills") == 0), version
            )

    @staticmethod
    def _shares(fills: DataFrame, sign: int) -> DataFrame:
        return fills.select(
            "patient_id",
            F.lit(sign).alias("n_fills"),
            (coalesce_zero("days_supply").cast("long") * sign).alias(
                "total_days_supply"
            ),
        )

    def _summed(self, contributions: DataFrame) -> DataFrame:
        total_supply = F.sum("total_days_supply")
        return contributions.groupBy("patient_id").agg(
            F.sum("n_fills").alias("n_fills"),
            total_supply.alias("total_days_supply"),
            possession_ratio(total_supply, self.windows).alias("prior_mpr"),
        )
