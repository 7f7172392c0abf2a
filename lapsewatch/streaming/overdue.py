"""Overdue refill alerts, triggered by event-time timeouts.

Each prescription has a timer, implemented as a session window in Spark's state store. A claim keeps
the session open until the day its refill would be overdue, so an on-time refill extends the timer.
The watermark follows the receipt dates of all claims. When it passes the end of a session, Spark
emits and evicts that session, so the state holds only active prescriptions.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapsewatch.functions.days import from_epoch_day, to_epoch_day
from lapsewatch.operators.claims import claim_rejection_reason, with_prescription
from lapsewatch.operators.skew import Skew
from lapsewatch.session import cached, run_concurrently
from lapsewatch.sources.files import child
from lapsewatch.sources.schemas import DATE, INPUT_TABLES, TEXT, schema
from lapsewatch.sources.tables import (
    append_new,
    read_output_table,
    create_small_df,
    write_table,
)
from lapsewatch.streaming.base import StreamJob

OVERDUE_DAYS = 7
MAX_LAG_DAYS = 30

ALERTS = schema(
    rx_id=TEXT, due_date=DATE, patient_id=TEXT, alert_on=DATE, closed_on=DATE
)

# Event time is synthetic and independent of time zone, with two seconds per day: claims arrive at
# the first and timers expire at the second. Watermarks start at 0, so day numbers are offset by
# this minimum to keep event time non-negative for every date.
_MIN_DAY_NUMBER = -(1 << 31)


def _received_day() -> Column:
    return to_epoch_day(F.to_date("received_at"))


def _update_alerts(
    stored_alerts: DataFrame, expired_timers: DataFrame, refills: DataFrame
) -> DataFrame:
    """Return all alerts for prescriptions with one opened by `expired_timers` or closed by `refills`.

    A claim that arrives after an alert without advancing the due date also starts a timer. That
    timer expires for a due date that was already alerted or superseded, so it is dropped here.
    """
    alerts = stored_alerts.withColumn("is_new", F.lit(False)).unionByName(
        expired_timers.withColumn("is_new", F.lit(True)), allowMissingColumns=True
    )
    rx_window = Window.partitionBy("rx_id")
    is_new = F.col("is_new")
    due = F.col("due")
    preceding_window = rx_window.orderBy(is_new, "alert_on").rowsBetween(
        Window.unboundedPreceding, -1
    )
    later_due_window = rx_window.orderBy(due.desc()).rangeBetween(
        Window.unboundedPreceding, -1
    )
    events = alerts.withColumn("due", to_epoch_day("due_date")).unionByName(
        refills, allowMissingColumns=True
    )
    annotated_df = events.withColumns(
        {
            "is_stale": (
                F.col("due_date") <= F.max("due_date").over(preceding_window)
            ).eqNullSafe(True),
            "refilled_on": from_epoch_day(F.min("received").over(later_due_window)),
        }
    )
    should_close = F.col("closed_on").isNull() & F.col("refilled_on").isNotNull()
    close_date = F.greatest("refilled_on", F.date_add("alert_on", 1))
    return (
        annotated_df.filter(is_new.isNotNull() & ~(is_new & F.col("is_stale")))
        .withColumn("is_changed", F.bool_or(is_new | should_close).over(rx_window))
        .filter("is_changed")
        .withColumn(
            "closed_on", F.when(should_close, close_date).otherwise(F.col("closed_on"))
        )
        .select(*ALERTS.names)
    )


class OverdueAlerts(StreamJob):
    """Raise an alert for each due date that is `overdue_days` old at end of day; close it on refill.

    A day is complete once a claim from a later day arrives, so the stream should be ordered by
    receipt time. Duplicates may arrive at any time. A new claim that arrives after its day is
    complete still extends an active timer or closes an alert, but never retracts an alert. Claims
    that are invalid, or were received more than `max_lag_days` after the fill, are written to
    `quarantine` once. `skew` identifies the hot prescription keys.
    """

    output_mode = "append"
    settings = {
        # Advance the watermark on all claims, not only those that reach the session aggregation.
        "spark.sql.streaming.multipleWatermarkPolicy": "max",
        "spark.sql.streaming.noDataMicroBatches.enabled": "true",
        # Merge each prescription's sessions within a partition before the shuffle.
        "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        prescriptions: DataFrame,
        skew: Skew | None = None,
        overdue_days: int = OVERDUE_DAYS,
        max_lag_days: int = MAX_LAG_DAYS,
    ) -> None:
        super().__init__(
            spark, folder, overdue_days=overdue_days, max_lag_days=max_lag_days
        )
        self.prescriptions = prescriptions.drop("drug_class")
        self.skew = skew or Skew(0, {("rx_id",): None})
        self.overdue_days = overdue_days
        self.max_lag_days = max_lag_days
        self.alerts = self.table("alerts", "rx_id")

    def track(self, stream_df: DataFrame) -> DataFrame:
        """Return the union of expired timers, which have a null `claim_no`, and the batch's claims."""
        event_time = F.timestamp_seconds(2 * (_received_day() - _MIN_DAY_NUMBER))
        claims = stream_df.withColumn("clock", event_time).withWatermark(
            "clock", "0 seconds"
        )
        expiry_day = F.greatest(F.col("due") + self.overdue_days, "received")
        gap = F.make_interval(
            secs=(2 * (expiry_day - F.col("received")) + 1).cast("decimal(18, 6)")
        )
        timers = (
            self._screened(claims)
            .filter(F.col("reason").isNull())
            .groupBy("rx_id", F.session_window("clock", gap))
            .agg(
                from_epoch_day(F.max("due")).alias("due_date"),
                F.max("patient_id").alias("patient_id"),
                from_epoch_day(F.max(expiry_day)).alias("alert_on"),
            )
        )
        return timers.drop("session_window").unionByName(claims.drop("clock"), True)

    def prepare(self, empty_df: DataFrame) -> None:
        self.alerts.create(create_small_df(self.spark, [], ALERTS))

    def store(self, batch_df: DataFrame, version: int) -> None:
        is_claim = F.col("claim_no").isNotNull()
        is_valid = F.col("reason").isNull()
        columns = INPUT_TABLES["claims"].names
        with cached(self._screened(batch_df.filter(is_claim)[columns])) as claims:
            rejected_df = claims.filter(~is_valid).select(*columns, "reason").distinct()
            first_receipt = F.min("received").alias("received")
            due_dates = (
                claims.filter(is_valid).groupBy("rx_id", "due").agg(first_receipt)
            )
            _, refills = run_concurrently(
                self.spark,
                partial(
                    append_new,
                    rejected_df,
                    child(self.folder, "quarantine"),
                    ["claim_no"],
                ),
                partial(write_table, due_dates, self._refills_folder(version)),
            )
        # A timer is emitted one batch after its day completes, so its refill may be in the prior batch.
        prior_refills = read_output_table(
            self.spark, self._refills_folder(version - 1), refills.schema
        )
        expired_timers = batch_df.filter(~is_claim).select(
            "rx_id", "due_date", "patient_id", "alert_on"
        )
        affected_keys = expired_timers.select("rx_id").union(refills.select("rx_id"))
        stored_df = self.alerts.read(before=version, keys=affected_keys)
        self.alerts.upsert(
            _update_alerts(stored_df, expired_timers, refills.union(prior_refills)),
            version,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _refills_folder(self, version: int) -> str:
        return child(self.folder, "recent_refills", "odd" if version % 2 else "even")

    def _screened(self, claims: DataFrame) -> DataFrame:
        """Join prescriptions and add the epoch days `received` and `due` and any rejection `reason`."""
        fill_day = to_epoch_day("fill_date")
        received_day = _received_day()
        late_reason = F.when(received_day - fill_day > self.max_lag_days, "too_late")
        return with_prescription(claims, self.prescriptions, self.skew).withColumns(
            {
                "received": received_day,
                "due": fill_day + F.col("days_supply"),
                "reason": F.coalesce(
                    claim_rejection_reason(fill_day <= received_day), late_reason
                ),
            }
        )
