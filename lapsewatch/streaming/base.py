"""Base classes for streaming jobs: checkpointing, state store setup and exactly-once output.

A job aggregates its input stream in Spark's state store and writes only the groups updated by each
micro-batch to its output tables. Table versions are derived from the batch ID, so replaying a batch
after a restart is idempotent. Most jobs have no watermark, because fills can arrive months late and
must still be counted.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapsewatch.session import session_settings
from lapsewatch.sources.files import child, read_json, write_json
from lapsewatch.sources.keyed_table import KeyedTable
from lapsewatch.sources.tables import read_output_table, create_small_df, write_table
from lapsewatch.streaming.feeds import deduplicate_stream

# State is unbounded without a watermark, so keep it on disk in RocksDB and use changelog
# checkpointing. Values already set on the session take precedence.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that keeps its checkpoint and output tables in one directory.

    `terms` are the parameters that the persisted state depends on, such as the anchor date. Resuming
    with different values raises an error. `settings` are the Spark settings the query requires.
    """

    output_mode = "update"
    settings: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str, **terms: object) -> None:
        self.spark = spark
        self.folder = folder
        self.terms = {name: str(value) for name, value in terms.items()}

    @abstractmethod
    def track(self, stream_df: DataFrame) -> DataFrame:
        """Build the stateful aggregation of the input stream."""

    def condense(self, batch_df: DataFrame) -> DataFrame:
        """Reduce one micro-batch of `track` output to the data that `store` needs."""
        return batch_df

    @abstractmethod
    def prepare(self, empty_df: DataFrame) -> None:
        """Create any missing output tables. `empty_df` has the output schema of `condense`."""

    @abstractmethod
    def store(self, batch_df: DataFrame, version: int) -> None:
        """Write the output of `condense` to the tables. Must be idempotent for a given version."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self,
        stream_df: DataFrame,
        every: str | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the query, resuming from its checkpoint if there is one.

        `every` is the trigger interval, such as '5 minutes'. Without it, the query processes all
        available data and stops. The number of state partitions is fixed on the first run and
        defaults to the number of shuffle partitions.
        """
        self._check_terms()
        stateful_df = self.track(stream_df)
        self.prepare(self.condense(create_small_df(self.spark, [], stateful_df.schema)))
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            stateful_df.writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", child(self.folder, "checkpoint"))
            .foreachBatch(self._store_batch)
            .trigger(**trigger)
        )
        settings = {
            key: self.spark.conf.get(key, value)
            for key, value in STATE_SETTINGS.items()
        }
        if state_partitions:
            settings["spark.sql.shuffle.partitions"] = str(state_partitions)
        with session_settings(self.spark, {**settings, **self.settings}):
            return writer.start()

    def catch_up(
        self, stream_df: DataFrame, state_partitions: int | None = None
    ) -> DataFrame:
        """Process all currently available data and return the job's output."""
        query = self.start(stream_df, state_partitions=state_partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.result()

    def table(self, name: str, key: str, ordered: bool = False) -> KeyedTable:
        """Return the `KeyedTable` called `name` in the job's directory."""
        return KeyedTable(self.spark, child(self.folder, name), key, ordered=ordered)

    def _check_terms(self) -> None:
        path = child(self.folder, "terms.json")
        saved_params = read_json(self.spark, path)
        if saved_params is None:
            write_json(self.spark, path, self.terms)
        elif saved_params != self.terms:
            raise ValueError(
                f"{self.folder} was built with {saved_params}; use a new folder"
            )

    def _store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stage the batch so that the stateful operator runs once and in full, regardless of what
        # `store` reads. This also gives downstream joins accurate size statistics and enables AQE.
        staging_path = child(self.folder, "last_batch")
        staged_df = write_table(self.condense(batch_df), staging_path)
        self.store(
            read_output_table(self.spark, staging_path, staged_df.schema), batch_id + 1
        )


class RunningTotals(StreamJob):
    """A streaming job that maintains running totals by `keys` over its deduplicated input."""

    keys: tuple[str, ...]

    def __init__(self, spark: SparkSession, folder: str, **terms: object) -> None:
        super().__init__(spark, folder, **terms)
        self.totals = self.table("totals", self.keys[0])

    @abstractmethod
    def select(self, stream_df: DataFrame) -> DataFrame:
        """Select the rows to aggregate, keeping only the row ID, the keys and the inputs to `sums`."""

    @abstractmethod
    def sums(self) -> dict[str, Column]:
        """Return aggregate expressions over the selected rows. They must be additive across batches."""

    def derived(self) -> dict[str, Column]:
        """Return additional output columns computed from the sums."""
        return {}

    def track(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(self.select(stream_df))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        aggregates = (expr.alias(name) for name, expr in self.sums().items())
        return batch_df.groupBy(*self.keys).agg(*aggregates)

    def prepare(self, empty_df: DataFrame) -> None:
        self.totals.create(empty_df.withColumns(self.derived()))

    def store(self, batch_df: DataFrame, version: int) -> None:
        totals_df = (
            self.totals.read(before=version)
            .select(*batch_df.columns)
            .unionByName(batch_df)
            .groupBy(*self.keys)
            .agg(*(F.sum(name).alias(name) for name in self.sums()))
        )
        self.totals.replace(totals_df.withColumns(self.derived()), version)

    def result(self) -> DataFrame:
        return self.totals.read()
