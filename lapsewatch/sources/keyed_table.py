"""Merge-on-read upserts on plain Parquet, for jobs that update a few keys of a large table."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from lapsewatch.sources.files import (
    child,
    list_names,
    read_json,
    get_size_bytes,
    write_json,
)
from lapsewatch.sources.tables import write_table

# Optional boolean tombstone column for upserts. A true row deletes its key and is hidden from reads.
DELETED = "_deleted"

_COMMIT_MARKER = "_COMMITTED"
_OUTDATED = "_outdated"

# Compaction rewrites the snapshot only once the delta layers reach this fraction of its size.
_COMPACTION_RATIO = 0.25

# Maximum number of range predicates pushed down to the scan for key lookups on an ordered table.
_NUM_KEY_RANGES = 16


@dataclass(frozen=True)
class _Version:
    """Metadata for a table version. `layers` lists the snapshot, then its deltas, oldest first."""

    layers: list[int]
    schema: StructType
    origin: dict = field(default_factory=dict)


class KeyedTable:
    """A versioned table stored as numbered directories: a full snapshot followed by delta layers.

    A directory becomes visible only once its commit marker is written, and is then immutable. A
    failed job therefore leaves the previous version intact, and rewriting a version, as a replayed
    micro-batch does, is a no-op. An upsert writes only the changed keys. To bound read cost, deltas
    beyond `max_layers` are compacted into a single delta, or into a new snapshot if they are large.

    An `ordered` table sorts its snapshots by key, which enables data skipping for key lookups.
    Keys must be non-null but need not be unique. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        max_layers: int = 16,
        ordered: bool = False,
    ) -> None:
        self.spark = spark
        self.path = path
        self.key = key
        self.max_layers = max_layers
        self.ordered = ordered

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self._latest() is not None

    def version(self) -> int:
        """Return the current version number."""
        return self._require().layers[-1]

    def origin(self) -> dict:
        """Return the provenance metadata of the current version, or an empty dict if there is none."""
        current = self._latest()
        return current.origin if current else {}

    def create(self, df: DataFrame) -> None:
        """Write the initial version if the table does not exist."""
        if not self.exists():
            self.replace(df, 0)

    def replace(
        self, df: DataFrame, version: int | None = None, origin: dict | None = None
    ) -> None:
        """Overwrite the table with `df`. `version` defaults to the next version number."""
        if version is None:
            version = self.version() + 1 if self.exists() else 0
        snapshot_df = df.orderBy(self.key) if self.ordered else df
        self._commit(snapshot_df, _Version([version], df.schema, origin or {}))

    def upsert(
        self, df: DataFrame, version: int | None = None, origin: dict | None = None
    ) -> None:
        """Replace the stored rows for each key in `df` with that key's rows not marked `DELETED`."""
        previous = self._require(before=version)
        version = previous.layers[-1] + 1 if version is None else version
        if DELETED not in df.columns:
            df = df.withColumn(DELETED, F.lit(False))
        df = df.select(*previous.schema.names, DELETED)

        snapshot_layer, *delta_layers = previous.layers
        make_version = partial(_Version, schema=previous.schema, origin=origin or {})
        if len(delta_layers) < self.max_layers:
            self._commit(df, make_version([snapshot_layer, *delta_layers, version]))
        elif self._bytes(delta_layers) < _COMPACTION_RATIO * self._bytes(
            [snapshot_layer]
        ):
            compacted_df = self._stacked([*self._changes(previous), df]).filter(
                ~F.col(_OUTDATED)
            )
            self._commit(
                compacted_df.drop(_OUTDATED), make_version([snapshot_layer, version])
            )
        else:
            self.replace(self._merged(self.read(before=version), [df]), version, origin)

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the current version, or the latest version older than `before`.

        If `keys` is given, each layer is filtered to those keys before the layers are merged.
        """
        current = self._require(before)
        layer_dfs = [
            self._rows(current.layers[0], current.schema),
            *self._changes(current),
        ]
        if keys is not None:
            keys_df = keys.select(self.key)
            if self.ordered:
                layer_dfs[0] = layer_dfs[0].filter(self._within_ranges(keys_df))
            layer_dfs = [
                df.join(keys_df, self.key, "left_semi")[df.columns] for df in layer_dfs
            ]
        return self._merged(layer_dfs[0], layer_dfs[1:])

    def superseded_folders(self) -> list[str]:
        """List directories that reads and batch replays no longer need, for retention cleanup."""
        current = self._require()
        latest = current.layers[-1]
        retained = {*current.layers, *(self._latest(before=latest) or current).layers}
        return [
            self._folder(layer)
            for layer in self._numbers()
            if layer < latest and layer not in retained
        ]

    def _within_ranges(self, keys: DataFrame) -> Column:
        by_partition = keys.repartitionByRange(_NUM_KEY_RANGES, self.key).groupBy(
            F.spark_partition_id()
        )
        bounds = by_partition.agg(
            F.min(self.key).alias("low"), F.max(self.key).alias("high")
        ).collect()
        predicates = (F.col(self.key).between(row.low, row.high) for row in bounds)
        return reduce(operator.or_, predicates, F.lit(False))

    def _stacked(self, delta_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union the delta layers, flagging rows as outdated if a later layer has the same key."""
        if len(delta_dfs) == 1:
            return delta_dfs[0].withColumn(_OUTDATED, F.lit(False))
        layer_dfs = (
            df.withColumn("_layer", F.lit(number))
            for number, df in enumerate(delta_dfs)
        )
        is_outdated = F.col("_layer") < F.max("_layer").over(
            Window.partitionBy(self.key)
        )
        return (
            reduce(DataFrame.union, layer_dfs)
            .withColumn(_OUTDATED, is_outdated)
            .drop("_layer")
        )

    def _merged(
        self, snapshot_df: DataFrame, delta_dfs: Sequence[DataFrame]
    ) -> DataFrame:
        if not delta_dfs:
            return snapshot_df
        changes_df = self._stacked(delta_dfs)
        unchanged_df = snapshot_df.join(changes_df, self.key, "left_anti")
        upserted_df = changes_df.filter(~F.col(_OUTDATED) & ~F.col(DELETED))
        return unchanged_df[snapshot_df.columns].union(upserted_df[snapshot_df.columns])

    def _folder(self, number: int) -> str:
        return child(self.path, f"v{number:010d}")

    def _numbers(self) -> list[int]:
        names = list_names(self.spark, self.path)
        return [
            int(name[1:]) for name in names if name[0] == "v" and name[1:].isdigit()
        ]

    def _bytes(self, layers: Sequence[int]) -> int:
        return sum(
            get_size_bytes(self.spark, self._folder(number)) for number in layers
        )

    def _rows(self, number: int, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._folder(number))

    def _changes(self, version: _Version) -> list[DataFrame]:
        schema = StructType([*version.schema, StructField(DELETED, BooleanType())])
        return [self._rows(number, schema) for number in version.layers[1:]]

    def _committed(self, number: int) -> _Version | None:
        marker = read_json(self.spark, child(self._folder(number), _COMMIT_MARKER))
        return (
            _Version(**marker | {"schema": StructType.fromJson(marker["schema"])})
            if marker
            else None
        )

    def _latest(self, before: int | None = None) -> _Version | None:
        candidates = [
            number for number in self._numbers() if before is None or number < before
        ]
        return next(filter(None, map(self._committed, reversed(candidates))), None)

    def _require(self, before: int | None = None) -> _Version:
        version = self._latest(before)
        if version is None:
            raise FileNotFoundError(f"No table has been committed at {self.path}")
        return version

    def _commit(self, df: DataFrame, version: _Version) -> None:
        number = version.layers[-1]
        if not self._committed(number):
            write_table(df, self._folder(number))
            marker = vars(version) | {"schema": version.schema.jsonValue()}
            write_json(self.spark, child(self._folder(number), _COMMIT_MARKER), marker)
