"""Assign documents to size-balanced shards using longest-processing-time (LPT) scheduling.

Groups that must be co-located are processed largest first, each going to the least loaded shard
(Graham 1969). A single heap over all groups would run in one task, so groups are scheduled in tiers
of descending size, each starting from the actual loads left by earlier tiers. A tier with many groups
is hash-partitioned into pools, each with its own heap initialised from its share of those loads.
Groups are small relative to their pool's bytes per shard, so each pool ends up roughly balanced, and
so do the combined loads.
"""

import heapq
import math
import random
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import expose_package_to_workers, materialise
from lapsewatch.operators.joins import salted_join
from lapsewatch.operators.ordering import with_window_columns, sort_into_slices

# Per-row overhead in addition to the text: an id and a length.
ROW_OVERHEAD_BYTES = 16
GROUPS_PER_POOL = 20_000

# Minimum pool capacity in groups per shard, so that a single group barely affects a shard's load.
_GROUPS_PER_SHARD = 64


@dataclass(frozen=True)
class _Tier:
    """Statistics for the groups with a size between `smallest` and `largest`, inclusive."""

    smallest: int = 0
    largest: int = 0
    n_groups: int = 0
    n_bytes: int = 0

    def n_pools(self, groups_per_pool: int) -> int:
        return max(math.ceil(self.n_groups / groups_per_pool), 1)

    def down_to(self, lower: "_Tier") -> "_Tier":
        n_groups = self.n_groups + lower.n_groups
        n_bytes = self.n_bytes + lower.n_bytes
        return _Tier(lower.smallest, self.largest, n_groups, n_bytes)


def schedule_longest_first(
    sizes: Sequence[int], loads: Sequence[float], turn: int = 0
) -> list[int]:
    """Assign each of the descending `sizes` to the least loaded shard. Ties start at shard `turn`."""
    heap = [
        (load, (shard - turn) % len(loads), shard) for shard, load in enumerate(loads)
    ]
    heapq.heapify(heap)
    shards = []
    for size in sizes:
        load, tie_breaker, shard = heap[0]
        heapq.heapreplace(heap, (load + size, tie_breaker, shard))
        shards.append(shard)
    return shards


def _schedule_groups(
    groups: DataFrame, n_pools: int, loads_per_byte: Sequence[float]
) -> DataFrame:
    """Add a `shard` column. Each pool's initial loads are `loads_per_byte` times its total bytes."""

    def schedule_pool(key: tuple, pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("size", "descending"), ("group", "ascending")])
        sizes = pool["size"].to_pylist()
        pool_bytes, pool_id = sum(sizes), key[0].as_py()
        loads = [load * pool_bytes for load in loads_per_byte]
        if n_pools > 1:
            # Add jitter, or every pool would assign its last few groups to the same shards.
            rng = random.Random(pool_id)
            loads = [load + rng.random() * sizes[-1] for load in loads]
        shards = schedule_longest_first(sizes, loads, pool_id)
        return pool.select(["group", "size"]).append_column(
            "shard", pa.array(shards, pa.int32())
        )

    pooled = groups.withColumn("pool", F.pmod(F.xxhash64("group"), F.lit(n_pools)))
    return pooled.groupBy("pool").applyInArrow(
        schedule_pool, "group long, size long, shard int"
    )


def _split_into_tiers(
    groups: DataFrame, n_shards: int, groups_per_pool: int
) -> list[_Tier]:
    """Split the groups into one or more tiers, in descending order of size.

    Sizes are bucketed into at most 63 power-of-two bands. The next band is merged into the current
    tier if the result still fits in one heap, or its largest group is still small for its pools.
    """
    band_stats = F.struct(
        F.min("size"), F.max("size"), F.count("*"), F.sum("size")
    ).alias("band")
    rows = groups.groupBy(F.length(F.bin("size"))).agg(band_stats).collect()
    bands = [_Tier(*band) for band in sorted((row.band for row in rows), reverse=True)]
    tiers = bands[:1] or [_Tier()]
    for band in bands[1:]:
        merged = tiers[-1].down_to(band)
        n_pools = merged.n_pools(groups_per_pool)
        if (
            n_pools == 1
            or merged.largest * _GROUPS_PER_SHARD <= merged.n_bytes / n_pools / n_shards
        ):
            tiers[-1] = merged
        else:
            tiers.append(band)
    return tiers


def _schedule_groups_by_tier(
    groups: DataFrame, n_shards: int, groups_per_pool: int
) -> DataFrame:
    """Add a `shard` column tier by tier, so each tier offsets the imbalance left by earlier ones."""
    groups_per_pool = max(groups_per_pool, n_shards * _GROUPS_PER_SHARD)
    loads, scheduled_tiers = [0] * n_shards, []
    for tier in _split_into_tiers(groups, n_shards, groups_per_pool):
        if scheduled_tiers:
            for shard, added_bytes in (
                scheduled_tiers[-1].groupBy("shard").agg(F.sum("size")).collect()
            ):
                loads[shard] += added_bytes
        tier_groups = groups.filter(F.col("size").between(tier.smallest, tier.largest))
        loads_per_byte = [load / max(tier.n_bytes, 1) for load in loads]
        scheduled = _schedule_groups(
            tier_groups, tier.n_pools(groups_per_pool), loads_per_byte
        )
        scheduled_tiers.append(materialise(scheduled, "scheduled-groups"))
    return reduce(DataFrame.union, scheduled_tiers)


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _document_join_keys() -> list[Column]:
    """Return the join keys that match a shard assignment row to its document."""
    size = F.octet_length(_text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES
    return [
        F.col("doc_id"),
        size.alias("size"),
        F.crc32(_text_or_empty()).alias("text_crc32"),
    ]


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    group: Column | None = None,
    groups_per_pool: int = GROUPS_PER_POOL,
) -> DataFrame:
    """Return each document's `size`, `text_crc32`, `shard` and `slot`.

    Slots are numbered consecutively from 0 within each shard, in id order. Rows with the same
    `group` value (by default, the same text) go to the same shard. A group larger than an even share
    is never split; the remaining groups are balanced across the other shards. Null texts are treated
    as empty. Every row gets its own slot, including duplicates and rows with a null id. Ties are
    broken by the group hash, so the result is independent of partitioning. Texts are never shuffled.

    Empty input returns no rows. Other columns are not read and may have any name.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    expose_package_to_workers(docs.sparkSession)
    # A hash collision is harmless: the two groups just end up in the same shard.
    group = F.xxhash64(_text_or_empty() if group is None else group).alias("group")
    doc_sizes = materialise(
        docs.select(*_document_join_keys(), group), "document-sizes"
    )
    groups = materialise(
        doc_sizes.groupBy("group").agg(F.sum("size").alias("size")), "group-sizes"
    )
    scheduled = _schedule_groups_by_tier(groups, n_shards, groups_per_pool)
    assigned = salted_join(doc_sizes, scheduled.drop("size"), ["group"]).drop("group")
    numbered = with_window_columns(
        sort_into_slices(assigned, ["shard", "doc_id"]),
        ["shard"],
        running={"nth": F.lit(1)},
    )
    return numbered.select(
        "doc_id", "size", "text_crc32", "shard", (F.col("nth") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write (`slot`, `document`) rows to a new Parquet directory, partitioned by `shard`.

    Each shard is written by as many tasks as its size requires, each writing a sorted range of
    slots. Every slot is filled, including those of rows with a null id. Rows with the same id and
    text are treated as duplicates.
    """
    # A struct join key is null-safe: structs compare equal even when both contain a null field.
    keyed = docs.select(
        F.struct(*_document_join_keys()).alias("key"), F.struct("*").alias("document")
    )
    slots = assignment.withColumn("key", F.struct("doc_id", "size", "text_crc32"))
    joined = salted_join(
        slots["key", "shard", "slot"], keyed.dropDuplicates(["key"]), ["key"]
    )
    joined.drop("key").orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
