"""Corpus-wide sums and minima over high-cardinality keys, shuffling only a few bytes per key.

Shuffling shingles or windows as ordinary rows would move several times the corpus size. Instead,
documents are hash-partitioned into blocks. Each block pre-aggregates its keys, so even a key that
occurs in every document costs one entry per block, and sends one packed row to each key bucket.
The bucket aggregates across blocks and replies in request order, so replies can omit the keys.

The numbers of blocks and buckets both grow with the corpus, so beyond a few terabytes each row
would hold a single key. Large corpora are therefore routed through relays, an intermediate
aggregation stage that keeps rows densely packed.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import Columns, ddl_to_arrow_schema, select_id_and_text
from lapsewatch.llm.kernels import arrays
from lapsewatch.operators.skew import get_shuffle_partitions

# Session config for the bytes of text per block. A task needs about 40 times this much memory.
BLOCK_BYTES_CONF_KEY = "spark.lapsewatch.textBlockBytes"
BLOCK_BYTES = 4 << 20

MESSAGE_SCHEMA = "block int, bucket int, keys binary, values binary, onward binary"

_BLOCKS_PER_BUCKET = 2

# Above this bucket count (256 GB of text), a directly routed row would hold fewer than 20 keys.
_MAX_DIRECT_BUCKETS = 32_768


@dataclass(frozen=True)
class DistinctKeys:
    """A block's distinct keys, sorted by bucket, with the mapping from input items to keys."""

    buckets: np.ndarray
    keys: np.ndarray
    order: np.ndarray
    group_starts: np.ndarray

    @classmethod
    def of(cls, buckets: np.ndarray, keys: np.ndarray) -> "DistinctKeys":
        """Group items by bucket and key."""
        if keys.itemsize <= 4:
            order = np.argsort(buckets.astype(np.uint64) << np.uint64(32) | keys)
        else:
            order = np.argsort(keys)
            downcast_buckets = buckets.astype(
                np.min_scalar_type(buckets.max(initial=0))
            )
            order = order[np.argsort(downcast_buckets[order], kind="stable")]
        buckets, keys = buckets[order], keys[order]
        starts = arrays.find_run_starts(buckets, keys)
        return cls(buckets[starts], keys[starts], order, starts)

    def combined(self, values: np.ndarray, how: np.ufunc) -> np.ndarray:
        """Reduce per-item values to one value per distinct key using `how`."""
        return how.reduceat(values[self.order], self.group_starts, dtype=values.dtype)

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Expand per-key values to one value per item, in the original item order."""
        result = np.empty(len(self.order), values.dtype)
        result[self.order] = np.repeat(
            values, np.diff(self.group_starts, append=len(self.order))
        )
        return result


def unpack_reply_values(replies: pa.Table, dtype: type) -> np.ndarray:
    """Unpack the values that the buckets returned to a block, one per distinct key."""
    sorted_replies = replies.filter(pc.greater_equal(replies["bucket"], 0)).sort_by(
        "bucket"
    )
    return arrays.unpack_binary(sorted_replies["values"], dtype)[0]


def unpack_block_metadata(replies: pa.Table, dtype: type) -> np.ndarray:
    """Unpack the metadata that a block sent with its messages."""
    return arrays.unpack_binary(
        replies.filter(pc.less(replies["bucket"], 0))["values"], dtype
    )[0]


def _group_by_alias(df: DataFrame, key: Column, name: str) -> GroupedData:
    """Group by `key` as `name`, re-aliasing all columns to avoid ambiguous self-join references."""
    aliased_columns = (F.col(column).alias(column) for column in df.columns)
    return df.select(key.cast("int").alias(name), *aliased_columns).groupBy(name)


def _build_replies(requests: pa.Table, values: np.ndarray) -> pa.Table:
    """Build one reply per request row, omitting the keys and replacing the values with `values`."""
    packed = arrays.pack_binary(
        values, arrays.unpack_binary(requests["values"], values.dtype)[1]
    )
    nulls = pa.nulls(len(requests), pa.binary())
    routing_columns = {"block": requests["block"], "bucket": requests["bucket"]}
    return pa.table(
        routing_columns | {"keys": nulls, "values": packed, "onward": nulls}
    )


@dataclass(frozen=True)
class BucketRouter:
    """Routes keys to their buckets, either directly or through relays for each `span` of buckets.

    A relay receives one span's rows from as many blocks as there are spans, so it holds about as
    many keys as a block. It pre-aggregates them, queries the buckets as a block would, and forwards
    the replies. At 100 TB a row still holds about 200 keys, and a key present in every block
    reaches its bucket only on the order of a thousand times. Both routes give identical results.
    """

    n_buckets: int
    span: int = 1

    def distinct(self, hashes: np.ndarray, keys: np.ndarray) -> DistinctKeys:
        """Group items by key and bucket, deriving buckets from the upper 32 bits of their hashes."""
        buckets = (hashes >> np.uint64(32)) * np.uint64(self.n_buckets) >> np.uint64(32)
        return DistinctKeys.of(buckets.astype(np.uint32), keys)

    def messages(
        self, block: int, keys: DistinctKeys, values: np.ndarray, metadata: bytes = b""
    ) -> Columns:
        """Pack one value per distinct key into message rows, one per destination bucket or span.

        `metadata` for the block's next pass uses a dedicated negative bucket and is echoed back.
        """
        spans, bucket_offsets = np.divmod(keys.buckets, np.uint32(self.span))
        starts = arrays.find_run_starts(spans)
        bounds = np.append(starts, [len(spans)] * 2)
        offset_bounds = bounds if self.span > 1 else np.zeros_like(bounds)
        return {
            "block": np.full(len(starts) + 1, block, np.int32),
            "bucket": np.append(spans[starts].astype(np.int32), np.int32(-1 - block)),
            "keys": arrays.pack_binary(keys.keys, bounds),
            "values": pa.concat_arrays(
                [arrays.pack_binary(values, bounds[:-1]), pa.array([metadata])]
            ),
            "onward": arrays.pack_binary(
                bucket_offsets.astype(np.uint16), offset_bounds
            ),
        }

    def answered(
        self, messages: DataFrame, how: np.ufunc, key_type: type, value_type: type
    ) -> DataFrame:
        """Aggregate values by key using `how`, and return the results as replies to `messages`."""
        schema = ddl_to_arrow_schema(MESSAGE_SCHEMA)
        direct_router = BucketRouter(self.n_buckets)

        def aggregate_values(keys: DistinctKeys, requests: pa.Table) -> np.ndarray:
            values, _ = arrays.unpack_binary(requests["values"], value_type)
            aggregated = keys.combined(values.astype(np.int64), how)
            return np.minimum(aggregated, np.iinfo(value_type).max).astype(value_type)

        def reduce_bucket(bucket_key: tuple, requests: pa.Table) -> pa.Table:
            if bucket_key[0].as_py() < 0:
                return requests
            request_keys, _ = arrays.unpack_binary(requests["keys"], key_type)
            keys = DistinctKeys.of(np.zeros(len(request_keys), np.uint8), request_keys)
            return _build_replies(
                requests, keys.spread(aggregate_values(keys, requests))
            )

        def group_relay_keys(requests: pa.Table) -> DistinctKeys:
            bucket_offsets, _ = arrays.unpack_binary(requests["onward"], np.uint16)
            buckets = bucket_offsets + np.uint32(
                requests["bucket"][0].as_py() * self.span
            )
            return DistinctKeys.of(
                buckets, arrays.unpack_binary(requests["keys"], key_type)[0]
            )

        def forward_requests(relay_key: tuple, requests: pa.Table) -> pa.Table:
            if relay_key[0].as_py() < 0:
                return schema.empty_table()
            keys = group_relay_keys(requests)
            columns = direct_router.messages(
                relay_key[0].as_py(), keys, aggregate_values(keys, requests)
            )
            return pa.table(columns, schema=schema)

        def forward_replies(
            relay_key: tuple, requests: pa.Table, replies: pa.Table
        ) -> pa.Table:
            if relay_key[0].as_py() < 0:
                return requests.select(schema.names)
            return _build_replies(
                requests,
                group_relay_keys(requests).spread(
                    unpack_reply_values(replies, value_type)
                ),
            )

        if self.span == 1:
            return messages.groupBy("bucket").applyInArrow(
                reduce_bucket, MESSAGE_SCHEMA
            )
        block = F.col("block")
        span_id = F.col("bucket")
        n_spans = -(-self.n_buckets // self.span)
        relay_id = F.when(span_id < 0, span_id).otherwise(
            block - block % n_spans + span_id
        )
        relay_requests = _group_by_alias(messages, relay_id, "relay").applyInArrow(
            forward_requests, MESSAGE_SCHEMA
        )
        replies = direct_router.answered(
            relay_requests, how, key_type, value_type
        ).groupBy("block")
        return (
            _group_by_alias(messages, relay_id, "relay")
            .cogroup(replies)
            .applyInArrow(forward_replies, MESSAGE_SCHEMA)
        )


class TextBlocks:
    """Documents with a non-null id, hash-partitioned by id into blocks of similar size in bytes.

    Kernels receive a block's rows sorted by id, so every pass sees identical input. Passes within
    one query share a single shuffle of the texts.
    """

    def __init__(self, docs: DataFrame) -> None:
        spark = docs.sparkSession
        self._rows = select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
        row_bytes = (
            F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)) + 16
        )
        total_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 0
        min_blocks = math.ceil(
            total_bytes / int(spark.conf.get(BLOCK_BYTES_CONF_KEY, str(BLOCK_BYTES)))
        )
        # Use smaller blocks for a small corpus, so that there are enough buckets for all tasks.
        n_tasks = max(
            get_shuffle_partitions(docs), 2 * spark.sparkContext.defaultParallelism
        )
        self.n_blocks = max(min_blocks, _BLOCKS_PER_BUCKET * n_tasks)
        n_buckets = math.ceil(self.n_blocks / _BLOCKS_PER_BUCKET)
        span = 1 if n_buckets <= _MAX_DIRECT_BUCKETS else math.isqrt(n_buckets)
        self.routes = BucketRouter(n_buckets, span)

    def block_of(self, doc_id: str) -> Column:
        """Return the block number for the document id in the given column."""
        return F.pmod(F.xxhash64(doc_id), F.lit(self.n_blocks)).cast("int")

    def _blocks(self) -> GroupedData:
        return _group_by_alias(self._rows, self.block_of("doc_id"), "block")

    def each(self, kernel: Callable[[int, pa.Table], Columns], ddl: str) -> DataFrame:
        """Apply `kernel` to each block's number and documents, returning rows with schema `ddl`."""
        schema = ddl_to_arrow_schema(ddl)

        def apply_kernel(key: tuple, rows: pa.Table) -> pa.Table:
            return pa.table(
                dict(kernel(key[0].as_py(), rows.sort_by("doc_id"))), schema=schema
            )

        return self._blocks().applyInArrow(apply_kernel, ddl)

    def each_with(
        self,
        messages: DataFrame,
        kernel: Callable[[int, pa.Table, pa.Table], Columns],
        ddl: str,
    ) -> DataFrame:
        """Like `each`, but also pass the kernel its rows of `messages`, cogrouped by `block`."""
        schema = ddl_to_arrow_schema(ddl)

        def apply_kernel(
            key: tuple, rows: pa.Table, block_messages: pa.Table
        ) -> pa.Table:
            columns = kernel(key[0].as_py(), rows.sort_by("doc_id"), block_messages)
            return pa.table(dict(columns), schema=schema)

        return (
            self._blocks()
            .cogroup(messages.groupBy("block"))
            .applyInArrow(apply_kernel, ddl)
        )
