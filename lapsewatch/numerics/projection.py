"""Support counting for sequential pattern extensions by prefix projection (PrefixSpan, Pei et al. 2004)."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa

EXTENSIONS_SCHEMA = "items array<long>, n_negative long, n_positive long"

Pattern = tuple[int, ...]

# Approximate number of events processed per chunk.
_EVENTS_AT_ONCE = 1 << 20


class _SequenceDatabase:
    """Concatenated labelled sequences. Events are encoded as `day * n_items + item`, in ascending order.

    A pattern's projection holds the indices of the events that can follow one of its occurrences. With
    a maximum gap constraint the first occurrence is not sufficient, so all occurrences are considered.
    """

    def __init__(self, batch: pa.RecordBatch, n_items: int, gaps: range) -> None:
        self._n_items = n_items
        self._labels = batch["label"].to_numpy()
        lengths = batch["events"].value_lengths().to_numpy()
        self._owners = np.repeat(np.arange(len(batch)), lengths)
        days, self._items = np.divmod(batch["events"].flatten().to_numpy(), n_items)
        times = self._owners * (np.ptp(days) + gaps.stop) + days
        self._first = np.searchsorted(times, times + gaps.start)
        self._stop = np.searchsorted(times, times + gaps.stop)
        self.everything = np.arange(len(times))

    def extended(self, projection: np.ndarray, item: int) -> np.ndarray:
        """Return the projection of the pattern extended by `item`."""
        matches = projection[self._items[projection] == item]
        start = self._first[matches]
        stop = self._stop[matches]
        lengths = stop - np.maximum(start, np.append(0, stop)[:-1])
        return np.repeat(stop - lengths.cumsum(), lengths) + np.arange(lengths.sum())

    def supports(self, projection: np.ndarray) -> np.ndarray:
        """Count, by item and label, the sequences in which the item can extend the pattern."""
        sequence_ids = self._owners[projection]
        starts = np.flatnonzero(np.diff(sequence_ids, prepend=-1))
        item_masks = np.bitwise_or.reduceat(1 << self._items[projection], starts)
        labels = self._labels[sequence_ids[starts]]
        return (item_masks >> np.arange(self._n_items)[:, None] & 1) @ np.column_stack(
            [1 - labels, labels]
        )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    chunk_ids = batch["events"].value_lengths().to_numpy().cumsum() // _EVENTS_AT_ONCE
    _, offsets, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
    return map(batch.slice, offsets, lengths)


def count_extensions(
    batches: Iterable[pa.RecordBatch],
    prefixes: Sequence[Pattern],
    n_items: int,
    gaps: range,
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's support counts for one-item extensions of `prefixes`, as `EXTENSIONS_SCHEMA`.

    `prefixes` should be sorted, so that adjacent ones reuse the projections of their common prefix.
    """
    totals = np.zeros((len(prefixes), n_items, 2), np.int64)
    for chunk in (chunk for batch in batches for chunk in _split_batch(batch)):
        database = _SequenceDatabase(chunk, n_items, gaps)
        stack = [((), database.everything)]
        for i, prefix in enumerate(prefixes):
            while prefix[: len(stack) - 1] != stack[-1][0]:
                stack.pop()
            while len(stack) <= len(prefix) and len(stack[-1][1]):
                next_prefix = prefix[: len(stack)]
                stack.append(
                    (next_prefix, database.extended(stack[-1][1], next_prefix[-1]))
                )
            if len(stack[-1][1]):
                totals[i] += database.supports(stack[-1][1])
    prefix_ids, items = np.nonzero(totals.any(axis=2))
    patterns = [
        [*prefixes[i], item] for i, item in zip(prefix_ids, items.tolist(), strict=True)
    ]
    columns = [
        pa.array(patterns, pa.list_(pa.int64())),
        *totals[prefix_ids, items].T.copy(),
    ]
    yield pa.record_batch(columns, names=["items", "n_negative", "n_positive"])
