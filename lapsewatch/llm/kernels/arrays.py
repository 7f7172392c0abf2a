"""NumPy utilities for ragged arrays, with zero-copy conversion to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)

# Chunk size for long texts. Limits memory use, as intermediate arrays are many times the input size.
STRETCH_BYTES = 2 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values in each segment. Empty segments sum to 0."""
    return np.diff(lengths_to_offsets(values)[offsets])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of rows that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any range `[start, end)`."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def make_ranges_disjoint(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted, non-overlapping ranges that cover the same positions. Some may be empty."""
    order = np.argsort(starts)
    max_ends = np.maximum.accumulate(ends[order])
    return np.maximum(starts[order], np.append(0, max_ends[:-1])), max_ends


def covered_before(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the positions before each offset that are in any range. Ranges must not cross an offset."""
    starts, ends = make_ranges_disjoint(starts, ends)
    return lengths_to_offsets(ends - starts)[np.searchsorted(ends, offsets, "right")]


def stretches(size: int) -> Iterator[tuple[int, int]]:
    """Split `size` bytes into chunks and yield each (start, stop). A size of 0 yields one empty chunk."""
    for start in range(0, max(size, 1), STRETCH_BYTES):
        yield start, min(start + STRETCH_BYTES, size)


def find_true_runs(
    flags: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of True values, split at segment boundaries."""
    continues_run = np.zeros(len(flags) + 1, bool)
    continues_run[1:-1] = flags[1:] & flags[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(flags & ~continues_run[:-1]),
        np.flatnonzero(flags & ~continues_run[1:]) + 1,
    )


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """Return an Arrow column as a single array, combining chunks if needed."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a string or binary column into a flat array of `dtype` and its row offsets."""
    column = to_contiguous_array(column.cast(pa.large_binary()).fill_null(b""))
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, content = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(
    values: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """Pack a flat array into a binary or string column with one row per segment."""
    byte_offsets = pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize)
    content = pa.py_buffer(np.ascontiguousarray(values))
    column = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, content]
    )
    return column.cast(kind or pa.binary())


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Convert a flat array into a list column with one row per segment."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_row_slices(
    offsets: np.ndarray, size: int, max_rows: int
) -> Iterator[tuple[int, int]]:
    """Yield consecutive (start, count) row slices of at most `max_rows` rows and `size` elements.

    A row with more than `size` elements gets its own slice.
    """
    start, n_rows = 0, len(offsets) - 1
    while start < n_rows:
        n_fitting = (
            int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1 - start
        )
        count = min(max(n_fitting, 1), max_rows)
        yield start, count
        start += count
