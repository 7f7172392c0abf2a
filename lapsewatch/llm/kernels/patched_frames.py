"""Patched frame-of-reference (PFOR) encoding of 32-bit ids (Zukowski et al. 2006).

Each block stores 128 ids as deltas from the block minimum. All values are little-endian:

    base             4 bytes    minimum id in the block
    width            1 byte     bits packed per delta, enough to fit a given percentile of the deltas
    n_exceptions     1 byte     number of deltas that exceed that width
    exception_bytes  1 byte     bytes used to store the high bits of each exception
    planes           one 16-byte bit plane per bit of width, least significant first, one bit per id
    exceptions       per exception: 1 byte for its index in the block, followed by its high bits
"""

import math

import numpy as np

from lapsewatch.llm.kernels import arrays

IDS_PER_BLOCK = 128
PERCENTILE = 90

_HEADER_DTYPE = np.dtype(
    [
        ("base", "<u4"),
        ("width", "u1"),
        ("n_exceptions", "u1"),
        ("exception_bytes", "u1"),
    ]
)
_BIT_PLANE_DTYPE = np.dtype((np.void, IDS_PER_BLOCK // 8))


def _bit_lengths(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1].astype(np.int64)


def _unaligned_view(buffer: np.ndarray, dtype: np.dtype) -> np.ndarray:
    """Return a view whose element i is the `dtype` value at byte offset i."""
    return np.ndarray(
        max(len(buffer) - dtype.itemsize + 1, 0), dtype, buffer, strides=(1,)
    )


def _locate_exception_records(
    headers: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block index and byte offset of each exception record."""
    offsets = arrays.lengths_to_offsets(headers["n_exceptions"])
    block_ids = arrays.segment_ids(offsets)
    first_record = (
        starts
        + _HEADER_DTYPE.itemsize
        + _BIT_PLANE_DTYPE.itemsize * headers["width"].astype(np.int64)
    )
    record_idx = np.arange(len(block_ids)) - offsets[block_ids]
    return block_ids, first_record[block_ids] + record_idx * (
        1 + headers["exception_bytes"][block_ids]
    )


def encode_blocks(
    ids: np.ndarray, percentile: float = PERCENTILE
) -> tuple[np.ndarray, np.ndarray]:
    """Return the encoded bytes and each block's size. The last block is padded with its last id."""
    frames = np.append(ids, np.repeat(ids[-1:], -len(ids) % IDS_PER_BLOCK)).reshape(
        -1, IDS_PER_BLOCK
    )
    bases = frames.min(axis=1)
    deltas = frames - bases[:, None]
    max_deltas = deltas.max(axis=1)
    deltas = deltas.astype(np.min_scalar_type(max_deltas.max(initial=0)))

    # Scan from the most significant bit. A block's width is fixed once too many deltas would overflow.
    max_exceptions = IDS_PER_BLOCK - max(math.ceil(IDS_PER_BLOCK * percentile / 100), 1)
    max_width = int(max_deltas.max(initial=0)).bit_length()
    planes = [
        np.packbits(deltas & 1 << bit != 0, bitorder="little")
        for bit in range(max_width)
    ]
    widths = np.zeros(len(frames), np.int64)
    overflow_mask = np.zeros(2 * len(frames), np.uint64)
    for plane in reversed(planes):
        overflow_mask |= plane.view(np.uint64)
        counts = np.bitwise_count(overflow_mask)
        widths += counts[::2] + counts[1::2] > max_exceptions

    max_packed = ((1 << widths) - 1).astype(deltas.dtype)
    exceptions = np.flatnonzero(deltas > max_packed[:, None])
    n_exceptions = np.bincount(exceptions // IDS_PER_BLOCK, minlength=len(frames))
    exception_bytes = (_bit_lengths(max_deltas) - widths + 7) // 8
    sizes = (
        _HEADER_DTYPE.itemsize
        + _BIT_PLANE_DTYPE.itemsize * widths
        + n_exceptions * (1 + exception_bytes)
    )
    offsets = arrays.lengths_to_offsets(sizes)
    starts = offsets[:-1]
    buffer = np.zeros(offsets[-1], np.uint8)

    headers = np.rec.fromarrays(
        [bases, widths, n_exceptions, exception_bytes], _HEADER_DTYPE
    )
    _unaligned_view(buffer, _HEADER_DTYPE)[starts] = headers
    for bit, plane in enumerate(planes):
        plane_starts = (
            starts[widths > bit]
            + _HEADER_DTYPE.itemsize
            + bit * _BIT_PLANE_DTYPE.itemsize
        )
        _unaligned_view(buffer, _BIT_PLANE_DTYPE)[plane_starts] = plane.view(
            _BIT_PLANE_DTYPE
        )[widths > bit]
    block_ids, record_starts = _locate_exception_records(headers, starts)
    buffer[record_starts] = exceptions % IDS_PER_BLOCK
    high_bits = deltas.ravel()[exceptions] >> widths[block_ids]
    for byte in range(exception_bytes.max(initial=0)):
        has_byte = exception_bytes[block_ids] > byte
        buffer[record_starts[has_byte] + 1 + byte] = (
            high_bits[has_byte] >> 8 * byte & 0xFF
        )
    return buffer, sizes


def decode_blocks(buffer: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Decode the blocks at the byte offsets in `starts`, returning 128 ids per block."""
    headers = _unaligned_view(buffer, _HEADER_DTYPE)[starts]
    max_width = int(headers["width"].max(initial=0))
    byte_lanes = np.zeros((4, len(starts) * IDS_PER_BLOCK), np.uint8)
    for bit in range(max_width):
        has_bit = headers["width"] > bit
        plane = np.zeros(len(starts), _BIT_PLANE_DTYPE)
        plane_starts = (
            starts[has_bit] + _HEADER_DTYPE.itemsize + bit * _BIT_PLANE_DTYPE.itemsize
        )
        plane[has_bit] = _unaligned_view(buffer, _BIT_PLANE_DTYPE)[plane_starts]
        byte_lanes[bit // 8] |= np.unpackbits(
            plane.view(np.uint8), bitorder="little"
        ) * (1 << bit % 8)
    ids = np.repeat(headers["base"], IDS_PER_BLOCK)
    for byte in range((max_width + 7) // 8):
        ids += byte_lanes[byte].astype(np.uint32) << 8 * byte

    block_ids, record_starts = _locate_exception_records(headers, starts)
    high_bits = np.zeros(len(block_ids), np.uint32)
    for byte in range(headers["exception_bytes"].max(initial=0)):
        has_byte = headers["exception_bytes"][block_ids] > byte
        high_bits[has_byte] |= (
            buffer[record_starts[has_byte] + 1 + byte].astype(np.uint32) << 8 * byte
        )
    ids[block_ids * IDS_PER_BLOCK + buffer[record_starts]] += (
        high_bits << headers["width"][block_ids]
    )
    return ids
