"""Vectorised interning of byte strings using an open-addressing hash table."""

import zlib
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import xxhash

# The five XXH64 primes and the stripe size in bytes. Inputs at least this long are hashed in stripes.
_PRIME_1 = np.uint64(0x9E3779B185EBCA87)
_PRIME_2 = np.uint64(0xC2B2AE3D27D4EB4F)
_PRIME_3 = np.uint64(0x165667B19E3779F9)
_PRIME_4 = np.uint64(0x85EBCA77C2B2AE63)
_PRIME_5 = np.uint64(0x27D4EB2F165667C5)
_STRIPE = 32

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Comparison is vectorised up to this length. The few longer strings are compared one at a time.
_LONG_STRING_BYTES = 256

# CRC-32 is linear: a string's checksum is that of an all-zero string of the same length, XORed with
# one delta per byte that depends on the byte's value and its distance from the end.
_CRC_OF_ZEROS = np.array(
    [zlib.crc32(bytes(length)) for length in range(_STRIPE + 1)], np.uint32
)
_CRC_DELTAS = _CRC_OF_ZEROS[1:, None] ^ np.array(
    [
        [zlib.crc32(bytes([byte]) + bytes(n_zeros)) for byte in range(256)]
        for n_zeros in range(_STRIPE)
    ],
    np.uint32,
)

EMPTY_SLOT = -1


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


@dataclass(frozen=True)
class ByteStrings:
    """A batch of byte strings stored as possibly overlapping slices of the `content` buffer."""

    content: bytes
    starts: np.ndarray
    lengths: np.ndarray

    @cached_property
    def _eight_bytes_at(self) -> np.ndarray:
        return np.ndarray(
            len(self.content) + 1, "<u8", self.content + bytes(8), strides=(1,)
        )

    def take(self, indices: np.ndarray) -> list[bytes]:
        """Return the strings at `indices` as Python `bytes` objects."""
        starts = self.starts[indices]
        content = self.content
        ends = starts + self.lengths[indices]
        return [
            content[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
        ]

    def xxhash64(self) -> np.ndarray:
        """Compute each string's XXH64 hash with seed 0, vectorised for those shorter than a stripe."""
        lengths = self.lengths
        u64_view = self._eight_bytes_at
        state = lengths.astype(np.uint64) + _PRIME_5
        for offset in range(0, _STRIPE - 8, 8):
            rows = np.flatnonzero(lengths >= offset + 8)
            lane = (
                _rotate_left(u64_view[self.starts[rows] + offset] * _PRIME_2, 31)
                * _PRIME_1
            )
            state[rows] = _rotate_left(state[rows] ^ lane, 27) * _PRIME_1 + _PRIME_4

        tail = u64_view[self.starts + (lengths & ~7)]
        rows = np.flatnonzero(lengths & 4)
        lane = (tail[rows] & _PREFIX_BYTE_MASKS[4]) * _PRIME_1
        state[rows] = _rotate_left(state[rows] ^ lane, 23) * _PRIME_2 + _PRIME_3
        tail[rows] >>= np.uint64(32)
        for offset in range(3):
            rows = np.flatnonzero(lengths & 3 > offset)
            lane = (
                tail[rows] >> np.uint64(8 * offset) & _PREFIX_BYTE_MASKS[1]
            ) * _PRIME_5
            state[rows] = _rotate_left(state[rows] ^ lane, 11) * _PRIME_1

        state = (state ^ state >> np.uint64(33)) * _PRIME_2
        state = (state ^ state >> np.uint64(29)) * _PRIME_3
        state ^= state >> np.uint64(32)
        rows = np.flatnonzero(lengths >= _STRIPE)
        state[rows] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.take(rows)), np.uint64
        )
        return state

    def crc32(self, indices: np.ndarray) -> np.ndarray:
        """Compute the CRC-32 of the strings at `indices`, eight bytes at a time from the end."""
        starts = self.starts[indices]
        lengths = self.lengths[indices]
        checksums = _CRC_OF_ZEROS.take(lengths, mode="clip")
        rows = np.arange(len(indices))
        for offset in range(0, _STRIPE, 8):
            rows = rows[lengths[rows] > offset]
            remaining = lengths[rows] - (offset + 8)
            lane = self._eight_bytes_at[starts[rows] + np.maximum(remaining, 0)]
            lane <<= (8 * np.maximum(-remaining, 0)).view(np.uint64)
            deltas = map(
                np.take,
                _CRC_DELTAS[offset:],
                lane.view(np.uint8).reshape(-1, 8).T[::-1],
            )
            checksums[rows] ^= reduce(np.bitwise_xor, deltas)
        rows = rows[lengths[rows] > _STRIPE]
        checksums[rows] = np.fromiter(
            map(zlib.crc32, self.take(indices[rows])), np.uint32
        )
        return checksums

    def equal(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare the strings at the `left` and `right` indices pairwise for byte equality."""
        lengths = self.lengths[left]
        u64_view = self._eight_bytes_at
        is_equal = lengths == self.lengths[right]
        rows = np.flatnonzero(is_equal & (left != right))
        for offset in range(0, min(lengths.max(initial=0), _LONG_STRING_BYTES), 8):
            diff = (
                u64_view[self.starts[left[rows]] + offset]
                ^ u64_view[self.starts[right[rows]] + offset]
            )
            is_equal[rows] = (
                diff & _PREFIX_BYTE_MASKS.take(lengths[rows] - offset, mode="clip") == 0
            )
            rows = rows[is_equal[rows] & (lengths[rows] > offset + 8)]
        is_equal[rows] = list(
            map(bytes.__eq__, self.take(left[rows]), self.take(right[rows]))
        )
        return is_equal


def intern(strings: ByteStrings, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's slot and the hash table mapping slots to a string index or `EMPTY_SLOT`.

    All strings probe in parallel, and each empty slot is claimed by one of the strings that probe it.
    Strings whose hash and bytes match the occupant's resolve to that slot, and the rest keep probing.
    Hash collisions therefore cost time but never merge distinct strings. The load factor is at most
    0.5, and quadratic probing with triangular offsets visits every slot.
    """
    size = 1 << (2 * len(hashes)).bit_length()
    table = np.full(size, EMPTY_SLOT, np.int32)
    slots = np.empty(len(hashes), np.int64)
    pending = np.arange(len(hashes))
    probes = hashes.view(np.int64) & size - 1
    step = 0
    while len(pending):
        is_empty = table[probes] == EMPTY_SLOT
        table[probes[is_empty]] = pending[is_empty]
        occupants = table[probes]
        is_match = hashes[occupants] == hashes[pending]
        is_match[is_match] = strings.equal(pending[is_match], occupants[is_match])
        slots[pending], step = probes, step + 1
        pending = pending[~is_match]
        probes = probes[~is_match] + step & size - 1
    return slots, table
