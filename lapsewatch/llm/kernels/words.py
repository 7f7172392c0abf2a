"""Word splitting and hashing for batches of texts, operating directly on UTF-8 bytes."""

import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from lapsewatch.llm.kernels import arrays

_BYTES = np.arange(256, dtype=np.uint8)
IS_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
LOWER_CASE = np.where(IS_UPPER, _BYTES + np.uint8(32), _BYTES)

# Lookup tables for three definitions of a word byte. Non-ASCII bytes count under all three.
NOT_SPACE = ~np.isin(_BYTES, list(b" \t\n\v\f\r"))
LETTERS = ((LOWER_CASE >= ord("a")) & (LOWER_CASE <= ord("z"))) | (_BYTES >= 0x80)
LETTERS_AND_DIGITS = LETTERS | np.isin(_BYTES, list(b"0123456789"))

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Hashing is vectorised, eight bytes at a time. The few words longer than this are hashed one by one.
_LONG_WORD_BYTES = 64


def generate_hash_key() -> int:
    """Generate a random key for `Words.hashes`, so that collisions cannot be crafted in advance."""
    return int.from_bytes(os.urandom(8))


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, as byte ranges into `content`, the concatenated texts."""

    content: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
    ) -> "Words":
        """Split into maximal runs of `word_bytes`, optionally lowercasing A-Z. Nulls have no words."""
        content, text_offsets = arrays.unpack_binary(texts)
        if lower:
            content = LOWER_CASE.take(content)
        starts, ends = arrays.find_true_runs(word_bytes.take(content), text_offsets)
        return cls(
            content, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def in_stretches(
        cls, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False
    ) -> Iterator["Words"]:
        """Like `of`, but yield a single long text in consecutive chunks split at word boundaries."""
        separator_pattern = b"[^%s]" % re.escape(_BYTES[word_bytes].tobytes())
        return (
            cls.of(chunk, word_bytes, lower)
            for chunk in iter_text_chunks(texts, separator_pattern)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def strings(self) -> pa.Array:
        """Return the words as a binary column."""
        offsets = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.content)
        )
        return arrays.pack_binary(self.content, offsets).take(
            np.arange(0, len(offsets) - 1, 2)
        )

    def spaced(self) -> bytes:
        """Join all words of all texts with single spaces."""
        all_words = arrays.to_list_array(
            self.strings(), np.array([0, len(self.starts)])
        )
        return pc.binary_join(all_words, b" ")[0].as_py()

    def _eight_bytes_at(self) -> np.ndarray:
        padded = np.concatenate([self.content, np.zeros(8, np.uint8)])
        return np.ndarray(len(self.content) + 1, "<u8", padded, strides=(1,))

    def stems(self, sizes: Iterable[int]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield, per size (up to 8 bytes), indices of words that long or longer and integer prefixes."""
        prefixes = self._eight_bytes_at()[self.starts]
        lengths = self.ends - self.starts
        for size in sizes:
            word_indices = np.flatnonzero(lengths >= size)
            yield word_indices, prefixes[word_indices] & _PREFIX_BYTE_MASKS[size]

    def hashes(self, key: int = 0) -> np.ndarray:
        """Return a 64-bit hash of each word. Which words collide depends on `key`."""
        lengths = self.ends - self.starts
        uint64_view = self._eight_bytes_at()
        first_block = uint64_view[self.starts] & _PREFIX_BYTE_MASKS.take(
            lengths, mode="clip"
        )
        length_seeds = arrays.mix64(
            np.arange(_LONG_WORD_BYTES + 1, dtype=np.uint64) * arrays.GAMMA + key
        )
        hashes = arrays.mix64(first_block + length_seeds.take(lengths, mode="clip"))
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            block = uint64_view[self.starts[pending] + offset]
            block &= _PREFIX_BYTE_MASKS.take(lengths[pending] - offset, mode="clip")
            hashes[pending] = arrays.mix64(hashes[pending] + block)
            pending = pending[lengths[pending] > offset + 8]
        for index in pending:
            start = self.starts[index]
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.content[start : start + lengths[index]], key
            )
        return hashes

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every `width`-word window within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return arrays.concat_ranges(
            self.bounds[:-1], counts
        ), arrays.lengths_to_offsets(counts)

    def joined(self, mask: np.ndarray) -> pa.Array:
        """For each text, join the words selected by `mask` with single spaces."""
        selected = arrays.to_list_array(
            self.strings().filter(mask), arrays.lengths_to_offsets(mask)[self.bounds]
        )
        return pc.binary_join(selected, b" ").cast(pa.string())


def iter_text_chunks(texts: pa.Array, split_pattern: bytes) -> Iterator[pa.Array]:
    """Yield a batch unchanged, or a single long text in chunks split before a pattern match."""
    if len(texts) != 1:
        yield texts
        return
    content, _ = arrays.unpack_binary(texts)
    pattern, start = re.compile(split_pattern), 0
    while boundary := pattern.search(content.data, start + arrays.STRETCH_BYTES):
        yield arrays.pack_binary(
            content[start : boundary.start()], [0, boundary.start() - start]
        )
        start = boundary.start()
    yield arrays.pack_binary(content[start:], [0, len(content) - start])


def iter_word_chunks(
    texts: pa.Array, word_bytes: np.ndarray, lower: bool, overlap: int, chunk_bytes: int
) -> Iterator[tuple[Words, int]]:
    """Yield the words of a batch, splitting a single long text into chunks of about `chunk_bytes`.

    Words are never split. Each chunk starts with up to `overlap` words from the previous chunk and
    is yielded with the number of overlapping words, so every n-gram can be counted exactly once.
    """
    content, _ = arrays.unpack_binary(texts)
    if len(texts) > 1 or len(content) <= chunk_bytes:
        yield Words.of(texts, word_bytes, lower), 0
        return
    word_tail_pattern = re.compile(b"[%s]*" % re.escape(_BYTES[word_bytes].tobytes()))
    start, overlap_words = 0, []
    while start < len(content):
        stop = word_tail_pattern.match(
            content.data, min(start + chunk_bytes, len(content))
        ).end()
        chunk = b" ".join([*overlap_words, content[start:stop].tobytes()])
        words = Words.of(pa.array([chunk]), word_bytes, lower)
        yield words, len(overlap_words)
        start = stop
        overlap_words = words.strings()[
            max(len(words.starts) - overlap, 0) :
        ].to_pylist()


class SequenceHashes:
    """Polynomial rolling hash that uses prefix sums to hash any word range in constant time."""

    def __init__(self, word_hashes: np.ndarray, seed: int = 0) -> None:
        base = int(arrays.mix64(np.array([seed], np.uint64) + arrays.GAMMA)[0]) & ~7 | 5
        size = len(word_hashes) + 1
        self._inverse_powers = np.full(
            size, pow(base, -1, 1 << 64), np.uint64
        ).cumprod()
        self._sums = np.zeros(size, np.uint64)
        np.cumsum(
            word_hashes * np.full(size - 1, base, np.uint64).cumprod(),
            out=self._sums[1:],
        )

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the hash of each word range `[start, end)`, independent of its position."""
        return arrays.mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


def byte_to_char_offsets(content: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Convert byte offsets in UTF-8 text to character offsets."""
    char_offsets = byte_offsets
    for start, stop in arrays.stretches(len(content)):
        continuation_offsets = np.flatnonzero(content[start:stop] & 0xC0 == 0x80)
        char_offsets = char_offsets - np.searchsorted(
            continuation_offsets, byte_offsets - start
        )
    return char_offsets
