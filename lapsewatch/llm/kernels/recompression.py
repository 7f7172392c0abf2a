"""Recompression (Jeż 2016): a locally consistent parse, so equal passages share interior symbols.

Each round first replaces every run of a repeated symbol with a new symbol. It then partitions the
alphabet into left and right symbols, and replaces every adjacent left-right pair with a new symbol.
A new symbol's id is a hash of its children and its side is derived from that id, so all tasks agree
on both without sharing a dictionary.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from lapsewatch.llm.kernels import arrays


@dataclass(frozen=True)
class Symbols:
    """One level of the parse. Symbol i has id `names[i]` and spans words `cuts[i]:cuts[i + 1]`.

    The symbol is fully determined by its context, the words `context_starts[i]:context_ends[i]`. Any
    text containing those words has the same symbol, with the same context, at the same relative offset.
    """

    names: np.ndarray
    cuts: np.ndarray
    context_starts: np.ndarray
    context_ends: np.ndarray

    def merged(
        self, merge_mask: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> "Symbols":
        """Merge symbols i and i + 1 where `merge_mask[i]` is set, combining the given context bounds."""
        boundaries = np.flatnonzero(np.concatenate([[True], ~merge_mask, [True]]))
        group_starts = boundaries[:-1]
        ids = self.names[group_starts]
        new_starts = starts[group_starts]
        new_ends = ends[group_starts]
        merged_idx = np.flatnonzero(np.diff(boundaries) > 1)
        counts = boundaries[merged_idx + 1] - boundaries[merged_idx]
        children = arrays.concat_ranges(boundaries[merged_idx], counts)
        offsets = arrays.lengths_to_offsets(counts)[:-1]
        new_starts[merged_idx] = np.minimum.reduceat(starts[children], offsets)
        new_ends[merged_idx] = np.maximum.reduceat(ends[children], offsets)
        partial_hash = arrays.mix64(
            ids[merged_idx] + counts.view(np.uint64) * arrays.GAMMA
        )
        ids[merged_idx] = arrays.mix64(
            partial_hash + self.names[boundaries[merged_idx + 1] - 1]
        )
        return Symbols(ids, self.cuts[boundaries], new_starts, new_ends)

    def widened(
        self, needs_next: np.ndarray, needs_prev: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return context bounds extended to cover the neighbours that each symbol depends on.

        Symbol i depends on i + 1 where `needs_next[i]` is set, and i + 1 on i where `needs_prev[i]` is.
        """
        contexts = []
        for bounds, combine in (
            (self.context_starts, np.minimum),
            (self.context_ends, np.maximum),
        ):
            pair_bounds = combine(bounds[:-1], bounds[1:])
            extended = bounds.copy()
            extended[:-1] += (pair_bounds - bounds[:-1]) * needs_next
            combine(
                extended[1:],
                bounds[1:] + (pair_bounds - bounds[1:]) * needs_prev,
                out=extended[1:],
            )
            contexts.append(extended)
        return contexts[0], contexts[1]


def _compress_runs(level: Symbols, word_hashes: np.ndarray) -> Symbols:
    """Merge runs of equal symbols. One differing word is enough context to establish a run boundary."""
    ids, cuts = level.names, level.cuts
    first_words = word_hashes[cuts[:-1]]
    last_words = word_hashes[cuts[1:] - 1]
    starts, ends = level.widened(
        first_words[:-1] == first_words[1:], last_words[:-1] == last_words[1:]
    )
    np.minimum(starts, cuts[:-1] - 1, out=starts)
    np.maximum(ends, cuts[1:] + 1, out=ends)
    return level.merged(ids[:-1] == ids[1:], starts, ends)


def _compress_pairs(level: Symbols, round_idx: int) -> Symbols:
    """Merge left-right pairs. A left symbol depends on its successor, a right one on its predecessor."""
    is_left = (level.names >> np.uint64(round_idx % 64) & np.uint64(1)).astype(bool)
    starts, ends = level.widened(is_left[:-1], ~is_left[1:])
    return level.merged(is_left[:-1] & ~is_left[1:], starts, ends)


def iter_parse_levels(word_hashes: np.ndarray, n_rounds: int) -> Iterator[Symbols]:
    """Yield the initial parse of `word_hashes`, then the parse after each run or pair compression."""
    cuts = np.arange(len(word_hashes) + 1, dtype=np.int32)
    level = Symbols(word_hashes, cuts, cuts[:-1], cuts[1:])
    yield level
    for round_idx in range(n_rounds if len(word_hashes) else 0):
        level = _compress_runs(level, word_hashes)
        yield level
        level = _compress_pairs(level, round_idx)
        yield level


def compute_anchors(
    word_hashes: np.ndarray, window_size: int, n_rounds: int
) -> np.ndarray:
    """Return each window's anchor: the longest symbol whose context lies entirely within the window.

    Equal windows therefore have equal anchors regardless of position, and a long symbol anchors many
    consecutive windows. An anchor is the symbol id with its length packed into the high bits. Entry i
    is for the window starting at word i, so the last `window_size - 1` entries are not valid.
    """
    length_bits = np.uint64(window_size.bit_length())
    length_unit = np.uint64(1) << np.uint64(64) - length_bits
    anchors = length_unit | word_hashes >> length_bits
    prev_ends = np.arange(1, len(word_hashes) + 1, dtype=np.int32)
    for level in iter_parse_levels(word_hashes, n_rounds):
        # Only consider new symbols, since a symbol's context is narrowest at the level that created it.
        new_idx = np.flatnonzero(prev_ends[level.cuts[:-1]] != level.cuts[1:])
        starts = level.cuts[new_idx]
        ends = level.cuts[new_idx + 1]
        prev_ends[starts] = ends
        first_window = np.maximum(level.context_ends[new_idx] - window_size, 0)
        counts = np.maximum(level.context_starts[new_idx] - first_window + 1, 0)
        candidates = (ends - starts).astype(np.uint64) * length_unit | level.names[
            new_idx
        ] >> length_bits
        np.maximum.at(
            anchors,
            arrays.concat_ranges(first_window, counts),
            np.repeat(candidates, counts),
        )
    return anchors


def compute_exact_window_ids(words: pa.Array, window_size: int) -> np.ndarray:
    """Assign an id to each window of `window_size` words, shared only by identical windows.

    Uses prefix doubling (Karp, Miller and Rosenberg 1972), so hash collisions cannot affect the result.
    Words are dictionary-encoded, then each round encodes id pairs that span up to twice as many words.
    """
    ids = words.dictionary_encode().indices.to_numpy()
    span = 1
    while span < window_size:
        step = min(span, window_size - span)
        pairs = ids[:-step].astype(np.int64) << 32 | ids[step:]
        ids = pa.array(pairs).dictionary_encode().indices.to_numpy()
        span = span + step
    return ids
