"""Exact substring deduplication: use recompression to remove later occurrences of long passages.

1. Recompress each text to give each word window an anchor: the longest symbol determined by that
   window alone. Anchors (about one per seven words) are counted across the corpus.
2. A window can be a duplicate only if its anchor is. Only these candidates get a short fingerprint.
   The smallest id with that fingerprint is their witness: the document presumed to contain them first.
3. Deduplicate the suspected duplicate passages and send them to their witnesses' blocks.
4. There, assign exact ids to words and pairs, and confirm a window if an earlier one has the same id.
   Equal windows share a witness, so if it does not contain them, they are all rejected together as
   false positives, and the earliest of them is the true first occurrence.
5. Each block removes its suspected duplicates, except for those first occurrences.

Hashes therefore only determine what is compared, never what is removed. All passes reuse a single
shuffle of the texts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm import blocks
from lapsewatch.llm.corpus import Columns
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.recompression import (
    compute_anchors,
    compute_exact_window_ids,
)
from lapsewatch.llm.kernels.words import SequenceHashes, Words, generate_hash_key

_RESULT_SCHEMA = """
    doc_id long, n_words long, n_removed long,
    removed array<struct<start: long, end: long>>, text string
"""

# A passage row holds a document's `words` from word index `start`. A row with a null witness instead
# holds metadata for block `note_for`: one bit per word, set where a suspected duplicate starts.
_PASSAGES_SCHEMA = "note_for int, witness long, words binary, doc_id long, start long"

# Approximate and maximum piece size, in windows, for content-defined chunking of passages.
# Near-duplicates emit the same pieces, so a witness's input does not grow with its number of copies.
_PIECE_WINDOWS = 32
_MAX_PIECE_WINDOWS = 128


def _build_anchor_messages(
    block: int,
    words: Words,
    width: int,
    rounds: int,
    router: blocks.BucketRouter,
    key: int,
) -> Columns:
    """Build a block's anchor count messages, with the anchor of each run of windows as metadata."""
    windows, _ = words.window_starts(width)
    hashes = words.hashes(key)
    anchors = compute_anchors(hashes, width, rounds)[windows]
    # Adjacent windows with the same anchor count as one occurrence, unless two of them may be
    # equal. That requires periodic text, where a window's first and last words both recur shortly after.
    run_starts = arrays.find_run_starts(anchors, windows - np.arange(len(windows)))
    run_lengths = np.diff(run_starts, append=len(windows))
    endpoint_hashes = hashes[windows] * arrays.GAMMA + hashes[windows + width - 1]
    is_periodic = np.zeros(len(windows), bool)
    for period in range(1, width):
        is_periodic[period:] |= endpoint_hashes[period:] == endpoint_hashes[:-period]
    may_repeat = (run_lengths > width) | np.logical_or.reduceat(is_periodic, run_starts)

    anchor_hashes = arrays.mix64(anchors[run_starts])
    keys = router.distinct(anchor_hashes, anchor_hashes.astype(np.uint32))
    runs = np.stack([keys.spread(np.arange(len(keys.keys))), run_lengths]).astype(
        np.uint32
    )
    counts = keys.combined(1 + may_repeat.astype(np.uint32), np.add)
    return router.messages(block, keys, counts, runs.tobytes())


def _suspects(replies: pa.Table) -> np.ndarray:
    """Return a bitmap of the block's windows whose anchor occurs more than once in the corpus."""
    key_indices, run_lengths = blocks.unpack_block_metadata(replies, np.uint32).reshape(
        2, -1
    )
    return np.packbits(
        np.repeat(
            blocks.unpack_reply_values(replies, np.uint32)[key_indices] > 1, run_lengths
        )
    )


def _fingerprint_candidates(
    words: Words, candidate_bitmap: np.ndarray, width: int, key: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the first word index, row index and hash of each candidate window."""
    windows, bounds = words.window_starts(width)
    is_candidate = np.unpackbits(candidate_bitmap, count=len(windows)).view(bool)
    windows = windows[is_candidate]
    hashes = SequenceHashes(words.hashes(key), key).of(windows, windows + width)
    return windows, arrays.segment_ids(bounds)[is_candidate], hashes


def _find_piece_starts(
    windows: np.ndarray, hashes: np.ndarray, *group_keys: np.ndarray
) -> np.ndarray:
    """Return each piece's start index. A piece's windows are consecutive and share `group_keys`."""
    indices = np.arange(len(windows))
    run_starts = arrays.find_run_starts(
        windows - indices, np.cumsum(hashes % _PIECE_WINDOWS == 0), *group_keys
    )
    offset_in_run = indices - np.repeat(
        run_starts, np.diff(run_starts, append=len(windows))
    )
    return np.flatnonzero(offset_in_run % _MAX_PIECE_WINDOWS == 0)


def _join_words(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join each range of words with single spaces."""
    selected = words.strings().take(arrays.concat_ranges(starts, lengths))
    return pc.binary_join(
        arrays.to_list_array(selected, arrays.lengths_to_offsets(lengths)), b" "
    )


def _find_false_positives(
    rows: pa.Table, passages: pa.Table, width: int
) -> Iterator[pa.Table]:
    """Yield the windows of `passages` with no earlier occurrence in their witnesses or other passages."""
    passages = passages.sort_by("witness")
    _, byte_bounds = arrays.unpack_binary(passages["words"])
    for offset, count in arrays.iter_row_slices(
        byte_bounds, blocks.BLOCK_BYTES, len(passages)
    ):
        batch = passages.slice(offset, count)
        witnesses = rows.filter(pc.is_in(rows["doc_id"], batch["witness"]))
        texts = [*witnesses["text"].cast(pa.binary()).chunks, *batch["words"].chunks]
        ids = np.concatenate([witnesses["doc_id"], batch["doc_id"]])
        base_offsets = np.concatenate(
            [np.zeros(len(witnesses), np.int64), batch["start"]]
        )

        words = Words.of(pa.concat_arrays(texts))
        windows, bounds = words.window_starts(width)
        window_ids = compute_exact_window_ids(words.strings(), width)[windows]
        row_idx = arrays.segment_ids(bounds)
        starts = windows + (base_offsets - words.bounds[:-1])[row_idx]
        positions = np.searchsorted(np.sort(ids), ids)[row_idx] << 32 | starts
        earliest = np.full(len(words.starts), np.iinfo(np.int64).max)
        np.minimum.at(earliest, window_ids, positions)

        false_positives = np.flatnonzero(
            (earliest[window_ids] == positions) & (row_idx >= len(witnesses))
        )
        routing_keys = batch.select(["note_for", "witness"]).take(
            row_idx[false_positives] - len(witnesses)
        )
        window_texts = _join_words(
            words, windows[false_positives], np.full(len(false_positives), width)
        )
        columns = [
            *routing_keys.columns,
            window_texts,
            ids[row_idx[false_positives]],
            starts[false_positives],
        ]
        yield pa.table(columns, schema=batch.schema)


def _route_passages(
    passages: DataFrame, corpus: blocks.TextBlocks, id_column: str
) -> DataFrame:
    """Keep each passage's earliest occurrence and route it to the block of the id in `id_column`."""
    grouped = passages.groupBy("note_for", "witness", "words")
    earliest = grouped.agg(F.min(F.struct("doc_id", "start")).alias("place"))
    block = F.coalesce("note_for", corpus.block_of(id_column))
    return earliest.select("note_for", "witness", "words", "place.*").withColumn(
        "block", block
    )


def remove_repeated_passages(
    docs: DataFrame, width: int = 50, rounds: int = 4, fingerprint_bits: int = 32
) -> DataFrame:
    """Remove all words in any `width`-word window that duplicates an earlier window.

    Earlier means in a document with a smaller id, or at a smaller offset in the same document.
    Windows are evaluated on the original input, before any removal. Words are split on ASCII
    whitespace and compared without normalisation. The result has `doc_id`, `n_words`, `n_removed`,
    `removed` (end-exclusive word index ranges) and `text` (the remaining words, joined with single
    spaces). More recompression `rounds` give longer anchors with fewer chance matches, and more
    `fingerprint_bits` give fewer false positives. Neither affects the result.

    A null or blank text has no words and is returned empty; a text shorter than one window keeps all
    its words. Duplicate rows are treated as one document, and each gets that document's result. Rows
    with a null id are dropped.

    Each text is processed whole, using about thirty times its size in memory. Empty input returns no
    rows. Other columns are not read and may have any name.
    """
    if width < 1:
        raise ValueError("A window needs at least one word")
    if not 0 <= fingerprint_bits <= 32:
        raise ValueError("A fingerprint has from 0 to 32 bits")
    corpus = blocks.TextBlocks(docs)
    router, key = corpus.routes, generate_hash_key()

    def build_fingerprint_keys(hashes: np.ndarray) -> blocks.DistinctKeys:
        return router.distinct(
            hashes, hashes.astype(np.uint32) & (1 << fingerprint_bits) - 1
        )

    def count_anchors(block: int, rows: pa.Table) -> Columns:
        return _build_anchor_messages(
            block, Words.of(rows["text"]), width, rounds, router, key
        )

    def emit_fingerprints(block: int, rows: pa.Table, replies: pa.Table) -> Columns:
        candidate_bitmap = _suspects(replies)
        _, row_idx, hashes = _fingerprint_candidates(
            Words.of(rows["text"]), candidate_bitmap, width, key
        )
        keys = build_fingerprint_keys(hashes)
        min_ids = keys.combined(rows["doc_id"].to_numpy()[row_idx], np.minimum)
        return router.messages(block, keys, min_ids, candidate_bitmap.tobytes())

    def emit_passages(block: int, rows: pa.Table, replies: pa.Table) -> Columns:
        words = Words.of(rows["text"])
        ids = rows["doc_id"].to_numpy()
        windows, row_idx, hashes = _fingerprint_candidates(
            words, blocks.unpack_block_metadata(replies, np.uint8), width, key
        )
        keys = build_fingerprint_keys(hashes)
        starts = windows - words.bounds[row_idx]
        witnesses = keys.spread(blocks.unpack_reply_values(replies, np.int64))
        positions = np.searchsorted(ids, ids)[row_idx] << 32 | starts
        is_later = (witnesses < ids[row_idx]) | (
            keys.spread(keys.combined(positions, np.minimum)) < positions
        )

        is_suspected_duplicate = np.zeros(len(words.starts), bool)
        is_suspected_duplicate[windows[is_later]] = True
        piece_starts = _find_piece_starts(
            windows[is_later], hashes[is_later], row_idx[is_later], witnesses[is_later]
        )
        first_idx = np.flatnonzero(is_later)[piece_starts]
        piece_texts = _join_words(
            words,
            windows[first_idx],
            np.diff(piece_starts, append=is_later.sum()) + width - 1,
        )
        return {
            "note_for": [block] + [None] * len(first_idx),
            "witness": [None, *witnesses[first_idx].tolist()],
            "words": pa.concat_arrays(
                [pa.array([np.packbits(is_suspected_duplicate).tobytes()]), piece_texts]
            ),
            "doc_id": [None, *ids[row_idx[first_idx]].tolist()],
            "start": [None, *starts[first_idx].tolist()],
        }

    def verify_passages(_: int, rows: pa.Table, messages: pa.Table) -> Columns:
        messages, is_metadata = (
            messages.drop_columns("block"),
            messages["witness"].is_null(),
        )
        false_positives = _find_false_positives(
            rows, messages.filter(pc.invert(is_metadata)), width
        )
        output = pa.concat_tables([messages.filter(is_metadata), *false_positives])
        return dict(zip(output.column_names, output.columns, strict=True))

    def remove_duplicates(_: int, rows: pa.Table, messages: pa.Table) -> Columns:
        words = Words.of(rows["text"])
        ids = rows["doc_id"].to_numpy()
        bitmap, _ = arrays.unpack_binary(
            messages.filter(messages["witness"].is_null())["words"]
        )
        is_duplicate = np.unpackbits(bitmap, count=len(words.starts))
        for first_occurrence in (
            messages.filter(messages["witness"].is_valid())
            .select(["doc_id", "start"])
            .to_pylist()
        ):
            row_mask = (ids == first_occurrence["doc_id"]) & (
                words.counts > first_occurrence["start"]
            )
            is_duplicate[words.bounds[:-1][row_mask] + first_occurrence["start"]] = (
                False
            )

        duplicate_starts = np.flatnonzero(is_duplicate)
        removed = arrays.covered(
            duplicate_starts, duplicate_starts + width, len(words.starts)
        )
        starts, ends = arrays.find_true_runs(removed, words.bounds)
        span_bounds = np.searchsorted(starts, words.bounds)
        doc_offsets = words.bounds[arrays.segment_ids(span_bounds)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_offsets, ends - doc_offsets], ["start", "end"]
        )
        return {
            "doc_id": rows["doc_id"],
            "n_words": words.counts,
            "n_removed": arrays.segment_sums(removed, words.bounds),
            "removed": arrays.to_list_array(spans, span_bounds),
            "text": words.joined(~removed),
        }

    anchor_counts = corpus.each(count_anchors, blocks.MESSAGE_SCHEMA)
    anchor_totals = router.answered(anchor_counts, np.add, np.uint32, np.uint32)
    fingerprints = corpus.each_with(
        anchor_totals, emit_fingerprints, blocks.MESSAGE_SCHEMA
    )
    witnesses = router.answered(fingerprints, np.minimum, np.uint32, np.int64)
    passages = corpus.each_with(witnesses, emit_passages, _PASSAGES_SCHEMA)
    false_positives = corpus.each_with(
        _route_passages(passages, corpus, "witness"), verify_passages, _PASSAGES_SCHEMA
    )
    return corpus.each_with(
        _route_passages(false_positives, corpus, "doc_id"),
        remove_duplicates,
        _RESULT_SCHEMA,
    )
