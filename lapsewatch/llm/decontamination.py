"""Detect and remove benchmark contamination in training text using a suffix automaton.

Documents and benchmark items are normalised the same way: A-Z is lowercased, and words are runs of
ASCII letters, digits and non-ASCII characters. The automaton is broadcast to avoid shuffling the texts.

A benchmark too large for one automaton is partitioned. The full corpus is still scanned only once:
a Bloom filter of all item windows selects the few candidate texts to match against each partition.
"""

import logging
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    Columns,
    with_kernel_result,
    clean_text,
    select_id_and_text,
    map_batches,
    map_documents,
    materialise,
    replace_text,
)
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.suffix_automaton import SuffixAutomaton, window_width
from lapsewatch.llm.kernels.words import (
    LETTERS_AND_DIGITS,
    SequenceHashes,
    Words,
    iter_word_chunks,
)
from lapsewatch.operators.ordering import with_window_columns, sort_into_slices

log = logging.getLogger(__name__)

# Bytes of benchmark items per automaton, exceeded by at most one item. A task needs about 100 times
# this much memory for the automaton.
AUTOMATON_BYTES = 2 << 20

# The Bloom filter uses one byte per byte of items, up to this cap, and sets this many bits per window.
_MAX_BLOOM_FILTER_BYTES = 64 << 20
_BLOOM_FILTER_PROBES = 8

_HITS_SCHEMA = """
    n_words long, spans array<struct<start: long, end: long>>, item_ids array<string>,
    longest_match long
"""
_REMOVAL_SCHEMA = "text string, n_before long, n_after long"


@dataclass(frozen=True)
class LeakThresholds:
    """A match is a leak if it reaches `min_words` words or the fraction `min_coverage` of its item."""

    min_words: int = 10
    min_coverage: float = 1.0

    def __post_init__(self) -> None:
        if self.min_words < 1 or not 0.001 <= self.min_coverage <= 1:
            raise ValueError("A leak needs a word, and a coverage from 0.001 to 1")


def _normalise_words(texts: pa.Array) -> Words:
    return Words.of(texts, LETTERS_AND_DIGITS, lower=True)


def _remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with each byte range `[start, end)` removed."""
    content, offsets = arrays.unpack_binary(texts)
    split_points = np.column_stack(arrays.make_ranges_disjoint(starts, ends)).ravel()
    segments = arrays.pack_binary(
        content, np.concatenate([[0], split_points, [len(content)]])
    )
    retained, _ = arrays.unpack_binary(segments.take(np.arange(0, len(segments), 2)))
    return arrays.pack_binary(
        retained, offsets - arrays.covered_before(starts, ends, offsets), pa.string()
    )


@dataclass(frozen=True)
class _LeakMatches:
    """Matches between a batch of texts and the benchmark items.

    Each word has a token ID, a `hit` flag and a column in `edges` with its start and end byte offsets.
    """

    bounds: np.ndarray
    edges: np.ndarray
    tokens: np.ndarray
    hit: np.ndarray
    item_ids: list[list[str]]
    longest_match: np.ndarray


class _BenchmarkMatcher:
    """Suffix automaton over a set of benchmark items, with their IDs and vocabulary."""

    def __init__(self, items: pa.Table, thresholds: LeakThresholds) -> None:
        words = _normalise_words(items["text"])
        encoded = words.strings().dictionary_encode()
        tokens = arrays.to_list_array(encoded.indices, words.bounds).to_pylist()
        self._ids = items["item_id"].to_pylist()
        self._vocabulary = encoded.dictionary
        self._widest = thresholds.min_words
        self._automaton = SuffixAutomaton(
            tokens, len(self._vocabulary), thresholds.min_words, thresholds.min_coverage
        )

    def _tokenised(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return per-text word offsets, word byte ranges and token IDs (-1 if out of vocabulary)."""
        chunks = []
        offsets = np.zeros(len(texts) + 1, np.int64)
        bytes_read = 0
        for words in Words.in_stretches(texts, LETTERS_AND_DIGITS, lower=True):
            tokens = (
                pc.index_in(words.strings(), value_set=self._vocabulary)
                .fill_null(-1)
                .to_numpy()
            )
            chunks.append(
                np.array(
                    [words.starts + bytes_read, words.ends + bytes_read, tokens],
                    np.int32,
                )
            )
            offsets = offsets + words.bounds
            bytes_read = bytes_read + len(words.content)
        columns = np.concatenate(chunks, axis=1)
        return offsets, columns[:2], columns[2]

    def leaks(self, texts: pa.Array) -> _LeakMatches:
        """Find leaks by streaming the texts through the automaton."""
        offsets, byte_ranges, tokens = self._tokenised(texts)
        starts, ends = self._automaton.stretches(tokens, offsets)
        rows = np.searchsorted(offsets, starts, "right") - 1

        hit_mask = np.zeros(len(tokens), bool)
        longest = [0] * len(texts)
        windows = defaultdict(set)
        for row, start, stop in zip(
            rows.tolist(), starts.tolist(), ends.tolist(), strict=True
        ):
            for end, width, state, length in self._automaton.windows_in(
                tokens[start:stop].tolist()
            ):
                hit_mask[start + end - width : start + end] = True
                windows[row].add((width, state))
                longest[row] = max(longest[row], length)
        item_ids = [[]] * len(texts)
        for row, row_windows in windows.items():
            item_indices = set().union(
                *(self._automaton.items_with(*window) for window in row_windows)
            )
            item_ids[row] = sorted(
                {self._ids[index] for index in item_indices} - {None}
            )
        return _LeakMatches(
            offsets, byte_ranges, tokens, hit_mask, item_ids, np.array(longest)
        )

    def report(self, texts: pa.Array) -> Columns:
        """Return the `_HITS_SCHEMA` columns for a batch of texts."""
        leaks = self.leaks(texts)
        starts, ends = arrays.find_true_runs(leaks.hit, leaks.bounds)
        span_offsets = np.searchsorted(starts, leaks.bounds)
        text_starts = leaks.bounds[arrays.segment_ids(span_offsets)]
        spans = pa.StructArray.from_arrays(
            [starts - text_starts, ends - text_starts], ["start", "end"]
        )
        return {
            "n_words": np.diff(leaks.bounds),
            "spans": arrays.to_list_array(spans, span_offsets),
            "item_ids": leaks.item_ids,
            "longest_match": leaks.longest_match,
        }

    def _all_cuts(
        self, tokens: np.ndarray, hit_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield the word spans to remove from one text, including leaks created by earlier removals.

        Removing a span makes its neighbours adjacent, and any new leak must cross that junction. Only
        the words around new junctions are rescanned, so nested leaks take linear time overall.
        """
        spans, skip_links = (
            np.column_stack(arrays.find_true_runs(hit_mask, [0])).tolist(),
            {},
        )

        def get_neighbour(pos: int, direction: int) -> int:
            return skip_links.get((pos, direction), pos + direction)

        def collect_context(pos: int, direction: int) -> list[int]:
            positions = []
            while (
                0 <= pos < len(tokens)
                and tokens[pos] >= 0
                and len(positions) < self._widest - 1
            ):
                positions.append(pos)
                pos = get_neighbour(pos, direction)
            return positions

        while spans:
            yield from spans
            junctions = [
                (get_neighbour(start, -1), get_neighbour(end - 1, 1))
                for start, end in spans
            ]
            for left, right in junctions:
                skip_links[left, 1], skip_links[right, -1] = right, left
            spans, leaked = [], set()
            for left, right in junctions:
                context = collect_context(left, -1)[::-1] + collect_context(right, 1)
                for end, width, *_ in self._automaton.windows_in(
                    tokens[context].tolist()
                ):
                    leaked.update(context[end - width : end])
            for first in [
                pos for pos in leaked if get_neighbour(pos, -1) not in leaked
            ]:
                last = first
                while get_neighbour(last, 1) in leaked:
                    last = get_neighbour(last, 1)
                spans.append((first, last + 1))

    def excise(self, texts: pa.Array) -> Columns:
        """Return the decontaminated `text` (null if unchanged) and its word counts before and after."""
        leaks = self.leaks(texts)
        offsets = leaks.bounds
        is_changed = leaks.longest_match > 0
        spans = [
            (text_start + start, text_start + end)
            for text_start, text_end in zip(
                offsets[:-1][is_changed], offsets[1:][is_changed], strict=True
            )
            for start, end in self._all_cuts(
                leaks.tokens[text_start:text_end], leaks.hit[text_start:text_end]
            )
        ]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        cleaned = _remove_byte_ranges(
            texts, leaks.edges[0, starts], leaks.edges[1, ends - 1]
        )
        return {
            "text": pc.if_else(is_changed, cleaned, None),
            "n_before": np.diff(offsets),
            "n_after": np.diff(offsets - arrays.covered_before(starts, ends, offsets)),
        }


class _BloomFilter:
    """Bloom filter over the windows of all items, with no false negatives and few false positives."""

    def __init__(
        self,
        partitions: list[DataFrame],
        thresholds: LeakThresholds,
        automaton_bytes: int,
    ) -> None:
        self._bits = np.zeros(
            min(len(partitions) * automaton_bytes, _MAX_BLOOM_FILTER_BYTES), np.uint8
        )
        self._widths: set[int] = set()
        for partition in partitions:
            words = _normalise_words(partition.select("text").toArrow()["text"])
            width_iter = (
                window_width(n, thresholds.min_words, thresholds.min_coverage)
                for n in words.counts
            )
            widths = np.fromiter(width_iter, np.int64)
            self._widths.update(widths[widths > 0].tolist())
            counts = np.where(widths > 0, words.counts - widths + 1, 0)
            starts = arrays.concat_ranges(words.bounds[:-1], counts)
            ends = starts + np.repeat(widths, counts)
            windows = SequenceHashes(words.hashes()).of(starts, ends)
            for probe in range(_BLOOM_FILTER_PROBES):
                np.bitwise_or.at(self._bits, *self._probed(windows, probe))

    def _probed(self, windows: np.ndarray, probe: int) -> tuple[np.ndarray, np.ndarray]:
        byte_index, bit_index = np.divmod(
            arrays.mix64(windows + probe) % (8 * len(self._bits)), 8
        )
        return byte_index.view(np.int64), (1 << bit_index).astype(np.uint8)

    def _suspects(self, words: Words) -> np.ndarray:
        """Return a mask of the texts with at least one window that passes the filter."""
        sequences = SequenceHashes(words.hashes())
        may_leak = np.zeros(len(words.counts), bool)
        for width in self._widths:
            starts, offsets = words.window_starts(width)
            windows = sequences.of(starts, starts + width)
            rows = arrays.segment_ids(offsets)
            for probe in range(_BLOOM_FILTER_PROBES):
                byte_index, bit_mask = self._probed(windows, probe)
                is_set = self._bits[byte_index] & bit_mask > 0
                windows, rows = windows[is_set], rows[is_set]
            may_leak[rows] = True
        return may_leak

    def sift(self, texts: pa.Array) -> Columns:
        """Return `n_words` and `text` for each row, with `text` null if the filter rules out a leak."""
        n_words = np.zeros(len(texts), np.int64)
        may_leak = np.zeros(len(texts), bool)
        overlap = max(self._widths, default=1) - 1
        chunks = iter_word_chunks(
            texts, LETTERS_AND_DIGITS, True, overlap, arrays.STRETCH_BYTES
        )
        for words, n_carried in chunks:
            n_words += words.counts - n_carried
            may_leak |= self._suspects(words)
        return {"n_words": n_words, "text": pc.if_else(may_leak, texts, None)}

    def sifted(self, docs: DataFrame) -> DataFrame:
        """Apply `sift` to every row and materialise the result with its `doc_id`."""
        bloom_bc = docs.sparkSession.sparkContext.broadcast(self)
        screened = map_documents(
            docs, lambda texts: bloom_bc.value.sift(texts), "n_words long, text string"
        )
        return materialise(screened, "sifted-texts")


def _partition_benchmark(benchmark: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and split them into partitions of about `max_bytes` each."""
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), clean_text()
    )
    items = items.distinct()
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text")) + 8
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= max_bytes:
        return [items]
    sorted_items = sort_into_slices(
        items.withColumn("all", F.lit(0)), ["item_id", "text"]
    )
    assigned = with_window_columns(
        sorted_items, ["all"], running={"so_far": item_bytes}
    )
    block = F.floor((F.col("so_far") - item_bytes) / max_bytes).alias("block")
    assigned = materialise(
        assigned.select("item_id", "text", block), "benchmark-blocks"
    )
    return [
        assigned.filter(F.col("block") == block_id)
        for block_id in range(-(-total_bytes // max_bytes))
    ]


def _iter_matcher_kernels(
    partitions: list[DataFrame],
    thresholds: LeakThresholds,
    method: Callable[[_BenchmarkMatcher, pa.Array], Columns],
) -> Iterator[Callable[[pa.Array], Columns]]:
    """Yield `method` bound to a broadcast matcher for each benchmark partition."""
    for partition in partitions:
        matcher = _BenchmarkMatcher(
            partition.select("item_id", "text").toArrow(), thresholds
        )
        matcher_bc = partition.sparkSession.sparkContext.broadcast(matcher)
        yield lambda texts, matcher_bc=matcher_bc: method(matcher_bc.value, texts)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Report the passages in each document that match benchmark items (`item_id`, `text`).

    Returns `doc_id`, `n_words`, `spans` (half-open ranges of leaked word indices), `n_hit` (the number
    of words in those spans), `item_ids` (sorted as strings) and `longest_match` (the most consecutive
    words that one leak shares with an item). Null or empty documents and items have no words and never
    match. Items with a null ID are matched but not listed. Every row gets a result, including
    duplicates; rows with a null `doc_id` are dropped.

    Long texts are processed in chunks, retaining three integers per word. Empty input gives empty
    output. Other columns are ignored, so their names cannot conflict.
    """
    docs = docs.filter(F.col("doc_id").isNotNull())
    partitions = _partition_benchmark(benchmark, automaton_bytes)
    kernels = _iter_matcher_kernels(partitions, thresholds, _BenchmarkMatcher.report)
    if len(partitions) == 1:
        hits = map_documents(docs, next(kernels), _HITS_SCHEMA)
    else:
        screened = _BloomFilter(partitions, thresholds, automaton_bytes).sifted(docs)
        partition_hits = (
            map_documents(screened.dropna(), kernel, _HITS_SCHEMA) for kernel in kernels
        )
        leaks = [
            materialise(df.filter(F.size("spans") > 0), "leaks")
            for df in partition_hits
        ]
        empty_arrays = {
            name: F.array().cast(leaks[0].schema[name].dataType)
            for name in ("spans", "item_ids")
        }
        hits = _merge_hits(
            screened.withColumns({**empty_arrays, "longest_match": F.lit(0)}), leaks
        )
    lengths = F.transform("spans", lambda span: span["end"] - span["start"])
    return hits.withColumn(
        "n_hit", F.aggregate(lengths, F.lit(0).cast("long"), lambda acc, x: acc + x)
    )


def _merge_hits(hits: DataFrame, partition_hits: list[DataFrame]) -> DataFrame:
    """Add the per-partition results to `hits`, merging overlapping or adjacent spans."""
    extra_hits = (
        reduce(DataFrame.union, partition_hits)
        .groupBy("doc_id")
        .agg(
            F.flatten(F.collect_set("spans")).alias("more_spans"),
            F.flatten(F.collect_set("item_ids")).alias("more_item_ids"),
            F.max("longest_match").alias("more_longest_match"),
        )
    )

    def union_sorted(name: str):
        return F.sort_array(F.coalesce(F.array_union(name, f"more_{name}"), name))

    def merge_span(acc, span):
        last = F.try_element_at(acc, F.lit(-1))
        extended = last.withField("end", F.greatest(last["end"], span["end"]))
        merged = F.array_append(F.slice(acc, 1, F.size(acc) - 1), extended)
        return F.when(last["end"] >= span["start"], merged).otherwise(
            F.array_append(acc, span)
        )

    return hits.join(extra_hits, "doc_id", "left").select(
        "doc_id",
        "n_words",
        F.aggregate(union_sorted("spans"), F.slice("spans", 1, 0), merge_span).alias(
            "spans"
        ),
        union_sorted("item_ids").alias("item_ids"),
        F.greatest("longest_match", "more_longest_match").alias("longest_match"),
    )


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Remove `spans`, which may overlap or be adjacent; return `doc_id` and the `_REMOVAL_SCHEMA` columns."""
    words = _normalise_words(batch["text"])
    spans = batch["spans"]
    text_starts = np.repeat(words.bounds[:-1], pc.list_value_length(spans).to_numpy())
    starts, ends = (
        text_starts + endpoints.to_numpy() for endpoints in spans.flatten().flatten()
    )
    hit_mask = arrays.covered(starts, ends, len(words.starts))
    starts, ends = arrays.find_true_runs(hit_mask, words.bounds)
    return {
        "doc_id": batch["doc_id"],
        "text": _remove_byte_ranges(
            batch["text"], words.starts[starts], words.ends[ends - 1]
        ),
        "n_before": words.counts,
        "n_after": arrays.segment_sums(~hit_mask, words.bounds),
    }


def _remove_leaks_partitioned(
    docs: DataFrame,
    partitions: list[DataFrame],
    thresholds: LeakThresholds,
    bloom_filter: _BloomFilter,
) -> DataFrame:
    """Return each input `row` with its removal result in `found`, which is null if it has no leak.

    The result is the same as with a single automaton: all partitions search the same text, and their
    leaks are removed together. A removal can create new leaks by making words adjacent, so modified
    texts are rechecked against all partitions until they are clean.
    """
    kernels = list(
        _iter_matcher_kernels(partitions, thresholds, _BenchmarkMatcher.report)
    )
    # IDs may be null or duplicated, so assign a surrogate key and materialise it to keep it stable.
    surrogate_key = F.monotonically_increasing_id().alias("doc_id")
    rows = materialise(
        docs.select(surrogate_key, F.struct("*").alias("row")), "numbered-documents"
    )

    def run_removal_pass(texts: DataFrame) -> DataFrame:
        hits = (
            map_documents(texts, kernel, _HITS_SCHEMA)["doc_id", "spans"]
            for kernel in kernels
        )
        leaks = [materialise(df.filter(F.size("spans") > 0), "leaks") for df in hits]
        spans = F.flatten(F.collect_list("spans")).alias("spans")
        spans_by_doc = reduce(DataFrame.union, leaks).groupBy("doc_id").agg(spans)
        contaminated = select_id_and_text(texts).join(spans_by_doc, "doc_id")
        return materialise(
            map_batches(contaminated, _remove_spans, f"doc_id long, {_REMOVAL_SCHEMA}"),
            "cut-texts",
        )

    passes = [
        run_removal_pass(
            bloom_filter.sifted(rows.select("doc_id", "row.text")).dropna()
        )
    ]
    while not passes[-1].isEmpty():
        passes.append(run_removal_pass(passes[-1]))
    final_result = F.struct(
        F.min_by("text", "n_after").alias("text"),
        F.max("n_before").alias("n_before"),
        F.min("n_after").alias("n_after"),
    )
    results = (
        reduce(DataFrame.union, passes)
        .groupBy("doc_id")
        .agg(final_result.alias("found"))
    )
    return rows.join(results, "doc_id", "left").select("row", "found")


def _item_word_count() -> Column:
    return F.regexp_count(clean_text(), F.lit(r"[A-Za-z0-9\x{80}-\x{10FFFF}]+"))


def find_short_items(benchmark: DataFrame, min_item_words: int) -> DataFrame:
    """Return the items that have at least one word but are too short for `remove_contamination`."""
    return benchmark.filter(_item_word_count().between(1, min_item_words - 1))


def remove_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    thresholds: LeakThresholds = LeakThresholds(),
    max_leaked_share: float = 0.5,
    automaton_bytes: int = AUTOMATON_BYTES,
    min_item_words: int = 2,
) -> DataFrame:
    """Remove leaked passages, and drop documents whose leaked word fraction exceeds `max_leaked_share`.

    All columns are preserved, and `n_chars` is updated if present. Rows without a leak, including null
    and empty texts, are returned unchanged. Document IDs are not used. A benchmark too large for one
    automaton is partitioned, with the same result.

    Answers such as "A" or "yes" occur in almost every text, so items with fewer than `min_item_words`
    words are skipped. Their count is logged, and `find_short_items` lists them.

    Long texts are handled as in `find_contamination`. Empty input gives empty output, and there are
    no reserved column names.
    """
    if n_short := find_short_items(benchmark, min_item_words).count():
        log.warning(
            "%d benchmark items have under %d words and are not cut",
            n_short,
            min_item_words,
        )
    partitions = _partition_benchmark(
        benchmark.filter(_item_word_count() >= min_item_words), automaton_bytes
    )
    if len(partitions) > 1:
        results = _remove_leaks_partitioned(
            docs,
            partitions,
            thresholds,
            _BloomFilter(partitions, thresholds, automaton_bytes),
        )
    else:
        results = with_kernel_result(
            docs,
            next(
                _iter_matcher_kernels(partitions, thresholds, _BenchmarkMatcher.excise)
            ),
            _REMOVAL_SCHEMA,
        )
    text, n_before, n_after = (
        F.col("found")[name] for name in ("text", "n_before", "n_after")
    )
    retained = results.filter(
        text.isNull() | (n_before - n_after <= max_leaked_share * n_before)
    )
    return replace_text(retained, text)
