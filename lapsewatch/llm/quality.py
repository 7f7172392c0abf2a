"""Filter documents with a learned decision list of interpretable rules over simple text statistics."""

import operator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import Columns, sample_labels, map_documents, materialise
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.covering import Rule, learn_rules
from lapsewatch.llm.kernels.words import (
    IS_UPPER,
    NOT_SPACE,
    SequenceHashes,
    generate_hash_key,
    iter_text_chunks,
    iter_word_chunks,
)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
MAX_LABELLED_ROWS = 200_000

_BYTES = np.arange(256)

# The character classes to count, as masks over a character's leading UTF-8 byte.
_CHARACTER_CLASSES = {
    "word_chars": NOT_SPACE & (_BYTES & 0xC0 != 0x80),
    "n_symbols": np.isin(_BYTES, list(b"#*$%&|<>")),
    "n_upper": IS_UPPER,
    "n_digits": np.isin(_BYTES, list(b"0123456789")),
    "n_exclamations": np.isin(_BYTES, list(b"!")),
    "n_stops": np.isin(_BYTES, list(b".?")),
}

COUNTS = ["n_words", *_CHARACTER_CLASSES, "n_lines", "n_dup_lines", "n_repeat_words"]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct number of non-blank lines in each text."""
    n_lines = np.zeros(len(texts), np.int64)
    distinct_lines = [set() for _ in range(len(texts))]
    for chunk in iter_text_chunks(texts, b"\n"):
        for row, text in enumerate(chunk.cast(pa.binary()).fill_null(b"").to_pylist()):
            lines = list(filter(bytes.strip, text.split(b"\n")))
            n_lines[row] += len(lines)
            distinct_lines[row].update(lines)
    return n_lines, np.fromiter(map(len, distinct_lines), np.int64)


def _count_byte_classes(texts: pa.Array) -> np.ndarray:
    data, offsets = arrays.unpack_binary(texts)
    counts = np.zeros((len(texts), 256), np.int64)
    for row, (text_start, text_end) in enumerate(pairwise(offsets.tolist())):
        for start, stop in arrays.stretches(text_end - text_start):
            counts[row] += np.bincount(
                data[text_start + start : text_start + stop], minlength=256
            )
    return counts


def _find_duplicate_hashes(hash_chunks: list[np.ndarray]) -> np.ndarray:
    """Return a mask of the hashes that occur more than once, processing one roughly chunk-sized bucket at a time."""
    n_buckets = min(len(hash_chunks), 255)
    chunk_buckets = [hashes.astype(np.uint8) % n_buckets for hashes in hash_chunks]
    all_buckets = np.concatenate(chunk_buckets)
    is_duplicate = np.zeros(len(all_buckets), bool)
    for bucket in range(n_buckets):
        bucket_hashes = np.concatenate(
            [
                hashes[buckets == bucket]
                for hashes, buckets in zip(hash_chunks, chunk_buckets, strict=True)
            ]
        )
        codes = pa.array(bucket_hashes).dictionary_encode().indices.to_numpy()
        is_duplicate[all_buckets == bucket] = np.bincount(codes)[codes] > 1
    return is_duplicate


def _count_words(texts: pa.Array, key: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's word count and the number of words covered by an n-gram repeated in that text."""
    n_words, hash_chunks = np.zeros(len(texts), np.int64), []
    overlap = REPEAT_WINDOW - 1
    for words, n_carried in iter_word_chunks(
        texts, NOT_SPACE, False, overlap, arrays.STRETCH_BYTES
    ):
        starts, offsets = words.window_starts(REPEAT_WINDOW)
        hashes = SequenceHashes(words.hashes(key)).of(starts, starts + REPEAT_WINDOW)
        hash_chunks.append(hashes + arrays.segment_ids(offsets).view(np.uint64))
        n_words += words.counts - n_carried

    # The last `overlap` words of a text do not start a window.
    n_windows = np.maximum(n_words - overlap, 0)
    lengths = np.column_stack([n_windows, n_words - n_windows]).ravel()
    is_repeated = np.zeros(n_words.sum(), bool)
    is_repeated[np.repeat(np.tile([True, False], len(texts)), lengths)] = (
        _find_duplicate_hashes(hash_chunks)
    )
    for _ in range(overlap):
        is_repeated[1:] |= is_repeated[:-1].copy()
    text_masks = (
        is_repeated[start:end]
        for start, end in pairwise(arrays.lengths_to_offsets(n_words).tolist())
    )
    return n_words, np.fromiter(map(np.count_nonzero, text_masks), np.int64)


def text_counts(texts: pa.Array, key: int = 0) -> Columns:
    """Compute the `COUNTS` columns for a batch of texts. N-grams are compared by hash, keyed with `key`."""
    n_words, n_repeat_words = _count_words(texts, key)
    n_lines, n_distinct_lines = _count_lines(texts)
    byte_counts = _count_byte_classes(texts)
    return {
        "n_words": n_words,
        **{
            name: byte_counts[:, mask].sum(axis=1)
            for name, mask in _CHARACTER_CLASSES.items()
        },
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": n_repeat_words,
    }


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `COUNTS` columns for each full text. All counts are 0 for a null or empty text.

    Words are split on ASCII whitespace and blank lines are ignored. `n_dup_lines` counts lines that
    duplicate an earlier line, and `n_repeat_words` counts words covered by a repeated word trigram.
    """
    count_batch = partial(text_counts, key=generate_hash_key())
    return map_documents(
        docs, count_batch, ", ".join(f"{name} long" for name in COUNTS)
    )


def _shares() -> dict[str, Column]:
    """Return the features available to rules: ratios of counts, which are independent of text length."""

    def ratio(numerator: str, denominator: str) -> Column:
        return F.col(numerator) / F.greatest(F.col(denominator), F.lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "repeat_word_share": ratio("n_repeat_words", "n_words"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "upper_case_share": ratio("n_upper", "word_chars"),
        "duplicate_line_share": ratio("n_dup_lines", "n_lines"),
        "digit_share": ratio("n_digits", "word_chars"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
    }


@dataclass(frozen=True)
class DecisionList:
    """An ordered list of rules. A document is rejected by the first matching rule, or kept if none match."""

    rules: tuple[Rule, ...]

    def rejected_by(self) -> Column:
        """Build a CASE expression over `compute_text_statistics` output: the first matching rule as text, or null."""
        features = _shares()
        case_expr = F.when(F.lit(False), F.lit(""))
        for rule in self.rules:
            predicates = (
                condition.holds(features[condition.statistic])
                for condition in rule.conditions
            )
            case_expr = case_expr.when(reduce(operator.and_, predicates), str(rule))
        return case_expr


def fit_decision_list(
    statistics: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    **rule_limits: float,
) -> DecisionList:
    """Fit a decision list that rejects documents with a `quality` label of 0, using at most `max_rows` labels.

    Null labels and labels with no matching document are ignored. The list is empty if there are no
    training examples. `rule_limits`, such as `max_rules`, are passed to `learn_rules`.
    """
    sampled_labels = sample_labels(
        labels.select("doc_id", "quality").dropna(), max_rows
    )
    features = _shares()
    examples = (
        statistics.join(F.broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            (F.col("quality").cast("int") == 0).alias("poor"),
            *features.values(),
        )
        .toDF("doc_id", "poor", *features)
        .distinct()
        .toArrow()
        .sort_by([("doc_id", "ascending"), ("poor", "ascending")])
    )
    feature_values = {name: examples[name].to_numpy() for name in features}
    is_low_quality = examples["poor"].to_numpy().astype(bool)
    return DecisionList(
        tuple(learn_rules(feature_values, is_low_quality, **rule_limits))
    )


def classify_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_LABELLED_ROWS,
    **rule_limits: float,
) -> DataFrame:
    """Return each document's statistics with `base_failed`, `rejected_by` and `kept` columns.

    A document fails the base filter if it has fewer than 50 words (including null and empty texts) or
    if over half of its words are repeats. It is kept if it passes and no learned rule rejects it. Every
    row produces a result, including duplicates and rows with a null id. The texts are scanned once.

    Long texts are processed in chunks, holding their distinct lines and one hash per word in memory.
    Empty input returns no rows. Columns of `docs` other than `doc_id` and `text` are ignored.
    """
    statistics = materialise(compute_text_statistics(docs), "text-statistics")
    rejected_by = fit_decision_list(
        statistics, labels, max_rows, **rule_limits
    ).rejected_by()
    n_words = F.col("n_words")
    n_repeats = F.col("n_repeat_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * n_repeats > MAX_REPEAT_PERCENT * n_words
    )
    is_kept = ~base_failed & rejected_by.isNull()
    return statistics.withColumns(
        {"base_failed": base_failed, "kept": is_kept, "rejected_by": rejected_by}
    )
