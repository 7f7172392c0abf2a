"""Language identification by rank-order profiles of n-grams (Cavnar and Trenkle 1994).

An n-gram is one to four UTF-8 bytes of a lowercased, space-padded word, packed into a 32-bit
integer. A profile lists the n-grams of a text or language in descending order of frequency.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    BATCH_ROWS,
    Columns,
    clean_text,
    map_documents,
    expose_package_to_workers,
    split_batches,
    materialise,
)
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.words import LETTERS, iter_text_chunks
from lapsewatch.operators.joins import broadcast_or_salted_join

UNDETERMINED = "und"
LANGUAGE_PROFILE_SIZE = 2_000
DOCUMENT_PROFILE_SIZE = 400

# Profiles are broadcast, so their size is capped. Each (language, n-gram) entry takes _ENTRY_BYTES.
MAX_PROFILE_BYTES = 128 << 20
_ENTRY_BYTES = 24

_NON_LETTER_PATTERN = r"[^\x00-\x7F\p{L}\p{M}]"
_SPACE = np.uint8(ord(" "))
_LETTER_OR_SPACE = np.where(LETTERS, np.arange(256, dtype=np.uint8), _SPACE)
_NGRAM_BITS = np.uint64(32)
_NGRAM_MASK = np.uint64(0xFFFFFFFF)
_ROW_SHIFT = np.uint64(64 - (BATCH_ROWS - 1).bit_length())


def _count_longest_ngrams(
    content: np.ndarray, group_keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the longest n-gram at each position, returning sorted distinct keys and their counts.

    `group_keys` has one entry per position to count, and `content` also includes any lookahead
    bytes. An n-gram ends after a space.
    """
    content = np.concatenate([_LETTER_OR_SPACE.take(content), np.full(3, _SPACE)])
    size = len(group_keys)
    ngrams = content[:size].astype(np.uint32) << 24
    in_word = np.ones(size, bool)
    for offset in (1, 2, 3):
        next_bytes = content[offset : size + offset]
        ngrams |= (next_bytes * in_word).astype(np.uint32) << 24 - 8 * offset
        in_word &= next_bytes != _SPACE
    keys = np.sort(
        (group_keys | ngrams)[
            (content[:size] != _SPACE) | (content[1 : size + 1] != _SPACE)
        ]
    )
    starts = arrays.find_run_starts(keys)
    return keys[starts], np.diff(starts, append=len(keys))


def _merge_counts(
    *tallies: tuple[np.ndarray, np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = map(np.concatenate, zip(*tallies, strict=True))
    order = np.argsort(keys, kind="stable")
    starts = arrays.find_run_starts(keys[order])
    return keys[order[starts]], np.add.reduceat(counts[order], starts)


def _count_ngrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count n-grams per group of texts, returning parallel arrays of group ids, n-grams and counts."""
    group_keys = group_ids.astype(np.uint64) << _NGRAM_BITS

    def iter_chunk_counts() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for chunk in iter_text_chunks(texts, rb"\s"):
            letters = pc.replace_substring_regex(
                chunk.cast(pa.string()), _NON_LETTER_PATTERN, " "
            )
            padded = pc.binary_join_element_wise(" ", pc.utf8_lower(letters), " ", "")
            content, offsets = arrays.unpack_binary(padded)
            # Some writing systems have no spaces to split on, so a chunk can still be long.
            for start, stop in arrays.stretches(len(content)):
                lengths = np.diff(offsets.clip(start, stop))
                yield _count_longest_ngrams(
                    content[start : stop + 3], np.repeat(group_keys, lengths)
                )

    # The shorter n-grams at a position are prefixes of the longest one.
    counts_by_length, (keys, counts) = [], reduce(_merge_counts, iter_chunk_counts())
    for unused_bits in np.arange(0, 32, 8, dtype=np.uint64):
        keys = keys >> unused_bits << unused_bits
        starts = arrays.find_run_starts(keys)
        keys = keys[starts]
        counts = np.add.reduceat(counts, starts)
        is_full_length = keys >> unused_bits & np.uint64(0xFF) != 0
        counts_by_length.append((keys[is_full_length], counts[is_full_length]))
    keys, counts = map(np.concatenate, zip(*counts_by_length, strict=True))
    return (
        (keys >> _NGRAM_BITS).view(np.int64),
        (keys & _NGRAM_MASK).view(np.int64),
        counts,
    )


def _build_document_profiles(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's `size` most frequent n-grams (ties in byte order) and per-text offsets."""
    rows, ngrams, counts = _count_ngrams(texts, np.arange(len(texts)))
    distinct_counts = np.unique(counts)
    frequency_ranks = (
        len(distinct_counts) - np.searchsorted(distinct_counts, counts)
    ).astype(np.uint64)
    keys = np.sort(
        rows.view(np.uint64) << _ROW_SHIFT
        | frequency_ranks << _NGRAM_BITS
        | ngrams.view(np.uint64)
    )
    ngrams_per_text = np.bincount(rows, minlength=len(texts))
    profile_sizes = np.minimum(ngrams_per_text, size)
    top_keys = keys[
        arrays.concat_ranges(
            arrays.lengths_to_offsets(ngrams_per_text)[:-1], profile_sizes
        )
    ]
    return (top_keys & _NGRAM_MASK).view(np.int64), arrays.lengths_to_offsets(
        profile_sizes
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """An inverted index from each n-gram to the languages that contain it and its rank in each."""

    languages: list[str]
    size: int
    grams: np.ndarray
    bounds: np.ndarray
    listed_by: np.ndarray
    ranks: np.ndarray

    def distances(
        self, texts: pa.Array, document_size: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's out-of-place distance to each language, and its maximum possible value.

        Each n-gram of the text adds the absolute difference between its two ranks, or the language
        profile size if it is missing from that profile.
        """
        ngrams, offsets = _build_document_profiles(texts, min(document_size, self.size))
        rows = arrays.segment_ids(offsets)
        ranks = np.arange(len(ngrams)) - offsets[rows]
        ngram_indices = (
            pc.index_in(ngrams, value_set=pa.array(self.grams)).fill_null(-1).to_numpy()
        )
        n_postings = np.where(
            ngram_indices >= 0, np.diff(self.bounds)[ngram_indices], 0
        )
        postings = arrays.concat_ranges(self.bounds[ngram_indices], n_postings)
        similarity = np.bincount(
            np.repeat(rows, n_postings) * len(self.languages)
            + self.listed_by[postings],
            self.size - np.abs(np.repeat(ranks, n_postings) - self.ranks[postings]),
            len(texts) * len(self.languages),
        )
        max_distances = np.diff(offsets) * self.size
        return (
            max_distances[:, None] - similarity.reshape(len(texts), -1),
            max_distances,
        )


def _top_ngrams_per_language(totals_df: DataFrame, size: int) -> DataFrame:
    """Return each language's top `size` n-grams, with their rank as `place`, avoiding a full sort.

    A language's n-grams are hashed into `2 * size` buckets. An n-gram that ranks below the top
    n-grams of `size` buckets cannot be in the top `size`, so it is pruned. This leaves about
    `1.4 * size` candidates to rank.
    """
    sort_key = F.col("standing")
    rank = (
        F.row_number().over(Window.partitionBy("lang").orderBy(sort_key)).alias("place")
    )
    ngrams_df = totals_df.select(
        "lang", F.struct(-F.col("n"), "gram").alias("standing")
    )
    buckets = ngrams_df.groupBy(
        "lang", F.pmod(F.xxhash64("standing.gram"), F.lit(2 * size))
    )
    bucket_best_df = buckets.agg(F.min(sort_key).alias("standing")).select(
        "lang", sort_key.alias("bar"), rank
    )
    cutoffs_df = materialise(
        bucket_best_df.filter(F.col("place") == size).drop("place"), "n-gram-bars"
    )
    is_past_cutoff = (sort_key > F.col("bar")).eqNullSafe(True)
    candidates_df = broadcast_or_salted_join(
        ngrams_df, cutoffs_df, ["lang"], "left"
    ).filter(~is_past_cutoff)
    return candidates_df.select("standing.gram", "lang", rank).filter(
        F.col("place") <= size
    )


def fit_profiles(
    docs: DataFrame,
    size: int = LANGUAGE_PROFILE_SIZE,
    max_bytes: int = MAX_PROFILE_BYTES,
) -> LanguageProfiles:
    """Rank the `size` most frequent n-grams of each `lang`, counted over the full text of its rows.

    Rows with a null language or no letters are ignored. Ties are broken by byte order. Counts are
    pre-aggregated in each task, so a dominant language does not skew the shuffle. The number of
    languages is unlimited, but a ValueError is raised if the profiles exceed `max_bytes` in total.
    """
    expose_package_to_workers(docs.sparkSession)

    def count_batch_ngrams(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            encoded_langs = batch["lang"].dictionary_encode()
            group_ids, ngrams, counts = _count_ngrams(
                batch["text"], encoded_langs.indices.to_numpy()
            )
            yield pa.record_batch(
                {
                    "lang": encoded_langs.dictionary.take(group_ids),
                    "gram": ngrams,
                    "n": counts,
                }
            )

    labelled_df = docs.select(
        F.col("lang").cast("string").alias("lang"), clean_text()
    ).dropna()
    partial_counts_df = labelled_df.mapInArrow(
        count_batch_ngrams, "lang string, gram long, n long"
    )
    totals_df = materialise(
        partial_counts_df.groupBy("lang", "gram").agg(F.sum("n").alias("n")),
        "n-gram-counts",
    )
    max_entries = max_bytes // _ENTRY_BYTES
    entries = (
        _top_ngrams_per_language(totals_df, size)
        .limit(max_entries + 1)
        .toArrow()
        .sort_by("gram")
    )
    if len(entries) > max_entries:
        raise ValueError(
            f"The profiles take over {max_bytes} bytes; lower size or raise max_bytes"
        )
    languages = sorted(pc.unique(entries["lang"]).to_pylist())

    ngrams = entries["gram"].to_numpy()
    starts = arrays.find_run_starts(ngrams)
    language_ids = pc.index_in(
        entries["lang"], value_set=pa.array(languages, pa.string())
    ).to_numpy()
    offsets = np.append(starts, len(ngrams))
    ranks = entries["place"].to_numpy() - 1
    return LanguageProfiles(
        languages, size, ngrams[starts], offsets, language_ids, ranks
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    document_size: int = DOCUMENT_PROFILE_SIZE,
) -> DataFrame:
    """Predict each document's nearest language as `lang_pred`, with a `score` of 1 minus distance.

    The distance is normalised to [0, 1], and ties are broken alphabetically. A text that is null
    or has no letters gets `und` and 0, as does every text if the profiles are empty. Every row gets
    a result, including duplicates and rows with a null id.

    Long texts are counted in chunks, keeping only their distinct n-grams. Empty input returns no
    rows. Other columns are ignored, whatever their names.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)

    def predict_languages(texts: pa.Array) -> Columns:
        languages = broadcast_profiles.value.languages
        if not languages:
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        distances, max_distances = broadcast_profiles.value.distances(
            texts, document_size
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        predictions = pa.array(languages).take(distances.argmin(axis=1))
        score = 1 - distances.min(axis=1) / np.maximum(max_distances, 1)
        return {
            "lang_pred": pc.if_else(has_letter, predictions, UNDETERMINED),
            "score": pc.if_else(has_letter, score, 0.0),
        }

    return map_documents(docs, predict_languages, "lang_pred string, score double")
