"""Select documents that resemble a target corpus using importance resampling (Xie et al. 2023).

Both corpora are modelled as bags of hashed word n-grams. The first scan counts features per bucket,
and the second computes each document's mean log-likelihood ratio under the two models. Gumbel top-k
sampling then selects documents without replacement. Texts and n-grams are never shuffled.

In both scans, each task interns its n-grams in an open-addressing hash table, so the bucket is
computed once per distinct n-gram and each occurrence is stored as a slot index.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    Columns,
    clean_text,
    map_documents,
    expose_package_to_workers,
    split_batches,
    materialise,
)
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.interning import EMPTY_SLOT, ByteStrings, intern
from lapsewatch.llm.kernels.words import LETTERS_AND_DIGITS, Words, iter_word_chunks
from lapsewatch.operators.ordering import with_window_columns, sort_into_slices

# Fixed-point scale: log ratios, weights and scores are integers in units of 1 / SCALE nats.
SCALE = 1_000

# Bytes of text per n-gram table, small enough for the table to stay in the CPU cache.
_TABLE_BYTES = 1 << 18


@dataclass(frozen=True)
class Features:
    """Feature hashing config: n-grams of 1 to `longest` words, bucketed by CRC-32 modulo `buckets`.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lowercased.
    """

    longest: int = 2
    buckets: int = 10_000

    def __post_init__(self) -> None:
        if min(self.longest, self.buckets) < 1:
            raise ValueError(f"Features need at least one word and one bucket: {self}")


@dataclass(frozen=True)
class _GramTable:
    """`bucket` and `count` per slot, plus slot and text index per occurrence (unigrams first)."""

    bucket: np.ndarray
    count: np.ndarray
    slots: np.ndarray
    texts: np.ndarray
    n_words: int

    @classmethod
    def of(cls, words: Words, n_overlap: int, features: Features) -> "_GramTable":
        """Intern the n-grams that end after the first `n_overlap` words."""
        offsets = arrays.lengths_to_offsets(words.ends - words.starts + 1)
        text_ids = arrays.segment_ids(words.bounds)
        ends = np.arange(n_overlap, len(text_ids))
        words_before = ends - words.bounds[text_ids[ends]]
        last_by_order = [
            ends[words_before >= n_context] for n_context in range(features.longest)
        ]
        first = np.concatenate(
            [last - n_context for n_context, last in enumerate(last_by_order)]
        )
        last = np.concatenate(last_by_order)
        ngrams = ByteStrings(
            words.spaced(), offsets[first], offsets[last + 1] - offsets[first] - 1
        )

        slots, slot_to_ngram = intern(ngrams, ngrams.xxhash64())
        occupied = np.flatnonzero(slot_to_ngram != EMPTY_SLOT)
        bucket = np.zeros(len(slot_to_ngram), np.int32)
        bucket[occupied] = ngrams.crc32(slot_to_ngram[occupied]) % features.buckets
        count = np.bincount(slots, minlength=len(slot_to_ngram))
        return cls(bucket, count, slots, text_ids[last], len(ends))


def _iter_ngram_tables(texts: pa.Array, features: Features) -> Iterator[_GramTable]:
    chunks = iter_word_chunks(
        texts, LETTERS_AND_DIGITS, True, features.longest - 1, _TABLE_BYTES
    )
    return (_GramTable.of(words, n_overlap, features) for words, n_overlap in chunks)


def count_features_by_bucket(
    texts: DataFrame, features: Features = Features()
) -> np.ndarray:
    """Count features per bucket over all untruncated texts. Each task emits one sum per bucket."""
    spark = texts.sparkSession
    expose_package_to_workers(spark)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(features.buckets, np.int64)
        for batch in split_batches(batches, _TABLE_BYTES):
            for table in _iter_ngram_tables(batch["text"], features):
                occupied = np.flatnonzero(table.count)
                np.add.at(totals, table.bucket[occupied], table.count[occupied])
        yield pa.record_batch(
            {"bucket": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    partial_sums = texts.select(clean_text()).mapInArrow(
        count_partition, "bucket long, n long"
    )
    sums = partial_sums.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(features.buckets, np.int64)
    counts[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return counts


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log-likelihood ratios (`gains`) of the target corpus to the raw corpus."""

    features: Features
    gains: np.ndarray


def fit_importance(
    docs: DataFrame, target: DataFrame, features: Features = Features()
) -> ImportanceModel:
    """Fit per-bucket log ratios on the `text` column of both DataFrames, with add-one smoothing.

    Duplicate rows are each counted and null texts contribute nothing. An empty DataFrame therefore
    yields a uniform distribution.
    """
    raw_counts, target_counts = (
        (count_features_by_bucket(df, features) + 1).tolist() for df in (docs, target)
    )
    raw_total = float(sum(raw_counts))
    target_total = float(sum(target_counts))
    ratios = (
        t * raw_total / (s * target_total)
        for s, t in zip(raw_counts, target_counts, strict=True)
    )
    return ImportanceModel(
        features, np.array([math.floor(SCALE * math.log(r)) for r in ratios])
    )


def compute_importance_weights(docs: DataFrame, model: ImportanceModel) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_features` and `weight` (floored mean log ratio) for each row.

    A null or empty text has no features and a weight of 0. The broadcast model takes eight bytes
    per bucket, regardless of corpus size.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def compute_weights(texts: pa.Array) -> Columns:
        n_words, n_features, log_ratio_sum = np.zeros((3, len(texts)), np.int64)
        for table in _iter_ngram_tables(texts, broadcast_model.value.features):
            n_words += np.bincount(table.texts[: table.n_words], minlength=len(texts))
            n_features += np.bincount(table.texts, minlength=len(texts))
            np.add.at(
                log_ratio_sum,
                table.texts,
                broadcast_model.value.gains[table.bucket[table.slots]],
            )
        weight = log_ratio_sum // np.maximum(n_features, 1)
        return {"n_words": n_words, "n_features": n_features, "weight": weight}

    return map_documents(
        docs,
        compute_weights,
        "n_words long, n_features long, weight long",
        _TABLE_BYTES,
    )


def gumbel_noise(seed: int) -> Column:
    """Return standard Gumbel noise derived from the seed and `doc_id`, so retries reproduce it."""
    hash_input = F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    )
    bits = F.conv(F.substring(F.sha2(hash_input, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-SCALE * F.log(-F.log((bits + 0.5) / 2**32)))


def sample_gumbel_top_k(
    weights: DataFrame, percent: int, min_words: int = 0, seed: int = 0
) -> DataFrame:
    """Add `score` and `rank` to the output of `compute_importance_weights`.

    Among rows with at least `min_words` words, the top `percent` by score (rounded down) are
    sampled and ranked from 1. All other rows get a null rank. Ties go to the smaller id. Rows are
    ranked in bounded slices, so no task has to sort a disproportionate share of the data.
    """
    if not 0 <= percent <= 100:
        raise ValueError(f"Cannot draw {percent}% of the documents")
    eligible = F.col("n_words") >= min_words
    score = F.col("weight") + gumbel_noise(seed)
    scored = materialise(
        weights.withColumns({"score": score, "eligible": eligible}), "weights"
    )
    ranked = with_window_columns(
        sort_into_slices(scored, ["eligible", F.desc("score"), "doc_id", "n_features"]),
        ["eligible"],
        running={"place": F.lit(1)},
        totals={"n_rows": F.lit(1)},
    )
    is_sampled = F.col("eligible") & (F.col("place") * 100 <= F.col("n_rows") * percent)
    return ranked.select(
        *weights.columns, "score", F.when(is_sampled, F.col("place")).alias("rank")
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    min_words: int = 0,
    seed: int = 0,
    features: Features = Features(),
) -> DataFrame:
    """Fit the importance model, weight the documents and sample them with `sample_gumbel_top_k`.

    Returns `doc_id`, `n_words`, `n_features`, `weight`, `score` and `rank` for every row.

    Null and empty texts have weight 0. Long texts are read in full, in chunks. Duplicate rows are
    each counted and get equal scores and adjacent ranks. A null id gets the same noise as an empty
    id and wins ties. Empty input returns no rows. Only `doc_id` and `text` are read.
    """
    model = fit_importance(docs, target, features)
    return sample_gumbel_top_k(
        compute_importance_weights(docs, model), percent, min_words, seed
    )


def filter_sampled_documents(docs: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return the rows of `docs` whose id was sampled by `resample`, keeping all columns."""
    sampled_ids = ranks.filter(F.col("rank").isNotNull()).select("doc_id")
    return docs.join(sampled_ids, "doc_id", "left_semi").select(docs["*"])
