"""Tests for importance resampling against a pure-Python reference that counts every n-gram."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from lapsewatch.llm import queries
from lapsewatch.llm.kernels.interning import ByteStrings, intern
from lapsewatch.llm.resampling import (
    Features,
    sample_gumbel_top_k,
    filter_sampled_documents,
    resample,
)
from tests.helpers import assert_rows
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_documents_df,
    read_dataset_rows,
    generate_words,
    table,
    word_ngrams,
)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    hash_key = f"{seed}:{'' if doc_id is None else doc_id}"
    hash_value = int(hashlib.sha256(hash_key.encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((hash_value + 0.5) / 2**32)))


def reference_resample(
    rows, target_texts, percent, min_words, seed, features=Features()
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    def hash_ngrams(text: str | None) -> list[int]:
        widths = range(1, features.longest + 1)
        ngrams = (
            " ".join(ngram)
            for width in widths
            for ngram in word_ngrams(tokenize(text), width)
        )
        return [zlib.crc32(ngram.encode()) % features.buckets for ngram in ngrams]

    buckets_per_doc = [hash_ngrams(text) for _, text in rows]
    source_counts = Counter(b for buckets in buckets_per_doc for b in buckets)
    target_counts = Counter(b for text in target_texts for b in hash_ngrams(text))
    source_total = source_counts.total() + features.buckets
    target_total = target_counts.total() + features.buckets
    log_ratios = {
        b: math.floor(
            1000
            * math.log(
                (target_counts[b] + 1)
                * source_total
                / ((source_counts[b] + 1) * target_total)
            )
        )
        for b in source_counts
    }
    records = []
    for (doc_id, text), buckets in zip(rows, buckets_per_doc, strict=True):
        weight = sum(log_ratios[b] for b in buckets) // max(len(buckets), 1)
        records.append(
            [
                doc_id,
                len(tokenize(text)),
                len(buckets),
                weight,
                weight + gumbel_noise(doc_id, seed),
                None,
            ]
        )
    eligible = [record for record in records if record[1] >= min_words]
    eligible.sort(key=lambda record: (-record[4], record[0] is not None, record[0]))
    for rank, record in enumerate(eligible[: percent * len(eligible) // 100], 1):
        record[5] = rank
    return [tuple(record) for record in records]


def random_strings(alphabet: bytes, lengths: list[int]) -> ByteStrings:
    rng = random.Random(1)
    content = bytes(rng.choices(alphabet, k=400)) * 3
    starts = [rng.randint(0, len(content) - length) for length in lengths]
    return ByteStrings(content, np.array(starts), np.array(lengths))


def test_xxhash64_and_crc32_match_reference_libraries_across_lengths():
    strings = random_strings(bytes(range(256)), list(range(70)) * 5)
    values = strings.take(np.arange(350))
    assert strings.xxhash64().tolist() == list(map(xxhash.xxh64_intdigest, values))
    assert strings.crc32(np.arange(350)).tolist() == list(map(zlib.crc32, values))


@pytest.mark.parametrize("key_mask", [2**64 - 1, 3, 0])
def test_intern_shares_slots_only_for_equal_strings_despite_hash_collisions(key_mask):
    strings = random_strings(b"aaaaaaaaaaaaaaab", [0, 1, 2, 7, 8, 9, 17, 256, 300] * 60)
    slots, representatives = intern(strings, strings.xxhash64() & np.uint64(key_mask))
    values = strings.take(np.arange(len(slots)))
    assert strings.take(representatives[slots]) == values
    assert len(set(slots)) == len(set(values))


def test_long_strings_differing_in_last_byte_are_not_equal():
    strings = ByteStrings(
        b"a" * 600 + b"b", np.array([0, 1, 101]), np.array([500, 500, 500])
    )
    assert strings.equal(np.array([0, 0]), np.array([1, 2])).tolist() == [True, False]


def test_importance_sample_report_matches_reference(spark, tiny_dir):
    rows = [(row["doc_id"], row["text"]) for row in read_dataset_rows(tiny_dir)]
    target_texts = [row["text"] for row in read_dataset_rows(tiny_dir, "benchmark")]
    expected = [
        (record[0], *record[2:])
        for record in reference_resample(rows, target_texts, 25, 20, 7)
    ]
    assert_rows(queries.importance_sample(spark, tiny_dir), expected)


@pytest.mark.parametrize(
    "features", [Features(), Features(1, 7), Features(3, 1_000)], ids=str
)
def test_handles_edge_cases_long_texts_duplicate_rows_and_column_name_collisions(
    spark, in_small_parts, features
):
    rng = random.Random(2)
    long_texts = [
        " ".join(generate_words(rng, 200_000)),
        "y" * 600_000 + " z" + "." * 600_000 + "end",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *long_texts,
        *(" ".join(generate_words(rng, 30)) for _ in range(60)),
    ]
    rows = [*enumerate(texts), *[(20, texts[20])] * 30, (None, "a row without any id")]
    target_texts = [None, "", "La la, TIC tac", texts[25]]
    docs_df = table(
        spark,
        [(*row, "x", 1) for row in rows],
        "doc_id long, text string, rank string, n int",
    )
    result_df = resample(
        docs_df, create_documents_df(spark, target_texts), 60, 2, 3, features
    )
    assert_rows(result_df, reference_resample(rows, target_texts, 60, 2, 3, features))


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    rows = [(doc_id, 5, 9, -gumbel_noise(doc_id, 0)) for doc_id in range(10)]
    weights_df = table(
        spark, rows, "doc_id long, n_words long, n_features long, weight long"
    )
    ranks_df = sample_gumbel_top_k(weights_df, 39).select("doc_id", "rank").dropna()
    assert_rows(ranks_df, [(0, 1), (1, 2), (2, 3)])


def test_sampling_favours_documents_similar_to_target(spark):
    rng = random.Random(3)

    def generate_text(suffix: str) -> str:
        return " ".join(word + suffix for word in generate_words(rng, 80, 50))

    docs_df = create_documents_df(
        spark, [generate_text("x" if doc_id % 5 == 0 else "") for doc_id in range(500)]
    )
    ranks_df = resample(
        docs_df,
        create_documents_df(spark, [generate_text("x") for _ in range(200)]),
        10,
    )
    sampled_rows = filter_sampled_documents(docs_df, ranks_df).collect()
    assert len(sampled_rows) == 50
    assert sum(row.doc_id % 5 == 0 for row in sampled_rows) >= 45


def test_handles_empty_source_or_target(spark):
    empty_df = create_documents_df(spark, [])
    assert resample(empty_df, create_documents_df(spark, ["a b"]), 25).count() == 0
    result_df = resample(create_documents_df(spark, ["a b"]), empty_df, 100)
    assert_rows(result_df, reference_resample([(0, "a b")], [], 100, 0, 0))
