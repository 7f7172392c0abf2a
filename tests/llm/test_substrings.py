"""Tests for passage deduplication against a brute-force reference, and for recompression consistency."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.kernels.arrays import mix64
from lapsewatch.llm.kernels.recompression import (
    compute_anchors,
    compute_exact_window_ids,
    iter_parse_levels,
)
from lapsewatch.llm.substrings import remove_repeated_passages
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    read_dataset_rows,
    generate_words,
    table,
    word_ngrams,
    split_words,
)


def reference_removed_positions(texts_by_id, width):
    seen_windows, removed_by_id = set(), {}
    for doc_id in sorted(texts_by_id):
        removed_by_id[doc_id] = set()
        for start, window in enumerate(
            word_ngrams(split_words(texts_by_id[doc_id]), width)
        ):
            if window in seen_windows:
                removed_by_id[doc_id].update(range(start, start + width))
            seen_windows.add(window)
    return removed_by_id


def drop_removed_words(text, removed_positions):
    return " ".join(
        word
        for position, word in enumerate(split_words(text))
        if position not in removed_positions
    )


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.lists(st.integers(1, 4), min_size=1, max_size=25), min_size=1, max_size=4
    ),
    st.lists(st.integers(0, 3), max_size=25),
    st.integers(1, 24),
    st.integers(0, 9),
)
def test_equal_windows_have_equal_anchors(passages, passage_order, width, rounds):
    words = [
        word for index in passage_order for word in passages[index % len(passages)]
    ]
    anchors = compute_anchors(mix64(np.array(words, np.uint64)), width, rounds)
    anchor_by_window = {}
    for start, window in enumerate(word_ngrams(words, width)):
        assert anchor_by_window.setdefault(window, anchors[start]) == anchors[start]


def test_recompression_reduces_text_to_one_symbol_and_anchors_are_sparse():
    word_hashes = mix64(
        np.random.default_rng(0).integers(1, 10**6, 5_000).astype(np.uint64)
    )
    assert len(list(iter_parse_levels(word_hashes, 60))[-1].names) == 1
    assert (
        len(list(iter_parse_levels(np.tile(word_hashes[:2], 500), 60))[-1].names) == 1
    )
    assert len(np.unique(compute_anchors(word_hashes, 20, 4))) < len(word_hashes) / 5


@settings(max_examples=150, deadline=None)
@given(st.lists(st.sampled_from(["a", "b", "ab"]), max_size=60), st.integers(1, 9))
def test_exact_window_ids_match_only_for_equal_windows(words, width):
    windows = word_ngrams(words, width)
    window_ids = compute_exact_window_ids(pa.array(words, pa.string()), width).tolist()
    assert [window_ids.index(window_id) for window_id in window_ids] == [
        windows.index(window) for window in windows
    ]


# With 0 or 2 fingerprint bits, nearly every candidate match is a false positive.
@pytest.mark.parametrize(
    ("width", "bits"), [(1, 32), (6, 32), (20, 32), (1, 2), (6, 0), (20, 2)]
)
def test_passage_removal_matches_brute_force_reference(
    spark, in_small_parts, width, bits
):
    rng = random.Random(width)
    texts = list(EDGE_CASE_TEXTS) * 2
    passages = [generate_words(rng, size) for size in (width - 1, width, width + 1, 70)]
    for _ in range(80):
        lines = (
            generate_words(rng, rng.randint(0, 30)) + rng.choice(passages)
            for _ in range(2)
        )
        texts.append("\n".join(map(" ".join, lines)))
    for period in range(1, 2 * width):
        periodic_words = [f"p{period}-{position}" for position in range(period)] * (
            width + 2
        )
        texts.append(" ".join(periodic_words[: width + period]))
    texts += [" ".join(generate_words(rng, 300, vocabulary=3)) for _ in range(10)]
    rng.shuffle(texts)

    result = index_by_doc_id(
        remove_repeated_passages(
            create_documents_df(spark, texts), width, fingerprint_bits=bits
        )
    )
    assert len(result) == len(texts)
    for doc_id, removed_positions in reference_removed_positions(
        dict(enumerate(texts)), width
    ).items():
        row = result[doc_id]
        assert {
            position for span in row.removed for position in range(*span)
        } == removed_positions
        assert (row.n_words, row.n_removed) == (
            len(split_words(texts[doc_id])),
            len(removed_positions),
        )
        assert row.text == drop_removed_words(texts[doc_id], removed_positions)


@pytest.mark.parametrize("bits", [0, 32])
def test_identical_rows_are_not_deduplicated_against_each_other(spark, bits):
    rows = [
        (7, "a b c a b"),
        (7, "a b c a b"),
        (9, "b c d"),
        (None, "a b"),
        (-1, "c d"),
    ]
    result_df = remove_repeated_passages(
        table(spark, rows, "doc_id long, text string"), 2, fingerprint_bits=bits
    )
    expected = [(-1, "c d"), (7, "a b c"), (7, "a b c"), (9, "")]
    assert sorted(result_df.select("doc_id", "text").collect()) == expected


def test_crafted_hash_collisions_are_not_treated_as_duplicates(spark):
    prefix = " ".join(f"w{i}" for i in range(19))
    docs_df = create_documents_df(
        spark, [f"{prefix} jntxbqdvOOOOOOOO", f"{prefix} ehboztnz,q;2O6dj"]
    )
    assert [
        row.n_removed for row in remove_repeated_passages(docs_df, 20).collect()
    ] == [0, 0]


def test_all_five_passes_reuse_one_file_scan_and_shuffle(spark, tiny_dir):
    result_df = queries.repeated_passages(spark, tiny_dir)
    result_df.collect()
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 4)


def test_repeated_passages_report_matches_reference(spark, small_dir):
    texts_by_id = {row["doc_id"]: row["text"] for row in read_dataset_rows(small_dir)}
    result = index_by_doc_id(queries.repeated_passages(spark, small_dir))
    for doc_id, removed_positions in reference_removed_positions(
        texts_by_id, 20
    ).items():
        digest = hashlib.sha256(
            drop_removed_words(texts_by_id[doc_id], removed_positions).encode()
        ).hexdigest()
        assert result[doc_id] == (
            doc_id,
            len(split_words(texts_by_id[doc_id])),
            len(removed_positions),
            digest,
        )
