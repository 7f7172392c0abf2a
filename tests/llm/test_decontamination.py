"""Test benchmark decontamination against a brute-force index of every item's n-grams."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.decontamination import (
    LeakThresholds,
    _BenchmarkMatcher,
    _BloomFilter,
    find_contamination,
    remove_contamination,
    find_short_items,
)
from lapsewatch.llm.kernels.suffix_automaton import SuffixAutomaton
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_doc_id,
    create_documents_df,
    read_dataset_rows,
    generate_words,
    table,
    word_ngrams,
)

ITEMS_SCHEMA = "item_id long, text string"
TOKENS = st.lists(st.integers(0, 2), max_size=12)


def normalise_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def make_leak_finder(items, thresholds=LeakThresholds()):
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        if words := normalise_words(text):
            width = min(
                thresholds.min_words, math.ceil(thresholds.min_coverage * len(words))
            )
            for ngram in word_ngrams(words, width):
                item_ids_by_ngram[ngram].add(item_id)
    widths = set(map(len, item_ids_by_ngram))

    def find_leaks(text):
        words = normalise_words(text)
        hit_positions = set()
        item_ids = set()
        for width in widths:
            for start, ngram in enumerate(word_ngrams(words, width)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + width))
                    item_ids |= item_ids_by_ngram[ngram]
        return len(words), hit_positions, sorted(map(str, item_ids - {None}))

    return find_leaks


@settings(max_examples=200, deadline=None)
@given(st.lists(TOKENS, max_size=4), TOKENS)
def test_automaton_tracks_longest_match(items, text):
    ngrams = {
        ngram
        for item in items
        for width in range(13)
        for ngram in word_ngrams(item, width)
    }
    actual = [
        length for _, length in SuffixAutomaton(items, 3, 4, 1.0).longest_matches(text)
    ]
    assert actual == [
        max(
            (end - start for start in range(end) if tuple(text[start:end]) in ngrams),
            default=0,
        )
        for end in range(1, len(text) + 1)
    ]


@settings(max_examples=200, deadline=None)
@given(st.lists(TOKENS, max_size=3), st.lists(TOKENS, max_size=3), st.integers(1, 5))
def test_scanning_candidate_ranges_matches_full_scan(items, texts, width):
    automaton = SuffixAutomaton(items, 3, width, 1.0)
    tokens = np.array(sum(texts, []), np.int32)
    bounds = np.cumsum([0, *map(len, texts)])

    def find_windows(starts, ends):
        segments = (
            (start, tokens[start:end].tolist()) for start, end in zip(starts, ends)
        )
        return [
            (start + end, *rest)
            for start, segment in segments
            for end, *rest in automaton.windows_in(segment)
        ]

    assert find_windows(*automaton.stretches(tokens, bounds)) == find_windows(
        bounds, bounds[1:]
    )


@pytest.mark.parametrize(
    ("limits", "automaton_bytes"),
    [
        (LeakThresholds(), 1 << 20),
        (LeakThresholds(8, 0.5), 1 << 20),
        (LeakThresholds(), 500),
    ],
)
def test_detected_leaks_match_brute_force(
    spark, in_small_parts, limits, automaton_bytes
):
    rng = random.Random(4)
    passages = [
        generate_words(rng, rng.randint(3, 30), vocabulary=40) for _ in range(14)
    ]
    items = [(item_id, " ".join(words)) for item_id, words in enumerate(passages)]
    items += [
        (100, items[0][1]),
        (2, "Café, 中文!"),
        (None, "two-words"),
        (7, None),
        (8, "?"),
        items[1],
    ]
    texts = [*EDGE_CASE_TEXTS, "CAFé 中文", "CAFÉ 中文"]
    for _ in range(120):
        excerpts = (
            rng.choice(passages)[rng.randint(0, 3) :][: rng.randint(5, 30)]
            for _ in range(2)
        )
        texts.append(
            ", ".join(
                word
                for excerpt in excerpts
                for word in generate_words(rng, rng.randint(0, 3)) + excerpt
            )
        )
    texts[-40:] = [text.upper() for text in texts[-40:]]

    benchmark_df = table(spark, items, ITEMS_SCHEMA)
    find_leaks = make_leak_finder(items, limits)
    actual = index_by_doc_id(
        find_contamination(
            create_documents_df(spark, texts), benchmark_df, limits, automaton_bytes
        )
    )
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        hit_positions = {position for span in row.spans for position in range(*span)}
        assert (row.n_words, hit_positions, row.item_ids) == find_leaks(text)
        assert row.n_hit == len(hit_positions)


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 20])
def test_removal_repeats_until_no_leaks_remain(spark, automaton_bytes):
    items = table(spark, [(1, "red green blue"), (2, "salt pepper")], ITEMS_SCHEMA)
    texts = [
        "é a b c: Red, green BLUE; d e",
        "a b c d e f g red green red green blue blue h",
        "only red green blue",
        "red green and blue",
        "a b salt pepper",
        None,
    ]
    rows = [(doc_id, text, -1) for doc_id, text in enumerate(texts)]
    docs = table(spark, rows, "doc_id long, text string, n_chars long")
    assert sorted(
        remove_contamination(docs, items, automaton_bytes=automaton_bytes).collect()
    ) == [
        (0, "é a b c: ; d e", 14),
        (1, "a b c d e f g  h", 16),
        rows[3],
        (4, "a b ", 4),
        rows[5],
    ]


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 100])
def test_removes_entire_item_when_another_item_overlaps_its_middle(
    spark, automaton_bytes
):
    question, shared, answer, other, clean_text = (
        " ".join(f"{prefix}{i}" for i in range(count))
        for prefix, count in [("q", 8), ("s", 12), ("a", 8), ("other", 8), ("w", 30)]
    )
    item = f"{question} {shared} {answer}"
    items = table(spark, [(1, f"{other} {shared}"), (2, item)], ITEMS_SCHEMA)
    docs = create_documents_df(spark, [item, f"{clean_text}: {item}."])
    cleaned_df = remove_contamination(docs, items, automaton_bytes=automaton_bytes)
    assert cleaned_df.collect() == [(1, f"{clean_text}: .")]


def test_partitioned_removal_matches_single_automaton(spark, in_small_parts):
    rng = random.Random(5)
    passages = ["red green blue", "blue salt pepper", "pepper red mint"]
    texts = [None, "", "a b c d e f red green blue salt pepper green blue g h i j"]
    for _ in range(60):
        words = generate_words(rng, rng.randint(0, 14))
        for _ in range(2):
            position = rng.randint(0, min(len(words), 3))
            words[position:position] = rng.choice(passages).split()[rng.randint(0, 1) :]
        texts.append(", é ".join([" ".join(words), "end"]))
    rows = [(rng.choice([None, 1, 2]), text, -1) for text in texts] * 2
    docs = table(spark, rows, "doc_id long, text string, n_chars long")
    items = table(spark, enumerate(passages), ITEMS_SCHEMA)
    unpartitioned, partitioned = (
        Counter(remove_contamination(docs, items, automaton_bytes=size).collect())
        for size in (1 << 20, 24)
    )
    assert partitioned == unpartitioned
    assert unpartitioned.total() < len(rows) and any(
        row.n_chars > 0 for row in unpartitioned
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("abc", min_size=2, max_size=5), max_size=3),
    st.text("abcd", max_size=40),
)
def test_rescanning_removal_boundaries_matches_full_rescan(items, letters):
    items = [
        (str(item_id), " ".join(item)) for item_id, item in enumerate(["ab", *items])
    ]
    matcher = _BenchmarkMatcher(
        pa.table(list(zip(*items)), names=["item_id", "text"]), LeakThresholds(3)
    )
    text = expected = ", ".join(letters)
    while hit_positions := make_leak_finder(items, LeakThresholds(3))(expected)[1]:
        offsets = [match.start() for match in re.finditer("[a-d]", expected)]
        removed = {
            i
            for n in hit_positions
            for i in range(offsets[n], offsets[n + (n + 1 in hit_positions)] + 1)
        }
        expected = "".join(
            character for i, character in enumerate(expected) if i not in removed
        )
    actual = matcher.excise(pa.array(["d", text]))
    assert actual["text"].to_pylist() == [None, None if expected == text else expected]
    assert actual["n_after"].tolist() == [1, len(normalise_words(expected))]


def test_removes_deeply_nested_leaks_in_one_call():
    matcher = _BenchmarkMatcher(
        pa.table({"item_id": ["1"], "text": ["red green blue"]}), LeakThresholds()
    )
    actual = matcher.excise(
        pa.array(["a " + "red green " * 20_000 + "blue " * 20_000 + "z"])
    )
    assert actual["text"].to_pylist() == ["a  z"]


def test_bloom_filter_keeps_only_candidate_texts(spark):
    rng = random.Random(6)
    items, clean = (
        [" ".join(generate_words(rng, 30)) for _ in range(200)] for _ in range(2)
    )
    bloom_filter = _BloomFilter(
        [table(spark, enumerate(items), ITEMS_SCHEMA)], LeakThresholds(), 30_000
    )
    contaminated = [
        " ".join(["So", *item.upper().split()[7:17], "on"]) for item in items
    ]
    assert (
        bloom_filter.sift(pa.array(clean + contaminated))["text"].to_pylist()
        == [None] * 200 + contaminated
    )


def test_short_items_are_reported_but_not_removed(spark):
    items = table(
        spark, [(1, "A"), (2, "¿Qué 😀?"), (3, "x y z"), (4, "?")], ITEMS_SCHEMA
    )
    docs = create_documents_df(spark, ["a b ¿qué 😀 x y z"])
    assert remove_contamination(docs, items, min_item_words=3).collect() == [
        (0, "a b ¿qué 😀 ")
    ]
    assert sorted(row.item_id for row in find_short_items(items, 3).collect()) == [1, 2]
    assert find_contamination(docs, items).first().item_ids == ["1", "2", "3"]


def test_empty_benchmark_yields_no_matches(spark):
    actual = find_contamination(
        create_documents_df(spark, ["a b"]), table(spark, [], ITEMS_SCHEMA)
    ).first()
    assert (actual.n_words, actual.n_hit, actual.item_ids) == (2, 0, [])


def test_benchmark_leaks_report_matches_brute_force(spark, small_dir):
    find_leaks = make_leak_finder(
        [tuple(row.values()) for row in read_dataset_rows(small_dir, "benchmark")]
    )
    actual = index_by_doc_id(queries.benchmark_leaks(spark, small_dir))
    for row in read_dataset_rows(small_dir):
        n_words, hit_positions, item_ids = find_leaks(row["text"])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[row["doc_id"]][1:6] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    assert any(row.contaminated for row in actual.values())
