"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import components, jaccard, queries
from lapsewatch.llm.components import connected_components
from lapsewatch.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from lapsewatch.llm.kernels.arrays import mix64
from lapsewatch.session import session_settings
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    index_by_doc_id,
    create_documents_df,
    apply_random_edits,
    read_dataset_rows,
    generate_words,
    table,
    word_ngrams,
    split_words,
)


def shingles(text, width):
    words = split_words(ascii_lower(text))
    return frozenset(word_ngrams(words, min(width, len(words))) if words else ())


def brute_force_similar_pairs(sets, threshold_percent):
    return {
        (low, high): len(sets[low] & sets[high]) / len(sets[low] | sets[high])
        for low, high in combinations(sorted(sets), 2)
        if sets[low]
        and 100 * len(sets[low] & sets[high])
        >= threshold_percent * len(sets[low] | sets[high])
    }


def reference_connected_components(nodes, edges):
    groups = {node: {node} for node in nodes}
    for low, high in edges:
        if groups[low] is not groups[high]:
            merged = groups[low] | groups[high]
            groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def assert_groups(result_df, texts, config):
    sets = {doc_id: shingles(text, config.width) for doc_id, text in texts.items()}
    expected = reference_connected_components(
        sets, brute_force_similar_pairs(sets, config.percent)
    )
    actual = {
        key: (row.n_shingles, row.component_id)
        for key, row in index_by_doc_id(result_df).items()
    }
    assert actual == {doc_id: (len(sets[doc_id]), expected[doc_id]) for doc_id in sets}


@pytest.fixture(scope="module")
def families() -> list[str | None]:
    """Return near-duplicates of varying similarity, chains of cumulative edits and texts sharing a footer."""
    rng = random.Random(1)
    texts = list(EDGE_CASE_TEXTS) * 2
    footer = generate_words(rng, 40)
    for size in (3, 8, 30, 90, 200):
        original = edited = generate_words(rng, size)
        for _ in range(14):
            edited = apply_random_edits(rng, edited, 1) or original
            texts += [
                " ".join(apply_random_edits(rng, original * 2, rng.randint(0, 4))),
                " ".join(edited),
            ]
            texts.append(
                " ".join(generate_words(rng, rng.randint(0, 9)) + footer).upper()
            )
    texts += [
        " ".join(generate_words(rng, rng.randint(4, 60), vocabulary=3))
        for _ in range(60)
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(1, 50)], ids=str
)
def test_groups_match_brute_force(
    spark, in_small_parts, monkeypatch, families, similarity
):
    monkeypatch.setattr(jaccard, "_POSTINGS_PER_SALT", 5)
    result_df = find_similarity_groups(create_documents_df(spark, families), similarity)
    assert_groups(result_df, dict(enumerate(families)), similarity)


def test_finds_all_similar_pairs_of_distinct_shingle_sets(spark, families):
    pairs, members = find_similar_pairs(create_documents_df(spark, families))
    sets = [shingles(text, 5) for text in families]
    set_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert {key: row.set_id for key, row in index_by_doc_id(members).items()} == dict(
        enumerate(set_ids)
    )
    expected = brute_force_similar_pairs(
        {doc_id: sets[doc_id] for doc_id in set_ids}, 80
    )
    assert sorted(pairs.collect()) == sorted(
        (*pair, value) for pair, value in expected.items()
    )


def test_deduplication_uses_inclusive_threshold_and_keeps_one_document_per_group(spark):
    words = [f"w{i}" for i in range(40)]
    texts = [words[:20], words[:17], words[20:], words[20:36], [], []]
    deduplicated_df = drop_near_duplicates(
        create_documents_df(spark, map(" ".join, texts)), SimilarityConfig(1, 85)
    )
    assert sorted(index_by_doc_id(deduplicated_df)) == [0, 2, 3, 4, 5]


@pytest.mark.parametrize("n_excerpts", [0, 270])
def test_large_near_duplicate_group_needs_few_comparisons(
    spark, monkeypatch, n_excerpts
):
    rng = random.Random(2)
    pair_counts = []
    verify = jaccard._SimilarityJoin.verified
    original = generate_words(rng, 300)
    texts = [
        " ".join(apply_random_edits(rng, original, rng.randint(1, 2)))
        for _ in range(1_500)
    ]
    # An excerpt is not a near-duplicate, but it has few rarer shingles and so becomes a pivot.
    texts += [" ".join(original[start : start + 12]) for start in range(n_excerpts)]

    def verify_spy(join, pairs):
        pair_counts.append((result := verify(join, pairs)).count())
        return result

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", verify_spy)
    rows = find_similarity_groups(create_documents_df(spark, texts)).collect()
    assert sorted(row.doc_id for row in rows if row.component_id == 0) == list(
        range(1_500)
    )
    assert sum(pair_counts) < 10 * len(texts)


def test_dissimilar_long_templated_texts_are_pruned_before_verification(
    spark, monkeypatch
):
    rng = random.Random(4)
    pair_counts = []
    verify = jaccard._SimilarityJoin.verified
    texts = [
        " ".join(f"w{n}{rng.choice('ab') * (n % 10 == 0)}" for n in range(length))
        for length in (2_000, 20_000)
        for _ in range(20)
    ]
    texts += [texts[0] + " more", texts[20] + " more"]

    def verify_spy(join, pairs):
        pair_counts.append((result := verify(join, pairs)).count())
        return result

    monkeypatch.setattr(jaccard._SimilarityJoin, "verified", verify_spy)
    config = SimilarityConfig(4, 85)
    assert_groups(
        find_similarity_groups(create_documents_df(spark, texts), config),
        dict(enumerate(texts)),
        config,
    )
    assert sum(pair_counts) == 2


@settings(deadline=None)
@given(
    st.sets(st.integers(0, 300), min_size=1), st.sets(st.integers(0, 300), min_size=1)
)
def test_sketches_of_any_size_never_overestimate_symmetric_difference(left, right):
    sketches = (
        jaccard._sketch(mix64(np.array(list(values), np.uint64)))
        for values in (left, left | right)
    )
    assert jaccard._min_symmetric_difference(*sketches) <= len(right - left)


def test_components_merge_across_many_small_ranges(spark):
    rng = random.Random(3)
    nodes = list(range(-50, 250))
    rng.shuffle(nodes)
    edges = [
        tuple(sorted(pair)) for pair in zip(nodes, nodes[1:]) if rng.random() < 0.97
    ]
    edges += [(nodes[0], neighbour) for neighbour in range(300, 400)]
    components_df = connected_components(
        table(spark, edges, "low long, high long"), links_at_once=40
    )
    assert dict(components_df.collect()) == reference_connected_components(
        {node for pair in edges for node in pair}, edges
    )


def test_interleaved_chains_of_increasing_ids_converge_in_few_rounds(
    spark, monkeypatch
):
    rounds, contract = [], components.representatives

    def contract_spy(links, links_at_once):
        rounds.append(links_at_once)
        return contract(links, links_at_once)

    monkeypatch.setattr(components, "representatives", contract_spy)
    edges_df = spark.range(4_000, numPartitions=8).selectExpr(
        "id as low", "id + 100 as high"
    )
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}
    ):
        actual = dict(connected_components(edges_df, links_at_once=100).collect())
    assert actual == {node: node % 100 for node in range(4_100)}
    assert len(rounds) <= 12


def test_jaccard_groups_report_matches_brute_force(spark, tiny_dir):
    texts = {row["doc_id"]: row["text"] for row in read_dataset_rows(tiny_dir)}
    assert_groups(
        queries.jaccard_groups(spark, tiny_dir), texts, SimilarityConfig(4, 85)
    )
