"""Tests for text statistics against a pure-Python reference, and for learned rules against the ground truth."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.corpus import read_corpus_table
from lapsewatch.llm.kernels.covering import Condition, Rule, learn_rules
from lapsewatch.llm.quality import (
    DecisionList,
    fit_decision_list,
    classify_quality,
    compute_text_statistics,
)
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

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(trigrams := word_ngrams(words, 3))
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_statistics_match_reference(spark, in_small_parts):
    rng = random.Random(6)
    fragments = ["a", "b", "é", "😀", "#", "<|>", " ", " ", " ", "\n", "\r\n", "\t"]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=size)) for size in range(200)),
    ]
    result = index_by_doc_id(
        compute_text_statistics(create_documents_df(spark, texts)).select(
            "doc_id", *BASE_COLUMNS
        )
    )
    assert [result[doc_id][1:] for doc_id in range(len(texts))] == list(
        map(base_counts, texts)
    )


def test_sequential_covering_recovers_conjunctions_from_noisy_labels():
    rng = np.random.default_rng(7)
    statistics = {name: rng.random(6_000) for name in "abcd"}
    true_labels = ((statistics["a"] > 0.7) & (statistics["b"] <= 0.4)) | (
        statistics["c"] > 0.9
    )
    rules = learn_rules(statistics, true_labels ^ (rng.random(6_000) < 0.03))
    rule_masks = [
        np.all([c.holds(statistics[c.statistic]) for c in rule.conditions], axis=0)
        for rule in rules
    ]
    assert (np.any(rule_masks, axis=0) == true_labels).mean() > 0.99
    assert sorted({c.statistic for rule in rules[:2] for c in rule.conditions}) == [
        "a",
        "b",
        "c",
    ]
    assert learn_rules(statistics, rng.random(6_000) < 0.1) == []


def test_first_matching_rule_takes_precedence(spark):
    symbol_rule = Rule((Condition("symbols_per_word", True, 0.5),), 0, 0)
    short_word_rule = Rule(
        (Condition("mean_word_length", False, 1), Condition("digit_share", False, 0)),
        0,
        0,
    )
    statistics_df = compute_text_statistics(
        create_documents_df(spark, ["# #", "# a", "1 a", "long words"])
    )
    rejections_df = statistics_df.orderBy("doc_id").select(
        DecisionList((symbol_rule, short_word_rule)).rejected_by()
    )
    assert [row[0] for row in rejections_df.collect()] == [
        "symbols_per_word > 0.5",
        "mean_word_length <= 1 and digit_share <= 0",
        None,
        None,
    ]


def test_only_base_filter_applies_without_usable_labels(spark):
    distinct_words = [
        f"{word}{i}" for i, word in enumerate(generate_words(random.Random(8), 50))
    ]
    word_lists = [
        distinct_words,
        distinct_words[:49],
        distinct_words[:25] + ["a"] * 25,
        distinct_words[:24] + ["a"] * 26,
    ]
    labels_df = table(
        spark, [(0, None), (None, 0), (99, 0)], "doc_id long, quality int"
    )
    result = index_by_doc_id(
        classify_quality(
            create_documents_df(spark, map(" ".join, word_lists)), labels_df
        )
    )
    assert [result[doc_id].kept for doc_id in range(4)] == [True, False, True, False]


def test_rules_generalise_to_held_out_labels(spark, medium_dir):
    labels_df = read_corpus_table(spark, medium_dir, "labels")
    is_held_out = F.col("doc_id") % 3 == 0
    statistics_df = compute_text_statistics(
        read_corpus_table(spark, medium_dir, "documents")
    )
    decision_list = fit_decision_list(statistics_df, labels_df.filter(~is_held_out))
    is_correct = decision_list.rejected_by().isNull() == (F.col("quality") == 1)
    held_out_df = statistics_df.join(labels_df.filter(is_held_out), "doc_id")
    assert held_out_df.agg(F.avg(is_correct.cast("int"))).first()[0] > 0.98
    assert len(decision_list.rules) < 8


def test_quality_report_matches_reference(spark, small_dir):
    result = index_by_doc_id(queries.quality_rules(spark, small_dir))
    for row in read_dataset_rows(small_dir):
        actual = result[row["doc_id"]]
        counts = base_counts(row["text"])
        assert actual[1:7] == (*counts, counts[0] < 50 or 2 * counts[4] > counts[0])
        assert actual.kept == (not actual.base_failed and actual.rejected_by is None)


def test_rule_and_condition_counts_scale_with_label_complexity():
    samples = np.random.default_rng(3).random((20, 20_000))
    statistics = {str(i): column for i, column in enumerate(samples)}
    rules = learn_rules(statistics, (samples > 0.98).any(axis=0))
    assert sorted(rule.conditions[0].statistic for rule in rules) == sorted(statistics)
    assert len(learn_rules(statistics, (samples > 0.98).any(axis=0), max_rules=2)) == 2
    first_rule = learn_rules(statistics, (samples[:6] > 0.2).all(axis=0))[0]
    assert sorted(condition.statistic for condition in first_rule.conditions) == list(
        "012345"
    )


def test_rules_do_not_overfit_random_labels():
    samples = np.random.default_rng(4).random((7, 20_000))
    rules = learn_rules(
        {str(i): column for i, column in enumerate(samples[1:])}, samples[0] < 0.05
    )
    assert sum(rule.n_right for rule in rules) < 10
