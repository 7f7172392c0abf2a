"""Tests for the toxicity classifier chain on held-out texts. The synthetic toxic words are made up for the tests."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import queries, toxicity
from lapsewatch.llm.corpus import read_corpus_table
from lapsewatch.llm.kernels.logistic import Design, fit_logistic, sigmoid
from lapsewatch.llm.toxicity import (
    ChainSettings,
    drop_toxic_docs,
    fit_classifier_chain,
    predict_out_of_fold,
    score_toxicity,
)
from tests.helpers import assert_rows
from tests.llm.texts import (
    index_by_doc_id,
    create_documents_df,
    read_dataset_rows,
    generate_words,
    table,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


@pytest.fixture(scope="module")
def examples() -> tuple[list[str], list[tuple]]:
    rng, texts, labels = random.Random(9), [], []
    for doc_id in range(900):
        words = generate_words(rng, rng.randint(5, 200))
        insult = doc_id % 7 == 0
        threat = doc_id % 11 == 0
        words += [rng.choice(["Blorfish", "grumpf", "SNÖRK!"])] * insult + [
            "zapyou"
        ] * threat
        rng.shuffle(words)
        texts.append(" ".join(words))
        labels.append(
            (doc_id, None if doc_id % 5 == 0 else +insult, +threat, +(insult or threat))
        )
    return texts, labels


@pytest.fixture(scope="module")
def chain(spark, examples):
    texts, labels = examples
    return fit_classifier_chain(
        create_documents_df(spark, texts),
        table(spark, labels[:600], LABELS_SCHEMA),
        CATEGORIES,
    )


def test_fit_logistic_minimises_loss():
    rng = np.random.default_rng(10)
    flags = rng.random((400, 12)) < 0.2
    train_mask = rng.random(400) < 0.8
    target = (flags[:, 0] | (rng.random(400) < 0.1)).astype(float)
    weights = fit_logistic(
        Design(*np.nonzero(flags), 12, np.ones((400, 1))), target, train_mask, 0.1
    )
    matrix = np.column_stack([flags, np.ones(400)])[train_mask]
    gradient = (
        matrix.T @ (sigmoid(matrix @ weights) - target[train_mask]) + 0.1 * weights
    )
    assert np.abs(gradient).max() < 1e-3


def test_out_of_fold_prediction_does_not_leak_own_label():
    one_hot_design = Design(np.arange(50), np.arange(50), 50, np.ones((50, 1)))
    target = (np.arange(50) < 10).astype(float)
    folds = np.arange(50) % 5
    flipped = np.where(np.arange(50) == 3, 0.0, target)
    before, after = (
        predict_out_of_fold(one_hot_design, labels, folds, 0.01)
        for labels in (target, flipped)
    )
    assert before[3] == after[3] and before[4] != after[4]


def test_predicts_every_category_on_held_out_texts(spark, examples, chain):
    texts, labels = examples
    scores_by_id = index_by_doc_id(
        score_toxicity(create_documents_df(spark, texts), chain)
    )
    for doc_id, *true_labels in labels[600:]:
        for category, label in zip(CATEGORIES, true_labels, strict=True):
            assert (
                label is None
                or (scores_by_id[doc_id].probabilities[category] > 0.5) == label
            )


def test_later_models_use_earlier_probabilities_as_features(chain):
    n_text_features = len(chain.lexicon.terms) + 1 + len(CATEGORIES)
    assert [len(weights) - n_text_features for weights in chain.weights] == [0, 1, 2]
    assert (chain.weights[-1][-2:] > 1).all()


def test_density_counts_each_word_once_per_associated_category(chain):
    design = chain.lexicon.design(
        pa.array(["Blorfish ta blorfish zapyou", "grumpf", "ta", ""])
    )
    densities = np.expm1(design.dense[:, 1:] * np.log(1_001)) / 1_000
    assert np.allclose(densities, [[0.5, 0.25, 0.75], [1, 0, 1], [0, 0, 0], [0, 0, 0]])


def test_drops_only_selected_categories_regardless_of_document_length(spark, chain):
    docs = create_documents_df(
        spark, ["a " * 200_000 + "grumpf", "zapyou", "ta on", None, ""]
    )
    assert sorted(index_by_doc_id(drop_toxic_docs(docs, chain, ["insult"]))) == [
        1,
        2,
        3,
        4,
    ]
    assert sorted(index_by_doc_id(drop_toxic_docs(docs, chain, ["toxic"]))) == [2, 3, 4]


def test_detects_unseen_form_of_toxic_word_by_stem(spark, chain):
    assert sorted(
        index_by_doc_id(
            drop_toxic_docs(
                create_documents_df(spark, ["ta blorfishly", "ta"]), chain, ["toxic"]
            )
        )
    ) == [1]


def test_detects_toxic_words_next_to_non_ascii_separators(chain):
    templates = [
        'ta "{}" on',
        "ta “{}” on",
        "ta—{}—on",
        "ta ❤️{}😀 on",
        "ta\u00a0{}\u00a0on",
    ]
    for word, is_toxic in (("grumpf", True), ("snörk", True), ("te", False)):
        scores = chain.probabilities(
            pa.array([template.format(word) for template in templates])
        )["probabilities"]
        assert scores.to_pylist() == [scores[0].as_py()] * len(templates)
        assert (scores[0][-1].as_py() > 0.5) == is_toxic


def test_lexicon_keeps_all_predictive_terms(spark):
    toxic_text = " ".join(map("".join, product("bcfgjklmpquvwxyzæø", repeat=3)))
    texts = [
        f"{toxic_text} {'a' * (n + 1)}" if n < 6 else "a" * (n + 1) for n in range(60)
    ]
    labels = table(spark, [(n, 0, 0, int(n < 6)) for n in range(60)], LABELS_SCHEMA)
    lexicon = fit_classifier_chain(
        create_documents_df(spark, texts), labels, ["toxic"]
    ).lexicon
    assert len(lexicon.terms) >= 18**3
    assert lexicon.design(pa.array([toxic_text])).dense[0, 1] == pytest.approx(1)


def test_toxicity_scores_match_numpy_reference(spark, small_dir):
    fitted_chain = queries.fit_toxicity_chain(
        *(read_corpus_table(spark, small_dir, n) for n in ("documents", "labels"))
    )
    rows = read_dataset_rows(small_dir)
    design = toxicity._design(
        pa.array([row["text"] for row in rows]), fitted_chain.lexicon, with_style=True
    )
    flags = np.zeros((len(rows), design.n_flags))
    flags[design.rows, design.flags] = 1
    spam = sigmoid(np.column_stack([flags, design.dense]) @ fitted_chain.weights[0])
    toxic = sigmoid(
        np.column_stack([flags, design.dense, spam]) @ fitted_chain.weights[1]
    )
    expected = [
        (row["doc_id"], t > 0.5, t, s)
        for row, t, s in zip(rows, toxic.tolist(), spam.tolist())
    ]
    assert_rows(queries.toxicity_scores(spark, small_dir), expected)


def test_fit_with_max_rows_is_independent_of_partitioning(spark, examples):
    docs = create_documents_df(spark, examples[0])
    labels = table(spark, examples[1], LABELS_SCHEMA)
    single_partition_fit, multi_partition_fit = (
        fit_classifier_chain(
            docs.repartition(n),
            labels.repartition(n),
            ["toxic"],
            ChainSettings(max_rows=300),
        )
        for n in (1, 5)
    )
    assert np.array_equal(
        single_partition_fit.weights[0], multi_partition_fit.weights[0]
    )


def test_chain_fitted_without_labels_flags_nothing(spark):
    empty_chain = fit_classifier_chain(
        create_documents_df(spark, ["a"]), table(spark, [], LABELS_SCHEMA), CATEGORIES
    )
    assert (
        max(empty_chain.probabilities(pa.array(["grumpf"]))["probabilities"][0].as_py())
        <= 0.5
    )


def test_toxicity_precision_and_recall_on_held_out_corpus_documents(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scores = score_toxicity(
        docs, queries.fit_toxicity_chain(docs, labels.filter(~is_held_out))
    )
    test_rows = (
        scores.join(labels.filter(is_held_out), "doc_id").join(docs, "doc_id").collect()
    )
    flagged_labels = [
        row.toxic for row in test_rows if row.probabilities["toxic"] > 0.5
    ]
    insult_rows = [
        row
        for row in test_rows
        if re.search(r"\b(idiot|moron|loser|stupid)\b", row.text)
    ]
    assert np.mean(flagged_labels) > 0.97
    assert sum(flagged_labels) > 0.88 * sum(row.toxic for row in test_rows)
    assert np.mean([row.probabilities["toxic"] > 0.5 for row in insult_rows]) > 0.97


def test_detects_held_out_spam_from_style_features(spark, medium_dir):
    docs, labels = (
        read_corpus_table(spark, medium_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 3 == 0
    scores = score_toxicity(
        docs, queries.fit_toxicity_chain(docs, labels.filter(~is_held_out))
    )
    test_rows = scores.join(labels.filter(is_held_out), "doc_id").collect()
    flagged_labels = [
        row.quality == 0 for row in test_rows if row.probabilities["spam"] > 0.5
    ]
    assert sum(flagged_labels) > 0.6 * sum(row.quality == 0 for row in test_rows)
    assert np.mean(flagged_labels) > 0.9
