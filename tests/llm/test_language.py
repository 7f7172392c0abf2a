"""Test rank-order n-gram profiles against a pure-Python reference and on held-out documents."""

import zlib
from collections import Counter, defaultdict

import pytest
import regex

from lapsewatch.llm import queries
from lapsewatch.llm.language import fit_profiles, identify_languages
from tests.llm.texts import (
    index_by_doc_id,
    create_documents_df,
    read_dataset_rows,
    table,
)

LABELLED_SCHEMA = "lang string, text string"


def build_ngram_profile(texts, size):
    counts = Counter()
    for word in regex.findall(r"[\p{L}\p{M}]+", " ".join(filter(None, texts)).lower()):
        padded = f" {word} ".encode()
        for start in range(len(padded) - 1):
            counts.update({padded[start : start + length] for length in (1, 2, 3, 4)})
    return sorted(counts, key=lambda ngram: (-counts[ngram], ngram))[:size]


def test_distances_match_out_of_place_measure(spark, in_small_parts):
    examples = [
        ("en", "The weather is rather nice, and the other thing is that they know."),
        ("en", "There is nothing in the house."),
        ("de", "Über schöne Dächer fliegen die Vögel, und sie singen nicht."),
        ("ru", "Съешь же ещё этих мягких булок — да выпей чаю."),
        ("xx", "12 — 34"),
        (None, "zzz zzz"),
        ("en", None),
    ]
    texts = ["the other house", "SCHÖNE Vögel!", "ещё чаю", "a", "zzz", "nice 😀nicht"]
    texts_by_language = defaultdict(list)
    for lang, text in examples[:4]:
        texts_by_language[lang].append(text)
    reference_profiles = {
        lang: build_ngram_profile(samples, 120)
        for lang, samples in sorted(texts_by_language.items())
    }

    profiles = fit_profiles(table(spark, examples, LABELLED_SCHEMA), size=120)
    predictions = index_by_doc_id(
        identify_languages(
            create_documents_df(spark, texts), profiles, document_size=30
        )
    )
    for doc_id, text in enumerate(texts):
        doc_profile = build_ngram_profile([text], 30)
        distances = {
            lang: sum(
                abs(ngrams.index(g) - rank) if g in ngrams else 120
                for rank, g in enumerate(doc_profile)
            )
            for lang, ngrams in reference_profiles.items()
        }
        assert predictions[doc_id].lang_pred == min(distances, key=distances.get)
        assert predictions[doc_id].score == pytest.approx(
            1 - min(distances.values()) / (120 * len(doc_profile))
        )
    assert [predictions[doc_id].lang_pred for doc_id in range(3)] == ["en", "de", "ru"]


def test_texts_without_letters_or_profiles_are_undetermined_and_ties_break_by_name(
    spark,
):
    identical_profiles = fit_profiles(
        table(spark, [("b", "same text"), ("a", "same text")], LABELLED_SCHEMA)
    )
    docs = create_documents_df(spark, [None, "", "12 — 😀 ́", "text " * 100_000])
    predictions = index_by_doc_id(identify_languages(docs, identical_profiles))
    assert [predictions[doc_id][1:] for doc_id in range(3)] == [("und", 0.0)] * 3
    assert predictions[3].lang_pred == "a"
    empty_profiles = fit_profiles(table(spark, [], LABELLED_SCHEMA))
    assert {
        row.lang_pred for row in identify_languages(docs, empty_profiles).collect()
    } == {"und"}


def test_held_out_accuracy_exceeds_99_percent(spark, small_dir):
    predictions = index_by_doc_id(queries.language_id(spark, small_dir))
    rows = read_dataset_rows(small_dir)
    held_out = [row for row in rows if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2]
    assert {key for key, row in predictions.items() if row.held_out} == {
        row["doc_id"] for row in held_out
    }
    assert sum(
        predictions[row["doc_id"]].lang_pred == row["lang"] for row in held_out
    ) > 0.99 * len(held_out)
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_profiles_are_limited_by_byte_size_not_count(spark):
    labelled_df = table(spark, [(str(i), "ab") for i in range(2_500)], LABELLED_SCHEMA)
    assert len(fit_profiles(labelled_df).languages) == 2_500
    with pytest.raises(ValueError, match="bytes"):
        fit_profiles(labelled_df, max_bytes=10_000)
