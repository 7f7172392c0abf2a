"""Test every operator and stage on nulls, duplicate rows, conflicting column names and empty tables."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lapsewatch.llm import queries
from lapsewatch.llm.corpus import read_corpus_table
from lapsewatch.llm.kernels.tokens import resolve_tokenizer_path
from tests.llm.test_token_files import BYTE_BPE, encode_whole_texts
from tests.llm.texts import EDGE_CASE_TEXTS, generate_words, table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
ITEMS_SCHEMA = "item_id long, text string"

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = """
    row found document n nth block bucket group size shard slot piece start length offset
    sequence_id n_words component_id digest labels toxic quality item_id score a.b
""".split()

# Expected row counts per report: (rows with the duplicated doc_id 3, rows with a null doc_id).
REPORTS = {
    queries.quality_rules: (3, 2),
    queries.jaccard_groups: (3, 0),
    queries.language_id: (3, 2),
    queries.benchmark_leaks: (3, 0),
    queries.toxicity_scores: (3, 2),
    queries.repeated_passages: (3, 0),
    queries.secret_spans: (3, 2),
    queries.balanced_shards: (3, 2),
    queries.token_files: (3, 0),
    queries.packed_sequences: (3, 2),
    queries.importance_sample: (3, 2),
    queries.personal_data_spans: (3, 2),
    queries.dataset_manifest: (3, 2),
}


def write_corpus(spark, corpus_dir, rows, labels=(), items=(), extra_columns=()) -> str:
    docs = table(spark, rows, DOCUMENTS_SCHEMA).select(
        "*", *(F.lit(name).alias(name) for name in extra_columns)
    )
    docs.write.parquet(str(corpus_dir / "documents.parquet"))
    table(spark, labels, LABELS_SCHEMA).write.parquet(
        str(corpus_dir / "labels.parquet")
    )
    table(spark, items, ITEMS_SCHEMA).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    rows = [
        (n, text, "en" if n % 2 else None, None, None)
        for n, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [rows[3], rows[3], (None, "no id here", "en", "web", 10), (None,) * 5]
    rows += [
        (-(2**63), "lowest", "en", "web", 6),
        (2**63 - 1, "highest", "en", "web", 7),
    ]
    labels = [
        (0, 1, 0),
        (3, 1, 0),
        (3, 1, 0),
        (4, None, None),
        (None, 0, 1),
        (777, 0, 1),
    ]
    items = [(1, None), (None, "not in any text"), (2, ""), (2, "")]
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd-corpus"),
        rows,
        labels,
        items,
        CONFLICTING_COLUMNS,
    )


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_report_handles_edge_case_rows_and_empty_corpus(
    spark, odd_corpus, empty_corpus, report
):
    result_df = report(spark, odd_corpus).drop("grown_shard", "rejected_by", "rank")
    rows = [row for row in result_df.collect() if not row.asDict().get("piece")]
    expected = Counter([*range(len(EDGE_CASE_TEXTS)), -(2**63), 2**63 - 1])
    expected[3], expected[None] = REPORTS[report]
    assert Counter(row.doc_id for row in rows) == expected
    assert all(value is not None for row in rows for value in row[1:])
    assert report(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_clean_edge_case_rows(spark, odd_corpus, name, stage):
    docs = read_corpus_table(spark, odd_corpus, "documents")
    result_df, expected = stage(spark, docs, odd_corpus), Counter(docs.collect())
    if name == "near_duplicates":
        # Document 4 is a case-insensitive duplicate of document 3.
        expected = Counter(row for row in expected if row.doc_id not in (None, 4))
    assert result_df.dtypes == docs.dtypes
    assert Counter(result_df.collect()) == expected


def test_packing_stage_packs_all_edge_case_rows_despite_conflicting_columns(
    spark, odd_corpus
):
    docs = read_corpus_table(spark, odd_corpus, "documents")
    pieces = corpus_pipeline.packed_for_training(spark, docs, odd_corpus).collect()
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        row.doc_id for row in docs.collect()
    )
    assert len({(row.sequence_id, row.offset) for row in pieces}) == len(pieces)
    assert all(row.offset + row.length <= queries.SEQUENCE_TOKENS for row in pieces)


def test_pipeline_returns_no_rows_for_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []


def test_packed_tokens_reflect_every_pipeline_stage(spark, tmp_path):
    rng = random.Random(15)
    texts = {doc_id: " ".join(generate_words(rng, 150)) for doc_id in range(120)}
    passage = " ".join(f"quiz{i}" for i in range(12))
    expected = dict(texts)
    # The toxic term and the password are synthetic test data.
    for doc_id in range(0, 120, 4):
        texts[doc_id] += " grumpf"
        del expected[doc_id]
    texts[101], texts[102] = texts[1], texts[2] + " indeed"
    del expected[101], expected[102]
    # Document 4 is dropped as toxic, so its near-duplicate 103 is kept.
    texts[103] = expected[103] = texts[4].removesuffix(" grumpf")
    texts[105], expected[105] = f"{texts[105]} [{passage}]", f"{texts[105]} []"
    texts[106], expected[106] = (
        f"{texts[106]} passwd=n0t-real!",
        f"{texts[106]} passwd=[REDACTED]",
    )

    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()]
    labels = [(doc_id, 1, int(doc_id % 4 == 0)) for doc_id in range(80)]
    packed_df = corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, labels, [(1, passage)])
    )
    encoded = encode_whole_texts(resolve_tokenizer_path(BYTE_BPE), expected.values(), 2)
    expected_bytes = dict(
        zip(expected, (np.array(ids, "<u4").tobytes() for ids in encoded), strict=True)
    )
    assert sorted(packed_df.select("doc_id", "token_ids", "ids_crc32").collect()) == [
        (doc_id, token_bytes, zlib.crc32(token_bytes))
        for doc_id, token_bytes in expected_bytes.items()
    ]
