"""Tests for the exact reports against their reference SQL, and for the report CLI."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lapsewatch.llm import queries, queries_sql
from lapsewatch.llm.__main__ import main
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    apply_random_edits,
    read_dataset_rows,
    generate_words,
)

SQL_BY_QUERY = {
    queries.jaccard_groups: queries_sql.JACCARD_GROUPS,
    queries.benchmark_leaks: queries_sql.BENCHMARK_LEAKS,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGES,
}


@pytest.fixture(scope="module")
def corpus_dir(small_dir, tmp_path_factory) -> str:
    """Extend the small corpus with edge-case texts, a chain of near-duplicates and short benchmark items."""
    rng = random.Random(16)
    output_dir = tmp_path_factory.mktemp("corpus")
    texts = [row["text"] for row in read_dataset_rows(small_dir)] + EDGE_CASE_TEXTS
    words = generate_words(rng, 90)
    for _ in range(20):
        texts.append(" ".join(words := apply_random_edits(rng, words, 1)))
    benchmark_texts = [
        row["text"] for row in read_dataset_rows(small_dir, "benchmark")
    ] + ["TWO, words", "one", None]
    for table_name, id_column, values in (
        ("documents", "doc_id", texts),
        ("benchmark", "item_id", benchmark_texts),
    ):
        pq.write_table(
            pa.table({id_column: range(len(values)), "text": values}),
            output_dir / f"{table_name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("report", SQL_BY_QUERY, ids=lambda report: report.__name__)
def test_report_matches_reference_sql(spark, corpus_dir, report):
    connection = duckdb.connect()
    for table_name in ("documents", "benchmark"):
        connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
            table_name
        )
    expected = connection.sql(SQL_BY_QUERY[report])
    result_df = report(spark, corpus_dir)
    assert result_df.columns == expected.columns
    assert sorted(result_df.collect()) == sorted(expected.fetchall())


def test_cli_writes_token_files_and_saves_report(spark, tiny_dir, tmp_path):
    tokens_dir = tmp_path / "tokens"
    report_dir = tmp_path / "report"
    main(
        [
            "token_files",
            "--input",
            tiny_dir,
            "--output",
            str(tokens_dir),
            "--save",
            str(report_dir),
        ]
    )
    assert list(tokens_dir.glob("*.pfor"))
    assert pq.read_table(report_dir).num_rows == len(read_dataset_rows(tiny_dir))
