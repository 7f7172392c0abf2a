"""Synthetic documents and pure-Python reference implementations of the operators' shared text rules."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapsewatch.sources.tables import create_small_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "One",
    "two words",
    "naïve café   ΣΊΣΥΦΟΣ 中文 😀\u0085 end \x1f \x00 é ́x",
    "line\n\nline\n  \n  \nline \r\nline",
    "<|endoftext|> it's  <|startoftext|>I'll   go \n",
    "x" * 70_000,
    "la " * 30_000,
    "tic tac toe " * 40,
]


def table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    return create_small_df(spark, rows, StructType.fromDDL(ddl))


def create_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential `doc_id` values starting at 0."""
    return table(spark, enumerate(texts), "doc_id long, text string")


def read_dataset_rows(input_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()


def index_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def word_ngrams(words: Sequence[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def generate_words(
    rng: random.Random, n_words: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate synthetic alphabetic words with a Zipf-like frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(n_words))
    return [
        str(word_id).translate(str.maketrans("0123456789", "etaonrishd"))
        for word_id in word_ids
    ]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of `words` with random substitutions, deletions and insertions."""
    words = list(words)
    for _ in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = generate_words(
            rng, rng.randint(0, 1)
        )
    return words
