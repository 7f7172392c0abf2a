"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the corpus directory containing
`labels` and `benchmark`. All stages but the last preserve their input columns. Null and empty texts
pass every filter and are packed as a single end-of-text token. The second stage drops rows without
an id and deduplicates repeated rows. Empty input produces empty output. Extra columns pass through
the four filters regardless of their names, and packing ignores them. Long texts are processed in
chunks, using a few times their size in memory. The second stage also holds a text's full shingle
set in memory, at tens of bytes per shingle.
"""

from pyspark.sql import DataFrame, SparkSession

from lapsewatch.llm.corpus import read_corpus_table, materialise
from lapsewatch.llm.decontamination import remove_contamination
from lapsewatch.llm.jaccard import SimilarityConfig, drop_near_duplicates
from lapsewatch.llm.packing import pack_pieces
from lapsewatch.llm.queries import (
    SEQUENCE_TOKENS,
    fit_toxicity_chain,
    build_training_pieces,
)
from lapsewatch.llm.secrets import redact_secrets
from lapsewatch.llm.toxicity import drop_toxic_docs


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a classifier chain on the labelled corpus and drop documents predicted to be toxic."""
    training_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic_docs(docs, fit_toxicity_chain(training_docs, labels), ["toxic"])


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by 80% Jaccard similarity of 5-word shingles."""
    return drop_near_duplicates(docs, SimilarityConfig(width=5, percent=80))


def without_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that match benchmark items, and drop documents that are mostly contaminated.

    Items shorter than five words are ignored because they are common phrases.
    """
    return remove_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark"), min_item_words=5
    )


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every credential with a placeholder."""
    return redact_secrets(docs)


def packed_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a training sequence."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_passages),
    ("secrets", without_secrets),
    ("packing", packed_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materialising each result for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
