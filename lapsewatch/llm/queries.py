"""Queries that run each operator with production settings on the `documents` table of a corpus directory.

Reports contain checksums instead of texts and tokens, so that runs are cheap to compare.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import read_corpus_table
from lapsewatch.llm.decontamination import find_contamination
from lapsewatch.llm.jaccard import SimilarityConfig, find_similarity_groups
from lapsewatch.llm.kernels.tokens import resolve_tokenizer_path
from lapsewatch.llm.language import fit_profiles, identify_languages
from lapsewatch.llm.manifest import build_manifest
from lapsewatch.llm.packing import tokenize_into_pieces, pack_pieces
from lapsewatch.llm.personal_data import IDENTIFIER_RULES, sanitise
from lapsewatch.llm.quality import classify_quality
from lapsewatch.llm.resampling import resample
from lapsewatch.llm.secrets import BASE_RULES, find_secrets
from lapsewatch.llm.sharding import assign_shards
from lapsewatch.llm.substrings import remove_repeated_passages
from lapsewatch.llm.token_files import read_token_files, write_token_files
from lapsewatch.llm.toxicity import (
    ClassifierChain,
    fit_classifier_chain,
    score_toxicity,
)
from lapsewatch.sources.workspace import resolve_output_folder

SEQUENCE_TOKENS = 1_024


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents")


def quality_rules(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag the documents that pass the base filter and the rules learned from the quality labels."""
    classified = classify_quality(
        _read_documents(spark, input_dir), read_corpus_table(spark, input_dir, "labels")
    )
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return classified.select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def jaccard_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 85% on four-word shingles."""
    return find_similarity_groups(
        _read_documents(spark, input_dir), SimilarityConfig(width=4, percent=85)
    )


def language_id(spark: SparkSession, input_dir: str) -> DataFrame:
    """Predict each document's language, using profiles fitted with a quarter of the documents held out."""
    docs = _read_documents(spark, input_dir)
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    predictions = identify_languages(docs, fit_profiles(docs.filter(~is_held_out)))
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark item's 10-gram, or by the whole item if it is shorter."""
    benchmark = read_corpus_table(spark, input_dir, "benchmark")
    return find_contamination(_read_documents(spark, input_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
    )


def repeated_passages(spark: SparkSession, input_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and report on the remaining text."""
    deduplicated = remove_repeated_passages(_read_documents(spark, input_dir), width=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def fit_toxicity_chain(docs: DataFrame, labels: DataFrame) -> ClassifierChain:
    """Fit a classifier chain on the two corpus labels: spam (a quality of 0), then toxic."""
    targets = labels.select("doc_id", (1 - F.col("quality")).alias("spam"), "toxic")
    return fit_classifier_chain(docs, targets, ["spam", "toxic"], with_style=True)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Score each document with the classifier chain and flag those with a toxicity probability above 0.5."""
    docs = _read_documents(spark, input_dir)
    scores = score_toxicity(
        docs, fit_toxicity_chain(docs, read_corpus_table(spark, input_dir, "labels"))
    )
    toxic_score, spam_score = (
        F.col("probabilities")[name] for name in ("toxic", "spam")
    )
    return scores.select(
        "doc_id",
        (toxic_score > 0.5).alias("toxic"),
        toxic_score.alias("toxic_score"),
        spam_score.alias("spam_score"),
    )


def _build_span_report(doc_findings: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Format each document's `findings` as a string, with counts and a checksum for those in `base_kinds`."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])
        )
        return F.array_join(spans, ",")

    return doc_findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def secret_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the credential spans in each document, with counts for the three base kinds."""
    doc_findings = find_secrets(_read_documents(spark, input_dir))
    return _build_span_report(doc_findings, [rule.kind for rule in BASE_RULES])


def personal_data_spans(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report the spans of personal identifiers, and of terms that could re-identify them, in each document."""
    doc_findings = sanitise(_read_documents(spark, input_dir))
    return _build_span_report(doc_findings, [rule.kind for rule in IDENTIFIER_RULES])


def importance_sample(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sample 25% of the documents with at least 20 words, weighted by similarity to the benchmark."""
    target = read_corpus_table(spark, input_dir, "benchmark")
    sampled = resample(
        _read_documents(spark, input_dir), target, percent=25, min_words=20, seed=7
    )
    return sampled.select("doc_id", "n_features", "weight", "score", "rank")


def dataset_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute one root hash over all documents and an inclusion proof for each."""
    return build_manifest(_read_documents(spark, input_dir))


def balanced_shards(spark: SparkSession, input_dir: str) -> DataFrame:
    """Partition the documents into 40 shards of near-equal byte size, co-locating identical texts."""
    return assign_shards(_read_documents(spark, input_dir), 40).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        # Byte-balanced shards are fully reassigned when the shard count changes, so `grown_shard` is null.
        F.lit(None).cast("int").alias("grown_shard"),
    )


def token_files(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as binary token files, then read them back and report on each document."""
    output_path = resolve_output_folder(spark, output_dir, "token-files")
    tokenizer_path = resolve_tokenizer_path("word_bpe_49k.json")
    write_token_files(
        _read_documents(spark, input_dir), output_path, tokenizer_path, end_id=1
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def build_training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents into pieces that fit a training sequence, each with a checksum of its token ids."""
    pieces = tokenize_into_pieces(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), 2, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def packed_sequences(spark: SparkSession, input_dir: str) -> DataFrame:
    """Pack all document pieces into as few 1,024-token sequences as the search can find."""
    pieces = build_training_pieces(_read_documents(spark, input_dir))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)
