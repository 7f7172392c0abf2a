"""Score toxicity categories with a chain of linear classifiers (Read et al. 2011).

Each category's model uses the presence and density of discriminative terms, plus the probabilities
of the preceding categories. During training those probabilities are out-of-fold predictions, so
later models do not rely on them more than is justified on unseen text. Optional style features
help with categories such as spam, which depend on writing style rather than vocabulary.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import (
    BATCH_BYTES,
    Columns,
    with_kernel_result,
    select_id_and_text,
    sample_labels,
    map_batches,
    map_documents,
    materialise,
)
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.logistic import Design, fit_logistic, sigmoid
from lapsewatch.llm.kernels.words import LETTERS, Words, iter_text_chunks
from lapsewatch.llm.quality import text_counts

# Word prefixes of these lengths are also terms, so rare forms share features with related words.
_PREFIX_BYTE_LENGTHS = range(4, 9)

# A term is discriminative for a category if both its odds ratio and its log-likelihood ratio (LLR)
# statistic reach these thresholds.
_MIN_ODDS_RATIO = 10
_MIN_LLR_STATISTIC = 16

# Densities are scaled to [0, 1], logarithmically above roughly one match per this many words.
_DENSITY_WORDS = 1_000

# Style features, as (numerator, denominator) pairs of text counts.
_STYLE_RATIOS = [
    ("n_symbols", "word_chars"),
    ("n_upper", "word_chars"),
    ("n_digits", "word_chars"),
    ("n_exclamations", "word_chars"),
    ("n_stops", "word_chars"),
    ("n_repeat_words", "n_words"),
    ("n_dup_lines", "n_lines"),
]


@dataclass(frozen=True)
class ChainSettings:
    """Training settings. At most `max_rows` labelled rows are used; the lexicon size is not capped."""

    max_rows: int = 60_000
    folds: int = 5
    penalty: float = 0.05


def _plain(texts: pa.Array) -> pa.Array:
    """Replace each non-ASCII symbol, such as a curly quote, dash or emoji, with a space."""
    return pc.replace_substring_regex(
        texts, r"[^\x00-\x7F\p{L}\p{M}]|[\x{FE00}-\x{FE0F}]", " "
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.of(pc.utf8_lower(texts), LETTERS)


def _tokenize_in_chunks(texts: pa.Array) -> Iterator[Words]:
    chunks = iter_text_chunks(texts, rb"[^A-Za-z\x80-\xff]")
    return (_tokenize(chunk.cast(pa.string())) for chunk in chunks)


def _hash_terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and 64-bit hash of every word and each of its prefixes."""
    terms = [
        (np.arange(len(words.starts)), words.hashes()),
        *words.stems(_PREFIX_BYTE_LENGTHS),
    ]
    word_indices, hashes = map(np.concatenate, zip(*terms, strict=True))
    return word_indices, hashes.view(np.int64)


def _distinct_pairs(
    row_indices: np.ndarray, col_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    packed = np.sort(row_indices << 32 | col_indices)
    packed = packed[arrays.find_run_starts(packed)]
    return packed >> 32, packed & 0xFFFFFFFF


def _extract_doc_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the distinct (document, term) pairs as two index arrays, plus the term hashes."""
    texts = _plain(texts)
    if len(texts) == 1:
        chunk_hashes = [
            pc.unique(_hash_terms(words)[1]) for words in _tokenize_in_chunks(texts)
        ]
        unique_hashes = pc.unique(pa.chunked_array(chunk_hashes)).sort()
        return (
            np.zeros(len(unique_hashes), np.int64),
            np.arange(len(unique_hashes)),
            unique_hashes,
        )
    words = _tokenize(texts)
    word_indices, hashes = _hash_terms(words)
    doc_indices = arrays.segment_ids(words.bounds)[word_indices]
    encoded = pa.array(hashes).dictionary_encode()
    return *_distinct_pairs(doc_indices, encoded.indices.to_numpy()), encoded.dictionary


def _as_lists(matrix: np.ndarray) -> pa.ListArray:
    return arrays.to_list_array(
        matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1]
    )


@dataclass(frozen=True)
class Lexicon:
    """Discriminative `terms` and `points_to`, a boolean term-by-category association matrix."""

    terms: np.ndarray
    points_to: np.ndarray

    def design(self, texts: pa.Array) -> Design:
        """Build a design matrix of term indicators, an intercept and per-category term densities.

        All of a category's terms count towards its density, so a short text can be classified from
        a single word that was too rare in the training data to get a large weight of its own.
        """
        terms = pa.array(self.terms)
        n_words = np.zeros(len(texts), np.int64)
        hits = np.zeros((self.points_to.shape[1], len(texts)), np.int64)
        doc_term_pairs = np.empty(0, np.int64), np.empty(0, np.int64)
        for words in _tokenize_in_chunks(texts):
            word_indices, hashes = _hash_terms(words)
            term_indices = pc.index_in(hashes, value_set=terms).fill_null(-1).to_numpy()
            word_indices = word_indices[term_indices >= 0]
            term_indices = term_indices[term_indices >= 0]
            doc_indices = arrays.segment_ids(words.bounds)
            for category_hits, in_category in zip(hits, self.points_to.T, strict=True):
                category_hits += np.bincount(
                    doc_indices[np.unique(word_indices[in_category[term_indices]])],
                    minlength=len(texts),
                )
            n_words += words.counts
            doc_term_pairs = _distinct_pairs(
                np.append(doc_term_pairs[0], doc_indices[word_indices]),
                np.append(doc_term_pairs[1], term_indices),
            )
        hit_rates = hits / np.maximum(n_words, 1)
        densities = np.log1p(_DENSITY_WORDS * hit_rates) / np.log1p(_DENSITY_WORDS)
        return Design(
            *doc_term_pairs,
            len(self.terms),
            np.column_stack([np.ones(len(texts)), *densities]),
        )


def _design(texts: pa.Array, lexicon: Lexicon, with_style: bool) -> Design:
    """Build the design matrix. Optional style ratios are square-rooted to amplify small values."""
    texts = _plain(texts)
    design = lexicon.design(texts)
    if with_style:
        counts = text_counts(texts)
        for numerator, denominator in _STYLE_RATIOS:
            design = design.with_column(
                np.sqrt(counts[numerator] / np.maximum(counts[denominator], 1))
            )
    return design


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category weights over the text features and the preceding categories' probabilities."""

    categories: tuple[str, ...]
    lexicon: Lexicon
    weights: tuple[np.ndarray, ...]
    with_style: bool = False

    def probabilities(self, texts: pa.Array) -> Columns:
        """Return a `probabilities` column with one value per category; texts without words score 0."""
        design = _design(texts, self.lexicon, self.with_style)
        for weights in self.weights:
            design = design.with_column(sigmoid(design.times(weights)))
        has_words = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        probabilities = design.dense[:, -len(self.categories) :] * has_words[:, None]
        return {"probabilities": _as_lists(probabilities)}


def _to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to matrix rows, with nulls as NaN."""
    return (
        arrays.to_contiguous_array(lists)
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(-1, width)
    )


def _llr_statistic(
    pos_count: Column, neg_count: Column, n_pos: float, n_neg: float
) -> Column:
    """Return a term's LLR statistic for a category, or 0 if it is below the odds ratio threshold."""
    if not (n_pos and n_neg):
        return F.lit(0.0)
    pos_rate = n_pos / (n_pos + n_neg)

    def llr_component(count: Column, expected_rate: float) -> Column:
        return F.coalesce(
            count * F.log(count / ((pos_count + neg_count) * expected_rate)), F.lit(0.0)
        )

    is_associated = (pos_count > 0) & (
        pos_count * n_neg >= _MIN_ODDS_RATIO * neg_count * n_pos
    )
    return F.when(
        is_associated,
        2
        * (llr_component(pos_count, pos_rate) + llr_component(neg_count, 1 - pos_rate)),
    ).otherwise(0.0)


def _build_lexicon(
    examples: DataFrame, class_sizes: Sequence[tuple[int, int]]
) -> Lexicon:
    """Select all terms associated with any category, using exact document frequencies."""
    count_cols = [
        f"n_{index}_{label}" for index in range(len(class_sizes)) for label in (1, 0)
    ]

    def count_terms(batch: pa.RecordBatch) -> Columns:
        doc_indices, term_indices, terms = _extract_doc_terms(batch["text"])
        labels = _to_matrix(batch["labels"], len(class_sizes))
        class_masks = (
            (column == label)[doc_indices] for column in labels.T for label in (1, 0)
        )
        counts = (
            np.bincount(term_indices[mask], minlength=len(terms))
            for mask in class_masks
        )
        return {"term": terms, **dict(zip(count_cols, counts, strict=True))}

    ddl = ", ".join(f"{name} long" for name in ["term", *count_cols])
    term_counts = map_batches(examples, count_terms, ddl, 4 * BATCH_BYTES).groupBy(
        "term"
    )
    term_counts = term_counts.agg(*(F.sum(name).alias(name) for name in count_cols))
    llr_by_category = (
        _llr_statistic(F.col(f"n_{index}_1"), F.col(f"n_{index}_0"), *sizes)
        for index, sizes in enumerate(class_sizes)
    )
    scored_terms = term_counts.select(
        "term", F.array(*llr_by_category).alias("evidence")
    )
    selected_terms = (
        scored_terms.filter(F.array_max("evidence") >= _MIN_LLR_STATISTIC)
        .toArrow()
        .sort_by("term")
    )
    category_mask = (
        _to_matrix(selected_terms["evidence"], len(class_sizes)) >= _MIN_LLR_STATISTIC
    )
    return Lexicon(selected_terms["term"].to_numpy(), category_mask)


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    settings: ChainSettings = ChainSettings(),
    with_style: bool = False,
) -> ClassifierChain:
    """Fit one model per binary column of `labels` listed in `categories`, in that order.

    The sample is extracted in a single corpus scan. Spark counts its terms and reduces each text to
    its discriminative terms, so only these sparse features are collected. `with_style` adds each
    text's ratios of symbols, capitals, digits, punctuation, repeated words and repeated lines.

    Texts are deduplicated, as otherwise every word of a repeated text would look discriminative. A
    null label excludes its row from that category's fit, and labels without a matching document are
    ignored. A category without examples never scores above 0.5.
    """
    label_array = F.array(*(F.col(name).cast("double") for name in categories)).alias(
        "labels"
    )
    valid_labels = labels.dropna(how="all", subset=list(categories)).select(
        "doc_id", label_array
    )
    sample = select_id_and_text(docs).join(
        F.broadcast(sample_labels(valid_labels, settings.max_rows)), "doc_id"
    )
    dedup_window = Window.partitionBy(F.xxhash64("text"), "labels").orderBy("doc_id")
    deduplicated = sample.withColumn("nth", F.row_number().over(dedup_window)).filter(
        F.col("nth") == 1
    )
    examples = materialise(deduplicated.drop("nth"), "labelled-sample")
    class_size_exprs = (
        F.struct(*(F.count_if(F.col("labels")[index] == label) for label in (1, 0)))
        for index in range(len(categories))
    )
    lexicon = _build_lexicon(examples, examples.agg(*class_size_exprs).first())

    def extract_features(batch: pa.RecordBatch) -> Columns:
        design = _design(batch["text"], lexicon, with_style)
        offsets = np.searchsorted(design.rows, np.arange(len(batch) + 1))
        return {
            "doc_id": batch["doc_id"],
            "labels": batch["labels"],
            "flags": arrays.to_list_array(design.flags.astype(np.int32), offsets),
            "dense": _as_lists(design.dense),
        }

    ddl = "doc_id long, labels array<double>, flags array<int>, dense array<double>"
    features = map_batches(examples, extract_features, ddl).toArrow().sort_by("doc_id")
    term_indices = arrays.to_contiguous_array(features["flags"])
    doc_term_pairs = (
        pc.list_parent_indices(term_indices).to_numpy(),
        term_indices.flatten().to_numpy(),
    )
    n_dense = 1 + len(categories) + with_style * len(_STYLE_RATIOS)
    design = Design(
        *doc_term_pairs, len(lexicon.terms), _to_matrix(features["dense"], n_dense)
    )
    fold_ids = arrays.mix64(features["doc_id"].to_numpy().view(np.uint64)) % np.uint64(
        settings.folds
    )

    weights = []
    for target in _to_matrix(features["labels"], len(categories)).T:
        weights.append(
            fit_logistic(design, target, ~np.isnan(target), settings.penalty)
        )
        if len(weights) < len(categories):
            design = design.with_column(
                predict_out_of_fold(design, target, fold_ids, settings.penalty)
            )
    return ClassifierChain(tuple(categories), lexicon, tuple(weights), with_style)


def predict_out_of_fold(
    design: Design, target: np.ndarray, fold_ids: np.ndarray, penalty: float
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the labelled rows of the other folds."""
    probabilities = np.zeros(len(target))
    for fold in np.unique(fold_ids):
        weights = fit_logistic(
            design, target, ~np.isnan(target) & (fold_ids != fold), penalty
        )
        probabilities[fold_ids == fold] = sigmoid(design.times(weights))[
            fold_ids == fold
        ]
    return probabilities


def score_toxicity(docs: DataFrame, chain: ClassifierChain) -> DataFrame:
    """Score each document's full text, returning `probabilities` as a map keyed by category.

    Texts that are null, empty or contain no letters score 0. Every row is scored, including
    duplicates and rows with a null ID.

    Long texts are processed in chunks, with a few copies of the text held in memory. An empty input
    returns no rows. Other columns are ignored, regardless of their names.
    """
    scores = map_documents(docs, chain.probabilities, "probabilities array<double>")
    category_names = F.array(*map(F.lit, chain.categories))
    return scores.withColumn(
        "probabilities", F.map_from_arrays(category_names, "probabilities")
    )


def drop_toxic_docs(
    docs: DataFrame,
    chain: ClassifierChain,
    categories: Sequence[str],
    threshold: float = 0.5,
) -> DataFrame:
    """Drop rows that score above `threshold` in any of `categories`, preserving all columns.

    Rows exactly at the threshold are kept, as are null and empty texts.

    Long texts are processed in chunks, with a few copies of the text held in memory. An empty input
    returns no rows. Input columns may have any names.
    """
    scored = with_kernel_result(
        docs, chain.probabilities, "probabilities array<double>"
    )
    for category in categories:
        scored = scored.filter(
            F.col("found.probabilities")[chain.categories.index(category)] <= threshold
        )
    return scored.select("row.*")
