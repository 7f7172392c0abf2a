"""Exact Jaccard similarity self-join on word shingles, using prefix filtering.

When each set is sorted by ascending corpus frequency, two similar sets must share a shingle in their
prefixes (Chaudhuri et al. 2006), so only the prefixes are joined. The length, positional and suffix
filters of Xiao et al. (2008) then prune most pairs. A posting's suffix signature has a fixed size and
saturates on long texts, so the remaining candidates are filtered again using sketches that scale with
set size. Only the pairs that pass are compared exactly.

Shingles are compared by 64-bit hashes with a random key per run. Identical sets are joined through
one representative, and groups are found without enumerating all pairs in a group of near-duplicates.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm import blocks
from lapsewatch.llm.components import connected_components, representatives
from lapsewatch.llm.corpus import (
    BATCH_BYTES,
    BATCH_ROWS,
    Columns,
    ddl_to_arrow_schema,
    materialise,
)
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.words import (
    NOT_SPACE,
    SequenceHashes,
    Words,
    generate_hash_key,
    iter_word_chunks,
)
from lapsewatch.operators.joins import can_broadcast, salted_join

# The suffix signature stores the parity of the shingle count in each of 256 hash buckets.
_PARITY_COLUMNS = [f"parity_{word}" for word in range(4)]

_SETS_SCHEMA = "doc_id long, n_shingles long, digest binary, n_unshared long, shingles binary, sketch binary"
_POSTINGS_SCHEMA = (
    "shingle long, doc_id long, size long, position long, previous long, "
    + ", ".join(f"{name} long" for name in _PARITY_COLUMNS)
)

_OVERLAP_BOUND_COLUMNS = ["low", "high", "hub", "spoke", "overlap", "sizes"]

# Posting lists longer than this are salted to spread them across tasks.
_POSTINGS_PER_SALT = 1_024


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their `width`-word shingles is at least `percent`%."""

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return the prefix length of each set that guarantees a shared shingle with any matching set."""
        return np.minimum(sizes + (-self.percent * sizes) // 100 + 1, sizes)

    def reached_by(self, overlap: Column, sizes: Column) -> Column:
        """Check whether `overlap` shared shingles meet the threshold for two sets of total size `sizes`."""
        return 100 * overlap >= self.percent * (sizes - overlap)


def _distinct_shingles(
    words: Words, width: int, key: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the count per text."""
    counts = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    starts = arrays.concat_ranges(words.bounds[:-1], counts)
    offsets = arrays.lengths_to_offsets(counts)
    ends = np.minimum(starts + width, np.repeat(words.bounds[1:], counts))
    hashes = SequenceHashes(words.hashes(key)).of(starts, ends)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    distinct_indices = arrays.find_run_starts(hashes, arrays.segment_ids(offsets))
    return hashes[distinct_indices], np.diff(np.searchsorted(distinct_indices, offsets))


def _batch_shingles(
    texts: pa.Array, width: int, key: int
) -> tuple[np.ndarray, np.ndarray]:
    """Apply `_distinct_shingles` to a batch of texts, processing a single-text batch in chunks."""
    if len(texts) != 1:
        return _distinct_shingles(Words.of(texts, lower=True), width, key)
    chunk_hashes = []
    for words, _ in iter_word_chunks(
        texts, NOT_SPACE, True, width - 1, arrays.STRETCH_BYTES
    ):
        if len(words.starts) >= width:
            chunk_hashes.append(_distinct_shingles(words, width, key)[0])
    if not chunk_hashes:
        # The text is shorter than one shingle, so all its words were carried over to the last chunk.
        return _distinct_shingles(words, width, key)
    hashes = np.concatenate(chunk_hashes)
    hashes.sort()
    hashes = hashes[np.append(True, hashes[1:] != hashes[:-1])]
    return hashes, np.array([len(hashes)])


def _block_shingles(
    texts: pa.Array, width: int, key: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes of each text in a block, and the per-text offsets."""
    row_slices = list(
        arrays.iter_row_slices(arrays.unpack_binary(texts)[1], BATCH_BYTES, BATCH_ROWS)
    ) or [(0, 0)]
    sets = (
        _batch_shingles(texts.slice(*row_slice), width, key) for row_slice in row_slices
    )
    hashes, sizes = map(np.concatenate, zip(*sets, strict=True))
    return hashes, arrays.lengths_to_offsets(sizes)


def _sketch(shingles: np.ndarray) -> bytes:
    """Build a parity sketch of a set, using a power-of-two bucket count with 2-4 buckets per shingle."""
    n_buckets = max(2 << len(shingles).bit_length(), 8)
    counts = np.zeros(n_buckets, np.uint8)
    np.add.at(counts, shingles.view(np.int64) >> 8 & n_buckets - 1, np.uint8(1))
    return np.packbits(counts & 1).tobytes()


def _min_symmetric_difference(one: bytes, other: bytes) -> int:
    """Return a lower bound on the size of the symmetric difference of two sets, from their sketches."""
    size = min(len(one), len(other))
    combined = one + other
    parities = 0
    for start in range(0, len(combined), size):
        parities ^= int.from_bytes(combined[start : start + size])
    return parities.bit_count()


def _build_ordered_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per document, with a digest of its shingle set if it could have a match.

    A set cannot match if none of its prefix shingles occurs in another document, which is true of most
    sets. For the rest, the first document per digest in each block stores its shingles, rarest first.
    Frequencies are counted by truncated hash, so collisions inflate about one in several thousand. This
    is harmless, because prefix filtering is correct under any consistent global ordering.
    """
    corpus = blocks.TextBlocks(docs)
    routes, key = corpus.routes, generate_hash_key()

    def build_frequency_keys(shingles: np.ndarray) -> blocks.DistinctKeys:
        return routes.distinct(shingles, shingles.astype(np.uint32))

    def count_shingles(block_id: int, rows: pa.Table) -> Columns:
        shingles, _ = _block_shingles(rows["text"], similarity.width, key)
        keys = build_frequency_keys(shingles)
        counts = keys.combined(np.ones(len(shingles), np.uint32), np.add)
        return routes.messages(block_id, keys, counts)

    def sort_by_frequency(_: int, rows: pa.Table, replies: pa.Table) -> Columns:
        shingles, offsets = _block_shingles(rows["text"], similarity.width, key)
        frequencies = build_frequency_keys(shingles).spread(
            blocks.unpack_reply_values(replies, np.uint32)
        )
        sizes = np.diff(offsets)
        n_unshared = arrays.segment_sums(frequencies == 1, offsets)
        (digests, ordered, sketches), seen = (
            [None] * len(rows) for _ in range(3)
        ), set()
        for row in np.flatnonzero(n_unshared < similarity.prefix_lengths(sizes)):
            segment = slice(offsets[row], offsets[row + 1])
            digests[row] = xxhash.xxh3_128_digest(shingles[segment])
            if digests[row] not in seen:
                seen.add(digests[row])
                ordered[row] = shingles[segment][
                    np.argsort(frequencies[segment], kind="stable")
                ].tobytes()
                sketches[row] = _sketch(shingles[segment])
        return {
            "doc_id": rows["doc_id"],
            "n_shingles": sizes,
            "digest": digests,
            "n_unshared": n_unshared,
            "shingles": ordered,
            "sketch": sketches,
        }

    totals = routes.answered(
        corpus.each(count_shingles, blocks.MESSAGE_SCHEMA), np.add, np.uint32, np.uint32
    )
    return materialise(
        corpus.each_with(totals, sort_by_frequency, _SETS_SCHEMA), "shingle-sets"
    )


def _build_prefix_postings(
    sets: pa.RecordBatch, similarity: SimilarityConfig
) -> Columns:
    """Build a posting for each prefix shingle shared with another document, with the filter inputs."""
    shingles, offsets = arrays.unpack_binary(sets["shingles"], np.int64)
    sizes = np.diff(offsets)
    n_unshared = sets["n_unshared"].to_numpy()
    counts = similarity.prefix_lengths(sizes) - n_unshared
    rows = np.repeat(np.arange(len(sets)), counts)
    indices = arrays.concat_ranges(offsets[:-1] + n_unshared, counts)
    position = indices - offsets[rows]
    columns = {
        "shingle": shingles[indices],
        "doc_id": sets["doc_id"].to_numpy()[rows],
        "size": sizes[rows],
        "position": position,
        "previous": pa.array(shingles[indices - 1], mask=position == n_unshared[rows]),
    }
    parity_word = shingles >> 6 & 3
    bit_mask = np.int64(1) << (shingles & 63)
    for word_index, name in enumerate(_PARITY_COLUMNS):
        running_xor = np.bitwise_xor.accumulate(
            np.where(parity_word == word_index, bit_mask, 0)
        )
        columns[name] = running_xor[offsets[rows + 1] - 1] ^ running_xor[indices]
    return columns


class _SimilarityJoin:
    """Materialised join stages shared by `find_similar_pairs` and `find_similarity_groups`."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig) -> None:
        self.similarity = similarity
        sets = _build_ordered_sets(docs, similarity)
        matchable = sets.filter(F.col("digest").isNotNull()).select(
            "doc_id", "n_shingles", "digest"
        )
        set_ids = matchable.groupBy("digest").agg(F.min("doc_id").alias("set_id"))
        singletons = sets.filter(F.col("digest").isNull()).withColumn(
            "set_id", F.col("doc_id")
        )
        self._copies = salted_join(matchable, set_ids, ["digest"])[
            "doc_id", "n_shingles", "set_id"
        ]
        self._alone = singletons[self._copies.columns]

        # For each digest, at most one row per block stores the shingles.
        row_number = F.row_number().over(Window.partitionBy("digest").orderBy("doc_id"))
        ranked = sets.filter(F.col("shingles").isNotNull()).withColumn(
            "nth", row_number
        )
        distinct_sets = materialise(
            ranked.filter(F.col("nth") == 1).drop("digest", "nth"), "distinct-sets"
        )
        self._sets = distinct_sets.select("doc_id", "n_unshared", "shingles")
        self._sketches = distinct_sets.select("doc_id", "n_shingles", "sketch")

    def members(self, labels: DataFrame | None = None) -> DataFrame:
        """Return every document with its `set_id`, plus its `component_id` if `labels` is given."""
        if labels is None:
            return self._copies.union(self._alone)
        labelled = self._copies.join(
            labels.toDF("set_id", "component_id"), "set_id", "left"
        )
        all_docs = labelled.unionByName(self._alone, allowMissingColumns=True)
        component = F.coalesce("component_id", "set_id").alias("component_id")
        return all_docs.select("doc_id", "n_shingles", component, "set_id")

    def postings(self) -> DataFrame:
        """Return postings that could be a pair's first shared shingle: `shingle`, `n_sets`, `own`, `pivots`.

        Each posting list has up to two pivot sets. The first is sampled by hash, so it is likely to be
        in the largest group. The second has the fewest rarer shingles, as is typical of an original.
        """
        similarity = self.similarity
        schema = ddl_to_arrow_schema(_POSTINGS_SCHEMA)

        def explode_prefixes(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                _, offsets = arrays.unpack_binary(batch["shingles"])
                for row_slice in arrays.iter_row_slices(
                    offsets, BATCH_BYTES, BATCH_ROWS
                ):
                    columns = _build_prefix_postings(
                        batch.slice(*row_slice), similarity
                    )
                    yield pa.RecordBatch.from_pydict(columns, schema)

        posting_struct = F.struct(
            "position", "doc_id", "size", "previous", *_PARITY_COLUMNS
        ).alias("own")
        postings = self._sets.mapInArrow(explode_prefixes, _POSTINGS_SCHEMA).select(
            "shingle", posting_struct
        )
        posting = F.col("own")
        previous = F.struct("own.previous")
        sampled_pivot = F.min_by(
            posting, F.struct(~self._is_early(posting), F.xxhash64(posting["doc_id"]))
        )
        all_share_previous = F.max(posting["previous"]).isNotNull() & (
            F.min(previous) == F.max(previous)
        )
        shingle_stats = postings.groupBy("shingle").agg(
            F.count("*").alias("n_sets"),
            F.min(posting["size"]).alias("smallest"),
            F.array_distinct(F.array(sampled_pivot, F.min(posting))).alias("pivots"),
            all_share_previous.alias("redundant"),
        )
        # Materialise the aggregate so it is a plain join input and Spark can split skewed partitions.
        shared_shingles = materialise(
            shingle_stats.filter("n_sets > 1 and not redundant"), "prefix-lists"
        )
        viable = postings.join(shared_shingles, "shingle").filter(
            self._leaves_room(posting, F.col("smallest"))
        )
        return materialise(
            viable.select("shingle", "n_sets", "own", "pivots"), "prefix-postings"
        )

    def _leaves_room(self, posting: Column, other_size: Column) -> Column:
        """Check whether enough shingles remain, from this posting on, to match a set of `other_size`."""
        size = posting["size"]
        return self.similarity.reached_by(size - posting["position"], size + other_size)

    def _is_early(self, posting: Column) -> Column:
        """Check whether a posting is in the indexing prefix, the early part of its set's prefix.

        The first shared shingle of two matching sets is always in the smaller set's indexing prefix.
        """
        return self._leaves_room(posting, posting["size"])

    def may_link(self, one: Column, other: Column) -> Column:
        """Check whether two sets can match, assuming these postings are their first shared shingle."""
        sizes = one["size"] + other["size"]
        suffix_size, other_suffix_size = (
            side["size"] - side["position"] - 1 for side in (one, other)
        )
        # Each bucket where the suffix parities differ holds a shingle that is in only one suffix.
        min_difference = sum(
            F.bit_count(one[name].bitwiseXOR(other[name])) for name in _PARITY_COLUMNS
        )
        length_bound = F.least(one["size"], other["size"])
        position_bound = 1 + F.least(suffix_size, other_suffix_size)
        suffix_bound = 1 + F.shiftright(
            suffix_size + other_suffix_size - min_difference, 1
        )
        shares_previous = F.coalesce(one["previous"] == other["previous"], F.lit(False))
        max_overlap = F.least(length_bound, position_bound, suffix_bound)
        return ~shares_previous & self.similarity.reached_by(max_overlap, sizes)

    def meetings(
        self, probes: DataFrame, postings: DataFrame, condition: Column
    ) -> DataFrame:
        """Join probes to postings on shingle and return the distinct candidate pairs that pass the filters.

        At least one side must be in its indexing prefix, which avoids pairing texts that only share a
        long passage.
        """
        n_salts = F.ceil(F.col("n_sets") / _POSTINGS_PER_SALT).cast("int")
        is_early = self._is_early(F.col("own"))
        probes = probes.withColumn(
            "early", F.explode(F.array_distinct(F.array(F.lit(True), ~is_early)))
        )
        probes = probes.withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        postings = postings.withColumns(
            {"early": is_early, "salt": F.pmod(F.hash("own.doc_id"), n_salts)}
        )
        probe = F.col("probe.own")
        posting = F.col("posting.own")
        joined = probes.alias("probe").join(
            postings.alias("posting"), ["shingle", "early", "salt"]
        )
        return _pairs(
            joined.filter(condition & self.may_link(probe, posting)), posting, probe
        )

    def verified(self, pairs: DataFrame) -> DataFrame:
        """Verify the pairs that pass the sketch filter, returning `low`, `high`, `jaccard` and `linked`.

        The `hub` side, which may occur in very many pairs, is joined last. By then the rows have their
        real size, so Spark can detect and split skewed partitions.
        """
        spoke = F.when(F.col("hub") == F.col("low"), F.col("high")).otherwise(
            F.col("low")
        )
        pairs = pairs.withColumn("spoke", spoke)
        for side in ("spoke", "hub"):
            pairs = pairs.join(
                self._sketches.toDF(side, f"{side}_size", f"{side}_sketch"), side
            )
        overlap, sizes = F.col("overlap"), F.col("sizes")
        upper_bounds = pairs.mapInArrow(
            _compute_overlap_upper_bounds,
            ", ".join(f"{name} long" for name in _OVERLAP_BOUND_COLUMNS),
        )
        pairs = upper_bounds.filter(self.similarity.reached_by(overlap, sizes)).drop(
            "overlap", "sizes"
        )
        for side in ("spoke", "hub"):
            pairs = pairs.join(
                self._sets["doc_id", "shingles"].toDF(side, f"{side}_set"), side
            )
        exact_overlaps = pairs.mapInArrow(
            _compute_exact_overlaps, "low long, high long, overlap long, sizes long"
        )
        jaccard = (overlap / (sizes - overlap)).alias("jaccard")
        is_match = self.similarity.reached_by(overlap, sizes).alias("linked")
        return materialise(
            exact_overlaps.select("low", "high", jaccard, is_match), "verified-pairs"
        )


def _compute_overlap_upper_bounds(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sketches = (
            map(pa.BinaryScalar.as_py, batch[name])
            for name in ("hub_sketch", "spoke_sketch")
        )
        min_difference = np.fromiter(
            map(_min_symmetric_difference, *sketches), np.int64
        )
        sizes = batch["hub_size"].to_numpy() + batch["spoke_size"].to_numpy()
        ids = batch.select(_OVERLAP_BOUND_COLUMNS[:4]).columns
        yield pa.record_batch(
            [*ids, (sizes - min_difference) // 2, sizes], names=_OVERLAP_BOUND_COLUMNS
        )


def _compute_exact_overlaps(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hubs, hub_offsets = arrays.unpack_binary(batch["hub_set"], np.int64)
        spokes, spoke_offsets = arrays.unpack_binary(batch["spoke_set"], np.int64)
        overlaps = np.zeros(len(batch), np.int64)
        for row in range(len(batch)):
            hub = hubs[hub_offsets[row] : hub_offsets[row + 1]]
            merged = np.sort(
                np.concatenate(
                    [hub, spokes[spoke_offsets[row] : spoke_offsets[row + 1]]]
                )
            )
            overlaps[row] = np.count_nonzero(merged[1:] == merged[:-1])
        sizes = np.diff(hub_offsets) + np.diff(spoke_offsets)
        yield pa.record_batch(
            {
                "low": batch["low"],
                "high": batch["high"],
                "overlap": overlaps,
                "sizes": sizes,
            }
        )


def _pairs(df: DataFrame, spoke: Column, hub: Column) -> DataFrame:
    """Deduplicate posting pairs into `low` and `high` set IDs, recording which one is the `hub`."""
    ids = spoke["doc_id"], hub["doc_id"]
    pairs = df.groupBy(F.least(*ids).alias("low"), F.greatest(*ids).alias("high"))
    return pairs.agg(F.min(hub["doc_id"]).alias("hub"))


def _with_group(
    postings: DataFrame, roots: DataFrame, name: str, posting: Column
) -> DataFrame:
    """Add a column `name` with the current group ID of the set that `posting` belongs to."""
    joined = postings.withColumn("node", posting["doc_id"]).join(roots, "node", "left")
    return joined.withColumn(name, F.coalesce("root", "node")).drop("root", "node")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the document-to-set mapping.

    The first DataFrame has `low`, `high` and `jaccard`; the second has `doc_id`, `n_shingles` and
    `set_id`. A set's ID is the smallest `doc_id` with that set. n near-duplicates can produce O(n^2)
    pairs; `find_similarity_groups` avoids that cost and also documents how edge cases are handled.
    """
    join = _SimilarityJoin(docs, similarity)
    postings = join.postings().drop("pivots")
    is_ordered = F.col("probe.own.doc_id") < F.col("posting.own.doc_id")
    verified_pairs = join.verified(join.meetings(postings, postings, is_ordered))
    return verified_pairs.filter("linked").drop("linked"), join.members()


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Group near-duplicates, returning `n_shingles`, `component_id` and `set_id` for each document.

    `component_id` is the smallest ID in the document's connected component, and `set_id` the smallest
    with an identical shingle set. Texts are split on ASCII whitespace, with A-Z lowercased. A text
    shorter than the shingle width has one shingle. A null or blank text has none and never matches.
    Duplicate rows each get a result; rows with a null `doc_id` are dropped.

    The first pass compares each set with the pivots of its prefix shingles, which groups most
    near-duplicates at linear cost. The second compares all remaining candidate pairs, except those
    already known to be in the same group. No pair that could change the grouping is skipped.

    Long texts are processed in chunks, but each full set is held in memory, at tens of bytes per
    distinct shingle. Empty input gives empty output. Other columns are ignored, so their names cannot
    conflict.
    """
    join = _SimilarityJoin(docs, similarity)
    posting = F.col("own")
    pivot = F.col("pivot")
    postings = join.postings()
    with_pivots = postings.withColumn("pivot", F.explode("pivots"))
    is_candidate = (posting["doc_id"] != pivot["doc_id"]) & join.may_link(
        posting, pivot
    )
    first_pass = join.verified(_pairs(with_pivots.filter(is_candidate), posting, pivot))
    roots = representatives(first_pass.filter("linked"))

    non_pivots = postings.filter(~F.array_contains("pivots.doc_id", posting["doc_id"]))
    non_pivots = non_pivots.select(
        "shingle", "n_sets", "own", F.col("pivots")[0].alias("pivot")
    )
    grouped = _with_group(
        _with_group(non_pivots, roots, "group", posting), roots, "pivot_group", pivot
    )
    is_outside = (F.col("group") != F.col("pivot_group")).alias("outside")
    grouped = materialise(
        grouped.select("shingle", "n_sets", "own", "group", is_outside), "postings"
    )
    # Skip pairs within the first pivot's group, and generate pairs with both sets outside it only once.
    condition = ~F.col("posting.outside") | (
        F.col("probe.group") < F.col("posting.group")
    )
    candidates = join.meetings(grouped.filter("outside"), grouped, condition)
    second_pass = join.verified(
        candidates.join(first_pass, ["low", "high"], "left_anti")
    )
    return join.members(
        connected_components(first_pass.union(second_pass).filter("linked"))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row per near-duplicate group, the one with the smallest ID, preserving all columns.

    Texts without words are never grouped, so all are kept. Rows with a null `doc_id` are dropped. IDs
    to drop or deduplicate are computed from the narrow groups DataFrame. If their measured size allows
    a broadcast join, the documents are filtered without a shuffle.

    Long texts are handled as in `find_similarity_groups`. Empty input gives empty output, and there
    are no reserved column names.
    """
    is_first = F.bool_or(F.col("doc_id") == F.col("component_id")).alias("is_first")
    id_stats = (
        find_similarity_groups(docs, similarity)
        .groupBy("doc_id")
        .agg(is_first, F.count("*").alias("n"))
    )
    duplicate_ids = materialise(
        id_stats.filter("n > 1 or not is_first").drop("n"), "duplicate-ids"
    )
    duplicate_ids = (
        F.broadcast(duplicate_ids) if can_broadcast(duplicate_ids) else duplicate_ids
    )

    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("row")
    )
    deduplicated = rows.filter(F.col("doc_id").isNotNull()).join(
        duplicate_ids, "doc_id", "left_anti"
    )
    if not (repeated_ids := duplicate_ids.filter("is_first")).isEmpty():
        row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("doc_id"))
        ranked = rows.join(repeated_ids, "doc_id", "left_semi").withColumn(
            "nth", row_number
        )
        deduplicated = deduplicated.union(ranked.filter(F.col("nth") == 1).drop("nth"))
    return deduplicated.select("row.*")
