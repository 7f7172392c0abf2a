"""Test that sequence packing is valid, lossless and at least as tight as best-fit decreasing."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lapsewatch.llm import queries
from lapsewatch.llm.kernels.grouping import BinPacking
from lapsewatch.llm.kernels.tokens import resolve_tokenizer_path
from lapsewatch.llm.packing import (
    SearchConfig,
    assemble_sequences,
    tokenize_into_pieces,
    pack_pieces,
)
from tests.llm.test_token_files import BYTE_BPE, encode_whole_texts
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    read_dataset_rows,
    table,
)

PIECES_SCHEMA = "doc_id long, piece int, length long"


def best_fit_decreasing(lengths, capacity):
    free_space = []
    for length in sorted(lengths, reverse=True):
        best_fit = min((space for space in free_space if space >= length), default=None)
        if best_fit is None:
            free_space.append(capacity - length)
        else:
            free_space[free_space.index(best_fit)] -= length
    return len(free_space)


def validate_and_count_sequences(rows, capacity):
    """Assert that each sequence is contiguous and within capacity, then return the sequence count."""
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        offsets, lengths = zip(*sorted(pieces), strict=True)
        assert offsets == (0, *accumulate(lengths[:-1])) and sum(lengths) <= capacity
    return len(sequences)


def make_triplet_lengths(n_bins):
    """Generate triplets of lengths that exactly fill bins of 1,000, an optimum best-fit decreasing misses."""
    rng = random.Random(14)
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(n_bins)]
    return [length for a, b in pairs for length in (a, b, 1_000 - a - b)]


@settings(max_examples=60, deadline=None, derandomize=True)
@given(st.lists(st.integers(1, 11), min_size=1, max_size=6))
def test_search_reaches_optimum_and_lower_bound_holds(lengths):
    problem = BinPacking(np.array(lengths), 11)
    rng = np.random.default_rng(0)
    assignments = product(*(range(item + 1) for item in range(len(lengths))))
    optimum = min(
        len(set(bins)) for bins in assignments if np.bincount(bins, lengths).max() <= 11
    )
    initial_population = [problem.founder(noise, rng) for noise in (0, 1)]
    final_population = problem.evolved(initial_population, 4, 20, rng)
    assert min(len(problem.fills(packing)) for packing in final_population) == optimum
    for packing in (*final_population, problem.child(*initial_population, rng)):
        bin_loads = problem.fills(packing)
        assert (
            0 < bin_loads.min()
            and bin_loads.max() <= 11
            and bin_loads.sum() == sum(lengths)
        )
        assert problem.fewest_possible() <= optimum <= len(bin_loads)


def test_island_search_is_partition_independent_and_beats_best_fit_decreasing(
    spark, in_small_parts
):
    lengths = make_triplet_lengths(120)
    pieces = table(
        spark,
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
        PIECES_SCHEMA,
    )
    rows, repartitioned_rows = (
        sorted(pack_pieces(pieces.repartition(n), 1_000).collect()) for n in (1, 5)
    )
    assert rows == repartitioned_rows and [row.length for row in rows] == lengths
    assert (
        validate_and_count_sequences(rows, 1_000)
        <= best_fit_decreasing(lengths, 1_000) - 5
    )


def test_documents_round_trip_through_multi_pool_packing(spark, in_small_parts):
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    texts = [*EDGE_CASE_TEXTS, *(" a" * size for size in range(140))]
    pieces = tokenize_into_pieces(
        create_documents_df(spark, texts), tokenizer_path, 2, 64
    )
    packed_df = pack_pieces(pieces, 64, SearchConfig(pieces_per_pool=300))
    rows = sorted(packed_df.collect())
    reconstructed = defaultdict(list)
    sequences = {
        row.sequence_id: row.token_ids
        for row in assemble_sequences(packed_df).collect()
    }
    assert validate_and_count_sequences(rows, 64) == len(sequences)
    for row in rows:
        assert row.start == len(reconstructed[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        reconstructed[row.doc_id] += ids[row.offset : row.offset + row.length].tolist()
    assert list(reconstructed.values()) == encode_whole_texts(tokenizer_path, texts, 2)


def test_packs_duplicate_pieces_and_pieces_with_null_ids(spark):
    rows = [(1, 0, 10), (1, 1, 4), (None, 0, 6), (None, 0, 10)] * 3
    packed_rows = pack_pieces(table(spark, rows, PIECES_SCHEMA), 10).collect()
    assert Counter(row[:3] for row in packed_rows) == Counter(rows)
    assert validate_and_count_sequences(packed_rows, 10) == 9


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(table(spark, [(1, 0, 10), (2, 0, length)], PIECES_SCHEMA), 10)


def test_packed_sequences_report_packs_all_documents(spark, tiny_dir):
    docs = read_dataset_rows(tiny_dir)
    encoded = encode_whole_texts(
        resolve_tokenizer_path(BYTE_BPE), [row["text"] for row in docs], 2
    )
    tokens_by_doc = {
        row["doc_id"]: np.array(ids, "<u4") for row, ids in zip(docs, encoded)
    }
    rows = queries.packed_sequences(spark, tiny_dir).collect()
    assert sum(row.length for row in rows) == sum(map(len, encoded))
    for row in rows:
        assert row.ids_crc32 == zlib.crc32(
            tokens_by_doc[row.doc_id][row.start : row.start + row.length]
        )
    assert validate_and_count_sequences(rows, 1_024) <= best_fit_decreasing(
        [row.length for row in rows], 1_024
    )
