"""Round-trip tests for token files, using whole-text tokenization as the reference."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from lapsewatch.llm import queries
from lapsewatch.llm.kernels import tokens
from lapsewatch.llm.kernels.patched_frames import decode_blocks, encode_blocks
from lapsewatch.llm.kernels.tokens import Encoder, resolve_tokenizer_path
from lapsewatch.llm.token_files import TokenFile, read_token_files, write_token_files
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    read_dataset_rows,
    generate_words,
)

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def encode_whole_texts(tokenizer_path, texts, eos_id):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [text or "" for text in texts], False, False
    )
    return [[*encoding.ids, eos_id] for encoding in encodings]


def assert_encodes_like_whole_texts(tokenizer_path, texts):
    encoder, actual = Encoder(tokenizer_path), []
    for batch_start in range(0, len(texts), 100):
        ids, offsets = encoder.encode(
            pa.array(texts[batch_start : batch_start + 100], pa.string()), 7
        )
        actual += [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]
    assert actual == encode_whole_texts(tokenizer_path, texts, 7)


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_per_word_encoding_matches_whole_text_encoding(monkeypatch, name):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 300)
    rng = random.Random(12)
    whitespace = [
        chr(code_point) for code_point in range(0x3001) if chr(code_point).isspace()
    ]
    fragments = [*whitespace, *" " * 20, *"\n" * 5, *"aAbé'sΣİ1.中😀́᠎​﻿￿\x00\x7f"]
    fragments += ["the", "'ll", "<|endoftext|>"]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(3_000)
    ]
    assert_encodes_like_whole_texts(
        resolve_tokenizer_path(name), [*EDGE_CASE_TEXTS, *texts]
    )


def test_context_dependent_tokenizer_falls_back_to_whole_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(tokenizer_path := str(tmp_path / "prefixed.json"))
    assert_encodes_like_whole_texts(tokenizer_path, EDGE_CASE_TEXTS)


@settings(max_examples=150, deadline=None)
@given(
    st.integers(0, 700),
    st.integers(0, 32),
    st.integers(0, 32),
    st.sampled_from([0, 50, 90, 100]),
)
def test_block_encoding_round_trips(size, typical_bits, outlier_bits, percentile):
    rng = np.random.default_rng(size)
    typical_ids, outlier_ids = (
        rng.integers(1 << bits, size=size) for bits in (typical_bits, outlier_bits)
    )
    ids = np.where(rng.random(size) < 0.05, outlier_ids, typical_ids).astype(np.uint32)
    encoded, block_sizes = encode_blocks(ids, percentile)
    assert np.array_equal(
        decode_blocks(encoded, np.cumsum(block_sizes) - block_sizes)[:size], ids
    )


def test_outlier_is_patched_without_increasing_block_bit_width():
    ids = 1_000_000 + np.arange(128, dtype=np.uint32) % 4
    ids[5] += 4 * 300
    encoded, _ = encode_blocks(ids)
    header = (1_000_000).to_bytes(4, "little") + bytes([2, 1, 2])
    bit_planes = b"\xaa" * 16 + b"\xcc" * 16
    assert encoded.tobytes() == header + bit_planes + bytes([5]) + (300).to_bytes(
        2, "little"
    )


def test_token_files_preserve_document_order_and_support_random_access(
    spark, in_small_parts, tmp_path
):
    rng = random.Random(13)
    tokenizer_path = resolve_tokenizer_path(WORD_BPE)
    output_dir = tmp_path / "my tokens"
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, size)) for size in range(150)),
    ]
    docs_df = create_documents_df(spark, texts).repartition(3)
    manifest = write_token_files(
        docs_df, str(output_dir), tokenizer_path, 1, tokens_per_file=1_000
    ).collect()
    assert len(manifest) > 7

    token_stream = []
    result = index_by_doc_id(read_token_files(spark, f"file://{output_dir}"))
    for doc_id, ids in enumerate(encode_whole_texts(tokenizer_path, texts, 1)):
        assert result[doc_id] == (
            doc_id,
            len(token_stream),
            len(ids),
            np.array(ids, "<u4").tobytes(),
        )
        token_stream += ids
    for entry in manifest:
        start, end = sorted(rng.choices(range(entry.n_tokens + 1), k=2))
        with TokenFile(str(output_dir / entry.file)) as token_file:
            assert (
                token_file.read(start, end).tolist()
                == token_stream[entry.start + start : entry.start + end]
            )

    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(output_dir), tokenizer_path, 1)
    # Deliberately truncate a file to check that it is rejected.
    (tmp_path / "cut.pfor").write_bytes(
        (output_dir / manifest[0].file).read_bytes()[:-3]
    )
    with pytest.raises(ValueError, match="not a complete"):
        TokenFile(str(tmp_path / "cut.pfor"))


def test_token_files_report_matches_reference(spark, tiny_dir):
    rows = sorted(read_dataset_rows(tiny_dir), key=lambda row: row["doc_id"])
    expected_ids = encode_whole_texts(
        resolve_tokenizer_path(WORD_BPE), [row["text"] for row in rows], 1
    )
    result = index_by_doc_id(queries.token_files(spark, tiny_dir))
    offset = 0
    for row, ids in zip(rows, expected_ids, strict=True):
        assert result[row["doc_id"]][1:] == (
            offset,
            len(ids),
            zlib.crc32(np.array(ids, "<u4")),
        )
        offset += len(ids)
