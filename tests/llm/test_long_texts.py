"""Test that processing a long text in chunks preserves results and keeps memory usage low.

All texts, and the credentials in them, are synthetic.
"""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from lapsewatch.llm import decontamination, jaccard, language, quality, toxicity
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.kernels.tokens import Encoder, resolve_tokenizer_path
from lapsewatch.llm.kernels.words import Words
from lapsewatch.llm.secrets import BASE_RULES, SecretScanner
from tests.llm.texts import EDGE_CASE_TEXTS, generate_words

ITEMS = [generate_words(random.Random(seed), 14) for seed in range(20)]


def make_mixed_text(n_parts):
    """Generate text with nested benchmark leaks, secrets, repeated lines and several Unicode scripts."""
    rng, parts = random.Random(3), []
    snippets = [
        "ΣΊΣΥΦΟΣ",
        "中文" * 30,
        "😀 ",
        "“rude”",
        "\nSame line.\n",
        "token = " + "ab12" * 30,
        "it's  ",
    ]
    for _ in range(n_parts):
        outer, inner = rng.sample(ITEMS, 2)
        leak = outer[:7] + inner + outer[7:]
        parts += (
            generate_words(rng, 150)
            + rng.sample(snippets, 2)
            + leak * (rng.random() < 0.2)
        )
    return " ".join(parts)


def leak_kernel():
    items = pa.table(
        {
            "item_id": list(map(str, range(len(ITEMS)))),
            "text": list(map(" ".join, ITEMS)),
        }
    )
    matcher = decontamination._BenchmarkMatcher(items, decontamination.LeakThresholds())
    return lambda texts: [
        *matcher.report(texts).values(),
        *matcher.excise(texts).values(),
    ]


def term_kernel():
    terms = Words.of(pa.array(["rude ta σίσυφοσ absent"])).hashes().view(np.int64)
    lexicon = toxicity.Lexicon(
        terms, np.array([[True, False], [True, True], [False, True], [True, True]])
    )

    def extract_features(texts):
        design = toxicity._design(texts, lexicon, with_style=True)
        return design.rows, design.flags, design.dense.ravel()

    return extract_features


def secret_kernel():
    scanner = SecretScanner(BASE_RULES)
    return lambda texts: scanner.findings(texts).values()


def make_token_kernel(tokenizer_name):
    encoder = Encoder(resolve_tokenizer_path(tokenizer_name))
    return lambda texts: encoder.encode(texts, end_id=1)


KERNELS = {
    "quality": lambda: lambda texts: quality.text_counts(texts).values(),
    "language": lambda: lambda texts: language._count_ngrams(
        texts, np.arange(len(texts))
    ),
    "leaks": leak_kernel,
    "shingles": lambda: lambda texts: jaccard._block_shingles(texts, width=5, key=7),
    "toxicity": term_kernel,
    "training terms": lambda: toxicity._extract_doc_terms,
    "secrets": secret_kernel,
    "word tokens": lambda: make_token_kernel("word_bpe_49k.json"),
    "byte tokens": lambda: make_token_kernel("byte_bpe_50k.json"),
}


@pytest.fixture(scope="module", params=KERNELS)
def kernel(request):
    return KERNELS[request.param]()


@pytest.mark.parametrize("stretch_bytes", [40, 997])
def test_chunking_preserves_results(kernel, monkeypatch, stretch_bytes):
    def run_kernel():
        texts = [
            make_mixed_text(16),
            *((text or "")[:3_000] for text in EDGE_CASE_TEXTS),
        ]
        return [
            [pa.array(column).tolist() for column in kernel(pa.array([text]))]
            for text in texts
        ]

    expected = run_kernel()
    monkeypatch.setattr(arrays, "STRETCH_BYTES", stretch_bytes)
    assert run_kernel() == expected


def test_peak_memory_is_a_small_multiple_of_text_size(kernel, monkeypatch):
    texts = pa.array([make_mixed_text(200) * 8])
    monkeypatch.setattr(arrays, "STRETCH_BYTES", texts.nbytes // 25)
    tracemalloc.start()
    try:
        kernel(texts)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 8 * texts.nbytes


@pytest.mark.parametrize("width", [1, 4])
def test_chunked_block_shingles_match_reference(monkeypatch, width):
    padded_texts = [
        (" " * 90).join("Abcab"[:n_words]) + " " * 90 for n_words in range(6)
    ]
    texts = [
        *padded_texts,
        "a b c",
        None,
        "",
        make_mixed_text(2),
        "a b " * 99,
        "a b c a b",
    ]
    monkeypatch.setattr(arrays, "STRETCH_BYTES", 40)
    monkeypatch.setattr(jaccard, "BATCH_BYTES", 60)
    hashes, bounds = jaccard._block_shingles(
        pa.chunked_array([texts[:3], texts[3:]]), width, key=7
    )
    actual = [set(doc_hashes.tolist()) for doc_hashes in np.split(hashes, bounds[1:-1])]

    def reference_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
        } - {()}

    expected = list(map(reference_shingles, texts))
    assert np.diff(bounds).tolist() == list(map(len, expected))
    assert [len(a & b) for a in actual for b in actual] == [
        len(a & b) for a in expected for b in expected
    ]


def test_bloom_filter_detects_leaks_across_chunk_boundaries(spark, monkeypatch):
    items = spark.createDataFrame(pa.table({"text": list(map(" ".join, ITEMS))}))
    bloom_filter = decontamination._BloomFilter(
        [items], decontamination.LeakThresholds(), 30_000
    )
    monkeypatch.setattr(arrays, "STRETCH_BYTES", 40)
    for n_before in range(25):
        for n_leaked in (9, 10):
            text = " ".join(["0"] * n_before + ITEMS[0][:n_leaked] + ["0"] * 30)
            actual = bloom_filter.sift(pa.array([text]))
            assert actual["n_words"].tolist() == [n_before + n_leaked + 30]
            assert actual["text"].tolist() == [text if n_leaked == 10 else None]
