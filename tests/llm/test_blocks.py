"""Test packed sum and min aggregations against a reference, with direct and relayed routing."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from lapsewatch.llm import blocks
from lapsewatch.llm.corpus import ddl_to_arrow_schema, expose_package_to_workers
from lapsewatch.llm.jaccard import SimilarityConfig, find_similarity_groups
from lapsewatch.llm.kernels import arrays
from lapsewatch.llm.substrings import remove_repeated_passages
from tests.llm.test_jaccard import assert_groups
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    apply_random_edits,
    generate_words,
)


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(21)
    originals = [generate_words(rng, 120) for _ in range(25)]
    copies = (
        apply_random_edits(rng, rng.choice(originals), rng.randint(0, 5))
        for _ in range(150)
    )
    return [*EDGE_CASE_TEXTS, *map(" ".join, copies)]


def build_messages(router, block, items, values, agg_func):
    keys = router.distinct(arrays.mix64(items), items)
    columns = router.messages(
        block, keys, keys.combined(values, agg_func), bytes([block])
    )
    return keys, pa.table(columns, schema=ddl_to_arrow_schema(blocks.MESSAGE_SCHEMA))


@pytest.mark.parametrize(("span", "how"), [(1, np.add), (3, np.add), (4, np.minimum)])
def test_each_block_receives_global_aggregates_and_its_metadata(spark, span, how):
    expose_package_to_workers(spark)
    rng = np.random.default_rng(20)
    router = blocks.BucketRouter(10, span)
    sizes = [0, 1, *[60] * 12]
    values_by_item = defaultdict(list)
    sent = []
    for block, size in enumerate(sizes):
        items, values = rng.zipf(1.3, size).astype(np.uint64), rng.integers(
            -99, 99, size
        )
        for item, value in zip(items, values, strict=True):
            values_by_item[item].append(value)
        sent.append((items, *build_messages(router, block, items, values, how)))

    messages_df = spark.createDataFrame(pa.concat_tables(rows for *_, rows in sent))
    replies = router.answered(messages_df, how, np.uint64, np.int64).toArrow()
    for block, (items, keys, _) in enumerate(sent):
        block_replies = replies.filter(pc.equal(replies["block"], block))
        actual = keys.spread(blocks.unpack_reply_values(block_replies, np.int64))
        assert actual.tolist() == [how.reduce(values_by_item[item]) for item in items]
        assert blocks.unpack_block_metadata(block_replies, np.uint8).tolist() == [block]


def test_messages_stay_packed_with_millions_of_buckets(spark):
    items = np.arange(700_000, dtype=np.uint64)
    router = blocks.BucketRouter(3_500**2, 3_500)
    _, rows = build_messages(router, 0, items, np.ones(len(items), np.uint32), np.add)
    assert len(rows) == 3_501


def test_relayed_routing_preserves_similarity_groups(
    spark, in_small_parts, monkeypatch, texts
):
    monkeypatch.setattr(blocks, "_MAX_DIRECT_BUCKETS", 1)
    docs = create_documents_df(spark, texts)
    assert blocks.TextBlocks(docs).routes.span > 1
    assert_groups(
        find_similarity_groups(docs), dict(enumerate(texts)), SimilarityConfig()
    )


def test_relayed_routing_removes_same_passages_as_direct_routing(
    spark, in_small_parts, monkeypatch, texts
):
    direct_result = index_by_doc_id(
        remove_repeated_passages(create_documents_df(spark, texts), 20)
    )
    monkeypatch.setattr(blocks, "_MAX_DIRECT_BUCKETS", 1)
    assert (
        index_by_doc_id(remove_repeated_passages(create_documents_df(spark, texts), 20))
        == direct_result
    )


def test_relayed_routing_does_not_recompute_text_passes(
    spark, monkeypatch, texts, tmp_path, capsys
):
    monkeypatch.setattr(blocks, "_MAX_DIRECT_BUCKETS", 1)
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents"))
    cleaned_df = remove_repeated_passages(
        spark.read.parquet(str(tmp_path / "documents"))
    )
    cleaned_df.collect()
    cleaned_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    # Six cogroups: the four passes after the first, plus a relay reply step before two of them.
    assert (plan.count("FileScan"), plan.count("FlatMapCoGroupsInArrow")) == (1, 6)
