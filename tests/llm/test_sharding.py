"""Tests for shard assignment against a global greedy longest-first schedule of all groups."""

import random
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.sharding import assign_shards, schedule_longest_first, write_shards
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    index_by_doc_id,
    create_documents_df,
    read_dataset_rows,
    table,
)


def validate_and_get_shard_sizes(assignments_df, texts_by_id):
    """Validate row sizes, checksums, group co-location and slots, then return the sorted shard sizes in bytes."""
    assignments = index_by_doc_id(assignments_df)
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    shard_by_content = {}
    assert assignments.keys() == texts_by_id.keys()
    for doc_id, row in sorted(assignments.items()):
        content = (texts_by_id[doc_id] or "").encode()
        assert (row.size, row.text_crc32) == (len(content) + 16, zlib.crc32(content))
        assert shard_by_content.setdefault(content, row.shard) == row.shard
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    return sorted(shard_sizes.values())


def test_assigns_each_group_to_least_loaded_shard():
    assert schedule_longest_first([7, 5, 4, 3, 3], [0, 0]) == [0, 1, 1, 0, 1]
    assert schedule_longest_first([2, 2, 2], [0, 9, 0], turn=1) == [2, 0, 2]


def test_multiple_pools_isolate_skewed_group_and_balance_other_shards(
    spark, in_small_parts
):
    rng = random.Random(11)
    texts = [f"{i}é" + "x" * int(rng.lognormvariate(4, 1)) for i in range(4_000)]
    texts += ["the same " * 30] * 2_000 + EDGE_CASE_TEXTS[:9]
    result_df = assign_shards(create_documents_df(spark, texts), 5, groups_per_pool=500)
    *other_sizes, hot_shard_size = validate_and_get_shard_sizes(
        result_df, dict(enumerate(texts))
    )
    assert hot_shard_size == 2_000 * 286
    assert (
        len(other_sizes) == 4
        and other_sizes[-1] - other_sizes[0] < 0.002 * other_sizes[0]
    )


@pytest.mark.parametrize(
    ("n_shards", "n_copied", "n_copies"), [(8, 100, 200), (40, 750, 40)]
)
def test_many_pools_balance_duplicate_groups_like_global_greedy_schedule(
    spark, n_shards, n_copied, n_copies
):
    skewed_counts = [2 * n_copies + 5 * shard for shard in range(n_shards)]
    copy_counts = skewed_counts + [n_copies] * n_copied + [1] * 100_000
    texts = [
        f"{group_id:08}"
        for group_id, count in enumerate(copy_counts)
        for _ in range(count)
    ]
    result_df = assign_shards(
        create_documents_df(spark, texts), n_shards, groups_per_pool=512
    )
    shard_sizes = validate_and_get_shard_sizes(result_df, dict(enumerate(texts)))

    group_sizes = sorted((24 * count for count in copy_counts), reverse=True)
    expected_sizes = [0] * n_shards
    for size in group_sizes:
        expected_sizes[expected_sizes.index(min(expected_sizes))] += size
    assert shard_sizes[-1] / max(expected_sizes) < 1.005
    assert shard_sizes == pytest.approx(sorted(expected_sizes), rel=0.005)


def test_custom_group_key_colocates_rows_in_written_shards(spark, tmp_path):
    docs_df = create_documents_df(spark, map(str, range(30)))
    write_shards(
        docs_df,
        assign_shards(docs_df, 3, F.col("doc_id") % 3),
        str(tmp_path / "shards"),
    )
    for shard in range(3):
        rows = spark.read.parquet(str(tmp_path / "shards" / f"shard={shard}")).collect()
        assert sorted(row.slot for row in rows) == list(range(10))
        assert len({int(row.document.text) % 3 for row in rows}) == 1


def test_write_shards_preserves_duplicate_rows_and_null_ids(spark, tmp_path):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "other"),
        (None, "b"),
        (None, "c"),
        (None, None),
        (2, None),
    ]
    docs_df = table(spark, rows, "doc_id long, text string").withColumn(
        "key", F.lit("own")
    )
    write_shards(docs_df, assign_shards(docs_df, 2), str(tmp_path / "shards"))
    written_rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    assert Counter(tuple(row.document) for row in written_rows) == Counter(
        (*row, "own") for row in rows
    )
    assert len({(row.shard, row.slot) for row in written_rows}) == len(rows)


def test_balanced_shards_report_has_even_shard_sizes(spark, small_dir):
    result_df = queries.balanced_shards(spark, small_dir)
    shard_sizes = validate_and_get_shard_sizes(
        result_df, {row["doc_id"]: row["text"] for row in read_dataset_rows(small_dir)}
    )
    assert len(shard_sizes) == 40 and shard_sizes[-1] < 1.005 * shard_sizes[0]
    assert result_df.select("law", "grown_shard").distinct().collect() == [
        ("bytes", None)
    ]
