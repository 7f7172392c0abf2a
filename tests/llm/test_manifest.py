"""Test the Merkle manifest against a pure-Python reference implementation."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from lapsewatch.llm import queries
from lapsewatch.llm.manifest import (
    MerkleConfig,
    audit_copies,
    build_manifest,
    verify_documents,
)
from tests.helpers import assert_rows
from tests.llm.texts import EDGE_CASE_TEXTS, read_dataset_rows, table

DOCUMENTS_SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def reference_leaf_hash(row: tuple) -> str:
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def reference_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    if len(nodes) == 1:
        return nodes[0], [[]]
    sibling_groups = [
        nodes[start : start + arity] for start in range(0, len(nodes), arity)
    ]
    root, parent_proofs = reference_merkle_tree(
        [digest(*siblings) for siblings in sibling_groups], arity
    )
    return root, [
        [{"before": "".join(siblings[:i]), "after": "".join(siblings[i + 1 :])}, *proof]
        for siblings, proof in zip(sibling_groups, parent_proofs, strict=True)
        for i in range(len(siblings))
    ]


def reference_manifest(rows: list[tuple], arity: int = 8) -> list[tuple]:
    langs = sorted(
        {row[2] for row in rows},
        key=lambda lang: (lang is not None, (lang or "").encode()),
    )
    leaf_groups = [
        sorted(
            (row[0] is not None, row[0], reference_leaf_hash(row))
            for row in rows
            if row[2] == lang
        )
        for lang in langs
    ]
    trees = [
        reference_merkle_tree([leaf for *_, leaf in leaves], arity)
        for leaves in leaf_groups
    ]
    root, top_proofs = reference_merkle_tree([subroot for subroot, _ in trees], arity)
    return [
        (doc_id, leaf, subroot, root, proof + top_proof)
        for leaves, (subroot, proofs), top_proof in zip(
            leaf_groups, trees, top_proofs, strict=True
        )
        for (_, doc_id, leaf), proof in zip(leaves, proofs, strict=True)
    ]


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(4)
    sizes = {
        None: 9,
        "": 1,
        "en": 200,
        "de": 64,
        "fr": 65,
        "-": 8,
        "Z": 2,
        "é": 7,
        "～": 1,
        "😀": 3,
    }
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = rng.sample(range(-50, 2_000), len(langs))
    rows = [
        (
            doc_id,
            rng.choice([None, "", "web"]),
            lang,
            rng.choice([None, 5]),
            rng.choice(EDGE_CASE_TEXTS),
        )
        for doc_id, lang in zip(ids, langs, strict=True)
    ]
    return [
        *rows,
        *[rows[30]] * 20,
        (None, None, "en", None, "a"),
        (None, None, "en", None, "b"),
    ]


def test_manifest_report_matches_reference(spark, tiny_dir):
    rows = [
        tuple(row[name] for name in MerkleConfig().fields)
        for row in read_dataset_rows(tiny_dir)
    ]
    assert_rows(queries.dataset_manifest(spark, tiny_dir), reference_manifest(rows))


@pytest.mark.parametrize(
    "layout",
    [MerkleConfig(block_runs=2), MerkleConfig(arity=3)],
    ids=["eight", "three"],
)
def test_handles_edge_case_groups_duplicate_rows_and_conflicting_columns(
    spark, in_small_parts, layout
):
    conflicting_columns = dict.fromkeys(
        ["tree", "digest", "index", "proof", "root"], F.lit(1)
    )
    docs = (
        table(spark, make_edge_case_rows(), DOCUMENTS_SCHEMA)
        .withColumns(conflicting_columns)
        .repartition(5)
    )
    assert_rows(
        build_manifest(docs, layout),
        reference_manifest(make_edge_case_rows(), layout.arity),
    )


def test_single_leaf_is_root_and_empty_table_yields_empty_manifest(spark):
    leaf = digest("1:7", "-", "2:en", "1:1", "2:é")
    assert_rows(
        build_manifest(table(spark, [(7, None, "en", 1, "é")], DOCUMENTS_SCHEMA)),
        [(7, leaf, leaf, leaf, [])],
    )
    assert build_manifest(table(spark, [], DOCUMENTS_SCHEMA)).count() == 0


def test_modified_and_unknown_rows_fail_verification_against_stored_manifest(
    spark, tmp_path
):
    rows = [
        (doc_id, "web", "en" if doc_id % 2 else "de", 2, "ab") for doc_id in range(20)
    ]
    build_manifest(table(spark, rows, DOCUMENTS_SCHEMA)).write.parquet(
        str(tmp_path / "manifest")
    )
    manifest = spark.read.parquet(str(tmp_path / "manifest"))
    root = reference_manifest(rows)[0][3]
    # These rows are corrupted on purpose.
    modified_rows = [
        (0, "web", "de", 2, "aB"),
        (1, None, "en", 2, "ab"),
        (2, "web", "en", 2, "ab"),
    ]
    unknown_rows = [(99, "web", "en", 2, "ab"), (None, "web", "en", 2, "ab")]
    docs = table(spark, [*modified_rows, *unknown_rows, *rows[3:]], DOCUMENTS_SCHEMA)
    result_df = verify_documents(docs, manifest, root)
    assert_rows(
        result_df.filter("NOT verified").select("doc_id"),
        [(0,), (1,), (2,), (99,), (None,)],
    )
    assert result_df.count() == 22
    assert (
        verify_documents(docs, manifest, digest("another root"))
        .filter("verified")
        .count()
        == 0
    )


def test_audit_detects_modified_copies(spark):
    docs = table(
        spark,
        [(n, "web", "en", 1, text) for n, text in enumerate(["a", "B", None])],
        DOCUMENTS_SCHEMA,
    )
    audited_df = audit_copies(docs, F.struct("*").withField("text", F.lower("text")))
    assert_rows(
        audited_df.select("doc_id", "verified"), [(0, True), (1, False), (2, True)]
    )
