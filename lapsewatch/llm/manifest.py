"""A Merkle manifest: a root hash that commits to a whole table, plus an inclusion proof per row.

Each group's rows are the leaves of one tree, and the group subroots are the leaves of a top-level
tree. Each level is computed with one window. Siblings come from fixed-offset `lag` and `lead`
columns, masked by the node's position in its run (the children of one parent) and the run's length.
The first child of each run computes the parent hash. Each window partition is a block of whole
runs, so a group of any size is distributed across the cluster.

Proofs are then propagated down from the root. Only the lowest proof step is shuffled per leaf,
since the higher steps are shared with its siblings.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import materialise
from lapsewatch.operators.joins import salted_join
from lapsewatch.operators.ordering import with_window_columns, sort_into_slices

_PROOF_TYPE = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class MerkleConfig:
    """Merkle tree settings: the `fields` hashed into each leaf, the `group` column and the `arity`.

    `block_runs` is the number of sibling runs per window partition. It does not affect any hash.
    """

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    group: str = "lang"
    arity: int = 8
    block_runs: int = 512

    def __post_init__(self) -> None:
        if self.arity < 2 or self.block_runs < 1:
            raise ValueError(
                f"A parent needs room for two children, and a block for a run: {self}"
            )


def leaf_hash(fields: Sequence[Column]) -> Column:
    """Return the SHA-256 of the fields, each encoded as `<UTF-8 length>:<text>`, or `-` if null."""
    texts = (field.cast("string") for field in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return F.sha2(
        F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf hash and its proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda acc, step: F.sha2(F.concat(step["before"], acc, step["after"]), 256),
    )


def proof_digest(proof: Column) -> Column:
    """Return the SHA-256 of a proof's sibling digests, ordered bottom-up and left to right."""
    steps = F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    return F.sha2(F.array_join(steps, ""), 256)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _with_node_index(nodes: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add each node's zero-based `index` within its `tree`, and the level's node count as `width`."""
    window_columns = {"running": {"index": F.lit(1)}, "totals": {"width": F.lit(1)}}
    indexed = with_window_columns(
        sort_into_slices(nodes, ["tree", *order_by]), ["tree"], **window_columns
    )
    return indexed.select(*nodes.columns, (F.col("index") - 1).alias("index"), "width")


def _with_siblings(nodes: DataFrame, config: MerkleConfig) -> DataFrame:
    """Add each node's `parent` index and the sibling digests `before` and `after` it."""
    index, arity = F.col("index"), config.arity
    block_window = Window.partitionBy("tree", "block").orderBy(index)
    position = index % arity
    run_length = F.least(F.col("width") - (index - position), F.lit(arity))
    offsets = range(1, arity)
    left_siblings = (
        F.when(position >= k, F.lag("digest", k).over(block_window))
        for k in reversed(offsets)
    )
    right_siblings = (
        F.when(position + k < run_length, F.lead("digest", k).over(block_window))
        for k in offsets
    )
    return nodes.withColumn(
        "block", _integer_divide(index, arity * config.block_runs)
    ).select(
        *nodes.columns,
        _integer_divide(index, arity).alias("parent"),
        F.concat_ws("", *left_siblings).alias("before"),
        F.concat_ws("", *right_siblings).alias("after"),
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    """Build the next level up. The root of an already complete tree is carried over unchanged."""
    parent_digest = F.sha2(F.concat("digest", "after"), 256)
    return level.filter(F.col("index") % arity == 0).select(
        "tree",
        F.when(F.col("width") > 1, parent_digest)
        .otherwise(F.col("digest"))
        .alias("digest"),
        F.col("parent").alias("index"),
        _integer_divide(F.col("width") + (arity - 1), arity).alias("width"),
    )


def _build_trees(
    leaves: DataFrame, order_by: Sequence[str], config: MerkleConfig
) -> tuple[list[DataFrame], DataFrame]:
    """Return the materialised levels of every `tree`, bottom-up, and each tree's root `digest`."""
    max_width = leaves.groupBy("tree").count().agg(F.max("count")).first()[0] or 1
    levels = []
    nodes = _with_node_index(leaves, order_by)
    while not levels or config.arity ** len(levels) < max_width:
        levels.append(materialise(_with_siblings(nodes, config), "merkle-level"))
        nodes = _build_parent_level(levels[-1], config.arity)
    return levels, nodes.select("tree", "digest")


def _propagate_proofs(levels: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Return each leaf joined to its tree's row in `roots`, with its steps prepended to `proof`."""
    step = F.array(F.struct("before", "after"))
    extended_proof = F.when(F.col("width") > 1, F.concat(step, "proof")).otherwise(
        F.col("proof")
    )
    nodes = roots.withColumn("index", F.lit(0).cast("long"))
    for level in reversed(levels):
        parents = nodes.select(*roots.columns, F.col("index").alias("parent"))
        # Force a sort-merge join: proofs make a level far larger than its files, so Spark must not
        # auto-broadcast it.
        nodes = level.join(parents.hint("merge"), ["tree", "parent"]).withColumn(
            "proof", extended_proof
        )
    return nodes


def _build_proofs(
    docs: DataFrame, config: MerkleConfig, **extra_columns: Column
) -> DataFrame:
    # The prefix keeps the null group distinct from every other group and makes it sort first.
    tree_key = F.coalesce(
        F.concat(F.lit("="), docs[config.group].cast("string")), F.lit("")
    )
    leaves = docs.select(
        "doc_id",
        tree_key.alias("tree"),
        leaf_hash([docs[name] for name in config.fields]).alias("digest"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    levels, subroots = _build_trees(
        materialise(leaves, "merkle-leaves"), ["doc_id", "digest"], config
    )

    groups = subroots.select(
        F.col("tree").alias("group"), F.lit("").alias("tree"), "digest"
    )
    top_levels, root = _build_trees(groups, ["group"], config)
    root = root.select(
        "tree",
        F.col("digest").alias("root"),
        F.array().cast(_PROOF_TYPE).alias("proof"),
    )
    group_proofs = _propagate_proofs(top_levels, root).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"
    )
    return _propagate_proofs(levels, group_proofs).select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        *extra_columns,
    )


def build_manifest(docs: DataFrame, config: MerkleConfig = MerkleConfig()) -> DataFrame:
    """Return each row's `doc_id`, `leaf`, `subroot`, `root` and `proof`. Digests are hex strings.

    Within a group, leaves are sorted by id. Each run of `arity` nodes (the last may be shorter) is
    hashed into a parent until one node remains. Subroots are sorted by the bytes of their group
    name, null group first, and combined into the root in the same way. A proof lists the sibling
    digests `before` and `after` the node at each step from leaf to root.

    Null and empty fields hash differently, and long texts are hashed in full. Every row is a leaf,
    including duplicates. Null ids sort first and ties are broken by leaf hash, so the result is
    independent of row order. Empty input returns no rows. Columns other than `doc_id` and those
    named in `config` are not read.
    """
    return _build_proofs(docs, config)


def _verification_columns(leaf: Column) -> list[Column]:
    computed_root = compute_root_from_proof(leaf, F.col("proof")).alias("folded_root")
    return [
        computed_root,
        (F.col("folded_root") == F.col("root")).eqNullSafe(True).alias("verified"),
    ]


def audit_copies(
    docs: DataFrame, copy: Column, config: MerkleConfig = MerkleConfig()
) -> DataFrame:
    """Build the manifest of `docs` and verify each row's `copy`, a struct of its fields, against it.

    `folded_root` is the root computed from the copy and the original's proof, and `verified` is
    whether it equals `root`. The copy's leaf hash is carried alongside the original's, so full
    proofs are never shuffled.
    """
    with_proofs = _build_proofs(
        docs, config, copy_leaf=leaf_hash([copy[name] for name in config.fields])
    )
    return with_proofs.select("*", *_verification_columns(F.col("copy_leaf"))).drop(
        "copy_leaf"
    )


def verify_documents(
    docs: DataFrame,
    manifest: DataFrame,
    root: str,
    config: MerkleConfig = MerkleConfig(),
) -> DataFrame:
    """Verify each row against a stored manifest and a trusted root.

    Returns `doc_id`, `folded_root` and `verified`. A row whose id is null or missing from the
    manifest has a null `folded_root` and fails verification.
    """
    leaves = docs.select(
        "doc_id", leaf_hash([docs[name] for name in config.fields]).alias("leaf")
    )
    proofs = manifest.groupBy("doc_id").agg(F.min("proof").alias("proof"))
    with_proofs = salted_join(leaves, proofs, ["doc_id"], "left").withColumn(
        "root", F.lit(root)
    )
    return with_proofs.select("doc_id", *_verification_columns(F.col("leaf")))
