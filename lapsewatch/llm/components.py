"""Connected components of an edge list, computed by iterative graph contraction.

In each round, tasks assign a root to every node in a bounded batch of edges. If a node gets
different roots in different batches, those roots are connected in the next round. Roots are chosen
by hashed id, so even a long chain of increasing ids shrinks by a fraction of its nodes each round.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.llm.corpus import expose_package_to_workers, materialise
from lapsewatch.llm.kernels import arrays
from lapsewatch.operators.joins import with_group_aggregates

MAX_EDGES_PER_BATCH = 1_000_000


def _find_component_roots(links: pa.Table) -> pa.RecordBatch:
    """Map each node to the node with the lowest `rank` that is reachable through these edges."""
    endpoints = np.concatenate([column.to_numpy() for column in links.columns])
    hashes = arrays.mix64(endpoints.view(np.uint64)).view(np.int64)
    ranks, first_indices, node_indices = np.unique(
        hashes, return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    root = np.arange(len(ranks))
    src, dst = node_indices.reshape(2, -1)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        is_unmerged = root[src] != root[dst]
        src = root[src[is_unmerged]]
        dst = root[dst[is_unmerged]]
    return pa.record_batch({"node": nodes, "root": nodes[root], "rank": ranks[root]})


def representatives(
    links: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each `node` of the materialised edges (`low`, `high`) to its component's shared `root`.

    A task holds about `links_at_once` edges at a time, regardless of node degree. Every round is
    materialised, and nothing is collected to the driver.
    """
    expose_package_to_workers(links.sparkSession)

    def contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += len(batch)
            if n_buffered >= links_at_once:
                yield _find_component_roots(pa.Table.from_batches(buffer))
                buffer, n_buffered = [], 0
        if n_buffered:
            yield _find_component_roots(pa.Table.from_batches(buffer))

    n_partitions = max(math.ceil(links.count() / links_at_once), 1)
    edges = links.select("low", "high").coalesce(n_partitions)
    local_roots = edges.mapInArrow(contract_edges, "node long, root long, rank long")
    if n_partitions == 1:
        return materialise(local_roots.drop("rank"), "roots")

    root_aggregates = F.min_by("root", "rank").alias("low"), F.collect_set(
        "root"
    ).alias("roots")
    nodes = materialise(local_roots.groupBy("node").agg(*root_aggregates), "roots")
    root_edges = nodes.select("low", F.explode("roots").alias("high")).filter(
        "low != high"
    )
    merged_roots = representatives(root_edges, links_at_once).withColumnRenamed(
        "node", "low"
    )
    root = F.coalesce("root", "low").alias("root")
    return materialise(
        nodes.join(merged_roots, "low", "left").select("node", root), "roots"
    )


def connected_components(
    links: DataFrame, links_at_once: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Label each `node` of the materialised edges with the smallest node id in its `component`."""
    component_id = F.min("node").alias("component")
    labels = with_group_aggregates(
        representatives(links, links_at_once), ["root"], [component_id], "node"
    )
    return labels.select("node", "component")
