"""Compute the connected components of a graph from an edge table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.checkpoints import checkpoint

# Number of edges a task merges in memory at a time (about 100 MB of arrays).
EDGES_PER_CHUNK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edges ``(a, b)`` with its ``component``, a member node's id.

    Uses randomised contraction (Boegeholz, Brand and Todor, 2020): each node is merged into the
    neighbour with the lowest hash. This shrinks the graph by a constant factor, so chains of any
    length take a logarithmic number of progressively smaller iterations. Each task first merges
    its local edges, like a combiner. Once the remaining edges fit in one chunk, a single local
    merge completes the job.
    """
    edges = checkpoint(edges.distinct())
    leader_lookups: list[Lookup] = []
    while edges.count() > EDGES_PER_CHUNK:
        leaders = Lookup(_find_leaders(edges, seed=len(leader_lookups)), ["node"])
        leader_lookups.append(leaders)
        left_contracted_df = leaders.attach(edges, on=["a"]).selectExpr(
            "leader AS a", "b"
        )
        contracted_df = leaders.attach(left_contracted_df, on=["b"]).filter(
            "a != leader"
        )
        edges = checkpoint(
            contracted_df.selectExpr(
                "least(a, leader) AS a", "greatest(a, leader) AS b"
            ).distinct()
        )
    labels_df = _find_leaders(edges.coalesce(1), seed=len(leader_lookups)).toDF(
        "node", "component"
    )
    for leaders in reversed(leader_lookups):
        labels_df = (
            Lookup(labels_df, ["node"])
            .attach(leaders.table, on=["leader"])
            .selectExpr("node", "coalesce(component, leader) AS component")
        )
    return labels_df


def min_reachable_node(
    node_count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node reachable from each node 0, 1, ... via the edges ``(left, right)``."""
    root = np.arange(node_count)
    while (unmerged := root[left] != root[right]).any():
        left = root[left[unmerged]]
        right = root[right[unmerged]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != root[root]).any():
            root = root[root]
    return root


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to its ``leader``: the lowest-hash node connected to it in any chunk."""
    chunk_size = EDGES_PER_CHUNK

    def merge_edges(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, rank_a, rank_b = (
            c.to_numpy() for c in pa.Table.from_batches(chunk).columns
        )
        nodes, first_index, inverse = np.unique(
            np.r_[a, b], return_index=True, return_inverse=True
        )
        ranks = np.r_[rank_a, rank_b][first_index]
        order = np.argsort(ranks)
        root = min_reachable_node(len(nodes), *np.split(np.argsort(order)[inverse], 2))
        nodes, ranks = nodes[order], ranks[order]
        return pa.record_batch(
            {"node": nodes, "leader": nodes[root], "rank": ranks[root]}
        )

    def merge_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk: list[pa.RecordBatch] = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= chunk_size:
                yield merge_edges(chunk)
                chunk = []
        if chunk:
            yield merge_edges(chunk)

    return (
        edges.selectExpr(
            "a", "b", f"xxhash64({seed}, a) AS rank_a", f"xxhash64({seed}, b) AS rank_b"
        )
        .mapInArrow(merge_chunks, "node bigint, leader bigint, rank bigint")
        .groupBy("node")
        .agg(F.expr("min_by(leader, rank) AS leader"))
    )
