"""Tiled pairwise comparison within groups of any size, without materialising all pairs.

Each group is hash-partitioned into parts, and a bounded tile compares one part with itself or with
another. A tile emits one row per linked member, with its link count and the root of its local
component. This is sufficient to compute total link counts and connected components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.operators.components import connected_components, min_reachable_node
from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.checkpoints import checkpoint_to_parquet

TILE_KEY = ("bucket", "left_part", "right_part")
TILE_SORT_KEY = (*TILE_KEY, "part")


@dataclass(frozen=True)
class Tile:
    """The ``rows`` of a tile, with the ``left`` and ``right`` slices to compare."""

    rows: pa.RecordBatch
    left: slice
    right: slice

    def pairs(
        self, is_match: np.ndarray, row_offset: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert a left-by-right match matrix to row index pairs, returning each pair once."""
        left, right = np.divmod(np.flatnonzero(is_match), is_match.shape[1])
        left += row_offset
        right += self.right.start
        is_ordered = left < right
        return left[is_ordered], right[is_ordered]


PairFinder = Callable[[Tile], Iterator[tuple[np.ndarray, np.ndarray]]]


def assign_tiles(
    members: DataFrame, core_parts: str = "0", is_in_core: str = "FALSE"
) -> DataFrame:
    """Hash each ``node`` to one of its ``bucket``'s ``parts`` and replicate it to that part's tiles.

    A bucket's core members do not need to be compared with each other. They are assigned to
    ``core_parts`` additional parts, which are compared only with the non-core parts.
    """
    part_expr = f"IF({is_in_core}, parts + pmod(lot, {core_parts}), pmod(lot, parts))"
    num_tiles_expr = f"int(parts + IF({is_in_core}, 0, {core_parts}))"
    return (
        members.selectExpr("*", "xxhash64(node) AS lot")
        .selectExpr("*", f"int({part_expr}) AS part")
        .selectExpr(
            "*", f"posexplode(array_repeat(0, {num_tiles_expr})) AS (other, filler)"
        )
        .selectExpr(
            "*",
            "least(part, other) AS left_part",
            "greatest(part, other) AS right_part",
        )
        .drop("parts", "lot", "other", "filler")
    )


def screen(placed: DataFrame, find_pairs: PairFinder, *carried: str) -> DataFrame:
    """Return the tile sort key, ``node`` and ``carried`` columns of rows matched in their tile."""
    columns = [*TILE_SORT_KEY, "node", *carried]

    def filter_matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            is_matched = np.zeros(len(batch), bool)
            for offset, tile in _iter_tiles(batch):
                for left, right in find_pairs(tile):
                    is_matched[offset + left] = is_matched[offset + right] = True
            yield batch.select(columns).filter(is_matched)

    return _partition_by_tile(placed).mapInArrow(
        filter_matched, placed.select(columns).schema
    )


def link(placed: DataFrame, find_pairs: PairFinder) -> DataFrame:
    """Return one row per tile and linked ``node``.

    ``links`` sums the ``copies`` of its neighbours, and ``root`` is its component root in the tile.
    """

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _align_batches_to_tiles(batches):
            nodes = batch["node"].to_numpy()
            copies = batch["copies"].to_numpy()
            link_counts = np.zeros(len(batch), np.int64)
            roots = np.arange(len(batch))
            for offset, tile in _iter_tiles(batch):
                tile_roots = np.arange(len(tile.rows))
                for left, right in find_pairs(tile):
                    np.add.at(link_counts, offset + left, copies[offset + right])
                    np.add.at(link_counts, offset + right, copies[offset + left])
                    tile_roots = min_reachable_node(
                        len(tile_roots), tile_roots[left], tile_roots[right]
                    )[tile_roots]
                roots[offset : offset + len(tile_roots)] = offset + tile_roots
            result = pa.record_batch(
                {"node": nodes, "links": link_counts, "root": nodes[roots]}
            )
            yield result.filter(link_counts > 0)

    return _partition_by_tile(placed).mapInArrow(
        count_links, "node bigint, links bigint, root bigint"
    )


def distinct_nodes(rows: DataFrame) -> DataFrame:
    """Deduplicate rows by ``digest``, assign ``node`` ids and checkpoint the result.

    ``copies`` is the row count and ``first_id`` the minimum id. Other columns take their first value.
    """
    other_aggs = (
        F.first(name).alias(name)
        for name in rows.columns
        if name not in ("id", "digest")
    )
    nodes = rows.groupBy("digest").agg(
        F.count("*").alias("copies"), F.min("id").alias("first_id"), *other_aggs
    )
    return checkpoint_to_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )


def classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each node that has a link or a duplicate to its connected component.

    Returns ``digest``, ``copies``, ``n_links`` (the number of other rows linked directly),
    ``class_id`` (the minimum id in the component) and ``leads``, which is true for one
    representative node per component, a node with that id.
    """
    links = checkpoint_to_parquet(links)
    edges = links.filter("node != root").selectExpr("root AS a", "node AS b")
    members = checkpoint_to_parquet(
        nodes.select("node", "digest", "copies", "first_id")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .filter("links IS NOT NULL OR copies > 1")
        .join(connected_components(edges), "node", "left")
        .withColumn("component", F.coalesce("component", "node"))
    )
    representatives = members.groupBy("component").agg(
        F.expr("min(struct(first_id IS NULL, first_id, digest)) AS leader"),
        F.expr("count(*) AS members"),
    )
    return (
        Lookup(representatives, ["component"], "members")
        .attach(members)
        .selectExpr(
            "digest",
            "copies",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "leader.first_id AS class_id",
            "leader.digest = digest AS leads",
        )
    )


def _partition_by_tile(placed: DataFrame) -> DataFrame:
    # Comparison is expensive relative to the data size, so small partitions must not be coalesced.
    num_partitions = int(placed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return placed.repartition(num_partitions, *TILE_KEY).sortWithinPartitions(
        *TILE_SORT_KEY
    )


def _tile_starts(batch: pa.RecordBatch) -> list[int]:
    key_changes = [np.diff(batch[name].to_numpy()) != 0 for name in TILE_KEY]
    return [0, *(np.flatnonzero(np.any(key_changes, axis=0)) + 1).tolist()]


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans two batches."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        last_tile_start = _tile_starts(batch)[-1]
        pending = [batch[last_tile_start:]]
        if last_tile_start:
            yield batch[:last_tile_start]
    yield from pending


def _iter_tiles(batch: pa.RecordBatch) -> Iterator[tuple[int, Tile]]:
    """Yield ``(row offset, tile)`` for each tile in the batch with at least one pair to compare."""
    left_part, right_part, part = (batch[name].to_numpy() for name in TILE_SORT_KEY[1:])
    for start, stop in pairwise([*_tile_starts(batch), len(batch)]):
        size = stop - start
        left_size = int(np.count_nonzero(part[start:stop] == left_part[start]))
        right = slice(0 if left_part[start] == right_part[start] else left_size, size)
        if size > 1 and left_size and right.start < size:
            yield start, Tile(batch.slice(start, size), slice(0, left_size), right)
