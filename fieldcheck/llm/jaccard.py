"""Similarity self-join of documents on the Jaccard similarity of their word n-grams.

Implements the Chosen Path join of Christiani, Pagh and Sivertsen (2018). Each distinct text's
shingle set is reduced to a signature of ``NUM_MINHASHES`` MinHash values; the fraction that match
between two texts estimates their similarity. Each run starts with all texts in one bucket and
splits it recursively: the bucket samples signature positions, and texts that match at a sampled
position go to the same child bucket. A bucket samples ``1 / threshold`` positions on average, so a
similar pair is expected to share one bucket at every depth.

Splitting stops once a bucket is small or too homogeneous to benefit. Its members are then compared
pairwise in bounded tiles: first by MinHash, then by exact shingle overlap for the remaining
candidates. A pair is counted only in the first bucket it shares. Runs are repeated until a pair
exactly at the threshold is found with the target recall, given the depth reached.

Pairwise comparison is quadratic for a very large group of near-duplicates. Pairs within the group's
core, which :mod:`fieldcheck.llm.cores` proves to match, are therefore counted without comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.functions.quoting import working_name
from fieldcheck.llm import tiles
from fieldcheck.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    with_arrow_columns,
)
from fieldcheck.llm.cores import find_cores
from fieldcheck.llm.words import Words
from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.checkpoints import checkpoint_to_parquet
from fieldcheck.runtime.control import union_all

NUM_MINHASHES = 128

# A text adds 1 to its bucket's load, plus 1 for each multiple of this many shingles.
_SHINGLES_PER_WEIGHT = 1024
# The initial run count assumes this depth; more runs are added if a bucket goes deeper.
_EXPECTED_DEPTH = 4
# At this depth a bucket is compared pairwise regardless of its contents.
_MAX_DEPTH = 32
# Stop splitting a bucket that fits in this many parts: comparing it is cheaper than another level.
_SMALL_BUCKET_PARTS = 3
# Also stop splitting once a bucket's mean similarity reaches this fraction of the join threshold.
_HOMOGENEITY_THRESHOLD = 0.85
_MINHASHES_FOR_MEAN = 32
_CELLS_PER_PRODUCT = 1 << 21


@dataclass(frozen=True)
class JoinSettings:
    """Join parameters. Texts match if their shingle sets have Jaccard similarity >= ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    bucket_limit: int = 1024
    seed: int = 0

    def __post_init__(self):
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-9):
            raise ValueError(
                "the threshold must lie from 0.2 to 1, and the recall between 0 and 1"
            )

    def least_shared_tokens(self) -> int:
        """Return the MinHash matches a candidate needs, using 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._shared_token_odds()), (1 - self.recall) / 100
            )
        )

    def runs_needed(self, depth: int) -> int:
        """Return the runs needed to reach the target recall when buckets are split to ``depth``."""
        frac_part, int_part = math.modf(1 / self.threshold)
        p_match = np.arange(NUM_MINHASHES + 1) / NUM_MINHASHES
        p_survive = np.ones(NUM_MINHASHES + 1)
        for _ in range(depth):
            p_miss = 1 - p_match * p_survive
            p_survive = 1 - p_miss**int_part * (1 - frac_part + frac_part * p_miss)
        p_survive[: self.least_shared_tokens()] = 0
        match_pmf, num_runs = self._shared_token_odds(), 1
        while match_pmf @ (1 - p_survive) ** num_runs > 1 - self.recall:
            num_runs += 1
        return num_runs

    def _shared_token_odds(self) -> np.ndarray:
        """Return the binomial PMF of the MinHash match count for a pair exactly at the threshold."""
        p = self.threshold
        counts = range(NUM_MINHASHES + 1)
        return np.array(
            [
                math.comb(NUM_MINHASHES, k) * p**k * (1 - p) ** (NUM_MINHASHES - k)
                for k in counts
            ]
        )


class JaccardJoin:
    """Finds near-duplicates in ``docs``, which must have ``doc_id`` and ``text`` columns.

    Pairs below the threshold never match. Texts are compared in full, and a text shorter than one
    shingle is treated as a single shingle. Null texts and texts with no words match nothing.
    Identical rows count as duplicates of each other. A null ``doc_id`` sorts last. Empty input
    produces empty results.
    """

    def __init__(self, docs: DataFrame, settings: JoinSettings = JoinSettings()):
        self._docs = docs
        self._digest = working_name("digest")
        texts = docs.select(
            F.col("doc_id").alias("id"), _digest().alias("digest"), "text"
        )
        minhash_fn = partial(_compute_minhashes, settings)
        schema = "tokens array<int>, sketch binary, weight int"
        signatures = with_arrow_columns(
            texts, minhash_fn, schema, "text", piece_size=1 << 18
        )
        nodes = tiles.distinct_nodes(signatures.filter("weight > 0").drop("text"))
        self._verdict = working_name("verdict")
        self._copies = working_name("copies")
        clusters = tiles.classes(nodes, _find_edges(nodes, texts, settings)).select(
            "digest",
            F.col("copies").alias(self._copies),
            F.struct("class_id", "n_links", "leads").alias(self._verdict),
        )
        self._verdicts = Lookup(clusters, ["digest"], self._copies)

    def classes(self) -> DataFrame:
        """Add ``n_links`` (count of direct matches) and ``class_id`` (minimum id in the cluster).

        Existing columns with these names are replaced; all others pass through.
        """
        cluster = F.col(self._verdict)
        columns = {
            "class_id": F.coalesce(cluster["class_id"], "doc_id"),
            "n_links": F.coalesce(cluster["n_links"], F.lit(0)),
        }
        return self._judged().withColumns(columns).drop(self._digest, self._verdict)

    def survivors(self) -> DataFrame:
        """Deduplicate to the row with the lowest ``doc_id`` per cluster, with columns unchanged."""
        clustered = self._judged()
        cluster = F.col(self._verdict)
        is_canonical = cluster["leads"] & cluster["class_id"].eqNullSafe(
            F.col("doc_id")
        )
        canonical_docs = clustered.filter(is_canonical).dropDuplicates([self._digest])
        return (
            clustered.filter(cluster.isNull())
            .union(canonical_docs)
            .drop(self._digest, self._verdict)
        )

    def _judged(self) -> DataFrame:
        hashed_docs = self._docs.withColumn(self._digest, _digest())
        return self._verdicts.attach(hashed_docs, on=[self._digest]).drop(self._copies)


def _digest() -> Column:
    return F.unhex(F.substring(F.sha2("text", 256), 1, 32))


def _find_edges(
    nodes: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the edges from cores and tile comparisons, in the format ``tiles.classes`` expects."""
    buckets = _assign_buckets(nodes, settings)
    cores = _find_bucket_cores(
        buckets.filter(F.col("parts") > _SMALL_BUCKET_PARTS), nodes, texts, settings
    )
    members = _get_non_singleton_members(buckets, nodes)
    tiled = (
        tiles.assign_tiles(members)
        if cores is None
        else _assign_tiles_with_cores(cores, members, buckets)
    )
    minhash_filter = partial(_find_pairs_by_minhash, settings.least_shared_tokens())
    tile_assignments = F.collect_list(F.struct(*tiles.TILE_SORT_KEY, "earlier")).alias(
        "places"
    )
    candidates = (
        tiles.screen(tiled, minhash_filter, "earlier")
        .groupBy("node")
        .agg(tile_assignments)
    )
    candidate_texts = (
        _with_texts(candidates, nodes, texts)
        .selectExpr("*", "inline(places)")
        .drop("places")
    )
    edges = tiles.link(candidate_texts, partial(_find_pairs_by_jaccard, settings))
    return edges if cores is None else edges.unionByName(cores)


def _assign_buckets(nodes: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return one row per ``node`` and leaf ``bucket``, over enough runs to reach the target recall."""
    leaf_buckets: list[DataFrame] = []
    completed_runs, depth = 0, _EXPECTED_DEPTH
    while (required_runs := settings.runs_needed(depth)) > completed_runs:
        root_buckets_sql = (
            f"explode(sequence({completed_runs}L, {required_runs - 1}L)) AS bucket"
        )
        levels = _split_buckets(
            nodes.selectExpr("node", "tokens", "weight", root_buckets_sql), settings
        )
        leaf_buckets += levels
        completed_runs = required_runs
        depth = max(depth, len(levels))
    return union_all(leaf_buckets)


def _split_buckets(members: DataFrame, settings: JoinSettings) -> list[DataFrame]:
    """Split buckets into leaves. Return ``node``, ``bucket`` and ``parts`` for each depth."""
    levels: list[DataFrame] = []
    while True:
        members = _assign_child_buckets(members, settings)
        bucket_loads = members.groupBy("bucket").agg(F.sum("weight").alias("load"))
        oversized_lookup = Lookup(
            bucket_loads.filter(F.col("load") > settings.bucket_limit),
            ["bucket"],
            "load",
        )
        if not oversized_lookup.size_bytes:
            return [*levels, members.selectExpr("node", "bucket", "1L AS parts")]
        members = oversized_lookup.attach(members)
        small_buckets = members.filter("load IS NULL").selectExpr(
            "node", "bucket", "1L AS parts"
        )
        members = checkpoint_to_parquet(members.filter("load IS NOT NULL").drop("load"))
        leaf_lookup = Lookup(
            _find_homogeneous_buckets(members, len(levels) + 1, settings),
            ["bucket"],
            "size",
        )
        members = leaf_lookup.attach(members)
        levels.append(
            small_buckets.union(
                members.filter("parts IS NOT NULL").select(small_buckets.columns)
            )
        )
        members = members.filter("parts IS NULL")
        if members.isEmpty():
            return levels


def _assign_child_buckets(members: DataFrame, settings: JoinSettings) -> DataFrame:
    """Assign each member to one child bucket per signature position sampled by its bucket."""
    frac_part, int_part = math.modf(1 / settings.threshold)
    uniform = F.xxhash64(F.lit(settings.seed), "bucket") / 2.0**64 + 0.5
    samples = F.sequence(F.lit(1), int(int_part) + (uniform < frac_part).cast("int"))
    path_hash = F.xxhash64(F.lit(settings.seed), "bucket", "sample")
    minhash = F.col("tokens")[F.pmod(path_hash, NUM_MINHASHES).cast("int")]
    return members.withColumn("sample", F.explode(samples)).select(
        "node", "tokens", "weight", F.xxhash64(path_hash, minhash).alias("bucket")
    )


def _find_homogeneous_buckets(
    members: DataFrame, depth: int, settings: JoinSettings
) -> DataFrame:
    """Return the oversized buckets that need no further splitting, with ``size`` and ``parts``.

    Each MinHash's low bit acts as a random sign. The squared mean sign at a position estimates the
    fraction of member pairs that match there, which is the bucket's mean similarity.
    """
    positions = [
        (depth * _MINHASHES_FOR_MEAN + i) % NUM_MINHASHES
        for i in range(_MINHASHES_FOR_MEAN)
    ]
    sum_squares_sql = " + ".join(
        f"pow(2 * sum(tokens[{pos}] & 1) / count(*) - 1, 2)" for pos in positions
    )
    min_similarity = (
        _HOMOGENEITY_THRESHOLD * settings.threshold if depth < _MAX_DEPTH else 0
    )
    return (
        members.groupBy("bucket")
        .agg(
            F.expr("count(*) AS size"),
            F.expr(
                f"least(count(*), ceil(sum(weight) / {settings.bucket_limit})) AS parts"
            ),
            F.expr(f"({sum_squares_sql}) / {_MINHASHES_FOR_MEAN} AS mean_similarity"),
        )
        .filter(
            (F.col("parts") <= _SMALL_BUCKET_PARTS)
            | (F.col("mean_similarity") >= min_similarity)
        )
        .drop("mean_similarity")
    )


def _get_non_singleton_members(buckets: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the members of non-singleton buckets, each with its sketch and ``earlier`` buckets."""
    # Large buckets are never singletons, so also partition them by node to avoid window skew.
    bucket_window = Window.partitionBy(
        "bucket", F.when(F.col("parts") > 1, F.col("node"))
    )
    return (
        buckets.withColumn("size", F.count("*").over(bucket_window))
        .filter("size > 1 OR parts > 1")
        .groupBy("node")
        .agg(F.expr("sort_array(collect_list(struct(bucket, parts))) AS buckets"))
        .join(nodes.select("node", "sketch"), "node")
        .selectExpr("node", "sketch", "buckets", "posexplode(buckets) AS (place, own)")
        .selectExpr(
            "node", "sketch", "own.*", "slice(buckets.bucket, 1, place) AS earlier"
        )
    )


def _find_bucket_cores(
    large_buckets: DataFrame, nodes: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame | None:
    """Find cores among the members of ``large_buckets``, or return None if it is empty.

    A near-duplicate group spans many buckets. Its minimum node is in most, so it is the group key.
    """
    if large_buckets.isEmpty():
        return None
    bucket_stats = large_buckets.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    members = Lookup(bucket_stats, ["bucket"], "size").attach(large_buckets)
    node_groups = members.groupBy("node").agg(
        F.mode("leader", deterministic=True).alias("crowd")
    )
    return find_cores(
        _with_texts(node_groups, nodes, texts),
        settings.shingle_words,
        settings.threshold,
    )


def _assign_tiles_with_cores(
    cores: DataFrame, members: DataFrame, buckets: DataFrame
) -> DataFrame:
    """Assign tiles so that a bucket's largest core is compared only with its other members.

    Each core is also appended to ``earlier``, so pairs within a core are skipped in every tile.
    """
    node_cores = cores.select("node", F.xxhash64("root").alias("core"))
    bucket_cores = buckets.filter("parts > 1").join(node_cores, "node", "left")
    layouts = (
        bucket_cores.groupBy("bucket", "parts", "core")
        .count()
        .groupBy("bucket", "parts")
        .agg(
            F.expr("sum(count) AS size"),
            F.expr(
                "max(struct(count, core)) FILTER (WHERE core IS NOT NULL) AS largest"
            ),
        )
        .selectExpr(
            "bucket",
            "size",
            "largest.core AS main_core",
            "ceil(parts * largest.count / size) AS core_parts",
            "ceil(parts * (size - largest.count) / size) AS other_parts",
        )
    )
    with_layout = Lookup(layouts, ["bucket"], "size").attach(
        members.join(node_cores, "node", "left")
    )
    updated_columns = {
        "parts": F.coalesce("other_parts", "parts"),
        "earlier": F.array_compact(F.array_append("earlier", F.col("core"))),
    }
    tiled = tiles.assign_tiles(
        with_layout.withColumns(updated_columns),
        "nvl(core_parts, 0)",
        "core = main_core",
    )
    return tiled.select(*tiles.TILE_SORT_KEY, "node", "sketch", "earlier")


def _with_texts(df: DataFrame, nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Add ``copies`` and ``text`` to a DataFrame with one row per ``node``."""
    by_digest = df.join(nodes.select("node", "digest", "first_id", "copies"), "node")
    return (
        Lookup(by_digest, ["digest"], "copies")
        .attach(texts)
        .filter("node IS NOT NULL AND id <=> first_id")
        .select(*df.columns, "copies", "text")
        .dropDuplicates(["node"])
    )


def _compute_minhashes(settings: JoinSettings, texts: pa.Array) -> tuple:
    """Compute each text's MinHash signature, sketch and weight (empty and 0 if it has no words).

    Buckets split on 32 bits of a MinHash to keep accidental collisions rare. The sketch shuffled
    to the buckets keeps 8 bits of each, which is enough to count matches.
    """
    shingles, offsets = Words(texts).shingles(settings.shingle_words)
    counts = np.diff(offsets)
    starts = offsets[:-1][counts > 0]
    odd_hashes = shingles | 1
    factors = np.random.default_rng(settings.seed).integers(
        1 << 64, size=NUM_MINHASHES, dtype=np.uint64
    )
    minhashes = np.column_stack(
        [np.minimum.reduceat(odd_hashes * factor, starts) for factor in factors | 1]
    )
    signatures = (minhashes >> 1).astype(np.int32).ravel()
    bounds = lengths_to_offsets((counts > 0) * NUM_MINHASHES)
    weights = (counts > 0) + counts // _SHINGLES_PER_WEIGHT
    return (
        to_list_array(signatures, bounds),
        to_binary_array(signatures.astype(np.uint8), bounds),
        weights,
    )


def _find_pairs_by_minhash(least_shared: int, tile: tiles.Tile) -> Iterator[tuple]:
    sketches = flatten_bytes(tile.rows["sketch"])[0].reshape(-1, NUM_MINHASHES).T.copy()
    left = sketches[:, tile.left, None]
    right = sketches[:, None, tile.right]
    chunk_size = max(1, _CELLS_PER_PRODUCT // right.size)
    match_counts = [
        (left[:, start : start + chunk_size] == right)
        .view(np.uint8)
        .sum(axis=0, dtype=np.uint8)
        for start in range(0, tile.left.stop, chunk_size)
    ]
    yield from _filter_new_pairs(tile, np.concatenate(match_counts) >= least_shared)


def _find_pairs_by_jaccard(settings: JoinSettings, tile: tiles.Tile) -> Iterator[tuple]:
    intersections, set_sizes = _count_intersections(
        tile, *Words(tile.rows["text"]).shingles(settings.shingle_words)
    )
    unions = set_sizes[tile.left, None] + set_sizes[tile.right] - intersections
    yield from _filter_new_pairs(tile, intersections / unions >= settings.threshold)


def _filter_new_pairs(tile: tiles.Tile, is_similar: np.ndarray) -> Iterator[tuple]:
    """Yield the tile's similar pairs that do not share an earlier bucket."""
    if tile.left == tile.right:
        np.fill_diagonal(is_similar, False)
    if is_similar.any():
        prior_collisions, _ = _count_intersections(
            tile, *flatten_lists(tile.rows["earlier"])
        )
        yield tile.pairs(is_similar & (prior_collisions == 0))


def _count_intersections(
    tile: tiles.Tile, values: np.ndarray, offsets: np.ndarray
) -> tuple:
    """Return the intersection size of each left/right row pair, and each row's distinct count.

    Values that occur only once are excluded from the incidence matrix product.
    """
    row_count = len(offsets) - 1
    order = np.argsort(values)
    values = values[order]
    row_ids = offsets_to_segment_ids(offsets)[order]
    is_first = np.ones(len(values) + 1, bool)
    np.not_equal(values[1:], values[:-1], out=is_first[1:-1])
    is_singleton = is_first[:-1] & is_first[1:]
    set_sizes = np.bincount(row_ids[is_singleton], minlength=row_count).astype(float)
    column_ids = np.cumsum(is_first[:-1][~is_singleton]) - 1
    row_ids = row_ids[~is_singleton]
    column_count = int(column_ids[-1]) + 1 if len(column_ids) else 0
    intersections = np.zeros((tile.left.stop, row_count - tile.right.start))
    chunk_size = max(1, _CELLS_PER_PRODUCT // row_count)
    for start in range(0, column_count, chunk_size):
        chunk = slice(*np.searchsorted(column_ids, (start, start + chunk_size)))
        incidence = np.zeros(
            (row_count, min(chunk_size, column_count - start)), np.float32
        )
        incidence[row_ids[chunk], column_ids[chunk] - start] = 1
        intersections += incidence[tile.left] @ incidence[tile.right].T
        set_sizes += incidence.sum(axis=1)
    return intersections, set_sizes
