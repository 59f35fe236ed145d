"""Linear-time detection of cliques within very large groups of near-duplicates.

A group's centroid ``C`` is the set of shingles found in the majority of a small sample of its
members. If two texts together are missing ``m`` of its shingles and contain ``e`` extra ones, their
Jaccard similarity is at least ``(|C| - m) / (|C| + e)``. Texts that each deviate from the centroid by
at most half of what the threshold allows are therefore all linked to each other. This clique is the
group's *core*, and its members need no pairwise comparison.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.llm.batches import sorted_distinct, with_arrow_columns
from fieldcheck.llm.words import Words
from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.checkpoints import checkpoint_to_parquet

NUM_VOTERS = 7


def find_cores(
    members_df: DataFrame, shingle_words: int, threshold: float
) -> DataFrame:
    """Find each group's core, given ``crowd`` (the group key), ``node``, ``copies`` and ``text``.

    Returns one row per core ``node``, with its number of ``links`` within the core and the core's
    minimum node as ``root``.
    """
    members_df = checkpoint_to_parquet(members_df)
    sample_window = Window.partitionBy("crowd").orderBy(F.xxhash64("node"))
    sample_df = members_df.withColumn("lot", F.row_number().over(sample_window)).filter(
        F.col("lot") <= NUM_VOTERS
    )
    sample_texts_df = sample_df.groupBy("crowd").agg(
        F.collect_list("text").alias("texts")
    )
    centroids_df = with_arrow_columns(
        sample_texts_df,
        partial(_compute_centroids, shingle_words),
        "centre binary",
        "texts",
    )
    members_df = Lookup(centroids_df.drop("texts"), ["crowd"]).attach(members_df)
    check_proximity = partial(_are_near_centroids, shingle_words, threshold)
    flagged_df = with_arrow_columns(
        members_df, check_proximity, "is_close boolean", "text", "centre"
    )
    core_df = checkpoint_to_parquet(
        flagged_df.filter("is_close").select("crowd", "node", "copies")
    )
    totals_df = core_df.groupBy("crowd").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    joined_df = Lookup(totals_df, ["crowd"], "total").attach(core_df)
    return joined_df.selectExpr("node", "total - copies AS links", "root")


def _shingle_sets(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    shingles, offsets = Words(texts).shingles(shingle_words)
    return [
        sorted_distinct(text_shingles)
        for text_shingles in np.split(shingles, offsets[1:-1])
    ]


def _compute_centroids(shingle_words: int, votes: pa.Array) -> tuple:
    def compute_centroid(texts: pa.Array) -> bytes:
        shingles, doc_freqs = np.unique_counts(
            np.concatenate(_shingle_sets(shingle_words, texts))
        )
        return np.sort(shingles[2 * doc_freqs > len(texts)]).tobytes()

    return ([compute_centroid(texts.values) for texts in votes],)


def _are_near_centroids(
    shingle_words: int, threshold: float, texts: pa.Array, centres: pa.Array
) -> tuple:
    def is_near_centroid(shingles: np.ndarray, packed_centroid: pa.Scalar) -> bool:
        centroid = np.frombuffer(packed_centroid.as_py(), np.uint64)
        union_size = len(sorted_distinct(np.concatenate([shingles, centroid])))
        num_missing = union_size - len(shingles)
        num_extra = union_size - len(centroid)
        return (len(centroid) - 2 * num_missing) / (
            len(centroid) + 2 * num_extra
        ) >= threshold

    return (list(map(is_near_centroid, _shingle_sets(shingle_words, texts), centres)),)
