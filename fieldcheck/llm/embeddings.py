"""Near-duplicate detection for embeddings by cosine similarity, with no false negatives.

Pairs are prefiltered in int8 and verified in double precision. A unit vector ``x`` is shuffled as
int8 codes, a scale, and the norm ``e`` of its quantisation error. By the Cauchy-Schwarz inequality,
the dot product of two quantised vectors is off by at most ``(1 + e_x) (1 + e_y) - 1``. Each tile
multiplies the codes of two blocks. Full-precision vectors are fetched only for candidate pairs that
could reach the threshold within that bound, and only those pairs are recomputed.

All pairs of blocks are compared, so total work is quadratic in the number of distinct vectors, while
each task's memory use and output stay linear in the size of its two blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.quoting import working_name
from fieldcheck.llm import tiles
from fieldcheck.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    with_arrow_columns,
)
from fieldcheck.operators.lookup import Lookup

_MAX_QUANTISED_VALUE = 127
# Added to each vector's error to cover single-precision rounding when computing the bound.
_ROUNDING_TOLERANCE = 1e-5
# Maximum vector components per block, so blocks of high-dimensional vectors have fewer rows.
_COMPONENTS_PER_BLOCK = 1 << 21
_CELLS_PER_PRODUCT = 1 << 19

_IS_VALID_EMBEDDING = """exists(embedding, x -> x != 0)
    AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"""
_DIGEST = "concat_ws(' ', hex(xxhash64(0, embedding)), hex(xxhash64(1, embedding)))"


def near_duplicates(
    vectors: DataFrame, threshold: float = 0.9, block_rows: int = 8192
) -> DataFrame:
    """Link all pairs of rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Adds ``n_links``, the number of other rows linked directly; ``component_id``, the minimum
    ``vec_id`` in the row's connected component; and ``kept``, true if that is the row's own id.

    Vectors that are null, empty or all zeros, or contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. Identical valid vectors are always linked, so
    duplicate rows get the same result. A null ``vec_id`` sorts last. Empty input produces empty
    output. Other columns pass through, unless replaced by an output column of the same name.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine threshold must lie from -1 to 1")
    digest_col, result_col, copies_col = map(
        working_name, ("digest", "verdict", "copies")
    )
    hashed_df = vectors.withColumn(
        digest_col, F.expr(f"if({_IS_VALID_EMBEDDING}, {_DIGEST}, NULL)")
    )
    valid_df = hashed_df.selectExpr(
        "vec_id AS id", f"{digest_col} AS digest", "embedding"
    )
    valid_df = valid_df.filter("digest IS NOT NULL").withColumn(
        "bucket", F.size("embedding")
    )
    schema = "codes binary, scale float, error float"
    nodes_df = tiles.distinct_nodes(
        with_arrow_columns(valid_df, quantise, schema, "embedding")
    )

    rows_per_block = f"least({block_rows}, ceil({_COMPONENTS_PER_BLOCK} / bucket))"
    block_counts_df = nodes_df.groupBy("bucket").count()
    block_counts_df = block_counts_df.withColumn(
        "parts", F.expr(f"ceil(count / {rows_per_block})")
    )
    quantised_df = Lookup(block_counts_df, ["bucket"], "count").attach(nodes_df)
    quantised_df = quantised_df.select(
        "node", "bucket", "parts", "codes", "scale", "error"
    )
    candidates_df = tiles.screen(
        tiles.assign_tiles(quantised_df), partial(possible_pairs, threshold)
    )
    full_precision_df = nodes_df.select(
        "node", "copies", "codes", "scale", "error", "embedding"
    )
    links = tiles.link(
        candidates_df.join(full_precision_df, "node"),
        partial(_find_similar_pairs, threshold),
    )

    components_df = tiles.classes(nodes_df, links).selectExpr(
        "digest",
        f"copies AS {copies_col}",
        f"struct(class_id, n_links) AS {result_col}",
    )
    component_id = F.coalesce(f"{result_col}.class_id", "vec_id")
    output_cols = {
        "n_links": F.coalesce(f"{result_col}.n_links", F.lit(0)),
        "component_id": component_id,
        "kept": component_id.eqNullSafe(F.col("vec_id")),
    }
    joined_df = Lookup(components_df, ["digest"], copies_col).attach(
        hashed_df, on=[digest_col]
    )
    return joined_df.withColumns(output_cols).drop(digest_col, result_col, copies_col)


def quantise(vectors: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the int8 codes, scale and quantisation error bound of each L2-normalised vector."""
    values, offsets = flatten_lists(vectors)
    starts, lengths = offsets[:-1], np.diff(offsets)
    values = values.astype(np.float64)
    values = (
        values
        / np.repeat(np.maximum.reduceat(abs(values), starts), lengths)
        * _MAX_QUANTISED_VALUE
    )
    codes = np.rint(values)
    scales = np.add.reduceat(values**2, starts) ** -0.5
    errors = (
        scales * np.sqrt(np.add.reduceat((values - codes) ** 2, starts))
        + _ROUNDING_TOLERANCE
    )
    return (
        to_binary_array(codes.astype(np.int8), offsets),
        np.float32(scales),
        np.float32(errors),
    )


def possible_pairs(
    threshold: float, tile: tiles.Tile
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield candidate pairs whose cosine similarity could reach the threshold, based on their codes."""
    codes = (
        flatten_bytes(tile.rows["codes"])[0].view(np.int8).reshape(len(tile.rows), -1)
    )
    # BLAS has no integer matmul, but float sums are exact as long as they fit in the mantissa.
    fits_float32 = codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 1 << 24
    codes = codes.astype(np.float32 if fits_float32 else np.float64)
    scale = tile.rows["scale"].to_numpy()
    norm_bound = 1 + tile.rows["error"].to_numpy()
    right = tile.right
    step = max(1, _CELLS_PER_PRODUCT // (right.stop - right.start))
    for start in range(0, tile.left.stop, step):
        left = slice(start, min(start + step, tile.left.stop))
        bound = codes[left] @ codes[right].T
        bound *= scale[left, None]
        bound *= scale[right]
        bound += norm_bound[left, None] * norm_bound[right]
        yield tile.pairs(bound >= threshold + 1, start)


def _find_similar_pairs(
    threshold: float, tile: tiles.Tile
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    vectors = (
        flatten_lists(tile.rows["embedding"])[0]
        .astype(np.float64)
        .reshape(len(tile.rows), -1)
    )
    # Scaling by a power of two is lossless and keeps the squared norms from overflowing.
    vectors = np.ldexp(vectors, -np.frexp(abs(vectors).max(axis=1, keepdims=True))[1])
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    step = max(1, _CELLS_PER_PRODUCT // vectors.shape[1])
    for left_indices, right_indices in possible_pairs(threshold, tile):
        for start in range(0, len(left_indices), step):
            left = left_indices[start : start + step]
            right = right_indices[start : start + step]
            dot_products = np.einsum("ij,ij->i", vectors[left], vectors[right])
            is_similar = (
                dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
                >= threshold
            )
            yield left[is_similar], right[is_similar]
