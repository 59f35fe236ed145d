"""Exact substring deduplication of a corpus using suffix arrays.

A *window* is ``min_bytes`` consecutive bytes of one text. Windows are sharded by anchor, so equal
windows are co-located. Each shard adds its windows in batches to a log-structured suffix index
(:mod:`fieldcheck.llm.suffix_index`), which compares them byte by byte. Hashes are used only for
partitioning, never to confirm a match, so the result is exact.

Three optimisations keep the shuffle close to the size of the repeated text and bound each shard:

- A window whose anchor occurs only once in the corpus is unique, so its bytes are not shuffled.
- Each run of windows is shuffled as one *segment* of bytes (the ``stretch`` column). Segments are
  deduplicated before indexing.
- Windows with a skewed anchor are repartitioned by more of their bytes, and finally by all of them.

Only runs of unique windows are joined back to the texts, so a passage with a million copies adds
no rows to that join.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.quoting import working_name
from fieldcheck.llm.anchors import iter_anchor_runs
from fieldcheck.llm.batches import (
    flatten_bytes,
    limit_arrow_batch_size,
    lengths_to_offsets,
    concat_ranges,
    with_arrow_columns,
)
from fieldcheck.llm.suffix_index import HEAD_BYTES, SuffixIndex
from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.checkpoints import checkpoint_to_parquet
from fieldcheck.runtime.control import union_all

# A window takes about four bytes of a shard, which gives roughly eight batches per shard.
_SHARD_BYTES_PER_BATCHED_WINDOW = 32

# The key includes a content hash to distinguish texts with null or duplicate ids.
_TEXT_KEY = ["doc_id", "version"]
_POSITION_SCHEMA = "doc_id bigint, version bigint, start int"
_UNIQUE_RUNS_SCHEMA = f"{_POSITION_SCHEMA}, stop int"
_RESULT_SCHEMA = "removed array<struct<start: int, end: int>>, kept binary"


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove every substring of ``text`` of at least ``min_bytes`` bytes that occurs more than once.

    Adds ``removed``, the maximal removed ranges as end-exclusive UTF-8 byte offsets, and ``kept``,
    the remaining bytes. A range may end inside a character. All occurrences are removed, including
    overlapping ones and those within a single text. Matches are computed on the original input and
    never span texts.

    Null text is treated as empty, and texts shorter than ``min_bytes`` are unchanged. All rows are
    preserved, even with a null or duplicate ``doc_id``, and duplicate rows count as repeats of each
    other. Empty input gives empty output. Other columns pass through, except that existing
    ``removed`` and ``kept`` columns are overwritten.
    """
    if min_bytes < HEAD_BYTES:
        raise ValueError(f"min_bytes must be at least {HEAD_BYTES}")
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS version", "text"
    )
    texts = texts.filter(F.octet_length("text") >= min_bytes)

    anchor_lookup = Lookup(
        _merge_adjacent_runs(_find_unique_anchor_runs(texts, min_bytes)), _TEXT_KEY
    )
    segments = _extract_candidate_segments(anchor_lookup.attach(texts), min_bytes)
    segments = _rebalance_segments(segments, min_bytes, limit=shard_bytes // 4)
    unmatched_runs = _find_unique_runs(segments, min_bytes, shard_bytes)
    anchor_runs = anchor_lookup.table.selectExpr(
        *_TEXT_KEY, "inline(arrays_zip(starts, stops))"
    )

    version, starts, stops = map(working_name, ("version", "starts", "stops"))
    unique_lookup = Lookup(
        _merge_adjacent_runs(unmatched_runs.union(anchor_runs)).toDF(
            *_TEXT_KEY, starts, stops
        ),
        _TEXT_KEY,
    )
    joined_df = unique_lookup.attach(
        docs.withColumn(version, F.xxhash64("text")), on=["doc_id", version]
    )
    result_df = with_arrow_columns(
        joined_df,
        partial(_remove_repeats, min_bytes),
        _RESULT_SCHEMA,
        "text",
        starts,
        stops,
    )
    return result_df.drop(version, starts, stops)


def _find_unique_anchor_runs(texts: DataFrame, min_bytes: int) -> DataFrame:
    def count_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = flatten_bytes(batch["text"])
            for runs in iter_anchor_runs(data, offsets, min_bytes):
                anchors, first_idx, counts = np.unique(
                    runs.anchor, return_index=True, return_counts=True
                )
                rows = np.searchsorted(offsets, runs.start[first_idx], side="right") - 1
                start = runs.start[first_idx] - offsets[rows]
                stop = runs.stop[first_idx] - offsets[rows]
                extra_columns = {
                    "stop": np.int32(stop),
                    "anchor": anchors,
                    "copies": counts,
                }
                yield _build_position_batch(batch, rows, start, **extra_columns)

    anchors_df = texts.mapInArrow(
        count_anchors, f"{_UNIQUE_RUNS_SCHEMA}, anchor bigint, copies bigint"
    )
    return _sum_copies_by_key(anchors_df, "anchor").filter("copies = 1")


def _extract_candidate_segments(texts: DataFrame, min_bytes: int) -> DataFrame:
    """Return segments for all windows outside each text's unique runs (``starts``, ``stops``)."""

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passages, row_indices, passage_starts = [], [], []
            for row_idx, (text, *runs) in enumerate(
                _iter_texts_with_runs(*batch.select(columns[2:]).columns)
            ):
                for start, end in _iter_non_unique_ranges(*runs, len(text), min_bytes):
                    passages.append(text[start:end])
                    row_indices.append(row_idx)
                    passage_starts.append(start)
            data, offsets = b"".join(passages), lengths_to_offsets(
                [*map(len, passages)]
            )
            row_indices = np.array(row_indices)
            shifts = np.array(passage_starts) - offsets[:-1]
            for runs in iter_anchor_runs(
                np.frombuffer(data, np.uint8), offsets, min_bytes
            ):
                bounds = zip(runs.start.tolist(), (runs.stop + min_bytes - 1).tolist())
                encoded = pa.array(
                    [data[a:b] for a, b in bounds], pa.binary()
                ).dictionary_encode()
                _, first_idx, counts = np.unique(
                    encoded.indices, return_index=True, return_counts=True
                )
                passage_idx = (
                    np.searchsorted(offsets, runs.start[first_idx], side="right") - 1
                )
                yield _build_position_batch(
                    batch,
                    row_indices[passage_idx],
                    runs.start[first_idx] + shifts[passage_idx],
                    lead=np.int32(runs.lead[first_idx]),
                    route=runs.anchor[first_idx],
                    stretch=encoded.dictionary,
                    copies=counts,
                )

    columns = [*_TEXT_KEY, "text", "starts", "stops"]
    is_all_unique = (
        f"starts <=> array(0) AND stops <=> array(octet_length(text) - {min_bytes - 1})"
    )
    schema = (
        f"{_POSITION_SCHEMA}, lead int, route bigint, stretch binary, copies bigint"
    )
    return (
        texts.filter(f"NOT ({is_all_unique})")
        .select(columns)
        .mapInArrow(extract_segments, schema)
    )


def _rebalance_segments(segments: DataFrame, min_bytes: int, limit: int) -> DataFrame:
    """Deduplicate segments and split them so that no ``route`` key exceeds ``limit`` bytes."""
    balanced_dfs: list[DataFrame] = []
    segments = checkpoint_to_parquet(_sum_copies_by_key(segments, "route", "stretch"))
    for width in (max(2, min_bytes // 12), 1):
        route_sizes = segments.groupBy("route").agg(
            F.count("*").alias("crowd"), F.sum(F.length("stretch")).alias("load")
        )
        skewed_routes = Lookup(
            route_sizes.filter(F.col("load") > limit).drop("load"), ["route"], "crowd"
        )
        if not skewed_routes.size_bytes:
            break
        flagged_df = skewed_routes.attach(segments)
        balanced_dfs.append(flagged_df.filter("crowd IS NULL").drop("crowd"))
        split_df = _split_into_bands(
            flagged_df.filter("crowd IS NOT NULL"), min_bytes, width
        )
        segments = checkpoint_to_parquet(
            _sum_copies_by_key(split_df, "route", "stretch")
        )
    return union_all([*balanced_dfs, segments])


def _split_into_bands(segments: DataFrame, min_bytes: int, width: int) -> DataFrame:
    """Split segments into bands of ``width`` windows, keyed by the bytes those windows share.

    A window's band depends on the anchor's offset within it, so equal windows still share a key.
    """
    last_window = f"length(stretch) - {min_bytes}"
    bands = (
        f"sequence(int((lead - ({last_window})) div {width}), int(lead div {width}))"
    )
    return (
        segments.withColumn("band", F.expr(f"explode({bands})"))
        .withColumn("latest", F.expr(f"lead - band * {width}"))
        .withColumn("first", F.expr(f"greatest(latest - {width - 1}, 0)"))
        .selectExpr(
            *_TEXT_KEY,
            "start + first AS start",
            "lead - first AS lead",
            f"xxhash64(route, band, substring(stretch, latest + 1, {min_bytes - width + 1})) route",
            f"substring(stretch, first + 1, least(latest, {last_window}) - first + {min_bytes})"
            " AS stretch",
            "copies",
        )
    )


def _find_unique_runs(
    segments: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Build a suffix index per shard and return the runs of windows that occur only once."""
    batch_size = max(1, shard_bytes // _SHARD_BYTES_PER_BATCHED_WINDOW)

    def find_runs_in_shard(shard: pa.Table) -> pa.Table:
        (batch,) = shard.combine_chunks().to_batches()
        text, offsets = flatten_bytes(batch["stretch"])
        window_counts = np.diff(offsets) - min_bytes + 1
        window_starts = concat_ranges(offsets[:-1], window_counts)
        index = SuffixIndex(text, min_bytes)
        for batch_start in range(0, len(window_starts), batch_size):
            index.add(window_starts[batch_start : batch_start + batch_size])
        is_unique = np.zeros(len(text), bool)
        is_unique[window_starts] = np.repeat(
            batch["copies"].to_numpy() == 1, window_counts
        )
        bounds = np.flatnonzero(np.diff(is_unique & ~index.is_repeated, prepend=False))
        row_indices = np.searchsorted(offsets, bounds[::2], side="right") - 1
        shifts = batch["start"].to_numpy()[row_indices] - offsets[row_indices]
        runs = _build_position_batch(
            batch,
            row_indices,
            bounds[::2] + shifts,
            stop=np.int32(bounds[1::2] + shifts),
        )
        return pa.Table.from_batches([runs])

    (total_bytes,) = segments.agg(F.sum(F.length("stretch"))).first()
    num_shards = (total_bytes or 0) // shard_bytes + 1
    sharded_df = segments.select(
        *_TEXT_KEY,
        "start",
        "stretch",
        "copies",
        F.pmod("route", F.lit(num_shards)).alias("shard"),
    )
    return sharded_df.groupBy("shard").applyInArrow(
        find_runs_in_shard, _UNIQUE_RUNS_SCHEMA
    )


def _sum_copies_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Sum ``copies`` per key. The position columns are meaningful only when the sum is 1."""
    other_aggs = (
        F.min(name).alias(name)
        for name in rows.columns
        if name not in (*keys, "copies")
    )
    return rows.groupBy(*keys).agg(F.sum("copies").alias("copies"), *other_aggs)


def _merge_adjacent_runs(runs: DataFrame) -> DataFrame:
    """Merge adjacent runs and return their sorted ``starts`` and ``stops`` for each text."""
    return (
        runs.groupBy(*_TEXT_KEY)
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list("stop").alias("stops"),
        )
        .selectExpr(
            *_TEXT_KEY,
            "sort_array(array_except(starts, stops)) AS starts",
            "sort_array(array_except(stops, starts)) AS stops",
        )
    )


def _build_position_batch(
    source: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, **extra_columns
) -> pa.RecordBatch:
    """Build a batch from the text keys of ``rows``, their ``start`` offsets and extra columns."""
    keys = {name: source[name].take(rows) for name in _TEXT_KEY}
    return pa.record_batch({**keys, "start": np.int32(start), **extra_columns})


def _iter_texts_with_runs(
    texts: pa.Array, starts: pa.Array, stops: pa.Array
) -> Iterator[tuple]:
    data, offsets = flatten_bytes(texts)
    views = (data.data[a:b] for a, b in zip(offsets.tolist(), offsets[1:].tolist()))
    return zip(views, starts.fill_null([]).to_pylist(), stops.fill_null([]).to_pylist())


def _iter_non_unique_ranges(
    starts: list[int], stops: list[int], text_length: int, min_bytes: int
) -> Iterator[tuple]:
    """Yield the byte range covered by the windows in each gap between a text's unique runs."""
    gaps = zip([0, *stops], [*starts, text_length - min_bytes + 1])
    return ((start, stop + min_bytes - 1) for start, stop in gaps if start < stop)


def _remove_repeats(
    min_bytes: int, texts: pa.Array, starts: pa.Array, stops: pa.Array
) -> tuple:
    removed_ranges, cleaned_texts = [], []
    for text, *runs in _iter_texts_with_runs(texts, starts, stops):
        bounds: list[int] = []
        for start, end in _iter_non_unique_ranges(*runs, len(text), min_bytes):
            if bounds and start <= bounds[-1]:
                bounds[-1] = end
            else:
                bounds += start, end
        removed_ranges.append(list(zip(bounds[::2], bounds[1::2])))
        remaining_ranges = zip([0, *bounds[1::2]], [*bounds[::2], len(text)])
        cleaned_texts.append(
            b"".join(text[start:end] for start, end in remaining_ranges)
        )
    return removed_ranges, cleaned_texts
