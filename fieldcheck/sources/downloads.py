"""Read downloaded exports stored at ``root/<run_ts>/<form_id>/<export_kind>/*``.

Ingestion treats the file with the lowest number in its name as a form's first file. ``file_id`` is
therefore that number followed by a fixed-width hash of the path, which also keeps IDs stable when
new files arrive.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.functions import csv_text
from fieldcheck.functions.quoting import literal
from fieldcheck.operators.exports import EXPORT_KINDS

PART_BYTES = 1 << 20

_HASH_DIGITS = 14
_NUMBER_DIGITS = 38 - _HASH_DIGITS
_BYTE_ORDER_MARK = csv_text.BYTE_ORDER_MARK.encode()


def list_export_folder(spark: SparkSession, root: str) -> DataFrame:
    """List each file's ID, run, form and export kind without opening it."""
    return _scan(spark, root, "binaryFile", EXPORT_KINDS).selectExpr(
        *_file_metadata_exprs("path")
    )


def read_export_folder(
    spark: SparkSession, root: str, run_ts: str | None = None
) -> DataFrame:
    """Read the export files for one run, or for all runs if ``run_ts`` is None.

    Each JSON page becomes one row. CSV files of any size are streamed and split on record
    boundaries into rows of about ``PART_BYTES``, each with its line offset in ``first_line``.
    """
    json_pages_df = _scan(
        spark, root, "binaryFile", ("table", "list"), run_ts
    ).selectExpr("_metadata.file_path AS path", "0L AS first_line", "content")
    csv_parts_df = (
        _scan(spark, root, "text", ["csv"], run_ts)
        .selectExpr(
            "_metadata.file_path AS path",
            "_metadata.file_size AS size",
            "_metadata.file_block_start AS split",
            "binary(value) AS line",
        )
        .mapInArrow(
            _join_lines,
            "path string, size bigint, split bigint, no bigint, text binary",
        )
        .repartition("path")
        .sortWithinPartitions("path", "split", "no")
        .mapInArrow(
            _split_on_record_boundaries,
            "path string, first_line bigint, content binary",
        )
    )
    body_expr = "make_valid_utf8(string(content)) AS body"
    return json_pages_df.union(csv_parts_df).selectExpr(
        *_file_metadata_exprs("path"), body_expr, "first_line"
    )


def _scan(
    spark: SparkSession,
    root: str,
    source: str,
    kinds: Iterable[str],
    run_ts: str | None = None,
) -> DataFrame:
    """Scan export files of the given kinds, optionally for a single run.

    Spark applies path filters during file listing, so other files are never opened.
    """
    files_df = (
        spark.read.format(source)
        .options(recursiveFileLookup=True, lineSep="\n")
        .load(root)
    )
    files_df = files_df.filter(
        F.expr(_path_segment_expr("_metadata.file_path", 2)).isin(*kinds)
    )
    if run_ts is not None:
        files_df = files_df.filter(
            f"{_path_segment_expr('_metadata.file_path', 4)} = {literal(run_ts)}"
        )
    return files_df.withColumn("path", F.col("_metadata.file_path"))


def _path_segment_expr(path: str, index_from_end: int) -> str:
    return (
        f"url_decode(replace(split_part({path}, '/', -{index_from_end}), '+', '%2B'))"
    )


def _file_metadata_exprs(path: str) -> list[str]:
    file_number = f"right(regexp_extract({_path_segment_expr(path, 1)}, '([0-9]+)[^0-9]*$'), {_NUMBER_DIGITS})"
    path_hash = f"pmod(xxhash64(substring_index({path}, '/', -4)), {10**_HASH_DIGITS})"
    return [
        f"CAST({file_number} || lpad({path_hash}, {_HASH_DIGITS}, '0') AS DECIMAL(38, 0)) AS file_id",
        f"{_path_segment_expr(path, 4)} AS run_ts",
        f"{_path_segment_expr(path, 3)} AS form_id",
        f"{_path_segment_expr(path, 2)} AS export_kind",
    ]


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate each split's consecutive lines into numbered chunks, leaving fewer rows to sort."""
    chunk_index = 0
    for batch in batches:
        lines = pc.binary_join_element_wise(batch["line"], b"", b"\n")
        size_buckets = (
            np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64) // PART_BYTES
        )
        keys = (batch["path"].dictionary_encode().indices, batch["split"], size_buckets)
        boundaries = np.flatnonzero(np.any([np.diff(key) for key in keys], axis=0)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            text = pc.binary_join(pa.ListArray.from_arrays([start, stop], lines), b"")
            metadata = batch.select(["path", "size", "split"])[start : start + 1]
            yield metadata.append_column("no", [chunk_index]).append_column(
                "text", text
            )
            chunk_index += 1


def _split_on_record_boundaries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        row
        for batch in batches
        for row in zip(batch["path"], batch["size"], batch["text"])
    )
    for (path, size), file_chunks in groupby(chunks, lambda chunk: chunk[:2]):
        for first_line, content in _rechunk_file(
            (text.as_py() for _, _, text in file_chunks), size.as_py()
        ):
            part = {"path": [path], "first_line": [first_line], "content": [content]}
            yield pa.record_batch(part)


def _rechunk_file(
    chunks: Iterator[bytes], file_size: int
) -> Iterator[tuple[int, bytes]]:
    """Rechunk a file without splitting quoted fields, yielding ``(line_offset, part)`` pairs.

    Spark's line reader strips the byte order mark and does not report whether the file ends with a
    newline. Both are inferred from the file size, so the first and last parts are buffered until
    all chunks have been read.
    """
    line_re, closed_line_re = (
        re.compile(p.encode())
        for p in (csv_text.LINE_PATTERN, csv_text.CLOSED_LINE_PATTERN)
    )
    first_part = b""
    buffer = b""
    line_offset = 0
    size_delta = -file_size
    for chunk in chunks:
        lines = line_re.findall(buffer)
        partial_line = (
            lines.pop() if lines and not closed_line_re.fullmatch(lines[-1]) else b""
        )
        if lines:
            part = buffer[: len(buffer) - len(partial_line)]
            buffer = partial_line
            if line_offset:
                yield line_offset, part
            else:
                first_part = part
            line_offset += len(lines)
        buffer += chunk
        size_delta += len(chunk)
    bom = _BYTE_ORDER_MARK if size_delta < 0 else b""
    last_part = buffer[:-1] if size_delta + len(bom) == 1 else buffer
    if line_offset:
        yield line_offset, last_part
    yield 0, bom + (first_part or last_part)
