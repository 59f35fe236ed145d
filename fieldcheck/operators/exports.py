"""Parse export files into a header and bounded blocks of records.

The collection server exports a form as ``csv``, as nested JSON pages (``table``) or as a JSON
list of submissions (``list``). All three are parsed into the same schema, so downstream ingest
steps are independent of the format.

A CSV file may contain an entire form. It is split into blocks of lines, which are distributed
across the cluster before fields are parsed, and validated by aggregating over its blocks. A file
may also arrive as several rows, split on record boundaries, each with a ``first_line`` offset. A
JSON page is a single block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions import csv_text, json_pages
from fieldcheck.functions.quoting import literal, typed
from fieldcheck.functions.text import is_not_blank
from fieldcheck.operators.lookup import Lookup
from fieldcheck.operators.normalize import with_pushdown_barrier_column
from fieldcheck.runtime.checkpoints import checkpoint_to_parquet
from fieldcheck.runtime.control import collect_bounded
from fieldcheck.runtime.partitions import choose_num_partitions

# In order of preference: later kinds are less complete or less precise.
EXPORT_KINDS = ("csv", "table", "list")
FILE_COLUMNS = ("file_id", "run_ts", "form_id", "export_kind")

LINES_PER_BLOCK = 250

_IS_CSV = "export_kind = 'csv'"
_IS_JSON = "export_kind IN ('table', 'list')"


class ParsedFiles:
    """Export files, optionally filtered by kind, parsed once and checkpointed to shared storage.

    With ``check_json_only``, JSON pages are validated and counted but their records stay empty.
    """

    def __init__(
        self,
        files: DataFrame,
        kinds: Sequence[str] | None = None,
        check_json_only: bool = False,
    ):
        self._files = files
        self._blocks = checkpoint_to_parquet(
            _parse_blocks(files, kinds, check_json_only), large_rows=True
        )
        self._by_file = Lookup(_by_file(self._blocks), FILE_COLUMNS, "record_count")

    def manifest(self) -> DataFrame:
        """Return the same result as ``build_file_manifest`` without reparsing the files."""
        return self._by_file.table

    def readable(self) -> DataFrame:
        """Return one row per block of each readable file, with at least one row per file.

        Each row has ``FILE_COLUMNS``, the file's ``header``, the block's ``records`` and their
        offset, ``records_before``. A record is a string array in header order; it may be shorter
        than the header, and missing fields are null. For JSON, ``last_keys`` holds the last key
        of each path.
        """
        block_columns = (*FILE_COLUMNS, "last_keys", "records_before", "records")
        joined = self._by_file.attach(
            self._blocks.filter("record_count IS NOT NULL").select(*block_columns)
        )
        return joined.filter("problem IS NULL").select(*block_columns, "header")

    def rejected(self, reason: str = "problem") -> DataFrame:
        """Return the complete files to quarantine: those with a non-null manifest ``reason``."""
        reasons = self.manifest().selectExpr("file_id", f"{reason} AS reason")
        reasons = Lookup(reasons.filter("reason IS NOT NULL"), ["file_id"])
        files = self._files if reasons.size_bytes else self._files.limit(0)
        content_columns = (name for name in files.columns if name not in FILE_COLUMNS)
        rejected = reasons.attach(files).filter("reason IS NOT NULL")
        return rejected.select(*FILE_COLUMNS, "reason", *content_columns)


def filter_readable_files(
    files: DataFrame, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Return the parsed blocks of readable files, for jobs that need no other parsing output."""
    return ParsedFiles(files, kinds).readable()


def build_file_manifest(
    files: DataFrame, kinds: Sequence[str] | None = None
) -> DataFrame:
    """Return one row per file: ``problem``, CSV ``header``, ``record_count`` and ``size_bytes``.

    ``problem`` is null for a readable file and otherwise gives the failure reason.
    """
    return _by_file(_parse_blocks(files, kinds, check_json_only=True))


def list_run_timestamps(files: DataFrame) -> list[str]:
    """Return the ingest run timestamps, oldest first."""
    return sorted(
        row.run_ts for row in collect_bounded(files.select("run_ts").distinct(), "runs")
    )


def get_latest_run_ts(files: DataFrame) -> str | None:
    """Return the timestamp of the latest ingest run, or None if there are no files."""
    return files.selectExpr("max(run_ts)").first()[0]


def filter_by_run(files: DataFrame, run_ts: str | None) -> DataFrame:
    """Return the files of one run. The timestamp is a literal to allow predicate pushdown."""
    return files.filter(f"run_ts = {literal(run_ts)}")


def filter_latest_run(files: DataFrame) -> DataFrame:
    """Return the files of the latest ingest run."""
    return filter_by_run(files, get_latest_run_ts(files))


def filter_new_files(files: DataFrame, processed_files: DataFrame) -> DataFrame:
    """Return the files whose ``file_id`` is not in ``processed_files``."""
    lookup = Lookup(
        processed_files.groupBy("file_id").agg(F.count("*").alias("_seen")),
        ["file_id"],
        "_seen",
    )
    return lookup.attach(files).filter("_seen IS NULL").drop("_seen")


def _split_text_blocks(files: DataFrame) -> DataFrame:
    """Return one row per block with ``text`` and ``line_no``. Empty files get a null block."""
    num_partitions = choose_num_partitions(files)
    is_chunked = "first_line" in files.columns
    # Chunks are already bounded in size, so repartition first and split them in parallel.
    if is_chunked:
        files = files.repartition(num_partitions, "file_id", "first_line")
    else:
        files = files.withColumn("first_line", F.lit(0))
    text = f"IF(first_line = 0, {csv_text.strip_byte_order_mark('body')}, body)"
    block_texts = (
        f"IF({_IS_CSV}, {csv_text.split_blocks(text, LINES_PER_BLOCK)}, array(body))"
    )
    blocks = (
        files.selectExpr("*", "bigint(octet_length(body)) AS bytes")
        .selectExpr("*", f"posexplode_outer({block_texts}) AS (block_no, text)")
        .selectExpr(
            *FILE_COLUMNS,
            f"int(first_line + nvl(block_no, 0) * {LINES_PER_BLOCK}) AS line_no",
            "IF(block_no > 0, 0, bytes) AS size_bytes",
            "text",
        )
    )
    partitioned = (
        blocks
        if is_chunked
        else blocks.repartition(num_partitions, "file_id", "line_no")
    )
    return partitioned.sortWithinPartitions("run_ts", "form_id")


def _parse_blocks(
    files: DataFrame, kinds: Sequence[str] | None, check_json_only: bool
) -> DataFrame:
    """Parse each block into records and the metadata needed to validate its file."""
    if kinds is not None:
        files = files.filter(F.col("export_kind").isin(*kinds))
    page = F.expr(typed(None, f"STRUCT<{json_pages.RESULT_SCHEMA}>"))
    if kinds is None or {"table", "list"} & set(kinds):
        body = F.expr(f"IF({_IS_JSON}, text, NULL)")
        page = json_pages.flatten_page(F.col("export_kind"), body, check_json_only)
    blocks = _split_text_blocks(files).withColumn("page", page)
    blocks = with_pushdown_barrier_column(
        blocks, "lines", csv_text.split_lines(f"IF({_IS_CSV}, text, NULL)")
    )
    blocks = with_pushdown_barrier_column(
        blocks, "rows", f"transform(lines, l -> {csv_text.fields('l')})"
    )
    return blocks.selectExpr(
        *FILE_COLUMNS,
        "size_bytes",
        "page.problem AS json_problem",
        f"{is_not_blank('text')} AS is_filled",
        f"{csv_text.has_unclosed_quote('try_element_at(lines, -1)')} AS is_unclosed",
        "array_max(transform(rows, row -> size(row))) AS width",
        "IF(line_no = 0, coalesce(page.header, get(rows, 0)), NULL) AS header",
        "page.last_keys",
        "greatest(line_no - 1, 0) AS records_before",
        "nvl(page.records, IF(line_no = 0, slice(rows, 2, array_size(rows)), rows)) AS records",
    ).withColumn("record_count", F.array_size("records"))


def _by_file(blocks: DataFrame) -> DataFrame:
    problem = f"""CASE
        WHEN size_bytes IS NULL THEN 'download failed'
        WHEN {_IS_JSON} THEN json_problem
        WHEN NOT {_IS_CSV} THEN 'unknown export kind'
        WHEN NOT is_filled THEN 'blank file'
        WHEN is_unclosed THEN 'unclosed quote'
        WHEN width > size(header) THEN 'record longer than header' END"""
    metadata_columns = ("json_problem", "is_filled", "is_unclosed", "width", "header")
    return (
        blocks.groupBy(*FILE_COLUMNS)
        .agg(
            *(F.max(name).alias(name) for name in metadata_columns),
            *(F.sum(name).alias(name) for name in ("size_bytes", "record_count")),
        )
        .selectExpr(
            *FILE_COLUMNS,
            f"{problem} AS problem",
            "header",
            "IF(problem IS NULL, record_count, 0) AS record_count",
            "size_bytes",
        )
    )
