"""Readers for datasets stored as CSV files."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.functions.text import CSV_NULL_TOKENS
from fieldcheck.operators.normalize import (
    infer_types,
    cast_string_columns,
    replace_null_tokens,
)
from fieldcheck.runtime.concurrency import run_per_key
from fieldcheck.storage.folder import Folder

# Follow RFC 4180. By default, Spark escapes with a backslash, trims whitespace on write and
# ends a record at every line break.
CSV_OPTIONS = {
    "header": True,
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv_dataset(
    spark: SparkSession, path: str, column_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read a CSV file or directory, converting null tokens to nulls.

    Columns are cast to ``column_types``. If omitted, types are inferred by an initial full scan.
    """
    raw_df = spark.read.options(**CSV_OPTIONS).csv(path)
    raw_df = replace_null_tokens(raw_df, raw_df.columns, CSV_NULL_TOKENS)
    return cast_string_columns(
        raw_df, infer_types(raw_df) if column_types is None else column_types
    )


def discover_csv_datasets(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Read every ``<name>.csv`` in a directory and return the DataFrames keyed by name."""
    folder = Folder(spark, root)
    paths = {
        unquote(name.removesuffix(".csv")): folder.path(name)
        for name in folder.glob("*.csv")
    }
    return run_per_key(spark, paths, lambda name: read_csv_dataset(spark, paths[name]))
