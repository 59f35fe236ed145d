"""Read Parquet tables from a data directory, each a file or directory named ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators.normalize import replace_nan_with_null
from fieldcheck.runtime.concurrency import run_per_key

DATASETS = ("households", "individuals", "visits")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, replacing NaN with null so downstream operators only need to handle nulls."""
    return replace_nan_with_null(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def read_tables(
    spark: SparkSession, data_dir: str, *names: str
) -> dict[str, DataFrame]:
    """Read multiple tables and return their DataFrames keyed by table name."""
    return run_per_key(spark, names, lambda name: read_table(spark, data_dir, name))
