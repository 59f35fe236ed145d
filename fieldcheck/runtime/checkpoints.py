"""Reliable checkpoints for intermediate results that must survive executor loss."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_CHECKPOINT_FOLDER_LOCK = threading.Lock()
_LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": 8 << 20,
    "parquet.block.row.count.limit": 64,
    "parquet.page.size.row.check.min": 1,
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The session's folder under ``spark.checkpoint.dir``.

    Without that setting it lies under ``spark.sql.warehouse.dir``, which executors share too.
    """
    sc = spark.sparkContext
    with _CHECKPOINT_FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            fallback_dir = (
                f"{spark.conf.get('spark.sql.warehouse.dir')}/fieldcheck-checkpoints"
            )
            sc.setCheckpointDir(
                spark.conf.get("spark.checkpoint.dir", None) or fallback_dir
            )
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession) -> str:
    """Return a unique scratch directory path on shared storage."""
    return f"{get_checkpoint_folder(spark)}/fieldcheck-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_to_parquet(df: DataFrame, large_rows: bool = False) -> DataFrame:
    """Checkpoint to compressed Parquet, which supports column pruning and predicate pushdown."""
    spark = df.sparkSession
    path = new_scratch_folder(spark)
    parquet_writer(df, large_rows).parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def parquet_writer(df: DataFrame, large_rows: bool) -> DataFrameWriter:
    """Return a writer for the DataFrame.

    Spark reads thousands of rows per batch, so large rows are written in small row groups.
    """
    return df.write.options(**_LARGE_ROW_PARQUET_OPTIONS) if large_rows else df.write
