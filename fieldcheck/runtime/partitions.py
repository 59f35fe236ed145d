"""Partitioning helpers for inputs that are too small for Spark to split automatically."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Spark's minimum scan split is 4 MB, but cleaning is CPU-bound and benefits from smaller tasks.
_MIN_SCAN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 512 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame (the total file size for a scan)."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def choose_num_partitions(df: DataFrame) -> int:
    """Choose a partition count by estimated size, capped at ``spark.sql.shuffle.partitions``."""
    max_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(max_partitions, estimate_size_bytes(df) // _MIN_BYTES_PER_TASK + 1)


def repartition_for_parallelism(
    df: DataFrame, split_bytes: int = _MIN_SCAN_SPLIT_BYTES
) -> DataFrame:
    """Repartition a small input to use idle cores before expensive per-row work.

    Streaming inputs and inputs with at least one file or ``split_bytes`` per core are unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        df.isStreaming
        or (size_bytes := estimate_size_bytes(df)) >= num_cores * split_bytes
    ):
        return df
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if num_partitions > max(1, len(df.inputFiles()))
        else df
    )
