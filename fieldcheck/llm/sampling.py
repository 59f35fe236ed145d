"""Seeded row sampling that is independent of how a DataFrame is partitioned."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.operators.lookup import Lookup

# Presample this multiple of the quota to allow for duplicate and filtered-out rows.
_OVERSAMPLING_FACTOR = 2


def distinct_sample(
    df: DataFrame, quota: int, seed: int, usable: str = "TRUE"
) -> DataFrame:
    """Sample up to ``quota`` distinct rows per ``stratum`` that satisfy the ``usable`` predicate.

    Adds ``place``, a random 1-based rank within the stratum. Rows are prefiltered by hash before
    the shuffle, so a very large stratum costs only one scan.
    """
    stratum_sizes = Lookup(
        df.groupBy("stratum").agg(F.count("*").alias("rows")), ["stratum"], "rows"
    )
    uniform_hash = F.xxhash64(F.lit(seed), *df.columns) / 2.0**64 + 0.5
    return (
        stratum_sizes.attach(df)
        .withColumn("draw", uniform_hash)
        .filter(F.col("draw") * F.col("rows") <= _OVERSAMPLING_FACTOR * quota)
        .filter(usable)
        .dropDuplicates(["stratum", "draw"])
        .withColumn(
            "place", F.row_number().over(Window.partitionBy("stratum").orderBy("draw"))
        )
        .filter(F.col("place") <= quota)
        .select(*df.columns, "place")
    )
