"""Distributed running totals that avoid moving an entire group into a single partition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldcheck.runtime.checkpoints import checkpoint
from fieldcheck.runtime.control import collect_bounded, create_control_df


def with_running_total(
    counts: DataFrame,
    order_column: str,
    weight_column: str,
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``weight_before`` (sum over preceding rows in the group) and ``weight_total``.

    ``order_column`` must be unique within each group, which rules out hot keys. The input is
    range-partitioned, and each partition's running sum is offset by the preceding ones' totals.
    """
    partitioned = counts.repartitionByRange(*group_keys, order_column).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = checkpoint(partitioned)
    subtotals = partitioned.groupBy("_range", *group_keys).agg(F.sum(weight_column))
    totals: Counter[tuple] = Counter()
    offset_rows = []
    for partition_id, *group, subtotal in sorted(collect_bounded(subtotals, "ranges")):
        offset_rows.append((partition_id, tuple(group), totals[tuple(group)]))
        totals[tuple(group)] += subtotal
    dtypes = dict(counts.dtypes)
    offsets = create_control_df(
        counts.sparkSession,
        (
            {
                **dict(zip(group_keys, group)),
                "_range": range_id,
                "_start": offset,
                "weight_total": totals[group],
            }
            for range_id, group, offset in offset_rows
        ),
        "".join(f"{name} {dtypes[name]}, " for name in group_keys)
        + "_range int, _start bigint, weight_total bigint",
    )
    window = (
        Window.partitionBy("_range", *group_keys)
        .orderBy(order_column)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(F.broadcast(offsets), ["_range", *group_keys])
        .withColumn(
            "weight_before",
            F.col("_start") + F.sum(weight_column).over(window) - F.col(weight_column),
        )
        .select(*counts.columns, "weight_before", "weight_total")
    )
