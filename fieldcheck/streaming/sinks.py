"""Exactly-once table sinks for ``foreachBatch``.

On restart, Spark replays the unfinished micro-batch with the same batch ID. Each batch is written
to its own partition of a warehouse table, so the replay supersedes the earlier write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.storage.warehouse import Warehouse


def _batch_name(batch_id: int) -> str:
    return f"{batch_id:010d}"


class AppendTable:
    """A sink that appends each micro-batch exactly once."""

    def __init__(
        self, warehouse: Warehouse, name: str, partition_by: Sequence[str] = ()
    ):
        self._warehouse = warehouse
        self._name = name
        self._partition_by = partition_by

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a micro-batch and return a DataFrame over the written files."""
        return self._warehouse.write(
            rows,
            self._name,
            partition_by=self._partition_by,
            batch=_batch_name(batch_id),
        )

    def read(self) -> DataFrame:
        """Read the rows of all micro-batches."""
        return self._warehouse.read_across(self._name, ["batch"]).drop("batch")

    def read_last(self) -> DataFrame:
        """Read the rows of the latest micro-batch."""
        return self._warehouse.read(
            self._name, batch=self._warehouse.values(self._name, "batch")[-1]
        )


class UpsertTable:
    """A merge-on-read sink that upserts each micro-batch, keeping one row per key.

    Each batch writes only its own rows, and readers select the latest row per key. A full snapshot
    is written every ``snapshot_every`` batches to bound the read cost.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        keys: Sequence[str],
        snapshot_every: int = 32,
    ):
        self._warehouse = warehouse
        self._updates = name
        self._snapshots = f"{name}_snapshots"
        self._keys = list(keys)
        self._snapshot_every = snapshot_every

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must not contain duplicate keys."""
        batch_name = _batch_name(batch_id)
        self._warehouse.write(rows, self._updates, batch=batch_name)
        if (batch_id + 1) % self._snapshot_every == 0:
            self._warehouse.write(self.read(), self._snapshots, batch=batch_name)

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        df = self._warehouse.read_across(self._updates, ["batch"])
        if snapshots := self._warehouse.values(self._snapshots, "batch"):
            snapshot_df = self._warehouse.read(self._snapshots, batch=snapshots[-1])
            updates_df = df.filter(df.batch > snapshots[-1])
            df = updates_df.unionByName(
                snapshot_df.withColumn("batch", F.lit(snapshots[-1]))
            )
        value_columns = [
            name for name in df.columns if name not in (*self._keys, "batch")
        ]
        latest_values = F.max_by(F.struct(*value_columns), "batch").alias("newest")
        return (
            df.groupBy(*self._keys).agg(latest_values).select(*self._keys, "newest.*")
        )
