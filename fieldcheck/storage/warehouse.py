"""Read and write tables in a project's output directory."""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from fieldcheck.functions.quoting import identifier
from fieldcheck.runtime.checkpoints import parquet_writer, new_scratch_folder
from fieldcheck.storage.folder import Folder, encode_path_segment
from fieldcheck.storage.journal import CommitLog

_SCHEMA_FILE = "_schema.json"


class Warehouse:
    """Partitioned Parquet tables, such as ``failed_rows/run_ts=.../dataset=.../attempt=00001``.

    Each write goes to a new attempt directory and writes its schema file last, as a commit marker.
    Readers use the latest committed attempt of each partition. Failed writes are therefore never
    visible, retries are idempotent, and no file has to be overwritten or deleted.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        """Open ``root``, or a new scratch directory under the session's checkpoint directory."""
        self.spark = spark
        self.folder = Folder(spark, root or new_scratch_folder(spark))

    def write(
        self,
        df: DataFrame,
        table: str,
        *,
        partition_by: Sequence[str] = (),
        only: tuple[str, Collection[str]] | None = None,
        large_rows: bool = False,
        **key: str,
    ) -> DataFrame:
        """Write the partition identified by ``key`` and return a DataFrame over the written files.

        Pass ``only=(column, values)`` for a selective overwrite: only the partition's rows with
        those values are replaced, and all other rows from earlier attempts are preserved.
        """
        attempt = self._next_attempt(table, key)
        writer = parquet_writer(df, large_rows).partitionBy(*partition_by)
        writer.parquet(self.folder.path(attempt))
        metadata = {"schema": df.schema.jsonValue(), "partition_by": list(partition_by)}
        if only:
            metadata["only"] = [only[0], list(only[1])]
        self.folder.create_text(f"{attempt}/{_SCHEMA_FILE}", json.dumps(metadata))
        return self._scan([attempt], attempt, metadata)

    def link(self, source_path: str, table: str, **key: str) -> None:
        """Register a partition as a zero-copy reference to an attempt returned by ``location``.

        The data is stored outside the table, so read it with ``read``, not ``read_across``.
        """
        metadata = {"data": source_path, **self._description(source_path)}
        schema_file = f"{self._next_attempt(table, key)}/{_SCHEMA_FILE}"
        self.folder.create_text(schema_file, json.dumps(metadata))

    def append(self, df: DataFrame, table: str, **write_options: Any) -> None:
        """Atomically add rows to an append-only table, passing ``write_options`` to ``write``."""
        self.write(
            df,
            table,
            **write_options,
            load=f"{len(self.values(table, 'load')) + 1:08d}",
        )

    def read_appended(self, table: str) -> DataFrame | None:
        """Read all rows of an append-only table, or return None if it does not exist yet."""
        if not self.values(table, "load"):
            return None
        return self.read_across(table, ["load"]).drop("load")

    def read(self, table: str, **key: str) -> DataFrame:
        """Read one partition. Raises ``FileNotFoundError`` if it has no committed attempt."""
        return self.read_across(table, (), **key)

    def read_across(
        self, table: str, key_columns: Sequence[str], **key: str
    ) -> DataFrame:
        """Read all partitions under ``key``, including the remaining partition keys as columns."""
        base_path = _location(table, key)
        partitions = list(self._attempts(table, key_columns, key).values())
        if not partitions:
            raise FileNotFoundError(self.folder.path(base_path))

        def read_attempts(attempts: list[str]) -> DataFrame:
            metadata = self._description(attempts[-1])
            if key_columns:
                return self._scan(attempts, base_path, metadata, key_columns).drop(
                    "attempt"
                )
            data_path = metadata.get("data", attempts[0])
            return self._scan([data_path], data_path, metadata)

        df = read_attempts([attempts[-1] for attempts in partitions])
        for attempts in partitions:
            replaced_values: set[str] = set()
            for newer, older in zip(attempts[::-1], attempts[-2::-1]):
                if not (overwrite_filter := self._description(newer).get("only")):
                    break
                replaced_values.update(overwrite_filter[1])
                retained_df = read_attempts([older]).filter(
                    ~F.col(overwrite_filter[0]).isin(sorted(replaced_values))
                )
                df = df.unionByName(retained_df, allowMissingColumns=True)
        return df

    def location(self, table: str, **key: str) -> str:
        """Return the relative path of a partition's latest committed (immutable) attempt."""
        (attempts,) = self._attempts(table, (), key).values()
        return attempts[-1]

    def has(self, table: str, **key: str) -> bool:
        """Return whether the partition has a committed attempt."""
        return bool(self._attempts(table, (), key))

    def values(self, table: str, key_column: str, **key: str) -> list[str]:
        """Return the sorted values of the last partition key, such as the datasets of a run."""
        partitions = self._attempts(table, [key_column], key)
        return sorted(unquote(partition.rpartition("=")[2]) for partition in partitions)

    def journal(self, name: str, **key: str) -> CommitLog:
        """Open a commit log."""
        return CommitLog(self.folder, _location(name, key))

    def _next_attempt(self, table: str, key: Mapping[str, str]) -> str:
        return self.folder.next_numbered(f"{_location(table, key)}/attempt=")

    def _attempts(
        self, table: str, key_columns: Sequence[str], key: Mapping[str, str]
    ) -> dict[str, list[str]]:
        """Return the committed attempt paths of each partition, oldest first."""
        partition_glob = "/".join(
            [_location(table, key), *(f"{column}=*" for column in key_columns)]
        )
        attempts_by_partition = defaultdict(list)
        for schema_file in self.folder.glob(
            f"{partition_glob}/attempt=*/{_SCHEMA_FILE}"
        ):
            attempt = schema_file.rpartition("/")[0]
            attempts_by_partition[attempt.rpartition("/")[0]].append(attempt)
        return attempts_by_partition

    def _description(self, attempt: str) -> dict[str, Any]:
        return json.loads(self.folder.read_text(f"{attempt}/{_SCHEMA_FILE}"))

    def _scan(
        self,
        attempts: list[str],
        base_path: str,
        metadata: Mapping,
        key_columns: Sequence[str] = (),
    ) -> DataFrame:
        schema = StructType.fromJson(metadata["schema"])
        for column in key_columns:
            if column not in schema.names:
                schema.add(column, StringType())
        reader = self.spark.read.schema(schema).option(
            "basePath", self.folder.path(base_path)
        )
        df = reader.parquet(*map(self.folder.path, attempts))
        if partition_by := metadata["partition_by"]:
            # Spark moves partition columns to the end and reads their empty strings as null.
            df = df.fillna("", partition_by).selectExpr(*map(identifier, schema.names))
        return df


def _location(table: str, key: Mapping[str, str]) -> str:
    return "/".join(
        [
            table,
            *(
                f"{column}={encode_path_segment(value)}"
                for column, value in key.items()
            ),
        ]
    )
