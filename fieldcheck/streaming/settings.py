"""Spark session settings applied when starting a streaming job."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
HDFS_BACKED_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
)

# Hadoop's local file system already writes checksums, and with the default checkpoint file
# manager it spawns several subprocesses per rename.
_LOCAL_FS_SETTINGS = {
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}
_SETTINGS_LOCK = threading.RLock()


def build_stream_settings(
    checkpoint_path: str, state_store: str, state_partitions: int | None
) -> dict[str, str]:
    """Build the session settings for a job that checkpoints to ``checkpoint_path``."""
    settings = {
        "spark.sql.streaming.stateStore.providerClass": state_store,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if state_partitions:
        settings["spark.sql.shuffle.partitions"] = str(state_partitions)
    return (
        settings | _LOCAL_FS_SETTINGS
        if checkpoint_path.startswith("file:")
        else settings
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings. A query keeps the settings it was started with."""
    with _SETTINGS_LOCK:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
