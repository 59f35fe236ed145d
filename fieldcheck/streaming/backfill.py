"""File stream sources and backfills of streaming jobs from stored tables."""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators.normalize import replace_nan_with_null
from fieldcheck.runtime.concurrency import run_per_key
from fieldcheck.sources.schemas import ddl
from fieldcheck.storage.folder import Folder, escape_glob
from fieldcheck.streaming.jobs import StreamJob

DEFAULT_BATCHES = 3

_SOURCES_FILE = "_sources.json"


def read_inbox(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    **options: str | int | bool,
) -> DataFrame:
    """Stream the Parquet files arriving in a directory, using the given schema."""
    stream_df = spark.readStream.schema(ddl(schema)).options(**options).parquet(path)
    return replace_nan_with_null(stream_df.select(*schema))


def backfill(
    job: StreamJob,
    data_dir: str,
    schemas: Mapping[str, Mapping[str, str]],
    num_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Run a streaming job over new files in the tables named in ``schemas`` and return its result.

    Spark cannot split a file across micro-batches, however large it is. Each table's new files
    are therefore first copied to the job's inbox in contiguous row ranges, which the job processes
    in about ``num_batches`` micro-batches. Calling this again after new data arrives, or after an
    interruption, resumes where the last call ended. To stream a directory without copying it, use
    ``read_inbox`` directly.
    """
    spark = job.warehouse.spark
    folder = job.warehouse.folder

    def build_stream(name: str) -> DataFrame:
        inbox = f"inbox/{job.name}/{name}"
        _copy_new_files(
            spark,
            f"{data_dir}/{name}.parquet",
            schemas[name],
            folder,
            inbox,
            num_batches,
        )
        latest_intake = folder.glob(f"{inbox}/intake-*")[-1]
        files_per_batch = math.ceil(
            len(folder.glob(f"{latest_intake}/part-*")) / num_batches
        )
        options = {"recursiveFileLookup": True, "maxFilesPerTrigger": files_per_batch}
        return read_inbox(spark, folder.path(inbox), schemas[name], **options)

    job.start(run_per_key(spark, schemas, build_stream)).awaitTermination()
    return job.result()


def _copy_new_files(
    spark: SparkSession,
    table_path: str,
    schema: Mapping[str, str],
    folder: Folder,
    inbox: str,
    num_splits: int,
) -> None:
    """Copy new source files to the inbox, committing the data and its manifest in one rename."""
    manifests = folder.glob(f"{inbox}/intake-*/{_SOURCES_FILE}")
    copied_files = {
        file
        for manifest in manifests
        for file in json.loads(folder.read_text(manifest))
    }
    df = spark.read.schema(ddl(schema)).parquet(table_path)
    new_files = sorted(set(df.inputFiles()) - copied_files)
    if manifests and not new_files:
        return
    if copied_files:
        paths = (escape_glob(unquote(file)) for file in new_files)
        df = (
            spark.read.schema(ddl(schema))
            .option("basePath", table_path)
            .parquet(*paths)
        )
    staging_dir = f"pending/{uuid.uuid4().hex}"
    writer = df.write.option("maxRecordsPerFile", math.ceil(df.count() / num_splits))
    writer.parquet(folder.path(staging_dir))
    folder.create_text(f"{staging_dir}/{_SOURCES_FILE}", json.dumps(new_files))
    folder.move(staging_dir, folder.next_numbered(f"{inbox}/intake-"))
