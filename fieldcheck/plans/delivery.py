"""Export datasets as CSV for clients and field teams who cannot read Parquet."""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.functions.quoting import array, identifier, literal, struct
from fieldcheck.operators.validation import ADMIN_COLUMNS
from fieldcheck.runtime.concurrency import run_per_key
from fieldcheck.runtime.control import (
    collect_bounded,
    create_control_df,
    union_with_label,
    union_all,
)
from fieldcheck.sources.folders import CSV_OPTIONS, discover_csv_datasets
from fieldcheck.storage.folder import Folder, encode_path_segment
from fieldcheck.storage.warehouse import Warehouse

# Multiline CSV files are not splittable, so capping the file size also caps each read task.
RECORDS_PER_FILE = 500_000

# Quote all fields and use a fixed line separator so readers preserve free-text answers as entered.
_EXTRACT_OPTIONS = {**CSV_OPTIONS, "quoteAll": True, "lineSep": "\n"}
_EXTRACT_PREFIX = "failed_rows_"
_COMPLETE_FILE = "_COMPLETE"
_RECEIPT_SCHEMA = """
    extract_name string, validation_failures string, validation_severity string, failure_count int,
    instanceid string, submittername string, household_id bigint, filled_fields int,
    text_length bigint"""


def write_csv(datasets: Mapping[str, DataFrame], target_dir: str) -> None:
    """Write one or more datasets, each to a new directory ``target_dir/<name>.csv``."""

    def write_dataset(name: str) -> None:
        writer = datasets[name].write.options(
            **CSV_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
        )
        writer.csv(f"{target_dir}/{encode_path_segment(name)}.csv")

    run_per_key(next(iter(datasets.values())).sparkSession, datasets, write_dataset)


def verify_csv_round_trip(
    datasets: Mapping[str, DataFrame], target_dir: str
) -> DataFrame:
    """Read a CSV delivery back and compare each column's type and counts with the source.

    CSV does not preserve types or nulls. The report shows the affected columns, such as a code
    inferred as a number, or an answer like ``N/A`` parsed as null.
    """
    delivered_datasets = discover_csv_datasets(
        next(iter(datasets.values())).sparkSession, target_dir
    )
    written_stats_df = union_with_label(
        {name: _columns(df, "written") for name, df in datasets.items()}
    )
    read_stats_df = union_with_label(
        {name: _columns(df, "read") for name, df in delivered_datasets.items()}
    )
    joined_df = written_stats_df.join(
        read_stats_df.drop("column_name"), ["dataset", "position"], "left"
    )
    return joined_df.selectExpr("*", "written_values - read_values AS lost_values")


def deliver_failed_rows(warehouse: Warehouse, run_ts: str, target_dir: str) -> str:
    """Export a run's failed rows to ``target_dir/<run>/delivery-<n>/failed_rows_<dataset>``.

    Datasets without failed rows are skipped. A run's latest complete delivery supersedes earlier
    ones. Raises ``ValueError`` if any dataset could not be validated, since a missing extract
    would imply that it had no failures. Returns the path of the delivery directory.
    """
    spark = warehouse.spark
    scores = collect_bounded(
        warehouse.read("dataset_results", run_ts=run_ts), "datasets"
    )
    if errored_datasets := [score.dataset for score in scores if score.error]:
        raise ValueError(
            f"run {run_ts} could not validate {', '.join(errored_datasets)}"
        )
    folder = Folder(spark, target_dir)
    delivery_dir = folder.next_numbered(f"{encode_path_segment(run_ts)}/delivery-")

    def write_extract(name: str) -> None:
        failed_df = warehouse.read("failed_rows", run_ts=run_ts, dataset=name)
        writer = failed_df.write.options(
            **_EXTRACT_OPTIONS, maxRecordsPerFile=RECORDS_PER_FILE
        )
        writer.csv(
            folder.path(f"{delivery_dir}/{_EXTRACT_PREFIX}{encode_path_segment(name)}")
        )

    run_per_key(
        spark, (score.dataset for score in scores if score.failed_rows), write_extract
    )
    folder.create_text(f"{delivery_dir}/{_COMPLETE_FILE}", "")
    return folder.path(delivery_dir)


def read_failed_rows(
    spark: SparkSession, run_ts: str, target_dir: str
) -> dict[str, DataFrame]:
    """Read a run's latest complete delivery by dataset, as strings with empty fields as null."""
    folder = Folder(spark, target_dir)
    completion_markers = folder.glob(
        f"{encode_path_segment(run_ts)}/delivery-*/{_COMPLETE_FILE}"
    )
    if not completion_markers:
        raise FileNotFoundError(
            f"nothing was delivered for run {run_ts} in {target_dir}"
        )
    prefix = completion_markers[-1].removesuffix(_COMPLETE_FILE) + _EXTRACT_PREFIX
    reader = spark.read.options(**_EXTRACT_OPTIONS)
    extract_paths = folder.glob(f"{prefix}*")
    return {
        unquote(path.removeprefix(prefix)): reader.csv(folder.path(path))
        for path in extract_paths
    }


def build_delivery_receipts(
    extracts: Mapping[str, DataFrame], datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the failure reasons, submitter and completeness metrics of each delivered record."""

    def build_extract_receipts(name: str) -> DataFrame:
        dtypes = dict(datasets[name].dtypes)
        non_null_exprs = (f"int({identifier(column)} IS NOT NULL)" for column in dtypes)
        length_exprs = (
            f"nvl(length({identifier(c)}), 0)" for c in dtypes if dtypes[c] == "string"
        )
        return extracts[name].selectExpr(
            f"{literal(_EXTRACT_PREFIX + name)} AS extract_name",
            "validation_failures",
            "validation_severity",
            "int(failure_count) AS failure_count",
            *ADMIN_COLUMNS,
            f"bigint({'household_id' if 'household_id' in dtypes else 'NULL'}) AS household_id",
            f"{' + '.join(non_null_exprs)} AS filled_fields",
            f"{' + '.join(['0L', *length_exprs])} AS text_length",
        )

    empty_df = create_control_df(
        next(iter(datasets.values())).sparkSession, [], _RECEIPT_SCHEMA
    )
    return union_all([empty_df, *map(build_extract_receipts, extracts)])


def _columns(df: DataFrame, prefix: str) -> DataFrame:
    stats_expr = array(
        struct(
            position=str(position),
            column_name=literal(name),
            **{
                f"{prefix}_type": literal(dtype),
                f"{prefix}_rows": "count(*)",
                f"{prefix}_values": f"count({identifier(name)})",
            },
        )
        for position, (name, dtype) in enumerate(df.dtypes, 1)
    )
    return df.selectExpr(f"{stats_expr} AS entries").selectExpr("inline(entries)")
