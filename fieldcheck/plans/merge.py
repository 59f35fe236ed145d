"""Maintain the current submissions table by merging successive full exports.

Tables written: ``submissions``, partitioned by run with only the forms exported in that run, and
``merged_files``, a manifest of every processed file and its header.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.operators.exports import (
    ParsedFiles,
    list_run_timestamps,
    filter_by_run,
    filter_new_files,
)
from fieldcheck.operators.lookup import Lookup
from fieldcheck.operators.snapshots import SUBMISSION_SCHEMA, merge_submissions
from fieldcheck.runtime.control import collect_bounded, create_control_df, union_all
from fieldcheck.storage.warehouse import Warehouse

_MERGED_SCHEMA = """
    file_id bigint, run_ts string, form_id string, problem string, header array<string>"""


def merge_new_files(files_df: DataFrame, warehouse: Warehouse) -> None:
    """Incrementally merge new CSV files, one run at a time.

    A late-arriving file causes its run and all later runs to be reprocessed, so their files must
    still be in ``files_df``. Files are marked as merged only at the end, so an interrupted merge
    is safe to retry.
    """
    files_df = files_df.filter("export_kind = 'csv'")
    merged_files_df = _read_merged_files(warehouse)
    (start_run_ts,) = (
        filter_new_files(files_df, merged_files_df).selectExpr("min(run_ts)").first()
    )
    if start_run_ts is None:
        return
    needs_merge = F.col("run_ts") >= start_run_ts
    if (
        not merged_files_df.isEmpty()
        and not filter_new_files(
            merged_files_df.filter(needs_merge), files_df
        ).isEmpty()
    ):
        raise ValueError(
            f"the runs from {start_run_ts} on must merge again, but lack some files"
        )
    parsed_files = ParsedFiles(files_df.filter(needs_merge), ["csv"])
    valid_files_df = parsed_files.manifest().filter("problem IS NULL")
    latest_runs = _get_latest_run_by_form(merged_files_df.filter(~needs_merge))
    for run_ts in list_run_timestamps(valid_files_df):
        run_by_form = _get_latest_run_by_form(filter_by_run(valid_files_df, run_ts))
        existing_df = _read_submission_snapshots(
            warehouse,
            {form: latest_runs[form] for form in run_by_form if form in latest_runs},
        )
        updated_df = merge_submissions(
            existing_df, filter_by_run(parsed_files.readable(), run_ts)
        )
        warehouse.write(
            updated_df.sortWithinPartitions("form_id"), "submissions", as_of=run_ts
        )
        latest_runs |= run_by_form
    warehouse.append(
        filter_new_files(parsed_files.manifest(), merged_files_df), "merged_files"
    )


def read_submissions(warehouse: Warehouse) -> DataFrame:
    """Return one row per submission ever exported, with the ``header`` for its ``fields``."""
    merged_files_df = _read_merged_files(warehouse)
    header_lookup = Lookup(merged_files_df.select("file_id", "header"), ["file_id"])
    return header_lookup.attach(
        _read_submission_snapshots(warehouse, _get_latest_run_by_form(merged_files_df))
    )


def _read_merged_files(warehouse: Warehouse) -> DataFrame:
    merged_files_df = warehouse.read_appended("merged_files")
    return (
        create_control_df(warehouse.spark, [], _MERGED_SCHEMA)
        if merged_files_df is None
        else merged_files_df
    )


def _get_latest_run_by_form(manifest_df: DataFrame) -> dict[str, str]:
    """Map each form to the latest run in which it has a readable file."""
    latest_runs_df = (
        manifest_df.filter("problem IS NULL").groupBy("form_id").agg(F.max("run_ts"))
    )
    return dict(collect_bounded(latest_runs_df, "forms"))


def _read_submission_snapshots(
    warehouse: Warehouse, run_by_form: Mapping[str, str]
) -> DataFrame:
    """Read and union the given forms' submission snapshots, each as of its specified run."""
    forms_by_run = defaultdict(list)
    for form_id, run_ts in run_by_form.items():
        forms_by_run[run_ts].append(form_id)
    snapshot_dfs = [
        warehouse.read("submissions", as_of=run_ts).filter(
            F.col("form_id").isin(form_ids)
        )
        for run_ts, form_ids in forms_by_run.items()
    ]
    return union_all(
        snapshot_dfs or [create_control_df(warehouse.spark, [], SUBMISSION_SCHEMA)]
    )
