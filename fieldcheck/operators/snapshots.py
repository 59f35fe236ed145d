"""Detect changes between full snapshots of a dataset and maintain its current state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.text import is_not_blank
from fieldcheck.operators.exports import EXPORT_KINDS, ParsedFiles
from fieldcheck.operators.lookup import Lookup
from fieldcheck.operators.records import named_fields, normalized

SUBMISSION_SCHEMA = """
    form_id string, instanceid string, household_ref string, file_id bigint, record_no int,
    first_run_ts string, last_run_ts string, runs_seen bigint, vanished boolean,
    fields array<string>"""

_DATASET_WINDOW = "OVER (PARTITION BY dataset ORDER BY run_ts, staged_file_id)"
_RECORD_WINDOW = "OVER (PARTITION BY dataset, instanceid ORDER BY copy_no)"


def diff_snapshots(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Count added, removed, changed and unchanged records between consecutive staged files."""
    in_previous = f"lag(copy_no) {_RECORD_WINDOW} = copy_no - 1"
    counts_df = (
        _get_record_states(files_df, records_df)
        .selectExpr(
            "staged_file_id",
            f"IF({in_previous}, lag(payload) {_RECORD_WINDOW} = payload, NULL) AS same",
        )
        .groupBy("staged_file_id")
        .agg(
            F.expr("count(*) AS ids"),
            F.expr("count_if(NOT same) AS changed"),
            F.expr("count_if(same) AS unchanged"),
        )
    )
    return (
        files_df.join(counts_df, "staged_file_id", "left")
        .fillna(0, ["ids", "changed", "unchanged"])
        .selectExpr(
            "dataset",
            "run_ts",
            f"lag(run_ts) {_DATASET_WINDOW} AS previous_run_ts",
            "ids - changed - unchanged AS added",
            f"lag(ids, 1, 0) {_DATASET_WINDOW} - changed - unchanged AS removed",
            "changed",
            "unchanged",
        )
    )


def build_record_versions(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 history, collapsing consecutive snapshots where a record is unchanged."""

    def matches_adjacent(window_fn: str, offset: int) -> str:
        is_adjacent = f"{window_fn}(copy_no) {_RECORD_WINDOW} = copy_no + ({offset})"
        return f"coalesce({is_adjacent} AND {window_fn}(payload) {_RECORD_WINDOW} = payload, FALSE)"

    return (
        _get_record_states(files_df, records_df)
        .selectExpr(
            "*",
            f"NOT {matches_adjacent('lag', -1)} AS opens",
            f"NOT {matches_adjacent('lead', 1)} AS closes",
        )
        .selectExpr(
            "*",
            f"int(count_if(opens) {_RECORD_WINDOW}) AS version_no",
            f"max(IF(opens, run_ts, NULL)) {_RECORD_WINDOW} AS valid_from",
        )
        .filter("closes")
        .selectExpr(
            "dataset",
            "instanceid",
            "version_no",
            "payload",
            "valid_from",
            "next_run_ts AS valid_to",
        )
    )


def _get_record_states(files_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Deduplicate by snapshot and ID so each record's window has at most one row per snapshot."""
    snapshots_df = files_df.selectExpr(
        "staged_file_id",
        "dataset",
        "run_ts",
        f"row_number() {_DATASET_WINDOW} AS copy_no",
        f"lead(run_ts) {_DATASET_WINDOW} AS next_run_ts",
    )
    states_df = (
        records_df.filter("instanceid IS NOT NULL")
        .groupBy("staged_file_id", "instanceid")
        .agg(F.expr("max(payload) AS payload"))
    )
    return (
        Lookup(snapshots_df, ["staged_file_id"])
        .attach(states_df)
        .filter("copy_no IS NOT NULL")
    )


def merge_submissions(current_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Upsert one newer run's readable CSV files into its forms' ``SUBMISSION_SCHEMA`` rows.

    Submissions missing from the export are soft-deleted by setting ``vanished``. A single
    aggregation merges existing and incoming records and deduplicates within the run.
    """
    content_columns = "file_id, record_no, household_ref, fields"
    existing_df = current_df.selectExpr(
        "form_id",
        "instanceid",
        f"struct(last_run_ts AS run_ts, {content_columns}) AS record",
        "first_run_ts",
        "runs_seen",
        "FALSE AS is_new",
    )
    incoming_df = (
        named_fields(
            files_df, "csv", ["instanceid", "household_id"], ["run_ts", "form_id"]
        )
        .filter(is_not_blank("instanceid"))
        .selectExpr(
            "*", "nullif(household_id, '') AS household_ref", "_record AS fields"
        )
        .selectExpr(
            "form_id",
            "instanceid",
            f"struct(run_ts, {content_columns}) AS record",
            "TRUE AS is_new",
        )
    )
    return (
        existing_df.unionByName(incoming_df, allowMissingColumns=True)
        .groupBy("form_id", "instanceid")
        .agg(
            F.expr("max(record) AS record"),
            F.expr("min(coalesce(first_run_ts, record.run_ts)) AS first_run_ts"),
            F.expr("coalesce(max(runs_seen), 0) + int(bool_or(is_new)) AS runs_seen"),
            F.expr("NOT bool_or(is_new) AS vanished"),
        )
        .selectExpr("* EXCEPT (record)", "record.*", "record.run_ts AS last_run_ts")
        .select(*current_df.columns)
    )


def reconcile_exports(parsed_files: ParsedFiles) -> DataFrame:
    """Reconcile record counts across export kinds for each run, form and submission.

    A count is null if the form has no readable file of that kind in the run. ``status`` is
    ``no_answers`` if the submission appears only in the list export, ``partial`` if any available
    export lacks it, and ``complete`` otherwise. ``answers_run_ts`` is the latest run, up to and
    including this one, that contains its answers.
    """
    export_keys = ["run_ts", "form_id"]

    def extract_ids(kinds_sql: str, file_format: str) -> DataFrame:
        files_df = parsed_files.readable().filter(f"export_kind IN ({kinds_sql})")
        return named_fields(
            files_df, file_format, ["instanceid"], [*export_keys, "export_kind"]
        ).drop("_record")

    ids_df = extract_ids("'csv'", "csv").union(extract_ids("'table', 'list'", "table"))
    counts_df = (
        normalized(ids_df, ["instanceid"], "table")
        .groupBy(*export_keys, "instanceid")
        .agg(
            *(
                F.expr(f"count_if(export_kind = '{kind}') AS in_{kind}")
                for kind in EXPORT_KINDS
            )
        )
        .filter("instanceid IS NOT NULL")
    )
    kinds_df = (
        parsed_files.manifest()
        .filter("problem IS NULL")
        .groupBy(*export_keys)
        .agg(
            F.expr("collect_set(export_kind) AS kinds"),
            F.expr("sum(record_count) AS records"),
        )
    )
    running_window = "OVER (PARTITION BY form_id, instanceid ORDER BY run_ts)"
    return (
        Lookup(kinds_df, export_keys, "records")
        .attach(counts_df)
        .selectExpr(
            *export_keys,
            "instanceid",
            *(
                f"IF(array_contains(kinds, '{k}'), in_{k}, NULL) AS {k}_records"
                for k in EXPORT_KINDS
            ),
            """CASE WHEN in_csv + in_table = 0 THEN 'no_answers'
            WHEN least(csv_records, table_records, list_records) = 0 THEN 'partial'
            ELSE 'complete' END AS status""",
            f"max(IF(in_csv + in_table > 0, run_ts, NULL)) {running_window} AS answers_run_ts",
        )
    )
