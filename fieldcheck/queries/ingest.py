"""Ingest export files and report on their contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators import columns, manifest, records, routing, snapshots
from fieldcheck.operators.exports import (
    ParsedFiles,
    build_file_manifest,
    get_latest_run_ts,
    filter_latest_run,
    filter_by_run,
    filter_readable_files,
)
from fieldcheck.operators.normalize import normalize_nulls
from fieldcheck.plans import freeze, ingest, merge
from fieldcheck.queries import DEFAULT_RUN_TS
from fieldcheck.runtime.control import create_control_df
from fieldcheck.sources import schemas
from fieldcheck.sources.project import read_inputs
from fieldcheck.sources.tables import DATASETS, read_table, read_tables
from fieldcheck.storage.warehouse import Warehouse

HOUSEHOLD_FORMS = "startswith(form_id, 'household')"
PREVIEWED_FORMS = "household_baseline, water_points ,clinic_exit,no_such_form"


def ingest_all_forms(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage each catalog form from its preferred export in the latest run and report outcomes."""
    forms_df, files_df = read_tables(spark, data_dir, "forms", "export_files").values()
    run_ts = get_latest_run_ts(files_df) or DEFAULT_RUN_TS
    return ingest.ingest_forms(
        forms_df, files_df, Warehouse(spark, output_dir), run_ts
    ).drop("run_ts")


def ingest_dry_run(
    spark: SparkSession, data_dir: str, form_filter: str | None = PREVIEWED_FORMS
) -> DataFrame:
    """Count the submissions that would be ingested for the selected forms."""
    forms_df, files_df = read_tables(spark, data_dir, "forms", "export_files").values()
    return ingest.preview_ingest(forms_df, files_df, form_filter)


def ingest_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the latest run's household CSV files into a single typed table."""
    files_df = _files(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    run_ts = get_latest_run_ts(files_df) or DEFAULT_RUN_TS
    household_files_df = filter_by_run(files_df, run_ts).filter(HOUSEHOLD_FORMS)
    ingested_df = ingest.land_records(
        household_files_df,
        "csv",
        schemas.HOUSEHOLDS,
        warehouse,
        "household_csv",
        as_of=run_ts,
    )
    return ingested_df.drop("run_ts")


def ingest_table_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the household forms' nested JSON pages from all runs, using the CSV export schema."""
    files_df = _files(spark, data_dir).filter(HOUSEHOLD_FORMS)
    warehouse = Warehouse(spark, output_dir)
    return ingest.land_records(
        files_df, "table", schemas.HOUSEHOLDS, warehouse, "household_pages"
    )


def ingest_submission_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all submission lists into a typed table with submitter, time and device metadata."""
    files_df = _files(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    return ingest.land_records(
        files_df, "list", schemas.SUBMISSION_LIST, warehouse, "submission_lists"
    )


def ingest_run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log each run's forms by outcome, with the total submissions and bytes ingested."""
    outcomes_df = manifest.form_outcomes(build_file_manifest(_files(spark, data_dir)))
    return ingest.log_runs(
        manifest.run_summaries(outcomes_df), Warehouse(spark, output_dir)
    )


def form_submission_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions per form and run to help identify forms that stopped receiving data."""
    return manifest.submission_counts(build_file_manifest(_files(spark, data_dir)))


def staging_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the raw files, refresh raw staging, and list the forms in each location."""
    warehouse = Warehouse(spark, output_dir)
    ingest.mirror_raw_files(_files(spark, data_dir), warehouse)
    return ingest.raw_catalog(warehouse)


def merge_export_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each run's CSV export into the submissions table, flagging rows no longer exported."""
    warehouse = Warehouse(spark, output_dir)
    merge.merge_new_files(_files(spark, data_dir), warehouse)
    return merge.read_submissions(warehouse).drop("header", "fields")


def reconcile_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile submissions across export formats to find answers missing from a download."""
    return snapshots.reconcile_exports(ParsedFiles(_files(spark, data_dir)))


def dataset_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the suite and rule set assigned to each catalog form and staged dataset."""
    project, tables = read_inputs(spark, data_dir, ["configs"], ["forms"])
    staged_df = create_control_df(
        spark, ({"dataset": name} for name in DATASETS), "dataset string"
    )
    names_df = (
        tables["forms"].selectExpr("form_id AS dataset").union(staged_df).distinct()
    )
    return routing.route_datasets(names_df, project.configs)


def required_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the latest run contains records for every required dataset."""
    project, tables = read_inputs(spark, data_dir, ["configs"], ["export_files"])
    manifest_df = build_file_manifest(filter_latest_run(tables["export_files"]))
    non_empty_datasets_df = (
        manifest_df.filter("record_count > 0")
        .selectExpr("form_id AS dataset")
        .distinct()
    )
    return routing.count_required_matches(non_empty_datasets_df, project.configs)


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each CSV header to a sanitized, unique column name and flag unnamed headers."""
    return columns.column_names(build_file_manifest(_files(spark, data_dir), ["csv"]))


def repair_unnamed_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate names for unnamed CSV columns that contain data, dropping the sparse ones."""
    return columns.unnamed_columns(_read_csv_files(spark, data_dir))


def drop_sparse_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the CSV exports without their sparse columns and return a report on every column."""
    files_df = _read_csv_files(spark, data_dir)
    warehouse = Warehouse(spark, output_dir)
    report_df = warehouse.write(columns.sparse_columns(files_df), "export_columns")
    dense_df = columns.without_dropped_columns(files_df, report_df)
    warehouse.write(dense_df, "dense_records", partition_by=["run_ts", "form_id"])
    return report_df.drop("header")


def infer_export_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV column's type from all of its values so the schema can be frozen."""
    return columns.column_types(_read_csv_files(spark, data_dir))


def freeze_export_schemas(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage every run using the schema of each form's first export and report schema drift."""
    return freeze.stage_with_frozen_schemas(
        _files(spark, data_dir), Warehouse(spark, output_dir)
    )


def expect_columns_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the header of every household export with the questionnaire's columns."""
    manifest_df = build_file_manifest(
        _files(spark, data_dir).filter(HOUSEHOLD_FORMS), ["csv"]
    )
    return columns.compare_headers(manifest_df, list(schemas.HOUSEHOLDS))


def flatten_export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all JSON pages in the latest run into named cells, without a predefined schema."""
    return records.flatten_cells(
        filter_readable_files(filter_latest_run(_files(spark, data_dir)), ["table"])
    )


def normalize_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim all strings in the households dataset and convert the export's null tokens to null."""
    return normalize_nulls(read_table(spark, data_dir, "households"))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_readable_files(_files(spark, data_dir), ["csv"])
