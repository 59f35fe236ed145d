"""Queries that backfill the streaming jobs from stored tables in multiple micro-batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators.checks import BETWEEN, IN_SET, NOT_NULL, Check
from fieldcheck.operators.validation import RESULT_SCHEMA
from fieldcheck.runtime.control import create_control_df
from fieldcheck.sources import schemas
from fieldcheck.sources.project import read_project
from fieldcheck.storage.warehouse import Warehouse
from fieldcheck.streaming import jobs
from fieldcheck.streaming.backfill import backfill

INDIVIDUAL_ROW_CHECKS = (
    Check(NOT_NULL, "respondent_id", severity="error"),
    Check(BETWEEN, "age", min_value=0, max_value=120, severity="error"),
    Check(NOT_NULL, "industry"),
    Check(IN_SET, "gender", value_set=("male", "female")),
)

_HOUSEHOLD_SOURCE_SCHEMAS = {"households": schemas.HOUSEHOLDS}
_INDIVIDUAL_SOURCE_SCHEMAS = {"individuals": schemas.INDIVIDUALS}


def stream_ingest_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each export file exactly once and return the ingested and rejected counts."""
    job = jobs.ExportIngestionJob(Warehouse(spark, output_dir))
    return backfill(job, data_dir, {"export_files": schemas.EXPORT_FILES})


def stream_dedup_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate household submissions by instance ID, keeping the first to arrive."""
    return backfill(
        jobs.SubmissionDeduplicationJob(Warehouse(spark, output_dir)),
        data_dir,
        _HOUSEHOLD_SOURCE_SCHEMAS,
    )


def stream_daily_submissions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count daily submissions by event time, including late-arriving rows."""
    job = jobs.DailySubmissionsJob(Warehouse(spark, output_dir))
    return backfill(
        job, data_dir, _HOUSEHOLD_SOURCE_SCHEMAS | _INDIVIDUAL_SOURCE_SCHEMAS
    )


def stream_latest_household(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the latest record and the submission count for each household."""
    return backfill(
        jobs.LatestHouseholdJob(Warehouse(spark, output_dir)),
        data_dir,
        _HOUSEHOLD_SOURCE_SCHEMAS,
    )


def stream_enumerator_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily visits and GPS coverage per enumerator, excluding duplicate visits."""
    job = jobs.EnumeratorDailyVisitsJob(Warehouse(spark, output_dir))
    return backfill(job, data_dir, {"visits": schemas.VISITS})


def stream_clean_validate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return cleaned individual records with each raw row's failure count and severity."""
    rules = read_project(spark, data_dir, "rule_sets").rules("individual_rules")
    job = jobs.ValidateAndCleanJob(
        Warehouse(spark, output_dir),
        INDIVIDUAL_ROW_CHECKS,
        rules,
        schemas.CLEANED_INDIVIDUALS,
    )
    cleaned_df = backfill(job, data_dir, _INDIVIDUAL_SOURCE_SCHEMAS)
    return cleaned_df.select(
        *schemas.INDIVIDUALS, "failure_count", "validation_severity"
    )


def stream_suite_verdicts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the cumulative ``individual_suite`` results over all rows received."""
    checks = read_project(spark, data_dir, "suites").checks("individual_suite")
    if checks:
        job = jobs.IncrementalValidationJob(
            Warehouse(spark, output_dir), checks, schemas.INDIVIDUALS
        )
        results_df = backfill(job, data_dir, _INDIVIDUAL_SOURCE_SCHEMAS)
    else:
        results_df = create_control_df(spark, [], RESULT_SCHEMA)
    return results_df.selectExpr(
        "expectation_id", "total_rows AS rows_seen", "observed_rate", "success"
    )
