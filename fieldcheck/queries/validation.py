"""Queries that run the project's validation suites and report on results and failed rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldcheck.functions.quoting import literal
from fieldcheck.operators import monitoring
from fieldcheck.operators.cleaning import CleaningPlan
from fieldcheck.operators.normalize import with_pushdown_barrier_column
from fieldcheck.operators.routing import find_matching_config
from fieldcheck.operators.scoring import TARGET_PASS_RATE, describe_failed_checks
from fieldcheck.operators.validation import (
    EVIDENCE_SCHEMA,
    Validation,
    build_primary_key_report,
    validate_groups,
)
from fieldcheck.plans import delivery, validate
from fieldcheck.queries import DEFAULT_RUN_TS
from fieldcheck.runtime.checkpoints import checkpoint
from fieldcheck.runtime.concurrency import run_per_key
from fieldcheck.runtime.control import create_control_df, union_with_label, union_all
from fieldcheck.runtime.stamps import stamp_time
from fieldcheck.sources.project import read_inputs
from fieldcheck.sources.tables import DATASETS, read_tables
from fieldcheck.storage.warehouse import Warehouse

HISTORY_RUN_TIMESTAMPS = (
    "2025-05-01_00-00-00",
    "2025-09-01_00-00-00",
    "2026-01-01_00-00-00",
)
EXTRA_SUITES = {"households": "review_suite"}

_SUITE_ROUTING_SECTIONS = ("configs", "suites")
_KEY_REPORT_SCHEMA = """
    dataset string, config_id bigint, null_key_rows bigint, repeated_keys bigint,
    repeated_rows bigint, success boolean"""


def validate_dataset(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
    dataset: str = "households",
    suite: str = "review_suite",
) -> DataFrame:
    """Run a suite on one dataset and return a result per check, even unknown or errored ones."""
    return _load_and_validate(
        spark, data_dir, output_dir, run_ts, dataset, suite
    ).check_results.select(
        "expectation_id",
        "expectation_type",
        "severity",
        "outcome",
        "success",
        "observed_rate",
        "flagged_rows",
    )


def household_failed_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Return failed household submissions with their failure reasons, for field team follow-up."""
    validated = _load_and_validate(
        spark, data_dir, output_dir, run_ts, "households", "household_suite"
    )
    return validated.failed_rows


def individual_failed_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Return failed individual records with their failure reasons, for field team follow-up."""
    validated = _load_and_validate(
        spark, data_dir, output_dir, run_ts, "individuals", "individual_suite"
    )
    return validated.failed_rows


def validate_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Validate every dataset with its routed suite, store the evidence and return the scores."""
    warehouse = _run_validation(spark, data_dir, output_dir, run_ts)
    return warehouse.read("dataset_results", run_ts=run_ts).drop("error")


def validation_gate_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Validate every dataset and return the quality gate result as a single row."""
    warehouse = _run_validation(spark, data_dir, output_dir, run_ts)
    return warehouse.read("validation_runs", run_ts=run_ts)


def check_evidence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Store and return each check's outcome with its expected and observed values."""
    results_df = _validate_all_suites(
        spark, data_dir, output_dir, run_ts, validate.store_results
    )
    evidence_columns = StructType.fromDDL(EVIDENCE_SCHEMA).names
    return results_df.select("dataset", "expectation_id", "outcome", *evidence_columns)


def check_offending_values(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Store and return each unexpected value, out-of-range value and duplicate ID with its count."""
    return _validate_all_suites(
        spark, data_dir, output_dir, run_ts, validate.store_offending_values
    )


def deliver_failed_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Export each dataset's failed rows as CSV for the field team and return delivery receipts."""
    warehouse = _run_validation(spark, data_dir, output_dir, run_ts)
    target_dir = warehouse.folder.path("for_field_team")
    delivery.deliver_failed_rows(warehouse, run_ts, target_dir)
    return delivery.build_delivery_receipts(
        delivery.read_failed_rows(spark, run_ts, target_dir),
        read_tables(spark, data_dir, *DATASETS),
    )


def issue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return human-readable descriptions of each dataset's failed checks."""
    project, datasets = read_inputs(spark, data_dir, _SUITE_ROUTING_SECTIONS)
    return describe_failed_checks(validate.evaluate_routed_suites(datasets, project))


def failed_rows_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each dataset's failed rows by their highest severity, to estimate follow-up work."""
    project, datasets = read_inputs(spark, data_dir, _SUITE_ROUTING_SECTIONS)

    def count_by_severity(name: str) -> DataFrame:
        return Validation(
            datasets[name], project.checks(project.suite_of(name))
        ).by_severity()

    return union_with_label(run_per_key(spark, datasets, count_by_severity))


def latest_validation_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_timestamps: Sequence[str] = HISTORY_RUN_TIMESTAMPS,
) -> DataFrame:
    """Validate the data as of each run timestamp and compare the two latest runs."""
    project, datasets = read_inputs(spark, data_dir, _SUITE_ROUTING_SECTIONS)
    warehouse = Warehouse(spark, output_dir)

    def record_run(run_ts: str) -> None:
        cutoff = stamp_time(run_ts)
        snapshots = {
            name: monitoring.filter_submitted_before(df, cutoff)
            for name, df in datasets.items()
        }
        validate.record_check_results(snapshots, project, warehouse, run_ts)

    run_per_key(spark, run_timestamps, record_run)
    return validate.read_latest_check_results(warehouse)


def revalidate_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare check results before and after cleaning to show which failures the rules fix."""
    project, datasets = read_inputs(
        spark, data_dir, [*_SUITE_ROUTING_SECTIONS, "rule_sets"]
    )

    def clean_dataset(name: str) -> DataFrame:
        return CleaningPlan(
            datasets[name], project.rules(project.rule_set_of(name))
        ).cleaned()

    before_df, after_df = (
        validate.evaluate_routed_suites(dfs, project).selectExpr(
            "dataset",
            "expectation_id",
            f"success AS success_{suffix}",
            f"observed_rate AS rate_{suffix}",
            f"flagged_rows AS flagged_{suffix}",
        )
        for suffix, dfs in [
            ("before", datasets),
            ("after", run_per_key(spark, datasets, clean_dataset)),
        ]
    )
    return before_df.join(after_df, ["dataset", "expectation_id"])


def quality_trend_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the household suite separately for each submission week."""
    project, tables = read_inputs(spark, data_dir, ["suites"], ["households"])
    households_df = tables["households"]
    week_start_expr = (
        f"trunc(date({monitoring.submission_time_expr(households_df)}), 'WEEK')"
    )
    with_week_df = with_pushdown_barrier_column(
        households_df, "week_start", week_start_expr
    ).filter("week_start IS NOT NULL")
    return validate_groups(
        with_week_df, project.checks("household_suite"), "week_start"
    ).selectExpr(
        "week_start",
        "total_rows AS submissions",
        "passed_checks",
        "failed_checks",
        "coalesce(try_divide(100 * passed_checks, passed_checks + failed_checks), 0) AS pass_rate",
        f"pass_rate >= {TARGET_PASS_RATE} AS meets_target",
        "failed_rows",
    )


def submitter_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank submitters by the validation failure rate of their household submissions."""
    project, tables = read_inputs(spark, data_dir, ["suites"], ["households"])
    flagged_df = Validation(
        tables["households"], project.checks("household_suite")
    ).flagged()
    return monitoring.rank_by_failure_rate(
        checkpoint(monitoring.aggregate_by_submitter(flagged_df))
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and duplicates in each dataset's configured primary key."""
    project, datasets = read_inputs(spark, data_dir, ["configs"])
    reports = [
        build_primary_key_report(df, config.primary_key).select(
            F.lit(name).alias("dataset"),
            F.expr(literal(config.config_id)).alias("config_id"),
            "*",
        )
        for name, df in datasets.items()
        if (config := find_matching_config(project.configs, name, "primary_key"))
    ]
    return union_all(reports or [create_control_df(spark, [], _KEY_REPORT_SCHEMA)])


def _load_and_validate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_ts: str,
    dataset: str,
    suite: str,
) -> validate.ValidatedDataset:
    project, tables = read_inputs(spark, data_dir, ["suites"], [dataset])
    warehouse = Warehouse(spark, output_dir)
    return validate.validate_dataset(
        tables[dataset], dataset, suite, project, warehouse, run_ts
    )


def _validate_all_suites(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_ts: str,
    store_fn: Callable[..., DataFrame],
) -> DataFrame:
    """Run each dataset's routed and extra suites together and store the output in one table."""
    project, datasets = read_inputs(spark, data_dir, _SUITE_ROUTING_SECTIONS)
    warehouse = Warehouse(spark, output_dir)

    def validate_and_store(name: str) -> DataFrame:
        suites = dict.fromkeys([project.suite_of(name), EXTRA_SUITES.get(name)])
        checks = [check for suite in suites for check in project.checks(suite)]
        return store_fn(
            Validation(datasets[name], checks), warehouse, run_ts=run_ts, dataset=name
        )

    return union_with_label(run_per_key(spark, datasets, validate_and_store))


def _run_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None, run_ts: str
) -> Warehouse:
    project, datasets = read_inputs(spark, data_dir, _SUITE_ROUTING_SECTIONS)
    warehouse = Warehouse(spark, output_dir)
    validate.validate_datasets(datasets, project, warehouse, run_ts)
    return warehouse
