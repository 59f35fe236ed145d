"""Validate datasets against their suites, store the results and evaluate the quality gate.

Tables written: ``check_results``, ``failed_rows`` and ``offending_values``, partitioned by run and
dataset; ``dataset_results`` and ``validation_runs``, partitioned by run.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from fieldcheck.operators.scoring import (
    QUALITY_GATE_SCHEMA,
    SCORE_SCHEMA,
    QualityGate,
    DatasetScore,
)
from fieldcheck.operators.validation import (
    EVIDENCE_SCHEMA,
    RESULT_SCHEMA,
    Validation,
    measure,
)
from fieldcheck.runtime.concurrency import run_per_key_isolated, run_concurrently
from fieldcheck.runtime.control import create_control_df, union_with_label
from fieldcheck.runtime.stamps import stamp_time
from fieldcheck.sources.project import Project
from fieldcheck.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidatedDataset:
    """A dataset's validation score, stored check results and failed rows."""

    score: DatasetScore
    check_results: DataFrame
    failed_rows: DataFrame


def validate_dataset(
    df: DataFrame,
    dataset: str,
    suite: str,
    project: Project,
    warehouse: Warehouse,
    run_ts: str,
    include_offending_values: bool = False,
) -> ValidatedDataset:
    """Run the named suite and store each check's result along with any failed rows.

    Set ``include_offending_values`` to also store the offending values, which costs an extra scan.
    """
    spark = warehouse.spark
    partition = {"run_ts": run_ts, "dataset": dataset}
    validation = Validation(df, project.checks(suite))

    def store_failed_rows() -> tuple[DataFrame, int]:
        failed_df = validation.failed_rows(stamp_time(run_ts), project.admin_columns)
        # Write an empty extract only to overwrite one from an earlier attempt of this run.
        if not validation.has_failed_rows and not warehouse.has(
            "failed_rows", **partition
        ):
            return failed_df, 0
        stored_df = warehouse.write(failed_df, "failed_rows", **partition)
        return stored_df, stored_df.count()

    (failed_rows_df, failed_count), results_df = run_concurrently(
        spark,
        store_failed_rows,
        lambda: store_results(validation, warehouse, **partition),
    )
    if include_offending_values:
        store_offending_values(validation, warehouse, **partition)
    score = DatasetScore.of(dataset, suite, validation.results, failed_count)
    return ValidatedDataset(score, results_df, failed_rows_df)


def store_results(
    validation: Validation, warehouse: Warehouse, **key: str
) -> DataFrame:
    """Store each check's result with its expected and observed values."""
    schema = f"{RESULT_SCHEMA}, {EVIDENCE_SCHEMA}"
    results_df = create_control_df(warehouse.spark, validation.results, schema)
    return warehouse.write(results_df, "check_results", **key)


def store_offending_values(
    validation: Validation, warehouse: Warehouse, **key: str
) -> DataFrame:
    """Store every value that fails a check, to inform cleaning rules and respondent follow-ups."""
    return warehouse.write(validation.offending_values(), "offending_values", **key)


def validate_datasets(
    datasets: Mapping[str, DataFrame],
    project: Project,
    warehouse: Warehouse,
    run_ts: str,
    include_offending_values: bool = False,
) -> QualityGate:
    """Validate every dataset that has a suite, store the results and return the quality gate.

    An exception in one dataset does not stop the others; it is recorded in that dataset's score
    and fails the gate. The caller decides how to handle a failed gate.
    """
    spark = warehouse.spark
    if missing_datasets := project.missing_datasets(datasets):
        logger.warning(
            "run %s lacks required datasets: %s", run_ts, ", ".join(missing_datasets)
        )
    suites = {name: suite for name in datasets if (suite := project.suite_of(name))}

    def score_dataset(name: str) -> DatasetScore:
        return validate_dataset(
            datasets[name],
            name,
            suites[name],
            project,
            warehouse,
            run_ts,
            include_offending_values,
        ).score

    scores = run_per_key_isolated(
        spark,
        suites,
        score_dataset,
        on_error=lambda name, error: DatasetScore(name, suites[name], error=error),
    )
    gate = QualityGate(list(scores.values()), len(datasets), project.minimum_pass_rate)
    scores_df = create_control_df(spark, gate.scores, SCORE_SCHEMA)
    summary_df = create_control_df(spark, [gate], QUALITY_GATE_SCHEMA)
    run_concurrently(
        spark,
        lambda: warehouse.write(scores_df, "dataset_results", run_ts=run_ts),
        lambda: warehouse.write(summary_df, "validation_runs", run_ts=run_ts),
    )
    return gate


def evaluate_routed_suites(
    datasets: Mapping[str, DataFrame], project: Project
) -> DataFrame:
    """Lazily evaluate one or more datasets against their suites and union the check results."""
    return union_with_label(
        {
            name: measure(df, project.checks(project.suite_of(name)))
            for name, df in datasets.items()
        }
    )


def record_check_results(
    datasets: Mapping[str, DataFrame],
    project: Project,
    warehouse: Warehouse,
    run_ts: str,
) -> None:
    """Write a run's check results to ``verdict_history``. The write is idempotent per run."""
    warehouse.write(
        evaluate_routed_suites(datasets, project), "verdict_history", run_ts=run_ts
    )


def read_latest_check_results(warehouse: Warehouse) -> DataFrame:
    """Return the latest recorded run's check results, left-joined to those of the previous run."""
    *earlier_runs, latest_run = warehouse.values("verdict_history", "run_ts")
    history_df = warehouse.read_across("verdict_history", ["run_ts"])
    join_keys = ["dataset", "expectation_id"]
    previous_df = history_df.filter(
        history_df.run_ts.isin(earlier_runs[-1:])
    ).selectExpr(
        *join_keys, "success AS previous_success", "observed_rate AS previous_rate"
    )
    latest_df = history_df.filter(history_df.run_ts == latest_run)
    return latest_df.select(*join_keys, "run_ts", "success", "observed_rate").join(
        previous_df, join_keys, "left"
    )
