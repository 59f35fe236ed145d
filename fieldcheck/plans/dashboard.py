"""Dashboard refresh job: rebuild every monitoring table from the published datasets."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from fieldcheck.functions.quoting import literal
from fieldcheck.operators import monitoring, profile
from fieldcheck.operators.normalize import cast_string_columns
from fieldcheck.operators.scoring import (
    QualityGate,
    DatasetScore,
    describe_failed_checks,
)
from fieldcheck.operators.validation import RESULT_SCHEMA, Suite
from fieldcheck.runtime.checkpoints import checkpoint
from fieldcheck.runtime.concurrency import run_per_key, run_concurrently
from fieldcheck.runtime.control import (
    collect_bounded,
    create_control_df,
    union_with_label,
)
from fieldcheck.sources.project import Project
from fieldcheck.storage.warehouse import Warehouse

_POSITION_TYPES = dict.fromkeys(monitoring.POSITION_COLUMNS, "double")
_PASS_RATE_SCHEMA = """
    dataset string, suite string, total_checks bigint, passed_checks bigint,
    critical_failures bigint, pass_rate double, meets_target boolean, success boolean"""


def refresh_dashboard(
    datasets: Mapping[str, DataFrame], project: Project, warehouse: Warehouse
) -> DataFrame:
    """Rebuild the dashboard tables from one or more datasets and return the overview table.

    The new tables replace the previous ones atomically once all of them have been written.
    """
    spark = warehouse.spark
    journal = warehouse.journal("dashboard_refreshes")
    refresh_id = f"{len(journal.entries) + 1:06d}"

    def write_tables(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        return run_per_key(
            spark,
            tables,
            lambda name: warehouse.write(
                tables[name], "dashboard", refresh=refresh_id, name=name
            ),
        )

    normalized_dfs = {
        name: df.toDF(*map(str.lower, df.columns)) for name, df in datasets.items()
    }
    position_dataset = _find_dataset_with_columns(
        normalized_dfs, monitoring.POSITION_COLUMNS
    )

    def scan_dataset(name: str) -> tuple[DataFrame, list[dict]]:
        """Compute a dataset's metrics in a single scan and return them with its check results."""
        df = normalized_dfs[name]
        suite = Suite(project.checks(project.suite_of(name)), datasets[name])
        metrics_df = checkpoint(
            df.selectExpr(
                f"{monitoring.dataset_stats_expr(df)} AS extents",
                f"{profile.completeness_figures(df)} AS completeness",
                f"{monitoring.position_coverage_expr(df)} AS coverage",
                f"{suite.scan_tallies()} AS tallies",
            )
        )
        check_results = collect_bounded(suite.measure(df, scanned=metrics_df), "checks")
        return metrics_df, [
            {"dataset": name, **result.asDict()} for result in check_results
        ]

    def write_duplicate_counts() -> dict[str, DataFrame]:
        counts = run_per_key(
            spark, datasets, lambda name: profile.duplicate_rows(datasets[name])
        )
        return write_tables({"duplicates": union_with_label(counts)})

    scans, written_tables, duplicate_tables = run_concurrently(
        spark,
        lambda: run_per_key(spark, datasets, scan_dataset),
        lambda: write_tables(_build_grouped_tables(normalized_dfs)),
        write_duplicate_counts,
    )
    results = [
        result for _, check_results in scans.values() for result in check_results
    ]
    stats_df, completeness_df = (
        union_with_label(
            {
                name: metrics_df.select(f"{column}.*")
                for name, (metrics_df, _) in scans.items()
            }
        )
        for column in ("extents", "completeness")
    )
    scores = [
        DatasetScore.of(
            name, suite, [result for result in results if result["dataset"] == name]
        )
        for name in datasets
        if (suite := project.suite_of(name))
    ]
    pass_rate = literal(QualityGate(scores, len(datasets)).dataset_pass_rate)
    summary_tables = {
        "extents": stats_df,
        "completeness": completeness_df,
        "overview": monitoring.build_overview(stats_df).selectExpr(
            "*", f"{pass_rate} AS dataset_pass_rate"
        ),
        "dataset_summary": monitoring.format_dataset_stats(stats_df),
        "pass_rates": create_control_df(spark, scores, _PASS_RATE_SCHEMA),
        "issues": describe_failed_checks(
            create_control_df(spark, results, f"dataset string, {RESULT_SCHEMA}")
        ),
    }
    if position_dataset is not None:
        summary_tables["position_coverage"] = scans[position_dataset][0].select(
            "coverage.*"
        )
    written_tables |= duplicate_tables | write_tables(summary_tables)
    journal.append({"refresh": refresh_id, "tables": sorted(written_tables)})
    return written_tables["overview"]


def read_dashboard(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Return the tables from the latest completed refresh, keyed by name."""
    latest_refresh = warehouse.journal("dashboard_refreshes").last
    return {
        name: warehouse.read("dashboard", refresh=latest_refresh["refresh"], name=name)
        for name in (latest_refresh["tables"] if latest_refresh else ())
    }


def _build_grouped_tables(datasets: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Build the multi-row tables whose required columns exist. Each reads only a few columns."""
    time_dfs = {name: monitoring.submission_times(df) for name, df in datasets.items()}
    tables = {
        "daily_submissions": monitoring.daily_submissions(union_with_label(time_dfs))
    }
    if (
        position_dataset := _find_dataset_with_columns(
            datasets, monitoring.POSITION_COLUMNS
        )
    ) is not None:
        visits_df = cast_string_columns(datasets[position_dataset], _POSITION_TYPES)
        tables["positions"] = monitoring.select_non_null_positions(visits_df)
    if (
        enumerator_dataset := _find_dataset_with_columns(datasets, ["enumerator"])
    ) is not None:
        tables["enumerators"] = monitoring.summarize_enumerators(
            datasets[enumerator_dataset]
        )
    return tables


def _find_dataset_with_columns(
    datasets: Mapping[str, DataFrame], columns: Sequence[str]
) -> str | None:
    return next(
        (name for name, df in datasets.items() if {*columns} <= {*df.columns}), None
    )
