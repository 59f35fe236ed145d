"""Derive dataset scores, a run's quality gate and an issue list from check results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from statistics import fmean
from typing import Any

from pyspark.sql import DataFrame

from fieldcheck.functions.quoting import literal
from fieldcheck.functions.text import title_case

# Percentages: the quality gate's minimum mean pass rate and the dashboard's per-dataset target.
MINIMUM_PASS_RATE = 85.0
TARGET_PASS_RATE = 90.0

# Message prefix for a failed check, chosen by the first keyword found in its expectation type.
_ISSUE_PHRASES = {
    "null": "Missing values in",
    "between": "Values out of range in",
    "unique": "Duplicate values in",
}
_OTHER_ISSUE = "Data quality issue in"

SCORE_SCHEMA = """
    dataset string, suite string, total_checks bigint, passed_checks bigint, failed_checks bigint,
    critical_failures bigint, warning_failures bigint, pass_rate double, meets_target boolean,
    success boolean, failed_rows bigint, error string"""

QUALITY_GATE_SCHEMA = """
    total_datasets bigint, validated_datasets bigint, passed_datasets bigint,
    failed_datasets bigint, critical_datasets bigint, overall_pass_rate double, gate_open boolean"""


@dataclass(frozen=True)
class DatasetScore:
    """Summary of a dataset's results against its validation suite.

    ``error`` is set if the dataset could not be validated, in which case all counts and rates
    are None.
    """

    dataset: str
    suite: str
    total_checks: int | None = None
    passed_checks: int | None = None
    critical_failures: int | None = None
    warning_failures: int | None = None
    broken_checks: int | None = None
    failed_rows: int | None = None
    error: str | None = None

    @classmethod
    def of(
        cls,
        dataset: str,
        suite: str,
        results: Sequence[Mapping[str, Any]],
        failed_rows: int | None = None,
    ) -> DatasetScore:
        """Score check results. Checks that errored are excluded from the severity counts."""
        failures = [row for row in results if not row["success"]]
        severities = [row["severity"] for row in failures if row["outcome"] != "error"]
        return cls(
            dataset,
            suite,
            total_checks=len(results),
            passed_checks=len(results) - len(failures),
            critical_failures=severities.count("critical"),
            warning_failures=severities.count("error") + severities.count("warning"),
            broken_checks=len(failures) - len(severities),
            failed_rows=failed_rows,
        )

    @property
    def failed_checks(self) -> int | None:
        return None if self.error else self.total_checks - self.passed_checks

    @property
    def pass_rate(self) -> float | None:
        return (
            None if self.error else 100 * self.passed_checks / (self.total_checks or 1)
        )

    @property
    def meets_target(self) -> bool:
        return not self.error and self.pass_rate >= TARGET_PASS_RATE

    @property
    def success(self) -> bool:
        """Whether there were no critical failures or errors. The gate enforces the pass rate."""
        return not (self.critical_failures or self.broken_checks or self.error)


@dataclass(frozen=True)
class QualityGate:
    """Decides whether a run's data may proceed, based on the scores of datasets with a suite."""

    scores: Sequence[DatasetScore]
    total_datasets: int
    minimum_pass_rate: float = MINIMUM_PASS_RATE

    @property
    def validated_datasets(self) -> int:
        return len(self.scores)

    @property
    def passed_datasets(self) -> int:
        return sum(score.success for score in self.scores)

    @property
    def failed_datasets(self) -> int:
        return self.validated_datasets - self.passed_datasets

    @property
    def critical_datasets(self) -> int:
        return sum(bool(score.critical_failures) for score in self.scores)

    @property
    def dataset_pass_rate(self) -> float:
        """The percentage of validated datasets that passed."""
        return (
            100 * self.passed_datasets / self.validated_datasets if self.scores else 0.0
        )

    @property
    def overall_pass_rate(self) -> float:
        """The unweighted mean of the datasets' pass rates, regardless of suite size."""
        return fmean(
            [score.pass_rate for score in self.scores if not score.error] or [0.0]
        )

    @property
    def gate_open(self) -> bool:
        """Whether the minimum pass rate is met with no critical failures or dataset errors."""
        blocked = self.critical_datasets or any(score.error for score in self.scores)
        return not blocked and self.overall_pass_rate >= self.minimum_pass_rate


def dataset_title_expr(dataset: str) -> str:
    """Build a SQL expression that formats a dataset name for the dashboard."""
    return title_case(f"replace({dataset}, '_', ' ')")


def describe_failed_checks(results_df: DataFrame) -> DataFrame:
    """Return a readable description of each failed check. Requires a ``dataset`` column."""
    branches = " ".join(
        f"WHEN contains(expectation_type, {literal(keyword)}) THEN {literal(prefix)}"
        for keyword, prefix in _ISSUE_PHRASES.items()
    )
    prefix_expr = f"CASE {branches} ELSE {literal(_OTHER_ISSUE)} END"
    label_expr = "coalesce(column_name, 'Unknown')"
    return results_df.filter("NOT success").selectExpr(
        f"{dataset_title_expr('dataset')} AS dataset_title",
        "expectation_id",
        f"concat_ws(' ', {prefix_expr}, {label_expr}) AS issue",
        f"{label_expr} AS column_label",
        f"{title_case('severity')} AS severity_title",
    )
