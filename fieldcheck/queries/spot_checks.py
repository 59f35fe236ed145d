"""Predefined checks, one type per query, reported in more detail than suite results."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators import validation
from fieldcheck.operators.checks import (
    BETWEEN,
    COMPOUND_UNIQUE,
    IN_SET,
    NOT_NULL,
    UNIQUE,
    Check,
)
from fieldcheck.runtime.control import union_with_label
from fieldcheck.sources.tables import read_tables

GENDERS = ("male", "female")
WATER_SOURCES = ("river", "rain", "well", "borehole", "vendor", "piped")

NOT_NULL_CHECKS = {
    "households": [Check(NOT_NULL, "submissiondate"), Check(NOT_NULL, "household_id")],
    "individuals": [Check(NOT_NULL, "respondent_id"), Check(NOT_NULL, "industry")],
    "visits": [
        Check(NOT_NULL, "enumerator", mostly=0.95),
        Check(NOT_NULL, "gps_latitude", mostly=0.95),
    ],
}
RANGE_CHECKS = {
    "households": [
        Check(BETWEEN, "household_income_last_month", min_value=0, max_value=4500)
    ],
    "individuals": [Check(BETWEEN, "age", min_value=0, max_value=120)],
    "visits": [
        Check(BETWEEN, "gps_latitude", min_value=-90, max_value=90, mostly=0.98),
        Check(BETWEEN, "gps_longitude", min_value=-180, max_value=180, mostly=0.98),
    ],
}
IN_SET_CHECKS = {
    "households": [
        Check(IN_SET, "head_gender", value_set=GENDERS, mostly=0.75),
        Check(IN_SET, "water_source", value_set=WATER_SOURCES, mostly=0.95),
    ],
    "individuals": [Check(IN_SET, "gender", value_set=GENDERS)],
}
UNIQUE_CHECKS = {
    "households": [Check(UNIQUE, "instanceid")],
    "individuals": [Check(UNIQUE, "respondent_id")],
    "visits": [Check(UNIQUE, "visit_id", mostly=0.95)],
}
COMPOUND_UNIQUE_CHECKS = {
    "households": [
        Check(
            COMPOUND_UNIQUE,
            column_list=("submissiondate", "household_id", "instanceid"),
        )
    ],
    "individuals": [
        Check(COMPOUND_UNIQUE, column_list=("household_id", "full_name", "age"))
    ],
}

_KEY_COLUMNS = ["dataset", "column_name"]
_RESULT_COLUMNS = ("observed_rate", "success", "flagged_rows")


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that required columns are non-null, subject to any ``mostly`` threshold."""
    return _evaluate_checks(
        read_tables(spark, data_dir, *NOT_NULL_CHECKS), NOT_NULL_CHECKS
    ).selectExpr(
        *_KEY_COLUMNS,
        "mostly",
        "conforming AS non_null_count",
        "total_rows - conforming AS null_count",
        "observed_rate",
        "success",
    )


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that numeric values are within their allowed range."""
    return _evaluate_checks(
        read_tables(spark, data_dir, *RANGE_CHECKS), RANGE_CHECKS
    ).selectExpr(
        *_KEY_COLUMNS,
        "judged AS total_values",
        "conforming AS values_in_range",
        *_RESULT_COLUMNS,
    )


def expect_in_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check categorical values against their allowed sets and count distinct unexpected values."""
    datasets = read_tables(spark, data_dir, *IN_SET_CHECKS)
    unexpected_counts_df = (
        _report_unexpected_values(datasets).groupBy(*_KEY_COLUMNS).count()
    )
    return (
        _evaluate_checks(datasets, IN_SET_CHECKS)
        .join(unexpected_counts_df, _KEY_COLUMNS, "left")
        .selectExpr(
            *_KEY_COLUMNS,
            "judged AS total_values",
            "conforming AS values_in_set",
            "coalesce(count, 0) AS distinct_unexpected",
            *_RESULT_COLUMNS,
        )
    )


def unexpected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each value outside its allowed set with its frequency, to help write recode rules."""
    return _report_unexpected_values(read_tables(spark, data_dir, *IN_SET_CHECKS))


def expect_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ID columns contain no duplicates. A null counts as a duplicate."""
    return _evaluate_checks(
        read_tables(spark, data_dir, *UNIQUE_CHECKS), UNIQUE_CHECKS
    ).selectExpr(
        *_KEY_COLUMNS,
        "total_rows AS total_count",
        "conforming AS unique_count",
        "total_rows - conforming AS duplicate_count",
        *_RESULT_COLUMNS,
    )


def expect_compound_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that a composite key uniquely identifies each row."""
    return _evaluate_checks(
        read_tables(spark, data_dir, *COMPOUND_UNIQUE_CHECKS), COMPOUND_UNIQUE_CHECKS
    ).selectExpr(
        "dataset",
        "total_rows",
        "total_rows - conforming AS duplicate_count",
        "coalesce(try_divide(duplicate_count, total_rows), 0) AS duplicate_rate",
        "success",
        "flagged_rows",
    )


def _evaluate_checks(
    datasets: Mapping[str, DataFrame], checks_by_dataset: Mapping[str, Sequence[Check]]
) -> DataFrame:
    return union_with_label(
        {
            name: validation.measure(datasets[name], checks)
            for name, checks in checks_by_dataset.items()
        }
    )


def _report_unexpected_values(datasets: Mapping[str, DataFrame]) -> DataFrame:
    def build_dataset_report(name: str) -> DataFrame:
        counts_by_column = {
            check.column_name: validation.count_unexpected_values(datasets[name], check)
            for check in IN_SET_CHECKS[name]
        }
        return union_with_label(counts_by_column, "column_name")

    return union_with_label(
        {name: build_dataset_report(name) for name in IN_SET_CHECKS}
    )
