"""Edge case tests for check results, row flags and the quality gate, using synthetic data."""

import random

import pytest

from fieldcheck.operators.checks import (
    BETWEEN,
    COMPOUND_UNIQUE,
    IN_SET,
    NOT_NULL,
    UNIQUE,
    Check,
)
from fieldcheck.operators.routing import DatasetConfig
from fieldcheck.operators.scoring import QualityGate, DatasetScore
from fieldcheck.operators.validation import (
    Validation,
    build_primary_key_report,
    validate_groups,
)
from fieldcheck.plans.delivery import deliver_failed_rows, read_failed_rows
from fieldcheck.plans.validate import validate_datasets
from fieldcheck.sources.project import Project
from tests.helpers import assert_rows_equal, create_df


def verdicts(validation):
    return [
        (row["outcome"], row["observed_rate"], row["flagged_rows"])
        for row in validation.results
    ]


def test_nulls_are_excluded_from_pass_rate_but_flagged_when_check_fails(spark):
    df = create_df(spark, "n int", [(1,), (9,), (None,)])
    lenient, strict = (
        Check(BETWEEN, "n", min_value=0, max_value=1.5, mostly=threshold)
        for threshold in (0.5, 0.6)
    )
    validation = Validation(
        df, [lenient, strict, Check(IN_SET, "n", value_set=["1.0", "9"])]
    )
    assert verdicts(validation) == [
        ("passed", 0.5, 0),
        ("failed", 0.5, 2),
        ("passed", 1.0, 0),
    ]
    reason = "Value in 'n' must be between 0 and 1.5"
    failed_df = validation.failed_rows(None).select("n", "validation_failures")
    assert_rows_equal(failed_df, [(9, reason), (None, reason)])


def test_single_null_fails_uniqueness_but_is_not_flagged_as_duplicate(spark):
    df = create_df(spark, "n double", [(1.0,), (None,)])
    validation = Validation(
        df, [Check(UNIQUE, "n"), Check(COMPOUND_UNIQUE, column_list=["n", "n"])]
    )
    assert verdicts(validation) == [("failed", 0.5, 0), ("passed", 1.0, 0)]
    assert not validation.has_failed_rows


def test_positive_and_negative_zero_are_duplicates(spark):
    validation = Validation(
        create_df(spark, "n double", [(0.0,), (-0.0,), (1.0,)]), [Check(UNIQUE, "n")]
    )
    assert_rows_equal(validation.failed_rows(None).select("n"), [(0.0,), (0.0,)])


def test_admin_column_names_preserve_source_case(spark):
    df = create_df(spark, "n int, instanceID string", [(None, "u1")])
    failed_df = Validation(df, [Check(NOT_NULL, "n")]).failed_rows(None)
    assert failed_df.columns[4:] == ["instanceID", "submittername", "n"]
    assert failed_df.first()[4:] == ("u1", "NOT_AVAILABLE", None)


def test_empty_suite_flags_no_rows(spark):
    df = create_df(spark, "n int, week int", [(None, 1), (2, 1)])
    assert_rows_equal(Validation(df, []).by_severity(), [])
    assert_rows_equal(validate_groups(df, [], "week"), [(1, 2, 0, 0, 0)])


def test_missing_primary_key_column_fails_with_null_counts(spark):
    assert_rows_equal(
        build_primary_key_report(create_df(spark, "n int", []), ["m"]),
        [(None, None, None, False)],
    )


@pytest.mark.parametrize(
    ("scores", "is_open"),
    [
        ([], False),
        (
            [
                {"total_checks": 1, "passed_checks": 1},
                {"total_checks": 10, "passed_checks": 7},
            ],
            True,
        ),
        (
            [
                {"total_checks": 6, "passed_checks": 5},
                {"total_checks": 15, "passed_checks": 13},
            ],
            True,
        ),
        ([{"total_checks": 6, "passed_checks": 5}], False),
        ([{"total_checks": 100, "passed_checks": 99, "critical_failures": 1}], False),
        ([{"total_checks": 100, "passed_checks": 99, "broken_checks": 1}], True),
    ],
)
def test_quality_gate_uses_unweighted_mean_and_blocks_critical_failures(
    scores, is_open
):
    assert (
        QualityGate(
            [DatasetScore("dataset", "suite", **counts) for counts in scores], 3
        ).gate_open
        is is_open
    )


def test_dataset_error_fails_quality_gate_without_aborting_other_datasets(
    spark, warehouse
):
    valid_df = create_df(spark, "n int", [(1,)])
    datasets = {
        "a_bad": valid_df.selectExpr("int(raise_error('unreadable')) AS n"),
        "a_good": valid_df,
        "b": valid_df,
    }
    project = Project(
        [DatasetConfig(1, "a", "a_*.csv", "suite")], {"suite": [Check(NOT_NULL, "n")]}
    )
    gate = validate_datasets(datasets, project, warehouse, "r1")
    assert (gate.total_datasets, gate.passed_datasets, gate.failed_datasets) == (
        3,
        1,
        1,
    )
    assert not gate.gate_open
    results_df = warehouse.read("dataset_results", run_ts="r1").selectExpr(
        "dataset", "error IS NULL"
    )
    assert_rows_equal(results_df, [("a_bad", False), ("a_good", True)])


def test_failed_row_delivery_round_trips_text_and_replaces_previous_delivery(
    spark, warehouse, tmp_path
):
    rng = random.Random(1)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "é🙂",
        "\ufeff",
        "\0",
        "N/A",
    ]
    texts = ["".join(rng.choices(tokens, k=rng.randrange(6))) for _ in range(3000)]
    project = Project(
        [DatasetConfig(1, "all", "*", "suite")], {"suite": [Check(NOT_NULL, "n")]}
    )

    def validate_and_deliver(n):
        df = create_df(
            spark, "before string, n int, after string", [(t, n, t) for t in texts]
        )
        validate_datasets({"a/b": df}, project, warehouse, "r1")
        deliver_failed_rows(warehouse, "r1", str(tmp_path / "team"))
        return read_failed_rows(spark, "r1", str(tmp_path / "team"))

    delivered_df = validate_and_deliver(None)["a/b"].select("before", "after")
    assert_rows_equal(delivered_df, [(text or None,) * 2 for text in texts])
    assert validate_and_deliver(1) == {}
