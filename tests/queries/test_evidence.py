"""Test stored validation and cleaning evidence against a pure Python reference implementation."""

from collections import Counter
from datetime import datetime

from fieldcheck.queries import cleaning, validation
from tests.helpers import collect_as_dicts, assert_rows_equal
from tests.plain import values
from tests.plain.cleaning import clean
from tests.plain.tables import (
    DATASETS,
    group_by,
    load,
    rules_for_dataset,
    rule_set_name,
    suite,
    suite_name,
)
from tests.plain.validation import (
    CHECK_KINDS,
    get_row_flags,
    evaluate_check,
    validate_datasets,
)


def all_check_results(data_dir):
    """Yield check results for each dataset's routed suite, plus the review suite for households."""
    for name in DATASETS:
        for suite_id in {
            suite_name(data_dir, name),
            "review_suite" if name == "households" else None,
        }:
            for check in suite(data_dir, suite_id):
                yield name, load(data_dir, name), evaluate_check(
                    load(data_dir, name), check
                )


def test_check_evidence_reports_expected_and_observed_values(spark, data_dir):
    evidence_rows = collect_as_dicts(validation.check_evidence(spark, data_dir))
    by_check = {
        (row.pop("dataset"), row.pop("expectation_id")): row for row in evidence_rows
    }
    for name, table, (check, outcome, rate, _) in all_check_results(data_dir):
        row = by_check.pop((name, check["expectation_id"]))
        kind = CHECK_KINDS.get(check["expectation_type"])
        members = check["value_set"] if kind == "set" else check["column_list"]
        has_list = kind in ("set", "compound", "layout")
        members = [
            member for member in members or [] if member is not None and has_list
        ]
        assert row["outcome"] == outcome
        assert row["expected_list"] == (", ".join(members) if members else None)
        assert row["observed_columns"] == (
            ", ".join(table.types) if kind == "layout" else None
        )
        for bound in ("min_value", "max_value"):
            assert row[bound] == (check[bound] if kind == "range" else None)
        assert bool(row["error_text"]) == (outcome in ("missing_column", "error"))
        if outcome == "missing_column" and kind != "compound" and check["column_name"]:
            assert row["error_text"] == f"Column {row['missing_columns']} not found"
            assert row["missing_columns"] == check["column_name"]
        has_counts = outcome in ("passed", "failed") and kind != "layout"
        assert (
            (row["required_rate"] is not None)
            == (row["total_count"] is not None)
            == has_counts
        )
        total = row["total_count"]
        assert rate == (row["conforming_count"] / total if total else None)
    assert not by_check


def test_lists_all_offending_values(spark, data_dir):
    reasons = {"set": "not_in_set", "range": "out_of_range", "unique": "repeated"}
    expected = []
    for name, table, check_result in all_check_results(data_dir):
        check, column = check_result.check, check_result.check["column_name"]
        if reason := reasons.get(CHECK_KINDS.get(check["expectation_type"])):
            flagged_if_failing = evaluate_check(table, check | {"mostly": 2}).flagged
            offending = (table.rows[row_no][column] for row_no in flagged_if_failing)
            for value, count in Counter(
                cell for cell in offending if cell is not None
            ).items():
                text = format(
                    value, "%Y-%m-%d %H:%M:%S.%f" if isinstance(value, datetime) else ""
                )
                value_fields = (
                    (None, value) if isinstance(value, float) else (text, None)
                )
                check_fields = (name, check["expectation_id"], column, reason)
                expected.append(
                    (*check_fields, *value_fields, count, check_result.success)
                )
    assert_rows_equal(validation.check_offending_values(spark, data_dir), expected)


def test_delivers_all_failed_rows_with_full_content(spark, data_dir):
    expected = []
    for name, check_results in validate_datasets(data_dir).items():
        table = load(data_dir, name)
        for row_no, flags in get_row_flags(table, check_results).items():
            row = {
                column: None if cell == "" else cell
                for column, cell in table.rows[row_no].items()
            }
            expected.append(
                {
                    **dict.fromkeys(["instanceid", "submittername"], "NOT_AVAILABLE"),
                    **row,
                    **flags,
                    "extract_name": f"failed_rows_{name}",
                    "filled_fields": sum(cell is not None for cell in row.values()),
                    "text_length": sum(
                        len(cell) for cell in row.values() if isinstance(cell, str)
                    ),
                }
            )
    assert_rows_equal(validation.deliver_failed_rows(spark, data_dir), expected)


def test_audit_report_lists_every_old_and_new_value_pair(spark, data_dir):
    expected = []
    for name in DATASETS:
        changes = clean(load(data_dir, name), rules_for_dataset(data_dir, name)).changes
        for first, *rest in group_by(
            changes, lambda c: (c.rule["rule_id"], c.old, c.new)
        ).values():
            totals = {
                "dataset": name,
                "cells_changed": 1 + len(rest),
                "first_pass": first.pass_no,
            }
            expected.append(first.rule | first.fields() | totals)
    assert_rows_equal(cleaning.clean_audit_report(spark, data_dir), expected)


def test_previews_changes_with_all_rules_active(spark, data_dir):
    def differ(a, b):
        if {type(a), type(b)} == {str, float}:
            a, b = (
                values.number(cell) if isinstance(cell, str) else cell
                for cell in (a, b)
            )
        return a != b

    expected = []
    for name in DATASETS:
        table, rule_set = load(data_dir, name), rule_set_name(data_dir, name)
        rules = [
            rule
            for rule in load(data_dir, "cleaning_rules").rows
            if rule["rule_set"] == rule_set
        ]
        rules.sort(
            key=lambda rule: values.nulls_last_key(rule["priority"], rule["rule_id"])
        )
        current, draft = (
            clean(table, rules_for_dataset(data_dir, name)).table,
            clean(table, rules).table,
        )
        for column in table.types:
            counts = [
                sum(differ(a[column], b[column]) for a, b in zip(left.rows, right.rows))
                for left, right in ((table, current), (table, draft), (current, draft))
            ]
            expected.append((name, column, *counts))
    assert_rows_equal(cleaning.preview_rule_edit(spark, data_dir), expected)
