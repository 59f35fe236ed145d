"""Reference implementation of validation that evaluates each check row by row."""

from collections import Counter
from typing import NamedTuple

from tests.plain import tables, values

CHECK_KINDS = {
    "expect_column_values_to_not_be_null": "filled",
    "expect_column_values_to_be_between": "range",
    "expect_column_values_to_be_in_set": "set",
    "expect_column_values_to_be_unique": "unique",
    "expect_compound_columns_to_be_unique": "compound",
    "expect_table_columns_to_match_ordered_list": "layout",
}


class CheckResult(NamedTuple):
    check: dict
    outcome: str
    rate: float | None = None
    flagged: frozenset = frozenset()

    @property
    def success(self):
        return self.outcome in ("passed", "skipped")

    @property
    def severity(self):
        return "warning" if self.check["severity"] is None else self.check["severity"]


def evaluate_check(table, check):
    kind = CHECK_KINDS.get(check["expectation_type"])
    column_list = list(check["column_list"] or [])
    if kind is None:
        return CheckResult(check, "skipped")
    if kind == "layout":
        return CheckResult(
            check, "passed" if list(table.types) == column_list else "failed"
        )
    columns = column_list if kind == "compound" else [check["column_name"]]
    if not columns or any(column not in table.types for column in columns):
        return CheckResult(check, "missing_column")

    dtype = table.types[columns[0]]
    cells = [row[columns[0]] for row in table.rows]
    denominator = len(cells) - (cells.count(None) if kind in ("range", "set") else 0)
    if kind == "filled":
        is_valid = [cell is not None for cell in cells]
    elif kind == "set":
        value_set = check["value_set"] or []
        is_valid = [
            any(values.matches(cell, text, dtype) for text in value_set)
            for cell in cells
        ]
    elif kind == "range":
        numbers = [
            cell if isinstance(cell, int | float) else values.number(str(cell))
            for cell in cells
        ]
        if numbers.count(None) > cells.count(None):
            return CheckResult(check, "error")
        low, high = check["min_value"], check["max_value"]
        is_valid = [
            None not in (low, number, high) and low <= number <= high
            for number in numbers
        ]
    else:
        keys = [tuple(row[column] for column in columns) for row in table.rows]
        key_counts = Counter(keys)
        is_valid = [key_counts[key] == 1 for key in keys]
    valid_count = sum(is_valid)
    if kind in ("unique", "compound"):
        valid_count = (
            len(key_counts) if kind == "compound" else len(set(cells) - {None})
        )

    threshold = 1 if kind == "compound" or check["mostly"] is None else check["mostly"]
    rate = valid_count / denominator if denominator else None
    if rate is None or rate >= threshold:
        return CheckResult(check, "passed", rate)
    return CheckResult(
        check, "failed", rate, frozenset(i for i, ok in enumerate(is_valid) if not ok)
    )


def validate(table, checks):
    return [evaluate_check(table, check) for check in checks]


def message(check):
    kind = CHECK_KINDS[check["expectation_type"]]
    column = check["column_name"]
    value_set = check["value_set"] or []
    if check["description"]:
        return check["description"]
    if kind == "filled":
        return f"Missing required value in '{column}'"
    if kind == "range":
        low, high = (
            bound if bound is None else f"{bound:g}"
            for bound in (check["min_value"], check["max_value"])
        )
        return f"Value in '{column}' must be between {low} and {high}"
    if kind == "set" and len(value_set) <= 5:
        return f"Value in '{column}' must be one of: {', '.join(value_set)}"
    if kind == "set":
        return (
            f"Value in '{column}' is not from allowed list ({len(value_set)} options)"
        )
    if kind == "unique":
        return f"Duplicate value found in '{column}' (must be unique)"
    return f"Duplicate combination found in columns: {', '.join(check['column_list'])}"


def get_row_flags(table, results):
    """Return each flagged row's messages, severity and failure count, keyed by row index."""
    flags = {}
    for row_no in range(len(table.rows)):
        if failures := [result for result in results if row_no in result.flagged]:
            severities = {result.severity for result in failures}
            flags[row_no] = {
                "validation_failures": " | ".join(
                    message(result.check) for result in failures
                ),
                "validation_severity": min(
                    severities & {"critical", "error"}, default="warning"
                ),
                "failure_count": len(failures),
            }
    return flags


def score(results):
    severities = [
        r.severity for r in results if r.outcome in ("failed", "missing_column")
    ]
    passed = sum(result.success for result in results)
    pass_rate = 100 * passed / len(results) if results else 0.0
    return {
        "total_checks": len(results),
        "passed_checks": passed,
        "failed_checks": len(results) - passed,
        "critical_failures": severities.count("critical"),
        "warning_failures": severities.count("error") + severities.count("warning"),
        "pass_rate": pass_rate,
        "meets_target": pass_rate >= 90,
        "success": "critical" not in severities
        and all(r.outcome != "error" for r in results),
        "failed_rows": len(set().union(*(result.flagged for result in results))),
    }


def validate_datasets(data_dir, load_table=None):
    """Return check results for each dataset with a suite, loaded via ``load_table`` if given."""
    return {
        name: validate(
            load_table(name) if load_table else tables.load(data_dir, name),
            tables.suite(data_dir, suite_name),
        )
        for name in tables.DATASETS
        if (suite_name := tables.suite_name(data_dir, name))
    }
