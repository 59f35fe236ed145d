"""Validation check types, with their row-level SQL predicates and failure messages."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from fieldcheck.functions import parsing
from fieldcheck.functions.quoting import identifier, typed

NOT_NULL = "expect_column_values_to_not_be_null"
BETWEEN = "expect_column_values_to_be_between"
IN_SET = "expect_column_values_to_be_in_set"
UNIQUE = "expect_column_values_to_be_unique"
COMPOUND_UNIQUE = "expect_compound_columns_to_be_unique"
COLUMNS_MATCH = "expect_table_columns_to_match_ordered_list"

# Failure messages shown to the field team when a check has no description.
_DEFAULT_MESSAGES = {
    NOT_NULL: "Missing required value in '{column}'",
    BETWEEN: "Value in '{column}' must be between {low} and {high}",
    IN_SET: "Value in '{column}' must be one of: {values}",
    UNIQUE: "Duplicate value found in '{column}' (must be unique)",
    COMPOUND_UNIQUE: "Duplicate combination found in columns: {columns}",
    COLUMNS_MATCH: "Column structure does not match expected format",
}
_LONG_SET_MESSAGE = "Value in '{column}' is not from allowed list ({count} options)"
_OTHER_MESSAGE = "Failed validation rule: {type}"
_MAX_DISPLAYED_SET_SIZE = 5


@dataclass(frozen=True)
class Check:
    """A validation check that passes if the fraction of valid values is at least ``mostly``."""

    expectation_type: str | None = None
    column_name: str | None = None
    column_list: Sequence[str] = ()
    min_value: float | None = None
    max_value: float | None = None
    value_set: Sequence[str] = ()
    mostly: float = 1.0
    severity: str = "warning"
    description: str | None = None
    expectation_id: int = 0

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns whose values the check reads."""
        if self.expectation_type == COMPOUND_UNIQUE:
            return tuple(dict.fromkeys(self.column_list))
        return (self.column_name,)

    @property
    def is_uniqueness(self) -> bool:
        return self.expectation_type in (UNIQUE, COMPOUND_UNIQUE)

    @property
    def required_rate(self) -> float:
        return 1.0 if self.expectation_type == COMPOUND_UNIQUE else float(self.mostly)

    @property
    def message(self) -> str:
        """The failure message for rows flagged by this check."""
        if self.description:
            return self.description
        template = _DEFAULT_MESSAGES.get(self.expectation_type, _OTHER_MESSAGE)
        if (
            self.expectation_type == IN_SET
            and len(self.value_set) > _MAX_DISPLAYED_SET_SIZE
        ):
            template = _LONG_SET_MESSAGE
        return template.format(
            type=self.expectation_type,
            column=self.column_name,
            columns=", ".join(map(str, self.column_list)),
            low=str(self.min_value).removesuffix(".0"),
            high=str(self.max_value).removesuffix(".0"),
            values=", ".join(map(str, self.value_set)),
            count=len(self.value_set),
        )

    def outcome_by_schema(self, dtypes: Mapping[str, str]) -> str | None:
        """Return the outcome if it can be determined from the schema alone, otherwise None."""
        if self.expectation_type == COLUMNS_MATCH:
            return "passed" if list(dtypes) == list(self.column_list) else "failed"
        if self.expectation_type not in (
            NOT_NULL,
            BETWEEN,
            IN_SET,
            UNIQUE,
            COMPOUND_UNIQUE,
        ):
            return "skipped"
        if not self.columns or not set(self.columns) <= dtypes.keys():
            return "missing_column"
        return None

    def evidence(
        self, result: Mapping[str, Any], columns: Sequence[str]
    ) -> dict[str, Any]:
        """Return the expected and observed values that make a stored result self-contained."""
        check_type = self.expectation_type
        outcome = result["outcome"]
        details = {}
        if check_type == BETWEEN:
            details.update(min_value=self.min_value, max_value=self.max_value)
        elif check_type == IN_SET:
            details["expected_list"] = _format_members(self.value_set)
        elif check_type in (COMPOUND_UNIQUE, COLUMNS_MATCH):
            details["expected_list"] = _format_members(self.column_list)
        if check_type == COLUMNS_MATCH:
            details["observed_columns"] = _format_members(columns)
        elif outcome in ("passed", "failed"):
            counts = {
                "conforming_count": result["conforming"],
                "total_count": result["judged"],
            }
            details.update(counts, required_rate=self.required_rate)
        elif outcome == "missing_column":
            required = (
                self.column_list if check_type == COMPOUND_UNIQUE else self.columns
            )
            missing = details["missing_columns"] = _format_members(
                c for c in required if c not in columns
            )
            details["error_text"] = (
                "No column is named"
                if missing is None
                else (f"Column {missing} not found")
            )
        elif outcome == "error":
            details["error_text"] = (
                f"Column {self.column_name} holds values that are not numbers"
            )
        return details

    def judges(self) -> str:
        """Build a predicate for rows in the pass rate's denominator.

        Range and set checks exclude nulls.
        """
        if self.expectation_type in (BETWEEN, IN_SET):
            return f"{identifier(self.column_name)} IS NOT NULL"
        return "TRUE"

    def conforms(self, dtypes: Mapping[str, str]) -> str:
        """Build a non-nullable predicate for rows that pass the check in isolation."""
        if self.expectation_type == COMPOUND_UNIQUE:
            return "TRUE"
        column = identifier(self.column_name)
        dtype = dtypes[self.column_name]
        if self.expectation_type == BETWEEN:
            low = typed(self.min_value, "double")
            high = typed(self.max_value, "double")
            return (
                f"coalesce({_as_number(column, dtype)} BETWEEN {low} AND {high}, FALSE)"
            )
        if self.expectation_type == IN_SET:
            allowed = [parsing.parse_literal(text, dtype) for text in self.value_set]
            return (
                f"coalesce({column} IN ({', '.join(allowed)}), FALSE)"
                if allowed
                else "FALSE"
            )
        return f"({column} IS NOT NULL)"

    def cannot_read(self, dtypes: Mapping[str, str]) -> str:
        """Build a predicate for non-numeric values that a range check cannot evaluate."""
        if self.expectation_type != BETWEEN or parsing.is_numeric(
            dtypes[self.column_name]
        ):
            return "FALSE"
        column = identifier(self.column_name)
        return f"{column} IS NOT NULL AND {_as_number(column, dtypes[self.column_name])} IS NULL"


def _format_members(members: Iterable[str | None]) -> str | None:
    non_null = [member for member in members if member is not None]
    return ", ".join(non_null) if non_null else None


def _as_number(column: str, dtype: str) -> str:
    if dtype == "string":
        return parsing.parse_double(column)
    return column if parsing.is_numeric(dtype) else typed(None, "double")
