"""Translate the rules in a cleaning sheet into SQL column expressions.

Each rule depends only on the current row, so it compiles to an expression whose result type is
known before any data is read. Invalid or inapplicable rules are skipped and never fail a run.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import SparkContext
from pyspark.errors import IllegalArgumentException

from fieldcheck.functions import parsing, text
from fieldcheck.functions.patterns import to_java_pattern, to_java_replacement
from fieldcheck.functions.quoting import all_of, literal, typed

DEFAULT_PAD_LENGTH = 6

# Literal match conditions for regex_replace, in order of precedence. The regex is the fallback.
_LITERAL_TESTS = {
    "exact": "{} = {}",
    "startswith": "startswith({}, {})",
    "endswith": "endswith({}, {})",
    "contains": "contains({}, {})",
}

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class Rule:
    """One row of a rule sheet. ``parameters`` has the format ``key=value;key=value``."""

    variable: str | None = None
    rule_type: str | None = None
    parameters: str | None = None
    new_value: str | None = None
    note: str | None = None
    priority: int | None = None
    rule_id: int = 0

    @property
    def settings(self) -> dict[str, str]:
        """The parsed parameters. Entries without ``=`` are ignored; the last duplicate key wins."""
        entries = (entry.partition("=") for entry in (self.parameters or "").split(";"))
        return {
            key.strip(text.WHITE_SPACE): value.strip(text.WHITE_SPACE)
            for key, separator, value in entries
            if separator
        }

    @property
    def columns(self) -> set[str]:
        """The columns that the rule reads."""
        return {self.variable, *(self.settings if self.rule_type == "manual" else ())}

    @property
    def is_idempotent(self) -> bool:
        """Whether reapplying the rule is guaranteed not to change the result."""
        return self.rule_type not in ("proper", "recode", "regex_replace")

    @property
    def is_keyed_fix(self) -> bool:
        """Whether the rule is a manual correction of the rows that match its constraints."""
        return self.rule_type == "manual" and bool(self.settings)

    @property
    def is_selective(self) -> bool:
        """Whether the rule targets specific values or rows. Sheets often have many such rules."""
        return self.is_keyed_fix or self.rule_type in ("recode", "regex_replace")

    @property
    def needs_text(self) -> bool:
        """Whether the rule needs the column's raw string values, which are lost after casting."""
        return self.rule_type in _TEXT_RULES and self.rule_type != "recode"


class Cell(NamedTuple):
    """A column's SQL expression and data type at a given step of a cleaning pass."""

    sql: str
    dtype: str


def apply_rule(rule: Rule, row: Mapping[str, Cell]) -> Cell | None:
    """Return the target cell with the rule applied, or None if the rule is skipped."""
    if rule.variable not in row:
        return None
    cell = row[rule.variable]
    try:
        if rule.rule_type == "manual":
            return Cell(_manual(rule, row), cell.dtype)
        if rule.rule_type in _NUMBER_RULES:
            if cell.dtype == "string":
                cell = Cell(parsing.parse_double(cell.sql), "double")
            if parsing.is_numeric(cell.dtype):
                return Cell(_NUMBER_RULES[rule.rule_type](rule, cell), cell.dtype)
        elif rule.rule_type in _TEXT_RULES:
            if cell.dtype == "string":
                dtype = "date" if rule.rule_type == "parse_date" else "string"
                return Cell(_TEXT_RULES[rule.rule_type](rule, cell.sql), dtype)
        else:
            raise ValueError(f"unknown rule type {rule.rule_type!r}")
    except (ValueError, re.error) as error:
        logger.warning("skipping rule %s on %s: %s", rule.rule_id, rule.variable, error)
    return None


def _numeric_literal(setting: str, dtype: str) -> str:
    """Build a ``dtype`` literal. Integers are truncated toward zero and clamped to their range."""
    value = parsing.parse_decimal_setting(setting)
    if int_range := parsing.INTEGER_RANGES.get(dtype):
        return typed(max(int_range[0], min(int_range[-1], int(value))), dtype)
    return parsing.parse_literal(setting, dtype)


def _clamp(rule: Rule, cell: Cell) -> str:
    clamped = cell.sql
    for key, function in (("min", "greatest"), ("max", "least")):
        if key in rule.settings:
            clamped = f"{function}({clamped}, {_numeric_literal(rule.settings[key], cell.dtype)})"
    # Preserve nulls: greatest and least skip them and would return the bound instead.
    return f"IF({cell.sql} IS NULL, NULL, {clamped})"


def _replace_negative(rule: Rule, cell: Cell) -> str:
    replacement = _numeric_literal(rule.settings.get("replacement", "0"), cell.dtype)
    return f"IF({cell.sql} < 0, {replacement}, {cell.sql})"


def _pad_zeros(rule: Rule, value: str) -> str:
    length = parsing.parse_decimal_setting(
        rule.settings.get("length", str(DEFAULT_PAD_LENGTH))
    )
    if length != int(length) or not 0 < length < 2**31:
        raise ValueError(f"{length} is not a length")
    return text.pad_zeros(value, int(length))


def _parse_date(rule: Rule, value: str) -> str:
    return parsing.parse_date(
        value, rule.settings.get("format", parsing.DEFAULT_DATE_FORMAT)
    )


def _recode(rule: Rule, value: str) -> str:
    pairs = re.findall(r"(?:\A|;)([^:;]*):([^;]*)", rule.parameters or "")
    labels = {code.strip("'\""): label.strip("'\"") for code, label in pairs}
    if not labels:
        raise ValueError("no from:to pair")
    branches = " ".join(
        f"WHEN {literal(code)} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {value} {branches} ELSE {value} END"


def _replace(rule: Rule, value: str) -> str:
    settings = rule.settings
    if rule.new_value is None:
        raise ValueError("no new value")
    for key, template in _LITERAL_TESTS.items():
        if key in settings:
            condition = template.format(value, literal(settings[key]))
            return f"IF({condition}, {literal(rule.new_value)}, {value})"
    if "regex" not in settings:
        raise ValueError("nothing to search for")
    pattern = to_java_pattern(settings["regex"])
    _require_compiles_on_jvm(pattern)
    replacement = to_java_replacement(settings["regex"], rule.new_value)
    return f"regexp_replace({value}, {literal(pattern)}, {literal(replacement)})"


def _require_compiles_on_jvm(pattern: str) -> None:
    """Validate a regex early: Spark only compiles it in tasks, where an error fails the job."""
    try:
        SparkContext.getOrCreate()._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        raise ValueError(f"the JVM rejects the pattern {pattern!r}") from error


def _manual(rule: Rule, row: Mapping[str, Cell]) -> str:
    if not rule.new_value:
        raise ValueError("no new value")
    if missing_columns := rule.columns - row.keys():
        raise ValueError(f"no column {', '.join(sorted(missing_columns))}")
    cell = row[rule.variable]
    constraints = [
        f"{row[column].sql} = {parsing.parse_literal(expected, row[column].dtype)}"
        for column, expected in rule.settings.items()
    ]
    condition = all_of(constraints or [f"{cell.sql} IS NULL"])
    new_value = parsing.parse_literal(rule.new_value, cell.dtype, cut=True)
    return f"IF({condition}, coalesce({new_value}, {cell.sql}), {cell.sql})"


_NUMBER_RULES: dict[str, Callable[[Rule, Cell], str]] = {
    "clamp": _clamp,
    "replace_negative": _replace_negative,
}

_TEXT_RULES: dict[str, Callable[[Rule, str], str]] = {
    "trim_whitespace": lambda rule, value: text.strip(value),
    "lower": lambda rule, value: f"lower({value})",
    "upper": lambda rule, value: f"upper({value})",
    "proper": lambda rule, value: text.title_case(value),
    "pad_zeros": _pad_zeros,
    "parse_date": _parse_date,
    "recode": _recode,
    "regex_replace": _replace,
}
