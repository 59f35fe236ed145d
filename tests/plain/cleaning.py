"""Reference implementation of cleaning that applies each rule to the whole table in turn."""

import re
from typing import NamedTuple

from tests.plain import values
from tests.plain.tables import Table, is_active


class Change(NamedTuple):
    row_no: int
    pass_no: int
    rule: dict
    old: object
    new: object

    def fields(self):
        record = {
            "pass_no": self.pass_no,
            "rule_id": self.rule["rule_id"],
            "variable": self.rule["variable"],
        }
        for prefix, value in (("old", self.old), ("new", self.new)):
            is_number = isinstance(value, int | float)
            record[f"{prefix}_number"] = float(value) if is_number else None
            record[f"{prefix}_text"] = (
                None if is_number or value is None else str(value)
            )
        return record


class CleaningResult(NamedTuple):
    table: Table
    changes: list
    passes: int


def clean(table, rules, max_passes=5):
    types = dict(table.types)
    rows = [dict(row) for row in table.rows]
    changes = []
    for pass_no in range(1, max_passes + 1):
        prev_change_count = len(changes)
        for rule in rules:
            column = rule["variable"]
            if column not in types or not (compiled_rule := compile_rule(rule, types)):
                continue
            types[column], transform = compiled_rule
            for row_no, row in enumerate(rows):
                old, row[column] = row[column], transform(row)
                is_numeric_cast = isinstance(old, str) and isinstance(
                    row[column], float
                )
                if row[column] != (values.number(old) if is_numeric_cast else old):
                    changes.append(Change(row_no, pass_no, rule, old, row[column]))
        if len(changes) == prev_change_count:
            break
    return CleaningResult(Table(types, rows), changes, pass_no)


def compile_rule(rule, types):
    """Return the output type and a row-to-value function, or None if the rule cannot be applied."""
    column = rule["variable"]
    dtype = types[rule["variable"]]
    params = values.parameters(rule["parameters"])
    if rule["rule_type"] == "manual":
        new_value = values.parse_value(rule["new_value"] or None, dtype, cut=True)
        if new_value is None or params.keys() - types.keys():
            return None
        if not params:
            return dtype, lambda row: new_value if row[column] is None else row[column]
        return dtype, lambda row: (
            new_value if matches_constraints(row, params, types) else row[column]
        )
    if rule["rule_type"] in ("clamp", "replace_negative"):
        transform = build_numeric_transform(rule["rule_type"], params, dtype)
        dtype = "double" if dtype == "string" else dtype
    else:
        transform = build_text_transform(rule, params) if dtype == "string" else None
        dtype = "date" if rule["rule_type"] == "parse_date" else dtype
    return transform and (
        dtype,
        lambda row: None if row[column] is None else transform(row[column]),
    )


def matches_constraints(row, constraints, types):
    return all(
        values.matches(row[name], text, types[name])
        for name, text in constraints.items()
    )


def build_numeric_transform(rule_type, params, dtype):
    keys = ("min", "max") if rule_type == "clamp" else ("replacement",)
    numeric_params = {key: values.number(params[key]) for key in keys if key in params}
    if None in numeric_params.values() or dtype not in (
        "string",
        "double",
        "int",
        "bigint",
    ):
        return None

    def transform(cell):
        value = values.number(cell) if dtype == "string" else cell
        if value is None:
            return None
        if rule_type == "clamp":
            value = max(value, numeric_params.get("min", value))
            value = min(value, numeric_params.get("max", value))
        elif value < 0:
            value = numeric_params.get("replacement", 0.0)
        return int(value) if dtype in values.INTEGER_LIMITS else value

    return transform


def build_text_transform(rule, params):
    rule_type = rule["rule_type"]
    if rule_type == "pad_zeros":
        length = values.parse_integer(params.get("length", "6"), "int")
        return length and (lambda text: text.zfill(length))
    if rule_type == "parse_date":
        return lambda text: values.day(text, params.get("format", "%Y-%m-%d"))
    if rule_type == "recode":
        pairs = [
            entry.split(":", 1)
            for entry in (rule["parameters"] or "").split(";")
            if ":" in entry
        ]
        mapping = dict([part.strip("'\"") for part in pair] for pair in pairs)
        return lambda text: mapping.get(text, text)
    if rule_type == "regex_replace":
        return (
            None
            if rule["new_value"] is None
            else build_replacer(params, rule["new_value"])
        )
    simple_transforms = {
        "trim_whitespace": values.strip,
        "lower": str.lower,
        "upper": str.upper,
        "proper": str.title,
    }
    return simple_transforms.get(rule_type)


def build_replacer(params, replacement):
    match_methods = {
        "exact": "__eq__",
        "startswith": "startswith",
        "endswith": "endswith",
        "contains": "__contains__",
    }
    if key := next((key for key in match_methods if key in params), None):
        return lambda text: (
            replacement if getattr(text, match_methods[key])(params[key]) else text
        )
    try:
        re.sub(params["regex"], replacement, "")
    except (KeyError, re.error):
        return None
    return lambda text: re.sub(params["regex"], replacement, text)


def apply_corrections(table, corrections):
    """Match every correction against every row and return the corrected rows and outcomes."""
    rows = [dict(row) for row in table.rows]
    outcome_by_cell = {}
    outcomes = []
    for correction in sorted(
        corrections,
        key=lambda c: values.nulls_last_key(c["priority"], c["correction_id"]),
    ):
        constraints, column = (
            values.parameters(correction["parameters"]),
            correction["variable"],
        )
        is_resolvable = constraints and {column, *constraints} <= table.types.keys()
        new_value = (
            values.parse_value(
                correction["new_value"] or None, table.types[column], cut=True
            )
            if is_resolvable
            else None
        )
        outcome = {
            "correction_id": correction["correction_id"],
            "status": "unmatched",
            "rows_hit": 0,
            "rows_won": 0,
        }
        outcomes.append(outcome)
        if not is_active(correction) or new_value is None:
            outcome["status"] = "unusable" if is_active(correction) else "inactive"
            continue
        match_values = {
            name: values.parse_value(text, table.types[name])
            for name, text in constraints.items()
        }
        for row_no, row in enumerate(table.rows):
            if (
                None not in match_values.values()
                and match_values.items() <= row.items()
            ):
                rows[row_no][column], outcome_by_cell[row_no, column] = (
                    new_value,
                    outcome,
                )
                outcome.update(status="overruled", rows_hit=outcome["rows_hit"] + 1)
    for outcome in outcome_by_cell.values():
        outcome.update(status="applied", rows_won=outcome["rows_won"] + 1)
    for row, original in zip(rows, table.rows):
        row["cells_changed"] = sum(row[name] != cell for name, cell in original.items())
    return rows, outcomes
