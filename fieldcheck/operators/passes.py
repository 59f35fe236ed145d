"""Run cleaning passes as a per-row loop using Spark's ``aggregate`` higher-order function.

Spark interprets the loop, so it is several times slower than a projection. However, it stops as
soon as the row converges, and the expression size does not depend on the pass limit.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from fieldcheck.functions.parsing import cast_to_string, is_numeric
from fieldcheck.functions.quoting import array, literal, struct, typed
from fieldcheck.operators.rules import Cell, Rule, apply_rule

NO_CHANGES = """CAST(array() AS ARRAY<STRUCT<
    pass_no: INT, step_no: INT, rule_id: BIGINT, variable: STRING,
    old_text: STRING, new_text: STRING, old_number: DOUBLE, new_number: DOUBLE>>)"""


def is_distinct_expr(old: Cell, new: Cell) -> str:
    """Build a null-safe inequality check for two cells of the same type."""
    return f"NOT ({new.sql} <=> {old.sql})"


def audit_entry_expr(
    pass_no: str, step_no: str, rule_id: str, variable: str, old: Cell, new: Cell
) -> str:
    """Build an audit trail entry. Numbers use the numeric fields; other values are strings."""

    def text_expr(cell: Cell) -> str:
        return (
            typed(None, "string") if is_numeric(cell.dtype) else cast_to_string(*cell)
        )

    def number_expr(cell: Cell) -> str:
        return (
            f"double({cell.sql})" if is_numeric(cell.dtype) else typed(None, "double")
        )

    return struct(
        pass_no=pass_no,
        step_no=step_no,
        rule_id=rule_id,
        variable=literal(variable),
        old_text=text_expr(old),
        new_text=text_expr(new),
        old_number=number_expr(old),
        new_number=number_expr(new),
    )


def rule_loop_expr(
    columns: Sequence[str],
    rules: Mapping[int, Rule],
    row: Mapping[str, Cell],
    passes: range,
) -> str:
    """Build an expression that applies rules, keyed by step, until a pass makes no changes.

    Rules must preserve column types. The result has a ``cell_<index>`` field for each column, the
    ``changes`` audit trail, and ``due``: the last pass that made a change plus one (at least 2).
    """
    field_names = {column: f"cell_{index}" for index, column in enumerate(columns)}
    state = {
        **row,
        **{c: Cell(f"_state.{name}", row[c].dtype) for c, name in field_names.items()},
    }
    initial_state = {name: row[column].sql for column, name in field_names.items()}
    initial_state.update(changes=NO_CHANGES, due="2")
    step_no = f"{array(map(str, rules))}[_turn]"
    rule_id = f"{array(literal(rule.rule_id) for rule in rules.values())}[_turn]"

    def update_column_expr(column: str) -> str:
        old = state[column]
        new = Cell("_new", state[column].dtype)
        entry = audit_entry_expr("_pass", step_no, rule_id, column, old, new)
        updated_fields = {field: f"_state.{field}" for field in initial_state}
        updated_fields.update({field_names[column]: "_new", "due": "_pass + 1"})
        updated_fields["changes"] = f"concat(_state.changes, array({entry}))"
        rule_exprs = [
            (rule_index, apply_rule(rule, state).sql)
            for rule_index, rule in enumerate(rules.values())
            if rule.variable == column
        ]
        next_state = (
            f"IF({is_distinct_expr(old, new)}, {struct(**updated_fields)}, _state)"
        )
        return f"transform(array({_step_dispatch_expr(rule_exprs)}), _new -> {next_state})[0]"

    target_indices = [columns.index(rule.variable) for rule in rules.values()]
    branches = " ".join(
        f"WHEN {i} THEN {update_column_expr(columns[i])}"
        for i in sorted(set(target_indices))
    )
    pass_expr = f"""aggregate(
        sequence(0, {len(rules) - 1}), _before,
        (_state, _turn) -> CASE {array(map(str, target_indices))}[_turn] {branches} END)"""
    return f"""aggregate(
        sequence({passes[0]}, {passes[-1]}), {struct(**initial_state)},
        (_before, _pass) -> IF(_pass <= _before.due, {pass_expr}, _before))"""


def _step_dispatch_expr(rule_exprs: Sequence[tuple[int, str]]) -> str:
    """Select the current rule's expression by binary search to keep large rule sets fast."""
    if len(rule_exprs) == 1:
        return rule_exprs[0][1]
    left = rule_exprs[: len(rule_exprs) // 2]
    right = rule_exprs[len(rule_exprs) // 2 :]
    return f"IF(_turn < {right[0][0]}, {_step_dispatch_expr(left)}, {_step_dispatch_expr(right)})"
