"""Apply a rule sheet repeatedly until the data converges, recording changes in an audit trail.

Rules are row-local, so a cell that a pass leaves unchanged has converged regardless of other rows.
Cleaning therefore takes a single scan with no shuffle, and works the same on a stream:

* The first pass is a few plain projections, which Spark compiles.
* Cells changed by that pass are checked again, also in compiled code.
* The few that have not converged run their remaining passes in a per-row loop (see ``passes``).

One projection per rule does not scale to hundreds of fixes. After the first few, consecutive fixes
are batched: each row is checked against the batch's keys with a hash lookup, and only matching rows
run its loop. All other rules stay compiled regardless of the sheet's size.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import DataFrame

from fieldcheck.functions import parsing
from fieldcheck.functions.quoting import (
    all_of,
    any_of,
    array,
    identifier,
    literal,
    row_hash,
    struct,
    working_name,
)
from fieldcheck.operators.passes import (
    NO_CHANGES,
    audit_entry_expr,
    is_distinct_expr,
    rule_loop_expr,
)
from fieldcheck.operators.rules import Cell, Rule, apply_rule

DEFAULT_MAX_PASSES = 5
MAX_PROJECTED_FIXES = 16


class _RuleGroup(NamedTuple):
    """Interdependent columns, their rules keyed by step number, and the steps to batch."""

    columns: list[str]
    rules: dict[int, Rule]
    bundled: set[int]


class _RuleStep(NamedTuple):
    """A projected rule's change predicate, audit entry and resulting cells."""

    changed: str
    entry: str
    left_behind: Mapping[str, Cell]


class CleaningPlan:
    """A plan that applies rules to a dataset in the given order. All results are lazy."""

    def __init__(
        self,
        rows: DataFrame,
        rules: Sequence[Rule],
        max_passes: int = DEFAULT_MAX_PASSES,
    ):
        if max_passes < 1:
            raise ValueError("cleaning needs at least one pass")
        self._max_passes = max_passes
        self._frame = rows
        self._prefix = working_name("rule")
        self._row = {name: Cell(identifier(name), dtype) for name, dtype in rows.dtypes}
        groups = _group_rules(rules, self._row)
        self._steps: dict[int, _RuleStep] = {}
        self._loops: list[str] = []
        self._add_first_pass(groups)
        if max_passes > 1:
            self._add_later_passes(groups)

    def cleaned(self) -> DataFrame:
        """Return one cleaned row per input row."""
        return self._frame.selectExpr(*self._columns)

    def cleaned_with_count(self) -> DataFrame:
        """Return the cleaned rows with a per-row change count in ``cells_changed``."""
        step_counts = (f"int({step.changed})" for step in self._steps.values())
        loop_counts = (
            f"coalesce(array_size({loop}.changes), 0)" for loop in self._loops
        )
        count_expr = " + ".join(["0", *step_counts, *loop_counts])
        return self._frame.selectExpr(*self._columns, f"{count_expr} AS cells_changed")

    def changes(self, key_cols: Sequence[str] = ()) -> DataFrame:
        """Return the audit trail: one row per change, with the input row's key in ``row_key``.

        A change is one rule updating one cell. ``step_no`` is the rule's position in the rule
        order, so replaying a row's changes by pass and step reproduces the cleaned row.
        """
        entries_df = self._frame.selectExpr(*_row_key(key_cols), f"inline({self._log})")
        return entries_df.filter("pass_no IS NOT NULL")

    def cleaned_with_changes(
        self, key_cols: Sequence[str], audit_col: str
    ) -> DataFrame:
        """Return the cleaned rows with an audit column, computing both in one evaluation.

        Use ``extract_audit_trail`` to unpack the column. Without ``key_cols``, each row is
        identified in the audit trail by a hash of its input values.
        """
        row_key = (
            map(identifier, key_cols)
            if key_cols
            else [f"{row_hash(self._row)} AS row_hash"]
        )
        audit_expr = struct(row_key=f"struct({', '.join(row_key)})", changes=self._log)
        return self._frame.selectExpr(*self._columns, f"{audit_expr} AS {audit_col}")

    def cells_changed_after(self, pass_no: int, key_cols: Sequence[str]) -> DataFrame:
        """Return one row per cell changed after ``pass_no``, summarising its full history."""
        runs_later_pass = any_of(
            f"{loop}.due > {pass_no + 1:d}" for loop in self._loops
        )
        changed_cols = (
            f"array_distinct(filter(log, c -> c.pass_no > {pass_no:d}).variable)"
        )
        return (
            self._frame.selectExpr(
                *_row_key(key_cols),
                f"explode(IF({runs_later_pass}, array({self._log}), NULL)) AS log",
            )
            .selectExpr("*", f"explode({changed_cols}) AS variable")
            .selectExpr(
                "*", "filter(log, c -> c.variable = variable).pass_no AS passes"
            )
            .selectExpr(
                "row_key",
                "variable",
                "array_max(passes) AS last_pass",
                "size(passes) AS changes",
                f"array_max(passes) < {self._max_passes:d} AS settled",
            )
        )

    @property
    def _columns(self) -> list[str]:
        return [f"{cell.sql} AS {identifier(name)}" for name, cell in self._row.items()]

    @property
    def _log(self) -> str:
        """SQL array of a row's audit entries, with a null per projected rule that was a no-op."""
        entries = [
            f"IF({step.changed}, {step.entry}, NULL)" for step in self._steps.values()
        ]
        loop_entries = (
            f"coalesce({loop}.changes, {NO_CHANGES})" for loop in self._loops
        )
        return f"concat({', '.join([array(entries) if entries else NO_CHANGES, *loop_entries])})"

    def _add_first_pass(self, groups: Sequence[_RuleGroup]) -> None:
        """Add a result column per rule or batch. Independent results share a projection."""
        projections: dict[int, list[str]] = defaultdict(list)
        depth: dict[str, int] = defaultdict(int)

        def add_column(name: str, expression: str, *rules: Rule) -> str:
            level = 1 + max(depth[column] for rule in rules for column in rule.columns)
            depth.update((rule.variable, level) for rule in rules)
            projections[level].append(f"{expression} AS {self._prefix}_{name}")
            return f"{self._prefix}_{name}"

        def project_rule(step_no: int, rule: Rule) -> None:
            old = self._row[rule.variable]
            result = apply_rule(rule, self._row)
            # Converting a string to the same numeric value is not a change; converting to a date is.
            parsed = "NULL"
            if (old.dtype, result.dtype) == ("string", "double"):
                parsed = add_column(
                    f"number_{step_no}", parsing.parse_double(old.sql), rule
                )
                result = apply_rule(
                    rule, {**self._row, rule.variable: Cell(parsed, "double")}
                )
            new = self._row[rule.variable] = Cell(
                add_column(str(step_no), result.sql, rule), result.dtype
            )
            value_changed = (
                f"{old.sql} IS NOT NULL AND NOT coalesce({new.sql} = {parsed}, FALSE)"
            )
            self._steps[step_no] = _RuleStep(
                changed=(
                    is_distinct_expr(old, new)
                    if old.dtype == new.dtype
                    else value_changed
                ),
                entry=audit_entry_expr(
                    "1", str(step_no), literal(rule.rule_id), rule.variable, old, new
                ),
                left_behind={name: self._row[name] for name in sorted(rule.columns)},
            )

        def add_batch(rules: dict[int, Rule]) -> None:
            columns = sorted({rule.variable for rule in rules.values()})
            loop = rule_loop_expr(columns, rules, self._row, range(1, 2))
            guarded = f"IF({_may_change(rules.values(), self._row)}, {loop}, NULL)"
            self._take_results(
                add_column(f"bundle_{min(rules)}", guarded, *rules.values()), columns
            )

        for group in groups:
            for is_batched, steps in groupby(
                group.rules.items(), lambda s: s[0] in group.bundled
            ):
                if is_batched:
                    add_batch(dict(steps))
                    continue
                for step_no, rule in steps:
                    project_rule(step_no, rule)
        for level in sorted(projections):
            self._frame = self._frame.selectExpr("*", *projections[level])

    def _add_later_passes(self, groups: Sequence[_RuleGroup]) -> None:
        """Add a loop result column per group, null where its cells have already converged."""
        row, loop_exprs = dict(self._row), []
        for columns, rules, batched in groups:
            results = {
                no: new for no, rule in rules.items() if (new := apply_rule(rule, row))
            }
            if not results:
                continue
            conditions = [
                f"{self._may_act(no, rules[no], row)} AND {is_distinct_expr(row[rules[no].variable], new)}"
                for no, new in results.items()
                if no not in batched
            ]
            conditions.append(
                _may_change((rules[no] for no in results if no in batched), row)
            )
            applicable_rules = {no: rules[no] for no in results}
            loop = rule_loop_expr(
                columns, applicable_rules, row, range(2, self._max_passes + 1)
            )
            loop_col = f"{self._prefix}_loop_{len(loop_exprs)}"
            loop_exprs.append(f"IF({any_of(conditions)}, {loop}, NULL) AS {loop_col}")
            self._take_results(loop_col, columns)
        self._frame = self._frame.selectExpr("*", *loop_exprs)

    def _take_results(self, loop_col: str, columns: Sequence[str]) -> None:
        """Update the cell expressions to use a loop's output in the rows where it ran."""
        self._loops.append(loop_col)
        for index, column in enumerate(columns):
            before = self._row[column]
            after = f"IF({loop_col} IS NULL, {before.sql}, {loop_col}.cell_{index})"
            self._row[column] = before._replace(sql=after)

    def _may_act(self, step_no: int, rule: Rule, row: Mapping[str, Cell]) -> str:
        """Build a cheap predicate that is false if pass 1 shows rerunning the rule is a no-op."""
        step = self._steps[step_no]
        conditions = [
            (
                is_distinct_expr(cell, row[name])
                if cell.dtype == row[name].dtype
                else "TRUE"
            )
            for name, cell in step.left_behind.items()
            if cell != row[name]
        ]
        return any_of(conditions if rule.is_idempotent else [*conditions, step.changed])


def extract_audit_trail(df: DataFrame, audit_col: str) -> DataFrame:
    """Extract the audit trail from the output of ``cleaned_with_changes``."""
    entries_df = df.selectExpr(f"{audit_col}.row_key", f"inline({audit_col}.changes)")
    return entries_df.filter("pass_no IS NOT NULL")


def apply_once(rows: DataFrame, rules: Sequence[Rule]) -> CleaningPlan:
    """Build a single-pass plan in which each rule reads the previous rule's output."""
    return CleaningPlan(rows, rules, max_passes=1)


def _row_key(key_cols: Sequence[str]) -> list[str]:
    return (
        [f"struct({', '.join(map(identifier, key_cols))}) AS row_key"]
        if key_cols
        else []
    )


def _may_change(rules: Iterable[Rule], row: Mapping[str, Cell]) -> str:
    """Build a predicate that is false only if the rules, in any order, leave the row unchanged.

    Keyed fixes cost one hash lookup per constrained column, regardless of the number of fixes.
    """
    conditions = []
    keys_by_columns = defaultdict(list)
    for rule in rules:
        if rule.is_keyed_fix:
            keys_by_columns[frozenset(rule.settings)].append(rule.settings)
        else:
            conditions.append(
                is_distinct_expr(row[rule.variable], apply_rule(rule, row))
            )

    def isin_expr(column: str, keys: Sequence[Mapping[str, str]]) -> str:
        values = (parsing.parse_literal(key[column], row[column].dtype) for key in keys)
        return f"{row[column].sql} IN ({', '.join(values)})"

    for columns, keys in keys_by_columns.items():
        conditions.append(all_of(isin_expr(column, keys) for column in sorted(columns)))
    return any_of(conditions)


def _group_rules(rules: Sequence[Rule], row: Mapping[str, Cell]) -> list[_RuleGroup]:
    """Drop rules that do not apply to the row's schema and group the rest by column dependency."""
    row, applicable_rules = dict(row), {}
    for step_no, rule in enumerate(rules, 1):
        if new := apply_rule(rule, row):
            applicable_rules[step_no] = rule
            row[rule.variable] = row[rule.variable]._replace(dtype=new.dtype)
    groups = []
    for columns in _group_dependent_columns(applicable_rules.values()):
        group_rules = {
            no: rule
            for no, rule in applicable_rules.items()
            if rule.variable in columns
        }
        fix_steps = [no for no, rule in group_rules.items() if rule.is_selective]
        groups.append(
            _RuleGroup(
                sorted(columns), group_rules, set(fix_steps[MAX_PROJECTED_FIXES:])
            )
        )
    return groups


def _group_dependent_columns(rules: Iterable[Rule]) -> list[set[str]]:
    """Split the rules' target columns into the smallest mutually independent groups."""
    rules = list(rules)
    target_cols = {rule.variable for rule in rules}
    groups: list[set[str]] = []
    for rule in rules:
        columns = rule.columns & target_cols
        merged = columns.union(*(group for group in groups if group & columns))
        groups = [group for group in groups if not group & columns] + [merged]
    return groups
