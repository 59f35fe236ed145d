"""Preview the impact of a rule sheet edit without persisting any data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from fieldcheck.functions import parsing
from fieldcheck.functions.quoting import (
    array,
    identifier,
    literal,
    struct,
    working_name,
)
from fieldcheck.operators.cleaning import DEFAULT_MAX_PASSES, CleaningPlan
from fieldcheck.operators.passes import is_distinct_expr
from fieldcheck.operators.rules import Cell, Rule


def compare_sheets(
    df: DataFrame,
    current_rules: Sequence[Rule],
    draft_rules: Sequence[Rule],
    max_passes: int = DEFAULT_MAX_PASSES,
) -> DataFrame:
    """Count, per ``column_name``, the rows each sheet changes and the rows where results differ.

    Both results are computed within the same row, so no join key or shuffle is needed.
    """
    targets = {rule.variable for rule in (*current_rules, *draft_rules)}
    target_cols = [name for name in df.columns if name in targets]
    input_cols, current_cols = (
        {name: working_name(prefix) for name in target_cols}
        for prefix in ("input", "first")
    )
    snapshot_df = df.selectExpr(
        "*", *(f"{identifier(name)} AS {input_cols[name]}" for name in target_cols)
    )
    restored_df = (
        CleaningPlan(snapshot_df, current_rules, max_passes)
        .cleaned()
        .selectExpr(
            *(
                f"{input_cols.get(name, identifier(name))} AS {identifier(name)}"
                for name in df.columns
            ),
            *input_cols.values(),
            *(f"{identifier(name)} AS {current_cols[name]}" for name in target_cols),
        )
    )
    comparison_df = CleaningPlan(restored_df, draft_rules, max_passes).cleaned()
    cells = {
        name: Cell(identifier(name), dtype) for name, dtype in comparison_df.dtypes
    }

    def column_counts_expr(name: str) -> str:
        def diff_count_expr(left: str | None, right: str | None) -> str:
            return (
                f"count_if({_cells_differ(cells[left], cells[right])})"
                if name in target_cols
                else "0L"
            )

        return struct(
            column_name=literal(name),
            changed_current=diff_count_expr(
                input_cols.get(name), current_cols.get(name)
            ),
            changed_draft=diff_count_expr(input_cols.get(name), name),
            cells_affected=diff_count_expr(current_cols.get(name), name),
        )

    totals_df = comparison_df.selectExpr(
        f"{array(map(column_counts_expr, df.columns))} AS counts"
    )
    return totals_df.selectExpr("inline(counts)")


def _cells_differ(left: Cell, right: Cell) -> str:
    """Build an inequality predicate. A string equals the number it parses to, but never a date."""
    if left.dtype == right.dtype:
        return is_distinct_expr(left, right)
    number, text = sorted((left, right), key=lambda cell: cell.dtype)
    is_comparable = (number.dtype, text.dtype) == ("double", "string")
    is_equal = (
        f"nvl({parsing.parse_double(text.sql)} = {number.sql}, FALSE)"
        if is_comparable
        else "FALSE"
    )
    return f"({left.sql} IS NOT NULL OR {right.sql} IS NOT NULL) AND NOT {is_equal}"
