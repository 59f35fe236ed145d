"""Learn range checks from early fieldwork using Tukey's outer fences on exact quartiles."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.quoting import identifier, literal
from fieldcheck.operators.checks import BETWEEN
from fieldcheck.operators.lookup import Lookup
from fieldcheck.operators.monitoring import submission_time_expr
from fieldcheck.operators.ranking import with_running_total
from fieldcheck.runtime.checkpoints import checkpoint
from fieldcheck.runtime.control import collect_bounded, union_with_label

IQR_MULTIPLIER = 3
REQUIRED_PERCENT = 95

REPORT_SCHEMA = """
    dataset string, column_name string, baseline_values bigint, later_values bigint,
    min_value double, max_value double, later_in_range bigint, success boolean"""

_GROUP_KEYS = ("dataset", "column_name")


def learn_ranges(
    datasets: Mapping[str, DataFrame],
    columns: Mapping[str, Sequence[str]],
    cutoff: datetime,
) -> list[dict[str, Any]]:
    """Return one ``REPORT_SCHEMA`` entry per column. Those without baseline values get no range."""
    values = {
        name: _label_values_by_cutoff(datasets[name], column_names, cutoff)
        for name, column_names in columns.items()
    }
    zero_counts = {"baseline_values": 0, "later_values": 0}
    report = {
        (name, column): {"dataset": name, "column_name": column, **zero_counts}
        for name, column_names in columns.items()
        for column in column_names
    }
    for row in collect_bounded(
        _compute_outlier_bounds(union_with_label(values)), "columns"
    ):
        report[row.dataset, row.column_name] = row.asDict()
    return list(report.values())


def ranges_to_expectations(report: Sequence[Mapping[str, Any]]) -> list[dict[str, Any]]:
    """Convert learned ranges to rows of an expectations table, with one suite per dataset."""
    return [
        {
            "expectation_id": expectation_id,
            "suite": f"learned_{entry['dataset']}",
            "expectation_type": BETWEEN,
            "column_name": entry["column_name"],
            "min_value": entry["min_value"],
            "max_value": entry["max_value"],
            "mostly": REQUIRED_PERCENT / 100,
            "severity": "warning",
        }
        for expectation_id, entry in enumerate(report, 1)
        if entry["baseline_values"]
    ]


def _label_values_by_cutoff(
    df: DataFrame, columns: Sequence[str], cutoff: datetime
) -> DataFrame:
    """Unpivot finite values; ``early`` is true before the cutoff and null without a timestamp."""
    stack_args = ", ".join(
        f"{literal(name)}, double({identifier(name)})" for name in columns
    )
    return (
        df.selectExpr("*", f"{submission_time_expr(df)} < {literal(cutoff)} AS _early")
        .selectExpr(
            "_early AS early",
            f"stack({len(columns)}, {stack_args}) AS (column_name, value)",
        )
        .filter(f"abs(value) < {literal(math.inf)}")
    )


def _compute_outlier_bounds(values: DataFrame) -> DataFrame:
    """Compute per-column bounds from baseline values and check later values against them.

    Expects the output of ``_label_values_by_cutoff`` plus a ``dataset`` column. Value counts are
    computed in a single scan, and quartiles come from a distributed running total over them.
    """
    counts = checkpoint(
        values.groupBy(*_GROUP_KEYS, "value").agg(
            F.expr("count_if(early) AS baseline"),
            F.expr("count_if(NOT early) AS later"),
        )
    )

    def quartile_expr(quartile: int) -> str:
        reaches_quartile = (
            f"4 * (weight_before + baseline) >= {quartile} * weight_total"
        )
        return f"min(value) FILTER (WHERE {reaches_quartile})"

    iqr_margin = f"{IQR_MULTIPLIER} * ({quartile_expr(3)} - {quartile_expr(1)})"
    bounds = (
        with_running_total(
            counts.filter("baseline > 0"), "value", "baseline", _GROUP_KEYS
        )
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr(f"{quartile_expr(1)} - {iqr_margin} AS min_value"),
            F.expr(f"{quartile_expr(3)} + {iqr_margin} AS max_value"),
        )
    )
    return (
        Lookup(bounds, _GROUP_KEYS)
        .attach(counts)
        .groupBy(*_GROUP_KEYS)
        .agg(
            F.expr("sum(baseline) AS baseline_values"),
            F.expr("sum(later) AS later_values"),
            F.expr("max(min_value) AS min_value"),
            F.expr("max(max_value) AS max_value"),
            F.expr(
                "sum(later * int(value BETWEEN min_value AND max_value)) AS later_in_range"
            ),
        )
        .selectExpr(
            "*", f"100 * later_in_range >= {REQUIRED_PERCENT} * later_values AS success"
        )
    )
