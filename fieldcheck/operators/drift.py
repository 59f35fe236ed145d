"""Detect schema drift against a baseline schema frozen at each form's first CSV export.

Columns are identified by their exact header text. For duplicate names, the first is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions import parsing
from fieldcheck.functions.text import CSV_NULL_TOKENS, null_if_token
from fieldcheck.operators.lookup import Lookup
from fieldcheck.operators.normalize import with_pushdown_barrier_column

_COLUMN_KEY = ["form_id", "column_name"]
_RUN_COLUMN_KEY = ["form_id", "run_ts", "column_name"]


def profile_columns(files_df: DataFrame) -> DataFrame:
    """Infer ``observed_type`` and count the values valid for each type, per form, run and column."""
    cells_df = with_pushdown_barrier_column(
        _cells(files_df), "fitting", parsing.compatible_type_mask("value")
    )
    return cells_df.groupBy(*_RUN_COLUMN_KEY).agg(
        F.expr("min(place) AS position"),
        F.expr("count(value) AS fit_string"),
        *(
            F.expr(
                f"count(value) FILTER (WHERE {parsing.fits('fitting', dtype)}) AS fit_{dtype}"
            )
            for dtype in parsing.INFERRED_TYPES
        ),
        F.expr(
            f"IF(count(value) = 0, NULL, {parsing.narrowest_type('bit_and(fitting)')})"
        ).alias("observed_type"),
    )


def get_baseline_schemas(profiles_df: DataFrame) -> DataFrame:
    """Return the columns of each form's earliest run with their baseline type (``frozen_type``)."""
    return (
        profiles_df.selectExpr(
            "*", "min(run_ts) OVER (PARTITION BY form_id) AS frozen_at"
        )
        .filter("run_ts = frozen_at")
        .withColumn("frozen_type", F.expr("nvl(observed_type, 'string')"))
        .select(*_COLUMN_KEY, "position", "frozen_type", "frozen_at")
    )


def build_drift_report(profiles_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Classify baseline and observed columns as added, dropped, retyped or same, per form and run."""
    runs_df = profiles_df.select("form_id", "run_ts").distinct()
    expected_df = runs_df.join(
        baseline_df.select(*_COLUMN_KEY, "frozen_type"), "form_id"
    )
    count_branches = " ".join(
        f"WHEN '{dtype}' THEN fit_{dtype}" for dtype in parsing.INFERRED_TYPES
    )
    return expected_df.join(profiles_df, _RUN_COLUMN_KEY, "full").selectExpr(
        *_RUN_COLUMN_KEY,
        "frozen_type",
        "observed_type",
        """CASE WHEN frozen_type IS NULL THEN 'added' WHEN position IS NULL THEN 'dropped'
            WHEN observed_type != frozen_type THEN 'retyped' ELSE 'same' END AS drift""",
        f"nvl(CASE frozen_type {count_branches} ELSE fit_string END, 0) AS staged_values",
        "nvl(fit_string, 0) - staged_values AS rejected_values",
    )


def find_rejected_values(files_df: DataFrame, baseline_df: DataFrame) -> DataFrame:
    """Return values incompatible with their baseline type, with their file id and record number."""
    non_string_df = baseline_df.filter("frozen_type != 'string'").select(
        *_COLUMN_KEY, "frozen_type"
    )
    cells_df = (
        Lookup(non_string_df, _COLUMN_KEY)
        .attach(_cells(files_df))
        .filter("frozen_type IS NOT NULL")
    )
    mismatch_branches = " ".join(
        f"WHEN '{dtype}' THEN NOT {parsing.fits('fitting', dtype)}"
        for dtype in parsing.INFERRED_TYPES
    )
    return (
        with_pushdown_barrier_column(
            cells_df, "fitting", parsing.compatible_type_mask("value")
        )
        .filter(f"CASE frozen_type {mismatch_branches} END")
        .select(*_RUN_COLUMN_KEY, "file_id", "record_no", "frozen_type", "value")
    )


def _cells(files_df: DataFrame) -> DataFrame:
    """Unpivot files to one row per record and column.

    A file with no records yields one row per column with a null ``value``.
    """
    positions = (
        "array_distinct(transform(header, name -> int(array_position(header, name))))"
    )
    columns = f"""transform({positions}, at -> struct(
        header[at - 1] AS column_name, at AS place,
        transform(records, record -> get(record, at - 1)) AS texts))"""
    return (
        files_df.selectExpr("*", f"inline({columns})")
        .selectExpr("*", "posexplode_outer(texts) AS (no, text)")
        .selectExpr(
            *_RUN_COLUMN_KEY,
            "place",
            "file_id",
            "records_before + no + 1 AS record_no",
            f"{null_if_token('text', CSV_NULL_TOKENS)} AS value",
        )
    )
