"""Projections that normalize column values across a DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame

from fieldcheck.functions.parsing import compatible_type_mask, narrowest_type, spelled
from fieldcheck.functions.quoting import identifier
from fieldcheck.functions.text import JSON_NULL_TOKENS, null_if_token, strip


def replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Replace the given columns with SQL expressions, preserving column order."""
    if not expressions:
        return df
    return df.selectExpr(
        *(f"{expressions.get(c, identifier(c))} AS {identifier(c)}" for c in df.columns)
    )


def with_pushdown_barrier_column(
    df: DataFrame, name: str, expression: str
) -> DataFrame:
    """Add a column via a generator so that predicate pushdown does not re-evaluate it."""
    return df.selectExpr("*", f"explode(array({expression})) AS {identifier(name)}")


def replace_nan_with_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark counts NaN as a value and sorts it above every number."""
    return replace_columns(
        df,
        {name: f"nanvl({identifier(name)}, NULL)" for name in _get_float_columns(df)},
    )


def normalize_negative_zeros(df: DataFrame) -> DataFrame:
    """Replace -0.0 with 0.0 for operators that compare keys by their binary representation."""
    return replace_columns(
        df, {name: f"{identifier(name)} + 0" for name in _get_float_columns(df)}
    )


def _get_float_columns(df: DataFrame) -> list[str]:
    return [name for name, dtype in df.dtypes if dtype in ("float", "double")]


def normalize_nulls(
    df: DataFrame, tokens: Sequence[str] = JSON_NULL_TOKENS
) -> DataFrame:
    """Trim all string columns, then replace missing-value tokens with null."""
    string_columns = [name for name, dtype in df.dtypes if dtype == "string"]
    return replace_null_tokens(
        strip_whitespace(df, string_columns), string_columns, tokens
    )


def strip_whitespace(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Strip leading and trailing whitespace from the given columns."""
    return replace_columns(df, {name: strip(identifier(name)) for name in columns})


def replace_null_tokens(
    df: DataFrame, columns: Iterable[str], tokens: Sequence[str]
) -> DataFrame:
    """Replace missing-value tokens with null in the given columns."""
    return replace_columns(
        df, {name: null_if_token(identifier(name), tokens) for name in columns}
    )


def cast_string_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast string columns to their declared types. Unparseable values become null."""
    string_columns = (
        name for name, dtype in df.dtypes if dtype == "string" and name in types
    )
    return replace_columns(
        df, {name: spelled(identifier(name), types[name]) for name in string_columns}
    )


def infer_types(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, str]:
    """Infer the narrowest type for each given string column (default: all) in a single scan."""
    if columns is None:
        columns = [name for name, dtype in df.dtypes if dtype == "string"]
    type_exprs = [
        narrowest_type(f"bit_and({compatible_type_mask(identifier(name))})")
        for name in columns
    ]
    return dict(zip(columns, df.selectExpr(*type_exprs).first())) if columns else {}
