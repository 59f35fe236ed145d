"""Centralized quoting of Python names and values as Spark SQL identifiers and literals."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable
from datetime import datetime

# Characters that the SQL parser or its variable substitution would interpret inside quotes.
_SPECIAL_IN_QUOTES = re.compile(r"['\\]|\$\{")


def identifier(name: str) -> str:
    """Quote a column name, escaping any special characters."""
    # Spark substitutes ${...} even inside backticks, so separate $ and { with an empty variable.
    return "`" + name.replace("`", "``").replace("${", "$${_}{") + "`"


def working_name(purpose: str) -> str:
    """Generate a unique temporary column name to avoid collisions with existing columns."""
    return f"_{purpose}_{uuid.uuid4().int >> 64}"


def literal(value: str | float | bool | datetime | None) -> str:
    """Render a Python value as a SQL literal. Integers become BIGINT and floats DOUBLE."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, int):
        return f"({value}L)"
    if isinstance(value, float):
        return (
            f"({float(value)!r}D)"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if _SPECIAL_IN_QUOTES.search(value):
        # Hex literals parse the same regardless of the session's string-escaping config.
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    return f"'{value}'"


def typed(value: str | float | bool | datetime | None, dtype: str) -> str:
    """Render a nullable value as a SQL literal cast to ``dtype``."""
    return f"CAST({literal(value)} AS {dtype})"


def array(exprs: Iterable[str]) -> str:
    """Build an array from SQL expressions."""
    return f"array({', '.join(exprs)})"


def text_array(values: Iterable[str | None]) -> str:
    """Build a string array literal that keeps its element type when empty."""
    return f"CAST({array(map(literal, values))} AS ARRAY<STRING>)"


def struct(**fields: str) -> str:
    """Build a struct from named SQL expressions."""
    pairs = ", ".join(f"{literal(name)}, {value}" for name, value in fields.items())
    return f"named_struct({pairs})"


def row_hash(columns: Iterable[str]) -> str:
    """Build a 64-bit hash of the columns, adding null indicators since ``xxhash64`` skips nulls."""
    hash_inputs = (
        f"{identifier(name)}, {identifier(name)} IS NULL" for name in columns
    )
    return f"xxhash64({', '.join(hash_inputs)})"


def any_of(conditions: Iterable[str]) -> str:
    """Combine conditions with OR, defaulting to FALSE if there are none."""
    return (
        "("
        + (" OR ".join(f"({condition})" for condition in conditions) or "FALSE")
        + ")"
    )


def all_of(conditions: Iterable[str]) -> str:
    """Combine conditions with AND, defaulting to TRUE if there are none."""
    return (
        "("
        + (" AND ".join(f"({condition})" for condition in conditions) or "TRUE")
        + ")"
    )
