"""DuckDB SQL reference implementations of the queries, over views named after the input tables."""

from __future__ import annotations

from importlib.resources import files


def load_sql_definitions() -> dict[str, str]:
    """Load the statements in the ``sql`` directory, keyed by query name."""
    sql_files = sorted(
        files(__package__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8") for file in sql_files
    }
