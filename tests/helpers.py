"""Helpers for building small DataFrames and comparing rows regardless of order."""

from collections import Counter

from pyspark.sql.types import StructType

from fieldcheck.runtime.control import create_control_df


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples whose values follow the schema's column order."""
    columns = StructType.fromDDL(schema).names
    return create_control_df(
        spark, (dict(zip(columns, row, strict=True)) for row in rows), schema
    )


def evaluate_expr(spark, expression, texts):
    """Evaluate a SQL expression over a ``text`` column and return the values in input order."""
    df = create_df(spark, "text string", [(text,) for text in texts])
    return [row[0] for row in df.selectExpr(expression).collect()]


def collect_as_dicts(df):
    return [row.asDict() for row in df.collect()]


def assert_rows_equal(df, expected):
    """Assert that a DataFrame matches the expected rows, ignoring row order.

    Expected rows are tuples, or dicts containing at least the DataFrame's columns.
    """
    columns = df.columns
    expected_counts = Counter(
        _normalize_value(
            [row[name] for name in columns] if isinstance(row, dict) else row
        )
        for row in expected
    )
    actual_counts = Counter(map(_normalize_value, df.collect()))
    missing = list(expected_counts - actual_counts)
    unexpected = list(actual_counts - expected_counts)
    assert (
        not missing and not unexpected
    ), f"{columns}\nmissing {missing[:5]}\nsurplus {unexpected[:5]}"


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, list | tuple):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value
