"""Test each query that has a SQL definition against that SQL run in DuckDB."""

from pathlib import Path

import duckdb
import pytest

from fieldcheck.queries import (
    definitions,
    ingest,
    monitoring,
    publishing,
    single_rules,
    spot_checks,
    streams,
)
from tests.helpers import assert_rows_equal

MODULES = (ingest, monitoring, publishing, single_rules, spot_checks, streams)
STATEMENTS = definitions.load_sql_definitions()


@pytest.fixture(scope="session")
def database(data_dir):
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        yield connection


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_definition(spark, data_dir, database, name):
    (query,) = (getattr(module, name) for module in MODULES if hasattr(module, name))
    result = query(spark, data_dir)
    expected = database.sql(STATEMENTS[name])
    assert result.columns == expected.columns
    assert_rows_equal(result, expected.fetchall())
