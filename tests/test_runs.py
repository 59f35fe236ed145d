"""Tests for pipeline runs and publishing, using fault injection and synthetic data."""

import pytest

from fieldcheck.operators.checks import NOT_NULL, Check
from fieldcheck.operators.routing import DatasetConfig
from fieldcheck.operators.rules import Rule
from fieldcheck.plans.dashboard import read_dashboard, refresh_dashboard
from fieldcheck.sources.project import Project
from fieldcheck.storage.warehouse import Warehouse
from tests.helpers import assert_rows_equal, create_df

PROJECT = Project(
    configs=[DatasetConfig(1, "all", "*", "filled", "tidy")],
    suites={"filled": [Check(NOT_NULL, "answer", severity="critical")]},
    rule_sets={"tidy": [Rule("answer", "upper")]},
)


def answers(spark, *texts):
    return create_df(spark, "answer string", [(text,) for text in texts])


def inject_write_failure(monkeypatch, failing_table, failing_dataset):
    def wrap_with_failure(write_method):
        def wrapper(self, content, table, **partition):
            if (table, partition.get("dataset")) == (failing_table, failing_dataset):
                raise OSError("storage went away")
            return write_method(self, content, table, **partition)

        return wrapper

    monkeypatch.setattr(Warehouse, "write", wrap_with_failure(Warehouse.write))
    monkeypatch.setattr(Warehouse, "link", wrap_with_failure(Warehouse.link))


def test_dashboard_refresh_replaces_all_existing_tables(spark, warehouse):
    visits_df = create_df(
        spark, "gps_latitude string, gps_longitude string", [("1.5", "2"), ("x", "2")]
    )
    refresh_dashboard({"visits": visits_df}, PROJECT, warehouse)
    assert_rows_equal(
        read_dashboard(warehouse)["position_coverage"], [(2, 1, 50.0, None)]
    )
    refresh_dashboard({"water_points": answers(spark, "x")}, PROJECT, warehouse)
    tables = read_dashboard(warehouse)
    assert "position_coverage" not in tables
    assert_rows_equal(tables["dataset_summary"], [("Water Points", 1, 1, "N/A")])
