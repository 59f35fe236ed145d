"""Test the dashboard and profiling queries against exact counts computed in pure Python."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from fieldcheck.plans.dashboard import read_dashboard
from fieldcheck.queries import monitoring
from fieldcheck.storage.warehouse import Warehouse
from tests.helpers import assert_rows_equal
from tests.plain import values
from tests.plain.tables import DATASETS, load
from tests.plain.validation import validate_datasets, score


def non_null_values(data_dir, dataset, column):
    return [
        row[column] for row in load(data_dir, dataset).rows if row[column] is not None
    ]


def test_dashboard_refresh_returns_overview_and_stores_all_tables(
    spark, data_dir, tmp_path
):
    rows = [row for name in DATASETS for row in load(data_dir, name).rows]
    times = list(filter(None, (values.time(row.get("submissiondate")) for row in rows)))
    span = (
        (min(times), max(times), (max(times) - min(times)).days + 1)
        if times
        else (None,) * 3
    )
    passed = [
        score(results)["success"] for results in validate_datasets(data_dir).values()
    ]
    overview_df = monitoring.dashboard_refresh(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        overview_df, [(len(rows), 3, *span, 100 * sum(passed) / len(passed))]
    )

    stored_tables = read_dashboard(Warehouse(spark, str(tmp_path)))
    assert {
        "overview",
        "pass_rates",
        "issues",
        "daily_submissions",
    } < stored_tables.keys()
    for name, query in {
        "dataset_summary": monitoring.dataset_summary,
        "completeness": monitoring.dataset_completeness,
        "duplicates": monitoring.duplicate_rows,
        "positions": monitoring.gps_valid_points,
        "position_coverage": monitoring.gps_coverage,
        "enumerators": monitoring.enumerator_summary,
    }.items():
        assert_rows_equal(stored_tables[name], query(spark, data_dir).collect())


def test_profiles_every_column(spark, data_dir):
    expected = []
    for name in DATASETS:
        types, rows = load(data_dir, name)
        for position, (column, dtype) in enumerate(types.items(), 1):
            cells = non_null_values(data_dir, name, column)
            texts = cells if dtype == "string" else []
            blank_count = sum(not values.strip(text) for text in texts)
            filled = len(cells) - blank_count
            counts = (len(rows), len(rows) - len(cells), blank_count, len(set(cells)))
            max_length = max(map(len, texts), default=None)
            expected.append(
                (
                    name,
                    column,
                    position,
                    *counts,
                    max_length,
                    not filled or filled * 50 < len(rows),
                )
            )
    assert_rows_equal(monitoring.column_profile(spark, data_dir), expected)


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    estimates = monitoring.approx_key_uniqueness(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == 7
    for row in estimates:
        cells = non_null_values(data_dir, row.dataset, row.column_name)
        total = len(load(data_dir, row.dataset).rows)
        assert (row.total_rows, row.non_null_count) == (total, len(cells))
        assert row.distinct_estimate == pytest.approx(len(set(cells)), rel=0.05, abs=2)
        assert row.distinct_estimate <= len(cells)
        assert row.unique_rate == (row.distinct_estimate / total if total else None)


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    estimates = monitoring.approx_range_profile(spark, data_dir).collect()
    assert len({row[:2] for row in estimates}) == 4
    for row in estimates:
        cells = sorted(non_null_values(data_dir, row.dataset, row.column_name))
        if not cells:
            assert row[2:] == (0, *[None] * 7)
            continue
        assert row[2:5] == (len(cells), cells[0], cells[-1])
        for quantile, value in zip((0.01, 0.25, 0.5, 0.75, 0.99), row[5:], strict=True):
            ranks = range(bisect_left(cells, value) + 1, bisect_right(cells, value) + 1)
            assert (
                min(abs(rank - quantile * len(cells)) for rank in ranks)
                <= 0.002 * len(cells) + 1
            )


def test_approx_frequent_answers_includes_all_frequent_and_no_rare_values(
    spark, data_dir
):
    estimates = monitoring.approx_frequent_answers(spark, data_dir).collect()
    for column in ("full_name", "occupation", "area_code", "phone"):
        counts = Counter(non_null_values(data_dir, "individuals", column))
        total, column_rows = counts.total(), [
            row for row in estimates if row.column_name == column
        ]
        assert {row.answer for row in column_rows} >= {
            answer for answer, n in counts.items() if n >= 0.01 * total
        }
        for row in column_rows:
            assert row.value_count == total and counts[row.answer] >= 0.005 * total
            assert abs(row.count_estimate - counts[row.answer]) <= 0.005 * total
