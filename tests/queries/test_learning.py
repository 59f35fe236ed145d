"""Test learned ranges against exact quartiles, and models against baselines on held-out months."""

import math
import os
from collections import Counter
from datetime import datetime
from statistics import fmean

import pytest

from fieldcheck.queries import learning
from fieldcheck.sources.project import load_suites
from fieldcheck.storage.warehouse import Warehouse
from tests.helpers import collect_as_dicts, assert_rows_equal
from tests.plain import values
from tests.plain.tables import group_by, load

OUTLIER_COLUMNS = [
    ("households", "household_income_last_month"),
    ("households", "num_household_members"),
    ("households", "num_children_6_17"),
    ("individuals", "age"),
]


@pytest.fixture(scope="module")
def training_dir():
    """Return a data directory with enough rows for meaningful model evaluation."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def is_before(row, month):
    submitted_at = values.time(row["submissiondate"])
    return submitted_at and submitted_at < datetime(2025, month, 1)


def load_incomes(data_dir):
    for row in load(data_dir, "households").rows:
        income = row["household_income_last_month"]
        reported = income if income is not None and 0 <= income <= 4500 else None
        yield {
            **row,
            "reported_income": reported,
            "is_training": reported is not None and bool(is_before(row, 10)),
        }


def most_common_label(rows):
    counts = Counter(row["coded_industry"] for row in rows)
    return min(counts, key=lambda label: (-counts[label], label))


def test_learned_ranges_use_exact_quartiles(spark, data_dir, tmp_path):
    expected = []
    for dataset, column in OUTLIER_COLUMNS:
        finite_rows = (
            row
            for row in load(data_dir, dataset).rows
            if row[column] is not None and math.isfinite(row[column])
        )
        periods = group_by(finite_rows, lambda row: is_before(row, 7))
        baseline, holdout = (
            sorted(row[column] for row in periods[is_baseline])
            for is_baseline in (True, False)
        )
        check_result = (None,) * 4
        if baseline:
            q1, q3 = (baseline[math.ceil(len(baseline) * k / 4) - 1] for k in (1, 3))
            low, high = float(q1 - 3 * (q3 - q1)), float(q3 + 3 * (q3 - q1))
            in_range_count = sum(low <= value <= high for value in holdout)
            check_result = (
                low,
                high,
                in_range_count,
                in_range_count * 100 >= 95 * len(holdout),
            )
        expected.append((dataset, column, len(baseline), len(holdout), *check_result))
    assert_rows_equal(
        learning.learn_range_checks(spark, data_dir, str(tmp_path)), expected
    )
    suites = load_suites(Warehouse(spark, str(tmp_path)).read("learned_expectations"))
    learned_ranges = [
        (c.column_name, c.min_value, c.max_value)
        for checks in suites.values()
        for c in checks
    ]
    assert learned_ranges == [(row[1], row[4], row[5]) for row in expected if row[2]]


def test_imputes_household_income_within_valid_range(spark, data_dir):
    result = learning.impute_household_income(spark, data_dir)
    assert_rows_equal(
        result.select("instanceid", "reported_income", "is_training"),
        load_incomes(data_dir),
    )
    for _, reported, _, predicted, imputed in result.collect():
        assert 0 <= predicted <= 4500
        assert imputed == (predicted if reported is None else reported)


def test_income_model_beats_education_mean_baseline_on_holdout(spark, training_dir):
    def get_education_level(row):
        return values.fold(row["head_education_level"])

    splits = group_by(
        (r for r in load_incomes(training_dir) if r["reported_income"] is not None),
        lambda r: r["is_training"],
    )
    means = {
        level: fmean(r["reported_income"] for r in level_rows)
        for level, level_rows in group_by(splits[True], get_education_level).items()
    }
    baseline_mse = fmean(
        (row["reported_income"] - means[get_education_level(row)]) ** 2
        for row in splits[False]
    )
    holdout_df = learning.impute_household_income(spark, training_dir).filter(
        "NOT is_training"
    )
    assert (
        holdout_df.selectExpr(
            "avg(pow(reported_income - predicted_income, 2))"
        ).first()[0]
        < baseline_mse
    )


def test_each_occupation_maps_to_one_known_industry(spark, data_dir):
    expected = [
        (row["respondent_id"], text, code, bool(code and is_before(row, 10)))
        for row in load(data_dir, "individuals").rows
        for text, code in [
            (values.fold(row["occupation"]), values.fold(row["industry"]))
        ]
        if text
    ]
    result = learning.code_industry_from_occupation(spark, data_dir)
    assert_rows_equal(result.drop("predicted_industry"), expected)
    predictions = {
        (row.occupation_text, row.predicted_industry) for row in result.collect()
    }
    assert len(predictions) == len(dict(predictions))
    assert {code for _, code in predictions} <= {
        code for *_, code, is_training in expected if is_training
    }


def test_industry_model_matches_or_beats_majority_baseline_on_holdout(
    spark, training_dir
):
    labeled_df = learning.code_industry_from_occupation(spark, training_dir).filter(
        "coded_industry IS NOT NULL"
    )
    splits = group_by(collect_as_dicts(labeled_df), lambda row: row["is_training"])
    by_text = group_by(splits[True], lambda row: row["occupation_text"])
    baseline_accuracy = fmean(
        r["coded_industry"]
        == most_common_label(by_text[r["occupation_text"]] or splits[True])
        for r in splits[False]
    )
    assert (
        fmean(
            row["coded_industry"] == row["predicted_industry"] for row in splits[False]
        )
        >= baseline_accuracy
    )
