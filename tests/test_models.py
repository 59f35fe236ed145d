"""Tests for the imputation and code suggestion models on synthetic data with known ground truth."""

import random
from statistics import fmean

import pytest

from fieldcheck.operators.coding import suggest_codes
from fieldcheck.operators.imputation import fit_additive_model
from tests.helpers import assert_rows_equal, create_df
from tests.plain.tables import group_by

SCHEMA = "school string, noise int, income double"


def test_additive_model_recovers_true_effects_and_shrinks_noise(spark):
    rng = random.Random(2)
    means = {"none": 400, " Primary ": 600, "primary": 600, None: 900}
    rows = [
        (school, rng.randrange(150), rng.gauss(means[school], 100))
        for school in rng.choices(list(means), k=2000)
    ]
    model = fit_additive_model(
        create_df(spark, SCHEMA, rows), ["school", "noise"], "income"
    )
    test_df = create_df(
        spark, SCHEMA, [(school, 3, None) for school in ("none", "PRIMARY", None)]
    )
    predictions = [
        row.guess for row in model.predict(test_df, "guess", 0, 800).collect()
    ]
    assert predictions == pytest.approx([400, 600, 800], abs=15)
    noise_df = create_df(spark, SCHEMA, [("none", noise, None) for noise in range(150)])
    noise_predictions = [
        row.guess for row in model.predict(noise_df, "guess", 0, 800).collect()
    ]
    assert max(noise_predictions) - min(noise_predictions) < 15


def test_additive_model_fits_each_level_of_high_cardinality_feature(spark):
    rng = random.Random(3)
    means = [rng.uniform(500, 4000) for _ in range(300)]
    levels = rng.choices(range(300), k=20_000)
    rows = [
        (f"level {level}", level // 2, rng.gauss(means[level], 100)) for level in levels
    ]
    train_rows = rows[:15_000]
    test_df = create_df(spark, SCHEMA, rows[15_000:])
    model = fit_additive_model(
        create_df(spark, SCHEMA, train_rows), ["noise", "school"], "income"
    )
    rows_by_school = group_by(train_rows, lambda row: row[0])
    school_means = {
        school: fmean(row[2] for row in group)
        for school, group in rows_by_school.items()
    }
    predictions = model.predict(test_df, "guess", 0, 4500).collect()
    rmse = fmean((row.guess - row.income) ** 2 for row in predictions) ** 0.5
    assert (
        rmse
        <= 1.02
        * fmean((school_means[r.school] - r.income) ** 2 for r in predictions) ** 0.5
    )


def test_additive_model_requires_at_least_one_row(spark):
    assert (
        fit_additive_model(create_df(spark, SCHEMA, []), ["school"], "income") is None
    )
    df = create_df(spark, SCHEMA, [(None, None, 70.0)])
    model = fit_additive_model(df, ["school", "noise"], "income")
    assert_rows_equal(model.predict(df, "guess", 0, 100).select("guess"), [(70.0,)])


def test_unseen_text_is_coded_by_most_predictive_word(spark):
    labeled_rows = (
        [("sells fish", "trade")] * 5
        + [("nets fish", "fishing")] * 4
        + [("x", "b"), ("x", "a")]
    )
    unlabeled_rows = [("mends nets", None), ("sings", None), ("!", None)]
    df = create_df(spark, "work string, code string", labeled_rows + unlabeled_rows)
    suggestions_df = (
        suggest_codes(df, "work", "code", "suggestion").drop("code").distinct()
    )
    expected = {
        "sells fish": "trade",
        "nets fish": "fishing",
        "x": "a",
        "mends nets": "fishing",
    }
    assert_rows_equal(
        suggestions_df, [*expected.items(), ("sings", "trade"), ("!", "trade")]
    )


def test_suggestions_are_null_without_training_rows(spark):
    df = create_df(spark, "work string, code string", [("sings", None)])
    assert_rows_equal(
        suggest_codes(df, "work", "code", "suggestion"), [("sings", None, None)]
    )
