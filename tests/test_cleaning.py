"""Tests for cleaning rules and manual corrections, using synthetic rule sets and data."""

import random

import pytest
from fieldcheck.operators.cleaning import CleaningPlan
from fieldcheck.operators.corrections import Corrections
from fieldcheck.operators.rules import Rule
from fieldcheck.sources.project import load_rule_sets
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.plain.tables import Table

TYPES = {"id": "bigint", "a": "string", "b": "string", "n": "int"}
TEXTS = [None, "", " m ", "m", "M", "x-y", "-7", "7.0", "150", "2025-1-2", "aaaaaaaa"]
RULE_CHOICES = [
    *(
        (kind, None, None)
        for kind in ("trim_whitespace", "lower", "upper", "proper", "unknown")
    ),
    ("clamp", "min=1.5;max=100", None),
    ("replace_negative", "replacement=-2.5", None),
    ("pad_zeros", "length=3", None),
    ("parse_date", None, None),
    ("recode", "m:M;M:-7;'':150", None),
    ("regex_replace", "regex=aa", "a"),
    ("regex_replace", "regex=m", "mm"),
    ("regex_replace", "contains=-", "2025-1-2"),
    ("manual", None, "7"),
    ("manual", "a=7", "-7"),
    ("manual", "b=m;n=1", "m"),
    ("manual", "n=-7", "150"),
]


def test_invalid_rules_leave_values_and_types_unchanged(spark):
    df = create_df(spark, "t string, n int", [("x", -1), (None, None)])
    rules = [
        Rule("t", "clamp", "min=zero"),
        Rule("t", "replace_negative", "replacement=1e999"),
        Rule("t", "pad_zeros", "length=2.5"),
        Rule("t", "parse_date", "format=%Q"),
        Rule("t", "recode", "no pairs"),
        Rule("t", "regex_replace", "regex=[", "y"),
        Rule("t", "regex_replace", "regex=(y)?(?(1)y|x)", "valid in Python only"),
        Rule("t", "regex_replace", "exact=x"),
        Rule("t", "manual", new_value=""),
        Rule("n", "manual", new_value="many"),
        Rule("n", "pad_zeros"),
        Rule("T", "upper"),
        Rule(),
    ]
    cleaning = CleaningPlan(df, rules)
    assert cleaning.cleaned().dtypes == df.dtypes
    assert_rows_equal(cleaning.cleaned(), df.collect())
    assert_rows_equal(cleaning.changes(), [])


def test_applies_many_manual_rules_to_one_column(spark):
    df = create_df(spark, "id int, answer string", [(i, " old ") for i in range(400)])
    manual_rules = [Rule("answer", "manual", f"id={i}", f"new {i}") for i in range(300)]
    cleaning = CleaningPlan(df, [Rule("answer", "trim_whitespace"), *manual_rules])
    assert_rows_equal(
        cleaning.cleaned(), [(i, f"new {i}" if i < 300 else "old") for i in range(400)]
    )
    assert cleaning.changes().count() == 700


def test_corrections_handle_hash_collisions(spark):
    # Spark's hash skips nulls, so these two rows collide.
    df = create_df(spark, "a string, b string, n int", [("x", None, 0), (None, "x", 0)])
    schema = (
        "correction_id bigint, variable string, parameters string, new_value string"
    )
    corrections_df = create_df(
        spark, schema, [(1, "n", "a=x", "1"), (2, "n", "b=x", "2")]
    )
    corrections = Corrections(
        df, corrections_df.selectExpr("*", "'TRUE' AS active", "1 AS priority")
    )
    assert_rows_equal(
        corrections.corrected().drop("corrections"), [("x", None, 1), (None, "x", 2)]
    )
    assert_rows_equal(
        corrections.outcomes(), [(1, "applied", 1, 1), (2, "applied", 1, 1)]
    )


def test_rejects_rule_table_missing_required_columns(spark):
    with pytest.raises(ValueError, match="rule_type, active"):
        load_rule_sets(create_df(spark, "rule_set string, variable string", []))


def test_rules_alongside_many_manual_rules_stay_compiled(spark):
    df = create_df(spark, "id int, answer string", [(i, "old") for i in range(60)])
    manual_rules = [
        Rule("answer", "manual", f"id={i};answer=old", "new") for i in range(40)
    ]
    cleaning = CleaningPlan(df, [*manual_rules, Rule("answer", "upper")], max_passes=1)
    assert_rows_equal(
        cleaning.cleaned(), [(i, "NEW" if i < 40 else "OLD") for i in range(60)]
    )
    plan = get_physical_plan(cleaning.cleaned())
    assert "INSET" in plan and "upper(lambda" not in plan
