"""Test the cleaning queries against a pure Python reference implementation."""

from collections import Counter
from functools import cache

from fieldcheck.queries import DEFAULT_RUN_TS, cleaning
from fieldcheck.storage.warehouse import Warehouse
from tests.helpers import assert_rows_equal
from tests.plain import values
from tests.plain.cleaning import clean, apply_corrections
from tests.plain.tables import (
    DATASETS,
    group_by,
    load,
    rules_for_dataset,
    rule_set_name,
)


@cache
def cleaned(data_dir, dataset, max_passes=5):
    return clean(
        load(data_dir, dataset), rules_for_dataset(data_dir, dataset), max_passes
    )


def test_clean_households_matches_reference(spark, data_dir):
    assert_rows_equal(
        cleaning.clean_households(spark, data_dir),
        cleaned(data_dir, "households").table.rows,
    )


def test_clean_individuals_matches_reference_schema_and_rows(spark, data_dir):
    result = cleaning.clean_individuals(spark, data_dir)
    expected = cleaned(data_dir, "individuals").table
    assert dict(result.dtypes) == expected.types
    assert_rows_equal(result, expected.rows)


def test_clean_all_datasets_returns_summary_per_dataset(spark, data_dir):
    summaries = []
    for name in DATASETS:
        table, changes, passes = cleaned(data_dir, name)
        summaries.append(
            {
                "dataset": name,
                "rule_set": rule_set_name(data_dir, name),
                "original_rows": len(load(data_dir, name).rows),
                "cleaned_rows": len(table.rows),
                "column_count": len(table.types),
                "cells_changed": len(changes),
                "rules_applied": len(
                    {(change.pass_no, change.rule["rule_id"]) for change in changes}
                ),
                "passes": passes,
            }
        )
    totals = {
        f"total_{key}": sum(row[key] for row in summaries)
        for key in ("cells_changed", "rules_applied")
    }
    assert_rows_equal(
        cleaning.clean_all_datasets(spark, data_dir),
        [row | totals for row in summaries],
    )


def test_clean_plan_lists_active_rules_in_order(spark, data_dir):
    expected = [
        {
            **rule,
            "dataset": name,
            "step_no": step_no,
            "note_short": rule["note"]
            and rule["note"][:50] + "..." * (len(rule["note"]) > 50),
            "column_present": rule["variable"] in load(data_dir, name).types,
            "records": len(load(data_dir, name).rows),
        }
        for name in DATASETS
        for step_no, rule in enumerate(rules_for_dataset(data_dir, name), 1)
    ]
    assert_rows_equal(cleaning.clean_plan(spark, data_dir), expected)


def test_counts_changes_per_pass_and_rule(spark, data_dir):
    expected = []
    for name in DATASETS:
        _, changes, passes = cleaned(data_dir, name)
        counts = Counter((change.pass_no, change.rule["rule_id"]) for change in changes)
        expected += [
            {
                **rule,
                "dataset": name,
                "pass_no": i,
                "cells_changed": counts[i, rule["rule_id"]],
            }
            for i in range(1, passes + 1)
            for rule in rules_for_dataset(data_dir, name)
        ]
    assert_rows_equal(cleaning.clean_change_counts(spark, data_dir), expected)


def test_audit_trail_records_every_change(spark, data_dir):
    rows = load(data_dir, "households").rows
    expected = [
        rows[change.row_no] | change.fields()
        for change in cleaned(data_dir, "households").changes
    ]
    assert_rows_equal(cleaning.clean_audit_cells(spark, data_dir), expected)


def test_audit_entries_include_totals_first_ids_and_samples(spark, data_dir, tmp_path):
    rows = load(data_dir, "individuals").rows
    sort_columns = ("respondent_id", "old_number", "old_text", "new_number", "new_text")
    changes = [
        rows[change.row_no] | change.fields()
        for change in cleaned(data_dir, "individuals").changes
    ]
    changes.sort(
        key=lambda change: values.nulls_last_key(*map(change.get, sort_columns))
    )
    entries = group_by(changes, lambda change: (change["pass_no"], change["rule_id"]))
    expected = [
        {**change, "sample_no": sample_no, "cells_changed": len(entry_changes)}
        for entry_changes in entries.values()
        for sample_no, change in enumerate(entry_changes[:5], 1)
    ]
    assert_rows_equal(
        cleaning.clean_audit_sample(spark, data_dir, str(tmp_path)), expected
    )
    stored_df = Warehouse(spark, str(tmp_path)).read(
        "audit_entries", run_ts=DEFAULT_RUN_TS, dataset="individuals"
    )
    first_ids = [
        (*entry_key, [change["respondent_id"] for change in entry_changes[:100]])
        for entry_key, entry_changes in entries.items()
    ]
    assert_rows_equal(
        stored_df.select("pass_no", "rule_id", "first_rows.respondent_id"), first_ids
    )


def test_distinguishes_slowly_converging_from_non_converging_cells(spark, data_dir):
    rows = load(data_dir, "households").rows
    changes = cleaned(data_dir, "households", 12).changes
    expected = [
        (
            rows[row_no]["instanceid"],
            variable,
            edits[-1].pass_no,
            len(edits),
            edits[-1].pass_no < 12,
        )
        for (row_no, variable), edits in group_by(
            changes, lambda c: (c.row_no, c.rule["variable"])
        ).items()
        if edits[-1].pass_no > 5
    ]
    assert_rows_equal(cleaning.clean_unsettled_cells(spark, data_dir), expected)


def test_applies_manual_corrections_with_outcomes_and_audit_trail(
    spark, data_dir, tmp_path
):
    rows, outcomes = apply_corrections(
        load(data_dir, "households"), load(data_dir, "manual_corrections").rows
    )
    assert_rows_equal(
        cleaning.apply_manual_corrections(spark, data_dir, str(tmp_path)), rows
    )
    assert_rows_equal(cleaning.correction_outcomes(spark, data_dir), outcomes)
    audit_df = Warehouse(spark, str(tmp_path)).read(
        "correction_trail", run_ts=DEFAULT_RUN_TS, dataset="households"
    )
    audited_ids = [row.correction_id for row in audit_df.collect()]
    assert len(audited_ids) == sum(row["cells_changed"] for row in rows)
    assert set(audited_ids) <= {
        o["correction_id"] for o in outcomes if o["status"] == "applied"
    }
