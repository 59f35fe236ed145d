"""Test the publishing queries against commands replayed in pure Python."""

from fieldcheck.queries import DEFAULT_RUN_TS, publishing
from fieldcheck.storage.warehouse import Warehouse
from tests.helpers import assert_rows_equal
from tests.plain.cleaning import clean
from tests.plain.exports import CSV_NULLS
from tests.plain.publishing import (
    replay_commands,
    latest_file_per_dataset,
    staged_files,
)
from tests.plain.tables import DATASETS, Table, load, rule_set, suite
from tests.plain.validation import get_row_flags, validate
from tests.plain.values import inferred_type


def test_history_has_one_row_per_command_and_is_idempotent(spark, data_dir, tmp_path):
    states, _ = replay_commands(data_dir)
    publish_ids = [
        s["command_id"]
        for s in reversed(states)
        if s["success"] and s["command"] == "publish"
    ]
    recency = {command_id: rank for rank, command_id in enumerate(publish_ids, 1)}
    expected = [
        {**state, "recency": recency.get(state["command_id"])} for state in states
    ]
    for _ in range(2):
        assert_rows_equal(
            publishing.publish_history(spark, data_dir, str(tmp_path)), expected
        )
    assert spark.read.json(str(tmp_path / "command_history")).count() == len(states)


def test_rollback_restores_originally_published_rows(spark, data_dir):
    final = replay_commands(data_dir)[0][-1]
    expected = [
        final | file | row for file in final["live"].values() for row in file["rows"]
    ]
    assert_rows_equal(publishing.rollback_publication(spark, data_dir), expected)


def test_status_reports_live_and_pending_datasets(spark, data_dir):
    (*_, final), pending_files = replay_commands(data_dir)

    def get_file_stats(file):
        return (
            (file["run_ts"], len(file["rows"]), len(file["header"]))
            if file
            else (None,) * 3
        )

    expected = [
        (
            name,
            *get_file_stats(final["live"].get(name)),
            *get_file_stats(latest_file_per_dataset(pending_files).get(name))[:2],
            final["live_version"],
            final["live_records"],
        )
        for name in latest_file_per_dataset(staged_files(data_dir))
    ]
    assert_rows_equal(publishing.publish_status(spark, data_dir), expected)


def test_quarantine_and_release_splits_rows_and_reconciles_counts(
    spark, data_dir, tmp_path
):
    types, rows = load(data_dir, "households")
    distinct_rows = list({tuple(row.values()): row for row in rows}.values())
    table = clean(
        Table(types, distinct_rows), rule_set(data_dir, "household_rules")
    ).table
    row_flags = get_row_flags(
        table, validate(table, suite(data_dir, "household_suite"))
    )
    quarantined = {
        i for i, flags in row_flags.items() if flags["validation_severity"] != "warning"
    }
    released = [
        {**row, "warning_count": row_flags[i]["failure_count"] if i in row_flags else 0}
        for i, row in enumerate(table.rows)
        if i not in quarantined
    ]
    assert_rows_equal(
        publishing.quarantine_and_release(spark, data_dir, str(tmp_path)), released
    )
    warehouse = Warehouse(spark, str(tmp_path))
    partition = {"run_ts": DEFAULT_RUN_TS, "dataset": "households"}
    assert_rows_equal(
        warehouse.read("quarantined_rows", **partition),
        [table.rows[i] | row_flags[i] for i in quarantined],
    )
    counts = (
        len(rows),
        len(rows) - len(distinct_rows),
        len(quarantined),
        len(released),
    )
    assert_rows_equal(warehouse.read("release_counts", **partition), [counts])


def test_csv_round_trip_loses_only_null_markers(spark, data_dir):
    expected = []
    for name in DATASETS:
        types, rows = load(data_dir, name)
        for position, (column, dtype) in enumerate(types.items(), 1):
            written = [str(row[column]) for row in rows if row[column] is not None]
            read = [text for text in written if text not in CSV_NULLS]
            stats = (
                dtype,
                len(rows),
                len(written),
                inferred_type(read),
                len(rows),
                len(read),
            )
            expected.append((name, position, column, *stats, len(written) - len(read)))
    assert_rows_equal(publishing.deliver_csv_datasets(spark, data_dir), expected)


def test_manifest_lists_every_published_version_with_lineage(spark, data_dir):
    states, _ = replay_commands(data_dir)
    expected = [
        {
            **state,
            **file,
            "version": state["issued_ts"],
            "forced": bool(state["forced"]),
            "source_run_ts": file["run_ts"],
            "column_count": len(file["header"]),
            "records": len(file["rows"]),
            "total_datasets": state["live_datasets"],
            "total_records": state["live_records"],
            "is_live": state["live"] is states[-1]["live"],
            "config_version": "1.0.0",
        }
        for state in states
        if state["success"] and state["command"] == "publish"
        for file in state["live"].values()
    ]
    lineage_columns = ("publisher", "source_location", "target_location")
    manifest_df = publishing.publication_manifest(spark, data_dir)
    with_lineage_df = manifest_df.filter(
        " AND ".join(f"{name} != ''" for name in lineage_columns)
    )
    assert_rows_equal(with_lineage_df.drop(*lineage_columns), expected)
