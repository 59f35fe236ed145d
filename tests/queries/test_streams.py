"""Test streaming queries over multiple micro-batches against a pure Python batch reference."""

from fieldcheck.queries import streams
from fieldcheck.storage.warehouse import Warehouse
from fieldcheck.streaming.sinks import AppendTable
from tests.helpers import assert_rows_equal
from tests.plain import exports
from tests.plain.cleaning import clean
from tests.plain.tables import group_by, load, rule_set, suite
from tests.plain.validation import validate


def test_ingests_or_quarantines_each_file_exactly_once(spark, data_dir):
    expected = []
    by_export = group_by(
        exports.files(data_dir), lambda f: (f["run_ts"], f["form_id"], f["export_kind"])
    )
    for export_key, files in by_export.items():
        row_counts = [
            len(file["records"]) for file in files if file["records"] is not None
        ]
        expected.append(
            (
                *export_key,
                len(row_counts),
                sum(row_counts),
                len(files) - len(row_counts),
            )
        )
    assert_rows_equal(streams.stream_ingest_exports(spark, data_dir), expected)


def test_deduplicates_submissions_by_instance_id(spark, data_dir):
    input_rows = load(data_dir, "households").rows
    deduped_rows = streams.stream_dedup_submissions(spark, data_dir).collect()
    assert sorted(row.instanceid for row in deduped_rows) == sorted(
        {row["instanceid"] for row in input_rows}
    )
    assert set(map(tuple, deduped_rows)) <= {tuple(row.values()) for row in input_rows}


def test_validates_raw_rows_and_stores_cleaned_rows(spark, data_dir, tmp_path):
    table = load(data_dir, "individuals")
    row_flags = []
    for row in table.rows:
        errors = (row["respondent_id"] is None) + (
            row["age"] is None or not 0 <= row["age"] <= 120
        )
        warnings = (row["industry"] is None) + (row["gender"] not in ("male", "female"))
        severity = "error" if errors else "warning" if warnings else None
        row_flags.append(
            {"failure_count": errors + warnings, "validation_severity": severity}
        )
    cleaned_rows = clean(table, rule_set(data_dir, "individual_rules")).table.rows
    result = streams.stream_clean_validate(spark, data_dir, str(tmp_path))
    assert_rows_equal(
        result, [row | flags for row, flags in zip(cleaned_rows, row_flags)]
    )
    failed_df = AppendTable(
        Warehouse(spark, str(tmp_path)), "failed_stream_rows"
    ).read()
    expected = [
        row | flags
        for row, flags in zip(table.rows, row_flags)
        if flags["failure_count"]
    ]
    assert_rows_equal(
        failed_df.filter("validation_failures != ''").drop("validation_failures"),
        expected,
    )


def test_final_streaming_results_match_batch_validation(spark, data_dir):
    table = load(data_dir, "individuals")
    expected = [
        (result.check["expectation_id"], len(table.rows), result.rate, result.success)
        for result in validate(table, suite(data_dir, "individual_suite"))
    ]
    assert_rows_equal(streams.stream_suite_verdicts(spark, data_dir), expected)
