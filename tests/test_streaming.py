"""Tests for exactly-once semantics of the streaming jobs, using synthetic data."""

import pyarrow.parquet as pq
import pytest

from fieldcheck.queries import streams
from fieldcheck.streaming.jobs import SubmissionDeduplicationJob, LatestHouseholdJob
from fieldcheck.streaming.settings import changed_settings
from fieldcheck.streaming.sinks import UpsertTable
from tests.helpers import assert_rows_equal, create_df

SCHEMA = {
    "household_id": "bigint",
    "submissiondate": "string",
    "instanceid": "string",
    "household_income_last_month": "double",
    "num_household_members": "int",
}
NEW = (1, "2025-05-01T10:00:00Z", "new", 1.0, 1)
LATE_RECORD = (1, "2025-01-01T10:00:00Z", "late", 2.0, 2)


def test_upsert_reads_are_consistent_across_snapshots(spark, warehouse):
    table = UpsertTable(warehouse, "current", ["key"], snapshot_every=2)
    expected = {}
    for batch_id, updates in enumerate(
        [{"a": 1, "b": 1}, {"a": None}, {"c": 3}, {}, {"b": 5}]
    ):
        table.write(create_df(spark, "key string, n int", updates.items()), batch_id)
        expected |= updates
        assert_rows_equal(table.read(), expected.items())
    assert len(warehouse.values("current_snapshots", "batch")) == 2


def test_backfill_is_idempotent_and_restores_session_config(spark, small_dir, tmp_path):
    original_conf = spark.conf.getAll
    first_run_rows = streams.stream_daily_submissions(
        spark, small_dir, str(tmp_path)
    ).collect()
    assert len(list((tmp_path / "daily_submissions").iterdir())) == 3
    assert_rows_equal(
        streams.stream_daily_submissions(spark, small_dir, str(tmp_path)),
        first_run_rows,
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "query",
    [
        streams.stream_ingest_exports,
        streams.stream_dedup_submissions,
        streams.stream_daily_submissions,
        streams.stream_latest_household,
        streams.stream_enumerator_daily,
        streams.stream_clean_validate,
        streams.stream_suite_verdicts,
    ],
)
def test_resumed_stream_matches_full_recompute_as_files_arrive(
    spark, small_dir, tmp_path, query
):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for config_table in ("expectations", "cleaning_rules"):
        filename = f"{config_table}.parquet"
        pq.write_table(pq.read_table(f"{small_dir}/{filename}"), data_dir / filename)
    for new_file_indices in ([0], [1], [2, 3]):
        for name in ("households", "individuals", "visits", "export_files"):
            table = pq.read_table(f"{small_dir}/{name}.parquet")[
                : 40 if "files" in name else 400
            ]
            (table_dir := data_dir / f"{name}.parquet").mkdir(exist_ok=True)
            for i in new_file_indices:
                pq.write_table(table[i::4], table_dir / f"{i}.parquet")
        with changed_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
            resumed_df = query(spark, str(data_dir), str(tmp_path / "kept"))
            recomputed_df = query(spark, str(data_dir))
        compare_columns = (
            ["instanceid"]
            if query is streams.stream_dedup_submissions
            else recomputed_df.columns
        )
        assert_rows_equal(
            resumed_df.select(compare_columns),
            recomputed_df.select(compare_columns).collect(),
        )
    assert len(list(tmp_path.glob("kept/stream_progress/*/commits/[0-9]*"))) > 6
