"""Streaming jobs. Each stores its checkpoint in the warehouse and resumes from it.

No job sets a watermark: tablets can sync weeks late, and their rows must still be processed.
Jobs that track IDs therefore keep one state entry per ID, in RocksDB by default.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fieldcheck.functions.quoting import identifier
from fieldcheck.functions.text import fold
from fieldcheck.operators import monitoring
from fieldcheck.operators.checks import Check
from fieldcheck.operators.cleaning import CleaningPlan
from fieldcheck.operators.exports import FILE_COLUMNS, ParsedFiles
from fieldcheck.operators.normalize import cast_string_columns, normalize_negative_zeros
from fieldcheck.operators.rules import Rule
from fieldcheck.operators.validation import Suite
from fieldcheck.runtime.concurrency import run_concurrently
from fieldcheck.runtime.control import create_control_df, union_with_label, union_all
from fieldcheck.runtime.partitions import repartition_for_parallelism
from fieldcheck.sources.schemas import ddl
from fieldcheck.storage.warehouse import Warehouse
from fieldcheck.streaming.settings import (
    ROCKSDB_STATE_STORE,
    changed_settings,
    build_stream_settings,
)
from fieldcheck.streaming.sinks import AppendTable, UpsertTable

_NUM_SALTS = 256


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming deduplication has no map-side combine, so a hot key that is resent millions of times
    would be shuffled to a single task. To avoid this skew, a first pass salted by input partition
    reduces each key to a few rows.
    """
    salted_df = stream_df.selectExpr(
        "*", f"pmod(spark_partition_id(), {_NUM_SALTS}) AS _salt"
    )
    return (
        salted_df.dropDuplicates([*key_columns, "_salt"])
        .drop("_salt")
        .dropDuplicates(list(key_columns))
    )


class StreamJob(ABC):
    """Base class for jobs that transform input streams and write micro-batches to tables."""

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(
        self,
        streams: Mapping[str, DataFrame],
        trigger_interval: str | None = None,
        *,
        state_store: str = ROCKSDB_STATE_STORE,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Process available data and stop, or run at a ``trigger_interval`` such as ``5 minutes``.

        Spark fixes the state store provider and the number of state partitions when a job first
        starts, so choose them for the eventual data volume. The partition count defaults to the
        session's shuffle partitions.
        """
        checkpoint_path = self.warehouse.folder.path(f"stream_progress/{self.name}")
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.transform(**streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", checkpoint_path)
            .trigger(**trigger)
            .foreachBatch(self.store)
        )
        settings = build_stream_settings(checkpoint_path, state_store, state_partitions)
        with changed_settings(self.warehouse.spark, settings):
            return writer.start()

    @abstractmethod
    def transform(self, **streams: DataFrame) -> DataFrame:
        """Build the output stream from the input streams, which are keyed by table name."""

    @abstractmethod
    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""


class _UpsertJob(StreamJob, ABC):
    """A streaming aggregation whose updated rows are upserted after each micro-batch."""

    keys: Sequence[str]
    output_mode = "update"

    def store(self, batch: DataFrame, batch_id: int) -> None:
        UpsertTable(self.warehouse, self.name, self.keys).write(batch, batch_id)

    def result(self) -> DataFrame:
        return UpsertTable(self.warehouse, self.name, self.keys).read()


class ExportIngestionJob(StreamJob):
    """Ingest export records, partitioned by run and form, and quarantine unreadable files."""

    name = "land_exports"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.records = AppendTable(
            warehouse, "landed_records", partition_by=["run_ts", "form_id"]
        )
        self.files = AppendTable(warehouse, "landed_files")
        self.quarantine = AppendTable(warehouse, "landing_quarantine")

    def transform(self, export_files: DataFrame) -> DataFrame:
        return export_files

    def store(self, batch: DataFrame, batch_id: int) -> None:
        parsed = ParsedFiles(batch)
        records_df = parsed.readable().selectExpr(
            "*", "posexplode(records) AS (place, fields)"
        )
        records_df = records_df.selectExpr(
            *FILE_COLUMNS, "records_before + place + 1 AS record_no", "header", "fields"
        )
        files_df = (
            parsed.manifest()
            .filter("problem IS NULL")
            .select(*FILE_COLUMNS, "record_count")
        )
        run_concurrently(
            batch.sparkSession,
            lambda: self.records.write(records_df, batch_id),
            lambda: self.files.write(files_df, batch_id),
            lambda: self.quarantine.write(parsed.rejected(), batch_id),
        )

    def result(self) -> DataFrame:
        """Return row counts for the three output tables by run, form and export kind."""
        group_columns = ["run_ts", "form_id", "export_kind"]
        tables = {
            "landed_files": self.files,
            "landed_records": self.records,
            "quarantined_files": self.quarantine,
        }
        df = union_with_label(
            {
                name: table.read().select(*group_columns)
                for name, table in tables.items()
            },
            "kind",
        )
        return df.groupBy(*group_columns).agg(
            *(F.count_if(df.kind == n).alias(n) for n in tables)
        )


class SubmissionDeduplicationJob(StreamJob):
    """Deduplicate household submissions by ``instanceid`` and append them to a table."""

    name = "first_submissions"

    def transform(self, households: DataFrame) -> DataFrame:
        return deduplicate_stream(households, ["instanceid"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        AppendTable(self.warehouse, self.name).write(batch, batch_id)

    def result(self) -> DataFrame:
        return AppendTable(self.warehouse, self.name).read()


class DailySubmissionsJob(_UpsertJob):
    """Count each dataset's submissions by day; the state is one row per dataset and day."""

    name = "daily_submissions"
    keys = ("dataset", "submission_day")

    def transform(self, **streams: DataFrame) -> DataFrame:
        times_by_dataset = {
            name: monitoring.submission_times(df) for name, df in streams.items()
        }
        return monitoring.daily_submissions(union_with_label(times_by_dataset))


class LatestHouseholdJob(_UpsertJob):
    """Keep the latest submission for each household, by event time rather than arrival order."""

    name = "latest_household"
    keys = ("household_id",)

    def transform(self, households: DataFrame) -> DataFrame:
        candidate_expr = f"""struct(
            {monitoring.submission_time_expr(households)} AS submitted_at,
            instanceid, household_income_last_month, num_household_members)"""
        return (
            households.filter("household_id IS NOT NULL")
            .selectExpr("household_id", f"{candidate_expr} AS candidate")
            .groupBy("household_id")
            .agg(F.expr("max(candidate) AS latest"), F.expr("count(*) AS submissions"))
            .select("household_id", "latest.*", "submissions")
        )


class EnumeratorDailyVisitsJob(_UpsertJob):
    """Aggregate visits per enumerator and day, after deduplicating by ``visit_id``."""

    name = "enumerator_days"
    keys = ("account", "work_day")

    def transform(self, visits: DataFrame) -> DataFrame:
        valid_visits_df = visits.selectExpr(
            "visit_id",
            "submission_date",
            f"{fold('enumerator')} AS account",
            f"{monitoring.HAS_POSITION} AS has_position",
        ).filter("account IS NOT NULL AND submission_date IS NOT NULL")
        return (
            deduplicate_stream(valid_visits_df, ["visit_id"])
            .groupBy("account", F.expr("date(submission_date) AS work_day"))
            .agg(
                F.expr("count(*) AS visit_count"),
                F.expr("count_if(has_position) AS with_position"),
                F.expr("min(submission_date) AS first_submission"),
                F.expr("max(submission_date) AS last_submission"),
            )
        )


class ValidateAndCleanJob(StreamJob):
    """Validate and clean each raw row independently; batch boundaries do not affect the results."""

    name = "check_and_clean"

    def __init__(
        self,
        warehouse: Warehouse,
        checks: Sequence[Check],
        rules: Sequence[Rule],
        cleaned_types: Mapping[str, str],
    ):
        super().__init__(warehouse)
        if any(check.is_uniqueness for check in checks):
            raise ValueError(
                "uniqueness cannot be judged row by row; use RunningVerdicts"
            )
        self._checks = checks
        self._rules = rules
        self._cleaned_types = cleaned_types
        self.cleaned = AppendTable(warehouse, "cleaned_stream")
        self.failed_rows = AppendTable(warehouse, "failed_stream_rows")

    def transform(self, **streams: DataFrame) -> DataFrame:
        (df,) = streams.values()
        suite = Suite(self._checks, df)
        return suite.flag(df, suite.measured, repeats={})

    def store(self, batch: DataFrame, batch_id: int) -> None:
        cleaned_df = CleaningPlan(
            repartition_for_parallelism(batch).drop("validation_failures"), self._rules
        ).cleaned()
        run_concurrently(
            batch.sparkSession,
            lambda: self.cleaned.write(
                cast_string_columns(cleaned_df, self._cleaned_types), batch_id
            ),
            lambda: self.failed_rows.write(batch.filter("failure_count > 0"), batch_id),
        )

    def result(self) -> DataFrame:
        return self.cleaned.read()


class IncrementalValidationJob(StreamJob):
    """Maintain cumulative validation results, equivalent to a batch run over all rows received.

    Each row contributes to the counts of every check, and each key contributes to its uniqueness
    checks when first seen. The results after every micro-batch are retained.
    """

    name = "running_verdicts"
    output_mode = "complete"

    def __init__(
        self, warehouse: Warehouse, checks: Sequence[Check], schema: Mapping[str, str]
    ):
        super().__init__(warehouse)
        self._no_rows = create_control_df(warehouse.spark, [], ddl(schema))
        self._suite = Suite(checks, self._no_rows)
        self.verdicts = AppendTable(warehouse, self.name)

    def transform(self, **streams: DataFrame) -> DataFrame:
        (df,) = streams.values()
        count_dfs = [df.selectExpr(f"inline({self._suite.row_tallies()})")]
        for key in self._suite.keys:
            key_counts_expr = self._suite.key_tallies(key, conforming="1L")
            distinct_keys_df = deduplicate_stream(
                normalize_negative_zeros(df.select(*map(identifier, key))), key
            )
            count_dfs.append(distinct_keys_df.selectExpr(f"inline({key_counts_expr})"))
        return self._suite.verdicts(union_all(count_dfs))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.verdicts.write(batch, batch_id)

    def result(self) -> DataFrame:
        """Return the latest results, or the results for an empty dataset if no rows arrived yet."""
        latest_df = self.verdicts.read_last()
        return self._suite.measure(self._no_rows) if latest_df.isEmpty() else latest_df
