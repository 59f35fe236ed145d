"""Queries that publish cleaned datasets staged by earlier runs and report publication history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.functions.quoting import literal
from fieldcheck.operators import snapshots
from fieldcheck.plans import delivery, publish
from fieldcheck.plans.release import release_usable_rows
from fieldcheck.queries import DEFAULT_RUN_TS
from fieldcheck.runtime.checkpoints import new_scratch_folder
from fieldcheck.runtime.control import create_control_df, union_all
from fieldcheck.runtime.stamps import stamp_now
from fieldcheck.sources.project import read_inputs
from fieldcheck.sources.tables import DATASETS, read_tables
from fieldcheck.storage.publications import (
    DEFAULT_CONFIG_VERSION,
    History,
    Provenance,
    PublicationStore,
)
from fieldcheck.storage.warehouse import Warehouse

_STAGING_TABLES = ("staged_files", "staged_records")
_LIVE_SCHEMA = """
    live_version string, dataset string, run_ts string, instanceid string, payload string"""


def publish_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the staged files and report which would be published, without writing anything."""
    staged = publish.StagedCopies.from_tables(
        *read_tables(spark, data_dir, *_STAGING_TABLES).values()
    )
    return publish.readiness(spark, staged.copies)


def publish_staged_data(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the latest staged copy of each dataset and return the live records."""
    staged = publish.StagedCopies.from_tables(
        *read_tables(spark, data_dir, *_STAGING_TABLES).values()
    )
    store = PublicationStore(Warehouse(spark, output_dir))
    publish.publish(store, staged, stamp_now())
    return _read_live_records(store).drop("live_version")


def rollback_publication(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the publish and rollback commands and return the resulting live records."""
    store = PublicationStore(Warehouse(spark, output_dir))
    publish.follow_commands(*_load_publish_inputs(spark, data_dir), store)
    return _read_live_records(store)


def publish_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Record every command's outcome, backup and resulting version, without copying any data."""
    commands_df, staged = _load_publish_inputs(spark, data_dir)
    history = History(Warehouse(spark, output_dir).journal("command_history"))
    publish.record_commands(commands_df, staged.copies, history)
    return history.table(spark)


def publication_manifest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    publisher: str | None = None,
    config_version: str = DEFAULT_CONFIG_VERSION,
) -> DataFrame:
    """Apply the commands and list each published version's datasets with their provenance."""
    warehouse = Warehouse(spark, output_dir)
    provenance = Provenance(
        publisher, config_version, f"{data_dir}/staged_records.parquet"
    )
    commands_df, staged = _load_publish_inputs(spark, data_dir)
    publish.follow_commands(
        commands_df, staged, PublicationStore(warehouse), provenance
    )
    return PublicationStore(warehouse).history.manifest(spark)


def publish_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each dataset's live and pending copies after replaying all commands."""
    commands_df, staged = _load_publish_inputs(spark, data_dir)
    history = History()
    publish.record_commands(commands_df, staged.copies, history)
    return publish.status(spark, history, staged.copies)


def quarantine_and_release(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Publish cleaned households with no failure above warning severity and quarantine the rest."""
    project, tables = read_inputs(
        spark, data_dir, ["suites", "rule_sets"], ["households"]
    )
    return release_usable_rows(
        tables["households"],
        dataset="households",
        rule_set="household_rules",
        suite="household_suite",
        project=project,
        warehouse=Warehouse(spark, output_dir),
        run_ts=run_ts,
    )


def deliver_csv_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the datasets as CSV for a client and verify the round trip for each column."""
    datasets = read_tables(spark, data_dir, *DATASETS)
    target_dir = output_dir or new_scratch_folder(spark)
    delivery.write_csv(datasets, target_dir)
    return delivery.verify_csv_round_trip(datasets, target_dir)


def staged_run_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each staged file adds, removes and changes relative to the previous one."""
    return snapshots.diff_snapshots(
        *read_tables(spark, data_dir, *_STAGING_TABLES).values()
    )


def record_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each record's versions with their valid-from and valid-to runs (SCD Type 2)."""
    versions_df = snapshots.build_record_versions(
        *read_tables(spark, data_dir, *_STAGING_TABLES).values()
    )
    return Warehouse(spark, output_dir).write(versions_df, "record_versions")


def _load_publish_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, publish.StagedCopies]:
    commands_df, files_df, records_df = read_tables(
        spark, data_dir, "publish_commands", *_STAGING_TABLES
    ).values()
    return commands_df, publish.StagedCopies.from_tables(files_df, records_df)


def _read_live_records(store: PublicationStore) -> DataFrame:
    """Read the records of all live datasets, tagged with their version, dataset and source run."""
    live_version = store.history.live
    datasets = store.read_live()
    if not datasets:
        return create_control_df(store.warehouse.spark, [], _LIVE_SCHEMA)
    return union_all(
        datasets[copy.dataset].selectExpr(
            f"{literal(live_version.name)} AS live_version",
            f"{literal(copy.dataset)} AS dataset",
            f"{literal(copy.run_ts)} AS run_ts",
            "*",
        )
        for copy in live_version.datasets
    )
