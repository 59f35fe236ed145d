"""The command line. A command exits with 1 if its data may not go on or it was refused."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators.cleaning import DEFAULT_MAX_PASSES
from fieldcheck.operators.exports import EXPORT_KINDS, get_latest_run_ts, filter_by_run
from fieldcheck.operators.layouts import HeaderOptions
from fieldcheck.plans import (
    clean,
    dashboard,
    delivery,
    freeze,
    ingest,
    publish,
    validate,
)
from fieldcheck.plans.full_run import Run, RunOptions
from fieldcheck.runtime.control import collect_bounded
from fieldcheck.runtime.session import build_session
from fieldcheck.runtime.stamps import stamp_now
from fieldcheck.sources.downloads import list_export_folder, read_export_folder
from fieldcheck.sources.folders import discover_csv_datasets
from fieldcheck.sources.project import Project, SettingsError, read_project
from fieldcheck.sources.project_files import read_project_file, read_rule_sheet
from fieldcheck.sources.tables import read_table
from fieldcheck.storage.folder import Folder
from fieldcheck.storage.publications import (
    DEFAULT_CONFIG_VERSION,
    Event,
    Provenance,
    PublicationStore,
)
from fieldcheck.storage.warehouse import Warehouse

_FLAG_DEFAULT_FALSE = {"action": "store_true"}
_FLAG_DEFAULT_TRUE = {"action": argparse.BooleanOptionalAction, "default": True}
_EXPORT_KINDS_ARG = {"nargs": "+", "choices": EXPORT_KINDS, "default": EXPORT_KINDS}
_OPTIONS = {
    "exports": ("a folder of downloaded files, or one with export_files.parquet", {}),
    "target": ("the folder to write to", {}),
    "draft": ("an edited CSV sheet, named like the rule set that it would replace", {}),
    "--typed": (
        "stage the columns in inferred types and not as text",
        _FLAG_DEFAULT_FALSE,
    ),
    "--publisher": ("who publishes; default: the user who runs the job", {}),
    "--config-version": (
        "the version of the settings",
        {"default": DEFAULT_CONFIG_VERSION},
    ),
    "--forms": ("only these forms, separated by commas", {}),
    "--kinds": ("the export kinds to try, in order", _EXPORT_KINDS_ARG),
    "--flatten-groups": ("drop group prefixes from headers", _FLAG_DEFAULT_TRUE),
    "--lower-case": ("lower-case the column names", _FLAG_DEFAULT_TRUE),
    "--repair-headers": ("make JSON headers safe column names", _FLAG_DEFAULT_TRUE),
    "--drop-sparse": ("drop nearly empty JSON columns", _FLAG_DEFAULT_TRUE),
    "--csv-as-exported": (
        "read only CSV files, and do not repair their headers",
        _FLAG_DEFAULT_FALSE,
    ),
    "--csv-folder": ("take the datasets from here and not from staging", {}),
    "--dataset": ("only this dataset", {}),
    "--suite": ("with --dataset: this suite and not the routed one", {}),
    "--values": (
        "also store every offending value with its frequency",
        _FLAG_DEFAULT_FALSE,
    ),
    "--default-rules": ("the rule set for datasets that no config gives one", {}),
    "--max-passes": (
        "the limit of cleaning passes",
        {"type": int, "default": DEFAULT_MAX_PASSES},
    ),
    "--skip-validation": ("publish without checking", _FLAG_DEFAULT_FALSE),
    "--skip-cleaning": ("publish the staged data as it is", _FLAG_DEFAULT_FALSE),
    "--force": ("go on past a closed gate or without records", _FLAG_DEFAULT_FALSE),
    "--hold": ("write the version but do not make it live yet", _FLAG_DEFAULT_FALSE),
    "--dry-run": ("show what would happen and write nothing", _FLAG_DEFAULT_FALSE),
    "--to": ("the stamp of the backup", {}),
}
_HEADER_OPTIONS = [
    "--flatten-groups",
    "--lower-case",
    "--repair-headers",
    "--drop-sparse",
]
_STEP_OPTIONS = [
    "--skip-validation",
    "--skip-cleaning",
    "--max-passes",
    "--force",
    "--hold",
]
_PUBLISH_OPTIONS = ["--publisher", "--config-version"]
_COMMAND_OPTIONS = {
    "run": [
        "exports",
        "--csv-as-exported",
        "--typed",
        *_HEADER_OPTIONS,
        *_STEP_OPTIONS,
        *_PUBLISH_OPTIONS,
    ],
    "ingest": [
        "exports",
        "--forms",
        "--kinds",
        "--typed",
        *_HEADER_OPTIONS,
        "--dry-run",
    ],
    "freeze": ["exports"],
    "validate": ["--csv-folder", "--dataset", "--suite", "--values"],
    "clean": ["--csv-folder", "--default-rules", "--max-passes", "--dry-run"],
    "preview": ["draft", "--csv-folder", "--max-passes"],
    "publish": ["--force", "--dry-run", *_PUBLISH_OPTIONS],
    "rollback": ["--to"],
    "status": [],
    "history": [],
    "publications": [],
    "dashboard": [],
    "followup": ["target"],
    "deliver": ["target"],
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    commands = _Commands(spark or build_session(), args)
    try:
        return 0 if getattr(commands, args.command)() else 1
    except SettingsError as error:
        print(f"refused: {error}", file=sys.stderr)
        return 1


class _Commands:
    """Subcommand handlers. Each returns True on success, and its docstring is its help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark = spark
        self._options = args
        self._warehouse = Warehouse(spark, args.warehouse)
        self._stamp = args.stamp or stamp_now()

    def ingest(self) -> bool:
        """Stage every form from its best export."""
        args = self._options
        if args.dry_run:
            self._show(ingest.preview_ingest(self._forms, self._files, args.forms))
            return True
        results_df = ingest.ingest_forms(
            self._forms,
            self._files,
            self._warehouse,
            self._export_run,
            args.forms,
            self._headers,
            args.kinds,
            self._project.text_columns_of if args.typed else None,
        )
        return all(row["status"] != "error" for row in self._show(results_df))

    def freeze(self) -> bool:
        """Stage a run in each form's frozen types, and show the columns that drift."""
        drift_df = freeze.stage_with_frozen_schemas(self._files, self._warehouse)
        self._show(
            filter_by_run(drift_df, self._export_run)
            .filter("drift != 'same'")
            .sort(*drift_df.columns)
        )
        return True

    def validate(self) -> bool:
        """Check the staged datasets and test the quality gate."""
        project = self._project
        warehouse = self._warehouse
        name = self._options.dataset
        common_args = (project, warehouse, self._stamp, self._options.values)
        if not name:
            gate_result = validate.validate_datasets(self._datasets, *common_args)
            self._show(warehouse.read("dataset_results", run_ts=self._stamp))
            return gate_result.gate_open
        suite = self._options.suite or project.suite_of(name)
        if name not in self._datasets or suite not in project.suites:
            raise SystemExit(
                f"cannot validate the dataset {name} with the suite {suite}"
            )
        result = validate.validate_dataset(
            self._datasets[name], name, suite, *common_args
        )
        self._show(result.check_results)
        return result.score.success

    def clean(self) -> bool:
        """Apply the rule sheets to the staged datasets."""
        report_df = clean.clean_command(
            self._datasets,
            self._project,
            self._warehouse,
            self._stamp,
            default_rule_set=self._options.default_rules,
            max_passes=self._options.max_passes,
            dry_run=self._options.dry_run,
        )
        return not any(row.get("error") for row in self._show(report_df))

    def preview(self) -> bool:
        """Show which cleaned values an edited rule sheet would alter."""
        args = self._options
        drafts = {Path(args.draft).stem: read_rule_sheet(args.draft)}
        self._show(
            clean.preview_edit(self._datasets, self._project, drafts, args.max_passes)
        )
        return True

    def publish(self) -> bool:
        """Make the newest cleaned copy of every dataset live."""
        args = self._options
        store = PublicationStore(self._warehouse)
        staged = publish.StagedCopies.from_warehouse(self._warehouse)
        self._show(publish.readiness(self._spark, store.history.waiting(staged.copies)))
        kwargs = {
            "force": args.force,
            "dry_run": args.dry_run,
            "provenance": self._provenance,
        }
        return _report_event(publish.publish(store, staged, self._stamp, **kwargs))

    def rollback(self) -> bool:
        """Restore a backup, or without --to list the backups."""
        store = PublicationStore(self._warehouse)
        if self._options.to:
            return _report_event(publish.rollback(store, self._options.to, self._stamp))
        for backup_ts, version in sorted(store.history.backups.items(), reverse=True):
            print(f"{backup_ts}: version {version.name}, {version.records} records")
        return True

    def status(self) -> bool:
        """Show what is live and what is waiting."""
        copies = publish.StagedCopies.from_warehouse(self._warehouse).copies
        self._show(
            publish.status(
                self._spark, PublicationStore(self._warehouse).history, copies
            )
        )
        return True

    def history(self) -> bool:
        """List every publish and rollback."""
        self._show(PublicationStore(self._warehouse).history.table(self._spark))
        return True

    def publications(self) -> bool:
        """List every published version's datasets, and where they came from."""
        self._show(PublicationStore(self._warehouse).history.manifest(self._spark))
        return True

    def followup(self) -> bool:
        """Write a validation run's failed rows as CSV for the field team."""
        run_timestamps = self._warehouse.values("dataset_results", "run_ts")
        run_ts = self._options.stamp or max(run_timestamps, default=None)
        if run_ts not in run_timestamps:
            raise SystemExit("there is no such validation run")
        print(
            delivery.deliver_failed_rows(self._warehouse, run_ts, self._options.target)
        )
        return True

    def dashboard(self) -> bool:
        """Rebuild the monitoring tables from the live version."""
        self._show(
            dashboard.refresh_dashboard(self._live, self._project, self._warehouse)
        )
        return True

    def deliver(self) -> bool:
        """Write the live version as CSV and check how it reads back."""
        delivery.write_csv(self._live, self._options.target)
        self._show(
            delivery.verify_csv_round_trip(self._live, self._options.target).sort(
                "dataset", "position"
            )
        )
        return True

    def run(self) -> bool:
        """Ingest, validate, clean and publish; the same stamp resumes a run."""
        args = self._options
        options = RunOptions(
            force=args.force,
            skip_validation=args.skip_validation,
            skip_cleaning=args.skip_cleaning,
            hold=args.hold,
            typed=args.typed,
            max_passes=args.max_passes,
            headers=self._headers,
            provenance=self._provenance,
        )
        run = Run(self._project, self._warehouse, self._export_run, options)
        report = run.from_exports(
            self._files, None if args.csv_as_exported else self._forms
        )
        for step, status in report.steps.items():
            print(f"{step}: {status}")
        return report.steps["publish"] in ("succeeded", "held")

    @cached_property
    def _project(self) -> Project:
        path = self._options.project
        is_yaml = path.endswith((".yml", ".yaml"))
        return read_project_file(path) if is_yaml else read_project(self._spark, path)

    @property
    def _headers(self) -> HeaderOptions:
        args = self._options
        return HeaderOptions(
            args.flatten_groups, args.lower_case, args.repair_headers, args.drop_sparse
        )

    @property
    def _provenance(self) -> Provenance:
        return Provenance(self._options.publisher, self._options.config_version)

    @cached_property
    def _listing(self) -> DataFrame:
        if self._exports_hold("export_files"):
            return read_table(self._spark, self._options.exports, "export_files")
        return list_export_folder(self._spark, self._options.exports)

    @cached_property
    def _files(self) -> DataFrame:
        if self._exports_hold("export_files"):
            return filter_by_run(self._listing, self._export_run)
        return read_export_folder(self._spark, self._options.exports, self._export_run)

    @cached_property
    def _forms(self) -> DataFrame:
        if self._exports_hold("forms"):
            return read_table(self._spark, self._options.exports, "forms")
        return self._listing.selectExpr("form_id", "form_id AS form_name").distinct()

    @cached_property
    def _export_run(self) -> str:
        return self._options.stamp or get_latest_run_ts(self._listing) or self._stamp

    @cached_property
    def _datasets(self) -> dict[str, DataFrame]:
        if self._options.csv_folder:
            return _require_datasets(
                discover_csv_datasets(self._spark, self._options.csv_folder),
                "in that folder",
            )
        return _require_datasets(ingest.read_staging(self._warehouse), "staged")

    @cached_property
    def _live(self) -> dict[str, DataFrame]:
        return _require_datasets(
            PublicationStore(self._warehouse).read_live(), "published"
        )

    def _exports_hold(self, table_name: str) -> bool:
        return Folder(self._spark, self._options.exports).exists(
            f"{table_name}.parquet"
        )

    def _show(self, df: DataFrame) -> list[dict]:
        """Print a report and return its rows."""
        rows = [row.asDict() for row in collect_bounded(df, "lines of a report")]
        print(
            json.dumps(rows, default=str)
            if self._options.json
            else _format_table(df.columns, rows)
        )
        return rows


def _format_table(columns: Sequence[str], rows: Sequence[dict]) -> str:
    cells = (
        ["" if row[name] is None else str(row[name]) for name in columns]
        for row in rows
    )
    lines = [columns, *cells]
    widths = [max(map(len, column)) for column in zip(*lines)]
    return "\n".join("  ".join(map(str.ljust, line, widths)).rstrip() for line in lines)


def _require_datasets(
    datasets: dict[str, DataFrame], location: str
) -> dict[str, DataFrame]:
    if not datasets:
        raise SystemExit(f"no dataset is {location}")
    return datasets


def _report_event(event: Event) -> bool:
    print(
        f"refused: {event.refusal}" if event.refusal else f"version: {event.live.name}"
    )
    return event.success


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="fieldcheck", description=__doc__)
    parser.add_argument(
        "--warehouse", required=True, help="the folder that holds all results"
    )
    parser.add_argument(
        "--project", default="project.yml", help="a YAML file or folder of tables"
    )
    parser.add_argument(
        "--stamp", help="the run, as yyyy-MM-dd_HH-mm-ss; default: latest or now"
    )
    parser.add_argument("--json", action="store_true", help="print reports as JSON")
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, arg_names in _COMMAND_OPTIONS.items():
        subparser = subparsers.add_parser(name, help=getattr(_Commands, name).__doc__)
        for arg_name in arg_names:
            help_text, kwargs = _OPTIONS[arg_name]
            subparser.add_argument(arg_name, help=help_text, **kwargs)
    return parser
