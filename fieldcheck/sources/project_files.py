"""Load a project from hand-edited files: a YAML config, YAML suites and CSV rule sheets.

::

    project.yml
    expectations/<suite>.yml
    rules/<rule set>.csv
"""

from __future__ import annotations

import csv
from collections.abc import Mapping
from pathlib import Path
from typing import Any

import yaml

from fieldcheck.operators.checks import Check
from fieldcheck.operators.routing import DatasetConfig
from fieldcheck.operators.rules import Rule
from fieldcheck.sources.project import (
    Project,
    SettingsError,
    active_rules,
    build_setting,
    require_rule_columns,
)


def read_project_file(path: str | Path) -> Project:
    """Read a project config and the suites and rule sheets under its directory.

    Raises ``SettingsError`` if the config references a missing suite or rule sheet.
    Otherwise a typo would silently skip validation or cleaning.
    """
    project_dir = Path(path).parent
    settings = _read_yaml(Path(path))
    datasets = (settings.get("datasets") or {}).items()
    project = build_setting(
        Project,
        {
            "configs": [
                _parse_dataset_config(i, name, entry)
                for i, (name, entry) in enumerate(datasets, 1)
            ],
            "suites": {
                file.stem: read_suite_file(file)
                for file in project_dir.glob("expectations/*.yml")
            },
            "rule_sets": {
                file.stem: read_rule_sheet(file)
                for file in project_dir.glob("rules/*.csv")
            },
            "minimum_pass_rate": (settings.get("validation") or {}).get(
                "minimum_pass_rate"
            ),
            "admin_columns": settings.get("admin_columns"),
        },
    )
    for config in project.configs:
        if config.validation_suite and config.validation_suite not in project.suites:
            raise SettingsError(
                f"{project_dir}/expectations/{config.validation_suite}.yml is missing"
            )
        if config.rule_set and config.rule_set not in project.rule_sets:
            raise SettingsError(
                f"{project_dir}/rules has no CSV sheet {config.rule_set}"
            )
    return project


def read_suite_file(path: str | Path) -> list[Check]:
    """Read YAML ``expectations`` entries (``expectation_type``, ``kwargs``, ``meta``) as checks."""
    checks = []
    for expectation_id, entry in enumerate(
        _read_yaml(Path(path)).get("expectations") or [], 1
    ):
        kwargs = entry.get("kwargs") or {}
        values = {
            **kwargs,
            **(entry.get("meta") or {}),
            "expectation_id": expectation_id,
            "expectation_type": entry.get("expectation_type"),
            "column_name": kwargs.get("column"),
            "value_set": [str(value) for value in kwargs.get("value_set") or []],
        }
        checks.append(build_setting(Check, values))
    return checks


def read_rule_sheet(path: str | Path) -> list[Rule]:
    """Read the active rules from a CSV rule sheet, in priority order.

    Empty cells are treated as unset. To replace matches with an empty string, set ``new_value``
    to ``''``.
    """
    with open(path, encoding="utf-8-sig", newline="") as file:
        reader = csv.DictReader(file)
        require_rule_columns(reader.fieldnames or [])
        rows = [{name: cell or None for name, cell in row.items()} for row in reader]
    for rule_id, row in enumerate(rows, 1):
        row["rule_id"] = rule_id
        row["priority"] = int(float(row["priority"])) if row.get("priority") else None
        row["new_value"] = "" if row.get("new_value") == "''" else row.get("new_value")
    return active_rules(rows)


def _parse_dataset_config(
    config_id: int, name: str, settings: Mapping[str, Any]
) -> DatasetConfig:
    rules_path = settings.get("cleaning_rules")
    rule_set = rules_path and Path(rules_path).name.removesuffix(".csv")
    overrides = {"config_id": config_id, "config_name": name, "rule_set": rule_set}
    return build_setting(DatasetConfig, {**settings, **overrides})


def _read_yaml(path: Path) -> dict[str, Any]:
    return yaml.safe_load(path.read_text("utf-8")) or {}
