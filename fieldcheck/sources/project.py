"""Load project settings: dataset configs, validation suites and cleaning rules.

These tables are maintained by hand, so they are small and are collected to the driver once per job.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, fields
from typing import Any, TypeVar

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators.checks import Check
from fieldcheck.operators.routing import (
    DEFAULT_RULE_SET,
    DatasetConfig,
    find_matching_config,
)
from fieldcheck.operators.rules import Rule
from fieldcheck.operators.scoring import MINIMUM_PASS_RATE
from fieldcheck.operators.validation import ADMIN_COLUMNS
from fieldcheck.runtime.concurrency import run_per_key, run_concurrently
from fieldcheck.runtime.control import collect_bounded
from fieldcheck.sources.tables import DATASETS, read_table, read_tables

_REQUIRED_RULE_COLUMNS = ("variable", "rule_type", "active")

T = TypeVar("T")

logger = logging.getLogger(__name__)


class SettingsError(ValueError):
    """Raised when the project settings are invalid."""


@dataclass(frozen=True)
class Project:
    """A project's validation and cleaning settings. Checks and rules are already sorted."""

    configs: Sequence[DatasetConfig] = ()
    suites: Mapping[str, Sequence[Check]] = field(default_factory=dict)
    rule_sets: Mapping[str, Sequence[Rule]] = field(default_factory=dict)
    default_rule_set: str = DEFAULT_RULE_SET
    minimum_pass_rate: float = MINIMUM_PASS_RATE
    admin_columns: Sequence[str] = ADMIN_COLUMNS

    def suite_of(self, dataset: str) -> str | None:
        """Return the name of the dataset's validation suite, or None if it is not validated."""
        config = find_matching_config(self.configs, dataset, "validation_suite")
        return config.validation_suite if config else None

    def rule_set_of(self, dataset: str) -> str:
        """Return the name of the dataset's rule set, falling back to the default."""
        config = find_matching_config(self.configs, dataset, "rule_set")
        return config.rule_set if config else self.default_rule_set

    def row_key_of(self, dataset: str, columns: Sequence[str]) -> list[str]:
        """Return the audit trail key columns: the primary key, else the submission ID, if any."""
        config = find_matching_config(self.configs, dataset, "primary_key")
        if config and set(config.primary_key) <= set(columns):
            return list(dict.fromkeys(config.primary_key))
        return [
            name for name in columns if name.lower().rpartition("/")[2] == "instanceid"
        ]

    def text_columns_of(self, dataset: str) -> set[str]:
        """Return the columns that must stay strings because cleaning rules need their raw text."""
        return {
            rule.variable
            for rule in self.rules(self.rule_set_of(dataset))
            if rule.needs_text
        }

    def missing_datasets(self, datasets: Collection[str]) -> list[str]:
        """Return the names of required configs that match none of the datasets."""
        required = (config for config in self.configs if config.required)
        return [
            config.config_name
            for config in required
            if not any(map(config.fits, datasets))
        ]

    def checks(self, suite: str | None) -> Sequence[Check]:
        """Return a suite's checks, or an empty sequence if the suite is unknown."""
        return self.suites.get(suite, ())

    def rules(self, rule_set: str) -> Sequence[Rule]:
        """Return a rule set's active rules. If it is unknown, log a warning and return no rules."""
        if rule_set not in self.rule_sets:
            logger.warning(
                "there is no rule set %s, so its datasets stay as they are", rule_set
            )
        return self.rule_sets.get(rule_set, ())


def read_project(spark: SparkSession, data_dir: str, *field_names: str) -> Project:
    """Read all settings tables in a data directory, or only the named ``Project`` fields."""
    loaders = {
        "configs": ("dataset_configs", load_configs),
        "suites": ("expectations", load_suites),
        "rule_sets": ("cleaning_rules", load_rule_sets),
    }

    def load_field(field_name: str):
        table_name, loader = loaders[field_name]
        return loader(read_table(spark, data_dir, table_name))

    return Project(**run_per_key(spark, field_names or loaders, load_field))


def read_inputs(
    spark: SparkSession,
    data_dir: str,
    field_names: Sequence[str],
    tables: Sequence[str] = DATASETS,
) -> tuple[Project, dict[str, DataFrame]]:
    """Read the named ``Project`` fields and a job's input tables concurrently."""
    project, dfs = run_concurrently(
        spark,
        lambda: read_project(spark, data_dir, *field_names),
        lambda: read_tables(spark, data_dir, *tables),
    )
    return project, dfs


def load_configs(table: DataFrame) -> list[DatasetConfig]:
    """Load dataset configs from a table, sorted by ``config_id``."""
    rows = sorted(
        collect_bounded(table, "dataset configs"), key=lambda row: row.config_id
    )
    return [build_setting(DatasetConfig, row.asDict()) for row in rows]


def load_suites(table: DataFrame) -> dict[str, list[Check]]:
    """Load checks from an expectations table, grouped by suite and sorted by ``expectation_id``."""
    suites = defaultdict(list)
    for row in sorted(
        collect_bounded(table, "checks"), key=lambda row: row.expectation_id
    ):
        suites[row.suite].append(build_setting(Check, row.asDict()))
    return dict(suites)


def load_rule_sets(table: DataFrame) -> dict[str, list[Rule]]:
    """Load the active rules from a rule table, grouped by rule set."""
    require_rule_columns(table.columns)
    rows_by_rule_set = defaultdict(list)
    for row in collect_bounded(table, "cleaning rules"):
        rows_by_rule_set[row.rule_set].append(row.asDict())
    return {name: active_rules(rows) for name, rows in rows_by_rule_set.items()}


def require_rule_columns(columns: Sequence[str]) -> None:
    """Raise ``SettingsError`` if a rule sheet is missing a required column."""
    if missing := [name for name in _REQUIRED_RULE_COLUMNS if name not in columns]:
        raise SettingsError(f"the rule sheet lacks the columns {', '.join(missing)}")


def active_rules(rows: Iterable[Mapping[str, Any]]) -> list[Rule]:
    """Return the active rules, sorted by ascending priority (nulls last), then by rule ID."""
    rules = (
        build_setting(Rule, row) for row in rows if str(row["active"]).upper() == "TRUE"
    )
    return sorted(
        rules, key=lambda rule: (rule.priority is None, rule.priority, rule.rule_id)
    )


def build_setting(setting_cls: type[T], values: Mapping[str, Any]) -> T:
    """Build a settings dataclass from a mapping, using defaults for null or missing values."""
    kwargs = {f.name: values.get(f.name) for f in fields(setting_cls)}
    return setting_cls(
        **{name: value for name, value in kwargs.items() if value is not None}
    )
