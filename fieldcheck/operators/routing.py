"""Resolve a dataset's validation suite, rule set and primary key from the first matching config."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame

from fieldcheck.functions.patterns import glob_to_regex
from fieldcheck.functions.quoting import array, literal, struct, typed
from fieldcheck.functions.text import matches

DEFAULT_RULE_SET = "default_rules"

# File patterns match the dataset's file name, including the extension.
_EXTENSION = ".csv"


@dataclass(frozen=True)
class DatasetConfig:
    """Settings for datasets matching a glob pattern. Unset values fall back to later configs."""

    config_id: int
    config_name: str
    file_pattern: str | None = None
    validation_suite: str | None = None
    rule_set: str | None = None
    required: bool = False
    primary_key: Sequence[str] = ()

    def fits(self, dataset: str) -> bool:
        """Return whether the pattern matches the dataset's full file name (case-sensitive)."""
        return fnmatchcase(dataset + _EXTENSION, self.file_pattern or "")

    def fits_column(self, dataset_column: str) -> str:
        """Build the SQL equivalent of ``fits`` for a column of dataset names."""
        file_name = f"concat({dataset_column}, {literal(_EXTENSION)})"
        return matches(file_name, glob_to_regex(self.file_pattern or ""))


def find_matching_config(
    configs: Sequence[DatasetConfig], dataset: str, setting: str
) -> DatasetConfig | None:
    """Return the first config that matches the dataset and defines ``setting``, or None."""
    return next((c for c in configs if getattr(c, setting) and c.fits(dataset)), None)


def route_datasets(datasets: DataFrame, configs: Sequence[DatasetConfig]) -> DataFrame:
    """Add ``validation_suite`` (null if not validated) and ``rule_set`` for each ``dataset``."""

    def setting_expr(setting: str, default: str | None) -> str:
        candidates = [
            f"IF({config.fits_column('dataset')}, {literal(getattr(config, setting))}, NULL)"
            for config in configs
            if getattr(config, setting)
        ]
        return f"coalesce({', '.join([*candidates, typed(default, 'string')])}) AS {setting}"

    return datasets.selectExpr(
        "*",
        setting_expr("validation_suite", None),
        setting_expr("rule_set", DEFAULT_RULE_SET),
    )


def count_required_matches(
    datasets: DataFrame, configs: Sequence[DatasetConfig]
) -> DataFrame:
    """Count the datasets matching each required config. Expects distinct ``dataset`` values."""
    counts = array(
        struct(
            config_id=literal(config.config_id),
            config_name=literal(config.config_name),
            arrived_forms=f"count_if({config.fits_column('dataset')})",
        )
        for config in configs
        if config.required
    )
    schema = (
        "ARRAY<STRUCT<config_id: BIGINT, config_name: STRING, arrived_forms: BIGINT>>"
    )
    return (
        datasets.selectExpr(f"CAST({counts} AS {schema}) AS counts")
        .selectExpr("inline(counts)")
        .selectExpr("*", "arrived_forms > 0 AS present")
    )
