"""In-memory tables stored as lists of dictionaries, and dataset config lookups."""

import math
from collections import defaultdict
from fnmatch import fnmatchcase
from functools import cache
from typing import NamedTuple

import pyarrow.parquet as pq

from tests.plain.values import nulls_last_key

DATASETS = ("households", "individuals", "visits")
TYPE_NAMES = {"int32": "int", "int64": "bigint", "timestamp[us]": "timestamp_ntz"}


class Table(NamedTuple):
    types: dict
    rows: list


@cache
def load(data_dir, name):
    arrow_table = pq.read_table(f"{data_dir}/{name}.parquet")
    types = {
        field.name: TYPE_NAMES.get(str(field.type), str(field.type))
        for field in arrow_table.schema
    }
    rows = [
        {
            key: None if isinstance(cell, float) and math.isnan(cell) else cell
            for key, cell in row.items()
        }
        for row in arrow_table.to_pylist()
    ]
    return Table(types, rows)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def fits(config, dataset):
    return config["file_pattern"] is not None and fnmatchcase(
        f"{dataset}.csv", config["file_pattern"]
    )


def find_config(data_dir, dataset, setting):
    configs = sorted(
        load(data_dir, "dataset_configs").rows, key=lambda config: config["config_id"]
    )
    return next(
        (config for config in configs if fits(config, dataset) and config[setting]), {}
    )


def suite_name(data_dir, dataset):
    return find_config(data_dir, dataset, "validation_suite").get("validation_suite")


def rule_set_name(data_dir, dataset):
    return find_config(data_dir, dataset, "rule_set").get("rule_set", "default_rules")


def suite(data_dir, name):
    checks = [
        check for check in load(data_dir, "expectations").rows if check["suite"] == name
    ]
    return sorted(checks, key=lambda check: check["expectation_id"])


def is_active(row):
    return (row["active"] or "").upper() == "TRUE"


def rule_set(data_dir, name):
    rules = [
        r
        for r in load(data_dir, "cleaning_rules").rows
        if r["rule_set"] == name and is_active(r)
    ]
    return sorted(
        rules, key=lambda rule: nulls_last_key(rule["priority"], rule["rule_id"])
    )


def rules_for_dataset(data_dir, dataset):
    return rule_set(data_dir, rule_set_name(data_dir, dataset))
