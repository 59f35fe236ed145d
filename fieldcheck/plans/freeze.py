"""Stage exports with frozen schemas to keep each form's column types stable across runs.

Tables written: ``frozen_schemas`` (append-only); ``typed_records``, partitioned by form; and
``schema_drift``, ``rejected_values`` and ``typed_quarantine``. Restaging a run overwrites only that
run's rows.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame, Row

from fieldcheck.functions import parsing
from fieldcheck.functions.quoting import identifier, literal
from fieldcheck.operators import drift
from fieldcheck.operators.exports import ParsedFiles, list_run_timestamps
from fieldcheck.operators.normalize import replace_columns
from fieldcheck.operators.records import records_by_position
from fieldcheck.runtime.checkpoints import checkpoint
from fieldcheck.runtime.concurrency import run_concurrently
from fieldcheck.runtime.control import collect_bounded
from fieldcheck.storage.warehouse import Warehouse


def stage_with_frozen_schemas(files_df: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Stage the runs in the given CSV files and return the schema drift report for all runs so far.

    A form without a stored schema uses the schema of its earliest run in the input. New columns are
    staged as strings. Dropped columns and unparseable values become null, and the unparseable
    values are saved to ``rejected_values``.
    """
    parsed_files = ParsedFiles(files_df, ["csv"])
    readable_df = parsed_files.readable()
    profile_df = checkpoint(drift.profile_columns(readable_df))
    new_schemas_df = drift.get_baseline_schemas(profile_df)
    stored_schemas_df = warehouse.read_appended("frozen_schemas")
    if stored_schemas_df is not None:
        new_schemas_df = new_schemas_df.join(stored_schemas_df, "form_id", "anti")
    if stored_schemas_df is None or not new_schemas_df.isEmpty():
        warehouse.append(new_schemas_df, "frozen_schemas")
    schemas_df = warehouse.read_appended("frozen_schemas")

    overwrite_runs = partial(
        warehouse.write, only=("run_ts", list_run_timestamps(parsed_files.manifest()))
    )

    def stage_form(form_id: str, columns: Sequence[Row]) -> None:
        form_files_df = readable_df.filter(f"form_id = {literal(form_id)}")
        overwrite_runs(
            _parse_typed_records(form_files_df, columns), "typed_records", form=form_id
        )

    observed_df = profile_df.select("form_id", "column_name").distinct()
    form_schemas_df = schemas_df.join(observed_df, "form_id", "semi")
    columns = collect_bounded(
        form_schemas_df.join(observed_df, observed_df.columns, "full"), "columns"
    )
    columns.sort(
        key=lambda c: (c.form_id, c.position is None, c.position, c.column_name)
    )
    run_concurrently(
        warehouse.spark,
        lambda: overwrite_runs(
            drift.find_rejected_values(readable_df, schemas_df), "rejected_values"
        ),
        lambda: overwrite_runs(parsed_files.rejected(), "typed_quarantine"),
        *(
            partial(stage_form, form_id, list(group))
            for form_id, group in groupby(columns, lambda c: c.form_id)
        ),
    )
    overwrite_runs(
        drift.build_drift_report(profile_df, schemas_df),
        "schema_drift",
        partition_by=["run_ts"],
    )
    return warehouse.read("schema_drift")


def _parse_typed_records(files_df: DataFrame, columns: Sequence[Row]) -> DataFrame:
    """Parse a form's files into typed records, keeping ``run_ts``.

    Headers that are empty or collide under Spark's case-insensitive resolution get a hash suffix.
    """
    columns_by_name, used_names = {}, {"run_ts"}
    for column in columns:
        name = column.column_name
        if not name or name.lower() in used_names:
            name += f"_{zlib.crc32(name.encode()):08x}"
        columns_by_name[name] = column
        used_names.add(name.lower())
    position_exprs = {
        name: f"int(array_position(header, {literal(column.column_name)})) - 1"
        for name, column in columns_by_name.items()
    }
    parse_exprs = {
        name: parsing.parse_strict(identifier(name), column.frozen_type)
        for name, column in columns_by_name.items()
        if column.frozen_type in parsing.INFERRED_TYPES
    }
    return replace_columns(
        records_by_position(files_df, "csv", position_exprs, keep=["run_ts"]),
        parse_exprs,
    )
