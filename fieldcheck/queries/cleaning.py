"""Apply the project's cleaning rules and manual corrections, and report on the changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldcheck.operators.audit import ChangeCounts, audit_entries
from fieldcheck.operators.cleaning import DEFAULT_MAX_PASSES, CleaningPlan
from fieldcheck.operators.corrections import Corrections
from fieldcheck.operators.normalize import cast_string_columns
from fieldcheck.operators.rules import Rule
from fieldcheck.plans import clean
from fieldcheck.queries import DEFAULT_RUN_TS
from fieldcheck.runtime.concurrency import run_per_key
from fieldcheck.runtime.control import union_with_label
from fieldcheck.runtime.partitions import repartition_for_parallelism
from fieldcheck.sources import schemas
from fieldcheck.sources.project import load_rule_sets, read_inputs
from fieldcheck.sources.tables import read_table, read_tables
from fieldcheck.storage.warehouse import Warehouse

RULE_SETS = {"households": "household_rules", "individuals": "individual_rules"}
ID_COLUMNS = {"households": ["instanceid"], "individuals": ["respondent_id"]}
EXTENDED_MAX_PASSES = 12

_RULE_ROUTING_SECTIONS = ("configs", "rule_sets")
_AUDIT_VALUE_COLUMNS = ("old_text", "new_text", "old_number", "new_number")


def clean_households(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Clean the households dataset and store it with an audit trail and a summary."""
    return _clean_and_store(spark, data_dir, output_dir, run_ts, "households")


def clean_individuals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Clean and store the individuals dataset, then cast its hour and date columns."""
    cleaned_df = _clean_and_store(spark, data_dir, output_dir, run_ts, "individuals")
    return cast_string_columns(cleaned_df, schemas.CLEANED_INDIVIDUALS)


def clean_all_datasets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Clean and store every dataset with its routed rules, and summarize the run."""
    project, datasets = read_inputs(spark, data_dir, _RULE_ROUTING_SECTIONS)
    warehouse = Warehouse(spark, output_dir)
    return clean.clean_command(datasets, project, warehouse, run_ts).drop("error")


def clean_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each dataset's cleaning rules in execution order without applying them."""
    project, datasets = read_inputs(spark, data_dir, _RULE_ROUTING_SECTIONS)
    return clean.cleaning_plan(datasets, project)


def preview_rule_edit(
    spark: SparkSession, data_dir: str, draft_rules_df: DataFrame | None = None
) -> DataFrame:
    """Preview which cleaned values draft rules would change. The default activates all rules."""
    project, datasets = read_inputs(spark, data_dir, _RULE_ROUTING_SECTIONS)
    if draft_rules_df is None:
        draft_rules_df = read_table(spark, data_dir, "cleaning_rules").withColumn(
            "active", F.lit("TRUE")
        )
    return clean.preview_edit(datasets, project, load_rule_sets(draft_rules_df))


def clean_audit_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Clean every dataset and report each rule's old and new values from the stored audit."""
    project, datasets = read_inputs(spark, data_dir, _RULE_ROUTING_SECTIONS)
    warehouse = Warehouse(spark, output_dir)
    clean.clean_command(datasets, project, warehouse, run_ts)
    return clean.audit_report(warehouse, run_ts)


def clean_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cells changed per rule and pass to show how cleaning converges."""
    project, datasets = read_inputs(spark, data_dir, _RULE_ROUTING_SECTIONS)

    def count_changes(name: str) -> DataFrame:
        rules = project.rules(project.rule_set_of(name))
        changes_df = CleaningPlan(
            repartition_for_parallelism(datasets[name]), rules
        ).changes()
        return ChangeCounts.of(changes_df, DEFAULT_MAX_PASSES).by_rule(spark, rules)

    return union_with_label(run_per_key(spark, datasets, count_changes))


def clean_audit_cells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Store and return every household cell change with its rule, pass, and old and new values."""
    df, rules = _load_dataset_and_rules(spark, data_dir, "households")
    changes_df = CleaningPlan(df, rules).changes(["instanceid"])
    warehouse = Warehouse(spark, output_dir)
    audit_df = warehouse.write(
        changes_df, "audit_trail", run_ts=run_ts, dataset="households"
    )
    return audit_df.select(
        "row_key.instanceid", "pass_no", "rule_id", "variable", *_AUDIT_VALUE_COLUMNS
    )


def clean_audit_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Return the change count and up to five samples per rule and pass for individuals."""
    df, rules = _load_dataset_and_rules(spark, data_dir, "individuals")
    warehouse = Warehouse(spark, output_dir)
    partition = {"run_ts": run_ts, "dataset": "individuals"}
    audit_df = warehouse.write(
        CleaningPlan(df, rules).changes(["respondent_id"]), "audit_trail", **partition
    )
    entries_df = warehouse.write(
        audit_entries(audit_df, rules), "audit_entries", **partition
    )
    return entries_df.selectExpr("*", "inline(samples)").select(
        "pass_no",
        "rule_id",
        "sample_no",
        "variable",
        "cells_changed",
        "row_key.respondent_id",
        *_AUDIT_VALUE_COLUMNS,
    )


def clean_unsettled_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report household cells still changing after five passes, and whether they converge later."""
    df, rules = _load_dataset_and_rules(spark, data_dir, "households")
    cleaning_plan = CleaningPlan(df, rules, EXTENDED_MAX_PASSES)
    unconverged_df = cleaning_plan.cells_changed_after(
        DEFAULT_MAX_PASSES, ["instanceid"]
    )
    return unconverged_df.select(
        "row_key.instanceid", "variable", "last_pass", "changes", "settled"
    )


def apply_manual_corrections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_ts: str = DEFAULT_RUN_TS,
) -> DataFrame:
    """Apply the field offices' manual corrections to the households dataset."""
    households_df, corrections_df = read_tables(
        spark, data_dir, "households", "manual_corrections"
    ).values()
    warehouse = Warehouse(spark, output_dir)
    return clean.correct_dataset(
        households_df, "households", corrections_df, ["instanceid"], warehouse, run_ts
    )


def correction_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each correction's outcome: applied, overruled, unmatched, unusable or inactive."""
    households_df, corrections_df = read_tables(
        spark, data_dir, "households", "manual_corrections"
    ).values()
    return Corrections(households_df, corrections_df).outcomes()


def _load_dataset_and_rules(
    spark: SparkSession, data_dir: str, dataset: str
) -> tuple[DataFrame, Sequence[Rule]]:
    project, tables = read_inputs(spark, data_dir, ["rule_sets"], [dataset])
    return repartition_for_parallelism(tables[dataset]), project.rules(
        RULE_SETS[dataset]
    )


def _clean_and_store(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    run_ts: str,
    dataset: str,
) -> DataFrame:
    project, tables = read_inputs(spark, data_dir, ["rule_sets"], [dataset])
    warehouse = Warehouse(spark, output_dir)
    rule_set = RULE_SETS[dataset]
    summary = clean.clean_dataset(
        tables[dataset],
        dataset,
        rule_set,
        project,
        warehouse,
        run_ts,
        row_key=ID_COLUMNS[dataset],
    )
    clean.store_summaries([summary], warehouse, run_ts)
    return warehouse.read("cleaned", run_ts=run_ts, dataset=dataset)
