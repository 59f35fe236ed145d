"""Row-level release: publish a dataset's usable rows and quarantine the rest.

This is an alternative to the quality gate, which can block an entire run for a few invalid rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from fieldcheck.operators.cleaning import CleaningPlan
from fieldcheck.operators.validation import FLAG_COLUMNS, Validation
from fieldcheck.runtime.concurrency import run_concurrently
from fieldcheck.runtime.control import create_control_df
from fieldcheck.sources.project import Project
from fieldcheck.storage.publications import DatasetCopy, PublicationStore, Version
from fieldcheck.storage.warehouse import Warehouse

_QUARANTINE_CONDITION = "coalesce(validation_severity IN ('critical', 'error'), FALSE)"
_COUNTS_SCHEMA = (
    "rows_read bigint, repeated bigint, quarantined bigint, released bigint"
)


def release_usable_rows(
    df: DataFrame,
    dataset: str,
    rule_set: str,
    suite: str,
    project: Project,
    warehouse: Warehouse,
    run_ts: str,
) -> DataFrame:
    """Deduplicate, clean and validate a dataset, then publish rows that pass or have only warnings.

    Only exact duplicates are dropped. Rows with critical or error severity are written to
    ``quarantined_rows`` with their failure reasons, and ``release_counts`` accounts for every
    input row. Returns the released rows with their ``warning_count``.
    """
    spark = warehouse.spark
    partition = {"run_ts": run_ts, "dataset": dataset}
    cleaning_plan = CleaningPlan(df.distinct(), project.rules(rule_set))
    input_count, cleaned_df = run_concurrently(
        spark,
        df.count,
        lambda: warehouse.write(cleaning_plan.cleaned(), "cleaned", **partition),
    )
    flagged_df = Validation(cleaned_df, project.checks(suite)).flagged()
    released_df = flagged_df.filter(f"NOT {_QUARANTINE_CONDITION}").selectExpr(
        f"* EXCEPT ({', '.join(FLAG_COLUMNS)})", "failure_count AS warning_count"
    )
    distinct_count, quarantined_count = run_concurrently(
        spark,
        cleaned_df.count,
        lambda: warehouse.write(
            flagged_df.filter(_QUARANTINE_CONDITION), "quarantined_rows", **partition
        ).count(),
    )
    counts = {
        "rows_read": input_count,
        "repeated": input_count - distinct_count,
        "quarantined": quarantined_count,
        "released": distinct_count - quarantined_count,
    }
    counts_df = create_control_df(spark, [counts], _COUNTS_SCHEMA)
    dataset_copy = DatasetCopy(
        dataset, run_ts, counts["released"], len(released_df.columns)
    )
    store = PublicationStore(warehouse)
    publish_event, _ = run_concurrently(
        spark,
        lambda: store.publish(
            Version.of(run_ts, [dataset_copy]), lambda _: released_df
        ),
        lambda: warehouse.write(counts_df, "release_counts", **partition),
    )
    return store.read_live()[dataset] if publish_event.success else released_df
