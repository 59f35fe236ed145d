"""Fieldwork metrics for supervisors: submission volume, GPS coverage and staff performance."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions import parsing
from fieldcheck.functions.quoting import identifier, literal, struct, typed
from fieldcheck.operators.lookup import Lookup
from fieldcheck.operators.normalize import with_pushdown_barrier_column
from fieldcheck.operators.ranking import with_running_total
from fieldcheck.operators.scoring import dataset_title_expr

TIME_COLUMN = "submissiondate"
VISIT_TIME_COLUMN = "submission_date"
POSITION_COLUMNS = ("gps_latitude", "gps_longitude")
HAS_POSITION = "gps_latitude IS NOT NULL AND gps_longitude IS NOT NULL"
GRID_CELLS_PER_DEGREE = 16


def submission_time_expr(rows: DataFrame, column: str = TIME_COLUMN) -> str:
    """Build the submission timestamp expression; null if unparseable or the column is missing."""
    dtype = dict(rows.dtypes).get(column)
    if dtype == "string":
        return parsing.parse_timestamp(identifier(column))
    if dtype in ("date", "timestamp", "timestamp_ntz"):
        return f"CAST({identifier(column)} AS TIMESTAMP_NTZ)"
    return typed(None, "timestamp_ntz")


def filter_submitted_before(rows: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows submitted before the cutoff, along with those that have no valid timestamp."""
    column = TIME_COLUMN if TIME_COLUMN in rows.columns else VISIT_TIME_COLUMN
    return rows.filter(
        f"coalesce({submission_time_expr(rows, column)} < {literal(cutoff)}, TRUE)"
    )


def dataset_stats_expr(rows: DataFrame) -> str:
    """Build an aggregate for row and column counts and the first and last submission times."""
    return struct(
        records="count(*)",
        column_count=str(len(rows.columns)),
        first_submission=f"min({submission_time_expr(rows)})",
        last_submission=f"max({submission_time_expr(rows)})",
    )


def extent(rows: DataFrame) -> DataFrame:
    """Return the ``dataset_stats_expr`` metrics as a single row."""
    return rows.selectExpr(f"{dataset_stats_expr(rows)} AS figures").select("figures.*")


def format_dataset_stats(dataset_stats: DataFrame) -> DataFrame:
    """Format dataset statistics for the dashboard. Requires a ``dataset`` column."""
    return dataset_stats.selectExpr(
        f"{dataset_title_expr('dataset')} AS dataset_title",
        "records",
        "column_count",
        # Avoid date_format, which applies the session time zone and its DST transitions.
        "coalesce(left(string(last_submission), 16), 'N/A') AS latest_submission",
    )


def build_overview(dataset_stats: DataFrame) -> DataFrame:
    """Aggregate dataset statistics into one row. ``survey_days`` counts started 24-hour periods."""
    return dataset_stats.selectExpr(
        "coalesce(sum(records), 0) AS total_records",
        "count(*) AS active_datasets",
        "min(first_submission) AS first_submission",
        "max(last_submission) AS last_submission",
    ).selectExpr(
        "*", "extract(DAY FROM last_submission - first_submission) + 1L AS survey_days"
    )


def submission_times(rows: DataFrame) -> DataFrame:
    """Return the valid submission timestamps as ``submitted_at``."""
    timestamped = with_pushdown_barrier_column(
        rows, "_time", submission_time_expr(rows)
    )
    return timestamped.filter("_time IS NOT NULL").selectExpr("_time AS submitted_at")


def daily_submissions(submissions: DataFrame) -> DataFrame:
    """Count ``submission_times`` rows by an added ``dataset`` column and day. Supports streams."""
    return submissions.groupBy(
        "dataset", F.expr("date(submitted_at) AS submission_day")
    ).agg(
        F.expr("count(*) AS submissions"),
        F.expr("max(submitted_at) AS last_submission"),
    )


def select_non_null_positions(visits: DataFrame) -> DataFrame:
    """Select ids and coordinates where both coordinates are non-null, without range checks."""
    id_columns = [
        name for name in ("visit_id", "household_id") if name in visits.columns
    ]
    return visits.filter(HAS_POSITION).select(*id_columns, *POSITION_COLUMNS)


def position_coverage_expr(visits: DataFrame) -> str:
    """Build an aggregate for the percentage of rows with coordinates and their mean accuracy."""
    dtypes = dict(visits.dtypes)
    latitude, longitude, accuracy = (
        (
            parsing.parse_double(name)
            if dtypes.get(name) == "string"
            else _column_or_null(visits, name, "double")
        )
        for name in (*POSITION_COLUMNS, "gps_accuracy")
    )
    has_position = f"{latitude} IS NOT NULL AND {longitude} IS NOT NULL"
    return struct(
        total_rows="count(*)",
        valid_rows=f"count_if({has_position})",
        coverage_pct=f"try_divide(100 * count_if({has_position}), count(*))",
        mean_accuracy=f"avg({accuracy}) FILTER (WHERE {has_position})",
    )


def position_coverage(visits: DataFrame) -> DataFrame:
    """Return the ``position_coverage_expr`` metrics as a single row."""
    return visits.selectExpr(f"{position_coverage_expr(visits)} AS figures").select(
        "figures.*"
    )


def build_position_grid(
    visits: DataFrame, cells_per_degree: int = GRID_CELLS_PER_DEGREE
) -> DataFrame:
    """Bin valid coordinates into grid cells so that a map scales to any number of points."""
    return (
        visits.filter(
            "gps_latitude BETWEEN -90 AND 90 AND gps_longitude BETWEEN -180 AND 180"
        )
        .groupBy(
            F.expr(f"int(floor(gps_latitude * {cells_per_degree:d})) AS cell_row"),
            F.expr(f"int(floor(gps_longitude * {cells_per_degree:d})) AS cell_col"),
        )
        .agg(
            F.expr("count(*) AS points"),
            F.expr("count(DISTINCT household_id) AS households_seen"),
            F.expr("avg(IF(gps_accuracy >= 0, gps_accuracy, NULL)) AS mean_accuracy"),
        )
    )


def summarize_enumerators(visits: DataFrame) -> DataFrame:
    """Return each enumerator's count of visits with a household id and submission time range."""
    submitted_at = submission_time_expr(visits, VISIT_TIME_COLUMN)
    household_id = _column_or_null(visits, "household_id", "bigint")
    return (
        visits.filter("enumerator IS NOT NULL")
        .groupBy("enumerator")
        .agg(
            F.expr(f"count({household_id}) AS total_submissions"),
            F.expr(f"min({submitted_at}) AS first_submission"),
            F.expr(f"max({submitted_at}) AS last_submission"),
        )
    )


def aggregate_by_submitter(flagged_households: DataFrame) -> DataFrame:
    """Aggregate volume and failures per submitter from household rows with validation flags."""
    return (
        flagged_households.filter("submittername IS NOT NULL")
        .groupBy("submittername")
        .agg(
            F.expr("count(*) AS submissions"),
            F.expr("count(DISTINCT household_id) AS households_seen"),
            F.expr(
                f"count(DISTINCT date({submission_time_expr(flagged_households)})) AS active_days"
            ),
            F.expr("count_if(failure_count > 0) AS failed_rows"),
            F.expr("count_if(validation_severity = 'critical') AS critical_rows"),
        )
        .selectExpr("*", "100 * failed_rows / submissions AS failed_pct")
    )


def rank_by_failure_rate(totals: DataFrame) -> DataFrame:
    """Add ``failure_rank`` to ``aggregate_by_submitter`` output: 1 is worst, ties share a rank."""
    rate_counts = with_running_total(
        totals.groupBy("failed_pct").count(), "failed_pct", "count"
    )
    ranks = rate_counts.selectExpr(
        "failed_pct", "weight_total - weight_before - count + 1 AS failure_rank"
    )
    return Lookup(ranks, ["failed_pct"]).attach(totals)


def _column_or_null(rows: DataFrame, name: str, dtype: str) -> str:
    return name if name in rows.columns else typed(None, dtype)
