"""Dashboard tables and data profiling reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from fieldcheck.operators import monitoring, profile, roster
from fieldcheck.operators.linkage import link_respondents
from fieldcheck.plans.dashboard import refresh_dashboard
from fieldcheck.runtime.control import union_with_label
from fieldcheck.sources.project import read_inputs
from fieldcheck.sources.tables import DATASETS, read_table, read_tables
from fieldcheck.storage.warehouse import Warehouse

ID_COLUMNS = {
    "households": ("instanceid", "household_id"),
    "individuals": ("respondent_id", "household_id", "phone"),
    "visits": ("visit_id", "household_id"),
}
MEASURED_COLUMNS = {
    "households": ("household_income_last_month", "num_household_members"),
    "individuals": ("age",),
    "visits": ("gps_accuracy",),
}
FREE_TEXT_COLUMNS = {"individuals": ("full_name", "occupation", "area_code", "phone")}


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all dashboard tables and return the data for the overview card."""
    project, datasets = read_inputs(spark, data_dir, ["configs", "suites"])
    return refresh_dashboard(datasets, project, Warehouse(spark, output_dir))


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dataset's size and latest submission time."""
    return monitoring.format_dataset_stats(
        _report_per_dataset(spark, data_dir, monitoring.extent)
    )


def daily_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count household and individual submissions per day for the trend chart."""
    times_df = _report_per_dataset(
        spark, data_dir, monitoring.submission_times, ["households", "individuals"]
    )
    return monitoring.daily_submissions(times_df).drop("last_submission")


def dataset_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value rate of each dataset."""
    return _report_per_dataset(spark, data_dir, profile.completeness)


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report exact duplicate rows in each dataset."""
    return _report_per_dataset(spark, data_dir, profile.duplicate_rows)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and sparsity for every column of every dataset."""
    return _report_per_dataset(spark, data_dir, profile.column_profile)


def approx_key_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uniqueness of ID columns as a cheap check for large-scale duplication."""
    return _report_on_columns(spark, data_dir, profile.estimated_uniqueness, ID_COLUMNS)


def approx_range_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of numeric answers to help choose bounds for checks and clamp rules."""
    return _report_on_columns(
        spark, data_dir, profile.estimated_percentiles, MEASURED_COLUMNS
    )


def approx_frequent_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unusually frequent free-text answers, such as placeholder phone numbers."""
    return _report_on_columns(
        spark, data_dir, profile.frequent_values, FREE_TEXT_COLUMNS
    ).drop("dataset")


def gps_valid_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return visits with non-null GPS coordinates for plotting on the map."""
    return monitoring.select_non_null_positions(read_table(spark, data_dir, "visits"))


def gps_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize GPS coverage and accuracy across visits."""
    return monitoring.position_coverage(read_table(spark, data_dir, "visits"))


def gps_grid_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and households per grid cell, for maps that cannot render every point."""
    return monitoring.build_position_grid(read_table(spark, data_dir, "visits"))


def enumerator_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enumerator's submission count and first and last submission times."""
    return monitoring.summarize_enumerators(read_table(spark, data_dir, "visits"))


def roster_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each household's declared size with its roster and report orphaned household IDs."""
    return roster.check_roster_consistency(**read_tables(spark, data_dir, *DATASETS))


def link_repeat_respondents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link respondent IDs for the same person by transitively matching shared phone numbers."""
    return link_respondents(read_table(spark, data_dir, "individuals"))


def _report_per_dataset(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[DataFrame], DataFrame],
    names: Sequence[str] = DATASETS,
) -> DataFrame:
    datasets = read_tables(spark, data_dir, *names)
    return union_with_label({name: report(df) for name, df in datasets.items()})


def _report_on_columns(
    spark: SparkSession,
    data_dir: str,
    report: Callable[[DataFrame, Sequence[str]], DataFrame],
    columns: Mapping[str, Sequence[str]],
) -> DataFrame:
    datasets = read_tables(spark, data_dir, *columns)
    return union_with_label(
        {name: report(df, columns[name]) for name, df in datasets.items()}
    )
