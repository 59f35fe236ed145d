"""Consistency checks across the household, individual and visit datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.operators.monitoring import submission_time_expr


def check_roster_consistency(
    households: DataFrame, individuals: DataFrame, visits: DataFrame
) -> DataFrame:
    """Compare each household's latest declared size with its distinct respondent count.

    Each table is aggregated to one row per household before joining. Distinct counts shuffle on
    both household and id, so a large collective household is spread across all tasks.
    """

    def aggregate_by_household(df: DataFrame, agg_expr: str) -> DataFrame:
        return (
            df.filter("household_id IS NOT NULL")
            .groupBy("household_id")
            .agg(F.expr(agg_expr))
        )

    timestamped = households.selectExpr(
        "*", f"{submission_time_expr(households)} AS submitted_at"
    )
    declared_sizes = aggregate_by_household(
        timestamped,
        "max(struct(submitted_at, instanceid, num_household_members)) AS latest",
    )
    member_counts = aggregate_by_household(
        individuals, "count(DISTINCT respondent_id) AS listed"
    )
    visit_counts = aggregate_by_household(visits, "count(DISTINCT visit_id) AS visited")
    return (
        declared_sizes.join(member_counts, "household_id", "full")
        .join(visit_counts, "household_id", "full")
        .selectExpr(
            "household_id",
            "latest.num_household_members AS declared_members",
            "coalesce(listed, 0) AS listed_members",
            "coalesce(visited, 0) AS visit_count",
            """CASE
                WHEN latest IS NULL THEN 'unknown_household'
                WHEN declared_members IS NULL OR declared_members < 1 THEN 'undeclared'
                WHEN listed_members = 0 THEN 'no_roster'
                WHEN listed_members = declared_members THEN 'match'
                ELSE 'mismatch' END AS status""",
        )
    )
