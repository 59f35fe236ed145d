"""Record linkage for respondents interviewed under multiple ids, based on shared phone numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.operators.components import connected_components
from fieldcheck.operators.lookup import Lookup
from fieldcheck.operators.normalize import with_pushdown_barrier_column
from fieldcheck.runtime.checkpoints import checkpoint

MIN_PHONE_DIGITS = 7


def link_respondents(individuals: DataFrame) -> DataFrame:
    """Return one row per ``respondent_id`` with its connected component's minimum id and size.

    Respondents who share a phone number are linked to the minimum id for that number rather than
    pairwise, so the edge count grows linearly instead of quadratically.
    """
    is_valid_phone = f"length(number) >= {MIN_PHONE_DIGITS} AND replace(number, left(number, 1)) != ''"
    respondents = individuals.filter("respondent_id IS NOT NULL")
    digits = "regexp_replace(phone, '[^0-9]+', '')"
    valid_phones = with_pushdown_barrier_column(respondents, "number", digits).filter(
        is_valid_phone
    )
    shared_phones = (
        valid_phones.groupBy("number")
        .agg(F.expr("min(respondent_id) AS hub"), F.expr("max(respondent_id) AS other"))
        .filter("hub < other")
        .drop("other")
    )
    edges = (
        Lookup(shared_phones, ["number"])
        .attach(valid_phones)
        .filter("hub < respondent_id")
    )
    members = checkpoint(
        connected_components(edges.selectExpr("hub AS a", "respondent_id AS b"))
    )
    component_stats = members.groupBy("component").agg(
        F.expr("min(node) AS person_id"), F.expr("count(*) AS group_size")
    )
    linked = (
        Lookup(component_stats, ["component"])
        .attach(members)
        .withColumnRenamed("node", "respondent_id")
    )
    return (
        respondents.select("respondent_id")
        .distinct()
        .join(linked, "respondent_id", "left")
        .selectExpr(
            "respondent_id",
            "coalesce(person_id, respondent_id) AS person_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
