"""Test that audit entries list exactly the first changes without sorting entire partitions."""

import pytest
from fieldcheck.operators.rules import Rule
from fieldcheck.queries import cleaning
from fieldcheck.storage.warehouse import Warehouse

RULES = [Rule("t", "upper", rule_id=i) for i in (1, 2, 3)]
VALUE_COLUMNS = ("old_number", "old_text", "new_number", "new_text")
KEY_EXPRESSIONS = {
    "falling": ["-id"],
    "all null": ["bigint(NULL)"],
    "text": ["array('z', 'Z', 'é', '～', '😀', NULL)[int(id % 1201 % 6)] || id % 997"],
    "mostly NaN": [
        "CASE WHEN id % 601 = 0 THEN -id WHEN id % 7 > 0 THEN double('NaN') END"
    ],
    "compound": [
        "nullif(id % 11, 0) > 5",
        "timestamp_seconds(id % 13)",
        "decimal(id % 101)",
    ],
    "nested": ["array(nullif(id % 11, 0), -id)"],
    "collated": ["collate(IF(id % 7 = 0, 'a', 'B') || id, 'UTF8_LCASE')"],
}
QUERIES = [
    cleaning.clean_all_datasets,
    cleaning.clean_audit_report,
    cleaning.clean_audit_sample,
]


@pytest.fixture
def fixed_plans(spark):
    """Disable adaptive query execution so physical plans can be inspected after they run."""
    original_setting = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", False)
    yield
    spark.conf.set("spark.sql.adaptive.enabled", original_setting)


def create_audit_trail(spark, num_rows, num_partitions, key_exprs):
    """Build an audit trail with two frequent rules, one rare rule, and many null and tied values."""
    fields = ", ".join(f"{expr} AS `key.{i}`" for i, expr in enumerate(key_exprs))
    return spark.range(0, num_rows, 1, num_partitions).selectExpr(
        f"struct({fields}) AS row_key",
        "int(id % 2 + 1) AS pass_no",
        "CASE WHEN id % 1001 = 0 THEN 3 WHEN id % 3 = 0 THEN 2 ELSE 1 END AS step_no",
        "CASE id % 499 WHEN 0 THEN double('NaN') WHEN 1 THEN -1.5D END AS old_number",
        "CASE id % 307 WHEN 0 THEN '😀' WHEN 1 THEN '～' WHEN 2 THEN '' END AS old_text",
        "double(nullif(id % 5, 0)) AS new_number",
        "string(nullif(id % 17, 0)) AS new_text",
    )


def walk_plan(plan):
    """Return the plan's nodes in pre-order."""
    children = plan.children()
    return [
        plan,
        *(
            node
            for i in range(children.size())
            for node in walk_plan(children.apply(i))
        ),
    ]


def get_executed_sorts(df):
    """Execute the DataFrame and return the Sort nodes in its physical plan."""
    df.collect()
    nodes = walk_plan(df._jdf.queryExecution().executedPlan())
    return [node for node in nodes if node.nodeName() == "Sort"]


def find_first_metric(plan, *names):
    """Return the value of the first metric matching any of `names`, visiting nodes in pre-order."""
    node_metrics = (node.metrics() for node in walk_plan(plan))
    return next(
        m.apply(name).value()
        for m in node_metrics
        for name in names
        if m.contains(name)
    )


@pytest.mark.parametrize("query", QUERIES)
def test_sorts_only_changes_listed_in_entries(
    spark, small_dir, monkeypatch, fixed_plans, query
):
    original_write, written_dfs = Warehouse.write, []

    def capture_write(self, df, table, **partition):
        if table == "audit_entries":
            written_dfs.append(df)
        return original_write(self, df, table, **partition)

    monkeypatch.setattr(Warehouse, "write", capture_write)
    query(spark, small_dir)
    assert written_dfs
    for entries_df in written_dfs:
        listed_count = sum(
            len(entry.first_rows) for entry in entries_df.select("first_rows").collect()
        )
        metric_names = ("numOutputRows", "pythonNumRowsReceived")
        assert (
            max(
                find_first_metric(sort, *metric_names)
                for sort in get_executed_sorts(entries_df)
            )
            == listed_count
        )
