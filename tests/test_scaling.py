"""Tests that force large-scale code paths on small data and check key physical plans."""

import random
from itertools import accumulate

import pytest

from fieldcheck.operators import components, linkage, lookup
from fieldcheck.operators.checks import UNIQUE, Check
from fieldcheck.operators.cleaning import CleaningPlan
from fieldcheck.operators.corrections import Corrections
from fieldcheck.operators.exports import ParsedFiles, build_file_manifest
from fieldcheck.operators.lookup import Lookup
from fieldcheck.operators.ranking import with_running_total
from fieldcheck.operators.validation import Validation, measure
from fieldcheck.runtime.control import collect_bounded
from fieldcheck.runtime.partitions import repartition_for_parallelism
from fieldcheck.sources.project import read_project
from fieldcheck.sources.tables import read_table
from tests.helpers import assert_rows_equal, create_df, get_physical_plan
from tests.plain import tables
from tests.plain.cleaning import apply_corrections
from tests.plain.validation import get_row_flags, validate


@pytest.fixture
def nothing_is_small(spark, monkeypatch):
    """Disable lookup broadcasts and AQE coalescing, and set the hot key threshold to 20 rows."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "HOT_KEY_ROWS", 20)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="module")
def project(spark, small_dir):
    return read_project(spark, small_dir)


def test_large_lookup_distributes_hot_keys_across_partitions(spark, nothing_is_small):
    keys = [None] * 100 + [7] * 100 + [-1] * 100 + list(range(60))
    labels_by_key = {None: "null", **{key: str(key) for key in range(50)}}
    lookup_table = Lookup(
        create_df(spark, "key bigint, label string", labels_by_key.items()), ["key"]
    )
    joined_df = lookup_table.attach(
        create_df(spark, "key bigint", [(key,) for key in keys]).repartition(6)
    )
    assert get_physical_plan(joined_df).count(
        "Join"
    ) == 1 and "Broadcast" not in get_physical_plan(joined_df)
    assert_rows_equal(joined_df, [(key, labels_by_key.get(key)) for key in keys])
    rows_with_partition = joined_df.selectExpr(
        "key", "label", "spark_partition_id() AS task"
    ).collect()
    for hot_key in (None, 7, -1):
        assert len({row.task for row in rows_with_partition if row.key == hot_key}) > 1


def test_duplicate_flags_match_reference_without_broadcast(
    spark, small_dir, project, nothing_is_small
):
    table = tables.load(small_dir, "individuals")
    row_flags = get_row_flags(
        table, validate(table, tables.suite(small_dir, "individual_suite"))
    )
    validation = Validation(
        read_table(spark, small_dir, "individuals"), project.checks("individual_suite")
    )
    expected = [table.rows[i] | reasons for i, reasons in row_flags.items()]
    assert_rows_equal(validation.flagged().filter("failure_count > 0"), expected)


def test_corrections_match_reference_without_broadcast(
    spark, small_dir, nothing_is_small
):
    table_names = ("households", "manual_corrections")
    households, manual_corrections = (
        tables.load(small_dir, name) for name in table_names
    )
    expected_rows, expected_outcomes = apply_corrections(
        households, manual_corrections.rows
    )
    corrections = Corrections(
        *(read_table(spark, small_dir, name) for name in table_names)
    )
    assert_rows_equal(corrections.corrected().drop("corrections"), expected_rows)
    assert_rows_equal(corrections.outcomes(), expected_outcomes)


def test_links_long_chains_and_shared_phone_numbers_across_partitions(
    spark, monkeypatch
):
    # The phone numbers are synthetic.
    monkeypatch.setattr(components, "EDGES_PER_CHUNK", 1)
    ids = random.Random(5).sample(range(10**6), 45_000)
    chain_ids = ids[:30_000]
    shared_phone_ids = ids[30_000:-1]
    isolated_id = ids[-1]
    rows = [
        (id_, f"555-{i + offset:06d}9")
        for i, id_ in enumerate(chain_ids)
        for offset in (0, 1)
    ]
    rows += [(id_, "123 4567") for id_ in shared_phone_ids] + [
        (isolated_id, "0000000"),
        (chain_ids[0], "0000000"),
    ]
    linked_df = linkage.link_respondents(
        create_df(spark, "respondent_id bigint, phone string", rows)
    )
    expected = [
        (min(group), len(group), len(group))
        for group in (chain_ids, shared_phone_ids, [isolated_id])
    ]
    assert_rows_equal(linked_df.groupBy("person_id", "group_size").count(), expected)


def test_running_totals_accumulate_across_range_partitions(spark, nothing_is_small):
    weights = [value % 7 + 1 for value in range(500)]
    rows = [
        (group, value, weight) for group in "ab" for value, weight in enumerate(weights)
    ]
    counts_df = create_df(spark, "g string, value int, n bigint", rows)
    prefix_sums = [0, *accumulate(weights)]
    expected = [(*row, prefix_sums[row[1]], prefix_sums[-1]) for row in rows]
    assert_rows_equal(with_running_total(counts_df, "value", "n", ["g"]), expected)


def test_linkage_result_survives_loss_of_cache_and_shuffle_output(spark, small_dir):
    linked_df = linkage.link_respondents(read_table(spark, small_dir, "individuals"))
    expected = linked_df.collect()
    jsc = spark.sparkContext._jsc
    for cached_rdd in list(jsc.getPersistentRDDs().values()):
        cached_rdd.unpersist(True)
    spark_env = jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_rows_equal(linked_df, expected)


def test_repartitions_only_inputs_that_underutilize_cores(spark):
    tiny_df, small_df, large_df = (
        spark.range(num_rows) for num_rows in (10, 200_000, 10**12)
    )
    assert (
        repartition_for_parallelism(tiny_df) is tiny_df
        and repartition_for_parallelism(large_df) is large_df
    )
    has_multiple_cores = spark.sparkContext.defaultParallelism > 1
    assert (
        "Exchange" in get_physical_plan(repartition_for_parallelism(small_df))
    ) == has_multiple_cores


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), "rules", limit=3)) == 3
    with pytest.raises(ValueError, match="more than 3 rules"):
        collect_bounded(spark.range(4), "rules", limit=3)


def test_cleaning_uses_single_scan_regardless_of_max_passes(spark, small_dir, project):
    df = read_table(spark, small_dir, "households")
    rules = project.rules("household_rules")
    few_pass_plan, many_pass_plan = (
        get_physical_plan(CleaningPlan(df, rules, passes).changes())
        for passes in (2, 12)
    )
    assert (
        many_pass_plan.count("FileScan") == 1
        and "Exchange" not in many_pass_plan
        and "Python" not in many_pass_plan
    )
    assert few_pass_plan.count("regexp_replace") == many_pass_plan.count(
        "regexp_replace"
    )


def test_row_checks_use_single_scan_with_column_pruning(spark, small_dir, project):
    checks = [
        check for check in project.checks("individual_suite") if not check.is_uniqueness
    ]
    plan = get_physical_plan(
        measure(read_table(spark, small_dir, "individuals"), checks)
    )
    assert plan.count("FileScan") == 1 and "full_name" not in plan


def test_flagging_duplicates_on_three_skewed_keys_uses_single_scan(
    spark, tmp_path, nothing_is_small
):
    key_exprs = [f"IF(id % 3 = {i}, -1, id) AS key_{i}" for i in range(3)]
    spark.range(300).selectExpr(*key_exprs).write.parquet(
        path := str(tmp_path / "rows")
    )
    checks = [Check(UNIQUE, f"key_{i}") for i in range(3)]
    flagged_df = Validation(spark.read.parquet(path), checks).flagged()
    plan = get_physical_plan(flagged_df)
    assert (plan.count("FileScan"), plan.count("SortMergeJoin")) == (1, 3)
    assert_rows_equal(flagged_df.groupBy("failure_count").count(), [(1, 300)])


def test_exports_are_parsed_once_and_csv_avoids_python_udfs(spark, small_dir):
    files_df = read_table(spark, small_dir, "export_files")
    csv_plan = get_physical_plan(build_file_manifest(files_df, ["csv"]))
    assert csv_plan.count("split(") == 1 and "Python" not in csv_plan
    assert "Exchange" in csv_plan.partition("split(")[2]
    readable_df = build_file_manifest(files_df).filter("problem IS NULL")
    assert get_physical_plan(readable_df).count("ArrowEvalPython") == 1
    parsed = ParsedFiles(files_df)
    for result_df in (parsed.readable(), parsed.manifest(), parsed.rejected()):
        assert "split(" not in get_physical_plan(
            result_df
        ) and "Python" not in get_physical_plan(result_df)
