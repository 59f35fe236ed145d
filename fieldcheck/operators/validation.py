"""Evaluate a suite of checks and flag the rows that violate the failed ones.

Results are derived from counts that are additive across partitions, groups and micro-batches.
A single scan computes the counts for all checks, assuming no duplicate keys. Each uniqueness key
then needs one pre-aggregated shuffle of its columns to correct for duplicates, so even a heavily
skewed key value reaches a task as just one count per partition.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.parsing import cast_to_string
from fieldcheck.functions.quoting import (
    any_of,
    array,
    identifier,
    literal,
    struct,
    typed,
    working_name,
)
from fieldcheck.operators.checks import BETWEEN, IN_SET, UNIQUE, Check
from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.concurrency import run_per_key
from fieldcheck.runtime.control import collect_bounded, create_control_df, union_all

ADMIN_COLUMNS = ("instanceid", "submittername")
ADMIN_PLACEHOLDER = "NOT_AVAILABLE"
FLAG_COLUMNS = ("validation_failures", "validation_severity", "failure_count")
TIME_COLUMN = "validation_timestamp"

RESULT_SCHEMA = """
    check_no int, expectation_id bigint, expectation_type string, column_name string,
    severity string, mostly double, outcome string, success boolean, observed_rate double,
    flagged_rows bigint, total_rows bigint, judged bigint, conforming bigint"""
EVIDENCE_SCHEMA = """
    expected_list string, observed_columns string, min_value double, max_value double,
    missing_columns string, conforming_count bigint, total_count bigint, required_rate double,
    error_text string"""
VIOLATION_SCHEMA = """
    expectation_id bigint, column_name string, reason string, value_text string,
    value_number double, occurrences bigint, success boolean"""

_VIOLATION_REASONS = {IN_SET: "not_in_set", BETWEEN: "out_of_range", UNIQUE: "repeated"}

# A check's observed rate is conforming / judged. A failed check flags its violating rows, and any
# unreadable row makes the outcome an error.
_COUNT_FIELDS = ("total_rows", "judged", "conforming", "violating", "unreadable")

Key = tuple[str, ...]


class Suite:
    """Checks bound to a dataset's schema and identified by zero-based index.

    ``measured`` holds the checks that require a data scan, and ``keys`` holds the column
    combinations used by their uniqueness constraints.
    """

    def __init__(self, checks: Iterable[Check], rows: DataFrame):
        self.checks = list(checks)
        self.types = dict(rows.dtypes)
        self.measured = {
            check_no: check
            for check_no, check in enumerate(self.checks)
            if check.outcome_by_schema(self.types) is None
        }
        self.keys: list[Key] = list(
            dict.fromkeys(
                check.columns for check in self.measured.values() if check.is_uniqueness
            )
        )
        self._copies = {key: working_name("copies") for key in self.keys}

    def scan_tallies(self) -> str:
        """Build an aggregate expression for every check's counts, assuming no duplicate keys."""
        return self._all_tallies("count_if", credit_keys=True)

    def row_tallies(self) -> str:
        """Build an array of one row's counts per check, with ``conforming`` 0 for uniqueness."""
        return self._all_tallies("bigint", credit_keys=False)

    def key_tallies(self, key: Key, conforming: str, violating: str = "0L") -> str:
        """Build an array of the counts one key value adds to that key's uniqueness checks."""
        return array(
            _check_counts_struct(
                check_no,
                conforming=f"IF({check.conforms(self.types)}, {conforming}, 0L)",
                violating=violating,
            )
            for check_no, check in self.measured.items()
            if check.is_uniqueness and check.columns == key
        )

    def verdicts(self, counts_df: DataFrame, group_by: Sequence[str] = ()) -> DataFrame:
        """Aggregate counts into check results: the ``group_by`` columns, then ``RESULT_SCHEMA``."""
        check_metadata = array(
            struct(
                expectation_id=literal(check.expectation_id),
                expectation_type=typed(check.expectation_type, "string"),
                column_name=typed(check.column_name, "string"),
                severity=literal(check.severity),
                mostly=literal(check.required_rate),
                outcome_by_schema=typed(check.outcome_by_schema(self.types), "string"),
            )
            for check in self.checks
        )
        sums = (F.expr(f"sum({name}) AS {name}") for name in _COUNT_FIELDS)
        totals_df = counts_df.groupBy(*group_by, "check_no").agg(*sums)
        return totals_df.selectExpr(
            "*", f"{check_metadata}[check_no] AS declared"
        ).selectExpr(
            *group_by,
            "check_no",
            "declared.expectation_id",
            "declared.expectation_type",
            "declared.column_name",
            "declared.severity",
            "declared.mostly",
            """coalesce(declared.outcome_by_schema, CASE
                WHEN unreadable > 0 THEN 'error'
                WHEN try_divide(conforming, judged) < declared.mostly THEN 'failed'
                ELSE 'passed' END) AS outcome""",
            "outcome IN ('passed', 'skipped') AS success",
            "IF(unreadable = 0, try_divide(conforming, judged), NULL) AS observed_rate",
            "IF(outcome = 'failed', violating, 0L) AS flagged_rows",
            "total_rows",
            "judged",
            "conforming",
        )

    def measure(
        self,
        rows: DataFrame,
        group_by: Sequence[str] = (),
        repeats: Mapping[Key, Lookup] | None = None,
        scanned: DataFrame | None = None,
    ) -> DataFrame:
        """Evaluate the checks on the whole dataset, or on each group independently.

        Pass ``scanned`` to reuse a scan that already computed ``scan_tallies`` as ``tallies``.
        """
        if not self.checks:
            group_schema = "".join(
                f"{name} {dict(rows.dtypes)[name]}," for name in group_by
            )
            return create_control_df(
                rows.sparkSession, [], group_schema + RESULT_SCHEMA
            )
        if scanned is None:
            scanned = rows.groupBy(*group_by).agg(
                F.expr(f"{self.scan_tallies()} AS tallies")
            )
        count_dfs = [scanned.selectExpr(*group_by, "inline(tallies)")]
        for key in self.keys:
            duplicates_df = (
                repeats[key].table if repeats else self._repeated(rows, key, group_by)
            )
            count_col = self._copies[key]
            correction = self.key_tallies(
                key, conforming=f"1 - {count_col}", violating=count_col
            )
            count_dfs.append(
                duplicates_df.selectExpr(*group_by, f"inline({correction})")
            )
        return self.verdicts(union_all(count_dfs), group_by)

    def find_repeats(
        self, rows: DataFrame, group_by: Sequence[str] = ()
    ) -> dict[Key, Lookup]:
        """Compute each key's duplicate values once, for reuse in check results and row flags."""
        return run_per_key(
            rows.sparkSession,
            self.keys,
            lambda key: Lookup(
                self._repeated(rows, key, group_by),
                [*group_by, *key],
                self._copies[key],
            ),
        )

    def violations(
        self, rows: DataFrame, check_nos: Iterable[int], repeats: Mapping[Key, Lookup]
    ) -> tuple[DataFrame, dict[int, str]]:
        """Return the rows with any needed duplicate counts, and a violation predicate per check."""
        conditions = {}
        for check_no in check_nos:
            check = self.checks[check_no]
            if not check.is_uniqueness:
                conditions[check_no] = f"NOT {check.conforms(self.types)}"
                continue
            if self._copies[check.columns] not in rows.columns:
                rows = repeats[check.columns].attach(rows)
            conditions[check_no] = f"{self._copies[check.columns]} IS NOT NULL"
        return rows, conditions

    def flag(
        self, rows: DataFrame, check_nos: Iterable[int], repeats: Mapping[Key, Lookup]
    ) -> DataFrame:
        """Add ``FLAG_COLUMNS``: each row's failure reasons, highest severity and violation count.

        Input columns with conflicting names are renamed with a ``_data`` suffix.
        """
        joined_df, conditions = self.violations(rows, check_nos, repeats)
        flags = [
            (self.checks[check_no], condition)
            for check_no, condition in conditions.items()
        ]
        reasons = [
            f"IF({condition}, {literal(check.message)}, NULL)"
            for check, condition in flags
        ]
        has_critical, has_error = (
            any_of(
                condition for check, condition in flags if check.severity == severity
            )
            for severity in ("critical", "error")
        )
        return joined_df.selectExpr(
            *(
                f"{identifier(name)} AS {identifier(alias)}"
                for name, alias in _resolve_flag_name_conflicts(rows).items()
            ),
            f"concat_ws({', '.join([literal(' | '), *reasons])}) AS validation_failures",
            f"""CASE WHEN {has_critical} THEN 'critical' WHEN {has_error} THEN 'error'
                WHEN {any_of(conditions.values())} THEN 'warning' END AS validation_severity""",
            f"{' + '.join(['0', *(f'int({condition})' for _, condition in flags)])} AS failure_count",
        )

    def _all_tallies(self, count_fn: str, credit_keys: bool) -> str:
        """Build all checks' counts, using SQL function ``count_fn`` to count each condition."""

        def build_check_counts(check_no: int, check: Check) -> str:
            counts = {"total_rows": f"{count_fn}(TRUE)"}
            if check_no in self.measured:
                counts["judged"] = f"{count_fn}({check.judges()})"
                counts["unreadable"] = f"{count_fn}({check.cannot_read(self.types)})"
                if credit_keys or not check.is_uniqueness:
                    counts["conforming"] = f"{count_fn}({check.conforms(self.types)})"
                if not check.is_uniqueness:
                    counts["violating"] = (
                        f"{counts['total_rows']} - {counts['conforming']}"
                    )
            return _check_counts_struct(check_no, **counts)

        return array(
            build_check_counts(check_no, check)
            for check_no, check in enumerate(self.checks)
        )

    def _repeated(
        self, rows: DataFrame, key: Key, group_by: Sequence[str]
    ) -> DataFrame:
        count_col = self._copies[key]
        counts_df = rows.groupBy(*group_by, *map(identifier, key)).agg(
            F.expr(f"count(*) AS {count_col}")
        )
        return counts_df.filter(f"{count_col} > 1")


def _resolve_flag_name_conflicts(rows: DataFrame) -> dict[str, str]:
    """Map each input column to a name that does not conflict with the validation columns."""
    reserved = {*FLAG_COLUMNS, TIME_COLUMN}
    used_names = reserved | set(map(str.lower, rows.columns))
    aliases = {}
    for name in rows.columns:
        aliases[name] = name
        while name.lower() in reserved and aliases[name].lower() in used_names:
            aliases[name] += "_data"
    return aliases


def _check_counts_struct(check_no: int, **counts: str) -> str:
    return struct(
        check_no=str(check_no),
        **{name: counts.get(name, "0L") for name in _COUNT_FIELDS},
    )


def measure(rows: DataFrame, checks: Iterable[Check]) -> DataFrame:
    """Return every check's result as a lazy DataFrame with ``RESULT_SCHEMA``."""
    return Suite(checks, rows).measure(rows)


class Validation:
    """Validates a dataset against a suite. Results are computed eagerly, flagged rows lazily.

    Results are needed first because only checks that fail at the dataset level flag rows.
    """

    def __init__(self, rows: DataFrame, checks: Iterable[Check]):
        self._rows = rows
        self._suite = Suite(checks, rows)
        self._repeats = self._suite.find_repeats(rows)
        results = collect_bounded(
            self._suite.measure(rows, repeats=self._repeats), "checks"
        )
        self.results = [
            row.asDict() | check.evidence(row, rows.columns)
            for check, row in zip(self._suite.checks, sorted(results))
        ]
        self._flagging = [
            row["check_no"] for row in self.results if row["flagged_rows"]
        ]

    @property
    def has_failed_rows(self) -> bool:
        return bool(self._flagging)

    def flagged(self) -> DataFrame:
        """Return all rows with ``FLAG_COLUMNS`` appended."""
        return self._suite.flag(self._rows, self._flagging, self._repeats)

    def by_severity(self) -> DataFrame:
        """Count flagged rows and their violations, grouped by each row's highest severity."""
        total_rows = self.results[0]["total_rows"] if self.results else 0
        return (
            self.flagged()
            .filter("failure_count > 0")
            .groupBy("validation_severity")
            .agg(
                F.expr("count(*) AS failed_rows"),
                F.expr("sum(failure_count) AS failures"),
                F.expr("max(failure_count) AS max_failures"),
                F.expr(f"try_divide(100 * count(*), {total_rows}) AS failed_pct"),
            )
        )

    def failed_rows(
        self,
        validated_at: datetime | None,
        admin_columns: Sequence[str] = ADMIN_COLUMNS,
    ) -> DataFrame:
        """Return failed rows for field team follow-up: validation, admin, then data columns."""
        data_columns = list(_resolve_flag_name_conflicts(self._rows).values())
        admin_names = _resolve_column_names(data_columns, admin_columns)
        admin_exprs = (
            f"{identifier(name) if name in data_columns else literal(ADMIN_PLACEHOLDER)}"
            f" AS {identifier(name)}"
            for name in admin_names
        )
        return (
            self.flagged()
            .filter("failure_count > 0")
            .selectExpr(
                *FLAG_COLUMNS,
                f"{typed(validated_at, 'timestamp_ntz')} AS {TIME_COLUMN}",
                *admin_exprs,
                *(identifier(name) for name in data_columns if name not in admin_names),
            )
        )

    def offending_values(self) -> DataFrame:
        """Count each disallowed, out-of-range or duplicate value, using ``VIOLATION_SCHEMA``.

        Violations of passing checks are included. Duplicate counts are reused from the check
        evaluation, and all other checks share a single scan.
        """
        suite = self._suite
        violation_exprs = []
        count_dfs = []
        for check, result in zip(suite.checks, self.results):
            reason = _VIOLATION_REASONS.get(check.expectation_type)
            if not reason or result["outcome"] not in ("passed", "failed"):
                continue
            column = identifier(check.column_name)
            dtype = suite.types[check.column_name]
            entry = struct(
                expectation_id=literal(check.expectation_id),
                column_name=literal(check.column_name),
                reason=literal(reason),
                value_text=(
                    typed(None, "string")
                    if dtype == "double"
                    else cast_to_string(column, dtype)
                ),
                value_number=column if dtype == "double" else typed(None, "double"),
                success=literal(result["success"]),
            )
            if check.is_uniqueness:
                duplicates_df = self._repeats[check.columns].table.filter(
                    f"{column} IS NOT NULL"
                )
                count_col = duplicates_df.columns[-1]
                count_dfs.append(
                    duplicates_df.selectExpr(f"{entry} AS own", f"{count_col} AS count")
                )
            else:
                is_violation = (
                    f"{column} IS NOT NULL AND NOT {check.conforms(suite.types)}"
                )
                violation_exprs.append(f"IF({is_violation}, {entry}, NULL)")
        if violation_exprs:
            violations_df = self._rows.selectExpr(
                f"explode({array(violation_exprs)}) AS own"
            ).dropna()
            count_dfs.append(violations_df.groupBy("own").count())
        empty_df = create_control_df(self._rows.sparkSession, [], VIOLATION_SCHEMA)
        return union_all(
            [
                empty_df,
                *(df.selectExpr("own.*", "count AS occurrences") for df in count_dfs),
            ]
        )


def _resolve_column_names(columns: Sequence[str], names: Sequence[str]) -> list[str]:
    """Prefer the dataset's casing, since ``instanceid`` and ``instanceID`` conflict in Spark."""
    columns_by_lowercase = {column.lower(): column for column in columns}
    return [columns_by_lowercase.get(name.lower(), name) for name in names]


def validate_groups(
    rows: DataFrame, checks: Iterable[Check], group_by: str
) -> DataFrame:
    """Validate each group independently and return its row, check and failed-row counts.

    The ``group_by`` column is hidden from the checks. Rows are pre-aggregated by the set of checks
    they violate, so results are joined to this small aggregate instead of the full dataset.
    """
    suite = Suite(checks, rows.drop(group_by))
    repeats = suite.find_repeats(rows, [group_by])
    results_df = (
        suite.measure(rows, [group_by], repeats)
        .groupBy(group_by)
        .agg(
            F.expr("count_if(success) AS passed"),
            F.expr("count_if(NOT success) AS failed"),
            F.expr(
                "collect_list(check_no) FILTER (WHERE outcome = 'failed') AS flagging"
            ),
        )
    )
    joined_df, conditions = suite.violations(rows, suite.measured, repeats)
    violated = array(
        f"IF({condition}, {check_no}, -1)" for check_no, condition in conditions.items()
    )
    counts_df = joined_df.groupBy(
        group_by, F.expr(f"CAST({violated} AS ARRAY<INT>) AS violated")
    ).count()
    return (
        counts_df.join(results_df, group_by, "left")
        .groupBy(group_by)
        .agg(
            F.expr("sum(count) AS total_rows"),
            F.expr("coalesce(max(passed), 0) AS passed_checks"),
            F.expr("coalesce(max(failed), 0) AS failed_checks"),
            F.expr(
                "sum(IF(arrays_overlap(violated, flagging), count, 0)) AS failed_rows"
            ),
        )
    )


def count_unexpected_values(rows: DataFrame, check: Check) -> DataFrame:
    """Count the occurrences of each non-null value that violates a check."""
    column = identifier(check.column_name)
    return (
        rows.filter(f"{column} IS NOT NULL AND NOT {check.conforms(dict(rows.dtypes))}")
        .groupBy(F.expr(f"string({column}) AS unexpected_value"))
        .agg(F.expr("count(*) AS occurrences"))
    )


def build_primary_key_report(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Summarize null and duplicate keys in one row. Counts are null if a key column is missing."""
    if not set(key) <= set(rows.columns):
        schema = "null_key_rows bigint, repeated_keys bigint, repeated_rows bigint, success boolean"
        return create_control_df(rows.sparkSession, [{"success": False}], schema)
    columns = [identifier(name) for name in dict.fromkeys(key)]
    has_null = any_of(f"{column} IS NULL" for column in columns)
    count_col = working_name("copies")
    is_duplicate = f"NOT {has_null} AND {count_col} > 1"
    return (
        rows.groupBy(*columns)
        .agg(F.expr(f"count(*) AS {count_col}"))
        .selectExpr(
            f"coalesce(sum({count_col}) FILTER (WHERE {has_null}), 0) AS null_key_rows",
            f"count_if({is_duplicate}) AS repeated_keys",
            f"coalesce(sum({count_col}) FILTER (WHERE {is_duplicate}), 0) AS repeated_rows",
        )
        .selectExpr("*", "null_key_rows = 0 AND repeated_keys = 0 AS success")
    )
