"""Merge a sheet of individual corrections from field offices into a dataset.

Corrections use the same format as manual rules, but the sheet grows with the data, so it is joined
instead of compiled. Columns are identified by their index in the dataset. Terminology:

* A correction's *target* is the column it updates, and its *shape* is the columns it constrains.
* A *join key* is a shape with a value for each of its columns. A correction has one key, and a row
  has one for every shape in the sheet. A correction matches the rows that share its key.

Corrections are first deduplicated to one per join key and target to prevent join fan-out. Rows
look up their keys by hash only, which limits that shuffle to two numbers per key. The few
candidate matches are then verified against the full keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions import parsing
from fieldcheck.functions.quoting import array, identifier, literal, struct, text_array
from fieldcheck.functions.text import strip
from fieldcheck.operators.lookup import Lookup
from fieldcheck.runtime.checkpoints import checkpoint
from fieldcheck.runtime.control import collect_bounded
from fieldcheck.runtime.partitions import repartition_for_parallelism

_CHANGES_TYPE = """ARRAY<STRUCT<
    variable: STRING, correction_id: BIGINT, old_value: STRING, new_value: STRING>>"""


class Corrections:
    """A correction sheet bound to a dataset.

    A correction matches rows whose original values satisfy all its constraints. Each cell takes
    the value of the last matching correction, ordered by priority (nulls last) and then by id.
    """

    def __init__(self, rows: DataFrame, sheet_df: DataFrame):
        self._rows = rows
        self._cells = [identifier(name) for name in rows.columns]
        self._types = [dtype for _, dtype in rows.dtypes]
        self._sheet = checkpoint(self._parse(repartition_for_parallelism(sheet_df)))
        self._effective = self._sheet.filter("refusal IS NULL AND _key IS NOT NULL")
        pairs = collect_bounded(
            self._effective.select("shape", "target").distinct(), "kinds of fix"
        )
        self._shapes = sorted({tuple(shape) for shape, _ in pairs})
        self._targets = sorted({target for _, target in pairs})

    def corrected(self) -> DataFrame:
        """Return all rows after correction, with one ``corrections`` entry per changed cell."""
        new_value_exprs = []
        output_exprs = list(self._cells)
        changes = []
        for target in self._targets:
            old, new = self._cells[target], f"_new_{target}"
            typed_value = parsing.stored_as(
                f"_fix_{target}.new_value", self._types[target]
            )
            new_value_exprs.append(f"coalesce({typed_value}, {old}) AS {new}")
            output_exprs[target] = f"{new} AS {old}"
            change = struct(
                variable=literal(self._rows.columns[target]),
                correction_id=f"_fix_{target}.correction_id",
                old_value=f"string({old})",
                new_value=f"string({new})",
            )
            changes.append(f"IF({new} <=> {old}, array(), array({change}))")
        audit_expr = (
            f"CAST(concat({', '.join(changes or ['array()'])}) AS {_CHANGES_TYPE})"
        )
        corrected_df = self._with_hits().selectExpr("*", *new_value_exprs)
        return corrected_df.selectExpr(*output_exprs, f"{audit_expr} AS corrections")

    def outcomes(self) -> DataFrame:
        """Return each correction's ``status`` and how many rows it matched and was applied to."""
        winning_ids = array(
            ["bigint(NULL)", *(f"_fix_{i}.correction_id" for i in self._targets)]
        )
        match_counts_df = (
            self._with_hits()
            .selectExpr(f"{winning_ids} AS winning_ids", "inline(_hits)")
            .groupBy("_key", "target")
            .agg(
                F.expr("max(fix.correction_id) AS winner"),
                F.expr("count(*) AS hit"),
                F.expr(
                    "count_if(array_contains(winning_ids, fix.correction_id)) AS won"
                ),
            )
        )
        joined_df = Lookup(match_counts_df, ["_key", "target"]).attach(self._sheet)
        return joined_df.selectExpr(
            "correction_id",
            "IF(refusal IS NULL, coalesce(hit, 0), 0) AS rows_hit",
            "IF(correction_id = winner, won, 0) AS rows_won",
            """CASE WHEN refusal IS NOT NULL THEN refusal WHEN rows_won > 0 THEN 'applied'
                WHEN rows_hit > 0 THEN 'overruled' ELSE 'unmatched' END AS status""",
        ).select("correction_id", "status", "rows_hit", "rows_won")

    def _parse(self, sheet_df: DataFrame) -> DataFrame:
        """Derive ``target``, ``shape``, ``_key`` and any rejection reason (``refusal``)."""
        key_part = self._by_type("c.place", _constraint_join_key_part)
        join_key = (
            f"aggregate(constraints, '', (so_far, c) -> concat(so_far, {key_part}))"
        )
        is_castable = self._by_type("target", _new_value_fits)
        is_valid = (
            f"array_min(constraints.place) >= 0 AND new_value != '' AND {is_castable}"
        )
        return _with_constraints(sheet_df, self._rows.columns).selectExpr(
            "correction_id",
            "priority",
            "new_value",
            "target",
            "constraints.place AS shape",
            f"{join_key} AS _key",
            f"""CASE WHEN NOT upper(active) <=> 'TRUE' THEN 'inactive'
                WHEN NOT coalesce({is_valid}, FALSE) THEN 'unusable' END AS refusal""",
        )

    def _by_type(self, index_expr: str, build_expr: Callable[[str], str]) -> str:
        """Build a CASE expression that dispatches on the type of the column at a per-row index."""
        branches = []
        for dtype in dict.fromkeys(self._types):
            indices = ", ".join(
                str(i) for i, col_type in enumerate(self._types) if col_type == dtype
            )
            branches.append(
                f"WHEN {index_expr} IN ({indices}) THEN {build_expr(dtype)}"
            )
        return f"CASE {' '.join(branches)} END"

    def _with_hits(self) -> DataFrame:
        """Add each row's deduplicated matches (``_hits``) and the top-ranked match per target."""
        keys = f"CAST({array(map(self._row_key, self._shapes))} AS ARRAY<STRING>)"
        key_cols = (self._cells[i] for i in sorted(set().union(*self._shapes)))
        rows = self._rows.selectExpr(
            "*", f"xxhash64({', '.join(['0', *key_cols])}) AS _asker"
        )
        probe_df = (
            rows.selectExpr("_asker", f"explode({keys}) AS _key")
            .filter("_key IS NOT NULL")
            .selectExpr("_asker", "xxhash64(_key) AS _key_hash")
        )
        # Barring collisions, each row hash (_asker) has at most one candidate per shape and target.
        candidates_df = (
            self._winners_by_hash()
            .attach(probe_df)
            .selectExpr("_asker", "explode(winners) AS winner")
            .groupBy("_asker")
            .agg(F.expr("collect_set(winner) AS _answers"))
        )
        best_match_exprs = (
            f"array_max(filter(_hits, _hit -> _hit.target = {target}).fix) AS _fix_{target}"
            for target in self._targets
        )
        return (
            Lookup(candidates_df, ["_asker"])
            .attach(rows)
            .selectExpr(
                "*", f"filter(_answers, _a -> array_contains({keys}, _a._key)) AS _hits"
            )
            .selectExpr("*", *best_match_exprs)
        )

    def _winners_by_hash(self) -> Lookup:
        """Build a lookup from join key hash to the top-ranked correction per key and target."""
        sort_key = (
            "struct(priority IS NULL AS unranked, priority, correction_id, new_value)"
        )
        deduped_df = self._effective.groupBy("_key", "target").agg(
            F.expr(f"max({sort_key}) AS fix")
        )
        by_hash_df = deduped_df.groupBy(F.expr("xxhash64(_key) AS _key_hash")).agg(
            F.expr("collect_list(struct(_key, target, fix)) AS winners")
        )
        return Lookup(by_hash_df, ["_key_hash"])

    def _row_key(self, shape: Sequence[int]) -> str:
        parts = (_join_key_part(str(i), self._cells[i], self._types[i]) for i in shape)
        return f"concat({', '.join(parts)})"


def _with_constraints(sheet_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``target`` and ``constraints``, an array of column index (``place``) and ``text`` pairs.

    Constraints are sorted by index, keeping the last one per column. Unknown columns get index -1.
    """

    def column_index_expr(name_expr: str) -> str:
        return f"int(array_position({text_array(columns)}, {name_expr})) - 1"

    pairs = "transform(split(parameters, ';'), piece -> split(piece, '=', 2))"
    parsed_constraints = f"""transform(
        filter({pairs}, pair -> size(pair) = 2),
        pair -> struct({column_index_expr(strip("pair[0]"))} AS place, {strip("pair[1]")} AS text))"""
    deduped_constraints = """transform(
        sort_array(array_distinct(written.place)),
        place -> element_at(filter(written, c -> c.place = place), -1))"""
    return sheet_df.selectExpr("*", f"{parsed_constraints} AS written").selectExpr(
        "*",
        f"{deduped_constraints} AS constraints",
        f"{column_index_expr('variable')} AS target",
    )


def _new_value_fits(dtype: str) -> str:
    return f"{parsing.stored_as('new_value', dtype)} IS NOT NULL"


def _constraint_join_key_part(dtype: str) -> str:
    return _join_key_part("c.place", parsing.spelled("c.text", dtype), dtype)


def _join_key_part(index_expr: str, value: str, dtype: str) -> str:
    """Serialise one join key column, propagating nulls. A length prefix keeps parts unambiguous."""
    # Adding zero normalises -0.0 to 0.0.
    text = f"string({value} + 0)" if parsing.is_numeric(dtype) else f"string({value})"
    return f"concat({index_expr}, ':', octet_length({text}), ':', {text})"
