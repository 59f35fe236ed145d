"""Skew-tolerant left joins to lookup tables of any size with one row per join key."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldcheck.functions.parsing import is_numeric
from fieldcheck.functions.quoting import all_of, identifier, literal, working_name
from fieldcheck.runtime.checkpoints import checkpoint

BROADCAST_BYTES = 64 << 20
HOT_KEY_ROWS = 200_000
MAX_HOT_KEYS = 2_000


class Lookup:
    """A lookup table with unique keys, checkpointed and sized before it is joined.

    Tables up to ``BROADCAST_BYTES`` are broadcast to avoid shuffling the left side. Larger tables
    use a single salted join: rows with a hot key are spread across several tasks, and only the
    lookup rows for hot keys are replicated. The strategy affects the plan, never the result.

    ``row_count_column`` names a lookup column holding the row count for each key. Without it,
    large joins detect hot keys with a top-k sketch, which requires a scan of the key columns.
    """

    def __init__(
        self, table: DataFrame, keys: Sequence[str], row_count_column: str | None = None
    ):
        self.keys = list(keys)
        self.table = checkpoint(table)
        self._row_count = row_count_column

    @cached_property
    def size_bytes(self) -> int:
        """Estimated in-memory size of the table per executor, or zero if it is empty."""
        return self.table.selectExpr(
            f"coalesce(sum({_row_bytes_expr(self.table)}), 0)"
        ).first()[0]

    def attach(self, rows: DataFrame, on: Sequence[str] | None = None) -> DataFrame:
        """Left join the lookup's non-key columns onto ``rows`` using null-safe key equality.

        ``on`` names the join keys in ``rows`` if they differ from the lookup's key names.
        """
        left_keys = [identifier(name) for name in on or self.keys]
        right_keys = [working_name("key") for _ in self.keys]
        key_aliases = dict(zip(self.keys, right_keys))
        table = self.table.toDF(
            *(key_aliases.get(name, name) for name in self.table.columns)
        )
        join_conditions = [f"{a} <=> {b}" for a, b in zip(left_keys, right_keys)]
        left_salt = working_name("salt")
        right_salt = working_name("salt")
        can_broadcast = self.size_bytes <= BROADCAST_BYTES
        if not can_broadcast and (salt_counts := self._salts(rows, left_keys)):
            # Derive the salt from the partition id so that task retries assign the same salts.
            salt_expr = (
                f"spark_partition_id() % {_salt_count_expr(salt_counts, left_keys)}"
            )
            all_salts_expr = (
                f"explode(sequence(0, {_salt_count_expr(salt_counts, right_keys)} - 1))"
            )
            rows = rows.withColumn(left_salt, F.expr(salt_expr))
            table = table.withColumn(right_salt, F.expr(all_salts_expr))
            join_conditions.append(f"{left_salt} = {right_salt}")
        table = table.hint("broadcast" if can_broadcast else "merge")
        joined = rows.join(table, F.expr(all_of(join_conditions)), "left")
        return joined.drop(*right_keys, left_salt, right_salt)

    def _salts(self, rows: DataFrame, left_keys: Sequence[str]) -> dict[int, int]:
        """Map the hash of each hot key to its number of salt buckets."""
        if self._row_count:
            hash_expr = _key_hash_expr(map(identifier, self.keys))
            counts = self.table.selectExpr(
                hash_expr, f"{identifier(self._row_count)} AS n"
            )
            top_keys = counts.orderBy(F.desc("n")).limit(MAX_HOT_KEYS).collect()
        else:
            sketch = f"approx_top_k({_key_hash_expr(left_keys)}, {MAX_HOT_KEYS}, {10 * MAX_HOT_KEYS})"
            top_keys = rows.selectExpr(sketch).first()[0]
        return {
            key: count // HOT_KEY_ROWS + 1
            for key, count in top_keys
            if count >= HOT_KEY_ROWS
        }


def _key_hash_expr(keys: Iterable[str]) -> str:
    return f"xxhash64({', '.join(keys)})"


def _salt_count_expr(salt_counts: Mapping[int, int], keys: Sequence[str]) -> str:
    """Build an expression for a key's number of salt buckets, which is 1 unless it is hot."""
    is_hot_key = f"{_key_hash_expr(keys)} IN ({', '.join(map(literal, salt_counts))})"
    map_entries = ", ".join(
        f"{literal(key)}, {count}" for key, count in salt_counts.items()
    )
    return f"if({is_hot_key}, map({map_entries})[{_key_hash_expr(keys)}], 1)"


def _row_bytes_expr(table: DataFrame) -> str:
    """Build an expression that estimates a row's size in a hash table, in bytes."""
    size_exprs = [
        f"coalesce({_value_bytes_expr(identifier(name), dtype)}, 0)"
        for name, dtype in table.dtypes
        if not is_numeric(dtype)
    ]
    return " + ".join([literal(32 + 16 * len(table.columns)), *size_exprs])


def _value_bytes_expr(column: str, dtype: str) -> str:
    array_overhead = f"8 * array_size({column}) + " if dtype.startswith("array") else ""
    return f"{array_overhead}octet_length(string({column}))"
