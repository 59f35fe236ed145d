"""Move control data (settings, schemas, per-check or per-dataset totals) between Python and Spark."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldcheck.functions.quoting import literal

MAX_CONTROL_ROWS = 200_000


def collect_bounded(
    df: DataFrame, description: str, limit: int = MAX_CONTROL_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising rather than truncating if it exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(
            f"more than {limit} {description}: too many to be control data"
        )
    return rows


def create_control_df(
    spark: SparkSession, items: Iterable[Any], schema: str
) -> DataFrame:
    """Create a DataFrame from mappings or objects, using the keys or attributes in ``schema``."""
    struct_type = StructType.fromDDL(schema)
    rows = [
        (
            item
            if isinstance(item, Mapping)
            else {name: getattr(item, name) for name in struct_type.names}
        )
        for item in items
    ]
    table = pa.Table.from_pylist(rows, to_arrow_schema(struct_type))
    return spark.createDataFrame(table, struct_type).coalesce(1)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def union_with_label(
    dfs: Mapping[str, DataFrame], label_column: str = "dataset"
) -> DataFrame:
    """Union DataFrames with the same schema, prepending a column with each one's name."""
    return union_all(
        df.selectExpr(f"{literal(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )
