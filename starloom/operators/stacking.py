"""Helpers for unioning DataFrames and building small inline tables for reports."""

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.schemas import Table


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. All must have the same column names."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like ``union_all``, but prepend a ``label_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def inline_table(
    spark: SparkSession, table: Table, rows: Iterable[Sequence]
) -> DataFrame:
    """Embed a few rows as a literal in the query plan. Unlike ``createDataFrame``, this starts no Python workers."""
    rows_json = json.dumps(
        [dict(zip(table.columns, row, strict=True)) for row in rows], default=str
    )
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{table.schema}>>", {"mode": "FAILFAST"}
    )
    return spark.range(0, 1, numPartitions=1).select(F.inline(parsed))
