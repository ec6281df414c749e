"""Database-style constraint checks on whole tables: schemas, length and precision limits, primary and foreign keys."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.errors import SchemaMismatchError
from starloom.operators.joins import sized
from starloom.operators.packed_numbers import bit_of, block_of
from starloom.schemas import Table


def enforce_schema(df: DataFrame, table: Table) -> DataFrame:
    """Return ``df`` in the table's column order. Raise ``SchemaMismatchError`` on missing, extra or mistyped columns."""
    actual = set(df.dtypes)
    expected = set(table.spark_types.items())
    if actual != expected:
        raise SchemaMismatchError(
            f"{table.name} needs {sorted(expected - actual)} and has no place for {sorted(actual - expected)}"
        )
    return df if df.columns == list(table.columns) else df.select(*table.columns)


def limit_violation_conditions(table: Table) -> dict[str, str]:
    """Map each ``varchar`` and ``decimal`` column to a SQL condition that is true when a value exceeds its limit."""
    conditions = {}
    for name, data_type in table.columns.items():
        if varchar_match := re.fullmatch(r"varchar\((\d+)\)", data_type):
            conditions[name] = f"length(`{name}`) > {varchar_match[1]}"
        elif decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", data_type):
            conditions[name] = (
                f"abs(`{name}`) >= {10 ** (int(decimal_match[1]) - int(decimal_match[2]))}"
            )
    return conditions


def any_violation_condition(table: Table) -> str:
    """Return a SQL condition, never null, that is true when a row violates any column limit."""
    return f"coalesce({' OR '.join(['false', *limit_violation_conditions(table).values()])}, false)"


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast ``df`` to the table's column order and types. Check limits separately: numeric overflow yields null."""
    return df.selectExpr(
        *[
            f"try_cast(`{name}` AS {dtype}) AS `{name}`"
            for name, dtype in table.spark_types.items()
        ]
    )


def find_oversized_values(df: DataFrame, table: Table, business_key: str) -> DataFrame:
    """Return one row per limit violation, with the table, column, business key and untruncated value."""
    violation_exprs = ", ".join(
        f"IF({condition}, struct('{name}' AS column_name, CAST(`{name}` AS string) AS bad_value), NULL)"
        for name, condition in limit_violation_conditions(table).items()
    )
    return (
        df.filter(any_violation_condition(table))
        .selectExpr(
            f"CAST(`{business_key}` AS string) AS business_key",
            f"inline(array({violation_exprs}))",
        )
        .filter("column_name IS NOT NULL")
        .selectExpr(
            f"'{table.name}' AS table_name", "column_name", "business_key", "bad_value"
        )
    )


def _count_by_key(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(F.col(key).alias("key_value")).agg(
        F.count("*").alias("row_count")
    )


def find_null_or_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return each null or duplicate ``key_value`` with its ``row_count``."""
    return _count_by_key(df, key).filter("key_value IS NULL OR row_count > 1")


def find_orphan_keys(
    df: DataFrame, key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return each non-null ``key_value`` that is missing from ``parent_df``, with its ``row_count``.

    For ``bigint`` keys, the parent keys are packed into bitmaps. If those can be broadcast, only orphan keys are
    shuffled. Otherwise both sides are first reduced to at most one row per key, so the join has no hot keys.
    """
    child_keys = df.select(F.col(key).alias("key_value")).filter(
        "key_value IS NOT NULL"
    )
    parent_keys = parent_df.select(F.col(parent_key).alias("key_value"))
    if not child_keys.dtypes == parent_keys.dtypes == [("key_value", "bigint")]:
        return _count_by_key(child_keys, "key_value").join(
            parent_keys.distinct(), "key_value", "anti"
        )
    block = block_of("key_value")
    bit = bit_of("key_value")
    bitmaps = sized(
        parent_keys.groupBy(F.expr(f"{block} AS _block")).agg(
            F.expr(f"bit_or(shiftleft(1L, {bit})) AS _bits")
        )
    )
    key_exists = F.expr(f"{block} = _block AND getbit(_bits, {bit}) = 1")
    if bitmaps.small:
        return _count_by_key(
            child_keys.join(F.broadcast(bitmaps.rows), key_exists, "anti"), "key_value"
        )
    return _count_by_key(child_keys, "key_value").join(
        bitmaps.rows.hint("merge"), key_exists, "anti"
    )
