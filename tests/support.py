"""Test helpers for building small tables and comparing results with their SQL definitions."""

import re
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starloom.operators.stacking import inline_table
from starloom.plans.definitions import build_definition_sql
from starloom.schemas import CUSTOMERS, DELIVERED_FILES, FEEDS, PRODUCTS, SOURCES, Table
from starloom.sources.extract import Extract

ALL_TABLES = (*SOURCES, *FEEDS.values(), DELIVERED_FILES)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts (missing keys are null). ``schema`` is a Table or a name-to-type dict."""
    table = schema if isinstance(schema, Table) else Table("rows", schema)
    return inline_table(spark, table, [_as_tuple(table, row) for row in rows])


def make_sales_row(
    order="O",
    product="P",
    customer=1,
    ordered=20240101,
    shipped=None,
    due=None,
    sales=None,
    quantity=1,
    price=10,
):
    """Build a raw sales line."""
    return (
        order,
        product,
        customer,
        ordered,
        shipped,
        due,
        _to_decimal(sales),
        quantity,
        _to_decimal(price),
    )


def record(
    customer,
    number=None,
    first=None,
    last=None,
    status=None,
    gender=None,
    created="2024-01-01",
):
    """Build a raw customer record."""
    return dict(
        zip(CUSTOMERS.columns, (customer, number, first, last, status, gender, created))
    )


def version(
    product, start="2020-01-01", end=None, category="AA-BB", cost=None, line=None
):
    """Build a raw product version with a null ID and name."""
    return dict(
        zip(
            PRODUCTS.columns,
            (None, f"{category}-{product}", None, _to_decimal(cost), line, start, end),
        )
    )


def _to_decimal(amount):
    return None if amount is None else Decimal(str(amount))


def make_extract(spark, rows_by_table):
    """Build an Extract from the given rows, leaving the other source tables empty."""
    return Extract(lambda table: create_df(spark, table, rows_by_table.get(table, [])))


def collect_multiset(df):
    """Collect the rows of a DataFrame into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_rows(actual_df, expected):
    """Assert that the rows match a ``|``-delimited table, in any order. Floats and decimals use six significant digits."""

    def format_value(value):
        return f"{float(value):g}" if isinstance(value, float | Decimal) else str(value)

    expected_rows = [
        [value.strip() for value in line.split("|")] for line in expected.splitlines()
    ]
    assert sorted(
        list(map(format_value, row)) for row in actual_df.collect()
    ) == sorted(expected_rows)


def _as_tuple(table, row):
    return tuple(map(row.get, table.columns)) if isinstance(row, dict) else row


def write_parquet(path, table, rows):
    arrow_types = {
        name: _ARROW_TYPES.get(data_type)
        or pa.decimal128(*map(int, re.findall(r"\d+", data_type)))
        for name, data_type in table.columns.items()
    }
    records = [dict(zip(table.columns, _as_tuple(table, row))) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(arrow_types)), path)


def write_tables(data_dir, rows_by_table):
    """Write every table to ``data_dir`` as Parquet and return the path. Tables without given rows are empty."""
    for table in ALL_TABLES:
        write_parquet(
            Path(data_dir) / f"{table.name}.parquet",
            table,
            rows_by_table.get(table, []),
        )
    return str(data_dir)


def read_table_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table.name}.parquet").to_pylist()


def _connect(data_dir):
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.sql(
            f"CREATE VIEW {table.name} AS FROM '{data_dir}/{table.name}.parquet'"
        )
    return connection


def run_duckdb_query(data_dir, sql, *definitions):
    """Run a DuckDB query against the input tables and the named SQL definitions, and return its rows."""
    connection = _connect(data_dir)
    for name in definitions:
        connection.sql(f"CREATE TABLE {name} AS {build_definition_sql(name)}")
    return connection.sql(sql).fetchall()


def assert_matches_definition(actual_df, name, data_dir):
    """Assert that the schema and rows match the named SQL definition. Only doubles are compared with a tolerance."""
    connection = _connect(data_dir)
    connection.register("actual", actual_df.toArrow())
    connection.sql(f"CREATE TABLE expected AS {build_definition_sql(name)}")

    def get_schema(table):
        return [row[:2] for row in connection.sql(f"DESCRIBE {table}").fetchall()]

    def except_all(left, right):
        return connection.sql(
            f"FROM (FROM {left} EXCEPT ALL FROM {right}) ORDER BY ALL"
        ).fetchall()

    def to_approx_row(row):
        return tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )

    assert get_schema("actual") == get_schema("expected")
    assert except_all("actual", "expected") == list(
        map(to_approx_row, except_all("expected", "actual"))
    )


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_shuffle_row_counts(df):
    """Execute a DataFrame and return the number of rows written by each shuffle in its plan."""
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _get_exchange_nodes(df)
    ]


def get_shuffle_columns(df):
    """Execute a DataFrame and return the column names written by each shuffle in its plan."""
    return [set(node.schema().fieldNames()) for node in _get_exchange_nodes(df)]


def _get_exchange_nodes(df):
    def find_exchanges(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec":
            yield node
        if node_type == "AdaptiveSparkPlanExec":
            yield from find_exchanges(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            yield from find_exchanges(node.plan())
        else:
            children = node.children()
            for index in range(children.size()):
                yield from find_exchanges(children.apply(index))

    execution = df._jdf.queryExecution()
    execution.toRdd().count()
    return list(find_exchanges(execution.executedPlan()))


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
