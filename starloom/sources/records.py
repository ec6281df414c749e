"""From CSV records to a source's columns. A record is an array of fields in the column ``record``."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.csv_text import null_if_token
from starloom.functions.numbers import try_cast_text
from starloom.schemas import Table


def get_column_indices(names: str, table: Table) -> Column:
    """For each of the table's columns, its first index in the array column ``names``, or -1."""
    places = (
        f"CAST(array_position({names}, '{name}') - 1 AS int)" for name in table.columns
    )
    return F.expr(f"array({', '.join(places)})")


def with_text_columns(records: DataFrame, table: Table) -> DataFrame:
    """Add the table's columns as text, found through the index array ``places``.

    Absent columns, the fields that a short record lacks, and null tokens are null.
    """
    return records.withColumns(_extract_text_columns(table)).drop("places")


def cast_to_schema(text_rows: DataFrame, table: Table) -> DataFrame:
    """Give the columns their types. Values that can't be read become null and are named in ``unreadable``."""
    numeric = [name for name, kind in table.columns.items() if kind != "string"]
    read = (
        text_rows.select("*", _parse_numeric_columns(table)) if numeric else text_rows
    )
    failed = [
        f"IF({name} IS NOT NULL AND typed_{name} IS NULL, '{name}', NULL)"
        for name in numeric
    ]
    return read.selectExpr(
        *[
            f"typed_{name} AS {name}" if name in numeric else name
            for name in text_rows.columns
        ],
        f"nullif(concat_ws(', ', {', '.join(failed) or 'NULL'}), '') AS unreadable",
    )


@cache
def _extract_text_columns(table: Table) -> dict[str, Column]:
    return {
        name: null_if_token(F.expr(f"get(record, places[{index}])"))
        for index, name in enumerate(table.columns)
    }


@cache
def _parse_numeric_columns(table: Table) -> Column:
    """Behind a generator each value is parsed once; a plain column would be copied into every later filter."""
    values = [
        try_cast_text(name, kind).alias(f"typed_{name}")
        for name, kind in table.columns.items()
        if kind != "string"
    ]
    return F.inline(F.array(F.struct(*values)))
