"""Parse numbers from CSV text with stricter validation than a cast."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, column


def is_number(text: ColumnOrName) -> Column:
    """Check for a plain decimal number with no exponent or thousands separators, ignoring surrounding spaces."""
    return column(text).rlike(r"^ *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z")


def parse_integer(text: ColumnOrName, sql_type: str = "bigint") -> Column:
    """Parse an integer, accepting forms like ``17.0``. Return null on invalid input or overflow."""
    return F.regexp_extract(text, r"^ *+([+-]?[0-9]++)(?:\.0++)? *+\z", 1).try_cast(
        sql_type
    )


def try_cast_text(text: ColumnOrName, sql_type: str) -> Column:
    """Cast text to a string, integer or decimal type. Return null on invalid input or overflow."""
    if sql_type == "string":
        return column(text)
    if sql_type.startswith("decimal"):
        return F.when(is_number(text), column(text).try_cast(sql_type))
    return parse_integer(text, sql_type)
