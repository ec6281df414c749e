"""Repair and aggregate monetary amounts. Money always uses decimal types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName, column


def line_amount(quantity: ColumnOrName, price: ColumnOrName) -> Column:
    """Compute the line amount as quantity times absolute price, ignoring the amount in the source."""
    return (column(quantity) * F.abs(price)).cast("decimal(20,2)")


def repair_price(
    amount: ColumnOrName, quantity: ColumnOrName, price: ColumnOrName
) -> Column:
    """Return the price if it is positive, otherwise amount divided by quantity, rounded to the nearest cent."""
    price = column(price)
    derived_price = F.try_divide(amount, quantity).cast("decimal(12,2)")
    return F.when(price > 0, price.cast("decimal(12,2)")).otherwise(derived_price)


def sum_money(sql_expr: str) -> Column:
    """Sum a monetary SQL expression, treating nulls as 0."""
    return F.expr(f"CAST(coalesce(sum({sql_expr}), 0) AS decimal(38,2))")


def sum_units(sql_expr: str) -> Column:
    """Sum an integer SQL expression, treating nulls as 0."""
    return F.expr(f"coalesce(sum({sql_expr}), 0)")
