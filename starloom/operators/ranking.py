"""Selecting the top-ranked rows per key."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName


def sort_columns(order_by: Iterable[ColumnOrName]) -> list[Column]:
    """Convert ``order_by`` to sort expressions. Plain column names sort ascending with nulls last."""
    return [F.asc_nulls_last(col) if isinstance(col, str) else col for col in order_by]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Iterable[ColumnOrName],
    n: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a limit on ``row_number`` within each input partition before the shuffle, so even a heavily
    skewed key sends only ``n`` rows per partition to its task.
    """
    window = Window.partitionBy(*keys).orderBy(*sort_columns(order_by))
    return df.withColumn(rank_col, F.row_number().over(window)).filter(
        f"`{rank_col}` <= {n}"
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Iterable[ColumnOrName]
) -> DataFrame:
    """Return the first row per key, pruning rows before the shuffle like ``top_n_per_key``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")
