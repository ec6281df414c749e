"""Row numbers, running totals and exact quantiles over a sort order, without a single-partition window.

Rows are range partitioned and sorted. Each partition is processed independently, and only per-partition
totals are exchanged between them.
"""

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName
from starloom.operators.joins import build_join_condition
from starloom.operators.ranking import sort_columns
from starloom.scratch import checkpoint

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_IDS_PER_PARTITION = 2**33


def _range_partition_and_sort(
    df: DataFrame, order_by: Iterable[ColumnOrName]
) -> DataFrame:
    """Sort the rows, adding each row's partition id (``_slice``) and its index in that partition (``_position``).

    The input partition id breaks ties, so that a long run of equal rows can span partitions. The checkpoint
    fixes the range boundaries, which Spark would otherwise resample for every action.
    """
    sorted_df = df.selectExpr("*", "spark_partition_id() AS _origin").orderBy(
        *sort_columns(order_by), "_origin"
    )
    return checkpoint(
        sorted_df.selectExpr(
            "* EXCEPT (_origin)",
            "spark_partition_id() AS _slice",
            f"monotonically_increasing_id() % {_IDS_PER_PARTITION} AS _position",
        )
    )


def add_row_numbers(
    df: DataFrame, order_by: Iterable[ColumnOrName], output_col: str, start: int = 1
) -> DataFrame:
    """Prepend a column of consecutive row numbers, ordered by ``order_by`` and beginning at ``start``."""
    sorted_df = _range_partition_and_sort(df, order_by)
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[_slice]"
    return sorted_df.selectExpr(
        f"{offset_sql} + _position AS `{output_col}`", "* EXCEPT (_slice, _position)"
    )


def continue_row_numbers(
    df: DataFrame,
    order_by: Iterable[ColumnOrName],
    output_col: str,
    existing_df: DataFrame,
) -> DataFrame:
    """Number new rows starting after the maximum ``output_col`` in ``existing_df``, so existing numbers stay stable."""
    max_existing = existing_df.agg(F.max(output_col)).first()[0]
    return add_row_numbers(df, order_by, output_col, start=(max_existing or 0) + 1)


def add_running_totals(
    df: DataFrame,
    order_by: Iterable[ColumnOrName],
    value_cols: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """For each non-null value column ``x``, add ``running_x`` (including the current row) and ``total_x``.

    Both are computed per value of ``keys``. The keys may be arbitrarily skewed.
    """
    sorted_df = _range_partition_and_sort(df, [*keys, *order_by])
    group_aliases = {name: f"_piece{i}" for i, name in enumerate(["_slice", *keys])}

    # Only a partition's first and last key can span other partitions, so at most two rows per partition remain.
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_totals = (
        sorted_df.groupBy(*group_aliases)
        .agg(*[F.sum(name).alias(name) for name in value_cols])
        .select(
            *[F.col(name).alias(alias) for name, alias in group_aliases.items()],
            *[
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in value_cols
            ],
            *[
                F.sum(name).over(key_window).alias(f"_all_{name}")
                for name in value_cols
            ],
            F.count("*").over(key_window).alias("_slices"),
        )
        .filter("_slices > 1")
    )

    local_window = Window.partitionBy(*group_aliases)
    running_window = local_window.orderBy("_position").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {}
    for name in value_cols:
        totals[f"running_{name}"] = F.sum(name).over(running_window) + F.zeroifnull(
            f"_before_{name}"
        )
        totals[f"total_{name}"] = F.coalesce(
            f"_all_{name}", F.sum(name).over(local_window)
        )
    joined = sorted_df.join(
        F.broadcast(boundary_totals), build_join_condition(group_aliases), "left"
    )
    return joined.withColumns(totals).select(*df.columns, *totals)


def add_window_running_totals(
    df: DataFrame, order_by: str, value_cols: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Like ``add_running_totals``, but with a plain window per key, for data aggregated to one row per day or day count."""
    key_window = Window.partitionBy(*keys)
    totals = {}
    for name in value_cols:
        totals[f"running_{name}"] = F.sum(name).over(key_window.orderBy(order_by))
        totals[f"total_{name}"] = F.sum(name).over(key_window)
    return df.withColumns(totals)


def histogram_percentile(value_col: str, count_col: str, percent: int) -> Column:
    """Return the smallest ``value_col`` whose cumulative count reaches ``percent`` of the total.

    This is an aggregate expression over a histogram processed by ``add_running_totals``, ordered by ``value_col``.
    """
    return F.expr(
        f"min(`{value_col}`) FILTER (WHERE running_{count_col} * 100 >= total_{count_col} * {percent})"
    )
