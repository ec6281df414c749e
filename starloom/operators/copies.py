"""Duplicate row counts for high-cardinality tables, where nearly all rows are unique."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import find_hot_keys
from starloom.scratch import counted
from starloom.session import run_concurrently, get_shuffle_partitions

ROWS_PER_TASK = 500_000


def count_row_occurrences(
    df: DataFrame, count_col: str, rows_per_task: int = ROWS_PER_TASK
) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``. Nulls compare as equal.

    With a plain ``groupBy``, partial aggregation would hold an entire input split in a hash table without reducing
    it. Rows are therefore repartitioned first, with a partition count based on the row count. Only the few heavily
    duplicated rows are aggregated map-side.
    """

    def count_rows(subset_df: DataFrame) -> DataFrame:
        return subset_df.groupBy(df.columns).agg(F.count("*").alias(count_col))

    row_hash = F.xxhash64(*df.columns)
    hot_keys = find_hot_keys(df.select(row_hash.alias("_values"))).select("_values")
    (hot_keys, hot_key_count), row_count = run_concurrently(
        df.sparkSession, [lambda: counted(hot_keys), df.count]
    )
    num_partitions = max(
        get_shuffle_partitions(df.sparkSession), row_count // rows_per_task + 1
    )
    if not hot_key_count:
        return count_rows(df.repartition(num_partitions, *df.columns))
    hot_df, non_hot_df = (
        df.join(F.broadcast(hot_keys), row_hash == F.col("_values"), how)
        for how in ("semi", "anti")
    )
    return count_rows(hot_df).union(
        count_rows(non_hot_df.repartition(num_partitions, *df.columns))
    )
