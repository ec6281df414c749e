"""Equi-joins that broadcast a side only after measuring its size, and otherwise salt the hot keys."""

import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    BinaryType,
    DoubleType,
    FloatType,
    StringType,
    StructField,
)

from starloom.scratch import checkpoint, observe_metrics
from starloom.session import run_concurrently, get_shuffle_partitions

# Join keys: column names shared by both sides, or a mapping of left names to right names.
JoinKeys = str | Sequence[str] | Mapping[str, str]

# Join types that only filter the left side.
_FILTER_JOIN_TYPES = ("semi", "anti")
_SAMPLE_RATE = 0.01
# Use more salt buckets than shuffle partitions, so the load evens out when buckets hash to the same task.
_SPLITS_PER_TASK = 8
_MIN_ROWS_PER_SPLIT = 1000
# Above this fan-out, it is worth repartitioning the join's input to balance the load.
MAX_FAN_OUT = 8
# Up to this many bytes per task, a shuffle hash join is cheaper than a sort-merge join.
_HASHED_BYTES_PER_TASK = 32 * 1024**2


@dataclass(frozen=True)
class SizedFrame:
    """One side of a join with its size statistics.

    Attributes:
        small: whether it fits under the broadcast threshold.
        fan_out: the maximum number of rows per key, if it is small.
        size: its in-memory size in bytes, if measured.
    """

    rows: DataFrame
    small: bool
    fan_out: int = 1
    size: int | None = None


def get_broadcast_threshold(spark: SparkSession) -> int:
    """``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if broadcasting is off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def sized(table: DataFrame, keys: Sequence[str] = ()) -> SizedFrame:
    """Measure whether ``table`` can be broadcast. Call this once for a table used in several joins.

    Plan estimates and compressed file sizes can understate the size, so the rows themselves are measured. A plain
    file scan is measured directly, unless its files already exceed the threshold; any other DataFrame is measured
    while it is checkpointed. Pass ``keys`` if the table may have duplicate join keys.
    """
    threshold = get_broadcast_threshold(table.sparkSession)
    scan_bytes = _get_scan_bytes(table)
    if scan_bytes > max(threshold, 0):
        return SizedFrame(table, small=False)
    total_bytes_sql = f"coalesce(sum({row_bytes_sql(table)}), 0)"
    if not scan_bytes:
        table, metrics = observe_metrics(table, size=total_bytes_sql)
        table = checkpoint(table)
        size = metrics.get["size"]
        if size > threshold or not keys or not size:
            return SizedFrame(table, size <= threshold, size=size)
    key_stats = (
        table.coalesce(1)
        .groupBy(*keys)
        .agg(F.expr(f"{total_bytes_sql} AS _bytes"), F.count("*").alias("_rows"))
    )
    size, max_rows_per_key = key_stats.selectExpr(
        "coalesce(sum(_bytes), 0)", "coalesce(max(_rows), 1)"
    ).first()
    return SizedFrame(table, size <= threshold, max_rows_per_key if keys else 1, size)


def measure_sizes(*tables: tuple[DataFrame, str]) -> list[SizedFrame]:
    """Run ``sized`` concurrently on several ``(table, join key)`` pairs."""
    return run_concurrently(
        tables[0][0].sparkSession,
        [partial(sized, table, [key]) for table, key in tables],
    )


def _get_scan_bytes(table: DataFrame) -> int:
    """Return the on-disk size of a file scan with only projections on top, or 0 for any other plan."""
    plan = node = table._jdf.queryExecution().optimizedPlan()
    while node.nodeName() == "Project":
        node = node.child()
    return (
        int(plan.stats().sizeInBytes()) if node.nodeName() == "LogicalRelation" else 0
    )


def row_bytes_sql(table: DataFrame) -> str:
    """Return a SQL expression for the bytes that a row of ``table`` counts towards the broadcast threshold."""
    return " + ".join(map(_field_bytes_sql, table.schema))


def _field_bytes_sql(field: StructField) -> str:
    if isinstance(field.dataType, AtomicType) and not isinstance(
        field.dataType, StringType | BinaryType
    ):
        return "8L"
    return f"8L + coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedFrame,
    on: JoinKeys,
    how: str = "left",
    *,
    nulls_match: bool = False,
    skew_like: DataFrame | None = None,
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join ``table`` to ``rows``, handling key skew so that no task is overloaded.

    The result has the columns of ``rows``, followed by the non-key columns of ``table``. Duplicate keys in
    ``table`` multiply rows, as in any join.

    Args:
        how: ``left``, ``inner``, ``semi`` or ``anti``.
        nulls_match: whether to compare keys with null-safe equality.
        skew_like: a DataFrame with the same keys as ``rows`` that is cheaper to sample, such as the scan
            upstream of an earlier join.
        spread_by: columns of ``rows`` to derive the salt from, such as an id. Rows with equal values in them are left
            to Spark's adaptive skew join. By default all deterministic columns are used, and an extra sample
            checks for duplicate rows.
    """
    key_mapping = normalize_join_keys(on)
    if not isinstance(table, SizedFrame):
        table = sized(
            table, () if how in _FILTER_JOIN_TYPES else list(key_mapping.values())
        )
    key_aliases = {left_key: f"_key{i}" for i, left_key in enumerate(key_mapping)}
    right_df = table.rows.withColumnsRenamed(
        {key_mapping[left_key]: alias for left_key, alias in key_aliases.items()}
    )
    if table.small:
        if table.fan_out > MAX_FAN_OUT:
            rows = rows.repartition(get_shuffle_partitions(rows.sparkSession))
        return rows.join(
            F.broadcast(right_df), build_join_condition(key_aliases, nulls_match), how
        ).drop(*key_aliases.values())
    if not nulls_match:
        right_df = right_df.dropna(subset=list(key_aliases.values()))
    if how in _FILTER_JOIN_TYPES:
        right_df = right_df.select(*key_aliases.values()).distinct()
    left_side = _JoinSide(
        rows, list(key_aliases), rows if skew_like is None else skew_like, spread_by
    )
    right_side = _JoinSide(right_df, list(key_aliases.values()), right_df)
    return _salted_join(
        left_side, right_side, how, nulls_match, _choose_join_hint(table)
    ).drop(*key_aliases.values())


def _choose_join_hint(table: SizedFrame) -> str | None:
    """Choose a join hint for a table measured as large. Without one, Spark might broadcast it based on an estimate."""
    if table.size is None:
        return None
    return (
        "shuffle_hash"
        if table.size
        <= _HASHED_BYTES_PER_TASK * get_shuffle_partitions(table.rows.sparkSession)
        else "merge"
    )


def normalize_join_keys(on: JoinKeys) -> dict[str, str]:
    """Return the join keys as a mapping of left column names to right column names."""
    if isinstance(on, Mapping):
        return dict(on)
    return {name: name for name in ([on] if isinstance(on, str) else on)}


def build_join_condition(
    key_mapping: Mapping[str, str], nulls_match: bool = True
) -> Column:
    """Build an equi-join condition from a mapping of left column names to right column names."""
    operator = "<=>" if nulls_match else "="
    return F.expr(
        " AND ".join(
            f"`{left}` {operator} `{right}`" for left, right in key_mapping.items()
        )
    )


def find_hot_keys(keys: DataFrame) -> DataFrame:
    """Return the keys that are too frequent for one task, with the number of salt buckets each needs in ``pieces``.

    A key is hot if it exceeds one bucket's share of a sample, so there are fewer hot keys than buckets: the
    result size is bounded by the shuffle partition count, not by the data volume. Because it is based on a
    sample, checkpoint the result before using it on both sides of a join.
    """
    num_buckets = _SPLITS_PER_TASK * get_shuffle_partitions(keys.sparkSession)
    counts = (
        keys.sample(_SAMPLE_RATE, seed=0)
        .groupBy(*keys.columns)
        .agg(F.count("*").alias("_rows"))
    )
    bucket_size = counts.selectExpr(
        f"greatest(sum(_rows) / {num_buckets}, {_MIN_ROWS_PER_SPLIT * _SAMPLE_RATE})"
    ).scalar()
    return counts.select(
        *keys.columns, F.ceil(F.col("_rows") / bucket_size).alias("pieces")
    ).filter("pieces > 1")


def get_deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the columns that are safe to derive a salt from. Float sums and collected arrays may change on task retry."""
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, AtomicType)
        and not isinstance(field.dataType, FloatType | DoubleType)
    ]


@dataclass(frozen=True)
class _JoinSide:
    """One side of a salted join, with the DataFrame that is sampled to detect its skew."""

    rows: DataFrame
    keys: Sequence[str]
    sampled: DataFrame
    spread_by: Sequence[str] = ()

    def hot(self, key_aliases: Iterable[str]) -> DataFrame:
        return find_hot_keys(self.sampled.select(*self.keys).toDF(*key_aliases))

    def has_hot_copies(self) -> bool:
        if self.spread_by:
            return False
        value_cols = [
            name
            for name in get_deterministic_columns(self.rows)
            if name in self.sampled.columns
        ]
        return not find_hot_keys(
            self.sampled.select(F.xxhash64(*self.keys, *value_cols).alias("_values"))
        ).isEmpty()

    def dealt(
        self,
        salt_grids: DataFrame,
        num_salts_col: str,
        salt_col: str,
        count_col: str,
        is_hot: bool,
    ) -> DataFrame:
        """Add the dimensions of each key's salt grid, and a ``salt_col`` hashed from the row's values.

        Exact duplicates always hash to the same salt. If there are many, they are aggregated instead, and each
        salt bucket gets one row with its share of the duplicate count in ``count_col``.
        """
        grid_keys = salt_grids.columns[: len(self.keys)]
        df = self.rows.join(
            F.broadcast(salt_grids),
            build_join_condition(dict(zip(self.keys, grid_keys))),
            "left",
        ).drop(*grid_keys)
        df = df.fillna(1, ["_height", "_width"])
        if not is_hot:
            return df.withColumn(salt_col, F.lit(0).cast("long"))
        df = df.withColumn(
            salt_col,
            F.pmod(
                F.xxhash64(
                    *self.keys, *(self.spread_by or get_deterministic_columns(df))
                ),
                num_salts_col,
            ),
        )
        if not self.has_hot_copies():
            return df
        counts = (
            df.filter(f"{num_salts_col} > 1")
            .groupBy(*df.columns)
            .agg(F.count("*").alias("_all"))
        )
        bucket_counts = counts.selectExpr(
            "*", f"explode(sequence(0, least(_all, {num_salts_col}) - 1)) AS _share"
        ).withColumns(
            {
                salt_col: F.expr(f"({salt_col} + _share) % {num_salts_col}"),
                count_col: F.expr(
                    f"(_all - _share + {num_salts_col} - 1) DIV {num_salts_col}"
                ),
            }
        )
        return (
            df.filter(f"{num_salts_col} = 1")
            .withColumn(count_col, F.lit(1))
            .unionByName(bucket_counts.drop("_all", "_share"))
        )


def _salted_join(
    left: _JoinSide,
    right: _JoinSide,
    how: str,
    nulls_match: bool,
    join_hint: str | None,
) -> DataFrame:
    """Run a shuffle join that spreads each hot key over a two-dimensional grid of salt buckets.

    A left row is assigned to one grid row and replicated across all grid columns; a right row does the opposite,
    so each pair is joined exactly once. Salts are hashed from row values, so they don't depend on the input
    partitioning, don't block predicate pushdown, and stay the same on task retry.
    """

    def join(left_df: DataFrame, right_df: DataFrame, **salt_keys: str) -> DataFrame:
        condition = build_join_condition(
            dict(zip(left.keys, right.keys)) | salt_keys, nulls_match
        )
        return left_df.join(
            right_df.hint(join_hint) if join_hint else right_df, condition, how
        )

    key_aliases = [f"_hot{i}" for i in range(len(left.keys))]
    salt_grids = left.hot(key_aliases).selectExpr(
        *key_aliases, "pieces AS _height", "1L AS _width"
    )
    if how not in _FILTER_JOIN_TYPES:
        widths = right.hot(key_aliases).selectExpr(*key_aliases, "1L", "pieces")
        salt_grids = (
            salt_grids.union(widths)
            .groupBy(*key_aliases)
            .max("_height", "_width")
            .toDF(*salt_grids.columns)
        )
    salt_grids, skew_metrics = observe_metrics(
        salt_grids, left="count_if(_height > 1) > 0", right="count_if(_width > 1) > 0"
    )
    salt_grids = checkpoint(salt_grids)
    if not any(skew_metrics.get.values()):
        return join(left.rows, right.rows)

    salted_left = left.dealt(
        salt_grids, "_height", "_row", "_left_copies", skew_metrics.get["left"]
    )
    salted_right = right.dealt(
        salt_grids,
        "_width",
        "_right_column",
        "_right_copies",
        skew_metrics.get["right"],
    )
    joined = join(
        salted_left.selectExpr("*", "explode(sequence(0, _width - 1)) AS _column"),
        salted_right.selectExpr(
            "* EXCEPT (_height, _width)",
            "explode(sequence(0, _height - 1)) AS _right_row",
        ),
        _row="_right_row",
        _column="_right_column",
    )
    if how == "left":
        # A key with several grid columns is known to exist on the right, so its unmatched replicas are dropped.
        joined = joined.filter("_right_row IS NOT NULL OR _width = 1")
    for count_col in ("_left_copies", "_right_copies"):
        if count_col in joined.columns:
            explode_duplicates = F.explode_outer(
                F.array_repeat(F.lit(True), F.col(count_col).cast("int"))
            )
            joined = joined.withColumn(count_col, explode_duplicates).drop(count_col)
    return joined.drop(
        "_height", "_width", "_row", "_column", "_right_row", "_right_column"
    )
