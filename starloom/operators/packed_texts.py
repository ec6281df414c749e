"""Prefix compression that fits more of a string-to-number lookup table into a broadcast.

Article numbers and similar codes share prefixes, so one row can represent all keys with the same prefix and list
only their suffixes and values: ``BK-R1`` with ``;0-S=7;2-M=3,4`` encodes ``BK-R10-S`` once and ``BK-R12-M`` twice.
When prefixes have many keys, the keys are hash-bucketed into several such lists.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import MAX_FAN_OUT, SizedFrame, lookup, sized
from starloom.operators.ranking import top_n_per_key
from starloom.scratch import observe_metrics

_MAX_PREFIX_LENGTH = 24
# Longer lists compress better, but every lookup has to scan one.
_LIST_ROWS = 10
_MAX_LIST_ROWS = 256
# Overhead per list, excluding its prefix and entries.
_LIST_BYTES = 18


class PackingPlan(NamedTuple):
    """The parameters for packing a table of ``key`` and ``number``, and its estimated packed size in bytes."""

    key: str
    number: str
    prefix_length: int
    lists_per_prefix: int
    size: int

    def cut(self, df: DataFrame) -> DataFrame:
        """Split the key into ``_heading`` (hash bucket and prefix) and ``_label`` (suffix, with delimiters escaped)."""
        suffix_sql = f"coalesce(substr(`{self.key}`, {self.prefix_length + 1}), '')"
        for i, char in enumerate("%;="):
            suffix_sql = f"replace({suffix_sql}, '{char}', '%{i}')"
        prefix_sql = f"left(`{self.key}`, {self.prefix_length})"
        list_key_sql = (
            f"pmod(hash(`{self.key}`), {self.lists_per_prefix}) || ':' || {prefix_sql}"
        )
        return df.withColumns(
            {
                "_heading": F.expr(list_key_sql),
                "_label": F.expr(f"';' || {suffix_sql} || '='"),
            }
        )

    def pack(self, table: DataFrame) -> SizedFrame | None:
        """Pack ``table`` into one row per list. Return None if it can't be broadcast or a list or key has too many rows."""
        # One row over the limit is enough to detect an oversized list without collecting all its rows in one task.
        capped = top_n_per_key(
            self.cut(table), ["_heading"], ["_label"], _MAX_LIST_ROWS + 1, "_place"
        )
        entries = capped.groupBy("_heading", "_label").agg(
            F.expr(
                f"concat_ws(',', collect_list(coalesce(string(`{self.number}`), ''))) AS _numbers"
            ),
            F.expr("count(*) AS _rows"),
        )
        lists = entries.groupBy("_heading").agg(
            F.expr("concat_ws('', collect_list(_label || _numbers)) AS _list"),
            F.expr(
                f"max(_rows) > {MAX_FAN_OUT} OR sum(_rows) > {_MAX_LIST_ROWS} AS _crowded"
            ),
        )
        lists, metrics = observe_metrics(lists, crowded="count_if(_crowded)")
        packed = sized(lists.drop("_crowded"))
        return packed if packed.small and not metrics.get["crowded"] else None

    def join(self, df: DataFrame, packed: SizedFrame, nulls_match: bool) -> DataFrame:
        """Left join ``packed`` as if it were the original table: one row per matching value, or a null if unmatched."""
        joined = lookup(self.cut(df), packed, "_heading", nulls_match=nulls_match)
        # If the label is missing, substring_index returns the whole list, which is empty before its first delimiter.
        values_sql = "substring_index(substring_index(_list, _label, -1), ';', 1)"
        unpacked = joined.select(
            *df.columns,
            F.explode_outer(F.split(F.expr(values_sql), ",")).alias(self.number),
        )
        return unpacked.withColumn(
            self.number, F.expr(f"bigint(nullif(`{self.number}`, ''))")
        )


def plan_packing(table: DataFrame, key: str) -> PackingPlan | None:
    """Choose the longest prefix whose lists reach the target size.

    Return None unless the table consists of a string key and one ``bigint`` column.
    """
    value_dtypes = table.drop(key).dtypes
    if dict(table.dtypes)[key] != "string" or [dtype for _, dtype in value_dtypes] != [
        "bigint"
    ]:
        return None
    value_col = value_dtypes[0][0]
    entry_bytes_sql = f"octet_length(concat_ws('', ';', `{key}`, '=', `{value_col}`))"
    num_rows, total_bytes, max_key_length = table.selectExpr(
        "count(*)", f"sum({entry_bytes_sql})", f"max(length(`{key}`))"
    ).first()
    if not max_key_length:
        return None
    lengths_sql = (
        f"explode(sequence(1, {min(max_key_length, _MAX_PREFIX_LENGTH)})) AS length"
    )
    prefixes = table.selectExpr(f"`{key}` AS text", lengths_sql).selectExpr(
        "length", "left(text, length) AS prefix"
    )
    prefix_stats = prefixes.groupBy("length").agg(
        F.expr("approx_count_distinct(prefix) AS different"),
        F.expr("sum(octet_length(prefix)) AS shared"),
    )
    prefix_stats = prefix_stats.collect()
    candidates = [
        stats for stats in prefix_stats if stats.different * _LIST_ROWS <= num_rows
    ]
    length, num_prefixes, prefix_bytes = max(candidates, default=min(prefix_stats))
    num_buckets = max(num_rows // (num_prefixes * _LIST_ROWS), 1)
    return PackingPlan(
        key,
        value_col,
        length,
        num_buckets,
        total_bytes
        - prefix_bytes
        + num_prefixes * num_buckets * (_LIST_BYTES + length),
    )
