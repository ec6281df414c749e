"""Joining facts to dimensions that are too large to broadcast, without shuffling all facts for each dimension.

Regular customers and best sellers account for many fact rows but few dimension rows. So the hot keys of a large
dimension are broadcast, up to the broadcast threshold, and only the facts with other keys are shuffled.
A dimension that only maps string keys to numbers is prefix-compressed, so that more of it fits in the broadcast.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from starloom.operators.joins import (
    MAX_FAN_OUT,
    SizedFrame,
    get_broadcast_threshold,
    lookup,
    row_bytes_sql,
)
from starloom.operators.packed_texts import PackingPlan, plan_packing
from starloom.scratch import checkpoint
from starloom.session import run_concurrently

_SAMPLE_RATE = 0.2
# Keys with equal frequency are hashed into this many buckets, so that the broadcast can get close to the threshold.
_FREQUENCY_BUCKET_SCALE = 8
# A broadcast that covers a smaller fraction of the facts isn't worth scanning them twice.
_MIN_BROADCAST_COVERAGE = 0.1
# A subset of a table compresses less well than the full table, as fewer keys share each prefix.
_PACKING_MARGINS = (0.85, 0.7)

_JoinFunction = Callable[[DataFrame], DataFrame]


class Dimension(NamedTuple):
    """A measured dimension table, its join key, and whether the join is null-safe.

    If the facts lack the key column, ``key_sql`` derives it just before this join, keeping it out of earlier shuffles.
    """

    table: SizedFrame
    key: str
    nulls_match: bool = False
    key_sql: str | None = None

    def keyed(self, facts: DataFrame) -> DataFrame:
        """Return the facts with the join key column, deriving it from ``key_sql`` if set."""
        return (
            facts.withColumn(self.key, F.expr(self.key_sql)) if self.key_sql else facts
        )


class _HotKeySplit(NamedTuple):
    """The hashes of a dimension's hot keys, and the size in bytes of its remaining rows.

    Both sides are split by the same hashes and then joined on the actual keys, so collisions don't affect the result.
    """

    key: str
    hashes: DataFrame
    other_bytes: int

    def most_used(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self.hashes), F.hash(self.key) == F.col("_hash"), "semi"
        )

    def others(self, df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(self.hashes), F.hash(self.key) == F.col("_hash"), "anti"
        )


class _KeyUsageRanking(NamedTuple):
    """A dimension's key hashes bucketed by frequency, with each bucket's fact count and bytes, hottest first."""

    key: str
    hashes: DataFrame
    grades: list[Row]

    def split(self, max_bytes: float) -> _HotKeySplit | None:
        """Select the hottest keys that fit in ``max_bytes``. Return None if they cover too few facts."""
        min_bucket = None
        covered_facts = 0
        selected_bytes = 0
        for bucket, fact_count, bucket_bytes in self.grades:
            if (
                not fact_count
                or not bucket
                or selected_bytes + bucket_bytes > max_bytes
            ):
                break
            min_bucket = bucket
            covered_facts = covered_facts + fact_count
            selected_bytes = selected_bytes + bucket_bytes
        if covered_facts <= _MIN_BROADCAST_COVERAGE * sum(
            row.uses for row in self.grades
        ):
            return None
        hot_hashes = self.hashes.filter(f"grade >= {min_bucket}").select("_hash")
        return _HotKeySplit(
            self.key, hot_hashes, sum(row.bytes for row in self.grades) - selected_bytes
        )


def star_join(facts: DataFrame, dimensions: Sequence[Dimension]) -> DataFrame:
    """Left join each dimension in turn, with the same result as ``lookup``. The facts are scanned more than once."""
    planners = [
        partial(_plan_dimension_join, dimension.keyed(facts), dimension)
        for dimension in dimensions
    ]
    joined = facts
    for dimension, join in zip(
        dimensions, run_concurrently(facts.sparkSession, planners)
    ):
        joined = join(dimension.keyed(joined))
    return joined


def _plan_dimension_join(facts: DataFrame, dimension: Dimension) -> _JoinFunction:
    """Choose the join strategy that shuffles the fewest facts: broadcast all keys, only the hot keys, or none."""
    table = dimension.table
    key = dimension.key
    nulls_match = dimension.nulls_match
    join = partial(lookup, on=key, nulls_match=nulls_match)
    default_join = partial(join, table=table, skew_like=facts)
    threshold = get_broadcast_threshold(facts.sparkSession)
    # Equal values of different types have different hashes.
    if (
        table.small
        or threshold <= 0
        or facts.schema[key].dataType != table.rows.schema[key].dataType
    ):
        return default_join

    def split_join(
        split: _HotKeySplit, broadcast_join: _JoinFunction, df: DataFrame
    ) -> DataFrame:
        cold_table = SizedFrame(
            split.others(table.rows), small=False, size=split.other_bytes
        )
        return broadcast_join(split.most_used(df)).unionByName(
            join(split.others(df), cold_table, skew_like=split.others(facts))
        )

    packing = plan_packing(table.rows, key)
    if packed_join := _plan_packed_join(table.rows, packing, nulls_match):
        return packed_join
    ranking = _rank_keys_by_usage(facts, table, key)
    compression_ratio = table.size / packing.size if packing and table.size else 1
    for margin in _PACKING_MARGINS:
        if margin * compression_ratio > 1 and (
            split := ranking.split(threshold * margin * compression_ratio)
        ):
            hot_df = split.most_used(table.rows)
            if packed_join := _plan_packed_join(
                hot_df, plan_packing(hot_df, key), nulls_match
            ):
                return partial(split_join, split, packed_join)
    if split := ranking.split(threshold):
        return partial(
            split_join,
            split,
            partial(join, table=SizedFrame(split.most_used(table.rows), small=True)),
        )
    return default_join


def _plan_packed_join(
    table: DataFrame, packing: PackingPlan | None, nulls_match: bool
) -> _JoinFunction | None:
    """Return a function that joins the packed table, or None if it can't be broadcast."""
    if (
        packing
        and packing.size <= get_broadcast_threshold(table.sparkSession)
        and (packed := packing.pack(table))
    ):
        return partial(packing.join, packed=packed, nulls_match=nulls_match)
    return None


def _rank_keys_by_usage(
    facts: DataFrame, table: SizedFrame, key: str
) -> _KeyUsageRanking:
    """Rank the dimension's keys by frequency in the facts. Frequencies are sampled, but sizes are measured."""
    hash_sql = f"hash(`{key}`) AS _hash"
    sampled_facts = facts.selectExpr(
        hash_sql, "1L AS uses", "0L AS entries", "0L AS bytes"
    ).sample(_SAMPLE_RATE, seed=0)
    key_stats = checkpoint(
        sampled_facts.union(
            table.rows.selectExpr(hash_sql, "0L", "1L", row_bytes_sql(table.rows))
        )
        .groupBy("_hash")
        .agg(*[F.sum(name).alias(name) for name in ("uses", "entries", "bytes")])
        .selectExpr(
            "*",
            f"IF(entries > {MAX_FAN_OUT}, 0, uses * {_FREQUENCY_BUCKET_SCALE} + pmod(_hash, {_FREQUENCY_BUCKET_SCALE})) AS grade",
        )
    )

    # Safe to collect: there are at most sqrt(2 * sample size) distinct frequencies.
    bucket_stats = key_stats.groupBy("grade").agg(
        F.expr("sum(uses) AS uses"), F.expr("sum(greatest(bytes, 8)) AS bytes")
    )
    return _KeyUsageRanking(
        key, key_stats, sorted(bucket_stats.collect(), reverse=True)
    )
