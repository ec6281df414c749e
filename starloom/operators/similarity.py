"""An exact edit-distance similarity join that avoids all-pairs comparison within large blocks.

Based on Pass-Join (Li et al. 2011). Each text is split into segments: two edits affect at most two of them, and
the rest must appear in the other text at known offsets. A signature is a hash of the unaffected segments, so only
texts that share most of their characters become candidate pairs.
"""

from collections.abc import Sequence
from itertools import combinations
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, sized
from starloom.operators.stacking import union_all
from starloom.scratch import checkpoint, observe_metrics
from starloom.session import get_shuffle_partitions


class EditPattern(NamedTuple):
    """A placement of edits: the edited segments, the shift of the text between them, and the change in length."""

    first: int
    last: int
    shift: int
    growth: int


# Up to this block size, comparing all pairs is cheaper than generating signatures.
SMALL_BLOCK_SIZE = 32
# Up to this size, a block is sent to one partition and its signatures are generated there, to avoid shuffling them.
LOCAL_BLOCK = 10_000
_TEXTS_PER_TASK = 100_000


def find_similar_texts(
    left: DataFrame,
    right: DataFrame | None,
    text: str,
    max_edits: int,
    block: Sequence[str] = (),
    segments: int = 5,
) -> DataFrame:
    """Find all distinct text pairs within ``max_edits`` (1 or 2) code point edits that match on the ``block`` columns.

    Returns the block columns, ``text_a`` from the left, ``text_b`` from the right, and their ``distance``.
    Without ``right``, this is a self-join that returns each pair once, including each text paired with itself.
    More ``segments`` generate more signatures but fewer false positive candidates.
    """
    if max_edits not in (1, 2):
        raise ValueError("max_edits must be 1 or 2")
    is_self_join = right is None
    # In a self-join, only the longer text needs to probe for the shorter one.
    probes = [
        pattern
        for pattern in _enumerate_edit_patterns(segments, max_edits)
        if pattern.growth >= 0 or not is_self_join
    ]
    patterns = {
        "text_a": probes,
        "text_b": [
            pattern for pattern in probes if pattern.shift == pattern.growth == 0
        ],
    }

    def generate_signatures(
        sides: Sequence[DataFrame], crowded: str = "true"
    ) -> list[DataFrame]:
        renamed = [
            df.withColumnRenamed("_text", name)
            for df, name in zip((sides[0], sides[-1]), patterns)
        ]
        return [
            _add_signatures(df, name, patterns[name], segments, crowded).select(
                *df.columns, "signature"
            )
            for df, name in zip(renamed, patterns)
        ]

    def join_across_partitions(sides: Sequence[DataFrame]) -> DataFrame:
        return lookup(
            *generate_signatures(sides), ["signature", *block], "inner"
        ).select(*block, *patterns)

    def join_within_partitions(sides: Sequence[DataFrame], texts: int) -> DataFrame:
        num_partitions = max(
            get_shuffle_partitions(left.sparkSession), texts // _TEXTS_PER_TASK + 1
        )
        partition_id = F.pmod(F.hash(*block), F.lit(num_partitions))
        partitioned = [
            side.withColumn("_task", partition_id).repartitionById(
                num_partitions, "_task"
            )
            for side in sides
        ]
        probe_df, index_df = generate_signatures(
            partitioned, f"_texts > {SMALL_BLOCK_SIZE}"
        )
        return probe_df.join(
            index_df.hint("shuffle_hash"), ["_task", "signature", *block]
        ).select(*block, *patterns)

    tables = [left] if is_self_join else [left, right]
    sides = [
        df.select(*block, F.col(text).alias("_text")).dropna().distinct()
        for df in tables
    ]
    if block:
        sides, num_texts, max_block_size = _add_block_sizes(sides, block)
        candidates = join_within_partitions(
            [side.filter(f"_texts <= {LOCAL_BLOCK}") for side in sides], num_texts
        )
        if max_block_size > LOCAL_BLOCK:
            large_blocks = [
                side.filter(f"_texts > {LOCAL_BLOCK}").drop("_texts") for side in sides
            ]
            candidates = candidates.union(join_across_partitions(large_blocks))
    else:
        candidates = join_across_partitions(sides)
    if is_self_join:
        candidates = candidates.filter(
            "length(text_a) > length(text_b) OR (length(text_a) = length(text_b) AND text_a <= text_b)"
        )
    return (
        candidates.selectExpr(
            *block,
            "text_a",
            "text_b",
            f"levenshtein(text_a, text_b, {max_edits}) AS distance",
        )
        .filter(f"distance BETWEEN 0 AND {max_edits}")
        .distinct()
    )


def _add_block_sizes(
    sides: Sequence[DataFrame], block: Sequence[str]
) -> tuple[list[DataFrame], int, int]:
    """Return the sides with each row's block size in ``_texts``, the total text count, and the largest block size."""
    sides = list(map(checkpoint, sides))
    sizes = union_all(sides).groupBy(*block).agg(F.count("*").alias("_texts"))
    sizes, metrics = observe_metrics(
        sizes, texts="coalesce(sum(_texts), 0)", largest="coalesce(max(_texts), 0)"
    )
    sizes = sized(sizes)
    return (
        [lookup(side, sizes, block, spread_by=["_text"]) for side in sides],
        metrics.get["texts"],
        metrics.get["largest"],
    )


def _enumerate_edit_patterns(segments: int, max_edits: int) -> list[EditPattern]:
    deltas = (-1, 0, 1)
    if max_edits == 1:
        return [
            EditPattern(segment, segment, 0, delta)
            for segment in range(segments)
            for delta in deltas
        ]
    return sorted(
        {
            EditPattern(first, last, shift if last > first + 1 else 0, shift + delta)
            for first, last in combinations(range(segments), 2)
            for shift in deltas
            for delta in deltas
        }
    )


def _add_signatures(
    texts: DataFrame,
    text: str,
    patterns: list[EditPattern],
    segments: int,
    crowded: str,
) -> DataFrame:
    """Add one signature per edit pattern: a hash of the segments that the pattern leaves unchanged.

    Rows for which the SQL condition ``crowded`` is false all get the same constant signature.
    """

    def segment_start(segment: str) -> str:
        return f"int(({segment}) * size DIV {segments})"

    patterns_sql = ", ".join(f"struct{tuple(pattern)}" for pattern in patterns)
    prefix = f"left({text}, {segment_start('first')})"
    middle = f"substr({text}, {segment_start('first + 1')} + shift + 1, {segment_start('last')} - {segment_start('first + 1')})"
    suffix = f"right({text}, size - {segment_start('last + 1')})"
    return (
        texts.selectExpr(
            "*",
            f"inline_outer(IF({crowded}, array({patterns_sql}), NULL)) AS ({', '.join(EditPattern._fields)})",
        )
        .selectExpr("*", f"length({text}) - growth AS size")
        .selectExpr(
            "*",
            f"IF({crowded}, xxhash64(size, first, last, {prefix}, {middle}, {suffix}), 0) AS signature",
        )
    )
