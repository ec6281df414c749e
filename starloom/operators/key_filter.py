"""A Bloom filter on join keys that removes non-matching rows before a shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.joins import lookup, sized
from starloom.scratch import checkpoint

# The filter has at most this many 64-bit words regardless of the number of keys, so it is safe to broadcast.
_NUM_WORDS = 2**20
_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A Bloom filter that passes every row whose key is in ``keys``, plus a few false positives.

    The false positive rate is about 5% at ten million keys. Far beyond that every row passes, which only affects
    performance. Matching is null-safe, and the key columns must have the same types on both sides.
    """

    def __init__(self, keys: DataFrame):
        word_sql, mask_sql = _word_and_mask_sql(keys.columns)
        words = keys.groupBy(F.expr(f"{word_sql} AS _filter_word")).agg(
            F.expr(f"bit_or({mask_sql}) AS _filter_bits")
        )
        self._words = F.broadcast(checkpoint(words))

    def passed(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows that may have a match."""
        return self._join(df, key_cols, "semi")

    def stopped(self, df: DataFrame, *key_cols: str) -> DataFrame:
        """Return the rows that definitely have no match."""
        return self._join(df, key_cols, "anti")

    def _join(self, df: DataFrame, key_cols: Sequence[str], how: str) -> DataFrame:
        word_sql, mask_sql = _word_and_mask_sql(key_cols)
        return df.join(
            self._words,
            F.expr(f"{word_sql} = _filter_word AND {mask_sql} & ~_filter_bits = 0"),
            how,
        )


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Filter ``df`` with a null-safe ``semi`` or ``anti`` join on all columns of ``keys``.

    If ``keys`` is too large to broadcast, a Bloom filter limits the shuffle to rows that may have a match.
    """
    key_cols, sized_keys = keys.columns, sized(keys)
    if sized_keys.small or df.select(key_cols).dtypes != keys.dtypes:
        return lookup(df, sized_keys, key_cols, how, nulls_match=True)
    bloom_filter = KeyBloomFilter(sized_keys.rows)
    filtered = lookup(
        bloom_filter.passed(df, *key_cols), sized_keys, key_cols, how, nulls_match=True
    )
    return (
        filtered
        if how == "semi"
        else filtered.unionByName(bloom_filter.stopped(df, *key_cols))
    )


def _word_and_mask_sql(key_cols: Sequence[str]) -> tuple[str, str]:
    """Return SQL for a key's word index and bit mask. A shift uses only the low six bits of its distance."""
    hash_sql = f"xxhash64({', '.join(f'`{name}`' for name in key_cols)})"
    bits = [
        f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, {40 + 6 * i})))"
        for i in range(_BITS_PER_KEY)
    ]
    return f"pmod({hash_sql}, {_NUM_WORDS})", f"({' | '.join(bits)})"
