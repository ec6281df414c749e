"""Column expressions for text processing. All run in the JVM, in time roughly linear in the text length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions import ColumnOrName

# Words are delimited by ASCII whitespace.
WHITE_SPACE = " \t\n\x0b\x0c\r"

# The low bits of an n-gram key store its position, which is below 2^31 like any array index.
_POSITION_BITS = 31


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once rather than for every element in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return F.coalesce(text, F.lit(""))


def split_on_spaces(text: Column) -> Column:
    """Split on spaces and drop empty strings. Splitting on one literal character is much faster than on a regex."""
    return F.array_remove(F.split(text, " "), "")


def split_into_words(text: ColumnOrName) -> Column:
    """Split a text into words, preserving order. Null yields an empty array."""
    normalized = null_to_empty(text)
    for character in WHITE_SPACE.strip(" "):
        normalized = F.replace(normalized, F.lit(character), F.lit(" "))
    return split_on_spaces(normalized)


def word_count(text: ColumnOrName) -> Column:
    """Count the words in a text."""
    return F.size(split_into_words(text)).cast("long")


def split_into_lines(text: ColumnOrName) -> Column:
    """Split a text on line feeds. Null and empty texts both yield one empty line."""
    return F.split(null_to_empty(text), "\n")


def has_word(text: Column) -> Column:
    """Return whether a text contains a non-whitespace character."""
    return text.rlike(f"[^{WHITE_SPACE}]")


def window_starts(items: Column, length: int | Column) -> Column:
    """Return the 0-based start index of every sliding window of ``length`` items. A shorter array has no windows."""
    return F.when(
        F.size(items) >= length, F.sequence(F.lit(0), F.size(items) - length)
    ).otherwise(F.array())


def ngram_keys(words: Column, length: int) -> Column:
    """Return an integer key for every n-gram of ``length`` words. Keys sort by n-gram hash, then by position.

    The hash is truncated, so equal hashes only indicate a candidate match.
    """

    def build_key(start: Column) -> Column:
        ngram_hash = F.xxhash64(
            words[start], *[words[start + offset] for offset in range(1, length)]
        )
        return F.shiftleft(ngram_hash, _POSITION_BITS) + start

    return F.transform(window_starts(words, length), build_key)


def hash_of(key: Column) -> Column:
    """Extract the hash from a key produced by ``ngram_keys``."""
    return F.shiftright(key, _POSITION_BITS)


def ngram_position(key: Column) -> Column:
    """Extract the index of the n-gram's first word from a key produced by ``ngram_keys``."""
    return key.bitwiseAND(2**_POSITION_BITS - 1).cast("int")


def text_digest(text: ColumnOrName) -> Column:
    """Return the SHA-256 digest of a text, for use as a join key. Null is hashed as the empty string."""
    return F.unhex(F.sha2(null_to_empty(text), 256))
