"""Benchmark decontamination by winnowing (Schleimer, Wilkerson and Aiken 2003).

The minimum of every ``w`` consecutive ``k``-gram hashes is kept as a fingerprint. Two texts that share
``w + k - 1`` consecutive words share one such hash window, and therefore its fingerprint. Documents and benchmark
items are joined on fingerprint. Each hit is expanded to the candidate word windows containing it, these are compared
with the items word for word, and matches are merged into maximal spans. There are no false negatives, and hash
collisions cannot cause false positives.
"""

import string
from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.frames import pack_columns, eager_shuffle_cleanup, unpack_columns
from starloom.llm.tables import read_benchmark, read_documents
from starloom.llm.text import (
    bind_once,
    ngram_keys,
    hash_of,
    null_to_empty,
    ngram_position,
    split_on_spaces,
    text_digest,
    window_starts,
)
from starloom.operators.joins import SizedFrame, lookup, sized
from starloom.operators.key_filter import KeyBloomFilter
from starloom.operators.ranking import first_per_key
from starloom.operators.stacking import union_all
from starloom.scratch import Scratch, checkpoint

WINDOW_WORDS = 10
GRAM_WORDS = 5

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())


class _WinnowingScheme(NamedTuple):
    """Fingerprinting of ``gram``-word n-grams, dense enough to detect windows of all the given ``lengths``."""

    gram: int
    lengths: list[int]

    def fingerprints(self, words: Column) -> Column:
        """Return the ``ngram_keys`` that are the minimum of at least one sliding hash window."""
        hash_window_size = min(self.lengths) - self.gram + 1

        def winnow(keys: Column) -> Column:
            def window_min(start: Column) -> Column:
                return F.least(
                    keys[start],
                    *[keys[start + offset] for offset in range(1, hash_window_size)]
                )

            return (
                keys
                if hash_window_size == 1
                else F.array_distinct(
                    F.transform(window_starts(keys, hash_window_size), window_min)
                )
            )

        return bind_once(ngram_keys(words, self.gram), winnow)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Find the passages of each ``text`` that also appear in a benchmark item.

    A window is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Matching
    ignores ASCII punctuation and ASCII case. Adds:

    - ``n_words``, and ``n_hit``, the number of words covered by any matching window;
    - ``spans``: the maximal ranges of matched words, as word indices from ``start`` to ``end`` (exclusive);
    - ``item_ids``: the ids of the items with a window in the document, as sorted strings;
    - ``contaminated``: whether any word matched.

    Documents and items whose text is null or has no words match nothing. Duplicate items count once. An item with a
    null id still matches but isn't listed. Results depend only on the text, so ``doc_id`` may be null or duplicated.

    Args:
        items: benchmark rows with ``item_id`` and ``text``.
        gram_words: affects performance only. Shorter n-grams give fewer fingerprints but more false candidates.
    """
    contaminated_texts = _find_contaminated_texts(docs, items, window_words, gram_words)
    packed_df = pack_columns(
        docs,
        doc_id="doc_id",
        digest=text_digest("text"),
        n_words=F.size(_words("text")).cast("long"),
    )
    return unpack_columns(
        lookup(packed_df, contaminated_texts, "digest", spread_by=["doc_id"]),
        n_words="n_words",
        n_hit=F.zeroifnull("n_hit"),
        spans=F.coalesce("spans", F.array()),
        item_ids=F.coalesce("item_ids", F.array()),
        contaminated=F.col("n_hit").isNotNull(),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Drop the documents that ``find_contamination`` would flag, without adding columns."""
    contaminated_digests = _find_contaminated_texts(
        docs, items, window_words, gram_words
    ).rows.select("digest")
    packed_df = pack_columns(docs, doc_id="doc_id", digest=text_digest("text"))
    bloom_filter = KeyBloomFilter(contaminated_digests)
    false_positives = lookup(
        bloom_filter.passed(packed_df, "digest"),
        contaminated_digests,
        "digest",
        "anti",
        spread_by=["doc_id"],
    )
    return unpack_columns(
        bloom_filter.stopped(packed_df, "digest").union(false_positives)
    )


def _words(text_col: str) -> Column:
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    return split_on_spaces(
        F.translate(
            null_to_empty(text_col), string.ascii_uppercase + _SEPARATORS, replacements
        )
    )


def _find_contaminated_texts(
    docs: DataFrame, items: DataFrame, window_words: int, gram_words: int
) -> SizedFrame:
    """Return ``n_hit``, ``spans`` and ``item_ids`` for each contaminated text, keyed by ``digest``."""
    if min(window_words, gram_words) < 1:
        raise ValueError("window_words and gram_words must be 1 or more")
    items = items.select(F.col("item_id").cast("string"), _words("text").alias("words"))
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window_words)))
    with eager_shuffle_cleanup(docs.sparkSession), Scratch(
        docs.sparkSession
    ) as scratch:
        items = scratch.keep(items).filter("length > 0")
        schemes = _build_winnowing_schemes(items, window_words, gram_words)
        item_windows = items.select(
            "item_id", F.inline(_extract_windows(F.col("words"), F.col("length")))
        )
        item_windows = item_windows.select("passage", "item_id").distinct()
        candidate_windows = scratch.keep(
            _expand_hits_to_windows(
                docs, _find_fingerprint_hits(docs, items, schemes), schemes
            )
        )
        return sized(
            _aggregate_matches(
                lookup(
                    candidate_windows,
                    item_windows,
                    "passage",
                    "inner",
                    spread_by=["digest", "start"],
                )
            )
        )


def _build_winnowing_schemes(
    items: DataFrame, window_words: int, gram_words: int
) -> list[_WinnowingScheme]:
    """Build one scheme for all windows of at least ``gram_words`` words, and one for each shorter item length."""
    lengths = [row.length for row in items.select("length").distinct().collect()] or [
        window_words
    ]
    lengths_by_gram = defaultdict(list)
    for length in sorted(lengths):
        lengths_by_gram[min(length, gram_words)].append(length)
    return [
        _WinnowingScheme(gram, lengths) for gram, lengths in lengths_by_gram.items()
    ]


def _find_fingerprint_hits(
    docs: DataFrame, items: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Collect the ``hits`` (n-gram size and position) for each text ``digest`` sharing a fingerprint with an item."""

    def explode_fingerprints(
        df: DataFrame,
        words: Column,
        active_schemes: list[_WinnowingScheme],
        *passthrough_cols: str
    ) -> DataFrame:
        def apply_schemes(bound_words: Column) -> Column:
            structs = [
                F.struct(
                    F.lit(scheme.gram).alias("gram"),
                    scheme.fingerprints(bound_words).alias("keys"),
                )
                for scheme in active_schemes
            ]
            return F.array(*structs)

        keys_df = df.select(
            *passthrough_cols, F.inline(bind_once(words, apply_schemes))
        ).withColumn("key", F.explode("keys"))
        return keys_df.select(
            *passthrough_cols,
            "gram",
            hash_of(keys_df.key).alias("fingerprint"),
            ngram_position(keys_df.key).alias("place")
        )

    index = union_all(
        explode_fingerprints(
            items.filter(items.length.isin(scheme.lengths)), items.words, [scheme]
        )
        for scheme in schemes
    )
    index = sized(index.select("fingerprint").distinct())
    doc_fingerprints = explode_fingerprints(
        _texts(docs), _words("text"), schemes, "doc_id", "digest"
    )
    if not index.small:
        doc_fingerprints = checkpoint(
            KeyBloomFilter(index.rows).passed(doc_fingerprints, "fingerprint")
        )
    hits = lookup(
        doc_fingerprints, index, "fingerprint", "semi", spread_by=["doc_id", "place"]
    )
    return checkpoint(
        hits.groupBy("digest").agg(
            F.collect_set(F.struct("gram", "place")).alias("hits")
        )
    )


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_digest("text").alias("digest"), "text")


def _extract_windows(
    words: Column, length: Column, starts: Column | None = None
) -> Column:
    """Extract windows of ``length`` words at the given ``starts``, or at every position by default."""

    def build_window(start: Column) -> Column:
        passage = F.concat_ws(" ", F.slice(words, start + 1, length))
        return F.struct(
            passage.alias("passage"),
            start.alias("start"),
            (start + length).alias("end"),
        )

    return F.transform(
        window_starts(words, length) if starts is None else starts, build_window
    )


def _expand_hits_to_windows(
    docs: DataFrame, hits: DataFrame, schemes: list[_WinnowingScheme]
) -> DataFrame:
    """Expand each hit to every candidate window that contains it.

    Candidates are then joined on their text, so a hit never fans out to all the items that share its fingerprint.
    """

    def windows_for_length(words: Column, gram: int, length: int) -> Column:
        positions = F.filter("hits", lambda hit: hit.gram == gram).place
        starts = F.flatten(
            F.transform(positions, lambda pos: F.sequence(pos - (length - gram), pos))
        )
        valid_starts = F.filter(
            F.array_distinct(starts),
            lambda start: start.between(0, F.size(words) - length),
        )
        return _extract_windows(words, F.lit(length), valid_starts)

    def windows_for_all_lengths(words: Column) -> Column:
        return F.concat(
            *[
                windows_for_length(words, gram, length)
                for gram, lengths in schemes
                for length in lengths
            ]
        )

    # Only texts with a hit are shuffled, deduplicated by digest, so this join has no hot keys.
    candidate_docs = first_per_key(
        KeyBloomFilter(hits.select("digest")).passed(_texts(docs), "digest"),
        ["digest"],
        ["doc_id"],
    )
    return candidate_docs.join(hits.hint("merge"), "digest").select(
        "digest", F.inline(bind_once(_words("text"), windows_for_all_lengths))
    )


def _aggregate_matches(matches: DataFrame) -> DataFrame:
    """Aggregate matches per text. Array sizes are bounded by its word count and the number of benchmark items."""

    def compute_coverage(positions: Column) -> Column:
        span_starts = F.filter(
            positions, lambda pos, i: ~F.get(positions, i - 1).eqNullSafe(pos - 1)
        )
        span_ends = F.filter(
            positions, lambda pos, i: ~F.get(positions, i + 1).eqNullSafe(pos + 1)
        )
        spans = F.zip_with(
            span_starts,
            span_ends,
            lambda start, last: F.struct(start.alias("start"), (last + 1).alias("end")),
        )
        return F.struct(
            F.size(positions).cast("long").alias("n_hit"), spans.alias("spans")
        )

    aggregated_df = matches.groupBy("digest").agg(
        F.collect_set(F.struct("start", "end")).alias("windows"),
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
    )
    positions = F.flatten(
        F.transform("windows", lambda window: F.sequence(window.start, window.end - 1))
    )
    coverage = bind_once(F.sort_array(F.array_distinct(positions)), compute_coverage)
    return aggregated_df.select("digest", "item_ids", F.inline(F.array(coverage)))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a digest of the matching item ids."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return find_contamination(docs, read_benchmark(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )
