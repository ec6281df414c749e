"""Substring deduplication using fixed-block anchors.

Each document is split into anchors: non-overlapping blocks of half a window. Regardless of alignment, a duplicate
window contains one complete anchor of the document it duplicates. The algorithm runs in three passes:

1. Index the anchors and probe the index with every rolling block. Most text has no hits and is pruned here.
2. Extend each hit left and right into every window that contains it. A window is a duplicate if it also occurs in
   an earlier document. Windows are grouped by hash, so the occurrences of a frequent anchor are never compared
   pairwise.
3. Merge the duplicate windows into maximal spans and remove them.

Anchors use short hashes, since a false positive only costs extra work. Two windows are considered equal if their
64-bit hashes match and an independent hash assigns them to the same bucket, which gives a false match about once
in ten million shards.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starloom.llm.frames import eager_shuffle_cleanup, unpack_columns
from starloom.llm.shards import (
    Shards,
    from_packets,
    packet_schema,
    apply_per_bucket,
    to_packets,
)
from starloom.llm.tables import read_documents
from starloom.llm.text import split_into_words
from starloom.scratch import checkpoint

WINDOW_WORDS = 13
SHARD_BYTES = 8 * 1024**2

_PROBE_SCHEMA = packet_schema(key="int", anchored="boolean", repeated="boolean")
_HIT_SCHEMA = packet_schema(key="int")
_EXTENSION_SCHEMA = packet_schema(key="bigint", first_doc="bigint", repeated="boolean")
_REPEAT_SCHEMA = packet_schema(key="bigint", first_doc="bigint")
_RESULT_SCHEMA = "n_words bigint, n_removed bigint, spans array<struct<start: bigint, end: bigint>>, cleaned_text string"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_WORD_AND_SPACE_PATTERN = re.compile(rb"\S+\s*")


def remove_duplicate_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every window of words that also occurs in a document with a smaller ``doc_id``.

    Words are compared without normalization, and windows are matched against the original input, so the first
    occurrence is always kept. Adds these columns:

    - ``n_words`` and ``n_removed``;
    - ``spans``: the maximal duplicate spans, as word indices from ``start`` (inclusive) to ``end`` (exclusive);
    - ``cleaned_text``: the text without those words and their trailing whitespace.

    Null texts, texts shorter than a window and repeats within a single document are left unchanged. Rows that
    share an id are not deduplicated against each other. Rows with a null id cannot be ordered, so they are neither
    modified nor matched against.

    Args:
        shard_bytes: bytes of text that a task processes at once. A task needs about 30 times this much memory.
    """
    if window_words < 1:
        raise ValueError("window_words must be 1 or more")
    docs_with_id = docs.select("doc_id", "text").filter("doc_id IS NOT NULL")
    with eager_shuffle_cleanup(docs.sparkSession):
        shards = Shards(docs, shard_bytes)
        probes = shards.apply(
            docs_with_id,
            partial(_build_probes, window_words, shards.count),
            _PROBE_SCHEMA,
        )
        hits = checkpoint(apply_per_bucket(probes, _find_hits, _HIT_SCHEMA))
        extensions = shards.apply(
            docs_with_id,
            partial(_extend_hits, window_words, shards.count),
            _EXTENSION_SCHEMA,
            hits,
        )
        repeats = checkpoint(
            apply_per_bucket(extensions, _find_repeats, _REPEAT_SCHEMA)
        )
    result_fields = StructType.fromDDL(_RESULT_SCHEMA)
    schema = StructType([StructField("row", docs.schema), *result_fields])
    cleaned = shards.apply(
        docs, partial(_remove_repeated_spans, window_words), schema, repeats
    )
    return unpack_columns(cleaned, **{name: name for name in result_fields.names})


class _HashedWords:
    """The words of a shard's documents as one flat sequence, with two independent hashes per word."""

    def __init__(self, rows: pa.StructArray):
        parts = pc.ascii_split_whitespace(rows.field("text").fill_null(""))
        is_word = pc.not_equal(parts.flatten(), "")
        encoded = (
            parts.flatten().filter(is_word).cast(pa.large_binary()).dictionary_encode()
        )
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                encoded.dictionary.to_numpy(zero_copy_only=False),
            )
        )
        self._digests = np.frombuffer(digests, np.uint64).reshape(-1, 2).T
        self._codes = encoded.indices.to_numpy()

        self.row = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        self.counts = np.bincount(self.row, minlength=len(rows))
        self.place = np.arange(len(self.row)) - np.repeat(
            np.cumsum(self.counts) - self.counts, self.counts
        )

    def starts(self, length: int) -> np.ndarray:
        """Return the start index of every n-gram of ``length`` words that does not cross a document boundary."""
        return np.flatnonzero(self.place[length - 1 :] >= length - 1)

    def hashes(self, starts: np.ndarray, length: int, family: int = 0) -> np.ndarray:
        """Hash the n-gram at each index in ``starts``, using hash ``family`` 0 or 1."""
        word_hashes = self._digests[family][self._codes]
        ngram_hashes = np.zeros(max(len(word_hashes) - length + 1, 0), np.uint64)
        for offset in range(length):
            ngram_hashes ^= ngram_hashes >> np.uint64(32)
            ngram_hashes *= _GOLDEN_RATIO
            ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        return ngram_hashes[starts].view(np.int64)

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return a boolean mask of the words covered by the n-grams at ``starts``."""
        mask = np.zeros(len(self.row), bool)
        for offset in range(length):
            mask[np.maximum(starts + offset, 0)] = True
        return mask


def _words_per_block(window_words: int) -> int:
    return (window_words + 1) // 2


def _hash_rolling_blocks(
    words: _HashedWords, block_size: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each block's start index and hash, with the bucket in the upper 32 bits and the key in the lower 32."""
    starts = words.starts(block_size)
    return starts, words.hashes(starts, block_size) % (buckets << 32)


def _is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _build_probes(
    window_words: int, buckets: int, shard: int, rows: pa.StructArray
) -> pa.Table:
    """Return the shard's distinct blocks, flagging those that are anchors or occur more than once in the shard."""
    words = _HashedWords(rows)
    block_size = _words_per_block(window_words)
    starts, block_hashes = _hash_rolling_blocks(words, block_size, buckets)
    distinct, counts = np.unique(block_hashes, return_counts=True)
    is_anchor = _is_in(distinct, block_hashes[words.place[starts] % block_size == 0])
    return to_packets(
        shard,
        distinct >> 32,
        key=distinct.astype(np.int32),
        anchored=is_anchor,
        repeated=counts > 1,
    )


def _find_hits(bucket: int, packets: pa.Table) -> pa.Table:
    """Find the anchors that match at least one other block, and send their keys to the shards that contain them."""
    shards, keys, is_anchor, is_repeated = from_packets(
        packets, "key", "anchored", "repeated"
    )
    distinct, counts = np.unique(keys, return_counts=True)
    anchor_keys = keys[is_anchor]
    is_hit = _is_in(
        keys,
        anchor_keys[
            _is_in(anchor_keys, np.append(distinct[counts > 1], keys[is_repeated]))
        ],
    )
    return to_packets(bucket, shards[is_hit], key=keys[is_hit])


def _extend_hits(
    window_words: int, buckets: int, shard: int, rows: pa.StructArray, hits: pa.Table
) -> pa.Table:
    """Return the distinct windows that contain a hit, each with its smallest ``doc_id`` in the shard."""
    words = _HashedWords(rows)
    block_size = _words_per_block(window_words)
    starts, block_hashes = _hash_rolling_blocks(words, block_size, buckets)
    hit_buckets, hit_keys = from_packets(hits, "key")
    hit_starts = starts[
        _is_in(
            block_hashes,
            hit_buckets.astype(np.int64) << 32 | hit_keys.astype(np.uint32),
        )
    ]

    max_offset = window_words - block_size
    starts = words.starts(window_words)
    starts = starts[words.covered(hit_starts - max_offset, max_offset + 1)[starts]]
    windows = pa.table(
        {
            "bucket": words.hashes(starts, window_words, family=1) % buckets,
            "key": words.hashes(starts, window_words),
            "doc": rows.field("doc_id").cast(pa.int64()).take(words.row[starts]),
        }
    )
    windows = windows.group_by(["bucket", "key"], use_threads=False).aggregate(
        [("doc", "min"), ("doc", "max")]
    )
    target_buckets, keys, min_ids, max_ids = (
        windows[name].to_numpy() for name in ("bucket", "key", "doc_min", "doc_max")
    )
    return to_packets(
        shard, target_buckets, key=keys, first_doc=min_ids, repeated=max_ids > min_ids
    )


def _find_repeats(bucket: int, packets: pa.Table) -> pa.Table:
    """Send each window's smallest ``doc_id`` to every shard that contains the window in a later document."""
    shards, keys, shard_min_ids, is_repeated = from_packets(
        packets, "key", "first_doc", "repeated"
    )
    window_indices = pa.array(keys).dictionary_encode().indices.to_numpy()
    global_min_ids = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(global_min_ids, window_indices, shard_min_ids)
    has_duplicate = is_repeated | (shard_min_ids > global_min_ids[window_indices])
    return to_packets(
        bucket,
        shards[has_duplicate],
        key=keys[has_duplicate],
        first_doc=global_min_ids[window_indices[has_duplicate]],
    )


def _remove_repeated_spans(
    window_words: int, shard: int, rows: pa.StructArray, repeats: pa.Table
) -> pa.Table:
    words = _HashedWords(rows)
    starts = words.starts(window_words)
    _, keys, min_ids = from_packets(repeats, "key", "first_doc")
    first_doc_ids = pa.array(min_ids).take(
        pc.index_in(words.hashes(starts, window_words), pa.array(keys))
    )
    is_repeat = pc.less(
        first_doc_ids, rows.field("doc_id").take(words.row[starts])
    ).fill_null(False)
    is_removed = words.covered(
        starts[is_repeat.to_numpy(zero_copy_only=False)], window_words
    )

    spans = [[] for _ in range(len(rows))]
    for row, start, end in _find_removed_spans(words, is_removed):
        spans[row].append((start, end))
    texts = rows.field("text").cast(pa.binary()).to_pylist()
    return pa.table(
        {
            "row": rows,
            "n_words": words.counts,
            "n_removed": np.bincount(words.row[is_removed], minlength=len(rows)),
            "spans": pa.array(
                spans, pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
            ),
            "cleaned_text": pa.array(
                list(map(_delete_spans, texts, spans)), pa.binary()
            ).view(pa.string()),
        }
    )


def _find_removed_spans(
    words: _HashedWords, is_removed: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    continues_span = is_removed & np.roll(is_removed, 1) & (words.place > 0)
    first_indices = np.flatnonzero(is_removed & ~continues_span)
    last_indices = np.flatnonzero(is_removed & ~np.roll(continues_span, -1))
    return zip(
        words.row[first_indices].tolist(),
        words.place[first_indices].tolist(),
        (words.place[last_indices] + 1).tolist(),
    )


def _delete_spans(text: bytes | None, spans: list[tuple[int, int]]) -> bytes | None:
    if not spans:
        return text
    words = _WORD_AND_SPACE_PATTERN.findall(text)
    for start, end in spans:
        words[start:end] = [b""] * (end - start)
    return text[: len(text) - len(text.lstrip())] + b"".join(words)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count, number of words removed as duplicates, and a digest of the remaining words."""
    cleaned = remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    digest = F.sha2(F.concat_ws(" ", split_into_words("cleaned_text")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))
