"""Near-duplicate detection with SimHash (Charikar 2002) and meet-in-the-middle Hamming ball hashing.

Two fingerprints within Hamming distance ``d`` share a midpoint: a variant within half that distance of both. Each
distinct fingerprint is exploded into the variants in its Hamming ball, the variants are shuffled, and fingerprints
that collide on a variant are verified and linked. The radius bounds the number of fingerprints per variant, so
there are no hot keys, however many duplicates a text has.
"""

from collections.abc import Iterable
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.frames import pack_columns, eager_shuffle_cleanup, unpack_columns
from starloom.llm.tables import read_documents
from starloom.llm.text import null_to_empty, text_digest
from starloom.operators.components import find_connected_components
from starloom.operators.joins import lookup, sized
from starloom.operators.ranking import first_per_key
from starloom.operators.stacking import union_all
from starloom.scratch import Scratch, checkpoint, counted
from starloom.session import get_shuffle_partitions

SHINGLE_WORDS = 3
MAX_DISTANCE = 3

_BITS = 64
_SEED = 42
_SHINGLE_BATCH_SIZE = 65_536
# Target number of variants in each task's hash table.
_VARIANTS_PER_TASK = 500_000
# The variants are larger than the texts, so they are shuffled in this many sequential waves. The lowest bits
# select the wave, which keeps nearly all variants of a fingerprint together, where they compress well.
_NUM_WAVES = 2


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the SimHash fingerprint of a UTF-8 text as a signed 64-bit integer.

    A bit is set if it is set in more than half of the XXH64 shingle hashes, duplicates included. ASCII letters are
    lowercased first. A text shorter than a shingle counts as one shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*[islice(words, offset, None) for offset in range(shingle_size)])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Add ``fingerprint`` and ``component_id`` columns to each document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and ``component_id`` is
    the smallest ``doc_id`` in the connected component. Null and blank texts have fingerprint 0 and are linked like
    any other text. Null ids are ignored, so ``component_id`` is null only if every ``doc_id`` in the component is
    null. Rows that share an id are grouped independently, each by its own text.
    """
    clusters = _cluster_distinct_texts(docs, shingle_words, max_distance).select(
        "digest", "fingerprint", "component_id"
    )
    joined = lookup(
        _pack_with_keys(docs), sized(clusters), "digest", spread_by=["doc_id"]
    )
    return unpack_columns(
        joined, fingerprint="fingerprint", component_id="component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per ``group_near_duplicates`` group, without adding columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by a hash of the text,
    then by the remaining columns.
    """
    clusters = _cluster_distinct_texts(docs, shingle_words, max_distance)
    canonical_digests = first_per_key(clusters, ["root"], ["doc_id", "digest"]).select(
        "digest"
    )
    # Drop exact duplicates before the shuffle, which the join then reuses.
    deduplicated = first_per_key(
        _pack_with_keys(docs),
        ["digest"],
        ["doc_id", F.xxhash64(F.col("row").cast("string"))],
    )
    return unpack_columns(
        deduplicated.join(canonical_digests.hint("merge"), "digest", "semi")
    )


def _pack_with_keys(docs: DataFrame) -> DataFrame:
    return pack_columns(docs, doc_id="doc_id", digest=text_digest("text"))


def _cluster_distinct_texts(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each distinct text's ``digest``, smallest ``doc_id``, ``fingerprint``, ``root`` and ``component_id``."""

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    fingerprints = docs.select(
        "doc_id",
        text_digest("text").alias("digest"),
        simhash_udf(null_to_empty("text").cast("binary")).alias("fingerprint"),
    )
    with eager_shuffle_cleanup(docs.sparkSession), Scratch(
        docs.sparkSession
    ) as scratch:
        distinct_texts = scratch.keep(
            fingerprints.groupBy("digest", "fingerprint").agg(
                F.min("doc_id").alias("doc_id")
            )
        )
        roots = find_connected_components(
            find_fingerprint_edges(distinct_texts.select("fingerprint"), max_distance)
        )
        with_roots = lookup(
            distinct_texts, sized(roots), {"fingerprint": "node"}, spread_by=["digest"]
        )
        with_roots = scratch.keep(
            with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        component_ids = with_roots.groupBy("root").agg(
            F.min("doc_id").alias("component_id")
        )
        return checkpoint(
            lookup(with_roots, sized(component_ids), "root", spread_by=["digest"])
        )


def find_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return verified edges (``fingerprint``, ``hub``) that connect all fingerprints within ``max_distance`` bits.

    Fingerprints whose Hamming balls share a variant are all within range of each other. Linking each to the smallest
    of them, the variant's hub, yields the same connected components as linking every pair.

    An odd distance has no exact midpoint, so one side must flip an extra bit. Of two fingerprints at an odd
    distance, exactly one has even parity, and one 32-bit half contains the majority of the differing bits. It is
    therefore enough for even-parity fingerprints to also probe at ``radius + 1``, with all flips in the same half.
    """
    radius = max_distance // 2
    ball_flips = [
        bits
        for num_flips in range(radius + 1)
        for bits in combinations(range(_BITS), num_flips)
    ]
    halves = (range(_BITS // 2), range(_BITS // 2, _BITS)) if max_distance % 2 else ()
    extra_flips = [bits for half in halves for bits in combinations(half, radius + 1)]

    distinct, count = counted(fingerprints.toDF("fingerprint").distinct())
    num_partitions = max(
        get_shuffle_partitions(distinct.sparkSession),
        count * len(ball_flips) // (_NUM_WAVES * _VARIANTS_PER_TASK),
    )
    probe_masks = F.when(
        F.bit_count("fingerprint") % 2 == 0, _build_bit_masks(ball_flips + extra_flips)
    ).otherwise(_build_bit_masks(ball_flips))
    distance = F.expr("bit_count(fingerprint ^ hub)")
    # Pairs closer than max_distance already collide within the radius, so their extra-bit matches are redundant.
    is_needed = (F.expr("bit_count(fingerprint ^ variant)") <= radius) | (
        distance == max_distance
    )

    def generate_variants(masks: Column, wave: int) -> DataFrame:
        exploded = distinct.repartition(num_partitions, "fingerprint").select(
            "fingerprint", F.explode(masks).alias("mask")
        )
        variants = exploded.selectExpr("fingerprint ^ mask AS variant", "fingerprint")
        return variants.filter(F.pmod("variant", _NUM_WAVES) == wave).repartition(
            num_partitions, "variant"
        )

    def find_wave_edges(wave: int) -> DataFrame:
        hubs = (
            generate_variants(_build_bit_masks(ball_flips), wave)
            .groupBy("variant")
            .agg(F.min("fingerprint").alias("hub"))
        )
        collisions = generate_variants(probe_masks, wave).join(
            hubs.hint("shuffle_hash"), "variant"
        )
        verified = collisions.filter(distance.between(1, max_distance) & is_needed)
        return checkpoint(verified.select("fingerprint", "hub"))

    return union_all(map(find_wave_edges, range(_NUM_WAVES))).distinct()


def _build_bit_masks(bit_sets: Iterable[tuple[int, ...]]) -> Column:
    masks = np.array(
        [sum(1 << bit for bit in bits) for bits in bit_sets], np.uint64
    ).view(np.int64)
    return F.from_json(F.lit(str(masks.tolist())), "array<bigint>")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint as 16 hex digits and the smallest id in its near-duplicate group."""
    grouped = group_near_duplicates(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    return grouped.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )
