import random
import string
from collections import defaultdict
from itertools import combinations

import pytest
import xxhash

from starloom.llm.simhash import (
    drop_near_duplicates,
    find_fingerprint_edges,
    group_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.corpus import DOCUMENTS, words
from tests.support import create_df

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def fingerprint(text):
    tokens = words((text or "").translate(ASCII_LOWERCASE_TABLE))
    shingles = (
        [tokens[start : start + 3] for start in range(max(len(tokens) - 2, 1))]
        if tokens
        else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), seed=42)
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def group_by_links(values, edges):
    components = {value: frozenset([value]) for value in values}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def group_by_hamming_distance(values, distance):
    return group_by_links(
        values,
        [
            (a, b)
            for a, b in combinations(set(values), 2)
            if (a ^ b).bit_count() <= distance
        ],
    )


@pytest.fixture(scope="module")
def expected():
    """Map each text to (fingerprint, fingerprints in its group, smallest doc_id in that group)."""
    fingerprints = {text: fingerprint(text) for _, text, _ in DOCUMENTS}
    groups = group_by_hamming_distance(fingerprints.values(), 3)
    ids_by_group = defaultdict(set)
    for doc_id, text, _ in DOCUMENTS:
        ids_by_group[groups[fingerprints[text]]].add(doc_id)
    return {
        text: (
            simhash,
            groups[simhash],
            min(ids_by_group[groups[simhash]] - {None}, default=None),
        )
        for text, simhash in fingerprints.items()
    }


def test_groups_match_brute_force(docs, results_of, expected):
    assert any(len(group) > 1 for _, group, _ in expected.values())
    for row in results_of(docs, group_near_duplicates(docs)):
        assert (row.fingerprint % 2**64, row.component_id) == expected[row.text][::2]


def test_report_formats_fingerprints_as_hex(spark, corpus_dir, expected):
    expected_rows = {
        (doc_id, f"{expected[text][0]:016x}", expected[text][2])
        for doc_id, text, _ in DOCUMENTS
    }
    assert (
        set(map(tuple, near_duplicate_groups(spark, corpus_dir).collect()))
        == expected_rows
    )


def test_deduplication_keeps_one_row_per_group(docs, expected, no_broadcast):
    deduplicated_df = drop_near_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns
    assert (
        len(rows)
        == len({expected[row.text][1] for row in rows})
        == len({entry[1] for entry in expected.values()})
    )
    assert all(row.doc_id == expected[row.text][2] for row in rows)


def collect_fingerprint_links(spark, values, distance):
    signed_df = create_df(
        spark, {"value": "bigint"}, [(value - (value >> 63 << 64),) for value in values]
    )
    return [
        (a % 2**64, b % 2**64)
        for a, b in find_fingerprint_edges(signed_df, distance).collect()
    ]


@pytest.mark.parametrize("distance", [0, 1, 2, 3, 4])
def test_edge_components_match_brute_force_hamming_groups(spark, distance):
    rng = random.Random(distance)
    values = [0, 2**63, 2**64 - 1]
    for n_flipped_bits in [*range(7)] * 40:
        base_value = rng.getrandbits(64)
        values += [
            base_value,
            base_value ^ sum(1 << bit for bit in rng.sample(range(64), n_flipped_bits)),
        ]
    assert group_by_links(
        values, collect_fingerprint_links(spark, values, distance)
    ) == group_by_hamming_distance(values, distance)


def test_dense_group_is_connected_without_emitting_all_pairs(spark):
    edges = collect_fingerprint_links(spark, range(1024), 3)
    assert len(group_by_links(range(1024), edges)[0]) == 1024
    assert len(edges) < 1024 * 175 / 2 / 2
